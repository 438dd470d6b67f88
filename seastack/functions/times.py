"""Reading and rendering UTC instants.

Requested times arrive as text in a handful of forms. They are parsed with
fixed patterns (no free-form grammar) into UTC timestamps; anything else, or
an impossible date, becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY[-MM[-DD[(T| )HH:MM:SS[.f{1,6}][Z]]]]
_DASHED = (
    r"^(\d{4})(?:-(\d{2})(?:-(\d{2})"
    r"(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?Z?)?)?)?$"
)
# YYYYMMDD
_COMPACT = r"^(\d{4})(\d{2})(\d{2})$"


def _group(s: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(s, pattern, i)


def _num(text: Column, default: int) -> Column:
    return F.when(text == "", F.lit(default)).otherwise(text.cast("int"))


def parse_request_time(c: Column) -> Column:
    """Parse requested time text into a UTC timestamp, null when unreadable."""
    s = F.trim(c, F.lit(" \t\n\x0b\f\r"))
    dashed = s.rlike(_DASHED)
    compact = s.rlike(_COMPACT)
    pat_y = F.when(dashed, _group(s, _DASHED, 1)).otherwise(_group(s, _COMPACT, 1))
    pat_m = F.when(dashed, _group(s, _DASHED, 2)).otherwise(_group(s, _COMPACT, 2))
    pat_d = F.when(dashed, _group(s, _DASHED, 3)).otherwise(_group(s, _COMPACT, 3))
    hh = _num(_group(s, _DASHED, 4), 0)
    mi = _num(_group(s, _DASHED, 5), 0)
    ss = _num(_group(s, _DASHED, 6), 0)
    frac = F.rpad(_group(s, _DASHED, 7), 6, "0")
    secs = F.concat(F.lpad(ss.cast("string"), 2, "0"), F.lit("."), frac).cast(
        "decimal(8,6)"
    )
    ts = F.try_make_timestamp(
        _num(pat_y, 1),
        _num(pat_m, 1),
        _num(pat_d, 1),
        hh,
        mi,
        secs,
        F.lit("UTC"),
    )
    ok = (dashed | compact) & (hh < 24) & (mi < 60) & (ss < 60)
    return F.when(c.isNotNull() & ok, ts)


def iso_text(ts: Column) -> Column:
    """Render an instant as 'YYYY-MM-DDTHH:MM:SS[.ffffff]Z' in UTC.

    The six fraction digits appear only when they are not all zero.
    """
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.when(
        micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    ).otherwise(F.lit(""))
    return F.when(ts.isNotNull(), F.concat(base, frac, F.lit("Z")))


def epoch_seconds_to_instant(c: Column) -> Column:
    """Epoch seconds (double, possibly fractional) to a microsecond instant."""
    return F.timestamp_micros(F.round(c * F.lit(1_000_000)).cast("long"))


def instant_to_epoch_seconds(ts: Column) -> Column:
    return F.unix_micros(ts) / F.lit(1_000_000.0)


# '<unit> since <date>[ <time>]', as self-describing formats give the units of a time axis
_SINCE = (
    r"^\s*([A-Za-z]+)\s+since\s+(\d{1,4})-(\d{1,2})-(\d{1,2})"
    r"(?:[T ](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.(\d{1,6})\d*)?)?)?\s*(?:Z|UTC)?\s*$"
)
# Microseconds of each unit, by its singular name.
_UNIT_MICROS = {
    "microsecond": 1, "millisecond": 1_000, "second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000,
}
_DAY = _UNIT_MICROS["day"]


def decode_time(number: Column, units: Column, calendar: Column) -> Column:
    """The UTC instant of a number counted in `units`; null where units or calendar can't be read.

    Calendars are 'standard' (also 'gregorian', 'proleptic_gregorian' or none) and 'noleap' (also
    '365_day'), in which every year has 365 days. A date found in that calendar is taken as it reads.
    """
    unit = F.regexp_replace(F.lower(_group(units, _SINCE, 1)), "s$", "")
    micros = F.create_map(*[F.lit(x) for pair in _UNIT_MICROS.items() for x in pair])[unit].cast("bigint")
    year, month, day = (_group(units, _SINCE, i).try_cast("int") for i in (2, 3, 4))
    hour, minute, second = (_num(_group(units, _SINCE, i), 0) for i in (5, 6, 7))
    clock = (hour * 3600 + minute * 60 + second).cast("bigint") * 1_000_000 + F.rpad(_group(units, _SINCE, 8), 6, "0").cast("bigint")
    # whole units are counted in integers, so that far dates keep their microseconds
    whole = F.floor(number)
    offset = clock + whole.cast("bigint") * micros + F.round((number - whole) * micros).cast("bigint")

    def midnight(y: Column, m: Column, d: Column) -> Column:
        return F.unix_micros(F.try_make_timestamp(y, m, d, F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")))

    standard = midnight(year, month, day) + offset
    # days since year 0 of a calendar whose years are all as long as 2001
    days = year * 365 + F.dayofyear(F.timestamp_micros(midnight(F.lit(2001), month, day))) - 1 + F.floor(offset / _DAY)
    found = F.date_add(F.lit("2001-01-01").cast("date"), F.pmod(days, F.lit(365)).cast("int"))
    noleap = midnight(F.floor(days / 365).cast("int"), F.month(found), F.day(found)) + F.pmod(offset, F.lit(_DAY))
    name = F.lower(F.coalesce(calendar, F.lit("standard")))
    return F.timestamp_micros(
        F.when(name.isin("standard", "gregorian", "proleptic_gregorian"), standard).when(name.isin("noleap", "365_day"), noleap)
    )
