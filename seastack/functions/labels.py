"""Human-readable labels: file sizes and output names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size units, each 1024 times the previous.
SIZE_UNITS = ["B", "KB", "MB", "GB", "TB", "PB"]

MAX_NAME_LENGTH = 250
MULTI_LIMIT = 15


def two_decimals(x: Column) -> Column:
    """Text of a double with exactly two decimals, rounded like Python's '.2f'."""
    return F.call_function("format_number", x.cast("double"), F.lit("0.00"))


def size_label(size_bytes: Column) -> Column:
    """'<value> <unit>' in the largest base-1024 unit where value >= 1."""
    b = size_bytes.cast("double")
    expr = None
    for k in range(len(SIZE_UNITS) - 1, 0, -1):
        cond = b >= F.lit(float(1024**k))
        val = F.concat(two_decimals(b / F.lit(float(1024**k))), F.lit(" " + SIZE_UNITS[k]))
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr.otherwise(F.concat(two_decimals(b), F.lit(" B")))


def _signed(x: Column, neg: str, pos: str) -> Column:
    return F.concat(two_decimals(F.abs(x)), F.when(x < 0, F.lit(neg)).otherwise(F.lit(pos)))


def _range(lo: Column, hi: Column, fmt) -> Column:
    """'lo-hi', or one value when both ends are equal; null when an end is null."""
    return F.when(lo.isNull() | hi.isNull(), F.lit(None)).when(
        lo == hi, fmt(lo)
    ).otherwise(F.concat(fmt(lo), F.lit("-"), fmt(hi)))


def longitude_range_label(lo: Column, hi: Column) -> Column:
    return _range(lo, hi, lambda x: _signed(x, "W", "E"))


def latitude_range_label(lo: Column, hi: Column) -> Column:
    return _range(lo, hi, lambda x: _signed(x, "S", "N"))


def depth_range_label(lo: Column, hi: Column) -> Column:
    lbl = _range(lo, hi, lambda x: two_decimals(F.abs(x)))
    return F.when(lbl.isNotNull(), F.concat(lbl, F.lit("m")))


def xy_range_label(lo: Column, hi: Column, axis: str) -> Column:
    return F.when(lo.isNull() | hi.isNull(), F.lit(None)).when(
        lo == hi, F.concat(two_decimals(lo), F.lit(axis))
    ).otherwise(
        F.concat(two_decimals(lo), F.lit(axis + "_"), two_decimals(hi), F.lit(axis.upper()))
    )


def date_range_label(start: Column, end: Column, pattern: str = "yyyy-MM-dd") -> Column:
    a = F.date_format(start, pattern)
    b = F.date_format(end, pattern)
    return F.when(start.isNull() | end.isNull(), F.lit(None)).when(a == b, a).otherwise(
        F.concat(a, F.lit("-"), b)
    )


def list_label(names: Column, many: str) -> Column:
    """Entries joined by '-', or `many` when there are more than 15."""
    return F.when(F.size(names) > MULTI_LIMIT, F.lit(many)).otherwise(
        F.array_join(names, "-")
    )


def join_name_parts(parts: list[Column], extension: str) -> Column:
    """Join non-empty parts with '_', keep the first 250 characters, add the extension."""
    cleaned = [F.when(p != "", p) for p in parts]
    name = F.concat_ws("_", *cleaned)
    return F.concat(F.substring(name, 1, MAX_NAME_LENGTH), F.lit(extension))
