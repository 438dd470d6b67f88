"""Axis tables and the snapping of requested bounds to grid values.

A gridded cube is stored one row per cell. Its axes (time, depth, latitude,
longitude, or x/y) are the distinct values of the axis columns within each
dataset. Requested bounds are resolved against these small axis tables, per
dataset, and the resolved bounds come back to the driver as one row per
dataset and axis. The cube itself is then cut with literal range filters,
which Spark pushes into the Parquet scan, so the large table is read once and
never shuffled.

Selection rules for one axis and a request [lo, hi]:

* inside / strict-inside keep lo <= v <= hi;
* outside moves lo down to the largest value <= lo and hi up to the smallest
  value >= hi (a bound beyond the axis stays);
* nearest moves each bound to its closest value, a tie going to the larger;
* lo == hi selects the one nearest value whatever the method;
* when nothing is selected, the value nearest to lo is kept instead (to hi on
  a descending axis), so a valid request is never empty.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seastack.functions.longitudes import longitude_lower_value

METHODS = ("inside", "strict-inside", "outside", "nearest")

# Beyond this many datasets the resolved bounds are joined to the cube
# instead of being written into the filter as literals. Both compare at the
# stored precision, so the rows are the same.
LITERAL_DATASET_LIMIT = 64


def check_method(method: str) -> str:
    if method not in METHODS:
        raise ValueError(f"unknown coordinates selection method {method!r}")
    return method


@dataclass(frozen=True)
class Axis:
    """How one axis is stored and how it is seen by requests.

    `name` is the axis as requests and outputs see it, `column` the stored
    column. `negate` turns stored elevation into depth. `kind` is 'float',
    'double' or 'time'. `descending` marks an axis stored from high to low,
    which changes the side of the empty-selection fallback.
    """

    name: str
    column: str
    kind: str = "float"
    negate: bool = False
    descending: bool = False

    def value(self) -> Column:
        """Axis value as a double in the request frame (time: epoch micros)."""
        c = F.col(self.column)
        if self.kind == "time":
            v = F.unix_micros(c).cast("double")
        else:
            v = c.cast("double")
        return -v if self.negate else v

    def bound(self, x) -> float | None:
        """A requested bound expressed in the axis frame, at stored precision."""
        if x is None:
            return None
        if self.kind == "time":
            return float(to_micros(x))
        x = float(x)
        if self.kind == "float":
            # Stored floats are compared at their own precision.
            return float(np.float32(x))
        return x

    def stored_literal(self, v: float) -> Column:
        """Literal in the stored column's type for an axis-frame value."""
        if self.negate:
            v = -v
        if self.kind == "time":
            return F.timestamp_micros(F.lit(int(v)))
        if self.kind == "float":
            return F.lit(v).cast("float")
        return F.lit(v).cast("double")

    def output(self) -> Column:
        """The axis as it appears in outputs (depth for negated elevation)."""
        c = F.col(self.column)
        if self.negate:
            return (-c).alias(self.name)
        return c.alias(self.name)


def to_micros(x) -> int:
    """Epoch microseconds of a datetime, date or ISO text, read as UTC."""
    if isinstance(x, (int, np.integer)):
        return int(x)
    if isinstance(x, str):
        x = dt.datetime.fromisoformat(x.replace("Z", "+00:00"))
    if isinstance(x, dt.date) and not isinstance(x, dt.datetime):
        x = dt.datetime(x.year, x.month, x.day)
    if x.tzinfo is None:
        x = x.replace(tzinfo=dt.timezone.utc)
    delta = x - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def micros_to_datetime(us: float | int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(
        microseconds=int(us)
    )


def axis_values(grid: DataFrame, axes: list[Axis], key: str = "dataset_id") -> DataFrame:
    """Distinct (key, axis, v) over the requested axes, in one scan.

    Only the axis columns are read and the partial aggregation removes
    duplicates before the shuffle, so the shuffled data is axis-sized.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(a.name).alias("axis"), a.value().alias("v")) for a in axes])
    )
    return (
        grid.select(F.col(key).alias("dataset_id"), pairs.alias("p"))
        .select("dataset_id", "p.axis", "p.v")
        .where(F.col("v").isNotNull())
        .distinct()
    )


def snap(
    values: DataFrame,
    method: str,
    *,
    fallback: bool = True,
    tie_inner: bool = False,
) -> DataFrame:
    """Resolve bounds per (dataset_id, axis).

    `values` has columns dataset_id, axis, v (double), lo, hi (bounds in the
    axis frame, null when absent) and descending (boolean). Returns
    dataset_id, axis, lo, hi, empty: the closed interval to keep (a null end
    is unbounded) and whether nothing at all is kept.

    With `tie_inner`, a nearest tie keeps the value inside the interval
    instead of the larger one.
    """
    check_method(method)
    v, lo, hi = F.col("v"), F.col("lo"), F.col("hi")
    hi_tie = v if tie_inner else -v
    g = values.groupBy("dataset_id", "axis").agg(
        F.max("lo").alias("lo"),
        F.max("hi").alias("hi"),
        F.max(F.col("descending").cast("int")).alias("descending"),
        F.max(F.when(v <= lo, v)).alias("below_lo"),
        F.min(F.when(v >= hi, v)).alias("above_hi"),
        F.min_by(v, F.struct(F.abs(v - lo), -v)).alias("near_lo"),
        F.min_by(v, F.struct(F.abs(v - hi), hi_tie)).alias("near_hi"),
        F.min_by(v, F.struct(F.abs(v - hi), -v)).alias("near_hi_larger"),
        F.count_if((lo.isNull() | (v >= lo)) & (hi.isNull() | (v <= hi))).alias("n_in"),
        F.count(v).alias("n_all"),
    )
    lo, hi = F.col("lo"), F.col("hi")
    point = lo.isNotNull() & hi.isNotNull() & (lo == hi)
    if method in ("inside", "strict-inside"):
        lo1, hi1 = lo, hi
        nonempty = F.col("n_in") > 0
    elif method == "outside":
        lo1 = F.coalesce(F.col("below_lo"), lo)
        hi1 = F.coalesce(F.col("above_hi"), hi)
        nonempty = (
            (F.col("n_in") > 0)
            | F.col("below_lo").isNotNull()
            | F.col("above_hi").isNotNull()
        )
    else:
        lo1 = F.when(lo.isNotNull(), F.col("near_lo"))
        hi1 = F.when(hi.isNotNull(), F.col("near_hi"))
        nonempty = F.col("n_all") > 0
    anchor = F.when(
        ((F.col("descending") == 0) & lo.isNotNull()) | hi.isNull(), F.col("near_lo")
    ).otherwise(F.col("near_hi_larger"))
    if not fallback:
        anchor = F.lit(None).cast("double")
    use_point = point & (F.col("n_all") > 0) & F.lit(fallback)
    out_lo = F.when(use_point, F.col("near_lo")).when(nonempty, lo1).otherwise(anchor)
    out_hi = F.when(use_point, F.col("near_lo")).when(nonempty, hi1).otherwise(anchor)
    empty = ~(use_point | nonempty) & (F.lit(not fallback) | (F.col("n_all") == 0))
    return g.select(
        "dataset_id",
        "axis",
        out_lo.alias("lo"),
        out_hi.alias("hi"),
        empty.alias("empty"),
    )


@dataclass
class AxisRequest:
    """Requested bounds on one axis, in request units (time as UTC datetimes)."""

    axis: Axis
    lower: object = None
    upper: object = None


@dataclass
class LongitudeRequest:
    """Requested longitude bounds, in any multiple of 360 degrees."""

    axis: Axis
    lower: float | None = None
    upper: float | None = None


@dataclass
class Resolved:
    """Resolved bounds for one dataset: axis name -> (lo, hi), plus relabelling."""

    dataset_id: str
    bounds: dict
    wrap_from: float | None = None
    empty: bool = False
    extents: dict = field(default_factory=dict)


def _attach_bounds(values: DataFrame, reqs: list[AxisRequest]) -> DataFrame:
    lo_expr = F.lit(None).cast("double")
    hi_expr = F.lit(None).cast("double")
    desc_expr = F.lit(False)
    for r in reqs:
        is_axis = F.col("axis") == r.axis.name
        lo, hi = r.axis.bound(r.lower), r.axis.bound(r.upper)
        lo_expr = F.when(is_axis, F.lit(lo).cast("double")).otherwise(lo_expr)
        hi_expr = F.when(is_axis, F.lit(hi).cast("double")).otherwise(hi_expr)
        desc_expr = F.when(is_axis, F.lit(r.axis.descending)).otherwise(desc_expr)
    return values.withColumn("lo", lo_expr).withColumn("hi", hi_expr).withColumn(
        "descending", desc_expr
    )


def _longitude_plan(req: LongitudeRequest) -> tuple[str, float | None, float | None]:
    """('all' | 'plain' | 'wrap', lo, hi) in [-180, 180) terms (hi may exceed 180)."""
    lo, hi = req.lower, req.upper
    if lo is not None and hi is not None and hi - lo >= 360:
        return "all", None, None
    lo_n = longitude_lower_value(lo)
    hi_n = longitude_lower_value(hi)
    if lo_n is not None and hi_n is not None and hi_n < lo_n:
        return "wrap", lo_n, hi_n + 360.0
    return "plain", lo_n, hi_n


def _wrapped_longitude(values, axis, lon_lo, lon_hi, method, fallback, tie_inner):
    """Bounds of a request that crosses 180 degrees.

    The lower bound is snapped first on the stored axis; every longitude is
    then seen from it (start + ((lon - start) mod 360)) and the request
    [start, hi] is resolved on those relabelled values.
    """
    lon_vals = values.where(F.col("axis") == axis.name)
    lo = F.lit(float(np.float32(lon_lo)))
    v = F.col("v")
    if method == "outside":
        start = F.coalesce(F.max(F.when(v <= lo, v)), lo)
    elif method == "nearest":
        start = F.min_by(v, F.struct(F.abs(v - lo), -v))
    else:
        start = F.max(lo)
    first = lon_vals.groupBy("dataset_id").agg(start.cast("double").alias("start"))
    relabelled = lon_vals.join(first, "dataset_id").select(
        "dataset_id",
        "axis",
        relabel_longitude(F.col("v").cast("float"), F.col("start").cast("float"))
        .cast("double")
        .alias("v"),
        F.col("start").alias("lo"),
        F.lit(lon_hi).cast("double").alias("hi"),
        F.lit(False).alias("descending"),
    )
    second = snap(relabelled, method, fallback=fallback, tie_inner=tie_inner)
    return second.join(first, "dataset_id").select("dataset_id", "axis", "lo", "hi", "empty", "start")


def relabel_longitude(lon: Column, start: Column | float) -> Column:
    """Longitude seen from `start`: start + ((lon - start) mod 360), as a float."""
    start = F.lit(start) if not isinstance(start, Column) else start
    return F.when(lon < start, (lon.cast("double") + F.lit(360.0)).cast("float")).otherwise(
        lon
    )


def resolve(
    grid: DataFrame,
    requests: list[AxisRequest],
    method: str,
    longitude: LongitudeRequest | None = None,
    *,
    fallback: bool = True,
    tie_inner: bool = False,
) -> list[Resolved]:
    """Resolve every requested axis for every dataset of `grid`.

    Axes whose bounds are both absent are left out. The result holds one
    entry per dataset; only these small per-dataset bounds reach the driver.
    """
    check_method(method)
    reqs = [r for r in requests if r.lower is not None or r.upper is not None]
    lon_mode, lon_lo, lon_hi = ("all", None, None)
    if longitude is not None and (longitude.lower is not None or longitude.upper is not None):
        lon_mode, lon_lo, lon_hi = _longitude_plan(longitude)
    axes = [r.axis for r in reqs]
    if lon_mode != "all":
        axes.append(longitude.axis)
    datasets = grid.select("dataset_id").distinct()
    if not axes:
        return [Resolved(r["dataset_id"], {}) for r in datasets.collect()]
    values = axis_values(grid, axes).cache()
    try:
        parts = []
        plain_reqs = list(reqs)
        if lon_mode == "plain":
            plain_reqs.append(AxisRequest(longitude.axis, lon_lo, lon_hi))
        if plain_reqs:
            attached = _attach_bounds(
                values.where(F.col("axis").isin([r.axis.name for r in plain_reqs])),
                plain_reqs,
            )
            parts.append(
                snap(attached, method, fallback=fallback, tie_inner=tie_inner).withColumn(
                    "start", F.lit(None).cast("double")
                )
            )
        if lon_mode == "wrap":
            parts.append(_wrapped_longitude(values, longitude.axis, lon_lo, lon_hi, method, fallback, tie_inner))
        snapped = parts[0]
        for p in parts[1:]:
            snapped = snapped.unionByName(p)
        ext = values.groupBy("dataset_id", "axis").agg(
            F.min("v").alias("vmin"), F.max("v").alias("vmax")
        )
        rows = (
            datasets.join(snapped.join(ext, ["dataset_id", "axis"], "left"), "dataset_id", "left")
            .collect()
        )
    finally:
        values.unpersist()
    out: dict[str, Resolved] = {}
    for r in rows:
        res = out.setdefault(r["dataset_id"], Resolved(r["dataset_id"], {}))
        if r["axis"] is None:
            continue
        res.bounds[r["axis"]] = (r["lo"], r["hi"])
        res.extents[r["axis"]] = (r["vmin"], r["vmax"])
        if r["empty"]:
            res.empty = True
        if r["start"] is not None:
            res.wrap_from = r["start"]
    return list(out.values())


def _axis_condition(axis: Axis, lo, hi, wrap_from=None) -> Column:
    c = F.col(axis.column)
    conds = []
    if wrap_from is not None:
        # Relabelled longitudes: a superset range on the stored column that
        # Parquet can prune with, then the exact test on the relabelled value.
        rl = relabel_longitude(c, F.lit(wrap_from).cast("float"))
        pad = 1e-3
        coarse = c >= F.lit(lo - pad).cast("float")
        coarse = coarse | (c <= F.lit(hi - 360.0 + pad).cast("float"))
        exact = (rl >= F.lit(lo).cast("float")) & (rl <= F.lit(hi).cast("float"))
        return coarse & exact
    if lo is not None:
        lit = axis.stored_literal(lo)
        conds.append((c <= lit) if axis.negate else (c >= lit))
    if hi is not None:
        lit = axis.stored_literal(hi)
        conds.append((c >= lit) if axis.negate else (c <= lit))
    out = F.lit(True)
    for k in conds:
        out = out & k
    return out


def apply_resolved(
    grid: DataFrame,
    resolved: list[Resolved],
    axes: dict[str, Axis],
) -> DataFrame:
    """Cut `grid` with the resolved bounds; relabel wrapped longitudes.

    With few datasets the bounds become literal filters (pushed into the
    scan). With many, they are joined to the cube on dataset_id.
    """
    live = [r for r in resolved if not r.empty]
    if len(live) <= LITERAL_DATASET_LIMIT:
        cond = F.lit(False)
        for r in live:
            k = F.col("dataset_id") == F.lit(r.dataset_id)
            for name, (lo, hi) in r.bounds.items():
                wrap = r.wrap_from if axes[name].name == "longitude" else None
                k = k & _axis_condition(axes[name], lo, hi, wrap)
            cond = cond | k
        out = grid.where(cond)
        wrapped = [r for r in live if r.wrap_from is not None]
        if wrapped and "longitude" in axes:
            col = axes["longitude"].column
            lon = F.col(col)
            expr = lon
            for r in wrapped:
                expr = F.when(
                    F.col("dataset_id") == F.lit(r.dataset_id),
                    relabel_longitude(lon, F.lit(r.wrap_from).cast("float")),
                ).otherwise(expr)
            out = out.withColumn(col, expr)
        return out
    return _apply_by_join(grid, live, axes)


def _apply_by_join(grid: DataFrame, live: list[Resolved], axes: dict[str, Axis]) -> DataFrame:
    spark = grid.sparkSession
    names = sorted({n for r in live for n in r.bounds})
    rows = []
    for r in live:
        row = [r.dataset_id, r.wrap_from]
        for n in names:
            lo, hi = r.bounds.get(n, (None, None))
            row += [lo, hi]
        rows.append(tuple(row))
    schema = "dataset_id string, __start double, " + ", ".join(
        f"`__lo_{n}` double, `__hi_{n}` double" for n in names
    )
    bounds = spark.createDataFrame(rows, schema)
    joined = grid.join(bounds, "dataset_id")
    cond = F.lit(True)
    for n in names:
        a = axes[n]
        lo, hi = F.col(f"__lo_{n}"), F.col(f"__hi_{n}")
        if a.name == "longitude":
            v = F.when(
                F.col("__start").isNotNull(),
                relabel_longitude(F.col(a.column), F.col("__start").cast("float")),
            ).otherwise(F.col(a.column)).cast("double")
        else:
            v = a.value()
        if a.kind == "float":
            v, lo, hi = v.cast("float"), lo.cast("float"), hi.cast("float")
        cond = cond & (lo.isNull() | (v >= lo)) & (hi.isNull() | (v <= hi))
    out = joined.where(cond)
    if "longitude" in axes:
        col = axes["longitude"].column
        out = out.withColumn(
            col,
            F.when(
                F.col("__start").isNotNull(),
                relabel_longitude(F.col(col), F.col("__start").cast("float")),
            ).otherwise(F.col(col)),
        )
    return out.drop("__start", *[f"__lo_{n}" for n in names], *[f"__hi_{n}" for n in names])
