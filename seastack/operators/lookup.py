"""Snapping a table of points to the nearest grid values (an as-of join).

Each axis of each dataset becomes a set of half-open intervals, one per axis
value: [midpoint to the previous value, midpoint to the next value). A point
falls in exactly one interval, the one of its nearest value; an exact
midpoint goes to the larger value, and points beyond the extent go to the end
values. The interval table is axis-sized. To avoid comparing every point with
every interval, intervals are cut into fixed buckets of the axis range and
joined to points on (dataset, bucket) with the range test as a residual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024
# Interval tables up to this many rows are broadcast; beyond, they shuffle.
BROADCAST_ROWS = 5_000_000


def nearest_intervals(values: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """(dataset_id, axis, bucket, lo, hi, v) from distinct (dataset_id, axis, v)."""
    w = Window.partitionBy("dataset_id", "axis").orderBy("v")
    stats = values.groupBy("dataset_id", "axis").agg(
        F.min("v").alias("vmin"), F.max("v").alias("vmax")
    )
    iv = values.select(
        "dataset_id",
        "axis",
        "v",
        ((F.lag("v").over(w) + F.col("v")) / 2).alias("lo"),
        ((F.lead("v").over(w) + F.col("v")) / 2).alias("hi"),
    ).join(stats, ["dataset_id", "axis"])
    b_lo = F.when(F.col("lo").isNull(), F.lit(0)).otherwise(_bucket(F.col("lo"), buckets))
    b_hi = F.when(F.col("hi").isNull(), F.lit(buckets - 1)).otherwise(_bucket(F.col("hi"), buckets))
    return iv.select(
        "dataset_id",
        "axis",
        "v",
        "lo",
        "hi",
        "vmin",
        "vmax",
        F.explode(F.sequence(b_lo, b_hi)).alias("bucket"),
    )


def _bucket(x: Column, buckets: int) -> Column:
    span = F.col("vmax") - F.col("vmin")
    raw = F.when(span <= 0, F.lit(0)).otherwise(
        F.floor((x - F.col("vmin")) / span * F.lit(buckets))
    )
    return F.least(F.greatest(raw, F.lit(0)), F.lit(buckets - 1)).cast("int")


def snap_points(
    points: DataFrame,
    intervals: DataFrame,
    axis: str,
    value: Column,
    out: str,
    *,
    broadcast: bool = True,
) -> DataFrame:
    """Add column `out`: the axis value nearest to `value` for each point."""
    iv = intervals.where(F.col("axis") == axis).drop("axis")
    k = "".join(ch for ch in axis if ch.isalnum())
    x, b, lo, hi, ds, ib = (f"__{n}_{k}" for n in ("x", "b", "lo", "hi", "ds", "ib"))
    stats = iv.select(F.col("dataset_id").alias(ds), "vmin", "vmax").distinct()
    side = F.broadcast(stats) if broadcast else stats
    p = points.withColumn(x, value).join(side, F.col("dataset_id") == F.col(ds))
    p = p.withColumn(b, _bucket(F.col(x), BUCKETS)).drop("vmin", "vmax", ds)
    ivs = iv.select(
        F.col("dataset_id").alias(ds),
        F.col("bucket").alias(ib),
        F.col("lo").alias(lo),
        F.col("hi").alias(hi),
        F.col("v").alias(out),
    )
    ivs = F.broadcast(ivs) if broadcast else ivs
    cond = (
        (F.col("dataset_id") == F.col(ds))
        & (F.col(b) == F.col(ib))
        & (F.col(lo).isNull() | (F.col(x) >= F.col(lo)))
        & (F.col(hi).isNull() | (F.col(x) < F.col(hi)))
    )
    return p.join(ivs, cond).drop(ds, ib, x, b, lo, hi)
