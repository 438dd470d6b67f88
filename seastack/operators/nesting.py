"""Interpolating a coarse cube onto the grid of a finer one.

The mean of the 16 cells around a point, weighted along four axes, is built axis by axis from sums of
weight and of weight times value. Each axis first gets a small table of neighbours and weights, so
the cubes only ever meet it and each other on equal keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seastack.operators.grid import AXIS_COLUMNS, MEASURES, scan_grid

_AXES = AXIS_COLUMNS[1:]


def _number(axis: str) -> Column:
    return (F.unix_micros(axis) if axis == "time" else F.col(axis)).cast("double")


def nested_pairs(datasets: DataFrame, coarse_prefix: str, fine_prefix: str) -> DataFrame:
    """(fine, coarse) dataset ids: the first coarse one with the same third part of its id."""
    parts = datasets.select("dataset_id", F.get(F.split("dataset_id", "_"), F.lit(2)).alias("part"))
    coarse = parts.where(F.col("dataset_id").startswith(coarse_prefix)).groupBy("part").agg(F.min("dataset_id").alias("coarse"))
    fine = parts.where(F.col("dataset_id").startswith(fine_prefix)).withColumnRenamed("dataset_id", "fine")
    return fine.join(coarse, "part").select("fine", "coarse")


def axis_weights(targets: DataFrame, sources: DataFrame, around_globe: bool = False) -> DataFrame:
    """(fine, target, source, weight): the one or two source values that each target lies between.

    Both tables hold (fine, v), the distinct values of an axis. Beyond the ends the end value holds;
    around the globe, the first value follows the last.
    """
    targets, sources = targets.select("fine", "v", F.col("v").alias("target")), sources.select("fine", "v", F.col("v").alias("source"))
    if around_globe:
        west = sources.groupBy("fine").agg(F.min("v").alias("west"))
        targets = targets.join(west, "fine").withColumn("v", F.expr("v - 360D * floor((v - west) / 360D)")).drop("west")
        sources = sources.union(west.select("fine", F.col("west") + 360.0, "west"))
    known = F.when(F.col("source").isNotNull(), F.struct("v", "source"))
    order = Window.partitionBy("fine").orderBy("v")
    both = targets.withColumn("source", F.lit(None).cast("double")).unionByName(
        sources.withColumn("target", F.lit(None).cast("double"))
    )
    below = F.last(known, ignorenulls=True).over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    above = F.first(known, ignorenulls=True).over(order.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    between = both.select("fine", "target", "v", below.alias("a"), above.alias("b")).where("target is not null")
    share = F.coalesce(F.expr("(v - a.v) / nullif(b.v - a.v, 0)"), F.when(F.col("a").isNull(), 1.0).otherwise(0.0))
    ends = F.array(
        F.struct(F.col("a.source").alias("source"), (1 - share).alias("weight")),
        F.struct(F.col("b.source").alias("source"), share.alias("weight")),
    )
    return between.select("fine", "target", F.inline(ends)).where("weight > 0")


def nest(grid: DataFrame, coarse_prefix: str, fine_prefix: str, measures: list[str] = MEASURES) -> DataFrame:
    """The cells of each fine cube with the measures of its coarse cube, interpolated along all four axes.

    Missing coarse cells take no part; a cell whose neighbours are all missing gets null. Fine cubes
    without a coarse one give no rows.
    """
    pairs = nested_pairs(grid.select("dataset_id").distinct(), coarse_prefix, fine_prefix)
    fine_cells = grid.where(F.col("dataset_id").startswith(fine_prefix)).select(*AXIS_COLUMNS)
    coarse_cells = grid.where(F.col("dataset_id").startswith(coarse_prefix))

    def axis(cells: DataFrame, name: str, role: str) -> DataFrame:
        values = cells.select(F.col("dataset_id").alias(role), _number(name).alias("v")).distinct()
        return values.join(pairs, role).select("fine", "v")

    rows = scan_grid(coarse_cells, measures).join(pairs.withColumnRenamed("coarse", "dataset_id"), "dataset_id").select(
        "fine", *[_number(a).alias(a) for a in _AXES],
        *[F.col(m).cast("double").alias(f"{m}_sum") for m in measures],
        *[F.when(F.col(m).isNotNull(), 1.0).alias(f"{m}_weight") for m in measures],
    )
    sums = [f"{m}_{part}" for m in measures for part in ("sum", "weight")]
    # the fine positions first, while the cube still has its few coarse levels and times
    for step in (["longitude", "latitude"], ["elevation", "time"]):
        weight = F.lit(1.0)
        for name in step:
            weights = axis_weights(axis(fine_cells, name, "fine"), axis(coarse_cells, name, "coarse"), name == "longitude")
            here = weights.select("fine", F.col("source").alias(name), F.col("target").alias(f"to_{name}"), F.col("weight").alias(f"by_{name}"))
            rows = rows.join(here, ["fine", name]).drop(name).withColumnRenamed(f"to_{name}", name)
            weight = weight * F.col(f"by_{name}")
        rows = rows.groupBy("fine", *_AXES).agg(*[F.sum(F.col(s) * weight).alias(s) for s in sums])
    values = rows.select(
        F.col("fine").alias("dataset_id"), *[F.col(a).alias(f"at_{a}") for a in _AXES],
        *[(F.col(f"{m}_sum") / F.col(f"{m}_weight")).alias(m) for m in measures],
    )
    cells = fine_cells.join(pairs.select(F.col("fine").alias("dataset_id")), "dataset_id", "left_semi")
    for name in _AXES:
        cells = cells.withColumn(f"at_{name}", _number(name))
    return cells.join(values, ["dataset_id", *[f"at_{a}" for a in _AXES]], "left").select(*AXIS_COLUMNS, *measures)
