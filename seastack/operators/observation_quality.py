"""Automatic tests of the observation feed: impossible values, spikes and impossible movements.

Whole rows are shuffled once, by platform and time. Repeated deliveries and profiles meet there, so a
platform that holds a large share of the rows is still spread over its times. The platforms' positions
are a small table of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seastack.functions.vectors import EARTH_RADIUS_M
from seastack.operators.observations import platform_id, scan
from seastack.tables import stored

#: Lowest and highest possible value of each variable.
POSSIBLE = {"TEMP": (-2.5, 40.0), "PSAL": (2.0, 41.0), "DOX1": (-5.0, 600.0), "CPHL": (-0.1, 100.0)}
#: How far a value may stand out from both neighbours in depth.
SPIKE_ABOVE = {"TEMP": 6.0, "PSAL": 0.9}
#: Fastest possible platform, in m/s.
FASTEST = 3.0


def _by_variable(limits: dict[str, float]) -> Column:
    """The limit of the row's variable, null for other variables."""
    return F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])[F.col("variable")]


def great_circle(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in metres between two positions in degrees."""
    half = F.pow(F.sin(F.radians(lat2 - lat1) / 2), F.lit(2)) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(F.radians(lon2 - lon1) / 2), F.lit(2)
    )
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def impossible_moves(observations: DataFrame) -> DataFrame:
    """(platform_id, time) that a platform could only have reached too fast from its time before.

    A time's position is that of its first delivery. Each day finds its predecessor among the days'
    last positions, so no task orders all times of a platform.
    """
    fixes = stored(
        observations.groupBy("platform_id", "time").agg(F.min_by(F.struct("latitude", "longitude"), "seq").alias("here"))
        .select("platform_id", "time", F.struct("time", "here.latitude", "here.longitude").alias("fix"))
        .withColumn("day", F.to_date("time")),
        "positions",
    )
    days = fixes.groupBy("platform_id", "day").agg(F.max("fix").alias("last"))
    before = days.select(
        "platform_id", "day", F.lag("last").over(Window.partitionBy("platform_id").orderBy("day")).alias("day_before")
    )
    within = Window.partitionBy("platform_id", "day").orderBy("time")
    previous = F.coalesce(F.lag("fix").over(within), F.col("day_before"))
    moves = fixes.join(before, ["platform_id", "day"]).withColumn("previous", previous)
    seconds = (F.unix_micros("fix.time") - F.unix_micros("previous.time")) / 1e6
    metres = great_circle(F.col("previous.latitude"), F.col("previous.longitude"), F.col("fix.latitude"), F.col("fix.longitude"))
    return moves.where(metres / seconds > FASTEST).select("platform_id", "time")


def quality_tests(observations: DataFrame) -> DataFrame:
    """Every observation once, with the names of the tests it fails in `failed`, in alphabetical order.

    Null values can only fail the test of speed. `time` becomes an instant.
    """
    once = (
        scan(observations).withColumn("platform_id", platform_id(F.col("entity_id")))
        .repartition("platform_id", "time").dropDuplicates(["platform_id", "time", "seq"])
    )
    lowest, highest = (_by_variable({name: limits[i] for name, limits in POSSIBLE.items()}) for i in (0, 1))
    value = F.col("value")
    out_of_range = F.coalesce(F.isnan(value) | (value < lowest) | (value > highest), F.lit(False))
    usable = value.isNotNull() & F.col("elevation").isNotNull() & ~F.col("out_of_range")
    profile = Window.partitionBy("platform_id", "time", "variable", "usable").orderBy(F.desc("elevation"), "seq")
    a, b = F.lag("value").over(profile), F.lead("value").over(profile)
    stands_out = F.round(F.abs(value - (a + b) / 2) - F.abs((a - b) / 2), 6)
    tested = (
        once.withColumn("out_of_range", out_of_range).withColumn("usable", usable)
        .withColumn("spike", F.coalesce(F.col("usable") & (stands_out > _by_variable(SPIKE_ABOVE)), F.lit(False)))
    )
    fast = impossible_moves(once).withColumn("fast", F.lit(True))
    reasons = F.array(F.when(F.col("out_of_range"), "range"), F.when(F.col("fast"), "speed"), F.when(F.col("spike"), "spike"))
    return tested.join(fast, ["platform_id", "time"], "left").select(
        *observations.columns, "platform_id", F.array_compact(reasons).alias("failed")
    )
