"""Ocean indicators over whole cubes: ice extent, heat content and the error against measurements.

Each works on one row per cell and aggregates where the rows are, so that only partial sums or the
levels of a column meet in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seastack.functions.vectors import polar_latitude
from seastack.operators.grid import decode_missing
from seastack.operators.observations import scan

#: Ice fraction from which a cell counts as ice.
ICE_FROM = 0.15
#: Density (kg/m3) and specific heat (J/(kg K)) of sea water.
DENSITY, SPECIFIC_HEAT = 1030.0, 3980.0
#: Flags of good and probably good measurements.
GOOD_FLAGS = [1, 2]
#: Value that platforms send for a missing measurement.
NO_VALUE = 99999.0


def sea_ice_extent(cells: DataFrame) -> DataFrame:
    """Number, true area and ice-covered area (km2) of the ice cells per dataset and time.

    Cells are squares on the projection plane, as wide as the smallest gap between the dataset's x
    values; the plane stretches them by k in each direction. Times without ice give 0. A dataset with
    a single x value has no known width, so its areas are null where there is ice.
    """
    width = (
        cells.select("dataset_id", "x").distinct()
        .withColumn("gap", F.col("x") - F.lag("x").over(Window.partitionBy("dataset_id").orderBy("x")))
        .groupBy("dataset_id").agg(F.min("gap").alias("width"))
    )
    fraction = F.col("siconc").cast("double")
    ice = F.coalesce(~F.isnan("siconc") & (F.col("siconc") >= ICE_FROM), F.lit(False))
    k = 2.0 / (1.0 + F.sin(F.radians(polar_latitude(F.col("x"), F.col("y")))))
    unit = 1.0 / (k * k)
    sums = cells.groupBy("dataset_id", "time").agg(
        F.count_if(ice).alias("ice_cells"), F.sum(F.when(ice, unit)).alias("extent"), F.sum(F.when(ice, unit * fraction)).alias("area")
    )

    def square_km(total: str) -> Column:
        return F.when(F.col("ice_cells") == 0, F.lit(0.0)).otherwise(F.col(total) * F.col("width") * F.col("width") / 1e6)

    return sums.join(width, "dataset_id").select(
        "dataset_id", "time", "ice_cells", square_km("extent").alias("extent_km2"), square_km("area").alias("area_km2")
    )


def heat_content(grid: DataFrame, down_to: float = 700.0) -> DataFrame:
    """Heat (J/m2) between the surface and `down_to` metres for each column of water.

    Temperature runs linearly between the levels that have one and is constant above the first.
    Columns without any temperature give no row.
    """
    column = ["dataset_id", "time", "latitude", "longitude"]
    levels = grid.select(
        *column, (-F.col("elevation").cast("double")).alias("depth"), decode_missing(F.col("thetao")).cast("double").alias("t")
    ).where(F.col("t").isNotNull())
    above = Window.partitionBy(*column).orderBy("depth")
    pairs = levels.withColumns({"depth0": F.lag("depth").over(above), "t0": F.lag("t").over(above)})

    def within(depth: Column) -> Column:
        return F.least(F.greatest(depth, F.lit(0.0)), F.lit(down_to))

    top, bottom = within(F.col("depth0")), within(F.col("depth"))
    slope = F.expr("(t - t0) / nullif(depth - depth0, 0)")
    middle = F.col("t0") + slope * ((top + bottom) / 2 - F.col("depth0"))
    layer = F.when(F.col("depth0").isNull(), F.col("t") * bottom).when(bottom > top, middle * (bottom - top)).otherwise(0.0)
    return pairs.groupBy(*column).agg(
        within(F.max("depth")).alias("reached_depth"), (F.sum(layer) * (DENSITY * SPECIFIC_HEAT)).alias("heat_content")
    )


def _bins(depth: Column) -> dict[str, Column]:
    """Month and box of 5 by 5 degrees and 100 metres."""
    longitude = F.col("longitude").cast("double")
    mapped = longitude - 360.0 * F.floor((longitude + 180.0) / 360.0)
    return {
        "month": F.trunc("time", "month"),
        "row": F.floor(F.col("latitude").cast("double") / 5),
        "column": F.floor(mapped / 5),
        "layer": F.floor(depth / 100),
    }


def compare_with_observations(grid: DataFrame, observations: DataFrame) -> DataFrame:
    """Bias and error of each cube's temperature and salinity per month, over the boxes that both fill.

    Only good measurements count, each once however often it was delivered.
    """
    depth = -F.col("elevation").cast("double")
    box = list(_bins(depth))
    value = F.col("value")
    usable = F.col("value_qc").isin(GOOD_FLAGS) & value.isNotNull() & ~F.isnan(value) & (value != NO_VALUE)
    measured = (
        scan(observations, ["TEMP", "PSAL"]).where(usable & F.col("elevation").isNotNull())
        .select("seq", "variable", "value", *[c.alias(n) for n, c in _bins(depth).items()])
        .dropDuplicates(["seq"])
        .groupBy("variable", *box).agg(F.avg("value").alias("measured"))
    )
    means = grid.select("dataset_id", "thetao", "so", *[c.alias(n) for n, c in _bins(depth).items()]).groupBy("dataset_id", *box).agg(
        F.avg(decode_missing(F.col("thetao")).cast("double")).alias("TEMP"), F.avg(decode_missing(F.col("so")).cast("double")).alias("PSAL")
    )
    modelled = means.unpivot(["dataset_id", *box], ["TEMP", "PSAL"], "variable", "modelled").where("modelled is not null")
    bias = F.avg("difference")
    return (
        modelled.join(measured, ["variable", *box])
        .withColumn("difference", F.col("modelled") - F.col("measured"))
        .groupBy("dataset_id", "variable", "month")
        .agg(
            F.count("*").alias("bins"), bias.alias("bias"),
            F.greatest(F.sqrt(F.avg(F.col("difference") * F.col("difference"))), F.abs(bias)).alias("rmse"),
        )
    )
