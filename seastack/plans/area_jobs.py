"""Jobs over the gridded cubes and the areas of `sea_areas`, whose borders belong to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seastack.operators.areas import area_means, clip_to_areas
from seastack.operators.grid import decode_missing
from seastack.tables import read_table

MEASURES = ["thetao", "so", "uo", "vo"]


def clip_polygon_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cells of every cube that lie in a sea area or on its border, as stored."""
    return clip_to_areas(read_table(spark, data_dir, "grid_cells"), read_table(spark, data_dir, "sea_areas"))


def region_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature, salinity and currents in each sea area, per cube, time and depth."""
    cells = read_table(spark, data_dir, "grid_cells")
    decoded = cells.withColumns({m: decode_missing(cells[m]) for m in MEASURES})
    return area_means(decoded, read_table(spark, data_dir, "sea_areas"), MEASURES)
