"""CSV output of grid cells: a header row, axes before variables.

Missing measures are written as empty fields and read back as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AXES_FIRST = ["time", "elevation", "depth", "latitude", "longitude", "y", "x"]


def csv_columns(df: DataFrame) -> list[str]:
    axes = [c for c in AXES_FIRST if c in df.columns]
    rest = [c for c in df.columns if c not in axes and c != "dataset_id"]
    return axes + rest


def write_grid_csv(cells: DataFrame, output_dir: str) -> str:
    """One CSV output per dataset under `output_dir` (dataset_id=<id>/part-*.csv)."""
    cols = csv_columns(cells)
    (
        cells.select("dataset_id", *cols)
        .write.mode("overwrite")
        .option("header", True)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .partitionBy("dataset_id")
        .csv(output_dir)
    )
    return output_dir


def read_grid_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back cells written by `write_grid_csv`, with the cube's types."""
    fields = [f for f in schema.fields if f.name != "dataset_id"]
    body = T.StructType(fields + [T.StructField("dataset_id", T.StringType())])
    df = (
        spark.read.option("header", True)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("enforceSchema", False)
        .schema(body)
        .csv(path)
    )
    return df.select("dataset_id", *[F.col(f.name) for f in fields])
