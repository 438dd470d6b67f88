"""Reading the archive tables stored as Parquet under one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from seastack.session import scratch_folder, use_utc


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` (one Parquet file or folder) from `data_dir`."""
    use_utc(spark)
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate table that several steps read, and read it back.

    It goes to the session's checkpoint root, so a lost executor costs a read of the files.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
