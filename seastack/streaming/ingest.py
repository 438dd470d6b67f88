"""Incremental handling of newly listed files with Structured Streaming.

Listing entries arrive as Parquet files in a folder. Each run reads the
entries that arrived since the last one (the file source keeps its own log
in the checkpoint), keeps those whose filename matches a glob, drops any
filename already handled in an earlier batch or run (the deduplication
state lives in the checkpoint too), and appends the new files to a Parquet
table. `Trigger.AvailableNow` drains what is there and stops, so repeated
runs, or a run restarted after a failure, handle each file exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seastack.functions.paths import glob_to_regex

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("filename", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("last_modified_datetime", T.TimestampType()),
        T.StructField("etag", T.StringType()),
    ]
)


def new_files(entries: DataFrame, glob: str) -> DataFrame:
    """Matching entries, each filename once across the whole stream."""
    return (
        entries.where(F.col("filename").rlike(glob_to_regex(glob)))
        .dropDuplicates(["filename"])
        .select("filename", "size", "last_modified_datetime")
    )


def ingest_once(
    spark: SparkSession,
    listing_path: str,
    output_path: str,
    checkpoint_path: str,
    glob: str = "*.nc",
    max_files_per_batch: int | None = None,
) -> None:
    """Handle every listing entry that has arrived and not been handled yet.

    `listing_path` is watched for new Parquet files of listing entries. It may
    be a folder or a pattern that matches files, folders of part files, or both.
    """
    reader = spark.readStream.schema(LISTING_SCHEMA)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    entries = reader.parquet(listing_path)
    query = (
        new_files(entries, glob)
        .writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def handled_files(spark: SparkSession, output_path: str) -> DataFrame:
    """Everything handled so far, read through the sink's commit log."""
    return spark.read.schema(
        T.StructType(LISTING_SCHEMA.fields[:3])
    ).parquet(output_path)
