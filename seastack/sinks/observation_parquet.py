"""Publishing observations as Parquet in folders by dataset, variable and month."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from seastack.functions.times import epoch_seconds_to_instant
from seastack.operators.observations import normalise
from seastack.sinks.naming import free_target

FOLDERS = ["dataset_id", "variable", "month"]


def published_rows(observations: DataFrame, platforms: DataFrame, product_doi: str) -> DataFrame:
    """Every observation once, in the 14 output columns, with the dataset and month of its folder."""
    once = observations.dropDuplicates(["seq"])
    month = F.trunc(epoch_seconds_to_instant(F.col("time")), "month").alias("month")
    return normalise(once.select("*", month), platforms, product_doi, keep=("dataset_id", "month"))


def contents(rows: DataFrame) -> DataFrame:
    """What each folder holds: (dataset_id, variable, month) with counts and the first and last time."""
    time = F.to_timestamp("time")
    return rows.groupBy(*FOLDERS).agg(
        F.count("*").alias("observations"),
        F.countDistinct("platform_id").alias("platforms"),
        F.count_if(F.col("value").isNull()).alias("missing_values"),
        F.min(time).alias("first_time"),
        F.max(time).alias("last_time"),
    )


def publish(
    rows: DataFrame, output_dir: str, overwrite: bool = False, skip_existing: bool = False, dry_run: bool = False
) -> DataFrame:
    """Write the rows to a staging folder, check them, and publish them; returns what was written.

    An existing target gets the lowest free '_(n)' name, unless it is to be skipped, which returns
    no rows, or overwritten, which replaces the folders of the months that the rows hold. Without
    rows nothing is written. A dry run writes nothing and reports what would be written.
    """
    spark = rows.sparkSession
    if dry_run:
        return contents(rows)
    parent, name = posixpath.split(output_dir)
    target = free_target(spark, parent, name, overwrite, skip_existing)
    if target is None or rows.isEmpty():
        return contents(rows.limit(0))
    staging = posixpath.join(parent, f".{name}-{uuid.uuid4().hex}")
    sent = Observation()
    # the rebalance splits large months over tasks and joins small ones
    balanced = rows.observe(sent, F.count(F.lit(1)).alias("rows")).hint("rebalance", *FOLDERS)
    balanced.write.partitionBy(*FOLDERS).parquet(staging)
    schema = rows.select(*[c for c in rows.columns if c not in FOLDERS], *FOLDERS).schema
    staged = spark.read.schema(schema).parquet(staging)
    found = staged.count()
    if found != sent.get["rows"]:
        raise RuntimeError(f"{staging} holds {found} rows instead of {sent.get['rows']}")
    if target == output_dir and overwrite:
        (
            staged.hint("rebalance", *FOLDERS).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy(*FOLDERS).parquet(target)
        )
        return contents(staged)
    jvm = spark.sparkContext._jvm
    source, goal = (jvm.org.apache.hadoop.fs.Path(p) for p in (staging, target))
    if not source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(source, goal):
        raise RuntimeError(f"{staging} could not be renamed to {target}")
    return contents(spark.read.schema(schema).parquet(target))
