"""Daily observation statistics that a stream of deliveries keeps up to date.

Each run reads the deliveries that arrived since the last one and stops when none is left. The
checkpoint remembers which observations were counted and the running statistics of every day, so
a repeated delivery changes nothing and a late one corrects its own day, however old. A run
writes the days it changed as one numbered revision. A run stopped halfway writes the same revision
again, and readers take the newest revision of each day.

An observation is never forgotten: deliveries may repeat after any time. That state grows with the
feed, so it is kept in RocksDB on disk instead of in the memory of the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastack.functions.times import epoch_seconds_to_instant
from seastack.operators.observations import platform_id

#: Quality flags "good" and "probably good".
GOOD_FLAGS = (1, 2)
#: Value that stands for a missing measurement.
NO_VALUE = 99999.0

KEY = ["platform_id", "variable", "day"]
OBSERVATION_SCHEMA = (
    "seq bigint, dataset_id string, entity_id string, entity_type string, variable string, time double, "
    "longitude double, latitude double, elevation double, pressure double, is_approx_elevation boolean, "
    "value double, value_qc bigint"
)
REVISION_SCHEMA = (
    "platform_id string, variable string, day date, observations bigint, value_min double, value_max double, "
    "value_sum double, last_time timestamp, revision bigint"
)
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def counted_observations(deliveries: DataFrame) -> DataFrame:
    """Good observations with a value, each once: rows alike in seq are one observation."""
    value = F.col("value")
    time = epoch_seconds_to_instant(F.col("time"))
    return (
        deliveries.where(F.col("value_qc").isin(*GOOD_FLAGS) & ~F.isnan(value) & (value != NO_VALUE))
        .dropDuplicates(["seq"])
        .select(platform_id(F.col("entity_id")).alias("platform_id"), "variable", time.alias("time"), "value")
    )


def daily_statistics(observations: DataFrame) -> DataFrame:
    """Number, extremes, sum and latest time of the values of each platform, variable and day."""
    return observations.groupBy("platform_id", "variable", F.to_date("time").alias("day")).agg(
        F.count("*").alias("observations"),
        F.min("value").alias("value_min"),
        F.max("value").alias("value_max"),
        F.sum("value").alias("value_sum"),
        F.max("time").alias("last_time"),
    )


def update_statistics(
    spark: SparkSession, deliveries: str, work_dir: str, max_files_per_batch: int | None = None
) -> None:
    """Count every delivery that arrived since the last run with this `work_dir`, then stop.

    `deliveries` is a folder of Parquet files, or a pattern of files and folders.
    """
    reader = spark.readStream.schema(OBSERVATION_SCHEMA)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)

    def write_revision(days: DataFrame, revision: int) -> None:
        days.write.mode("overwrite").parquet(f"{work_dir}/revisions/revision={revision}")

    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = (
            daily_statistics(counted_observations(reader.parquet(deliveries)))
            .writeStream.outputMode("update")
            .foreachBatch(write_revision)
            .option("checkpointLocation", f"{work_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()


def current_statistics(spark: SparkSession, work_dir: str) -> DataFrame:
    """The newest statistics of every day, with the mean rounded to nine decimals."""
    revisions = spark.read.schema(REVISION_SCHEMA).parquet(f"{work_dir}/revisions")
    values = [c for c in revisions.columns if c not in (*KEY, "revision")]
    newest = revisions.groupBy(*KEY).agg(F.max_by(F.struct(*values), "revision").alias("newest")).select(*KEY, "newest.*")
    return newest.select(
        *KEY, "observations", "value_min", "value_max",
        F.round(F.col("value_sum") / F.col("observations"), 9).alias("value_mean"), "last_time",
    )
