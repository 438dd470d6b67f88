"""Jobs that publish the observation feed: running statistics, platform files and monthly Parquet.

Each function takes a session and the folder holding the tables and returns what it wrote. Without
an output folder, files go under a new folder in the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastack.operators import observations as O
from seastack.operators.observation_quality import quality_tests
from seastack.plans.observation_jobs import PRODUCT_DOI
from seastack.session import scratch_folder, use_utc
from seastack.sinks.observation_parquet import publish, published_rows
from seastack.sinks.platform_netcdf import write_platform_netcdf
from seastack.streaming.statistics import current_statistics, update_statistics
from seastack.tables import read_table


def observation_stream_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Daily statistics per platform and variable, brought up to date with the feed.

    A later call with the same `work_dir` counts only what arrived since.
    """
    use_utc(spark)
    work = work_dir or scratch_folder(spark, "observation-statistics")
    update_statistics(spark, f"{data_dir}/observations*.parquet", work)
    return current_statistics(spark, work)


def sink_platform_netcdf(spark: SparkSession, data_dir: str, output_dir: str | None = None, **target) -> DataFrame:
    """The dense profiles of each platform as a NetCDF file of its own."""
    profiles = O.profile_rows(read_table(spark, data_dir, "observations"))
    summary = None
    if not target.get("dry_run"):  # it needs no attributes, and must not write the tables they come from
        summary = O.platform_summary(profiles, read_table(spark, data_dir, "platforms"), PRODUCT_DOI)
    folder = output_dir or scratch_folder(spark, "platforms")
    return write_platform_netcdf(O.dense_profiles(profiles), summary, folder, **target)


def publish_observations_job(spark: SparkSession, data_dir: str, output_dir: str | None = None, **target) -> DataFrame:
    """The whole feed as Parquet by dataset, variable and month, each observation once."""
    observations, platforms = (read_table(spark, data_dir, t) for t in ("observations", "platforms"))
    folder = output_dir or scratch_folder(spark, "published")
    return publish(published_rows(observations, platforms, PRODUCT_DOI), folder, **target)


def observation_quality_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Set the observations that fail a quality test apart, with their reasons.

    The folder gets two tables, `result=clean` and `result=quarantine`, which hold every observation
    once. Returns the failing ones.
    """
    tested = quality_tests(read_table(spark, data_dir, "observations"))
    result = F.when(F.size("failed") > 0, "quarantine").otherwise("clean")
    folder = output_dir or scratch_folder(spark, "quality")
    tested.withColumn("result", result).write.partitionBy("result").parquet(folder)
    return spark.read.schema(tested.schema.add("result", "string")).parquet(folder).where("result = 'quarantine'").select(
        "seq", "dataset_id", "platform_id", "variable", "time", "value", "failed"
    )


# The results in plain SQL over the tables; tests compare each job with its statement.

OBSERVATION_STREAM_SQL = """
WITH o AS (
  SELECT DISTINCT seq, split_part(entity_id, '___', 1) AS platform_id, variable, value,
         make_timestamp(CAST(round(time * 1000000) AS BIGINT)) AS time
  FROM observations WHERE value_qc IN (1, 2) AND value <> 99999 AND NOT isnan(value))
SELECT platform_id, variable, CAST(time AS DATE) AS day, count(*) AS observations,
       min(value) AS value_min, max(value) AS value_max, round(avg(value), 9) AS value_mean, max(time) AS last_time
FROM o GROUP BY ALL
"""

PUBLISH_OBSERVATIONS_SQL = """
WITH o AS (
  SELECT DISTINCT seq, dataset_id, variable, split_part(entity_id, '___', 1) AS platform_id, value,
         make_timestamp(CAST(round(time * 1000000) AS BIGINT)) AS time
  FROM observations)
SELECT dataset_id, variable, CAST(date_trunc('month', time) AS DATE) AS month, count(*) AS observations,
       count(DISTINCT platform_id) AS platforms, count(*) - count(value) AS missing_values,
       min(time) AS first_time, max(time) AS last_time
FROM o GROUP BY ALL
"""

OBSERVATION_QUALITY_SQL = """
WITH o AS (
  SELECT DISTINCT seq, dataset_id, split_part(entity_id, '___', 1) AS platform_id, variable,
    make_timestamp(CAST(round(time * 1000000) AS BIGINT)) AS time, value, elevation, latitude, longitude
  FROM observations),
ranged AS (
  SELECT *, coalesce(isnan(value) OR CASE variable
    WHEN 'TEMP' THEN value NOT BETWEEN -2.5 AND 40 WHEN 'PSAL' THEN value NOT BETWEEN 2 AND 41
    WHEN 'DOX1' THEN value NOT BETWEEN -5 AND 600 WHEN 'CPHL' THEN value NOT BETWEEN -0.1 AND 100 END, false) AS bad
  FROM o),
fixes AS (
  SELECT platform_id, time, radians(arg_min(latitude, seq)) AS y, radians(arg_min(longitude, seq)) AS x FROM o GROUP BY ALL),
moves AS (
  SELECT *, lag(time) OVER w AS time0, lag(y) OVER w AS y0, lag(x) OVER w AS x0
  FROM fixes WINDOW w AS (PARTITION BY platform_id ORDER BY time)),
fast AS (
  SELECT platform_id, time FROM moves
  WHERE 2 * 6378273.0 * asin(sqrt(least(1, pow(sin((y - y0) / 2), 2) + cos(y) * cos(y0) * pow(sin((x - x0) / 2), 2))))
    > 3 * (epoch_us(time) - epoch_us(time0)) / 1e6),
profile AS (
  SELECT seq, variable, value AS v, lag(value) OVER w AS a, lead(value) OVER w AS b
  FROM ranged WHERE variable IN ('TEMP', 'PSAL') AND value IS NOT NULL AND elevation IS NOT NULL AND NOT bad
  WINDOW w AS (PARTITION BY platform_id, time, variable ORDER BY -elevation, seq)),
spikes AS (
  SELECT seq FROM profile WHERE round(abs(v - (a + b) / 2) - abs((a - b) / 2), 6) > CASE variable WHEN 'TEMP' THEN 6 ELSE 0.9 END),
tested AS (
  SELECT r.*, list_filter([CASE WHEN bad THEN 'range' END, CASE WHEN f.time IS NOT NULL THEN 'speed' END,
    CASE WHEN s.seq IS NOT NULL THEN 'spike' END], lambda t: t IS NOT NULL) AS failed
  FROM ranged r LEFT JOIN fast f ON f.platform_id = r.platform_id AND f.time = r.time LEFT JOIN spikes s ON s.seq = r.seq)
SELECT seq, dataset_id, platform_id, variable, time, value, failed FROM tested WHERE len(failed) > 0
"""
