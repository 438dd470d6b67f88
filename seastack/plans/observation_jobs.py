"""Jobs over the point observations (`observations`, `platforms`).

Each function takes a session and the folder holding the tables and returns
a DataFrame; request parameters default to a representative request.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastack.functions import labels as L
from seastack.functions.times import parse_request_time
from seastack.operators import observations as O
from seastack.plans.catalogue_jobs import REQUEST_TIMES_CTE
from seastack.tables import read_table

log = logging.getLogger(__name__)

PRODUCT_DOI = "10.99999/ins-nrt"


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def _platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "platforms")


def _epoch(text: str) -> float:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).timestamp()


def scan_observations(spark: SparkSession, data_dir: str, variables=None) -> DataFrame:
    """Raw observations, time as a UTC instant; all variables by default."""
    return O.scan(_obs(spark, data_dir), variables)


def normalize_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row in the 14-column output form, elevation as vertical axis."""
    return O.normalise(
        _obs(spark, data_dir), _platforms(spark, data_dir), PRODUCT_DOI, "elevation"
    )


def enrich_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Institution, DOI and EDMO code of each observation's platform."""
    return O.enrich(_obs(spark, data_dir), _platforms(spark, data_dir)).select(
        "seq", "entity_id", "institution", "doi", "institution_edmo_code"
    )


def resolve_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platform entities matched by each request's platform ids.

    Requests none of whose ids match are errors: their number is logged, and
    unknown_platform_requests lists them all.
    """
    failed = unknown_platform_requests(spark, data_dir).count()
    if failed:
        log.error("%d requests have no known platform id", failed)
    return O.resolve_platforms(read_table(spark, data_dir, "subset_requests"), _platforms(spark, data_dir))


def unknown_platform_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """(request_id, platform_ids) of every request that names platforms but matches none."""
    requests = read_table(spark, data_dir, "subset_requests")
    matched = O.resolve_platforms(requests, _platforms(spark, data_dir)).select("request_id").distinct()
    named = requests.where(F.size(F.coalesce(F.col("platform_ids"), F.array())) > 0)
    return named.select("request_id", "platform_ids").join(matched, "request_id", "left_anti")


def depth_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level of each distinct depth per platform and time, by depth and by elevation."""
    return O.depth_levels(O.profile_rows(_obs(spark, data_dir)))


def pivot_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Along-track observations as one row per platform and time."""
    return O.pivot_tracks(_obs(spark, data_dir))


def platform_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage, extents, last position and metadata of each profiling platform."""
    return O.platform_summary(
        O.profile_rows(_obs(spark, data_dir)), _platforms(spark, data_dir), PRODUCT_DOI
    )


def write_platform_tables(profiles: DataFrame, summary: DataFrame, output_dir: str) -> None:
    """One folder per platform holding its dense table, plus a summary table.

    Each task writes its own slice of every platform it holds, so a platform
    with a large share of the rows is written by many tasks rather than one.
    Columns that are all null for a platform are dropped when it is read.
    """
    profiles.write.mode("overwrite").partitionBy("platform_id").parquet(
        f"{output_dir}/profiles"
    )
    summary.write.mode("overwrite").parquet(f"{output_dir}/summary")


def platform_profiles_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dense time by depth-level table of every profiling platform."""
    profiles = O.profile_rows(_obs(spark, data_dir))
    dense = O.dense_profiles(profiles)
    if output_dir:
        summary = O.platform_summary(profiles, _platforms(spark, data_dir), PRODUCT_DOI)
        write_platform_tables(dense, summary, output_dir)
    return dense


def read_platform_table(spark: SparkSession, output_dir: str, platform: str) -> DataFrame:
    """One platform's dense table without the columns that are all null for it."""
    df = spark.read.parquet(f"{output_dir}/profiles").where(F.col("platform_id") == platform)
    counts = df.agg(*[F.count(c).alias(c) for c in df.columns]).first().asDict()
    return df.select(*[c for c in df.columns if counts[c] > 0])


# -- subset ----------------------------------------------------------------

OBSERVATION_BOX = dict(
    dataset_id=O.PROFILES_DATASET,
    min_lon=-60.0,
    max_lon=30.0,
    min_lat=0.0,
    max_lat=60.0,
    min_depth=0.0,
    max_depth=200.0,
    start_seconds=_epoch("2023-06-01T00:00:00Z"),
    end_seconds=_epoch("2024-06-01T00:00:00Z"),
    variables=["TEMP", "PSAL"],
)


def subset_observations_of(
    observations: DataFrame, platforms: DataFrame, box: dict, product_doi: str = PRODUCT_DOI
) -> DataFrame:
    """Rows inside `box`, normalised to the 14 output columns and ordered.

    Rows are ordered by variable, platform, type and then the instant (not
    its text, where a fraction would sort after 'Z').
    """
    kept = O.in_box(observations, **box)
    return (
        O.normalise(kept, platforms, product_doi, "depth", with_instant=True)
        .orderBy("variable", "platform_id", "platform_type", "__instant")
        .drop("__instant")
    )


def write_observation_csv(rows: DataFrame, output_dir: str) -> bool:
    """Write ordered rows as CSV with a header; an empty result writes nothing.

    Returns whether anything was written. Part files keep the global order.
    """
    if rows.isEmpty():
        return False
    rows.write.mode("overwrite").option("header", True).csv(output_dir)
    return True


def subset_observations_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profiles in a North-Atlantic box, upper 200 m, one year, TEMP and PSAL."""
    rows = subset_observations_of(
        _obs(spark, data_dir), _platforms(spark, data_dir), OBSERVATION_BOX
    )
    if output_dir:
        write_observation_csv(rows, output_dir)
    return rows


# -- output names ------------------------------------------------------------

def observation_output_names(requests: DataFrame) -> DataFrame:
    """Output file name of each observation request, from its parameters."""
    req = requests.where(F.col("dataset_id").startswith("ins_"))
    start = parse_request_time(F.col("start_datetime"))
    end = parse_request_time(F.col("end_datetime"))
    parts = [
        F.col("dataset_id"),
        L.list_label(F.col("variables"), "multi-vars"),
        L.list_label(F.col("platform_ids"), "multi-platforms"),
        L.longitude_range_label(F.col("minimum_longitude"), F.col("maximum_longitude")),
        L.latitude_range_label(F.col("minimum_latitude"), F.col("maximum_latitude")),
        L.depth_range_label(F.col("minimum_depth"), F.col("maximum_depth")),
        L.date_range_label(start, end),
    ]
    return req.select("request_id", L.join_name_parts(parts, ".csv").alias("output_name"))


def label_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output name of every observation request in the request table."""
    return observation_output_names(read_table(spark, data_dir, "subset_requests"))


# -- reference SQL (DuckDB, tables registered as views by name) -------------

_INSTANT = "make_timestamp(CAST(round(time * 1000000) AS BIGINT))"

SCAN_OBSERVATIONS_SQL = f"""
SELECT seq, dataset_id, entity_id, entity_type, variable, {_INSTANT} AS time,
       longitude, latitude, elevation, pressure, is_approx_elevation, value, value_qc
FROM observations
"""

ENRICH_PLATFORMS_SQL = """
SELECT o.seq, o.entity_id, p.institution, p.doi, p.institution_edmo_code
FROM observations o LEFT JOIN platforms p ON o.entity_id = p.entity_id
"""

DEPTH_LEVEL_SQL = f"""
WITH d AS (
  SELECT DISTINCT split_part(entity_id, '___', 1) AS platform_id, {_INSTANT} AS time,
         -elevation AS depth
  FROM observations
  WHERE dataset_id = 'ins_glo_phybgc_nrt_profiles' AND elevation IS NOT NULL
)
SELECT platform_id, time, depth,
       CAST(rank() OVER (PARTITION BY platform_id, time ORDER BY depth) - 1 AS INTEGER) AS level_by_depth,
       CAST(rank() OVER (PARTITION BY platform_id, time ORDER BY depth DESC) - 1 AS INTEGER) AS level_by_elevation
FROM d
"""

PIVOT_TRACKS_SQL = f"""
SELECT split_part(entity_id, '___', 1) AS platform_id, {_INSTANT} AS time,
       arg_min(latitude, seq) FILTER (WHERE latitude IS NOT NULL) AS latitude,
       arg_min(longitude, seq) FILTER (WHERE longitude IS NOT NULL) AS longitude,
       arg_min(value, seq) FILTER (WHERE variable = 'TEMP' AND value IS NOT NULL) AS "TEMP",
       arg_min(value, seq) FILTER (WHERE variable = 'PSAL' AND value IS NOT NULL) AS "PSAL",
       arg_min(value, seq) FILTER (WHERE variable = 'DOX1' AND value IS NOT NULL) AS "DOX1",
       arg_min(value, seq) FILTER (WHERE variable = 'CPHL' AND value IS NOT NULL) AS "CPHL"
FROM observations
WHERE dataset_id = 'ins_glo_phybgc_nrt_tracks'
GROUP BY 1, 2
"""

SUBSET_OBSERVATIONS_SQL = """
SELECT o.variable, split_part(o.entity_id, '___', 1) AS platform_id, o.entity_type AS platform_type,
       strftime(make_timestamp(CAST(round(o.time * 1000000) AS BIGINT)), '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN CAST(round(o.time * 1000000) AS BIGINT) % 1000000 <> 0
                 THEN '.' || lpad(CAST(CAST(round(o.time * 1000000) AS BIGINT) % 1000000 AS VARCHAR), 6, '0')
                 ELSE '' END || 'Z' AS time,
       o.longitude, o.latitude, -o.elevation AS depth, o.pressure,
       CASE WHEN o.is_approx_elevation THEN 0 ELSE 1 END AS is_depth_from_producer,
       o.value, o.value_qc, p.institution, p.doi,
       'https://doi.org/10.99999/ins-nrt' AS product_doi
FROM observations o LEFT JOIN platforms p ON o.entity_id = p.entity_id
WHERE o.dataset_id = 'ins_glo_phybgc_nrt_profiles'
  AND o.longitude BETWEEN -60 AND 30 AND o.latitude BETWEEN 0 AND 60
  AND -o.elevation BETWEEN 0 AND 200
  AND o.time BETWEEN epoch(TIMESTAMP '2023-06-01 00:00:00') AND epoch(TIMESTAMP '2024-06-01 00:00:00')
  AND o.variable IN ('TEMP', 'PSAL')
"""

RESOLVE_PLATFORMS_SQL = """
WITH asked AS (
  SELECT DISTINCT request_id, unnest(platform_ids) AS requested_id
  FROM subset_requests WHERE platform_ids IS NOT NULL
)
SELECT a.request_id, a.requested_id, p.entity_id
FROM asked a JOIN platforms p
  ON (a.requested_id LIKE '%\\_\\_\\_%' ESCAPE '\\' AND p.entity_id = a.requested_id)
  OR (a.requested_id NOT LIKE '%\\_\\_\\_%' ESCAPE '\\' AND split_part(p.entity_id, '___', 1) = a.requested_id)
"""

PLATFORM_SUMMARY_SQL = f"""
WITH r AS (
  SELECT split_part(entity_id, '___', 1) AS platform_id, entity_id, {_INSTANT} AS time,
         latitude, longitude, -elevation AS depth, value, seq
  FROM observations
  WHERE dataset_id = 'ins_glo_phybgc_nrt_profiles' AND elevation IS NOT NULL
),
e AS (
  SELECT platform_id, min(time) time_min, max(time) time_max, min(latitude) latitude_min,
         max(latitude) latitude_max, min(longitude) longitude_min, max(longitude) longitude_max,
         min(depth) depth_min, max(depth) depth_max
  FROM r GROUP BY 1
),
l AS (
  SELECT r.platform_id, arg_min(r.latitude, (r.depth, r.seq)) last_latitude,
         arg_min(r.longitude, (r.depth, r.seq)) last_longitude
  FROM r JOIN e ON r.platform_id = e.platform_id AND r.time = e.time_max
  WHERE r.value IS NOT NULL GROUP BY 1
),
m AS (
  SELECT x.platform_id,
         arg_min({{'i': p.institution, 'c': p.institution_edmo_code}}, p.entity_id) meta,
         list_sort(list_distinct(list(p.doi) FILTER (WHERE p.doi IS NOT NULL))) dois
  FROM (SELECT DISTINCT platform_id, entity_id FROM r) x JOIN platforms p ON x.entity_id = p.entity_id
  GROUP BY 1
)
SELECT e.*, l.last_latitude, l.last_longitude, m.meta.i AS institution, m.meta.c AS edmo_code,
       array_to_string(list_concat(coalesce(m.dois, []), ['https://doi.org/10.99999/ins-nrt']), ' ') AS doi
FROM e LEFT JOIN l USING (platform_id) LEFT JOIN m USING (platform_id)
"""

_ISO_TIME = """
strftime(make_timestamp(CAST(round(o.time * 1000000) AS BIGINT)), '%Y-%m-%dT%H:%M:%S')
  || CASE WHEN CAST(round(o.time * 1000000) AS BIGINT) % 1000000 <> 0
          THEN '.' || lpad(CAST(CAST(round(o.time * 1000000) AS BIGINT) % 1000000 AS VARCHAR), 6, '0')
          ELSE '' END || 'Z'
"""

NORMALIZE_OBSERVATIONS_SQL = f"""
SELECT o.variable, split_part(o.entity_id, '___', 1) AS platform_id, o.entity_type AS platform_type,
       {_ISO_TIME} AS time,
       o.longitude, o.latitude, o.elevation, o.pressure,
       CASE WHEN o.is_approx_elevation THEN 0 ELSE 1 END AS is_depth_from_producer,
       o.value, o.value_qc, p.institution, p.doi,
       'https://doi.org/10.99999/ins-nrt' AS product_doi
FROM observations o LEFT JOIN platforms p ON o.entity_id = p.entity_id
"""

# Each variable's value and QC come from the lowest-seq row of the cell where
# each is not null; the rectangle is every time of a platform by every level
# up to the platform's deepest.
PLATFORM_PROFILES_SQL = f"""
WITH r AS (
  SELECT split_part(entity_id, '___', 1) AS platform_id, {_INSTANT} AS time, -elevation AS depth,
         seq, variable, value, value_qc, latitude, longitude, pressure, is_approx_elevation
  FROM observations
  WHERE dataset_id = 'ins_glo_phybgc_nrt_profiles' AND elevation IS NOT NULL),
lv AS (
  SELECT platform_id, time, depth,
         CAST(rank() OVER (PARTITION BY platform_id, time ORDER BY depth) - 1 AS INTEGER) AS depth_level
  FROM (SELECT DISTINCT platform_id, time, depth FROM r)),
cells AS (
  SELECT r.*, lv.depth_level FROM r
  JOIN lv ON lv.platform_id = r.platform_id AND lv.time = r.time AND lv.depth = r.depth),
agg AS (
  SELECT platform_id, time, depth_level,
    arg_min(depth, seq) AS depth, arg_min(is_approx_elevation, seq) AS first_approx,
    arg_min(latitude, seq) FILTER (WHERE latitude IS NOT NULL) AS latitude,
    arg_min(longitude, seq) FILTER (WHERE longitude IS NOT NULL) AS longitude,
    arg_min(pressure, seq) FILTER (WHERE pressure IS NOT NULL) AS pressure,
    arg_min(value, seq) FILTER (WHERE variable = 'TEMP' AND value IS NOT NULL) AS "TEMP",
    arg_min(value_qc, seq) FILTER (WHERE variable = 'TEMP' AND value_qc IS NOT NULL) AS "TEMP_QC",
    arg_min(value, seq) FILTER (WHERE variable = 'PSAL' AND value IS NOT NULL) AS "PSAL",
    arg_min(value_qc, seq) FILTER (WHERE variable = 'PSAL' AND value_qc IS NOT NULL) AS "PSAL_QC",
    arg_min(value, seq) FILTER (WHERE variable = 'DOX1' AND value IS NOT NULL) AS "DOX1",
    arg_min(value_qc, seq) FILTER (WHERE variable = 'DOX1' AND value_qc IS NOT NULL) AS "DOX1_QC",
    arg_min(value, seq) FILTER (WHERE variable = 'CPHL' AND value IS NOT NULL) AS "CPHL",
    arg_min(value_qc, seq) FILTER (WHERE variable = 'CPHL' AND value_qc IS NOT NULL) AS "CPHL_QC"
  FROM cells GROUP BY platform_id, time, depth_level),
rect AS (
  SELECT t.platform_id, t.time, unnest(range(0, m.top + 1)) AS depth_level
  FROM (SELECT DISTINCT platform_id, time FROM lv) t
  JOIN (SELECT platform_id, max(depth_level) AS top FROM lv GROUP BY platform_id) m
    ON m.platform_id = t.platform_id)
SELECT x.platform_id, x.time, CAST(x.depth_level AS INTEGER) AS depth_level,
  CASE WHEN a.first_approx THEN NULL ELSE a.depth END AS depth,
  a.latitude, a.longitude, a.pressure, a."TEMP", a."TEMP_QC", a."PSAL", a."PSAL_QC",
  a."DOX1", a."DOX1_QC", a."CPHL", a."CPHL_QC"
FROM rect x LEFT JOIN agg a
  ON a.platform_id = x.platform_id AND a.time = x.time AND a.depth_level = x.depth_level
"""


def _label_range(lo: str, hi: str, neg: str, pos: str) -> str:
    one = "printf('%.2f', abs({v})) || CASE WHEN {v} < 0 THEN '" + neg + "' ELSE '" + pos + "' END"
    return (
        f"CASE WHEN {lo} IS NULL OR {hi} IS NULL THEN NULL WHEN {lo} = {hi} THEN "
        + one.format(v=lo) + " ELSE " + one.format(v=lo) + " || '-' || " + one.format(v=hi) + " END"
    )


LABEL_OUTPUTS_SQL = f"""
WITH {REQUEST_TIMES_CTE},
q AS (
  SELECT s.*, t.start_time, t.end_time FROM subset_requests s
  JOIN request_times t ON t.request_id = s.request_id
  WHERE starts_with(s.dataset_id, 'ins_')),
parts AS (
  SELECT request_id, [
    dataset_id,
    CASE WHEN len(variables) > 15 THEN 'multi-vars' ELSE array_to_string(variables, '-') END,
    CASE WHEN len(platform_ids) > 15 THEN 'multi-platforms' ELSE array_to_string(platform_ids, '-') END,
    {_label_range("minimum_longitude", "maximum_longitude", "W", "E")},
    {_label_range("minimum_latitude", "maximum_latitude", "S", "N")},
    CASE WHEN minimum_depth IS NULL OR maximum_depth IS NULL THEN NULL
         WHEN minimum_depth = maximum_depth THEN printf('%.2f', abs(minimum_depth)) || 'm'
         ELSE printf('%.2f', abs(minimum_depth)) || '-' || printf('%.2f', abs(maximum_depth)) || 'm' END,
    CASE WHEN start_time IS NULL OR end_time IS NULL THEN NULL
         WHEN strftime(start_time, '%Y-%m-%d') = strftime(end_time, '%Y-%m-%d') THEN strftime(start_time, '%Y-%m-%d')
         ELSE strftime(start_time, '%Y-%m-%d') || '-' || strftime(end_time, '%Y-%m-%d') END
  ] AS p
  FROM q)
SELECT request_id,
  left(array_to_string(list_filter(p, lambda x: x IS NOT NULL AND x <> ''), '_'), 250) || '.csv' AS output_name
FROM parts
"""
