"""Observation queries against the same questions asked in SQL."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from seastack.operators.observations import dense_profiles, platform_summary
from seastack.plans import observation_jobs as J

CASES = [
    (J.scan_observations, J.SCAN_OBSERVATIONS_SQL),
    (J.enrich_platforms, J.ENRICH_PLATFORMS_SQL),
    (J.depth_level, J.DEPTH_LEVEL_SQL),
    (J.pivot_tracks, J.PIVOT_TRACKS_SQL),
    (J.subset_observations_job, J.SUBSET_OBSERVATIONS_SQL),
    (J.resolve_platforms, J.RESOLVE_PLATFORMS_SQL),
    (J.platform_summary, J.PLATFORM_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(query(spark, data_dir), sql, data_dir)


def plan_of(spark, rows):
    return spark._jvm.PythonSQLUtils.explainString(rows._jdf.queryExecution(), "formatted")


def test_dense_profiles_never_join_values(spark, small_dir):
    """Only the numbers of levels of each platform and time are joined, not the rows with values."""
    plan = plan_of(spark, J.platform_profiles_job(spark, small_dir))
    joined = re.findall(r"\) \w*Join[^\n]*\nLeft keys \[\d+\]: \[(.*)\]", plan)
    assert joined and not [keys for keys in joined if "depth_level#" in keys]


def test_dense_profiles_pad_every_time(spark):
    """Rows without a platform are left out; those without a time count as levels but keep no values."""
    rows = [
        (1, "a", 10, 5.0, "TEMP", 1.5), (1, "a", 10, 5.0, "TEMP", 1.5), (2, "a", 10, 9.0, "PSAL", 30.0), (3, "a", 20, 5.0, "TEMP", 2.5),
        (4, "a", None, 1.0, "TEMP", 3.5), (5, "b", 10, 0.0, "TEMP", None), (6, None, 10, 5.0, "TEMP", 4.5),
    ]
    profiles = spark.createDataFrame(rows, "seq long, platform_id string, t long, depth double, variable string, value double").select(
        "*", F.timestamp_seconds("t").alias("time"), F.lit(False).alias("is_approx_elevation"), F.lit(1).alias("value_qc"),
        *[F.lit(0.5).alias(c) for c in ("latitude", "longitude", "pressure")],
    )
    found = dense_profiles(profiles).select("platform_id", F.unix_seconds("time"), "depth_level", "depth", "latitude", "TEMP", "PSAL")
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("a", 10, 0, 5.0, 0.5, 1.5, None), ("a", 10, 1, 9.0, 0.5, None, 30.0), ("a", 20, 0, 5.0, 0.5, 2.5, None),
        ("a", 20, 1, None, None, None, None), ("a", None, 0, None, None, None, None), ("a", None, 1, None, None, None, None),
        ("b", 10, 0, 0.0, 0.5, None, None),
    ], key=str)


def test_summary_reads_observations_once_more_for_last_positions(spark, small_dir):
    """The extents are at hand when the last positions are looked up."""
    plan = plan_of(spark, J.platform_summary(spark, small_dir))
    assert len(re.findall(r"Location: .*/observations\.parquet\]", plan)) == 1


def test_summary_of_odd_rows(spark):
    """Platforms without metadata, without values at their latest time or without an id keep their extents."""
    rows = [
        (1, "a", "a___X", 10, 5.0, 1.0, 1.5), (2, "a", "a___Y", 20, 9.0, 2.0, 2.5), (3, "a", "a___Y", 20, 7.0, 3.0, 2.5), (3, "a", "a___Y", 20, 7.0, 3.0, 2.5),
        (4, "b", "b___X", 10, 5.0, 4.0, 1.5), (5, "b", "b___X", 30, 5.0, 5.0, None), (6, None, None, 10, 5.0, 6.0, 1.5), (7, "c", "c", None, 5.0, 7.0, 1.5),
    ]
    profiles = spark.createDataFrame(
        rows, "seq long, platform_id string, entity_id string, t long, depth double, latitude double, value double"
    ).select("*", F.timestamp_seconds("t").alias("time"), F.col("latitude").alias("longitude"))
    platforms = spark.createDataFrame(
        [("a___X", None, "d2", "7"), ("a___Y", "Y", "d1", "8"), ("c", "C", None, None), ("z", "Z", "d3", "9")],
        "entity_id string, institution string, doi string, institution_edmo_code string",
    )
    found = platform_summary(profiles, platforms, "https://doi.org/p").select(
        "platform_id", "latitude_min", "latitude_max", "last_latitude", "institution", "edmo_code", "doi"
    )
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("a", 1.0, 3.0, 3.0, None, "7", "d1 d2 https://doi.org/p"), ("b", 4.0, 5.0, None, None, None, "https://doi.org/p"),
        ("c", 7.0, 7.0, None, "C", None, "https://doi.org/p"), (None, 6.0, 6.0, None, None, None, "https://doi.org/p"),
    ], key=str)
