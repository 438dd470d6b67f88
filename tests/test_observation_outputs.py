"""Published observations and statistics against SQL, and the rules for existing targets."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows
from seastack.plans import observation_outputs as J

CASES = [
    (J.observation_stream_job, J.OBSERVATION_STREAM_SQL),
    (J.publish_observations_job, J.PUBLISH_OBSERVATIONS_SQL),
    (J.observation_quality_job, J.OBSERVATION_QUALITY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(query(spark, data_dir), sql, data_dir)


def test_targets_of_published_observations(spark, small_dir, scratch):
    target = f"{scratch}/feed"
    planned = sorted(map(tuple, J.publish_observations_job(spark, small_dir, target, dry_run=True).collect()))
    assert planned and not os.listdir(scratch)
    for options, folders in (({}, 1), ({"skip_existing": True}, 1), ({"overwrite": True}, 1), ({}, 2)):
        done = sorted(map(tuple, J.publish_observations_job(spark, small_dir, target, **options).collect()))
        assert done == ([] if "skip_existing" in options else planned)
        assert len([n for n in os.listdir(scratch) if not n.startswith(".")]) == folders
    assert spark.read.parquet(target).count() == spark.read.parquet(f"{target}_(1)").count() == sum(r[3] for r in planned)
    assert len(spark.read.parquet(target).columns) == 16  # the 14 written ones, the dataset and the month


def test_every_observation_is_clean_or_in_quarantine(spark, small_dir, scratch):
    failing = J.observation_quality_job(spark, small_dir, f"{scratch}/checked").count()
    feed = spark.read.parquet(f"{small_dir}/observations.parquet")
    clean, apart = (spark.read.parquet(f"{scratch}/checked/result={r}") for r in ("clean", "quarantine"))
    assert apart.count() == failing and apart.where("size(failed) = 0").isEmpty()
    assert clean.count() + failing == feed.select("seq").distinct().count() == clean.union(apart).select("seq").distinct().count()
