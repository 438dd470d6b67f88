"""File jobs against the same questions asked in SQL."""

from __future__ import annotations

import os
import re

import pytest

from compare import assert_same_rows
from seastack.plans import file_jobs as J

CASES = [
    (J.scan_file_listing, J.SCAN_FILE_LISTING_SQL),
    (J.filter_files, J.FILTER_FILES_SQL),
    (J.filter_index_files, J.FILTER_INDEX_FILES_SQL),
    (J.map_file_paths, J.MAP_FILE_PATHS_SQL),
    (J.label_sizes, J.LABEL_SIZES_SQL),
    (J.sync_files_job, J.SYNC_FILES_SQL),
    (J.sink_file_list, J.SINK_FILE_LIST_SQL),
    (J.match_file_list, J.MATCH_FILE_LIST_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(query(spark, data_dir), sql, data_dir)


def shuffled_pairs(spark, query, folder):
    """The columns of each shuffle of requests with files, if nothing can be sent to every task."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = spark._jvm.PythonSQLUtils.explainString(query(spark, folder)._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return [columns for columns in shuffled if "request_id#" in columns and "filename#" in columns]


def test_requests_never_meet_all_their_files(spark, small_dir):
    """Rows that pair a request with a file are made for its entries only."""
    pairs = shuffled_pairs(spark, J.match_file_list, small_dir)
    assert pairs and not [columns for columns in pairs if "entry#" not in columns]


def test_selections_are_shuffled_once(spark, small_dir):
    """Requests bring their patterns when they meet the files, so only the chosen files are shuffled."""
    pairs = shuffled_pairs(spark, J.union_file_selections, small_dir)
    assert len([columns for columns in pairs if "entry#" not in columns]) == 1
