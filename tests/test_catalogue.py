"""Catalogue jobs against the same questions asked in SQL."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows
from seastack.plans import catalogue_jobs as J

CASES = [
    (J.catalogue_rejects, J.CATALOGUE_REJECTS_SQL),
    (J.scan_products, J.SCAN_PRODUCTS_SQL),
    (J.split_dataset_ids, J.SPLIT_DATASET_IDS_SQL),
    (J.scan_catalogue_items, J.SCAN_CATALOGUE_ITEMS_SQL),
    (J.merge_catalogues, J.MERGE_CATALOGUES_SQL),
    (J.catalogue_available, J.CATALOGUE_AVAILABLE_SQL),
    (J.rank_parts, J.RANK_PARTS_SQL),
    (J.rank_versions, J.RANK_VERSIONS_SQL),
    (J.catalogue_current, J.CATALOGUE_CURRENT_SQL),
    (J.describe_variables_job, J.DESCRIBE_VARIABLES_SQL),
    (J.catalogue_lookup, J.CATALOGUE_LOOKUP_SQL),
    (J.resolve_dataset, J.RESOLVE_DATASET_SQL),
    (J.normalize_times, J.NORMALIZE_TIMES_SQL),
    (J.normalize_longitudes, J.NORMALIZE_LONGITUDES_SQL),
    (J.flag_freshness, J.FLAG_FRESHNESS_SQL),
    (J.expand_axis, J.EXPAND_AXIS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(query(spark, data_dir), sql, data_dir)
