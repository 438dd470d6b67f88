"""Grid jobs against the same questions asked in SQL."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows
from seastack.plans import grid_jobs as J

CASES = [
    (J.scan_grid, J.SCAN_GRID_SQL),
    (J.select_variables, J.SELECT_VARIABLES_SQL),
    (J.select_inside, J.SELECT_INSIDE_SQL),
    (J.select_outside, J.SELECT_OUTSIDE_SQL),
    (J.select_nearest, J.SELECT_NEAREST_SQL),
    (J.select_longitude, J.SELECT_LONGITUDE_SQL),
    (J.select_antimeridian, J.SELECT_ANTIMERIDIAN_SQL),
    (J.select_time, J.SELECT_TIME_SQL),
    (J.select_depth, J.SELECT_DEPTH_SQL),
    (J.select_point, J.SELECT_POINT_SQL),
    (J.retention_clamp, J.RETENTION_CLAMP_SQL),
    (J.select_projected, J.SELECT_PROJECTED_SQL),
    (J.subset_grid_job, J.SUBSET_GRID_SQL),
    (J.coordinate_extents, J.COORDINATE_EXTENTS_SQL),
    (J.estimate_output_size, J.ESTIMATE_OUTPUT_SIZE_SQL),
    (J.assign_tiles, J.ASSIGN_TILES_SQL),
    (J.split_time_keys, J.SPLIT_TIME_KEYS_SQL),
    (J.subset_split_job, J.SUBSET_SPLIT_SQL),
    (J.sample_points_lookup, J.SAMPLE_POINTS_SQL),
    (J.rotate_vectors, J.ROTATE_VECTORS_SQL),
    (J.polar_velocity_job, J.POLAR_VELOCITY_SQL),
    (J.sink_grid_csv, J.SINK_GRID_CSV_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(query(spark, data_dir), sql, data_dir)
