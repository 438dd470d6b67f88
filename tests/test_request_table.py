"""The one-pass cut of a request table against the single-request subset."""

from __future__ import annotations

import pytest

from seastack.operators import grid as G
from seastack.operators import requests as R
from seastack.tables import read_table

# dataset, variables, longitude, latitude, depth, period, method
GLOBAL, SHELF, PACIFIC = "glo_phy_p00_anfc_P1D-m", "nws_bgc_p00_anfc_PT6H-i", "pac_phy_p00_my_P1M-m"
ASKED = [
    (GLOBAL, ["thetao"], (170.3, 190.2), (-10.5, 20.0), (0.0, 50.0), (None, None), "inside"),
    (GLOBAL, None, (170.3, -169.7), (-10.5, 20.0), (None, None), ("2023-01-01", None), "outside"),
    (GLOBAL, ["sea_water_salinity"], (100.0, 180.0), (3.0, 3.0), (10.0, None), (None, None), "nearest"),
    (GLOBAL, None, (-500.0, 500.0), (20.0, None), (1.0, 50.0), (None, None), "strict-inside"),
    (PACIFIC, None, (160.4, 200.6), (None, None), (None, None), (None, None), "nearest"),
    (PACIFIC, None, (160.4, 200.6), (None, None), (None, None), (None, None), "outside"),
    (PACIFIC, ["uo", "vo"], (179.5, 181.0), (0.1, 0.2), (None, 5.0), (None, None), "inside"),
    (SHELF, None, (-8.1, 2.3), (50.2, 53.3), (None, None), ("2024-02-25", "2024-02-26"), "outside"),
]
SCHEMA = (
    "request_id long, dataset_id string, variables array<string>, minimum_longitude double, maximum_longitude double, "
    "minimum_latitude double, maximum_latitude double, minimum_depth double, maximum_depth double, start_datetime string, "
    "end_datetime string, coordinates_selection_method string, vertical_axis string"
)
AXES = ["time", "latitude", "longitude"]


def table(spark, asked):
    return spark.createDataFrame([(i, d, v, *lon, *lat, *dep, *t, m, None) for i, (d, v, lon, lat, dep, t, m) in enumerate(asked)], SCHEMA)


def test_rows_equal_those_of_single_requests(spark, small_dir):
    import datetime as dt

    cells = read_table(spark, small_dir, "grid_cells")
    rows, report = R.subset_many(cells, table(spark, ASKED))
    assert {r.status for r in report.collect()} == {"ok"}
    got = {}
    for r in rows.collect():
        got.setdefault(r.request_id, []).append((r.time, r.latitude, round(r.longitude, 3), round(r.vertical, 3)))
    for i, (dataset, variables, lon, lat, depth, period, method) in enumerate(ASKED):
        times = tuple(t and dt.datetime.fromisoformat(t).replace(tzinfo=dt.timezone.utc) for t in period)
        request = G.GridRequest(variables, lon, lat, depth, times, method=method)
        single = G.subset(cells.where(cells.dataset_id == dataset), request).rows.collect()
        want = [(r.time, r.latitude, round(r.longitude, 3), round(r.depth, 3)) for r in single]
        assert sorted(got.get(i, [])) == sorted(want) and want, (i, len(got.get(i, [])), len(want))


@pytest.mark.parametrize("change,why", [
    ({1: ["thetao", "colour"]}, "unknown variables colour"), ({5: ("soon", None)}, "time unreadable"),
    ({5: ("1999", "2000")}, "time disjoint"), ({5: ("2024", "2023")}, "time invalid"), ({6: "close"}, "unknown method close"),
    ({0: "none"}, "dataset not in the cubes"), ({3: (40.0, 20.0)}, "latitude invalid"),
])
def test_requests_that_cannot_be_cut(spark, small_dir, change, why):
    asked = [change.get(k, v) for k, v in enumerate(ASKED[0])]
    _, report = R.subset_many(read_table(spark, small_dir, "grid_cells"), table(spark, [asked]))
    assert [r.status for r in report.collect()] == [why]
