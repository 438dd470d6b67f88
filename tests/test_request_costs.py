"""Request costs whose expected values are worked out by hand from the stored layouts."""

from __future__ import annotations

import json

import pytest

from seastack.operators import catalogue, costs

DAY = 86400.0


def item(chunks: dict) -> tuple[str, str]:
    """A made-up item document and one of its layouts: 10 days, 4 levels, a 1 degree grid of 21 x 41."""
    axes = {
        "time": {"min": 0.0, "max": 9 * DAY, "step": DAY},
        "elevation": {"values": [-100.0, -50.0, -10.0, 0.0]},
        "latitude": {"min": -10.0, "max": 10.0, "step": 1.0},
        "longitude": {"min": 160.0, "max": 180.0, "step": 0.5},
    }
    names = {"thetao": "sea_water_potential_temperature", "so": "sea_water_salinity"}
    doc = {"properties": {"cube:variables": {
        n: {"id": n, "standardName": long, "dimensions": list(axes)} for n, long in names.items()
    }}}
    dims = {a: {"chunkType": "arithmetic", "chunkLen": chunks[a], "coords": c} for a, c in axes.items()}
    return json.dumps(doc), json.dumps({"viewDims": dims})


@pytest.fixture(scope="module")
def report(spark):
    layouts = {
        "arco-geo-series": {"time": 1, "elevation": 1, "latitude": 8, "longitude": {"thetao": 10, "so": 20}},
        "arco-time-series": {"time": 10, "elevation": 4, "latitude": 2, "longitude": 4},
    }
    assets = spark.createDataFrame(
        [("p", "d", "default", "default", "d", s, *item(c)) for s, c in layouts.items()],
        "product_id string, dataset_id string, version string, part string, item_id string, service string, doc string, asset string",
    ).selectExpr("*", "parse_json(doc) as __doc", "parse_json(asset) as __asset")
    asked = {
        # a point between grid lines, all variables
        1: (None, 170.2, 170.2, 0.3, 0.3, 20.0, 20.0, "1970-01-03", "1970-01-03", None),
        # one variable by its standard name, three days, latitudes -2.5 to 2.5
        2: (["Sea_water_salinity"], 165.0, 165.0, -2.5, 2.5, 0.0, 0.0, "1970-01-01", "1970-01-03", None),
        3: (["so"], 165.0, 165.0, -2.5, 2.5, 0.0, 0.0, "1970-01-01", "1970-01-03", "outside"),
        4: (["unknown"], None, None, None, None, None, None, None, None, None),
    }
    requests = spark.createDataFrame(
        [(i, "d", *r, None) for i, r in asked.items()],
        "request_id long, dataset_id string, variables array<string>, minimum_longitude double, maximum_longitude double,"
        "minimum_latitude double, maximum_latitude double, minimum_depth double, maximum_depth double,"
        "start_datetime string, end_datetime string, coordinates_selection_method string, vertical_axis string",
    )
    resolved = requests.selectExpr(
        "request_id", "'p' product_id", "dataset_id", "'default' version", "'default' part", "cast(null as string) error"
    )
    return costs.request_costs(requests, resolved, catalogue.coordinate_rows(assets))


def test_chunks_cells_and_megabytes(report):
    got = {(r.request_id, r.service[5:8]): (r.chunks, r.cells, r.read_mb * 1_048_000 / 4) for r in report.collect()}
    # a point reads one chunk of each of both variables
    assert got[1, "geo"] == (2, 1, pytest.approx(8 * 10 + 8 * 20))
    assert got[1, "tim"] == (2, 1, pytest.approx(2 * 10 * 4 * 2 * 4))
    # 3 days; latitude tiles floor(7.5 / 8) to floor(12.5 / 8); the surface level alone fills list chunk 1 / 1 + 1
    assert got[2, "geo"] == (3 * 2 * 2, 3 * 5, pytest.approx(12 * 8 * 20))
    assert got[2, "tim"] == (1 * 1 * 4, 3 * 5, pytest.approx(4 * 10 * 4 * 2 * 4))
    assert got[3, "geo"][:2] == (12, 3 * 7)
    assert got[4, "geo"] == got[4, "tim"] == (0, 0, 0)


def test_cheapest_layout_takes_fewest_chunks_then_the_map(report):
    got = {r.request_id: r.service for r in costs.cheapest(report).collect()}
    assert got == {1: "arco-geo-series", 2: "arco-time-series", 3: "arco-time-series", 4: "arco-geo-series"}
