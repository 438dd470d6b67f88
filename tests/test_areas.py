"""Cells in areas against exact arithmetic in plain Python, borders and holes included."""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict
from fractions import Fraction

import pandas as pd
import pytest

from seastack.operators.areas import area_edges, points_in_areas
from seastack.plans import area_jobs as J


def side(ring, x, y):
    """1 inside a ring, 0 on it, -1 outside."""
    x, y, inside = Fraction(x), Fraction(y), False
    corners = [(Fraction(a), Fraction(b)) for a, b in ring]
    for (x1, y1), (x2, y2) in zip(corners, corners[1:] + corners[:1]):
        turn = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if turn == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return 0
        if (y1 > y) != (y2 > y) and (turn > 0) == (y2 > y1):
            inside = not inside
    return 1 if inside else -1


def holds(geojson, x, y):
    try:
        shape = json.loads(geojson)
    except ValueError:
        return False
    members = {"Polygon": lambda c: [c], "MultiPolygon": lambda c: c}.get(shape.get("type"), lambda c: [])(shape.get("coordinates"))
    return any(side(m[0], x, y) >= 0 and not any(side(hole, x, y) > 0 for hole in m[1:]) for m in members)


SHAPES = {
    1: {"type": "Polygon", "coordinates": [[[0, 0], [6, 0], [6, 6], [0, 6], [0, 0]], [[2, 2], [4, 2], [4, 4], [2, 4], [2, 2]]]},
    2: {"type": "Polygon", "coordinates": [[[0, 0], [4, 4], [8, 0]]]},
    3: {"type": "MultiPolygon", "coordinates": [[[[-3, -3], [-1, -3], [-1, -1], [-3, -3]]], [[[5, 5], [9, 5], [9, 9], [5, 9], [5, 5]]]]},
    4: {"type": "Point", "coordinates": [1, 1]},
    5: {"type": "Polygon", "coordinates": [[[-3.5, 6.25], [0.5, 8.75], [-2.5, 9.5], [-3.5, 6.25]]]},
}


def test_edges_corners_and_holes(spark):
    areas = [(i, json.dumps(s)) for i, s in SHAPES.items()] + [(6, "not a shape"), (7, None)]
    points = [(x / 4, y / 4) for x in range(-16, 40) for y in range(-16, 42)] + [(3.0, 0.0)]
    edges = area_edges(spark.createDataFrame(areas, "area_id long, geojson string"))
    got = points_in_areas(spark.createDataFrame(points, "x double, y double"), edges).collect()
    want = {(x, y, i) for x, y in points for i, s in SHAPES.items() if holds(json.dumps(s), x, y)}
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    for point in ((0.0, 0.0, 1), (2.0, 3.0, 1), (4.0, 4.0, 1), (1.5, 1.5, 2), (-2.0, -2.0, 3)):
        assert point in want
    assert (3.0, 3.0, 1) not in want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cubes_and_sea_areas(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    cells = pd.read_parquet(os.path.join(data_dir, "grid_cells.parquet"))
    areas = pd.read_parquet(os.path.join(data_dir, "sea_areas.parquet"))
    places = {
        (x, y): [a.area_id for a in areas.itertuples() if holds(a.geojson, x, y)]
        for x, y in cells[["longitude", "latitude"]].drop_duplicates().astype(float).itertuples(index=False)
    }
    cells["areas"] = [places[float(x), float(y)] for x, y in zip(cells.longitude, cells.latitude)]
    kept = cells[cells.areas.map(bool)].copy()
    got = J.clip_polygon_rows(spark, data_dir).toPandas()
    assert list(got.columns) == list(cells.columns[:-1])
    order = ["dataset_id", "time", "elevation", "latitude", "longitude"]
    for frame in (got, kept):
        frame["time"] = pd.to_datetime(frame.time, utc=True).astype("datetime64[us, UTC]")
    pd.testing.assert_frame_equal(
        got.sort_values([*order, "thetao"]).reset_index(drop=True),
        kept.drop(columns="areas").sort_values([*order, "thetao"]).reset_index(drop=True), check_dtype=False,
    )
    sums = defaultdict(lambda: [0, 0.0, 0.0])
    for r in kept.itertuples():
        for area in r.areas:
            total = sums[area, r.dataset_id, r.time.tz_localize(None), r.elevation]
            total[0] += 1
            if not (math.isnan(r.so) or r.so > 1e36):
                weight = math.cos(math.radians(r.latitude))
                total[1], total[2] = total[1] + weight, total[2] + weight * r.so
    means = {(r.area_id, r.dataset_id, pd.Timestamp(r.time), r.elevation): r for r in J.region_means_job(spark, data_dir).collect()}
    assert means.keys() == sums.keys()
    for key, (count, weight, total) in sums.items():
        assert means[key].cells == count
        assert means[key].so == pytest.approx(total / weight) if weight else means[key].so is None
