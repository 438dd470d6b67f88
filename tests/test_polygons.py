"""The polygon clip against a brute-force even-odd test in plain Python."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest

from seastack.plans import grid_jobs as J


def _rings(geometry: dict) -> list[list[list]]:
    """Polygons as lists of rings (outer ring first) for Polygon and MultiPolygon."""
    if geometry["type"] == "Polygon":
        return [geometry["coordinates"]]
    return list(geometry["coordinates"])


def _in_ring(x: float, y: float, ring: list) -> bool:
    inside = False
    n = len(ring)
    for i in range(n):
        (x1, y1), (x2, y2) = ring[i][:2], ring[(i + 1) % n][:2]
        if (y1 > y) != (y2 > y):
            cross = x1 + (y - y1) * (x2 - x1) / (y2 - y1)
            if x < cross:
                inside = not inside
    return inside


def _on_edge(x: float, y: float, ring: list, eps: float = 1e-9) -> bool:
    n = len(ring)
    for i in range(n):
        (x1, y1), (x2, y2) = ring[i][:2], ring[(i + 1) % n][:2]
        if min(x1, x2) - eps <= x <= max(x1, x2) + eps and min(y1, y2) - eps <= y <= max(y1, y2) + eps:
            if abs((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)) <= eps * max(1.0, abs(x2 - x1) + abs(y2 - y1)):
                return True
    return False


def brute_force(data_dir: str) -> tuple[set, set]:
    grid = pd.read_parquet(os.path.join(data_dir, "grid_cells.parquet"))
    grid = grid[grid["dataset_id"].str.startswith("glo_phy_")].copy()
    if grid["time"].dt.tz is not None:
        grid["time"] = grid["time"].dt.tz_convert("UTC").dt.tz_localize(None)
    polygons = pd.read_parquet(os.path.join(data_dir, "polygons.parquet"))
    shapes = [_rings(json.loads(g)) for g in polygons["geojson"]]
    points = grid[["longitude", "latitude"]].drop_duplicates()
    inside, edge = set(), set()
    for x, y in points.itertuples(index=False):
        x, y = float(x), float(y)
        for shape in shapes:
            for poly in shape:
                if any(_on_edge(x, y, ring) for ring in poly):
                    edge.add((x, y))
                if _in_ring(x, y, poly[0]) and not any(_in_ring(x, y, h) for h in poly[1:]):
                    inside.add((x, y))
    keys = set()
    for rec in grid.itertuples(index=False):
        p = (float(rec.longitude), float(rec.latitude))
        if p in inside:
            keys.add((rec.dataset_id, rec.time, float(rec.elevation), p[1], p[0]))
    return keys, edge


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clip_matches_brute_force(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want, edge = brute_force(data_dir)
    got_rows = J.clip_polygon(spark, data_dir).toPandas()
    got = {
        (r.dataset_id, r.time, float(r.elevation), float(r.latitude), float(r.longitude))
        for r in got_rows.itertuples(index=False)
    }
    assert len(got_rows) == len(got), "a cell appears twice"
    def strip(keys):
        return {k for k in keys if (k[4], k[3]) not in edge}

    assert strip(got) == strip(want)
    assert want, "no cell inside any polygon: the test says nothing"
