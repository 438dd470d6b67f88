"""Indicators, nested grids, drift and stored cubes against SQL or plain Python loops."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math
import os
import zlib

import numpy as np
import pandas as pd
import pytest
from seastack.functions.times import decode_time
FOLDERS = ["sf0.01", "odd"]


def data(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


AXES = ["time", "elevation", "latitude", "longitude"]


def cubes(folder):
    """Cells by axis values and the axes of each cube, with missing measures as NaN."""
    cells = pd.read_parquet(os.path.join(data(folder), "grid_cells.parquet"))
    cells["time"] = pd.to_datetime(cells.time, utc=True).astype("datetime64[us, UTC]").astype("int64")
    for m in ("thetao", "so", "uo", "vo"):
        cells[m] = cells[m].where(cells[m] < 1e36).astype(float)
    for name, cube in cells.groupby("dataset_id"):
        rows = {tuple(map(float, r[:4])): r[4:] for r in cube[[*AXES, "thetao", "so", "uo", "vo"]].itertuples(index=False, name=None)}
        yield name, rows, [sorted(set(cube[a].astype(float))) for a in AXES]


def neighbours(axis, x, globe=False):
    values = [(v, v) for v in axis]
    if globe:
        values = [(v + turn, v) for turn in (-360.0, 0.0, 360.0) for v in axis]
    below, above = max((v for v in values if v[0] <= x), default=None), min((v for v in values if v[0] >= x), default=None)
    if below is None or above is None or below[0] == above[0]:
        return [((below or above)[1], 1.0)]
    share = (x - below[0]) / (above[0] - below[0])
    return [(below[1], 1 - share), (above[1], share)]


def closest(axis, x):
    return min(axis, key=lambda v: (abs(v - x), -v))


def read_array(objects, path):
    """An array of a Zarr store put together chunk by chunk, NaN where nothing is stored."""
    about = json.loads(objects[f"{path}/.zarray"])
    out = np.full(about["shape"], np.nan)
    for at in itertools.product(*[range(-(-s // c)) for s, c in zip(about["shape"], about["chunks"])]):
        body = objects.get(f"{path}/{about['dimension_separator'].join(map(str, at))}")
        if body is None:
            continue
        chunk = np.frombuffer(zlib.decompress(body) if about["compressor"] else body, about["dtype"]).reshape(about["chunks"])
        if about["fill_value"] is not None:
            chunk = np.where(chunk == np.array(float(about["fill_value"])).astype(about["dtype"]), np.nan, chunk)
        place = tuple(slice(i * c, (i + 1) * c) for i, c in zip(at, about["chunks"]))
        out[place] = chunk[tuple(slice(0, n) for n in out[place].shape)]
    return out


def test_times_of_calendars(spark):
    rows = [
        (59.0, "days since 2000-01-01", "noleap", "2000-03-01T00:00:00"),
        (59.0, "days since 2000-01-01", "standard", "2000-02-29T00:00:00"),
        (60265.25, "days since 1850-01-01 00:00:00", "365_day", "2015-02-10T06:00:00"),
        (-1.0, "days since 2001-01-01", "noleap", "2000-12-31T00:00:00"),
        (1.5, "hours since 1950-01-01T12:30", None, "1950-01-01T14:00:00"),
        (1704067200.000001, "seconds since 1970-01-01 00:00:00", "gregorian", "2024-01-01T00:00:00.000001"),
        (1.0, "fortnights since 1970-01-01", "standard", None),
        (1.0, "days since 1970-13-01", "standard", None),
        (1.0, "days since 1970-01-01", "360_day", None),
        (None, "days since 1970-01-01", "standard", None),
    ]
    df = spark.createDataFrame([(i, *r[:3]) for i, r in enumerate(rows)], "i int, n double, units string, calendar string")
    got = df.select("i", decode_time(df.n, df.units, df.calendar).cast("string").alias("t")).orderBy("i").collect()
    for (_, found), row in zip(got, rows):
        assert (found and dt.datetime.fromisoformat(found)) == (row[3] and dt.datetime.fromisoformat(row[3])), row
