"""Round trips through the grid sinks and the CF decoding."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from seastack.operators.conventions import Encoding, apply_cf_conventions
from seastack.plans import grid_jobs as J
from seastack.sinks.grid_zarr import write_grid_zarr

FILL = 9.969209968386869e36
UTC = dt.timezone.utc


def read_zarr_array(store: str, name: str) -> np.ndarray:
    """A whole Zarr v2 array assembled from its chunk files (zlib, C order)."""
    with open(os.path.join(store, name, ".zarray")) as f:
        meta = json.load(f)
    shape, chunks, dtype = meta["shape"], meta["chunks"], np.dtype(meta["dtype"])
    grid = [math.ceil(s / c) for s, c in zip(shape, chunks)]
    full = np.full([g * c for g, c in zip(grid, chunks)], np.nan if dtype.kind == "f" else 0, dtype=dtype)
    for key in np.ndindex(*grid):
        path = os.path.join(store, name, ".".join(str(k) for k in key))
        if not os.path.exists(path):
            continue
        with open(path, "rb") as f:
            block = np.frombuffer(zlib.decompress(f.read()), dtype=dtype).reshape(chunks)
        sl = tuple(slice(k * c, (k + 1) * c) for k, c in zip(key, chunks))
        full[sl] = block
    return full[tuple(slice(0, s) for s in shape)]


def small_cube(spark):
    # Made-up cells for the test: two datasets, uneven axes, NaN, fill and null values.
    rows = []
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    for ds, nt, nz, ny, nx in (("a", 3, 2, 5, 7), ("b", 2, 1, 3, 4)):
        for it in range(nt):
            for iz in range(nz):
                for iy in range(ny):
                    for ix in range(nx):
                        v = float(it * 1000 + iz * 100 + iy * 10 + ix) + 0.25
                        if (it + iy + ix) % 11 == 0:
                            v = float("nan")
                        elif (it + iy + ix) % 13 == 0:
                            v = FILL
                        w = None if (iy + ix) % 5 == 0 else -v
                        rows.append((ds, t0 + dt.timedelta(hours=6 * it), float(iz * 10 + 0.5),
                                     float(-10 + iy * 0.25), float(170 + ix * 3.0), v, w))
    schema = ("dataset_id string, time timestamp, depth float, latitude float, longitude float, "
              "thetao float, so float")
    return spark.createDataFrame(rows, schema)


def test_zarr_round_trip(spark, tmp_path):
    cube = apply_cf_conventions(small_cube(spark))
    report = write_grid_zarr(cube, str(tmp_path), chunks={"latitude": 2, "longitude": 3}).collect()
    assert report, "no chunk written"
    cells = cube.toPandas()
    for ds, part in cells.groupby("dataset_id"):
        store = os.path.join(str(tmp_path), f"{ds}.zarr")
        axes = {}
        for d in ("time", "depth", "latitude", "longitude"):
            axes[d] = read_zarr_array(store, d)
            with open(os.path.join(store, d, ".zattrs")) as f:
                assert json.load(f)["_ARRAY_DIMENSIONS"] == [d]
        seconds = part["time"].astype("int64") // 10**9 if part["time"].dtype.kind == "M" else part["time"]
        expect_t = np.sort(np.unique(seconds.to_numpy(dtype="float64")))
        assert np.array_equal(axes["time"], expect_t)
        for v in ("thetao", "so"):
            arr = read_zarr_array(store, v)
            assert arr.shape == tuple(len(axes[d]) for d in ("time", "depth", "latitude", "longitude"))
            for rec in part.itertuples(index=False):
                t = rec.time.timestamp()
                idx = (
                    int(np.searchsorted(axes["time"], t)),
                    int(np.searchsorted(axes["depth"], rec.depth)),
                    int(np.searchsorted(axes["latitude"], rec.latitude)),
                    int(np.searchsorted(axes["longitude"], rec.longitude)),
                )
                got, want = arr[idx], getattr(rec, v)
                if want is None or (isinstance(want, float) and math.isnan(want)):
                    assert math.isnan(got)
                else:
                    assert got == np.float32(want)


def test_cf_decoding_of_packed_values(spark):
    # Made-up packed values: int16 with scale, offset and a fill value.
    df = spark.createDataFrame(
        [("a", 1, 100), ("a", 2, -32767), ("a", 3, 0), ("a", 4, None)],
        "dataset_id string, latitude int, thetao short",
    )
    enc = {"thetao": Encoding(fill_value=-32767, scale_factor=0.01, add_offset=10.0, valid_min=-2, valid_max=40)}
    out = apply_cf_conventions(df, enc)
    got = {r["latitude"]: r["thetao"] for r in out.collect()}
    assert got[1] == pytest.approx(11.0) and got[3] == pytest.approx(10.0)
    assert got[2] is None and got[4] is None
    meta = out.schema["thetao"].metadata
    assert meta["standard_name"] == "sea_water_potential_temperature"
    assert meta["valid_min"] == -2 and meta["valid_max"] == 40
    assert out.schema["latitude"].metadata["axis"] == "Y"


def test_cf_job_matches_decoded_scan(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    a = J.apply_cf_conventions(spark, data_dir)
    b = J.scan_grid(spark, data_dir)
    assert a.columns == b.columns
    diff = a.select(*[F.col(c) for c in a.columns]).exceptAll(b)
    assert diff.count() == 0
    assert b.exceptAll(a).count() == 0


def test_zarr_job_writes_every_cell(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    report = J.sink_grid_zarr(spark, data_dir, output_dir=str(tmp_path))
    cells = spark.read.parquet(os.path.join(data_dir, "grid_cells.parquet"))
    per_ds = {r["dataset_id"]: r["count"] for r in cells.groupBy("dataset_id").count().collect()}
    written = {
        r["dataset_id"]: r["n"]
        for r in report.where(F.col("variable") == "thetao").groupBy("dataset_id").agg(F.sum("cells").alias("n")).collect()
    }
    assert written == per_ds


def read_classic_netcdf(path: str) -> tuple[dict, dict]:
    """(variables as arrays, variable attributes) of a 64-bit-offset classic file."""
    import struct

    with open(path, "rb") as f:
        buf = f.read()
    assert buf[:4] == b"CDF\x02"
    pos = 8

    def i32():
        nonlocal pos
        v = struct.unpack(">i", buf[pos:pos + 4])[0]
        pos += 4
        return v

    def name():
        nonlocal pos
        n = i32()
        s = buf[pos:pos + n].decode()
        pos += n + (4 - n % 4) % 4
        return s

    types = {2: "S1", 3: ">i2", 4: ">i4", 5: ">f4", 6: ">f8"}

    def attrs():
        nonlocal pos
        tag, n = i32(), i32()
        out = {}
        for _ in range(n if tag else 0):
            k, t, m = name(), i32(), i32()
            size = m * np.dtype(types[t]).itemsize
            raw = buf[pos:pos + size]
            pos += size + (4 - size % 4) % 4
            out[k] = raw.decode() if t == 2 else np.frombuffer(raw, dtype=types[t])
        return out

    tag, ndims = i32(), i32()
    dims = []
    for _ in range(ndims):
        dims.append((name(), i32()))
    attrs()
    tag, nvars = i32(), i32()
    arrays, var_attrs = {}, {}
    for _ in range(nvars):
        vname = name()
        ids = [i32() for _ in range(i32())]
        va = attrs()
        vtype, _vsize = i32(), i32()
        begin = struct.unpack(">q", buf[pos:pos + 8])[0]
        pos += 8
        shape = [dims[i][1] for i in ids]
        count = int(np.prod(shape)) if shape else 1
        arrays[vname] = np.frombuffer(buf, dtype=types[vtype], count=count, offset=begin).reshape(shape)
        var_attrs[vname] = va
    return arrays, var_attrs


def test_netcdf_round_trip_keeps_packing(spark, tmp_path):
    from seastack.sinks.grid_netcdf import write_grid_netcdf

    cube = apply_cf_conventions(small_cube(spark)).where(F.col("dataset_id") == "a")
    enc = {"so": Encoding(scale_factor=0.25, add_offset=-1000.0)}
    report = write_grid_netcdf(cube, str(tmp_path), enc).collect()
    assert len(report) == 3
    cells = cube.toPandas()
    for rep in report:
        arrays, attrs = read_classic_netcdf(os.path.join(str(tmp_path), rep["path"]))
        assert "_FillValue" not in attrs["latitude"] and "_FillValue" not in attrs["time"]
        assert attrs["so"]["_FillValue"][0] == -32767 and arrays["so"].dtype == np.dtype(">i2")
        part = cells[cells["time"] == pd_timestamp(rep["time"])]
        assert len(part) == rep["cells"]
        for rec in part.itertuples(index=False):
            idx = (0, int(np.searchsorted(arrays["depth"], rec.depth)),
                   int(np.searchsorted(arrays["latitude"], rec.latitude)),
                   int(np.searchsorted(arrays["longitude"], rec.longitude)))
            t = arrays["thetao"][idx]
            if rec.thetao is None or math.isnan(rec.thetao):
                assert t == np.float32(FILL)
            else:
                assert t == np.float32(rec.thetao)
            s = arrays["so"][idx]
            if rec.so is None or math.isnan(rec.so):
                assert s == -32767
            else:
                assert s * 0.25 - 1000.0 == pytest.approx(rec.so, abs=0.125)


def pd_timestamp(t):
    import pandas as pd

    ts = pd.Timestamp(t)
    return ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts
