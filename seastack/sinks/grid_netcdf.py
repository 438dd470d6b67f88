"""NetCDF output of grid cells: one classic-format file per dataset and time step.

A NetCDF file is a single object. A whole cube in one file would send the
whole cube through one task, so the output is split on time, as the
split-on-time option of a subset does. Each group (one dataset at one time
step) is one time slice of the cube. It is written by its own task with
`applyInPandas`, and its size is bounded by the grid's horizontal and
vertical extent, not by the length of the archive.

Files use the 64-bit-offset classic format (CDF-2), which any NetCDF reader
opens. Axis variables get no `_FillValue`. A variable with packing in its
`Encoding` is written packed as 16-bit integers with `scale_factor`,
`add_offset` and an integer `_FillValue`. Other variables are 32-bit floats
whose `_FillValue` is the float default. Column metadata (standard names,
units, valid range) becomes variable attributes.
"""

from __future__ import annotations

import posixpath
import struct

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seastack.operators.conventions import COORDINATE_ATTRIBUTES, Encoding
from seastack.sinks.grid_zarr import _write_bytes

# Classic-format type codes and tags.
NC_CHAR, NC_SHORT, NC_INT, NC_FLOAT, NC_DOUBLE = 2, 3, 4, 5, 6
NC_DIMENSION, NC_VARIABLE, NC_ATTRIBUTE = 10, 11, 12
FLOAT_FILL = 9.969209968386869e36
SHORT_FILL = -32767

_NUMPY = {NC_SHORT: ">i2", NC_INT: ">i4", NC_FLOAT: ">f4", NC_DOUBLE: ">f8"}

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("dataset_id", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("path", T.StringType()),
        T.StructField("cells", T.LongType()),
        T.StructField("bytes", T.LongType()),
    ]
)


def _pad(n: int) -> bytes:
    return b"\x00" * ((4 - n % 4) % 4)


def _name(text: str) -> bytes:
    raw = text.encode("utf-8")
    return struct.pack(">i", len(raw)) + raw + _pad(len(raw))


def _attribute(name: str, value) -> bytes:
    if isinstance(value, str):
        raw = value.encode("utf-8")
        return _name(name) + struct.pack(">ii", NC_CHAR, len(raw)) + raw + _pad(len(raw))
    nc_type, arr = value
    data = np.asarray(arr, dtype=_NUMPY[nc_type]).ravel().tobytes()
    return _name(name) + struct.pack(">ii", nc_type, len(np.atleast_1d(arr))) + data + _pad(len(data))


def _attributes(attrs: dict) -> bytes:
    if not attrs:
        return b"\x00" * 8
    return struct.pack(">ii", NC_ATTRIBUTE, len(attrs)) + b"".join(_attribute(k, v) for k, v in attrs.items())


def classic_header(dims: list[tuple[str, int]], variables: list[dict], global_attrs: dict) -> bytes:
    """Header of a 64-bit-offset classic NetCDF file with fixed-size variables.

    `variables` holds dicts with name, dims (names), nc_type, attrs and bytes,
    the padded size of the data. The data of all variables follows the header
    in the same order.
    """
    dim_index = {name: i for i, (name, _) in enumerate(dims)}

    def header(begins: list[int]) -> bytes:
        out = [b"CDF\x02", struct.pack(">i", 0)]
        out.append(struct.pack(">ii", NC_DIMENSION, len(dims)) + b"".join(
            _name(n) + struct.pack(">i", size) for n, size in dims))
        out.append(_attributes(global_attrs))
        body = []
        for v, begin in zip(variables, begins):
            body.append(
                _name(v["name"])
                + struct.pack(">i", len(v["dims"]))
                + b"".join(struct.pack(">i", dim_index[d]) for d in v["dims"])
                + _attributes(v["attrs"])
                # readers take the size of larger variables from their dimensions
                + struct.pack(">iI", v["nc_type"], min(v["bytes"], 0xFFFFFFFF))
                + struct.pack(">q", begin)
            )
        out.append(struct.pack(">ii", NC_VARIABLE, len(variables)) + b"".join(body))
        return b"".join(out)

    begins, offset = [], len(header([0] * len(variables)))
    for v in variables:
        begins.append(offset)
        offset += v["bytes"]
    return header(begins)


def encode_classic(dims: list[tuple[str, int]], variables: list[dict], global_attrs: dict) -> bytes:
    """Bytes of a classic NetCDF file.

    `variables` holds dicts with name, dims (names), nc_type, attrs and data
    (a numpy array in C order of the variable's shape).
    """
    payloads = []
    for v in variables:
        raw = np.ascontiguousarray(v["data"], dtype=_NUMPY[v["nc_type"]]).tobytes()
        payloads.append(raw + _pad(len(raw)))
    sized = [{**v, "bytes": len(payload)} for v, payload in zip(variables, payloads)]
    return classic_header(dims, sized, global_attrs) + b"".join(payloads)


def write_grid_netcdf(
    cells: DataFrame,
    output_dir: str,
    encodings: dict[str, Encoding] | None = None,
) -> DataFrame:
    """Write `<output_dir>/<dataset_id>/<dataset_id>_<YYYYmmddTHHMMSS>.nc` per dataset and time.

    `cells` holds dataset_id, time, a vertical axis (depth or elevation),
    latitude, longitude and the variables, decoded. Returns one row per
    file written, read back from a report table written next to the files.
    """
    spark = cells.sparkSession
    encodings = encodings or {}
    vertical = "depth" if "depth" in cells.columns else "elevation"
    axes = [vertical, "latitude", "longitude"]
    variables = [c for c in cells.columns if c not in ("dataset_id", "time", *axes)]
    meta = {f.name: dict(f.metadata or {}) for f in cells.schema.fields}
    rows = cells.select(
        "dataset_id", "time", (F.unix_micros("time") / F.lit(1_000_000.0)).alias("__seconds"),
        *[F.col(a).cast("double").alias(a) for a in axes],
        *[F.col(v).cast("double").alias(v) for v in variables],
    )
    writer = _slice_writer(output_dir, axes, variables, meta, encodings)
    report = rows.groupBy("dataset_id", "time").applyInPandas(writer, REPORT_SCHEMA)
    report_path = posixpath.join(output_dir, "_files")
    report.write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(report_path)


def _slice_writer(output_dir, axes, variables, meta, encodings):
    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        ds = pdf["dataset_id"].iloc[0]
        t = pdf["time"].iloc[0]
        seconds = float(pdf["__seconds"].iloc[0])
        values = {a: np.unique(pdf[a].to_numpy(dtype="float64")) for a in axes}
        idx = tuple(np.searchsorted(values[a], pdf[a].to_numpy(dtype="float64")) for a in axes)
        shape = (1, *[len(values[a]) for a in axes])
        dims = [("time", 1)] + [(a, len(values[a])) for a in axes]
        out_vars = [{
            "name": "time", "dims": ["time"], "nc_type": NC_DOUBLE, "data": np.array([seconds]),
            "attrs": {k: v for k, v in COORDINATE_ATTRIBUTES["time"].items()},
        }]
        for a in axes:
            attrs = {**COORDINATE_ATTRIBUTES.get(a, {}), **{k: str(v) for k, v in meta.get(a, {}).items()}}
            out_vars.append({"name": a, "dims": [a], "nc_type": NC_FLOAT, "data": values[a], "attrs": attrs})
        for v in variables:
            enc = encodings.get(v)
            data = pdf[v].to_numpy(dtype="float64")
            attrs = {k: val for k, val in meta.get(v, {}).items() if isinstance(val, str)}
            for k in ("valid_min", "valid_max"):
                if k in meta.get(v, {}):
                    attrs[k] = (NC_FLOAT, [meta[v][k]])
            if enc is not None and (enc.scale_factor != 1.0 or enc.add_offset != 0.0):
                arr = np.full(shape, SHORT_FILL, dtype="int64")
                packed = np.round((data - enc.add_offset) / enc.scale_factor)
                packed = np.where(np.isnan(packed), SHORT_FILL, packed).astype("int64")
                arr[(0, *idx)] = packed
                attrs.update({"scale_factor": (NC_DOUBLE, [enc.scale_factor]),
                              "add_offset": (NC_DOUBLE, [enc.add_offset]),
                              "_FillValue": (NC_SHORT, [SHORT_FILL])})
                out_vars.append({"name": v, "dims": ["time", *axes], "nc_type": NC_SHORT, "data": arr, "attrs": attrs})
            else:
                arr = np.full(shape, FLOAT_FILL, dtype="float64")
                arr[(0, *idx)] = np.where(np.isnan(data), FLOAT_FILL, data)
                attrs["_FillValue"] = (NC_FLOAT, [FLOAT_FILL])
                out_vars.append({"name": v, "dims": ["time", *axes], "nc_type": NC_FLOAT, "data": arr, "attrs": attrs})
        blob = encode_classic(dims, out_vars, {"Conventions": "CF-1.6", "dataset_id": ds})
        name = f"{ds}/{ds}_{pd.Timestamp(t).strftime('%Y%m%dT%H%M%S')}.nc"
        _write_bytes(output_dir, name, blob)
        return pd.DataFrame([{"dataset_id": ds, "time": t, "path": name, "cells": len(pdf), "bytes": len(blob)}])

    return write
