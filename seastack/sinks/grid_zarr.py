"""Zarr v2 output of grid cells: one store per dataset, one file per chunk.

Each axis becomes a 1-D coordinate array and each variable an N-D array over
(time, vertical, latitude, longitude) or (time, y, x). A cell's position on
an axis is the rank of its value among the axis's distinct values; those
axis tables are small (one row per grid line) and joined back to the cells.
The cells are then grouped by chunk, and each group, at most one chunk's
cells for every variable, is written by its own task with `applyInPandas`:
nothing larger than a chunk meets one task, and nothing of the data passes
through the driver. The driver writes only the small JSON metadata files.

Files are written through `pyarrow.fs`, so the target can be a local or
shared folder, HDFS or an object store.
"""

from __future__ import annotations

import json
import posixpath
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Axis columns in the order of array dimensions.
DIMENSION_ORDER = ["time", "depth", "elevation", "latitude", "longitude", "y", "x"]

# Default chunk lengths per axis (about 256 KB of float32 per chunk).
DEFAULT_CHUNKS = {"time": 1, "depth": 1, "elevation": 1, "latitude": 256, "longitude": 256, "y": 256, "x": 256}

# Largest axis table broadcast to the cells (rows across datasets and axes).
BROADCAST_AXIS_ROWS = 2_000_000

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("dataset_id", T.StringType()),
        T.StructField("variable", T.StringType()),
        T.StructField("chunk_key", T.StringType()),
        T.StructField("cells", T.LongType()),
        T.StructField("bytes", T.LongType()),
    ]
)


def _filesystem(root: str):
    from pyarrow import fs

    filesystem, path = fs.FileSystem.from_uri(root if "://" in root else "file://" + root)
    return filesystem, path


def _write_bytes(root: str, relative: str, data: bytes) -> None:
    filesystem, base = _filesystem(root)
    target = posixpath.join(base, relative)
    filesystem.create_dir(posixpath.dirname(target), recursive=True)
    with filesystem.open_output_stream(target) as out:
        out.write(data)


def _dtype_of(field: T.StructField) -> str:
    if isinstance(field.dataType, T.FloatType):
        return "<f4"
    if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
        return "<f8"
    return "<f8"


def _axis_values(cells: DataFrame, dim: str):
    v = F.col(dim)
    if dim == "time":
        v = F.unix_micros(F.col(dim)) / F.lit(1_000_000.0)
    return v.cast("double")


def axis_positions(cells: DataFrame, dims: list[str]) -> DataFrame:
    """(dataset_id, axis, value, position) for every distinct axis value.

    Built from the distinct values only, so its size is the number of grid
    lines, not of cells.
    """
    parts = [
        cells.select("dataset_id", F.lit(d).alias("axis"), _axis_values(cells, d).alias("value")).distinct()
        for d in dims
    ]
    axes = parts[0]
    for p in parts[1:]:
        axes = axes.unionByName(p)
    w = Window.partitionBy("dataset_id", "axis").orderBy("value")
    return axes.select("dataset_id", "axis", "value", (F.row_number().over(w) - 1).alias("position"))


def write_grid_zarr(
    cells: DataFrame,
    output_dir: str,
    chunks: dict[str, int] | None = None,
    compression_level: int = 1,
) -> DataFrame:
    """Write every dataset of `cells` as `<output_dir>/<dataset_id>.zarr`.

    `cells` holds dataset_id, the axis columns and one column per variable.
    Missing cells are NaN, the arrays' fill value. Returns one row per chunk
    file written (dataset, variable, chunk key, cells, bytes), read back from
    a small report table written next to the stores, so the chunks are
    written exactly once.
    """
    spark = cells.sparkSession
    chunks = {**DEFAULT_CHUNKS, **(chunks or {})}
    dims = [d for d in DIMENSION_ORDER if d in cells.columns]
    variables = [c for c in cells.columns if c not in dims and c != "dataset_id"]
    fields = {f.name: f for f in cells.schema.fields}
    positions = axis_positions(cells, dims).cache()
    try:
        sizes = positions.groupBy("dataset_id", "axis").agg(F.count(F.lit(1)).alias("n")).collect()
        shape: dict[str, dict[str, int]] = {}
        for r in sizes:
            shape.setdefault(r["dataset_id"], {})[r["axis"]] = int(r["n"])
        total_axis_rows = sum(n for s in shape.values() for n in s.values())
        _write_metadata(output_dir, shape, dims, variables, fields, chunks, compression_level)

        # Coordinate arrays: one chunk each, one task per (dataset, axis).
        coord_report = positions.groupBy("dataset_id", "axis").applyInPandas(
            _coordinate_writer(output_dir, {d: _dtype_of(fields[d]) for d in dims}, compression_level),
            REPORT_SCHEMA,
        )

        # Variable chunks: cells keyed by their chunk on every axis.
        keyed = cells
        for d in dims:
            side = positions.where(F.col("axis") == d).select(
                "dataset_id", F.col("value").alias(f"__v_{d}"), F.col("position").alias(f"__i_{d}")
            )
            if total_axis_rows <= BROADCAST_AXIS_ROWS:
                side = F.broadcast(side)
            keyed = keyed.withColumn(f"__v_{d}", _axis_values(keyed, d)).join(
                side, ["dataset_id", f"__v_{d}"]
            )
        chunk_cols = [(F.col(f"__i_{d}") / F.lit(chunks[d])).cast("long").alias(f"__c_{d}") for d in dims]
        keyed = keyed.select(
            "dataset_id",
            *[F.col(f"__i_{d}") for d in dims],
            *chunk_cols,
            *[F.col(v).cast("double").alias(v) for v in variables],
        )
        var_report = keyed.groupBy("dataset_id", *[f"__c_{d}" for d in dims]).applyInPandas(
            _chunk_writer(output_dir, dims, variables, chunks, {v: _dtype_of(fields[v]) for v in variables},
                          compression_level),
            REPORT_SCHEMA,
        )
        report_path = posixpath.join(output_dir, "_chunks")
        coord_report.unionByName(var_report).write.mode("overwrite").parquet(report_path)
    finally:
        positions.unpersist()
    return spark.read.parquet(report_path)


def _write_metadata(output_dir, shape, dims, variables, fields, chunks, level) -> None:
    from seastack.operators.conventions import COORDINATE_ATTRIBUTES

    compressor = {"id": "zlib", "level": level}
    for ds, sizes in shape.items():
        store = f"{ds}.zarr"
        _write_bytes(output_dir, f"{store}/.zgroup", json.dumps({"zarr_format": 2}).encode())
        _write_bytes(output_dir, f"{store}/.zattrs", json.dumps({"dataset_id": ds}).encode())
        for d in dims:
            meta = {
                "zarr_format": 2, "shape": [sizes[d]], "chunks": [sizes[d]], "dtype": _dtype_of(fields[d]),
                "compressor": compressor, "fill_value": None, "order": "C", "filters": None,
            }
            attrs = {"_ARRAY_DIMENSIONS": [d], **COORDINATE_ATTRIBUTES.get(d, {})}
            attrs.update({k: v for k, v in (fields[d].metadata or {}).items()})
            _write_bytes(output_dir, f"{store}/{d}/.zarray", json.dumps(meta).encode())
            _write_bytes(output_dir, f"{store}/{d}/.zattrs", json.dumps(attrs).encode())
        for v in variables:
            meta = {
                "zarr_format": 2, "shape": [sizes[d] for d in dims], "chunks": [chunks[d] for d in dims],
                "dtype": _dtype_of(fields[v]), "compressor": compressor, "fill_value": "NaN", "order": "C",
                "filters": None,
            }
            attrs = {"_ARRAY_DIMENSIONS": dims, **(fields[v].metadata or {})}
            _write_bytes(output_dir, f"{store}/{v}/.zarray", json.dumps(meta).encode())
            _write_bytes(output_dir, f"{store}/{v}/.zattrs", json.dumps(attrs).encode())


def _coordinate_writer(output_dir: str, dtypes: dict[str, str], level: int):
    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        ds, axis = pdf["dataset_id"].iloc[0], pdf["axis"].iloc[0]
        values = pdf.sort_values("position")["value"].to_numpy(dtype=dtypes[axis])
        data = zlib.compress(values.tobytes(), level)
        _write_bytes(output_dir, f"{ds}.zarr/{axis}/0", data)
        return pd.DataFrame([{"dataset_id": ds, "variable": axis, "chunk_key": "0",
                              "cells": len(values), "bytes": len(data)}])

    return write


def _chunk_writer(output_dir: str, dims: list[str], variables: list[str], chunks: dict, dtypes: dict, level: int):
    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        ds = pdf["dataset_id"].iloc[0]
        key = [int(pdf[f"__c_{d}"].iloc[0]) for d in dims]
        shape = tuple(chunks[d] for d in dims)
        local = tuple(pdf[f"__i_{d}"].to_numpy() - k * chunks[d] for d, k in zip(dims, key))
        name = ".".join(str(k) for k in key)
        out = []
        for v in variables:
            arr = np.full(shape, np.nan, dtype=dtypes[v])
            arr[local] = pdf[v].to_numpy(dtype="float64").astype(dtypes[v])
            data = zlib.compress(arr.tobytes(order="C"), level)
            _write_bytes(output_dir, f"{ds}.zarr/{v}/{name}", data)
            out.append({"dataset_id": ds, "variable": v, "chunk_key": name,
                        "cells": int(len(pdf)), "bytes": len(data)})
        return pd.DataFrame(out)

    return write
