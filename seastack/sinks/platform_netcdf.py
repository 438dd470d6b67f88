"""One NetCDF file per platform, written as a stream of blocks.

A file holds a platform's rectangle of times by depth levels, variable after variable. Tasks turn
runs of neighbouring rows into blocks of encoded values, one for each variable. Sorted by variable,
time and level, the blocks behind a platform's header are its file, byte for byte. One task joins
them while it reads them, so no task ever holds a whole platform.

A file appears under its name only when it is complete: a task that fails halfway, or runs twice,
leaves no broken file.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastack.session import scratch_folder
from seastack.sinks.grid_netcdf import NC_CHAR, NC_DOUBLE, NC_INT, classic_header
from seastack.sinks.grid_zarr import _filesystem
from seastack.sinks.naming import free_target, resolved
from seastack.tables import stored

DOUBLE_FILL = 9.969209968386869e36
INT_FILL = -2147483647
AXES = ["platform_id", "time", "depth_level"]
MEASURES = ["TEMP", "PSAL", "DOX1", "CPHL"]
#: Values that are read back at once.
READ_VALUES = 1 << 20

BLOCKS = (
    "platform_id string, place int, time timestamp, depth_level int, wanted array<int>, block binary, levels bigint, filled bigint"
)
REPORT = "platform_id string, file_name string, times bigint, levels bigint, variables array<string>, filled bigint"


def _contents(profiles: DataFrame, columns: list[str]) -> DataFrame:
    """Per platform: its numbers of times and levels, and of non-null values in each column."""
    return profiles.groupBy("platform_id").agg(
        F.countDistinct("time").alias("times"),
        (F.max("depth_level") + 1).cast("bigint").alias("levels"),
        F.struct(*[F.count(c).alias(c) for c in columns]).alias("counts"),
    )


def _attribute(value):
    if value is None:
        return ""
    if isinstance(value, dt.datetime):
        return value.isoformat() + "Z"
    return (NC_DOUBLE, [value]) if isinstance(value, (int, float)) else str(value)


def _headers(contents: DataFrame, summary: DataFrame, columns: list[str], integers: set[str]) -> DataFrame:
    """The header block of every file. It also says which columns the file keeps.

    `contents` has the numbers of times and levels of each platform, and the places of its columns with values.
    """
    facts = [c for c in summary.columns if c != "platform_id"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                shape = [("time", row["times"]), ("depth_level", row["levels"])]
                kept = row["kept"]
                time = {"units": "seconds since 1970-01-01 00:00:00", "calendar": "standard", "standard_name": "time"}
                variables = [
                    {"name": "depth_level", "dims": ["depth_level"], "nc_type": NC_INT, "attrs": {}, "bytes": 4 * row["levels"]},
                    {"name": "time", "dims": ["time"], "nc_type": NC_DOUBLE, "attrs": time, "bytes": 8 * row["times"]},
                ]
                for i in kept:
                    kind, width, fill = (NC_INT, 4, INT_FILL) if columns[i] in integers else (NC_DOUBLE, 8, DOUBLE_FILL)
                    variables.append({
                        "name": columns[i], "dims": ["time", "depth_level"], "nc_type": kind,
                        "attrs": {"_FillValue": (kind, [fill])}, "bytes": width * row["times"] * row["levels"],
                    })
                about = {"Conventions": "CF-1.6", "platform_id": row["platform_id"]}
                about |= {name: _attribute(row["facts"][name] if row["facts"] else None) for name in facts}
                data = classic_header(shape, variables, about) + np.arange(row["levels"], dtype=">i4").tobytes()
                out.append({"platform_id": row["platform_id"], "place": -2, "wanted": [-1, *kept], "block": data})
            yield from _batches(out)

    rows = contents.join(summary.select("platform_id", F.struct(*facts).alias("facts")), "platform_id", "left")
    return rows.mapInArrow(encode, BLOCKS)


_BLOCK_TYPES = pa.schema([
    ("platform_id", pa.string()), ("place", pa.int32()), ("time", pa.timestamp("us", "UTC")),
    ("depth_level", pa.int32()), ("wanted", pa.list_(pa.int32())), ("block", pa.binary()),
    ("levels", pa.int64()), ("filled", pa.int64()),
])


def _batches(rows: list[dict]) -> list[pa.RecordBatch]:
    return pa.Table.from_pylist(rows, _BLOCK_TYPES).to_batches()


def _value_blocks(profiles: DataFrame, columns: list[str], integers: set[str]) -> DataFrame:
    """The values of neighbouring rows as one block per variable; place -1 is the time axis.

    Each block says how many levels its rows reach and how many of its values are not null.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            platform = batch.column(0).dictionary_encode().indices.to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(platform)) + 1).tolist(), len(platform)]
            out = []
            for lo, hi in zip(cuts, cuts[1:]):
                run = batch.slice(lo, hi - lo)
                first = {a: run.column(i)[0].as_py() for i, a in enumerate(AXES)}
                first["levels"] = pc.max(run.column(2)).as_py() + 1
                steps = run.filter(pc.equal(run.column(2), 0)).column(1).cast(pa.int64())
                data = (steps.to_numpy() / 1e6).astype(">f8").tobytes()
                out.append({**first, "place": -1, "filled": len(steps), "block": data})
                for i, name in enumerate(columns):
                    values, (fill, kind) = run.column(3 + i), (INT_FILL, ">i4") if name in integers else (DOUBLE_FILL, ">f8")
                    data = values.fill_null(fill).to_numpy().astype(kind).tobytes()
                    out.append({**first, "place": i, "filled": len(values) - values.null_count, "block": data})
            yield from _batches(out)

    rows = profiles.select(*AXES, *columns)
    return rows.repartitionByRange(*AXES).sortWithinPartitions(*AXES).mapInArrow(encode, BLOCKS)


def netcdf_layout(file) -> tuple[dict, dict, dict]:
    """(dimensions, global attributes, variables) of an open classic NetCDF file.

    Variables map a name to (shape, numpy type, first byte, attributes).
    """

    def numbers(kind: str, count: int = 1):
        return struct.unpack(f">{count}{kind}", file.read(count * struct.calcsize(f">{kind}")))

    def name() -> str:
        size = numbers("i")[0]
        return file.read(size + -size % 4)[:size].decode()

    def attributes() -> dict:
        found = {}
        for _ in range(numbers("i", 2)[1]):
            key, (kind, count) = name(), numbers("i", 2)
            width = np.dtype(types[kind]).itemsize * count
            raw = file.read(width + -width % 4)[:width]
            found[key] = raw.decode() if kind == NC_CHAR else np.frombuffer(raw, types[kind])
        return found

    types = {2: "S1", 3: ">i2", 4: ">i4", 5: ">f4", 6: ">f8"}
    file.read(8)
    dims = [(name(), numbers("i")[0]) for _ in range(numbers("i", 2)[1])]
    about, variables = attributes(), {}
    for _ in range(numbers("i", 2)[1]):
        key = name()
        shape = tuple(dims[i][1] for i in numbers("i", numbers("i")[0]))
        attrs, kind, _, begin = attributes(), numbers("i")[0], numbers("i"), numbers("q")[0]
        variables[key] = (shape, types[kind], begin, attrs)
    return dict(dims), about, variables


def _read_back(files: DataFrame, folder: str) -> DataFrame:
    """What each written file holds, read in pieces."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _filesystem(folder)
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                with store.open_input_file(posixpath.join(base, row["file_name"])) as file:
                    dims, _, variables = netcdf_layout(file)
                    filled = 0
                    for name in set(MEASURES) & set(variables):
                        shape, kind, begin, _ = variables[name]
                        left, width = shape[0] * shape[1], np.dtype(kind).itemsize
                        file.seek(begin)
                        while left:
                            values = np.frombuffer(file.read(min(left, READ_VALUES) * width), kind)
                            filled, left = filled + int((values != DOUBLE_FILL).sum()), left - len(values)
                names = sorted(set(variables) - {"time", "depth_level"})
                out.append({**row, "times": dims["time"], "levels": dims["depth_level"], "variables": names, "filled": filled})
            schema = pa.schema([
                ("platform_id", pa.string()), ("file_name", pa.string()), ("times", pa.int64()), ("levels", pa.int64()),
                ("variables", pa.list_(pa.string())), ("filled", pa.int64()),
            ])
            yield from pa.Table.from_pylist(out, schema).to_batches()

    return files.mapInArrow(read, REPORT)


def write_platform_netcdf(
    profiles: DataFrame,
    summary: DataFrame | None,
    output_dir: str,
    overwrite: bool = False,
    skip_existing: bool = False,
    dry_run: bool = False,
) -> DataFrame:
    """Write `<platform_id>.nc` for every platform of dense profiles; returns what each file holds.

    `summary` has a row per platform; its columns become global attributes. Columns without any
    value for a platform are left out of its file. An existing folder gets the lowest free
    '_(n)' name, unless it is to be overwritten or skipped; skipping returns no rows. A dry run
    writes nothing, needs no summary and reports what the files would hold.
    """
    spark = profiles.sparkSession
    columns = sorted(c for c in profiles.columns if c not in AXES)
    integers = {name for name, kind in profiles.dtypes if kind in ("int", "bigint") and name in columns}
    if dry_run:
        names = F.filter(F.array(*[F.when(F.col(f"counts.{c}") > 0, F.lit(c)) for c in columns]), lambda c: c.isNotNull())
        return _contents(profiles, columns).select(
            "platform_id", F.concat("platform_id", F.lit(".nc")).alias("file_name"), "times", "levels",
            names.alias("variables"), sum(F.col(f"counts.{c}") for c in MEASURES if c in columns).alias("filled"),
        )
    target = free_target(spark, posixpath.dirname(output_dir), posixpath.basename(output_dir), overwrite, skip_existing)
    if target is None:
        return spark.createDataFrame([], REPORT)
    work, folder = scratch_folder(spark, "platform-files"), resolved(spark, target)
    values = stored(_value_blocks(profiles, columns, integers), "platform-blocks")
    place, filled = F.col("place"), F.col("filled")
    contents = values.groupBy("platform_id").agg(
        F.sum(F.when(place == -1, filled)).alias("times"),
        F.max("levels").alias("levels"),
        F.sort_array(F.collect_set(F.when((place >= 0) & (filled > 0), place))).alias("kept"),
    )
    blocks = _headers(contents, summary, columns, integers).union(values).drop("levels", "filled")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _filesystem(folder)
        store.create_dir(base, recursive=True)
        platform, wanted, file, part = None, set(), None, ""

        def close() -> Iterator[pa.RecordBatch]:
            if file is not None:
                file.close()
                store.move(part, posixpath.join(base, f"{platform}.nc"))
                yield pa.RecordBatch.from_arrays([pa.array([platform]), pa.array([f"{platform}.nc"])], ["platform_id", "file_name"])

        for batch in batches:
            for name, place, chosen, block in zip(*(batch.column(i) for i in (0, 1, 4, 5))):
                if place.as_py() == -2:
                    yield from close()
                    platform, wanted = name.as_py(), set(chosen.as_py())
                    part = posixpath.join(base, f".{platform}.{uuid.uuid4().hex}")
                    file = store.open_output_stream(part)
                if place.as_py() == -2 or place.as_py() in wanted:
                    file.write(block.as_buffer())
        yield from close()

    files = (
        blocks.repartition("platform_id").sortWithinPartitions("platform_id", "place", "time", "depth_level")
        .mapInArrow(write, "platform_id string, file_name string")
    )
    files.write.parquet(f"{work}/files")
    written = spark.read.schema("platform_id string, file_name string").parquet(f"{work}/files")
    _read_back(written, folder).write.parquet(f"{work}/report")
    return spark.read.schema(REPORT).parquet(f"{work}/report")
