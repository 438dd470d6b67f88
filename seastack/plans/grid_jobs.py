"""Jobs over the gridded cubes (`grid_cells`) and the polar cube (`polar_cells`).

Each function takes a session and the folder holding the tables and returns
a DataFrame. Request parameters default to a representative request and can
be overridden.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastack.functions import labels as L
from seastack.functions.longitudes import longitude_lower_value, longitude_upper_value
from seastack.functions.tiles import arithmetic_tile, geometric_tile
from seastack.operators import grid as G
from seastack.operators.axes import Axis, micros_to_datetime
from seastack.tables import read_table

log = logging.getLogger(__name__)

UTC = dt.timezone.utc


def _t(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(UTC)


def _grid(spark: SparkSession, data_dir: str, prefix: str | None = None) -> DataFrame:
    g = read_table(spark, data_dir, "grid_cells")
    if prefix:
        g = g.where(F.col("dataset_id").startswith(prefix))
    return g


def scan_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell with NaN and fill values decoded to null."""
    return G.scan_grid(_grid(spark, data_dir))


def select_variables(
    spark: SparkSession, data_dir: str, variables=("sea_water_salinity", "thetao")
) -> DataFrame:
    """Axis columns plus the requested variables, by short or standard name."""
    return G.select_variables(_grid(spark, data_dir), list(variables))


def select_inside(spark: SparkSession, data_dir: str, lower=-10.5, upper=20.25) -> DataFrame:
    """Cells whose latitude lies in [lower, upper], per dataset."""
    return G.select_axis(_grid(spark, data_dir), G.LATITUDE, lower, upper, "inside")


def select_outside(spark: SparkSession, data_dir: str, lower=-10.3, upper=20.1) -> DataFrame:
    """Latitude bounds widened to the enclosing grid values."""
    return G.select_axis(_grid(spark, data_dir), G.LATITUDE, lower, upper, "outside")


def select_nearest(spark: SparkSession, data_dir: str, lower=-10.3, upper=20.1) -> DataFrame:
    """Latitude bounds moved to the closest grid values."""
    return G.select_axis(_grid(spark, data_dir), G.LATITUDE, lower, upper, "nearest")


def select_longitude(spark: SparkSession, data_dir: str, lower=370.0, upper=395.0) -> DataFrame:
    """A longitude range given in any multiple of 360 degrees."""
    return G.select_axis(_grid(spark, data_dir), G.LONGITUDE, lower, upper, "inside")


def select_antimeridian(spark: SparkSession, data_dir: str, lower=170.0, upper=190.0) -> DataFrame:
    """A longitude range across 180 degrees, with relabelled longitudes."""
    return G.select_axis(_grid(spark, data_dir), G.LONGITUDE, lower, upper, "inside")


def select_time(
    spark: SparkSession,
    data_dir: str,
    start="2024-03-01T00:00:00Z",
    end="2024-06-30T23:59:59Z",
) -> DataFrame:
    """Cells in a closed UTC time interval."""
    return G.select_axis(_grid(spark, data_dir), G.TIME, _t(start), _t(end), "inside")


def select_depth(spark: SparkSession, data_dir: str, lower=5.0, upper=100.0) -> DataFrame:
    """Cells in a depth interval, reporting depth instead of elevation."""
    rows = G.select_axis(_grid(spark, data_dir), G.DEPTH, lower, upper, "inside")
    return G.with_depth(rows)


def select_point(
    spark: SparkSession,
    data_dir: str,
    depth=11.7,
    longitude=-9.12,
    latitude=33.37,
    time="2023-04-26T17:05:02Z",
) -> DataFrame:
    """The one cell column nearest to a single depth, position and instant."""
    t = _t(time)
    req = G.GridRequest(
        longitude=(longitude, longitude),
        latitude=(latitude, latitude),
        depth=(depth, depth),
        time=(t, t),
        method="inside",
    )
    return G.subset(_grid(spark, data_dir), req).rows


def retention_clamp(
    spark: SparkSession,
    data_dir: str,
    valid_start="2024-01-01T00:00:00Z",
    start="2023-06-01T00:00:00Z",
    end="2024-03-01T00:00:00Z",
    prefix="glo_phy_",
) -> DataFrame:
    """Time cut whose start is raised to the dataset's first valid date."""
    effective = max(_t(start), _t(valid_start))
    return G.select_axis(_grid(spark, data_dir, prefix), G.TIME, effective, _t(end), "inside")


# -- the flagship cut-out ---------------------------------------------------

FLAGSHIP = G.GridRequest(
    variables=["thetao"],
    longitude=(150.0, 210.0),
    latitude=(-10.0, 10.0),
    depth=(1.0, 200.0),
    time=(_t("2023-03-01T00:00:00Z"), _t("2024-06-01T00:00:00Z")),
    method="outside",
)


class RequestError(ValueError):
    """A request that cannot be served (no overlap, no restriction...)."""


def bound_status(lo, hi, mn, mx) -> str:
    """'invalid', 'disjoint', 'contained' or 'partial' for [lo, hi] vs [mn, mx]."""
    lo = mn if lo is None else lo
    hi = mx if hi is None else hi
    if mn > mx:
        mn, mx = mx, mn
    if lo > hi:
        return "invalid"
    if hi < mn or lo > mx:
        return "disjoint"
    if mn <= lo and hi <= mx:
        return "contained"
    return "partial"


def longitude_status(lo, hi, mn, mx) -> str:
    """Longitude variant: wraps, and a global extent contains everything."""
    if mn > mx:
        mn, mx = mx, mn
    is_global = mn <= -180 or mx >= 180
    if lo is not None and hi is not None and hi - lo >= 360:
        return "contained" if is_global else "partial"
    lo = mn if lo is None else longitude_lower_value(lo)
    hi = mx if hi is None else longitude_upper_value(hi)
    if is_global:
        return "contained"
    if hi < lo:
        a = bound_status(lo, 180.0, mn, mx)
        b = bound_status(-180.0, hi, mn, mx)
        if a == b == "contained":
            return "contained"
        if a == b == "disjoint":
            return "disjoint"
        return "partial"
    return bound_status(lo, hi, mn, mx)


def validate(request: G.GridRequest, resolved, stored_extents: dict) -> list[tuple[str, str, str]]:
    """Per dataset and axis, the status of the request's bounds.

    Raises RequestError when an axis is disjoint, or partial under
    strict-inside; logs a warning for partial overlap otherwise.
    """
    out = []
    for r in resolved:
        ext = stored_extents.get(r.dataset_id, {})
        checks = []
        if "longitude" in ext and any(b is not None for b in request.longitude):
            checks.append(("longitude", longitude_status(*request.longitude, *ext["longitude"])))
        for name, bounds in (("latitude", request.latitude), ("depth", request.depth)):
            if name in ext and any(b is not None for b in bounds):
                checks.append((name, bound_status(*bounds, *ext[name])))
        if "time" in ext and any(b is not None for b in request.time):
            lo, hi = (
                None if b is None else float(int(b.timestamp() * 1_000_000)) for b in request.time
            )
            checks.append(("time", bound_status(lo, hi, *ext["time"])))
        for axis, status in checks:
            out.append((r.dataset_id, axis, status))
            if status == "invalid":
                raise RequestError(f"{r.dataset_id}: minimum {axis} above maximum")
            if status == "disjoint":
                raise RequestError(f"{r.dataset_id}: requested {axis} outside the dataset")
            if status == "partial":
                if request.method == "strict-inside":
                    raise RequestError(f"{r.dataset_id}: requested {axis} not inside the dataset")
                log.warning("%s: requested %s only partly inside the dataset", r.dataset_id, axis)
    return out


def stored_extents(grid: DataFrame) -> dict:
    """Min and max of each stored axis per dataset (axis-sized, one pass)."""
    row_aggs = []
    for name, col in (("longitude", "longitude"), ("latitude", "latitude"), ("elevation", "elevation")):
        if col in grid.columns:
            row_aggs += [F.min(col).alias(f"{name}_min"), F.max(col).alias(f"{name}_max")]
    if "time" in grid.columns:
        row_aggs += [
            F.min(F.unix_micros("time")).alias("time_min"),
            F.max(F.unix_micros("time")).alias("time_max"),
        ]
    out = {}
    for r in grid.groupBy("dataset_id").agg(*row_aggs).collect():
        e = {}
        for name in ("longitude", "latitude", "time"):
            if f"{name}_min" in r:
                e[name] = (float(r[f"{name}_min"]), float(r[f"{name}_max"]))
        if "elevation_min" in r:
            e["depth"] = (-float(r["elevation_max"]), -float(r["elevation_min"]))
        out[r["dataset_id"]] = e
    return out


# Axis order and units of the coordinate extents report.
EXTENT_AXES = [
    ("longitude", 1, "degrees_east"),
    ("latitude", 2, "degrees_north"),
    ("time", 3, "seconds since 1970-01-01"),
    ("depth", 4, "m"),
]


def coordinate_extents_of(rows: DataFrame) -> DataFrame:
    """Min, max and unit of each axis of a subset result, in the order x, y, t, z."""
    vals = {
        "longitude": F.col("longitude").cast("double"),
        "latitude": F.col("latitude").cast("double"),
        "time": F.unix_micros("time") / F.lit(1_000_000.0),
        "depth": F.col("depth").cast("double"),
    }
    present = [(n, p, u) for n, p, u in EXTENT_AXES if n in rows.columns]
    agg = rows.groupBy("dataset_id").agg(
        *[F.min(vals[n]).alias(f"{n}_min") for n, _, _ in present],
        *[F.max(vals[n]).alias(f"{n}_max") for n, _, _ in present],
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(n).alias("coordinate_id"),
                    F.lit(p).alias("position"),
                    F.col(f"{n}_min").alias("minimum"),
                    F.col(f"{n}_max").alias("maximum"),
                    F.lit(u).alias("unit"),
                )
                for n, p, u in present
            ]
        )
    )
    return agg.select("dataset_id", stacked.alias("e")).select("dataset_id", "e.*")


def output_size_of(rows: DataFrame, item_bytes: int = 4, n_variables: int = 1) -> DataFrame:
    """Dry-run size estimates of a subset result from its axis counts alone."""
    axes = [c for c in ("time", "depth", "elevation", "latitude", "longitude") if c in rows.columns]
    pairs = F.explode(
        F.array(*[F.struct(F.lit(a).alias("axis"), F.col(a).cast("string").alias("v")) for a in axes])
    )
    counts = (
        rows.select("dataset_id", pairs.alias("p"))
        .select("dataset_id", "p.axis", "p.v")
        .distinct()
        .groupBy("dataset_id", "axis")
        .count()
        .groupBy("dataset_id")
        .agg(F.aggregate(F.collect_list("count"), F.lit(1).cast("long"), lambda a, b: a * b).alias("cells"))
    )
    has_vertical = any(a in ("depth", "elevation") for a in axes)
    columns = len(axes) + n_variables
    bytes_per_field = 10 if has_vertical else 7
    return counts.select(
        "dataset_id",
        F.col("cells"),
        (F.lit(0.013) + F.col("cells") * F.lit(item_bytes * n_variables) / F.lit(1_048_000.0)).alias(
            "binary_mb"
        ),
        (F.col("cells") * F.lit(columns * bytes_per_field) / F.lit(1_048_576.0)).alias("csv_mb"),
    )


@dataclass
class SubsetReport:
    dataset_id: str
    output_name: str
    status: str
    extents: list


def _grid_output_name(dataset_id: str, variables: list[str], ext: dict, extension: str) -> str:
    joined = "-".join(variables)
    vars_part = "multi-vars" if len(joined) > 15 and len(variables) > 1 else joined

    def fmt(x: float) -> str:
        return f"{abs(x):.2f}"

    def rng(a, b, neg, pos):
        if a is None or b is None:
            return ""
        sa = fmt(a) + (neg if a < 0 else pos)
        sb = fmt(b) + (neg if b < 0 else pos)
        return sa if a == b else f"{sa}-{sb}"

    lon = rng(*ext.get("longitude", (None, None)), "W", "E")
    lat = rng(*ext.get("latitude", (None, None)), "S", "N")
    d = ext.get("depth")
    depth = "" if d is None else (f"{fmt(d[0])}m" if d[0] == d[1] else f"{fmt(d[0])}-{fmt(d[1])}m")
    t = ext.get("time")
    dates = ""
    if t is not None:
        a = micros_to_datetime(t[0] * 1_000_000).strftime("%Y-%m-%d")
        b = micros_to_datetime(t[1] * 1_000_000).strftime("%Y-%m-%d")
        dates = a if a == b else f"{a}-{b}"
    name = "_".join(p for p in (dataset_id, vars_part, lon, lat, depth, dates) if p)
    return name[:250] + extension


def run_subset(
    grid: DataFrame,
    request: G.GridRequest,
    output_dir: str | None = None,
    *,
    dry_run: bool = False,
    overwrite: bool = False,
    skip_existing: bool = False,
) -> tuple[DataFrame, list[SubsetReport]]:
    """Validate, cut and optionally write one request on every dataset of `grid`.

    Returns the result rows and one report per dataset (output name,
    coordinate extents, status code '000' written, '001' dry run).
    """
    if not request.restricts():
        raise RequestError("a subset needs at least one restriction")
    result = G.subset(grid, request)
    validate(request, result.resolved, stored_extents(grid))
    rows = result.rows
    ext_rows = coordinate_extents_of(rows).collect()
    by_ds: dict = {}
    for e in ext_rows:
        by_ds.setdefault(e["dataset_id"], {})[e["coordinate_id"]] = (e["minimum"], e["maximum"])
    variables = [c for c in rows.columns if c not in ("dataset_id", "time", "depth", "elevation", "latitude", "longitude")]
    reports = []
    for ds, ext in sorted(by_ds.items()):
        name = _grid_output_name(ds, variables, ext, ".parquet")
        reports.append(
            SubsetReport(ds, name, "001" if dry_run else "000", [(k, *v) for k, v in ext.items()])
        )
    if output_dir and not dry_run:
        from seastack.sinks.naming import free_target

        for rep in reports:
            target = free_target(grid.sparkSession, output_dir, rep.output_name, overwrite, skip_existing)
            if target is None:
                rep.status = "003"
                continue
            rows.where(F.col("dataset_id") == rep.dataset_id).write.mode("overwrite").parquet(target)
            rep.output_name = target
    return rows, reports


def subset_grid_job(spark: SparkSession, data_dir: str, prefix: str = "pac_phy_") -> DataFrame:
    """Thetao across the date line, near the surface, over a year and a quarter.

    Every dataset whose id starts with `prefix` is cut alone with the
    flagship request (method outside); bounds are validated first.
    """
    rows, _ = run_subset(_grid(spark, data_dir, prefix), FLAGSHIP)
    return rows.select("dataset_id", "time", "depth", "latitude", "longitude", "thetao")


def coordinate_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extents of each axis of the flagship cut-out."""
    return coordinate_extents_of(subset_grid_job(spark, data_dir))


def estimate_output_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run size estimates of the flagship cut-out."""
    out = output_size_of(subset_grid_job(spark, data_dir))
    for r in out.where(F.col("csv_mb") > 1000).select("dataset_id").collect():
        log.warning("%s: the CSV output would exceed 1000 MB", r["dataset_id"])
    return out


# -- tiles ------------------------------------------------------------------

def assign_tiles_to(
    grid: DataFrame,
    lengths: dict | None = None,
    depth_ref: float = -0.494,
    depth_length: float = 2.0,
    depth_factor: float = 1.6,
) -> DataFrame:
    """Chunk indices of each cell: arithmetic on time, latitude, longitude,
    geometric on elevation.

    Each axis's reference is its minimum in the dataset and its step the
    smallest gap between its distinct values; both come from the small axis
    tables, joined back by dataset.
    """
    lengths = lengths or {"time": 4, "latitude": 32, "longitude": 64}
    axes = [Axis("time", "time", "time"), Axis("latitude", "latitude"), Axis("longitude", "longitude")]
    from seastack.operators.axes import axis_values
    from pyspark.sql import Window

    vals = axis_values(grid, axes)
    w = Window.partitionBy("dataset_id", "axis").orderBy("v")
    steps = (
        vals.withColumn("gap", F.col("v") - F.lag("v").over(w))
        .groupBy("dataset_id")
        .agg(
            *[F.min(F.when(F.col("axis") == a.name, F.col("v"))).alias(f"ref_{a.name}") for a in axes],
            *[F.min(F.when(F.col("axis") == a.name, F.col("gap"))).alias(f"step_{a.name}") for a in axes],
        )
    )
    # One row per dataset: a small side, broadcast by design.
    j = grid.join(F.broadcast(steps), "dataset_id")

    def tile(a: Axis, micros_per_unit: float = 1.0):
        v = a.value()
        step = F.coalesce(F.col(f"step_{a.name}"), F.lit(1.0))
        return arithmetic_tile(v, F.col(f"ref_{a.name}"), float(lengths[a.name]), step)

    return j.select(
        "dataset_id",
        "time",
        "elevation",
        "latitude",
        "longitude",
        tile(axes[0]).alias("tile_t"),
        geometric_tile(F.col("elevation").cast("double"), depth_ref, depth_length, depth_factor).alias("tile_z"),
        tile(axes[1]).alias("tile_y"),
        tile(axes[2]).alias("tile_x"),
    )


def assign_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk indices of every cell under the map-oriented layout."""
    return assign_tiles_to(_grid(spark, data_dir))


# -- time splits ------------------------------------------------------------

def split_time_keys_of(grid: DataFrame, start, end, methods=("inside", "outside", "nearest"), unit: str = "day") -> DataFrame:
    """First and last actual time step of each calendar bucket a request selects.

    Works on the time axis table alone. Bounds snap as for a subset, except
    that a nearest tie keeps the value inside the interval and an empty
    selection gives no rows.
    """
    from seastack.operators.axes import axis_values, snap

    values = axis_values(grid, [G.TIME]).cache()
    lo, hi = G.TIME.bound(start), G.TIME.bound(end)
    parts = []
    for m in methods:
        attached = values.select(
            "dataset_id", "axis", "v",
            F.lit(lo).cast("double").alias("lo"),
            F.lit(hi).cast("double").alias("hi"),
            F.lit(False).alias("descending"),
        )
        b = snap(attached, m, fallback=False, tie_inner=True).where(~F.col("empty"))
        sel = values.join(b.select("dataset_id", F.col("lo").alias("blo"), F.col("hi").alias("bhi")), "dataset_id").where(
            (F.col("blo").isNull() | (F.col("v") >= F.col("blo")))
            & (F.col("bhi").isNull() | (F.col("v") <= F.col("bhi")))
        )
        t = F.timestamp_micros(F.col("v").cast("long"))
        parts.append(
            sel.groupBy("dataset_id", F.date_trunc(unit, t).alias("bucket"))
            .agg(F.min(t).alias("first_time"), F.max(t).alias("last_time"))
            .select("dataset_id", F.lit(m).alias("method"), "first_time", "last_time")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def split_time_keys(
    spark: SparkSession,
    data_dir: str,
    start="2024-02-25T05:00:00Z",
    end="2024-02-26T13:00:00Z",
    prefix="nws_bgc_",
) -> DataFrame:
    """Per method, the first and last time step of each day the request selects."""
    return split_time_keys_of(_grid(spark, data_dir, prefix), _t(start), _t(end))


SPLIT_TIME_PATTERN = "yyyy-MM-dd'T'HH-mm-ss"


def split_outputs(grid: DataFrame, request: G.GridRequest, unit: str = "month") -> DataFrame:
    """The subset cut into one part per variable and calendar bucket.

    Returns the long table (dataset_id, variable, bucket, time, axes, value)
    with the part's first and last times and its output name; only buckets
    that hold data exist. Variables keep dataset order.
    """
    result = G.subset(grid, G.GridRequest(**{**request.__dict__, "variables": None})).rows
    axis_cols = [c for c in ("time", "depth", "elevation", "latitude", "longitude") if c in result.columns]
    available = [c for c in result.columns if c not in ("dataset_id", *axis_cols)]
    wanted = set(G.resolve_variables(available, request.variables or available))
    names = [v for v in available if v in wanted]
    long = result.select(
        "dataset_id",
        *axis_cols,
        F.explode(
            F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).alias("value")) for v in names])
        ).alias("p"),
    ).select("dataset_id", *axis_cols, "p.variable", "p.value")
    from pyspark.sql import Window

    long = long.withColumn("bucket", F.date_trunc(unit, "time"))
    w = Window.partitionBy("dataset_id", "variable", "bucket")
    long = long.withColumn("first_time", F.min("time").over(w)).withColumn("last_time", F.max("time").over(w))
    name = L.join_name_parts(
        [
            F.col("dataset_id"),
            F.col("variable"),
            L.date_range_label(F.col("first_time"), F.col("last_time"), SPLIT_TIME_PATTERN),
        ],
        ".parquet",
    )
    return long.withColumn("output_name", name)


SPLIT_REQUEST = G.GridRequest(
    variables=["thetao", "so"],
    time=(_t("2023-01-01T00:00:00Z"), _t("2024-12-31T23:59:59Z")),
    method="inside",
)


def summarise_split(parts: DataFrame) -> DataFrame:
    return parts.groupBy("dataset_id", "variable", "bucket").agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.count(F.lit(1)).alias("cells"),
    ).select("dataset_id", "variable", "first_time", "last_time", "cells")


def write_split(parts: DataFrame, output_dir: str) -> None:
    """One output folder per variable and bucket, named from its extent."""
    parts.drop("first_time", "last_time", "bucket").write.mode("overwrite").partitionBy(
        "output_name"
    ).parquet(output_dir)


def subset_split_job(spark: SparkSession, data_dir: str, prefix: str = "glo_phy_", output_dir: str | None = None) -> DataFrame:
    """Subset the global cube and split it by variable and calendar month."""
    parts = split_outputs(_grid(spark, data_dir, prefix), SPLIT_REQUEST)
    if output_dir:
        write_split(parts, output_dir)
    return summarise_split(parts)


# -- point lookup -----------------------------------------------------------

def sample_points_of(points: DataFrame, grid: DataFrame) -> DataFrame:
    """Each point snapped to the nearest value on every axis, with its cell."""
    from seastack.functions.longitudes import longitude_lower
    from seastack.operators import lookup
    from seastack.operators.axes import axis_values

    axes = [G.TIME, G.DEPTH, G.LATITUDE, G.LONGITUDE]
    known = grid.select("dataset_id").distinct()
    pts = points.join(F.broadcast(known) if True else known, "dataset_id", "left_semi")
    intervals = lookup.nearest_intervals(axis_values(grid, axes)).cache()
    small = intervals.count() <= lookup.BROADCAST_ROWS
    p = lookup.snap_points(pts, intervals, "time", F.unix_micros("time").cast("double"), "__t", broadcast=small)
    p = lookup.snap_points(
        p, intervals, "depth", F.coalesce(F.col("depth"), F.lit(float("-inf"))), "__d", broadcast=small
    )
    p = lookup.snap_points(p, intervals, "latitude", F.col("latitude"), "__y", broadcast=small)
    p = lookup.snap_points(p, intervals, "longitude", longitude_lower(F.col("longitude")), "__x", broadcast=small)
    keys = p.select(
        "point_id",
        "dataset_id",
        F.timestamp_micros(F.col("__t").cast("long")).alias("time"),
        (-F.col("__d")).cast("float").alias("elevation"),
        F.col("__y").cast("float").alias("latitude"),
        F.col("__x").cast("float").alias("longitude"),
    )
    cells = grid.join(keys, ["dataset_id", "time", "elevation", "latitude", "longitude"])
    return cells.select(
        "point_id",
        "dataset_id",
        "time",
        (-F.col("elevation")).alias("depth"),
        "latitude",
        "longitude",
        *G.MEASURES,
    )


def sample_points_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures at the grid cell nearest to each sample point."""
    return sample_points_of(read_table(spark, data_dir, "sample_points"), _grid(spark, data_dir))


# -- polygons ---------------------------------------------------------------

def clip_polygon(spark: SparkSession, data_dir: str, prefix: str = "glo_phy_") -> DataFrame:
    """Cells of the global cubes whose centre lies inside any polygon."""
    from seastack.operators.polygons import clip

    return clip(_grid(spark, data_dir, prefix), read_table(spark, data_dir, "polygons"))


# -- CSV output -------------------------------------------------------------

GRID_CSV_COLUMNS = ["time", "elevation", "latitude", "longitude", *G.MEASURES]


def sink_grid_csv(spark: SparkSession, data_dir: str, prefix: str = "glo_phy_", output_dir: str | None = None) -> DataFrame:
    """Write each global cube as CSV (header, axes first) and read it back."""
    from seastack.session import scratch_folder
    from seastack.sinks.grid_csv import read_grid_csv, write_grid_csv

    out = output_dir or scratch_folder(spark, "grid-csv")
    grid = _grid(spark, data_dir, prefix)
    written = write_grid_csv(G.scan_grid(grid), out)
    return read_grid_csv(spark, written, grid.schema)


# -- CF conventions and Zarr output -----------------------------------------

def apply_cf_conventions(spark: SparkSession, data_dir: str, encodings=None) -> DataFrame:
    """Every cube with measures decoded and standard attributes on each column.

    `encodings` maps a variable to its `Encoding` (fill value, packing,
    valid range); the stored cubes are unpacked floats with the netCDF
    default fill value, which is the default.
    """
    from seastack.operators.conventions import apply_cf_conventions as cf

    return cf(_grid(spark, data_dir), encodings)


def sink_grid_zarr(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, chunks: dict | None = None
) -> DataFrame:
    """Write every cube, decoded and reported by depth, as one Zarr v2 store each.

    Returns one row per chunk file written.
    """
    from seastack.operators.conventions import apply_cf_conventions as cf
    from seastack.session import scratch_folder
    from seastack.sinks.grid_zarr import write_grid_zarr

    out = output_dir or scratch_folder(spark, "grid-zarr")
    cube = cf(G.with_depth(_grid(spark, data_dir)))
    return write_grid_zarr(cube, out, chunks)


def sink_grid_netcdf(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, encodings=None
) -> DataFrame:
    """Write every cube, decoded and reported by depth, as NetCDF files, one per
    dataset and time step; packed variables stay packed. Returns one row per file.
    """
    from seastack.operators.conventions import apply_cf_conventions as cf
    from seastack.session import scratch_folder
    from seastack.sinks.grid_netcdf import write_grid_netcdf

    out = output_dir or scratch_folder(spark, "grid-netcdf")
    cube = cf(G.with_depth(_grid(spark, data_dir)))
    return write_grid_netcdf(cube, out, encodings)


# -- polar cube -------------------------------------------------------------

def _polar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "polar_cells")


POLAR_BOX = G.GridRequest(x=(-1_000_000.0, 1_000_000.0), y=(-500_000.0, 1_500_000.0), method="inside")


def select_projected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the polar cube inside an x/y box in metres."""
    return G.subset(_polar(spark, data_dir), POLAR_BOX, projected=True).rows


def rotate_vectors_of(polar: DataFrame) -> DataFrame:
    from seastack.functions import vectors as V

    vx, vy, x, y = F.col("vxsi"), F.col("vysi"), F.col("x"), F.col("y")
    return polar.select(
        "dataset_id", "time", "y", "x",
        V.eastward(vx, vy, x, y).alias("east"),
        V.northward(vx, vy, x, y).alias("north"),
    )


def rotate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eastward and northward ice velocity for every polar cell."""
    return rotate_vectors_of(_polar(spark, data_dir))


def polar_velocity_of(rows: DataFrame) -> DataFrame:
    from seastack.functions import vectors as V

    vx, vy, x, y = F.col("vxsi"), F.col("vysi"), F.col("x"), F.col("y")
    return rows.select(
        "dataset_id",
        "time",
        "y",
        "x",
        V.polar_latitude(x, y).alias("latitude"),
        V.polar_longitude(x, y).alias("longitude"),
        "siconc",
        V.eastward(vx, vy, x, y).alias("east"),
        V.northward(vx, vy, x, y).alias("north"),
        F.hypot(vx.cast("double"), vy.cast("double")).alias("speed"),
    )


def polar_velocity_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Box of the polar cube with positions, ice velocity components and speed."""
    out = polar_velocity_of(select_projected(spark, data_dir))
    if output_dir:
        out.withColumn("step", F.date_format("time", "yyyyMMdd'T'HHmmss")).write.mode(
            "overwrite"
        ).partitionBy("step").parquet(output_dir)
    return out


# -- reference SQL ------------------------------------------------------------
# The same questions asked in plain SQL over the tables registered as views;
# tests compare each job with its statement. Nearest-value fallbacks order by
# distance, then prefer the larger value.

SCAN_GRID_SQL = """
SELECT dataset_id, time, elevation, latitude, longitude,
  CASE WHEN isnan(thetao) OR thetao = CAST(9.969209968386869e36 AS FLOAT) THEN NULL ELSE thetao END AS thetao,
  CASE WHEN isnan(so) OR so = CAST(9.969209968386869e36 AS FLOAT) THEN NULL ELSE so END AS so,
  CASE WHEN isnan(uo) OR uo = CAST(9.969209968386869e36 AS FLOAT) THEN NULL ELSE uo END AS uo,
  CASE WHEN isnan(vo) OR vo = CAST(9.969209968386869e36 AS FLOAT) THEN NULL ELSE vo END AS vo
FROM grid_cells
"""

SELECT_VARIABLES_SQL = """
SELECT dataset_id, time, elevation, latitude, longitude, so, thetao FROM grid_cells
"""

SELECT_INSIDE_SQL = """
WITH axis AS (SELECT DISTINCT dataset_id, latitude AS v FROM grid_cells),
pick AS (
  SELECT dataset_id,
    count(*) FILTER (WHERE v >= -10.5 AND v <= 20.25) AS n_in,
    arg_min(v, (abs(v + 10.5), -v)) AS nearest
  FROM axis GROUP BY dataset_id)
SELECT g.dataset_id, g.time, g.elevation, g.latitude, g.longitude, g.thetao, g.so, g.uo, g.vo
FROM grid_cells g JOIN pick p ON g.dataset_id = p.dataset_id
WHERE CASE WHEN p.n_in > 0 THEN g.latitude >= -10.5 AND g.latitude <= 20.25
           ELSE g.latitude = p.nearest END
"""

SELECT_OUTSIDE_SQL = """
WITH axis AS (SELECT DISTINCT dataset_id, latitude AS v FROM grid_cells),
b AS (
  SELECT dataset_id,
    coalesce(max(v) FILTER (WHERE v <= -10.3)::DOUBLE, -10.3::DOUBLE) AS lo,
    coalesce(min(v) FILTER (WHERE v >= 20.1)::DOUBLE, 20.1::DOUBLE) AS hi,
    arg_min(v, (abs(v + 10.3), -v)) AS nearest
  FROM axis GROUP BY dataset_id),
pick AS (
  SELECT b.dataset_id, b.lo, b.hi, b.nearest,
    count(*) FILTER (WHERE a.v >= b.lo AND a.v <= b.hi) AS n_in
  FROM b JOIN axis a ON a.dataset_id = b.dataset_id
  GROUP BY b.dataset_id, b.lo, b.hi, b.nearest)
SELECT g.dataset_id, g.time, g.elevation, g.latitude, g.longitude, g.thetao, g.so, g.uo, g.vo
FROM grid_cells g JOIN pick p ON g.dataset_id = p.dataset_id
WHERE CASE WHEN p.n_in > 0 THEN g.latitude >= p.lo AND g.latitude <= p.hi
           ELSE g.latitude = p.nearest END
"""

SELECT_NEAREST_SQL = """
WITH axis AS (SELECT DISTINCT dataset_id, latitude AS v FROM grid_cells),
b AS (
  SELECT dataset_id,
    arg_min(v, (abs(v + 10.3), -v)) AS lo,
    arg_min(v, (abs(v - 20.1), -v)) AS hi
  FROM axis GROUP BY dataset_id)
SELECT g.dataset_id, g.time, g.elevation, g.latitude, g.longitude, g.thetao, g.so, g.uo, g.vo
FROM grid_cells g JOIN b ON g.dataset_id = b.dataset_id
WHERE g.latitude >= b.lo AND g.latitude <= b.hi
"""

SELECT_LONGITUDE_SQL = """
WITH axis AS (SELECT DISTINCT dataset_id, longitude AS v FROM grid_cells),
pick AS (
  SELECT dataset_id,
    count(*) FILTER (WHERE v >= 10 AND v <= 35) AS n_in,
    arg_min(v, (abs(v - 10), -v)) AS nearest
  FROM axis GROUP BY dataset_id)
SELECT g.dataset_id, g.time, g.elevation, g.latitude, g.longitude, g.thetao, g.so, g.uo, g.vo
FROM grid_cells g JOIN pick p ON g.dataset_id = p.dataset_id
WHERE CASE WHEN p.n_in > 0 THEN g.longitude >= 10 AND g.longitude <= 35
           ELSE g.longitude = p.nearest END
"""

SELECT_ANTIMERIDIAN_SQL = """
WITH r AS (
  SELECT *, CAST(CASE WHEN longitude < 170 THEN longitude::DOUBLE + 360 ELSE longitude END AS FLOAT) AS rl
  FROM grid_cells),
axis AS (SELECT DISTINCT dataset_id, rl AS v FROM r),
pick AS (
  SELECT dataset_id,
    count(*) FILTER (WHERE v >= 170 AND v <= 190) AS n_in,
    arg_min(v, (abs(v - 170), -v)) AS nearest
  FROM axis GROUP BY dataset_id)
SELECT r.dataset_id, r.time, r.elevation, r.latitude, r.rl AS longitude, r.thetao, r.so, r.uo, r.vo
FROM r JOIN pick p ON r.dataset_id = p.dataset_id
WHERE CASE WHEN p.n_in > 0 THEN r.rl >= 170 AND r.rl <= 190 ELSE r.rl = p.nearest END
"""

SELECT_TIME_SQL = """
WITH axis AS (SELECT DISTINCT dataset_id, time AS v FROM grid_cells),
pick AS (
  SELECT dataset_id,
    count(*) FILTER (WHERE v >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
                       AND v <= TIMESTAMPTZ '2024-06-30 23:59:59+00') AS n_in,
    arg_min(v, (abs(epoch(v) - epoch(TIMESTAMPTZ '2024-03-01 00:00:00+00')), -epoch(v))) AS nearest
  FROM axis GROUP BY dataset_id)
SELECT g.dataset_id, g.time, g.elevation, g.latitude, g.longitude, g.thetao, g.so, g.uo, g.vo
FROM grid_cells g JOIN pick p ON g.dataset_id = p.dataset_id
WHERE CASE WHEN p.n_in > 0 THEN g.time >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
                              AND g.time <= TIMESTAMPTZ '2024-06-30 23:59:59+00'
           ELSE g.time = p.nearest END
"""

SELECT_DEPTH_SQL = """
WITH axis AS (SELECT DISTINCT dataset_id, -elevation AS v FROM grid_cells),
pick AS (
  SELECT dataset_id,
    count(*) FILTER (WHERE v >= 5 AND v <= 100) AS n_in,
    arg_min(v, (abs(v - 5), -v)) AS nearest
  FROM axis GROUP BY dataset_id)
SELECT g.dataset_id, g.time, CAST(-g.elevation AS FLOAT) AS depth, g.latitude, g.longitude,
  g.thetao, g.so, g.uo, g.vo
FROM grid_cells g JOIN pick p ON g.dataset_id = p.dataset_id
WHERE CASE WHEN p.n_in > 0 THEN -g.elevation >= 5 AND -g.elevation <= 100
           ELSE -g.elevation = p.nearest END
"""

SELECT_POINT_SQL = """
WITH p AS (
  SELECT dataset_id,
    arg_min(time, (abs(epoch(time) - epoch(TIMESTAMPTZ '2023-04-26 17:05:02+00')), -epoch(time))) AS t,
    arg_min(elevation, (abs(-elevation - 11.7), elevation)) AS e,
    arg_min(latitude, (abs(latitude - 33.37), -latitude)) AS y,
    arg_min(longitude, (abs(longitude + 9.12), -longitude)) AS x
  FROM grid_cells GROUP BY dataset_id)
SELECT g.dataset_id, g.time, CAST(-g.elevation AS FLOAT) AS depth, g.latitude, g.longitude,
  g.thetao, g.so, g.uo, g.vo
FROM grid_cells g JOIN p ON g.dataset_id = p.dataset_id AND g.time = p.t
  AND g.elevation = p.e AND g.latitude = p.y AND g.longitude = p.x
"""

RETENTION_CLAMP_SQL = """
WITH g AS (SELECT * FROM grid_cells WHERE starts_with(dataset_id, 'glo_phy_')),
axis AS (SELECT DISTINCT dataset_id, time AS v FROM g),
pick AS (
  SELECT dataset_id,
    count(*) FILTER (WHERE v >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
                       AND v <= TIMESTAMPTZ '2024-03-01 00:00:00+00') AS n_in,
    arg_min(v, (abs(epoch(v) - epoch(TIMESTAMPTZ '2024-01-01 00:00:00+00')), -epoch(v))) AS nearest
  FROM axis GROUP BY dataset_id)
SELECT g.dataset_id, g.time, g.elevation, g.latitude, g.longitude, g.thetao, g.so, g.uo, g.vo
FROM g JOIN pick p ON g.dataset_id = p.dataset_id
WHERE CASE WHEN p.n_in > 0 THEN g.time >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
                              AND g.time <= TIMESTAMPTZ '2024-03-01 00:00:00+00'
           ELSE g.time = p.nearest END
"""

SELECT_PROJECTED_SQL = """
WITH ax AS (SELECT DISTINCT dataset_id, x AS v FROM polar_cells),
ay AS (SELECT DISTINCT dataset_id, y AS v FROM polar_cells),
px AS (
  SELECT dataset_id, count(*) FILTER (WHERE v >= -1000000 AND v <= 1000000) AS n_in,
    arg_min(v, (abs(v + 1000000), -v)) AS nearest
  FROM ax GROUP BY dataset_id),
py AS (
  SELECT dataset_id, count(*) FILTER (WHERE v >= -500000 AND v <= 1500000) AS n_in,
    arg_min(v, (abs(v - 1500000), -v)) AS nearest
  FROM ay GROUP BY dataset_id)
SELECT c.dataset_id, c.time, c.y, c.x, c.siconc, c.vxsi, c.vysi
FROM polar_cells c
JOIN px ON c.dataset_id = px.dataset_id
JOIN py ON c.dataset_id = py.dataset_id
WHERE (CASE WHEN px.n_in > 0 THEN c.x >= -1000000 AND c.x <= 1000000 ELSE c.x = px.nearest END)
  AND (CASE WHEN py.n_in > 0 THEN c.y >= -500000 AND c.y <= 1500000 ELSE c.y = py.nearest END)
"""

# Outside method on every axis; when lower <= upper the widened interval
# always holds a value, so no nearest-value fallback is needed here.
SUBSET_GRID_SQL = """
WITH g AS (
  SELECT *, CAST(CASE WHEN longitude < 150 THEN longitude::DOUBLE + 360 ELSE longitude END AS FLOAT) AS rl,
    -elevation AS dep
  FROM grid_cells WHERE starts_with(dataset_id, 'pac_phy_')),
b AS (
  SELECT dataset_id,
    coalesce(max(rl) FILTER (WHERE rl <= 150)::DOUBLE, 150) AS x_lo,
    coalesce(min(rl) FILTER (WHERE rl >= 210)::DOUBLE, 210) AS x_hi,
    coalesce(max(latitude) FILTER (WHERE latitude <= -10)::DOUBLE, -10) AS y_lo,
    coalesce(min(latitude) FILTER (WHERE latitude >= 10)::DOUBLE, 10) AS y_hi,
    coalesce(max(dep) FILTER (WHERE dep <= 1)::DOUBLE, 1) AS z_lo,
    coalesce(min(dep) FILTER (WHERE dep >= 200)::DOUBLE, 200) AS z_hi,
    coalesce(max(time) FILTER (WHERE time <= TIMESTAMPTZ '2023-03-01 00:00:00+00'),
             TIMESTAMPTZ '2023-03-01 00:00:00+00') AS t_lo,
    coalesce(min(time) FILTER (WHERE time >= TIMESTAMPTZ '2024-06-01 00:00:00+00'),
             TIMESTAMPTZ '2024-06-01 00:00:00+00') AS t_hi
  FROM g GROUP BY dataset_id)
SELECT g.dataset_id, g.time, CAST(g.dep AS FLOAT) AS depth, g.latitude, g.rl AS longitude, g.thetao
FROM g JOIN b ON g.dataset_id = b.dataset_id
WHERE g.rl >= b.x_lo AND g.rl <= b.x_hi
  AND g.latitude >= b.y_lo AND g.latitude <= b.y_hi
  AND g.dep >= b.z_lo AND g.dep <= b.z_hi
  AND g.time >= b.t_lo AND g.time <= b.t_hi
"""

COORDINATE_EXTENTS_SQL = f"""
WITH r AS ({SUBSET_GRID_SQL})
SELECT dataset_id, 'longitude' AS coordinate_id, 1 AS position, min(longitude)::DOUBLE AS minimum,
  max(longitude)::DOUBLE AS maximum, 'degrees_east' AS unit FROM r GROUP BY dataset_id
UNION ALL
SELECT dataset_id, 'latitude', 2, min(latitude)::DOUBLE, max(latitude)::DOUBLE, 'degrees_north'
FROM r GROUP BY dataset_id
UNION ALL
SELECT dataset_id, 'time', 3, epoch(min(time))::DOUBLE, epoch(max(time))::DOUBLE, 'seconds since 1970-01-01'
FROM r GROUP BY dataset_id
UNION ALL
SELECT dataset_id, 'depth', 4, min(depth)::DOUBLE, max(depth)::DOUBLE, 'm' FROM r GROUP BY dataset_id
"""

ESTIMATE_OUTPUT_SIZE_SQL = f"""
WITH r AS ({SUBSET_GRID_SQL}),
c AS (
  SELECT dataset_id,
    (count(DISTINCT time) * count(DISTINCT depth) * count(DISTINCT latitude)
       * count(DISTINCT longitude))::BIGINT AS cells
  FROM r GROUP BY dataset_id)
SELECT dataset_id, cells, 0.013 + cells * 4 / 1048000.0 AS binary_mb,
  cells * 5 * 10 / 1048576.0 AS csv_mb
FROM c
"""

ASSIGN_TILES_SQL = """
WITH tv AS (SELECT DISTINCT dataset_id, epoch(time)::DOUBLE AS v FROM grid_cells),
yv AS (SELECT DISTINCT dataset_id, latitude::DOUBLE AS v FROM grid_cells),
xv AS (SELECT DISTINCT dataset_id, longitude::DOUBLE AS v FROM grid_cells),
tg AS (SELECT dataset_id, v - lag(v) OVER (PARTITION BY dataset_id ORDER BY v) AS d FROM tv),
yg AS (SELECT dataset_id, v - lag(v) OVER (PARTITION BY dataset_id ORDER BY v) AS d FROM yv),
xg AS (SELECT dataset_id, v - lag(v) OVER (PARTITION BY dataset_id ORDER BY v) AS d FROM xv),
ref AS (
  SELECT t.dataset_id, t.t0, ts.ts, y.y0, ys.ys, x.x0, xs.xs
  FROM (SELECT dataset_id, min(v) AS t0 FROM tv GROUP BY 1) t
  JOIN (SELECT dataset_id, min(d) AS ts FROM tg GROUP BY 1) ts USING (dataset_id)
  JOIN (SELECT dataset_id, min(v) AS y0 FROM yv GROUP BY 1) y USING (dataset_id)
  JOIN (SELECT dataset_id, min(d) AS ys FROM yg GROUP BY 1) ys USING (dataset_id)
  JOIN (SELECT dataset_id, min(v) AS x0 FROM xv GROUP BY 1) x USING (dataset_id)
  JOIN (SELECT dataset_id, min(d) AS xs FROM xg GROUP BY 1) xs USING (dataset_id))
SELECT g.dataset_id, g.time, g.elevation, g.latitude, g.longitude,
  CAST(floor((epoch(g.time) - r.t0) / (4 * r.ts)) AS BIGINT) AS tile_t,
  CAST(CASE WHEN abs(g.elevation::DOUBLE + 0.494) < 2 THEN 0
            ELSE ceil(ln(abs(g.elevation::DOUBLE + 0.494) / 2) / ln(1.6))
                 * (CASE WHEN g.elevation::DOUBLE < -0.494 THEN -1 ELSE 1 END) END AS BIGINT) AS tile_z,
  CAST(floor((g.latitude::DOUBLE - r.y0) / (32 * r.ys)) AS BIGINT) AS tile_y,
  CAST(floor((g.longitude::DOUBLE - r.x0) / (64 * r.xs)) AS BIGINT) AS tile_x
FROM grid_cells g JOIN ref r ON g.dataset_id = r.dataset_id
"""

SPLIT_TIME_KEYS_SQL = """
WITH axis AS (SELECT DISTINCT dataset_id, time AS v FROM grid_cells WHERE starts_with(dataset_id, 'nws_bgc_')),
b AS (
  SELECT dataset_id,
    coalesce(max(v) FILTER (WHERE v <= TIMESTAMPTZ '2024-02-25 05:00:00+00'),
             TIMESTAMPTZ '2024-02-25 05:00:00+00') AS out_lo,
    coalesce(min(v) FILTER (WHERE v >= TIMESTAMPTZ '2024-02-26 13:00:00+00'),
             TIMESTAMPTZ '2024-02-26 13:00:00+00') AS out_hi,
    arg_min(v, (abs(epoch(v) - epoch(TIMESTAMPTZ '2024-02-25 05:00:00+00')), -epoch(v))) AS near_lo,
    arg_min(v, (abs(epoch(v) - epoch(TIMESTAMPTZ '2024-02-26 13:00:00+00')), epoch(v))) AS near_hi
  FROM axis GROUP BY dataset_id),
picked AS (
  SELECT a.dataset_id, 'inside' AS method, a.v FROM axis a
  WHERE a.v >= TIMESTAMPTZ '2024-02-25 05:00:00+00' AND a.v <= TIMESTAMPTZ '2024-02-26 13:00:00+00'
  UNION ALL
  SELECT a.dataset_id, 'outside', a.v FROM axis a JOIN b ON a.dataset_id = b.dataset_id
  WHERE a.v >= b.out_lo AND a.v <= b.out_hi
  UNION ALL
  SELECT a.dataset_id, 'nearest', a.v FROM axis a JOIN b ON a.dataset_id = b.dataset_id
  WHERE a.v >= b.near_lo AND a.v <= b.near_hi)
SELECT dataset_id, method, min(v) AS first_time, max(v) AS last_time
FROM picked GROUP BY dataset_id, method, date_trunc('day', v)
"""

SUBSET_SPLIT_SQL = """
WITH g AS (
  SELECT * FROM grid_cells
  WHERE starts_with(dataset_id, 'glo_phy_')
    AND time >= TIMESTAMPTZ '2023-01-01 00:00:00+00' AND time <= TIMESTAMPTZ '2024-12-31 23:59:59+00')
SELECT g.dataset_id, v.variable, min(g.time) AS first_time, max(g.time) AS last_time, count(*) AS cells
FROM g CROSS JOIN (VALUES ('thetao'), ('so')) v(variable)
GROUP BY g.dataset_id, v.variable, date_trunc('month', g.time)
"""

SAMPLE_POINTS_SQL = """
WITH p AS (
  SELECT point_id, dataset_id, time, latitude, depth,
    ((longitude + 180) % 360 + 360) % 360 - 180 AS lon
  FROM sample_points WHERE dataset_id IN (SELECT dataset_id FROM grid_cells)),
axis_t AS (SELECT DISTINCT dataset_id, time AS v FROM grid_cells),
axis_d AS (SELECT DISTINCT dataset_id, -elevation AS v FROM grid_cells),
axis_y AS (SELECT DISTINCT dataset_id, latitude AS v FROM grid_cells),
axis_x AS (SELECT DISTINCT dataset_id, longitude AS v FROM grid_cells),
s AS (
  SELECT p.point_id, p.dataset_id,
    (SELECT arg_min(v, (abs(epoch(v) - epoch(p.time)), -epoch(v))) FROM axis_t WHERE axis_t.dataset_id = p.dataset_id) AS t,
    (SELECT CASE WHEN p.depth IS NULL THEN min(v) ELSE arg_min(v, (abs(v - p.depth), -v)) END
       FROM axis_d WHERE axis_d.dataset_id = p.dataset_id) AS d,
    (SELECT arg_min(v, (abs(v - p.latitude), -v)) FROM axis_y WHERE axis_y.dataset_id = p.dataset_id) AS y,
    (SELECT arg_min(v, (abs(v - p.lon), -v)) FROM axis_x WHERE axis_x.dataset_id = p.dataset_id) AS x
  FROM p)
SELECT s.point_id, s.dataset_id, g.time, CAST(-g.elevation AS FLOAT) AS depth, g.latitude, g.longitude,
  g.thetao, g.so, g.uo, g.vo
FROM s JOIN grid_cells g ON g.dataset_id = s.dataset_id AND g.time = s.t AND -g.elevation = s.d
  AND g.latitude = s.y AND g.longitude = s.x
"""

ROTATE_VECTORS_SQL = """
SELECT dataset_id, time, y, x,
  vxsi * cos(atan2(x, -y)) + vysi * sin(atan2(x, -y)) AS east,
  -vxsi * sin(atan2(x, -y)) + vysi * cos(atan2(x, -y)) AS north
FROM polar_cells
"""

POLAR_VELOCITY_SQL = f"""
WITH c AS ({SELECT_PROJECTED_SQL})
SELECT dataset_id, time, y, x,
  90 - 2 * degrees(atan(sqrt(x * x + y * y) / (2 * 6378273.0))) AS latitude,
  ((-45 + degrees(atan2(x, -y)) + 180) % 360 + 360) % 360 - 180 AS longitude,
  siconc,
  vxsi * cos(atan2(x, -y)) + vysi * sin(atan2(x, -y)) AS east,
  -vxsi * sin(atan2(x, -y)) + vysi * cos(atan2(x, -y)) AS north,
  sqrt(vxsi::DOUBLE * vxsi + vysi::DOUBLE * vysi) AS speed
FROM c
"""

SINK_GRID_CSV_SQL = f"""
SELECT * FROM ({SCAN_GRID_SQL}) WHERE starts_with(dataset_id, 'glo_phy_')
"""
