"""Cutting boxes out of gridded cubes stored one row per cell.

`subset` is the general operator: it picks variables, then resolves the
longitude, latitude, depth and time bounds of the request against each
dataset's own axes, and cuts the cube with literal filters that reach the
Parquet scan. The cube is never shuffled. The `select_*` helpers are the same
operator restricted to one axis.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seastack.operators.axes import (
    Axis,
    AxisRequest,
    LongitudeRequest,
    Resolved,
    apply_resolved,
    check_method,
    resolve,
)

# Axes of a cube on a longitude/latitude grid.
TIME = Axis("time", "time", "time")
DEPTH = Axis("depth", "elevation", "float", negate=True)
ELEVATION = Axis("elevation", "elevation", "float")
LATITUDE = Axis("latitude", "latitude", "float")
LONGITUDE = Axis("longitude", "longitude", "float")
# Axes of a projected polar cube; y is stored from north to south.
X = Axis("x", "x", "double")
Y = Axis("y", "y", "double", descending=True)

AXIS_COLUMNS = ["dataset_id", "time", "elevation", "latitude", "longitude"]
MEASURES = ["thetao", "so", "uo", "vo"]

# Short name -> CF standard name of the cube variables.
STANDARD_NAMES = {
    "thetao": "sea_water_potential_temperature",
    "so": "sea_water_salinity",
    "uo": "eastward_sea_water_velocity",
    "vo": "northward_sea_water_velocity",
    "siconc": "sea_ice_area_fraction",
    "vxsi": "sea_ice_x_velocity",
    "vysi": "sea_ice_y_velocity",
}

# Raw fill value of the stored measures (netCDF default for floats).
FILL_VALUE = 9.969209968386869e36


def decode_missing(c: Column, fill: float = FILL_VALUE) -> Column:
    """Null where the stored float is NaN or equals the fill value."""
    return F.when(F.isnan(c) | (c == F.lit(fill).cast("float")), F.lit(None)).otherwise(c)


def scan_grid(grid: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """The cube with missing measures decoded to null; the rectangle stays whole."""
    measures = [m for m in (measures or MEASURES) if m in grid.columns]
    return grid.select(
        *[F.col(c) if c not in measures else decode_missing(F.col(c)).alias(c) for c in grid.columns]
    )


def resolve_variables(
    available: list[str], requested: list[str], standard_names: dict[str, str] | None = None
) -> list[str]:
    """Short names of the requested variables, in request order.

    A name matches a short name exactly, else a standard name. An unknown
    name is an error.
    """
    standard_names = STANDARD_NAMES if standard_names is None else standard_names
    by_standard = {standard_names[v]: v for v in available if v in standard_names}
    out = []
    for name in requested:
        if name in available:
            out.append(name)
        elif name in by_standard:
            out.append(by_standard[name])
        else:
            raise ValueError(f"variable {name!r} not found in the dataset")
    return out


def select_variables(
    grid: DataFrame,
    requested: list[str],
    axis_columns: list[str] = AXIS_COLUMNS,
    standard_names: dict[str, str] | None = None,
) -> DataFrame:
    """The axis columns, then the requested variables under their short names."""
    available = [c for c in grid.columns if c not in axis_columns]
    names = resolve_variables(available, requested, standard_names)
    return grid.select(*axis_columns, *names)


@dataclass
class GridRequest:
    """One cut-out request on a cube. Bounds are (lower, upper); None is open.

    Depth bounds are positive depths; `vertical_axis` chooses whether the
    output reports depth or elevation.
    """

    variables: list[str] | None = None
    longitude: tuple = (None, None)
    latitude: tuple = (None, None)
    depth: tuple = (None, None)
    time: tuple = (None, None)
    x: tuple = (None, None)
    y: tuple = (None, None)
    method: str = "inside"
    vertical_axis: str = "depth"
    extra: dict = field(default_factory=dict)

    def restricts(self) -> bool:
        return bool(self.variables) or any(
            b is not None
            for pair in (self.longitude, self.latitude, self.depth, self.time, self.x, self.y)
            for b in pair
        )


@dataclass
class SubsetResult:
    rows: DataFrame
    resolved: list[Resolved]


def subset(grid: DataFrame, request: GridRequest, *, projected: bool = False) -> SubsetResult:
    """Cut the request's box out of every dataset of `grid`, each alone.

    Bounds are snapped per dataset (Rule of the method), the longitude
    request may wrap across 180 degrees, in which case output longitudes are
    relabelled to run on continuously.
    """
    check_method(request.method)
    if projected:
        if any(b is not None for b in (*request.longitude, *request.latitude)):
            raise ValueError("longitude/latitude bounds cannot be mixed with x/y bounds")
        reqs = [AxisRequest(X, *request.x), AxisRequest(Y, *request.y)]
        lon = None
        axes = {"x": X, "y": Y}
    else:
        if any(b is not None for b in (*request.x, *request.y)):
            raise ValueError("x/y bounds apply to projected grids only")
        reqs = [AxisRequest(LATITUDE, *request.latitude)]
        lon = LongitudeRequest(LONGITUDE, *request.longitude)
        axes = {"latitude": LATITUDE, "longitude": LONGITUDE}
    if "time" in grid.columns:
        reqs.append(AxisRequest(TIME, *request.time))
        axes["time"] = TIME
    if "elevation" in grid.columns:
        reqs.append(AxisRequest(DEPTH, *request.depth))
        axes["depth"] = DEPTH
    resolved = resolve(grid, reqs, request.method, lon)
    rows = apply_resolved(grid, resolved, axes)
    if request.variables:
        axis_cols = [c for c in grid.columns if c in ("dataset_id", "time", "elevation", "latitude", "longitude", "x", "y")]
        rows = select_variables(rows, request.variables, axis_cols)
    if "elevation" in grid.columns and request.vertical_axis == "depth":
        rows = rows.select(
            *[
                (-F.col("elevation")).alias("depth") if c == "elevation" else F.col(c)
                for c in rows.columns
            ]
        )
    return SubsetResult(rows, resolved)


def select_axis(
    grid: DataFrame,
    axis: Axis,
    lower,
    upper,
    method: str = "inside",
) -> DataFrame:
    """Keep the cells whose value on one axis lies in the resolved bounds."""
    if axis.name == "longitude":
        resolved = resolve(grid, [], method, LongitudeRequest(axis, lower, upper))
    else:
        resolved = resolve(grid, [AxisRequest(axis, lower, upper)], method)
    return apply_resolved(grid, resolved, {axis.name: axis})


def with_depth(grid: DataFrame) -> DataFrame:
    """Replace stored elevation by depth (= -elevation) in place."""
    return grid.select(
        *[(-F.col(c)).alias("depth") if c == "elevation" else F.col(c) for c in grid.columns]
    )


def extents(resolved: list[Resolved]) -> dict:
    return {r.dataset_id: r.extents for r in resolved}
