"""CF conventions on a cube stored one row per cell.

`apply_cf_conventions` decodes each measure (fill value and NaN to null, then
`raw * scale_factor + add_offset` for packed variables) and attaches the
standard attributes of every axis and variable as Spark column metadata, so
sinks that write self-describing formats (Zarr, NetCDF) find them on the
schema. Everything is a column expression: the cube is read once, with no
shuffle, and the decode stays inside whole-stage codegen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seastack.operators.grid import FILL_VALUE, STANDARD_NAMES

# Standard attributes of the axes of a cube, by column name.
COORDINATE_ATTRIBUTES = {
    "time": {"standard_name": "time", "long_name": "Time", "axis": "T",
             "units": "seconds since 1970-01-01 00:00:00", "unit_long": "Seconds Since 1970-01-01 00:00:00",
             "calendar": "gregorian"},
    "latitude": {"standard_name": "latitude", "long_name": "Latitude", "units": "degrees_north",
                 "unit_long": "Degrees North", "axis": "Y"},
    "longitude": {"standard_name": "longitude", "long_name": "Longitude", "units": "degrees_east",
                  "unit_long": "Degrees East", "axis": "X"},
    "depth": {"standard_name": "depth", "long_name": "Depth", "units": "m", "unit_long": "Meters",
              "positive": "down", "axis": "Z"},
    "elevation": {"standard_name": "elevation", "long_name": "Elevation", "units": "m", "unit_long": "Meters",
                  "positive": "up", "axis": "Z"},
    "x": {"standard_name": "projection_x_coordinate", "long_name": "x coordinate of projection", "units": "m",
          "axis": "X"},
    "y": {"standard_name": "projection_y_coordinate", "long_name": "y coordinate of projection", "units": "m",
          "axis": "Y"},
}

# Units of the cube variables, by short name.
VARIABLE_UNITS = {
    "thetao": "degrees_C",
    "so": "1e-3",
    "uo": "m s-1",
    "vo": "m s-1",
    "siconc": "1",
    "vxsi": "m s-1",
    "vysi": "m s-1",
}


@dataclass(frozen=True)
class Encoding:
    """How a variable is stored: fill value, packing and valid range."""

    fill_value: float | None = FILL_VALUE
    scale_factor: float = 1.0
    add_offset: float = 0.0
    valid_min: float | None = None
    valid_max: float | None = None


def decode(raw: Column, enc: Encoding) -> Column:
    """Null for NaN and fill values, else the unpacked value as a float.

    The fill value is compared in the stored type, before unpacking, the way
    CF readers mask it.
    """
    missing = F.isnan(raw.cast("double"))
    if enc.fill_value is not None:
        stored_fill = F.lit(enc.fill_value).cast("float").cast("double")
        missing = missing | (raw.cast("double") == stored_fill)
    value = raw.cast("double")
    if enc.scale_factor != 1.0:
        value = value * F.lit(enc.scale_factor)
    if enc.add_offset != 0.0:
        value = value + F.lit(enc.add_offset)
    return F.when(missing, F.lit(None)).otherwise(value.cast("float"))


def apply_cf_conventions(
    cube: DataFrame,
    encodings: dict[str, Encoding] | None = None,
    standard_names: dict[str, str] | None = None,
) -> DataFrame:
    """Decode the measures and standardise axis and variable attributes.

    Axis columns keep their values and gain the standard attributes; every
    other column except `dataset_id` is a variable: decoded with its encoding
    (by default the float fill value and no packing) and given its standard
    name, units and valid range when known.
    """
    encodings = encodings or {}
    standard_names = STANDARD_NAMES if standard_names is None else standard_names
    out = []
    for name in cube.columns:
        if name == "dataset_id":
            out.append(F.col(name))
        elif name in COORDINATE_ATTRIBUTES:
            out.append(F.col(name).alias(name, metadata=dict(COORDINATE_ATTRIBUTES[name])))
        else:
            enc = encodings.get(name, Encoding())
            meta = {"standard_name": standard_names.get(name, name)}
            if name in VARIABLE_UNITS:
                meta["units"] = VARIABLE_UNITS[name]
            if enc.valid_min is not None and enc.valid_max is not None:
                meta["valid_min"] = float(enc.valid_min)
                meta["valid_max"] = float(enc.valid_max)
            out.append(decode(F.col(name), enc).alias(name, metadata=meta))
    return cube.select(*out)
