"""Points adrift in the surface current.

A point moves through one time of its cube at a time: as long as that time is the nearest, only that
surface field matters. Points meet the field in a group of their own dataset and time, make the steps
that fall to it and go on to the next. A task thus holds one surface field, however many times the cube
has. Points that start together are dealt to blocks, so a popular start doesn't end in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seastack.functions.vectors import EARTH_RADIUS_M
from seastack.operators.grid import decode_missing
from seastack.tables import stored

#: Blocks that the points of one dataset and time are dealt to.
BLOCKS = 8

#: Later than any time, in half microseconds.
_ALWAYS = 2**62

_STATE = "point_id bigint, dataset_id string, now bigint, longitude double, latitude double, steps bigint, stranded boolean"


def surface_currents(grid: DataFrame) -> DataFrame:
    """(dataset_id, field, latitude, longitude, u, v) at the highest elevation; `field` is the time in microseconds."""
    top = grid.groupBy("dataset_id").agg(F.max("elevation").alias("elevation"))
    return grid.join(top, ["dataset_id", "elevation"]).select(
        "dataset_id", F.unix_micros("time").alias("field"),
        F.col("latitude").cast("double").alias("latitude"), F.col("longitude").cast("double").alias("longitude"),
        decode_missing(F.col("uo")).cast("double").alias("u"), decode_missing(F.col("vo")).cast("double").alias("v"),
    )


def field_periods(currents: DataFrame) -> DataFrame:
    """(dataset_id, field, from2, until2): when each time is the nearest, in half microseconds.

    The middle between two times belongs to the later one. The first and last period are open.
    """
    order = Window.partitionBy("dataset_id").orderBy("field")
    return currents.select("dataset_id", "field").distinct().select(
        "dataset_id", "field",
        F.coalesce(F.col("field") + F.lag("field").over(order), F.lit(-_ALWAYS)).alias("from2"),
        F.coalesce(F.col("field") + F.lead("field").over(order), F.lit(_ALWAYS)).alias("until2"),
    )


def nearest(axis: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Positions of the axis values nearest to x; the middle goes to the larger value."""
    return np.searchsorted((axis[1:] + axis[:-1]) / 2, x, side="right")


def around(longitude: np.ndarray) -> np.ndarray:
    """Longitudes mapped into [-180, 180); those already there stay exactly as they are."""
    return longitude - 360.0 * np.floor((longitude + 180.0) / 360.0)


def drift_through(points: pd.DataFrame, cells: pd.DataFrame, seconds: int, steps: int) -> pd.DataFrame:
    """Move points by the steps for which this surface field is the nearest in time."""
    lats, row = np.unique(cells.latitude.to_numpy(), return_inverse=True)
    lons, column = np.unique(cells.longitude.to_numpy(), return_inverse=True)
    current = np.full((2, len(lats), len(lons)), np.nan)
    current[:, row, column] = cells[["u", "v"]].to_numpy(dtype=float).T
    globe = np.concatenate([lons[-1:] - 360.0, lons, lons[:1] + 360.0])
    now, made = points.now.to_numpy().copy(), points.steps.to_numpy().copy()
    lon, lat = points.longitude.to_numpy().copy(), points.latitude.to_numpy().copy()
    until2 = points.until2.to_numpy()
    stranded = points.stranded.to_numpy(dtype=bool).copy()
    while True:
        i = np.flatnonzero(~stranded & (made < steps) & (2 * now < until2))
        if not len(i):
            break
        u, v = current[:, nearest(lats, lat[i]), (nearest(globe, lon[i]) - 1) % len(lons)]
        north = lat[i] + np.degrees(v * seconds / EARTH_RADIUS_M)
        moves = ~np.isnan(u) & ~np.isnan(v) & (np.abs(north) <= 90.0)
        stranded[i[~moves]] = True
        i, u, north = i[moves], u[moves], north[moves]
        lon[i] = around(lon[i] + np.degrees(u * seconds / (EARTH_RADIUS_M * np.cos(np.radians(lat[i])))))
        lat[i] = north
        now[i] += seconds * 1_000_000
        made[i] += 1
    return points.assign(now=now, longitude=lon, latitude=lat, steps=made, stranded=stranded)


def drift(points: DataFrame, grid: DataFrame, hours: int = 6, steps: int = 40) -> DataFrame:
    """Where each point (point_id, dataset_id, time, longitude, latitude) has drifted after the steps.

    A point strands where the current is missing or would carry it past a pole. Points of datasets
    without cells are left out.
    """
    currents = surface_currents(grid)
    periods = stored(field_periods(currents), "current-periods")
    longitude = F.col("longitude") - 360.0 * F.floor((F.col("longitude") + 180.0) / 360.0)
    state = points.join(periods.select("dataset_id").distinct(), "dataset_id", "left_semi").select(
        "point_id", "dataset_id", F.unix_micros("time").alias("now"), longitude.alias("longitude"), "latitude",
        F.lit(0).cast("bigint").alias("steps"), F.lit(False).alias("stranded"),
    )
    seconds = hours * 3600

    def advance(afloat: pd.DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
        if len(afloat) and len(cells):
            afloat = drift_through(afloat, cells, seconds, steps)
        return afloat[["point_id", "dataset_id", "now", "longitude", "latitude", "steps", "stranded"]]

    done = None
    while True:
        here = (2 * F.col("now") >= F.col("from2")) & (2 * F.col("now") < F.col("until2"))
        afloat = state.join(periods.withColumnRenamed("dataset_id", "of"), (F.col("dataset_id") == F.col("of")) & here).drop("of").withColumn(
            "block", F.pmod(F.xxhash64("point_id"), F.lit(BLOCKS))
        )
        keys = ["dataset_id", "field", "block"]
        wanted = afloat.select("dataset_id", "field", F.col("block").alias("block")).distinct()
        fields = currents.join(wanted, ["dataset_id", "field"])
        moved = afloat.groupBy(*keys).cogroup(fields.groupBy(*keys)).applyInPandas(advance, _STATE)
        state = stored(moved, "drift")
        finished = state.where(F.col("stranded") | (F.col("steps") >= steps))
        done = finished if done is None else done.unionByName(finished)
        state = state.where(~F.col("stranded") & (F.col("steps") < steps))
        if state.isEmpty():
            return done.select("point_id", "longitude", "latitude", "steps", "stranded")
