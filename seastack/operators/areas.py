"""Which points lie in areas whose borders belong to them.

Areas are GeoJSON polygons in plain degrees. A point is in a polygon if it is inside or on its outer
ring and not strictly inside a hole, so points on an edge or corner stay. The world is cut into
tiles. A tile that no edge comes near lies wholly inside or outside an area, which one point of it
decides; points of such tiles need no edge test. Other points meet only the edges of their own row
of tiles. Both are joins on the tile, never a comparison of every point with every edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Points less than this many degrees from an edge are on it.
ON_EDGE = 1e-9
#: Width and height of a tile, in degrees.
TILE = 1.0

_POLYGON = "struct<coordinates:array<array<array<double>>>>"
_MULTI = "struct<coordinates:array<array<array<array<double>>>>>"


def area_edges(areas: DataFrame, id_col: str = "area_id") -> DataFrame:
    """(area_id, member, ring, x1, y1, x2, y2) of every edge; ring 0 is the outer one.

    Text that is not a Polygon or MultiPolygon has no edges. An open ring is closed.
    """
    kind = F.expr("try_variant_get(try_parse_json(geojson), '$.type', 'string')")
    members = F.when(kind == "Polygon", F.array(F.from_json("geojson", _POLYGON)["coordinates"])).when(
        kind == "MultiPolygon", F.from_json("geojson", _MULTI)["coordinates"]
    )
    rings = areas.select(F.col(id_col).alias("area_id"), F.posexplode(members).alias("member", "rings")).select(
        "area_id", "member", F.posexplode("rings").alias("ring", "points")
    )
    closed = F.concat("points", F.slice("points", 1, 1))
    ends = F.explode(F.arrays_zip(F.col("points").alias("a"), F.slice(closed, F.lit(2), F.size("points")).alias("b")))
    return rings.select("area_id", "member", "ring", ends.alias("edge")).select(
        "area_id", "member", "ring",
        F.expr("edge.a[0]").alias("x1"), F.expr("edge.a[1]").alias("y1"),
        F.expr("edge.b[0]").alias("x2"), F.expr("edge.b[1]").alias("y2"),
    ).where("x1 is not null and y1 is not null and x2 is not null and y2 is not null")


def _tile(value: Column) -> Column:
    return F.floor(value / TILE).cast("bigint")


def _tested(points: DataFrame, edges: DataFrame) -> DataFrame:
    """(x, y, area_id) of points (x, y) in areas, by testing the edges of each point's row of tiles."""
    margin = 2 * ON_EDGE
    rows = edges.withColumn(
        "row", F.explode(F.sequence(_tile(F.least("y1", "y2") - margin), _tile(F.greatest("y1", "y2") + margin)))
    )
    met = points.withColumn("row", _tile(F.col("y"))).join(rows, "row")
    # the ray from the point to the east crosses the edge
    crosses = F.expr("(y1 > y) <> (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / nullif(y2 - y1, 0)")
    length = F.expr("(x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)")
    along = F.expr("(x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)") / F.nullif(length, F.lit(0.0))
    t = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(along, F.lit(0.0))))
    distance = F.hypot(F.col("x") - F.col("x1") - t * F.expr("x2 - x1"), F.col("y") - F.col("y1") - t * F.expr("y2 - y1"))
    rings = met.groupBy("x", "y", "area_id", "member", "ring").agg(
        (F.count_if(F.coalesce(crosses, F.lit(False))) % 2 == 1).alias("odd"), F.bool_or(distance < ON_EDGE).alias("on")
    )
    members = rings.groupBy("x", "y", "area_id", "member").agg(
        F.bool_or(F.expr("ring = 0 and (odd or on)")).alias("inside"), F.bool_or(F.expr("ring > 0 and odd and not on")).alias("in_hole")
    )
    return members.where("inside and not in_hole").select("x", "y", "area_id").distinct()


def points_in_areas(points: DataFrame, edges: DataFrame) -> DataFrame:
    """(x, y, area_id) for every distinct point (x, y) in every area that holds it."""
    points = points.select("x", "y").distinct()
    tiled = points.withColumn("column", _tile(F.col("x"))).withColumn("row", _tile(F.col("y")))
    # tiles that the box of an edge touches; these areas test their points one by one there
    margin = 2 * ON_EDGE
    near = edges.select(
        "area_id",
        F.explode(F.sequence(_tile(F.least("x1", "x2") - margin), _tile(F.greatest("x1", "x2") + margin))).alias("column"),
        "y1", "y2",
    ).select(
        "area_id", "column",
        F.explode(F.sequence(_tile(F.least("y1", "y2") - margin), _tile(F.greatest("y1", "y2") + margin))).alias("row"),
    ).distinct()
    centres = tiled.select("column", "row").distinct().select(
        ((F.col("column") + 0.5) * TILE).alias("x"), ((F.col("row") + 0.5) * TILE).alias("y")
    )
    whole = (
        _tested(centres, edges).select("area_id", _tile(F.col("x")).alias("column"), _tile(F.col("y")).alias("row"))
        .join(near, ["area_id", "column", "row"], "left_anti")
    )
    bordering = tiled.join(near.select("column", "row").distinct(), ["column", "row"], "left_semi").select("x", "y")
    tested = (
        _tested(bordering, edges).withColumn("column", _tile(F.col("x"))).withColumn("row", _tile(F.col("y")))
        .join(near, ["area_id", "column", "row"], "left_semi").select("x", "y", "area_id")
    )
    return tiled.join(whole, ["column", "row"]).select("x", "y", "area_id").union(tested)


def _cells_at(grid: DataFrame, points: DataFrame, how: str) -> DataFrame:
    """Join grid cells to points by position."""
    here = points.withColumnsRenamed({"x": "__x", "y": "__y"})
    same = (F.col("longitude").cast("double") == F.col("__x")) & (F.col("latitude").cast("double") == F.col("__y"))
    return grid.join(here, same, how)


def _positions(grid: DataFrame) -> DataFrame:
    return grid.select(F.col("longitude").cast("double").alias("x"), F.col("latitude").cast("double").alias("y"))


def clip_to_areas(grid: DataFrame, areas: DataFrame) -> DataFrame:
    """The cells that lie in at least one area, once each and unchanged."""
    return _cells_at(grid, points_in_areas(_positions(grid), area_edges(areas)).select("x", "y").distinct(), "left_semi")


def area_means(grid: DataFrame, areas: DataFrame, measures: list[str]) -> DataFrame:
    """Means of the measures in each area, per dataset, time and elevation, weighted by cell size.

    Cells shrink with the cosine of their latitude. Null measures take no part; `cells` counts all.
    """
    weight = F.cos(F.radians(F.col("latitude").cast("double")))
    means = []
    for name in measures:
        value = F.col(name).cast("double")
        total = F.sum(F.when(value.isNotNull(), weight))
        means.append((F.sum(value * weight) / F.nullif(total, F.lit(0.0))).alias(name))
    found = _cells_at(grid, points_in_areas(_positions(grid), area_edges(areas)), "inner")
    rows = found.groupBy("area_id", "dataset_id", "time", "elevation").agg(F.count("*").alias("cells"), *means)
    return rows.join(areas.select("area_id", "name"), "area_id").select(
        "area_id", "name", "dataset_id", "time", "elevation", "cells", *measures
    )
