"""Keeping grid cells whose centre lies inside polygons (a spatial semi join).

Polygons arrive as GeoJSON (Polygon or MultiPolygon, lon/lat, with holes).
They become an edge table. A point is inside a polygon member when a ray
from it towards +longitude crosses the member's rings an odd number of times
(even-odd rule: inside the outer ring and in none of its holes).

Edges are cut into latitude bands so that each point meets only the edges of
its own band: an equi join on the band with the crossing test as a residual,
never a cross join. The test runs on the distinct (longitude, latitude) pairs
of the cube, which are far fewer than its cells, and the inside pairs are then
semi-joined back to the cube.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BAND_DEGREES = 1.0
# Inside-pair tables up to this many rows are broadcast to the cube scan.
BROADCAST_PAIRS = 2_000_000

_POLYGON = "struct<type:string, coordinates:array<array<array<double>>>>"
_MULTI = "struct<type:string, coordinates:array<array<array<array<double>>>>>"


def polygon_edges(polygons: DataFrame) -> DataFrame:
    """(polygon_id, member, x1, y1, x2, y2) for every ring edge of every polygon."""
    kind = F.get_json_object("geojson", "$.type")
    single = F.from_json("geojson", _POLYGON)
    multi = F.from_json("geojson", _MULTI)
    members = F.when(kind == "Polygon", F.array(single["coordinates"])).when(
        kind == "MultiPolygon", multi["coordinates"]
    )
    rings = (
        polygons.select("polygon_id", F.posexplode(members).alias("member", "rings"))
        .select("polygon_id", "member", F.posexplode("rings").alias("ring", "pts"))
    )
    n = F.size("pts")
    edges = rings.select(
        "polygon_id",
        "member",
        "ring",
        F.explode(F.sequence(F.lit(0), n - 2)).alias("i"),
        "pts",
    ).where(F.size("pts") >= 2)
    a = F.element_at("pts", F.col("i") + 1)
    b = F.element_at("pts", F.col("i") + 2)
    return edges.select(
        "polygon_id",
        "member",
        a[0].alias("x1"),
        a[1].alias("y1"),
        b[0].alias("x2"),
        b[1].alias("y2"),
    )


def _band(y):
    return F.floor(y / F.lit(BAND_DEGREES)).cast("long")


def inside_points(points: DataFrame, edges: DataFrame, x: str = "longitude", y: str = "latitude") -> DataFrame:
    """The distinct (x, y) of `points` inside at least one polygon member."""
    banded = edges.where(F.col("y1") != F.col("y2")).select(
        "*",
        F.explode(
            F.sequence(_band(F.least("y1", "y2")), _band(F.greatest("y1", "y2")))
        ).alias("band"),
    )
    # Polygons are a fixed, small set; their edge table is broadcast.
    pts = points.select(F.col(x).cast("double").alias("px"), F.col(y).cast("double").alias("py")).distinct()
    pts = pts.withColumn("band", _band(F.col("py")))
    j = pts.join(F.broadcast(banded), "band")
    crosses = ((F.col("y1") > F.col("py")) != (F.col("y2") > F.col("py"))) & (
        F.col("px")
        < F.col("x1")
        + (F.col("py") - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))
    )
    odd = (
        j.where(crosses)
        .groupBy("px", "py", "polygon_id", "member")
        .count()
        .where(F.col("count") % 2 == 1)
    )
    return odd.select("px", "py").distinct()


def clip(grid: DataFrame, polygons: DataFrame) -> DataFrame:
    """Cells of `grid` whose (longitude, latitude) is inside any polygon, once each."""
    inside = inside_points(grid, polygon_edges(polygons))
    n = inside.count()
    keyed = inside.select(F.col("px").alias("__px"), F.col("py").alias("__py"))
    side = F.broadcast(keyed) if n <= BROADCAST_PAIRS else keyed
    cond = (F.col("longitude").cast("double") == F.col("__px")) & (
        F.col("latitude").cast("double") == F.col("__py")
    )
    return grid.join(side, cond, "left_semi")
