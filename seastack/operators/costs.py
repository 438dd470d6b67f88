"""Estimating what a request costs under each stored layout, without reading data.

A dataset part is stored twice as a chunked array: map-oriented
(`arco-geo-series`, long chunks in space, short in time) and
series-oriented (`arco-time-series`, the reverse). Each layout describes its
axes in the catalogue: reference coordinate, step or value list, chunk
length, and a growth factor for geometric (depth) chunking. From the
request's bounds alone this module counts, per request and layout, the
chunks touched and the cells selected. It is all column arithmetic on the
(request, layout, variable, axis) rows, followed by a product over the axes
of each variable and a sum over the variables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seastack.functions.tiles import arithmetic_tile, geometric_tile
from seastack.operators.catalogue import PART_KEY
from seastack.operators.requests import clean_requests

LAYOUTS = ["arco-geo-series", "arco-time-series"]
MAP_LAYOUT = "arco-geo-series"

BYTES_PER_VALUE = 4
#: Bytes in a megabyte of binary data, as size estimates are reported.
BINARY_MB = 1_048_000.0
VERTICAL = ["elevation", "depth"]


def request_axis_bounds(requests: DataFrame) -> DataFrame:
    """(request_id, variables, method, bounds): bounds maps an axis to lo, hi and wrap in its stored frame."""

    def axis(name: str, lo: Column, hi: Column, wrap: Column | None = None) -> list[Column]:
        wrap = F.lit(False) if wrap is None else wrap
        return [F.lit(name), F.struct(lo.cast("double").alias("lo"), hi.cast("double").alias("hi"), wrap.alias("wrap"))]

    depth_lo, depth_hi = F.col("depth_lo"), F.col("depth_hi")
    return clean_requests(requests).select(
        "request_id",
        F.transform(F.coalesce("variables", F.array().cast("array<string>")), lambda v: F.lower(F.trim(v))).alias("wanted"),
        "method",
        F.create_map(
            *axis("longitude", F.col("lon_lo"), F.col("lon_hi"), F.col("lon_wrap")),
            *axis("latitude", F.col("lat_lo"), F.col("lat_hi")),
            *axis("elevation", -depth_hi, -depth_lo),
            *axis("depth", depth_lo, depth_hi),
            *axis("time", F.col("time_lo"), F.col("time_hi")),
        ).alias("bounds"),
    )


def layout_axes(coords: DataFrame) -> DataFrame:
    """Chunking parameters of every axis of every variable of every layout row.

    `coords` comes from `operators.catalogue.coordinate_rows` over asset rows.
    A chunk length is one number for all variables or a number for each.
    """
    dim = F.col("__dim")
    variables = F.map_values(F.try_variant_get(
        F.col("__doc"), "$.properties['cube:variables']",
        "map<string,struct<id:string,standardName:string,dimensions:array<string>>>",
    ))

    def of_variable(path: str) -> Column:
        each = F.try_variant_get(dim, path, "map<string,double>")
        return F.coalesce(F.try_variant_get(dim, path, "double"), F.try_element_at(each, F.col("variable.id")),
                          F.array_max(F.map_values(each)))

    rows = coords.withColumn("variable", F.explode(variables)).where(
        F.array_contains("variable.dimensions", F.col("coordinate_id"))
    )
    return rows.select(
        *PART_KEY,
        "service",
        "coordinate_id",
        F.col("variable.id").alias("variable"),
        F.array(F.lower("variable.id"), F.lower("variable.standardName")).alias("names"),
        F.try_variant_get(dim, "$.chunkType", "string").alias("chunk_type"),
        F.coalesce(of_variable("$.chunkLen"), F.lit(1.0)).alias("chunk_len"),
        F.try_variant_get(dim, "$.chunkRefCoord", "double").alias("ref"),
        of_variable("$.chunkGeometricFactor").alias("factor"),
        "step",
        F.coalesce(F.col("__min"), F.array_min("__values")).alias("mn"),
        F.coalesce(F.col("__max"), F.array_max("__values")).alias("mx"),
        F.col("__values").alias("values"),
    )


def _stepped_cells(lo: Column, hi: Column) -> Column:
    """Grid values that the method selects in [lo, hi] on a min/max/step axis."""
    a, b = ((x - F.col("mn")) / F.col("step") for x in (lo, hi))
    slack = F.lit(1e-9)
    inside = F.floor(b + slack) - F.ceil(a - slack)
    outside = F.ceil(b - slack) - F.floor(a + slack)
    nearest = F.floor(b + 0.5) - F.floor(a + 0.5)
    return F.when(lo == hi, F.lit(0)).when(F.col("method") == "outside", outside).when(
        F.col("method") == "nearest", nearest
    ).otherwise(inside) + 1


def _listed_cells(lo: Column, hi: Column) -> Column:
    """Grid values that the method selects in [lo, hi] on a value-list axis."""
    values = F.col("values")
    below = F.array_max(F.filter(values, lambda v: v <= lo))
    above = F.array_min(F.filter(values, lambda v: v >= hi))

    def closest(x: Column) -> Column:
        return F.array_min(F.transform(values, lambda v: F.struct(F.abs(v - x).alias("d"), (-v).alias("v"))))["v"] * -1

    outside, nearest = F.col("method") == "outside", F.col("method") == "nearest"
    first = F.when(outside, F.coalesce(below, lo)).when(nearest, closest(lo)).otherwise(lo)
    last = F.when(outside, F.coalesce(above, hi)).when(nearest, closest(hi)).otherwise(hi)
    return F.when(lo == hi, F.lit(1)).otherwise(F.size(F.filter(values, lambda v: (v >= first) & (v <= last))))


def _range_cost(lo: Column, hi: Column) -> tuple[Column, Column]:
    """(chunks, cells) of one range on an axis; a range beyond the axis costs nothing.

    A range between two grid values, like a point, costs its nearest layer.
    Value lists give an upper estimate: a range may begin inside a chunk, so
    one more chunk counts than its values would fill.
    """
    a, b = F.greatest(lo, F.col("mn")), F.least(hi, F.col("mx"))
    ref, length = F.coalesce("ref", "mn"), F.col("chunk_len")
    listed = F.col("values").isNotNull()
    cells = F.greatest(F.when(listed, _listed_cells(a, b)).otherwise(_stepped_cells(a, b)), F.lit(1))
    in_range = F.size(F.filter("values", lambda v: (v >= a) & (v <= b)))
    chunks = (
        F.when(F.col("chunk_type") == "geometric",
               geometric_tile(b, ref, length, F.col("factor")) - geometric_tile(a, ref, length, F.col("factor")))
        .when(listed, F.floor(in_range / length))
        .otherwise(arithmetic_tile(b, ref, length, F.coalesce("step", F.lit(1.0)))
                   - arithmetic_tile(a, ref, length, F.coalesce("step", F.lit(1.0))))
    ) + 1
    return tuple(F.when(a <= b, n).otherwise(F.lit(0)).cast("double") for n in (chunks, cells))


def request_costs(requests: DataFrame, resolved: DataFrame, coords: DataFrame) -> DataFrame:
    """Chunks, cells and megabytes read per request and layout.

    `resolved` maps requests to their catalogue part (product, dataset,
    version, part); `coords` are the coordinate rows of the available layout
    assets. Chunks and megabytes are summed over the requested variables, by
    short or standard name; a request that names none reads all of them, and
    one that names only unknown ones reads nothing.
    """
    axes = layout_axes(coords.where(F.col("service").isin(LAYOUTS)))
    parts = resolved.where(F.col("error").isNull()).select("request_id", *PART_KEY)
    bound = F.try_element_at("bounds", F.col("coordinate_id"))
    j = parts.join(request_axis_bounds(requests), "request_id").join(axes, PART_KEY)
    j = j.withColumns({
        "lo": F.coalesce(bound["lo"], "mn"), "hi": F.coalesce(bound["hi"], "mx"), "wrap": F.coalesce(bound["wrap"], F.lit(False)),
        "asked": (F.size("wanted") == 0) | F.arrays_overlap("wanted", F.array_compact("names")),
    })
    whole = _range_cost(F.col("lo"), F.col("hi"))
    # A longitude range crossing 180 is the two pieces on either side.
    east, west = _range_cost(F.col("lo"), F.col("mx")), _range_cost(F.col("mn"), F.col("hi"))
    chunks, cells = (F.when(F.col("wrap"), e + w).otherwise(n) for n, e, w in zip(whole, east, west))
    per_variable = j.where("asked is not null").groupBy("request_id", "dataset_id", "service", "variable", "asked").agg(
        F.product(chunks).alias("chunks"),
        F.product(cells).alias("cells"),
        F.product(chunks * F.col("chunk_len")).alias("read"),
        F.count("*").alias("n_axes"),
        F.max(F.col("coordinate_id").isin(VERTICAL)).alias("vertical"),
    )

    def asked(name: str) -> Column:
        return F.when(F.col("asked"), F.col(name)).otherwise(F.lit(0))

    return per_variable.groupBy("request_id", "dataset_id", "service").agg(
        F.sum(asked("chunks")).cast("long").alias("chunks"),
        F.max(asked("cells")).cast("long").alias("cells"),
        (F.sum(asked("read")) * BYTES_PER_VALUE / F.lit(BINARY_MB)).alias("read_mb"),
        F.count_if("asked").alias("n_variables"),
        F.max("n_axes").alias("n_axes"),
        F.max("vertical").alias("vertical"),
    )


def cheapest(costs: DataFrame) -> DataFrame:
    """Per request, the layout touching the fewest chunks; ties go to the map layout."""
    w = Window.partitionBy("request_id").orderBy(
        F.col("chunks").asc(), F.when(F.col("service") == MAP_LAYOUT, 0).otherwise(1)
    )
    return costs.withColumn("__n", F.row_number().over(w)).where(F.col("__n") == 1).drop("__n")


def output_estimate(cells: Column, n_variables: Column, n_axes: Column, vertical: Column) -> tuple[Column, Column]:
    """(binary MB, CSV MB) of a result of `cells` grid points."""
    binary = F.lit(0.013) + cells * n_variables * F.lit(BYTES_PER_VALUE) / F.lit(BINARY_MB)
    csv = cells * (n_axes + n_variables) * F.when(vertical, F.lit(10)).otherwise(F.lit(7)) / F.lit(1048576.0)
    return binary, csv
