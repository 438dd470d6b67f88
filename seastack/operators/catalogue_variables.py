"""The variables of the catalogue's datasets and the ranges of their coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seastack.functions.times import parse_request_time
from seastack.operators.catalogue import DATASET_KEY, DEFAULT_SERVICES, PART_KEY, coordinate_bound

RANGES = [
    "longitude_min", "longitude_max", "latitude_min", "latitude_max", "depth_min", "depth_max", "time_min", "time_max",
]


def _ends(dims: Column, axis: str) -> tuple[Column, Column]:
    """Smallest and largest value of an axis, stored as bounds or as a list of values."""
    coords = F.try_variant_get(F.element_at(dims, axis), "$.coords", "variant")
    values = F.transform(F.try_variant_get(coords, "$.values", "array<variant>"), coordinate_bound)
    bound = lambda end: coordinate_bound(F.try_variant_get(coords, f"$.{end}", "variant"))
    return F.coalesce(bound("min"), F.array_min(values)), F.coalesce(bound("max"), F.array_max(values))


def _ranges(dims: Column, valid_start: Column) -> Column:
    """The ranges of all axes; depth is elevation negated, and no time before `valid_start` is offered."""
    (west, east), (south, north) = _ends(dims, "longitude"), _ends(dims, "latitude")
    (low, high), (first, last) = _ends(dims, "elevation"), _ends(dims, "time")
    first, last = F.timestamp_seconds(first), F.timestamp_seconds(last)
    first = F.when(first.isNotNull(), F.coalesce(valid_start, first))
    ends = [west, east, south, north, F.lit(0.0) - high, F.lit(0.0) - low, first, last]
    return F.struct(*(end.alias(name) for end, name in zip(ends, RANGES)))


def part_variables(avail: DataFrame) -> DataFrame:
    """(part key, services, variables) of each available part.

    Every variable carries its id, standard name, units and ranges. Ranges come from the first
    service, in the order in which services are chosen for requests, that describes its axes, and
    are null for an axis that the variable doesn't have.
    """
    doc, dims = F.col("__doc"), F.try_variant_get("__asset", "$.viewDims", "map<string,variant>")
    variable = "struct<id:string,standardName:string,unit:string,dimensions:array<string>>"
    place = F.array_position(F.array(*map(F.lit, DEFAULT_SERVICES)), F.col("service"))
    start = parse_request_time(F.try_variant_get(doc, "$.properties.admp_valid_start_date", "string"))
    parts = (
        avail.select(
            *PART_KEY, "item_id", "service",
            F.map_values(F.try_variant_get(doc, "$.properties['cube:variables']", f"map<string,{variable}>")).alias("variables"),
            _ranges(dims, start).alias("ranges"),
            F.when((place > 0) & (F.size(F.map_keys(dims)) > 0), place).alias("place"),
        )
        .groupBy(*PART_KEY)
        .agg(
            F.array_sort(F.collect_set("service")).alias("services"),
            F.min_by("variables", "item_id").alias("variables"),
            F.min_by("ranges", "place").alias("ranges"),
        )
    )

    def described(v: Column) -> Column:
        def on(name: str) -> Column:
            axis = "elevation" if name.startswith("depth") else name.rsplit("_", 1)[0]
            return F.when(F.array_contains(v["dimensions"], axis), F.col("ranges")[name]).alias(name)

        return F.struct(
            v["id"].alias("variable"), v["standardName"].alias("standard_name"),
            F.coalesce(v["unit"], F.lit("")).alias("units"), *map(on, RANGES),
        )

    return parts.select(*PART_KEY, "services", F.transform("variables", described).alias("variables"))


def dataset_names(merged: DataFrame) -> DataFrame:
    """The title of each dataset's default part, retired or not."""
    title = F.try_variant_get("__doc", "$.properties.title", "string")
    return merged.where("part = 'default'").groupBy(*DATASET_KEY).agg(F.min_by(title, "item_id").alias("dataset_name"))


def describe_variables(current: DataFrame, avail: DataFrame, merged: DataFrame) -> DataFrame:
    """One row per current part and variable; a dataset without a title is named by its id."""
    return (
        current.select(*PART_KEY)
        .join(part_variables(avail), PART_KEY)
        .join(dataset_names(merged), DATASET_KEY, "left")
        .select("*", F.inline("variables"))
        .select(
            "product_id", "dataset_id", F.coalesce("dataset_name", "dataset_id").alias("dataset_name"), "version", "part",
            "variable", "standard_name", "units", *RANGES, "services",
        )
    )
