"""Merging, filtering, ranking and searching the dataset catalogue.

The catalogue is a set of service rows: one per (product, dataset, version,
part, service), as produced by `sources.catalogue.scan_items`. Every step
here is a relational operation on those rows: a window per part or version
for merging and ranking, joins of request tables against small per-part
aggregates for resolution. Rankings are `row_number` windows, so a tie in
every ordering key still gives a strict order.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seastack.sources.catalogue import SERVICE_ORDER, service_rank

log = logging.getLogger(__name__)

PART_KEY = ["product_id", "dataset_id", "version", "part"]
VERSION_KEY = ["product_id", "dataset_id", "version"]
DATASET_KEY = ["product_id", "dataset_id"]

AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

# Parts preferred before all others, in this order.
PREFERRED_PARTS = ["default", "latest", "bathy"]

# Services tried, in order, when a request names none.
DEFAULT_SERVICES = [
    "arco-geo-series",
    "arco-time-series",
    "omi-arco",
    "static-arco",
    "arco-platform-series",
]
PLATFORM_SERVICE = "arco-platform-series"
CHUNKED_SERVICES = ["arco-geo-series", "arco-time-series"]

FAR_FUTURE = dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc)


def _ts(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp")


def merge(rows: DataFrame) -> DataFrame:
    """Keep each part from the lowest-ranked catalogue that lists it."""
    w = Window.partitionBy(*PART_KEY)
    return (
        rows.withColumn("__first", F.min("catalogue_rank").over(w))
        .where(F.col("catalogue_rank") == F.col("__first"))
        .drop("__first")
    )


def available(merged: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Drop unusable service rows, chunked services in preparation, retired parts."""
    return merged.where(
        ~F.coalesce(F.col("uri").endswith("/"), F.lit(False))
        & ~(F.col("in_preparation") & F.col("service").isin(CHUNKED_SERVICES))
        & ~F.coalesce(F.col("retired_date") < _ts(as_of), F.lit(False))
    )


def released(as_of: dt.datetime = AS_OF) -> Column:
    return F.col("released_date").isNull() | (F.col("released_date") <= _ts(as_of))


def part_dates(avail: DataFrame) -> DataFrame:
    """Dates of each part (one item document per part)."""
    return avail.groupBy(*PART_KEY).agg(
        F.max("released_date").alias("released_date"),
        F.max("retired_date").alias("retired_date"),
        F.max("updating_start_date").alias("updating_start_date"),
    )


def rank_parts(avail: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """part_rank 1, 2, ... of the parts within each dataset version."""
    parts = part_dates(avail)
    preferred = F.array_position(F.array(*[F.lit(p) for p in PREFERRED_PARTS]), F.col("part"))
    w = Window.partitionBy(*VERSION_KEY).orderBy(
        F.when(released(as_of), 0).otherwise(1),
        F.col("retired_date").desc_nulls_first(),
        F.when(preferred > 0, preferred).otherwise(F.lit(len(PREFERRED_PARTS) + 1)),
        F.col("part").asc(),
    )
    return parts.select(
        *PART_KEY,
        F.row_number().over(w).cast("int").alias("part_rank"),
        "released_date",
        "retired_date",
        "updating_start_date",
    )


def rank_versions(part_ranks: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """version_rank of each version, from the dates of its top part."""
    top = part_ranks.where(F.col("part_rank") == 1)
    w = Window.partitionBy(*DATASET_KEY).orderBy(
        F.when(released(as_of), 0).otherwise(1),
        F.coalesce(F.col("retired_date"), _ts(FAR_FUTURE)).desc(),
        F.when(F.col("version").rlike(r"^\d{6}$"), 0).otherwise(1),
        F.col("version").desc(),
    )
    return top.select(*VERSION_KEY, F.row_number().over(w).cast("int").alias("version_rank"))


def current(
    part_ranks: DataFrame, version_ranks: DataFrame, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """The released parts of each dataset's top version."""
    top = version_ranks.where(F.col("version_rank") == 1).select(*VERSION_KEY)
    return (
        part_ranks.join(top, VERSION_KEY)
        .where(released(as_of))
        .select(*PART_KEY, "part_rank")
    )


class UnknownDataset(LookupError):
    """A dataset id found in no product."""


def lookup(
    avail: DataFrame, dataset_id: str, product_id: str | None = None, strict: bool = False
) -> DataFrame:
    """Service rows of one dataset, by exact id, optionally in one product."""
    rows = avail.where(F.col("dataset_id") == dataset_id)
    if product_id is not None:
        rows = rows.where(F.col("product_id") == product_id)
    out = rows.select("product_id", "dataset_id", "version", "part", "service", "uri")
    if out.isEmpty():
        msg = f"dataset {dataset_id!r} not found" + (
            f" in product {product_id!r}" if product_id else ""
        )
        if strict:
            raise UnknownDataset(msg)
        log.error(msg)
    return out


def resolve(
    requests: DataFrame,
    avail: DataFrame,
    part_ranks: DataFrame,
    version_ranks: DataFrame,
) -> DataFrame:
    """Version, part and service each request will use, or the first error.

    Requests keep their own partitioning; every catalogue side is an
    aggregate of at most one row per part, joined on equality keys.
    """
    owner = avail.groupBy("dataset_id").agg(F.min("product_id").alias("product_id"))
    top_version = version_ranks.where(F.col("version_rank") == 1).select(
        *DATASET_KEY, F.col("version").alias("__top_version")
    )
    versions = version_ranks.select(*VERSION_KEY, F.lit(True).alias("__has_version"))
    top_part = part_ranks.where(F.col("part_rank") == 1).select(
        *VERSION_KEY, F.col("part").alias("__top_part")
    )
    parts = part_ranks.select(*PART_KEY, F.lit(True).alias("__has_part"))
    services = avail.groupBy(*PART_KEY).agg(F.collect_set("service").alias("__services"))

    r = requests.select(
        "request_id",
        F.col("dataset_id"),
        F.col("dataset_version").alias("__req_version"),
        F.col("dataset_part").alias("__req_part"),
        F.col("service").alias("__req_service"),
        F.col("platform_ids").isNotNull().alias("__platforms"),
    )
    r = r.join(owner, "dataset_id", "left").join(top_version, DATASET_KEY, "left")
    r = r.withColumn("version", F.coalesce("__req_version", "__top_version"))
    r = r.join(versions, VERSION_KEY, "left").join(top_part, VERSION_KEY, "left")
    r = r.withColumn("part", F.coalesce("__req_part", "__top_part"))
    r = r.join(parts, PART_KEY, "left").join(services, PART_KEY, "left")
    present = F.col("__services")
    fallback = F.coalesce(
        *[F.when(F.array_contains(present, s), F.lit(s)) for s in DEFAULT_SERVICES]
    )
    chosen = (
        F.when(F.col("__req_service").isNotNull(),
               F.when(F.array_contains(present, F.col("__req_service")), F.col("__req_service")))
        .when(F.col("__platforms"),
              F.when(F.array_contains(present, F.lit(PLATFORM_SERVICE)), F.lit(PLATFORM_SERVICE)))
        .otherwise(fallback)
    )
    error = (
        F.when(F.col("product_id").isNull(), F.lit("dataset not found"))
        .when(F.col("__has_version").isNull(), F.lit("version not found"))
        .when(F.col("__has_part").isNull(), F.lit("part not found"))
        .when(chosen.isNull(), F.lit("service not found"))
    )
    r = r.withColumn("error", error)
    e = F.col("error")
    return r.select(
        "request_id",
        "dataset_id",
        "product_id",
        F.when(e.isNull() | e.isin("part not found", "service not found"), F.col("version"))
        .alias("version"),
        F.when(e.isNull() | (e == "service not found"), F.col("part")).alias("part"),
        F.when(e.isNull(), chosen).alias("service"),
        "error",
    )


class DatasetUpdating(RuntimeError):
    """The requested period overlaps an update of the dataset."""


def freshness(
    resolved: DataFrame,
    part_ranks: DataFrame,
    requests: DataFrame,
    as_of: dt.datetime = AS_OF,
    fail_on_updating: bool = False,
) -> DataFrame:
    """Whether each resolved request's part is retiring, unreleased or being updated in the period."""
    from seastack.functions.times import parse_request_time

    dates = part_ranks.select(*PART_KEY, "released_date", "retired_date", "updating_start_date")
    end = requests.select("request_id", parse_request_time(F.col("end_datetime")).alias("__end"))
    r = (
        resolved.where(F.col("error").isNull())
        .join(dates, PART_KEY)
        .join(end, "request_id")
    )
    flags = r.select(
        "request_id",
        F.col("retired_date").isNotNull().alias("retiring"),
        F.coalesce(F.col("released_date") > _ts(as_of), F.lit(False)).alias("unreleased"),
        (
            F.col("updating_start_date").isNotNull()
            & (F.col("__end").isNull() | (F.col("__end") > F.col("updating_start_date")))
        ).alias("updating"),
    )
    if fail_on_updating:
        hit = flags.where(F.col("updating")).select("request_id").limit(1).collect()
        if hit:
            raise DatasetUpdating(f"request {hit[0]['request_id']}: the dataset is being updated")
    return flags


# -- coordinates -------------------------------------------------------------

def coordinate_bound(v: Column) -> Column:
    """A coordinate bound: a number, or an ISO instant as epoch seconds."""
    from seastack.functions.times import parse_request_time

    as_number = F.try_variant_get(v, "$", "double")
    as_text = F.try_variant_get(v, "$", "string")
    instant = parse_request_time(as_text)
    return F.when(
        F.schema_of_variant(v) == "STRING",
        F.unix_micros(instant) / F.lit(1_000_000.0),
    ).otherwise(as_number)


def coordinate_rows(assets: DataFrame) -> DataFrame:
    """One row per (asset row, coordinate) of the assets' viewDims.

    Adds coordinate_id, units, step, minimum, maximum and the value list.
    """
    vd = F.try_variant_get(F.col("__asset"), "$.viewDims", "map<string,variant>")
    rows = assets.select("*", F.explode(vd).alias("coordinate_id", "__dim"))
    coords = F.try_variant_get(F.col("__dim"), "$.coords", "variant")
    values = F.try_variant_get(coords, "$.values", "array<variant>")
    return rows.select(
        "*",
        F.try_variant_get(F.col("__dim"), "$.units", "string").alias("units"),
        F.try_variant_get(coords, "$.step", "double").alias("step"),
        coordinate_bound(F.try_variant_get(coords, "$.min", "variant")).alias("__min"),
        coordinate_bound(F.try_variant_get(coords, "$.max", "variant")).alias("__max"),
        F.transform(values, coordinate_bound).alias("__values"),
    )


def expand_axis(coords: DataFrame) -> DataFrame:
    """One row per axis value: the value list in order, else min + i * step."""
    n = F.floor((F.col("__max") - F.col("__min")) / F.col("step")).cast("int") + 1
    generated = F.transform(
        F.sequence(F.lit(0), n - 1), lambda i: F.col("__min") + i.cast("double") * F.col("step")
    )
    vals = F.coalesce(F.col("__values"), F.when(n >= 1, generated))
    return coords.select(
        "product_id",
        "item_id",
        "coordinate_id",
        F.posexplode(vals).alias("position", "value"),
    ).withColumn("position", F.col("position").cast("int"))


def coordinate_usage(avail_assets: DataFrame) -> DataFrame:
    """Definition, role, variables and services of each coordinate of each part.

    `avail_assets` holds the available service rows with their item document
    (`__doc`) and asset document (`__asset`).
    """
    coords = coordinate_rows(avail_assets)
    doc = F.col("__doc")
    valid_start = F.try_variant_get(doc, "$.properties.admp_valid_start_date", "string")
    from seastack.functions.times import parse_request_time

    vs = F.unix_micros(parse_request_time(valid_start)) / F.lit(1_000_000.0)
    axis = F.try_variant_get(
        doc, "$.properties['cube:dimensions']", "map<string,struct<axis:string>>"
    )
    role = F.element_at(axis, F.col("coordinate_id"))["axis"]
    lo = F.coalesce(F.col("__min"), F.array_min("__values"))
    hi = F.coalesce(F.col("__max"), F.array_max("__values"))
    is_time = role == "t"
    lo = F.when(is_time & vs.isNotNull(), vs).otherwise(lo)
    elev = F.col("coordinate_id") == "elevation"
    per_service = coords.select(
        "product_id",
        "item_id",
        "service",
        service_rank(F.col("service")).alias("__order"),
        F.col("coordinate_id").alias("__stored_id"),
        F.when(elev, F.lit("depth")).otherwise(F.col("coordinate_id")).alias("coordinate_id"),
        role.alias("axis"),
        "units",
        F.when(elev, -hi).otherwise(lo).alias("minimum"),
        F.when(elev, -lo).otherwise(hi).alias("maximum"),
        "step",
        F.size("__values").alias("__n"),
        F.col("__values").isNotNull().alias("__listed"),
        "__doc",
    )
    variables = F.try_variant_get(
        doc, "$.properties['cube:variables']", "map<string,struct<id:string,dimensions:array<string>>>"
    )
    users = F.transform(
        F.filter(F.map_values(variables), lambda v: F.array_contains(v["dimensions"], F.col("__stored_id"))),
        lambda v: v["id"],
    )
    per_service = per_service.withColumn("__users", users).drop("__doc")
    first = F.min_by(
        F.struct(
            "axis", "units", "minimum", "maximum", "step",
            F.when(F.col("__listed"), F.col("__n")).alias("n_values"),
        ),
        F.col("__order"),
    )
    agg = per_service.groupBy("product_id", "item_id", "coordinate_id").agg(
        first.alias("__first"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("__users")))).alias("variables"),
        F.array_sort(F.collect_set("service")).alias("services"),
    )
    return agg.select(
        "product_id",
        "item_id",
        "coordinate_id",
        F.col("__first.axis").alias("axis"),
        F.col("__first.units").alias("units"),
        F.col("__first.minimum").alias("minimum"),
        F.col("__first.maximum").alias("maximum"),
        F.col("__first.step").alias("step"),
        F.col("__first.n_values").cast("int").alias("n_values"),
        "variables",
        "services",
    )


# -- search ------------------------------------------------------------------

def _hit(text: Column, terms: list[str]) -> Column:
    low = F.lower(text)
    cond = F.lit(False)
    for t in terms:
        cond = cond | F.coalesce(low.contains(t.lower()), F.lit(False))
    return cond


def search(
    products: DataFrame, avail_items: DataFrame, terms: list[str]
) -> DataFrame:
    """(product_id, dataset_id) kept by a search over the catalogue tree.

    `products` are scanned product rows (with `description` and provider
    names in `provider_names`); `avail_items` are available service rows with
    their item document. A product matches on its own strings or through a
    dataset; within a matching product only matching datasets are kept,
    unless none matches, in which case all of its datasets are kept.
    """
    own = products.select(
        "product_id",
        F.array_compact(
            F.concat(
                F.array("product_id", "title", "description", "doi"),
                F.coalesce("keywords", F.array().cast("array<string>")),
                F.coalesce("provider_names", F.array().cast("array<string>")),
            )
        ).alias("__texts"),
    ).select(
        "product_id",
        F.exists("__texts", lambda s: _hit(s, terms)).alias("__own_hit"),
    )
    doc = F.col("__doc")
    variables = F.try_variant_get(
        doc,
        "$.properties['cube:variables']",
        "map<string,struct<id:string,unit:string,standardName:string>>",
    )
    var_texts = F.flatten(
        F.transform(F.map_values(variables), lambda v: F.array(v["id"], v["unit"], v["standardName"]))
    )
    ds_texts = avail_items.select(
        "product_id",
        "dataset_id",
        F.array_compact(
            F.concat(
                F.array(
                    "dataset_id",
                    "item_id",
                    F.try_variant_get(doc, "$.properties.title", "string"),
                    "uri",
                ),
                F.coalesce(var_texts, F.array().cast("array<string>")),
            )
        ).alias("__texts"),
    )
    ds_hits = ds_texts.select(
        "product_id", "dataset_id", F.exists("__texts", lambda s: _hit(s, terms)).alias("__hit")
    ).groupBy("product_id", "dataset_id").agg(F.max(F.col("__hit").cast("int")).alias("__ds_hit"))
    w = Window.partitionBy("product_id")
    scored = ds_hits.join(own, "product_id").withColumn(
        "__any_ds", F.max("__ds_hit").over(w)
    )
    return scored.where(
        ((F.col("__any_ds") == 1) & (F.col("__ds_hit") == 1))
        | ((F.col("__any_ds") == 0) & F.col("__own_hit"))
    ).select("product_id", "dataset_id")


# -- rendering ---------------------------------------------------------------

def product_trees(
    products: DataFrame, avail: DataFrame, part_ranks: DataFrame, version_ranks: DataFrame,
    variables: DataFrame, names: DataFrame,
) -> DataFrame:
    """(product_id, product) with all datasets, versions, parts, variables and services nested.

    `variables` holds the variables of each part, `names` the name of each dataset.

    Versions and parts are listed in rank order. Each level is a groupBy of
    the level below, so no product is assembled outside Spark.
    """
    svc = avail.select(
        *PART_KEY,
        "item_id",
        F.struct(
            F.col("service").alias("service_name"),
            F.col("service_format").alias("service_format"),
            F.col("uri").alias("uri"),
            service_rank(F.col("service")).alias("__order"),
        ).alias("__service"),
    )
    parts = (
        svc.groupBy(*PART_KEY)
        .agg(F.min("item_id").alias("item_id"), F.array_sort(F.collect_list("__service")).alias("__services"))
        .join(part_ranks, PART_KEY)
        .join(variables.select(*PART_KEY, "variables"), PART_KEY, "left")
        .select(
            *VERSION_KEY,
            F.struct(
                F.col("part_rank").alias("__rank"),
                F.col("part").alias("name"),
                F.col("item_id").alias("item_id"),
                F.date_format("released_date", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("released_date"),
                F.date_format("retired_date", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("retired_date"),
                F.transform("__services", lambda s: s.dropFields("__order")).alias("services"),
                "variables",
            ).alias("__part"),
        )
    )
    versions = (
        parts.groupBy(*VERSION_KEY)
        .agg(F.array_sort(F.collect_list("__part")).alias("__parts"))
        .join(version_ranks, VERSION_KEY)
        .select(
            *DATASET_KEY,
            F.struct(
                F.col("version_rank").alias("__rank"),
                F.col("version").alias("label"),
                F.transform("__parts", lambda p: p.dropFields("__rank")).alias("parts"),
            ).alias("__version"),
        )
    )
    datasets = versions.groupBy(*DATASET_KEY).agg(
        F.array_sort(F.collect_list("__version")).alias("__versions")
    ).join(names, DATASET_KEY, "left").select(
        "product_id",
        F.struct(
            F.col("dataset_id").alias("dataset_id"),
            F.coalesce("dataset_name", "dataset_id").alias("dataset_name"),
            F.transform("__versions", lambda v: v.dropFields("__rank")).alias("versions"),
        ).alias("__dataset"),
    )
    tree = datasets.groupBy("product_id").agg(
        F.array_sort(F.collect_list("__dataset")).alias("datasets")
    )
    return products.join(tree, "product_id", "left").select(
        "product_id",
        F.struct(
            F.col("product_id").alias("product_id"),
            "title",
            "doi",
            "producer",
            "thumbnail_url",
            "sources",
            "processing_level",
            "keywords",
            F.coalesce("datasets", F.array()).alias("datasets"),
        ).alias("product"),
    )
