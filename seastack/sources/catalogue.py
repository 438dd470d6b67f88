"""Reading catalogue documents (JSON text) into typed rows.

Product and item documents arrive as JSON text, one per row. Each body is
parsed once into a VARIANT (`try_parse_json`); field types are checked with
`schema_of_variant`, so a field of the wrong type rejects its document instead
of being silently coerced the way a fixed-schema `from_json` would (which
reads a number into a string field as its text). Valid documents are then
read with typed `try_variant_get` paths. Everything stays JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seastack.functions.dataset_ids import split_dataset_id
from seastack.functions.times import parse_request_time

# Asset keys of an item and the service each one is served by, in service order.
SERVICE_BY_ASSET = {
    "timeChunked": "arco-geo-series",
    "geoChunked": "arco-time-series",
    "platformChunked": "arco-platform-series",
    "native": "original-files",
    "omi": "omi-arco",
    "static": "static-arco",
    "wmts": "wmts",
}
SERVICE_ORDER = list(SERVICE_BY_ASSET.values())

UNPARSEABLE = "unparseable"
WRONG_TYPE = "wrong_type"

_NUMBER = r"(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\)|VOID)"


def document(body: Column) -> Column:
    """The parsed body, null when it is not exactly one JSON value."""
    values = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    return F.when(F.try_variant_get(values, "$[1]", "variant").isNull(), F.try_variant_get(values, "$[0]", "variant"))


def kind(doc: Column, path: str) -> Column:
    """Type name of the value at `path` ('STRING', 'OBJECT<...>', 'VOID' for a
    JSON null); null when the path is absent."""
    return F.schema_of_variant(F.variant_get(doc, path, "variant"))


def _optional(t: Column, ok: Column) -> Column:
    """A null or absent field passes; otherwise `ok` must hold."""
    return t.isNull() | (t == "VOID") | ok


def _is_object(t: Column) -> Column:
    return t.startswith("OBJECT<")


def product_problem(doc: Column) -> Column:
    """Why a product document is rejected, or null when it is usable."""
    ok = (
        _optional(kind(doc, "$.id"), kind(doc, "$.id") == "STRING")
        & _optional(kind(doc, "$.title"), kind(doc, "$.title") == "STRING")
        & _optional(kind(doc, "$.keywords"), kind(doc, "$.keywords").rlike(r"^ARRAY<(STRING|VOID)>$"))
        & _optional(kind(doc, "$.providers"), kind(doc, "$.providers").rlike(r"^ARRAY<(OBJECT<.*>|VOID)>$"))
    )
    return (
        F.when(doc.isNull() | ~_is_object(F.schema_of_variant(doc)), F.lit(UNPARSEABLE))
        .when(~ok, F.lit(WRONG_TYPE))
    )


def item_problem(doc: Column) -> Column:
    """Why an item document is rejected, or null when it is usable."""
    ok = (
        _optional(kind(doc, "$.id"), kind(doc, "$.id") == "STRING")
        & _optional(kind(doc, "$.bbox"), kind(doc, "$.bbox").rlike(rf"^ARRAY<{_NUMBER}>$"))
        & _optional(kind(doc, "$.properties"), _is_object(kind(doc, "$.properties")))
        & _optional(kind(doc, "$.assets"), _is_object(kind(doc, "$.assets")))
        & _optional(
            kind(doc, "$.properties.admp_in_preparation"),
            kind(doc, "$.properties.admp_in_preparation") == "BOOLEAN",
        )
    )
    return (
        F.when(doc.isNull() | ~_is_object(F.schema_of_variant(doc)), F.lit(UNPARSEABLE))
        .when(~ok, F.lit(WRONG_TYPE))
    )


class RejectedDocument(ValueError):
    """A catalogue document that cannot be used, raised in strict mode."""


def _checked(df: DataFrame, problem) -> DataFrame:
    return df.withColumn("__doc", document(F.col("body"))).withColumn(
        "__problem", problem(F.col("__doc"))
    )


def rejects(products: DataFrame, items: DataFrame) -> DataFrame:
    """One row per rejected product or item document, with the reason."""
    p = _checked(products, product_problem).where(F.col("__problem").isNotNull()).select(
        F.lit("catalogue_products").alias("source_table"),
        "catalogue_rank",
        "product_id",
        F.lit(None).cast("string").alias("item_id"),
        F.col("__problem").alias("reason"),
    )
    i = _checked(items, item_problem).where(F.col("__problem").isNotNull()).select(
        F.lit("catalogue_items").alias("source_table"),
        "catalogue_rank",
        "product_id",
        "item_id",
        F.col("__problem").alias("reason"),
    )
    return p.unionByName(i)


def _valid(df: DataFrame, problem, strict: bool, what: str) -> DataFrame:
    checked = _checked(df, problem)
    if strict:
        bad = checked.where(F.col("__problem").isNotNull()).limit(1).collect()
        if bad:
            row = bad[0]
            raise RejectedDocument(
                f"{what} {row['product_id']}: {row['__problem']}"
            )
    return checked.where(F.col("__problem").isNull()).drop("__problem", "body")


def valid_products(products: DataFrame, strict: bool = False) -> DataFrame:
    """Usable product rows with their parsed document in `__doc`."""
    return _valid(products, product_problem, strict, "product")


def valid_items(items: DataFrame, strict: bool = False) -> DataFrame:
    """Usable item rows with their parsed document in `__doc`."""
    return _valid(items, item_problem, strict, "item")


def _text(path: str) -> Column:
    return F.try_variant_get(F.col("__doc"), path, "string")


def scan_products(products: DataFrame, strict: bool = False) -> DataFrame:
    """One row per usable product document."""
    prov = F.try_variant_get(
        F.col("__doc"), "$.providers", "array<struct<name:string,roles:array<string>>>"
    )
    producers = F.filter(prov, lambda p: F.array_contains(p["roles"], "producer"))
    return valid_products(products, strict).select(
        "catalogue_rank",
        "product_id",
        F.coalesce(_text("$.title"), _text("$.id")).alias("title"),
        _text("$['sci:doi']").alias("doi"),
        F.get(producers, 0)["name"].alias("producer"),
        _text("$.assets.thumbnail.href").alias("thumbnail_url"),
        F.try_variant_get(F.col("__doc"), "$.properties.sources", "array<string>").alias("sources"),
        _text("$.properties.processingLevel").alias("processing_level"),
        F.try_variant_get(F.col("__doc"), "$.keywords", "array<string>").alias("keywords"),
    )


def _service_of(asset_key: Column) -> Column:
    expr = None
    for k, s in SERVICE_BY_ASSET.items():
        expr = F.when(asset_key == k, F.lit(s)) if expr is None else expr.when(asset_key == k, F.lit(s))
    return expr


def service_rank(service: Column) -> Column:
    """Position of a service in service order (unknown services last)."""
    expr = None
    for i, s in enumerate(SERVICE_ORDER):
        expr = F.when(service == s, F.lit(i)) if expr is None else expr.when(service == s, F.lit(i))
    return expr.otherwise(F.lit(len(SERVICE_ORDER)))


def item_assets(valid: DataFrame) -> DataFrame:
    """(item columns, asset key, service, asset document) of every served asset."""
    assets = F.try_variant_get(F.col("__doc"), "$.assets", "map<string,variant>")
    return (
        valid.select("*", F.explode_outer(assets).alias("asset_key", "__asset"))
        .withColumn("service", _service_of(F.col("asset_key")))
        .where(F.col("service").isNotNull())
    )


def product_search_rows(products: DataFrame) -> DataFrame:
    """Rank-0 products with every string a catalogue search looks at."""
    prov = F.try_variant_get(
        F.col("__doc"), "$.providers", "array<struct<name:string>>"
    )
    return valid_products(products).where(F.col("catalogue_rank") == 0).select(
        "product_id",
        F.coalesce(_text("$.title"), _text("$.id")).alias("title"),
        _text("$.description").alias("description"),
        _text("$['sci:doi']").alias("doi"),
        F.try_variant_get(F.col("__doc"), "$.keywords", "array<string>").alias("keywords"),
        F.transform(prov, lambda p: p["name"]).alias("provider_names"),
    )


def scan_items(items: DataFrame, strict: bool = False, keep_documents: bool = False) -> DataFrame:
    """One row per usable item and served asset.

    `keep_documents` also keeps the parsed item (`__doc`) and asset
    (`__asset`) documents for steps that read deeper fields.
    """
    rows = item_assets(valid_items(items, strict))
    ids = split_dataset_id(F.col("item_id"))
    atype = F.try_variant_get(F.col("__asset"), "$.type", "string")
    return rows.select(
        "catalogue_rank",
        "product_id",
        "item_id",
        ids["dataset_id"].alias("dataset_id"),
        ids["version"].alias("version"),
        ids["part"].alias("part"),
        "service",
        F.when(atype.contains("zarr"), F.lit("zarr"))
        .when(atype.contains("sqlite"), F.lit("sqlite"))
        .alias("service_format"),
        F.try_variant_get(F.col("__asset"), "$.href", "string").alias("uri"),
        F.coalesce(
            F.try_variant_get(F.col("__doc"), "$.properties.admp_in_preparation", "boolean"),
            F.lit(False),
        ).alias("in_preparation"),
        parse_request_time(_text("$.properties.admp_released_date")).alias("released_date"),
        parse_request_time(_text("$.properties.admp_retired_date")).alias("retired_date"),
        parse_request_time(_text("$.properties.admp_updating_start_date")).alias(
            "updating_start_date"
        ),
        *(["__doc", "__asset"] if keep_documents else []),
    )
