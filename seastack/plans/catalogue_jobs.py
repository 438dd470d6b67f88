"""Jobs over the catalogue documents (`catalogue_products`, `catalogue_items`)
and the requests that are resolved against them.

Each function takes a session and the folder holding the tables and returns
a DataFrame; parameters default to a representative call.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seastack.functions.dataset_ids import split_dataset_id
from seastack.functions.longitudes import longitude_lower, longitude_upper
from seastack.functions.times import iso_text, parse_request_time
from seastack.operators import catalogue as K
from seastack.operators.catalogue_variables import dataset_names, describe_variables, part_variables
from seastack.operators.fields import project
from seastack.sources import catalogue as C
from seastack.tables import read_table

log = logging.getLogger(__name__)


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalogue_products")


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalogue_items")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subset_requests")


SERVICE_COLUMNS = [
    "catalogue_rank", "product_id", "item_id", "dataset_id", "version", "part", "service",
    "service_format", "uri", "in_preparation", "released_date", "retired_date",
    "updating_start_date",
]


class Catalogue:
    """The catalogue pipeline over one folder: merged, available and ranked rows.

    The available rows carry the parsed documents, so every later step reads
    them without parsing the JSON again. They are cached: the catalogue is
    metadata (thousands of parts, not cells) and every ranking, resolution
    and search step reads it several times.
    """

    def __init__(self, spark: SparkSession, data_dir: str, strict: bool = False):
        self.items = _items(spark, data_dir)
        self.products = _products(spark, data_dir)
        self.scanned = C.scan_items(self.items, strict, keep_documents=True)
        self.merged = K.merge(self.scanned)
        self.available = K.available(self.merged).cache()
        self.part_ranks = K.rank_parts(self.available)
        self.version_ranks = K.rank_versions(self.part_ranks)


def scan_products(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """One typed row per usable product document."""
    return C.scan_products(_products(spark, data_dir), strict)


def scan_catalogue_items(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """One row per usable item document and served asset."""
    return C.scan_items(_items(spark, data_dir), strict)


def catalogue_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that cannot be read or have fields of the wrong type."""
    return C.rejects(_products(spark, data_dir), _items(spark, data_dir))


def merge_catalogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main and mirror catalogues merged, the earliest catalogue winning per part."""
    return Catalogue(spark, data_dir).merged.select(*SERVICE_COLUMNS)


def catalogue_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged service rows without retired parts and unusable services."""
    return Catalogue(spark, data_dir).available.select(*SERVICE_COLUMNS)


def rank_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preference order of the parts of each dataset version."""
    return Catalogue(spark, data_dir).part_ranks.select(*K.PART_KEY, "part_rank")


def rank_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preference order of the versions of each dataset."""
    return Catalogue(spark, data_dir).version_ranks


def catalogue_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Released parts of each dataset's top version."""
    cat = Catalogue(spark, data_dir)
    return K.current(cat.part_ranks, cat.version_ranks)


def catalogue_lookup(
    spark: SparkSession, data_dir: str, dataset_id: str = "ocn_glo_00000_phy_1", product_id=None
) -> DataFrame:
    """Service rows of one dataset by exact id, in every product listing it."""
    return K.lookup(Catalogue(spark, data_dir).available, dataset_id, product_id)


def resolve_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version, part and service each subset request will use."""
    cat = Catalogue(spark, data_dir)
    return K.resolve(
        _requests(spark, data_dir), cat.available, cat.part_ranks, cat.version_ranks
    ).drop("dataset_id")


def flag_freshness(
    spark: SparkSession, data_dir: str, fail_on_updating: bool = False
) -> DataFrame:
    """Requests whose part is retiring, unreleased or being updated."""
    cat = Catalogue(spark, data_dir)
    requests = _requests(spark, data_dir)
    resolved = K.resolve(requests, cat.available, cat.part_ranks, cat.version_ranks)
    return K.freshness(resolved, cat.part_ranks, requests, fail_on_updating=fail_on_updating)


def coordinate_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Definition, role, variables and services of every coordinate of every part."""
    return K.coordinate_usage(Catalogue(spark, data_dir).available)


def expand_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every axis value of the map-oriented layout of the main catalogue's items."""
    rows = C.scan_items(_items(spark, data_dir), keep_documents=True).where(
        (F.col("catalogue_rank") == 0) & (F.col("service") == "arco-geo-series")
    )
    return K.expand_axis(K.coordinate_rows(rows))


def split_dataset_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dataset name, version and part of every distinct item id."""
    ids = _items(spark, data_dir).select("item_id").distinct()
    parts = split_dataset_id(F.col("item_id"))
    return ids.select(
        "item_id",
        parts["dataset_id"].alias("dataset_id"),
        parts["version"].alias("version"),
        parts["part"].alias("part"),
    )


def normalize_longitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested longitude bounds mapped into [-180, 180) and (-180, 180]."""
    return _requests(spark, data_dir).select(
        "request_id",
        longitude_lower(F.col("minimum_longitude")).alias("lower"),
        longitude_upper(F.col("maximum_longitude")).alias("upper"),
    )


def normalize_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested start and end times read as UTC instants."""
    r = _requests(spark, data_dir).select(
        "request_id",
        parse_request_time(F.col("start_datetime")).alias("start_time"),
        parse_request_time(F.col("end_datetime")).alias("end_time"),
    )
    return r.select(
        "request_id",
        "start_time",
        "end_time",
        F.unix_millis("start_time").alias("start_ms"),
        F.unix_millis("end_time").alias("end_ms"),
        iso_text(F.col("start_time")).alias("start_iso"),
    )


# -- search and description -------------------------------------------------

def search_catalogue(cat: Catalogue, terms: list[str]) -> DataFrame:
    return K.search(C.product_search_rows(cat.products), cat.available, list(terms))


def search_catalogue_job(
    spark: SparkSession, data_dir: str, terms=("salinity", "nordsee")
) -> DataFrame:
    """Products and datasets kept by a search for any of `terms`."""
    return search_catalogue(Catalogue(spark, data_dir), list(terms))


def intersect_searches(
    spark: SparkSession, data_dir: str, searches=("temperature", "atlantic")
) -> DataFrame:
    """Products returned by every one of several single-term searches."""
    cat = Catalogue(spark, data_dir)
    result = None
    for term in searches:
        ids = search_catalogue(cat, [term]).select("product_id").distinct()
        result = ids if result is None else result.intersect(ids)
    return result


def described_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """(product_id, product): the available catalogue with all that it holds nested per product.

    A product that several catalogues list is described as in the one of lowest rank.
    """
    cat = Catalogue(spark, data_dir)
    lowest = F.min("catalogue_rank").over(Window.partitionBy("product_id"))
    products = C.scan_products(cat.products).withColumn("lowest", lowest).where("catalogue_rank = lowest").drop("lowest")
    return K.product_trees(
        products, cat.available, cat.part_ranks, cat.version_ranks, part_variables(cat.available), dataset_names(cat.merged)
    )


def describe_catalogue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The available catalogue as one JSON tree per product."""
    return described_products(spark, data_dir).select("product_id", F.to_json("product").alias("document"))


def project_fields(
    spark: SparkSession, data_dir: str, include=("product_id", "dataset_id", "uri"), exclude=("keywords",)
) -> DataFrame:
    """The described catalogue keeping only some fields at any depth.

    Raises UnknownFields if none of the names to include, or to exclude, is a field of the catalogue.
    """
    products = described_products(spark, data_dir)
    left = project(F.col("product"), products.schema["product"].dataType, include, exclude)
    return products.select("product_id", F.to_json(left).alias("document"))


def describe_variables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every variable of the current catalogue with its dataset's name, units and coordinate ranges."""
    cat = Catalogue(spark, data_dir)
    return describe_variables(K.current(cat.part_ranks, cat.version_ranks), cat.available, cat.merged)


# -- reference SQL ------------------------------------------------------------
# The same questions asked in plain SQL over the tables registered as views;
# tests compare each job with its statement. The statements share common
# table expressions: checked documents, the scanned service rows, the merged
# and available catalogue, and the part and version ranks (as of 2025-01-01).

_CHECKED_SQL = """
product_docs AS (
  SELECT catalogue_rank, product_id, body, CASE WHEN json_valid(body) THEN body END AS b
  FROM catalogue_products),
product_check AS (
  SELECT catalogue_rank, product_id, b,
    CASE
      WHEN b IS NULL OR json_type(b) <> 'OBJECT' THEN 'unparseable'
      WHEN coalesce(json_type(b, '$.id'), 'NULL') NOT IN ('NULL', 'VARCHAR')
        OR coalesce(json_type(b, '$.title'), 'NULL') NOT IN ('NULL', 'VARCHAR')
        OR coalesce(json_type(b, '$.keywords'), 'NULL') NOT IN ('NULL', 'ARRAY')
        OR (json_type(b, '$.keywords') = 'ARRAY' AND NOT coalesce(list_bool_and(
              list_transform(json_extract(b, '$.keywords[*]'), lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), true))
        OR coalesce(json_type(b, '$.providers'), 'NULL') NOT IN ('NULL', 'ARRAY')
        OR (json_type(b, '$.providers') = 'ARRAY' AND NOT coalesce(list_bool_and(
              list_transform(json_extract(b, '$.providers[*]'), lambda x: json_type(x) IN ('OBJECT', 'NULL'))), true))
      THEN 'wrong_type'
    END AS reason
  FROM product_docs),
item_docs AS (
  SELECT catalogue_rank, product_id, item_id, CASE WHEN json_valid(body) THEN body END AS b
  FROM catalogue_items),
item_check AS (
  SELECT catalogue_rank, product_id, item_id, b,
    CASE
      WHEN b IS NULL OR json_type(b) <> 'OBJECT' THEN 'unparseable'
      WHEN coalesce(json_type(b, '$.id'), 'NULL') NOT IN ('NULL', 'VARCHAR')
        OR coalesce(json_type(b, '$.bbox'), 'NULL') NOT IN ('NULL', 'ARRAY')
        OR (json_type(b, '$.bbox') = 'ARRAY' AND NOT coalesce(list_bool_and(
              list_transform(json_extract(b, '$.bbox[*]'), lambda x: json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE'))), true))
        OR coalesce(json_type(b, '$.properties'), 'NULL') NOT IN ('NULL', 'OBJECT')
        OR coalesce(json_type(b, '$.assets'), 'NULL') NOT IN ('NULL', 'OBJECT')
        OR coalesce(json_type(b, '$.properties.admp_in_preparation'), 'NULL') NOT IN ('NULL', 'BOOLEAN')
      THEN 'wrong_type'
    END AS reason
  FROM item_docs)
"""

CATALOGUE_REJECTS_SQL = f"""
WITH {_CHECKED_SQL}
SELECT 'catalogue_products' AS source_table, catalogue_rank, product_id, NULL::VARCHAR AS item_id, reason
FROM product_check WHERE reason IS NOT NULL
UNION ALL
SELECT 'catalogue_items', catalogue_rank, product_id, item_id, reason
FROM item_check WHERE reason IS NOT NULL
"""

SCAN_PRODUCTS_SQL = f"""
WITH {_CHECKED_SQL}
SELECT catalogue_rank, product_id,
  coalesce(json_extract_string(b, '$.title'), json_extract_string(b, '$.id')) AS title,
  json_extract_string(b, '$."sci:doi"') AS doi,
  json_extract_string(list_filter(json_extract(b, '$.providers[*]'),
    lambda p: list_contains(json_extract_string(p, '$.roles[*]'), 'producer'))[1], '$.name') AS producer,
  json_extract_string(b, '$.assets.thumbnail.href') AS thumbnail_url,
  CASE WHEN json_type(b, '$.properties.sources') = 'ARRAY'
       THEN json_extract_string(b, '$.properties.sources[*]') END AS sources,
  json_extract_string(b, '$.properties.processingLevel') AS processing_level,
  CASE WHEN json_type(b, '$.keywords') = 'ARRAY' THEN json_extract_string(b, '$.keywords[*]') END AS keywords
FROM product_check WHERE reason IS NULL
"""

# Item ids read '<name>[_<YYYYMM>][--ext--<part>]'.
SPLIT_DATASET_IDS_SQL = """
WITH ids AS (
  SELECT DISTINCT item_id,
    CASE WHEN contains(item_id, '--ext--') THEN substr(item_id, 1, strpos(item_id, '--ext--') - 1)
         ELSE item_id END AS rest,
    CASE WHEN contains(item_id, '--ext--') THEN substr(item_id, strpos(item_id, '--ext--') + 7)
         ELSE 'default' END AS part
  FROM catalogue_items)
SELECT item_id,
  CASE WHEN regexp_matches(rest, '_[0-9]{6}$') THEN left(rest, length(rest) - 7) ELSE rest END AS dataset_id,
  CASE WHEN regexp_matches(rest, '_[0-9]{6}$') THEN right(rest, 6) ELSE 'default' END AS version,
  part
FROM ids
"""

_SCANNED_SQL = f"""
{_CHECKED_SQL},
ids AS ({SPLIT_DATASET_IDS_SQL}),
assets AS (
  SELECT c.catalogue_rank, c.product_id, c.item_id, c.b, unnest(json_keys(c.b, '$.assets')) AS k
  FROM item_check c WHERE c.reason IS NULL),
scanned AS (
  SELECT a.catalogue_rank, a.product_id, a.item_id, i.dataset_id, i.version, i.part,
    CASE a.k WHEN 'timeChunked' THEN 'arco-geo-series' WHEN 'geoChunked' THEN 'arco-time-series'
      WHEN 'platformChunked' THEN 'arco-platform-series' WHEN 'native' THEN 'original-files'
      WHEN 'omi' THEN 'omi-arco' WHEN 'static' THEN 'static-arco' WHEN 'wmts' THEN 'wmts' END AS service,
    CASE WHEN contains(json_extract_string(json_extract(a.b, '$.assets'), '$."' || a.k || '".type'), 'zarr') THEN 'zarr'
         WHEN contains(json_extract_string(json_extract(a.b, '$.assets'), '$."' || a.k || '".type'), 'sqlite') THEN 'sqlite'
    END AS service_format,
    json_extract_string(json_extract(a.b, '$.assets'), '$."' || a.k || '".href') AS uri,
    coalesce(json_extract_string(a.b, '$.properties.admp_in_preparation') = 'true', false) AS in_preparation,
    TRY_CAST(json_extract_string(a.b, '$.properties.admp_released_date') AS TIMESTAMPTZ) AS released_date,
    TRY_CAST(json_extract_string(a.b, '$.properties.admp_retired_date') AS TIMESTAMPTZ) AS retired_date,
    TRY_CAST(json_extract_string(a.b, '$.properties.admp_updating_start_date') AS TIMESTAMPTZ) AS updating_start_date
  FROM assets a JOIN ids i ON i.item_id = a.item_id),
served AS (SELECT * FROM scanned WHERE service IS NOT NULL)
"""

SCAN_CATALOGUE_ITEMS_SQL = f"""
WITH {_SCANNED_SQL}
SELECT * FROM served
"""

_MERGED_SQL = f"""
{_SCANNED_SQL},
first_rank AS (
  SELECT product_id, dataset_id, version, part, min(catalogue_rank) AS catalogue_rank
  FROM served GROUP BY product_id, dataset_id, version, part),
merged AS (
  SELECT s.* FROM served s
  JOIN first_rank f ON s.product_id = f.product_id AND s.dataset_id = f.dataset_id
    AND s.version = f.version AND s.part = f.part AND s.catalogue_rank = f.catalogue_rank)
"""

MERGE_CATALOGUES_SQL = f"""
WITH {_MERGED_SQL}
SELECT * FROM merged
"""

_RANKED_SQL = f"""
{_MERGED_SQL},
avail AS (
  SELECT * FROM merged
  WHERE NOT coalesce(ends_with(uri, '/'), false)
    AND NOT (in_preparation AND service IN ('arco-geo-series', 'arco-time-series'))
    AND NOT coalesce(retired_date < TIMESTAMPTZ '2025-01-01 00:00:00+00', false)),
parts AS (
  SELECT DISTINCT product_id, dataset_id, version, part, released_date, retired_date, updating_start_date
  FROM avail),
part_ranks AS (
  SELECT product_id, dataset_id, version, part, released_date, retired_date, updating_start_date,
    CAST(row_number() OVER (PARTITION BY product_id, dataset_id, version ORDER BY
      CASE WHEN released_date IS NULL OR released_date <= TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 0 ELSE 1 END,
      CASE WHEN retired_date IS NULL THEN 0 ELSE 1 END,
      retired_date DESC,
      CASE part WHEN 'default' THEN 0 WHEN 'latest' THEN 1 WHEN 'bathy' THEN 2 ELSE 3 END,
      part) AS INTEGER) AS part_rank
  FROM parts),
version_ranks AS (
  SELECT product_id, dataset_id, version,
    CAST(row_number() OVER (PARTITION BY product_id, dataset_id ORDER BY
      CASE WHEN released_date IS NULL OR released_date <= TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 0 ELSE 1 END,
      coalesce(retired_date, TIMESTAMPTZ '9999-01-01 00:00:00+00') DESC,
      CASE WHEN regexp_full_match(version, '[0-9]{{6}}') THEN 0 ELSE 1 END,
      version DESC) AS INTEGER) AS version_rank
  FROM part_ranks WHERE part_rank = 1)
"""

CATALOGUE_AVAILABLE_SQL = f"""
WITH {_RANKED_SQL}
SELECT * FROM avail
"""

RANK_PARTS_SQL = f"""
WITH {_RANKED_SQL}
SELECT product_id, dataset_id, version, part, part_rank FROM part_ranks
"""

RANK_VERSIONS_SQL = f"""
WITH {_RANKED_SQL}
SELECT product_id, dataset_id, version, version_rank FROM version_ranks
"""

CATALOGUE_CURRENT_SQL = f"""
WITH {_RANKED_SQL}
SELECT p.product_id, p.dataset_id, p.version, p.part, p.part_rank
FROM part_ranks p JOIN version_ranks v
  ON p.product_id = v.product_id AND p.dataset_id = v.dataset_id AND p.version = v.version
WHERE v.version_rank = 1
  AND (p.released_date IS NULL OR p.released_date <= TIMESTAMPTZ '2025-01-01 00:00:00+00')
"""

# The tables' cubes describe their axes alike in both gridded services, elevation as a list of values.
DESCRIBE_VARIABLES_SQL = f"""
WITH {_RANKED_SQL},
current_parts AS ({CATALOGUE_CURRENT_SQL}),
titles AS (
  SELECT m.product_id, m.dataset_id, arg_min(coalesce(json_extract_string(m.b, '$.properties.title'), m.dataset_id), m.item_id) AS title
  FROM (SELECT m.*, c.b FROM merged m JOIN item_check c USING (catalogue_rank, product_id, item_id)) m
  WHERE m.part = 'default' GROUP BY ALL),
kept AS (
  SELECT a.product_id, a.dataset_id, a.version, a.part, any_value(c.b) AS b, list_sort(list(DISTINCT a.service)) AS services
  FROM avail a JOIN item_check c USING (catalogue_rank, product_id, item_id) GROUP BY ALL),
axes AS (
  SELECT k.*, json_extract(k.b, '$.properties."cube:variables"') AS vars,
    CASE WHEN list_contains(services, 'arco-geo-series') THEN json_extract(k.b, '$.assets.timeChunked.viewDims')
         WHEN list_contains(services, 'arco-time-series') THEN json_extract(k.b, '$.assets.geoChunked.viewDims') END AS dims
  FROM kept k JOIN current_parts USING (product_id, dataset_id, version, part)),
variables AS (SELECT *, unnest(json_keys(vars)) AS v FROM axes)
SELECT x.product_id, x.dataset_id, coalesce(t.title, x.dataset_id) AS dataset_name, x.version, x.part,
  json_extract_string(vars, '$."' || v || '".id') AS variable,
  json_extract_string(vars, '$."' || v || '".standardName') AS standard_name,
  coalesce(json_extract_string(vars, '$."' || v || '".unit'), '') AS units,
  CAST(dims->>'$.longitude.coords.min' AS DOUBLE) AS longitude_min,
  CAST(dims->>'$.longitude.coords.max' AS DOUBLE) AS longitude_max,
  CAST(dims->>'$.latitude.coords.min' AS DOUBLE) AS latitude_min,
  CAST(dims->>'$.latitude.coords.max' AS DOUBLE) AS latitude_max,
  -list_max(CAST(dims->'$.elevation.coords.values' AS DOUBLE[])) AS depth_min,
  -list_min(CAST(dims->'$.elevation.coords.values' AS DOUBLE[])) AS depth_max,
  CASE WHEN dims IS NOT NULL THEN CAST(coalesce(x.b->>'$.properties.admp_valid_start_date', dims->>'$.time.coords.min') AS TIMESTAMPTZ)
  END AS time_min,
  CAST(dims->>'$.time.coords.max' AS TIMESTAMPTZ) AS time_max,
  x.services
FROM variables x LEFT JOIN titles t USING (product_id, dataset_id)
"""

CATALOGUE_LOOKUP_SQL = f"""
WITH {_RANKED_SQL}
SELECT product_id, dataset_id, version, part, service, uri FROM avail
WHERE dataset_id = 'ocn_glo_00000_phy_1'
"""

_RESOLVED_SQL = f"""
{_RANKED_SQL},
owner AS (SELECT dataset_id, min(product_id) AS product_id FROM avail GROUP BY dataset_id),
services AS (
  SELECT product_id, dataset_id, version, part, list(DISTINCT service) AS present
  FROM avail GROUP BY product_id, dataset_id, version, part),
r1 AS (
  SELECT q.request_id, q.dataset_id, o.product_id, q.service AS req_service,
    q.platform_ids IS NOT NULL AS platforms, q.dataset_part AS req_part,
    coalesce(q.dataset_version,
      (SELECT v.version FROM version_ranks v WHERE v.product_id = o.product_id
         AND v.dataset_id = q.dataset_id AND v.version_rank = 1)) AS version
  FROM subset_requests q LEFT JOIN owner o ON o.dataset_id = q.dataset_id),
r2 AS (
  SELECT r1.*,
    EXISTS (SELECT 1 FROM version_ranks v WHERE v.product_id = r1.product_id
      AND v.dataset_id = r1.dataset_id AND v.version = r1.version) AS has_version,
    coalesce(r1.req_part,
      (SELECT p.part FROM part_ranks p WHERE p.product_id = r1.product_id AND p.dataset_id = r1.dataset_id
         AND p.version = r1.version AND p.part_rank = 1)) AS part
  FROM r1),
r3 AS (
  SELECT r2.*, s.present IS NOT NULL AS has_part,
    CASE
      WHEN r2.req_service IS NOT NULL THEN
        CASE WHEN list_contains(s.present, r2.req_service) THEN r2.req_service END
      WHEN r2.platforms THEN
        CASE WHEN list_contains(s.present, 'arco-platform-series') THEN 'arco-platform-series' END
      ELSE coalesce(
        CASE WHEN list_contains(s.present, 'arco-geo-series') THEN 'arco-geo-series' END,
        CASE WHEN list_contains(s.present, 'arco-time-series') THEN 'arco-time-series' END,
        CASE WHEN list_contains(s.present, 'omi-arco') THEN 'omi-arco' END,
        CASE WHEN list_contains(s.present, 'static-arco') THEN 'static-arco' END,
        CASE WHEN list_contains(s.present, 'arco-platform-series') THEN 'arco-platform-series' END)
    END AS chosen
  FROM r2 LEFT JOIN services s ON s.product_id = r2.product_id AND s.dataset_id = r2.dataset_id
    AND s.version = r2.version AND s.part = r2.part),
r4 AS (
  SELECT *,
    CASE WHEN product_id IS NULL THEN 'dataset not found'
         WHEN NOT has_version THEN 'version not found'
         WHEN NOT has_part THEN 'part not found'
         WHEN chosen IS NULL THEN 'service not found' END AS error
  FROM r3),
resolved AS (
  SELECT request_id, dataset_id, product_id,
    CASE WHEN error IS NULL OR error IN ('part not found', 'service not found') THEN version END AS version,
    CASE WHEN error IS NULL OR error = 'service not found' THEN part END AS part,
    CASE WHEN error IS NULL THEN chosen END AS service,
    error
  FROM r4)
"""

RESOLVE_DATASET_SQL = f"""
WITH {_RESOLVED_SQL}
SELECT request_id, product_id, version, part, service, error FROM resolved
"""

# Accepted forms: YYYY, YYYY-MM, YYYY-MM-DD, YYYYMMDD, and YYYY-MM-DD then 'T'
# or a space, HH:MM:SS, an optional fraction of 1 to 6 digits and optional Z.
REQUEST_TIME_EXPR = """
TRY_CAST(CASE
    WHEN regexp_full_match(trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{{4}}') THEN trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) || '-01-01 00:00:00'
    WHEN regexp_full_match(trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{{4}}-[0-9]{{2}}') THEN trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) || '-01 00:00:00'
    WHEN regexp_full_match(trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) || ' 00:00:00'
    WHEN regexp_full_match(trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{{8}}') THEN substr(trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 1, 4) || '-' || substr(trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 5, 2)
      || '-' || substr(trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 7, 2) || ' 00:00:00'
    WHEN regexp_full_match(trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?Z?')
      THEN replace(replace(trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 'T', ' '), 'Z', '')
  END AS TIMESTAMP) AT TIME ZONE 'UTC'
"""

REQUEST_TIMES_CTE = f"""
request_times AS (
  SELECT request_id,
    {REQUEST_TIME_EXPR.format(c="start_datetime")} AS start_time,
    {REQUEST_TIME_EXPR.format(c="end_datetime")} AS end_time
  FROM subset_requests)
"""

NORMALIZE_TIMES_SQL = f"""
WITH {REQUEST_TIMES_CTE}
SELECT request_id, start_time, end_time, epoch_us(start_time) // 1000 AS start_ms, epoch_us(end_time) // 1000 AS end_ms,
  strftime(start_time, '%Y-%m-%dT%H:%M:%S')
    || CASE WHEN strftime(start_time, '%f') <> '000000' THEN '.' || strftime(start_time, '%f') ELSE '' END
    || CASE WHEN start_time IS NOT NULL THEN 'Z' END AS start_iso
FROM request_times
"""

# Exact decimal arithmetic on the shortest text of each double.
NORMALIZE_LONGITUDES_SQL = """
WITH d AS (
  SELECT request_id,
    TRY_CAST(CAST(minimum_longitude AS VARCHAR) AS DECIMAL(38, 18)) AS lo,
    TRY_CAST(CAST(maximum_longitude AS VARCHAR) AS DECIMAL(38, 18)) AS hi
  FROM subset_requests)
SELECT request_id,
  CAST(((lo + 180) % 360 + 360) % 360 - 180 AS DOUBLE) AS lower,
  CAST(180 - ((180 - hi) % 360 + 360) % 360 AS DOUBLE) AS upper
FROM d
"""

FLAG_FRESHNESS_SQL = f"""
WITH {_RESOLVED_SQL}, {REQUEST_TIMES_CTE},
flags AS (
  SELECT r.request_id,
    p.retired_date IS NOT NULL AS retiring,
    coalesce(p.released_date > TIMESTAMPTZ '2025-01-01 00:00:00+00', false) AS unreleased,
    p.updating_start_date IS NOT NULL
      AND (t.end_time IS NULL OR t.end_time > p.updating_start_date) AS updating
  FROM resolved r
  JOIN part_ranks p ON p.product_id = r.product_id AND p.dataset_id = r.dataset_id
    AND p.version = r.version AND p.part = r.part
  JOIN request_times t ON t.request_id = r.request_id
  WHERE r.error IS NULL)
SELECT * FROM flags
"""

EXPAND_AXIS_SQL = f"""
WITH {_SCANNED_SQL},
geo AS (
  SELECT product_id, item_id, json_extract(json_extract(b, '$.assets'), '$.timeChunked.viewDims') AS vd
  FROM assets WHERE catalogue_rank = 0 AND k = 'timeChunked'),
coords AS (
  SELECT product_id, item_id, cid, json_extract(vd, '$."' || cid || '".coords') AS co
  FROM (SELECT product_id, item_id, vd, unnest(json_keys(vd)) AS cid FROM geo)),
listed AS (
  SELECT product_id, item_id, cid, CAST(json_extract(co, '$.values') AS DOUBLE[]) AS v
  FROM coords WHERE json_type(co, '$.values') = 'ARRAY'),
spans AS (
  SELECT product_id, item_id, cid,
    CASE WHEN json_type(co, '$.min') = 'VARCHAR'
         THEN epoch(CAST(json_extract_string(co, '$.min') AS TIMESTAMPTZ))
         ELSE CAST(json_extract(co, '$.min') AS DOUBLE) END AS mn,
    CASE WHEN json_type(co, '$.max') = 'VARCHAR'
         THEN epoch(CAST(json_extract_string(co, '$.max') AS TIMESTAMPTZ))
         ELSE CAST(json_extract(co, '$.max') AS DOUBLE) END AS mx,
    CAST(json_extract(co, '$.step') AS DOUBLE) AS step
  FROM coords WHERE coalesce(json_type(co, '$.values'), 'NULL') <> 'ARRAY'),
stepped AS (
  SELECT product_id, item_id, cid, mn, step, unnest(range(0, CAST(floor((mx - mn) / step) + 1 AS BIGINT))) AS i
  FROM spans)
SELECT product_id, item_id, cid AS coordinate_id, CAST(generate_subscripts(v, 1) - 1 AS INTEGER) AS position,
  unnest(v) AS value
FROM listed
UNION ALL
SELECT product_id, item_id, cid, CAST(i AS INTEGER), mn + i * step FROM stepped
"""
