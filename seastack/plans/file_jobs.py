"""Jobs over the native file archive: listing, selection, sync planning, copying.

Reads `object_listing` (the remote objects), `local_listing` (the
destination as an earlier copy left it) and `file_requests`. Each function
takes a session and the folder holding the tables and returns a DataFrame;
parameters default to a representative call. Copies and deletions run only
when an output folder is given and the run is not a dry run.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastack.functions import labels as L
from seastack.operators import files as FS
from seastack.operators.file_gaps import file_gaps
from seastack.tables import read_table

log = logging.getLogger(__name__)


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "object_listing")


def _local(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "local_listing")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_requests")


def scan_file_listing(
    spark: SparkSession,
    data_dir: str,
    prefix: str = "s3://mdl-native-00/native/OCN_GLO_000_000/ocn_glo_00000_phy_1_202211",
    recursive: bool = True,
) -> DataFrame:
    """Remote files under one folder, recursively or one level deep."""
    return FS.under_prefix(_listing(spark, data_dir), prefix, recursive)


def filter_files(
    spark: SparkSession, data_dir: str, glob: str = "*/2024/0?/*.nc", regex: str = "mean_20(23|24)"
) -> DataFrame:
    """Remote files whose full path matches the glob or the regex."""
    return _listing(spark, data_dir).where(FS.pattern_filter(glob, regex))


def filter_index_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index files directly in a dataset version's root folder."""
    return _listing(spark, data_dir).where(FS.is_index_file(F.col("filename")))


def match_file_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remote files named by each request's file list."""
    return FS.match_file_list(_requests(spark, data_dir), _listing(spark, data_dir))


def union_file_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files chosen by each request's list, patterns or index flag, once each."""
    return FS.file_selections(_requests(spark, data_dir), _listing(spark, data_dir))


def sync_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every remote file under each copy mode."""
    return FS.sync_plan(_listing(spark, data_dir), _local(spark, data_dir))


def sync_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination files of sync requests that their selection no longer holds."""
    return FS.sync_orphans(
        _requests(spark, data_dir), _listing(spark, data_dir), _local(spark, data_dir)
    )


def unique_output_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest free numbered name for each destination that already exists."""
    return FS.unique_output_names(_listing(spark, data_dir), _local(spark, data_dir))


def map_file_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket, key, folders, suffix and destinations of every remote file."""
    return FS.with_paths(_listing(spark, data_dir)).select(
        "filename", "bucket", "key", "product", "dataset_root", "relative_path", "suffix",
        "destination", "flat_destination",
    )


def label_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes in MB and as human-readable base-1024 text."""
    return _listing(spark, data_dir).select(
        "filename",
        (F.col("size") / F.lit(1048576.0)).alias("size_mb"),
        L.size_label(F.col("size")).alias("label"),
    )


# -- sync -------------------------------------------------------------------

def run_sync(
    listing: DataFrame,
    local: DataFrame,
    output_dir: str | None = None,
    source_roots: dict[str, str] | None = None,
    delete: bool = False,
    dry_run: bool = True,
) -> tuple[DataFrame, DataFrame | None]:
    """Plan a full sync and, unless it is a dry run, carry it out under `output_dir`.

    Returns the plan rows and, when files were touched, the per-file results.
    `source_roots` rewrites remote prefixes (e.g. 's3://bucket/') to where the
    objects can be read. Orphans are deleted only when `delete` is set.
    """
    from seastack.sinks.file_copy import copy_files, delete_files, rewrite_prefix

    rows = FS.sync_rows(listing, local)
    if dry_run or not output_dir:
        return rows, None
    times = listing.select(F.col("filename").alias("source"), "last_modified_datetime")
    copies = (
        rows.where(F.col("status") == FS.OVERWRITTEN)
        .join(times, "source")
        .select(
            rewrite_prefix(F.col("source"), source_roots or {}).alias("source"),
            F.concat(F.lit(output_dir.rstrip("/") + "/"), F.col("path")).alias("target"),
            "status",
            "last_modified_datetime",
        )
    )
    results = copy_files(copies)
    if delete:
        gone = rows.where(F.col("status") == FS.DELETED).select(
            F.concat(F.lit(output_dir.rstrip("/") + "/"), F.col("path")).alias("target")
        )
        results = results.unionByName(delete_files(gone))
    return rows, results


def sync_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full sync plan: stale files to copy, fresh ones ignored, orphans to delete."""
    rows, _ = run_sync(_listing(spark, data_dir), _local(spark, data_dir), dry_run=True)
    return rows


def transfer_summary(spark: SparkSession, data_dir: str, dry_run: bool = False) -> DataFrame:
    """Count and size of the files a full sync would transfer, with the status code."""
    rows = FS.sync_rows(_listing(spark, data_dir), _local(spark, data_dir))
    return FS.transfer_summary(rows, dry_run=dry_run)


def sink_file_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, names_only: bool = False
) -> DataFrame:
    """Write the files a sync would copy as a CSV list, and read it back."""
    from seastack.session import scratch_folder
    from seastack.sinks.file_list import read_file_list, write_file_list

    listing = _listing(spark, data_dir)
    rows = FS.sync_rows(listing, _local(spark, data_dir))
    chosen = rows.where(
        (F.col("status") != FS.IGNORED) & F.col("source").isNotNull()
    ).select(F.col("source").alias("filename"))
    files = listing.join(chosen, "filename", "left_semi")
    out = output_dir or scratch_folder(spark, "file-list")
    write_file_list(files, out, names_only=names_only)
    if names_only:
        return spark.read.text(out).withColumnRenamed("value", "filename")
    return read_file_list(spark, out)


# -- per-request copies -------------------------------------------------------

def plan_requests(requests: DataFrame, listing: DataFrame, local: DataFrame) -> DataFrame:
    """(request_id, filename, destination, status) for every selected file.

    The destination keeps folders unless the request asks for none; the
    status follows the request's copy mode against the destination listing.
    """
    chosen = FS.file_selections(requests, listing)
    files = FS.with_paths(listing).select("filename", "size", "last_modified_datetime", "destination", "flat_destination")
    req = requests.select("request_id", "mode", "no_directories")
    plan = chosen.join(files, "filename").join(req, "request_id")
    dest = F.when(F.col("no_directories"), F.col("flat_destination")).otherwise(F.col("destination"))
    loc = local.select(
        F.col("path").alias("__path"), F.col("size").alias("__lsize"), F.col("modified").alias("__lmod")
    )
    plan = plan.withColumn("target_path", dest).join(loc, F.col("target_path") == F.col("__path"), "left")
    present = F.col("__path").isNotNull()
    stale = (
        ~present
        | (F.col("size") != F.col("__lsize"))
        | (F.date_trunc("second", F.col("last_modified_datetime")) > F.col("__lmod"))
    )
    status = (
        F.when(F.col("mode") == "skip_existing", F.when(present, F.lit(FS.IGNORED)).otherwise(F.lit(FS.DOWNLOADED)))
        .when(F.col("mode") == "overwrite", F.when(present, F.lit(FS.OVERWRITTEN)).otherwise(F.lit(FS.DOWNLOADED)))
        .when(F.col("mode") == "sync", F.when(stale, F.lit(FS.OVERWRITTEN)).otherwise(F.lit(FS.IGNORED)))
        .otherwise(F.lit(FS.DOWNLOADED))
    )
    return plan.select(
        "request_id",
        "filename",
        "size",
        "last_modified_datetime",
        F.col("target_path").alias("destination"),
        ((F.col("mode") == "default") & present).alias("renamed"),
        status.alias("status"),
    )


def get_files_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source_roots: dict[str, str] | None = None,
    dry_run: bool = True,
) -> DataFrame:
    """Select, plan and (unless a dry run) copy the files of every file request.

    Default-mode files whose destination exists are written under the
    lowest free numbered name instead.
    """
    listing = _listing(spark, data_dir)
    local = _local(spark, data_dir)
    plan = plan_requests(_requests(spark, data_dir), listing, local)
    if dry_run or not output_dir:
        return plan
    from seastack.sinks.file_copy import copy_files, rewrite_prefix

    renames = FS.unique_output_names(listing, local).select(
        F.col("path").alias("destination"), "new_path"
    )
    plan = plan.join(renames, "destination", "left").withColumn(
        "destination", F.when(F.col("renamed"), F.coalesce("new_path", "destination")).otherwise(F.col("destination"))
    ).drop("new_path")
    copies = plan.where(F.col("status") != FS.IGNORED).select(
        rewrite_prefix(F.col("filename"), source_roots or {}).alias("source"),
        F.concat(F.lit(output_dir.rstrip("/") + "/"), F.col("destination")).alias("target"),
        "status",
        "last_modified_datetime",
    )
    return copy_files(copies)


def mirror_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source_roots: dict[str, str] | None = None,
    dry_run: bool = True,
) -> DataFrame:
    """Copy stale files of a full sync, keeping modification times; status per file.

    Without an output folder (or in a dry run) it reports the planned status
    of every file that would be copied.
    """
    listing = _listing(spark, data_dir)
    local = _local(spark, data_dir)
    rows, results = run_sync(listing, local, output_dir, source_roots, delete=False, dry_run=dry_run)
    if results is not None:
        return results
    return rows.where(F.col("status") == FS.OVERWRITTEN).select(
        "source", F.col("path").alias("target"), "status", F.lit(None).cast("string").alias("error")
    )


# -- streaming ingest ---------------------------------------------------------

def incremental_file_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, glob: str = "*.nc"
) -> DataFrame:
    """Each matching listed file handled once, across repeated runs.

    The listing table is the stream's source folder; progress and the set of
    handled names live in the checkpoint under `work_dir` (a fresh folder
    under the session's checkpoint root by default). Calling this again with
    the same `work_dir` resumes and handles only new entries.
    """
    from seastack.session import scratch_folder
    from seastack.streaming.ingest import handled_files, ingest_once

    work = work_dir or scratch_folder(spark, "ingest")
    ingest_once(
        spark, f"{data_dir}/object_listing*.parquet", f"{work}/files", f"{work}/checkpoint", glob
    )
    return handled_files(spark, f"{work}/files")


def file_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods for which a folder of daily files has none."""
    return file_gaps(_listing(spark, data_dir))


# -- reference SQL ------------------------------------------------------------
# The same questions asked in plain SQL over the tables registered as views;
# tests compare each job with its statement.

SCAN_FILE_LISTING_SQL = """
SELECT * FROM object_listing
WHERE starts_with(filename, 's3://mdl-native-00/native/OCN_GLO_000_000/ocn_glo_00000_phy_1_202211/')
"""

# The glob '*/2024/0?/*.nc', anchored at the end only, written as a regex.
FILTER_FILES_SQL = r"""
SELECT * FROM object_listing
WHERE regexp_matches(filename, '^.*/2024/0./.*\.nc$') OR regexp_matches(filename, 'mean_20(23|24)')
"""

FILTER_INDEX_FILES_SQL = """
SELECT * FROM object_listing
WHERE regexp_matches(filename, '^s3://[^/]+/native/[^/]+/[^/]+_[^/]+/[^/]*index_[^/]*$')
"""

MAP_FILE_PATHS_SQL = r"""
WITH f AS (
  SELECT filename,
    regexp_extract(filename, '^s3://([^/]+)/(.*)$', 1) AS bucket,
    regexp_extract(filename, '^s3://([^/]+)/(.*)$', 2) AS key,
    regexp_extract(filename, '([^/]*)$', 1) AS name
  FROM object_listing)
SELECT filename, bucket, key,
  regexp_extract(key, '^native/([^/]+)/([^/]+)/(.*)$', 1) AS product,
  regexp_extract(key, '^native/([^/]+)/([^/]+)/(.*)$', 2) AS dataset_root,
  regexp_extract(key, '^native/([^/]+)/([^/]+)/(.*)$', 3) AS relative_path,
  CASE WHEN contains(name, '.') THEN regexp_extract(name, '(\.[^.]*)$', 1) END AS suffix,
  regexp_extract(key, '^native/(.*)$', 1) AS destination,
  name AS flat_destination
FROM f
"""

LABEL_SIZES_SQL = """
SELECT filename, size / 1048576.0 AS size_mb,
  CASE
    WHEN size >= 1125899906842624 THEN printf('%.2f PB', size / 1125899906842624.0)
    WHEN size >= 1099511627776 THEN printf('%.2f TB', size / 1099511627776.0)
    WHEN size >= 1073741824 THEN printf('%.2f GB', size / 1073741824.0)
    WHEN size >= 1048576 THEN printf('%.2f MB', size / 1048576.0)
    WHEN size >= 1024 THEN printf('%.2f KB', size / 1024.0)
    ELSE printf('%.2f B', size::DOUBLE)
  END AS label
FROM object_listing
"""

SYNC_FILES_SQL = """
WITH src AS (
  SELECT *, regexp_extract(filename, '^s3://[^/]+/native/(.*)$', 1) AS dest FROM object_listing),
roots AS (SELECT DISTINCT split_part(dest, '/', 1) || '/' || split_part(dest, '/', 2) AS root FROM src)
SELECT s.dest AS path, s.filename AS source, s.size,
  CASE WHEN l.path IS NULL OR l.size <> s.size
         OR date_trunc('second', s.last_modified_datetime) > l.modified
       THEN 'OVERWRITTEN' ELSE 'IGNORED' END AS status
FROM src s LEFT JOIN local_listing l ON l.path = s.dest
UNION ALL
SELECT l.path, NULL, l.size, 'DELETED'
FROM local_listing l
WHERE split_part(l.path, '/', 1) || '/' || split_part(l.path, '/', 2) IN (SELECT root FROM roots)
  AND l.path NOT IN (SELECT dest FROM src)
"""

SINK_FILE_LIST_SQL = f"""
SELECT o.filename, o.size, o.last_modified_datetime, o.etag
FROM object_listing o
WHERE o.filename IN (SELECT source FROM ({SYNC_FILES_SQL}) WHERE status <> 'IGNORED')
"""

# Root files of a request: '<dataset_id>_<version>/' under any product, any
# version when none is named. Entries are trimmed, de-duplicated and reduced
# to what follows the last root folder named in them.
MATCH_FILE_LIST_SQL = """
WITH req AS (
  SELECT request_id, dataset_id,
    '^.*' || dataset_id || '_' || coalesce(dataset_version, '[^/_]+') || '/(.*)$' AS entry_re,
    '^s3://[^/]+/native/[^/]+/' || dataset_id || '_' || coalesce(dataset_version, '[^/_]+') || '/(.*)$' AS root_re,
    file_list
  FROM file_requests WHERE file_list IS NOT NULL),
entries AS (
  SELECT DISTINCT request_id, entry_re, root_re, trim(e) AS entry
  FROM (SELECT request_id, entry_re, root_re, unnest(file_list) AS e FROM req)
  WHERE e IS NOT NULL AND trim(e) <> ''),
reduced AS (
  SELECT *, CASE WHEN regexp_matches(entry, entry_re) THEN regexp_extract(entry, entry_re, 1) ELSE entry END AS r
  FROM entries),
files AS (
  SELECT q.request_id, o.filename, regexp_extract(o.filename, q.root_re, 1) AS rel
  FROM req q JOIN object_listing o ON regexp_matches(o.filename, q.root_re)),
exact AS (
  SELECT e.request_id, e.entry, f.filename
  FROM reduced e JOIN files f ON f.request_id = e.request_id AND f.rel = e.r),
missed AS (
  SELECT * FROM reduced e
  WHERE NOT EXISTS (SELECT 1 FROM exact x WHERE x.request_id = e.request_id AND x.entry = e.entry))
SELECT request_id, entry, filename, 'exact' AS matched_by, false AS not_found FROM exact
UNION ALL
SELECT m.request_id, m.entry, f.filename, CASE WHEN f.filename IS NOT NULL THEN 'substring' END, true
FROM missed m LEFT JOIN files f ON f.request_id = m.request_id AND contains(f.filename, m.r)
"""

FILE_GAPS_SQL = r"""
WITH runs AS (
  SELECT regexp_extract(filename, '^s3://[^/]+/native/([^/]+/[^/]+)/', 1) AS folder,
    list_filter(
      list_transform(
        list_filter(regexp_extract_all(split_part(filename, '/', -1), '[0-9]+'), lambda r: length(r) = 8),
        lambda r: try_strptime(r, '%Y%m%d')::DATE),
      lambda d: d IS NOT NULL)[1] AS day
  FROM object_listing),
days AS (
  SELECT folder, day, lead(day) OVER (PARTITION BY folder ORDER BY day) AS next
  FROM (SELECT DISTINCT folder, day FROM runs WHERE folder <> '' AND day IS NOT NULL))
SELECT folder, day + 1 AS first_missing, next - 1 AS last_missing, (next - day - 1)::BIGINT AS days FROM days WHERE next - day > 1
"""
