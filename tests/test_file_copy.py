"""Copies of real small files: contents, modification times, free names and a second run."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from seastack.plans import file_jobs as J
from seastack.sinks.file_copy import copy_files

MODIFIED = dt.datetime(2024, 3, 1, 12, 30, 15, 250000)
FOLDER = "PRODUCT_1/waves_202401"


@pytest.fixture()
def archive(scratch):
    os.makedirs(f"{scratch}/bucket/native/{FOLDER}")
    for name in ("a.nc", "b c.nc"):
        with open(f"{scratch}/bucket/native/{FOLDER}/{name}", "w") as f:
            f.write(name * 3)
    return scratch


def test_a_second_run_copies_nothing(spark, archive):
    names = ["a.nc", "b c.nc", "missing.nc"]
    rows = [(f"{archive}/bucket/native/{FOLDER}/{n}", f"{archive}/out/{n}", "DOWNLOADED", MODIFIED) for n in names]
    plan = spark.createDataFrame(rows, "source string, target string, status string, last_modified_datetime timestamp")
    seen = []
    for _ in range(2):
        status = {os.path.basename(r.target): r.status for r in copy_files(plan).collect()}
        assert status == {"a.nc": "DOWNLOADED", "b c.nc": "DOWNLOADED", "missing.nc": "ERROR"}
        files = {n: os.stat(f"{archive}/out/{n}") for n in os.listdir(f"{archive}/out")}
        assert {n: s.st_mtime for n, s in files.items()} == dict.fromkeys(names[:2], MODIFIED.replace(tzinfo=dt.timezone.utc).timestamp())
        seen.append({n: (s.st_ino, s.st_ctime_ns) for n, s in files.items()})
    assert seen[0] == seen[1]
    with open(f"{archive}/out/b c.nc") as f:
        assert f.read() == "b c.nc" * 3


@pytest.mark.parametrize("mode,written", [("default", "a_(1).nc"), ("overwrite", "a.nc"), ("sync", "a.nc"), ("skip_existing", None)])
def test_only_default_mode_takes_a_free_name(spark, archive, small_dir, mode, written):
    requests = spark.read.parquet(f"{small_dir}/file_requests.parquet").schema
    request = {"request_id": 1, "dataset_id": "waves", "dataset_version": "202401", "index_parts": False, "mode": mode,
               "no_directories": False, "sync_delete": False}
    tables = {
        "file_requests": spark.createDataFrame([tuple(request.get(c) for c in requests.names)], requests),
        "object_listing": spark.createDataFrame(
            [(f"s3://bucket/native/{FOLDER}/a.nc", 12, MODIFIED, "e")], "filename string, size long, last_modified_datetime timestamp, etag string"
        ),
        "local_listing": spark.createDataFrame([(f"{FOLDER}/a.nc", 5, MODIFIED)], "path string, size long, modified timestamp"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{archive}/tables/{name}.parquet")
    J.get_files_job(spark, f"{archive}/tables", f"{archive}/out", {"s3://": f"{archive}/"}, dry_run=False).collect()
    found = [os.path.relpath(os.path.join(d, n), f"{archive}/out/{FOLDER}") for d, _, names in os.walk(f"{archive}/out") for n in names]
    assert found == ([written] if written else [])
