"""Rules whose expected rows are worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from seastack.operators import grid as G
from seastack.plans import catalogue_jobs, file_jobs
from seastack.sources.catalogue import product_problem, document


def test_date_line_cut_is_the_same_for_any_number_of_datasets(spark):
    longitudes = [float(x) for x in (*range(165, 180), *range(-180, -165))] + [-169.9]
    cells = [(f"d{d}", dt.datetime(2024, 1, 1), -1.0, 0.0, x, 1.0) for d in range(70) for x in longitudes]
    schema = "dataset_id string, time timestamp, elevation float, latitude float, longitude float, thetao float"
    grid = spark.createDataFrame(cells, schema)
    request = G.GridRequest(variables=["thetao"], longitude=(170, 190.1))
    few = G.subset(grid.where("dataset_id in ('d0', 'd1', 'd2')"), request).rows
    many = G.subset(grid, request).rows
    want = sorted([float(x) for x in range(170, 191)] + [190.1])
    for rows, datasets in ((few, 3), (many, 70)):
        got = {r[0]: r[1] for r in rows.groupBy("dataset_id").agg(F.sort_array(F.collect_list("longitude"))).collect()}
        assert len(got) == datasets
        assert all(v == pytest.approx(want, abs=1e-4) for v in got.values())


def test_listing_in_part_files_is_ingested_once(spark, small_dir, scratch):
    listing = spark.read.parquet(os.path.join(small_dir, "object_listing.parquet"))
    listing.repartition(3).write.parquet(f"{scratch}/object_listing.parquet")
    want = listing.where("filename like '%.nc'").count()
    work = f"{scratch}/work"
    assert want > 0 and file_jobs.incremental_file_ingest(spark, scratch, work).count() == want
    late = listing.limit(1).withColumn("filename", F.lit("s3://bucket/native/late.nc"))
    late.write.mode("append").parquet(f"{scratch}/object_listing.parquet")
    assert file_jobs.incremental_file_ingest(spark, scratch, work).count() == want + 1


def test_products_that_only_the_mirror_lists_are_described(spark, small_dir, scratch):
    for table in ("catalogue_products", "catalogue_items"):
        rows = spark.read.parquet(os.path.join(small_dir, f"{table}.parquet"))
        if table == "catalogue_products":
            want = {r.product_id for r in catalogue_jobs.describe_catalogue_job(spark, small_dir).collect()}
            moved = F.when(F.col("product_id") == min(want), 1).otherwise(F.col("catalogue_rank"))
            again = rows.where(F.col("product_id") == max(want)).withColumn("catalogue_rank", F.lit(1))
            rows = rows.withColumn("catalogue_rank", moved.cast(rows.schema["catalogue_rank"].dataType)).unionByName(again)
        rows.write.parquet(f"{scratch}/{table}.parquet")
    got = [r.product_id for r in catalogue_jobs.describe_catalogue_job(spark, scratch).collect()]
    assert len(want) > 1 and sorted(got) == sorted(want)


def test_only_one_json_object_is_a_document(spark):
    bodies = ['{"id": "a"}', ' {"id": "a"} ', '{"id": "a"} {"id": "b"}', '{"id": "a"}, {"id": "b"}', '{"id": "a"}, null', "[]", "", "{", '{"id": 1}', None]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    got = {r.i: r.problem for r in rows.select("i", product_problem(document(F.col("body"))).alias("problem")).collect()}
    assert got == {0: None, 1: None, 8: "wrong_type"} | {i: "unparseable" for i in (2, 3, 4, 5, 6, 7, 9)}


def test_every_resolved_request_has_its_flags(spark, sf_dir):
    resolved = catalogue_jobs.resolve_dataset(spark, sf_dir).where("error is null")
    assert catalogue_jobs.flag_freshness(spark, sf_dir).count() == resolved.count() > 0
