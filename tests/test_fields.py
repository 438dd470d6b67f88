"""Keeping and removing nested fields, and what the described catalogue holds."""

from __future__ import annotations

import json
import logging

import pytest
from pyspark.sql import functions as F

from seastack.operators.catalogue_variables import describe_variables
from seastack.operators.fields import UnknownFields, project
from seastack.plans import catalogue_jobs

TREE = "struct<id:string,tags:array<string>,sets:array<struct<id:string,uri:string,size:struct<n:int,uri:string>>>>"


def test_fields_are_kept_and_removed_at_any_depth(spark, caplog):
    row = ("p", ["t"], [("a", "u1", (1, "u2")), None, ("b", None, None)])
    rows = spark.createDataFrame([(row,), ((None, None, None),), (None,)], f"tree {TREE}")
    kind = rows.schema["tree"].dataType

    def left(**fields):
        shown = F.to_json(project(F.col("tree"), kind, **fields), {"ignoreNullFields": "true"})
        return [r[0] and json.loads(r[0]) for r in rows.select(shown).collect()]

    assert left(include=["uri"]) == [{"sets": [{"uri": "u1", "size": {"uri": "u2"}}, None, {}]}, {}, None]
    assert left(include=["sets"], exclude=["uri"]) == [{"sets": [{"id": "a", "size": {"n": 1}}, None, {"id": "b"}]}, {}, None]
    assert left(exclude=["sets", "tags"]) == [{"id": "p"}, {}, None]
    assert left(include=["id"], exclude=["id"]) == [None, None, None]
    with caplog.at_level(logging.WARNING):
        assert left(include=["tags", "colour"])[0] == {"tags": ["t"]}
    assert "colour" in caplog.text
    with pytest.raises(UnknownFields, match="colour"):
        left(include=["colour"])


def test_described_catalogue_names_datasets_and_variables(spark, small_dir):
    product = json.loads(catalogue_jobs.describe_catalogue_job(spark, small_dir).orderBy("product_id").first().document)
    dataset = product["datasets"][0]
    variables = dataset["versions"][0]["parts"][0]["variables"]
    assert dataset["dataset_name"] and {"variable", "units", "longitude_min", "depth_max"} <= set(variables[0])
    kept = json.loads(catalogue_jobs.project_fields(spark, small_dir, include=["variable"]).orderBy("product_id").first().document)
    assert set(kept) == {"datasets"}
    assert kept["datasets"][0]["versions"][0]["parts"][0]["variables"] == [{"variable": v["variable"]} for v in variables]


def test_ranges_come_from_the_first_service_that_has_any(spark):
    # Made-up catalogue entries: the first service describes no axes, the mask has no depth or time.
    doc = {"properties": {"cube:variables": {
        "t": {"id": "t", "standardName": "temperature", "unit": "K", "dimensions": ["time", "elevation", "longitude"]},
        "m": {"id": "m", "dimensions": ["longitude"]},
    }, "admp_valid_start_date": "2020-06-01T00:00:00Z"}}
    axes = {"viewDims": {
        "time": {"coords": {"min": "2020-01-01T00:00:00Z", "max": "2021-01-01T00:00:00Z"}},
        "elevation": {"coords": {"values": [-5.0, 0, -90.5]}}, "longitude": {"coords": {"min": -10, "max": 20.5}},
    }}
    other = {"viewDims": {"longitude": {"coords": {"min": 1, "max": 2}}}}
    assets = [("arco-geo-series", {}), ("arco-time-series", axes), ("static-arco", other), ("original-files", other)]
    rows = spark.createDataFrame(
        [("p", "d", "v", "default", "i", service, json.dumps(doc), json.dumps(asset)) for service, asset in assets],
        "product_id string, dataset_id string, version string, part string, item_id string, service string, doc string, asset string",
    ).select("*", F.parse_json("doc").alias("__doc"), F.parse_json("asset").alias("__asset"))
    parts = rows.select("product_id", "dataset_id", "version", "part").distinct()
    got = {r.variable: r for r in describe_variables(parts, rows, rows).selectExpr("*", "date(time_min) || '' as start").collect()}
    t, m = got["t"], got["m"]
    assert (t.dataset_name, t.units, t.longitude_min, t.longitude_max, t.latitude_min) == ("d", "K", -10.0, 20.5, None)
    assert (t.depth_min, t.depth_max, t.start) == (0.0, 90.5, "2020-06-01")
    assert (m.standard_name, m.units, m.longitude_max, m.depth_min, m.time_min) == (None, "", 20.5, None, None)
    assert t.services == ["arco-geo-series", "arco-time-series", "original-files", "static-arco"]
