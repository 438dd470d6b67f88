from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from seastack.llm import quality as Q
from seastack.tables import read_table


def made(rng, good):
    words = ["".join(rng.choice("aeinorst") for _ in range(rng.randrange(2, 8))) for _ in range(rng.randrange(20, 60))]
    return " ".join(words) + "." if good else " ".join(w.upper() + "!!" for w in words)


def test_held_out_accuracy(spark, sf_dir):
    folder = os.path.join(os.path.dirname(sf_dir), "sf0.1")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = Q.quality_scores(docs, labels.where(~held_out))
    assert scores.count() == docs.count()
    row = (
        scores.join(labels.where(held_out), "doc_id")
        .agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("double")), F.avg(F.when(F.col("quality") == 1, F.col("kept").cast("double"))))
        .first()
    )
    assert row[0] > 0.97 and row[1] > 0.98, row


def test_sparse_sites_shrink_toward_their_parents(spark):
    rng = random.Random(1)
    rows = []
    for i in range(1200):
        site = "good" if i % 2 else "bad"
        rows.append((i, made(rng, (site == "good") ^ (rng.random() < 0.1)), site, "a"))
    rows += [(5000, made(rng, True), "bad", "new"), (5001, made(rng, True), "unseen", "a"), (5002, None, None, None), (5002, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").selectExpr("*", "1 as features", "2 as good")
    labels = spark.createDataFrame([(i, int(r[1].islower())) for i, r in enumerate(rows[:600])] + [(7, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in Q.quality_scores(docs, labels).collect()}
    assert len(got) == 1203
    assert got[1].site_share > 0.8 > 0.3 > got[0].site_share
    assert abs(got[5000].site_share - got[0].site_share) < 0.05  # one document on a new path follows its host
    assert 0.35 < got[5001].site_share < 0.65  # one document on a new host follows all documents
    kept = Q.drop_low_quality(docs, labels)
    assert kept.columns == docs.columns and kept.where("text like '%!!%'").count() == 0


@pytest.mark.parametrize("labelled", [False, True])
def test_without_rows_or_labels(spark, documents, labelled):
    labels = spark.createDataFrame([(1, 1)] if labelled else [], "doc_id long, quality int")
    assert Q.quality_scores(documents([]), labels).count() == 0
    assert Q.quality_scores(documents(["a", None]), labels).where("kept").count() == 2


def test_site_levels_of_urls(spark):
    urls = spark.createDataFrame([("http://A.example.com:80/fr/825?page=2",), ("https://b.org",), ("x",), (None,)], "url string")
    assert [tuple(r) for r in urls.select(*Q.site_levels(F.col("url"))).collect()] == [
        ("a.example.com", "fr"), ("b.org", ""), ("", ""), (None, None),
    ]
