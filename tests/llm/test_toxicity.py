from __future__ import annotations

import os
import random
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from seastack.llm import toxicity as T


def test_marginals_match_enumeration():
    rng = np.random.default_rng(1)
    field = T.Field(rng.normal(size=50), 0.3, rng.normal(size=(2, 2)))
    sizes = [3, 1, 5, 4]
    text = np.repeat(np.arange(4), sizes)
    features = rng.integers(0, 50, (len(text), 2))
    odds = field.marginals(text, features)[0]
    emission = field.weights[features].sum(axis=1) + field.bias
    for row in range(4):
        at = np.flatnonzero(text == row)
        total = np.zeros((len(at), 2))
        for labels in product((0, 1), repeat=len(at)):
            score = sum(emission[a] for a, y in zip(at, labels) if y) + sum(field.change[y, z] for y, z in zip(labels, labels[1:]))
            for place, label in enumerate(labels):
                total[place, label] += np.exp(score)
        assert np.allclose(odds[at], np.log(total[:, 1] / total[:, 0]))


def test_held_out_accuracy(spark, sf_dir):
    folder = os.path.join(os.path.dirname(sf_dir), "sf0.1")
    scores = T.document_toxicity(spark, folder)
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    right = scores.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("double"))).first()[0]
    assert right > 0.97


def made_up(toxic, rng):
    # invented sentences; "blarg" stands for an insult
    words = [rng.choice("sea ice wind ship deep été".split()) + rng.choice("abcdefgh") for _ in range(rng.randrange(5, 30))]
    if toxic:
        words.insert(rng.randrange(len(words)), "blarg" + rng.choice("abc"))
    return " ".join(words)


def test_spans_and_odd_rows(documents):
    rng = random.Random(1)
    labels = [i % 2 for i in range(300)]
    field = T.fit_field([made_up(y, rng) for y in labels], labels)
    texts = ["Été: Blargx, seaa", "seaa iceb", "", None, "w " * 50_000 + "blarga", " \n", "...", "seaa iceb", "blarga blargb"]
    rows = [*enumerate(texts), (None, "blargc")]
    got = {r.doc_id: r for r in T.toxic_spans(documents(rows).selectExpr("*", "1 as score"), field).collect()}
    assert {i for i, r in got.items() if r.score >= 0.5} == {0, 4, 8, None}
    assert [(s.start, s.stop) for s in got[0].spans] == [(5, 11)]
    assert [(s.start, s.stop) for s in got[4].spans] == [(100_000, 100_006)]
    assert [(s.start, s.stop) for s in got[8].spans] == [(0, 13)]
    assert got[2].score == got[3].score == got[5].score and got[1].spans == []
    assert T.toxic_spans(documents([]), field).count() == 0


def test_without_labels(documents):
    assert {r.score for r in T.toxic_spans(documents(["a", ""]), T.fit_field([], [])).collect()} == {0.5}
