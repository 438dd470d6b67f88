from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from seastack.llm import lexical_search as L


def plain_terms(text):
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", folded)


def plain_search(documents, items, best=20):
    """Score every document for every item."""
    counts = [(i, Counter(plain_terms(t))) for i, t in documents]
    n = sum(1 for _, c in counts if c)
    total = sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = set()
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 75 + 25 * sum(c.values()) * n // total if total else 0
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in plain_terms(text) if c[t]
            )
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        out |= {(item, r, doc, -s) for r, (s, _, _, doc) in enumerate(sorted(scores)[:best], 1)}
    return out


def table(spark, rows, name):
    return spark.createDataFrame([(i, t, 5) for i, t in rows], f"{name} long, text string, score int")


def test_matches_scoring_everything(spark, monkeypatch):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    pick = lambda k: " ".join(rng.choices(words, weights, k=k))
    items = [(i, pick(rng.randrange(1, 25))) for i in range(45)] + [(90, None), (91, "..."), (92, "unknown"), (93, "W1 w1 É-w2"), (93, "W1 w1 É-w2")]
    documents = [(i, pick(rng.randrange(0, 80))) for i in range(700)]
    documents += [(1000 + i, f"{pick(5)} {items[i % 45][1]}") for i in range(300)]
    documents += [(2000 + i, "w1 W1, w2 É") for i in range(40)] + [(3000, None), (3001, ""), (3002, "w3 " * 50_000), (None, "w1 w1 w2 É")]
    want = plain_search(documents, items)
    docs, queries = table(spark, documents, "doc_id").repartition(3), table(spark, items, "item_id")
    assert {tuple(r) for r in L.best_documents(docs, queries).collect()} == want
    monkeypatch.setattr(L, "BLOCK_CHARS", 800)
    monkeypatch.setattr(L, "BLOCK_CELLS", 9000)
    got = L.best_documents(docs, queries).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_hopeless_nodes_are_left_out():
    items = np.eye(64, dtype=np.int64) * 10
    search, scored = L.Search(items, 1), []
    offer = search._offer
    search._offer = lambda *a: (scored.append(a), offer(*a))
    search.add(list(range(64)), np.eye(64) * 9)
    search.add(list(range(64, 128)), np.eye(64) * 5)
    assert len(scored) == 64
    assert {(doc, score) for _, doc, score in search.results()} == {(i, 90) for i in range(64)}


def test_empty_tables(spark):
    some, none = [(1, "a b")], []
    for documents, items in ((some, none), (none, some), (none, none), ([(1, None)], some)):
        assert L.best_documents(table(spark, documents, "doc_id"), table(spark, items, "item_id")).count() == 0
