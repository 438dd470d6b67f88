from __future__ import annotations

import hashlib
import random

from seastack.llm import exact_dedup as D


def expected(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    return {
        (i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest())
        for i, t in rows
    }


def test_matches_brute_force_with_odd_rows(documents):
    rng = random.Random(5)
    texts = [None, "", " ", "a", "A", "é", "é", "x" * 300_000] + [f"t{i}" for i in range(40)]
    rows = [(i, rng.choice(texts)) for i in range(400)] + [(1000 + i, "copied everywhere") for i in range(300)]
    assert {tuple(r) for r in D.exact_duplicates(documents(rows)).collect()} == expected(rows)


def test_empty_table_and_repeated_rows(documents):
    assert D.exact_duplicates(documents([])).count() == 0
    got = D.exact_duplicates(documents([(1, "a"), (1, "a"), (None, "a")])).collect()
    assert sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in got) == [
        (0, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True),
    ]


def test_drop_keeps_clashing_columns(documents):
    docs = documents([(1, "a"), (2, "a"), (3, "b")]).selectExpr("*", "'x' as digest", "1 as keep_id")
    got = D.drop_exact_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted(r.doc_id for r in got.collect()) == [2, 3]


def test_index_inserts_and_deletes_across_batches(spark, documents):
    first = D.text_digests(documents([(1, "a"), (2, "b")]))
    later = D.text_digests(documents([(3, "a"), (4, "c")]))
    index = D.update_index(D.build_index(first, shards=3), later, 3)
    index = D.update_index(index, D.text_digests(documents([(0, "b"), (0, "never seen")])), 3, deleted=True)
    live = {bytes(r.digest): (r.keep_id, r.copies) for r in D.live_digests(index).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).digest()
    assert live == {sha("a"): (3, 2), sha("c"): (4, 1)}


def test_filter_overflow_resizes_from_stored_digests():
    index = D.CuckooIndex(capacity=8)
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(5000)]
    assert all(index.insert(d, i) for i, d in enumerate(digests))
    assert all(d in index for d in digests)
    assert all(index.delete(d) for d in digests[::2])
    assert [d in index for d in digests] == [bool(i % 2) for i in range(5000)]
    copy = D.CuckooIndex(slots=index.slots(), entries=index.entries())
    assert [d in copy for d in digests] == [bool(i % 2) for i in range(5000)]
