from __future__ import annotations

import random
import re

from seastack.llm import minhash as M


def plain_set(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    return frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset(words)


def plain_components(rows):
    """Compare every document with every other."""
    sets = [(i, plain_set(t)) for i, t in rows]
    parent = {i: i for i, _ in sets}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = find(i), find(j)
                parent[max(x, y)] = min(x, y)
    return {(i, len(s), find(i), find(i) == i) for i, s in sets}


def copies(rng, families, members, edits):
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "Ab"]
    texts = []
    for _ in range(families):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([6, 40, 200]))]
        for _ in range(rng.randrange(1, members)):
            other = list(words)
            for _ in range(rng.randrange(max(1, len(words) // edits))):
                other[rng.randrange(len(other))] = rng.choice(vocabulary)
            texts.append(" ".join(other))
    return texts


def test_matches_comparing_everything(documents, monkeypatch):
    rng = random.Random(8)
    texts = [None, "", " \n", "One", "one", "one two", "two one", "a b a b a", "\x85", "x y"] + copies(rng, 60, 12, 12)
    texts += ["Copied \n text of many"] * 50 + ["many " * 3000] * 2
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    want = plain_components(rows)
    assert {tuple(r) for r in M.near_duplicates(documents(rows)).collect()} == want
    monkeypatch.setattr(M, "BUCKET_PART", 5)
    monkeypatch.setattr(M, "FAMILY_PART", 300)
    got = M.near_duplicates(documents(rows).selectExpr("*", "0 as root", "0 as id")).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == want


def test_rows_without_id_and_repeated_rows(documents):
    got = M.near_duplicates(documents([(None, "some text here"), (4, "some text here"), (4, "some text here"), (2, "some text here")]))
    assert sorted(got.collect(), key=str) == sorted([(None, 2, None, True), (4, 2, 2, False), (4, 2, 2, False), (2, 2, 2, True)], key=str)


def test_empty_table(documents):
    assert M.near_duplicates(documents(["x"]).where("doc_id < 0")).count() == 0


def test_tables_grow_with_the_corpus():
    for documents in (10, 10**6, 10**9, 10**11):
        size, groups = M.table_shape(documents)
        missed = 1 - (1 - (1 - 0.8**size) ** groups) ** 2
        assert missed <= M.MISS * 1.01 and size <= 7
