from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from seastack.llm import simhash as S


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, radius=4):
    parent = list(range(len(values)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= radius:
                a, b = find(i), find(j)
                parent[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(values))]


def test_documents_match_brute_force(documents):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(500)] + ["ÉÀ", "x y", " "]
    texts = [None, "", " \n\t", "One", "one", "two words", "\x85"]
    for _ in range(25):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([3, 40, 300]))]
        for _ in range(rng.randrange(1, 5)):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
    texts += ["Shared by many  \n copies of it all"] * 80
    values = [plain_fingerprint(t) for t in texts]
    want = {(i, f"{v:016x}", c) for i, (v, c) in enumerate(zip(values, plain_components(values)))}
    assert {tuple(r) for r in S.near_duplicates(documents(texts)).collect()} == want
    kept = S.drop_near_duplicates(documents(texts).selectExpr("*", "'x' as fingerprint"))
    assert {r.doc_id for r in kept.collect()} == {c for _, _, c in want}


def test_chains_across_buckets_join_into_components(spark):
    rng = random.Random(2)
    values = []
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 30)):
            values.append(value)
            for _ in range(rng.randrange(1, 6)):
                value ^= 1 << rng.randrange(64)
    values = list(dict.fromkeys(values))
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    distinct = spark.createDataFrame(signed, "fingerprint long")
    got = {r.node: r.root for r in S.component_roots(S.fingerprint_links(distinct)).collect()}
    groups = {}
    for (v,), c in zip(signed, plain_components(values)):
        groups.setdefault(c, []).append(v)
    assert got == {v: min(g) for g in groups.values() if len(g) > 1 for v in g}


def test_band_sets_always_meet():
    rng = random.Random(3)
    for members in (10, 10**8, 10**11):
        ways = S._band_keys(members, 4)
        for _ in range(300):
            difference = sum(1 << b for b in rng.sample(range(64), 4))
            assert any(all(not difference >> a & ((1 << n) - 1) for a, n in bands) for bands in ways)


def test_large_bucket_in_blocks(monkeypatch):
    monkeypatch.setattr(S, "BLOCK_WORDS", 8)
    rng = random.Random(4)
    base = [rng.getrandbits(64) for _ in range(40)]
    values = list(dict.fromkeys(b ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for b in base for _ in range(5)))
    a, b = S.bucket_links(np.array(values, np.uint64), 4)
    got = {frozenset(p) for p in zip(a.tolist(), b.tolist())}
    comps = plain_components(values)
    assert got == {frozenset((v, values[c])) for v, c in zip(values, comps) if v != values[c]}


def test_empty_table(documents):
    assert S.near_duplicates(documents([])).count() == 0
