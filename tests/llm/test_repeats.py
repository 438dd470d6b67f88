from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from seastack.llm import repeats
from seastack.llm.byte_repeats import without_repeated_bytes
from seastack.llm.tables import written
from seastack.llm.word_repeats import without_repeated_words
from seastack.session import BATCH_BYTES, use_small_batches


def kept_tokens(texts, window):
    """Brute force: drop every token that a window seen more than once covers."""
    seen = Counter(tuple(t[i : i + window]) for t in texts for i in range(len(t) - window + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - window + 1):
            if seen[tuple(t[i : i + window])] > 1:
                gone[i : i + window] = [True] * window
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append(([x for x, g in zip(t, gone) if not g], runs))
    return out


def corpus(seed):
    """Texts with whole copies, shared passages in other surroundings, edited copies and runs."""
    rng = random.Random(seed)
    words = lambda n: [rng.choice("sea ice wind été ship of a the and".split()) + str(rng.randrange(30)) for _ in range(n)]
    passages = [words(rng.randrange(5, 40)) for _ in range(6)]
    texts = []
    for _ in range(70):
        parts = words(rng.randrange(0, 40))
        for _ in range(rng.randrange(0, 4)):
            passage = rng.choice(passages)
            cut = rng.randrange(len(passage))
            parts += rng.choice([passage, passage[cut:], passage[:cut]]) + words(rng.randrange(0, 12))
        texts.append(rng.choice([" ", "  ", "\n"]).join(parts))
        if rng.random() < 0.3:
            copy = texts[-1].split(" ")
            copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    repeated = texts[3]
    return texts + [None, "", " ", "a " * 300, "b" * 700, "ab" * 300, "x\x00y" * 90, texts[5], *[repeated] * 40]


@pytest.mark.parametrize("length", [16, 40, 100])
def test_bytes_match_brute_force(documents, length):
    texts = corpus(length)
    want = kept_tokens([(t or "").encode() for t in texts], length)
    got = {r.doc_id: r for r in without_repeated_bytes(documents(texts), length).collect()}
    assert len(got) == len(texts)
    for i, (text, (kept, runs)) in enumerate(zip(texts, want)):
        assert (bytes(got[i].kept), got[i].n_spans, got[i].n_bytes) == (bytes(kept), runs, len((text or "").encode())), i


@pytest.mark.parametrize("words", [2, 9, 20])
def test_words_match_brute_force(documents, words):
    texts = corpus(words)
    split = [(t or "").encode().split() for t in texts]
    got = {r.doc_id: r for r in without_repeated_words(documents(texts), words).collect()}
    assert len(got) == len(texts)
    for i, (tokens, (kept, _)) in enumerate(zip(split, kept_tokens(split, words))):
        assert (got[i].kept.encode(), got[i].n_words, got[i].n_removed) == (b" ".join(kept), len(tokens), len(tokens) - len(kept)), i


def test_long_texts(documents):
    """Passages longer than the pieces that texts are worked on in, at other places of each text."""
    rng = random.Random(7)
    noise = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    passage = noise(600_000)
    texts = ["1" + passage + "2", noise(300_000) + "3" + passage[70_000:] + "4" + noise(90), "5" + passage[:40_000]]
    got = {r.doc_id: bytes(r.kept).decode() for r in without_repeated_bytes(documents(texts)).collect()}
    assert got[0] == "1" + passage[40_000:70_000] + "2"
    assert got[1] == texts[1][:300_001] + texts[1][-91:]
    assert got[2] == "5"


def test_odd_tables(documents):
    assert without_repeated_words(documents([])).count() == without_repeated_bytes(documents([])).count() == 0
    docs = documents([(1, "w " * 100), (1, "w " * 100), (None, "only " + "z" * 500)]).selectExpr("*", "1 as row_key", "2 as spans")
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in without_repeated_words(docs).collect()) == [(0, 2, 0), (1, 100, 100), (1, 100, 100)]


@pytest.mark.parametrize("common", [0, 2])
def test_passages_in_many_surroundings(documents, monkeypatch, common):
    """Windows are written by groups, not one by one, and common passages are compared in rows of their own."""
    monkeypatch.setattr(repeats, "COMMON_KINDS", common)
    sizes = {}

    def counted(df, purpose):
        table = written(df, purpose)
        sizes[purpose] = table.count()
        return table

    monkeypatch.setattr(repeats, "written", counted)
    texts = corpus(5)
    got = {r.doc_id: bytes(r.kept) for r in without_repeated_bytes(documents(texts), 60).collect()}
    want = kept_tokens([(t or "").encode() for t in texts], 60)
    assert [got[i] for i in range(len(texts))] == [bytes(kept) for kept, _ in want]
    assert 0 < sizes["windows"] <= sizes["mixed-stretches"]


def test_common_passages_are_compared_in_parts(documents, monkeypatch):
    """Of the windows around a passage that many texts share, few are compared one by one."""
    monkeypatch.setattr(repeats, "COMMON_KINDS", 2)
    compared, windows = repeats._compared, {}

    def counted(groups, purpose):
        whole, mixed = compared(groups, purpose)
        if purpose == "parts":
            windows.update(all=groups.selectExpr("sum(size(ids))").first()[0], single=mixed.selectExpr("sum(size(ids))").first()[0])
        return whole, mixed

    monkeypatch.setattr(repeats, "_compared", counted)
    rng = random.Random(11)
    noise = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    passage = noise(300)
    texts = [noise(150) + passage + noise(150) for _ in range(40)]
    got = {r.doc_id: bytes(r.kept) for r in without_repeated_bytes(documents(texts), 100).collect()}
    assert [got[i] for i in range(len(texts))] == [bytes(kept) for kept, _ in kept_tokens([t.encode() for t in texts], 100)]
    assert 0 < 3 * windows["single"] < windows["all"], windows


def chained_python_steps(plan):
    """The Python steps of a physical plan that feed another one within the same task."""
    above, chained = [], []
    for line in plan.splitlines():
        node = line.lstrip(" :+-*()0123456789")
        depth = len(line) - len(line.lstrip(" :+-"))
        above = [step for step in above if step[0] < depth]
        if node.startswith("MapInArrow") and above and above[-1][1] == "MapInArrow":
            chained.append(node)
        if node.startswith(("MapInArrow", "Exchange", "BroadcastExchange")):
            above.append((depth, node.split()[0].split("(")[0]))
    return chained


@pytest.mark.parametrize("without_repeats", [without_repeated_bytes, without_repeated_words])
def test_tasks_hold_little(spark, documents, monkeypatch, without_repeats):
    """No task needs two Python workers, though few spans could be sent to all tasks, and batches of long texts are small."""
    plans = {}

    def planned(df, purpose):
        plans[purpose] = df._jdf.queryExecution().executedPlan().toString()
        return written(df, purpose)

    monkeypatch.setattr(repeats, "written", planned)
    spark.conf.unset(BATCH_BYTES)
    result = without_repeats(documents(corpus(3)))
    plans["result"] = result._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plans["windows"] and "MapInArrow" in plans["result"]
    assert {purpose: steps for purpose, plan in plans.items() if (steps := chained_python_steps(plan))} == {}

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    texts = spark.range(0, 300, 1, 1).selectExpr("repeat('w ', 50000) as text")
    assert max(r.size for r in texts.mapInArrow(sizes, "size long").collect()) < 4_000_000


def test_named_batch_size_stays(spark):
    before = spark.conf.get(BATCH_BYTES, None)
    spark.conf.set(BATCH_BYTES, "1m")
    try:
        use_small_batches(spark)
        assert spark.conf.get(BATCH_BYTES) == "1m"
    finally:
        spark.conf.unset(BATCH_BYTES) if before is None else spark.conf.set(BATCH_BYTES, before)
