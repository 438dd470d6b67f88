from __future__ import annotations

import random

import pytest

from seastack.llm import decontamination as D

WORDS = "the sea of ice and wind that holds a ship in deep water under stars with no land near it été".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ing", "ed"]) for _ in range(n))


def edited(rng, text, edits):
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(1, len(chars) - 1)
        kind = rng.randrange(3)
        if kind == 0:
            chars[at] = "#"
        elif kind == 1:
            del chars[at]
        else:
            chars.insert(at, "~")
    return "".join(chars)


def plain_distance(item, text):
    """Fewest edits between the item and any part of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


@pytest.fixture(scope="module")
def items():
    rng = random.Random(8)
    return [(i, sentence(rng, rng.choice([12, 25, 50]))) for i in range(12)]


def test_matches_full_alignment(items):
    rng = random.Random(9)
    index = D.ItemIndex(items)
    for case in range(12):
        number, item = rng.choice(items)
        budget = int(len(item) * D.EDIT_RATE)
        inner = edited(rng, item, rng.choice([0, budget // 2, budget, 2 * budget]))
        text = sentence(rng, rng.choice([0, 30, 60])) + rng.choice([" ", "\n\n"]) + inner + " " + sentence(rng, rng.choice([0, 20]))
        plain = D.normalise(text)
        want = {i for i, t in items if plain_distance(D.normalise(t), plain) <= int(len(D.normalise(t)) * D.EDIT_RATE)}
        assert {i for i, _, _ in D.find_items(text, index)} == want, case


def test_item_across_scan_parts(items, monkeypatch):
    monkeypatch.setattr(D, "SCAN_CHARS", 100)
    rng = random.Random(10)
    index = D.ItemIndex(items)
    for number, item in items:
        text = sentence(rng, 40) + " " + edited(rng, item, 2) + " " + sentence(rng, 40)
        assert number in {i for i, _, _ in D.find_items(text, index)}


def test_tables_with_odd_rows(spark, documents, items, monkeypatch):
    monkeypatch.setattr(D, "BLOCK_CHARS", 700)
    benchmark = spark.createDataFrame([*items, (50, None), (51, ""), (52, "short"), (None, items[0][1])], "item_id long, text string")
    docs = documents(
        [(1, items[0][1].upper()), (2, None), (3, ""), (4, "clean text " * 5000), (5, "x " + items[3][1]), (5, "x " + items[3][1]), (None, items[1][1])]
    ).selectExpr("*", "7 as item_id")
    found = {(r.doc_id, r.item_id) for r in D.benchmark_matches(docs, benchmark).collect()}
    assert found == {(1, 0), (1, None), (5, 3), (None, 1)}
    kept = D.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 2, 3, 4]
    assert D.benchmark_matches(docs, benchmark.limit(0)).count() == 0
    assert D.benchmark_matches(documents([]), benchmark).count() == 0


def test_short_items():
    # questions made up for the test
    index = D.ItemIndex([(1, "Why is the sea salt?"), (2, "Name a tide."), (3, "海水为什么是咸的呢？"), (4, "salty"), (5, "how deep is the ocean")])
    cases = {
        "Quiz: why is\nthe SEA salt? Because of rivers.": {1},
        "why is the sea salty": set(),
        "Please name a tide. Thanks.": set(),
        "Please:\n  Name a  tide.\nThanks.": {2},
        "请问海水为什么是咸的呢？谢谢": {3},
        "salty": set(),
        "somehow deep is the ocean, but how deep is the oceans floor": set(),
        "somehow deep is the ocean. how deep is the ocean": {5},
    }
    for text, want in cases.items():
        assert {i for i, _, _ in D.find_items(text, index)} == want, text
