from __future__ import annotations

import random

import pytest

from seastack.llm.line_dedup import selected_places, without_repeated_lines


def expected(rows, run):
    """Brute force over all runs in document order."""
    seen, out = set(), {}
    for doc, text in sorted(rows):
        lines = (text or "").split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip()]
        gone = set()
        spans = [(at, run) for at in range(len(filled) - run + 1)] or [(0, len(filled))]
        if run > 1 and len(filled) > 1:
            spans += [(at, 1) for at, i in enumerate(filled) if len(lines[i].split()) >= 50]
        for at, width in spans:
            key = tuple(lines[i].strip() for i in filled[at : at + width])
            if key in seen:
                gone |= set(filled[at : at + width])
            seen.add(key)
        out[doc] = (len(filled), len(gone), "\n".join(line for i, line in enumerate(lines) if i not in gone))
    return out


@pytest.mark.parametrize("run", [1, 3, 5])
def test_matches_brute_force(documents, run):
    rng = random.Random(run)
    pool = [f"line {i}" for i in range(25)] + ["", " ", "é", "same", "same ", "a b " * 25, "c " * 49]
    texts = ["\n".join(rng.choice(pool) for _ in range(rng.randrange(30))) for _ in range(60)]
    texts += [None, "", "\n\n", "same\n" * 50, *[texts[7]] * 30, "z" * 200_000]
    got = {r.doc_id: tuple(r)[1:] for r in without_repeated_lines(documents(texts).selectExpr("*", "1 as row_key"), run).collect()}
    assert got == expected(list(enumerate(texts)), run)


def test_every_run_has_one_selected_place():
    rng = random.Random(1)
    for _ in range(300):
        lines, run = [rng.randrange(6) for _ in range(rng.randrange(20))], rng.randrange(1, 6)
        covered = []
        for fingerprint, first, part in selected_places(lines, run):
            assert lines[first : first + len(part)] == part
            for at in range(len(part) - run + 1):
                assert min(part[at : at + run]) == fingerprint
                covered.append(first + at)
        assert covered == list(range(max(0, len(lines) - run + 1)))


def test_empty_table_null_ids_and_repeated_rows(documents):
    assert without_repeated_lines(documents([])).count() == 0
    rows = [(None, "a\nb\nc"), (1, "a\nb\nc\nd"), (2, "x\ny\nz"), (2, "x\ny\nz")]
    got = sorted((r.doc_id or 0, r.n_removed, r.kept) for r in without_repeated_lines(documents(rows)).collect())
    assert got == [(0, 0, "a\nb\nc"), (1, 3, "d"), (2, 0, "x\ny\nz"), (2, 0, "x\ny\nz")]


def test_long_lines_and_short_documents_are_runs_of_their_own(documents):
    long, unspaced, short = " ".join(f"w{i}" for i in range(50)), "海" * 100, "a short line"
    texts = [f"a\n{long}\nb\n{short}", f"c\n{long}\nd\n{long}\n{short}", f"{unspaced}\ne", f"f\n{unspaced}", long, short, short, "x\ny", "x\n\ny ", "y\nx"]
    got = {r.doc_id: r.kept for r in without_repeated_lines(documents(texts)).collect()}
    assert got == dict(enumerate([texts[0], f"c\nd\n{short}", texts[2], "f", "", short, "", "x\ny", "", "y\nx"]))
