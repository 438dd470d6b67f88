from __future__ import annotations

import os
import random
import textwrap

import pytest
from pyspark.sql import functions as F

from seastack.llm import licences as L

ORDINARY = ["the ship left the port at dawn", "ice covers the bay", "a new version of the map", "work under way in the port"]


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    words = " ".join(ORDINARY).split()
    return L.fit_licences([" ".join(rng.choices(words, k=rng.randrange(1, 30))) for _ in range(600)])


def test_notices_found_among_ordinary_lines(documents, model):
    texts = [f"{ORDINARY[i % 4]}\n\n{notice.upper() if i % 2 else notice}\nice" for i, n in enumerate(sorted(L.NOTICES)) for notice in L.NOTICES[n]]
    want = [n for n in sorted(L.NOTICES) for _ in L.NOTICES[n]]
    got = {r.doc_id: (r.line, r.family) for r in L.licence_notices(documents(texts), model).collect()}
    assert got == {i: (2, family) for i, family in enumerate(want)}


def test_wrapped_notices_with_comment_marks(documents, model):
    long = {family: max(notices, key=len) for family, notices in L.NOTICES.items()}
    want, texts = [], []
    for mark in ("", " * ", "# ", "// ", "dnl "):
        for family, notice in sorted(long.items()):
            for width in (40, 72):
                lines = textwrap.wrap(notice, width)
                texts.append("\n".join([ORDINARY[0], *(mark + line for line in lines), ORDINARY[1]]))
                want.append((1, family))
    got = [(r.doc_id, r.line, r.family) for r in L.licence_notices(documents(texts), model).collect()]
    assert sorted(got) == [(i, *w) for i, w in enumerate(want)]


def test_licences_named_alike_are_told_apart(documents, model):
    names = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
    texts = [f"This work is licensed under the GNU {name} Public License, version 2." for name in names.values()]
    texts += [f"SPDX-License-Identifier: {short}-2.1-only" for short in names]
    got = {r.doc_id: r.family for r in L.licence_notices(documents(texts), model).collect()}
    assert got == dict(enumerate([*names] * 2))


def test_wordings_that_were_not_trained_on(documents, model):
    want = {
        "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991": "GPL",
        "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999": "LGPL",
        "SPDX-License-Identifier: GPL-2.0-or-later": "GPL",
        "Eclipse Public License - v 2.0": "Eclipse",
        "Boost Software License - Version 1.0 - August 17th, 2003": "Boost",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that": "ISC",
    }
    texts = [f"{ORDINARY[0]}\n{notice}\n{ORDINARY[1]}" for notice in want]
    found = L.licence_notices(documents(texts), model).where("family <> 'unknown'").collect()
    assert {list(want)[r.doc_id]: r.family for r in found} == want
    assert L.licence_notices(documents(ORDINARY), model).count() == 0


def test_odd_rows(documents, model):
    notice = L.NOTICES["MIT"][0]
    texts = [None, "", "\n\n", "...", "ice " * 50_000, notice, notice, ORDINARY[0], "x\n" * 3000 + notice]
    docs = documents([*enumerate(texts), (None, notice)]).selectExpr("*", "1 as family", "2 as line")
    assert sorted((r.doc_id or 0, r.line, r.family) for r in L.licence_notices(docs, model).collect()) == [
        (0, 0, "MIT"), (5, 0, "MIT"), (6, 0, "MIT"), (8, 3000, "MIT"),
    ]
    assert L.licence_notices(documents([]), model).count() == 0


def test_all_licence_lines_of_the_documents(spark, sf_dir):
    folder = os.path.join(os.path.dirname(sf_dir), "sf0.1")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "p")).where("p rlike 'Licen[cs]e'")
    found = L.document_licences(spark, folder)
    assert {(r.doc_id, r.line) for r in found.collect()} == {(r.doc_id, r.line) for r in lines.collect()}
