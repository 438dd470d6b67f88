"""Find licence notices in documents and name their family.

Every line is a paragraph, and so are up to WINDOW_LINES neighbouring lines together, since notices
are often wrapped. A multinomial logistic regression over hashed runs of one to three words tells
licences from the unknown class, with probabilities calibrated on held-out paragraphs. The family is
confirmed by comparing the paragraph with the wording of all notices; a paragraph that reads like a
licence but matches no wording is reported as unknown. Comment marks are not words, so they do not
count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastack.llm.blocks import mix, text_blocks
from seastack.llm.tables import hash_share
from seastack.llm.toxicity import tokens
from seastack.tables import read_table

UNKNOWN = "unknown"


def gnu_notices(name: str, short: str) -> list[str]:
    """The notices of the GNU licences, which differ in little more than the name."""
    return [
        f"This work is licensed under the GNU {name} Public License, version 3.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by the Free Software Foundation",
        f"GNU {name} Public License Version 3, 29 June 2007",
        f"GNU {name} Public License",
        f"SPDX-License-Identifier: {short}-3.0-or-later",
        f"SPDX-License-Identifier: {short}-2.1-only",
    ]


#: Standard notices by licence family, as projects state them.
NOTICES = {
    "AGPL": gnu_notices("Affero General", "AGPL"),
    "Apache": [
        "Apache License 2.0",
        "Apache License Version 2.0, January 2004",
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "SPDX-License-Identifier: BSD-3-Clause",
        "SPDX-License-Identifier: BSD-2-Clause",
    ],
    "Boost": ["Distributed under the Boost Software License, Version 1.0.", "SPDX-License-Identifier: BSL-1.0"],
    "CC BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "CC0 1.0 Universal",
        "SPDX-License-Identifier: CC0-1.0",
    ],
    "Eclipse": [
        "Eclipse Public License",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "SPDX-License-Identifier: EPL-2.0",
    ],
    "EUPL": ["Licensed under the EUPL, Version 1.2", "European Union Public Licence", "SPDX-License-Identifier: EUPL-1.2"],
    "GPL": gnu_notices("General", "GPL"),
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "ISC License",
        "SPDX-License-Identifier: ISC",
    ],
    "LGPL": [*gnu_notices("Lesser General", "LGPL"), *gnu_notices("Library General", "LGPL")[:2]],
    "MIT": [
        "Released under the MIT License.",
        "The MIT License (MIT)",
        "MIT License",
        "License: MIT",
        "This project is licensed under the MIT License - see the LICENSE file for details.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain.", "SPDX-License-Identifier: Unlicense"],
}

#: Ordinary paragraphs for the unknown class come from at most this many documents.
TRAINING_DOCS = 500
TRAINING_PARAGRAPHS = 4_000
FEATURE_BITS = 18
#: A notice may be wrapped over this many lines.
WINDOW_LINES = 8
#: A paragraph confirms a family if it shares this part of a notice's two-word runs, and one that
#: only this family's notices have.
CONFIRM_FROM = 0.6
#: Paragraphs are reported if the unknown class is less likely than this.
UNKNOWN_BELOW = 0.5
#: Share of ordinary paragraphs before any word is seen; words never met leave it as it is.
UNKNOWN_SHARE = 0.99
ROUNDS = 60


def paragraph_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(paragraph of each feature, features, word pairs, paragraph of each word, text and number of each paragraph).

    Only paragraphs with a word appear. Pair i joins words i and i + 1, also of different paragraphs.
    """
    breaks = np.flatnonzero(data == ord("\n")) + 1
    edges = np.unique(np.concatenate((offsets, breaks)))
    line, _, _, forms = tokens(data, edges)
    used, line = np.unique(line, return_inverse=True)
    word = forms[:, 0].astype(np.uint64)
    owners, values = [line], [mix(word, np.uint64(1))]
    pairs = np.zeros(0, np.uint64)
    for width in (2, 3):
        if len(word) < width:
            break
        same = line[width - 1 :] == line[: len(line) - width + 1]
        run = mix(values[-1][: len(word) - width + 1] if width == 2 else run_before[: len(word) - width + 1], word[width - 1 :])
        run_before = run
        owners.append(line[: len(run)][same])
        values.append(run[same])
        if width == 2:
            pairs = run
    starts = edges[used]
    text = np.searchsorted(offsets, starts, side="right") - 1
    number = used - np.searchsorted(edges, offsets[text])
    features = (np.concatenate(values) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    once = np.unique(np.concatenate(owners) << FEATURE_BITS | features)  # a repeated word counts once
    return once >> FEATURE_BITS, once & ((1 << FEATURE_BITS) - 1), pairs, line, text, number


def _block(paragraphs: list[str]) -> tuple[np.ndarray, np.ndarray]:
    encoded = [p.replace("\n", " ").encode() for p in paragraphs]
    return np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)])


class Wording:
    """The word pairs of the notices of each family."""

    def __init__(self, notices: list[tuple[int, np.ndarray]]):
        self.family = np.array([family for family, _ in notices])
        self.pairs = np.unique(np.concatenate([pairs for _, pairs in notices]))
        self.shared = np.stack([np.isin(self.pairs, pairs) for _, pairs in notices], axis=1)
        owners = np.stack([self.shared[:, self.family == f].any(axis=1) for f in np.unique(self.family)], axis=1).sum(axis=1)
        self.telling = self.shared & (owners == 1)[:, None]
        self.sizes = self.shared.sum(axis=0)

    def compare(self, pairs: np.ndarray) -> tuple[np.ndarray, int | None]:
        """Number of pairs shared with each notice, and the notice that is confirmed, if any."""
        seen = np.isin(self.pairs, pairs)
        counts = self.shared[seen].sum(axis=0)
        fits = (counts >= CONFIRM_FROM * self.sizes) & self.telling[seen].any(axis=0)
        return counts, int(np.where(fits, counts + counts / self.sizes, -1).argmax()) if fits.any() else None


@dataclass
class Notice:
    """A run of lines that reads like a licence."""

    first: int
    width: int
    family: str
    probability: float
    wording: float
    rank: tuple


@dataclass
class LicenceModel:
    """Class weights by feature, a temperature that calibrates them, and the notices' wording."""

    families: list[str]
    weights: np.ndarray
    temperature: float
    wording: Wording

    def evidence(self, owner: np.ndarray, features: np.ndarray, paragraphs: int) -> tuple[np.ndarray, np.ndarray]:
        """Summed weights and number of features of each paragraph."""
        sums = np.add.reduceat(self.weights[features], np.searchsorted(owner, np.arange(paragraphs)), axis=0)
        return sums, np.bincount(owner, minlength=paragraphs)

    def logits(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        share = np.append(np.full(len(self.families) - 1, (1 - UNKNOWN_SHARE) / (len(self.families) - 1)), UNKNOWN_SHARE)
        return sums / np.sqrt(counts)[:, None] + np.log(share)

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        scaled = logits / self.temperature
        scaled = np.exp(scaled - scaled.max(axis=1, keepdims=True))
        return scaled / scaled.sum(axis=1, keepdims=True)

    def notice(self, first: int, width: int, pairs: np.ndarray, chance: np.ndarray) -> Notice:
        counts, confirmed = self.wording.compare(pairs)
        if confirmed is None:
            family = int(chance[:-1].argmax())
            share = float((counts / self.wording.sizes)[self.wording.family == family].max())
            return Notice(first, width, UNKNOWN, float(chance[family]), share, (1, width, float(chance[-1]), first))
        family = int(self.wording.family[confirmed])
        share = float(counts[confirmed] / self.wording.sizes[confirmed])
        # a further line has to add more than one pair
        return Notice(first, width, self.families[family], float(chance[family]), share, (0, width - int(counts[confirmed]), width, first))

    def notices(self, data: np.ndarray, offsets: np.ndarray) -> tuple[list[Notice], np.ndarray, np.ndarray]:
        """The notices of a block in order, with text and number of each line; no two share a line.

        Confirmed notices come first, the longest wording before others, then the fewest lines.
        """
        owner, features, pairs, line, text, number = paragraph_features(data, offsets)
        if not len(text):
            return [], text, number
        sums, counts = self.evidence(owner, features, len(text))
        sums = np.concatenate((np.zeros((1, sums.shape[1])), np.cumsum(sums, axis=0, dtype=np.float64)))
        counts = np.concatenate(([0], np.cumsum(counts)))
        words, own = (np.searchsorted(of, np.arange(len(text) + 1)) for of in (line, owner))
        found = []
        for width in range(1, min(WINDOW_LINES, len(text)) + 1):
            within = np.flatnonzero(text[width - 1 :] == text[: len(text) - width + 1])
            chance = self.probabilities(self.logits(sums[within + width] - sums[within], counts[within + width] - counts[within]))
            for at in np.flatnonzero(chance[:, -1] < UNKNOWN_BELOW).tolist():
                first, likely = int(within[at]), chance[at]
                if width > 1:  # a word repeated in several lines counts once
                    once = np.unique(features[own[first] : own[first + width]])
                    likely = self.probabilities(self.logits(self.weights[once].sum(axis=0)[None], np.array([len(once)])))[0]
                if likely[-1] < UNKNOWN_BELOW:
                    found.append(self.notice(first, width, pairs[words[first] : words[first + width] - 1], likely))
        taken, chosen = np.zeros(len(text), bool), []
        for notice in sorted(found, key=lambda n: n.rank):
            lines = slice(notice.first, notice.first + notice.width)
            if not taken[lines].any():
                taken[lines] = True
                chosen.append(notice)
        return sorted(chosen, key=lambda n: n.first), text, number


def fit_licences(ordinary: list[str], seed: int = 0) -> LicenceModel:
    """Train on variants of the notices and on ordinary paragraphs, which form the unknown class."""
    rng = np.random.default_rng(seed)
    families = [*sorted(NOTICES), UNKNOWN]
    notices = []
    for family in families[:-1]:
        parts = [paragraph_features(*_block([notice])) for notice in NOTICES[family]]
        notices += [(families.index(family), part[2]) for part in parts]
    wording = Wording(notices)
    filler = [p for p in ordinary if p.strip()]
    if filler:
        _, _, pairs, line, text, _ = paragraph_features(*_block(filler))
        inside = line[1:] == line[:-1]
        pairs, pair_line = pairs[inside], line[1:][inside]
        share = np.bincount(pair_line, np.isin(pairs, wording.pairs), len(text)) / np.maximum(np.bincount(pair_line, minlength=len(text)), 1)
        filler = [filler[i] for i in text[share < 0.3]]
    examples, labels = list(filler), [len(families) - 1] * len(filler)
    words = [w for p in filler[:200] for w in p.split()] or ["the"]
    for number, family in enumerate(families[:-1]):
        for notice in NOTICES[family]:
            for variant in range(40):
                # parts of a notice have to tell as well, since titles and other wordings share only some words
                dropped = 0.2 if variant % 2 else 0.05
                kept = [w for w in notice.split() if rng.random() > dropped]
                extra = rng.choice(words, 2 * rng.integers(0, 6)).tolist()
                examples.append(" ".join(extra[::2] + kept + extra[1::2]))
                labels.append(number)
    order = rng.permutation(len(examples))
    owner, features, _, _, text, _ = paragraph_features(*_block([examples[i] for i in order]))
    truth = np.eye(len(families))[np.array(labels)[order][text]]
    train = rng.random(len(text)) < 0.8
    model = LicenceModel(families, np.zeros((1 << FEATURE_BITS, len(families)), np.float32), 1.0, wording)
    squares = np.full_like(model.weights, 1e-3)
    scale = (1 / np.sqrt(np.bincount(owner)))[:, None]
    for _ in range(ROUNDS):
        gap = (truth - model.probabilities(model.logits(*model.evidence(owner, features, len(text))))) * scale * train[:, None]
        for column in range(len(families)):
            slope = np.bincount(features, gap[owner, column], 1 << FEATURE_BITS) - 1e-3 * model.weights[:, column]
            squares[:, column] += slope**2
            model.weights[:, column] += 0.3 * slope / np.sqrt(squares[:, column])
    held = model.logits(*model.evidence(owner, features, len(text)))[~train]
    losses = {}
    for temperature in np.geomspace(0.2, 5, 25).tolist():
        model.temperature = temperature
        losses[temperature] = -np.log(model.probabilities(held)[truth[~train] > 0] + 1e-12).mean()
    model.temperature = min(losses, key=losses.get)
    return model


def licence_notices(docs: DataFrame, model: LicenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, line, family, probability, wording) of every paragraph that reads like a licence.

    `line` is the paragraph's first line and counts from 0, `wording` is the part of the family's closest notice that the paragraph
    repeats. Null and empty texts have no notices; repeated rows are reported each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for block, data, offsets in text_blocks(batches):
            found, text, number = known.notices(data, offsets)
            if found:
                first = np.array([n.first for n in found])
                columns = [
                    pa.array(number[first], pa.int32()),
                    pa.array([n.family for n in found], pa.string()),
                    pa.array([n.probability for n in found], pa.float64()),
                    pa.array([n.wording for n in found], pa.float64()),
                ]
                yield pa.RecordBatch.from_arrays(
                    [block.column(0).take(pa.array(text[first])), *columns], ["doc_id", "line", "family", "probability", "wording"]
                )

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scan, "doc_id bigint, line int, family string, probability double, wording double")


def ordinary_paragraphs(docs: DataFrame) -> list[str]:
    """A bounded sample of paragraphs to train the unknown class on."""
    few = docs.where(hash_share("doc_id", TRAINING_DOCS, docs.count()))
    texts = few.where("length(text) between 1 and 10000").orderBy(F.xxhash64("doc_id"), "doc_id").select("text").limit(TRAINING_DOCS)
    return [line for row in texts.collect() for line in row.text.split("\n")][:TRAINING_PARAGRAPHS]


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    docs = read_table(spark, data_dir, "documents")
    return licence_notices(docs, fit_licences(ordinary_paragraphs(docs)))
