"""Toxic spans and document scores by a linear-chain conditional random field.

Training labels say which documents are toxic, not which words. Word forms and word beginnings that
are far more frequent in toxic documents mark the tokens to learn from; the field then learns from
these labelled tokens how a token's form and its neighbours tell a toxic span. Every text is tagged
whole by the forward-backward algorithm, and its tokens' marginals add up to the document score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seastack.llm.blocks import mix, text_blocks
from seastack.llm.logistic import fit_dense
from seastack.tables import read_table

#: The field is fitted on at most this many toxic documents and twice as many clean ones, those
#: with the lowest hashes, leaving out documents of more than TRAINING_CHARS characters.
TRAINING_DOCS = 1_500
TRAINING_CHARS = 4_000
FEATURE_BITS = 20
#: A token's features: its word form and the bytes it begins with.
BEGINNINGS = (4, 5, 6)
#: A feature marks tokens if it is this much likelier in toxic documents, by more than chance: the
#: log-likelihood ratio of its documents must reach MARK_EVIDENCE.
MARK_RATIO = 8.0
MARK_EVIDENCE = 13.0
ROUNDS = 30

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1


def _letters() -> np.ndarray:
    """Lower case of ASCII letters and digits; bytes of other scripts stay; the rest is 0."""
    table = np.zeros(256, np.uint8)
    for first, last in (("0", "9"), ("a", "z")):
        table[ord(first) : ord(last) + 1] = np.arange(ord(first), ord(last) + 1)
    table[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    table[128:] = np.arange(128, 256)
    return table


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, stop, features) of every word of a block, in order; positions are bytes."""
    letters = _letters()[data]
    inside = np.concatenate(([False], letters > 0, [False]))
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    stop = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    # polynomial prefix sums give the hash of any run of bytes at once
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.append(np.uint64(1), np.full(len(data), _MULTIPLIER, np.uint64)))
        inverse = np.cumprod(np.append(np.uint64(1), np.full(len(data), pow(_MULTIPLIER, -1, 1 << 64), np.uint64)))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((letters.astype(np.uint64) + np.uint64(7)) * powers[:-1])))
        columns = []
        for kind, width in enumerate((len(data), *BEGINNINGS)):
            end = np.minimum(stop, start + width)
            value = mix((sums[end] - sums[start]) * inverse[start], (end - start).astype(np.uint64) + np.uint64(kind << 32))
            columns.append((value >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
    text = np.searchsorted(offsets, start, side="right") - 1
    return text, start, stop, np.stack(columns, axis=1) if len(start) else np.zeros((0, 1 + len(BEGINNINGS)), np.int64)


@dataclass
class Field:
    """Feature weights for toxic against clean, a bias, and log weights of the label changes."""

    weights: np.ndarray
    bias: float
    change: np.ndarray  # (2, 2), from label and to label
    scale: tuple[float, ...] = (1.0, 0.0, 0.0)  # of the document score

    def _pass(self, emission: np.ndarray, order: list[np.ndarray], change: np.ndarray) -> np.ndarray:
        """Log-odds of label 1 from one side; order[t] holds the t-th token of each longer text."""
        odds = np.zeros(len(emission))
        t = np.exp(change)
        for before, now in zip(order, order[1:]):
            x = np.exp(np.clip(odds[before[: len(now)]] + emission[before[: len(now)]], -50, 50))
            odds[now] = np.log((t[0, 1] + t[1, 1] * x) / (t[0, 0] + t[1, 0] * x))
        return odds

    def marginals(self, text: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, ...]:
        """Log-odds of each token's label, with the parts from before and after it."""
        emission = self.weights[features].sum(axis=1) + self.bias
        if not len(text):
            return emission, emission, emission, emission
        first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
        size = np.diff(np.append(first, len(text)))
        by_size = np.argsort(-size, kind="stable")
        first, size = first[by_size], size[by_size]
        alive = np.searchsorted(-size, -np.arange(size[0]), side="left")
        forward = [first[:n] + t for t, n in enumerate(alive.tolist())]
        backward = [first[:n] + size[:n] - 1 - t for t, n in enumerate(alive.tolist())]
        before = self._pass(emission, forward, self.change)
        after = self._pass(emission, backward, self.change.T)
        return emission + before + after, emission, before, after

    def summaries(self, odds: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
        """(texts, 2): the highest log-odds of a token, and the expected number of likely toxic tokens.

        Neither grows with the length of a clean text.
        """
        highest = np.full(texts, -12.0)
        np.maximum.at(highest, text, odds)
        likely = np.where(odds > -1, 1 / (1 + np.exp(-odds)), 0)
        return np.column_stack([np.minimum(highest, 12), np.log1p(np.bincount(text, likely, texts))])

    def scores(self, odds: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
        highest, expected = self.summaries(odds, text, texts).T
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * highest + self.scale[1] * expected + self.scale[2], -30, 30)))


def marked_tokens(text: np.ndarray, features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Labels of the tokens: in toxic documents, those with a feature that clean ones hardly have."""
    size = 1 << FEATURE_BITS
    pairs = np.unique(np.repeat(text, features.shape[1]) * size + features.ravel())
    bad = toxic[pairs // size] > 0
    in_toxic, in_clean = np.bincount(pairs[bad] % size, minlength=size), np.bincount(pairs[~bad] % size, minlength=size)
    share, clean_share = toxic.mean(), 1 - toxic.mean()
    ratio = (in_toxic / share) / ((in_clean + 0.5) / clean_share)
    both = np.maximum(in_toxic + in_clean, 1)
    evidence = in_toxic * np.log(np.maximum(in_toxic, 1) / both / share)
    evidence += in_clean * np.log(np.maximum(in_clean, 1) / both / clean_share)
    marks = (evidence >= MARK_EVIDENCE) & (ratio >= MARK_RATIO)
    return marks[features].any(axis=1) & (toxic[text] > 0)


def distinct_texts(text: np.ndarray, features: np.ndarray, texts: int) -> np.ndarray:
    """Which texts are no near copies of earlier ones, by the lowest hashes of their three-word runs.

    Otherwise every rare word of an often copied toxic text would look like a sign of toxicity.
    """
    word = features[:, 0].astype(np.uint64)
    runs, owner = mix(mix(word[:-2], word[1:-1]), word[2:]), text[:-2]
    inside = owner == text[2:]
    kept = np.ones(texts, bool)
    for seed in range(3):
        lowest = np.arange(texts, dtype=np.uint64)  # texts without a run stay apart
        lowest[owner[inside]] = np.iinfo(np.uint64).max
        np.minimum.at(lowest, owner[inside], mix(runs[inside], np.uint64(seed)))
        first = np.zeros(texts, bool)
        first[np.unique(lowest, return_index=True)[1]] = True
        kept &= first
    return kept


def fit_field(texts: list[str], toxic: list[int]) -> Field:
    """Fit the field to the marked tokens, and the document score to the documents' labels."""
    size = 1 << FEATURE_BITS
    field = Field(np.zeros(size), -4.0, np.array([[0.0, -2.0], [0.0, 0.0]]))
    labels = np.array(toxic, np.int64)
    if not len(texts) or labels.min() == labels.max():
        share = (labels.sum() + 1) / (len(labels) + 2)
        field.scale = (0.0, 0.0, float(np.log(share / (1 - share))))
        return field
    parts = []
    for first in range(0, len(texts), 200):
        encoded = [t.encode() for t in texts[first : first + 200]]
        text, _, _, features = tokens(np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)]))
        parts.append((text + first, features))
    text, features = (np.concatenate(column) for column in zip(*parts))
    kept = distinct_texts(text, features, len(texts))
    features, text = features[kept[text]], (np.cumsum(kept) - 1)[text[kept[text]]]
    labels = labels[kept]
    label = marked_tokens(text, features, labels).astype(float)
    joined = text[1:] == text[:-1]
    seen = np.stack([((label[:-1] == a) & (label[1:] == b) & joined).sum() for a in (0, 1) for b in (0, 1)]).reshape(2, 2)
    squares, bias_square, change_square = np.full(size, 1e-2), 1e-2, np.full((2, 2), 1e-2)
    for _ in range(ROUNDS):
        odds, emission, before, after = field.marginals(text, features)
        gap = label - 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        slope = np.bincount(features.ravel(), np.repeat(gap, features.shape[1]), size) - 0.05 * field.weights
        left, right = (emission + before)[:-1][joined], (emission + after)[1:][joined]
        pair = np.exp(np.clip(np.stack([field.change[a, b] + a * left + b * right for a in (0, 1) for b in (0, 1)]), -50, 50))
        expected = (pair / pair.sum(axis=0)).sum(axis=1).reshape(2, 2)
        turn = seen - expected - 0.05 * field.change
        squares += slope**2
        bias_square += gap.sum() ** 2
        change_square += turn**2
        field.weights += 0.7 * slope / np.sqrt(squares)
        field.bias += 0.7 * gap.sum() / np.sqrt(bias_square)
        field.change += 0.3 * turn / np.sqrt(change_square)
    odds = field.marginals(text, features)[0]
    scale, constant = fit_dense(field.summaries(odds, text, len(labels)), labels.astype(float), penalty=0.1)
    field.scale = (*map(float, scale), constant)
    return field


def training_documents(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCS) -> DataFrame:
    """(text, toxic, doc_id): a bounded sample of labelled documents."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").orderBy(order).limit(limit).union(known.where("toxic = 0").orderBy(order).limit(2 * limit))
    texts = docs.select("doc_id", "text").where(F.length("text") <= TRAINING_CHARS)
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic", "doc_id")


def toxic_spans(docs: DataFrame, field: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score, spans) of every document.

    `spans` lists the runs of words that are more likely toxic than not: first and last character
    (the last exclusive) and the highest probability in the run. Null and empty texts have no
    spans and the score of a text without any sign. Repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("probability", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for block, data, offsets in text_blocks(batches):
            text, start, stop, features = tokens(data, offsets)
            odds = model.marginals(text, features)[0]
            scores = model.scores(odds, text, block.num_rows)
            characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
            spans: list[list[dict]] = [[] for _ in range(block.num_rows)]
            before = -2
            for at in np.flatnonzero(odds > 0).tolist():
                row, base = int(text[at]), characters[offsets[text[at]]]
                chance = float(1 / (1 + np.exp(-odds[at])))
                if before == at - 1 and spans[row]:
                    spans[row][-1]["stop"] = int(characters[stop[at]] - base)
                    spans[row][-1]["probability"] = max(spans[row][-1]["probability"], chance)
                else:
                    spans[row].append({"start": int(characters[start[at]] - base), "stop": int(characters[stop[at]] - base), "probability": chance})
                before = at
            yield pa.RecordBatch.from_arrays([block.column(0), pa.array(scores), pa.array(spans, kind)], ["doc_id", "score", "spans"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scan, "doc_id bigint, score double, spans array<struct<start: int, stop: int, probability: double>>")


def in_held_out_fold(doc_id: Column) -> Column:
    """One document in five, by the CRC-32 of its id as text; never used for training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, by a field that never saw the held-out fold."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    sample = training_documents(docs, labels.where(~in_held_out_fold(F.col("doc_id")))).collect()
    sample.sort(key=lambda r: r.doc_id)
    field = fit_field([r.text for r in sample], [r.toxic for r in sample])
    return toxic_spans(docs, field).select(
        "doc_id", in_held_out_fold(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans",
    )
