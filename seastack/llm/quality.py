"""Document quality from the text and from the sites that documents come from.

A classifier turns each text into evidence: how much likelier it looks under good than under bad
documents. Sites add what their other documents show. The share of good documents of a host is
shrunk toward the global share, and that of a path below the host toward the host's, each as a
Beta posterior whose prior strength is estimated from the spread between the sites themselves
(empirical Bayes). So a site with few documents follows its parent, and one with many speaks for
itself. All site statistics are grouped sums over every document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seastack.llm.blocks import text_blocks
from seastack.llm.logistic import fit_dense
from seastack.llm.tables import hash_share, written
from seastack.tables import read_table

#: The classifier is fitted on at most this many labelled rows, those with the lowest hashes.
TRAINING_ROWS = 20_000
#: Host and path below it. For web pages, use site_levels(url).
LEVELS = ("source", "lang")
#: Documents less likely to be good than this are rejected.
KEEP_FROM = 0.5

#: Character classes whose shares of a text are features; the last is every byte beyond ASCII.
CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r", "\n", ".,;:'\"-()", "!?")
SHARES = ("lower", "upper", "digit", "space", "newline", "mark", "call", "symbol", "beyond", "echo")
#: Log length, then each share as it is and on a log scale, where a small share shows too.
N_FEATURES = 1 + 2 * len(SHARES)


def site_levels(url: Column) -> list[Column]:
    """Host and first path segment of a URL, to be used as site levels."""
    return [
        F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://([^/?#:]+)", 1)).alias("host"),
        F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://[^/?#]+/([^/?#]*)", 1).alias("path"),
    ]


def _byte_classes() -> np.ndarray:
    classes = np.full(256, len(CLASSES), np.uint8)
    classes[128:] = len(CLASSES) + 1
    for number, members in enumerate(CLASSES):
        classes[list(members.encode())] = number
    return classes


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """(texts, N_FEATURES) array: length, character classes and words that repeat the one before."""
    classes = _byte_classes()[data]
    length = np.diff(offsets)
    shares = np.zeros((len(length), len(SHARES)))
    for number in range(len(SHARES) - 1):
        total = np.concatenate(([0], np.cumsum(classes == number)))
        shares[:, number] = (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(length, 1)
    whole = data.tobytes()
    for row, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        words = whole[start:end].split()
        shares[row, -1] = sum(map(eq, words, words[1:])) / max(len(words), 1)
    return np.column_stack([np.log1p(length), shares, np.log1p(100 * shares)])


def _with_features(docs: DataFrame, id_col: str, text_col: str, levels: Sequence[str]) -> DataFrame:
    site = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"level{i}") for i, c in enumerate(levels)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            values = pa.FixedSizeListArray.from_arrays(pa.array(text_features(data, offsets).ravel()), N_FEATURES)
            columns = [c for n, c in zip(rows.schema.names, rows.columns) if n != "text"]
            yield pa.RecordBatch.from_arrays(
                [*columns, values.cast(pa.list_(pa.float64()))], [*(n for n in rows.schema.names if n != "text"), "features"]
            )

    names = "".join(f", level{i} string" for i in range(len(levels)))
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), *site, F.col(text_col).alias("text"))
    return rows.mapInArrow(scan, f"doc_id bigint{names}, features array<double>")


def fit_evidence(features: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, float, float]:
    """Weights, intercept and prior log-odds of `quality` (0 or 1), from a bounded sample of labels.

    Without any label the evidence is neutral for every text.
    """
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", F.col("quality").cast("double"))
    known = known.where(hash_share("doc_id", rows, known.count()))
    sample = features.join(known, "doc_id").select("features", "quality", F.xxhash64("doc_id").alias("o"))
    taken = sample.orderBy("o", "features").limit(rows).collect()
    if not taken:
        return np.zeros(N_FEATURES), 0.0, 0.0
    x = np.array([r.features for r in taken])
    y = np.array([r.quality for r in taken])
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    weights, intercept = fit_dense((x - mean) / spread, y)
    share = (y.sum() + 1) / (len(y) + 2)
    return weights / spread, intercept - float(weights @ (mean / spread)), float(np.log(share / (1 - share)))


def _strength(sites: DataFrame) -> float:
    """Prior strength, in documents, from the spread of site shares around their parents' (moments)."""
    noise = F.col("parent") * (1 - F.col("parent"))
    gap = F.pow(F.col("good") / F.col("n") - F.col("parent"), 2)
    row = sites.where("n > 1").agg(
        F.sum(F.col("n") * gap).alias("spread"), F.sum(noise).alias("noise"), F.sum(F.col("n") * noise).alias("scale")
    ).first()
    if not row.scale:
        return 100.0
    between = max((row.spread - row.noise) / row.scale, 1e-4)  # share of the variance that lies between sites
    return float(min(max(1 / between - 1, 1.0), 10_000.0))


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    levels: Sequence[str] = LEVELS,
    keep_from: float = KEEP_FROM,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(doc_id, evidence, site_share, score, kept) of every document.

    `evidence` is the text's log-likelihood ratio, `site_share` the shrunk share of good documents
    on its path without the document itself, `score` the posterior probability of being good.
    Null texts count as empty and null site columns as one site of their own. Repeated rows are
    scored each; an empty table gives an empty result.
    """
    features = written(_with_features(docs, id_col, text_col, levels), "features")
    weights, intercept, prior = fit_evidence(features, labels)
    terms = [F.element_at("features", i + 1) * float(w) for i, w in enumerate(weights)]
    logit = sum(terms, F.lit(intercept))
    logit = F.greatest(F.lit(-20.0), F.least(F.lit(20.0), logit))
    keys = [f"level{i}" for i in range(len(levels))]
    scored = features.select("doc_id", *keys, (logit - F.lit(prior)).alias("evidence"), (1 / (1 + F.exp(-logit))).alias("good"))

    total = scored.agg(F.sum("good"), F.count("*")).first()
    everywhere = ((total[0] or 0.0) + 1) / (total[1] + 2)
    sites, others = None, F.lit(everywhere)
    for depth in range(1, len(keys) + 1):
        own = [f"good{depth}", f"n{depth}"]
        level = scored.groupBy(*keys[:depth]).agg(F.sum("good").alias(own[0]), F.count("*").alias(own[1]))
        if sites is None:
            level = level.withColumn("parent", F.lit(everywhere))
        else:
            level = level.join(sites.withColumnRenamed("share", "parent"), keys[: depth - 1])
        strength = _strength(level.withColumnsRenamed(dict(zip(own, ("good", "n")))))
        share = (F.col(own[0]) + strength * F.col("parent")) / (F.col(own[1]) + strength)
        sites = level.withColumn("share", share).drop("parent")
        # the same posterior without the document itself, which speaks through its own evidence
        others = (F.col(own[0]) - F.col("good") + strength * others) / (F.col(own[1]) - 1 + strength)

    joined = scored.join(sites, keys)
    score = 1 / (1 + F.exp(-(F.col("evidence") + F.log(F.col("site_share") / (1 - F.col("site_share"))))))
    return (
        joined.withColumn("site_share", F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), others)))
        .withColumn("score", score)
        .select("doc_id", "evidence", "site_share", "score", (F.col("score") >= keep_from).alias("kept"))
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, levels: Sequence[str] = LEVELS) -> DataFrame:
    """The documents that quality_scores keeps, with their own columns. Null ids stay."""
    dropped = quality_scores(docs, labels, levels).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document."""
    return quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
