"""Near-duplicate documents by the Jaccard similarity of their word pairs.

Two small collections of minhash groups are computed per document. A table key joins one group of
each collection, so a document takes part in the square of the number of tables that its minhashes
would fill alone. Rows meet by their first group; there, the second group completes the key. Every link is confirmed on full sets.

Only components are wanted. Candidates first chain documents into families, so that every link lies
inside one family. There each full set is compared with all others until nothing is left that could
join two components; no list of pairs is ever built.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastack.llm.blocks import mix, text_blocks
from seastack.llm.components import component_roots
from seastack.llm.tables import sent_if_small, written
from seastack.tables import read_table

#: Documents link from this many hundredths of shared shingles on.
SIMILARITY = 80
#: Chance that a pair of exactly that similarity meets in no table.
MISS = 1e-5
#: Similarity of unrelated documents, and how many of them may share a minhash group.
UNRELATED, GROUP_MATES = 0.02, 100
#: Members of a bucket, and shingles of a family, that are compared at once; larger ones are dealt
#: to parts, and every two parts meet in a task of their own.
BUCKET_PART = 2048
FAMILY_PART = 4_000_000


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: bytes, hashes: WordHashes) -> np.ndarray:
    """Sorted identifiers of the distinct word pairs of a UTF-8 text; a single word counts as one."""
    words = text.lower().split()
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if len(values) > 1:
        values = mix(values[:-1], values[1:])
    if len(hashes) > 1 << 20:
        hashes.clear()
    return np.unique(values)


def table_shape(documents: int, similarity: int = SIMILARITY) -> tuple[int, int]:
    """(minhashes a group, groups a collection) for a corpus of this size."""
    size = max(2, math.ceil(math.log(max(1, documents) / GROUP_MATES) / -math.log(UNRELATED)))
    return size, math.ceil(math.log(MISS / 2) / math.log(1 - (similarity / 100) ** size))


def signatures(docs: DataFrame, size: int, groups: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, digest, keys, signature) of every document.

    `signature` holds the low 16 bits of all minhashes, `keys` the groups of the first collection.
    """
    factors = np.random.default_rng(7).integers(0, 1 << 63, 2 * groups * size, np.uint64) * np.uint64(2) + np.uint64(1)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for rows, data, offsets in text_blocks(batches):
            sets = [shingle_set(data[a:b].tobytes(), hashes) for a, b in zip(offsets[:-1], offsets[1:])]
            counts = np.array([len(s) for s in sets], np.int64)
            lowest = np.zeros((len(sets), len(factors)), np.uint64)
            full = np.flatnonzero(counts)
            if len(full):
                flat = np.concatenate(sets)
                starts = (np.cumsum(counts) - counts)[full]
                for i, factor in enumerate(factors):
                    lowest[full, i] = np.minimum.reduceat(flat * factor, starts)
            key = np.broadcast_to(np.arange(groups, dtype=np.uint64), (len(sets), groups))
            for k in range(size):
                key = mix(key, lowest[:, k : groups * size : size])
            low = (lowest >> np.uint64(40)).astype(np.uint16)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    pa.array(counts),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.FixedSizeListArray.from_arrays(pa.array(key.view(np.int64).ravel()), groups).cast(pa.list_(pa.int64())),
                    pa.array([row.tobytes() for row in low], pa.binary()),
                ],
                ["doc_id", "n_shingles", "digest", "keys", "signature"],
            )

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(scan, "doc_id bigint, n_shingles bigint, digest binary, keys array<bigint>, signature binary")


def dealt(rows: DataFrame, key: str, weight: str, limit: int) -> DataFrame:
    """Add a `block` to the rows of each key that has two or more, so that any two rows meet in a block.

    Keys of more than `limit` weight are dealt to parts, and each two parts form a block.
    """
    sizes = written(
        rows.groupBy(key).agg(F.count("*").alias("members"), F.expr(f"ceil(sum({weight}) / {limit})").alias("parts"))
        .where("members > 1").select(key, "parts"),
        "block-sizes",
    )
    return (
        rows.join(sent_if_small(sizes), key)
        .withColumn("part", F.expr("pmod(xxhash64(id), parts)"))
        .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
        .withColumn("block", F.xxhash64(key, F.least("part", "other"), F.greatest("part", "other")))
        .drop("part", "other", "parts", key)
    )


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one block after the other, from batches sorted by block (the first column)."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        blocks = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
        for lo, hi in zip(cuts, cuts[1:]):
            if held and held[0].column(0)[0].as_py() != blocks[lo]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(lo, hi - lo))
    if held:
        yield pa.Table.from_batches(held)


def _links(ids: np.ndarray, label: np.ndarray) -> pa.RecordBatch:
    """Link every member to the one that names its component."""
    linked = np.flatnonzero(label != np.arange(len(ids)))
    return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[label[linked]])], ["a", "b"])


def _join(label: np.ndarray, member: int, others: np.ndarray) -> None:
    joined = np.unique(np.append(label[others], label[member]))
    if len(joined) > 1:
        label[np.isin(label, joined)] = joined[0]


def family_links(sets: DataFrame, size: int, groups: int, similarity: int = SIMILARITY) -> DataFrame:
    """Links (a, b) that chain all sets which share a table key, unless their signatures rule them out."""
    total, share = 2 * groups * size, similarity / 100
    least = total * share - 5 * math.sqrt(total * share * (1 - share))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _members(batches):
            rows = rows.sort_by("id")
            ids, counts = rows["id"].to_numpy(), rows["n_shingles"].to_numpy()
            values = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint16).reshape(len(rows), 2, groups, size)
            second = np.zeros((len(rows), groups), np.uint64)
            for k in range(size):
                second = mix(second, values[:, 1, :, k].astype(np.uint64))
            label = np.arange(len(rows))
            step = max(1, (1 << 20) // len(rows))
            for first in range(0, len(rows), step):
                own = slice(first, first + step)
                meet = np.zeros((len(ids[own]), len(ids)), bool)
                for j in range(groups):
                    meet |= second[own, j, None] == second[None, :, j]
                p, q = np.nonzero(np.triu(meet, first + 1))
                p += first
                kept = 100 * np.minimum(counts[p], counts[q]) >= similarity * np.maximum(counts[p], counts[q])
                p, q = p[kept], q[kept]
                for at in range(0, len(p), 1 << 16):
                    a, b = p[at : at + (1 << 16)], q[at : at + (1 << 16)]
                    alike = (values[a] == values[b]).sum(axis=(1, 2, 3)) >= least
                    a, b = a[alike], b[alike]
                    starts = np.flatnonzero(np.diff(a, prepend=-1))
                    for lo, hi in zip(starts, [*starts[1:], len(a)]):
                        _join(label, a[lo], b[lo:hi])
            yield _links(ids, label)

    rows = sets.select("id", "n_shingles", "signature", F.explode("keys").alias("key"))
    return (
        dealt(rows, "key", "1", BUCKET_PART).select("block", "id", "n_shingles", "signature")
        .repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a bigint, b bigint").distinct()
    )


def similar_links(sets: list[np.ndarray], similarity: int = SIMILARITY) -> np.ndarray:
    """Component of each set over all links between similar ones, named by its first member."""
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    label, compared = np.arange(len(sets)), np.zeros(len(sets), bool)
    seen = np.zeros(codes.max() + 1, np.int64)
    while True:
        # members of the largest component need no comparison of their own: all others get theirs
        left = np.flatnonzero(~compared & (label != np.bincount(label).argmax()))
        if not len(left):
            return label
        one = left[0]
        own = codes[starts[one] : starts[one] + sizes[one]]
        seen[own] = 1
        shared = np.add.reduceat(seen[codes], starts)
        seen[own] = 0
        compared[one] = True
        _join(label, one, np.flatnonzero(100 * shared >= similarity * (sizes + sizes[one] - shared)))


def confirmed_links(docs: DataFrame, families: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Links (a, b) between the full sets of each family; `docs` has columns id and text."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for rows, data, offsets in text_blocks(batches):
            sets = [shingle_set(data[a:b].tobytes(), hashes).tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([*rows.columns[:2], pa.array(sets, pa.binary())], ["id", "family", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _members(batches):
            sets = [np.frombuffer(s.as_py(), np.uint64) for s in rows["shingles"]]
            yield _links(rows["id"].to_numpy(), similar_links(sets, similarity))

    texts = docs.join(sent_if_small(families), "id").select("id", "family", "text")
    sets = written(texts.mapInArrow(shingles, "id bigint, family bigint, shingles binary"), "family-sets")
    return (
        dealt(sets, "family", "length(shingles) / 8", FAMILY_PART).select("block", "id", "shingles")
        .repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a bigint, b bigint")
    )


def near_duplicates(
    docs: DataFrame, similarity: int = SIMILARITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document.

    component_id is the smallest doc_id reachable over links. Null texts, and those without words,
    have no shingles and link with nothing. Rows without an id are kept and belong to no component.
    Repeated rows are copies of one another.
    """
    size, groups = table_shape(docs.count(), similarity)
    marked = written(signatures(docs, size, groups, id_col, text_col), "signatures")
    named = marked.where("n_shingles > 0 and doc_id is not null")
    sets = named.groupBy("digest").agg(
        F.min("doc_id").alias("id"), *[F.first(c).alias(c) for c in ("n_shingles", "keys", "signature")]
    )
    classes = written(sets, "distinct-sets")

    # sets outside every family share no table with anything similar
    families = written(component_roots(family_links(classes, size, groups, similarity)).toDF("id", "family"), "families")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    roots = component_roots(confirmed_links(texts, families, similarity)).toDF("id", "root")

    members = classes.join(roots, "id", "left").select("digest", F.coalesce("root", "id").alias("root"))
    return marked.join(members, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.expr("case when doc_id is null then null when n_shingles = 0 then doc_id else root end").alias("component_id"),
    ).withColumn("kept", F.expr("component_id is null or doc_id = component_id"))


def document_similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of similar texts."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
