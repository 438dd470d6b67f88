"""Near-duplicate documents by SimHash fingerprints within a Hamming radius.

Fingerprints are compared inside buckets that agree on some of their bit bands: with more bands
than the radius, two fingerprints within it always share enough untouched bands to meet. A bucket
is compared bit-sliced: the bits of all its members are stored as vertical planes, the distances
of 64 members at a time are updated with bitwise carry-save counters, and a block is abandoned
once every distance in it exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastack.llm.components import component_roots
from seastack.llm.tables import written
from seastack.tables import read_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: Bucket keys get more bits until an even spread leaves at most this many members a bucket.
BUCKET_MEMBERS = 4096
#: Machine words of distance counters that are updated at once.
BLOCK_WORDS = 1 << 17


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: a bit is set if more than half of the shingle hashes set it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)
    counts = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part = hashes[first : first + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view(np.uint64)[0])


def fingerprints(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, fingerprint bigint) of every whole text; texts without words, and nulls, give 0."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            values = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(scan, "doc_id bigint, fingerprint bigint")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """(64, words) array: plane b holds bit b of every value, 64 values a word."""
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    padded = np.zeros((64, -(-len(values) // 64) * 64), np.uint8)
    padded[:, : len(values)] = bits.T
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def within_radius(queries: np.ndarray, planes: np.ndarray, radius: int) -> np.ndarray:
    """Bit matrix (queries, words): which stored values lie within the radius of each query."""
    width = (radius + 1).bit_length()
    start = (1 << width) - (radius + 1)  # the counter then overflows at radius + 1
    shape = (len(queries), planes.shape[1])
    counter = [np.full(shape, ~np.uint64(0) if start >> k & 1 else np.uint64(0)) for k in range(width)]
    over = np.zeros(shape, np.uint64)
    flip = np.uint64(0) - ((queries[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1))
    for bit in range(0, 64, 2):
        one = planes[bit] ^ flip[:, bit, None]
        two = planes[bit + 1] ^ flip[:, bit + 1, None]
        either = one ^ two
        carry = (one & two) | (either & counter[0])
        counter[0] ^= either
        for k in range(1, width):
            counter[k], carry = counter[k] ^ carry, counter[k] & carry
        over |= carry
        if bit % 8 == 6 and bit > 8 and over.min() == ~np.uint64(0):
            break
    return ~over


def bucket_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect exactly the members of a bucket that chains within the radius connect."""
    n = len(values)
    planes = bit_planes(values)
    label = np.arange(n)
    step = max(1, BLOCK_WORDS // planes.shape[1])
    for first in range(0, n, step):
        near = within_radius(values[first : first + step], planes, radius)
        rows = np.arange(len(near))
        near[rows, (first + rows) // 64] &= ~(np.uint64(1) << ((first + rows) % 64).astype(np.uint64))
        tail = n % 64
        if tail:
            near[:, -1] &= np.uint64((1 << tail) - 1)
        for row in np.flatnonzero(near.any(axis=1)):
            others = np.flatnonzero(np.unpackbits(near[row].view(np.uint8), bitorder="little"))
            joined = np.unique(np.append(label[others], label[first + row]))
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
    linked = np.flatnonzero(label != np.arange(n))
    return values[linked], values[label[linked]]


def _band_keys(members: int, radius: int) -> list[list[tuple[int, int]]]:
    """Sets of bit bands (shift, width); each set is one way for near fingerprints to meet."""
    shared = 1
    while shared < 4 and members >> (64 // (radius + shared) * shared) > BUCKET_MEMBERS:
        shared += 1
    edges = np.linspace(0, 64, radius + shared + 1).round().astype(int).tolist()
    bands = [(a, b - a) for a, b in zip(edges, edges[1:])]
    return [list(chosen) for chosen in combinations(bands, shared)]


def fingerprint_links(distinct: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) between distinct fingerprints whose components are those of the full radius graph."""
    keys = [
        F.struct(F.lit(i).alias("way"), *[
            F.shiftrightunsigned("fingerprint", shift).bitwiseAND(F.lit((1 << width) - 1)).alias(f"band{k}")
            for k, (shift, width) in enumerate(bands)
        ])
        for i, bands in enumerate(_band_keys(distinct.count(), radius))
    ]
    rows = distinct.select("fingerprint", F.explode(F.array(*[F.xxhash64(k) for k in keys])).alias("bucket"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_bucket, held = None, []

        def close() -> Iterator[pa.RecordBatch]:
            values = np.concatenate(held) if held else np.zeros(0, np.uint64)
            if len(values) > 1:
                a, b = bucket_links(values, radius)
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            buckets = batch.column(1).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(buckets[1:] != buckets[:-1]) + 1).tolist(), len(buckets)]
            for lo, hi in zip(cuts, cuts[1:]):
                if buckets[lo] != open_bucket:
                    yield from close()
                    open_bucket, held = buckets[lo], []
                held.append(values[lo:hi])
        yield from close()

    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame,
    shingle: int = SHINGLE_WORDS,
    radius: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    component_id is the smallest doc_id reachable over links between fingerprints that differ in
    at most `radius` bits. Texts without words have fingerprint zero and link like any other.
    Null ids never name a component that holds another id.
    """
    marked = written(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = component_roots(fingerprint_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    members = distinct.join(roots, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    named = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (
        marked.join(members.join(named, "root").select("fingerprint", "component_id"), "fingerprint")
        .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """The documents with the smallest doc_id of their component. Null ids stay."""
    dropped = near_duplicates(docs, shingle, radius).where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of near copies."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
