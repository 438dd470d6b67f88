"""Exact deduplication with a sharded cuckoo-filter index of live text digests.

The index is a DataFrame with one row per shard. A shard holds a cuckoo filter (short
fingerprints in two candidate buckets) and the full digests stored under those buckets. A
filter miss proves that a digest is new; a hit is checked against the stored digests of the
bucket pair, so false positives never merge different texts. When an insertion finds no free
slot, the filter is rebuilt at twice the size from the stored digests.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastack.tables import read_table

SLOTS = 4
MAX_KICKS = 200
#: Digests per shard that bound a task's memory (about 100 bytes each).
SHARD_DIGESTS = 200_000
#: A digest reaches its shard as at most this many partial rows, however many copies it has.
PARTIAL_ROWS = 16

INDEX_SCHEMA = "shard int, slots binary, digests array<binary>, keep_ids array<bigint>, copies array<bigint>"


class CuckooIndex:
    """One shard: a cuckoo filter over live digests and the digests stored by bucket pair."""

    def __init__(self, capacity: int = 64, slots: bytes | None = None, entries: Iterable[tuple] = ()):
        self.buckets = 1 << max(4, math.ceil(math.log2(max(1, capacity) / SLOTS / 0.8)))
        if slots is not None:
            self.buckets = len(slots) // (2 * SLOTS)
        self.table = [0] * (self.buckets * SLOTS) if slots is None else np.frombuffer(slots, np.uint16).tolist()
        self.stored: dict[tuple[int, int], list[list]] = {}
        for entry in entries:
            fingerprint, one, two = self._places(entry[0])
            self.stored.setdefault((fingerprint, min(one, two)), []).append(list(entry))
            if slots is None:
                self._place(fingerprint, one, two)

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        fingerprint = int.from_bytes(digest[8:10], "little") or 1
        one = int.from_bytes(digest[10:18], "little") & (self.buckets - 1)
        return fingerprint, one, self._other(one, fingerprint)

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ (fingerprint * 0x5BD1E995)) & (self.buckets - 1)

    def _put(self, bucket: int, fingerprint: int) -> bool:
        for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
            if not self.table[slot]:
                self.table[slot] = fingerprint
                return True
        return False

    def _place(self, fingerprint: int, one: int, two: int) -> None:
        if self._put(one, fingerprint) or self._put(two, fingerprint):
            return
        bucket = two
        for kick in range(MAX_KICKS):
            slot = bucket * SLOTS + kick % SLOTS
            fingerprint, self.table[slot] = self.table[slot], fingerprint
            bucket = self._other(bucket, fingerprint)
            if self._put(bucket, fingerprint):
                return
        self._resize()

    def _resize(self) -> None:
        entries = [entry for group in self.stored.values() for entry in group]
        self.__init__(capacity=2 * self.buckets * SLOTS, entries=entries)

    def _find(self, digest: bytes) -> tuple[list | None, tuple[int, int, int]]:
        places = fingerprint, one, two = self._places(digest)
        in_filter = (
            fingerprint in self.table[one * SLOTS : one * SLOTS + SLOTS]
            or fingerprint in self.table[two * SLOTS : two * SLOTS + SLOTS]
        )
        if in_filter:
            for entry in self.stored.get((fingerprint, min(one, two)), ()):
                if entry[0] == digest:
                    return entry, places
        return None, places

    def insert(self, digest: bytes, keep_id: int | None, copies: int = 1) -> bool:
        """Add copies of a digest; True if it was not live before. The largest id is kept."""
        entry, (fingerprint, one, two) = self._find(digest)
        if entry is not None:
            entry[2] += copies
            if entry[1] is None or (keep_id is not None and keep_id > entry[1]):
                entry[1] = keep_id
            return False
        self.stored.setdefault((fingerprint, min(one, two)), []).append([digest, keep_id, copies])
        self._place(fingerprint, one, two)
        return True

    def delete(self, digest: bytes) -> bool:
        """Remove a live digest with all its copies; False if it is not live."""
        entry, (fingerprint, one, two) = self._find(digest)
        if entry is None:
            return False
        group = self.stored[fingerprint, min(one, two)]
        group.remove(entry)
        if not group:
            del self.stored[fingerprint, min(one, two)]
        for bucket in (one, two):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self.table[slot] == fingerprint:
                    self.table[slot] = 0
                    return True
        raise AssertionError("a stored digest has no fingerprint in the filter")

    def __contains__(self, digest: bytes) -> bool:
        return self._find(digest)[0] is not None

    def entries(self) -> list[list]:
        return [entry for group in self.stored.values() for entry in group]

    def slots(self) -> bytes:
        return np.array(self.table, np.uint16).tobytes()


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, digest): the SHA-256 of each whole text in UTF-8; null counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest"))


def _changes(rows: DataFrame, shards: int, deleted: bool) -> DataFrame:
    """Pre-aggregated changes. Copies merge before the shuffle, into PARTIAL_ROWS rows at most."""
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTIAL_ROWS)).alias("part")
    return (
        rows.groupBy("digest", part)
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies"))
        .select(
            F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int").alias("shard"),
            "digest", "keep_id", "copies", F.lit(deleted).alias("deleted"),
        )
    )


def _update_shard(key: tuple, index: pa.Table, changes: pa.Table) -> pa.Table:
    state = None
    for row in index.to_pylist():
        state = CuckooIndex(slots=row["slots"], entries=zip(row["digests"], row["keep_ids"], row["copies"]))
    state = state or CuckooIndex(capacity=changes.num_rows)
    for batch in changes.to_batches(max_chunksize=10_000):
        digests, ids, copies, deleted = (batch.column(c).to_pylist() for c in ("digest", "keep_id", "copies", "deleted"))
        for digest, keep_id, n, gone in zip(digests, ids, copies, deleted):
            if gone:
                state.delete(digest)
            else:
                state.insert(digest, keep_id, n)
    entries = state.entries()
    return pa.table(
        {
            "shard": pa.array([key[0].as_py()], pa.int32()),
            "slots": pa.array([state.slots()], pa.binary()),
            "digests": pa.array([[e[0] for e in entries]], pa.list_(pa.binary())),
            "keep_ids": pa.array([[e[1] for e in entries]], pa.list_(pa.int64())),
            "copies": pa.array([[e[2] for e in entries]], pa.list_(pa.int64())),
        }
    )


def update_index(index: DataFrame, changes: DataFrame, shards: int, deleted: bool = False) -> DataFrame:
    """The index after inserting (or deleting) the digests of `changes` (doc_id, digest).

    `shards` must be the number that the index was built with. Deleting a digest removes it
    with all its copies; deleting one that is not live changes nothing.
    """
    return (
        index.groupBy("shard")
        .cogroup(_changes(changes, shards, deleted).groupBy("shard"))
        .applyInArrow(_update_shard, INDEX_SCHEMA)
    )


def build_index(digests: DataFrame, shards: int | None = None) -> DataFrame:
    """A new index over (doc_id, digest) rows. Shards follow the number of rows."""
    shards = shards or max(1, math.ceil(digests.count() / SHARD_DIGESTS))
    empty = digests.sparkSession.createDataFrame([], INDEX_SCHEMA)
    return update_index(empty, digests, shards)


def live_digests(index: DataFrame) -> DataFrame:
    """(digest, keep_id, copies): one row per distinct live text."""
    return index.select(F.inline(F.arrays_zip("digests", "keep_ids", "copies"))).toDF("digest", "keep_id", "copies")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents with identical texts; of each group the row with the largest id stays.

    Returns one row per document: doc_id, keep_id, group_size, kept, text_sha256. Null texts
    equal the empty text. A null id never wins over another id; rows that repeat the winning id
    are all marked as kept. An empty table gives an empty result.
    """
    digests = text_digests(docs, id_col, text_col)
    live = live_digests(build_index(digests))
    return digests.join(live, "digest").select(
        "doc_id",
        "keep_id",
        F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that exact_duplicates keeps, with their own columns. Null ids stay."""
    dropped = exact_duplicates(docs, id_col, text_col).where(~F.col("kept") & F.col("doc_id").isNotNull())
    return docs.join(dropped.select(F.col("doc_id").alias(id_col)), id_col, "left_anti").select(*docs.columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
