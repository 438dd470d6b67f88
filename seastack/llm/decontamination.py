"""Find benchmark items inside documents, with a bounded number of character edits.

A region that holds an item of m characters with at most e edits shares at least
m - q + 1 - e * q character q-grams with it, all on nearby diagonals (document position minus
item position). Shared q-grams are counted in overlapping diagonal bands; bands that reach the
bound are retained and verified by banded alignment. Short items are allowed no edits and must stand
on their own: as whole words, or as a whole line if they are very short.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastack.llm.blocks import mix
from seastack.tables import read_table

QGRAM = 8
#: Edits allowed per character of an item; it must stay below 1 / QGRAM for the bound to filter.
EDIT_RATE = 0.08
#: Items shorter than this many characters are found without edits only, between word borders.
EDITED_FROM = 40
#: Items shorter than this must fill a whole line, unless their script writes words without spaces.
#: Items of fewer than QGRAM characters prove no leak.
WORDS_FROM = 16
#: Thai, Lao, Khmer, kana and Chinese characters.
UNSPACED = re.compile("[\u0e00-\u0eff\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")
#: Characters of benchmark text that are broadcast at once; a larger benchmark takes more passes.
BLOCK_CHARS = 2_000_000
#: Characters of documents that are scanned at once.
SCAN_CHARS = 1 << 18


def normalise(text: str) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join(text.lower().split())


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


def _qgrams(codes: np.ndarray) -> np.ndarray:
    """Identifier of the QGRAM characters from each position on."""
    width = 1
    while width < QGRAM:
        codes = mix(codes[:-width], codes[width:])
        width *= 2
    return codes


class ItemIndex:
    """The q-grams of one block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]]):
        items = [(i, t) for i, t in ((i, normalise(t or "")) for i, t in items) if len(t) >= QGRAM]
        self.ids = [i for i, _ in items]
        self.texts = [t for _, t in items]
        self.codes = [_codes(t) for _, t in items]
        self.edits = np.array([int(len(c) * EDIT_RATE) if len(c) >= EDITED_FROM else 0 for c in self.codes], np.int64)
        lengths = np.array([len(c) for c in self.codes], np.int64)
        self.bound = lengths - QGRAM + 1 - self.edits * QGRAM
        self.band = self.edits + 1
        self.reach = int((lengths + 4 * self.band).max(initial=0))
        self.longest = int(lengths.max(initial=0))
        grams = [_qgrams(c) for c in self.codes]
        keys = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.position = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, np.int64)])[order].astype(np.int64)
        self.keys, self.first, self.count = np.unique(keys, return_index=True, return_counts=True)
        self.seen = np.zeros(1 << 22, bool)
        self.seen[keys >> np.uint64(42)] = True

    def regions(self, codes: np.ndarray) -> np.ndarray:
        """(item, first diagonal of the band) rows whose shared q-grams reach the item's bound."""
        if len(codes) < QGRAM or not len(self.keys):
            return np.zeros((0, 2), np.int64)
        grams = _qgrams(codes)
        at = np.flatnonzero(self.seen[grams >> np.uint64(42)])
        slot = np.minimum(np.searchsorted(self.keys, grams[at]), len(self.keys) - 1)
        real = self.keys[slot] == grams[at]
        at, slot = at[real], slot[real]
        times = self.count[slot]
        hit = np.repeat(self.first[slot] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item = self.item[hit]
        band = (np.repeat(at, times) - self.position[hit]) // self.band[item]
        span = len(codes) + self.longest + 1
        # every hit counts for its own stripe; a band is two neighbouring stripes
        stripes, counts = np.unique(item * (2 * span) + band + span, return_counts=True)
        follows = np.zeros(len(counts), np.int64)
        if len(stripes):
            follows[:-1] = np.where(np.diff(stripes) == 1, counts[1:], 0)
        before = np.zeros(len(counts), np.int64)
        if len(stripes):
            before[1:] = np.where(np.diff(stripes) == 1, counts[:-1], 0)
        owner = stripes // (2 * span)
        kept = counts + np.maximum(follows, before) >= self.bound[owner]
        stripes, owner = stripes[kept], owner[kept]
        # an alignment also covers the next stripe, so every second one of a run is enough
        run = np.cumsum(np.diff(stripes, prepend=-2) != 1)
        place = np.arange(len(run))
        kept = (place - np.searchsorted(run, run)) % 2 == 0
        return np.stack([owner[kept], (stripes[kept] % (2 * span) - span) * self.band[owner[kept]]], axis=1)

    def align(self, item: int, codes: np.ndarray, diagonal: int) -> tuple[int, int]:
        """(edits, end) of the best place of the item near a band of diagonals in `codes`."""
        band, edits = int(self.band[item]), int(self.edits[item])
        low = max(0, diagonal - 2 * band)
        wanted = self.codes[item]
        region = codes[low : max(0, diagonal) + 3 * band + len(wanted) + edits]
        return banded_distance(wanted, region, 5 * band + edits, edits) if len(region) else (len(wanted), 0)


def banded_distance(wanted: np.ndarray, region: np.ndarray, width: int, limit: int) -> tuple[int, int]:
    """Fewest edits that turn `wanted` into a part of `region`, and where that part ends.

    Row i only looks at region positions i - width to i + width. The cheapest cell of a row never
    falls, so once it exceeds `limit` the rest is left out and a number above `limit` is returned.
    """
    far = len(wanted) + len(region) + 1
    size = 2 * width + 2
    steps = np.arange(size)
    padded = np.full(len(region) + len(wanted) + 2 * size, np.uint64(0xFFFFFFFF))
    padded[width + 1 : width + 1 + len(region)] = region
    # row[k] is the cost with i characters of the item used, ending before region[i - width + k]
    ends = steps - width
    row = np.where((ends >= 0) & (ends <= len(region)), 0, far)
    for i, char in enumerate(wanted, 1):
        ends = i - width + steps
        inside = (ends >= 0) & (ends <= len(region))
        cost = row + (padded[i : i + size] != char)
        cost[:-1] = np.minimum(cost[:-1], row[1:] + 1)
        row = np.where(inside, cost, far)
        row = np.where(inside, np.minimum.accumulate(row - steps) + steps, far)
        if i % 16 == 0 and (least := int(row.min())) > limit:
            return least, 0
    best = int(row.argmin())
    return int(row[best]), len(wanted) - width + best


def stands_alone(text: str, at: int, end: int) -> bool:
    """Whether no word runs on across either end of text[at:end]."""
    return not any(
        0 < cut < len(text) and text[cut - 1].isalnum() and text[cut].isalnum() and not UNSPACED.search(text[cut - 1 : cut + 1])
        for cut in (at, end)
    )


def find_short(item: str, text: str, lines: set[str]) -> int:
    """Where a short item first ends in the normalised text, or -1."""
    if len(item) < WORDS_FROM and not UNSPACED.search(item) and item not in lines:
        return -1
    at = text.find(item)
    while at >= 0 and not stands_alone(text, at, at + len(item)):
        at = text.find(item, at + 1)
    return at + len(item) if at >= 0 else -1


def find_items(text: str, index: ItemIndex) -> list[tuple[int, int, int]]:
    """(item_id, end position in the normalised text, edits) for each item that a text holds."""
    lines = None
    whole, text = text, normalise(text)
    codes = _codes(text)
    best: dict[int, tuple[int, int]] = {}
    short: dict[int, int] = {}
    for first in range(0, max(1, len(codes)), SCAN_CHARS):
        part = codes[first : first + SCAN_CHARS + index.reach]
        for item, diagonal in index.regions(part).tolist():
            if len(index.codes[item]) < EDITED_FROM:
                if item not in short:
                    lines = {normalise(line) for line in whole.splitlines()} if lines is None else lines
                    short[item] = find_short(index.texts[item], text, lines)
                continue
            if item not in best and (place := text.find(index.texts[item])) >= 0:
                best[item] = (0, place + len(index.texts[item]))  # needs no alignment
            if best.get(item, (1, 0))[0] == 0:
                continue
            edits, end = index.align(item, part, diagonal)
            if edits <= index.edits[item]:
                best[item] = min(best.get(item, (edits, first + end)), (edits, first + end))
    best.update({item: (0, end) for item, end in short.items() if end >= 0})
    return [(index.ids[i], end, edits) for i, (edits, end) in sorted(best.items())]


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, item_id, ends_at, edits): every benchmark item found in every document.

    The benchmark is the query set: it goes to the tasks in blocks of BLOCK_CHARS characters,
    each against all documents. Items of fewer than QGRAM characters, null texts and empty tables
    match nothing; repeated rows match each.
    """
    session = docs.sparkSession
    items = benchmark.where("text is not null").select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(total / BLOCK_CHARS)
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = "doc_id bigint, item_id bigint, ends_at bigint, edits int"
    found = session.createDataFrame([], schema)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        shared = session.sparkContext.broadcast([tuple(r) for r in part.collect()])

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(shared.value)
            for batch in batches:
                ids, texts = batch.column(0).to_pylist(), batch.column(1)
                out = [(i, *hit) for i, text in zip(ids, texts) for hit in find_items(text.as_py(), index)]
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.int32()))],
                        ["doc_id", "item_id", "ends_at", "edits"],
                    )

        found = found.union(rows.mapInArrow(scan, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns. Null ids stay."""
    return docs.join(benchmark_matches(docs, benchmark).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in the documents."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
