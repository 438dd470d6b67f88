"""The best documents for every search item, by an exact dual-tree search.

A document scores by the terms it shares with an item: rare terms weigh more, repeats count ever
less, and long documents count less. An item is a vector of term weights, a document a vector of term
impacts, and the score their product. Both sides form hierarchies whose nodes hold the largest
coordinate below them, so the product of two nodes bounds every score below both. A pair of nodes is
left out when its bound is under the weakest kth score of the items below: nothing there can enter
a result. All weights and impacts are integers, and so are the scores.

Null texts hold no terms. Repeated documents rank each on their own, repeated items count once. Documents without an id rank
behind others with the same score. Items without terms, and empty tables, find nothing.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seastack.llm.tables import written
from seastack.tables import read_table

BEST = 20
#: Children of a node, in both hierarchies.
FAN_OUT = 8
#: Characters of item text that are broadcast at once; more items take more passes.
BLOCK_CHARS = 100_000
#: Cells of the impact matrix that is searched at once.
BLOCK_CELLS = 1 << 22

#: Lower case for A-Z, a space for every other ASCII character but digits and a-z; the rest stays.
FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text: runs of ASCII letters, digits and characters beyond ASCII."""
    return (text or "").encode().translate(FOLD).split()


def shared_terms(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, length, terms, times): each document's length, and its terms that the vocabulary numbers."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            lengths, terms, times = [], [], []
            for text in batch.column(1):
                words = terms_of(text.as_py())
                found = Counter(map(known.get, words))
                found.pop(None, None)
                lengths.append(len(words))
                terms.append(list(found))
                times.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))],
                ["doc_id", "length", "terms", "times"],
            )

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, "doc_id bigint, length bigint, terms array<int>, times array<bigint>")


def _levels(leaves: np.ndarray) -> list[np.ndarray]:
    """The hierarchy over the rows, leaves first: a node holds the largest coordinates of its children."""
    levels = [leaves]
    while len(levels[-1]) > FAN_OUT:
        below = levels[-1]
        levels.append(np.maximum.reduceat(below, np.arange(0, len(below), FAN_OUT), axis=0))
    return levels


class Search:
    """Best documents so far of each item; documents are added block by block."""

    def __init__(self, items: np.ndarray, best: int):
        # items that share heavy terms become neighbours
        self.order = np.lexsort((items.argmax(axis=1), items.max(axis=1))) if items.size else np.arange(len(items))
        self.items = _levels(items[self.order].astype(np.float64))
        self.best = best
        self.found: list[list[tuple]] = [[] for _ in items]
        self.weakest = np.ones(len(items))  # scores below this can't enter

    def add(self, ids: list, impacts: np.ndarray) -> None:
        """Search a block of documents, given as a matrix of term impacts."""
        self.ids, self.docs = ids, _levels(impacts)
        self._descend(len(self.items) - 1, np.arange(len(self.items[-1])), len(self.docs) - 1, np.arange(len(self.docs[-1])))

    def _floor(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """Weakest kth score of the items below each node."""
        span = FAN_OUT**level
        return np.array([self.weakest[n * span : (n + 1) * span].min() for n in nodes])

    def _descend(self, item_level: int, items: np.ndarray, doc_level: int, docs: np.ndarray) -> None:
        bounds = self.items[item_level][items] @ self.docs[doc_level][docs].T
        if item_level == 0 and doc_level == 0:
            for i, d in zip(*np.nonzero(bounds >= self.weakest[items, None])):
                self._offer(items[i], docs[d], int(bounds[i, d]))
            return
        # promising documents first: they raise the scores that the others have to reach
        for d in np.argsort(-bounds.max(axis=0), kind="stable"):
            alive = items[bounds[:, d] >= self._floor(item_level, items)]
            if len(alive):
                self._descend(*self._children(self.items, item_level, alive), *self._children(self.docs, doc_level, docs[d : d + 1]))

    @staticmethod
    def _children(levels: list[np.ndarray], level: int, nodes: np.ndarray) -> tuple[int, np.ndarray]:
        if level == 0:
            return 0, nodes
        below = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
        return level - 1, below[below < len(levels[level - 1])]

    def _offer(self, item: int, doc: int, score: int) -> None:
        found, key = self.found[item], self.ids[doc]
        entry = (score, key is not None, -(key or 0))
        if len(found) < self.best:
            heapq.heappush(found, entry)
        elif entry > found[0]:
            heapq.heapreplace(found, entry)
        if len(found) == self.best:
            self.weakest[item] = found[0][0]

    def results(self) -> Iterator[tuple[int, int | None, int]]:
        """(item position, document, score)"""
        for position, found in zip(self.order.tolist(), self.found):
            for score, named, key in found:
                yield position, -key if named else None, score


def impacts(lengths: np.ndarray, terms: pa.ListArray, times: np.ndarray, width: int, documents: int, total: int) -> np.ndarray:
    """Matrix of term impacts, one row a document."""
    damping = np.array([12 * (75 + 25 * n * documents // total) for n in lengths.tolist()], np.int64)
    sizes = np.diff(terms.offsets.to_numpy())
    row = np.repeat(np.arange(len(sizes)), sizes)
    matrix = np.zeros((len(sizes), width))
    matrix[row, terms.flatten().to_numpy()] = 1_000_000_000 * times // (1000 * times + damping[row])
    return matrix


def best_documents(
    docs: DataFrame, items: DataFrame, best: int = BEST, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(item_id, rank, doc_id, score): the `best` highest-scoring documents of every item.

    The items are the query set: they go to the tasks in blocks of BLOCK_CHARS characters, each
    block against all documents.
    """
    session = docs.sparkSession
    items = items.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text")).distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_CHARS))
    schema = "item_id bigint, doc_id bigint, score bigint"
    found = session.createDataFrame([], schema)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found = found.union(_search_block(docs, [(r.item_id, Counter(terms_of(r.text))) for r in part], best, id_col, text_col, schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        .select("item_id", "rank", "doc_id", "score")
    )


def _search_block(docs: DataFrame, items: list, best: int, id_col: str, text_col: str, schema: str) -> DataFrame:
    session = docs.sparkSession
    vocabulary = {term: i for i, term in enumerate(sorted({term for _, terms in items for term in terms}))}
    rows = written(shared_terms(docs, vocabulary, id_col, text_col), "shared-terms")
    documents, total = rows.agg(F.expr("count_if(length > 0)"), F.coalesce(F.sum("length"), F.lit(0))).first()
    if not vocabulary or not total:
        return session.createDataFrame([], schema)
    holders = dict(rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    shared = session.sparkContext.broadcast((items, vocabulary, holders))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, vocabulary, holders = shared.value
        weights = np.array(
            [math.floor(1000 * math.log((2 * documents + 2) / (2 * holders.get(i, 0) + 1))) for i in range(len(vocabulary))]
        )
        vectors = np.zeros((len(items), len(vocabulary)), np.int64)
        for row, (_, terms) in enumerate(items):
            for term, times in terms.items():
                vectors[row, vocabulary[term]] = times * weights[vocabulary[term]]
        state = Search(vectors, best)
        step = max(FAN_OUT, BLOCK_CELLS // len(vocabulary))
        for batch in batches:
            for first in range(0, len(batch), step):
                part = batch.slice(first, step)
                ids, lengths, terms, times = part.columns
                state.add(ids.to_pylist(), impacts(lengths.to_numpy(), terms, times.flatten().to_numpy(), len(vocabulary), documents, total))
        out = [(items[i][0], doc, score) for i, doc, score in state.results()]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["item_id", "doc_id", "score"])

    return rows.select("doc_id", "length", "terms", "times").mapInArrow(search, schema)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best documents for every benchmark item."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
