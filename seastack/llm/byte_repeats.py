"""Remove byte strings that occur more than once in a corpus.

No suffix array is built and no buckets of suffixes are refined: only equality of `length` bytes
matters here, not the order of suffixes, and sorting would shuffle a row for every byte. Instead
strings are taken together by anchors, those whose core of bytes occurs once are ruled out by a
table of counters, and the rest are grouped by hashes. See `repeats` for why no repeat is lost.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastack.llm.repeats import Repeats, byte_tokens, cut_texts, keyed_texts, merged_spans, repeated_spans
from seastack.tables import read_table

LENGTH = 400


def without_repeated_bytes(
    docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, n_bytes, n_spans, kept) of every document; `kept` holds its remaining UTF-8 bytes.

    A byte goes if a string of `length` bytes covers it that also starts anywhere else in the
    corpus, the same document included. All copies go, judged on the input. Null texts count as
    empty, and repeated rows are copies of each other. `length` must be 16 at least.
    """
    kind = Repeats(byte_tokens, length, spacing=max(1, length // 3), depth=2)
    keyed = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    spans = repeated_spans(keyed_texts(keyed), kind)

    def cut(block: pa.RecordBatch) -> pa.RecordBatch:
        kept, sizes, counts = [], [], []
        for data, runs in zip(block.column(1).cast(pa.binary()).to_pylist(), merged_spans(block.column(2))):
            edges = [0, *(edge for run in runs for edge in run), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            sizes.append(len(data))
            counts.append(len(runs))
        return pa.RecordBatch.from_arrays(
            [block.column(0), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_spans", "kept"],
        )

    text = F.coalesce("text", F.lit(""))
    rows = keyed.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("row_key"))
    return cut_texts(rows, spans, cut, "doc_id bigint, n_bytes bigint, n_spans bigint, kept binary")


def document_byte_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated byte strings."""
    return without_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("bigint").alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
