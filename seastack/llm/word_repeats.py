"""Remove runs of words that occur more than once in a corpus, behind a count-min prefilter.

A first pass counts windows in sketches of fixed size, one for each part of the table, which are
merged by adding their counters. The merged counters never underestimate, so a second pass groups
exactly the windows that they estimate as repeated, and loses none. See `repeats` for how
neighbouring windows are counted and grouped together.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastack.llm.repeats import Repeats, cut_texts, keyed_texts, merged_spans, repeated_spans, word_tokens
from seastack.tables import read_table

WORDS = 35


def without_repeated_words(
    docs: DataFrame, words: int = WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of every document; `kept` joins the kept words by spaces.

    ASCII white space separates words. A word goes if a window of `words` words covers it whose
    sequence also starts anywhere else in the corpus, the same document included. All copies go,
    judged on the input. Null texts have no words, and repeated rows are copies of each other.
    """
    kind = Repeats(word_tokens, words, spacing=max(1, words // 3), depth=2)
    keyed = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    spans = repeated_spans(keyed_texts(keyed), kind)

    def cut(block: pa.RecordBatch) -> pa.RecordBatch:
        kept, sizes, removed = [], [], []
        for text, runs in zip(block.column(1).cast(pa.binary()).to_pylist(), merged_spans(block.column(2))):
            parts = text.split()
            sizes.append(len(parts))
            for first, stop in reversed(runs):
                del parts[first:stop]
            removed.append(sizes[-1] - len(parts))
            kept.append(b" ".join(parts))
        return pa.RecordBatch.from_arrays(
            [block.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept"],
        )

    text = F.coalesce("text", F.lit(""))
    rows = keyed.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("row_key"))
    return cut_texts(rows, spans, cut, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def document_word_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated runs of words."""
    return without_repeated_words(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
