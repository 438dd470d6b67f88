"""From raw documents to token ids: the stages of the training corpus, in order.

Each stage takes (spark, docs, data_dir), works on every document that the one before it kept and
returns a table, which is written and read again before the next stage. All but the last return
the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seastack.llm.bpe import decode_texts, encode_texts
from seastack.llm.decontamination import drop_contaminated
from seastack.llm.exact_dedup import drop_exact_duplicates
from seastack.llm.quality import drop_low_quality
from seastack.llm.simhash import drop_near_duplicates
from seastack.llm.tables import written
from seastack.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that read like good ones, given their text and their site."""
    return drop_low_quality(docs, read_table(spark, data_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each set of identical texts."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document that is left, and the text they decode to."""
    return decode_texts(encode_texts(docs))


STAGES = [
    ("quality", keep_good),
    ("exact copies", keep_one_copy),
    ("near copies", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents`."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
