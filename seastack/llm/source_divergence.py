"""How far the sources of a corpus differ in the words they use.

Text is factored into the chunks between white space. Chunks are counted document by document and
every distinct chunk is cut into terms only once; its terms are then joined back to the counts. Each
language keeps the terms that enough of its documents hold. Each source of a language then gets a
smoothed share per kept term, in billionths, and two shares p and q differ by (p - q)^2 / (p + q).
All numbers are integers, so the result doesn't depend on the order of the work.

Null texts, languages and sources count as empty strings. Each row is a document of its own, also
where rows repeat. Sources without kept terms, and languages without any, are reported like others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seastack.llm.blocks import text_blocks
from seastack.llm.tables import sent_if_small, written
from seastack.tables import read_table

#: Letters and everything beyond ASCII; no term holds white space, so none spans two chunks.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
#: Terms whose shares are compared at once.
BLOCK_TERMS = 4096
#: Bytes of text whose chunks are counted together before they leave the task.
BLOCK_BYTES = 1 << 25

CHUNKS = "lang string, chunk string, holders bigint, uses map<int,bigint>, documents array<bigint>"


def _block_counts(lang: str, groups: np.ndarray, texts: pa.Array, numbers: np.ndarray, least: int) -> Iterator[pa.RecordBatch]:
    """Chunk counts of one block of documents in one language, given their source groups and numbers."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = words.flatten().dictionary_encode()
    names, group = np.unique(groups, return_inverse=True)
    total = len(encoded.dictionary)
    codes, ends = encoded.indices.to_numpy(), words.offsets.to_numpy()
    found = [np.unique(codes[a:b], return_counts=True) for a, b in zip(ends[:-1], ends[1:])]
    sizes = [len(chunks) for chunks, _ in found]
    use = np.concatenate([chunks for chunks, _ in found]).astype(np.int64) * len(names) + np.repeat(group, sizes)
    order = np.argsort(use, kind="stable")
    use, times = use[order], np.concatenate([times for _, times in found])[order]
    documents = np.repeat(numbers, sizes)[order]
    first = np.flatnonzero(np.diff(use, prepend=-1))
    chunk = use // len(names)
    holders = np.bincount(chunk, minlength=total)
    rare = holders < least
    uses = _offsets(np.bincount(chunk[first], minlength=total))
    table = pa.RecordBatch.from_arrays(
        [
            pa.DictionaryArray.from_arrays(pa.array(np.zeros(total, np.int32)), pa.array([lang], pa.string())).cast(pa.string()),
            encoded.dictionary,
            pa.array(holders),
            pa.MapArray.from_arrays(uses, pa.array(names[use[first] % len(names)]), pa.array(np.add.reduceat(times, first))),
            pa.ListArray.from_arrays(_offsets(np.where(rare, holders, 0)), pa.array(documents[rare[chunk]])),
        ],
        ["lang", "chunk", "holders", "uses", "documents"],
    )
    for start in range(0, total, 1 << 16):
        yield table.slice(start, 1 << 16)


def _offsets(sizes: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32))


def chunk_counts(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Rows (lang, chunk, holders, uses, documents), one per block of documents, language and chunk.

    `docs` has columns lang, group and text. `holders` is the number of the block's documents with
    the chunk in any case, `uses` its occurrences in each source group. `documents` names the
    holders if they are fewer than `min_documents`.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for rows, _, _ in text_blocks(batches, size=BLOCK_BYTES):
            numbers = np.arange(row, row + len(rows))
            row += len(rows)
            lang, group, text = rows.columns
            for one in lang.unique():
                own = pc.equal(lang, one)
                groups, chosen = group.filter(own).to_numpy(), own.to_numpy(zero_copy_only=False)
                yield from _block_counts(one.as_py(), groups, text.filter(own), numbers[chosen], min_documents)

    return docs.select("lang", "group", "text").mapInArrow(count, CHUNKS)


def term_counts(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(lang, group, term, n): occurrences of the terms that enough documents of the language hold."""
    counted = written(chunk_counts(docs, min_documents), "chunks")
    # one shuffle serves both groupings
    per_lang = counted.select("lang", "chunk", "holders").repartition("chunk").groupBy("lang", "chunk").agg(F.sum("holders").alias("holders"))
    terms = written(
        per_lang.groupBy("chunk").agg(F.collect_list(F.struct("lang", "holders")).alias("langs"))
        .select("chunk", "langs", F.explode(F.regexp_extract_all("chunk", F.lit(TERM), F.lit(0))).alias("term"))
        .select("chunk", "term", F.inline("langs")),
        "chunk-terms",
    )
    # the holders of a term are at least those of its commonest chunk, and at most those of all its chunks
    bounds = written(
        terms.groupBy("lang", "term").agg(F.max("holders").alias("least"), F.sum("holders").alias("most"))
        .where(F.col("most") >= min_documents),
        "term-bounds",
    )
    chunks = written(terms.join(bounds, ["lang", "term"]).select("lang", "chunk", "term", "least"), "likely-chunks")
    unsure = written(chunks.where(F.col("least") < min_documents).drop("least"), "unsure-chunks")
    too_few = (
        counted.select("lang", "chunk", "documents").join(sent_if_small(unsure), ["lang", "chunk"])
        .select("lang", "term", F.explode("documents").alias("document"))
        .groupBy("lang", "term").agg(F.countDistinct("document").alias("holders"))
        .where(F.col("holders") < min_documents)
    )
    kept = written(chunks.join(too_few, ["lang", "term"], "left_anti").select("lang", "chunk", "term"), "kept-chunks")
    return (
        counted.select("lang", "chunk", "uses").join(sent_if_small(kept), ["lang", "chunk"])
        .select("lang", "term", F.explode("uses").alias("group", "n"))
        .groupBy("lang", "group", "term").agg(F.sum("n").alias("n"))
    )


def _share(count: str, total: str, kept: str):
    """Smoothed share of a term in billionths, exact for counts beyond 64-bit products."""
    return F.expr(f"1 + ({SCALE}BD * ({count} + 2)) div cast({total} + 2 * {kept} as decimal(20, 0))")


def _pair_sums(shares: DataFrame) -> DataFrame:
    """(lang, a, b, value) for sources a < b, by position: their shares' differences summed over all terms."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in set(langs):
                rows = batch.column(1).filter(pa.array(langs == lang))
                for first in range(0, len(rows), BLOCK_TERMS):
                    part = rows.slice(first, BLOCK_TERMS)
                    p = part.flatten().to_numpy().reshape(len(part), -1)
                    total = sums.setdefault(lang, np.zeros((p.shape[1], p.shape[1]), np.int64))
                    for a in range(p.shape[1] - 1):
                        one, others = p[:, a : a + 1], p[:, a + 1 :]
                        total[a, a + 1 :] += ((one - others) ** 2 // (one + others)).sum(axis=0)
        for lang, total in sums.items():
            a, b = np.triu_indices(len(total), 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(a), pa.string()), pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(total[a, b])],
                ["lang", "a", "b", "value"],
            )

    parts = shares.mapInArrow(compare, "lang string, a int, b int, value bigint")
    return parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Part `pair` ranks the other sources of the language by how far they differ. Part `term` ranks
    the terms that the source uses more than its language does, `top_terms` of them.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    numbered = written(
        docs.select("lang", "source").distinct()
        .withColumn("group", F.row_number().over(Window.orderBy("lang", "source"))),
        "sources",
    )
    counts = written(
        term_counts(docs.join(numbered, ["lang", "source"]), min_documents)
        .join(numbered, ["lang", "group"]).select("lang", "source", "term", "n"),
        "terms",
    )
    kept = counts.groupBy("lang").agg(F.countDistinct("term").alias("kept"), F.sum("n").alias("lang_total"))
    groups = (
        numbered.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"))
    )
    # one row a language; the result itself has a row for every two sources in it
    langs = written(
        groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources"))
        .join(kept, "lang", "left"),
        "languages",
    )

    terms = counts.groupBy("lang", "term").agg(
        F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("uses")
    )
    shares = terms.join(langs, "lang").selectExpr(
        "lang",
        f"transform(sources, s -> 1 + ({SCALE}BD * (coalesce(uses[s.source], 0) + 2))"
        " div cast(s.total + 2 * kept as decimal(20, 0))) as shares",
    )
    sums = _pair_sums(shares)
    both = sums.union(sums.select("lang", "b", "a", "value"))
    pairs = (
        langs.select("lang", F.col("sources.source").alias("names"), F.posexplode("sources.source").alias("a", "source"))
        .select("lang", "source", "a", F.posexplode("names").alias("b", "item")).where("a <> b")
        .join(both, ["lang", "a", "b"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )

    used = (
        counts.join(groups, ["lang", "source"]).join(kept, "lang")
        .join(counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n")), ["lang", "term"])
        .select("lang", "source", "term", _share("n", "total", "kept").alias("p"), _share("lang_n", "lang_total", "kept").alias("q"))
        .where("p > q")
        .selectExpr("lang", "source", "'term' as part", "term as item", "((p - q) * (p - q)) div (p + q) as value")
    )
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = used.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).union(ranked)


def corpus_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of the documents differ, and by which terms."""
    return source_divergence(read_table(spark, data_dir, "documents"))
