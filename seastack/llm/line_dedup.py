"""Delete runs of lines that an earlier place in the corpus already has, by winnowing.

In every `run` consecutive lines the smallest line hash is selected as a fingerprint, so any run
that occurs twice shares one. Places whose fingerprint occurs elsewhere are joined and extended
over the lines before and after it; of equal runs the first in document order stays and the later
ones are deleted. A long line, and a whole document with fewer lines than a run, is a run of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastack.llm.tables import written
from seastack.tables import read_table

RUN_LINES = 3
#: A line with this many words is a run of its own, and so is one with as many bytes as such a line
#: usually has, since not every script puts spaces between words.
LONG_LINE_WORDS = 50
LONG_LINE_BYTES = 300


def selected_places(lines: list[int], run: int) -> Iterator[tuple[int, int, list[int]]]:
    """(fingerprint, first run it stands for, lines of all these runs) for each selected place.

    Of equal hashes in a run the last is selected.
    """
    place, first = -1, 0
    for start in range(len(lines) - run + 1):
        if place < start:
            chosen = min(range(start, start + run), key=lambda i: (lines[i], -i))
        else:
            chosen = start + run - 1 if lines[start + run - 1] <= lines[place] else place
        if chosen != place:
            if place >= 0:
                yield lines[place], first, lines[first : start + run - 1]
            place, first = chosen, start
    if place >= 0:
        yield lines[place], first, lines[first:]


def is_long(line: bytes) -> bool:
    return len(line) >= LONG_LINE_BYTES or len(line) >= 2 * LONG_LINE_WORDS - 1 and len(line.split()) >= LONG_LINE_WORDS


def all_places(lines: list[int], long: list[int], run: int) -> Iterator[tuple[int, int, int, list[int]]]:
    """(fingerprint, first run, lines in a run, lines of all runs) of every place; `long` numbers the long lines."""
    if 0 < len(lines) < run:
        yield min(lines), 0, len(lines), lines
    for fingerprint, first, part in selected_places(lines, run):
        yield fingerprint, first, run, part
    if run > 1 and len(lines) > 1:
        for i in long:
            yield lines[i], i, 1, [lines[i]]


def _filled_lines(text: bytes) -> tuple[list[bytes], list[int]]:
    """All lines, and the numbers of those that are not blank."""
    lines = text.split(b"\n")
    return lines, [i for i, line in enumerate(lines) if line.strip()]


def without_repeated_lines(
    docs: DataFrame, run: int = RUN_LINES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, n_lines, n_removed, kept) of every document; blank lines do not count and stay.

    A line goes if `run` consecutive lines around it, without white space at their ends, occur
    earlier: in a document with a smaller id, or further up in the same one. A long line goes if it
    occurs earlier itself, and a document of fewer than `run` lines if an earlier one has just the
    same lines. Null ids come first.
    Null texts count as empty. Rows alike in id and text stand at the same place, so neither is
    later than the other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), text.alias("text"))
    rows = rows.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")

    def winnow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in batches:
            out = []
            for key, doc, value in zip(*(batch.column(i).to_pylist() for i in (0, 1)), batch.column(2).cast(pa.binary())):
                lines, filled = _filled_lines(value.as_py())
                filled = [lines[i].strip() for i in filled]
                hashes = [digest(line) - (1 << 63) for line in filled]
                long = [i for i, line in enumerate(filled) if is_long(line)]
                out += [(key, doc, *place) for place in all_places(hashes, long, run)]
            if out:
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64()))
                columns = [pa.array(c, t) for c, t in zip(zip(*out), kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["row_key", "doc_id", "fingerprint", "first", "width", "lines"])

    schema = "row_key bigint, doc_id bigint, fingerprint bigint, first int, width int, lines array<bigint>"
    places = written(rows.mapInArrow(winnow, schema), "places")
    shared = places.groupBy("fingerprint", "width").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    step = F.posexplode(F.sequence(F.lit(1), F.size("lines") - F.col("width") + 1)).alias("step", "from")
    runs = (
        places.join(shared, ["fingerprint", "width"], "left_semi")
        .select("row_key", "doc_id", "first", "width", "lines", step)
        .select(
            "row_key",
            F.struct("doc_id", (F.col("first") + F.col("step")).alias("line")).alias("place"),
            "width",
            F.xxhash64(F.slice("lines", F.col("from"), F.col("width"))).alias("run"),
        )
    )
    earliest = runs.groupBy("run").agg(F.min("place").alias("earliest"), F.count("*").alias("n")).where("n > 1")
    later = runs.join(earliest.select("run", "earliest"), "run").where("place > earliest")
    removed = later.groupBy("row_key").agg(F.collect_set(F.struct("place.line", "width")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, gone, kept = [], [], []
            for value, repeats in zip(batch.column(1).cast(pa.binary()), batch.column(2).to_pylist()):
                lines, filled = _filled_lines(value.as_py())
                drop = {filled[i] for r in repeats or () for i in range(r["line"], r["line"] + r["width"])}
                counts.append(len(filled))
                gone.append(len(drop))
                kept.append(b"\n".join(line for i, line in enumerate(lines) if i not in drop))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_lines", "n_removed", "kept"],
            )

    return rows.join(removed, "row_key", "left").select("doc_id", "text", "runs").mapInArrow(
        cut, "doc_id bigint, n_lines bigint, n_removed bigint, kept string"
    )


def document_line_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the runs of lines that stand earlier in the corpus."""
    return without_repeated_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
