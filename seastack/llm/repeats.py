"""Find every part of a text that a repeated window of fixed length covers.

A window is a run of `window` tokens (bytes or words) inside one text. It is repeated if the same
tokens start anywhere else, in the same text or another. Comparing all windows would shuffle a row
per token, so windows are taken together by anchors:

1. The anchor of a window is the smallest hash among its first `spacing` positions. Equal windows
   have their anchor at the same place, and neighbouring windows mostly share it.
2. All windows with one anchor hold the same core of tokens. A core that occurs once rules out all
   of its windows.
3. For the others, the whole stretch that an anchor's windows cover is compared. Equal stretches
   are repeated as a whole.
4. Only where a core is repeated in different surroundings are single windows compared. If these are
   many, the windows are first compared in parts, by the longer core that each part shares.

Only the cores and stretches themselves are hashed, not the tokens from every position on.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastack.llm.blocks import mix, text_blocks
from seastack.llm.bucket_sketch import RepeatedKeys, count_keys
from seastack.llm.tables import written
from seastack.session import use_small_batches

#: Positions that are worked on at once, so that memory doesn't grow with long texts.
PIECE_TOKENS = 1 << 16
#: Cores in more surroundings than this have their windows compared across tasks, part by part.
COMMON_KINDS = 1000

#: (bytes of all tokens, bytes that each token takes, offsets of the texts in tokens) of a block of texts.
Tokens = tuple[np.ndarray, int, np.ndarray]


def byte_tokens(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    return data, 1, offsets


def word_tokens(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    """The hash of each word; ASCII white space separates words."""
    whole, digest, hashes, ends = data.tobytes(), xxhash.xxh64_intdigest, [], [0]
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes += map(digest, whole[start:end].split())
        ends.append(len(hashes))
    return np.array(hashes, np.uint64).view(np.uint8), 8, np.array(ends, np.int64)


def run_ids(data: bytes, unit: int, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Identifiers of the runs of tokens [first, stop), each read only where it is asked for."""
    runs = map(data.__getitem__, map(slice, (first * unit).tolist(), (stop * unit).tolist()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, runs), np.uint64, len(first))


@dataclass(frozen=True)
class Repeats:
    """What counts as a repeat: `window` tokens as `tokens` reads them; `spacing` only sets the cost."""

    tokens: Callable[[np.ndarray, np.ndarray], Tokens]
    window: int
    spacing: int
    depth: int

    def groups(self, tokens: Tokens) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(first window, last window, anchor) of the windows that share an anchor, as places in the block.

        Long texts are worked on in pieces. A group that a piece ends is cut in two, which costs a
        comparison of single windows but changes no result.
        """
        data, unit, offsets = tokens
        n = int(offsets[-1])
        room = np.maximum(np.diff(offsets) - self.window + 1, 0)
        if not room.any():
            return
        inside = np.zeros(n + 1, np.int8)
        np.add.at(inside, offsets[:-1], (room > 0).astype(np.int8))
        np.add.at(inside, offsets[:-1] + room, -(room > 0).astype(np.int8))
        inside = np.cumsum(inside, dtype=np.int8) > 0
        starts = np.zeros(n + 1, bool)
        starts[offsets] = True
        padded = np.append(data, np.zeros(16, np.uint8))
        values = np.ndarray((n + 1,), "<u8", padded.data, strides=(unit,))
        for begin in range(0, n, PIECE_TOKENS):
            end = min(n, begin + PIECE_TOKENS)
            known = values[begin : min(n, end + self.spacing) + 1]
            yield tuple(places + begin for places in self._piece(known, unit, inside[begin:end], starts[begin:end]))

    def _piece(self, values: np.ndarray, unit: int, inside: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """The groups among the windows marked `inside`; `values` holds eight bytes from each place on."""
        n = len(inside)
        order = mix(values[:-1], values[1:] if unit > 1 else np.uint64(1))
        lowest = (order & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(order), dtype=np.uint64)
        lowest = np.append(lowest, np.full(self.spacing, np.iinfo(np.uint64).max))
        covered = 1
        while covered < self.spacing:
            step = min(covered, self.spacing - covered)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            covered += step
        anchor = (lowest[:n] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.ones(n + 1, bool)
        new[1:n] = (anchor[1:] != anchor[:-1]) | starts[1:]
        first = np.flatnonzero(new[:n] & inside)
        last = np.flatnonzero(inside & (new[1:] | np.append(~inside[1:], True)))
        return first, last, anchor[first]

    def cores(self, data: bytes, unit: int, anchor: np.ndarray) -> np.ndarray:
        """Identifiers of the tokens that all windows with an anchor share."""
        return run_ids(data, unit, anchor, anchor + self.window - self.spacing + 1)

    def stretches(self, data: bytes, unit: int, first: np.ndarray, last: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Identifiers of all tokens that the windows of a group cover, and of the anchor's place in them."""
        return mix(run_ids(data, unit, first, last + self.window), (anchor - first).astype(np.uint64))

    def parts(self, data: bytes, unit: int, first: np.ndarray, last: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """The number of parts of each group, and (core, place, size) of every part.

        Windows are dealt by their distance from the anchor, so equal windows are in parts with equal
        cores: the tokens that all windows at such distances share.
        """
        width = math.isqrt(self.spacing)
        farthest = (anchor - first) // width
        count = farthest - (anchor - last) // width + 1
        group = np.repeat(np.arange(len(count)), count)
        steps = farthest[group] - np.arange(len(group)) + np.repeat(np.cumsum(count) - count, count)
        high = anchor[group] - steps * width
        low = high - width + 1
        place = np.maximum(low, first[group]) - first[group]
        size = np.minimum(high, last[group]) - first[group] - place + 1
        fields = [_signed(run_ids(data, unit, high, low + self.window)), pa.array(place, pa.int32()), pa.array(size, pa.int32())]
        return count, pa.StructArray.from_arrays(fields, ["core", "place", "size"])


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _shared(rows: DataFrame, repeated: RepeatedKeys) -> Broadcast:
    return rows.sparkSession.sparkContext.broadcast(repeated.packed())


def _candidates(rows: DataFrame, kind: Repeats, repeated: Broadcast) -> DataFrame:
    """Groups of windows whose core may be repeated."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = RepeatedKeys.unpacked(repeated.value)
        for block, data, offsets in text_blocks(batches):
            tokens = kind.tokens(data, offsets)
            whole, unit, starts = tokens[0].tobytes(), *tokens[1:]
            for groups in kind.groups(tokens):
                core = kind.cores(whole, unit, groups[2])
                kept = known.possible(core)
                if kept.any():
                    first, last, anchor = (places[kept] for places in groups)
                    text = np.searchsorted(starts, first, side="right") - 1
                    ends = (pa.array((places - starts[text]).astype(np.int32)) for places in (first, last, anchor))
                    yield pa.RecordBatch.from_arrays(
                        [
                            block.column(0).take(pa.array(text)), *ends,
                            _signed(core[kept]), _signed(kind.stretches(whole, unit, first, last, anchor)),
                        ],
                        ["row_key", "first", "last", "anchor", "core", "stretch"],
                    )

    return rows.mapInArrow(scan, "row_key bigint, first int, last int, anchor int, core bigint, stretch bigint")


def _keys(batch: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    first, *others = (batch.column(batch.schema.get_field_index(c)).to_numpy(zero_copy_only=False).view(np.uint64) for c in columns)
    for other in others:
        first = mix(first, other)
    return first


def _count(rows: DataFrame, columns: list[str], weight: int = 1) -> RepeatedKeys:
    """Count the rows of each key; with weight 2, every key of the table counts as repeated."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield np.repeat(_keys(batch, columns), weight)

    return count_keys(rows.select(*columns), keys, depth=2)


def _where_possible(rows: DataFrame, known: Broadcast, columns: list[str]) -> DataFrame:
    """The rows whose key may be repeated, picked before anything is shuffled."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = RepeatedKeys.unpacked(known.value)
        for batch in batches:
            yield batch.filter(pa.array(counted.possible(_keys(batch, columns))))

    return rows.mapInArrow(scan, rows.schema)


def cut_texts(rows: DataFrame, spans: DataFrame, cut: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply `cut` to blocks of (doc_id, text, spans), with the spans found by row_key.

    Only texts that can have spans are shuffled, also if there are few spans. The others are picked
    and cut in one step. So no task needs two Python workers.
    """
    spans = written(spans, "spans")
    present = _shared(rows, _count(spans, ["row_key"], weight=2))

    def cut_found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, _ in text_blocks(batches):
            yield cut(block)

    def cut_clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = RepeatedKeys.unpacked(present.value)
        for block, _, _ in text_blocks(batches):
            clean = block.filter(pa.array(~counted.possible(_keys(block, ["row_key"]))))
            if clean.num_rows:
                nothing = pa.nulls(clean.num_rows)
                yield cut(pa.RecordBatch.from_arrays([clean.column(0), clean.column(1), nothing], ["doc_id", "text", "spans"]))

    rows = rows.select("doc_id", "text", "row_key")
    found = _where_possible(rows, present, ["row_key"]).join(spans.hint("merge"), "row_key", "left").select("doc_id", "text", "spans")
    return found.mapInArrow(cut_found, schema).union(rows.mapInArrow(cut_clean, schema))


def _single_windows(rows: DataFrame, groups: DataFrame, kind: Repeats) -> DataFrame:
    """The groups with the identifiers of their windows; `alone` tells that a stretch occurs once.

    Groups with a common core also tell their parts.
    """
    fields = F.struct("first", "last", "anchor", "core", "alone", "common")
    asked = groups.groupBy("row_key").agg(F.collect_list(fields).alias("groups"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, offsets in text_blocks(batches):
            tokens = kind.tokens(data, offsets)
            whole, unit, starts = tokens[0].tobytes(), *tokens[1:]
            lists = block.column(2)
            text = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            first, last, anchor, core, alone, common = (c.to_numpy(zero_copy_only=False) for c in lists.flatten().flatten())
            size = last - first + 1
            total = np.cumsum(size)
            edges = np.searchsorted(total, np.arange(0, total[-1] if len(total) else 0, PIECE_TOKENS))
            for part in np.split(np.arange(len(size)), edges[1:]):
                ends = np.append(0, np.cumsum(size[part]))
                begin = np.arange(ends[-1]) + np.repeat(starts[text[part]] + first[part] - ends[:-1], size[part])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), _signed(run_ids(whole, unit, begin, begin + kind.window)))
                split = part[common[part]]
                count = np.zeros(len(part), np.int32)
                count[common[part]], parts = kind.parts(whole, unit, *(starts[text[split]] + c[split] for c in (first, last, anchor)))
                parts = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(count)), pa.int32()), parts)
                yield pa.RecordBatch.from_arrays(
                    [block.column(0).take(pa.array(text[part])), *(pa.array(c[part]) for c in (first, core, alone, common)), ids, parts],
                    ["row_key", "first", "core", "alone", "common", "ids", "parts"],
                )

    present = _shared(rows, _count(groups, ["row_key"], weight=2))
    # shuffled in any case, so that no task needs two Python workers
    texts = _where_possible(rows, present, ["row_key"]).join(asked.hint("merge"), "row_key")
    return texts.mapInArrow(
        scan,
        "row_key bigint, first int, core bigint, alone boolean, common boolean, ids array<bigint>, "
        "parts array<struct<core: bigint, place: int, size: int>>",
    )


def _compared(groups: DataFrame, purpose: str) -> tuple[DataFrame, DataFrame]:
    """The groups whose whole stretch is repeated, and those whose single windows may be.

    The latter hold one group of each stretch; `alone` tells that it occurs once, `kinds` in how many
    stretches its core occurs.
    """
    others = [c for c in groups.columns if c not in ("core", "stretch")]
    stretches = written(
        groups.groupBy("core", "stretch").agg(F.count("*").alias("n"), F.min(F.struct(*others)).alias("one")), purpose
    )
    whole = groups.join(stretches.where("n > 1").select("core", "stretch"), ["core", "stretch"], "left_semi")
    mixed = stretches.groupBy("core").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    return whole, stretches.join(mixed, "core").select("one.*", "core", (F.col("n") == 1).alias("alone"), "kinds")


def _repeated_singly(windows: DataFrame, kind: Repeats) -> DataFrame:
    """(row_key, first, stop) of what repeated windows cover in stretches that occur once.

    Windows of one group overlap, so the first and the last repeated one tell what all of them cover.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in itertools.chain(batches, [None]):
            parts = [b for b in (held, batch) if b is not None and b.num_rows]
            if not parts:
                continue
            rows = pa.concat_batches(parts)
            core = rows.column(2).to_numpy()
            # the last core may go on in the next batch
            done = len(core) if batch is None else int(np.flatnonzero(core == core[-1])[0])
            held, rows = rows.slice(done), rows.slice(0, done)
            ids = rows.column(4)
            size = np.diff(ids.offsets.to_numpy())
            _, key, times = np.unique(ids.flatten().to_numpy(), return_inverse=True, return_counts=True)
            group = np.repeat(np.arange(done), size)
            place = np.arange(len(group)) - np.repeat(np.cumsum(size) - size, size) + rows.column(1).to_numpy()[group]
            again = (times[key] > 1) & rows.column(3).to_numpy(zero_copy_only=False)[group]
            if not again.any():
                continue
            found, begin = np.unique(group[again], return_index=True)
            ends = np.append(begin[1:], again.sum()) - 1
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0).take(pa.array(found)), pa.array(place[again][begin].astype(np.int32)),
                    pa.array((place[again][ends] + kind.window).astype(np.int32)),
                ],
                ["row_key", "first", "stop"],
            )

    few = windows.where("not common").select("row_key", "first", "core", "alone", "ids")
    few = few.repartition("core").sortWithinPartitions("core").mapInArrow(compare, "row_key bigint, first int, stop int")
    parts = windows.where("common").select("row_key", "first", "ids", F.inline("parts")).select(
        "row_key", (F.col("first") + F.col("place")).alias("first"), F.expr("slice(ids, place + 1, size)").alias("ids"), "core"
    )
    whole, mixed = _compared(parts.withColumn("stretch", F.xxhash64("ids")), "parts")
    many = mixed.select("row_key", "first", "core", "alone", F.posexplode("ids").alias("place", "id"))
    again = many.groupBy("core", "id").agg(F.count("*").alias("n")).where("n > 1").select("core", "id")
    first = F.col("first") + F.col("place")
    return few.union(whole.select("row_key", "first", F.col("first") + F.size("ids") - 1 + kind.window)).union(
        many.where("alone").join(again, ["core", "id"], "left_semi").groupBy("row_key", "first", "core").agg(
            F.min(first).alias("begin"), (F.max(first) + kind.window).alias("stop")
        ).select("row_key", "begin", "stop")
    )


def keyed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(row_key, text): null texts are empty; rows alike in id and text share a key."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.xxhash64(F.col(id_col), text).alias("row_key"), text.alias("text"))


def repeated_spans(rows: DataFrame, kind: Repeats) -> DataFrame:
    """(row_key, spans) of the texts with repeated windows: token ranges [first, stop), unmerged."""

    def cores(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, data, offsets in text_blocks(batches):
            tokens = kind.tokens(data, offsets)
            whole = tokens[0].tobytes()
            for *_, anchor in kind.groups(tokens):
                yield kind.cores(whole, tokens[1], anchor)

    use_small_batches(rows.sparkSession)
    repeated = _shared(rows, count_keys(rows, cores, kind.depth))
    groups = written(_candidates(rows, kind, repeated), "window-groups")
    repeated.unpersist()
    whole, mixed = _compared(groups, "stretches")
    asked = written(mixed.withColumn("common", F.col("kinds") > COMMON_KINDS).drop("kinds"), "mixed-stretches")
    single = _repeated_singly(written(_single_windows(rows, asked, kind), "windows"), kind)
    spans = whole.select("row_key", "first", (F.col("last") + kind.window).alias("stop")).union(single)
    return spans.groupBy("row_key").agg(F.collect_set(F.struct("first", "stop")).alias("spans"))


def merged_spans(spans: pa.Array) -> list[list[tuple[int, int]]]:
    """For each text of a block, the maximal runs that its spans cover."""
    if not pa.types.is_list(spans.type):
        return [[]] * len(spans)
    text = pc.list_parent_indices(spans).to_numpy()
    first, stop = (c.to_numpy().astype(np.int64) + (text << 32) for c in spans.flatten().flatten())
    order = np.argsort(first)
    first, reach = first[order], np.maximum.accumulate(stop[order])
    new = np.append(True, first[1:] > reach[:-1])[: len(first)]
    begin, end = first[new], reach[np.append(new[1:], True)[: len(first)]]
    low = (1 << 32) - 1
    runs = list(zip((begin & low).tolist(), (end & low).tolist()))
    edges = np.searchsorted(begin >> 32, np.arange(len(spans) + 1)).tolist()
    return [runs[a:b] for a, b in zip(edges, edges[1:])]
