"""Bounded counters that tell which 64-bit keys can occur more than once in a table.

Every key falls into one cell in each of a few rows of counters (a count-min sketch). Tasks count
their own keys and send the cells in use; the merged counters never underestimate a key, so a key
with a cell below two occurs once, and keys whose cells all reach two may be repeated. The result
has a fixed size, whatever the number of keys: with more keys it only excludes fewer of them.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seastack.llm.blocks import mix

CELL_BITS = 27
BLOCK_BITS = 16
#: Keys that a task counts before it sends its cells.
FLUSH_KEYS = 1 << 20


def _cells(keys: np.ndarray, row: int) -> np.ndarray:
    return (mix(keys, np.uint64(2 * row + 1)) >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _by_block(cells: np.ndarray) -> pa.Array:
    """The places of sorted cells in their blocks, one binary value a block."""
    ends = np.searchsorted(cells, np.arange((1 << CELL_BITS - BLOCK_BITS) + 1) << BLOCK_BITS)
    places = (cells & ((1 << BLOCK_BITS) - 1)).astype(np.uint16)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((2 * ends).astype(np.int32)), pa.py_buffer(places)])


def _counted(keys: np.ndarray, rows: int) -> Iterator[pa.RecordBatch]:
    """Cells in use as (block, cells met once, cells met more often), 16 bits a cell."""
    blocks = np.arange(1 << CELL_BITS - BLOCK_BITS, dtype=np.int32)
    for row in range(rows):
        cells, counts = np.unique(_cells(keys, row), return_counts=True)
        used = np.zeros(len(blocks), bool)
        used[cells >> BLOCK_BITS] = True
        once, often = _by_block(cells[counts == 1]), _by_block(cells[counts > 1])
        counted = pa.RecordBatch.from_arrays([pa.array(blocks + row * len(blocks)), once, often], ["block", "once", "often"])
        yield counted.filter(pa.array(used))


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counters of one block after the other; the rows come sorted by block."""
    current, counter = None, np.zeros(1 << BLOCK_BITS, np.uint8)

    def close() -> pa.RecordBatch:
        bits = np.packbits(counter == 2, bitorder="little").tobytes()
        return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([bits])], ["block", "bits"])

    for batch in batches:
        for block, once, often in zip(*(column.to_pylist() for column in batch.columns)):
            if block != current:
                if current is not None:
                    yield close()
                current, counter = block, np.zeros(1 << BLOCK_BITS, np.uint8)
            cells = np.frombuffer(once, np.uint16)
            counter[cells] = np.minimum(counter[cells] + 1, 2)
            counter[np.frombuffer(often, np.uint16)] = 2
    if current is not None:
        yield close()


class RepeatedKeys:
    """For each row of counters, one bit a cell: whether it was met more than once."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def packed(self) -> tuple[bytes, tuple[int, ...]]:
        """A compressed form to broadcast; few keys make few bytes."""
        return zlib.compress(self.bits, 1), self.bits.shape

    @classmethod
    def unpacked(cls, packed: tuple[bytes, tuple[int, ...]]) -> RepeatedKeys:
        return cls(np.frombuffer(zlib.decompress(packed[0]), np.uint8).reshape(packed[1]))

    def possible(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may be repeated; False is certain."""
        found = np.ones(len(keys), bool)
        for row, bits in enumerate(self.bits):
            cells = _cells(keys, row)
            found &= (bits[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)
        return found


def count_keys(
    rows: DataFrame, keys: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], depth: int
) -> RepeatedKeys:
    """Count the keys that `keys` makes from the batches of `rows` in `depth` rows of counters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in keys(batches):
            held.append(part)
            size += len(part)
            if size >= FLUSH_KEYS:
                yield from _counted(np.concatenate(held), depth)
                held, size = [], 0
        if size:
            yield from _counted(np.concatenate(held), depth)

    merged = (
        rows.mapInArrow(count, "block int, once binary, often binary")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(_merged, "block int, bits binary")
    )
    bits = np.zeros((depth << CELL_BITS - BLOCK_BITS, 1 << BLOCK_BITS - 3), np.uint8)
    for row in merged.toLocalIterator():
        bits[row.block] = np.frombuffer(row.bits, np.uint8)
    return RepeatedKeys(bits.reshape(depth, -1))
