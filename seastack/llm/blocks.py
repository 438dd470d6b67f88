"""Helpers for Arrow-batched text work inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on in blocks of about this many bytes, so a task's arrays stay small
#: whatever the number of rows in an Arrow batch. A longer text forms a block of its own.
BLOCK_BYTES = 1 << 19


def text_blocks(
    batches: Iterator[pa.RecordBatch], text: str = "text", size: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into blocks: (rows, UTF-8 bytes of all their texts, offsets of each text).

    Null texts count as empty. The byte array is a view of the batch where possible.
    """
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        if column.null_count:
            column = column.fill_null("" if pa.types.is_string(column.type) else b"")
        n = len(column)
        if not n:
            continue
        offsets = np.frombuffer(column.buffers()[1], np.int32, n + 1, column.offset * 4).astype(np.int64)
        data = column.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        first = 0
        while first < n:
            last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
            last = min(n, max(last, first + 1))
            lo, hi = offsets[first], offsets[last]
            yield batch.slice(first, last - first), data[lo:hi], offsets[first : last + 1] - lo
            first = last


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit identifiers into one; order matters."""
    out = a * np.uint64(0x9E3779B97F4A7C15)
    out ^= out >> np.uint64(29)
    out += b
    out *= np.uint64(0xC2B2AE3D27D4EB4F)
    out ^= out >> np.uint64(32)
    return out
