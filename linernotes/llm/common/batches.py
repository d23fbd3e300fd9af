"""Helpers for processing Arrow batches and ragged arrays in bounded-size chunks within tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 * 1024 * 1024


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def iter_slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of the items, each exceeding ``limit`` by at most one item."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def iter_chunks(items: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Yield chunks of up to ``size`` items. A ``size`` below 1 is treated as 1."""
    size = max(size, 1)
    return (items[start : start + size] for start in range(0, len(items), size))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand item ``i`` into ``counts[i]`` entries of (item index, zero-based position in item)."""
    item_idx = np.repeat(np.arange(len(counts)), counts)
    return item_idx, np.arange(len(item_idx)) - sizes_to_offsets(counts)[item_idx]


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``limit`` bytes of a string or binary column."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for span in iter_slices_by_size(sizes, limit):
            yield batch[span]
        # Python workers are reused across tasks, and Arrow would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's concatenated bytes and offsets, treating null as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at element ``offsets``, without copying it."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
