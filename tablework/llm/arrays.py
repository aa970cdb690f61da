"""Ragged array helpers for use inside tasks. A ragged array is a flat array of values plus row offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BATCH_BYTES = 2**20


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based row offsets of a string or binary array."""
    binary = values.cast(pa.large_binary())
    binary = binary.combine_chunks() if isinstance(binary, pa.ChunkedArray) else binary
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, binary.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat values and row offsets; the inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and zero-based row offsets of a list array. Null lists are treated as empty."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten(), counts_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def row_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` over all ``i``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the values in each row, returning 0 for empty rows."""
    sums = np.zeros(len(offsets) - 1, dtype)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(values, offsets[nonempty_rows], dtype=dtype)
    return sums


def is_run_start(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    mask[1:] = sorted_values[1:] != sorted_values[:-1]
    return mask


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask marking all occurrences of values that appear more than once."""
    order = np.argsort(values)
    run_starts = is_run_start(values[order])
    mask = np.empty(len(values), bool)
    mask[order] = ~(run_starts & np.roll(run_starts, -1))
    return mask


def size_bounded_slices(
    texts: pa.Array, max_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes`` each. An oversized text gets its own slice."""
    offsets = flatten_bytes(texts)[1]
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def size_bounded_batches(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of ``column``, using :func:`size_bounded_slices`."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in size_bounded_slices(batch[column], max_bytes)
        )
