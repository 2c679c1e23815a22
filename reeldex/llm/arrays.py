"""Arrow and NumPy helpers for processing a task's rows in size-bounded blocks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

Batches = Iterable[pa.RecordBatch]

BLOCK_BYTES = 3 * 1024 * 1024


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_size``; an oversized item gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def blocks(batches: Batches, column: str, max_bytes: int = BLOCK_BYTES) -> Batches:
    """Split batches into blocks whose string or binary ``column`` stays within ``max_bytes``."""
    for batch in batches:
        for row_slice in slice_by_size(byte_lengths(batch[column]), max_bytes):
            yield batch[row_slice]


def blockwise_udf(
    function: Callable[..., pa.Array], return_type: str, max_bytes: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``function`` to blocks sized by its first argument."""

    def apply(*columns: pa.Array) -> pa.Array:
        slices = slice_by_size(byte_lengths(columns[0]), max_bytes)
        return pa.concat_arrays(
            [
                function(*(column[row_slice] for column in columns))
                for row_slice in slices
            ]
        )

    # Marked nondeterministic so the optimizer does not inline the UDF into a filter and evaluate it twice.
    return arrow_udf(apply, return_type).asNondeterministic()


def release_memory() -> None:
    """Release unused Arrow memory to the OS; a reused worker would otherwise stay at its peak usage."""
    pa.default_memory_pool().release_unused()


def rebatch_by_group(
    batches: Batches, key: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of whole groups with their offsets. Requires key-sorted rows and bounded group sizes."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        starts = run_starts(*(rows[name].to_numpy() for name in key))
        if len(starts) > 1:
            yield rows[: starts[-1]], starts
        pending = [rows[start:] for start in starts[-1:]]
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value; 0 for null."""
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list; 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def as_lists(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer of a string or binary array and the value offsets into it."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an array from a data buffer and offsets without copying the data; the inverse of ``as_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each string into words on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return as_lists(words.flatten(), lengths_to_offsets(list_lengths(words)))


def split_at_byte_boundaries(texts: pa.Array, separable: np.ndarray) -> pa.ListArray:
    """Split strings losslessly between adjacent bytes for which ``separable[left, right]`` is true."""
    data, offsets = as_bytes(texts)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = separable.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return as_lists(
        from_bytes(data, boundaries, pa.string()), np.searchsorted(boundaries, offsets)
    )


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find over edges, mapping each node to the smallest index in its component."""
    while not np.array_equal(left_roots := roots[left], right_roots := roots[right]):
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
