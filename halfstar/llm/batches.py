"""Conversions between Arrow batches and NumPy arrays within a task, in bounded-size chunks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Process text in slices small enough for their word arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19
BATCH_BYTES = 4 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``, unless the session sets a limit.

    With Spark's 64 MB default, every task holds several off-heap buffers of that size.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` of ``text`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = run_starts(lengths_to_offsets(sizes)[:-1] // SLICE_BYTES)
        for start, length in zip(starts, np.diff(starts, append=len(batch))):
            yield batch.slice(start, length)


def chunk_by_weight(
    items: Iterable, weight_fn: Callable[..., int], limit: int
) -> Iterator[list]:
    """Group consecutive items into chunks, yielding each once its weight reaches ``limit``."""
    chunk, total_weight = [], 0
    for item in items:
        chunk.append(item)
        total_weight += weight_fn(item)
        if total_weight >= limit:
            yield chunk
            chunk, total_weight = [], 0
    if chunk:
        yield chunk


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return np.flatnonzero(is_first)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_sorted(sorted_hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each 64-bit hash in ``sorted_hashes`` (ascending), or -1 if absent."""
    # Most values are absent, and a bitmap rules them out much faster than a binary search.
    mask = (16 << len(sorted_hashes).bit_length()) - 1
    bitmap = np.zeros(mask + 1, bool)
    bitmap[sorted_hashes & mask] = True
    candidates = np.flatnonzero(bitmap[values & mask])
    positions = np.minimum(
        np.searchsorted(sorted_hashes, values[candidates]), len(sorted_hashes) - 1
    )
    indexes = np.full(len(values), -1)
    indexes[candidates] = np.where(
        sorted_hashes[positions] == values[candidates], positions, -1
    )
    return indexes


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` and return the raw bytes as an Arrow binary array."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened values of a list column that has no nulls."""
    return (
        lengths_to_offsets(pc.list_value_length(lists).to_numpy()),
        pc.list_flatten(lists).to_numpy(),
    )


def to_padded_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list column that has no nulls to a matrix, zero-padding each row to ``width``."""
    offsets, values = flatten_lists(lists)
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix
