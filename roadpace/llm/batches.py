"""Memory-bounded utilities for processing Arrow batches of text in Spark tasks.

Per-text lists are stored as flat values and *offsets*: text ``i`` spans
``offsets[i]:offsets[i + 1]``.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

MEGABYTE = 1 << 20

Kernel = Callable[[pa.Array], pa.Array]
_Batch = TypeVar("_Batch")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def slice_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of a string or binary array that cover at most ``max_bytes`` each.

    A value that exceeds the limit gets its own slice.
    """
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def with_memory_release(batches: Iterator[_Batch]) -> Iterator[_Batch]:
    """Yield a task's batches, releasing unused worker memory to the OS before and after.

    Workers are reused across tasks, and both Arrow and the C allocator retain freed memory.
    Without this, the peak memory usage of different kinds of tasks would accumulate.
    """
    _release_memory()
    yield from batches
    _release_memory()


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def apply_kernel(
    kernel_factory: Callable[[], Kernel],
    column: Column,
    return_type: str,
    max_bytes: int = 2 * MEGABYTE,
) -> Column:
    """Apply a kernel to a non-null string or binary column as an Arrow UDF.

    The kernel is created once per task and called on slices bounded by ``max_bytes``.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            for row_slice in slice_by_bytes(batch, max_bytes):
                yield kernel(batch[row_slice])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return with_memory_release(process_batches(batches))

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter.
    return arrow_udf(run, return_type).asNondeterministic()(column)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run a generator function with ``mapInArrow`` and release unused worker memory."""
    return df.mapInArrow(lambda batches: with_memory_release(func(batches)), schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive lists to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_lists(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    non_empty = np.diff(offsets) > 0
    totals = np.zeros(len(non_empty), dtype)
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array without copying the bytes."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each list into one binary value."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def concat_blobs(blobs: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate each list of blobs."""
    data, blob_offsets = flatten_bytes(blobs)
    return to_binary_array(data, blob_offsets[offsets])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.values, words.offsets.to_numpy()


class WordCache:
    """Per-task cache of one result per distinct word, mapped back to the input by index.

    Results are computed on first lookup. Words seen after the cache reaches ``capacity`` are rare,
    so they are recomputed once per call instead of being cached.
    """

    def __init__(
        self,
        compute: Kernel,
        precomputed: pa.Table | None = None,
        capacity: int = 600_000,
    ):
        self._compute, self._capacity = compute, capacity
        if precomputed is None:
            self._words = pa.array([], pa.string())
            self._results = compute(self._words)
        else:
            words, self._results = (
                column.combine_chunks() for column in precomputed.columns
            )
            self._words = words.cast(pa.string())

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return the result for each word, computing any cache misses."""
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary.cast(pa.string())
        indices = pc.index_in(distinct, self._words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct.take(misses)
        computed = self._compute(new_words).cast(self._results.type)
        results = pa.concat_arrays([self._results, computed])
        if len(results) <= self._capacity:
            self._words, self._results = (
                pa.concat_arrays([self._words, new_words]),
                results,
            )
        return results.take(pa.array(indices).take(encoded.indices))
