"""Helpers for running NumPy kernels on full texts inside Spark tasks, in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from separatrix.functions.arrow import to_vector

# Lookup table of bytes that can end a UTF-8 encoded whitespace character.
_MAY_END_WHITESPACE = np.zeros(256, bool)
_MAY_END_WHITESPACE[
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()]
] = True


def limit_arrow_batch_size(spark: SparkSession, max_bytes: int = 6 << 20) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless already configured.

    Each running task holds several copies of a batch outside the JVM heap.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, max_bytes)


def map_slices(
    kernel: Callable[[pa.Array], pa.Array],
    values: Column,
    result_type: str,
    slice_bytes: int = 2 << 20,
    row_bytes: int = 64,
) -> Column:
    """Apply ``kernel``, which returns one result per value, to slices of about ``slice_bytes``.

    Values are never split, so kernel memory scales with ``slice_bytes`` plus the largest value.
    ``row_bytes`` is added to each row's size to account for the kernel's per-row overhead.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in split_by_size(
                _byte_lengths(batch) + row_bytes, slice_bytes
            ):
                yield kernel(batch[row_slice])
                # Release freed memory, since allocators retain it and workers are reused.
                pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    # Mark as nondeterministic so the optimizer does not repeat the UDF in each downstream filter.
    return F.arrow_udf(apply, result_type).asNondeterministic()(values)


def _byte_lengths(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return sum(map(_byte_lengths, values.flatten()))
    if pa.types.is_list(values.type):
        return np.diff(
            lengths_to_offsets(_byte_lengths(values.values))[to_vector(values.offsets)]
        )
    if pa.types.is_primitive(values.type):
        return np.broadcast_to(values.type.byte_width, len(values))
    return to_vector(pc.binary_length(values).fill_null(0))


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices, each smaller than ``limit`` excluding its last item."""
    slice_ids = lengths_to_offsets(sizes)[:-1] // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and the offsets that delimit them."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and ``offsets`` without copying the bytes."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64, copy=False))
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the non-empty words and their row indices."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.greater(pc.binary_length(words), 0)
    return words.filter(non_empty), to_vector(
        pc.list_parent_indices(word_lists).filter(non_empty)
    )


def find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where a word-splitting tokenizer always splits, regardless of context.

    These are the text boundaries and each space or line feed after a non-whitespace character.
    """
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[:-1] = (data == ord(" ")) | (data == ord("\n"))
    candidates = np.flatnonzero(is_split_point)
    is_split_point[candidates[_MAY_END_WHITESPACE[data[candidates - 1]]]] = False
    is_split_point[offsets] = True
    return np.flatnonzero(is_split_point)
