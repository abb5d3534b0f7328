"""Periodic runs by internal pattern matching (Kociumaka, Radoszewski, Rytter and Waleń, 2015).

Words are split into aligned blocks of 8, 16, 32 and so on. A run of three periods contains a block
longer than half a period that recurs one period later. Each block is therefore searched for in the
adjacent window, using range successor queries on a wavelet tree over the suffix array. Occurrences
in one window form an arithmetic progression, which leaves at most two candidate periods, and each
candidate is extended to its maximal span. Worst-case time is O(n log² n) for n words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from separatrix.functions.arrow import to_ragged, to_vector
from separatrix.functions.sql import quote
from separatrix.llm.batches import (
    lengths_to_offsets,
    map_slices,
    split_words,
    to_bytes,
    to_strings,
)
from separatrix.llm.periodic.indexes import SuffixArray, WaveletTree
from separatrix.llm.rows import column, pack, unpack, sanitize_text

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"

# Small enough for a slice's indexes to fit in the CPU cache.
_SLICE_BYTES = 1 << 19

_IS_SPACE = np.array([bytes([code]).isspace() for code in range(256)])


def periodic_runs(
    docs: DataFrame,
    text: str | Column = "text",
    min_words: int = 24,
    min_repeats: int = 3,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add each text's ``runs`` and a ``collapsed`` text that keeps only each run's first period.

    Words are split on ASCII whitespace and indexed from 0. A run is a maximal periodic span whose
    length is at least ``min_words`` words and ``min_repeats`` times its smallest ``period``. Runs
    may overlap or nest, are sorted by ``start`` and then ``period``, and include their ``length``.
    ``collapsed`` drops the words of each run after its first period and joins the remaining words
    with single spaces.

    No shuffle is required. Texts are searched in full, so a task needs about 200 bytes per word of
    its longest text. A null or empty text has no runs and collapses to the empty string. Duplicate
    rows get identical results, and empty input produces empty output. The ``keep`` columns (all by
    default) are passed through, unless a result column has the same name.
    """
    _check_limits(min_words, min_repeats)
    kernel = partial(_find_text_runs, min_words=min_words, min_repeats=min_repeats)
    rows = pack(
        docs,
        keep,
        found=map_slices(kernel, sanitize_text(text), _RESULT_SCHEMA, _SLICE_BYTES),
    )
    return unpack(rows.select("row", "found.*"), "runs", "collapsed")


def collapse_runs(
    docs: DataFrame, text: str = "text", min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Remove the repeats found by ``periodic_runs`` from column ``text``, preserving its layout.

    Each repeated word is removed with its preceding whitespace. All other bytes are preserved,
    including line and paragraph breaks, so null texts, empty texts and texts without runs are
    unchanged. Texts of any length are searched in full. All rows and other columns are kept, and no
    shuffle is required.
    """
    _check_limits(min_words, min_repeats)
    kernel = partial(_collapse_repeats, min_words=min_words, min_repeats=min_repeats)
    rows = pack(
        docs, cut=map_slices(kernel, sanitize_text(text), "string", _SLICE_BYTES)
    )
    collapsed = F.coalesce("cut", F.col("row")[text].cast("string"))
    return unpack(
        rows.select(F.col("row").withField(quote(text), collapsed).alias("row"))
    )


def strongest_run(runs: str | Column = "runs") -> Column:
    """Return the run with the highest exact length/period ratio (first on ties); null if none."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_more_repeats, run).otherwise(best)

    return F.aggregate(column(runs), F.get(column(runs), 0), max_by_repeats)


def _check_limits(min_words: int, min_repeats: int) -> None:
    if min_words < 1 or min_repeats < 3:
        raise ValueError("min_words must be positive, and min_repeats at least 3")


def _find_text_runs(
    texts: pa.Array, min_words: int, min_repeats: int
) -> pa.StructArray:
    words, text_ids = split_words(texts)
    runs, keep_mask = _find_word_runs(
        words, text_ids, len(texts), min_words, min_repeats
    )
    kept_words = to_ragged(
        words.filter(keep_mask), np.bincount(text_ids[keep_mask], minlength=len(texts))
    )
    collapsed = pc.binary_join(kept_words, pa.scalar(" ", words.type))
    return pa.StructArray.from_arrays([runs, collapsed], ["runs", "collapsed"])


def _collapse_repeats(texts: pa.Array, min_words: int, min_repeats: int) -> pa.Array:
    """Return the collapsed texts, with null for unchanged ones to avoid sending them to the JVM."""
    words, text_ids = split_words(texts)
    _, keep_mask = _find_word_runs(words, text_ids, len(texts), min_words, min_repeats)
    data, offsets = to_bytes(texts)
    word_ends = np.flatnonzero(~_IS_SPACE[data])[to_bytes(words)[1][1:] - 1] + 1
    lengths = np.diff(word_ends, prepend=0, append=len(data))
    bytes_removed = np.bincount(
        text_ids[~keep_mask], lengths[:-1][~keep_mask], len(texts)
    ).astype(np.int64)
    collapsed = to_strings(
        data[np.repeat(np.append(keep_mask, True), lengths)],
        offsets - lengths_to_offsets(bytes_removed),
    )
    return collapsed.take(pa.array(np.arange(len(texts)), mask=bytes_removed == 0))


def _find_word_runs(
    words: pa.Array,
    text_ids: np.ndarray,
    n_texts: int,
    min_words: int,
    min_repeats: int,
) -> tuple[pa.ListArray, np.ndarray]:
    """Return each text's runs and a boolean mask of the words to keep.

    All texts in a slice share one index, with a disjoint symbol range for each text.
    """
    encoded = words.dictionary_encode()
    lengths = (
        np.bincount(text_ids, minlength=n_texts) + 1
    )  # Each text ends in a unique sentinel.
    positions = np.arange(len(words)) + text_ids
    symbols = np.repeat(np.arange(n_texts) * (len(encoded.dictionary) + 1), lengths)
    symbols[positions] += to_vector(encoded.indices) + 1
    begins, ends, periods = find_runs(symbols, min_words, min_repeats)

    offsets = lengths_to_offsets(lengths)
    run_text_ids = np.searchsorted(offsets, begins, side="right") - 1
    fields = begins - offsets[run_text_ids], ends - begins, periods
    runs = pa.StructArray.from_arrays(fields, _RUN_FIELDS)
    bincount = partial(np.bincount, minlength=len(symbols))
    keep_mask = ((bincount(begins + periods) - bincount(ends)).cumsum() == 0)[positions]
    return to_ragged(runs, np.bincount(run_text_ids, minlength=n_texts)), keep_mask


def find_runs(symbols: np.ndarray, min_length: int, min_repeats: int) -> np.ndarray:
    """Return the starts, ends and periods of the runs in a sequence ending in a unique sentinel."""
    suffixes = SuffixArray(symbols)
    run_batches = [np.zeros((3, 0), np.int64)]
    for starts, periods in _candidate_periods(suffixes, min_length):
        begins, ends = suffixes.stretch(starts, periods)
        long_enough = ends - begins >= np.maximum(min_length, min_repeats * periods)
        run_batches.append(np.stack([begins, ends, periods])[:, long_enough])
    runs = np.concatenate(run_batches, axis=1)
    # Multiples of a period give the same span, so deduplicate spans and keep the smallest period.
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
    return runs[:, np.lexsort(runs[[2, 0]])]


def _candidate_periods(
    suffixes: SuffixArray, min_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield block starts and candidate periods. Blocks of n symbols detect periods n .. 2n - 1."""
    tree = WaveletTree(suffixes.order)
    min_level = ((min_length + 2) // 3).bit_length() - 1
    for level in range(min_level, len(suffixes.names) - 1):
        size = 1 << level
        starts = np.arange(0, tree.size, size)
        first, stop = suffixes.interval(starts, level)
        starts, first, stop = (
            values[stop - first > 1] for values in (starts, first, stop)
        )
        if level == min_level:
            # A period shorter than the smallest block size is the distance to the next occurrence.
            next_match = tree.successor(first, stop, starts + 1)
            overlaps = next_match < starts + size
            yield starts[overlaps], (next_match - starts)[overlaps]
        window_end = np.minimum(starts + 2 * size, tree.size)
        first_match = tree.successor(first, stop, starts + size)
        second_match = tree.successor(first, stop, first_match + 1)
        is_periodic = (second_match < window_end) & (
            2 * (second_match - first_match) <= size
        )
        for occurrence in (first_match, second_match):
            is_isolated = (occurrence < window_end) & ~is_periodic
            yield starts[is_isolated], (occurrence - starts)[is_isolated]
        yield _aligned_periods(
            suffixes,
            starts[is_periodic],
            first_match[is_periodic],
            second_match[is_periodic],
            size,
        )


def _aligned_periods(
    suffixes: SuffixArray,
    starts: np.ndarray,
    first_match: np.ndarray,
    second_match: np.ndarray,
    size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate periods for periodic blocks, whose occurrences may form long progressions.

    In a run with a longer period, shifting by that period must align one end of the block's own
    periodic span with the same end of the span that contains the progression.
    """
    span_bounds = np.stack(suffixes.stretch(starts, second_match - first_match))
    shifts = (
        np.stack(suffixes.stretch(first_match, second_match - first_match))
        - span_bounds
    )
    is_valid = (
        (shifts >= size) & (shifts < 2 * size) & (starts + shifts < len(suffixes.order))
    )
    return np.broadcast_to(starts, shifts.shape)[is_valid], shifts[is_valid]
