"""Extract case-insensitive terms (words and stems) from text as 64-bit hashes.

A word is a run of letters, marks and digits; in scripts without spaces, each letter is a word. A
stem is a word prefix of three to eight characters, so it matches inflections in any language.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex

from separatrix.llm.batches import lengths_to_offsets, concat_ranges
from separatrix.llm.toxicity.machine import SparseFeatures

STEM_LENGTHS = range(3, 9)

# Very long texts are split at word boundaries into chunks of roughly this many characters.
_PIECE_CHARACTERS = 1 << 20

_WORD_CLASS = r"\p{L}\p{M}\p{N}"
_UNSPACED_CLASS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
_STANDALONE_FLAG = 1 << 24
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TermHasher:
    """Hashes terms, caching each code point's lower-case form (zero for non-word characters)."""

    def __init__(self) -> None:
        self._folded = np.zeros(sys.maxunicode + 1, np.uint32)
        self._is_known = np.zeros(sys.maxunicode + 1, bool)

    def terms(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (row indices, term hashes). Whole words have odd hashes."""
        strings = texts.to_pylist()
        offsets = lengths_to_offsets([len(s) + 1 for s in strings])
        for chunk_start, chars in self._pieces(" ".join(strings) + " "):
            word_starts, lengths = _words(chars)
            row_idx = (
                np.searchsorted(offsets, word_starts + chunk_start, side="right") - 1
            )
            for word_idx, hashes in _hash_words_and_stems(chars, word_starts, lengths):
                yield row_idx[word_idx], hashes.view(np.int64)

    def spellings(self, text: str, target_hashes: np.ndarray) -> dict[int, str]:
        """Map ``target_hashes`` to the matching terms in ``text``. Stems end in a hyphen."""
        terms_by_hash = {}
        for _, chars in self._pieces(text + " "):
            word_starts, lengths = _words(chars)
            batches = zip(
                [0, *STEM_LENGTHS], _hash_words_and_stems(chars, word_starts, lengths)
            )
            for stem_length, (word_idx, hashes) in batches:
                matches, indices, _ = np.intersect1d(
                    hashes.view(np.int64), target_hashes, return_indices=True
                )
                for term_hash, i in zip(matches.tolist(), word_idx[indices]):
                    code_points = (
                        chars[word_starts[i] :][: stem_length or lengths[i]]
                        % _STANDALONE_FLAG
                    )
                    terms_by_hash[term_hash] = "".join(map(chr, code_points)) + (
                        "-" if stem_length else ""
                    )
        return terms_by_hash

    def _pieces(self, text: str) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each chunk's offset and case-folded code points. ``text`` must end in a space."""
        word_break = regex.compile(f"[^{_WORD_CLASS}]|[{_UNSPACED_CLASS}]")
        start = 0
        while start < len(text):
            stop = word_break.search(
                text, min(start + _PIECE_CHARACTERS, len(text) - 1)
            ).end()
            yield start, self._fold(text[start:stop])
            start = stop

    def _fold(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        for code_point in np.unique(
            code_points[~self._is_known.take(code_points)]
        ).tolist():
            self._is_known[code_point] = True
            if regex.match(f"[{_WORD_CLASS}]", chr(code_point)):
                is_standalone = bool(
                    regex.match(f"[{_UNSPACED_CLASS}]", chr(code_point))
                )
                self._folded[code_point] = (
                    ord(chr(code_point).lower()[0]) + is_standalone * _STANDALONE_FLAG
                )
        return self._folded.take(code_points)


class TermTable:
    """A lookup table of term hashes in ascending order. A term's *slot* is its index."""

    _SIEVE_BITS = 20

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes

    @cached_property
    def _hasher(self) -> TermHasher:
        return TermHasher()

    @cached_property
    def _sieve(self) -> np.ndarray:
        """A prefilter on the leading hash bits that avoids the binary search for most terms."""
        has_prefix = np.zeros(1 << self._SIEVE_BITS, bool)
        has_prefix[self.hashes >> (64 - self._SIEVE_BITS)] = True
        return has_prefix

    def features(self, texts: pa.Array) -> SparseFeatures:
        """Compute term frequency features as ln(1 + occurrences per 100 words).

        Shorter texts are treated as 100 words long, so that one word cannot dominate the score.
        """
        width = max(len(self.hashes), 1)
        flat_indices = [np.zeros(0, np.int64)]
        n_words = np.zeros(len(texts))
        for row_idx, hashes in self._hasher.terms(texts):
            n_words += np.bincount(row_idx[hashes & 1 == 1], minlength=len(texts))
            candidates = np.flatnonzero(self._sieve[hashes >> (64 - self._SIEVE_BITS)])
            slots = np.searchsorted(self.hashes[:-1], hashes[candidates])
            flat_indices.append(
                (row_idx[candidates] * width + slots)[
                    self.hashes[slots] == hashes[candidates]
                ]
            )
        unique_indices, occurrences = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        row_idx, slots = np.divmod(unique_indices, width)
        values = np.log1p(occurrences / np.maximum(n_words[row_idx] / 100, 1))
        return SparseFeatures(slots, values, np.bincount(row_idx, minlength=len(texts)))

    def spellings(self, text: str, slots: np.ndarray) -> dict[int, str]:
        """Map ``slots`` to their term strings, recovered from ``text``."""
        terms_by_hash = (
            self._hasher.spellings(text, self.hashes[slots]) if len(slots) else {}
        )
        return {slot: terms_by_hash[self.hashes[slot]] for slot in slots.tolist()}


def _words(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and length of each word."""
    in_word = chars > 0
    is_joinable = np.pad((chars > 0) & (chars < _STANDALONE_FLAG), 1)
    same_word = is_joinable[1:] & is_joinable[:-1]
    word_starts = np.flatnonzero(in_word & ~same_word[:-1])
    return word_starts, np.flatnonzero(in_word & ~same_word[1:]) + 1 - word_starts


def _hash_words_and_stems(
    chars: np.ndarray, word_starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, hashes) for whole words, then for each stem length."""
    powers = np.full(lengths.max(initial=0), _HASH_MULTIPLIER).cumprod()
    weighted = (
        _mix_hash(chars[chars > 0].astype(np.uint64))
        * powers[concat_ranges(0, lengths)]
    )
    sums = np.cumulative_sum(weighted, include_initial=True)
    offsets = lengths_to_offsets(lengths)[:-1]
    yield np.arange(len(word_starts)), _mix_hash(
        sums[offsets + lengths] - sums[offsets]
    ) | 1
    for length in STEM_LENGTHS:
        word_idx = np.flatnonzero(lengths >= length)
        yield word_idx, _mix_hash(
            sums[offsets[word_idx] + length] - sums[offsets[word_idx]]
        ) << 1


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values * _HASH_MULTIPLIER
    return (mixed ^ (mixed >> 29)) * _HASH_MULTIPLIER
