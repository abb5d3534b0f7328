"""Repetition, script and tokenizer fertility metrics for quality rules, per batch of full texts."""

from __future__ import annotations

import base64
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

from separatrix.functions.arrow import to_ragged, to_vector
from separatrix.llm.batches import (
    lengths_to_offsets,
    split_by_size,
    split_words,
    to_bytes,
)
from separatrix.llm.codec import SPLIT_PATTERN

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FERTILITY = ("chars_per_token", "fallback_share", "token_entropy")
MEASURES_TYPE = ", ".join(
    [
        *(f"{name} long" for name in COUNTS),
        "script string",
        *(f"{name} double" for name in FERTILITY),
    ]
)

# Recognised Unicode scripts, preceded by labels for no letters and for letters of any other script.
NO_SCRIPT = "None"
SCRIPTS = (
    *(NO_SCRIPT, "Other"),
    *("Latin", "Greek", "Cyrillic", "Armenian", "Hebrew", "Arabic", "Devanagari"),
    *(
        "Bengali",
        "Tamil",
        "Thai",
        "Georgian",
        "Ethiopic",
        "Han",
        "Hangul",
        "Katakana",
        "Hiragana",
    ),
)

# Unicode planes above this one contain no letters.
_LAST_LETTER_PLANE = 3

_SYMBOLS = "[#*$%&|<>]"
_REPEAT_WINDOW = 3
_WORD_BATCH_SIZE = 50_000
# tiktoken can take quadratic time on longer words, so they use an equivalent heap-based BPE merge.
_LONG_WORD_THRESHOLD = 4096


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer and a mask of its fallback tokens (raw bytes, not whole characters)."""

    engine: Broadcast
    is_fallback: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Load a SentencePiece ``.model`` file or a ``.tiktoken`` BPE ranks file."""
        content = Path(path).read_bytes()
        if path.endswith(".model"):
            tokenizer = sentencepiece.SentencePieceProcessor(model_proto=content)
            is_fallback = [
                tokenizer.is_byte(i) or tokenizer.is_unknown(i)
                for i in range(len(tokenizer))
            ]
        else:
            lines = map(bytes.split, content.splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
            tokenizer = tiktoken.Encoding(
                "corpus",
                pat_str=SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            tokens = sorted(ranks, key=ranks.get)
            is_fallback = [
                token.decode(errors="ignore").encode() != token for token in tokens
            ]
        return cls(spark.sparkContext.broadcast(tokenizer), np.array(is_fallback))

    def tokenize(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, encoded as if preceded by a space."""
        batches = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            ids = self._encode(
                to_vector(words[start : start + _WORD_BATCH_SIZE]).tolist()
            )
            flat_ids = np.fromiter(chain.from_iterable(ids), np.int32)
            batches.append(to_ragged(flat_ids, np.fromiter(map(len, ids), np.int64)))
        return pa.concat_arrays(batches)

    def _encode(self, words: list[str]) -> list[list[int]]:
        tokenizer = self.engine.value
        if isinstance(tokenizer, sentencepiece.SentencePieceProcessor):
            return tokenizer.encode(words, num_threads=1)
        encode = tokenizer.encode_ordinary

        def encode_with_heap(word: str) -> list[int]:
            pieces = regex.findall(SPLIT_PATTERN, word)
            return [
                token for piece in pieces for token in _merge(piece.encode(), tokenizer)
            ]

        return [
            (encode if len(word) < _LONG_WORD_THRESHOLD else encode_with_heap)(
                " " + word
            )
            for word in words
        ]


def _merge(piece: bytes, tokenizer: tiktoken.Encoding) -> list[int]:
    """Apply BPE merges until none remain, taking the lowest rank first and the leftmost on ties."""

    def push_candidate(start: int, stop: int) -> None:
        with suppress(KeyError):
            heappush(
                heap, (tokenizer.encode_single_token(piece[start:stop]), start, stop)
            )

    heap, size = [], len(piece)
    push_candidate(0, size)
    if heap:
        return [heap[0][0]]
    next_offset = {start: start + 1 for start in range(size)}
    prev_offset = {stop: start for start, stop in next_offset.items()}
    for start in range(size - 1):
        push_candidate(start, start + 2)
    while heap:
        _, start, stop = heappop(heap)
        if next_offset.get(next_offset.get(start)) == stop:
            del next_offset[next_offset[start]]
            next_offset[start], prev_offset[stop] = stop, start
            if start > 0:
                push_candidate(prev_offset[start], stop)
            if stop < size:
                push_candidate(start, next_offset[stop])
    return [
        tokenizer.encode_single_token(piece[start:stop])
        for start, stop in next_offset.items()
    ]


@dataclass(frozen=True)
class TextProfiler:
    """Computes text metrics. Each distinct word in a batch is tokenised once per vocabulary."""

    vocabularies: Sequence[Vocabulary]
    script_of: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, vocabulary_files: Sequence[str]) -> TextProfiler:
        """Create a profiler that averages fertility metrics over the given vocabularies."""
        characters = "".join(map(chr, range((_LAST_LETTER_PLANE + 1) << 16)))
        script_lookup = np.zeros(len(characters), np.uint8)
        patterns = [r"\p{L}", *(rf"\p{{Script={script}}}" for script in SCRIPTS[2:])]
        for script_id, pattern in enumerate(patterns, 1):
            for match in regex.finditer(pattern + "+", characters):
                script_lookup[match.start() : match.end()] = script_id
        return cls(
            [Vocabulary.load(spark, path) for path in vocabulary_files], script_lookup
        )

    def measure(self, texts: pa.Array) -> pa.StructArray:
        """Compute the ``MEASURES_TYPE`` fields per text. Fertility is null if it has no words."""
        slices = split_by_size(to_vector(pc.binary_length(texts)) + 64, 1 << 19)
        words, text_indices = zip(*(split_words(texts[span]) for span in slices))
        encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
        word_stats = self._describe(encoded.dictionary)
        word_ids = np.split(
            to_vector(encoded.indices), np.cumsum(list(map(len, text_indices)))[:-1]
        )
        chunks = zip((texts[span] for span in slices), word_ids, text_indices)
        return pa.concat_arrays([self._measure(*chunk, word_stats) for chunk in chunks])

    def _describe(self, words: pa.Array) -> _WordStats:
        char_counts = to_vector(pc.utf8_length(words))
        code_points = np.frombuffer(
            to_bytes(words)[0].tobytes().decode().encode("utf-32-le"), np.int32
        )
        scripts = self.script_of.take(code_points, mode="clip")
        return _WordStats(
            char_counts,
            to_vector(pc.count_substring_regex(words, _SYMBOLS)),
            np.maximum.reduceat(scripts, lengths_to_offsets(char_counts)[:-1]),
            [vocabulary.tokenize(words) for vocabulary in self.vocabularies],
        )

    def _measure(
        self,
        texts: pa.Array,
        word_ids: np.ndarray,
        text_indices: np.ndarray,
        word_stats: _WordStats,
    ) -> pa.StructArray:
        def sum_per_text(values: np.ndarray | None) -> np.ndarray:
            return np.bincount(text_indices, values, len(texts)).astype(np.int64)

        char_counts = word_stats.chars[word_ids]
        n_words = sum_per_text(None)
        word_chars = sum_per_text(char_counts)
        bins = text_indices * len(SCRIPTS) + word_stats.script[word_ids]
        chars_by_script = np.bincount(
            bins, char_counts, len(texts) * len(SCRIPTS)
        ).reshape(len(texts), -1)
        chars_by_script[:, 0] = 0
        fertility = [
            _fertility(
                tokens.take(word_ids), text_indices, word_chars, vocabulary.is_fallback
            )
            for vocabulary, tokens in zip(self.vocabularies, word_stats.tokens)
        ]
        fields = [
            n_words,
            word_chars,
            sum_per_text(word_stats.symbols[word_ids]),
            _count_duplicate_lines(texts),
            sum_per_text(_in_repeated_window(word_ids, text_indices)),
            pa.array(SCRIPTS).take(chars_by_script.argmax(axis=1)),
            *(pa.array(mean, mask=n_words == 0) for mean in np.mean(fertility, axis=0)),
        ]
        return pa.StructArray.from_arrays(fields, [*COUNTS, "script", *FERTILITY])


@dataclass(frozen=True)
class _WordStats:
    """Statistics for each distinct word in a batch."""

    chars: np.ndarray
    symbols: np.ndarray
    script: np.ndarray
    tokens: list[pa.ListArray]


def _fertility(
    tokens: pa.ListArray,
    text_indices: np.ndarray,
    char_counts: np.ndarray,
    is_fallback: np.ndarray,
) -> list[np.ndarray]:
    """Compute each text's characters per token, byte fallback ratio and token entropy in bits.

    Uses order-2 Renyi (collision) entropy, based on the probability that two of a text's tokens are
    equal. Unlike Shannon entropy it can be estimated without length bias, so the same thresholds
    apply to all texts.
    """
    text_indices = np.repeat(text_indices, to_vector(tokens.value_lengths()))
    pairs, counts = np.unique(
        text_indices << 32 | to_vector(tokens.flatten()), return_counts=True
    )
    pair_texts = pairs >> 32
    pair_tokens = pairs & 0xFFFFFFFF
    n_tokens = np.maximum(np.bincount(pair_texts, counts, len(char_counts)), 1)
    collisions = np.bincount(pair_texts, counts * (counts - 1), len(char_counts))
    return [
        char_counts / n_tokens,
        np.bincount(pair_texts, counts * is_fallback[pair_tokens], len(char_counts))
        / n_tokens,
        np.log2((n_tokens * (n_tokens - 1) + 1) / (collisions + 1)),
    ]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines), "")
    text_indices = to_vector(pc.list_parent_indices(lines_per_text).filter(has_word))
    keys = np.sort(text_indices << 32 | _factorize(lines.filter(has_word)))
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _in_repeated_window(word_ids: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of words that belong to an n-gram occurring more than once in the same text."""
    starts = np.flatnonzero(
        text_indices[: 1 - _REPEAT_WINDOW] == text_indices[_REPEAT_WINDOW - 1 :]
    )
    ngram_ids = text_indices[starts]
    for offset in range(_REPEAT_WINDOW):
        ngram_ids = _factorize(pa.array(ngram_ids << 32 | word_ids[starts + offset]))
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    mask = np.zeros(len(word_ids), bool)
    mask[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return mask


def _factorize(values: pa.Array) -> np.ndarray:
    """Dictionary-encode values as dense integer codes, one per distinct value."""
    return to_vector(values.dictionary_encode().indices).astype(np.int64)
