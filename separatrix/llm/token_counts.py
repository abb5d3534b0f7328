"""Exact BPE token counts using vectorised merges over ragged arrays.

The distinct words in a slice of texts are flattened into one symbol array. Each iteration applies
the lowest-ranked merge of every pre-token at once. Pre-tokens with no remaining merge are removed
and their symbol count is recorded. Tokens are never materialized as strings or lists.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from separatrix.functions.arrow import to_vector
from separatrix.llm.batches import (
    lengths_to_offsets,
    split_by_size,
    map_slices,
    find_safe_split_points,
    to_bytes,
    to_strings,
)
from separatrix.llm.rows import sanitize_text
from separatrix.llm.vocabulary import byte_alphabet

_NO_MERGE = np.iinfo(np.int32).max
# Large slices gain more from word deduplication; small symbol arrays fit in the CPU cache.
_SLICE_BYTES = 12 << 20
_MERGE_BYTES = 256 << 10
# A space followed by lower-case Latin letters: a single pre-token that no normaliser changes.
_PLAIN_WORD = "^ [a-zß-öø-ÿ]+$"


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add an ``n_tokens`` column with the byte-level BPE token count of each full text.

    ``tokenizer_file`` uses the ``tokenizers`` library format, and the counts match that library's
    without added BOS or EOS tokens. A special token in the text counts as one token. Null and
    empty texts count as zero. Rows are not shuffled or deduplicated, and an existing ``n_tokens``
    column is overwritten.
    """
    counter = TokenCounter.load(tokenizer_file)
    counts = map_slices(counter.count, sanitize_text(text), "long", _SLICE_BYTES)
    return docs.withColumn("n_tokens", counts)


@dataclass(frozen=True)
class Merges:
    """BPE merge table: sorted ``pairs``, their ``ranks``, and each rank's token ID in ``product``.

    ``joins`` indicates, for each pair of bytes, whether any merge spans the boundary between them.
    """

    pairs: np.ndarray
    ranks: np.ndarray
    product: np.ndarray
    joins: np.ndarray

    @classmethod
    def of(cls, vocabulary: dict[str, int], merges: list[list[str] | str]) -> Merges:
        """Build the table from merges listed in ascending rank order."""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        pairs = np.array(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges]
        )
        merged_ids = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )
        ranks = np.argsort(pairs).astype(np.int32)
        char_to_byte = {
            character: byte for byte, character in enumerate(byte_alphabet())
        }
        joins = np.zeros((256, 256), bool)
        for left, right in merges:
            joins[char_to_byte[left[-1]], char_to_byte[right[0]]] = True
        return cls(pairs[ranks], ranks, merged_ids, joins)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each symbol pair, or ``_NO_MERGE`` if it has none."""
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs[:-1], pairs)
        return np.where(self.pairs[indices] == pairs, self.ranks[indices], _NO_MERGE)

    def survivors(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the symbol count of each non-empty sequence after applying all merges."""
        counts = np.zeros(len(lengths), np.int64)
        active = np.arange(len(lengths))
        # ranks[i] is the merge rank of symbols i and i + 1 within the same sequence.
        ranks = self.rank(symbols, np.roll(symbols, -1))
        while len(active):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            has_merge = min_ranks != _NO_MERGE
            counts[active] = lengths

            seq_ids = np.repeat(np.arange(len(active)), lengths)
            keep_mask = has_merge[seq_ids]
            merge_idx = _drop_overlaps(
                np.flatnonzero(keep_mask & (ranks == min_ranks[seq_ids]))
            )
            symbols[merge_idx] = self.product[ranks[merge_idx]]
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            keep_mask[merge_idx + 1] = False
            lengths = (
                lengths - np.bincount(seq_ids[merge_idx], minlength=len(active))
            )[has_merge]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            active = active[has_merge]

            stale_idx = np.flatnonzero(ranks[:-1] < 0)
            ranks[stale_idx] = self.rank(symbols[stale_idx], symbols[stale_idx + 1])
        return counts


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Drop overlapping merges in runs such as ``aaaaa``, keeping every other pair from the left."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    run_start = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_start) & 1 == 0]


@dataclass(frozen=True)
class TokenCounter:
    """Tokenizer components needed to count tokens. Size depends only on the tokenizer file."""

    normalizer: Normalizer | None
    pre_tokenizer: PreTokenizer
    special: re.Pattern
    inner_symbol: np.ndarray
    final_symbol: np.ndarray
    merges: Merges

    @classmethod
    def load(cls, tokenizer_file: str) -> TokenCounter:
        """Load a byte-level BPE tokenizer, with or without an end-of-word suffix."""
        raw_json = Path(tokenizer_file).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(raw_json)
        model = json.loads(raw_json)["model"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        if model["type"] != "BPE" or not all(
            c + suffix in vocabulary for c in byte_alphabet()
        ):
            raise ValueError(f"{tokenizer_file} is not a byte-level BPE tokenizer")
        added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        return cls(
            tokenizer.normalizer,
            tokenizer.pre_tokenizer,
            re.compile(
                "|".join(map(re.escape, sorted(added, key=len, reverse=True))) or "(?!)"
            ),
            np.array([vocabulary[c] for c in byte_alphabet()], np.int32),
            np.array([vocabulary[c + suffix] for c in byte_alphabet()], np.int32),
            Merges.of(vocabulary, model["merges"]),
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        data, text_offsets = to_bytes(texts)
        word_offsets = find_safe_split_points(data, text_offsets)
        words = to_strings(data, word_offsets).dictionary_encode()
        tokens_per_word = np.zeros(len(words.dictionary), np.int32)
        for chunk in split_by_size(
            to_vector(pc.binary_length(words.dictionary)), _MERGE_BYTES
        ):
            tokens_per_word[chunk] = self._count_words(words.dictionary[chunk])
        token_offsets = lengths_to_offsets(tokens_per_word[to_vector(words.indices)])
        return pa.array(
            np.diff(token_offsets[np.searchsorted(word_offsets, text_offsets)])
        )

    def _count_words(self, words: pa.Array) -> np.ndarray:
        is_plain = to_vector(pc.match_substring_regex(words, _PLAIN_WORD))
        counts = np.zeros(len(words), np.int64)
        plain_words = words.filter(is_plain)
        if self._pre_tokens(" a") == ["a"]:
            plain_words = pc.ascii_ltrim_whitespace(plain_words)
        data, offsets = to_bytes(plain_words)
        counts[is_plain] = self._merge(data, np.diff(offsets))
        counts[~is_plain] = self._count_irregular(words.filter(~is_plain).to_pylist())
        return counts

    def _count_irregular(self, words: list[str]) -> np.ndarray:
        """Count tokens in words that require the tokenizer's normaliser and pre-tokenizer."""
        pre_tokens, offsets, n_special = [], [0], []
        for word in words:
            segments = self.special.split(word)
            for segment in segments:
                pre_tokens += self._pre_tokens(segment)
            offsets.append(len(pre_tokens))
            n_special.append(len(segments) - 1)
        char_to_byte = np.zeros(512, np.uint8)
        char_to_byte[list(map(ord, byte_alphabet()))] = np.arange(256)
        data = char_to_byte[
            np.frombuffer("".join(pre_tokens).encode("utf-32-le"), np.uint32)
        ]
        counts = self._merge(data, np.fromiter(map(len, pre_tokens), np.int64))
        return np.diff(lengths_to_offsets(counts)[offsets]) + n_special

    def _pre_tokens(self, text: str) -> list[str]:
        if self.normalizer is not None:
            text = self.normalizer.normalize_str(text)
        return [pre_token for pre_token, _ in self.pre_tokenizer.pre_tokenize_str(text)]

    def _merge(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        symbols = self.inner_symbol[data]
        last_idx = lengths.cumsum() - 1
        symbols[last_idx] = self.final_symbol[data[last_idx]]
        # Split at boundaries no merge can span, to avoid rescanning a long word for every merge.
        is_end = np.append(~self.merges.joins[data[:-1], data[1:]], True)[: len(data)]
        is_end[last_idx] = True
        segment_ends = np.flatnonzero(is_end)
        counts = self.merges.survivors(symbols, np.diff(segment_ends, prepend=-1))
        return np.diff(
            counts.cumsum()[np.searchsorted(segment_ends, last_idx)], prepend=0
        )
