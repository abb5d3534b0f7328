"""Executor-side byte-level BPE codec: chunk encoding, boundary re-encoding and decoding."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from separatrix.functions.arrow import to_ragged, to_vector
from separatrix.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    find_safe_split_points,
    to_bytes,
    to_strings,
)
from separatrix.llm.vocabulary import byte_alphabet

# Pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken can take quadratic time or overflow the stack on long input with no split points.
_FAST_PATH_CHARS = 16_384
_ID_BYTES = 4


@dataclass(frozen=True)
class ByteCodec:
    """Broadcast encoders and decode table for a vocabulary. Intermediate ids are packed int32."""

    quick: Broadcast
    general: Broadcast
    spellings: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, tokenizer_file: str) -> ByteCodec:
        """Load a lossless byte-level tokenizer saved in the ``tokenizers`` library format."""
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        config = json.loads(tokenizer_json)
        if not _is_lossless(config):
            raise ValueError(
                f"{tokenizer_file} is not a lossless byte-level BPE tokenizer"
            )
        char_to_byte = {
            character: byte for byte, character in enumerate(byte_alphabet())
        }
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocabulary = config["model"]["vocab"].items()
        ranks = {
            bytes(map(char_to_byte.get, t)): rank
            for t, rank in vocabulary
            if t not in special_tokens
        }
        fast_encoder = tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        token_bytes = pa.array(
            fast_encoder.decode_tokens_bytes(range(fast_encoder.n_vocab)),
            pa.large_binary(),
        )
        components = fast_encoder, Tokenizer.from_str(tokenizer_json), token_bytes
        return cls(*map(spark.sparkContext.broadcast, components))

    def encode_each(self, strings: pa.Array) -> list[bytes]:
        """Encode each string independently and return its packed token ids."""
        fast_encoder = self.quick.value
        options = {
            "allowed_special": fast_encoder.special_tokens_set,
            "disallowed_special": (),
        }

        def encode(string: str) -> np.ndarray:
            if len(string) <= _FAST_PATH_CHARS:
                return fast_encoder.encode_to_numpy(string, **options)
            encoding = self.general.value.encode(string, add_special_tokens=False)
            return np.array(encoding.ids, np.int32)

        return [encode(string).tobytes() for string in to_vector(strings)]

    def join(
        self, encoded: Sequence[bytes], chunks_per_text: np.ndarray
    ) -> pa.ListArray:
        """Merge packed per-chunk token ids into the token ids of each full text.

        Around each chunk boundary, the text is re-encoded up to the nearest safe split point on
        either side. Beyond those points, per-chunk and full-text tokenization match exactly.
        """
        ids, chunk_offsets = _unpack(encoded)
        data, token_offsets = to_bytes(self.spellings.value.take(ids))
        boundaries = token_offsets[chunk_offsets]
        text_offsets = boundaries[lengths_to_offsets(chunks_per_text)]
        splits = find_safe_split_points(data, text_offsets)
        next_split = np.searchsorted(splits, boundaries)
        dirty_spans = np.unique(next_split[splits[next_split] != boundaries]) - 1
        new_ids, new_offsets = _unpack(
            self.encode_each(to_strings(data, splits).take(dirty_spans))
        )

        # The result alternates between runs of original ids and runs of re-encoded ids.
        dirty_starts, dirty_ends = np.searchsorted(
            token_offsets, [splits[dirty_spans], splits[dirty_spans + 1]]
        )
        starts = _interleave(np.append(0, dirty_ends), len(ids) + new_offsets[:-1])
        ends = _interleave(
            np.append(dirty_starts, len(ids)), len(ids) + new_offsets[1:]
        )
        offset_shifts = lengths_to_offsets(
            np.diff(new_offsets) - (dirty_ends - dirty_starts)
        )
        text_starts = chunk_offsets[lengths_to_offsets(chunks_per_text)]
        lengths = np.diff(
            text_starts + offset_shifts[np.searchsorted(dirty_starts, text_starts)]
        )
        return to_ragged(
            np.append(ids, new_ids)[concat_ranges(starts, ends - starts)], lengths
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids, skipping unknown ids and replacing invalid UTF-8."""
        token_bytes = self.spellings.value
        ids = to_vector(id_lists.flatten().fill_null(-1))
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes)))
        data, token_offsets = to_bytes(token_bytes.take(valid_ids))
        lengths = to_vector(pc.list_value_length(id_lists).fill_null(0))
        raw = to_strings(data, token_offsets[lengths_to_offsets(lengths)]).view(
            pa.large_binary()
        )
        return pa.array(
            [text.decode(errors="replace") for text in to_vector(raw)], pa.string()
        )


def _is_lossless(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["model"]["type"] == "BPE"
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )


def _unpack(encoded: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // _ID_BYTES
    return np.frombuffer(b"".join(encoded), np.int32), lengths_to_offsets(lengths)


def _interleave(outer: np.ndarray, inner: np.ndarray) -> np.ndarray:
    return np.insert(outer, np.arange(1, len(outer)), inner)
