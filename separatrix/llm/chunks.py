"""Content-defined chunking, and a Bloom filter for chunks that are duplicated in a corpus."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from separatrix.functions.arrow import to_ragged, to_vector
from separatrix.llm.batches import map_slices, to_bytes, to_strings
from separatrix.session import materialize

WINDOW_BYTES = 16
_HASH_BASE = 40503
_BYTE_HASHES = np.array(
    [xxhash.xxh32_intdigest(bytes([b])) >> 16 for b in range(256)], np.uint16
)
# Four 6-bit fields of a chunk's key select its bits within a single Bloom filter word.
_BLOOM_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class Chunks:
    """The ordered chunks of a batch of texts, each with a 128-bit digest."""

    strings: pa.Array
    digests: list[bytes]
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, chunk_bytes: int) -> Chunks:
        """Split texts at character boundaries where the rolling hash falls below a threshold.

        Split points depend only on nearby bytes, so a passage splits the same way in every text.
        """
        data, text_offsets = to_bytes(texts)
        splits = np.flatnonzero(_rolling_hash(data[:-1]) <= 0xFFFF // chunk_bytes) + 1
        text_start = text_offsets[np.searchsorted(text_offsets, splits, "right") - 1]
        splits = splits[
            (splits - text_start >= WINDOW_BYTES) & (data[splits] & 0xC0 != 0x80)
        ]
        splits = np.union1d(
            splits[np.diff(splits, prepend=0) >= WINDOW_BYTES], text_offsets
        )
        strings = to_strings(data, splits)
        digests = list(
            map(xxhash.xxh3_128_digest, to_vector(strings.view(pa.large_binary())))
        )
        return cls(strings, digests, np.diff(np.searchsorted(splits, text_offsets)))

    @property
    def keys(self) -> np.ndarray:
        """The first 64 bits of each digest, as an integer."""
        return np.frombuffer(b"".join(self.digests), np.int64)[::2]

    @property
    def owner(self) -> np.ndarray:
        """The index of each chunk's source text."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)

    def texts_with(self, chunk_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the texts that contain any chunk selected by ``chunk_mask``."""
        return np.bincount(self.owner[chunk_mask], minlength=len(self.per_text)) > 0


def _rolling_hash(data: np.ndarray) -> np.ndarray:
    """Compute the polynomial hash of the window ending at each byte, by doubling the window."""
    hashes = _BYTE_HASHES[data]
    for span in (1 << power for power in range(WINDOW_BYTES.bit_length() - 1)):
        hashes[span:] += hashes[:-span] * np.uint16(pow(_HASH_BASE, span, 1 << 16))
    return hashes


@dataclass(frozen=True)
class SharedChunkFilter:
    """A Bloom filter of chunks that occur at least twice. False positives are possible."""

    chunk_bytes: int
    words: Broadcast

    @classmethod
    def find(
        cls, docs: DataFrame, text: Column, chunk_bytes: int, filter_bytes: int
    ) -> SharedChunkFilter:
        """Build the filter by counting chunks across all texts. Only chunk keys are shuffled."""
        keys = map_slices(
            partial(_compute_chunk_keys, chunk_bytes=chunk_bytes), text, "array<long>"
        )
        counts = docs.select(F.explode(keys).alias("key")).groupBy("key").count()
        shared_keys = materialize(counts.where("count > 1").select("key"))
        words = np.zeros(
            max(1, min(shared_keys.count() // 2, filter_bytes // 8)), np.int64
        )
        bits = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {s}) & 63))" for s in _BLOOM_SHIFTS
        )
        word_masks = shared_keys.groupBy(F.pmod("key", F.lit(len(words))).alias("word"))
        word_masks = word_masks.agg(F.expr(f"bit_or({bits}) AS bits")).toArrow()
        words[to_vector(word_masks["word"])] = to_vector(word_masks["bits"])
        return cls(chunk_bytes, docs.sparkSession.sparkContext.broadcast(words))

    def cut(self, texts: pa.Array) -> tuple[Chunks, np.ndarray]:
        """Split texts and return the chunks with a mask of those that may be shared."""
        chunks = Chunks.of(texts, self.chunk_bytes)
        keys, words = chunks.keys, self.words.value
        bits = np.bitwise_or.reduce(
            [1 << (keys >> shift & 63) for shift in _BLOOM_SHIFTS]
        )
        return chunks, words[keys % len(words)] & bits == bits


def _compute_chunk_keys(texts: pa.Array, chunk_bytes: int) -> pa.Array:
    chunks = Chunks.of(texts, chunk_bytes)
    return to_ragged(chunks.keys, chunks.per_text)
