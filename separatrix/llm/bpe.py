"""BPE encoding with chunk-level deduplication, and the corresponding decoding.

Texts are split into content-defined chunks. A chunk that occurs several times in the corpus is
encoded once and joined back to its documents; all other chunks are encoded in place. Chunk
boundaries are then re-encoded, so the token ids exactly match those of the whole text. Documents
with no shared chunks are never shuffled.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from separatrix.functions.arrow import to_ragged, to_vector
from separatrix.functions.sql import aggregate
from separatrix.functions.vectors import collect_in_order
from separatrix.llm.batches import map_slices
from separatrix.llm.chunks import SharedChunkFilter
from separatrix.llm.codec import ByteCodec
from separatrix.llm.rows import column, pack, unpack, sanitize_text
from separatrix.session import materialize

_IDS = "array<int>"
_CHUNKS = "array<struct<text: string, digest: binary>>"


def bpe_encode(
    docs: DataFrame,
    tokenizer_file: str,
    text: str = "text",
    chunk_bytes: int = 1024,
    filter_bytes: int = 32 << 20,
) -> DataFrame:
    """Replace the ``text`` column with ``token_ids`` from a byte-level BPE tokenizer.

    No BOS or EOS token is added, and special token strings are encoded as special tokens. Null and
    empty texts produce no ids. Each input row yields one output row, including duplicates, and no
    id column is required. An existing ``token_ids`` column is overwritten.

    ``chunk_bytes`` is the mean chunk size. ``filter_bytes`` caps the broadcast Bloom filter of
    shared chunks; a saturated filter causes more texts to be shuffled. Neither affects the ids.
    """
    codec = ByteCodec.load(docs.sparkSession, tokenizer_file)
    content = sanitize_text(text)
    shared = SharedChunkFilter.find(docs, content, chunk_bytes, filter_bytes)
    other_cols = [name for name in docs.columns if name != text]

    unshared_ids = map_slices(partial(_encode_unshared, codec, shared), content, _IDS)
    unshared_docs = pack(docs, other_cols, token_ids=unshared_ids).where(
        "token_ids IS NOT NULL"
    )
    chunks = map_slices(partial(_split_shared_texts, shared), content, _CHUNKS)
    chunked_docs = pack(docs, other_cols, chunks=chunks).where("size(chunks) > 0")
    return unpack(
        unshared_docs.unionByName(_encode_with_shared_chunks(chunked_docs, codec)),
        "token_ids",
    )


def bpe_decode(
    df: DataFrame, tokenizer_file: str, ids: str = "token_ids", text: str = "text"
) -> DataFrame:
    """Decode token ids, including special tokens, into a new or existing ``text`` column.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    sequences are replaced with U+FFFD.
    """
    codec = ByteCodec.load(df.sparkSession, tokenizer_file)
    return df.withColumn(text, map_slices(codec.decode, column(ids), "string"))


def _encode_with_shared_chunks(chunked_docs: DataFrame, codec: ByteCodec) -> DataFrame:
    # Materialize so that the generated row ids stay stable.
    chunked_docs = materialize(
        chunked_docs.withColumn("number", F.monotonically_increasing_id())
    )
    occurrences = chunked_docs.selectExpr(
        "number", "posexplode(chunks) AS (place, chunk)"
    )
    occurrences = occurrences.select("number", "place", "chunk.*").where(
        "digest IS NOT NULL"
    )

    ids = map_slices(
        lambda chunks: pa.array(codec.encode_each(chunks)), F.col("text"), "binary"
    )
    encoded = (
        occurrences.select("digest", "text")
        .distinct()
        .select("digest", ids.alias("ids"))
    )
    # Both sides are shuffled only for this join, so Spark can split skewed partitions (hot chunks).
    joined = occurrences.drop("text").join(encoded.hint("merge"), "digest")
    shared_ids = aggregate(
        joined, ["number"], f"{collect_in_order('ids', 'place')} AS borrowed"
    )

    unshared_expr = (
        "transform(chunks, chunk -> IF(chunk.digest IS NULL, chunk.text, NULL)) AS own"
    )
    parts = chunked_docs.selectExpr("number", "row", unshared_expr).join(
        shared_ids.hint("merge"), "number"
    )
    token_ids = map_slices(
        partial(_assemble_token_ids, codec), F.struct("own", "borrowed"), _IDS
    )
    return parts.select("row", token_ids.alias("token_ids"))


def _encode_unshared(
    codec: ByteCodec, shared: SharedChunkFilter, texts: pa.Array
) -> pa.Array:
    """Encode texts that have no shared chunks, returning null for the rest."""
    chunks, is_shared = shared.cut(texts)
    has_no_shared = ~chunks.texts_with(is_shared)
    encoded = codec.encode_each(chunks.strings.filter(has_no_shared[chunks.owner]))
    ids = codec.join(encoded, chunks.per_text * has_no_shared)
    return pa.ListArray.from_arrays(
        ids.offsets, ids.values, mask=pa.array(~has_no_shared)
    )


def _split_shared_texts(shared: SharedChunkFilter, texts: pa.Array) -> pa.Array:
    """Return the chunks of texts that contain a shared chunk. Only shared chunks have a digest."""
    chunks, is_shared = shared.cut(texts)
    has_shared = chunks.texts_with(is_shared)
    fields = [
        chunks.strings.cast(pa.string()),
        pa.array(chunks.digests, pa.binary(), ~is_shared),
    ]
    chunk_structs = pa.StructArray.from_arrays(fields, ["text", "digest"])
    return to_ragged(
        chunk_structs.filter(has_shared[chunks.owner]), chunks.per_text * has_shared
    )


def _assemble_token_ids(codec: ByteCodec, parts: pa.StructArray) -> pa.Array:
    """Encode unshared chunks, merge in the shared chunks' ids, and re-encode the boundaries."""
    unshared_chunks, shared_ids = parts.flatten()
    chunks = unshared_chunks.flatten()
    is_shared = to_vector(chunks.is_null())
    encoded = np.empty(len(chunks), object)
    encoded[is_shared] = to_vector(shared_ids.flatten())
    encoded[~is_shared] = np.array(codec.encode_each(chunks.drop_null()), object)
    return codec.join(encoded, to_vector(pc.list_value_length(unshared_chunks)))
