"""Near-duplicate detection using SimHash.

Each distinct fingerprint is searched once, similar ones are linked using BK-trees, and each
connected component forms a group. Only ids and fingerprints are shuffled until duplicate removal.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from separatrix.functions.arrow import to_ragged, to_vector
from separatrix.functions.sql import aggregate
from separatrix.llm.batches import (
    lengths_to_offsets,
    map_slices,
    concat_ranges,
    split_words,
)
from separatrix.llm.bk_trees import hamming_links
from separatrix.llm.components import connected_components
from separatrix.llm.rows import column, pack, unpack, sanitize_text
from separatrix.operators.lookup import Lookup, join_salted
from separatrix.operators.ordered import top_n_per_group
from separatrix.session import materialize

_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


@dataclass(frozen=True)
class SimHash:
    """Fingerprints texts and links those within a Hamming distance of ``max_distance``.

    Text is lower-cased (A-Z only) and split on ASCII whitespace. A shingle is ``shingle_words``
    words joined by spaces; a shorter text is one shingle. A fingerprint bit is set if it is set in
    over half of the shingles' XXH64 hashes. Null or blank texts have fingerprint 0 and are linked
    like any other. ``shard_rows`` limits task size and does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    shard_rows: int = 50_000

    def fingerprint(self, text: str | Column) -> Column:
        """Return the fingerprint of the full text as a signed 64-bit integer."""
        return map_slices(
            self._fingerprints, sanitize_text(text), "long", 1 << 20, row_bytes=256
        )

    def groups(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's id, ``fingerprint`` and ``component_id`` (its group's minimum id).

        Duplicate rows are preserved. Null ids are included, but ``component_id`` is null only if
        all ids in the group are null. Other columns are dropped. Empty input gives empty output.
        """
        df = self._rooted(pack(docs, [id_col], fingerprint=self.fingerprint(text_col)))
        component_ids = df.groupBy("root").agg(
            F.min(F.col("row")[id_col]).alias("component_id")
        )
        return unpack(
            join_salted(df, component_ids, ["root"], "inner"),
            "fingerprint",
            "component_id",
        )

    def deduplicate(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Keep exactly one unmodified row per group, choosing the smallest id (nulls last).

        The lookup table only covers groups of two or more rows. If it is small enough it is
        broadcast, and text is shuffled only for rows that duplicate both id and text. Empty input
        gives empty output.
        """
        key = F.concat_ws(
            ":", column(id_col).cast("string"), F.xxhash64(sanitize_text(text_col))
        )
        fingerprints = pack(
            docs, [], id=column(id_col), key=key, fingerprint=self.fingerprint(text_col)
        )
        key_counts = aggregate(
            self._rooted(fingerprints.drop("row")),
            ["root", "id", "key"],
            "count(*) AS n",
        )
        canonical_key_expr = "min(struct(id IS NULL, id, key)).key AS chosen"
        groups = aggregate(
            key_counts, ["root"], canonical_key_expr, "sum(n) AS size"
        ).where("size > 1")
        duplicates = join_salted(key_counts, groups, ["root"], "inner").where(
            "key <> chosen OR n > 1"
        )
        duplicates = duplicates.selectExpr("key", "key = chosen AS stays")
        duplicate_lookup = Lookup(duplicates, ["key"], ["any(stays) AS repeats"])

        flagged = duplicate_lookup.attach(pack(docs, key=key), "left")
        unique_docs = unpack(flagged.where("stays IS NULL"))
        if not duplicate_lookup.summary.repeats:
            return unique_docs
        tiebreak_cols = [
            F.col("row")[name] for name in docs.columns if name != text_col
        ]
        tied_docs = flagged.where("stays").withColumn(
            "tie", F.struct(*tiebreak_cols).cast("string")
        )
        return unique_docs.union(unpack(top_n_per_group(tied_docs, ["key"], "tie")))

    def _rooted(self, fingerprints: DataFrame) -> DataFrame:
        """Add ``root``, the minimum fingerprint in each row's connected component."""
        fingerprints = materialize(fingerprints)
        roots = connected_components(
            hamming_links(fingerprints, self.max_distance, self.shard_rows)
        )
        roots = roots.withColumnRenamed("node", "fingerprint")
        joined = join_salted(fingerprints, roots, ["fingerprint"], "left")
        return materialize(joined.withColumn("root", F.coalesce("root", "fingerprint")))

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        words, text_indices = split_words(pc.ascii_lower(texts))
        n_words = np.bincount(text_indices, minlength=len(texts))
        width = np.minimum(n_words, self.shingle_words)
        n_shingles = n_words - np.maximum(width - 1, 0)
        starts = concat_ranges(lengths_to_offsets(n_words)[:-1], n_shingles)
        widths = width.repeat(n_shingles)
        ngrams = to_ragged(
            words.cast(pa.binary()).take(concat_ranges(starts, widths)), widths
        )
        shingles = to_vector(pc.binary_join(ngrams, b" "))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(self.seed)), "<u8"
        )

        # Building a histogram per byte is faster than counting each of the 64 bits separately.
        bin_offsets = np.repeat(np.arange(len(texts)) * 256, n_shingles)
        bit_counts = [
            np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
            @ _BYTE_BITS
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
        return pa.array(
            np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()
        )
