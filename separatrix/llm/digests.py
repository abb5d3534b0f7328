"""SHA-256 digests of texts that are split across rows because they may not fit in one."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from separatrix.functions.arrow import build_output_schema
from separatrix.functions.sql import project, quote


def digest_pieces(
    pieces: DataFrame, key: str, order_col: str, text_cols: Sequence[str]
) -> DataFrame:
    """Return a hex digest per ``key`` of each text column, concatenated in ``order_col`` order.

    SHA-256 is inherently sequential, so a single task reads all rows for a key. Rows are streamed
    from a sort that can spill to disk, and only the hash state is kept in memory.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, hashers = None, {}

        def finalize_digests() -> pa.RecordBatch:
            digests = {name: [hasher.hexdigest()] for name, hasher in hashers.items()}
            return pa.record_batch({key: current_key} | digests)

        for batch in batches:
            for row in range(batch.num_rows):
                row_key = batch[key].take([row])
                if current_key is None or not row_key.equals(current_key):
                    if current_key is not None:
                        yield finalize_digests()
                    current_key, hashers = row_key, {
                        name: hashlib.sha256() for name in text_cols
                    }
                for name, hasher in hashers.items():
                    hasher.update(batch[name][row].as_buffer() or b"")
        if current_key is not None:
            yield finalize_digests()

    df = project(pieces, key, order_col, *text_cols).repartition(quote(key))
    schema = build_output_schema(df, [key], dict.fromkeys(text_cols, StringType()))
    return df.sortWithinPartitions(quote(key), quote(order_col)).mapInArrow(
        hash_partition, schema
    )
