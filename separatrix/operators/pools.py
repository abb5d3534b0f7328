"""Stream many small groups (pools) through tasks, a few complete groups at a time.

If each group were collected into one row, thousands would arrive in a single batch. Keeping them
as plain rows means a task holds only one bounded chunk and one incomplete group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from separatrix.functions.arrow import to_vector
from separatrix.functions.sql import over, quote_all
from separatrix.operators.blocks import coalesce_batches
from separatrix.session import shuffle_partitions

STRETCH_BYTES = 4 << 20

# Approximate limit on the bytes sorted per task, to avoid spilling to disk.
SORTED_BYTES = 128 << 20


def partition_into_pools(
    df: DataFrame, keys: Sequence[str], size: str, n_rows: int = 0, width: int = 0
) -> DataFrame:
    """Sort each key's rows by id and flag the ``_first``. Pools of equal ``size`` are adjacent.

    The partition count grows with the expected ``n_rows`` and the ``width`` of their vectors.
    """
    n_bytes = n_rows * 8 * (width + len(df.columns) + 8)
    n_partitions = max(shuffle_partitions(df.sparkSession), n_bytes // SORTED_BYTES + 1)
    partitioned_df = df.repartition(n_partitions, *quote_all(keys))
    is_first_expr = f"row_number() {over(['_size', *keys], 'row_id')} = 1 AS _first"
    return partitioned_df.selectExpr("*", f"{size} AS _size").selectExpr(
        "* EXCEPT (_size)", is_first_expr
    )


def iter_complete_pools(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield ``partition_into_pools`` output in chunks of complete pools, with their boundaries."""
    remainder = []
    for chunk in coalesce_batches(batches, STRETCH_BYTES):
        table = pa.concat_tables([*remainder, chunk]).combine_chunks()
        boundaries = np.flatnonzero(to_vector(table["_first"]))
        if len(boundaries) > 1:
            yield table[: boundaries[-1]], boundaries
        remainder = [table[boundaries[-1] :]]
    for table in remainder:
        yield table, np.array([0, len(table)])
