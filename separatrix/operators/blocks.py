"""Apply NumPy functions to each group's rows together with large per-group side data.

A join would duplicate the side data, such as a cell of training vectors or a set of matrices, on
every row. Instead, rows are partitioned into blocks of bounded size, and each block gets one copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.types import StructType

from separatrix.functions.arrow import key_tuples, release_memory, group_indices_by_key
from separatrix.functions.sql import aggregate, quote_all
from separatrix.operators.lookup import Lookup
from separatrix.session import shuffle_partitions

# Blocks should be small enough to use all cores, but large enough to amortise the side data copy.
MIN_BLOCK_ROWS = 2_000
MAX_BLOCK_ROWS = 100_000

# Release working memory after processing a block of at least this many bytes.
_LARGE_BLOCK_BYTES = 1 << 20


def apply_in_blocks(
    rows: DataFrame,
    companions: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    max_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Call ``function`` on each block of ``rows`` and the ``companions`` with the same keys.

    ``rows`` must have a ``row_id`` column. Each key's side data in ``companions`` must be bounded
    in size, and may be empty.
    """
    spark = rows.sparkSession
    counts = aggregate(rows, keys, "count(*) AS _rows")
    group_sizes = Lookup(counts, keys, ["coalesce(sum(_rows), 0) AS total"])
    rows_per_core = (
        group_sizes.summary.total // spark.sparkContext.defaultParallelism + 1
    )
    # Block costs vary widely, so large inputs get several blocks per core to reduce skew.
    blocks_per_core = min(max(rows_per_core // (3 * MIN_BLOCK_ROWS), 1), 4)
    block_rows = min(
        max(rows_per_core // blocks_per_core, MIN_BLOCK_ROWS), MAX_BLOCK_ROWS, max_rows
    )
    n_blocks = f"int(ceil(_rows / {block_rows}))"
    n_partitions = shuffle_partitions(spark) * blocks_per_core
    n_partitions = min(
        n_partitions,
        max(group_sizes.summary.n_rows, 1) + group_sizes.summary.total // block_rows,
    )

    def group_by_block(df: DataFrame, block_expr: str) -> GroupedData:
        df = group_sizes.attach(df).selectExpr(
            "* EXCEPT (_rows)", f"{block_expr} AS _block"
        )
        key_hash = f"bigint(hash({', '.join(quote_all(keys)) or 0}))"
        partition_expr = f"int(pmod({key_hash} + _block, {n_partitions})) AS _task"
        # Re-alias the columns to avoid ambiguous references when both sides share lineage.
        df = df.selectExpr(
            *(f"{name} AS {name}" for name in quote_all(df.columns)), partition_expr
        )
        return df.repartitionById(n_partitions, "_task").groupBy(
            *quote_all(["_task", *keys, "_block"])
        )

    def process_block(block: pa.Table, side_data: pa.Table) -> pa.Table:
        result = function(block, side_data)
        if block.nbytes + side_data.nbytes >= _LARGE_BLOCK_BYTES:
            release_memory()
        return result

    row_blocks = group_by_block(rows, f"pmod(hash(row_id), {n_blocks})")
    side_blocks = group_by_block(companions, f"explode(sequence(0, {n_blocks} - 1))")
    return row_blocks.cogroup(side_blocks).applyInArrow(process_block, schema)


def apply_by_key(
    rows: DataFrame,
    companions: Lookup,
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Like ``apply_in_blocks``, but broadcast small ``companions`` to avoid shuffling ``rows``."""
    keys = companions.keys if keys is None else keys
    if not companions.is_small:
        return apply_in_blocks(rows, companions.frame, keys, function, schema)
    table = companions.frame.toArrow().combine_chunks()
    broadcast = rows.sparkSession.sparkContext.broadcast(
        (table, dict(group_indices_by_key(table, keys)))
    )

    def process_block(block: pa.Table) -> Iterator[pa.Table]:
        (side_data, indices), (key,) = broadcast.value, key_tuples(block[:1], keys)
        yield function(
            block, side_data.take(indices[key]) if key in indices else side_data[:0]
        )

    return map_by_key(rows, keys, process_block, schema)


def map_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], Iterable[pa.Table]],
    schema: StructType,
    max_bytes: int = 16 << 20,
) -> DataFrame:
    """Call ``function`` per key within each chunk of about ``max_bytes``, without a shuffle."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches, max_bytes):
            for _, indices in group_indices_by_key(chunk, keys):
                block = chunk if len(indices) == len(chunk) else chunk.take(indices)
                for result in function(block):
                    yield from result.to_batches()
        release_memory()

    return rows.mapInArrow(process_partition, schema)


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables, flushing once the buffer reaches ``max_bytes``."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(b.nbytes for b in buffer) >= max_bytes:
            chunk, buffer = pa.Table.from_batches(buffer).combine_chunks(), []
            yield chunk
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()
