"""Helpers for running streaming queries that write to a table store."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from separatrix.functions.arrow import to_contiguous_array
from separatrix.sources.keyed_table import KeyedTable
from separatrix.sources.store import TableStore

# Duplicates may arrive arbitrarily late, so keep state on disk in RocksDB instead of on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``keys``. There is no watermark, so every key stays in state.

    Rows with the same keys must be exact duplicates. Spark shuffles every duplicate to the task
    that holds its key's state, so each Arrow batch is deduplicated first to limit hot-key skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch).append_column(
                "_place", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_place", "min")]
            )
            yield batch.take(to_contiguous_array(first_indices["_place_min"]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def run_stream(
    stream: DataFrame,
    store: TableStore,
    write_batch: Callable[[DataFrame, str], None],
    every: str | None = None,
) -> None:
    """Call ``write_batch`` with each micro-batch of new or updated rows and its batch name.

    Batch names are stable across replays. Returns once all available input is processed, unless
    ``every`` sets a trigger interval such as "1 minute".
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.folder}/progress")
        .foreachBatch(
            lambda batch_df, batch_id: write_batch(batch_df, f"batch-{batch_id:09d}")
        )
        .trigger(**trigger)
    )
    with _use_state_store_defaults(stream.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    aggregated_df: DataFrame,
    store: TableStore,
    table_name: str,
    keys: Sequence[str],
    every: str | None = None,
    version_col: str = "n_rows",
) -> DataFrame:
    """Upsert a streaming aggregation into a table after each micro-batch and return the table.

    ``version_col`` identifies the latest row per key. It must be a count that increases whenever
    the row changes.
    """
    table = KeyedTable(store, table_name, aggregated_df.schema, keys, version_col)
    run_stream(
        aggregated_df, store, lambda updates_df, _: table.upsert(updates_df), every
    )
    return table.read()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any unset state store options.

    A query copies the session config when it starts, so they can be unset immediately afterwards.
    """
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
