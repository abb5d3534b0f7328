"""Streaming ingestion of export files from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from separatrix.functions.sql import aggregate
from separatrix.plans.exports.files import EXPORT_FORMAT
from separatrix.sources.delimited import load_lines, loaded_rows, rejected_lines
from separatrix.sources.lines import read_lines
from separatrix.sources.store import TableStore
from separatrix.streaming.runner import run_stream

_AUDIT_CONDITIONS = {
    "n_loaded": "status = 'loaded'",
    "n_rejected": "status = 'rejected'",
    "n_yes": "status = 'loaded' AND y = 'yes'",
}


def stream_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    max_files_per_batch: int = 10_000,
) -> DataFrame:
    """Ingest new files into ``calls``, ``rejected_lines`` and the ``ledger`` audit table.

    Returns the audit counts for each file.
    """
    store = TableStore.open(spark, output_dir, "stream_exports")

    def write_batch(lines: DataFrame, batch_name: str) -> None:
        parsed = load_lines(lines, EXPORT_FORMAT)
        store.write(f"calls/{batch_name}", loaded_rows(parsed, EXPORT_FORMAT))
        store.write(f"rejected_lines/{batch_name}", rejected_lines(parsed))
        counts = (
            f"count_if({condition}) AS {name}"
            for name, condition in _AUDIT_CONDITIONS.items()
        )
        store.write(f"ledger/{batch_name}", aggregate(parsed, ["file_name"], *counts))

    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_batch)
    run_stream(read_lines(reader, input_dir), store, write_batch, every)
    schema = ", ".join(
        ["file_name string", *(f"{name} bigint" for name in _AUDIT_CONDITIONS)]
    )
    audit_df = store.read_parts("ledger", schema)
    # Sum across micro-batches, since the parts of one export may arrive separately.
    return aggregate(
        audit_df,
        ["file_name"],
        *(f"sum({name}) AS {name}" for name in _AUDIT_CONDITIONS),
    )
