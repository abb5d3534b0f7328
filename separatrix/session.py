"""Helpers for Spark session setup, checkpointing and concurrent execution."""

from __future__ import annotations

import atexit
import json
import shutil
import tempfile
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_MAX_CONCURRENT_STEPS = 8

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's defaults. Any other session also works."""
    builder = SparkSession.builder.appName("separatrix")
    if master:
        builder = builder.master(master)
    spark = builder.config(map=_SESSION_DEFAULTS | (settings or {})).getOrCreate()
    if _is_local_mode(spark) and spark.conf.get(_PARTITIONS_SETTING, None) is None:
        spark.conf.set(_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    A checkpoint directory is optional only in local mode, where it defaults to a temporary
    directory that is deleted on process exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not _is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = _temporary_folder()
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _temporary_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="separatrix-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, metric_exprs: Sequence[str]
) -> tuple[DataFrame, Row]:
    """Materialize a DataFrame and compute aggregate metrics on it in the same Spark job."""
    observed = df.observe("measures", *map(F.expr, metric_exprs))
    checkpointed = materialize(observed)
    # Avoid Observation: it blocks on a listener event, which a busy session may drop.
    metrics = observed._jdf.queryExecution().observedMetrics().get("measures")
    if (
        metrics.isEmpty()
    ):  # Spark prunes a plan found to be empty, including its metrics node.
        return checkpointed, checkpointed.selectExpr(*metric_exprs).first()
    return checkpointed, Row(**json.loads(metrics.get().json()))


def spread(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and repartition it if most cores would otherwise be idle."""
    checkpointed = materialize(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * checkpointed.rdd.getNumPartitions() >= parallelism:
        return checkpointed
    return materialize(checkpointed.repartition(parallelism))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to make use of idle cores.

    Returns the results in input order. Exceptions are raised only after all steps have finished,
    so no step is still writing once the call exits.
    """
    if len(steps) < 2:
        return [step() for step in steps]
    get_shared_folder(spark)
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    configured = int(spark.conf.get(_PARTITIONS_SETTING))
    return max(configured, spark.sparkContext.defaultParallelism)
