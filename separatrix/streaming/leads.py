"""Streaming monitoring and scoring of the lead feed, deduplicated by lead version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from separatrix.functions.sql import project
from separatrix.operators.classifiers import Fisher, Rules
from separatrix.operators.examples import Examples, unusable_rows
from separatrix.operators.profiling import missing_counts
from separatrix.plans.contacts.inputs import (
    CAMPAIGN_SPEC,
    NUMERIC_COLUMNS,
    numeric_examples,
    read_contacts,
)
from separatrix.plans.leads.scoring import VERSION_KEYS
from separatrix.session import materialize
from separatrix.sources.store import TableStore
from separatrix.sources.tables import stream_table
from separatrix.streaming.runner import upsert_stream, run_stream, deduplicate_stream

_SCORE_SCHEMA = "lead_id bigint, revision int, score double, prediction int"


def stream_sentinel_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert daily sentinel and missing value counts for each column into ``daily_missing``."""
    store = TableStore.open(spark, output_dir, "stream_sentinel_rate")
    columns = ["date(updated_at) AS event_date", *CAMPAIGN_SPEC.texts]
    versions = _versions(spark, data_dir, columns)
    counts_df = missing_counts(versions, CAMPAIGN_SPEC.texts, by=["event_date"])
    return upsert_stream(
        counts_df, store, "daily_missing", ["event_date", "column_name"], every
    )


def stream_score_leads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each lead version's Fisher score to ``scores`` and invalid rows to ``quarantine``.

    The first run trains on historical calls and saves the ``model``, which later runs load.
    """
    store = TableStore.open(spark, output_dir, "stream_score_leads")
    if store.has("model"):
        model = Rules.load(store, "model")
    else:
        model = (
            Fisher()
            .fit(numeric_examples(read_contacts(spark, data_dir)))
            .require_fitted()
        )
        model.save(store, "model")
    schema = StructType.fromDDL(_SCORE_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        versions = materialize(batch_df)
        examples = Examples.from_columns(
            versions, NUMERIC_COLUMNS, None, "lead_id", keep=VERSION_KEYS
        )
        store.write(
            f"scores/{batch_name}", project(model.predict(examples), *schema.names)
        )
        store.write(
            f"quarantine/{batch_name}", unusable_rows(versions, NUMERIC_COLUMNS)
        )

    run_stream(_versions(spark, data_dir, NUMERIC_COLUMNS), store, write_batch, every)
    return store.read_parts("scores", schema)


def _versions(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    leads = stream_table(spark, data_dir, "campaign_leads")
    return deduplicate_stream(leads.selectExpr(*VERSION_KEYS, *columns), VERSION_KEYS)
