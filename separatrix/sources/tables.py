"""Input tables for the built-in jobs, each a file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Fields recorded for each campaign call, in export file column order.
CALL_FIELDS = {
    "age": "int",
    "job": "string",
    "marital": "string",
    "education": "string",
    "in_default": "string",
    "housing": "string",
    "loan": "string",
    "contact": "string",
    "contact_month": "string",
    "day_of_week": "string",
    "duration": "int",
    "attempts": "int",
    "days_since_last": "int",
    "prior_contacts": "int",
    "poutcome": "string",
    "balance": "double",
    "price_index": "double",
    "ref_rate": "double",
    "y": "string",
}

# Fields available for a lead before the call is made.
LEAD_FIELDS = {
    name: dtype for name, dtype in CALL_FIELDS.items() if name not in ("duration", "y")
}


def to_ddl(fields: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in fields.items())


# Timestamps are UTC stored as timestamp_ntz, so days and weeks ignore the session time zone.
SCHEMAS = {
    "campaign_contacts": (
        f"contact_id bigint, branch_id bigint, contacted_at timestamp_ntz, {to_ddl(CALL_FIELDS)}"
    ),
    "campaign_leads": (
        "lead_id bigint, revision int, updated_at timestamp_ntz, arrived_at timestamp_ntz, "
        + to_ddl(LEAD_FIELDS)
    ),
    "contact_export_lines": (
        "file_name string, line_no bigint, received_at timestamp_ntz, raw_line string"
    ),
    "decision_policies": (
        "policy_name string, prior_kind string, prior0 double, cost_fp double, cost_fn double"
    ),
    "scenarios": (
        "scenario_id bigint, difficulty string, prior0 double, mean0 array<double>,"
        " mean1 array<double>, cov0 array<double>, cov1 array<double>"
    ),
    "observations": (
        "obs_id bigint, cohort_id bigint, scenario_id bigint, observed_at timestamp_ntz,"
        " loaded_on date, x1 double, x2 double, label int"
    ),
    "account_vectors": "account_id bigint, features array<double>, label int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "score_log": (
        "score_id bigint, model string, contact_id bigint, scored_at timestamp_ntz,"
        " arrived_at timestamp_ntz, score double, cutoff double, label int"
    ),
    "offer_scores": (
        "offer_id bigint, model string, contact_id bigint, probabilities array<double>, label int"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_batch)
    # Use a glob pattern so that the path can match either a single file or a directory.
    return reader.schema(SCHEMAS[name]).parquet(f"{data_dir}/{{{name}.parquet}}")
