"""Validate raw export lines already loaded into a landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from separatrix.plans.exports.files import EXPORT_FORMAT
from separatrix.sources.delimited import infer_file_schemas, parse_lines, rejected_lines
from separatrix.sources.tables import read_table


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected line with its rejection reason so the sender can fix it."""
    lines_df = read_table(spark, data_dir, "contact_export_lines")
    return rejected_lines(parse_lines(lines_df, EXPORT_FORMAT))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column names and types to help detect schema drift."""
    lines_df = read_table(spark, data_dir, "contact_export_lines")
    return infer_file_schemas(
        lines_df, len(EXPORT_FORMAT.fields), EXPORT_FORMAT.separator
    )
