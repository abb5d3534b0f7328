"""Data profiling: column types, missing values, distinct values and sentinel counts.

The *sentinel* is the placeholder string for an unknown value. It is distinct from null, and strings
are always compared exactly. Every profile scans the table once, however many columns it covers.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, StringType, StructType

from separatrix.functions.sql import aggregate, array, literal, quote, quote_all, struct
from separatrix.operators.lookup import Lookup
from separatrix.operators.ordered import with_running_totals
from separatrix.session import materialize

SENTINEL = "unknown"

# A HyperLogLog sketch of 2**14 buckets has a standard error of 0.8%.
_SKETCH_BITS = 14


def string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def schema_profile(df: DataFrame) -> DataFrame:
    """Return each column's ``data_type``, ``n_rows`` and ``n_present`` (neither null nor NaN)."""
    return _aggregate_per_column(
        df,
        df.columns,
        lambda name: {
            "data_type": literal(_type_name(df.schema, name)),
            "n_rows": "count(*)",
            "n_present": f"count({_normalised_value_expr(df, name)})",
        },
    )


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's ``approx_distinct`` and exact ``n_present``, without a row shuffle."""

    def build_agg_exprs(name: str) -> dict[str, str]:
        value = _normalised_value_expr(df, name)
        sketch = f"hll_sketch_agg(IF({value} IS NULL, NULL, xxhash64({value})), {_SKETCH_BITS})"
        estimate = f"least(hll_sketch_estimate({sketch}), count({value}))"
        return {"n_present": f"count({value})", "approx_distinct": estimate}

    return _aggregate_per_column(df, df.columns, build_agg_exprs)


def missing_counts(
    df: DataFrame,
    columns: Sequence[str],
    sentinel: str = SENTINEL,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return row, sentinel and null counts and ``pct_unknown`` per column. Supports streaming."""

    def build_agg_exprs(name: str) -> dict[str, str]:
        sentinel_count = f"count_if({quote(name)} = {literal(sentinel)})"
        return {
            "n_rows": "count(*)",
            "n_unknown": sentinel_count,
            "n_null": f"count_if({quote(name)} IS NULL)",
            "pct_unknown": f"try_divide(100D * {sentinel_count}, count(*))",
        }

    return _aggregate_per_column(df, columns, build_agg_exprs, by)


def sentinel_rate(
    df: DataFrame, sentinel: str = SENTINEL, by: Sequence[str] = ()
) -> DataFrame:
    """Return the sentinel's count and percentage of all rows for each string column that has it."""
    columns = [name for name in string_columns(df) if name not in by]
    if not columns:
        df, columns = df.selectExpr("*", "string(NULL) AS _no_text"), ["_no_text"]
    return (
        missing_counts(df, columns, sentinel, by).where("n_unknown > 0").drop("n_null")
    )


def sentinel_columns(df: DataFrame, sentinel: str = SENTINEL) -> DataFrame:
    """Return the ``column_name`` of every column that contains the sentinel."""
    return sentinel_rate(df, sentinel).select("column_name")


def cell_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per ``column_name`` and ``category`` (the value as a string, null if missing)."""
    entries = array(
        struct(
            column_name=literal(name),
            category=f"string({_normalised_value_expr(df, name)})",
        )
        for name in columns
    )
    typed_entries = (
        f"CAST({entries} AS array<struct<column_name: string, category: string>>)"
    )
    unpivoted_df = df.selectExpr(f"inline({typed_entries})")
    return aggregate(unpivoted_df, ["column_name", "category"], "count(*) AS n_rows")


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct non-null values of each ``column_name`` as ``category``."""
    return cell_counts(df, columns).where("category IS NOT NULL").drop("n_rows")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each non-null value's count and its ``category_rank`` by descending frequency."""
    counts = cell_counts(df, columns).where("category IS NOT NULL")
    ranked_df = with_running_totals(
        counts.selectExpr("*", "-n_rows AS rarity"),
        ["column_name"],
        ["rarity", "category"],
        {"category_rank": "1L"},
    )
    return ranked_df.drop("rarity")


def known_value_shares(
    df: DataFrame, columns: Sequence[str] | None = None, sentinel: str = SENTINEL
) -> DataFrame:
    """Return each value's ``share`` of the known values, for columns that contain the sentinel."""
    counts = materialize(cell_counts(df, columns or string_columns(df)))
    is_sentinel = f"category = {literal(sentinel)}"
    totals = aggregate(
        counts,
        ["column_name"],
        f"sum(n_rows) FILTER (WHERE NOT {is_sentinel}) AS n_known",
        f"any({is_sentinel}) AS affected",
    )
    totals_lookup = Lookup(totals.where("affected"), ["column_name"])
    known_df = totals_lookup.attach(counts.where(f"NOT {is_sentinel}"))
    return known_df.selectExpr(
        "column_name", "category", "n_rows", "n_rows / n_known AS share"
    )


def column_audit(
    counts: DataFrame, schema: StructType, sentinel: str = SENTINEL
) -> DataFrame:
    """Compute an exact profile of every column of ``schema`` from the table's ``cell_counts``."""
    types = array(
        struct(column_name=literal(name), data_type=literal(_type_name(schema, name)))
        for name in schema.names
    )
    schema_df = counts.sparkSession.sql(f"SELECT inline({types}), 0L AS n_rows")
    audit = aggregate(
        schema_df.unionByName(counts, allowMissingColumns=True),
        ["column_name"],
        "max(data_type) AS data_type",
        "sum(n_rows) AS n_rows",
        "sum(IF(category IS NULL, 0, n_rows)) AS n_present",
        "count(category) AS n_distinct",
        f"sum(IF(category = {literal(sentinel)}, n_rows, 0)) AS n_unknown",
    )
    return audit.selectExpr(
        "*",
        "try_divide(100D * n_unknown, n_rows) AS pct_unknown",
        "n_unknown > 0 AS needs_imputation",
    )


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_agg_exprs: Callable[[str], Mapping[str, str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the same aggregates for several columns at once, with a row per group and column."""
    structs = (
        struct(column_name=literal(name), **build_agg_exprs(name)) for name in columns
    )
    return aggregate(df, by, f"{array(structs)} AS _all").selectExpr(
        *quote_all(by), "inline(_all)"
    )


def _normalised_value_expr(df: DataFrame, name: str) -> str:
    """Return a SQL expression for the column that maps NaN to null and negative zero to zero."""
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return f"IF(isnan({quote(name)}), NULL, {quote(name)} + float(0))"
    return quote(name)


def _type_name(schema: StructType, name: str) -> str:
    return schema[name].dataType.simpleString().removesuffix("_ntz")
