"""Helpers to aggregate, rank, union, sort and format result tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from separatrix.functions.sql import Scalar, aggregate, literal, over, quote, quote_all
from separatrix.functions.vectors import collect_in_order

# Risk aggregates are rounded to this precision so that summation order cannot break an exact tie.
RISK_DECIMALS = 13

# Absolute tolerance within which risks are considered equal.
RISK_TIE = 1e-9


def risk_summary(
    runs: DataFrame,
    by: Sequence[str],
    value_col: str = "risk",
    listed_by: str | None = None,
    measures: Sequence[str] = (),
) -> DataFrame:
    """Return ``n_runs``, ``n_failed``, and the mean and population stddev of successful runs.

    A run has failed when its ``value_col`` is null or NaN. With ``listed_by``, the array ``risks``
    collects all values, sorted by that column. ``measures`` are additional aggregates to compute.
    """
    risk = f"nanvl({quote(value_col)}, NULL)"
    collect_exprs = (
        [f"{collect_in_order(risk, quote(listed_by))} AS risks"] if listed_by else []
    )
    return aggregate(
        runs,
        by,
        "count(*) AS n_runs",
        f"count(*) - count({risk}) AS n_failed",
        f"round(avg({risk}), {RISK_DECIMALS}) AS mean_risk",
        f"round(stddev_pop({risk}), {RISK_DECIMALS}) AS std_risk",
        *collect_exprs,
        *measures,
    )


def mark_best(
    summary: DataFrame, by: Sequence[str], tie_break: str | None = None
) -> DataFrame:
    """Add ``is_best`` to flag the candidates with the lowest ``mean_risk`` in each group.

    Ties are resolved by the lowest ``tie_break`` value if given; otherwise all are flagged.
    """
    if tie_break:
        is_best = (
            f"row_number() {over(by, f'mean_risk NULLS LAST, {quote(tie_break)}')} = 1"
        )
    else:
        is_best = f"mean_risk <= min(mean_risk) {over(by)} + {RISK_TIE}"
    return summary.selectExpr("*", f"mean_risk IS NOT NULL AND {is_best} AS is_best")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_tagged(dfs: Mapping[Scalar, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames, adding ``tag_col`` to identify the source of each row."""
    return union_all(
        df.selectExpr(f"{literal(tag)} AS {quote(tag_col)}", "*")
        for tag, df in dfs.items()
    )


def sort_results(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ascending by ``keys``, nulls last."""
    return results.orderBy(*map(F.asc_nulls_last, quote_all(keys)))


def format_report(
    summary: DataFrame, name_col: str | None = "model", digits: int = 3
) -> DataFrame:
    """Add ``report``, like ``lda | Acc=0.912±0.004 | BAcc=0.640 | F1w=0.893 | AUC=0.781``.

    The line starts with the value of ``name_col``, if given. Missing metrics appear as ``nan``.
    """
    metric_cols = (
        "accuracy_mean",
        "accuracy_std",
        "balanced_accuracy",
        "f1_weighted",
        "auc",
    )
    metric_exprs = [
        f"coalesce(string(CAST({c} AS decimal(38, {digits}))), 'nan')"
        for c in metric_cols
    ]
    line = f"format_string('Acc=%s±%s | BAcc=%s | F1w=%s | AUC=%s', {', '.join(metric_exprs)})"
    if name_col:
        line = f"concat({quote(name_col)}, ' | ', {line})"
    return summary.selectExpr("*", f"{line} AS report")
