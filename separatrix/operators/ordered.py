"""Order-dependent computations on groups that are too large for one task.

A window partitioned by a group sorts the whole group in one task. Here the rows are first
partitioned into consecutive ranges of similar size. Windows then run inside each range, and only
one summary row per range and group is needed to propagate the result across ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from separatrix.functions.sql import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    aggregate,
    over,
    quote,
    quote_all,
    with_columns,
)
from separatrix.operators.lookup import Lookup
from separatrix.session import materialize, shuffle_partitions

RANGE = "_range"

# Groups that are known to have no more rows than this are sorted by one task each.
MAX_SORTED_ROWS = 1_000_000


def partition_by_range(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition the rows and add ``RANGE``, non-decreasing in ``order`` within each group.

    Range boundaries are sampled and differ between runs, so the result must be read by one
    consumer or be materialized. Rows with equal keys share a range: aggregate ties first.
    """
    return _repartition_by_range_id(_with_range_id(df, [*by, *order]))


def with_running_totals(
    df: DataFrame, by: Sequence[str], order: Sequence[str], totals: Mapping[str, str]
) -> DataFrame:
    """Add, for each name in ``totals``, the inclusive cumulative sum of its expression.

    The ``order`` columns must uniquely identify a row within its group.
    """
    ranged_df = materialize(_with_range_id(df, [*by, *order]))
    partition_cols = [RANGE, *by]
    offset_cols = {name: f"_carried{position}" for position, name in enumerate(totals)}
    range_totals = aggregate(
        ranged_df,
        partition_cols,
        *(f"sum({totals[n]}) AS {c}" for n, c in offset_cols.items()),
    )
    preceding_window = over(by, RANGE, PRECEDING_ROWS_FRAME)
    offsets = range_totals.selectExpr(
        *quote_all(partition_cols),
        f"count(*) {preceding_window} > 0 AS _continues",
        *(f"sum({c}) {preceding_window} AS {c}" for c in offset_cols.values()),
    )
    # At most one group continues into each range, so the lookup has at most one row per range.
    offsets = Lookup(offsets.where("_continues").drop("_continues"), partition_cols)
    cumulative_window = over(
        partition_cols, ", ".join(quote_all(order)), CUMULATIVE_FRAME
    )
    total_exprs = (
        f"coalesce({offset_col}, 0) + sum({totals[name]}) {cumulative_window} AS {quote(name)}"
        for name, offset_col in offset_cols.items()
    )
    joined_df = _repartition_by_range_id(offsets.attach(ranged_df, "left"))
    return joined_df.selectExpr(*quote_all(df.columns), *total_exprs)


def numbered(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    output_col: str,
    max_group_rows: int,
) -> DataFrame:
    """Add a 1-based row number per group. ``max_group_rows`` estimates the largest group's size."""
    if max_group_rows <= MAX_SORTED_ROWS:
        return with_columns(
            df, {output_col: f"row_number() {over(by, ', '.join(quote_all(order)))}"}
        )
    return with_columns(
        with_running_totals(df, by, order, {output_col: "1L"}),
        {output_col: f"int({quote(output_col)})"},
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: str, n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked by the SQL sort expression ``order``.

    Spark applies the limit before and after the shuffle, so skewed groups shuffle fewer rows.
    """
    ranked_df = df.selectExpr("*", f"row_number() {over(by, order)} AS _place")
    return ranked_df.where(f"_place <= {n}").drop("_place")


def _with_range_id(df: DataFrame, order: Sequence[str]) -> DataFrame:
    return df.repartitionByRange(*quote_all(order)).selectExpr(
        "*", f"spark_partition_id() AS {RANGE}"
    )


def _repartition_by_range_id(ranged_df: DataFrame) -> DataFrame:
    """Partition by range id, as a window's hash partitioning would put several ranges in one task."""
    return ranged_df.repartitionById(shuffle_partitions(ranged_df.sparkSession), RANGE)
