"""Tests for per-group lookup joins and running totals across partitions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from separatrix.operators.lookup import BROADCAST_BYTES_SETTING, Lookup
from separatrix.operators.ordered import (
    RANGE,
    top_n_per_group,
    partition_by_range,
    with_running_totals,
)
from tests.compare import assert_rows_equal, to_pandas
from tests.frames import get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS `the.key`"
    return spark.range(30_000).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("limit", [1 << 20, 10], ids=["broadcast", "shuffled"])
def test_attach_matches_null_safe_join(spark, skewed, configure, how, limit):
    configure(BROADCAST_BYTES_SETTING, limit)
    lookup_df = spark.range(-1, 400).selectExpr(
        "nullif(id, -1) AS `the.key`", "array(id) AS payload"
    )
    joined_df = Lookup(lookup_df, ["the.key"]).attach(skewed, how)
    right_df = lookup_df.toDF("other", "payload")
    assert_rows_equal(
        joined_df,
        skewed.join(right_df, F.expr("`the.key` <=> other"), how).drop("other"),
    )
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == (limit == 10)


@pytest.mark.usefixtures("many_partitions")
def test_skewed_key_is_spread_across_partitions(spark, skewed, configure):
    configure(BROADCAST_BYTES_SETTING, 10)
    configure("spark.sql.shuffle.partitions", 48)
    lookup_df = spark.range(500).selectExpr("id AS `the.key`", "id AS payload")
    joined_df = Lookup(lookup_df, ["the.key"]).attach(skewed, "left")
    partition_shares = to_pandas(
        joined_df.selectExpr("spark_partition_id() AS task")
    ).value_counts(normalize=True)
    assert partition_shares.max() < 0.12


@pytest.mark.usefixtures("many_partitions")
def test_duplicate_rows_are_spread_across_partitions(spark, configure):
    configure(BROADCAST_BYTES_SETTING, 10)
    duplicates_df = spark.range(0, 4000, 1, 40).selectExpr("id DIV 4000 AS key")
    joined_df = Lookup(spark.range(9).toDF("key"), ["key"]).attach(duplicates_df)
    partition_sizes = to_pandas(
        joined_df.selectExpr("spark_partition_id() AS task")
    ).value_counts()
    assert partition_sizes.sum() == 4000 and len(partition_sizes) > 3


def test_size_estimate_includes_nested_values(spark, configure):
    configure(BROADCAST_BYTES_SETTING, 50_000)
    for length, is_small in [(10, True), (10_000, False)]:
        nested_expr = f"array(struct(repeat('x', {length}) AS text)) AS payload"
        assert (
            Lookup(spark.range(10).selectExpr("id", nested_expr), ["id"]).is_small
            == is_small
        )


def test_keyless_lookup_avoids_join(spark):
    single_row_df = spark.range(1).selectExpr("7 AS seven")
    result_df = Lookup(single_row_df, []).attach(spark.range(3))
    assert [row.seven for row in result_df.collect()] == [7, 7, 7]
    assert "Join" not in get_physical_plan(result_df)
    empty_lookup = Lookup(single_row_df.where("false"), [])
    assert empty_lookup.attach(spark.range(3)).count() == 0
    assert (
        empty_lookup.attach(spark.range(3), "left").where("seven IS NULL").count() == 3
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("by", [[], ["the.key"]])
def test_running_totals_accumulate_across_partitions(skewed, by):
    totals_df = with_running_totals(
        skewed, by, ["id"], {"place": "1L", "total": "id % 7"}
    )
    pdf = to_pandas(totals_df).sort_values("id")
    groups = (pdf.id % 7).groupby(
        pdf["the.key"].fillna(-1) if by else np.zeros(len(pdf))
    )
    assert pdf.total.equals(groups.cumsum())
    assert pdf.place.equals(groups.cumcount() + 1)


@pytest.mark.usefixtures("many_partitions")
def test_range_partitioned_windows_are_balanced(skewed):
    window = f"row_number() OVER (PARTITION BY {RANGE}, `the.key` ORDER BY id)"
    ranked_df = partition_by_range(skewed, ["the.key"], ["id"]).selectExpr(
        f"{window} AS place"
    )
    partition_ids = to_pandas(
        ranked_df.selectExpr("place", "spark_partition_id() AS task")
    ).task
    assert partition_ids.value_counts(normalize=True).max() < 0.2


def test_top_n_per_group_applies_partial_limit_before_shuffle(skewed):
    top_n_df = top_n_per_group(skewed.where("`the.key` = 0"), ["the.key"], "id", 2)
    assert sorted(row.id for row in top_n_df.collect()) == [0, 3]
    assert "Partial" in get_physical_plan(top_n_df)


def test_keyless_lookup_respects_broadcast_size_limit(spark, configure):
    configure(BROADCAST_BYTES_SETTING, 1000)
    assert not Lookup(
        spark.range(1).selectExpr("sequence(1, 500) AS payload"), []
    ).is_small


def test_lookup_detects_empty_query_result(spark):
    counts_df = spark.range(100).groupBy("id").count()
    for empty_df in (
        counts_df.where("false"),
        counts_df.join(counts_df.where("count > 1"), "id", "semi"),
    ):
        assert Lookup(empty_df, ["id"]).is_empty
