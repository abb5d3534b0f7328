"""Tests for pivot-table top-k search against a brute-force reference."""

import math

import duckdb
import numpy as np
import pytest

from separatrix.llm import jobs, quantize, search, top_k_search
from separatrix.llm.search import PivotTable, pivot_distances
from separatrix.operators.lookup import BROADCAST_BYTES_SETTING
from separatrix.plans.statements import read_job_sql
from tests.compare import assert_rows_equal
from tests.frames import column, frame

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (sum(a * b for a, b in zip(query, v)), n)
            for n, v in candidates
            if n != query_id
        ]
        ranked = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), n) for score, n in scores
        )
        for rank, (score, vec_id) in enumerate(ranked[:k], 1):
            yield {
                "query_id": query_id,
                "rank": rank,
                "vec_id": vec_id,
                "score": -score,
            }


@pytest.mark.parametrize("block_numbers", [500, 4_000_000])
def test_handles_ties_duplicates_and_mixed_lengths_at_any_block_size(
    spark, block_numbers
):
    vectors = (
        np.random.default_rng(0).integers(-3, 4, (200, 4)).tolist()
        + [[3, 3, 3, 3]] * 100
    )
    vectors += [
        [],
        [0, 0, 0, 0],
        [9],
        [1] * 12,
        [2**62, 1, 0, 0],
        [-(2**40), 2**31 + 1, 0, 1],
    ]
    rows = [*enumerate(vectors), (1, vectors[1])]
    queries = rows[:-7:5] + rows[-7:-1]
    invalid_rows = [(None, [9, 9, 9, 9]), (900, None), (901, [9, None, 9, 9])]
    inputs = (
        frame(spark, VECTORS_SCHEMA, valid_rows + invalid_rows)
        for valid_rows in (queries, rows)
    )
    inputs = (df.selectExpr("*", "0 AS score", "0 AS table") for df in inputs)
    result = top_k_search(*inputs, k=7, n_pivots=4, block_numbers=block_numbers)
    assert_rows_equal(result, brute_force_top_k(queries, rows, 7))


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_handles_fewer_than_k_candidates(spark, n_rows):
    rows = [(n, [n, -1]) for n in range(n_rows)]
    vectors = frame(spark, VECTORS_SCHEMA, rows)
    assert_rows_equal(top_k_search(vectors, vectors), brute_force_top_k(rows, rows, 10))


def test_bounds_prune_most_candidates_for_clustered_vectors():
    class CountingPivotTable(PivotTable):
        n_scored = 0

        def score(self, rows, query):
            self.n_scored += len(rows)
            return super().score(rows, query)

    rng = np.random.default_rng(0)
    centroids = rng.integers(-500, 500, (50, 16))
    vectors = centroids.repeat(100, axis=0) + rng.integers(-9, 9, (5000, 16))
    distances = pivot_distances(vectors, np.vstack([np.zeros(16), vectors[::200]]))
    table = CountingPivotTable(np.arange(5000), vectors, distances)
    _, scores = table.search(-1, vectors[123], distances[123], 10)
    assert list(scores) == sorted(vectors @ vectors[123], reverse=True)[:10]
    assert table.n_scored < 2000


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = frame(spark, "n long, v array<float>", list(enumerate(vectors)))
    assert column(df.withColumn("q", quantize("v")), "q", "n") == [
        [512, -1],
        [],
        *[None] * 4,
    ]


def test_job_matches_reference_sql(spark, small_tables):
    connection = duckdb.connect().register(
        "embeddings", small_tables.arrow("embeddings")
    )
    expected = connection.sql(read_job_sql(jobs.similar_embeddings)).df()
    assert len(expected) > 0
    assert_rows_equal(jobs.similar_embeddings(spark, small_tables.dir), expected)


@pytest.mark.parametrize(
    ("limit", "most_visits"), [(1 << 20, 100), (10, 500)], ids=["ranges", "none"]
)
def test_prunes_whole_blocks_of_clustered_vectors(
    spark, configure, monkeypatch, limit, most_visits
):
    def count_and_apply(rows, *args):
        visit_counts.append(rows.count())
        return apply_in_blocks(rows, *args)

    visit_counts = []
    apply_in_blocks = search.apply_in_blocks
    monkeypatch.setattr(search, "apply_in_blocks", count_and_apply)
    configure(BROADCAST_BYTES_SETTING, limit)
    rng = np.random.default_rng(1)
    centroids = rng.choice([-400, 400], (20, 16))
    vectors = centroids[np.arange(2000) % 20] + rng.integers(-9, 9, (2000, 16))
    rows = list(enumerate(vectors.tolist()))
    result = top_k_search(
        frame(spark, VECTORS_SCHEMA, rows[:10]),
        frame(spark, VECTORS_SCHEMA, rows),
        block_numbers=48 * 40,
    )
    assert_rows_equal(result, brute_force_top_k(rows[:10], rows, 10))
    assert sum(visit_counts) <= most_visits
