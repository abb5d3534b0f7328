"""Exact top-k inner product search using a pivot table.

Each vector's distances to a few pivots are precomputed. By the triangle inequality, the largest
difference between two vectors' pivot distances is a lower bound on their distance, which gives an
upper bound on their inner product. Candidates are scored in descending order of that bound until it
falls below the k-th best score.

Candidates are partitioned into size-limited blocks by nearest pivot and norm. Each query probes its
nearest block first, then prunes the blocks whose distance ranges rule out a better result.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from separatrix.functions.arrow import (
    to_contiguous_array,
    to_lists,
    to_tensor,
    to_vector,
)
from separatrix.functions.draws import draw, to_unit_interval
from separatrix.functions.sql import aggregate, array, over
from separatrix.llm.batches import map_slices
from separatrix.llm.rows import column
from separatrix.operators.blocks import apply_in_blocks
from separatrix.operators.lookup import Lookup
from separatrix.session import materialize, shuffle_partitions

_LONG = np.iinfo(np.int64)
_MIN_BLOCK_ROWS = 2048
# Widen bounds by this fraction of the squared distances involved, to absorb rounding error.
_BOUND_TOLERANCE = 1e-6
_HITS_TYPE = "query_id long, vec_id long, score long"


def quantize(vector: str | Column, scale: int = 1024) -> Column:
    """Map each component to ``floor(scale * x)``; return null if any is null, NaN or infinite."""
    components = column(vector).cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(components, lambda x: F.floor(x * scale)))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector: str | Column = "vector",
    n_pivots: int = 32,
    pivot_sample_size: int = 2048,
    block_numbers: int = 4_000_000,
) -> DataFrame:
    """Return each query's top ``k`` hits as ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Ids and components are integers (see ``quantize``), so scores are exact, but clamped to the long
    range. Ties are broken by the smaller id, and a query never matches its own id. Shorter vectors
    are zero-padded. Rows with a null id, vector or component are ignored. Duplicate candidates get
    consecutive ranks, and queries with the same id share one result list.

    Pivots are chosen from at most ``pivot_sample_size`` candidates, and a task holds blocks of
    about ``block_numbers`` values. These two and ``n_pivots`` affect performance, not the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = (
        _filter_valid_vectors(df, id_col, vector) for df in (queries, candidates)
    )
    (_, query_dim), (n_candidates, dim) = map(_shape, (queries, candidates))
    dim = max(dim, query_dim)
    block_rows = max(1, block_numbers // (dim + n_pivots))
    pivots = _choose_pivots(
        candidates, n_candidates, min(pivot_sample_size, block_rows), n_pivots
    )
    distances_col = map_slices(
        partial(_distances, pivots), F.col("vector"), "array<double>", row_bytes=8 * dim
    )

    target_tasks = 4 * shuffle_partitions(queries.sparkSession)
    min_blocks = min(target_tasks, n_candidates // _MIN_BLOCK_ROWS)
    n_blocks = max(1, math.ceil(n_candidates / block_rows), min_blocks)
    candidate_blocks = _assign_blocks(
        candidates.withColumn("table", distances_col), n_blocks
    )
    nearest_block, eligible_blocks = _route_queries(
        candidate_blocks, len(pivots), n_blocks
    )
    routed = queries.withColumn("table", distances_col).withColumn(
        "first_block", nearest_block
    )
    routed = materialize(routed.selectExpr("*", "id AS row_id"))

    def probe_blocks(rows: DataFrame) -> DataFrame:
        def search(query_batch: pa.Table, block: pa.Table) -> pa.Table:
            return _search_block(query_batch, block, k, len(pivots))

        schema = StructType.fromDDL(_HITS_TYPE)
        return apply_in_blocks(
            rows, candidate_blocks, ["block"], search, schema, block_rows
        )

    def select_top_k(hits: DataFrame) -> DataFrame:
        rank_expr = f"row_number() {over(['query_id'], 'score DESC, vec_id')} AS rank"
        return hits.selectExpr("query_id", rank_expr, "vec_id", "score").where(
            f"rank <= {k}"
        )

    min_score = F.lit(int(_LONG.min))
    initial_probes = routed.withColumns(
        {"block": F.col("first_block"), "floor": min_score}
    )
    initial_hits = materialize(select_top_k(probe_blocks(initial_probes)))
    thresholds = initial_hits.where(f"rank = {k}").selectExpr(
        "query_id AS id", "score AS floor"
    )
    second_pass = routed.join(thresholds, "id", "left").withColumn(
        "floor", F.coalesce("floor", min_score)
    )
    second_pass = materialize(second_pass.withColumn("blocks", eligible_blocks))
    other_blocks_expr = "explode(array_remove(blocks, first_block)) AS block"
    remaining_probes = second_pass.selectExpr("* EXCEPT (blocks)", other_blocks_expr)
    return select_top_k(
        initial_hits.drop("rank").unionByName(probe_blocks(remaining_probes))
    )


class BlockRanges(NamedTuple):
    """Block ids (``numbers``) with each block's minimum and maximum distance to every pivot."""

    numbers: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def nearest(self, distances: np.ndarray) -> np.ndarray:
        """Return the block whose range midpoints are closest to each query's pivot distances."""
        centers = (self.low + self.high) / 2
        return self.numbers[
            ((centers**2).sum(axis=1) - 2 * distances @ centers.T).argmin(axis=1)
        ]

    def promising(self, distances: np.ndarray, floor: int) -> np.ndarray:
        """Return the blocks that may hold a candidate scoring at least ``floor`` for one query."""
        min_distances = np.maximum(self.low - distances, distances - self.high).max(
            axis=1, initial=0
        )
        bounds = _score_upper_bounds(
            distances, self.high[:, 0], self.high.max(axis=1), min_distances
        )
        return self.numbers[bounds >= floor]


def _score_upper_bounds(
    distances: np.ndarray,
    norms: np.ndarray,
    max_pivot_distances: np.ndarray,
    min_distances: np.ndarray,
) -> np.ndarray:
    """Return score upper bounds for candidates at least ``min_distances`` away from a query."""
    bounds = (distances[0] ** 2 + norms**2 - min_distances**2) / 2
    return np.maximum(
        bounds + _BOUND_TOLERANCE * (max_pivot_distances + distances.max()) ** 2,
        _LONG.min,
    )


def _assign_blocks(candidates: DataFrame, n_blocks: int) -> DataFrame:
    """Add ``block`` by range partitioning. Ids break ties to avoid skew from duplicate vectors."""
    distances_expr = "slice(table, 2, size(table))"
    nearest_pivot = F.expr(
        f"array_position({distances_expr}, array_min({distances_expr}))"
    )
    partition_keys = nearest_pivot, F.expr("table[0]"), "id"
    partitioned = materialize(candidates).repartitionByRange(n_blocks, *partition_keys)
    return materialize(partitioned.withColumn("block", F.spark_partition_id()))


def _route_queries(
    candidates: DataFrame, n_pivots: int, n_blocks: int
) -> tuple[Column, Column]:
    """Build columns for a query's first block and the array of blocks that may reach its ``floor``.

    If the block ranges are too large to broadcast, each query probes every block.
    """
    bounds = (
        array(f"{agg_func}(table[{p}])" for p in range(n_pivots))
        for agg_func in ("min", "max")
    )
    block_stats = Lookup(
        aggregate(candidates, ["block"], *bounds).toDF("block", "low", "high"),
        ["block"],
    )
    if block_stats.is_empty or not block_stats.is_small:
        return F.pmod(F.hash("id"), n_blocks), F.sequence(F.lit(0), F.lit(n_blocks - 1))
    block_ids, *bounds = block_stats.frame.toArrow().sort_by("block").columns
    ranges = BlockRanges(
        to_vector(block_ids), *(to_tensor(bound, n_pivots) for bound in bounds)
    )

    def find_nearest_block(distances: pa.Array) -> pa.Array:
        return pa.array(ranges.nearest(to_tensor(distances, n_pivots)))

    def find_eligible_blocks(queries: pa.StructArray) -> pa.Array:
        distances = to_tensor(queries.field("table"), n_pivots)
        thresholds = to_vector(queries.field("floor"))
        return pa.array(
            list(map(ranges.promising, distances, thresholds)), pa.list_(pa.int32())
        )

    return (
        map_slices(find_nearest_block, F.col("table"), "int", row_bytes=8 * n_blocks),
        map_slices(
            find_eligible_blocks,
            F.struct("table", "floor"),
            "array<int>",
            row_bytes=4 * n_blocks,
        ),
    )


def _filter_valid_vectors(
    rows: DataFrame, id_col: str, vector: str | Column
) -> DataFrame:
    rows = rows.select(column(id_col).cast("long"), column(vector).cast("array<long>"))
    has_no_nulls = "forall(vector, component -> component IS NOT NULL)"
    return rows.toDF("id", "vector").where(f"id IS NOT NULL AND {has_no_nulls}")


def _shape(rows: DataFrame) -> tuple[int, int]:
    return rows.selectExpr("count(*)", "greatest(max(size(vector)), 1)").first()


def _choose_pivots(
    rows: DataFrame, n_rows: int, sample_size: int, n_pivots: int
) -> np.ndarray:
    """Select pivots from a sample by farthest-first traversal, starting with the origin."""
    rows = rows.selectExpr(
        "vector", f"{to_unit_interval(draw(0, 'pivots', ['id']))} AS draw"
    )
    rows = rows.where(F.col("draw") < 2 * sample_size / max(n_rows, 1))
    sample = _to_matrix(
        to_contiguous_array(rows.orderBy("draw").limit(sample_size).toArrow()["vector"])
    )
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.full(len(sample), np.inf)
    for _ in range(min(n_pivots - 1, len(sample))):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
        pivots.append(sample[min_distances.argmax()].astype(float))
    return np.array(pivots)


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = to_vector(vectors.value_lengths())
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = to_vector(vectors.flatten())
    return matrix


def _distances(pivots: np.ndarray, vectors: pa.ListArray) -> pa.ListArray:
    return to_lists(pivot_distances(_to_matrix(vectors), pivots))


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance from each vector to each pivot."""
    vectors, dim = vectors.astype(float), min(vectors.shape[1], pivots.shape[1])
    squared_norms = (vectors**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1)
    return np.sqrt(
        np.maximum(squared_norms - 2 * vectors[:, :dim] @ pivots[:, :dim].T, 0)
    )


class PivotTable:
    """A block of candidates with precomputed pivot distances. The first pivot is the origin."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.doubles = vectors.astype(float)
        self.distances = distances.T.astype(np.float32, "C")
        self.norms = distances[:, 0].copy()
        self.reach = distances.max(axis=1)

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        distances: np.ndarray,
        k: int,
        floor: int = _LONG.min,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores, best first, pruning upper bounds below ``floor``."""
        diffs = self.distances - distances[:, None].astype(np.float32)
        min_distances = np.abs(diffs, out=diffs).max(axis=0).astype(float)
        bounds = _score_upper_bounds(distances, self.norms, self.reach, min_distances)
        pending = np.flatnonzero((bounds >= floor) & (self.ids != query_id))
        pending = pending[np.argsort(-bounds[pending])]

        ids = scores = np.zeros(0, np.int64)
        batch_size = 4 * k
        while len(pending):
            rows = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            ids = np.append(ids, self.ids[rows])
            scores = np.append(scores, self.score(rows, query))
            if len(scores) >= k:
                kth_score = np.partition(scores, -k)[-k]
                ids = ids[scores >= kth_score]
                scores = scores[scores >= kth_score]
                pending = pending[bounds[pending] >= kth_score]
        top_indices = np.lexsort((ids, ~scores))[:k]
        return ids[top_indices], scores[top_indices]

    def score(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Compute exact inner products between a query and the candidates at indices ``rows``."""
        dim = min(len(query), self.vectors.shape[1])
        if (
            self.norms[rows].max() * np.linalg.norm(query) < 2**52
        ):  # Sums are exact in float64.
            return (self.doubles.take(rows, axis=0)[:, :dim] @ query[:dim]).astype(
                np.int64
            )
        exact_scores = self.vectors[rows, :dim].astype(object) @ query[:dim].astype(
            object
        )
        return np.clip(exact_scores, _LONG.min, _LONG.max).astype(np.int64)


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, n_pivots: int
) -> pa.Table:
    def to_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = _to_matrix(to_contiguous_array(table["vector"]))
        return to_vector(table["id"]), vectors, to_tensor(table["table"], n_pivots)

    pivot_table = PivotTable(*to_arrays(candidates))
    hits = [np.zeros((3, 0), np.int64)]
    for query_id, query, distances, floor in zip(
        *to_arrays(queries), to_vector(queries["floor"])
    ):
        ids, scores = pivot_table.search(query_id, query, distances, k, floor)
        hits.append(
            np.stack([np.full(len(ids), query_id), ids, scores])[:, scores >= floor]
        )
    return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score"])
