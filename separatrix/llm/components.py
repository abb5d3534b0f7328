"""Distributed connected components for graphs too large for a single task."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from separatrix.functions.arrow import to_vector
from separatrix.functions.sql import aggregate
from separatrix.session import materialize

LINKS_TYPE = "node long, root long"


def connected_components(edges: DataFrame, run_links: int = 1_000_000) -> DataFrame:
    """Given ``(node, root)`` edges, map each node to its component's minimum node as ``root``.

    The minimum node itself has no output row. Iterations alternate between running union-find on
    groups of edges and repointing each edge to its root's smallest neighbour. These are the
    small-star and large-star steps of Kiveris et al. (2014), so even a chain converges quickly.
    Each task buffers about ``run_links`` edges at a time, regardless of partition size.
    """
    edges = edges.selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    while True:
        sorted_edges = edges.repartition("node").sortWithinPartitions("node")
        stars = materialize(
            sorted_edges.mapInArrow(partial(_union_sorted_links, run_links), LINKS_TYPE)
        )
        endpoints = stars.selectExpr(
            "stack(2, node, root, root, bigint(NULL)) AS (root, above)"
        )
        agg_exprs = "min(above) AS lowest", "count(*) AS n_links"
        internal_nodes = aggregate(endpoints, ["root"], *agg_exprs).where(
            "lowest IS NOT NULL AND n_links > 1"
        )
        internal_nodes = materialize(internal_nodes.drop("n_links"))
        if internal_nodes.isEmpty():
            return stars
        # Both sides are shuffled only for this join, so Spark can split skewed (high-degree) roots.
        joined = stars.join(internal_nodes.hint("merge"), "root", "left")
        edges = joined.selectExpr("node", "coalesce(lowest, root) AS root")


class DisjointSets:
    """Vectorized union-find over a fixed set of node ids."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._position = np.unique(nodes, return_inverse=True)
        self._root = np.arange(len(self._nodes))

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union pairs of nodes, given as indices into the constructor's ``nodes`` array."""
        left = self._position[left]
        right = self._position[right]
        while (is_disjoint := self._root[left] != self._root[right]).any():
            left = self._root[left[is_disjoint]]
            right = self._root[right[is_disjoint]]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root, the minimum node of its set."""
        is_non_root = self._root != np.arange(len(self._nodes))
        endpoints = [self._nodes[is_non_root], self._nodes[self._root[is_non_root]]]
        return pa.record_batch(endpoints, ["node", "root"])


def _union_sorted_links(
    run_links: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Union edges sorted by node, flushing only between nodes so all of a node's roots merge."""
    buffer = []
    for batch in batches:
        nodes = to_vector(batch["node"])
        split_index = np.searchsorted(nodes, nodes[-1])
        if split_index and sum(map(len, buffer)) + split_index >= run_links:
            yield _union_links([*buffer, batch[:split_index]])
            buffer, batch = [], batch[split_index:]
        buffer.append(batch)
    if buffer:
        yield _union_links(buffer)


def _union_links(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    sets = DisjointSets(np.append(to_vector(edges["node"]), to_vector(edges["root"])))
    sets.unite(*np.arange(2 * len(edges)).reshape(2, -1))
    return sets.links()
