"""Link 64-bit fingerprints within a small Hamming distance using BK-trees.

Fingerprints are split into bit blocks. Two fingerprints within ``radius`` differ in at most that
many blocks, so they share a bucket for at least one combination of blocks. Each bucket is indexed
by a BK-tree, and buckets are hash-partitioned into shards. A shard too large for one task is split
into partitions, and each partition's trees are probed with fingerprints from the others. The search
is exact but does not materialize all pairs: each task emits only enough links to preserve its
connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from separatrix.functions.arrow import to_structs, to_vector
from separatrix.functions.sql import aggregate, array
from separatrix.llm.batches import concat_ranges
from separatrix.llm.components import LINKS_TYPE, DisjointSets
from separatrix.operators.lookup import Lookup
from separatrix.session import materialize, shuffle_partitions

BITS = 64
_BUCKET_SIZE = 64
_MAX_TABLES = 64
_EDGE_LABELS = 2 * BITS + 1
_VISIT_BATCH_SIZE = 1 << 16
_FOREST_TYPE = "struct<buckets: array<long>, prints: array<long>, edges: array<long>, children: array<long>>"


@dataclass(frozen=True)
class BKForest:
    """A forest with one BK-tree per bucket, rooted at the bucket's first node.

    ``edges`` is a sorted array of (parent, Hamming distance) pairs, each packed into one integer.
    ``children`` holds each edge's target node. All nodes in an edge's subtree are at that distance
    from the parent.
    """

    buckets: np.ndarray
    prints: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, buckets: np.ndarray, fingerprints: np.ndarray) -> BKForest:
        """Bulk-load the fingerprints, one tree level at a time."""
        order = np.lexsort((fingerprints, buckets))
        buckets = buckets[order]
        fingerprints = fingerprints[order]
        pending = np.arange(len(fingerprints))
        parents = np.searchsorted(buckets, buckets)
        edges, children = [], []
        while len(pending):
            pending, parents = pending[pending != parents], parents[pending != parents]
            edge_keys = parents * _EDGE_LABELS + hamming_distance(
                fingerprints[pending], fingerprints[parents]
            )
            new_edges, first, inverse = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edges.append(new_edges)
            children.append(pending[first])
            parents = pending[first][inverse]
        edges = np.concatenate(edges)
        children = np.concatenate(children)
        order = edges.argsort()
        return cls(buckets, fingerprints, edges[order], children[order])

    def visit(
        self, buckets: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse each probe's bucket tree, yielding batches of probes, nodes and distances.

        By the triangle inequality, only edges labelled within ``radius`` of the probe-to-node
        distance can lead to a match, so the rest are pruned.
        """
        roots = np.searchsorted(self.buckets[:-1], buckets)
        probes = np.flatnonzero(self.buckets[roots] == buckets)
        stack = [(probes, roots[probes])]
        while stack:
            probes, nodes = stack.pop()
            distance = hamming_distance(fingerprints[probes], self.prints[nodes])
            yield probes, nodes, distance
            bounds = np.maximum(distance - radius, 0), distance + radius + 1
            first, end = (
                np.searchsorted(self.edges, nodes * _EDGE_LABELS + d) for d in bounds
            )
            probes, nodes = (
                probes.repeat(end - first),
                self.children[concat_ranges(first, end - first)],
            )
            for start in range(0, len(probes), _VISIT_BATCH_SIZE):
                batch = slice(start, start + _VISIT_BATCH_SIZE)
                stack.append((probes[batch], nodes[batch]))

    def link(
        self, buckets: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> pa.RecordBatch:
        """Return links connecting each probe to all nodes in its bucket within ``radius``."""
        components = DisjointSets(np.append(fingerprints, self.prints))
        for probes, nodes, distance in self.visit(buckets, fingerprints, radius):
            components.unite(
                probes[distance <= radius],
                len(fingerprints) + nodes[distance <= radius],
            )
        return components.links()


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the element-wise Hamming distance between signed 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def hamming_links(
    fingerprints_df: DataFrame, radius: int, shard_rows: int
) -> DataFrame:
    """Link ``fingerprint`` values into the connected components of all pairs within ``radius``.

    Each task indexes at most roughly ``shard_rows`` nodes. The trees of split shards use a
    broadcast join if their measured size is small enough, and a shuffle join otherwise.
    """
    fingerprints_df = materialize(fingerprints_df.select("fingerprint").distinct())
    n_fingerprints = fingerprints_df.count()
    masks = bucket_masks(n_fingerprints, radius)
    n_shards = math.ceil(2 * n_fingerprints * len(masks) / shard_rows)
    n_shards = max(n_shards, 4 * shuffle_partitions(fingerprints_df.sparkSession))
    buckets_expr = array(
        f"xxhash64({n}, fingerprint & {mask}L)" for n, mask in enumerate(masks)
    )
    entries_df = fingerprints_df.selectExpr(
        "fingerprint", f"explode({buckets_expr}) AS bucket"
    )
    entries_df = entries_df.selectExpr("*", f"pmod(bucket, {n_shards}) AS shard")

    shard_sizes_df = aggregate(
        entries_df, ["shard"], f"ceil(count(*) / {shard_rows}) AS n_parts"
    )
    skewed_shards = Lookup(shard_sizes_df.where("n_parts > 1"), ["shard"])
    part_expr = "pmod(xxhash64(fingerprint), coalesce(n_parts, 1)) AS part"
    entries_df = skewed_shards.attach(entries_df, "left").selectExpr("*", part_expr)

    def find_partition_links(rows: pa.Table) -> pa.Table:
        forest = _build_forest(rows)
        return pa.table(forest.link(forest.buckets, forest.prints, radius))

    links_df = entries_df.groupBy("shard", "part").applyInArrow(
        find_partition_links, LINKS_TYPE
    )
    if skewed_shards.is_empty:
        return links_df
    return links_df.unionByName(
        _find_cross_partition_links(entries_df.where("n_parts > 1"), radius)
    )


def bucket_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return bitmasks such that any two fingerprints within ``radius`` match under at least one.

    More blocks mean more masks but smaller buckets, so the block count grows slowly with corpus
    size.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"the radius must be from 0 to {BITS - 1}")
    n_blocks = radius + 1
    while (
        n_fingerprints > _BUCKET_SIZE * 2 ** (BITS * (1 - radius / n_blocks))
        and math.comb(n_blocks + 1, radius) <= _MAX_TABLES
    ):
        n_blocks += 1
    block_masks = [
        int((1 << bits).sum()) for bits in np.array_split(np.arange(BITS), n_blocks)
    ]
    return [sum(subset) for subset in combinations(block_masks, n_blocks - radius)]


def _find_cross_partition_links(entries_df: DataFrame, radius: int) -> DataFrame:
    schema = f"shard long, part long, forest {_FOREST_TYPE}"
    keys = ["shard", "part"]
    forests = Lookup(
        entries_df.groupBy(*keys).applyInArrow(_build_forest_table, schema), keys
    )
    probes_df = forests.frame.where("part > 0").selectExpr(
        "shard",
        "explode(sequence(0L, part - 1)) AS part",
        "forest.buckets",
        "forest.prints",
    )
    probes_df = probes_df.repartition(shuffle_partitions(entries_df.sparkSession))
    return forests.attach(probes_df).mapInArrow(
        partial(_probe_forests, radius), LINKS_TYPE
    )


def _build_forest(rows: pa.Table) -> BKForest:
    return BKForest.build(to_vector(rows["bucket"]), to_vector(rows["fingerprint"]))


def _build_forest_table(rows: pa.Table) -> pa.Table:
    fields = {name: values[None] for name, values in vars(_build_forest(rows)).items()}
    forest = to_structs(fields, np.ones(1, bool))
    return pa.table(
        {"shard": rows["shard"][:1], "part": rows["part"][:1], "forest": forest}
    )


def _probe_forests(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for forest_struct, buckets, fingerprints in zip(
            batch["forest"], batch["buckets"], batch["prints"]
        ):
            forest = BKForest(
                *(to_vector(field.values) for field in forest_struct.values())
            )
            yield forest.link(
                to_vector(buckets.values), to_vector(fingerprints.values), radius
            )
