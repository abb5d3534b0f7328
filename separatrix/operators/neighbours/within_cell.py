"""The work of one task: a bounded block of queries against one bounded cell of training rows.

The cell is halved repeatedly into leaves, and a query meets only the leaves that reach into its
search radius. Matrix products pick out the candidates there. Their distances are then summed
exactly, feature by feature, so that ties are real ties. All distances here are squared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from separatrix.operators.neighbours.sieve import (
    FLOAT32_RANGE,
    Candidates,
    CandidateFilter,
    LeafTargets,
)
from separatrix.operators.neighbours.trees import Node, Tree, leaf_rows

# Covers the rounding error of distances taken from matrix products and of distances to leaves.
_ROUNDING_TOLERANCE = 1e-9

# Single precision halves the cost of the products. It is used where its error stays below this
# fraction of the median radius.
_FLOAT32_TOLERANCE = 0.01

# Buffered candidates are pruned to each query's top k whenever their count exceeds this limit.
_PENDING_CANDIDATES = 1 << 19

# Queries are searched in chunks whose vectors and neighbours total about this many elements.
_CHUNK_ELEMENTS = 1 << 19

# Maximum number of elements in a temporary matrix.
_TILE_SIZE = 1 << 18

# Query indices, training row indices and their distances.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


class CellSearcher:
    """Index of training vectors for ``k``-nearest-neighbour search. Earlier rows win ties."""

    def __init__(self, points: np.ndarray, k: int, tree: Tree | None = None):
        tree = tree or Tree.grow(points, k)
        self.points = points
        self.k = k
        self.leaf_rows = leaf_rows(points.shape[1], k)
        self.order = tree.order
        self.root = tree.root(points)
        self._prepared: dict[int, LeafTargets] = {}

    def nearest(
        self, queries: np.ndarray, radius: np.ndarray, slack: float = 0.0
    ) -> Matches:
        """Return each query's k nearest rows within its radius, sorted by query, then distance.

        With ``slack``, leaves farther away than radius / (1 + slack) ** 2 are skipped.
        """
        chunk_size = max(1, _CHUNK_ELEMENTS // (queries.shape[1] + 4 * self.k))
        if len(queries) <= chunk_size:
            return self._search(queries, radius, slack)
        # Nearby queries share leaves, so grouping by leaf limits how many each chunk scans.
        by_leaf = np.concatenate(
            [query_idx for _, query_idx in self._own_leaves(queries)]
        )
        shape = (len(queries), min(self.k, len(self.points)))
        counts = np.zeros(len(queries), int)
        rows = np.empty(shape, int)
        distances = np.empty(shape)
        for start in range(0, len(queries), chunk_size):
            chunk = by_leaf[start : start + chunk_size]
            local_idx, chunk_rows, chunk_distances = self._search(
                queries[chunk], radius[chunk], slack
            )
            counts[chunk] = n_matches = np.bincount(local_idx, minlength=len(chunk))
            flat_idx = np.arange(len(local_idx)) + np.repeat(
                chunk * shape[1] - n_matches.cumsum() + n_matches, n_matches
            )
            rows.put(flat_idx, chunk_rows)
            distances.put(flat_idx, chunk_distances)
        filled = np.arange(shape[1]) < counts[:, None]
        return (
            np.repeat(np.arange(len(queries)), counts),
            rows[filled],
            distances[filled],
        )

    def _search(self, queries: np.ndarray, radius: np.ndarray, slack: float) -> Matches:
        initial_radius, from_own_leaf = self._first_radius(queries)
        radius = np.fmin(radius, initial_radius)
        # Disable slack for queries whose own leaf may hold fewer than k rows.
        pruning_radius = (
            radius * (1 + _ROUNDING_TOLERANCE) / (1 + slack * from_own_leaf) ** 2
        )
        best = (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        pending, n_pending = [], 0
        tolerance = _FLOAT32_TOLERANCE * np.median(radius) if self.root.halves else 0.0
        candidate_filter = (
            CandidateFilter.of(queries - self._centre, radius)
            if tolerance > 0
            else None
        )
        for leaf, query_idx in self._leaves_within(queries, pruning_radius):
            if candidate_filter and (targets := self._targets(leaf)).error < tolerance:
                batches = candidate_filter.candidates(query_idx, targets)
            else:
                batches = self._close_candidates(
                    queries, query_idx, leaf, radius, tolerance
                )
            for candidates in batches:
                pending.append(candidates)
                n_pending += len(candidates[0])
                if n_pending > _PENDING_CANDIDATES:
                    best = self._keep_best(queries, best, pending, radius)
                    candidate_filter = candidate_filter and CandidateFilter.of(
                        queries - self._centre, radius
                    )
                    pending, n_pending = [], 0
        return self._keep_best(queries, best, pending, radius)

    @cached_property
    def _centre(self) -> np.ndarray:
        return np.median(self.points[:: len(self.points) // 256 + 1], axis=0)

    def _targets(self, leaf: Node) -> LeafTargets:
        if leaf.start not in self._prepared:
            rows = self.order[leaf.start : leaf.stop]
            self._prepared[leaf.start] = LeafTargets.of(
                rows, self.points[rows] - self._centre
            )
        return self._prepared[leaf.start]

    def _close_candidates(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        leaf: Node,
        radius: np.ndarray,
        tolerance: float,
    ) -> Iterator[Candidates]:
        """Yield candidates using a local origin, for leaves too off-centre for ``CandidateFilter``."""
        rows = self.order[leaf.start : leaf.stop]
        for tile_query_idx, products, norms, error in self._tiles(
            queries, query_idx, rows, tolerance
        ):
            limit = (radius[tile_query_idx] + error - norms).astype(products.dtype)
            hits = np.flatnonzero(~(products > limit[:, None]))
            query_pos, row_pos = _fast_divmod(hits, len(rows))
            yield tile_query_idx[query_pos], rows[row_pos], products.take(hits) + norms[
                query_pos
            ], error[query_pos]

    def _own_leaves(self, queries: np.ndarray) -> Iterator[tuple[Node, np.ndarray]]:
        """Yield each leaf with the indices of the queries assigned to it, in depth-first order."""
        stack = [(self.root, np.arange(len(queries)))]
        while stack:
            node, query_idx = stack.pop()
            if not node.halves:
                yield node, query_idx
                continue
            is_left = queries[query_idx, node.feature] <= node.cut
            branches = zip(node.halves, (query_idx[is_left], query_idx[~is_left]))
            stack.extend(branch for branch in branches if len(branch[1]))

    def _first_radius(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return radii guaranteed to contain k rows, and whether each query's own leaf sufficed."""
        radius = np.full(len(queries), np.inf)
        from_own_leaf = np.zeros(len(queries), bool)
        for node, query_idx in (
            self._own_leaves(queries) if len(self.points) >= self.k else ()
        ):
            rows = self.order[node.start : node.stop]
            if 4 * len(rows) >= self.leaf_rows:
                from_own_leaf[query_idx] = True
            else:
                start = max(0, min(node.start, len(self.points) - self.leaf_rows))
                rows = self.order[start : start + self.leaf_rows]
            for tile_query_idx, products, norms, error in self._tiles(
                queries, query_idx, rows
            ):
                products.partition(self.k - 1, axis=1)
                radius[tile_query_idx] = products[:, self.k - 1] + norms + error
        return np.where(np.isfinite(radius), radius, np.inf), from_own_leaf

    def _leaves_within(
        self, queries: np.ndarray, pruning_radius: np.ndarray
    ) -> Iterator[tuple[Node, np.ndarray]]:
        """Yield each leaf with the queries assigned to it or within ``pruning_radius`` of its box."""
        all_idx = np.arange(len(queries))
        columns = np.ascontiguousarray(queries.T)
        root_distance = (
            (queries - queries.clip(self.root.low, self.root.high)) ** 2
        ).sum(axis=1)
        stack = [(self.root, all_idx, root_distance, np.ones(len(queries), bool))]
        while stack:
            node, query_idx, distance, in_node = stack.pop()
            if not node.halves:
                yield node, query_idx
                continue
            values = columns[node.feature].take(query_idx)
            limit = pruning_radius.take(query_idx)
            off_axis_distance = distance - node.gap(node.feature, values)
            for child, split_mask in zip(
                node.halves, (values <= node.cut, values > node.cut)
            ):
                child_distance = off_axis_distance + child.gap(node.feature, values)
                in_child = in_node & split_mask
                (selected,) = (in_child | ~(child_distance > limit)).nonzero()
                if len(selected):
                    stack.append(
                        (
                            child,
                            query_idx[selected],
                            child_distance[selected],
                            in_child[selected],
                        )
                    )

    def _tiles(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        rows: np.ndarray,
        tolerance: float = 0.0,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield tiles of queries, whose distances to the rows are products + norms +/- error.

        An error of up to about ``tolerance`` is accepted in return for speed.
        """
        centre = self.points[rows[0]]
        targets = self.points[rows] - centre
        target_norms = np.vecdot(targets, targets)
        factors = np.vstack([-2 * targets.T, target_norms])
        max_norm = target_norms.max()
        float32_rounding = 2 * (len(factors) + 2) * float(np.finfo(np.float32).eps)
        allow_float32 = (
            FLOAT32_RANGE[0] < max_norm and float32_rounding * max_norm < tolerance
        )
        step = max(1, _TILE_SIZE // len(rows))
        for start in range(0, len(query_idx), step):
            tile_query_idx = query_idx[start : start + step]
            offsets = queries.take(tile_query_idx, axis=0)
            offsets -= centre
            norms = np.vecdot(offsets, offsets)
            use_float32 = allow_float32 and norms.max() + max_norm < FLOAT32_RANGE[1]
            dtype, rounding = (
                (np.float32, float32_rounding)
                if use_float32
                else (np.float64, _ROUNDING_TOLERANCE)
            )
            query_matrix = np.empty((len(tile_query_idx), len(factors)), dtype)
            query_matrix[:, :-1], query_matrix[:, -1] = offsets, 1
            products = query_matrix @ factors.astype(dtype, copy=False)
            yield tile_query_idx, products, norms, rounding * (norms + max_norm)

    def _keep_best(
        self,
        queries: np.ndarray,
        best: Matches,
        pending: list[Candidates],
        radius: np.ndarray,
    ) -> Matches:
        """Merge candidates into the current top-k matches, and tighten ``radius`` in place."""
        if not pending:
            return best
        query_idx, rows, approx_distances, error = map(np.concatenate, zip(*pending))
        _shrink_radii(radius, query_idx, approx_distances + error, self.k)
        candidate_idx = np.flatnonzero(~(approx_distances - error > radius[query_idx]))
        query_idx = query_idx[candidate_idx]
        rows = rows[candidate_idx]
        distances = self._exact_distances(queries, query_idx, rows)
        in_radius = np.flatnonzero(distances <= radius[query_idx])
        new_matches = query_idx[in_radius], rows[in_radius], distances[in_radius]
        query_idx, rows, distances = map(np.concatenate, zip(best, new_matches))
        unique_distances, distance_ranks = np.unique(distances, return_inverse=True)
        shape = len(queries), max(len(unique_distances), 1), len(self.points)
        sorted_keys = np.sort(
            np.ravel_multi_index((query_idx, distance_ranks, rows), shape)
        )
        counts = np.bincount(query_idx, minlength=len(queries))
        match_ranks = np.arange(len(sorted_keys)) - np.repeat(
            counts.cumsum() - counts, counts
        )
        query_idx, remainder = _fast_divmod(
            sorted_keys[match_ranks < self.k], shape[1] * shape[2]
        )
        distance_ranks, rows = _fast_divmod(remainder, shape[2])
        kth = np.minimum(counts, self.k).cumsum()[counts >= self.k] - 1
        radius[query_idx[kth]] = np.minimum(
            radius[query_idx[kth]], unique_distances[distance_ranks[kth]]
        )
        return query_idx, rows, unique_distances[distance_ranks]

    def _exact_distances(
        self, queries: np.ndarray, query_idx: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        distances = np.zeros(len(rows))
        chunk_size = max(1, _TILE_SIZE // (4 * queries.shape[1]))
        for start in range(0, len(rows), chunk_size):
            chunk = slice(start, start + chunk_size)
            offsets = queries.take(query_idx[chunk], axis=0) - self.points.take(
                rows[chunk], axis=0
            )
            for squares in (offsets * offsets).T:
                distances[chunk] += squares
        return distances


def _fast_divmod(values: np.ndarray, divisor: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.divmod`` using floor division, which has a fast path for scalar divisors."""
    quotients = values // divisor
    return quotients, values - quotients * divisor


def _shrink_radii(
    radius: np.ndarray, query_idx: np.ndarray, upper_bounds: np.ndarray, k: int
) -> None:
    """Lower each radius to its k-th smallest upper bound, so fewer exact distances are needed."""
    # Pack the query index and the double's high 32 bits, rounded up, into a single sort key.
    high_bits = (
        np.fmin(np.abs(upper_bounds), np.finfo(float).max).view(np.int64) >> 32
    ) + 1
    sorted_keys = np.sort(query_idx << 32 | high_bits)
    counts = np.bincount(query_idx, minlength=len(radius))
    kth = sorted_keys[(counts.cumsum() - counts + k - 1)[counts >= k]] << 32
    radius[counts >= k] = np.fmin(radius[counts >= k], kth.view(np.float64))
