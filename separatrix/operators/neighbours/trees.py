"""A k-d tree over the rows of one cell, represented as two serializable arrays."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass
class Node:
    """A node covering rows ``order[start:stop]``, with a bounding box from ``low`` to ``high``."""

    start: int
    stop: int
    low: np.ndarray
    high: np.ndarray
    feature: int = 0
    cut: float = 0.0
    halves: tuple[Node, ...] = ()

    def gap(self, feature: int, values: np.ndarray) -> np.ndarray:
        """Return the squared distance from each value to the bounding box along one feature."""
        return (values - values.clip(self.low[feature], self.high[feature])) ** 2


class Tree(NamedTuple):
    """A flattened k-d tree: row indices in leaf ``order``, and one record per node in ``nodes``.

    A record holds the node's start and stop, its parent's index, the parent's split feature and
    threshold, and the node's own bounds along that feature.
    """

    order: np.ndarray
    nodes: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, k: int) -> Tree:
        """Build a tree by repeated median splits, for searches of up to ``k`` neighbours."""
        order = np.arange(len(points))
        nodes = [[0, len(points), 0, 0, 0, 0, 0]]
        for node_idx, node in enumerate(nodes):
            start, stop = node[:2]
            if stop - start <= leaf_rows(points.shape[1], k):
                continue
            rows = order[start:stop].copy()
            if (split := find_median_split(points, rows)) is None:
                node[1] = start + k  # Only the first k duplicates can be neighbours.
                continue
            values = points[rows, split[0]]
            for mask in (values <= split[1], values > split[1]):
                child_values = values[mask]
                nodes.append(
                    [
                        start,
                        start + len(child_values),
                        node_idx,
                        *split,
                        child_values.min(),
                        child_values.max(),
                    ]
                )
                order[start : start + len(child_values)] = rows[mask]
                start += len(child_values)
        return cls(order, np.array(nodes, float))

    def root(self, points: np.ndarray) -> Node:
        """Reconstruct the linked nodes and return the root."""
        nodes = [Node(0, int(self.nodes[0, 1]), points.min(axis=0), points.max(axis=0))]
        for *int_fields, threshold, low, high in self.nodes[1:].tolist():
            start, stop, parent_idx, feature = map(int, int_fields)
            parent = nodes[parent_idx]
            child = Node(start, stop, parent.low.copy(), parent.high.copy())
            child.low[feature], child.high[feature] = low, high
            parent.feature, parent.cut, parent.halves = (
                feature,
                threshold,
                (*parent.halves, child),
            )
            nodes.append(child)
        return nodes[0]


def leaf_rows(width: int, k: int) -> int:
    """Return the maximum leaf size. It grows with dimensionality, as pruning becomes weaker."""
    return max(4 * k, min(64 * width, 512))


def find_median_split(points: np.ndarray, rows: np.ndarray) -> tuple[int, float] | None:
    """Return the feature with the largest spread over ``rows`` and a threshold near its median.

    Both sides (<= and > the threshold) are non-empty. Return None if all rows are identical.
    """
    for sample in (rows[:: max(1, len(rows) // 128)], rows):
        ordered = np.sort(points[sample], axis=0)
        spread = np.abs(ordered - ordered[len(ordered) // 2]).sum(axis=0)
        if spread.any():
            break
    else:
        return None
    feature = int(spread.argmax())
    values = np.sort(points[rows, feature])
    boundaries = np.flatnonzero(values[1:] > values[:-1])
    idx = boundaries[np.abs(boundaries + 1 - len(values) / 2).argmin()]
    midpoint = values[idx] / 2 + values[idx + 1] / 2
    return feature, float(
        midpoint if values[idx] <= midpoint < values[idx + 1] else values[idx]
    )
