"""Exact nearest-neighbour search without a full cross join."""

from separatrix.operators.neighbours.index import NeighbourIndex
from separatrix.operators.neighbours.search import nearest_neighbours, neighbour_labels

__all__ = ["NeighbourIndex", "nearest_neighbours", "neighbour_labels"]
