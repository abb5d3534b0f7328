"""Distributed k-nearest-neighbour search.

A query first searches its home cell, the one containing it. The k-th distance found there becomes
its search radius, and it then probes only the other cells that may have rows within that radius. A
task holds one bounded cell and one bounded block of queries, regardless of group size or skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from separatrix.functions.arrow import (
    to_contiguous_array,
    build_output_schema,
    to_ragged,
    to_tensor,
    to_vector,
)
from separatrix.functions.sql import aggregate, project, quote_all
from separatrix.operators.blocks import apply_in_blocks
from separatrix.operators.examples import Examples
from separatrix.operators.lookup import join_on
from separatrix.operators.neighbours.index import NeighbourIndex
from separatrix.operators.neighbours.pages import deserialize_cell
from separatrix.operators.neighbours.within_cell import CellSearcher
from separatrix.operators.ordered import top_n_per_group
from separatrix.operators.sampling import require_positive
from separatrix.session import materialize, materialize_with_metrics

Searchable = Examples | NeighbourIndex

# Maximum number of elements in a block of queries and its results.
BLOCK_NUMBERS = 1 << 22


def nearest_neighbours(
    train: Searchable,
    queries: Examples,
    k: int,
    payload_columns: Sequence[str] = ("row_id", "label"),
    slack: float = 0.0,
) -> DataFrame:
    """Add ``neighbours``: each query's k nearest training rows of its own group, nearest first.

    ``train`` is the rows themselves or, for repeated searches, their ``NeighbourIndex``.

    A neighbour is a struct of the squared Euclidean ``distance2`` and the training columns
    ``carry``. Equal distances go to the smaller ``row_id``. A group with fewer than k training rows
    gives all of them.

    The search is exact unless ``slack`` is positive. The i-th neighbour is then at most
    (1 + slack) times as far as the true i-th (Arya et al., 1998), and usually is the true one.
    """
    fields = ["distance2", *payload_columns]
    results = neighbour_lists(train, queries, k, fields, slack)
    array_exprs = ", ".join(f"neighbours.{name}" for name in quote_all(fields))
    return results.selectExpr(
        "* EXCEPT (neighbours)", f"arrays_zip({array_exprs}) AS neighbours"
    )


def neighbour_labels(
    train: Searchable, queries: Examples, k: int, slack: float = 0.0
) -> DataFrame:
    """Replace each query's ``features`` with its neighbours' ``labels``, nearest first."""
    results = neighbour_lists(train, queries, k, ["label"], slack)
    return results.selectExpr(
        "* EXCEPT (features, neighbours)", "neighbours.label AS labels"
    )


def neighbour_lists(
    train: Searchable,
    queries: Examples,
    k: int,
    fields: Sequence[str],
    slack: float = 0.0,
) -> DataFrame:
    """Like ``nearest_neighbours``, but ``neighbours`` is a struct with one array per field.

    ``fields`` are training columns or ``distance2``. Only these are stored for queries resolved
    within their home cell, which keeps a large k from multiplying the table's size.
    """
    require_positive(k=k)
    if slack < 0 or train.width != queries.width:
        raise ValueError(
            "slack must not be negative, and both sides need the same features"
        )
    stored_columns = list(
        dict.fromkeys(["row_id", *(name for name in fields if name != "distance2")])
    )
    index = (
        train
        if isinstance(train, NeighbourIndex)
        else NeighbourIndex.build(train, k, stored_columns)
    )
    if k > index.max_k or not set(stored_columns) <= set(index.columns.names):
        raise ValueError(
            f"the index gives {index.columns.names} of up to {index.max_k} neighbours"
        )
    types = {"distance2": DoubleType()} | {
        name: index.columns[name].dataType for name in stored_columns
    }
    entry = StructType([StructField(*field) for field in types.items()])
    search = _SearchSpec(index, k, slack, fields, entry)
    results = search.at_home(index.cells.with_home_cell(queries.frame))
    if index.cells.levels:
        results = search.completed(results)
    return project(results, *queries.frame.columns, "neighbours")


@dataclass(frozen=True)
class _SearchSpec:
    """Search settings. ``entry`` is the full neighbour schema, ordered by distance and then id."""

    index: NeighbourIndex
    k: int
    slack: float
    fields: Sequence[str]
    entry: StructType

    def at_home(self, queries: DataFrame) -> DataFrame:
        """Search each query's home cell, adding its ``neighbours`` and their enclosing ``_radius``.

        If the radius reaches a cell boundary, the query is ``_open`` and also gets ``_entries``.
        If the index has a ``router``, the same pass lists the other cells to probe in ``_visits``.
        """
        match = self._matcher()
        query_columns = queries.columns
        fields = self.fields
        slack_factor = (1 + self.slack) ** 2
        route = self.index.router

        def search_block(block: pa.Table, pages: pa.Table) -> pa.Table:
            matches = match(block, pages, np.full(len(block), np.inf))
            squared_radius = matches.radius / slack_factor
            probe_cells = pa.nulls(len(block), pa.list_(pa.string()))
            is_unresolved = to_vector(block["_room"]) <= squared_radius
            if route and is_unresolved.any():
                probe_cells = route(block, np.where(is_unresolved, squared_radius, -1))
                is_unresolved = to_vector(probe_cells.is_null()) | (
                    to_vector(probe_cells.value_lengths()) > 0
                )
            neighbours = pa.StructArray.from_arrays(
                list(map(matches.lists, fields)), names=fields
            )
            return (
                block.select(query_columns)
                .append_column("neighbours", neighbours)
                .append_column("_radius", pa.array(matches.radius))
                .append_column("_open", pa.array(is_unresolved))
                .append_column("_entries", matches.entries(is_unresolved))
                .append_column("_visits", probe_cells)
            )

        array_fields = [
            StructField(name, ArrayType(self.entry[name].dataType)) for name in fields
        ]
        added_columns = {
            "neighbours": StructType(array_fields),
            "_radius": DoubleType(),
            "_open": BooleanType(),
            "_entries": ArrayType(self.entry),
            "_visits": ArrayType(StringType()),
        }
        schema = build_output_schema(queries, query_columns, added_columns)
        keys = [*self.index.by, "_cell"]
        return apply_in_blocks(
            queries, self._pages(), keys, search_block, schema, self._block_rows
        )

    def abroad(self, probes: DataFrame) -> DataFrame:
        """Return query keys and ``_entries`` for each probed cell with rows within the radius."""
        match, by = self._matcher(), self.index.by

        def search_block(block: pa.Table, pages: pa.Table) -> pa.Table:
            matches = match(block, pages, to_vector(block["_radius"]))
            entries = matches.entries(np.ones(len(block), bool))
            results = block.select([*by, "row_id"]).append_column("_entries", entries)
            return results.filter(to_vector(entries.value_lengths()) > 0)

        schema = build_output_schema(
            probes, [*by, "row_id"], {"_entries": ArrayType(self.entry)}
        )
        keys = [*by, "_cell"]
        return apply_in_blocks(
            probes, self._pages(), keys, search_block, schema, self._block_rows
        )

    def completed(self, found: DataFrame) -> DataFrame:
        """Merge each unresolved query's home-cell neighbours with candidates from nearby cells."""
        found, metrics = materialize_with_metrics(
            found, ["any(_open AND _visits IS NULL) AS unlisted"]
        )
        query_keys = [*self.index.by, "row_id"]
        unresolved = found.where("_open")
        candidates = self.abroad(self._probes(unresolved, metrics.unlisted))
        # However many cells match, the top k entries are in the k lists with the best first entry.
        nearest = top_n_per_group(
            candidates, query_keys, "_entries[0].distance2, _entries[0].row_id", self.k
        )
        other_entries = aggregate(
            nearest, query_keys, "flatten(collect_list(_entries)) AS _others"
        )
        top_k = f"coalesce(slice(sort_array(concat(_entries, _others)), 1, {self.k}), _entries)"
        array_exprs = ", ".join(
            f"_best.{name} AS {name}" for name in quote_all(self.fields)
        )
        merged = (
            join_on(unresolved.drop("neighbours"), other_entries, query_keys, "left")
            .selectExpr("* EXCEPT (_others)", f"{top_k} AS _best")
            .selectExpr("* EXCEPT (_best)", f"struct({array_exprs}) AS neighbours")
        )
        return found.where("NOT _open").unionByName(merged)

    def _probes(self, queries: DataFrame, any_unlisted: bool) -> DataFrame:
        """Return one row per query and non-home ``_cell`` in range, using ``_visits`` or joins."""
        probe_columns = [*self.index.by, "row_id", "features", "_radius"]
        listed = queries.selectExpr(
            *quote_all(probe_columns), "explode(_visits) AS _cell"
        )
        if not any_unlisted:
            return listed
        squared_radius = f"_radius / {(1 + self.slack) ** 2}D"
        unlisted = project(queries.where("_visits IS NULL"), *probe_columns, "_cell")
        joined = self.index.cells.with_other_cells(unlisted, squared_radius)
        return listed.unionByName(
            materialize(self.index.within_reach(joined, squared_radius))
        )

    @property
    def _block_rows(self) -> int:
        return max(1, BLOCK_NUMBERS // (self.index.width + 2 * self.k))

    def _pages(self) -> DataFrame:
        return self.index.cells.rows.drop("_extent")

    def _matcher(self) -> partial[_Matches]:
        settings = {"width": self.index.width, "k": self.k, "slack": self.slack}
        return partial(_Matches, entry=to_arrow_schema(self.entry), **settings)


class _Matches:
    """A query block's matches in one cell. ``radius`` is infinite with fewer than k neighbours."""

    def __init__(
        self,
        block: pa.Table,
        pages: pa.Table,
        within: np.ndarray,
        entry: pa.Schema,
        width: int,
        k: int,
        slack: float,
    ):
        self._cell = entry.empty_table()
        self._names = entry.names
        results = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        if len(block) and len(pages):
            self._cell, tree = deserialize_cell(pages)
            with np.errstate(over="ignore", invalid="ignore"):
                searcher = CellSearcher(
                    to_tensor(self._cell["features"], width), k, tree
                )
                results = searcher.nearest(
                    to_tensor(block["features"], width), within, slack
                )
        self._askers, self._rows, self._distances = results
        self._counts = np.bincount(self._askers, minlength=len(block))
        has_k_matches = self._counts == k
        self.radius = np.full(len(block), np.inf)
        self.radius[has_k_matches] = self._distances[
            self._counts.cumsum()[has_k_matches] - 1
        ]

    def lists(self, name: str) -> pa.ListArray:
        """Return one field of the neighbours as a list per query."""
        return to_ragged(self._values(name, slice(None)), self._counts)

    def entries(self, mask: np.ndarray) -> pa.ListArray:
        """Return full neighbour structs for queries in ``mask``, and empty lists for the rest."""
        values = [self._values(name, mask[self._askers]) for name in self._names]
        return to_ragged(
            pa.StructArray.from_arrays(values, self._names), self._counts * mask
        )

    def _values(self, name: str, selection: slice | np.ndarray) -> pa.Array:
        if name == "distance2":
            return pa.array(self._distances[selection])
        return to_contiguous_array(self._cell[name]).take(self._rows[selection])
