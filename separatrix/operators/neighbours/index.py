"""The neighbour index: bounded cells of training rows, each built once and stored with its extent.

The index is a table like any other. It can serve many searches, be saved, and be searched or
extended by another job that has no access to the training rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from separatrix.functions.arrow import (
    to_contiguous_array,
    build_output_schema,
    key_tuples,
    group_indices_by_key,
    to_ragged,
    to_tensor,
    to_vector,
)
from separatrix.functions.sql import aggregate, project, quote_all
from separatrix.operators.blocks import apply_by_key
from separatrix.operators.examples import Examples
from separatrix.operators.lookup import Lookup
from separatrix.operators.neighbours.cells import (
    Cells,
    partition_into_cells,
    build_level_lookup,
    split_oversized_cells,
)
from separatrix.operators.neighbours.pages import build_pages, read_page_rows
from separatrix.operators.sampling import require_positive
from separatrix.session import materialize
from separatrix.sources.store import TableStore, get_settings, with_settings

CELL_ROWS_SETTING = "spark.separatrix.cellRows"
DEFAULT_CELL_ROWS = 100_000

# Maximum vector elements per cell. Cells of high-dimensional vectors get fewer rows.
MAX_CELL_ELEMENTS = 1 << 23

# Shrink lower bounds slightly so that rounding never prunes a cell containing a tie.
_SAFETY_FACTOR = 1 - 1e-9

# Compare queries with extents in batches of this many elements, which fit in the CPU cache.
_ROUTING_BATCH_ELEMENTS = 1 << 17

# A task lists up to this many other cells per query. Queries that need more are routed by joins.
MAX_LISTED_VISITS = 32

# Lists the other cells within the squared radius of each query in a block from one ``_cell``.
Router = Callable[[pa.Table, np.ndarray], pa.ListArray]


@dataclass(frozen=True)
class NeighbourIndex:
    """The training rows of every group, ready for searches of up to ``max_k`` neighbours.

    Attributes:
        cells: The pages of all cells, and the cuts that lead a query to them.
        by: The grouping columns. A query meets only the rows of its own group.
        width: The length of the vectors.
        max_k: Of many equal vectors, no more than this number need be kept.
        columns: What is stored of each row besides its vector, ``row_id`` first.
    """

    cells: Cells
    by: tuple[str, ...]
    width: int
    max_k: int
    columns: StructType

    @classmethod
    def build(
        cls, train: Examples, max_k: int, payload_columns: Sequence[str] = ("label",)
    ) -> NeighbourIndex:
        """Index all rows of ``train`` with their ``payload_columns``, shuffling them once."""
        require_positive(max_k=max_k)
        stored_columns = list(dict.fromkeys(["row_id", *payload_columns]))
        rows = project(train.frame, *train.by, "features", *stored_columns)
        cells = partition_into_cells(
            rows, train.by, train.width, max_k, _get_max_cell_rows(train, max_k)
        )
        pages = materialize(
            build_pages(cells.rows, [*train.by, "_cell"], train.width, max_k)
        )
        columns = build_output_schema(rows, stored_columns, {})
        return cls(Cells(pages, cells.levels), train.by, train.width, max_k, columns)

    def extended(self, examples: Examples) -> NeighbourIndex:
        """Return an index with ``examples`` added, leaving this one unchanged. Ids must be new.

        Only cells that gain rows are deserialized and rebuilt, and those that overflow are split.
        An exact search then returns the same results as it would after a full rebuild.
        """
        if (examples.by, examples.width) != (self.by, self.width):
            raise ValueError(
                f"the index holds {self.width} features, grouped by {self.by}"
            )
        keys = [*self.by, "_cell"]
        shape = (self.width, self.max_k)
        new_rows = project(examples.frame, *self.by, "features", *self.columns.names)
        new_rows = self.cells.with_home_cell(new_rows).drop("_room")
        affected = Lookup(aggregate(new_rows, keys, "count(*) AS _arrivals"), keys)
        if affected.is_empty:
            return self
        existing_rows = read_page_rows(
            affected.attach(self.cells.rows), keys, self.columns
        )
        merged = Cells(
            materialize(existing_rows.unionByName(new_rows)), self.cells.levels
        )
        cells = split_oversized_cells(
            merged, self.by, *shape, _get_max_cell_rows(examples, self.max_k)
        )
        unchanged_pages = (
            affected.attach(self.cells.rows, "left")
            .where("_arrivals IS NULL")
            .drop("_arrivals")
        )
        pages = build_pages(cells.rows, keys, *shape).unionByName(unchanged_pages)
        return replace(self, cells=Cells(materialize(pages), cells.levels))

    def extents(self) -> DataFrame:
        """Return each ``cell`` with its ``n_rows``, ``centre``, ``radius`` and bounding box."""
        return self._extents.frame.selectExpr(
            *quote_all(self.by), "_cell AS cell", "_extent.*"
        )

    def within_reach(self, probes: DataFrame, squared_radius: str) -> DataFrame:
        """Keep probes whose cell's bounding box and ball are both within ``squared_radius``."""
        probe_columns, width = probes.columns, self.width

        def prune(block: pa.Table, cell: pa.Table) -> pa.Table:
            if not len(cell):
                return block.select(probe_columns)[:0]
            points = to_tensor(block["features"], width)
            extent = to_contiguous_array(cell["_extent"])
            out_of_range = _distance_lower_bounds(points, extent) > to_vector(
                block["_reach"]
            )
            return block.select(probe_columns).filter(~out_of_range)

        with_radius = probes.selectExpr("*", f"sqrt({squared_radius}) AS _reach")
        return apply_by_key(
            with_radius,
            self._extents,
            prune,
            build_output_schema(probes, probe_columns, {}),
        )

    @cached_property
    def router(self) -> Router | None:
        """A task-local ``within_reach``; None without splits or if extents cannot be broadcast.

        A query with a negative radius probes no cells. One with too many cells to list gets null.
        """
        if not self.cells.levels or not self._extents.is_small:
            return None
        by = list(self.by)
        width = self.width
        table = self._extents.frame.toArrow().combine_chunks()
        sc = self.cells.rows.sparkSession.sparkContext
        broadcast = sc.broadcast((table, dict(group_indices_by_key(table, by))))

        def route(block: pa.Table, squared_radius: np.ndarray) -> pa.ListArray:
            (extents, group_indices), (group,) = broadcast.value, key_tuples(
                block[:1], by
            )
            cells = (
                extents.take(group_indices[group])
                if group in group_indices
                else extents[:0]
            )
            cells = cells.filter(to_vector(cells["_cell"]) != block["_cell"][0].as_py())
            points = to_tensor(block["features"], width)
            query_idx, cell_idx, overflowed = _visits(
                points, squared_radius, to_contiguous_array(cells["_extent"])
            )
            cell_ids = to_contiguous_array(cells["_cell"]).take(
                cell_idx[query_idx.argsort(kind="stable")]
            )
            cells_per_query = to_ragged(
                cell_ids, np.bincount(query_idx, minlength=len(block))
            )
            return cells_per_query.take(
                pa.array(np.arange(len(block)), mask=overflowed)
            )

        return route

    def save(self, store: TableStore, name: str, **metadata: object) -> None:
        """Write the splits, then the pages with the split paths and ``metadata`` as settings."""
        level_paths = []
        for depth, level in enumerate(self.cells.levels):
            store.write(f"{name}_cuts{depth}", level.frame)
            level_paths.append(
                store.location(f"{name}_cuts{depth}").removeprefix(store.folder)
            )
        shape = {"by": self.by, "width": self.width, "max_k": self.max_k}
        settings = (
            metadata
            | shape
            | {"levels": level_paths, "columns": self.columns.jsonValue()}
        )
        store.write(name, with_settings(self.cells.rows, settings))

    @classmethod
    def load(cls, store: TableStore, name: str) -> NeighbourIndex:
        """Load an index written by ``save`` without copying its pages."""
        pages = store.read(name)
        settings = get_settings(pages)
        splits = (
            store.spark.read.parquet(store.folder + path) for path in settings["levels"]
        )
        cells = Cells(
            pages,
            [build_level_lookup(level, [*settings["by"], "_cell"]) for level in splits],
        )
        columns = StructType.fromJson(settings["columns"])
        return cls(
            cells, tuple(settings["by"]), settings["width"], settings["max_k"], columns
        )

    @cached_property
    def _extents(self) -> Lookup:
        keys = [*self.by, "_cell"]
        return Lookup(
            project(self.cells.rows.where("_page = 0"), *keys, "_extent"), keys
        )


def _get_max_cell_rows(examples: Examples, max_k: int) -> int:
    setting = examples.frame.sparkSession.conf.get(CELL_ROWS_SETTING, None)
    return max(
        min(int(setting or DEFAULT_CELL_ROWS), MAX_CELL_ELEMENTS // examples.width),
        2 * max_k,
    )


def _visits(
    points: np.ndarray, squared_radius: np.ndarray, extents: pa.StructArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the (point, cell) index pairs within ``squared_radius`` by bisecting the set of cells.

    Also return a mask of points that exceed ``MAX_LISTED_VISITS``, whose pairs may be incomplete.
    """
    width = points.shape[1]
    active_idx = np.flatnonzero(squared_radius >= 0)
    low, high, centre = (
        to_tensor(extents.field(n), width) for n in ("low", "high", "centre")
    )
    batches = np.array_split(
        active_idx, len(active_idx) * width // _ROUTING_BATCH_ELEMENTS + 1
    )
    stack = [(np.arange(len(extents)), batch) for batch in batches if len(extents)]
    pairs = [(np.zeros(0, int), np.zeros(0, int))]
    counts = np.zeros(len(points), int)
    while stack:
        cells, query_idx = stack.pop()
        query_idx = query_idx[counts[query_idx] <= MAX_LISTED_VISITS]
        vectors = points.take(query_idx, axis=0)
        with np.errstate(over="ignore", invalid="ignore"):
            if len(cells) == 1:
                distances = _distance_lower_bounds(vectors, extents.slice(cells[0], 1))
            else:
                vectors -= np.minimum(
                    np.maximum(vectors, low[cells].min(axis=0)), high[cells].max(axis=0)
                )
                distances = np.sqrt(np.vecdot(vectors, vectors)) * _SAFETY_FACTOR
            query_idx = query_idx[~(distances > np.sqrt(squared_radius[query_idx]))]
            if len(cells) == 1:
                pairs.append((query_idx, cells.repeat(len(query_idx))))
                counts[query_idx] += 1
            elif len(query_idx):
                feature = centre[cells].std(axis=0).argmax()
                halves = np.array_split(cells[centre[cells, feature].argsort()], 2)
                stack.extend((half, query_idx) for half in halves)
    return *map(np.concatenate, zip(*pairs)), counts > MAX_LISTED_VISITS


def _distance_lower_bounds(points: np.ndarray, extents: pa.StructArray) -> np.ndarray:
    """Lower-bound each point's distance to any row of a cell using its bounding box and ball."""
    low, high, centre = (
        to_tensor(extents.field(n), points.shape[1]) for n in ("low", "high", "centre")
    )
    with np.errstate(over="ignore", invalid="ignore"):
        offsets = points - np.minimum(np.maximum(points, low), high), points - centre
        to_box, to_centre = (
            np.sqrt(np.vecdot(offset, offset)) * _SAFETY_FACTOR for offset in offsets
        )
        to_ball = np.where(to_centre < np.inf, to_centre, 0) - to_vector(
            extents.field("radius")
        )
    return np.fmax(to_box, to_ball)
