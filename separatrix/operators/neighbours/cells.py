"""Cutting the feature space of each group into cells that hold a bounded number of training rows.

A crowded cell is cut into up to ``FAN_OUT`` boxes, chosen from a small sample of its rows, and this
is repeated until none is crowded. The number of levels grows with the logarithm of the largest
group, and all groups and cells of a level are cut in the same job. A cell is named by the numbers
of the boxes that lead to it, such as "/3/17". Only the cuts are stored: rows and queries find their
cells anew whenever they are read, so no level makes a copy of the vectors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from separatrix.functions.arrow import build_output_schema, to_tensor
from separatrix.functions.draws import draw, to_unit_interval
from separatrix.functions.sql import (
    aggregate,
    project,
    quote_all,
    total,
    without_codegen,
)
from separatrix.operators.lookup import Lookup, join_on
from separatrix.operators.neighbours.trees import find_median_split
from separatrix.operators.ordered import top_n_per_group
from separatrix.operators.results import union_all

FAN_OUT = 64
SAMPLE_ROWS = 4096

# Fusing more tree traversal steps than this makes the generated code too long to compile well.
_FUSED_STEPS = 5

# The root id is the empty string. A literal would be constant-folded, leaving a join without a key.
_ROOT_CELL = "substring(string(row_id), 1, 0) AS _cell"
_DEPTH = "regexp_count(_cell, '/')"

# A box maps each constrained feature to its bounds, low < value <= high.
_Box = dict[int, tuple[float, float]]
_BOUND_TYPE = pa.struct(
    {"feature": pa.int32(), "low": pa.float64(), "high": pa.float64()}
)

# A split moves the rows of a box whose feature value exceeds a threshold into a new box.
_Split = tuple[int, int, float, int]
_SPLIT_TYPE = pa.struct(
    {"box": pa.int32(), "feature": pa.int32(), "value": pa.float64(), "to": pa.int32()}
)

# The columns a level stores for each cell it splits.
_LEVEL_COLUMNS = {
    "_cuts": pa.list_(_SPLIT_TYPE),
    "_boxes": pa.list_(pa.list_(_BOUND_TYPE)),
    "_copied": pa.list_(pa.list_(pa.float64())),
}

# The splits as a binary tree. Each child is the index of the next split, or -1 - box for a leaf.
_NEXT_SPLIT = (
    "int(coalesce(n + nullif(array_position(slice(_cuts.box, n + 2, size(_cuts)), {0}), 0),"
    " -1 - {0}))"
)
_SPLIT_NODES = (
    "transform(_cuts, (cut, n) -> struct(cut.feature AS feature, cut.value AS value,"
    f" {_NEXT_SPLIT.format('cut.box')} AS below, {_NEXT_SPLIT.format('cut.to')} AS above))"
)

# The maximum number of splits on the path to any box of a cell.
_TREE_HEIGHT = (
    "array_max(aggregate(_cuts, array(0), (steps, cut) -> array_append("
    "transform(steps, (n, box) -> n + int(box = cut.box)), steps[cut.box] + 1)))"
)


@dataclass(frozen=True)
class Cells:
    """Training ``rows`` (or their pages) keyed by ``_cell``, and the splits defining the cells."""

    rows: DataFrame
    levels: Sequence[Lookup]

    def with_home_cell(self, queries: DataFrame) -> DataFrame:
        """Add each query's home ``_cell`` and its squared distance to the boundary, ``_room``."""
        queries = queries.selectExpr("*", _ROOT_CELL, "double(NULL) AS _room")
        for level in self.levels:
            queries = _assign_child_cells(queries, level, with_room=True)
        return queries

    def with_other_cells(self, queries: DataFrame, squared_radius: str) -> DataFrame:
        """Explode each query into one row per non-home ``_cell`` within ``squared_radius``."""
        probes = queries.selectExpr("* EXCEPT (_cell)", "_cell AS _home", _ROOT_CELL)
        for level in self.levels:
            distance = total(
                map(_squared_distance_to_bound, range(level.summary.n_walls or 1))
            )
            probes = (
                level.attach(probes, "left", ["_boxes"])
                .selectExpr(
                    "* EXCEPT (_boxes)", "posexplode_outer(_boxes) AS (_box, _walls)"
                )
                .where(f"_box IS NULL OR {distance} <= {squared_radius}")
                .selectExpr("* EXCEPT (_cell, _box, _walls)", _child_cell_expr("_box"))
            )
        return probes.where("_cell <> _home").drop("_home")


def build_level_lookup(splits: DataFrame, keys: Sequence[str]) -> Lookup:
    """Build a lookup of splits with the summary statistics needed to generate traversal code."""
    size_exprs = (
        f"max({_TREE_HEIGHT}) AS height",
        "max(array_max(transform(_boxes, b -> size(b)))) n_walls",
    )
    return Lookup(splits, keys, ["any(size(_copied) > 0) AS has_copies", *size_exprs])


def partition_into_cells(
    train: DataFrame, by: Sequence[str], width: int, k: int, cell_rows: int
) -> Cells:
    """Place the training rows in cells of at most ``cell_rows``, which must be at least ``k``."""
    return split_oversized_cells(
        Cells(train.selectExpr("*", _ROOT_CELL), []), by, width, k, cell_rows
    )


def split_oversized_cells(
    cells: Cells, by: Sequence[str], width: int, k: int, cell_rows: int
) -> Cells:
    """Split every cell with more than ``cell_rows`` rows, preserving existing splits."""
    keys = [*by, "_cell"]
    rows, levels = cells.rows, []
    while True:
        sizes = aggregate(rows, keys, "count(*) AS _rows").where(f"_rows > {cell_rows}")
        if parents := levels[-1:] or cells.levels:
            bounds = union_all(_bounds_by_cell(parent, by) for parent in parents)
            sizes = join_on(sizes, bounds, keys, "left")
        oversized = Lookup(sizes, keys)
        if oversized.is_empty:
            return Cells(rows, _merge_levels(cells.levels, levels))
        level = _build_split_level(rows, oversized, width, cell_rows)
        retained_rows = _drop_excess_duplicates(rows, level, k)
        rows = _assign_child_cells(retained_rows, level)
        levels.append(level)


def _merge_levels(existing: Sequence[Lookup], added: Sequence[Lookup]) -> list[Lookup]:
    """Merge new splits by cell depth, so the level count grows with depth rather than updates."""
    if not existing or not added:
        return [*existing, *added]
    levels = dict(enumerate(existing))
    splits = union_all(level.frame for level in added)
    for (depth,) in splits.selectExpr(_DEPTH).distinct().collect():
        level_splits = splits.where(f"{_DEPTH} = {depth}")
        if depth in levels:
            level_splits = level_splits.unionByName(levels[depth].frame)
        levels[depth] = build_level_lookup(level_splits, added[0].keys)
    return [levels[depth] for depth in sorted(levels)]


def _assign_child_cells(
    rows: DataFrame, level: Lookup, with_room: bool = False
) -> DataFrame:
    """Assign each row of a split ``_cell`` to a child cell, evaluating only the splits on its path.

    The traversal is unrolled because a SQL lambda is interpreted and copies all splits to each row.
    """
    split = "get(_forks, _node)"
    value = f"features[{split}.feature]"
    child = f"IF({value} > {split}.value, {split}.above, {split}.below)"
    node = f"coalesce({child}, _node)"
    margin = (
        {"_room": f"least(_room, pow({value} - {split}.value, 2))"} if with_room else {}
    )
    tree = [f"{_SPLIT_NODES} AS _forks", "IF(size(_cuts) > 0, 0, -1) AS _node"]
    rows = level.attach(rows, "left", tree)
    for depth in range(1, (level.summary.height or 0) + 1):
        updates = margin | {
            "_node": node if depth % _FUSED_STEPS else without_codegen(node)
        }
        update_exprs = (f"{expr} AS {name}" for name, expr in updates.items())
        rows = rows.selectExpr(f"* EXCEPT ({', '.join(updates)})", *update_exprs)
    # spark_partition_id() blocks predicate pushdown. Pushing a cell filter through the traversal
    # would inline each step several times into the next.
    box = "-1 - _node + 0 * spark_partition_id()"
    return rows.selectExpr("* EXCEPT (_cell, _forks, _node)", _child_cell_expr(box))


def _child_cell_expr(box: str) -> str:
    return f"coalesce(concat(_cell, '/', {box}), _cell) AS _cell"


def _squared_distance_to_bound(place: int) -> str:
    """Return SQL for a row's squared distance outside ``_walls[place]``, or 0 if it is absent."""
    bound = f"get(_walls, {place})"
    value = f"features[{bound}.feature]"
    return f"pow(least({value} - {bound}.low, {bound}.high - {value}, 0D), 2)"


def _drop_excess_duplicates(rows: DataFrame, level: Lookup, k: int) -> DataFrame:
    """Keep the k rows with the smallest ids for each frequently duplicated vector.

    No split can separate identical vectors, but only those k rows can be neighbours.
    """
    if not level.summary.has_copies:
        return rows
    flagged = level.attach(rows, "left", ["_copied"]).selectExpr(
        "* EXCEPT (_copied)", "array_position(_copied, features) AS _copy"
    )
    keys = [*level.keys, "_copy"]
    first_k = top_n_per_group(
        project(flagged.where("_copy > 0"), *keys, "row_id"), keys, "row_id", k
    )
    max_ids = Lookup(aggregate(first_k, keys, "max(row_id) AS _last"), keys)
    retained_rows = max_ids.attach(flagged, "left").where(
        "_last IS NULL OR row_id <= _last"
    )
    return retained_rows.drop("_copy", "_last")


def _bounds_by_cell(level: Lookup, by: Sequence[str]) -> DataFrame:
    boxes = level.frame.selectExpr("*", "posexplode(_boxes) AS (_box, _walls)")
    return boxes.selectExpr(
        *quote_all(by), "concat(_cell, '/', _box) AS _cell", "_walls"
    )


def _build_split_level(
    rows: DataFrame, oversized: Lookup, width: int, cell_rows: int
) -> Lookup:
    keys = oversized.keys
    is_sampled = f"{to_unit_interval(draw(0, 'cells', ['_cell', 'row_id']))} * _rows < {SAMPLE_ROWS}"
    samples = oversized.attach(project(rows, *keys, "row_id", "features")).where(
        is_sampled
    )

    def split_cell(sample: pa.Table) -> pa.Table:
        cell = sample.slice(0, 1).to_pylist()[0]
        parent_box = {
            b["feature"]: (b["low"], b["high"]) for b in cell.get("_walls") or []
        }
        # Target well below the limit so that sampling error rarely forces another level.
        capacity = 0.8 * cell_rows * sample.num_rows / cell["_rows"]
        points, frequent = _separate_frequent_vectors(
            to_tensor(sample["features"], width), capacity
        )
        splits, boxes = _partition_sample(points, parent_box, capacity)
        bounds = [
            [(feature, *box[feature]) for feature in sorted(box)] for box in boxes
        ]
        values = {"_cuts": splits, "_boxes": bounds, "_copied": frequent}
        columns = {
            name: pa.array([values[name]], dtype)
            for name, dtype in _LEVEL_COLUMNS.items()
        }
        return pa.table({key: sample[key][:1] for key in keys} | columns)

    added_columns = {
        name: from_arrow_type(dtype) for name, dtype in _LEVEL_COLUMNS.items()
    }
    level = samples.groupBy(*quote_all(keys)).applyInArrow(
        split_cell, build_output_schema(samples, keys, added_columns)
    )
    return build_level_lookup(level, keys)


def _separate_frequent_vectors(
    points: np.ndarray, capacity: float
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sample with its frequent vectors deduplicated, and a list of those vectors."""
    distinct, counts = np.unique(points, axis=0, return_counts=True)
    is_frequent = counts > max(capacity / 4, len(points) / FAN_OUT, 1)
    return np.repeat(distinct, np.where(is_frequent, 1, counts), axis=0), list(
        distinct[is_frequent]
    )


def _partition_sample(
    points: np.ndarray, parent_box: _Box, capacity: float
) -> tuple[list[_Split], list[_Box]]:
    """Bisect the box with the most rows until all fit ``capacity`` or ``FAN_OUT`` is reached."""
    splits, boxes, indices_by_box = [], [parent_box], {0: np.arange(len(points))}
    while indices_by_box and len(boxes) < FAN_OUT:
        largest = max(indices_by_box, key=lambda box: len(indices_by_box[box]))
        indices = indices_by_box.pop(largest)
        if (
            len(indices) <= capacity
            or (split := find_median_split(points, indices)) is None
        ):
            continue
        feature, threshold = split
        above = points[indices, feature] > threshold
        indices_by_box |= {largest: indices[~above], len(boxes): indices[above]}
        splits.append((largest, feature, threshold, len(boxes)))
        low, high = boxes[largest].get(feature, (-math.inf, math.inf))
        boxes.append(boxes[largest] | {feature: (threshold, high)})
        boxes[largest] = boxes[largest] | {feature: (low, threshold)}
    return splits, boxes
