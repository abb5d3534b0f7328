"""Per-class moments, the sufficient statistics for the Gaussian and Fisher classifiers.

A single pass computes each class's count, mean and centred cross-products. Moments merge exactly
(Chan, Golub and LeVeque, 1979), so the training moments of every fold, month or segment can be
derived from that pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, DoubleType, IntegerType, LongType

from separatrix.functions.arrow import (
    build_output_schema,
    group_indices_by_key,
    to_lists,
    to_tensor,
    to_vector,
)
from separatrix.functions.matrices import ClassStatistics, diagonal
from separatrix.functions.sql import (
    PRECEDING_ROWS_FRAME,
    aggregate,
    array,
    literal_array,
    over,
    project,
    quote,
    quote_all,
    struct,
)
from separatrix.operators.blocks import map_by_key
from separatrix.operators.examples import Examples
from separatrix.operators.lookup import Lookup
from separatrix.session import materialize

# Up to this width, built-in pairwise covariances are faster than a matrix product in Python.
NATIVE_WIDTH = 4

# A task flushes its partial moments once they reach this many bytes.
_PARTIAL_BYTES = 32 << 20

# Number of buckets in which a class's per-task partial moments are merged before the final merge.
_MERGE_BUCKETS = 512

# Subtracting moments loses precision when less than this fraction of the scatter remains.
_MIN_REMAINDER_RATIO = 1e-4

# Maximum number of elements in the masked row copies used in one matrix multiplication.
_MAX_MASKED_ELEMENTS = 1 << 21

_VECTOR_TYPE = ArrayType(DoubleType())

Solver = Callable[[ClassStatistics], Mapping[str, pa.Array]]
_PartialMoments = tuple[int, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Moments:
    """One row per group and ``label``, with ``n_rows``, ``mean`` and the flattened matrix ``m2``.

    The other attributes come from the source ``Examples``.
    """

    frame: DataFrame
    width: int
    classes: tuple[int, ...] | None
    by: tuple[str, ...] = ()

    def merged_with(self, other: Moments) -> Moments:
        """Return the combined moments of both datasets."""
        return self._merged(self.frame.unionByName(other.frame))

    def regrouped(self, rekey: Callable[[DataFrame], DataFrame]) -> Moments:
        """Assign new group keys with ``rekey`` and merge the moments within each new group."""
        return self._merged(rekey(self.frame))

    def of_other_folds(self, fold: str, folds: int) -> Moments:
        """For each value 0 .. folds - 1 of the key ``fold``, merge the other folds' moments."""
        fold_col = quote(fold)
        other_folds = (
            f"explode(array_remove(sequence(0, {folds - 1}), {fold_col})) AS {fold_col}"
        )
        return self._merged(
            self.frame.selectExpr(f"* EXCEPT ({fold_col})", other_folds)
        )

    def of_earlier_periods(self, period: str) -> Moments:
        """For each value of the calendar key ``period``, merge all earlier periods' moments."""
        partition_keys = [key for key in self.by if key != period]
        history = f"flatten(collect_list(parts) {over(partition_keys, quote(period), PRECEDING_ROWS_FRAME)})"
        history_df = self.per_group().selectExpr(
            *quote_all(self.by), f"{history} AS parts"
        )
        return self._merged(history_df.selectExpr(*quote_all(self.by), "inline(parts)"))

    def cells(self) -> DataFrame:
        """Explode ``m2`` to one row per class and feature pair ``i``, ``j``, keeping ``n_rows``."""
        exploded = self.frame.selectExpr(
            "* EXCEPT (mean, m2)", "posexplode(m2) AS (_cell, m2)"
        )
        index_exprs = (
            f"int(_cell DIV {self.width}) AS i",
            f"int(_cell % {self.width}) AS j",
        )
        return exploded.selectExpr("* EXCEPT (_cell)", *index_exprs)

    def per_group(self) -> DataFrame:
        """Return one row per group, with its per-class moments in the array ``parts``."""
        parts_expr = "collect_list(struct(label, n_rows, mean, m2)) AS parts"
        return aggregate(self.frame, self.by, parts_expr)

    def solve(self, solver: Solver, columns: Mapping[str, DataType]) -> DataFrame:
        """Apply ``solver`` to each group's statistics, one Arrow batch of groups at a time.

        Returns the keys, the class sizes as the array ``counts``, and the solver's ``columns``.
        """
        by = self.by
        classes = self.classes
        width = self.width
        if classes is None:
            raise ValueError("fitting needs the list of classes")

        def solve_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                count, mean, m2 = to_dense_moments(batch["parts"], classes, width)
                solution = solver(ClassStatistics.without_overflow(count, mean, m2))
                keys = {key: batch[key] for key in by}
                yield pa.record_batch({**keys, "counts": to_lists(count), **solution})

        groups = self.per_group().where("size(parts) > 0")
        new_fields = {"counts": ArrayType(LongType()), **columns}
        return groups.mapInArrow(
            solve_batches, build_output_schema(groups, by, new_fields)
        )

    def _merged(self, partials: DataFrame) -> Moments:
        return replace(self, frame=_merge(partials, [*self.by, "label"], self.width))


def class_moments(examples: Examples) -> Moments:
    """Compute the count, mean and centred cross-products per group and class in a single pass.

    Narrow vectors use only built-in aggregates and support streaming input.
    """
    keys = [*examples.by, "label"]
    rows = project(examples.labelled().frame, *keys, "features")
    compute_moments = (
        _native_moments if examples.width <= NATIVE_WIDTH else _matrix_moments
    )
    frame = compute_moments(rows, keys, examples.width)
    return Moments(frame, examples.width, examples.classes, examples.by)


def masked_moments(examples: Examples, n_trials: int) -> Moments:
    """For each ``trial``, compute the moments of the rows that are not ``held_out``.

    One mask-weighted matrix product gives the sums for all trials without exploding the rows.
    """
    keys = [*examples.by, "label"]
    width = examples.width
    batch_size = max(_MAX_MASKED_ELEMENTS // (n_trials * width), width)

    def compute_partials(block: pa.Table) -> Iterator[pa.Table]:
        for batch in block.to_batches(batch_size):
            masks = ~to_tensor(batch["held_out"], n_trials).T
            trials = np.flatnonzero(masks.any(axis=1)).astype(np.int32)
            n, mean, m2 = _compute_masked_moments(
                to_tensor(batch["features"], width), masks[trials]
            )
            yield pa.table(
                {key: pa.repeat(batch[key][0], len(trials)) for key in keys}
                | {
                    "trial": trials,
                    "n_rows": n,
                    "mean": to_lists(mean),
                    "m2": to_lists(m2),
                }
            )

    rows = project(examples.labelled().frame, *keys, "features", "held_out")
    new_fields = {
        "trial": IntegerType(),
        "n_rows": LongType(),
        "mean": _VECTOR_TYPE,
        "m2": _VECTOR_TYPE,
    }
    partials = map_by_key(
        rows, keys, compute_partials, build_output_schema(rows, keys, new_fields)
    )
    by = (*examples.by, "trial")
    return Moments(
        _merge_in_buckets(partials, [*by, "label"], width), width, examples.classes, by
    )


def _compute_masked_moments(
    vectors: np.ndarray, masks: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return counts (T), means (T, p) and centred cross-products (T, p, p) for masks (T, n)."""
    origin = np.partition(vectors, len(vectors) // 2, axis=0)[len(vectors) // 2]
    offsets, n = vectors - origin, masks.sum(axis=1)
    weighted = masks[:, None] * np.ascontiguousarray(offsets.T)
    products = weighted @ offsets
    shift = weighted.sum(axis=2) / n[:, None]
    mean = origin + shift
    m2 = products - shift[:, :, None] * shift[:, None] * n[:, None, None]
    # Recompute trials that lose precision because their rows cluster tightly far from the origin.
    is_precise = (diagonal(m2) >= _MIN_REMAINDER_RATIO * diagonal(products)).all(axis=1)
    for trial in np.flatnonzero(~is_precise):
        _, mean[trial], m2[trial] = _update_partial_moments(None, vectors[masks[trial]])
    return n, mean, m2


def pooled_training_moments(
    vectors: np.ndarray, subset_ids: np.ndarray, shape: tuple[int, int, int]
) -> tuple[np.ndarray, ...]:
    """Compute ``Moments.of_other_folds`` in memory for groups held entirely within one task.

    Returns arrays indexed by group, fold and class; ``subset_ids`` is each row's flat index into
    that ``shape``. Summation order matches the distributed job, because rounding determines the
    prediction for a row that lies exactly on a decision threshold.
    """
    fold_moments = _welford_moments(vectors, subset_ids, math.prod(shape))
    fold_moments = [
        values.reshape(*shape, *values.shape[1:]) for values in fold_moments
    ]
    n, mean, m2 = map(np.zeros_like, fold_moments)
    group_idx, fold_idx, class_idx = np.indices(shape, sparse=True)
    merge_order = np.lexsort(
        (*np.moveaxis(fold_moments[1], 3, 0)[::-1], fold_moments[0]), axis=1
    )
    for fold in np.split(merge_order, shape[1], axis=1):
        other_n, other_mean, other_m2 = (
            values[group_idx, fold, class_idx] for values in fold_moments
        )
        other_n = other_n * (fold != fold_idx)
        weight = (other_n / np.maximum(n + other_n, 1))[..., None]
        delta = np.where(weight > 0, other_mean - mean, 0)
        masked_delta = np.where(n[..., None] > 0, delta, 0)
        correction = (
            masked_delta[..., None]
            * masked_delta[..., None, :]
            * n[..., None, None]
            * weight[..., None]
        )
        m2 = np.where(weight[..., None] > 0, m2 + other_m2 + correction, m2)
        n, mean = n + other_n, mean + delta * weight
    return n, mean, m2


def _welford_moments(
    vectors: np.ndarray, subset_ids: np.ndarray, n_subsets: int
) -> tuple[np.ndarray, ...]:
    """Compute moments with Welford's (1962) online algorithm, vectorized over many small subsets."""
    n = np.bincount(subset_ids, minlength=n_subsets)
    order = subset_ids.argsort(kind="stable")
    starts, width = n.cumsum() - n, vectors.shape[1]
    sums, running_mean, abs_delta_sum = np.zeros((3, n_subsets, width))
    m2 = np.zeros((n_subsets, width, width))
    active = np.arange(n_subsets)
    for offset in range(n.max()):
        active = active[n[active] > offset]
        rows = vectors[order[starts[active] + offset]]
        delta = rows - running_mean[active]
        sums[active] += rows
        running_mean[active] += delta / (offset + 1)
        if offset:
            abs_delta_sum[active] += np.abs(delta)
            m2[active] += delta[:, :, None] * (rows - running_mean[active])[:, None]
    size = np.maximum(n, 1)[:, None]
    covariance = (np.triu(m2) + np.triu(m2, 1).mT) / size[..., None]
    return (
        n,
        np.where(abs_delta_sum > 0, sums / size, running_mean),
        covariance * size[..., None],
    )


def leave_one_segment_out_moments(examples: Examples, segment: str) -> Moments:
    """For each value of the column ``segment``, compute its group's moments excluding that segment.

    Each segment is subtracted from its group's total, so the cost is linear in the segment count.
    The remainder is recomputed from the rows only when a segment accounts for nearly all of a
    feature's scatter; a class has at most two such segments per feature.
    """
    class_keys = [*examples.by, "label"]
    segment_col = quote(segment)
    segment_moments = class_moments(examples.grouped_by(*examples.by, segment))
    remainders = materialize(
        _subtract_moments(class_moments(examples), segment_moments)
    )
    frame = remainders.where("NOT imprecise").drop("imprecise")
    to_recompute = Lookup(
        remainders.where("imprecise").selectExpr(
            *quote_all(class_keys), f"{segment_col} AS _without"
        ),
        class_keys,
    )
    if not to_recompute.is_empty:
        train_df = to_recompute.attach(examples.frame).where(
            f"NOT {segment_col} <=> _without"
        )
        train_df = train_df.drop(segment).withColumnRenamed("_without", segment)
        frame = frame.unionByName(
            class_moments(examples.with_frame(train_df, segment)).frame
        )
    return replace(segment_moments, frame=frame)


def _subtract_moments(totals: Moments, segments: Moments) -> DataFrame:
    """Subtract each segment from the class totals, flagging precision loss as ``imprecise``."""
    width = totals.width
    class_keys = [*totals.by, "label"]
    keys = [*quote_all(segments.by), "label"]
    totals_df = totals.frame.selectExpr(
        *quote_all(class_keys), "struct(n_rows, mean, m2) AS whole"
    )
    segments_df = (
        segments.per_group()
        .selectExpr("*", f"explode({literal_array(totals.classes, 'int')}) AS label")
        .selectExpr(*keys, "get(filter(parts, p -> p.label = label), 0) AS part")
    )
    negated = struct(
        n_rows="-part.n_rows", mean="part.mean", m2="transform(part.m2, v -> -v)"
    )
    loses_precision = (
        f"rest.m2[i * {width + 1}] < {_MIN_REMAINDER_RATIO} * whole.m2[i * {width + 1}]"
    )
    imprecise = f"exists(sequence(0, {width - 1}), i -> {loses_precision}) AS imprecise"
    return (
        Lookup(totals_df, class_keys)
        .attach(segments_df)
        .where("whole.n_rows > coalesce(part.n_rows, 0)")
        .selectExpr("*", f"{negated} AS negated")
        .selectExpr(
            "*",
            f"IF(part IS NULL, whole, {_merge_moments_expr('whole', 'negated', width)}) AS rest",
        )
        .selectExpr(*keys, "rest.*", imprecise)
    )


def _native_moments(rows: DataFrame, keys: Sequence[str], width: int) -> DataFrame:
    indices = range(width)
    features_df = rows.selectExpr(
        *quote_all(keys), *(f"features[{i}] AS _x{i}" for i in indices)
    )
    pairs = combinations_with_replacement(indices, 2)
    summary = aggregate(
        features_df,
        keys,
        "count(*) AS n_rows",
        *(
            f"IF(min(_x{i}) = max(_x{i}), min(_x{i}), avg(_x{i})) AS _mean{i}"
            for i in indices
        ),
        *(f"min(_x{i}) < max(_x{i}) AS _varies{i}" for i in indices),
        *(f"covar_pop(_x{i}, _x{j}) AS _cov{i}_{j}" for i, j in pairs),
    )
    # Rounding would give a constant feature a tiny variance, which a classifier then divides by.
    m2 = array(
        f"IF(_varies{i} AND _varies{j}, _cov{min(i, j)}_{max(i, j)} * n_rows, 0D)"
        for i, j in product(indices, indices)
    )
    mean = array(f"_mean{i}" for i in indices)
    return summary.selectExpr(
        *quote_all(keys), "n_rows", f"{mean} AS mean", f"{m2} AS m2"
    )


def _matrix_moments(rows: DataFrame, keys: Sequence[str], width: int) -> DataFrame:
    max_groups = max(1, _PARTIAL_BYTES // (8 * width * width))

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials: dict[tuple, _PartialMoments] = {}
        for batch in batches:
            vectors = to_tensor(batch["features"], width)
            for key, row_indices in group_indices_by_key(batch, keys):
                partials[key] = _update_partial_moments(
                    partials.get(key), vectors[row_indices]
                )
                if len(partials) > max_groups:
                    yield _partials_to_batch(partials, batch.schema, keys)
                    partials = {}
        if partials:
            yield _partials_to_batch(partials, batch.schema, keys)

    schema = build_output_schema(
        rows, keys, {"n_rows": LongType(), "mean": _VECTOR_TYPE, "m2": _VECTOR_TYPE}
    )
    if (
        len(keys) > 1
    ):  # With many groups, an unsorted batch would hold only a row or two per group.
        rows = rows.sortWithinPartitions(*quote_all(keys))
    return _merge_in_buckets(rows.mapInArrow(compute_partials, schema), keys, width)


def _merge_in_buckets(
    partials: DataFrame, keys: Sequence[str], width: int
) -> DataFrame:
    bucketed = partials.selectExpr(
        "*", f"spark_partition_id() % {_MERGE_BUCKETS} AS _lot"
    )
    return _merge(_merge(bucketed, [*keys, "_lot"], width), keys, width)


def _update_partial_moments(
    partial: _PartialMoments | None, vectors: np.ndarray
) -> _PartialMoments:
    # Shifting by the first row keeps the variance of a constant feature at exactly zero.
    mean = vectors[0] + (vectors - vectors[0]).mean(axis=0)
    centred = vectors - mean
    n, m2 = len(vectors), centred.T @ centred
    if partial is None:
        return n, mean, m2
    prev_n, prev_mean, prev_m2 = partial
    delta, weight = mean - prev_mean, n / (n + prev_n)
    correction = np.outer(delta, delta) * prev_n * weight
    return prev_n + n, prev_mean + delta * weight, prev_m2 + m2 + correction


def _partials_to_batch(
    partials: Mapping[tuple, _PartialMoments], schema: pa.Schema, keys: Sequence[str]
) -> pa.RecordBatch:
    columns = {
        key: pa.array(values, schema.field(key).type)
        for key, values in zip(keys, zip(*partials))
    }
    n, mean, m2 = map(np.array, zip(*partials.values()))
    return pa.record_batch(
        columns | {"n_rows": n, "mean": to_lists(mean), "m2": to_lists(m2)}
    )


def _merge(partials: DataFrame, keys: Sequence[str], width: int) -> DataFrame:
    """Merge partial moments by key in a deterministic order. Expects few partials per key."""
    grouped = aggregate(
        partials, keys, "sort_array(collect_list(struct(n_rows, mean, m2))) AS parts"
    )
    initial = "CAST(get(parts, 0) AS struct<n_rows: bigint, mean: array<double>, m2: array<double>>)"
    merge_lambda = f"(so_far, part) -> {_merge_moments_expr('so_far', 'part', width)}"
    merged = f"aggregate(slice(parts, 2, size(parts)), {initial}, {merge_lambda})"
    return grouped.selectExpr(*quote_all(keys), f"inline(array({merged}))")


def _merge_moments_expr(a: str, b: str, width: int) -> str:
    """Build a SQL expression that merges the moment structs ``a`` and ``b``."""
    weight = f"({b}.n_rows / ({a}.n_rows + {b}.n_rows))"

    def delta(index: str) -> str:
        return f"({b}.mean[{index}] - {a}.mean[{index}])"

    correction = f"{delta(f'int(i DIV {width})')} * {delta(f'i % {width}')} * {a}.n_rows * {weight}"
    return struct(
        n_rows=f"{a}.n_rows + {b}.n_rows",
        mean=f"transform({a}.mean, (v, i) -> v + {delta('i')} * {weight})",
        m2=f"transform({a}.m2, (v, i) -> v + {b}.m2[i] + {correction})",
    )


def to_dense_moments(
    moments: pa.ListArray, classes: Sequence[int], width: int
) -> tuple[np.ndarray, ...]:
    """Convert per-group lists of class moments to dense arrays indexed by group and class."""
    flat = moments.flatten()
    shape = (len(moments), len(classes))
    group_idx = np.repeat(np.arange(len(moments)), to_vector(moments.value_lengths()))
    indices = group_idx, np.searchsorted(classes, to_vector(flat.field("label")))
    count = np.zeros(shape, np.int64)
    mean = np.zeros((*shape, width))
    m2 = np.zeros((*shape, width, width))
    count[indices] = to_vector(flat.field("n_rows"))
    mean[indices] = to_tensor(flat.field("mean"), width)
    m2[indices] = to_tensor(flat.field("m2"), width, width)
    return count, mean, m2
