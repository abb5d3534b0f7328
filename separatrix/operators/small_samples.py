"""Hold-out and cross-validated risk for large numbers of small samples.

A learning curve per segment means millions of fits on a few hundred rows each. Spark samples the
rows and co-locates those of up to twenty replicates in one *pool* of bounded size. A task then
splits, fits and evaluates a batch of samples at once, so neither replicates nor folds multiply the
rows in a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from hashlib import sha1
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from separatrix.functions.arrow import (
    to_contiguous_array,
    build_output_schema,
    to_tensor,
    to_vector,
)
from separatrix.functions.matrices import ClassStatistics
from separatrix.functions.sql import project
from separatrix.operators.classifiers import KNN, Classifier, FromArrays, RuleClassifier
from separatrix.operators.examples import Examples
from separatrix.operators.moments import pooled_training_moments
from separatrix.operators.neighbours.within_cell import CellSearcher
from separatrix.operators.pools import partition_into_pools, iter_complete_pools
from separatrix.operators.sampling import (
    ReplicateBuckets,
    fold_draws,
    assign_folds_in_memory,
    require_positive,
    training_share,
)

# Maximum number of rows and of feature values for a sample to be pooled.
MAX_POOLED_ROWS = 2_000
MAX_POOLED_VALUES = 100_000

# Maximum number of values that a task processes per batch.
_BATCH_VALUES = 1 << 17

_RESULT = {
    "replicate": IntegerType(),
    "n": IntegerType(),
    "method": StringType(),
    "model": StringType(),
    "risk": DoubleType(),
    "n_failed_folds": LongType(),
}


@dataclass(frozen=True)
class CurveDesign:
    """Learning curve configuration. ``sizes`` are sample sizes before the train/test split."""

    sizes: tuple[int, ...] = (50, 100, 200, 500)
    replicates: int = 20
    test_size: float = 0.3
    folds: int = 5
    n_repeats: int = 1
    seed: int = 546

    def __post_init__(self) -> None:
        require_positive(replicates=self.replicates, n_repeats=self.n_repeats)
        training_share(self.test_size)
        if not 2 <= self.folds <= min(self.sizes, default=0):
            raise ValueError(
                "there must be at least two folds, and every size must fill them"
            )

    def reshuffle(self, repeat_no: int, place: int) -> str:
        """Return the sort key that permutes rows within each class in repeats after the first."""
        return sha1(f"{self.seed}:{repeat_no}:{place}".encode()).hexdigest()

    def reshuffle_sql(self, repeat_no: str, place: str) -> str:
        """Return the SQL expression equivalent to ``reshuffle``."""
        return f"sha1(concat_ws(':', {self.seed}, {repeat_no}, {place}))"


class _SampleBatch(NamedTuple):
    """A batch of samples of n rows, each sorted by class and then by draw."""

    vectors: np.ndarray
    slots: np.ndarray
    id_ranks: np.ndarray

    def take(self, indices: np.ndarray) -> _SampleBatch:
        """Build a batch from the rows at the given flat ``indices``."""
        vectors = self.vectors.reshape(-1, self.vectors.shape[-1]).take(indices, axis=0)
        return _SampleBatch(
            vectors, self.slots.take(indices), self.id_ranks.take(indices)
        )

    def where(self, mask: np.ndarray) -> _SampleBatch:
        """Filter rows by ``mask``, which must select the same number from every sample."""
        return self.take(np.flatnonzero(mask).reshape(len(mask), mask[0].sum()))


def max_pooled_rows(examples: Examples, models: Mapping[str, object]) -> int:
    """Return the largest sample size that can be pooled; 0 if any model needs Spark jobs to fit."""
    if not all(
        isinstance(model, (RuleClassifier, KNN, FromArrays))
        for model in models.values()
    ):
        return 0
    if any(model.slack for model in models.values() if isinstance(model, KNN)):
        return 0  # Pooled search is always exact, so results would differ from approximate KNN.
    model_limits = (
        model.max_rows for model in models.values() if isinstance(model, FromArrays)
    )
    return min(MAX_POOLED_ROWS, MAX_POOLED_VALUES // examples.width, *model_limits)


def pooled_risks(
    candidates: Examples,
    buckets: ReplicateBuckets,
    models: Mapping[str, Classifier],
    methods: Sequence[str],
    design: CurveDesign,
) -> DataFrame:
    """Compute ``risk`` per ``replicate``, ``n``, ``method`` and ``model``; null if all fits fail.

    ``n_failed_folds`` counts the trials excluded from the risk. The rows must already be assigned
    to ``buckets`` and include their group's sample ``sizes``. A sample of size n consists of the
    n rows with the lowest draws.
    """
    by = candidates.by
    width = candidates.width
    classes = candidates.classes
    for model in models.values():
        model.check_classes(classes)
    keys = [*by, "first_replicate"]
    pools = partition_into_pools(
        candidates.frame, keys, "array_max(sizes)", buckets.n_rows, width
    )
    pools = pools.selectExpr("*", f"{buckets.draws} AS draws")
    pools = project(pools, *keys, "_first", "sizes", "label", "features", "draws")

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, borders in iter_complete_pools(batches):
            for starts, replicates, samples in _unpack(rows, borders, width, classes):
                key_cols = {key: rows[key].take(starts) for key in by} | {
                    "replicate": replicates
                }
                n = pa.scalar(samples.slots.shape[1], pa.int32())
                for method in methods:
                    for model, risk, n_failed in _risks(
                        samples, classes, models, method, design
                    ):
                        constants = {"n": n, "method": method, "model": model}
                        columns = {
                            name: pa.repeat(value, len(risk))
                            for name, value in constants.items()
                        }
                        columns["risk"] = pa.array(risk, from_pandas=True)
                        columns["n_failed_folds"] = n_failed
                        yield from pa.table(key_cols | columns).to_batches()

    return pools.mapInArrow(evaluate_partition, build_output_schema(pools, by, _RESULT))


def pooled_fold_risks(
    examples: Examples,
    n_rows: int,
    models: Mapping[str, Classifier],
    n_folds: int,
    seed: int,
) -> DataFrame:
    """Compute ``n_test`` and ``risk`` for each ``model`` and held-out fold (``trial``).

    The ``n_rows`` input rows must include their group size, ``_rows``. Only one shuffle is needed:
    the task that holds a group assigns folds as ``stratified_kfold`` does and sums its moments.
    """
    by = examples.by
    width = examples.width
    classes = examples.classes
    for model in models.values():
        model.check_classes(classes)
    first_fold, row_draw = fold_draws(seed, by, "row_id", n_folds)
    input_df = project(examples.frame, *by, "_rows", "row_id", "label", "features")
    pools = partition_into_pools(input_df, by, "_rows", n_rows, width).selectExpr(
        "* EXCEPT (_rows, row_id)",
        f"{first_fold} AS _first_fold",
        f"{row_draw} AS _draw",
    )
    max_pools = max(1, _BATCH_VALUES // (n_folds * len(classes) * width * width))

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, borders in _iter_pool_batches(batches, max_pools):
            pool_keys, tables = rows.select(by).take(borders[:-1]), []
            samples = _fold_samples(rows, borders, width, classes, n_folds)
            for pool_ids, folds, train, test, statistics in samples:
                risks = dict.fromkeys(models, np.full(len(folds), np.nan))
                with np.errstate(all="ignore"):
                    for name, predicted, fitted in _predict(
                        train, test, classes, models, statistics
                    ):
                        error_rates = (predicted != test.slots).mean(axis=1)
                        risks[name] = np.where(fitted, error_rates, np.nan)
                trial_cols = {key: pool_keys[key].take(pool_ids) for key in by}
                trial_cols |= {
                    "trial": folds,
                    "n_test": np.full(len(folds), test.slots.shape[1]),
                }
                for name, risk in risks.items():
                    model_cols = {
                        "model": [name] * len(risk),
                        "risk": pa.array(risk, from_pandas=True),
                    }
                    tables.append(pa.table(trial_cols | model_cols))
            yield from pa.concat_tables(tables).combine_chunks().to_batches()

    output_fields = {"trial": IntegerType(), "n_test": LongType()}
    output_fields |= {name: _RESULT[name] for name in ("model", "risk")}
    return pools.mapInArrow(
        evaluate_partition, build_output_schema(pools, by, output_fields)
    )


def _iter_pool_batches(
    batches: Iterator[pa.RecordBatch], max_pools: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield the output of ``iter_complete_pools`` in batches of at most ``max_pools`` pools.

    The limit is needed because a pool's moments may use more memory than its rows.
    """
    for rows, borders in iter_complete_pools(batches):
        for start in range(0, len(borders) - 1, max_pools):
            offsets = borders[start : start + max_pools + 1]
            yield rows[offsets[0] : offsets[-1]], offsets - offsets[0]


def _fold_samples(
    rows: pa.Table,
    borders: np.ndarray,
    width: int,
    classes: Sequence[int],
    n_folds: int,
) -> Iterator[
    tuple[np.ndarray, np.ndarray, _SampleBatch, _SampleBatch, ClassStatistics]
]:
    """Yield batches of equal-sized trials as (pool ids, folds, train, test, training statistics)."""
    all_rows = _to_sample_batch(rows, width, classes)
    shape = (len(borders) - 1, n_folds, len(classes))
    draws = to_vector(rows["_first_fold"]), to_vector(rows["_draw"])
    row_folds = assign_folds_in_memory(borders, all_rows.slots, *draws, n_folds)
    row_pools = np.repeat(np.arange(shape[0]), np.diff(borders))
    group_ids = np.ravel_multi_index((row_pools, row_folds, all_rows.slots), shape)
    with np.errstate(over="ignore", invalid="ignore"):
        moments = pooled_training_moments(all_rows.vectors, group_ids, shape)
    by_size = defaultdict(list)
    for pool_id, (start, stop) in enumerate(pairwise(borders.tolist())):
        indices = start + all_rows.slots[start:stop].argsort(kind="stable")
        for fold, n_test in enumerate(np.bincount(row_folds[start:stop]).tolist()):
            if n_test:
                by_size[stop - start, n_test].append((pool_id, fold, indices))
    for (n, _), entries in by_size.items():
        for pool_ids, folds, indices in _iter_entry_batches(
            entries, n, width, len(classes)
        ):
            samples = all_rows.take(indices)
            test_mask = row_folds[indices] == folds[:, None]
            splits = samples.where(~test_mask), samples.where(test_mask)
            statistics = ClassStatistics.without_overflow(
                *(moment[pool_ids, folds] for moment in moments)
            )
            yield pool_ids, folds.astype(np.int32), *splits, statistics


def _to_sample_batch(
    rows: pa.Table, width: int, classes: Sequence[int]
) -> _SampleBatch:
    class_indices = np.searchsorted(classes, to_vector(rows["label"])).astype(np.int32)
    return _SampleBatch(
        to_tensor(rows["features"], width), class_indices, np.arange(len(rows))
    )


def _iter_entry_batches(
    entries: Sequence[tuple], n: int, width: int, n_classes: int
) -> Iterator[Iterator[np.ndarray]]:
    """Yield the entries for samples of n rows in bounded batches, with one array per field."""
    batch_size = max(1, _BATCH_VALUES // (max(n, width) * width * n_classes))
    for start in range(0, len(entries), batch_size):
        yield map(np.array, zip(*entries[start : start + batch_size]))


def _unpack(
    rows: pa.Table, borders: np.ndarray, width: int, classes: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray, _SampleBatch]]:
    """Yield batches of equal-sized samples as (pool start offsets, replicates, samples)."""
    all_rows = _to_sample_batch(rows, width, classes)
    by_size = defaultdict(list)
    class_indices = all_rows.slots
    draws = to_contiguous_array(rows["draws"])
    for start, stop in pairwise(borders.tolist()):
        permutations = start + to_tensor(draws[start:stop], -1).T.argsort(axis=1)
        for n in rows["sizes"][start].as_py():
            per_replicate = enumerate(
                permutations[:, :n], rows["first_replicate"][start].as_py()
            )
            by_size[n] += [
                (start, replicate, indices) for replicate, indices in per_replicate
            ]
    for n, entries in by_size.items():
        for starts, replicates, indices in _iter_entry_batches(
            entries, n, width, len(classes)
        ):
            class_order = class_indices[indices].argsort(axis=1, kind="stable")
            samples = all_rows.take(np.take_along_axis(indices, class_order, axis=1))
            yield starts, replicates.astype(np.int32), samples


def _risks(
    samples: _SampleBatch,
    classes: Sequence[int],
    models: Mapping[str, Classifier],
    method: str,
    design: CurveDesign,
) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Return each model's mean test error over successful fits (NaN if none) and failure count."""
    error_sum = {name: np.zeros(len(samples.slots)) for name in models}
    n_fitted = {name: np.zeros(len(samples.slots), np.int64) for name in models}
    test_masks = list(_test_masks(samples.slots, len(classes), method, design))
    with np.errstate(
        all="ignore"
    ):  # Failed fits are computed along with the rest and masked.
        for test_mask in test_masks:
            train, test = samples.where(~test_mask), samples.where(test_mask)
            for name, predicted, fitted in _predict(train, test, classes, models):
                error_sum[name] += (predicted != test.slots).mean(axis=1) * fitted
                n_fitted[name] += fitted
        return [
            (name, error_sum[name] / n, len(test_masks) - n)
            for name, n in n_fitted.items()
        ]


def _test_masks(
    slots: np.ndarray, n_classes: int, method: str, design: CurveDesign
) -> Iterator[np.ndarray]:
    """Yield a test mask per trial, using ``stratified_split`` or ``stratified_kfold`` quotas."""
    n = slots.shape[1]
    positions = np.broadcast_to(np.arange(n), slots.shape)
    if method == "holdout":
        n_train = int(n * training_share(design.test_size))
        counts = (slots[:, None] == np.arange(n_classes)[:, None]).sum(axis=2)
        quotas, remainders = np.divmod(counts * n_train, n)
        remainder_rank = (-remainders).argsort(axis=1, kind="stable").argsort(axis=1)
        quotas += remainder_rank < n_train - quotas.sum(axis=1, keepdims=True)
        yield positions >= np.take_along_axis(
            counts.cumsum(axis=1) - counts + quotas, slots, axis=1
        )
        return
    for repeat_no in range(design.n_repeats):
        if repeat_no:
            random_ranks = np.argsort(
                [design.reshuffle(repeat_no, i) for i in range(n)]
            ).argsort()
            positions = (slots + random_ranks / n).argsort(axis=1).argsort(axis=1)
        folds = positions % design.folds
        yield from (folds == fold for fold in range(design.folds))


def _predict(
    train: _SampleBatch,
    test: _SampleBatch,
    classes: Sequence[int],
    models: Mapping[str, Classifier],
    statistics: ClassStatistics | None = None,
) -> Iterator[tuple[str, np.ndarray, np.ndarray | bool]]:
    """Yield each model's predicted class indices and a mask of the samples it was fitted on."""
    n_train = train.slots.shape[1]
    n_classes = len(classes)
    rule_models = {
        name: m for name, m in models.items() if isinstance(m, RuleClassifier)
    }
    knn_models = {
        name: m
        for name, m in models.items()
        if isinstance(m, KNN) and m.quorum <= n_train
    }
    if rule_models and n_train >= 2:
        statistics = statistics or ClassStatistics.of_samples(
            train.vectors, train.slots, n_classes
        )
        for name, model in rule_models.items():
            rule, fitted = model.solve(statistics)
            rule = model.tune_samples(rule, train.vectors, train.slots)
            yield name, model.winner(model.discriminants(rule, test.vectors)), fitted
    if knn_models:
        k = max(knn.k for knn in knn_models.values())
        neighbour_classes = np.array(
            [
                _neighbour_class_indices(*sample, k)
                for sample in zip(*train, test.vectors)
            ]
        )
        for name, knn in knn_models.items():
            votes = [
                (neighbour_classes[..., : knn.k] == i).sum(axis=2)
                for i in range(n_classes)
            ]
            yield name, np.argmax(votes, axis=0), True
    for name, model in models.items():
        if isinstance(model, FromArrays) and n_train:
            yield name, *_fit_predict_per_sample(
                model, train, test, np.array(classes, np.int32)
            )


def _fit_predict_per_sample(
    model: FromArrays, train: _SampleBatch, test: _SampleBatch, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    predicted = np.full(test.slots.shape, -1)
    fitted = np.zeros(len(test.slots), bool)
    for i, (vectors, class_indices, id_ranks, queries) in enumerate(
        zip(*train, test.vectors)
    ):
        id_order = id_ranks.argsort()
        labels = model.fit_and_predict(
            vectors[id_order], classes[class_indices[id_order]], queries
        )
        if labels is not None:
            indices = np.searchsorted(classes[:-1], labels)
            predicted[i], fitted[i] = (
                np.where(classes[indices] == labels, indices, -1),
                True,
            )
    return predicted, fitted


def _neighbour_class_indices(
    vectors: np.ndarray,
    slots: np.ndarray,
    id_ranks: np.ndarray,
    queries: np.ndarray,
    k: int,
) -> np.ndarray:
    id_order = id_ranks.argsort()
    _, nearest, _ = CellSearcher(vectors[id_order], k).nearest(
        queries, np.full(len(queries), np.inf)
    )
    return slots[id_order[nearest]].reshape(len(queries), -1)
