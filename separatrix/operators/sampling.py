"""Exact random splits, folds and samples.

Every row gets a deterministic random sort key, its *draw*. Sampling q rows of a class then amounts
to keeping the rows whose draw is at most the class's q-th smallest. Finding that cutoff shuffles
only a small number of draws. Applying it is a comparison, so the table itself is never sorted.

``id_col`` must be unique within each group of ``by``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame

from separatrix.functions.draws import draw, redraw, to_unit_interval
from separatrix.functions.sql import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    aggregate,
    array,
    literal_array,
    over,
    project,
    quote,
    quote_all,
)
from separatrix.functions.vectors import collect_in_order
from separatrix.operators.lookup import Lookup
from separatrix.operators.ordered import numbered
from separatrix.operators.results import union_all
from separatrix.session import shuffle_partitions

# The draws of a stratum up to this size are simply sorted as one array.
SMALL_STRATUM_ROWS = 4096

# A cutoff lies outside the search band with probability below 2 * exp(-_TAIL_EXPONENT), about 1e-20.
_TAIL_EXPONENT = 47

# Maximum draws per row to unroll into one expression. Longer expressions compile poorly.
DRAWS_PER_BUCKET = 20
_BUCKETS_PER_TASK = 4

_DUPLICATE_IDS_MESSAGE = "cannot meet the quota exactly: row ids must be unique"
_RAISE_DUPLICATE_IDS = f"raise_error('{_DUPLICATE_IDS_MESSAGE}')"

# Maps a row's draw and a cutoff index to the sort key used for that cutoff.
_Ordering = Callable[[str, str], str]


def stratified_split(
    df: DataFrame,
    label: str,
    id_col: str,
    test_size: float = 0.3,
    seed: int = 42,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a ``side`` column (``train`` or ``test``) with exact class quotas in every group.

    Of N rows, ceil(test_size * N) go to the test set. Training rows are allocated to classes
    proportionally by the largest remainder method, with ties going to the smaller label.
    """
    splits = repeated_stratified_split(df, label, id_col, 1, test_size, seed, by)
    return splits.selectExpr(
        "* EXCEPT (held_out)", "IF(held_out[0], 'test', 'train') AS side"
    )


def repeated_stratified_split(
    df: DataFrame,
    label: str,
    id_col: str,
    replicates: int,
    test_size: float = 0.3,
    seed: int = 42,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``held_out``, an array with one test-set membership flag per independent split."""
    quotas = training_quotas(df, label, test_size, by)
    return _mark_held_out(
        df, quotas, [*by, label], split_draw(seed, by, id_col), replicates
    )


def training_quotas(
    df: DataFrame, label: str, test_size: float, by: Sequence[str]
) -> DataFrame:
    """Compute each stratum's total row count ``_rows`` and training row count ``_quota``."""
    strata, group_window = [*by, label], over(by)
    counts = aggregate(df, strata, "count(*) AS _rows")
    counts = counts.selectExpr("*", f"sum(_rows) {group_window} AS _total")
    train_size = train_size_expr("_total", test_size)
    # A product of two row counts can exceed 64 bits, hence the decimal.
    allocations = counts.selectExpr(
        "*",
        f"{train_size} AS _places",
        f"CAST(_rows AS decimal(19)) * {train_size} AS _claim",
    )
    unallocated = f"_places - sum(_claim DIV _total) {group_window}"
    remainder_rank = f"row_number() {over(by, f'_claim % _total DESC, {quote(label)}')}"
    quota = f"_claim DIV _total + int({remainder_rank} <= {unallocated}) AS _quota"
    return allocations.selectExpr(*quote_all(strata), "_rows", quota)


def repeated_training_sample(
    df: DataFrame,
    id_col: str,
    size: str,
    replicates: int,
    seed: int = 42,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``held_out``, an array with one flag per uniform sample, true if the row is excluded.

    ``size`` is the number of rows to sample, as a SQL expression over the columns ``by``.
    """
    counts = aggregate(df, by, "count(*) AS _rows")
    quotas = counts.selectExpr("*", f"least(bigint({size}), _rows) AS _quota")
    return _mark_held_out(
        df, quotas, by, draw(seed, "training sample", [*by, id_col]), replicates
    )


def stratified_kfold(
    df: DataFrame,
    label: str,
    id_col: str,
    k: int = 5,
    seed: int = 42,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``fold``, from 0 to k - 1. Fold sizes differ by at most 1, overall and in each class."""
    first_fold, row_draw = fold_draws(seed, by, id_col, k)
    strata = [*by, label]
    # Fold sizes match a round-robin assignment, class by class, starting from a random fold.
    class_offset = (
        f"coalesce(sum(_rows) {over(by, quote(label), PRECEDING_ROWS_FRAME)}, 0)"
    )
    counts = aggregate(df, strata, "count(*) AS _rows")
    counts = counts.selectExpr("*", f"{first_fold} + {class_offset} AS _start")

    def count_in_first_folds(n_rows: str) -> str:
        return f"(({n_rows}) DIV {k} * folds + least(({n_rows}) % {k}, folds))"

    rank = (
        f"{count_in_first_folds('_start + _rows')} - {count_in_first_folds('_start')}"
    )
    ranks = f"transform(sequence(1, {k - 1}), folds -> {rank}) AS _ranks"
    rows = _with_cutoffs(
        df.selectExpr("*", f"{row_draw} AS _draw"),
        counts.selectExpr(*quote_all(strata), "_rows", ranks),
        strata,
        _identity_ordering,
    )
    fold = f"size(array_remove({_exceeds_cutoffs_expr(k - 1, _identity_ordering)}, false)) AS fold"
    return rows.selectExpr("* EXCEPT (_draw, _cutoffs)", fold)


def repeated_stratified_kfold(
    df: DataFrame,
    label: str,
    id_col: str,
    k: int = 5,
    n_repeats: int = 1,
    seed: int = 123,
    by: Sequence[str] = (),
) -> DataFrame:
    """Replicate each row per ``repeat_no`` and assign ``fold`` independently in each repeat."""
    return stratified_kfold(
        with_repeats(df, n_repeats), label, id_col, k, seed, [*by, "repeat_no"]
    )


def with_repeats(df: DataFrame, n_repeats: int) -> DataFrame:
    """Explode each row into ``n_repeats`` copies, indexed by ``repeat_no``."""
    require_positive(n_repeats=n_repeats)
    return df.selectExpr("*", f"explode(sequence(0, {n_repeats - 1})) AS repeat_no")


def fold_draws(seed: int, by: Sequence[str], id_col: str, k: int) -> tuple[str, str]:
    """Return expressions for a group's starting fold and the draw that orders rows in a class."""
    if k < 2:
        raise ValueError("cross-validation needs at least two folds")
    return f"pmod({draw(seed, 'first fold', by)}, {k})", draw(
        seed, "fold", [*by, id_col]
    )


def assign_folds_in_memory(
    offsets: np.ndarray,
    labels: np.ndarray,
    first_folds: np.ndarray,
    draws: np.ndarray,
    k: int,
) -> np.ndarray:
    """Reproduce ``stratified_kfold`` from the ``fold_draws`` of groups delimited by ``offsets``."""
    group_starts = np.repeat(offsets[:-1], np.diff(offsets))
    order = np.lexsort((draws, labels, group_starts))
    strata = np.r_[
        0, (np.diff(group_starts) != 0) | (np.diff(labels[order]) != 0)
    ].cumsum()
    sorted_folds = (
        np.sort(strata * k + (first_folds + np.arange(len(order)) - group_starts) % k)
        % k
    )
    if (
        (np.diff(strata) == 0)
        & (np.diff(draws[order]) == 0)
        & (np.diff(sorted_folds) != 0)
    ).any():
        raise ValueError(_DUPLICATE_IDS_MESSAGE)
    folds = np.empty_like(sorted_folds)
    folds[order] = sorted_folds
    return folds


def replicate_samples(
    df: DataFrame,
    id_col: str,
    sizes: Sequence[int],
    replicates: int = 20,
    seed: int = 546,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sample uniformly without replacement, adding ``n``, ``replicate`` and ``draw_no``.

    Each group gets ``replicates`` independent samples of every size up to its row count. Within one
    replicate, a smaller sample is a prefix of the larger ones.
    """
    candidates, buckets = sample_candidates(df, id_col, sizes, replicates, seed, by)
    per_replicate = (
        candidates.selectExpr("*", f"posexplode({buckets.draws}) AS (_place, _draw)")
        .where(f"{to_unit_interval('_draw')} <= reach")
        .selectExpr(
            *quote_all(df.columns),
            "first_replicate + _place AS replicate",
            "_draw",
            "sizes",
        )
    )
    return (
        numbered(
            per_replicate, [*by, "replicate"], ["_draw", id_col], "draw_no", max(sizes)
        )
        .selectExpr("* EXCEPT (_draw, sizes)", "explode(sizes) AS n")
        .where("draw_no <= n")
    )


def sample_candidates(
    df: DataFrame,
    id_col: str,
    sizes: Sequence[int],
    replicates: int,
    seed: int,
    by: Sequence[str] = (),
) -> tuple[DataFrame, ReplicateBuckets]:
    """Return each bucket's candidate rows with their group's feasible ``sizes``, and the buckets.

    A sample of size n consists of the n rows with the lowest draws, which are bounded by ``reach``.
    All other rows are filtered out map-side, so the sample sizes bound the downstream data volume.
    """
    require_positive(sizes=min(sizes, default=0))
    feasible_sizes = (
        f"filter({literal_array(sorted(set(sizes)), 'int')}, n -> n <= _rows) AS sizes"
    )
    groups = (
        aggregate(df, by, "count(*) AS _rows")
        .selectExpr("*", feasible_sizes)
        .where("size(sizes) > 0")
    )
    draw_bound = (
        f"(array_max(sizes) + {_rank_error_bound('array_max(sizes)')}) / _rows AS reach"
    )
    rows_per_bucket = f"_rows * least(reach * {min(replicates, DRAWS_PER_BUCKET)}, 1)"
    groups = Lookup(
        groups.selectExpr("*", draw_bound),
        by,
        [f"ceil(sum({rows_per_bucket})) AS n_pooled"],
    )
    buckets = ReplicateBuckets.for_groups(groups, replicates)
    rows = groups.attach(df, columns=["sizes", "reach"])
    bucketed = buckets.deal(rows, draw(seed, "sample", [*by, id_col]))
    return (
        bucketed.where(f"{to_unit_interval(f'array_min({buckets.draws})')} <= reach"),
        buckets,
    )


@dataclass(frozen=True)
class ReplicateBuckets:
    """Buckets of ``size`` replicates whose rows are shuffled together.

    Draws do not depend on the bucket size. ``n_rows`` is an estimated upper bound on the total
    row count of all buckets.
    """

    replicates: int
    size: int
    n_rows: int = 0

    @classmethod
    def for_groups(cls, groups: Lookup, replicates: int) -> ReplicateBuckets:
        """Choose a bucket size that balances shuffle volume against parallelism.

        Large buckets shuffle less, but with few groups small ones are needed to keep all tasks busy.
        The summary of ``groups`` must include ``n_pooled``, the rows per bucket across all groups.
        """
        require_positive(replicates=replicates)
        target_buckets = _BUCKETS_PER_TASK * shuffle_partitions(
            groups.frame.sparkSession
        )
        size = max(
            min(
                groups.summary.n_rows * replicates // target_buckets,
                replicates,
                DRAWS_PER_BUCKET,
            ),
            1,
        )
        n_buckets = len(range(0, replicates, size))
        return cls(replicates, size, n_buckets * (groups.summary.n_pooled or 0))

    def deal(self, df: DataFrame, row_draw: str) -> DataFrame:
        """Add ``row_draw`` and replicate each row once per bucket, keyed by ``first_replicate``."""
        explode_buckets = f"explode(sequence(0, {self.replicates - 1}, {self.size})) AS first_replicate"
        return df.selectExpr("*", f"{row_draw} AS row_draw").selectExpr(
            "*", explode_buckets
        )

    @property
    def draws(self) -> str:
        """SQL array of a row's draws for its bucket's replicates; cheaper to recompute than shuffle."""
        offsets = range(self.size)
        draws = array(
            redraw("row_draw", f"first_replicate + {offset}") for offset in offsets
        )
        if self.replicates % self.size:
            return f"slice({draws}, 1, {self.replicates} - first_replicate)"
        return draws


def split_draw(seed: int, by: Sequence[str], id_col: str) -> str:
    """Return the draw expression that assigns a row to train or test in each stratified split."""
    return draw(seed, "split", [*by, id_col])


def training_share(test_size: float) -> Fraction:
    """Return the exact training fraction, e.g. 7/10 for a ``test_size`` of 0.3."""
    if not 0 < test_size < 1:
        raise ValueError("test_size must lie strictly between 0 and 1")
    return 1 - Fraction(test_size).limit_denominator(10**9)


def train_size_expr(n_rows: str, test_size: float) -> str:
    """Return a SQL expression for the number of training rows out of ``n_rows``."""
    fraction = training_share(test_size)
    return f"(CAST({n_rows} AS decimal(19)) * {fraction.numerator} DIV {fraction.denominator})"


def require_positive(**counts: int) -> None:
    """Raise unless every named count is at least 1."""
    for name, count in counts.items():
        if count < 1:
            raise ValueError(f"{name} must be at least 1")


def _mark_held_out(
    df: DataFrame,
    quotas: DataFrame,
    strata: Sequence[str],
    row_draw: str,
    replicates: int,
) -> DataFrame:
    """In each replicate, hold out all but ``_quota`` random rows of every stratum."""
    require_positive(replicates=replicates)
    ranks = quotas.selectExpr(
        "* EXCEPT (_quota)", f"array_repeat(_quota, {replicates}) AS _ranks"
    )
    rows = _with_cutoffs(
        df.selectExpr("*", f"{row_draw} AS _draw"), ranks, strata, redraw
    )
    held_out = f"{_exceeds_cutoffs_expr(replicates, redraw)} AS held_out"
    return rows.selectExpr("* EXCEPT (_draw, _cutoffs)", held_out)


def _identity_ordering(row_draw: str, cut: str) -> str:
    return row_draw


def _exceeds_cutoffs_expr(n_cutoffs: int, ordering: _Ordering) -> str:
    """Build a SQL array that flags which cutoffs the row's draw exceeds.

    Short arrays are unrolled, which runs faster than a lambda.
    """

    def exceeds_cutoff(cutoff: str, cut: str) -> str:
        return f"coalesce({cutoff} < {ordering('_draw', cut)}, true)"

    if n_cutoffs <= DRAWS_PER_BUCKET:
        return array(
            exceeds_cutoff(f"get(_cutoffs, {cut})", str(cut))
            for cut in range(n_cutoffs)
        )
    return f"transform(_cutoffs, (cutoff, cut) -> {exceeds_cutoff('cutoff', 'cut')})"


def _with_cutoffs(
    rows: DataFrame, ranks: DataFrame, keys: Sequence[str], ordering: _Ordering
) -> DataFrame:
    """Add ``_cutoffs``: the stratum's draw at each of its ``_ranks``, null for rank 0."""
    is_small = f"_rows <= {SMALL_STRATUM_ROWS}"
    strata = Lookup(
        ranks, keys, [f"any({is_small}) AS any_small", f"every({is_small}) all_small"]
    )
    draws = strata.attach(project(rows, *keys, "_draw"))
    cutoff_dfs = []
    if strata.summary.any_small:
        cutoff_dfs.append(_sorted_cutoffs(draws.where(is_small), strata, ordering))
    if not strata.summary.all_small:
        cutoff_dfs.append(
            _banded_cutoffs(draws.where(f"NOT {is_small}"), keys, ordering)
        )
    return Lookup(union_all(cutoff_dfs), keys).attach(rows)


def _sorted_cutoffs(draws: DataFrame, strata: Lookup, ordering: _Ordering) -> DataFrame:
    """Compute cutoffs for small strata, with one shuffle regardless of the number of cutoffs."""
    keys = quote_all(strata.keys)
    if keys:  # Map-side collect_list would add a sort without reducing shuffle volume.
        draws = draws.repartition(*keys)
    draw_lists = strata.attach(
        aggregate(draws, strata.keys, "collect_list(_draw) AS _draws")
    )
    sorted_draws = f"sort_array(transform(_draws, item -> {ordering('item', 'cut')}))"
    adjacent_pairs = f"transform(_ranks, (r, cut) -> IF(r = 0, NULL, slice({sorted_draws}, int(r), 2)))"
    cutoff = f"IF(pair[0] = get(pair, 1), {_RAISE_DUPLICATE_IDS}, pair[0])"
    return draw_lists.selectExpr(
        *keys, f"transform({adjacent_pairs}, pair -> {cutoff}) AS _cutoffs"
    )


def _banded_cutoffs(
    draws: DataFrame, keys: Sequence[str], ordering: _Ordering
) -> DataFrame:
    """Compute cutoffs for large strata from the O(sqrt(n)) draws near each target rank.

    A uniform draw's value approximates its rank. Draws well below the target need only be counted,
    and those well above are dropped (Meng, "Scalable Simple Random Sampling", 2013).
    """
    cutoff_keys = [*keys, "_cut", "_rank"]
    value = ordering("_draw", "_cut")
    deviation = f"{to_unit_interval(value)} * _rows - _rank"
    margin = _rank_error_bound("least(_rank, _rows - _rank + 1)")
    candidates = (
        draws.selectExpr("* EXCEPT (_ranks)", "posexplode(_ranks) AS (_cut, _rank)")
        .where(f"{deviation} <= {margin}")
        .selectExpr(
            *quote_all(cutoff_keys),
            f"IF({deviation} < -{margin}, NULL, {value}) AS _value",
        )
    )
    ranked = aggregate(
        candidates, [*cutoff_keys, "_value"], "count(*) AS _rows"
    ).selectExpr(
        "*",
        f"sum(_rows) {over(cutoff_keys, '_value NULLS FIRST', CUMULATIVE_FRAME)} AS _reached",
    )
    cutoff_values = aggregate(
        ranked, cutoff_keys, "max(_value) FILTER (WHERE _reached = _rank) AS _value"
    )
    cutoff = f"IF(_rank = 0, NULL, coalesce(_value, {_RAISE_DUPLICATE_IDS}))"
    return aggregate(
        cutoff_values, keys, f"{collect_in_order(cutoff, '_cut')} AS _cutoffs"
    )


def _rank_error_bound(rank: str) -> str:
    """Bound the deviation of a draw's rank from its expectation, using Bernstein's inequality."""
    return f"({_TAIL_EXPONENT} + sqrt({_TAIL_EXPONENT**2} + {2 * _TAIL_EXPONENT}D * {rank}))"
