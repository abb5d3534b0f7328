"""One neighbour search that serves all folds or replicates.

The search runs among all rows and asks for more than k neighbours. Each trial then strikes out the
rows that it holds out. A large search first asks for just enough to settle most rows, and goes
deeper for the others. The rare row still left with too few is searched again within its own trial,
so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType

from separatrix.functions.arrow import (
    build_output_schema,
    to_lists,
    to_tensor,
    to_vector,
)
from separatrix.functions.sql import aggregate, array, literal_array, quote_all, total
from separatrix.operators.classifiers.knn import count_votes
from separatrix.operators.examples import Examples
from separatrix.operators.lookup import Lookup
from separatrix.operators.neighbours.index import NeighbourIndex
from separatrix.operators.neighbours.search import neighbour_labels, neighbour_lists
from separatrix.operators.results import union_all
from separatrix.session import materialize, materialize_with_metrics

# From so many features and neighbours of all rows together, a short first search repays its jobs.
TWO_STAGE_NUMBERS = 1 << 25


def fits_vote_bitmask(n_trials: int, n_classes: int) -> bool:
    """A neighbour's ballot is one integer: a bit per trial that holds it out, then its class."""
    return n_classes << n_trials < 1 << 63


def count_votes_across_trials(
    examples: Examples,
    train: Examples,
    n_trials: int,
    training_share: float,
    ks: Sequence[int],
    slack: float,
) -> DataFrame:
    """The result of ``count_votes`` for each row and each ``trial`` that holds it out.

    ``examples`` has the array ``held_out``, and ``train`` lists the same rows by training trial.
    ``ks`` must be ascending.
    """
    n_rows = examples.frame.count()
    n_classes = len(examples.classes)
    widths = [_search_width(ks[-1], training_share, n_rows * n_trials)]
    if not slack and n_rows * (examples.width + widths[0]) >= TWO_STAGE_NUMBERS:
        # This leaves about three rows in a hundred unsettled in some trial that tests them.
        short = _search_width(
            ks[-1], training_share, n_trials * (1 - training_share) / 3
        )
        widths = sorted({short, *widths})
    mask = total(
        f"shiftleft(bigint(held_out[{trial}]), {trial})" for trial in range(n_trials)
    )
    slot = f"array_position({literal_array(examples.classes, 'int')}, label) - 1"
    kind = "int" if n_classes << n_trials < 1 << 31 else "bigint"
    ballot = f"{kind}(shiftleft({slot}, {n_trials}) + {mask}) AS ballot"
    voters = examples.with_frame(examples.frame.selectExpr("*", ballot))
    index = NeighbourIndex.build(voters, widths[-1], ["ballot"])
    queries = examples
    settled = []
    for width in widths:
        found = neighbour_lists(index, queries, width, ["ballot"], slack)
        found = found.selectExpr(
            "* EXCEPT (neighbours)", "neighbours.ballot AS ballots"
        )
        rows, unsettled = materialize_with_metrics(
            _count_valid_votes(found, n_classes, n_trials, ks, width),
            ["count(features) AS n"],
        )
        settled.append(rows.where("features IS NULL").drop("features"))
        if not unsettled.n:
            return union_all(settled)
        again = materialize(rows.where("features IS NOT NULL").drop("tallies"))
        queries = examples.with_frame(
            _collapse_trial_rows(again, examples.by, n_trials)
        )
    affected = Lookup(aggregate(again, train.by, "count(*) AS _again"), train.by)
    own_trials = train.with_frame(affected.attach(train.frame))
    labels = neighbour_labels(own_trials, train.with_frame(again), ks[-1], slack)
    return union_all([*settled, count_votes(labels, ks, examples.classes)])


def _collapse_trial_rows(
    rows: DataFrame, by: Sequence[str], n_trials: int
) -> DataFrame:
    """Rows that are listed by ``trial``, each once and ``held_out`` in just those trials."""
    row = f"first(struct({', '.join(quote_all(rows.drop('trial').columns))})) AS _row"
    held_out = array(f"any(trial = {trial})" for trial in range(n_trials))
    merged = aggregate(rows, [*by, "row_id"], row, f"{held_out} AS held_out")
    return materialize(merged.selectExpr("_row.*", "held_out"))


def _count_valid_votes(
    found: DataFrame, n_classes: int, n_trials: int, ks: Sequence[int], width: int
) -> DataFrame:
    """Each row once per ``trial`` that tests it, with the ``tallies`` of the rows that train in it.

    ``features`` is kept only where a full list of ballots held too few, and is null elsewhere.
    """
    carried = [
        name
        for name in found.columns
        if name not in ("features", "held_out", "ballots")
    ]
    first_poll = np.searchsorted(ks, np.arange(ks[-1] + 1))

    def strike_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = to_vector(batch["ballots"].value_lengths())
            listed = to_vector(batch["ballots"].flatten())
            # Padding is held out of every trial.
            ballots = np.full((batch.num_rows, width), -1, listed.dtype)
            ballots[np.arange(width) < lengths[:, None]] = listed
            for trial, tested in enumerate(to_tensor(batch["held_out"], n_trials).T):
                rows = np.flatnonzero(tested)
                own = ballots[rows]
                valid = (own & (1 << trial)) == 0
                rank = valid.cumsum(axis=1, dtype=np.int32)
                cast = np.flatnonzero(valid & (rank <= ks[-1]))
                # A ballot counts for the smallest k that reaches its rank, and for every larger k.
                poll = cast // width * len(ks) + first_poll[rank.take(cast)]
                boxes = poll * n_classes + (own.take(cast) >> n_trials)
                votes = np.bincount(boxes, minlength=len(rows) * len(ks) * n_classes)
                tallies = votes.reshape(-1, len(ks), n_classes).cumsum(
                    axis=1, dtype=np.int32
                )
                settled = (rank[:, -1] >= ks[-1]) | (lengths[rows] < width)
                yield pa.record_batch(
                    {name: batch[name].take(rows) for name in carried}
                    | {"features": batch["features"].take(pa.array(rows, mask=settled))}
                    | {
                        "trial": np.full(len(rows), trial, np.int32),
                        "tallies": to_lists(tallies),
                    }
                )

    added = {"trial": IntegerType(), "tallies": ArrayType(IntegerType())}
    return found.mapInArrow(
        strike_out, build_output_schema(found, [*carried, "features"], added)
    )


def _search_width(k: int, training_share: float, n_searches: float) -> int:
    """Enough neighbours, the row itself included, that all searches will likely find k to train."""

    def too_few(others: int) -> float:
        return sum(
            math.exp(
                math.log(math.comb(others, kept))
                + kept * math.log(training_share)
                + (others - kept) * math.log1p(-training_share)
            )
            for kept in range(k)
        )

    others = k
    while too_few(others) * n_searches > 0.01:
        others += 1 + others // 50
    return others + 1
