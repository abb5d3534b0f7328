"""Classification by the vote of the nearest training rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame

from separatrix.functions.sql import (
    array,
    literal,
    literal_array,
    struct,
    total,
    with_columns,
)
from separatrix.functions.vectors import argmax
from separatrix.operators.classifiers.base import OUTPUTS, Classifier, Model
from separatrix.operators.examples import Examples
from separatrix.operators.neighbours import NeighbourIndex, neighbour_labels
from separatrix.operators.sampling import require_positive
from separatrix.sources.store import TableStore, get_settings

# Vote count expressions are unrolled up to this many classes, which is faster than a SQL lambda.
_LISTED_CLASSES = 16


@dataclass(frozen=True)
class KNN(Classifier):
    """The ``k`` training rows nearest by Euclidean distance have one vote each.

    Equal distances go to the smaller id and equal votes to the smaller label. In a group with
    fewer than ``k`` training rows all of them vote, unless ``needs_k_rows`` makes that a failure.

    The search is exact by default. With ``slack``, each neighbour may be up to (1 + slack) times as
    far as the true one, which saves most of the work on wide vectors.
    """

    k: int = 5
    needs_k_rows: bool = False
    slack: float = 0.0

    def __post_init__(self) -> None:
        require_positive(k=self.k)

    @property
    def quorum(self) -> int:
        """The fewest training rows with which a vote counts."""
        return self.k if self.needs_k_rows else 1

    def fit(self, train: Examples) -> Neighbourhood:
        return Neighbourhood(
            self, NeighbourIndex.build(train.labelled(), self.k), train.classes
        )


@dataclass(frozen=True)
class Neighbourhood(Model):
    """A fitted ``KNN``: the index of its training rows, which every prediction reuses."""

    classifier: KNN
    index: NeighbourIndex
    classes: tuple[int, ...] | None

    def predict(self, examples: Examples) -> DataFrame:
        labels_df = neighbour_labels(
            self.index, examples, self.classifier.k, self.classifier.slack
        )
        return vote(labels_df, {"model": self.classifier}, self.classes).drop("model")

    def extended(self, train: Examples) -> Neighbourhood:
        """Return a model with ``train`` added to the index, ignoring rows of unknown classes."""
        return replace(
            self, index=self.index.extended(train.with_classes(self.classes).labelled())
        )

    def save(self, store: TableStore, name: str) -> None:
        """Write the index along with the classifier settings and classes."""
        self.index.save(
            store, name, classifier=asdict(self.classifier), classes=self.classes
        )

    @classmethod
    def load(cls, store: TableStore, name: str) -> Neighbourhood:
        """Load a saved model."""
        index = NeighbourIndex.load(store, name)
        settings = get_settings(index.cells.rows)
        classes = None if settings["classes"] is None else tuple(settings["classes"])
        return cls(KNN(**settings["classifier"]), index, classes)


def vote(
    df: DataFrame,
    classifiers: Mapping[str, KNN],
    classes: Sequence[int] | None,
    outputs: Sequence[str] = OUTPUTS,
) -> DataFrame:
    """Return each row once per ``model``, replacing the ``labels`` array with that model's outputs.

    All classifiers share one search at the largest k. ``outputs`` may also include the predicted
    class's ``votes`` and vote ``share``. Only ``score`` and ``probability`` require ``classes``.
    """

    def build_count_sql(label: str) -> str:
        return f"(size(_poll) - size(array_remove(_poll, {label})))"

    sort_key = struct(behind=f"-{build_count_sql('c')}", label="c")
    top_class = f"array_min(transform(array_distinct(_poll), c -> {sort_key}))"
    exprs = {
        "prediction": "_winner.label",
        "votes": "-_winner.behind",
        "share": "-_winner.behind / _voters",
        "score": "double(NULL)",
        "probability": "CAST(NULL AS array<double>)",
    }
    if classes is not None:
        class_array = literal_array(classes, "int")
        exprs["probability"] = (
            f"transform({class_array}, c -> {build_count_sql('c')} / _voters)"
        )
        if len(classes) == 2:
            exprs["score"] = f"{build_count_sql(str(classes[1]))} / _voters"
    slices = {name: f"slice(labels, 1, {knn.k})" for name, knn in classifiers.items()}
    agg_exprs = {"_voters": "size(_poll)", "_winner": top_class}
    return _apply_voting(
        df, "labels", classifiers, slices, agg_exprs, {o: exprs[o] for o in outputs}
    )


def neighbour_counts(classifiers: Mapping[str, KNN]) -> list[int]:
    """Return the distinct values of k in ascending order."""
    return sorted({classifier.k for classifier in classifiers.values()})


def count_votes(
    df: DataFrame, k_values: Sequence[int], classes: Sequence[int]
) -> DataFrame:
    """Replace ``labels`` with ``tallies``, a flat array of vote counts by k, then by class."""
    slices = [f"slice(labels, 1, {k})" for k in k_values]
    build_count_sql = "size({0}) - size(array_remove({0}, {1}))".format
    if len(classes) <= _LISTED_CLASSES:
        vote_counts = array(
            build_count_sql(top_k, label) for top_k in slices for label in classes
        )
    else:
        per_class = f"transform({literal_array(classes, 'int')}, c -> {build_count_sql('ballot', 'c')})"
        vote_counts = f"flatten(transform({array(slices)}, ballot -> {per_class}))"
    return df.selectExpr(
        "* EXCEPT (labels)", f"CAST({vote_counts} AS array<int>) AS tallies"
    )


def predict_from_votes(
    df: DataFrame,
    classifiers: Mapping[str, KNN],
    classes: Sequence[int],
    outputs: Sequence[str],
) -> DataFrame:
    """Like ``vote``, but using ``tallies`` precomputed for each k in ``neighbour_counts``."""
    k_values = neighbour_counts(classifiers)
    n_classes = len(classes)
    slices = {
        name: f"slice(tallies, {k_values.index(knn.k) * n_classes + 1}, {n_classes})"
        for name, knn in classifiers.items()
    }
    agg_exprs = {"_voters": "aggregate(_poll, 0, (so_far, n) -> so_far + n)"}
    if n_classes <= _LISTED_CLASSES:
        agg_exprs = {
            "_voters": total(
                f"_poll[{class_index}]" for class_index in range(n_classes)
            )
        }
    exprs = {
        "prediction": f"{literal_array(classes, 'int')}[{argmax('_poll')}]",
        "score": "_poll[1] / _voters" if n_classes == 2 else "double(NULL)",
        "probability": "transform(_poll, n -> n / _voters)",
    }
    return _apply_voting(
        df, "tallies", classifiers, slices, agg_exprs, {o: exprs[o] for o in outputs}
    )


def _apply_voting(
    df: DataFrame,
    input_col: str,
    classifiers: Mapping[str, KNN],
    slices: Mapping[str, str],
    agg_exprs: Mapping[str, str],
    outputs: Mapping[str, str],
) -> DataFrame:
    """Replace ``input_col`` with each model's outputs, or nulls if there are too few neighbours."""
    entries = array(
        struct(
            model=literal(name), _quorum=str(classifiers[name].quorum), _poll=slice_expr
        )
        for name, slice_expr in slices.items()
    )
    votes_df = with_columns(
        df.selectExpr(f"* EXCEPT ({input_col})", f"inline({entries})"), agg_exprs
    )
    results = (
        f"IF(_voters >= _quorum, {expr}, NULL) AS {name}"
        for name, expr in outputs.items()
    )
    return votes_df.selectExpr(
        f"* EXCEPT (_quorum, _poll, {', '.join(agg_exprs)})", *results
    )
