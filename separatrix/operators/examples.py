"""The standard classifier input: rows with an id, a feature vector and a label."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from separatrix.functions.sql import (
    aggregate,
    all_of,
    array,
    is_finite,
    literal,
    quote,
    quote_all,
)
from separatrix.functions.vectors import is_finite_vector
from separatrix.operators.lookup import Lookup
from separatrix.session import materialize, spread

BINARY = (0, 1)

# Columns added during fitting, prediction and validation. Keys must not use these names.
RESERVED_NAMES = frozenset(
    {"row_id", "features", "label", "n_rows", "mean", "m2", "parts", "counts"}
    | {"model", "prediction", "score", "probability", "held_out", "trial", "risk"}
)


@dataclass(frozen=True)
class Examples:
    """A DataFrame with ``row_id``, ``features`` and ``label`` columns, plus its metadata.

    Attributes:
        frame: The underlying DataFrame. ``row_id`` is non-null and unique within a group.
            Additional columns are passed through to predictions.
        width: The length of ``features``, an array of finite doubles.
        classes: The class labels in ascending order, which is also the order of probabilities.
            None allows any label, which is sufficient for class statistics and k-NN voting.
        by: Grouping columns. Each group is sampled, fitted and tested independently, in one job.
    """

    frame: DataFrame
    width: int
    classes: tuple[int, ...] | None = BINARY
    by: tuple[str, ...] = ()

    @classmethod
    def from_columns(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str | None,
        id_col: str,
        by: Sequence[str] = (),
        keep: Sequence[str] = (),
        label_type: str = "int",
    ) -> Examples:
        """Build examples from the rows whose numeric ``features`` columns are all finite.

        ``ManyClassModel`` also supports ``label_type="bigint"``.
        """
        valid_df = df.where(all_of(map(is_finite, quote_all(features))))
        vector = array(f"double({name})" for name in quote_all(features))
        frame = _select_standard_columns(
            valid_df, vector, label, id_col, [*by, *keep], label_type
        )
        return cls(frame, len(features), by=tuple(by))

    @classmethod
    def from_vectors(
        cls,
        df: DataFrame,
        features: str,
        width: int,
        label: str | None,
        id_col: str,
        by: Sequence[str] = (),
        keep: Sequence[str] = (),
    ) -> Examples:
        """Build examples from the rows whose ``features`` array holds ``width`` finite values."""
        vector = f"CAST({quote(features)} AS array<double>)"
        valid_df = df.where(is_finite_vector(vector, width))
        frame = _select_standard_columns(valid_df, vector, label, id_col, [*by, *keep])
        return cls(frame, width, by=tuple(by))

    @property
    def carried(self) -> list[str]:
        """The columns passed through to predictions."""
        return [name for name in self.frame.columns if name != "features"]

    def with_frame(self, frame: DataFrame, *extra_keys: str) -> Examples:
        """Return a copy backed by a compatible DataFrame, optionally adding grouping keys."""
        return replace(self, frame=frame, by=(*self.by, *extra_keys))

    def grouped_by(self, *keys: str) -> Examples:
        """Return a copy with the grouping keys replaced."""
        return replace(self, by=keys)

    def where(self, condition: str) -> Examples:
        """Filter rows by a SQL condition."""
        return self.with_frame(self.frame.where(condition))

    def labelled(self) -> Examples:
        """Return the rows with a label in ``classes``, or any non-null label if it is None."""
        if self.classes is None:
            return self.where("label IS NOT NULL")
        return self.where(
            f"label IN ({', '.join(map(literal, self.classes)) or 'NULL'})"
        )

    def unlabelled(self) -> Examples:
        """Return the rows with a null label."""
        return self.where("label IS NULL")

    def with_classes(self, classes: Sequence[int] | None) -> Examples:
        """Return a copy with ``classes`` set to the given labels, sorted."""
        return replace(
            self, classes=None if classes is None else tuple(sorted(classes))
        )

    def in_groups_with(self, min_rows: int = 1, min_class_rows: int = 0) -> Examples:
        """Return labelled rows from groups that meet the minimum total and per-class row counts."""
        labelled_df = self.labelled().frame
        class_checks = (
            f"count_if(label = {label}) >= {min_class_rows}" for label in self.classes
        )
        size_check = all_of([f"count(*) >= {min_rows}", *class_checks])
        groups_df = aggregate(labelled_df, self.by, f"{size_check} AS _enough").where(
            "_enough"
        )
        return self.with_frame(
            Lookup(groups_df, self.by).attach(labelled_df).drop("_enough")
        )

    def materialized(self) -> Examples:
        """Return a materialized copy for reuse across multiple passes."""
        return self.with_frame(materialize(self.frame))

    def spread(self) -> Examples:
        """Like ``materialized``, for work that is compute-heavy even on a single-file table."""
        return self.with_frame(spread(self.frame))


def observed_classes(
    df: DataFrame, label: str = "label", min_rows: int = 1
) -> list[int]:
    """Return the sorted non-null labels that occur in at least ``min_rows`` rows."""
    counts = aggregate(
        df.where(f"{quote(label)} IS NOT NULL"), [label], "count(*) AS _rows"
    )
    return sorted(row[0] for row in counts.where(f"_rows >= {min_rows}").collect())


def unusable_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the rows with null or non-finite features, which ``Examples.from_columns`` drops."""
    return df.where(
        f"NOT coalesce({all_of(map(is_finite, quote_all(features)))}, false)"
    )


def require_two_classes(classes: Sequence[int], caller_name: str) -> None:
    """Raise ``ValueError`` unless there are exactly two classes."""
    if len(classes) != 2:
        raise ValueError(f"{caller_name} needs exactly two classes, not {len(classes)}")


def _select_standard_columns(
    df: DataFrame,
    vector_expr: str,
    label: str | None,
    id_col: str,
    passthrough_cols: Sequence[str],
    label_type: str = "int",
) -> DataFrame:
    if collisions := RESERVED_NAMES.intersection(map(str.lower, passthrough_cols)):
        raise ValueError(
            f"rename the columns {sorted(collisions)}: results use these names"
        )
    return df.selectExpr(
        *quote_all(passthrough_cols),
        f"{quote(id_col)} AS row_id",
        f"{vector_expr} AS features",
        f"{label_type}({quote(label) if label else 'NULL'}) AS label",
    )
