"""Applying each group's rule to its rows.

Short formulas run as generated code after a join. Long ones run as matrix products, with the rules
broadcast if they measure small and shuffled to blocks of their rows if not.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType

from separatrix.functions.arrow import (
    build_output_schema,
    key_tuples,
    group_indices_by_key,
    to_lists,
    to_tensor,
)
from separatrix.functions.sql import array, project, quote_all, without_codegen
from separatrix.operators.blocks import apply_in_blocks
from separatrix.operators.examples import Examples
from separatrix.operators.lookup import Lookup

# Beyond this many products per row, matrix products in NumPy beat generated code.
MAX_NATIVE_TERMS = 100

# Beyond this many, generated code is too long to be fused with the rest of its stage.
MAX_FUSED_TERMS = 24

# Products of one fixed shape always round alike, so equal vectors get exactly equal results.
_TILE_ROWS = 256

# With many classes, fewer rows are taken at a time, so that no array exceeds this many numbers.
_MAX_NUMBERS = 1 << 22

# The fields of the rules of G groups, each with the groups along its first axis.
Parameters = dict[str, np.ndarray]

# Gives the SQL for one number of a rule, such as "bias[1]" or "threshold".
RuleSql = Callable[[str], str]

# The place of a rule in its table, and the places of the rows that it applies to.
_RowsByRule = Mapping[int, np.ndarray]


class QuadraticForm(NamedTuple):
    """The discriminants ``bias + slope·d - |axes d|² / 2`` of K classes, d = x - centre."""

    bias: np.ndarray
    centre: np.ndarray
    slope: np.ndarray
    axes: np.ndarray

    @property
    def precision(self) -> np.ndarray:
        """The inverse covariances (K, p, p)."""
        return self.axes.swapaxes(1, 2) @ self.axes

    def at(self, vectors: np.ndarray) -> np.ndarray:
        """The discriminants (K, n) of vectors (n, p)."""
        offsets = np.ascontiguousarray(vectors.T) - self.centre[..., None]
        linear = self.bias[:, None] + (self.slope[:, None] @ offsets)[:, 0]
        return linear - ((self.axes @ offsets) ** 2).sum(axis=1) / 2


class Formula(ABC):
    """How a rule gives each class of a row a discriminant, in NumPy and in SQL."""

    @abstractmethod
    def discriminants(self, rule: Parameters, vectors: np.ndarray) -> np.ndarray:
        """The discriminants (G, K, n) of vectors (G, n, p)."""

    @abstractmethod
    def discriminant_sql(
        self, rule: RuleSql, slot: int, features: Sequence[str]
    ) -> str:
        """The discriminant of a row for the class at position ``slot``."""

    def terms(self, width: int, n_classes: int) -> int:
        """How many products it takes to score one row."""
        return width * n_classes

    def quadratic_form(self, rule: Parameters, width: int) -> QuadraticForm | None:
        """The discriminants of one group's rule, if they have this form."""
        return None


class Scorer(NamedTuple):
    """A formula, the column that holds its rules, and the number of classes."""

    formula: Formula
    rule: str
    n_classes: int

    @property
    def outputs(self) -> list[str]:
        """The columns of the discriminants: one for each of two classes, or else one array."""
        return [
            f"{self.rule}_{slot}"
            for slot in ((0, 1) if self.n_classes == 2 else ("all",))
        ]


def with_discriminants(
    examples: Examples, rules: Lookup, scorers: Sequence[Scorer]
) -> DataFrame:
    """Every row, with ``features`` replaced by the scorers' outputs; null without a rule."""
    terms = sum(
        scorer.formula.terms(examples.width, scorer.n_classes) for scorer in scorers
    )
    if terms > MAX_NATIVE_TERMS:
        return _score_with_numpy(examples, rules, scorers)
    return _score_with_codegen(examples, rules, scorers, fused=terms <= MAX_FUSED_TERMS)


def _score_with_codegen(
    examples: Examples, rules: Lookup, scorers: Sequence[Scorer], fused: bool
) -> DataFrame:
    """Each number of a rule becomes a plain column before the join, which keeps the code small."""
    numbers: dict[str, str] = {}

    def number(rule: str, field: str) -> str:
        return numbers.setdefault(f"{rule}.{field}", f"_number{len(numbers)}")

    features = [f"_x{j}" for j in range(examples.width)]
    values = []
    for formula, rule, n_classes in scorers:
        slots = range(n_classes)
        own = [
            formula.discriminant_sql(partial(number, rule), slot, features)
            for slot in slots
        ]
        fitted = f"{own[0]} IS NOT NULL" if own else "false"
        listed = f"IF({fitted}, CAST({array(own)} AS array<double>), NULL)"
        values += own if n_classes == 2 else [listed]
    if not fused:
        values[-1] = without_codegen(values[-1])
    outputs = (output for scorer in scorers for output in scorer.outputs)
    values = [f"{value} AS {output}" for value, output in zip(values, outputs)]
    carried = quote_all(examples.carried)
    entries = (f"features[{j}] AS {feature}" for j, feature in enumerate(features))
    columns = [f"{text} AS {alias}" for text, alias in numbers.items()]
    rows = rules.attach(examples.frame.selectExpr(*carried, *entries), "left", columns)
    return rows.selectExpr(*carried, *values)


def _score_with_numpy(
    examples: Examples, rules: Lookup, scorers: Sequence[Scorer]
) -> DataFrame:
    keys = rules.keys
    width = examples.width
    carried = examples.carried
    table = project(rules.frame, *keys, *(scorer.rule for scorer in scorers))
    kind = DoubleType() if scorers[0].n_classes == 2 else ArrayType(DoubleType())
    added = {output: kind for scorer in scorers for output in scorer.outputs}
    batch_rows = max(1, _MAX_NUMBERS // sum(scorer.n_classes for scorer in scorers))
    schema = build_output_schema(examples.frame, carried, added)

    def score(rows: pa.Table, stored: pa.Table, groups: _RowsByRule) -> pa.Table:
        vectors = to_tensor(rows["features"], width)
        result = {name: rows[name] for name in carried}
        for scorer in scorers:
            result |= _score_groups(scorer, stored[scorer.rule], groups, vectors)
        return pa.table(result)

    def score_block(block: pa.Table, own_rule: pa.Table) -> pa.Table:
        return score(
            block, own_rule, {0: np.arange(len(block))} if len(own_rule) else {}
        )

    if not rules.is_small:
        return apply_in_blocks(
            examples.frame, table, keys, score_block, schema, batch_rows
        )
    shared = table.sparkSession.sparkContext.broadcast(table.toArrow())

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = {
            key: place for place, key in enumerate(key_tuples(shared.value, keys))
        }
        for batch in (
            part for whole in batches for part in pa.table(whole).to_batches(batch_rows)
        ):
            groups = {
                places[key]: rows
                for key, rows in group_indices_by_key(batch, keys)
                if key in places
            }
            yield from score(pa.table(batch), shared.value, groups).to_batches()

    return examples.frame.mapInArrow(score_batches, schema)


def _score_groups(
    scorer: Scorer, stored: pa.ChunkedArray, groups: _RowsByRule, vectors: np.ndarray
) -> dict[str, pa.Array]:
    values = np.zeros((scorer.n_classes, len(vectors)))
    failed = np.ones(len(vectors), bool)
    for place, members in groups.items():
        if not stored[place].is_valid:
            continue
        failed[members], rule = False, to_rule_parameters(stored[place])
        for tile, _ in iter_padded_tiles(members, scorer.n_classes * vectors.shape[1]):
            values[:, tile] = scorer.formula.discriminants(rule, vectors[None, tile])[0]
    if scorer.n_classes == 2:
        return {
            name: pa.array(column, mask=failed)
            for name, column in zip(scorer.outputs, values)
        }
    fitted_rows = pa.array(np.arange(len(vectors)), mask=failed)
    return {scorer.outputs[0]: to_lists(values.T).take(fitted_rows)}


def iter_padded_tiles(
    members: np.ndarray, numbers_per_row: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Equally long runs of ``members``, and how many of each are not just there to fill it up."""
    tile_rows = max(1, min(_TILE_ROWS, _MAX_NUMBERS // numbers_per_row))
    for first in range(0, len(members), tile_rows):
        own = members[first : first + tile_rows]
        yield np.resize(own, tile_rows), len(own)


def to_rule_parameters(stored: pa.StructScalar) -> Parameters:
    """One stored rule, as that of the only one of G = 1 groups."""
    return {name: _numbers(field)[None] for name, field in stored.items()}


def _numbers(field: pa.Scalar) -> np.ndarray:
    return np.array(field.values if isinstance(field, pa.ListScalar) else field.as_py())
