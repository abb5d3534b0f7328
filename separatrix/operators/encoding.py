"""Row filtering and categorical encoding. String comparisons always require an exact match."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from separatrix.functions.sql import (
    Scalar,
    aggregate,
    all_of,
    array,
    disambiguate_names,
    is_finite,
    literal,
    literal_array,
    quote,
    quote_all,
    total,
    with_columns,
)
from separatrix.operators.categories import Categories
from separatrix.operators.lookup import Lookup
from separatrix.operators.ordered import with_running_totals
from separatrix.operators.profiling import SENTINEL
from separatrix.operators.results import union_all

# The levels of a yes/no column, ordered by encoded value.
NO_YES = ("no", "yes")

# Maximum number of levels for a linear search. Above this, a join is faster.
_MAX_SEARCHED_LEVELS = 200


def filter_rows(
    df: DataFrame,
    equals: Mapping[str, Scalar] | None = None,
    not_equals: Mapping[str, Scalar] | None = None,
) -> DataFrame:
    """Return rows matching all conditions. Nulls always fail ``equals`` and pass ``not_equals``."""
    eq_filters = [
        f"{quote(name)} = {literal(value)}" for name, value in (equals or {}).items()
    ]
    ne_filters = [
        f"{quote(name)} IS NULL OR NOT {quote(name)} <=> {literal(value)}"
        for name, value in (not_equals or {}).items()
    ]
    return df.where(all_of(eq_filters + ne_filters))


def encode_level(column: str, levels: Sequence[str]) -> str:
    """Build a SQL expression for the index of a column's value in ``levels``, or null if absent."""
    return f"int(nullif(array_position({literal_array(levels, 'string')}, {quote(column)}), 0) - 1)"


def binary_encode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Encode ``yes`` as 1, ``no`` as 0 and anything else as null."""
    return with_columns(df, {name: encode_level(name, NO_YES) for name in columns})


def ordinal_encode(
    df: DataFrame, column: str, levels: Sequence[str], output: str | None = None
) -> DataFrame:
    """Encode ``levels`` as zero-based indices and other values as null, in place or as ``output``."""
    return with_columns(df, {output or column: encode_level(column, levels)})


def select_features(
    df: DataFrame, label: str, id_col: str, drop: Sequence[str] = ()
) -> DataFrame:
    """Select the id and ``label``, and assemble the other numeric columns into ``features``.

    Columns in ``drop`` are excluded and non-finite values become null. ``is_complete`` flags rows
    whose label and features are all non-null.
    """
    numeric_cols = [f.name for f in df.schema if isinstance(f.dataType, NumericType)]
    feature_cols = quote_all(
        name for name in numeric_cols if name not in {label, id_col, *drop}
    )
    vector_expr = array(
        f"IF({is_finite(name)}, double({name}), NULL)" for name in feature_cols
    )
    is_complete = all_of([f"{quote(label)} IS NOT NULL", *map(is_finite, feature_cols)])
    return df.selectExpr(
        quote(id_col),
        f"int({quote(label)}) AS label",
        f"{vector_expr} AS features",
        f"coalesce({is_complete}, false) AS is_complete",
    )


class SparseLayout(NamedTuple):
    """The index layout of a sparse vector: numeric features, then each column's indicators."""

    n_numbers: int
    widths: tuple[int, ...]

    @property
    def width(self) -> int:
        """The length of the equivalent dense vector."""
        return self.n_numbers + sum(self.widths)

    @property
    def columns(self) -> list[range]:
        """The index range of each column's indicators."""
        return [
            range(*span)
            for span in pairwise(accumulate(self.widths, initial=self.n_numbers))
        ]

    @property
    def widest_column(self) -> range:
        """The index range of the highest-cardinality column."""
        return max(self.columns, key=len, default=range(0))


class OneHotEncoder:
    """One-hot encodes fitted levels, ordering the indicators by column and then by code point.

    A dropped first level, nulls, the sentinel and unseen values all encode as zeros. Call
    ``locate`` on a DataFrame before using the ``vector``, ``active`` and ``unseen`` expressions.
    The levels of integer columns are ordered numerically.
    """

    def __init__(
        self, categories: Categories, columns: Sequence[str], drop_first: bool = True
    ):
        self.categories = categories
        self.dropped = int(drop_first)
        self.places = {name: f"_place{index}" for index, name in enumerate(columns)}
        self.widths = {
            c: max(categories.totals(c).n_levels - self.dropped, 0) for c in columns
        }

    @property
    def names(self) -> list[str]:
        """The indicator names, formatted as ``<column>_<level>``."""
        levels = {
            name: list(self.categories.levels(name))[self.dropped :]
            for name in self.places
        }
        return [f"{name}_{level}" for name in levels for level in levels[name]]

    def name_table(self, leading: Sequence[str] = ()) -> DataFrame:
        """Return ``feature_index`` and ``feature`` rows for ``leading`` followed by ``names``."""
        expr = f"posexplode({literal_array(leading, 'string')}) AS (feature_index, feature)"
        dfs = [self.categories.counts.sparkSession.sql(f"SELECT {expr}")]
        offset = len(leading)
        for name, width in self.widths.items():
            index = f"int(place + {offset - 1 - self.dropped}) AS feature_index"
            levels_df = self.categories.numbered(name).where(f"place > {self.dropped}")
            dfs.append(
                levels_df.selectExpr(
                    index, f"{literal(name + '_')} || category AS feature"
                )
            )
            offset += width
        return union_all(dfs)

    def locate(self, df: DataFrame) -> DataFrame:
        """Add each value's 1-based level index, or 0. High-cardinality columns use a join."""
        index_exprs = {}
        for name, alias in self.places.items():
            totals = self.categories.totals(name)
            value_expr = f"string({quote(name)})"
            if totals.is_listable and totals.n_levels <= _MAX_SEARCHED_LEVELS:
                levels = literal_array(self.categories.levels(name), "string")
                index_exprs[alias] = (
                    f"int(coalesce(array_position({levels}, {value_expr}), 0))"
                )
            else:
                levels = Lookup(
                    self.categories.numbered(name).toDF("_level", alias), ["_level"]
                )
                df = levels.attach(
                    with_columns(df, {"_level": value_expr}), "left"
                ).drop("_level")
                index_exprs[alias] = f"int(coalesce({alias}, 0))"
        return with_columns(df, index_exprs)

    def vector(self, element_type: str = "int") -> str:
        """Build SQL for the dense indicator array by slicing a zero-padded 1 for each column."""
        slices = [literal_array([], element_type)]
        for name, width in self.widths.items():
            zeros = f"array_repeat({element_type}(0), {width})"
            start = f"{width + 2} - greatest({self.places[name]} - {self.dropped}, 0)"
            template = f"concat({zeros}, {literal_array([1], element_type)}, {zeros})"
            slices.append(f"slice({template}, {start}, {width})")
        return f"concat({', '.join(slices)})"

    def layout(self, n_numeric: int = 0) -> SparseLayout:
        """Return the sparse layout with the indicators placed after ``n_numeric`` features."""
        return SparseLayout(n_numeric, tuple(self.widths.values()))

    def active(self, n_numeric: int = 0) -> str:
        """Build SQL for the ascending ``layout`` indices of the non-zero indicators."""
        indices = array(
            f"IF({index_col} > {self.dropped}, {index_col} + {span.start - 1 - self.dropped}, -1)"
            for index_col, span in zip(
                self.places.values(), self.layout(n_numeric).columns
            )
        )
        return f"array_remove(CAST({indices} AS array<int>), -1)"

    def unseen(self) -> str:
        """Build SQL that counts the values in a row that were not seen during training."""
        sentinel = literal(self.categories.sentinel)
        return total(
            f"int(({index_col} = 0 AND string({quote(name)}) <> {sentinel}) <=> true)"
            for name, index_col in self.places.items()
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Drop the categorical input columns and append one column per indicator.

        Spark column names are case-insensitive, so colliding names get trailing underscores.
        """
        other_cols = [name for name in df.columns if name not in self.places]
        aliases = disambiguate_names(self.names, other_cols)
        exprs = (
            f"int({index_col} = {index + 1 + self.dropped})"
            for name, index_col in self.places.items()
            for index in range(self.widths[name])
        )
        return (
            self.locate(df)
            .selectExpr(*quote_all(other_cols), *exprs)
            .toDF(*other_cols, *aliases)
        )


def one_hot(
    df: DataFrame,
    columns: Sequence[str],
    drop_first: bool = True,
    sentinel: str = SENTINEL,
) -> DataFrame:
    """Fit the levels of ``columns`` on ``df`` and replace each with 0/1 indicator columns."""
    return OneHotEncoder(
        Categories.fit(df, columns, sentinel), columns, drop_first
    ).transform(df)


def one_hot_sparse(
    df: DataFrame,
    columns: Sequence[str],
    drop_first: bool = True,
    sentinel: str = SENTINEL,
) -> DataFrame:
    """Like ``one_hot``, but output the active indices as a single ``indicators`` array.

    Row size is independent of cardinality, and large sets of levels are not collected.
    """
    encoder = OneHotEncoder(Categories.fit(df, columns, sentinel), columns, drop_first)
    other_cols = quote_all(
        name for name in df.columns if name not in (*columns, "indicators")
    )
    return encoder.locate(df).selectExpr(
        *other_cols, f"{encoder.active()} AS indicators"
    )


def one_hot_levels(categories: Categories, columns: Sequence[str]) -> DataFrame:
    """List each level's ``indicator_name`` and ``indicator_index``, both null if ``is_dropped``."""
    column_index = f"{encode_level('column_name', columns)} AS place"
    levels = categories.known(columns).selectExpr("*", column_index)
    first_levels = Lookup(
        aggregate(levels, ["place"], "min(category) AS first"), ["place"]
    )
    flagged = first_levels.attach(levels).selectExpr(
        "*", "category = first AS is_dropped"
    )
    indexed = with_running_totals(
        flagged, [], ["place", "category"], {"so_far": "int(NOT is_dropped)"}
    )
    return indexed.selectExpr(
        "column_name",
        "category",
        "is_dropped",
        "IF(is_dropped, NULL, concat(column_name, '_', category)) AS indicator_name",
        "IF(is_dropped, NULL, int(so_far - 1)) AS indicator_index",
    )
