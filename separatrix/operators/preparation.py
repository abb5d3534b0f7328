"""Preprocess a raw table for modelling: validate, impute, encode and select features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame

from separatrix.functions.sql import (
    all_of,
    array,
    is_finite,
    literal,
    project,
    quote,
    quote_all,
    struct,
    without_codegen,
    with_columns,
)
from separatrix.operators.categories import Categories
from separatrix.operators.encoding import (
    NO_YES,
    OneHotEncoder,
    SparseLayout,
    encode_level,
)
from separatrix.operators.examples import Examples
from separatrix.operators.imputation import impute
from separatrix.operators.profiling import SENTINEL
from separatrix.sources.store import TableStore, get_settings, with_settings


@dataclass(frozen=True)
class TableSpec:
    """The role of each column. Features follow this order; unlisted columns are dropped.

    Attributes:
        label: The yes/no target column. It is validated and encoded only when present.
        numbers: Numeric columns, used unscaled.
        ordinals: String columns with their levels in ascending order.
        flags: Yes/no columns.
        nominals: String or integer columns to one-hot encode.
        sentinel: The placeholder string for an unknown value.
    """

    label: str
    numbers: Sequence[str] = ()
    ordinals: Mapping[str, Sequence[str]] = field(default_factory=dict)
    flags: Sequence[str] = ()
    nominals: Sequence[str] = ()
    sentinel: str = SENTINEL

    @property
    def coded(self) -> dict[str, Sequence[str]]:
        """The feature columns that have a fixed list of levels."""
        return dict(self.ordinals) | dict.fromkeys(self.flags, NO_YES)

    @property
    def texts(self) -> list[str]:
        """All categorical feature columns."""
        return [*self.coded, *self.nominals]

    def checks(self, df: DataFrame) -> dict[str, str]:
        """Return the SQL validation predicate for each constrained column of ``df``."""
        allowed = {
            name: [*levels, self.sentinel] for name, levels in self.coded.items()
        }
        if self.label in df.columns:
            allowed[self.label] = NO_YES
        return {name: is_finite(quote(name)) for name in self.numbers} | {
            name: f"{quote(name)} IN ({', '.join(map(literal, values))})"
            for name, values in allowed.items()
        }

    def codable(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass every validation check."""
        return df.where(all_of(self.checks(df).values()))

    def uncodable(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail validation, each with an array of its ``violations``."""
        checks, violation_exprs = self.checks(df), []
        for name, check in checks.items():
            column = quote(name)
            is_numeric = name in self.numbers
            reason = f"IF({column} IS NULL, 'missing', '{'not_finite' if is_numeric else 'unlisted'}')"
            bad_text = "string(NULL)" if is_numeric else column
            violation = struct(
                column_name=literal(name), reason=reason, bad_text=bad_text
            )
            violation_exprs.append(f"IF({check}, NULL, {violation})")
        invalid_df = df.where(f"NOT coalesce({all_of(checks.values())}, false)")
        return invalid_df.selectExpr(
            "*", f"array_compact({array(violation_exprs)}) AS violations"
        )


def encoding_violations(
    df: DataFrame, spec: TableSpec, id_cols: Sequence[str]
) -> DataFrame:
    """Return one row per value that fails validation, with ``reason`` and ``bad_text``."""
    return spec.uncodable(df).selectExpr(
        *quote_all(id_cols), "inline_outer(violations)"
    )


class Preparation:
    """Preprocessor holding the imputation frequencies and one-hot levels of a training table."""

    def __init__(self, spec: TableSpec, categories: Categories, seed: int = 11):
        self.spec = spec
        self.categories = categories
        self.seed = seed
        self.encoder = OneHotEncoder(categories, spec.nominals)

    @classmethod
    def fit(cls, df: DataFrame, spec: TableSpec, seed: int = 11) -> Preparation:
        """Fit on the valid rows. Raise ``ValueError`` if a column contains only the sentinel."""
        categories = Categories.fit(spec.codable(df), spec.texts, spec.sentinel)
        for name in spec.texts:
            totals = categories.totals(name)
            if totals.n_withheld and not totals.n_known:
                raise ValueError(f"column {name!r} has no known value to impute from")
        return cls(spec, categories, seed)

    @property
    def feature_names(self) -> list[str]:
        """The name of each element of ``features``."""
        return [*self.spec.numbers, *self.spec.coded, *self.encoder.names]

    @property
    def width(self) -> int:
        """The length of ``features``."""
        return self.layout.width

    def feature_table(self) -> DataFrame:
        """Return ``feature_names`` as a DataFrame, which scales to any number of features."""
        return self.encoder.name_table([*self.spec.numbers, *self.spec.coded])

    @property
    def layout(self) -> SparseLayout:
        """The positions of the features in the result of ``transform_sparse``."""
        return self.encoder.layout(len(self.spec.numbers) + len(self.spec.coded))

    def transform(
        self,
        df: DataFrame,
        id_cols: Sequence[str],
        passthrough_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Encode valid rows as ids, ``label``, ``n_imputed``, ``n_features`` and ``features``."""
        features = (
            f"concat({self._numbers}, {self.encoder.vector('double')}) AS features"
        )
        return self._coded(df, id_cols, passthrough_cols, features)

    def transform_sparse(
        self,
        df: DataFrame,
        id_cols: Sequence[str],
        passthrough_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Encode like ``transform``, but sparsely, so row size is independent of cardinality.

        ``features`` excludes the one-hot values, and ``indicators`` lists the indices set to 1.
        """
        indicators = f"{self.encoder.active(self.layout.n_numbers)} AS indicators"
        return self._coded(
            df, id_cols, passthrough_cols, f"{self._numbers} AS features", indicators
        )

    def flatten(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Return the ``transform`` values as named columns in input order, one-hot columns last."""
        spec = self.spec
        imputed_df = self._imputed(df, id_cols)
        levels = spec.coded | {spec.label: NO_YES}
        selected_cols = [
            name
            for name in df.columns
            if name in {*spec.numbers, *levels, *spec.nominals}
        ]
        encoded_cols = {
            name: encode_level(name, levels[name])
            for name in selected_cols
            if name in levels
        }
        return self.encoder.transform(
            with_columns(project(imputed_df, *id_cols, *selected_cols), encoded_cols)
        )

    def examples(self, prepared_df: DataFrame, id_col: str) -> Examples:
        """Wrap the result of ``transform`` or ``transform_sparse`` as input for classifiers."""
        df = prepared_df.selectExpr("*", f"{quote(id_col)} AS row_id")
        return Examples(
            df, self.layout.n_numbers if "indicators" in df.columns else self.width
        )

    def save(self, store: TableStore, name: str) -> None:
        """Write the counts, the column roles and the seed as one table."""
        settings = {
            "spec": asdict(self.spec),
            "seed": self.seed,
            "whole": self.categories.whole,
        }
        store.write(name, with_settings(self.categories.counts, settings))

    @classmethod
    def load(cls, store: TableStore, name: str) -> Preparation:
        """Load a ``Preparation`` written by ``save``."""
        counts = store.read(name)
        settings = get_settings(counts)
        spec = TableSpec(**settings["spec"])
        return cls(
            spec,
            Categories(counts, spec.sentinel, settings.get("whole", ())),
            settings["seed"],
        )

    @property
    def _numbers(self) -> str:
        encoded_exprs = (encode_level(*item) for item in self.spec.coded.items())
        numeric_exprs = [*quote_all(self.spec.numbers), *encoded_exprs]
        return array(f"double({expr})" for expr in numeric_exprs)

    def _imputed(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        string_cols = [
            name for name in self.spec.texts if name not in self.categories.whole
        ]
        return impute(
            self.spec.codable(df), self.categories, id_cols, string_cols, self.seed
        )

    def _coded(
        self,
        df: DataFrame,
        id_cols: Sequence[str],
        passthrough_cols: Sequence[str],
        *vector_exprs: str,
    ) -> DataFrame:
        label = (
            encode_level(self.spec.label, NO_YES)
            if self.spec.label in df.columns
            else "int(NULL)"
        )
        return self.encoder.locate(self._imputed(df, id_cols)).selectExpr(
            *quote_all([*id_cols, *passthrough_cols]),
            f"{label} AS label",
            f"{without_codegen('n_imputed')} AS n_imputed",
            f"{self.width} AS n_features",
            *vector_exprs,
        )


def prepare_table(
    df: DataFrame,
    spec: TableSpec,
    id_cols: Sequence[str],
    seed: int = 11,
    sparse: bool = False,
) -> DataFrame:
    """Fit a ``Preparation`` on a table and apply it to the same table."""
    fitted = Preparation.fit(df, spec, seed)
    return (fitted.transform_sparse if sparse else fitted.transform)(df, id_cols)
