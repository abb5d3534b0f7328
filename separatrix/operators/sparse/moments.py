"""Class moments of sparse rows, computed from counts.

An indicator's mean and variance are derived from its frequency, and its cross-products with other
indicators from co-occurrence counts. Only observed values are stored, so neither row size nor
per-row cost grows with the number of levels.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from separatrix.functions.sql import (
    aggregate,
    array,
    literal_array,
    project,
    quote_all,
    struct,
)
from separatrix.operators.encoding import SparseLayout
from separatrix.operators.examples import Examples
from separatrix.operators.lookup import Lookup
from separatrix.operators.moments import Moments, class_moments
from separatrix.operators.results import union_all
from separatrix.session import materialize


@dataclass(frozen=True)
class SparseMoments:
    """Sufficient statistics per group and class.

    Attributes:
        layout: The positions of the numeric features and indicators.
        numbers: The moments of the numeric features.
        ones: For each indicator ``position`` observed in a class: the class's ``n_rows``, the count
            ``n_ones`` of rows where it is active, and the ``sums`` of their centred numeric features.
        pairs: Per-class ``cooccurrences``, computed lazily only if a classifier needs them.
    """

    layout: SparseLayout
    numbers: Moments
    ones: DataFrame
    pairs: DataFrame

    def regrouped(self, rekey: Callable[[DataFrame], DataFrame]) -> SparseMoments:
        """Regroup like ``Moments.regrouped``, adding counts and recentring sums on the new means."""
        keys, numeric = [*self.numbers.by, "label"], self.numbers.regrouped(rekey)
        old_stats = Lookup(self.numbers.frame, keys)
        new_stats = Lookup(numeric.frame, keys)
        rekeyed_df = rekey(
            old_stats.attach(self.ones, columns=["mean AS _old"]).drop("n_rows")
        )
        sums = (
            f"sum(sums[{j}] + n_ones * (_old[{j}] - mean[{j}]))"
            for j in range(numeric.width)
        )
        indicators_df = aggregate(
            new_stats.attach(rekeyed_df, columns=["n_rows", "mean"]),
            [*keys, "n_rows", "position"],
            "sum(n_ones) AS n_ones",
            f"{array(sums)} AS sums",
        )
        pairs_df = aggregate(
            rekey(self.pairs), [*keys, "i", "j"], "sum(n_rows) AS n_rows"
        )
        numeric = replace(numeric, frame=new_stats.frame)
        return SparseMoments(self.layout, numeric, materialize(indicators_df), pairs_df)

    def along(self, weights: Lookup) -> Moments:
        """Return the moments of the rows' weighted sums, given a ``weight`` per feature ``i``."""
        keys = [*self.numbers.by, "label"]
        means_df = weights.attach(
            self.features().withColumnRenamed("position", "i")
        ).selectExpr(
            *quote_all(keys),
            "weight * mean AS _mean",
            f"i >= {self.numbers.width} AS _is_indicator",
        )
        weighted_df = weights.attach(self.products).selectExpr(
            *quote_all(keys), "j AS i", "value * weight AS _half"
        )
        quadratic_df = weights.attach(weighted_df).selectExpr(
            *quote_all(keys), "_half * weight AS _square"
        )
        terms_df = project(self.numbers.frame, *keys, "n_rows")
        for df in (means_df, quadratic_df):
            terms_df = terms_df.unionByName(df, allowMissingColumns=True)
        m2_expr = (
            "sum(_square) - sum(n_rows) * pow(sum(IF(_is_indicator, _mean, 0)), 2)"
        )
        moments_df = aggregate(
            terms_df,
            keys,
            "sum(n_rows) AS n_rows",
            "array(nvl(sum(_mean), 0)) AS mean",
            f"array(greatest({m2_expr}, 0)) AS m2",
        )
        return replace(self.numbers, frame=moments_df, width=1)

    def features(self) -> DataFrame:
        """Return the ``mean`` and population ``variance`` per class and observed ``position``."""
        keys = quote_all([*self.numbers.by, "label", "position"])
        explode_expr = "posexplode(mean) AS (position, mean)"
        variance = f"m2[position * {self.numbers.width + 1}] / n_rows AS variance"
        numeric_df = self.numbers.frame.selectExpr("* EXCEPT (mean)", explode_expr)
        frequencies_df = self.ones.selectExpr(*keys, "n_ones / n_rows AS mean")
        indicators_df = frequencies_df.selectExpr("*", "mean * (1 - mean) AS variance")
        return numeric_df.selectExpr(*keys, "mean", variance).unionByName(indicators_df)

    @cached_property
    def products(self) -> DataFrame:
        """Each class's symmetric cross-product matrix as (``i``, ``j``, ``value``) entries.

        Numeric features are centred but indicators are not, so most entries stay zero and are
        omitted. Each class has its own intercept (constant 1) position after the features.
        """
        keys = [*self.numbers.by, "label"]
        class_idx = (
            f"array_position({literal_array(self.numbers.classes, 'int')}, label) - 1"
        )
        intercept_idx = f"int({self.layout.width} + {class_idx})"

        def to_symmetric_entries(
            df: DataFrame, i: str, j: str, value: str
        ) -> DataFrame:
            coordinates = dict.fromkeys([(i, j), (j, i)])
            entries = array(
                struct(i=a, j=b, value=f"double({value})") for a, b in coordinates
            )
            return df.selectExpr(*quote_all(keys), f"inline({entries})")

        cross_terms_df = self.ones.selectExpr(
            "*", "posexplode(sums) AS (number, product)"
        )
        matrix_df = union_all(
            [
                self.numbers.cells().selectExpr(
                    *quote_all(keys), "i", "j", "m2 AS value"
                ),
                to_symmetric_entries(cross_terms_df, "position", "number", "product"),
                to_symmetric_entries(self.ones, "position", "position", "n_ones"),
                to_symmetric_entries(self.pairs, "i", "j", "n_rows"),
                to_symmetric_entries(self.ones, "position", intercept_idx, "n_ones"),
                to_symmetric_entries(
                    self.numbers.frame, intercept_idx, intercept_idx, "n_rows"
                ),
            ]
        )
        return materialize(matrix_df)


def sparse_moments(examples: Examples, layout: SparseLayout) -> SparseMoments:
    """Compute class moments from numeric ``features`` and sparse ``indicators``.

    Indicators beyond the layout are ignored, so the same rows can train models with fewer columns.
    """
    if examples.width != layout.n_numbers or not examples.width:
        raise ValueError(
            "the features must be the layout's numbers; without any, add a constant"
        )
    keys = [*examples.by, "label"]
    labelled_df = examples.labelled().frame
    numeric = class_moments(examples)
    stats = Lookup(numeric.frame, keys)
    deviations = {f"_x{j}": f"features[{j}] - mean[{j}]" for j in range(examples.width)}
    centred_df = stats.attach(labelled_df, columns=["n_rows", "mean"]).selectExpr(
        *quote_all([*keys, "n_rows", "indicators"]),
        *(f"{x} AS {name}" for name, x in deviations.items()),
    )
    active_df = centred_df.selectExpr(
        "* EXCEPT (indicators)", "explode(indicators) AS position"
    )
    indicators_df = aggregate(
        active_df.where(f"position < {layout.width}"),
        [*keys, "n_rows", "position"],
        "count(*) AS n_ones",
        f"{array(f'sum({name})' for name in deviations)} AS sums",
    )
    pairs_df = cooccurrences(labelled_df, keys).where(f"j < {layout.width}")
    return SparseMoments(
        layout,
        replace(numeric, frame=stats.frame),
        materialize(indicators_df),
        pairs_df,
    )


def cooccurrences(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows (``n_rows``) containing each pair of ``indicators`` ``i`` < ``j``, per group."""
    exploded_df = df.selectExpr(
        *quote_all(by), "indicators", "posexplode(indicators) AS (_place, i)"
    )
    j_expr = "explode(slice(indicators, _place + 2, size(indicators))) AS j"
    pairs_df = exploded_df.selectExpr(*quote_all(by), "i", j_expr)
    return aggregate(pairs_df, [*by, "i", "j"], "count(*) AS n_rows")
