"""Deterministic, size-limited text sampling for model fitting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from separatrix.functions.draws import draw, to_unit_interval
from separatrix.functions.sql import aggregate, over, quote_all
from separatrix.operators.lookup import Lookup
from separatrix.session import materialize


def sample_texts(
    df: DataFrame, sample_size: int, seed: int, by: Sequence[str] = ()
) -> DataFrame:
    """Sample up to ``sample_size`` distinct ``text`` values per group, with the rank in ``place``.

    Selects the texts with the lowest hashes, so duplicates and partitioning do not affect the
    sample. A pre-filter reduces each group to slightly more than the sample, whatever its size.
    """
    df = df.selectExpr(
        *quote_all(by),
        "text",
        f"{to_unit_interval(draw(seed, 'sample', ['text']))} AS draw",
    )
    rate_expr = (
        f"try_divide({1.5 * sample_size + 20}D, approx_count_distinct(draw)) AS rate"
    )
    rate_lookup = Lookup(aggregate(df, by, rate_expr), by)
    sampled = rate_lookup.attach(df).where("draw < rate").drop("rate").distinct()
    ranked = sampled.selectExpr(
        *quote_all(by), "text", f"row_number() {over(by, 'draw')} AS place"
    )
    return materialize(ranked.where(f"place <= {sample_size}"))
