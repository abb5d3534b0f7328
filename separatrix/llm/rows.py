"""Helpers for passing input columns through an operator without name collisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from separatrix.functions.sql import quote


def column(value: str | Column) -> Column:
    """Resolve a string as an exact column name, or return a ``Column`` unchanged."""
    return F.col(quote(value)) if isinstance(value, str) else value


def sanitize_text(text: str | Column) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(text).cast("string"), F.lit("")))


def pack(
    df: DataFrame, keep: Sequence[str] | None = None, /, **extra_cols: Column
) -> DataFrame:
    """Nest the ``keep`` columns (all by default) in a ``row`` struct and append ``extra_cols``."""
    row_struct = F.struct(*map(column, df.columns if keep is None else keep))
    return df.select(
        row_struct.alias("row"),
        *(value.alias(name) for name, value in extra_cols.items()),
    )


def unpack(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing fields of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )
