"""Helpers for comparing DataFrames in tests."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

Rows = DataFrame | pd.DataFrame | Iterable[dict]


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_rows_equal(
    actual: DataFrame, expected: Rows, rel: float = 1e-7, absolute: float = 1e-9
) -> None:
    """Assert that both inputs have the same columns and rows, ignoring row order.

    NaN in ``expected`` is treated as null, as is usual in pandas. NaN in ``actual`` is an error.
    """
    actual_rows = _to_records(actual)
    expected_rows = [
        {name: _normalise_value(value) for name, value in row.items()}
        for row in _to_records(expected)
    ]
    assert len(actual_rows) == len(expected_rows)
    if not expected_rows:
        return
    assert actual.columns == list(expected_rows[0])
    exact_cols = [name for name, dtype in actual.dtypes if "double" not in dtype]
    sort_cols = exact_cols + [
        name for name, dtype in actual.dtypes if dtype == "double"
    ]
    for row, expected_row in zip(
        _sort_records(actual_rows, sort_cols), _sort_records(expected_rows, sort_cols)
    ):
        for name in row:
            is_equal = row[name] == expected_row[name]
            if not is_equal and name not in exact_cols:
                is_equal = _close(row[name], expected_row[name], rel, absolute)
            assert is_equal, f"{name} differs:\n     got {row}\nexpected {expected_row}"


def _to_records(rows: Rows) -> list[dict]:
    if isinstance(rows, DataFrame):
        return rows.toArrow().to_pylist()
    return rows.to_dict("records") if isinstance(rows, pd.DataFrame) else list(rows)


def _normalise_value(value: object) -> object:
    if isinstance(value, (list, tuple, np.ndarray)):
        return [_normalise_value(item) for item in value]
    if isinstance(value, np.generic):
        value = value.item()
    return None if isinstance(value, float) and math.isnan(value) else value


def _sort_records(rows: list[dict], sort_cols: Sequence[str]) -> list[dict]:
    return sorted(
        rows, key=lambda row: [(row[name] is None, row[name]) for name in sort_cols]
    )


def _close(a: object, b: object, rel: float, absolute: float) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, list):
        return len(a) == len(b) and all(
            _close(x, y, rel, absolute) for x, y in zip(a, b)
        )
    return math.isclose(a, b, rel_tol=rel, abs_tol=absolute)
