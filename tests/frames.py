"""Helpers for building and inspecting small test DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from separatrix import Examples


def frame(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def examples(
    spark: SparkSession,
    x: ArrayLike,
    y: ArrayLike | None = None,
    group: ArrayLike | None = None,
    classes: tuple[int, ...] = (0, 1),
) -> Examples:
    """Build ``Examples`` with row indices as ids, grouped by column ``g`` if ``group`` is given."""
    x = np.asarray(x, float)
    columns = {
        "row_id": np.arange(len(x)),
        "features": pa.array(list(x), pa.list_(pa.float64())),
        "label": pa.nulls(len(x), pa.int32()) if y is None else pa.array(y, pa.int32()),
    }
    if group is not None:
        columns["g"] = pa.array(group, pa.int64())
    df = spark.createDataFrame(pa.table(columns))
    return Examples(df, x.shape[1], classes, () if group is None else ("g",))


def make_gaussian_classes(
    n_rows: int, width: int = 2, shift: float = 1.5, prior0: float = 0.5, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Sample two classes with unit covariance whose means differ by ``shift`` in every feature."""
    rng = np.random.default_rng(seed)
    y = (rng.random(n_rows) >= prior0).astype(int)
    return rng.normal(size=(n_rows, width)) + shift * y[:, None], y


def column(df: DataFrame, name: str, order_by: str = "row_id") -> list:
    """Collect one column's values, sorted by the ``order_by`` column."""
    return df.toArrow().sort_by(order_by)[name].to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
