"""Join per-group results back to the rows of each group.

Used for quotas, thresholds and model parameters. The number of groups can range from two to a
billion and keys may be heavily skewed, so the join strategy is chosen from the measured table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from separatrix.functions.sql import (
    aggregate,
    all_of,
    any_of,
    project,
    quote,
    quote_all,
    total,
)
from separatrix.session import materialize, materialize_with_metrics, shuffle_partitions

BROADCAST_BYTES_SETTING = "spark.separatrix.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20


class Lookup:
    """A materialized lookup table with a few rows per join key. Key matching is null-safe.

    ``summary`` holds ``n_rows``, ``n_bytes``, ``has_null_key`` and the aggregates in ``measures``.
    """

    def __init__(
        self, frame: DataFrame, keys: Sequence[str], measures: Sequence[str] = ()
    ):
        self.keys = tuple(keys)
        row_bytes = total(
            _estimate_bytes(quote(f.name), f.dataType) for f in frame.schema
        )
        size_exprs = [
            "count(*) AS n_rows",
            f"coalesce(sum(8L + {row_bytes}), 0) AS n_bytes",
        ]
        null_check = f"any({any_of(f'{key} IS NULL' for key in quote_all(keys))}) AS has_null_key"
        self.frame, self.summary = materialize_with_metrics(
            frame, [*size_exprs, null_check, *measures]
        )

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self.summary.n_rows == 0

    @property
    def is_small(self) -> bool:
        """Whether the table's estimated size is within the broadcast threshold."""
        threshold = self.frame.sparkSession.conf.get(BROADCAST_BYTES_SETTING, None)
        return self.summary.n_bytes <= int(threshold or DEFAULT_BROADCAST_BYTES)

    def attach(
        self, df: DataFrame, how: str = "inner", columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Add this table's columns, or the ``columns`` expressions, with an inner or left join.

        A small table is broadcast. A large one uses a shuffle join, salting skewed keys to spread
        their rows across tasks.
        """
        lookup_df = self.frame
        if columns is not None:
            lookup_df = lookup_df.selectExpr(*quote_all(self.keys), *columns)
        if not self.keys:
            return _join_single_row(df, lookup_df, how)
        if self.is_small:
            return join_on(
                df, F.broadcast(lookup_df), self.keys, how, self.summary.has_null_key
            )
        return join_salted(df, lookup_df, self.keys, how)


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = True,
) -> DataFrame:
    """Join on shared key columns, keeping the left side's keys. Null-safe by default."""
    if not keys:
        return _join_single_row(left, right, how)
    aliases = {key: f"_key{position}" for position, key in enumerate(keys)}
    operator = "<=>" if null_safe else "="
    condition = all_of(
        f"{quote(key)} {operator} {alias}" for key, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())


def _join_single_row(df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Attach the single row of a keyless lookup table using a scalar subquery."""
    joined = df.withColumn("_only", lookup_df.selectExpr("struct(*)").scalar())
    if how == "inner":
        joined = joined.where("_only IS NOT NULL")
    return joined.selectExpr("* EXCEPT (_only)", "_only.*")


def join_salted(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a sort-merge join, salting skewed keys to spread their rows across tasks."""
    skewed_keys = F.broadcast(_find_skewed_keys(df, keys))
    hashable_columns = [
        f.name for f in df.schema if "map<" not in f.dataType.simpleString()
    ]
    # The partition ID also spreads duplicate rows and, unlike row order, is stable across retries.
    row_hash = f"hash(spark_partition_id(), {', '.join(quote_all(hashable_columns))})"
    salt = f"IF(_ways IS NULL, 0, pmod({row_hash}, _ways)) AS _salt"
    all_salts = "explode(sequence(0, coalesce(_ways, 1) - 1)) AS _salt"
    left = join_on(df, skewed_keys, keys, "left").selectExpr("* EXCEPT (_ways)", salt)
    right = join_on(lookup_df, skewed_keys, keys, "left").selectExpr(
        "* EXCEPT (_ways)", all_salts
    )
    return join_on(left, right.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find keys larger than an average shuffle partition; there are fewer than partitions."""
    counts = materialize(aggregate(project(df, *keys), keys, "count(*) AS _rows"))
    n_partitions = shuffle_partitions(df.sparkSession)
    key_stats = counts.withColumn(
        "_share", counts.selectExpr(f"sum(_rows) / {n_partitions}").scalar()
    )
    skewed_keys = key_stats.where("_rows > _share")
    return skewed_keys.selectExpr(
        *quote_all(keys), "int(ceil(_rows / _share)) AS _ways"
    )


def _estimate_bytes(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return "16L + " + total(
            _estimate_bytes(f"{expr}.{quote(f.name)}", f.dataType) for f in data_type
        )
    if not isinstance(data_type, ArrayType):
        return "8L"
    element_bytes = _estimate_bytes("item", data_type.elementType)
    if element_bytes == "8L":
        return f"24L + 8L * coalesce(array_size({expr}), 0)"
    return f"24L + coalesce(aggregate({expr}, 0L, (bytes, item) -> bytes + {element_bytes}), 0)"
