"""Helpers for building Spark SQL expression strings.

An expression over many features can have hundreds of terms. A SQL string is sent to Spark in one
call, whereas the equivalent ``Column`` tree needs one call per node.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INFINITY = "double('inf')"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

# Escape the dollar sign because Spark substitutes ${...} variables even inside string literals.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})

Scalar = str | int | float | bool | None


def quote(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    """Quote each column name as a SQL identifier."""
    return [quote(name) for name in names]


def literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal. Floats become doubles, never decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.translate(_STRING_ESCAPES) + "'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"cannot write {type(value).__name__} as a SQL constant")


def array(items: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(items)})"


def struct(**fields: str) -> str:
    """Build a struct from named expressions."""
    return f"struct({', '.join(f'{expr} AS {name}' for name, expr in fields.items())})"


def literal_array(values: Iterable[Scalar], element_type: str) -> str:
    """Build an array literal that keeps its element type even when empty."""
    return f"CAST({array(map(literal, values))} AS array<{element_type}>)"


def total(terms: Iterable[str]) -> str:
    """Build the sum of the expressions, or 0 if there are none."""
    return _join_balanced(list(terms) or ["0"], "+")


def dot(left: Iterable[str], right: Iterable[str]) -> str:
    """Build the dot product of two equal-length lists of expressions."""
    return total(f"{a} * {b}" for a, b in zip(left, right, strict=True))


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND; true if there are none."""
    return _join_balanced(list(conditions) or ["true"], "AND")


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR; false if there are none."""
    return _join_balanced(list(conditions) or ["false"], "OR")


def _join_balanced(terms: Sequence[str], operator: str) -> str:
    """Join terms in a balanced tree, since a long chain overflows the analyzer's stack."""
    if len(terms) == 1:
        return f"({terms[0]})"
    mid = len(terms) // 2
    return f"({_join_balanced(terms[:mid], operator)} {operator} {_join_balanced(terms[mid:], operator)})"


def is_finite(number: str) -> str:
    """Build a predicate: true for finite numbers, false for NaN or infinity, null for null."""
    return f"({number} > -{INFINITY} AND {number} < {INFINITY})"


def without_codegen(value: str) -> str:
    """Wrap an expression in an identity lambda to disable whole-stage codegen for its projection.

    Generated as a single method, a very large projection exceeds the JVM's JIT size limit and runs
    many times slower. Lambdas are excluded from whole-stage codegen, so Spark splits the code into
    small methods instead.
    """
    return f"transform(array({value}), same -> same)[0]"


def over(keys: Sequence[str], order_by: str | None = None, frame: str = "") -> str:
    """Build a window clause partitioned by the ``keys`` columns."""
    partition_clause = f"PARTITION BY {', '.join(quote_all(keys))}" if keys else ""
    order_clause = f"ORDER BY {order_by}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by the ``keys`` columns and compute the given aggregate expressions."""
    return df.groupBy(*quote_all(keys)).agg(*map(F.expr, agg_exprs))


def with_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from a mapping of names to SQL expressions."""
    return df.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def project(df: DataFrame, *names: str) -> DataFrame:
    """Select columns by their exact names."""
    return df.selectExpr(*quote_all(names))


def disambiguate_names(names: Iterable[str], beside: Iterable[str] = ()) -> list[str]:
    """Append underscores to names that collide with ``beside`` or earlier names, ignoring case."""
    seen = set(map(_fold_case, beside))
    unique_names = []
    for name in names:
        while _fold_case(name) in seen:
            name += "_"
        seen.add(_fold_case(name))
        unique_names.append(name)
    return unique_names


def _fold_case(name: str) -> str:
    """Case-fold per character, as Spark does, so the German sharp s stays distinct from "ss"."""
    return "".join((c.upper() if len(c.upper()) == 1 else c).lower()[0] for c in name)
