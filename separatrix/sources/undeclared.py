"""Schema inference for delimited files.

Columns are matched by header name, so files may reorder, add or drop columns. Types are inferred
from the share of values that match them across all files: a few non-numeric values in a numeric
column mark their lines as malformed instead of widening the whole column to string.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from separatrix.functions.sql import (
    aggregate,
    array,
    disambiguate_names,
    literal_array,
    quote,
    quote_all,
    without_codegen,
)
from separatrix.operators.lookup import Lookup
from separatrix.session import materialize
from separatrix.sources.fields import IS_EMPTY, is_number, typed, unquoted, with_fields
from separatrix.sources.lines import number_lines, read_lines

_REJECTION_REASON_EXPR = (
    "CASE WHEN _names IS NULL THEN 'header' WHEN _fields IS NULL THEN 'quoting'"
    " WHEN size(_fields) <> size(_names) THEN 'field_count'"
    " WHEN array_contains(_names, _fields[0]) AND sort_array(_fields) = sort_array(_names)"
    " THEN 'repeated_header' END"
)


@dataclass(frozen=True)
class InferredTable:
    """Lines read from delimited files, together with their inferred schema.

    Attributes:
        lines: The data lines, split into fields and materialized.
        headers: The column names of each file that has a valid header.
        columns: One row per ``column_name``, with its ``inferred_type``, the number of values used
            for inference (``n_values``) and the number of type mismatches (``n_misfits``).
        types: The type of each column, ordered by its earliest position in any header.
    """

    lines: DataFrame
    headers: Lookup
    columns: DataFrame
    types: dict[str, str]

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        path: str,
        separator: str = ";",
        min_share: float = 0.95,
        numeric_types: tuple[str, ...] = ("bigint", "double"),
    ) -> InferredTable:
        """Split the lines under ``path`` into fields once and infer the column types.

        A file's first line is its header, which is valid if its fields are distinct and non-empty.
        Names are compared exactly. All other non-empty lines are data, and are used for inference
        if they match the header's field count and do not repeat it. Each column gets the first of
        ``numeric_types`` that matches at least ``min_share`` of its non-empty values, falling back
        to ``string``.
        """
        threshold = Fraction(str(min_share))
        if not 0 < threshold <= 1:
            raise ValueError("min_share must be above 0 and at most 1")
        lines = number_lines(with_fields(read_lines(spark.read, path), separator))
        is_valid = "size(array_distinct(array_remove(_fields, ''))) = size(_fields)"
        header_df = lines.where(f"_is_first AND {is_valid}").selectExpr(
            "_path", "_fields AS _names"
        )
        headers = Lookup(header_df, ["_path"])
        lines = lines.where(f"NOT _is_first AND NOT {IS_EMPTY}")

        valid_lines = headers.attach(lines).where(f"{_REJECTION_REASON_EXPR} IS NULL")
        cells = valid_lines.selectExpr(
            "inline(arrays_zip(_names, _fields)) AS (name, text)"
        )
        header_positions = headers.frame.selectExpr(
            "posexplode(_names) AS (place, name)"
        )
        type_counts = aggregate(
            cells.where("text <> ''").unionByName(
                header_positions, allowMissingColumns=True
            ),
            ["name"],
            "min(place) AS place",
            "count(text) AS n_values",
            *(
                f"count_if({is_number('text', dtype)}) AS n_{dtype}"
                for dtype in numeric_types
            ),
        )
        cutoff = f"greatest(n_values * {threshold.numerator}, 1)"
        when_clauses = "".join(
            f" WHEN n_{dtype} * {threshold.denominator} >= {cutoff} THEN ('{dtype}', n_values - n_{dtype})"
            for dtype in numeric_types
        )
        case_expr = f"CASE {when_clauses} ELSE ('string', 0L) END"
        type_expr = f"inline(array({case_expr})) AS (inferred_type, n_misfits)"
        name_expr = f"{unquoted('name')} AS column_name"
        columns = materialize(
            type_counts.selectExpr("place", name_expr, "n_values", type_expr)
        )
        types = {
            row.column_name: row.inferred_type for row in sorted(columns.collect())
        }
        summary = columns.select(
            "column_name", "inferred_type", "n_values", "n_misfits"
        )
        return cls(lines, headers, summary, types)

    def stored_names(self, reserved_names: tuple[str, ...] = ()) -> dict[str, str]:
        """Map header names to output column names.

        Spark is case-insensitive, so names that would collide are disambiguated with underscores.
        """
        return dict(zip(self.types, disambiguate_names(self.types, reserved_names)))

    def loaded(self) -> DataFrame:
        """Return the valid lines as typed rows. Empty, missing and NaN values become null."""
        valid_df = self._parsed().where("_reason IS NULL")
        return valid_df.selectExpr(*self._cells(self.stored_names()))

    def rejected(self) -> DataFrame:
        """Return the raw rejected lines with their ``file_name``, ``line_no`` and ``reason``.

        The reason is ``header`` (the file has no valid header), ``quoting``, ``field_count``,
        ``repeated_header`` or ``number``. For ``number``, ``column_name`` is the first column with
        a type mismatch.
        """
        name_expr = (
            f"get({literal_array(self.types, 'string')}, _misfit) AS column_name"
        )
        rejected_df = self._parsed().where("_reason IS NOT NULL")
        return rejected_df.selectExpr(
            "file_name", "line_no", "_reason AS reason", name_expr, "raw_line"
        )

    def marked(self, corrupt_col: str) -> DataFrame:
        """Parse all data lines permissively, keeping raw malformed lines in ``corrupt_col``."""
        corrupt_expr = f"IF(_reason IS NULL, NULL, raw_line) AS {quote(corrupt_col)}"
        return self._parsed().selectExpr(
            *self._cells(self.stored_names((corrupt_col,))), corrupt_expr
        )

    def _parsed(self) -> DataFrame:
        """Align each line with the inferred schema and validate it.

        Adds ``_texts`` (the fields in schema order), ``_misfit`` (the index of the first type
        mismatch) and ``_reason`` (the rejection reason).
        """
        names = f"transform(_names, name -> {unquoted('name')})"
        columns = literal_array(self.types, "string")
        positions = f"transform({columns}, column -> array_position({names}, column))"
        lines = self.headers.attach(
            self.lines, "left", ["_names", f"{positions} AS _places"]
        )
        raw_values = (
            "transform(_places, place -> nullif(get(_fields, int(place) - 1), ''))"
        )
        mismatches = (
            f"IF(_texts[{index}] IS NULL OR {is_number(f'_texts[{index}]', dtype)}, NULL, {index})"
            for index, dtype in enumerate(self.types.values())
            if dtype != "string"
        )
        first_mismatch = (
            f"IF(_fault IS NULL, array_min({array([*mismatches, 'int(NULL)'])}), NULL)"
        )
        # Wrap these expressions in generators so that Spark evaluates them once, not at every use.
        return (
            lines.selectExpr(
                "*",
                f"inline(array(({raw_values}, {_REJECTION_REASON_EXPR}))) AS (_texts, _fault)",
            )
            .selectExpr(
                "*", f"explode(array({without_codegen(first_mismatch)})) AS _misfit"
            )
            .selectExpr(
                "*", "coalesce(_fault, IF(_misfit IS NULL, NULL, 'number')) AS _reason"
            )
        )

    def _cells(self, aliases: dict[str, str]) -> list[str]:
        casts = (
            typed(f"_texts[{index}]", dtype)
            for index, dtype in enumerate(self.types.values())
        )
        return [
            f"{expr} AS {alias}"
            for expr, alias in zip(casts, quote_all(aliases.values()))
        ]
