"""Solvers for per-group sparse, positive definite linear systems stored as DataFrames.

The levels of a categorical column are mutually exclusive, so their block of the matrix is diagonal
and can be eliminated exactly, in batches. If few unknowns remain, a single task solves for them.
With several high-cardinality columns, the conjugate gradient method is used instead: within one
task for groups with few enough matrix entries, and distributed for larger groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from separatrix.functions.arrow import build_output_schema, to_vector
from separatrix.functions.sql import aggregate, project, quote_all, with_columns
from separatrix.operators.lookup import Lookup, join_on
from separatrix.session import materialize

# Maximum number of unknowns in a dense matrix.
MAX_DENSE_UNKNOWNS = 1024

# Maximum number of sparse matrix entries held by a single task.
MAX_TASK_CELLS = 1 << 22

# Convergence tolerance, relative to the initial residual. Hitting the iteration limit is an error.
_TOLERANCE = 1e-12
_MAX_ITERATIONS = 2000
_NOT_CONVERGED_MESSAGE = (
    f"no solution within {_MAX_ITERATIONS} steps: try a larger ridge"
)

# Sentinel column index for the right-hand side.
_RHS_INDEX = -1


def solve_linear_systems(
    cells: DataFrame,
    rhs_df: DataFrame,
    by: Sequence[str],
    n_unknowns: int,
    diagonal: range,
) -> DataFrame:
    """Solve for the ``value`` of each unknown ``i`` that has a row in its group's matrix.

    ``cells`` holds the matrix entries (``i``, ``j``, ``value``) and ``rhs_df`` the right-hand side
    (``i``, ``value``). Missing entries are zero. The block indexed by ``diagonal`` must be diagonal.
    """
    system_df = materialize(
        cells.unionByName(rhs_df.selectExpr("*", f"{_RHS_INDEX} AS j"))
    )
    if n_unknowns - len(diagonal) <= MAX_DENSE_UNKNOWNS:
        return _solve_by_elimination(system_df, by, diagonal)
    sizes_df = aggregate(system_df, by, "count(*) AS _cells")
    large_groups = Lookup(sizes_df.where(f"_cells > {MAX_TASK_CELLS}"), by)
    if large_groups.is_empty:
        return _solve_cg_per_group(system_df, by)
    small_df = _solve_cg_per_group(
        large_groups.attach(system_df, "left").where("_cells IS NULL"), by
    )
    return small_df.unionByName(
        _solve_cg_distributed(materialize(large_groups.attach(system_df)), by)
    )


def _solve_by_elimination(
    system_df: DataFrame, by: Sequence[str], diagonal: range
) -> DataFrame:
    with_keys = partial(_with_keys, by)

    def compute_schur_terms(batch: pa.Table) -> pa.Table:
        rows, columns, matrix = _to_dense_matrix(batch)
        is_pivot = np.isin(columns, rows)
        terms = (
            -(matrix[:, ~is_pivot].T / matrix[:, is_pivot].diagonal())
            @ matrix[:, ~is_pivot]
        )
        i, j = np.nonzero(terms * (columns[~is_pivot] != _RHS_INDEX)[:, None])
        return with_keys(
            batch, i=columns[~is_pivot][i], j=columns[~is_pivot][j], value=terms[i, j]
        )

    def solve_reduced(cells: pa.Table) -> pa.Table:
        rows, columns, matrix = _to_dense_matrix(cells)
        rhs = matrix[:, columns == _RHS_INDEX].sum(axis=1)
        return with_keys(
            cells, i=rows, value=np.linalg.solve(matrix[:, columns != _RHS_INDEX], rhs)
        )

    in_block = f"BETWEEN {diagonal.start} AND {diagonal.stop - 1}"
    levels_df = system_df.where(f"i {in_block}").selectExpr(
        "*", f"i DIV {MAX_DENSE_UNKNOWNS} AS _lot"
    )
    cell_schema = build_output_schema(system_df, [*by, "i", "j", "value"], {})
    terms_df = levels_df.groupBy(*quote_all(by), "_lot").applyInArrow(
        compute_schur_terms, cell_schema
    )
    reduced = system_df.where(f"i NOT {in_block} AND j NOT {in_block}").unionByName(
        terms_df
    )
    reduced = aggregate(reduced, [*by, "i", "j"], "sum(value) AS value").groupBy(
        *quote_all(by)
    )
    solved_df = reduced.applyInArrow(
        solve_reduced, build_output_schema(system_df, [*by, "i", "value"], {})
    )
    known = Lookup(
        solved_df.withColumnsRenamed({"i": "j", "value": "_known"}), [*by, "j"]
    )
    adjusted_rhs = f"sum(value * coalesce(-_known, int(j = {_RHS_INDEX})))"
    value_expr = f"{adjusted_rhs} / sum(value * int(i = j)) AS value"
    substituted_df = aggregate(known.attach(levels_df, "left"), [*by, "i"], value_expr)
    return substituted_df.unionByName(
        known.frame.withColumnsRenamed({"j": "i", "_known": "value"})
    )


def _with_keys(by: Sequence[str], source: pa.Table, **columns: np.ndarray) -> pa.Table:
    return pa.table(
        {key: pa.repeat(source[key][0], len(columns["i"])) for key in by} | columns
    )


def _to_dense_matrix(cells: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct row and column indices in ``cells`` and the dense submatrix over them."""
    (rows, i), (columns, j) = (
        np.unique(to_vector(cells[n]), return_inverse=True) for n in "ij"
    )
    matrix = np.zeros((len(rows), len(columns)))
    matrix[i, j] = to_vector(cells["value"])
    return rows, columns, matrix


def _solve_cg_per_group(system_df: DataFrame, by: Sequence[str]) -> DataFrame:
    def solve(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by(
            [("i", "ascending"), ("j", "ascending")]
        )  # Deterministic rounding on retry.
        i, j, value = (to_vector(cells[name]) for name in ("i", "j", "value"))
        (unknowns, rows), is_lhs = np.unique(i, return_inverse=True), j != _RHS_INDEX
        matrix = rows[is_lhs], np.searchsorted(unknowns, j[is_lhs]), value[is_lhs]
        rhs = np.bincount(rows, np.where(is_lhs, 0, value))
        return _with_keys(
            by, cells, i=unknowns, value=_conjugate_gradients(*matrix, rhs)
        )

    schema = build_output_schema(system_df, [*by, "i", "value"], {})
    return system_df.groupBy(*quote_all(by)).applyInArrow(solve, schema)


def _conjugate_gradients(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    diagonal = np.bincount(rows, values * (rows == columns))
    x = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    initial_norm = norm = residual @ direction
    for _ in range(_MAX_ITERATIONS):
        if not norm > _TOLERANCE**2 * initial_norm:
            return x
        matvec = np.bincount(rows, values * direction[columns])
        alpha = norm / (direction @ matvec)
        x = x + alpha * direction
        residual = residual - alpha * matvec
        prev_norm = norm
        norm = residual @ (residual / diagonal)
        direction = residual / diagonal + norm / prev_norm * direction
    raise ArithmeticError(_NOT_CONVERGED_MESSAGE)


def _solve_cg_distributed(system_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run Jacobi-preconditioned CG with one reduction per iteration (Chronopoulos and Gear, 1989)."""
    keys = [*by, "i"]
    matrix_df = system_df.where(f"j <> {_RHS_INDEX}")
    init_exprs = (
        "sum(value * int(i = j)) AS pivot",
        f"sum(value * int(j = {_RHS_INDEX})) AS residual",
    )
    zeros = dict.fromkeys(["x", "direction", "image", "_last", "_step"], "0D")
    state_df = with_columns(
        aggregate(system_df, keys, *init_exprs), zeros | {"_first": "double(NULL)"}
    )
    for _ in range(_MAX_ITERATIONS):
        current = Lookup(state_df.selectExpr("*", "residual / pivot AS scaled"), keys)
        terms_df = (
            current.attach(matrix_df, columns=["scaled"])
            .drop("i")
            .withColumnRenamed("j", "i")
        )
        products_df = aggregate(terms_df, keys, "sum(value * scaled) AS product")
        df = materialize(join_on(current.frame, products_df, keys))
        norms_df = aggregate(
            df,
            by,
            "sum(residual * scaled) AS _norm",
            "sum(product * scaled) AS _curve",
            f"sum(residual * scaled) > {_TOLERANCE**2}D * coalesce(max(_first), 0) AS _open",
        )
        convergence = Lookup(norms_df, by, ["any(_open) AS any_open"])
        if not convergence.summary.any_open:
            return df.selectExpr(*quote_all(keys), "x AS value")
        beta = "coalesce(try_divide(_norm, _last), 0)"
        alpha = f"_norm / (_curve - coalesce(try_divide({beta} * _norm, _step), 0))"
        direction_exprs = {
            "direction": f"scaled + {beta} * direction",
            "image": f"product + {beta} * image",
        }
        df = with_columns(
            convergence.attach(df),
            direction_exprs | {"_step": f"IF(_open, {alpha}, 0)"},
        )
        solution_exprs = {
            "x": "x + _step * direction",
            "residual": "residual - _step * image",
        }
        df = with_columns(
            df, solution_exprs | {"_last": "_norm", "_first": "coalesce(_first, _norm)"}
        )
        state_df = project(df, *state_df.columns)
    raise ArithmeticError(_NOT_CONVERGED_MESSAGE)
