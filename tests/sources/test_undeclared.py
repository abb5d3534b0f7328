"""Tests for inferring a schema from file contents alone. The malformed records are synthetic."""

import math

import pytest

from separatrix import InferredTable, TableStore


def write_files(path, **files):
    path.mkdir(exist_ok=True)
    for name, lines in files.items():
        (path / name).write_bytes("\n".join(lines).encode())
    return str(path)


@pytest.mark.parametrize(
    ("odd_values", "kind", "n_misfits"),
    [
        (["7"], "bigint", 0),
        (["1.5"], "bigint", 1),
        (["1.5", "n/a"], "double", 1),
        (["9223372036854775808", "nan"], "double", 0),
        (["n/a", " 1"], "string", 0),
        (["n/a", '""', '""'], "bigint", 1),
    ],
)
def test_type_inference_requires_95_percent_match(
    spark, tmp_path, odd_values, kind, n_misfits
):
    inferred = InferredTable.read(
        spark, write_files(tmp_path, a=["n", *["1"] * 19], b=["n", *odd_values])
    )
    n_values = 19 + sum(value != '""' for value in odd_values)
    assert inferred.columns.collect() == [("n", kind, n_values, n_misfits)]
    assert inferred.rejected().count() == n_misfits
