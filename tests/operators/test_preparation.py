"""Edge-case tests for profiling, imputation and encoding."""

import math

import numpy as np
import pandas as pd
import pytest

import separatrix as sx
from separatrix.operators.profiling import cell_counts, column_audit
from tests.frames import column, frame

# Synthetic values that resemble SQL, variable references and escape sequences.
EDGE_CASE_STRINGS = [
    "",
    " unknown",
    "${env:HOME}",
    "It's",
    "UNKNOWN",
    "a`b.c",
    "b\\n",
    "it's",
    "é",
    "😀",
]


@pytest.fixture(scope="module")
def jobs(spark):
    values = (
        ["admin."] * 3
        + ["services"] * 2
        + ["technician"]
        + ["unknown"] * 2
        + [None] * 2
    )
    return frame(spark, "id int, `the.job` string", list(enumerate(values)))


def test_rates_and_shares_distinguish_sentinels_from_nulls(jobs):
    assert sx.sentinel_rate(jobs).collect() == [("the.job", 10, 2, 20.0)]
    shares = {row.category: row.share for row in sx.known_value_shares(jobs).collect()}
    assert shares == {"admin.": 1 / 2, "services": 1 / 3, "technician": 1 / 6}
    ranked = column(sx.value_counts(jobs, ["the.job"]), "category", "category_rank")
    assert ranked == ["admin.", "services", "unknown", "technician"]


def test_audit_handles_special_float_values(spark):
    df = frame(spark, "x double", [(v,) for v in (0.0, -0.0, math.nan, math.inf, None)])
    audit = column_audit(cell_counts(df, ["x"]), df.schema).first()
    assert (audit.n_rows, audit.n_present, audit.n_distinct) == (5, 3, 2)
    assert sx.approx_distinct_counts(df).collect() == [("x", 3, 2)]
    assert sx.sentinel_columns(df).count() == sx.known_value_shares(df).count() == 0


def test_audit_handles_empty_table(jobs):
    empty_df = jobs.where("false")
    audit = sorted(
        column_audit(cell_counts(empty_df, empty_df.columns), empty_df.schema).collect()
    )
    assert [row[2:] for row in audit] == [(0, 0, 0, 0, None, False)] * 2
    assert [
        row.approx_distinct for row in sx.approx_distinct_counts(empty_df).collect()
    ] == [0, 0]


def test_not_equals_filter_is_null_safe(jobs):
    assert sx.filter_rows(jobs, not_equals={"the.job": "unknown"}).count() == 8
    assert sx.filter_rows(jobs, {"the.job": "admin."}, {"id": 1}).count() == 2


@pytest.fixture(scope="module")
def half_withheld(spark):
    value_expr = (
        "IF(id % 2 = 0, 'unknown', array('x', 'x', 'x', 'y', 'z')[int(id % 5)])"
    )
    return spark.range(20_000).selectExpr(
        "id", f"{value_expr} a", f"{value_expr} b", "'unknown' AS c"
    )


def test_preparation_encodes_high_cardinality_column(spark):
    df = spark.range(12_000).selectExpr(
        "id", "lpad(id, 5, 0) AS job", "'a' AS kind", "'no' AS y"
    )
    fitted = sx.Preparation.fit(df, sx.TableSpec("y", ["id"], nominals=["job", "kind"]))
    assert (
        column(fitted.feature_table(), "feature", "feature_index")
        == fitted.feature_names
    )
    for row in fitted.transform(df.where("id % 3000 = 1"), ["id"]).collect():
        assert row.n_features == len(row.features) == 12_000
        assert list(np.flatnonzero(row.features)) == [0, row.id]


def test_preparation_save_load_round_trip(spark, tmp_path):
    schema = (
        "id int, `emp.rate` double, size string, flag string, kind string, y string"
    )
    train_rows = [
        (1, 0.5, "large", "yes", "b", "yes"),
        (2, 1.5, "large", "unknown", "a", "no"),
    ]
    train_rows += [(3, math.inf, "Large", None, "c", "no")]
    spec = sx.TableSpec(
        "y", ["emp.rate"], {"size": ["small", "large"]}, ["flag"], ["kind"]
    )
    df = frame(spark, schema, train_rows)
    store = sx.TableStore(spark, str(tmp_path))
    assert sx.encoding_violations(df, spec, ["id"]).collect() == [
        (3, "emp.rate", "not_finite", None),
        (3, "size", "unlisted", "Large"),
        (3, "flag", "missing", None),
    ]
    sx.Preparation.fit(df, spec).save(store, "preparation")
    loaded = sx.Preparation.load(store, "preparation")
    assert loaded.feature_names == ["emp.rate", "size", "flag", "kind_b"]
    new_df = frame(spark, schema, [(9, 2.0, "unknown", "no", "never seen", None)]).drop(
        "y"
    )
    assert loaded.transform(new_df, ["id"]).collect() == [(9, None, 1, 4, [2, 1, 0, 0])]
    with pytest.raises(ValueError, match="no known value"):
        sx.Preparation.fit(df.where("id = 2"), spec)
