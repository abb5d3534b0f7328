"""Tests that recompute campaign learning curves and channel separability from the same samples."""

import numpy as np
import pandas as pd
import pytest

from separatrix import replicate_samples
from separatrix.operators.curves import DEFAULT_DESIGN
from separatrix.plans.contacts import separability
from tests import brute
from tests.compare import assert_rows_equal, to_pandas


@pytest.fixture(scope="module")
def contacts(small_tables):
    return brute.filter_binary_labels(small_tables.contacts()).rename(
        columns={"contact_id": "row_id"}
    )


def risks_at_smallest_size(spark, contacts, group_cols, design):
    """Compute holdout and CV risk per group and model at the design's smallest sample size."""
    # Sampling hashes the keys, so cast branch_id back to long: nulls made pandas store it as float.
    ids_df = spark.createDataFrame(contacts[["row_id", "branch_id", "contact"]])
    ids_df = ids_df.withColumn("branch_id", ids_df.branch_id.try_cast("long")).select(
        "row_id", *group_cols
    )
    sampled = to_pandas(
        replicate_samples(ids_df, "row_id", design.sizes[:1], by=group_cols)
    )
    sampled = sampled.merge(contacts[["row_id", "label", "x"]]).sort_values(
        ["label", "draw_no"]
    )
    return pd.DataFrame(
        dict(zip(group_cols, group_values))
        | {"method": method, "model": model, "n": n}
        | brute.summary(
            [risk_fn(classifier, sample) for _, sample in samples.groupby("replicate")]
        )
        for (*group_values, n), samples in sampled.groupby([*group_cols, "n"])
        for method, risk_fn in brute.SAMPLE_RISKS.items()
        for model, classifier in brute.RISK_MODELS.items()
    )


def test_learning_curve(spark, small_tables, contacts):
    expected = risks_at_smallest_size(spark, contacts, [], separability.DESIGN).query(
        "method == 'holdout'"
    )
    curve = separability.learning_curve(spark, small_tables.dir)
    assert_rows_equal(curve.where("n = 100"), expected.drop(columns="method"))


def test_risk_curves_by_branch(spark, small_tables, contacts):
    expected = risks_at_smallest_size(spark, contacts, ["branch_id"], DEFAULT_DESIGN)
    curves = separability.risk_by_segment(spark, small_tables.dir)
    assert len(expected) > 0
    assert_rows_equal(curves.where("n = 50"), expected)


def test_holdout_and_cv_risk_by_channel(spark, small_tables, contacts):
    expected = risks_at_smallest_size(spark, contacts, ["contact"], separability.DESIGN)
    result = separability.holdout_vs_cv(spark, small_tables.dir).where("n = 100")
    for method, points in expected.groupby("method"):
        metric_exprs = f"{method}_mean AS mean_risk", f"{method}_std AS std_risk"
        points = points.drop(columns=["method", "n_failed"])
        assert_rows_equal(
            result.selectExpr("contact", "model", "n", *metric_exprs), points
        )


def test_bayes_risk_of_largest_channel(spark, small_tables, contacts):
    channel = contacts.contact.mode()[0]
    rows = contacts[contacts.contact == channel]
    x, y = brute.vectors(rows), rows.label.to_numpy()
    x_by_class = [x[y == label] for label in (0, 1)]
    means = list(map(brute.mean, x_by_class))
    distance = brute.mahalanobis(means[1] - means[0], brute.pooled(x, y))
    log_scores = [
        np.log(len(x_class)) + brute.log_density(x, mean, brute.covariance(x_class))
        for x_class, mean in zip(x_by_class, means)
    ]
    result = to_pandas(separability.bayes_risk_by_segment(spark, small_tables.dir))
    assert result.set_index("contact").loc[channel].to_dict() == pytest.approx(
        {
            "n0": len(x_by_class[0]),
            "n1": len(x_by_class[1]),
            "equal_cov_risk": brute.closed_form_risk(distance, np.mean(y == 0)),
            "empirical_risk": np.mean(np.argmax(log_scores, axis=0) != y),
        }
    )
