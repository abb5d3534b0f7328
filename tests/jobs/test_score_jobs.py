"""Tests for the metrics report and approximate metrics computed from the score log."""

import numpy as np
import pandas as pd
import pytest

from separatrix.plans.scores import decisions, ranking
from tests import brute
from tests.compare import assert_rows_equal


@pytest.fixture
def events(tables):
    log = brute.filter_binary_labels(
        tables.pandas("score_log").drop_duplicates("score_id")
    )
    log = log[np.isfinite(log.score)]
    return log.assign(week_start=log.scored_at.dt.to_period("W").dt.start_time.dt.date)


def metrics_at_cutoff(rows):
    predictions = (rows.score > rows.cutoff).to_numpy(int)
    return brute.metrics(
        rows.label, brute.Predictions(predictions, rows.score.to_numpy())
    )


def test_report_lines_average_weekly_metrics(spark, tables, events, tmp_path):
    expected = []
    for model, rows in events[np.isfinite(events.cutoff)].groupby("model"):
        weekly_metrics = pd.DataFrame(
            [metrics_at_cutoff(group) for _, group in rows.groupby("week_start")],
            dtype=float,
        )
        mean = weekly_metrics.mean()
        report = (
            f"{model} | Acc={mean.accuracy:.3f}±{np.std(weekly_metrics.accuracy):.3f}"
            f" | BAcc={mean.balanced_accuracy:.3f} | F1w={mean.f1_weighted:.3f}"
            f" | AUC={mean.auc:.3f}"
        )
        expected.append(
            {"model": model, "n_weeks": len(weekly_metrics), "report": report}
        )
    assert_rows_equal(
        decisions.metric_report_lines(spark, tables.dir, str(tmp_path)), expected
    )
    text = "".join(
        part.read_text("utf-8") for part in sorted(tmp_path.glob("report/*/part-*"))
    )
    assert text.splitlines() == [row["report"] for row in expected]


def test_approx_weekly_roc_auc_is_within_tolerance(spark, tables, events):
    expected = [
        {"model": model, "week_start": week}
        | {"n_positive": rows.label.sum(), "n_negative": (rows.label == 0).sum()}
        | {"auc": brute.auc(rows.label == 1, rows.score.to_numpy())}
        for (model, week), rows in events.groupby(["model", "week_start"])
    ]
    assert_rows_equal(
        ranking.approx_roc_auc(spark, tables.dir), expected, absolute=0.002
    )


def test_approx_min_error_threshold_is_near_optimal(spark, tables, events):
    result = ranking.approx_min_error_threshold(spark, tables.dir).collect()
    assert {
        row.model: row.n_rows for row in result
    } == events.model.value_counts().to_dict()
    for model, n_rows, threshold, n_errors in result:
        rows = events[events.model == model]
        scores, labels = rows.score.to_numpy(), rows.label.to_numpy()
        if len(set(labels)) == 1:
            assert threshold is None and n_errors is None
            continue
        error_counts = {
            cutoff: ((scores >= cutoff) != labels).sum() for cutoff in set(scores)
        }
        assert (
            n_errors
            == error_counts[threshold]
            <= min(error_counts.values()) + 0.002 * n_rows
        )
