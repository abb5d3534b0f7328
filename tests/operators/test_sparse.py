"""Tests that sparse and dense models match and sparse row size is independent of cardinality."""

import numpy as np
import pytest

import separatrix as sx
from separatrix.operators.lookup import BROADCAST_BYTES_SETTING
from separatrix.operators.sparse import equations
from tests import brute
from tests.compare import assert_rows_equal
from tests.frames import column, examples, frame

LAYOUT = sx.SparseLayout(2, (3, 9, 0, 2))


def make_dense_and_sparse(spark, n_rows=300, classes=(0, 1), group=None):
    """Build equivalent dense and sparse datasets with one unused and one class-specific level."""
    rng = np.random.default_rng(0)
    y = rng.choice(classes, n_rows)
    levels = [
        rng.integers(0, 4, n_rows),
        rng.integers(0, 8, n_rows) + (y == 1),
        rng.integers(0, 3, n_rows),
    ]
    indicators = (
        np.eye(width + 1)[codes, 1:] for codes, width in zip(levels, (3, 9, 2))
    )
    x = np.column_stack(
        [rng.normal(size=n_rows) + y, rng.normal(1e4, 50, n_rows), *indicators]
    )
    dense = examples(spark, x, y, group, classes)
    indicators_expr = "filter(sequence(2, 15), j -> features[j] = 1) AS indicators"
    sparse_df = dense.frame.selectExpr(
        "* EXCEPT (features)", indicators_expr, "slice(features, 1, 2) AS features"
    )
    return dense, sx.Examples(sparse_df, 2, classes, dense.by).materialized()


@pytest.mark.parametrize("limit", [1 << 20, 10], ids=["broadcast", "shuffled"])
@pytest.mark.parametrize(
    "classifier", [sx.GaussianNB(), sx.Fisher(cost_fn=3.0)], ids=["nb", "fisher"]
)
def test_sparse_model_matches_dense_per_group(
    spark, configure, monkeypatch, classifier, limit
):
    monkeypatch.setattr(equations, "MAX_DENSE_UNKNOWNS", 9)
    dense, sparse = make_dense_and_sparse(spark, group=[7, 8, 8, *[None, 1, 1] * 99])
    expected = classifier.fit(dense).predict(dense).toArrow().to_pylist()
    model = sx.WithIndicators(classifier, LAYOUT).fit(sparse)
    configure(BROADCAST_BYTES_SETTING, limit)
    assert_rows_equal(model.predict(sparse).drop("indicators"), expected)


def test_multiclass_naive_bayes_save_load_round_trip(spark, tmp_path):
    dense, sparse = make_dense_and_sparse(spark, classes=(1, 4, 6))
    store = sx.TableStore(spark, str(tmp_path))
    sx.WithIndicators(sx.GaussianNB(), LAYOUT).fit(sparse).save(store, "model")
    predictions_df = (
        sx.SparseRules.load(store, "model").predict(sparse).drop("indicators")
    )
    assert_rows_equal(predictions_df, sx.GaussianNB().fit(dense).predict(dense))


@pytest.mark.parametrize("task_cells", [30, 29], ids=["in tasks", "on the table"])
def test_conjugate_gradients_solve_each_group(spark, monkeypatch, task_cells):
    monkeypatch.setattr(equations, "MAX_TASK_CELLS", task_cells)
    monkeypatch.setattr(equations, "MAX_DENSE_UNKNOWNS", 2)
    rng = np.random.default_rng(1)
    factors = rng.normal(size=(3, 9, 5)) * [1, 10, 100, 1, 1]
    rhs = rng.normal(size=(3, 5))
    matrices, rhs[2] = factors.mT @ factors, 0
    entries_df = frame(
        spark,
        "g int, i int, j int, value double",
        [(*idx, v) for idx, v in np.ndenumerate(matrices)],
    )
    rhs_df = frame(
        spark,
        "g int, i int, value double",
        [(*idx, v) for idx, v in np.ndenumerate(rhs)],
    )
    solutions = np.linalg.solve(matrices, rhs[..., None])[..., 0]
    expected = [
        {"g": g, "i": i, "value": value} for (g, i), value in np.ndenumerate(solutions)
    ]
    assert_rows_equal(
        equations.solve_linear_systems(entries_df, rhs_df, ["g"], 5, range(0)), expected
    )


def test_large_and_small_systems_are_solved_together(spark, monkeypatch):
    monkeypatch.setattr(equations, "MAX_DENSE_UNKNOWNS", 1)
    monkeypatch.setattr(equations, "MAX_TASK_CELLS", 2)
    entries = [
        (None, 0, 0, 2.0),
        (None, 0, 3, 1.0),
        (None, 3, 0, 1.0),
        (None, 3, 3, 2.0),
    ]
    entries = frame(
        spark, "g int, i int, j int, value double", [*entries, (1, 2, 2, 4.0)]
    )
    rhs_df = frame(spark, "g int, i int, value double", [(None, 0, 3.0), (1, 2, 2.0)])
    expected = frame(
        spark, rhs_df.schema.toDDL(), [(None, 0, 2.0), (None, 3, -1.0), (1, 2, 0.5)]
    )
    assert_rows_equal(
        equations.solve_linear_systems(entries, rhs_df, ["g"], 4, range(0)), expected
    )


def test_fisher_with_two_high_cardinality_columns_matches_dense(spark):
    n_levels = 1100
    n_rows = 6000
    rng = np.random.default_rng(3)
    levels = rng.integers(0, n_levels, (n_rows, 2)) + [1, 1 + n_levels]
    levels[::3, 0] = 7
    y = (rng.random(n_rows) < 0.2 + 0.3 * (levels % 2).sum(axis=1)).astype(int)
    x = np.zeros((n_rows, 1 + 2 * n_levels))
    x[:, 0] = rng.normal(size=n_rows) + y
    np.put_along_axis(x, levels, 1, axis=1)
    df = examples(spark, np.column_stack([x[:, 0], levels]), y).frame.selectExpr(
        "* EXCEPT (features)",
        "slice(features, 1, 1) AS features",
        "CAST(slice(features, 2, 2) AS array<int>) AS indicators",
    )
    sparse = sx.Examples(df, 1)
    layout = sx.SparseLayout(1, (n_levels, n_levels))
    model = sx.WithIndicators(sx.Fisher(), layout).fit(sparse)
    result_df = model.predict(sparse, ["score", "threshold"])
    expected = brute.fisher(x, y, x)
    assert column(result_df, "score") == pytest.approx(expected.score, 1e-7, 1e-9)
    assert result_df.first().threshold == pytest.approx(expected.threshold, 1e-7)


@pytest.mark.parametrize(
    "classifier", [sx.GaussianNB(), sx.Fisher()], ids=["nb", "fisher"]
)
def test_cross_predict_with_merged_folds_matches_dense(spark, classifier):
    def with_null_labels(dataset):
        label_expr = "IF(row_id % 10 = 9, NULL, label) AS label"
        return dataset.with_frame(
            dataset.frame.selectExpr("* EXCEPT (label)", label_expr)
        )

    dense, sparse = map(
        with_null_labels,
        make_dense_and_sparse(spark, group=[7, 8, 8, *[None, 1, 1] * 99]),
    )
    predictions_df = sx.cross_predict(
        sparse, sx.WithIndicators(classifier, LAYOUT), folds=3
    )
    assert_rows_equal(
        predictions_df.drop("indicators"), sx.cross_predict(dense, classifier, folds=3)
    )


def test_sparse_cross_validation_matches_dense(spark):
    dense, sparse = make_dense_and_sparse(spark)
    result_df = sx.cross_validate(
        sparse, {"fisher": sx.WithIndicators(sx.Fisher(), LAYOUT)}
    )
    assert_rows_equal(result_df, sx.cross_validate(dense, {"fisher": sx.Fisher()}))


def test_equal_class_means_or_empty_input_yield_null_predictions(spark):
    sparse = make_dense_and_sparse(spark, 20)[1]
    equal_means_df = sparse.frame.selectExpr(
        "* EXCEPT (label)", "explode(array(0, 1)) AS label"
    )
    for train, classifier in [
        (sparse.with_frame(equal_means_df), sx.Fisher()),
        (sparse.where("false"), sx.Fisher()),
        (sparse.where("false"), sx.GaussianNB()),
    ]:
        predictions_df = (
            sx.WithIndicators(classifier, LAYOUT).fit(train).predict(sparse)
        )
        assert column(predictions_df, "prediction") == [None] * 20


def test_sparse_models_scale_to_fifty_thousand_levels(spark):
    n_levels, rng = 50_000, np.random.default_rng(2)
    shop = np.concatenate(
        [np.arange(n_levels), np.full(n_levels // 2, 7), np.arange(n_levels)]
    )
    y = (rng.random(len(shop)) < 0.2 + 0.5 * (shop % 2)).astype(int)
    x = rng.normal(size=len(shop)) + y
    df = examples(spark, x[:, None], y, shop).frame.selectExpr(
        "row_id AS id",
        "features[0] AS x",
        "g AS shop",
        "IF(label = 1, 'yes', 'no') AS y",
    )
    preparation = sx.Preparation.fit(
        df, sx.TableSpec("y", numbers=["x"], nominals=["shop"])
    )
    dataset = preparation.examples(
        preparation.transform_sparse(df, ["id"]), "id"
    ).materialized()
    size_exprs = "max(size(features) + size(indicators))", "max(n_features)"
    assert dataset.frame.selectExpr(*size_exprs).first() == (2, n_levels)
    moments = sx.sparse_moments(dataset, preparation.layout)
    bayes, fisher = (
        sx.WithIndicators(classifier, preparation.layout).fit_moments(moments)
        for classifier in (sx.GaussianNB(), sx.Fisher())
    )

    def class_rmatvec(values, label):
        """Compute ``X.T @ values`` over the rows of one class, where X is the design matrix."""
        mask = y == label
        return np.append(
            x[mask] @ values[mask], np.bincount(shop[mask], values[mask], n_levels)[1:]
        )

    n = np.bincount(y)
    means = [class_rmatvec(np.ones(len(y)), c) / np.sum(y == c) for c in (0, 1)]
    sample = np.column_stack([x[:40], shop[:40, None] == np.arange(1, n_levels)])
    log_weights = []
    for label, mean in enumerate(means):
        variance = (
            np.append(x[y == label].var(), (mean * (1 - mean))[1:]) + 1e-9 * x.var()
        )
        distances = (np.log(variance) + (sample - mean) ** 2 / variance).sum(axis=1)
        log_weights.append(np.log(n[label]) - distances / 2)
    expected = brute.predict_from_log_weights(np.arange(2), log_weights).score
    assert column(bayes.predict(dataset.where("id < 40")), "score") == pytest.approx(
        expected, 1e-9
    )

    scores = np.array(column(fisher.predict(dataset), "score"))
    direction = fisher.numbers.parameters().first().weights
    direction += column(fisher.levels.frame, "weight", "position")
    scatter = sum(
        class_rmatvec(scores - scores[y == c].mean(), c) / (n[c] - 1) for c in (0, 1)
    )
    assert np.allclose(
        scatter + 1e-3 * np.array(direction), means[1] - means[0], 1e-8, 1e-13
    )
