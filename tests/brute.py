"""Brute-force reference implementations of the classifiers and metrics, from their definitions.

Each classifier takes training vectors, their labels and test vectors. It returns ``Predictions``,
or None if it cannot be fitted.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd


class Predictions(NamedTuple):
    prediction: np.ndarray
    score: np.ndarray | None
    probability: np.ndarray | None = None
    threshold: float | None = None


def vectors(rows: pd.DataFrame, width: int = 2) -> np.ndarray:
    return np.stack(rows.x) if len(rows) else np.zeros((0, width))


def apply(
    classifier: Callable, train: pd.DataFrame, test: pd.DataFrame
) -> Predictions | None:
    x_test = vectors(test)
    return classifier(
        vectors(train, x_test.shape[1]), train.label.to_numpy(int), x_test
    )


def filter_binary_labels(rows: pd.DataFrame) -> pd.DataFrame:
    return rows[rows.label.isin([0, 1])].astype({"label": int})


def has_two_rows_per_class(y: np.ndarray) -> bool:
    return min((y == 0).sum(), (y == 1).sum()) >= 2


def mean(x: np.ndarray) -> np.ndarray:
    """Compute column means from exact sums, as NumPy's row-by-row summation loses precision."""
    return np.array([math.fsum(column) for column in x.T]) / len(x)


def covariance(x: np.ndarray) -> np.ndarray:
    return np.atleast_2d(np.cov((x - x[0]).T))


def pooled(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    x_by_class = [x[y == label] for label in np.unique(y)]
    scatter = sum(
        (len(rows) - 1) * covariance(rows) for rows in x_by_class if len(rows) > 1
    )
    return scatter / (len(y) - len(x_by_class))


def is_singular(cov: np.ndarray) -> bool:
    """Return whether the other features leave at most 1e-9 of a feature's variance unexplained."""
    scale = np.sqrt(np.diag(cov))
    # With a rank deficiency of two or more, the determinants below are all rounding noise.
    if not scale.all() or np.linalg.matrix_rank(cov / np.outer(scale, scale)) < len(
        cov
    ):
        return True
    minors = [np.delete(np.delete(cov, j, 0), j, 1) for j in range(len(cov))]
    return (np.linalg.det(cov) <= 1e-9 * np.diag(cov) * np.linalg.det(minors)).any()


def log_density(x: np.ndarray, centre: np.ndarray, cov: np.ndarray) -> np.ndarray:
    offsets = x - centre
    distances = (offsets * np.linalg.solve(cov, offsets.T).T).sum(axis=1)
    return -(np.linalg.slogdet(2 * np.pi * cov)[1] + distances) / 2


def predict_from_log_weights(
    classes: np.ndarray, columns: list[np.ndarray]
) -> Predictions:
    log_weights = np.column_stack(columns)
    odds = np.exp(log_weights - log_weights.max(axis=1, keepdims=True))
    score = log_weights[:, 1] - log_weights[:, 0] if len(classes) == 2 else None
    return Predictions(
        classes[log_weights.argmax(axis=1)],
        score,
        odds / odds.sum(axis=1, keepdims=True),
    )


def naive_bayes(x: np.ndarray, y: np.ndarray, test: np.ndarray) -> Predictions | None:
    var_smoothing = 1e-9 * (x - x[0]).var(axis=0).max()
    if var_smoothing == 0:
        return None
    columns = []
    for label in np.unique(y):
        x_class = x[y == label]
        cov = np.diag(x_class.var(axis=0) + var_smoothing)
        columns.append(
            np.log(len(x_class) / len(x)) + log_density(test, mean(x_class), cov)
        )
    return predict_from_log_weights(np.unique(y), columns)


def lda_precision(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    cov = pooled(x, y)
    non_constant = np.ix_(*[np.diag(cov) > 0] * 2)
    scale = np.sqrt(np.outer(*[np.diag(cov[non_constant])] * 2))
    eigvals, eigvecs = np.linalg.eigh(cov[non_constant] / scale)
    nonzero = eigvals > 1e-8
    precision = np.zeros_like(cov)
    precision[non_constant] = (
        (eigvecs[:, nonzero] / eigvals[nonzero]) @ eigvecs[:, nonzero].T / scale
    )
    return precision


def lda(x: np.ndarray, y: np.ndarray, test: np.ndarray) -> Predictions | None:
    if len(y) <= len(np.unique(y)):
        return None
    precision, columns = lda_precision(x, y), []
    for label in np.unique(y):
        offsets = test - mean(x[y == label])
        distances = (offsets @ precision * offsets).sum(axis=1)
        columns.append(np.log(np.mean(y == label)) - distances / 2)
    return predict_from_log_weights(np.unique(y), columns)


def qda(
    x: np.ndarray, y: np.ndarray, test: np.ndarray, shrinkage: float = 0.0
) -> Predictions | None:
    columns = []
    for label in np.unique(y):
        x_class = x[y == label]
        if len(x_class) < 2:
            columns.append(np.full(len(test), -np.inf))
            continue
        cov = (1 - shrinkage) * covariance(x_class) + shrinkage * np.eye(x.shape[1])
        if not shrinkage and is_singular(cov):
            return None
        columns.append(np.log(len(x_class)) + log_density(test, mean(x_class), cov))
    return predict_from_log_weights(np.unique(y), columns)


def neighbours(
    x: np.ndarray, query: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and squared distances of the k nearest rows, breaking ties by lowest index."""
    distances = ((x - query) ** 2).cumsum(axis=1)[:, -1]
    nearest = np.argsort(distances, kind="stable")[:k]
    return nearest, distances[nearest]


def knn(x: np.ndarray, y: np.ndarray, test: np.ndarray, k: int = 5) -> Predictions:
    classes = np.unique(y)
    neighbour_labels = np.array([y[neighbours(x, query, k)[0]] for query in test])
    probs = np.column_stack(
        [(neighbour_labels == label).mean(axis=1) for label in classes]
    )
    return Predictions(
        classes[probs.argmax(axis=1)], (neighbour_labels == 1).mean(axis=1), probs
    )


def fisher_direction(
    x: np.ndarray, y: np.ndarray, ridge: float
) -> tuple[np.ndarray, ...]:
    mean0, mean1 = mean(x[y == 0]), mean(x[y == 1])
    scatter = covariance(x[y == 0]) + covariance(x[y == 1]) + ridge * np.eye(x.shape[1])
    return np.linalg.solve(scatter, mean1 - mean0), mean0, mean1


def fisher(
    x: np.ndarray, y: np.ndarray, test: np.ndarray, stakes: float | None = None
) -> Predictions | None:
    if not has_two_rows_per_class(y):
        return None
    weights = fisher_direction(x, y, 1e-3)[0]
    if not weights.any():
        return None
    z = x @ weights
    mean0, mean1 = z[y == 0].mean(), z[y == 1].mean()
    odds = stakes or (y == 0).sum() / (y == 1).sum()
    threshold = (mean0 + mean1) / 2 + pooled(z[:, None], y).item() * math.log(odds) / (
        mean1 - mean0
    )
    return Predictions(
        (test @ weights > threshold).astype(int), test @ weights, threshold=threshold
    )


def best_threshold(
    score: np.ndarray, y: np.ndarray
) -> tuple[int, float] | tuple[None, None]:
    """Return the minimum error count and the threshold that achieves it.

    Candidate thresholds are the midpoints between adjacent scores with different labels.
    """
    rows = sorted(zip(score, y))
    thresholds = {(a[0] + b[0]) / 2 for a, b in zip(rows, rows[1:]) if a[1] != b[1]}
    return min(
        ((int(((score >= t) != y).sum()), t) for t in thresholds), default=(None, None)
    )


def min_error_fisher(
    x: np.ndarray, y: np.ndarray, test: np.ndarray
) -> Predictions | None:
    if not has_two_rows_per_class(y):
        return None
    weights, mean0, mean1 = fisher_direction(x, y, 1e-8)
    if np.abs(mean1 - mean0).max() <= 1e-9:
        return None
    threshold = best_threshold((x * weights).sum(axis=1), y)[1]
    score = (test * weights).sum(axis=1)
    return Predictions((score >= threshold).astype(int), score, threshold=threshold)


COMPARED_MODELS = {
    "naive_bayes": naive_bayes,
    "lda": lda,
    "qda": partial(qda, shrinkage=0.1),
    "knn": knn,
    "fisher": fisher,
}
RISK_MODELS = {
    "naive_bayes": naive_bayes,
    "lda": lda,
    "qda": qda,
    "fisher": min_error_fisher,
}


def risk(classifier: Callable, train: pd.DataFrame, test: pd.DataFrame) -> float | None:
    """Return the test error rate for a risk study, where fitting requires two rows per class."""
    predictions = (
        apply(classifier, train, test) if has_two_rows_per_class(train.label) else None
    )
    return (
        None
        if predictions is None
        else float(np.mean(predictions.prediction != test.label))
    )


def summary(risks: list[float | None]) -> dict:
    valid_risks = [value for value in risks if value is not None]
    return {
        "n_failed": len(risks) - len(valid_risks),
        "mean_risk": np.mean(valid_risks) if valid_risks else None,
        "std_risk": np.std(valid_risks) if valid_risks else None,
    }


def auc(is_positive: np.ndarray, score: np.ndarray) -> float | None:
    positives = score[is_positive, None]
    negatives = score[None, ~is_positive]
    if not positives.size or not negatives.size:
        return None
    return ((positives > negatives).mean() + (positives >= negatives).mean()) / 2


def metrics(y: np.ndarray, verdict: Predictions) -> dict:
    y, y_pred = np.asarray(y, int), verdict.prediction
    classes, support = np.unique(y, return_counts=True)
    n_correct = np.array(
        [((y == label) & (y_pred == label)).sum() for label in classes]
    )
    n_predicted = np.array([(y_pred == label).sum() for label in classes])
    confusion_matrix = Counter(zip(y, y_pred))
    return {
        "tn": confusion_matrix[0, 0],
        "fp": confusion_matrix[0, 1],
        "fn": confusion_matrix[1, 0],
        "tp": confusion_matrix[1, 1],
        "accuracy": np.mean(y == y_pred),
        "risk": np.mean(y != y_pred),
        "balanced_accuracy": np.mean(n_correct / support),
        "precision_weighted": np.average(
            n_correct / np.maximum(n_predicted, 1), weights=support
        ),
        "recall_weighted": np.average(n_correct / support, weights=support),
        "f1_weighted": np.average(
            2 * n_correct / (support + n_predicted), weights=support
        ),
        "auc": None if verdict.score is None else auc(y == 1, verdict.score),
    }


def closed_form_risk(distance: float, prior0: float) -> float:
    if distance == 0:
        return min(prior0, 1 - prior0)
    shift = math.log(prior0 / (1 - prior0)) / distance
    tails = [
        math.erfc((distance / 2 + sign * shift) / math.sqrt(2)) / 2 for sign in (1, -1)
    ]
    return prior0 * tails[0] + (1 - prior0) * tails[1]


def mahalanobis(difference: np.ndarray, cov: np.ndarray) -> float:
    return math.sqrt(difference @ np.linalg.solve(cov, difference))


def training_quotas(labels: pd.Series) -> dict:
    """Each class's training rows in a 70/30 split."""
    sizes = Counter(labels)
    n_train = 7 * len(labels) // 10
    quotas = {label: size * n_train // len(labels) for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(sizes[label] * n_train % len(labels)), label)
    )
    for label in by_remainder[: n_train - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def split_in_draw_order(sample: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split a sample sorted by class and draw order into train (sorted by id) and test sets."""
    is_train = sample.groupby("label").cumcount() < sample.label.map(
        training_quotas(sample.label)
    )
    return sample[is_train].sort_values("row_id"), sample[~is_train]


def sample_holdout_risk(classifier: Callable, sample: pd.DataFrame) -> float | None:
    return risk(classifier, *split_in_draw_order(sample))


def sample_cv_risk(
    classifier: Callable, sample: pd.DataFrame, fold_risk: Callable = risk
) -> float | None:
    fold = np.arange(len(sample)) % 5
    risks = [
        fold_risk(classifier, sample[fold != f], sample[fold == f]) for f in range(5)
    ]
    return summary(risks)["mean_risk"]


SAMPLE_RISKS = {"holdout": sample_holdout_risk, "cv": sample_cv_risk}


def assert_exact_split(rows: pd.DataFrame) -> None:
    assert set(rows.side) <= {"train", "test"}
    assert Counter(rows.label[rows.side == "train"]) == Counter(
        training_quotas(rows.label)
    )


def assert_balanced_folds(rows: pd.DataFrame, folds: int = 5) -> None:
    for subset in [rows, *(class_rows for _, class_rows in rows.groupby("label"))]:
        sizes = np.bincount(subset.fold, minlength=folds)
        assert len(sizes) == folds and np.ptp(sizes) <= 1
