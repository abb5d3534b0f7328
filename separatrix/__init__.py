"""Separatrix: data preparation, classical classifier training and risk estimation on Spark."""

import sys

from pyspark import cloudpickle

from separatrix.operators.adaptive import holdout_risk_until_stable, sample_size_search
from separatrix.operators.classifiers import (
    KNN,
    LDA,
    QDA,
    Classifier,
    Fisher,
    FittedCopies,
    FromArrays,
    FromEstimator,
    FromSummaries,
    GaussianNB,
    MinErrorFisher,
    Model,
    Rules,
    fit_rules,
)
from separatrix.operators.classifiers.base import class_probabilities
from separatrix.operators.classifiers.fisher import (
    errors_at_thresholds,
    fisher_threshold,
)
from separatrix.operators.classifiers.knn import Neighbourhood
from separatrix.operators.curves import (
    cv_learning_curve,
    holdout_vs_cv,
    knn_learning_curve,
    learning_curve,
    risk_by_segment,
)
from separatrix.operators.encoding import (
    OneHotEncoder,
    SparseLayout,
    binary_encode,
    filter_rows,
    one_hot,
    one_hot_levels,
    one_hot_sparse,
    ordinal_encode,
    select_features,
)
from separatrix.operators.examples import Examples, observed_classes
from separatrix.operators.metrics import (
    accuracy,
    balanced_accuracy,
    confusion_matrix,
    evaluate,
    f1_weighted,
    per_class_metrics,
    precision_weighted,
    recall_weighted,
    zero_one_risk,
)
from separatrix.operators.moments import Moments, class_moments
from separatrix.operators.neighbours import NeighbourIndex, nearest_neighbours
from separatrix.operators.preparation import (
    Preparation,
    TableSpec,
    encoding_violations,
    prepare_table,
)
from separatrix.operators.profiling import (
    approx_distinct_counts,
    distinct_values,
    known_value_shares,
    schema_profile,
    sentinel_columns,
    sentinel_rate,
    value_counts,
)
from separatrix.operators.results import (
    format_report,
    risk_summary,
    sort_results,
    union_tagged,
)
from separatrix.operators.roc import (
    approx_min_error_threshold,
    approx_roc_auc,
    min_error_threshold,
    roc_auc,
    roc_auc_ovr,
    roc_curve,
)
from separatrix.operators.sampling import (
    repeated_stratified_kfold,
    replicate_samples,
    stratified_kfold,
    stratified_split,
)
from separatrix.operators.selection import BestModels
from separatrix.operators.small_samples import CurveDesign
from separatrix.operators.sparse import (
    SparseRules,
    WithIndicators,
    cooccurrences,
    sparse_moments,
)
from separatrix.operators.statistics import (
    class_covariance,
    class_means,
    class_priors,
    correlated_features,
    pooled_covariance,
    within_scatter,
)
from separatrix.operators.tiles import TiledMoments, tiled_moments
from separatrix.operators.trials import Trials, cross_predict, predict_held_out
from separatrix.operators.validation import (
    backtest,
    cross_validate,
    cv_risk,
    holdout_risk,
    knn_k_sweep,
    leave_one_segment_out,
    model_comparison,
)
from separatrix.session import build_session
from separatrix.sources.store import TableStore
from separatrix.sources.undeclared import InferredTable
from separatrix.stages import AsEstimator, PrepareTable

__all__ = [
    "AsEstimator",
    "BestModels",
    "Classifier",
    "CurveDesign",
    "Examples",
    "Fisher",
    "FittedCopies",
    "FromArrays",
    "FromEstimator",
    "FromSummaries",
    "GaussianNB",
    "InferredTable",
    "KNN",
    "LDA",
    "MinErrorFisher",
    "Model",
    "Moments",
    "NeighbourIndex",
    "Neighbourhood",
    "OneHotEncoder",
    "Preparation",
    "PrepareTable",
    "QDA",
    "Rules",
    "SparseLayout",
    "SparseRules",
    "TableSpec",
    "TableStore",
    "TiledMoments",
    "Trials",
    "WithIndicators",
    "accuracy",
    "approx_min_error_threshold",
    "approx_roc_auc",
    "backtest",
    "balanced_accuracy",
    "binary_encode",
    "build_session",
    "class_covariance",
    "class_means",
    "class_moments",
    "class_probabilities",
    "confusion_matrix",
    "cooccurrences",
    "correlated_features",
    "cross_predict",
    "cross_validate",
    "cv_learning_curve",
    "cv_risk",
    "encoding_violations",
    "errors_at_thresholds",
    "evaluate",
    "f1_weighted",
    "filter_rows",
    "fisher_threshold",
    "fit_rules",
    "format_report",
    "holdout_risk",
    "holdout_risk_until_stable",
    "holdout_vs_cv",
    "knn_k_sweep",
    "knn_learning_curve",
    "learning_curve",
    "leave_one_segment_out",
    "min_error_threshold",
    "model_comparison",
    "nearest_neighbours",
    "observed_classes",
    "one_hot",
    "one_hot_levels",
    "one_hot_sparse",
    "ordinal_encode",
    "per_class_metrics",
    "pooled_covariance",
    "precision_weighted",
    "predict_held_out",
    "prepare_table",
    "recall_weighted",
    "repeated_stratified_kfold",
    "replicate_samples",
    "risk_by_segment",
    "risk_summary",
    "roc_auc",
    "roc_auc_ovr",
    "roc_curve",
    "sample_size_search",
    "select_features",
    "sort_results",
    "sparse_moments",
    "stratified_kfold",
    "stratified_split",
    "tiled_moments",
    "union_tagged",
    "within_scatter",
    "zero_one_risk",
]

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
