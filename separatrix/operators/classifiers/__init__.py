"""Classifiers. Each one fits a separate model for every group of its ``Examples``."""

from separatrix.operators.classifiers.arrays import FittedCopies, FromArrays
from separatrix.operators.classifiers.base import Classifier, Model
from separatrix.operators.classifiers.estimator import FromEstimator
from separatrix.operators.classifiers.fisher import Fisher, MinErrorFisher
from separatrix.operators.classifiers.gaussian import LDA, QDA, GaussianNB
from separatrix.operators.classifiers.knn import KNN
from separatrix.operators.classifiers.rules import RuleClassifier, Rules, fit_rules
from separatrix.operators.classifiers.summaries import FromSummaries

__all__ = [
    "KNN",
    "LDA",
    "QDA",
    "Classifier",
    "Fisher",
    "FittedCopies",
    "FromArrays",
    "FromEstimator",
    "FromSummaries",
    "GaussianNB",
    "MinErrorFisher",
    "Model",
    "RuleClassifier",
    "Rules",
    "fit_rules",
]
