"""Spark ML stages for feature selection, resampling, imputation, scaling, classification and evaluation.

The stages operate on vector columns, so they can be combined with built-in stages in a ``Pipeline`` or
``CrossValidator``, and support standard Spark ML persistence. All fitting is delegated to `wearline.operators`.
"""

from wearline.ml.classification import RiskClassifier
from wearline.ml.conversion import risk_model_of
from wearline.ml.evaluation import RankingEvaluator
from wearline.ml.export import (
    load_pipeline,
    portable_pipeline,
    read_pipeline,
    save_pipeline,
)
from wearline.ml.feature import (
    FeatureSelector,
    FeatureSelectorModel,
    MedianImputer,
    MedianImputerModel,
    Standardiser,
    StandardiserModel,
)
from wearline.ml.resampling import ClassCapper, Resampler, Undersampler
from wearline.ml.tuning import Chain, Tuning, cross_validate, risk_chain

__all__ = [
    "Chain",
    "ClassCapper",
    "FeatureSelector",
    "FeatureSelectorModel",
    "MedianImputer",
    "MedianImputerModel",
    "RankingEvaluator",
    "Resampler",
    "RiskClassifier",
    "Standardiser",
    "StandardiserModel",
    "Tuning",
    "Undersampler",
    "cross_validate",
    "load_pipeline",
    "portable_pipeline",
    "read_pipeline",
    "risk_chain",
    "risk_model_of",
    "save_pipeline",
]
