"""Regularised, class-weighted logistic regression as a Spark ML estimator."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from typing import Any

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.linalg import Vectors
from pyspark.ml.param import Param, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
    HasProbabilityCol,
    HasRawPredictionCol,
    HasThreshold,
    HasTol,
)
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame

from wearline.errors import TrainingError
from wearline.functions.numeric import finite
from wearline.ml.base import ParamsOnlyStage, get_feature_names, param, expand_vector
from wearline.operators.preprocess import FeatureScale
from wearline.operators.sampling import class_sizes
from wearline.operators.training import FitSettings, TrainingSet, fit_models
from wearline.session import cached, run_concurrently

ParamMap = Mapping[Param, Any]


class RiskClassifier(
    ParamsOnlyStage,
    Estimator,
    HasFeaturesCol,
    HasLabelCol,
    HasProbabilityCol,
    HasRawPredictionCol,
    HasPredictionCol,
    HasThreshold,
    HasMaxIter,
    HasTol,
):
    """Minimises penalty + c * sum(weight * log-loss), and returns a built-in ``LogisticRegressionModel``.

    Unlike ``regParam``, the meaning of `c` does not depend on the row count. Class weights are computed from the
    training data. Features are not preprocessed, so impute and standardise them first.
    """

    penalty = param("penalty", "'l1' or 'l2'", TypeConverters.toString)
    c = param("c", "the inverse strength of the penalty", TypeConverters.toFloat)
    classWeight = param("classWeight", "'balanced' or 'none'", TypeConverters.toString)
    solver = param(
        "solver",
        "'newton', or 'spark-ml' for hundreds of features",
        TypeConverters.toString,
    )

    DEFAULTS = {
        "penalty": FitSettings.penalty,
        "c": FitSettings.c,
        "classWeight": FitSettings.class_weight,
        "maxIter": FitSettings.max_iter,
        "tol": FitSettings.tol,
        "solver": FitSettings.solver,
    }

    @property
    def settings(self) -> FitSettings:
        """The training hyperparameters as `FitSettings`."""
        return FitSettings(*map(self.getOrDefault, self.DEFAULTS))

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[ParamMap]
    ) -> Iterator[tuple[int, LogisticRegressionModel]]:
        """Fit a model for each param map. Consecutive maps with the same input columns share all data scans."""
        estimators = [self.copy(dict(params)) for params in paramMaps]
        groups = groupby(
            estimators,
            key=lambda estimator: (estimator.getFeaturesCol(), estimator.getLabelCol()),
        )
        models = [
            model
            for columns, group in groups
            for model in _fit_variants_jointly(dataset, *columns, list(group))
        ]
        return iter(list(enumerate(models)))

    def _fit(self, dataset: DataFrame) -> LogisticRegressionModel:
        return _fit_variants_jointly(
            dataset, self.getFeaturesCol(), self.getLabelCol(), [self]
        )[0]


def build_logistic_model(
    uid: str, coefficients: Sequence[float], intercept: float
) -> LogisticRegressionModel:
    """Build a ``LogisticRegressionModel`` from coefficients via the JVM, as PySpark has no constructor for this."""
    cls = "org.apache.spark.ml.classification.LogisticRegressionModel"
    return LogisticRegressionModel(
        JavaWrapper._new_java_obj(
            cls, uid, Vectors.dense(coefficients), float(intercept)
        )
    )


def _fit_variants_jointly(
    dataset: DataFrame,
    features_col: str,
    label_col: str,
    estimators: Sequence[RiskClassifier],
) -> list[LogisticRegressionModel]:
    expanded_df, feature_cols = expand_vector(
        dataset, features_col, len(get_feature_names(dataset, features_col))
    )
    has_missing = (
        " OR ".join(f"{finite(col)} IS NULL" for col in feature_cols) or "false"
    )
    with cached(expanded_df.select(expanded_df[label_col], *feature_cols)) as train_df:
        checks = (
            lambda: class_sizes(train_df, label_col),
            train_df.where(has_missing).isEmpty,
        )
        class_counts, is_complete = run_concurrently(train_df.sparkSession, *checks)
        if not is_complete:
            raise TrainingError(
                f"Cannot fit a model: column '{features_col}' has missing values; fill them first"
            )
        training_set = TrainingSet(
            tuple(FeatureScale(col, 0.0, 0.0, 1.0) for col in feature_cols),
            class_counts,
        )
        models = fit_models(
            train_df,
            label_col,
            [(training_set, estimator.settings) for estimator in estimators],
        )
    return [
        estimator._copyValues(
            build_logistic_model(estimator.uid, model.coefficients, model.intercept)
        )
        for estimator, model in zip(estimators, models)
    ]
