"""Stages that modify only the training data of downstream stages.

Per-class capping and undersampling both use the label. Applied before a split, they leak it into the held-out data or
change its class balance, which inflates every metric. In a `Chain` they run only during fitting and are excluded from
the fitted model, so cross-validation can tune them against unmodified validation data.
"""

import math
from abc import abstractmethod
from typing import NoReturn

from pyspark.ml import Estimator
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasSeed
from pyspark.sql import DataFrame

from wearline.errors import TrainingError
from wearline.ml.base import (
    ParamsOnlyStage,
    get_feature_names,
    param,
    assemble_vector,
    expand_vector,
)
from wearline.operators.preprocess import (
    CAP_QUANTILE,
    apply_caps,
    fill_missing,
    fit_caps,
)
from wearline.operators.sampling import SEED, undersample


class Resampler(ParamsOnlyStage, Estimator, HasLabelCol):
    """Base class for `Chain` stages that apply only to training data.

    A plain ``Pipeline`` cannot distinguish training data from other data, so fitting in one raises `TrainingError`.
    """

    @abstractmethod
    def resample(self, df: DataFrame) -> DataFrame:
        """Return the training data for downstream stages, with the same columns as the input."""

    def _fit(self, dataset: DataFrame) -> NoReturn:
        raise TrainingError(
            f"{type(self).__name__} changes training rows only, so it must be a stage of a Chain"
        )


class ClassCapper(Resampler, HasFeaturesCol):
    """Caps each feature in class 0 rows at its exact quantile within that class. Missing values are preserved."""

    quantile = param(
        "quantile",
        "where values are capped; 1 leaves them as they are",
        TypeConverters.toFloat,
    )

    DEFAULTS = {"quantile": CAP_QUANTILE}

    def resample(self, df: DataFrame) -> DataFrame:
        quantile = self.getOrDefault(self.quantile)
        column = self.getFeaturesCol()
        label_col = self.getLabelCol()
        if not 0 < quantile <= 1:
            raise ValueError(f"quantile must be above 0 and at most 1, not {quantile}")
        if quantile == 1:
            return df
        names = get_feature_names(df, column)
        expanded_df, cols = expand_vector(df, column, len(names))
        capped_df = apply_caps(
            expanded_df, fit_caps(expanded_df, cols, label_col, quantile), label_col
        )
        non_null_df = fill_missing(capped_df, dict.fromkeys(cols, math.nan))
        return non_null_df.withColumn(
            column, assemble_vector(dict(zip(cols, names)), column)
        ).drop(*cols)


class Undersampler(Resampler, HasSeed):
    """Keeps all class 1 rows and exactly `ratio` times as many class 0 rows, sampled by key without a shuffle."""

    ratio = param(
        "ratio",
        "rows of class 0 for each of class 1; infinity keeps all",
        TypeConverters.toFloat,
    )
    keyCols = param(
        "keyCols", "the columns that tell rows apart", TypeConverters.toListString
    )

    DEFAULTS = {"ratio": 2.0, "seed": SEED}

    def resample(self, df: DataFrame) -> DataFrame:
        if (ratio := self.getOrDefault(self.ratio)) == math.inf:
            return df
        return undersample(
            df,
            self.getOrDefault(self.keyCols),
            self.getLabelCol(),
            ratio,
            self.getSeed(),
        )
