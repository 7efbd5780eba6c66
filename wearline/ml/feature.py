"""Stages that select, impute and standardise the features in a vector column.

NaN and infinite values are treated as missing; ``VectorAssembler(handleInvalid="keep")`` converts nulls to NaN.
Feature names are preserved across stages.
"""

from abc import abstractmethod
from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.sql import DataFrame

from wearline.errors import TrainingError
from wearline.ml.base import (
    ParamsOnlyStage,
    get_feature_names,
    param,
    assemble_vector,
    expand_vector,
)
from wearline.operators.distribution import column_quantiles
from wearline.operators.preprocess import (
    FeatureScale,
    fill_missing,
    fit_moments,
    standardise,
)
from wearline.operators.selection import (
    SelectionRules,
    SelectionResult,
    assess_features,
)


class _VectorModel(ParamsOnlyStage, Model, HasInputCol, HasOutputCol):
    inputNames = param(
        "inputNames", "the names of the input's entries", TypeConverters.toListString
    )
    kept = param(
        "kept",
        "the places of the input's entries that the output has",
        TypeConverters.toListInt,
    )

    @property
    def features(self) -> list[str]:
        """The feature names of the output vector."""
        return [
            self.getOrDefault(self.inputNames)[idx]
            for idx in self.getOrDefault(self.kept)
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df, cols = expand_vector(
            dataset, self.getInputCol(), len(self.getOrDefault(self.inputNames))
        )
        selected_cols = [cols[idx] for idx in self.getOrDefault(self.kept)]
        vector = assemble_vector(
            dict(zip(selected_cols, self.features)), self.getOutputCol()
        )
        return (
            self._change(df, selected_cols)
            .withColumn(self.getOutputCol(), vector)
            .drop(*cols)
        )

    def _change(self, df: DataFrame, cols: Sequence[str]) -> DataFrame:
        return df


class _VectorEstimator(ParamsOnlyStage, Estimator, HasInputCol, HasOutputCol):
    def _fit(self, dataset: DataFrame) -> _VectorModel:
        names = get_feature_names(dataset, self.getInputCol())
        model = self._learn(
            *expand_vector(dataset, self.getInputCol(), len(names)), names
        )
        return self._copyValues(model.setParams(inputNames=names)._resetUid(self.uid))

    @abstractmethod
    def _learn(
        self, df: DataFrame, cols: Sequence[str], names: Sequence[str]
    ) -> _VectorModel:
        """Fit the model on `cols`, the scalar columns expanded from the input vector."""


class FeatureSelectorModel(_VectorModel):
    """Keeps the selected features in their original order."""

    reasons = param(
        "reasons", "the verdict on each of the input's entries", TypeConverters.toList
    )

    @property
    def verdicts(self) -> list[SelectionResult]:
        """The selection result for each candidate feature, including the reason."""
        return [SelectionResult(**result) for result in self.getOrDefault(self.reasons)]


class FeatureSelector(_VectorEstimator):
    """Selects features by screening, stepwise variance inflation factor (VIF) elimination and a low-variance filter.

    Raises `TrainingError` if no feature is selected.
    """

    maxMissingShare = param(
        "maxMissingShare",
        "the share of values that may be missing",
        TypeConverters.toFloat,
    )
    maxVif = param(
        "maxVif",
        "the largest variance inflation factor that may remain",
        TypeConverters.toFloat,
    )
    minDistinctShare = param(
        "minDistinctShare",
        "distinct values must exceed this share",
        TypeConverters.toFloat,
    )
    minStd = param(
        "minStd",
        "the sample standard deviation must exceed this",
        TypeConverters.toFloat,
    )

    DEFAULTS = {
        "maxMissingShare": SelectionRules.max_missing_share,
        "maxVif": SelectionRules.max_vif,
        "minDistinctShare": SelectionRules.min_distinct_share,
        "minStd": SelectionRules.min_std,
    }

    def _learn(
        self, df: DataFrame, cols: Sequence[str], names: Sequence[str]
    ) -> FeatureSelectorModel:
        rules = SelectionRules(*map(self.getOrDefault, self.DEFAULTS))
        results = [
            replace(result, feature=names[result.idx])
            for result in assess_features(df, cols, rules)
        ]
        if not (
            selected_indices := [
                result.idx for result in results if result.status == "selected"
            ]
        ):
            status_counts = Counter(result.status for result in results)
            raise TrainingError(
                f"Cannot fit a model: no feature is selected ({dict(status_counts)})"
            )
        return FeatureSelectorModel(
            kept=selected_indices, reasons=list(map(asdict, results))
        )


class MedianImputerModel(_VectorModel):
    """Replaces missing values with the feature's median."""

    medians = param(
        "medians",
        "the median of each of the output's entries",
        TypeConverters.toListFloat,
    )

    def _change(self, df: DataFrame, cols: Sequence[str]) -> DataFrame:
        return fill_missing(df, dict(zip(cols, self.getOrDefault(self.medians))))


class MedianImputer(_VectorEstimator):
    """Computes exact medians, whereas Spark's ``Imputer`` approximates them. Entirely missing features are dropped."""

    def _learn(
        self, df: DataFrame, cols: Sequence[str], names: Sequence[str]
    ) -> MedianImputerModel:
        if not (medians := column_quantiles(df, cols, 0.5)):
            raise TrainingError("Cannot fit a model: no feature has a value")
        return MedianImputerModel(
            kept=list(map(cols.index, medians)), medians=list(medians.values())
        )


class StandardiserModel(_VectorModel):
    """Converts each feature to a z-score using its fitted mean and standard deviation."""

    means = param("means", "the mean of each entry", TypeConverters.toListFloat)
    deviations = param(
        "deviations",
        "the population deviation of each entry, or 1",
        TypeConverters.toListFloat,
    )

    def _change(self, df: DataFrame, cols: Sequence[str]) -> DataFrame:
        means = self.getOrDefault(self.means)
        stds = self.getOrDefault(self.deviations)
        return standardise(df, tuple(map(FeatureScale, cols, means, means, stds)))


class Standardiser(_VectorEstimator):
    """Computes means and population standard deviations, whereas Spark's ``StandardScaler`` uses sample ones.

    Constant features get a standard deviation of 1, and any remaining missing values are imputed with the mean.
    """

    def _learn(
        self, df: DataFrame, cols: Sequence[str], names: Sequence[str]
    ) -> StandardiserModel:
        scales = fit_moments(df, cols)
        means = [scale.scaler_mean for scale in scales]
        stds = [scale.scaler_std for scale in scales]
        return StandardiserModel(
            kept=list(range(len(cols))), means=means, deviations=stds
        )
