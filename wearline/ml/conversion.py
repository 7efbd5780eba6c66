"""Conversion of a fitted Spark ML pipeline to a `RiskModel`, including pipelines built outside this library.

After assembling, selecting, imputing, centring and scaling, each element of the classifier's feature vector is a linear
function of one imputed input column. Tracing column lineage through the stages therefore yields one imputation value,
mean and standard deviation per feature, which is all that the scoring, explanation and streaming jobs need. No input
data is read.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import repeat

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml import feature as builtin
from pyspark.ml.classification import LogisticRegressionModel

from wearline.errors import ModelError
from wearline.ml.export import parse_imputations
from wearline.ml.feature import (
    FeatureSelectorModel,
    MedianImputerModel,
    StandardiserModel,
)
from wearline.operators.model import RiskModel
from wearline.operators.preprocess import FeatureScale
from wearline.operators.training import FitSettings

# Maps Spark's elasticNetParam to the penalty name.
_PENALTIES = {0.0: "l2", 1.0: "l1"}


@dataclass(frozen=True)
class _Entry:
    """A vector element: (feature - mean) / std, with missing values imputed as `fill`.

    If a scaler mapped the element to a fixed value, `constant` holds that value instead.
    """

    feature: str
    fill: float | None = None
    mean: float = 0.0
    std: float = 1.0
    constant: float | None = None

    def filled(self, value: float) -> "_Entry":
        return (
            replace(self, fill=self.mean + self.std * float(value))
            if self.fill is None
            else self
        )

    def scaled(
        self, centre: float, scale: float, zero_scale_value: float = 0.0
    ) -> "_Entry":
        if not scale:
            return replace(self, constant=zero_scale_value)
        if self.constant is not None:
            return replace(self, constant=float((self.constant - centre) / scale))
        return replace(
            self, mean=self.mean + self.std * float(centre), std=self.std * float(scale)
        )


class _ColumnLineage(dict[str, list[_Entry]]):
    """Maps each stage output column to its entries. Any other column is treated as a numeric input column."""

    def __missing__(self, name: str) -> list[_Entry]:
        return [_Entry(name)]


def risk_model_of(
    pipeline: PipelineModel, settings: FitSettings | None = None
) -> RiskModel:
    """Convert a logistic regression pipeline to a `RiskModel` with the same probabilities and predictions.

    The classifier may be preceded, in any order and nesting, by this library's stages and Spark's ``Imputer``,
    ``VectorAssembler``, ``VectorSlicer``, standard, robust and min-max scalers, and variance and univariate selectors.
    Every feature must be imputed by some stage, since requests may omit any of them. If given, the training `settings`
    are recorded on the model.
    """
    lineage = _ColumnLineage()
    for stage in _flatten_stages(pipeline):
        if isinstance(stage, LogisticRegressionModel):
            model = _build_risk_model(stage, lineage[stage.getFeaturesCol()])
            return (
                replace(model, penalty=settings.penalty, settings=asdict(settings))
                if settings
                else model
            )
        lineage.update(_get_stage_outputs(stage, lineage))
    raise ModelError("Only a chain with a logistic regression is a RiskModel")


def _flatten_stages(pipeline: PipelineModel) -> Iterator[Transformer]:
    for stage in pipeline.stages:
        yield from (
            _flatten_stages(stage) if isinstance(stage, PipelineModel) else [stage]
        )


def _get_stage_outputs(
    stage: Transformer, lineage: _ColumnLineage
) -> dict[str, list[_Entry]]:
    """Return the entries of each of the stage's output columns."""
    match stage:
        case builtin.SQLTransformer() if imputations := parse_imputations(stage):
            return {
                name: [e.filled(value) for e in lineage[source]]
                for name, (source, value) in imputations.items()
            }
        case builtin.ImputerModel() if math.isnan(stage.getMissingValue()):
            is_single_col = stage.isSet(stage.inputCol)
            surrogates = stage.surrogateDF.first()
            inputs = [stage.getInputCol()] if is_single_col else stage.getInputCols()
            outputs = [stage.getOutputCol()] if is_single_col else stage.getOutputCols()
            return {
                name: [e.filled(surrogates[src]) for e in lineage[src]]
                for name, src in zip(outputs, inputs)
            }
    entries = list(_get_vector_entries(stage, lineage))
    return {stage.getOutputCol(): entries}


def _get_vector_entries(
    stage: Transformer, lineage: _ColumnLineage
) -> Iterable[_Entry]:
    """Return the entries of the stage's output vector."""
    match stage:
        case builtin.VectorAssembler():
            return (entry for name in stage.getInputCols() for entry in lineage[name])
        case builtin.VectorSlicer() if not stage.getNames():
            return _select_entries(lineage[stage.getInputCol()], stage.getIndices())
        case (
            builtin.VarianceThresholdSelectorModel()
            | builtin.UnivariateFeatureSelectorModel()
        ):
            return _select_entries(
                lineage[stage.getFeaturesCol()], sorted(stage.selectedFeatures)
            )
        case builtin.StandardScalerModel():
            centres = stage.mean.toArray() if stage.getWithMean() else repeat(0.0)
            scales = stage.std.toArray() if stage.getWithStd() else repeat(1.0)
            return map(_Entry.scaled, lineage[stage.getInputCol()], centres, scales)
        case builtin.RobustScalerModel():
            centres = (
                stage.median.toArray() if stage.getWithCentering() else repeat(0.0)
            )
            scales = stage.range.toArray() if stage.getWithScaling() else repeat(1.0)
            return map(_Entry.scaled, lineage[stage.getInputCol()], centres, scales)
        case builtin.MinMaxScalerModel():
            out_min = stage.getMin()
            out_max = stage.getMax()
            data_min = stage.originalMin.toArray()
            scales = (stage.originalMax.toArray() - data_min) / (out_max - out_min)
            midpoints = repeat((out_min + out_max) / 2)
            return map(
                _Entry.scaled,
                lineage[stage.getInputCol()],
                data_min - out_min * scales,
                scales,
                midpoints,
            )
        case FeatureSelectorModel():
            return _select_entries(
                lineage[stage.getInputCol()], stage.getOrDefault(stage.kept)
            )
        case MedianImputerModel():
            selected = _select_entries(
                lineage[stage.getInputCol()], stage.getOrDefault(stage.kept)
            )
            return map(_Entry.filled, selected, stage.getOrDefault(stage.medians))
        case StandardiserModel():
            means = stage.getOrDefault(stage.means)
            stds = stage.getOrDefault(stage.deviations)
            return map(
                _Entry.scaled,
                map(_Entry.filled, lineage[stage.getInputCol()], means),
                means,
                stds,
            )
    raise ModelError(f"A RiskModel cannot express what stage {stage.uid} does")


def _select_entries(entries: Sequence[_Entry], indices: Sequence[int]) -> list[_Entry]:
    if max(indices, default=-1) >= len(entries):
        raise ModelError("The pipeline must assemble its vectors from numeric columns")
    return [entries[idx] for idx in indices]


def _build_risk_model(
    classifier: LogisticRegressionModel, entries: Sequence[_Entry]
) -> RiskModel:
    """Build a `RiskModel` from the classifier, folding constant entries into the intercept."""
    if classifier.coefficientMatrix.numRows != 1:
        raise ModelError("Only a binomial logistic regression is a RiskModel")
    if len(entries) != classifier.numFeatures:
        raise ModelError("The pipeline must assemble its vectors from numeric columns")
    terms = list(zip(entries, classifier.coefficients.toArray().tolist()))
    variable_terms = [(entry, coef) for entry, coef in terms if entry.constant is None]
    if unimputed := [
        entry.feature for entry, _ in variable_terms if entry.fill is None
    ]:
        raise ModelError(f"No stage fills the missing values of {', '.join(unimputed)}")
    if not variable_terms or len({entry.feature for entry, _ in variable_terms}) < len(
        variable_terms
    ):
        raise ModelError("A RiskModel has at least one feature, and none of them twice")
    return RiskModel(
        scales=tuple(
            FeatureScale(entry.feature, entry.fill, entry.mean, entry.std)
            for entry, _ in variable_terms
        ),
        coefficients=tuple(coef for _, coef in variable_terms),
        intercept=classifier.intercept
        + sum(coef * (entry.constant or 0.0) for entry, coef in terms),
        penalty=_PENALTIES.get(classifier.getElasticNetParam(), "elastic-net"),
        # Spark's threshold is exclusive (>), while a RiskModel's is inclusive (>=).
        threshold=math.nextafter(classifier.getThreshold(), math.inf),
    )
