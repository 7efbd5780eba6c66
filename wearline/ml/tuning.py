"""Hyperparameter tuning for whole pipelines, with any number of scorers."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from statistics import fmean, pstdev

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.pipeline import PipelineReader
from pyspark.ml.util import MetaAlgorithmReadWrite
from pyspark.sql import DataFrame, SparkSession

from wearline.functions.sql import quoted
from wearline.ml.classification import ParamMap, RiskClassifier
from wearline.ml.evaluation import evaluate_all
from wearline.ml.feature import FeatureSelector, MedianImputer, Standardiser
from wearline.ml.resampling import Resampler
from wearline.operators.columns import create_small_df, deduplicate_names
from wearline.operators.sampling import FOLD
from wearline.operators.selection import SelectionRules
from wearline.operators.training import FitSettings
from wearline.session import run_concurrently

SELECTED_FEATURES = "selected_features"


class Chain(Pipeline):
    """A ``Pipeline`` that fits each stage once for all param maps that match up to and including that stage.

    A search over the last stage's params therefore runs selection, imputation and scaling once per fold instead of
    once per candidate, and passes all candidates to that stage's ``fitMultiple``. The models are the same as those of
    a ``Pipeline``. A chain may also contain `Resampler` stages, which modify the training data and are excluded from
    the fitted model.
    """

    @classmethod
    def read(cls) -> PipelineReader:
        """Return a reader that loads the pipeline as a `Chain`, including from within a saved ``CrossValidator``."""
        return _ChainReader(cls)

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[ParamMap]
    ) -> Iterator[tuple[int, PipelineModel]]:
        """Fit a model for each param map."""
        if any(self.stages in params for params in paramMaps):
            return super().fitMultiple(dataset, paramMaps)
        fitted = _fit_stages(self.getStages(), dataset, dict(enumerate(paramMaps)))
        return iter([(idx, PipelineModel(stages)) for idx, stages in fitted])

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        return next(self.fitMultiple(dataset, [{}]))[1]


class _ChainReader(PipelineReader):
    def load(self, path: str) -> Chain:
        pipeline = super().load(path)
        return Chain(stages=pipeline.getStages())._resetUid(pipeline.uid)


@dataclass(frozen=True)
class Tuning:
    """Validation scores by scorer, candidate and fold, with the `best` candidate's index and its refitted model."""

    candidates: Sequence[ParamMap]
    scores: Mapping[str, Sequence[Sequence[float]]]
    best: int
    model: Model

    def means(self, scorer: str) -> list[float]:
        """Return each candidate's mean score across folds for the given scorer."""
        return list(map(fmean, self.scores[scorer]))

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per candidate: params as strings, each scorer's mean and population std, and ``is_best``."""
        params = list(
            dict.fromkeys(param for candidate in self.candidates for param in candidate)
        )
        schema = [
            f"{quoted(name)} string"
            for name in deduplicate_names(param.name for param in params)
        ]
        schema += [
            f"{quoted(f'{stat}_{name}')} double"
            for name in self.scores
            for stat in ("mean", "std")
        ]
        rows = [
            (
                *(
                    str(candidate[param]) if param in candidate else None
                    for param in params
                ),
                *(
                    stat_fn(values[idx])
                    for values in self.scores.values()
                    for stat_fn in (fmean, pstdev)
                ),
                idx == self.best,
            )
            for idx, candidate in enumerate(self.candidates)
        ]
        return create_small_df(spark, rows, ", ".join([*schema, "is_best boolean"]))


def risk_chain(
    feature_cols: Sequence[str],
    label_col: str,
    rules: SelectionRules = SelectionRules(),
    settings: FitSettings = FitSettings(),
    resamplers: Sequence[Resampler] = (),
) -> Chain:
    """The stages that lead from numeric columns to a failure ``probability``: assemble, select, fill, scale, fit.

    The `resamplers` come after the selection, whose vector is the column SELECTED_FEATURES.
    """
    selector_params = dict(zip(FeatureSelector.DEFAULTS, astuple(rules), strict=True))
    classifier_params = dict(
        zip(RiskClassifier.DEFAULTS, astuple(settings), strict=True)
    )
    stages = [
        VectorAssembler(
            inputCols=list(feature_cols),
            outputCol="candidate_features",
            handleInvalid="keep",
        ),
        FeatureSelector(
            inputCol="candidate_features",
            outputCol=SELECTED_FEATURES,
            **selector_params,
        ),
        *resamplers,
        MedianImputer(inputCol=SELECTED_FEATURES, outputCol="filled_features"),
        Standardiser(inputCol="filled_features", outputCol="features"),
        RiskClassifier(labelCol=label_col, **classifier_params),
    ]
    return Chain(stages=stages)


def cross_validate(
    estimator: Estimator,
    df: DataFrame,
    candidates: Sequence[ParamMap],
    scorers: Mapping[str, Evaluator],
    refit_by: str,
    n_folds: int = 3,
    fold_col: str = FOLD,
) -> Tuning:
    """Run k-fold cross-validation on every candidate, then refit the best one by the `refit_by` scorer on all rows.

    With a single scorer, this is equivalent to Spark's ``CrossValidator(foldCol=fold_col)``. Ties go to the first
    candidate. Folds are numbered from 0 and evaluated concurrently.
    """
    if refit_by not in scorers:
        raise ValueError(f"refit_by must name one of the scorers {list(scorers)}")

    def evaluate_fold(fold: int) -> dict[str, list[float]]:
        models = estimator.fit(
            df.where(f"{quoted(fold_col)} != {fold}"), list(candidates)
        )
        return evaluate_all(scorers, models, df.where(f"{quoted(fold_col)} = {fold}"))

    fold_results = run_concurrently(
        df.sparkSession, *(partial(evaluate_fold, fold) for fold in range(n_folds))
    )
    scores = {
        name: list(zip(*(result[name] for result in fold_results))) for name in scorers
    }
    means = list(map(fmean, scores[refit_by]))
    best_idx = means.index(
        max(means) if scorers[refit_by].isLargerBetter() else min(means)
    )
    return Tuning(
        candidates, scores, best_idx, estimator.fit(df, dict(candidates[best_idx]))
    )


def _fit_stages(
    stages: Sequence[Estimator | Transformer],
    df: DataFrame,
    candidates: Mapping[int, ParamMap],
) -> Iterator[tuple[int, list[Transformer]]]:
    """Yield each candidate's index and fitted stages. Candidates share fitted stages until their params differ."""
    if not stages:
        yield from ((idx, []) for idx in candidates)
        return
    stage, *downstream = stages
    stage_uids = {
        nested.uid for nested in MetaAlgorithmReadWrite.getAllNestedStages(stage)
    }
    stage_params = {
        i: {p: v for p, v in params.items() if p.parent in stage_uids}
        for i, params in candidates.items()
    }
    param_maps = list(stage_params.values())
    variants = [
        params for i, params in enumerate(param_maps) if params not in param_maps[:i]
    ]
    for variant, (models, output_df) in zip(
        variants, _fit_stage(stage, df, variants, is_last=not downstream)
    ):
        matching_candidates = {
            idx: params
            for idx, params in candidates.items()
            if stage_params[idx] == variant
        }
        for idx, downstream_models in _fit_stages(
            downstream, output_df, matching_candidates
        ):
            yield idx, [*models, *downstream_models]


def _fit_stage(
    stage: Estimator | Transformer,
    df: DataFrame,
    variants: list[ParamMap],
    is_last: bool,
) -> Iterator[tuple[list[Transformer], DataFrame]]:
    """For each param map, yield the transformers to add to the fitted model and the next stage's training data."""
    if isinstance(stage, Resampler):
        return (([], stage.copy(variant).resample(df)) for variant in variants)
    models = (
        stage.fit(df, variants)
        if isinstance(stage, Estimator)
        else map(stage.copy, variants)
    )
    return (([model], df if is_last else model.transform(df)) for model in models)
