"""Exact ranking metrics as evaluators."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cache
from typing import get_args

from pyspark.ml import PipelineModel, PredictionModel, Transformer
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasProbabilityCol
from pyspark.sql import DataFrame

from wearline.errors import TrainingError
from wearline.functions.sql import array, quoted
from wearline.ml.base import ParamsOnlyStage, param, positive_class_score
from wearline.operators.columns import union_all
from wearline.operators.ranking import Ranking, RankingMetrics
from wearline.operators.tuning import Metric
from wearline.sources.storage import staged

METRICS = get_args(Metric)


class RankingEvaluator(ParamsOnlyStage, Evaluator, HasProbabilityCol, HasLabelCol):
    """The Kolmogorov-Smirnov statistic, the area under the ROC curve or the average precision, with no binning.

    The scores are a number or a classifier's vector of two. Rows that lack a class altogether are refused.
    """

    metricName = param("metricName", f"one of {METRICS}", TypeConverters.toString)

    DEFAULTS = {"metricName": "ks"}

    def pick(self, metrics: RankingMetrics) -> float:
        """This evaluator's metric."""
        if (name := self.getOrDefault(self.metricName)) not in METRICS:
            raise ValueError(f"metricName must be one of {METRICS}")
        if not (metrics.n_pos and metrics.n_neg):
            raise TrainingError(
                f"Cannot rank scores: class {int(metrics.n_neg > 0)} has no rows"
            )
        return getattr(metrics, name)

    def _evaluate(self, dataset: DataFrame) -> float:
        return evaluate_all({"own": self}, [PipelineModel([])], dataset)["own"][0]


def evaluate_all(
    scorers: Mapping[str, Evaluator], models: Sequence[Transformer], rows: DataFrame
) -> dict[str, list[float]]:
    """Each scorer's value for each model on the rows. All ranking metrics of all models share one ranking."""

    @cache
    def ranked(score: str, label: str) -> list[RankingMetrics]:
        with staged(score_models(models, rows, score, label)) as scores:
            return Ranking(
                scores,
                "label",
                ["score"],
                [f"number = {n}" for n in range(len(models))],
            ).metrics()

    def values(scorer: Evaluator) -> list[float]:
        if isinstance(scorer, RankingEvaluator):
            return list(
                map(
                    scorer.pick,
                    ranked(scorer.getProbabilityCol(), scorer.getLabelCol()),
                )
            )
        return [scorer.evaluate(model.transform(rows)) for model in models]

    return {name: values(scorer) for name, scorer in scorers.items()}


def score_models(
    models: Sequence[Transformer], rows: DataFrame, score: str, label: str
) -> DataFrame:
    """A model's ``number``, its ``score`` and the ``label``, for every model and row.

    Classifiers behind the same fitted stages, as a `Chain` makes them, share one scan and one run of those stages.
    """
    families: dict[tuple[Transformer, ...], dict[int, PipelineModel]] = defaultdict(
        dict
    )
    for number, model in enumerate(models):
        stages = model.stages if isinstance(model, PipelineModel) else [model]
        n_shared = len(stages) - any(
            isinstance(last, PredictionModel) for last in stages[-1:]
        )
        families[tuple(stages[:n_shared])][number] = PipelineModel(stages[n_shared:])

    def side_by_side(
        prepared: DataFrame, endings: Mapping[int, PipelineModel]
    ) -> DataFrame:
        for number, ending in endings.items():
            scored = ending.transform(prepared)
            own = positive_class_score(scored, score).alias(f"_score_{number}")
            prepared = scored.select(*map(quoted, prepared.columns), own)
        numbered = array(
            f"struct({number} AS number, _score_{number} AS score)"
            for number in endings
        )
        return prepared.selectExpr(f"inline({numbered})", f"{quoted(label)} AS label")

    return union_all(
        side_by_side(PipelineModel([*shared]).transform(rows), own)
        for shared, own in families.items()
    )
