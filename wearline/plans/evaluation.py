"""Jobs that evaluate the saved models on the labelled records.

Models are loaded from `model_dir`, which defaults to the data directory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wearline.operators import evaluation
from wearline.operators.columns import create_small_df
from wearline.operators.holdout import measure_splits
from wearline.operators.model import SERVED_MODEL, predict, score_with_models
from wearline.operators.ranking import SCORE_TOLERANCE, Ranking
from wearline.operators.sampling import filter_labelled, split_chronologically
from wearline.plans.scoring import read_records_and_models
from wearline.schema import LABEL_COL
from wearline.sources.reports import write_json
from wearline.sources.storage import resolve_output_folder

__all__ = [
    "roc_auc",
    "ks_statistic",
    "average_precision",
    "ranking_metrics_approx",
    "roc_curve",
    "ks_curve",
    "ks_best_threshold",
    "confusion_metrics",
    "classification_report",
    "metrics_report",
]


def roc_auc(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute the exact area under the ROC curve for each saved model."""
    return _compute_ranking_metrics(spark, data_dir, model_dir).select(
        "model_name", "n_pos", "n_neg", "auc"
    )


def ks_statistic(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Measure each saved model's class separation with the exact Kolmogorov-Smirnov statistic."""
    return _compute_ranking_metrics(spark, data_dir, model_dir).select(
        "model_name", "n_pos", "n_neg", "ks"
    )


def average_precision(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute each saved model's average precision, a ranking metric suited to rare failures."""
    return _compute_ranking_metrics(spark, data_dir, model_dir).select(
        "model_name", "n_pos", "ap"
    )


def ranking_metrics_approx(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Estimate each saved model's AUC, KS and best threshold to within 0.002, without ranking the scores."""
    model_names, ranking = _build_ranking(spark, data_dir, model_dir)
    rows = [
        (name, *estimate) for name, estimate in zip(model_names, ranking.estimates())
    ]
    schema = "model_name string, n_pos bigint, n_neg bigint, auc double, ks double, threshold double"
    return create_small_df(spark, rows, schema)


def roc_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    model_name: str = SERVED_MODEL,
) -> DataFrame:
    """Return every point on a saved model's ROC curve."""
    _, ranking = _build_ranking(spark, data_dir, model_dir, model_name)
    return ranking.roc_points()


def ks_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    model_name: str = SERVED_MODEL,
) -> DataFrame:
    """Return a saved model's cumulative score distributions for the positive and negative classes."""
    _, ranking = _build_ranking(spark, data_dir, model_dir, model_name)
    return ranking.ks_points()


def ks_best_threshold(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    n_bins: Sequence[int] = (200, 400),
) -> DataFrame:
    """Select each saved model's decision threshold as the score quantile that maximises the KS statistic."""
    model_names, ranking = _build_ranking(spark, data_dir, model_dir)
    rows = [
        (name, bin_count, cutoff.threshold, cutoff.ks, cutoff.tpr, cutoff.fpr)
        for name, cutoffs in zip(
            model_names, ranking.best_cuts(n_bins, SCORE_TOLERANCE)
        )
        for bin_count, cutoff in cutoffs.items()
    ]
    schema = "model_name string, n_bins int, threshold double, ks double, tpr double, fpr double"
    return create_small_df(spark, rows, schema)


def confusion_metrics(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute each saved model's confusion matrix, precision, recall and F1 at its serving threshold."""
    records, models = read_records_and_models(spark, data_dir, model_dir)
    scored_df = score_with_models(
        filter_labelled(records, LABEL_COL), models, [LABEL_COL]
    )
    model_names_df = create_small_df(
        spark, [(model.name,) for model in models], "model_name string"
    )
    padded_df = scored_df.unionByName(model_names_df, allowMissingColumns=True)
    return evaluation.with_class_metrics(
        evaluation.confusion_counts(padded_df, ["model_name"], LABEL_COL)
    )


def classification_report(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    model_name: str = SERVED_MODEL,
) -> DataFrame:
    """Report a saved model's per-class precision, recall, F1 and support, plus accuracy and macro/weighted averages."""
    records, (model,) = read_records_and_models(spark, data_dir, model_dir, model_name)
    return evaluation.per_class_report(
        evaluation.confusion_counts(predict(records, model), [], LABEL_COL)
    )


def metrics_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    model_name: str = SERVED_MODEL,
) -> DataFrame:
    """Evaluate a saved model on a chronological train/test split and write the training job's ``metrics.json``."""
    records, (model,) = read_records_and_models(spark, data_dir, model_dir, model_name)
    splits = split_chronologically(filter_labelled(records, LABEL_COL))
    metrics = measure_splits(splits, model, LABEL_COL, tolerance=SCORE_TOLERANCE)
    write_json(
        spark,
        metrics.document(),
        f"{resolve_output_folder(spark, output_dir)}/metrics.json",
    )
    return metrics.table(spark)


def _build_ranking(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    model_name: str | None = None,
) -> tuple[list[str], Ranking]:
    records, models = read_records_and_models(spark, data_dir, model_dir, model_name)
    return [model.name for model in models], Ranking(
        records, LABEL_COL, [model.probability(records) for model in models]
    )


def _compute_ranking_metrics(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    model_names, ranking = _build_ranking(spark, data_dir, model_dir)
    rows = [(name, *metrics) for name, metrics in zip(model_names, ranking.metrics())]
    return create_small_df(
        spark,
        rows,
        "model_name string, n_pos bigint, n_neg bigint, auc double, ks double, ap double",
    )
