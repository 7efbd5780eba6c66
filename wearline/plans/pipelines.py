"""Jobs that tune, export and import models as Spark ML pipelines."""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from wearline import ml
from wearline.errors import ModelError, TrainingError
from wearline.functions.sql import literal, quoted
from wearline.ml.base import positive_class_score
from wearline.ml.evaluation import METRICS
from wearline.ml.tuning import SELECTED_FEATURES
from wearline.operators.columns import find_columns, union_all, with_columns
from wearline.operators.holdout import with_training_threshold
from wearline.operators.model import RiskModel, predict
from wearline.operators.preprocess import CAP_QUANTILE
from wearline.operators.sampling import (
    FOLD,
    IS_TEST,
    IS_TRAIN,
    SEED,
    SPLIT,
    class_sizes,
    assign_folds,
    split_and_count,
)
from wearline.operators.selection import SelectionRules
from wearline.operators.training import FitSettings
from wearline.operators.tuning import C_GRID
from wearline.plans.selection import publish_selection
from wearline.schema import LABEL_COL, RECORD_ID_COL, SENSOR_FEATURES
from wearline.session import run_concurrently, numeric_scan_settings
from wearline.sources.models import load_models, save_model
from wearline.sources.reports import write_csv
from wearline.sources.storage import (
    sanitise_folder_name,
    resolve_output_folder,
    staged,
    write_table,
)
from wearline.sources.tables import read_labelled_records, read_records

__all__ = [
    "tune_export_reload",
    "tune_resampling",
    "export_saved_models",
    "import_pipeline",
]


def tune_export_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    metrics: Sequence[str] = METRICS,
    refit_by: str = "ks",
    grid: Sequence[float] = C_GRID,
    n_folds: int = 3,
    test_size: float = 0.2,
    seed: int = SEED,
    rules: SelectionRules = SelectionRules(),
    settings: FitSettings = FitSettings(),
) -> DataFrame:
    """Tune a feature selection, imputation, scaling and classifier pipeline, then export, reload and score with it.

    Every stage is fitted on training data only, to avoid leakage. `refit_by` names the metric in `metrics` that
    selects the best C, with ties going to the smallest; use `wearline.ml.cross_validate` for custom scorers. The
    refitted pipeline is saved as the next version in ``chain``. Also writes ``cross_validation.csv``, the feature
    selection reports, and the model in the `model_dir` layout. Returns each labelled record with its probability
    from both the fitted and the reloaded pipeline.
    """
    records = read_labelled_records(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    candidate_cols = find_columns(records, of_type=DoubleType, exclude=[LABEL_COL])
    split_df, class_counts = split_and_count(
        records.select(RECORD_ID_COL, LABEL_COL, *candidate_cols),
        [RECORD_ID_COL],
        LABEL_COL,
        test_size,
        seed,
    )
    if min(class_counts) < n_folds:
        raise TrainingError(
            f"Cannot cross-validate: each class needs at least {n_folds} training rows"
        )
    folds_df = assign_folds(
        split_df.where(IS_TRAIN), [RECORD_ID_COL], LABEL_COL, n_folds, seed
    )

    pipeline, grid = ml.risk_chain(candidate_cols, LABEL_COL, rules, settings), sorted(
        set(grid)
    )
    param_maps = [{pipeline.getStages()[-1].c: c} for c in grid]
    evaluators = {
        name: ml.RankingEvaluator(metricName=name, labelCol=LABEL_COL)
        for name in metrics
    }
    with staged(folds_df) as train_df:
        cv_result = ml.cross_validate(
            pipeline, train_df, param_maps, evaluators, refit_by, n_folds
        )
        serving_model = ml.risk_model_of(
            cv_result.model, replace(settings, c=grid[cv_result.best])
        )
        run_concurrently(
            spark,
            lambda: ml.save_pipeline(spark, cv_result.model, f"{output_path}/chain"),
            lambda: write_csv(
                cv_result.report(spark), f"{output_path}/cross_validation.csv"
            ),
            lambda: publish_selection(
                spark, cv_result.model.stages[1].verdicts, output_path
            ),
            lambda: save_model(
                spark,
                with_training_threshold(serving_model, train_df, LABEL_COL),
                output_path,
            ),
        )

    scored_df = _with_probability(
        union_all([folds_df, split_df.where(IS_TEST)]), cv_result.model, "proba_fitted"
    )
    return _with_probability(
        scored_df, ml.load_pipeline(spark, f"{output_path}/chain"), "proba_loaded"
    ).selectExpr(
        *[RECORD_ID_COL, LABEL_COL, SPLIT, FOLD],
        f"{literal(float(grid[cv_result.best]))} AS best_c",
        f"{literal(cv_result.means(refit_by)[cv_result.best])} AS cv_{refit_by}",
        f"{literal(','.join(serving_model.features))} AS selected",
        *["proba_fitted", "proba_loaded"],
    )


def tune_resampling(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cap_quantiles: Sequence[float] = (1.0, CAP_QUANTILE),
    ratios: Sequence[float] = (math.inf, 2.0),
    grid: Sequence[float] = C_GRID,
    refit_by: str = "ks",
    n_folds: int = 3,
    seed: int = SEED,
    rules: SelectionRules = SelectionRules(),
    settings: FitSettings = FitSettings(),
) -> DataFrame:
    """Evaluate whether capping or undersampling the negative class improves scores on unmodified validation folds.

    Cross-validates every combination of ``quantile``, ``ratio`` and ``c`` and returns one row for each. A quantile
    of 1 disables capping and an infinite ratio disables undersampling. The best combination (the first, on ties) is
    refitted on all labelled records and saved both as the next version in ``chain`` and in the `model_dir` layout.
    Also writes ``cross_validation.csv``.
    """
    records = read_labelled_records(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    if min(class_sizes(records, LABEL_COL)) < n_folds:
        raise TrainingError(
            f"Cannot cross-validate: each class needs at least {n_folds} training rows"
        )
    capper = ml.ClassCapper(featuresCol=SELECTED_FEATURES, labelCol=LABEL_COL)
    sampler = ml.Undersampler(keyCols=[RECORD_ID_COL], labelCol=LABEL_COL, seed=seed)
    pipeline = ml.risk_chain(
        SENSOR_FEATURES, LABEL_COL, rules, settings, [capper, sampler]
    )
    c_param = pipeline.getStages()[-1].c
    grid_builder = (
        ParamGridBuilder()
        .addGrid(capper.quantile, cap_quantiles)
        .addGrid(sampler.ratio, ratios)
    )
    param_maps = grid_builder.addGrid(c_param, grid).build()
    evaluators = {
        name: ml.RankingEvaluator(metricName=name, labelCol=LABEL_COL)
        for name in METRICS
    }

    folds_df = assign_folds(
        records.select(RECORD_ID_COL, LABEL_COL, *SENSOR_FEATURES),
        [RECORD_ID_COL],
        LABEL_COL,
        n_folds,
        seed,
    )
    with numeric_scan_settings(spark), staged(folds_df) as train_df:
        cv_result = ml.cross_validate(
            pipeline, train_df, param_maps, evaluators, refit_by, n_folds
        )
        serving_model = ml.risk_model_of(
            cv_result.model, replace(settings, c=param_maps[cv_result.best][c_param])
        )
        report_df = with_columns(
            cv_result.report(spark),
            {name: f"double({name})" for name in ("quantile", "ratio", "c")},
        )
        run_concurrently(
            spark,
            lambda: ml.save_pipeline(spark, cv_result.model, f"{output_path}/chain"),
            lambda: write_csv(report_df, f"{output_path}/cross_validation.csv"),
            lambda: save_model(
                spark,
                with_training_threshold(serving_model, train_df, LABEL_COL),
                output_path,
            ),
        )
    return report_df


def export_saved_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Export every saved model as a pipeline of built-in Spark stages, then reload it and score the records.

    Each model is saved as the next version in ``pipelines/<model_name>`` and can be loaded without this library.
    `model_dir` may be the output folder of any training job.
    """
    records = read_records(spark, data_dir, required=())
    output_path = resolve_output_folder(spark, output_dir)

    def export_and_score(model: RiskModel) -> DataFrame:
        pipeline_path = f"{output_path}/pipelines/{sanitise_folder_name(model.name)}"
        ml.save_pipeline(spark, ml.portable_pipeline(model), pipeline_path)
        scored_df = ml.load_pipeline(spark, pipeline_path).transform(
            _select_model_features(records, model)
        )
        output_cols = [
            F.lit(model.name),
            positive_class_score(scored_df),
            F.col("prediction").cast("int"),
        ]
        return scored_df.select(RECORD_ID_COL, *output_cols).toDF(
            RECORD_ID_COL, "model_name", "proba", "pred"
        )

    models = load_models(spark, model_dir or data_dir)
    return union_all(
        run_concurrently(spark, *(partial(export_and_score, model) for model in models))
    )


def import_pipeline(
    spark: SparkSession,
    data_dir: str,
    pipeline_dir: str,
    output_dir: str | None = None,
    *,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Import a logistic regression pipeline saved by any Spark application, after checking score parity.

    Scores every record with both the pipeline and the converted model, and writes the results to ``scores``. The
    model is saved in the `model_dir` layout only if each record's two probabilities agree within `tolerance`.
    """
    pipeline = ml.read_pipeline(spark, str(pipeline_dir))
    output_path = resolve_output_folder(spark, output_dir)
    model = ml.risk_model_of(pipeline)
    records = _select_model_features(read_records(spark, data_dir, required=()), model)
    comparison_df = predict(
        _with_probability(records, pipeline, "proba_pipeline"), model
    )
    scores_df = write_table(
        comparison_df.select(RECORD_ID_COL, "proba_pipeline", "proba", "pred"),
        f"{output_path}/scores",
    )
    if n_mismatches := scores_df.where(
        f"(abs(proba - proba_pipeline) <= {literal(tolerance)}) IS NOT TRUE"
    ).count():
        raise ModelError(
            f"The imported model differs from the pipeline on {n_mismatches} records; see {output_path}/scores"
        )
    save_model(spark, model, output_path)
    return scores_df


def _select_model_features(records: DataFrame, model: RiskModel) -> DataFrame:
    """Select the record ID and the model's features, using null for missing columns and non-finite values."""
    return records.selectExpr(
        RECORD_ID_COL,
        *(f"{scale.raw(records)} AS {quoted(scale.feature)}" for scale in model.scales),
    )


def _with_probability(df: DataFrame, model: PipelineModel, name: str) -> DataFrame:
    scored_df = model.transform(df)
    return scored_df.select(
        *map(quoted, df.columns), positive_class_score(scored_df).alias(name)
    )
