"""Jobs that apply a saved model to fleet telemetry.

Models are loaded from `model_dir`, which defaults to `data_dir`. The error and maintenance logs are read only
if the model uses features other than sensor statistics.
"""

from pyspark.sql import DataFrame, SparkSession

from wearline.operators import evaluation
from wearline.operators.alerts import find_flagged_runs, merge_runs
from wearline.operators.calibration import (
    calibrate,
    evaluate_calibration,
    fit_calibration,
)
from wearline.operators.columns import aggregate
from wearline.operators.explain import with_top_feature
from wearline.operators.features import (
    FeatureSpec,
    build_latest_features,
    build_sensor_features,
    history_features,
    get_latest_times,
    plan_series_layout,
)
from wearline.operators.joins import join_by_machine
from wearline.operators.lead_times import compute_lead_times
from wearline.operators.model import SERVED_MODEL, RiskModel, predict
from wearline.operators.quality import filter_valid_readings
from wearline.operators.ranking import auc_by_group
from wearline.operators.sampling import IS_TEST, IS_TRAIN, split_chronologically
from wearline.operators.scan import SeriesLayout, sum_preceding
from wearline.operators.timeline import average_readings, build_flagged_points
from wearline.plans.features import build_fleet_features
from wearline.schema import KEY_COLS, LABEL_COL, MACHINE_COL, TIME_COL
from wearline.session import small_partition_settings
from wearline.sources.models import load_model, save_calibration
from wearline.sources.reports import write_json
from wearline.sources.storage import (
    materialise,
    resolve_output_folder,
    staged,
    write_table,
)
from wearline.sources.tables import read_history, read_table, read_tables

__all__ = [
    "fleet_risk_backfill",
    "fleet_latest_risk",
    "fleet_backtest",
    "calibrate_fleet_risk",
    "fleet_alert_episodes",
    "failure_lead_times",
]


def fleet_risk_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    model_name: str = SERVED_MODEL,
) -> DataFrame:
    """Score the fleet's full history from raw readings and write one row per machine and timestamp to ``risk``."""
    model = load_model(spark, model_dir or data_dir, model_name)
    if history_features(model.features):
        features = build_fleet_features(
            read_history(spark, data_dir), FeatureSpec(with_label=False)
        )
    else:
        telemetry = read_table(spark, data_dir, "telemetry")
        layout = plan_series_layout(telemetry)
        features = build_sensor_features(
            average_readings(telemetry, layout=layout), layout=layout
        )
    risk_df = predict(features, model).selectExpr(*KEY_COLS, "proba", "pred")
    return write_table(risk_df, f"{resolve_output_folder(spark, output_dir)}/risk")


def fleet_latest_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    model_name: str = SERVED_MODEL,
) -> DataFrame:
    """Rank machines by latest risk score, each with its top contributing feature, to prioritise maintenance."""
    model = load_model(spark, model_dir or data_dir, model_name)
    telemetry, machines = read_tables(
        spark, data_dir, ["telemetry", "machines"]
    ).values()
    readings = filter_valid_readings(telemetry)
    if history_features(model.features):
        features = build_fleet_features(read_history(spark, data_dir)).join(
            get_latest_times(readings).toDF(*KEY_COLS), KEY_COLS
        )
    else:
        features = build_latest_features(readings, get_latest_times(readings))
    latest_df = with_top_feature(predict(features, model), model)
    scored_df = materialise(
        latest_df.selectExpr(
            *KEY_COLS, "proba", "pred", "top_feature", "top_effect", "0 AS fleet"
        )
    )
    layout = SeriesLayout(scored_df, ["fleet"], "-proba", row_key=[MACHINE_COL])
    ranked_df = layout.scan(
        scored_df, "-proba", {"ahead": sum_preceding("1")}, ties=[MACHINE_COL]
    )
    return ranked_df.join(
        machines.select(MACHINE_COL, "model", "age"), MACHINE_COL, "left"
    ).selectExpr(
        *KEY_COLS,
        "model",
        "age",
        "proba",
        "pred",
        "ahead + 1 AS risk_rank",
        "top_feature",
        "top_effect",
    )


def fleet_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    model_name: str = SERVED_MODEL,
) -> DataFrame:
    """Backtest a saved model against actual failures by machine make, using only rows with a known outcome."""
    predictions = _predict_history(
        spark, data_dir, load_model(spark, model_dir or data_dir, model_name)
    )
    makes_df = read_table(spark, data_dir, "machines").select(MACHINE_COL, "model")
    labelled_df = join_by_machine(predictions.where("complete"), makes_df).fillna(
        {"model": "unknown"}
    )
    scored_df = materialise(
        labelled_df.select("model", MACHINE_COL, LABEL_COL, "proba", "pred")
    )

    group_cols = ["model"]
    confusion_cols = ["tn", "fp", "fn", "tp"]
    machine_counts = evaluation.confusion_counts(
        scored_df, [*group_cols, MACHINE_COL], LABEL_COL
    )
    counts = aggregate(
        machine_counts,
        group_cols,
        {"n_machines": "count(*)", **{name: f"sum({name})" for name in confusion_cols}},
    )
    return (
        evaluation.with_class_metrics(counts)
        .join(auc_by_group(scored_df, group_cols, LABEL_COL), group_cols)
        .selectExpr(
            *group_cols,
            "n_machines",
            "tn + fp + fn + tp AS n_rows",
            *confusion_cols,
            "precision",
            "recall",
            "auc",
        )
    )


def calibrate_fleet_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_size: float = 0.2,
    model_dir: str | None = None,
    model_name: str = SERVED_MODEL,
) -> DataFrame:
    """Calibrate a saved model's failure probabilities for this fleet and evaluate them on a chronological holdout.

    A model trained with class weights or on another fleet ranks well but over- or underestimates risk. Among rows
    with a known outcome, the latest `test_size` fraction is the test set, and the calibration is fitted on rows at
    least one horizon earlier. Returns the calibrated test set, which is empty if there is no training data. Writes
    ``calibration.parquet`` (for `load_calibration`), ``calibrated_risk`` and ``calibration_quality.json``.
    """
    predictions = _predict_history(
        spark, data_dir, load_model(spark, model_dir or data_dir, model_name)
    )
    output_path = resolve_output_folder(spark, output_dir)
    with staged(
        predictions.where("complete").select(*KEY_COLS, LABEL_COL, "proba")
    ) as labelled_df:
        split_df = split_chronologically(labelled_df, test_size)
        calibration = save_calibration(
            fit_calibration(split_df.where(IS_TRAIN), LABEL_COL), output_path
        )
        calibrated_df = calibrate(
            split_df.where(IS_TEST).select(labelled_df.columns), calibration
        ).where("calibrated IS NOT NULL")
        test_df = write_table(calibrated_df, f"{output_path}/calibrated_risk")
    write_json(
        spark,
        evaluate_calibration(test_df, LABEL_COL).first().asDict(),
        f"{output_path}/calibration_quality.json",
    )
    return test_df


def fleet_alert_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    model_name: str = SERVED_MODEL,
) -> DataFrame:
    """Group each machine's consecutive flagged readings into alert episodes.

    An alert's ``outcome`` is 'confirmed' if a failure occurred within 14 days after any of its readings. Otherwise
    it is 'false_alarm', or 'open' if the machine's data ends before the outcome is known.
    """
    model = load_model(spark, model_dir or data_dir, model_name)
    with small_partition_settings(spark):
        flagged_runs = materialise(
            find_flagged_runs(_predict_history(spark, data_dir, model, numbered=True))
        )
    return merge_runs(flagged_runs)


def failure_lead_times(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    model_name: str = SERVED_MODEL,
) -> DataFrame:
    """Report whether a saved model raised an alert in the 14 days before each failure, and the lead time."""
    risk_df = fleet_risk_backfill(
        spark, data_dir, model_dir=model_dir, model_name=model_name
    )
    return compute_lead_times(risk_df, read_table(spark, data_dir, "failure_log"))


def _predict_history(
    spark: SparkSession, data_dir: str, model: RiskModel, numbered: bool = False
) -> DataFrame:
    """Return the prediction, label and ``complete`` flag for each reading timestamp, plus ``row_no`` if `numbered`."""
    spec = FeatureSpec(with_completeness=True, with_row_numbers=numbered)
    if history_features(model.features):
        features = build_fleet_features(read_history(spark, data_dir), spec)
    else:
        telemetry, failure_log = read_tables(
            spark, data_dir, ["telemetry", "failure_log"]
        ).values()
        layout = plan_series_layout(telemetry)
        features = build_sensor_features(
            build_flagged_points(telemetry, failure_log, layout), spec, layout
        )
    return predict(features, model).drop(*spec.features)
