"""Every batch job whose result SQL can state returns exactly that, on ordinary, awkward and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_sql
from wearline.plans import (
    audits,
    audits_sql,
    evaluation,
    evaluation_sql,
    explanation,
    explanation_sql,
    exploration,
    exploration_sql,
    features,
    fleet,
    fleet_sql,
    ingestion,
    ingestion_sql,
    pipelines,
    pipelines_sql,
    preparation,
    preparation_sql,
    scoring,
    scoring_sql,
)

EQUIVALENT_SQL = {
    ingestion.ingest_csv_files: ingestion_sql.FILE_RECEIPTS,
    ingestion.csv_to_timeline: ingestion_sql.INGESTED_TIMELINE,
    ingestion.parse_telemetry_csv: ingestion_sql.TELEMETRY_RECORDS,
    audits.table_overview: audits_sql.TABLE_SIZES,
    audits.missing_profile: audits_sql.MOST_MISSING_COLUMNS,
    audits.value_counts: audits_sql.CATEGORY_COUNTS,
    audits.range_guard: audits_sql.RANGE_VIOLATIONS,
    audits.duplicate_key_audit: audits_sql.DUPLICATE_KEY_COUNTS,
    audits.collapse_duplicates: audits_sql.DEDUPLICATED_READINGS,
    audits.reading_gap_audit: audits_sql.READING_INTERVALS,
    audits.stuck_sensor_days: audits_sql.FLATLINE_DAYS,
    audits.orphan_events: audits_sql.EVENT_MATCH_COUNTS,
    exploration.timeline_eda_report: exploration_sql.TIMELINE_TOTALS,
    exploration.numeric_summary: exploration_sql.TIMELINE_SUMMARY,
    exploration.sensor_histogram: exploration_sql.SENSOR_HISTOGRAMS,
    exploration.sensor_box_stats: exploration_sql.SENSOR_BOXES,
    exploration.sensor_correlation: exploration_sql.SENSOR_CORRELATIONS,
    exploration.feature_eda_report: exploration_sql.FEATURE_CLASS_COMPARISON,
    exploration.feature_correlation: exploration_sql.FEATURE_CORRELATIONS,
    exploration.top_feature_box_stats: exploration_sql.TOP_FEATURE_BOXES,
    exploration.decile_event_rate: exploration_sql.EVENT_RATE_BY_DECILE,
    exploration.fleet_decile_event_rate: exploration_sql.FLEET_EVENT_RATE_BY_DECILE,
    preparation.median_impute: preparation_sql.MEDIAN_FILLED_RECORDS,
    preparation.standard_scale: preparation_sql.STANDARDISED_RECORDS,
    preparation.winsorize_class0: preparation_sql.CAPPED_RECORDS,
    preparation.winsor_ks_report: preparation_sql.CAPPING_EFFECT,
    preparation.chronological_split: preparation_sql.SPLIT_BY_TIME,
    preparation.class_weights: preparation_sql.BALANCED_WEIGHTS,
    pipelines.export_saved_models: pipelines_sql.PREDICTIONS_BY_MODEL,
    scoring.align_features: scoring_sql.ALIGNED_RECORDS,
    scoring.score_batch: scoring_sql.RECORD_PREDICTIONS,
    scoring.top_risk: scoring_sql.TOP_RISK_RECORDS,
    scoring.validate_requests: scoring_sql.REQUEST_STATUSES,
    scoring.parse_request_records: scoring_sql.REQUEST_RECORDS,
    scoring.score_requests: scoring_sql.REQUEST_RESULTS,
    scoring.request_drift_ks: scoring_sql.REQUEST_DRIFT,
    evaluation.roc_auc: evaluation_sql.AREA_UNDER_ROC,
    evaluation.ks_statistic: evaluation_sql.CLASS_SEPARATION,
    evaluation.average_precision: evaluation_sql.AVERAGE_PRECISION,
    evaluation.roc_curve: evaluation_sql.ROC_POINTS,
    evaluation.ks_curve: evaluation_sql.KS_POINTS,
    evaluation.ks_best_threshold: evaluation_sql.BEST_THRESHOLDS,
    evaluation.confusion_metrics: evaluation_sql.CONFUSION_METRICS,
    evaluation.classification_report: evaluation_sql.PER_CLASS_REPORT,
    evaluation.metrics_report: evaluation_sql.METRICS_BY_PERIOD,
    explanation.linear_shap: explanation_sql.ATTRIBUTIONS,
    explanation.shap_waterfall: explanation_sql.HIGHEST_RISK_ATTRIBUTIONS,
    explanation.shap_global: explanation_sql.MEAN_ATTRIBUTIONS,
    fleet.fleet_risk_backfill: fleet_sql.RISK_HISTORY,
    fleet.fleet_latest_risk: fleet_sql.LATEST_RISK,
    fleet.fleet_backtest: fleet_sql.BACKTEST_BY_MAKE,
    fleet.calibrate_fleet_risk: fleet_sql.CALIBRATED_TEST_RISK,
    fleet.fleet_alert_episodes: fleet_sql.ALERT_EPISODES,
    fleet.failure_lead_times: fleet_sql.FAILURE_LEAD_TIMES,
}
DATA_DIR_FIXTURES = ["medium_dir", "awkward_dir", "empty_dir"]


@pytest.fixture(scope="module", params=EQUIVALENT_SQL, ids=lambda job: job.__name__)
def outcomes(spark, request):
    """What a job and its SQL return on each folder. The folders run side by side, which halves the time."""
    job = request.param

    def run(data_dir):
        return job(spark, data_dir).toArrow(), run_sql(data_dir, EQUIVALENT_SQL[job])

    with ThreadPoolExecutor() as pool:
        return {
            folder: pool.submit(run, request.getfixturevalue(folder))
            for folder in DATA_DIR_FIXTURES
        }


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_job_equals_its_sql(outcomes, folder):
    assert_same_rows(*outcomes[folder].result())
