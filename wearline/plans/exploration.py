"""Exploratory data analysis (EDA) jobs for sensor readings, the timeline and engineered features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from wearline.errors import DataQualityError
from wearline.operators import profile
from wearline.operators.columns import (
    aggregate,
    fill_defaults,
    find_columns,
    create_small_df,
)
from wearline.operators.correlation import correlation_table
from wearline.operators.features import FeatureSpec
from wearline.operators.quality import (
    HAS_KEY,
    IS_VALID,
    count_duplicate_keys,
    filter_valid_readings,
)
from wearline.operators.timeline import (
    COUNT_COLUMNS,
    join_machine_metadata,
    with_failure_flag,
    merge_history,
)
from wearline.plans.features import build_fleet_features, staged_features
from wearline.schema import (
    FAILURE_FLAG_COL,
    KEY_COLS,
    LABEL_COL,
    MACHINE_COL,
    SENSOR_FEATURES,
    SENSORS,
)
from wearline.session import cached, run_concurrently, numeric_scan_settings
from wearline.sources.reports import write_reports
from wearline.sources.storage import resolve_output_folder, staged
from wearline.sources.tables import (
    read_fleet,
    read_history,
    read_labelled_records,
    read_table,
    read_tables,
)

__all__ = [
    "timeline_eda_report",
    "numeric_summary",
    "numeric_summary_approx",
    "sensor_histogram",
    "sensor_box_stats",
    "sensor_correlation",
    "feature_eda_report",
    "feature_correlation",
    "top_feature_box_stats",
    "decile_event_rate",
    "fleet_decile_event_rate",
]

_READING_TOTALS = {
    "readings": "count(*)",
    "invalid_readings": f"count_if(NOT {IS_VALID})",
}
_TIMELINE_TOTALS = {
    "timeline_rows": "count(*)",
    "failures": f"count_if({FAILURE_FLAG_COL} = 1)",
    "failures_without_type": f"count_if({FAILURE_FLAG_COL} = 1 AND failure IS NULL)",
    "failures_without_error": f"count_if({FAILURE_FLAG_COL} = 1 AND error_count = 0)",
    **{name: f"sum({name})" for name in COUNT_COLUMNS},
}


def timeline_eda_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the timeline and return counts of dropped readings, consistency violations and events.

    Writes the profiles as CSV reports. Raises `DataQualityError` if duplicate (machine, timestamp) keys remain.
    """
    history, machines = read_fleet(spark, data_dir)
    with staged(join_machine_metadata(merge_history(history), machines)) as timeline:
        tables = {"timeline": timeline}
        reports = {
            "time_span": lambda: profile.summarise_tables(tables),
            "missing_values": lambda: profile.count_missing_values(tables),
            "numeric_summary": lambda: profile.summarise(
                timeline, _find_numeric_columns(timeline)
            ),
            "sensor_histograms": lambda: profile.histogram(timeline, SENSORS),
            "sensor_box_statistics": lambda: profile.box_statistics(
                timeline, SENSORS, FAILURE_FLAG_COL
            ),
            "failures_per_component": lambda: profile.category_counts(
                {"failure": fill_defaults(timeline, {"failure": "0"})}
            ),
            "correlations": lambda: correlation_table(
                timeline, [*SENSORS, FAILURE_FLAG_COL]
            ),
        }
        fleet_aggs = {
            "machines": "count(*)",
            **{name: f"coalesce(sum({name}), 0)" for name in _TIMELINE_TOTALS},
        }
        duplicate_counts, raw_totals, clean_totals, _ = run_concurrently(
            spark,
            count_duplicate_keys(tables).first,
            aggregate(history.telemetry, [], _READING_TOTALS).first,
            aggregate(
                aggregate(timeline, [MACHINE_COL], _TIMELINE_TOTALS), [], fleet_aggs
            ).first,
            lambda: write_reports(
                spark, reports, resolve_output_folder(spark, output_dir)
            ),
        )
    if duplicate_counts.duplicated_keys:
        raise DataQualityError(
            f"{duplicate_counts.duplicated_keys} keys repeat after cleaning; is a machine listed twice?"
        )
    n_duplicate_readings = (
        raw_totals.readings - raw_totals.invalid_readings - clean_totals.timeline_rows
    )
    totals = {
        **raw_totals.asDict(),
        "surplus_readings": n_duplicate_readings,
        **clean_totals.asDict(),
    }
    return create_small_df(spark, totals.items(), "metric string, total bigint")


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for each numeric timeline column."""
    history, machines = read_fleet(spark, data_dir)
    timeline = join_machine_metadata(merge_history(history), machines)
    with staged(timeline.selectExpr(*_find_numeric_columns(timeline))) as numeric_df:
        return profile.summarise(numeric_df, numeric_df.columns)


def numeric_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each machine's sensors in one pass, using approximate quartiles (at most 0.1% rank error)."""
    readings = read_table(spark, data_dir, "telemetry").where(
        f"{MACHINE_COL} IS NOT NULL"
    )
    return profile.summarise_approx(readings, SENSORS, [MACHINE_COL]).withColumnRenamed(
        "column_name", "sensor"
    )


def sensor_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 50
) -> DataFrame:
    """Compute an equal-width histogram of the valid readings for each sensor."""
    readings = filter_valid_readings(read_table(spark, data_dir, "telemetry"))
    return profile.histogram(readings, SENSORS, bins).withColumnRenamed(
        "column_name", "sensor"
    )


def sensor_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of the valid readings, grouped by sensor and failure flag."""
    telemetry, failure_log = read_tables(
        spark, data_dir, ["telemetry", "failure_log"]
    ).values()
    with cached(
        with_failure_flag(filter_valid_readings(telemetry), failure_log).selectExpr(
            *SENSORS, FAILURE_FLAG_COL
        )
    ) as readings:
        return profile.box_statistics(
            readings, SENSORS, FAILURE_FLAG_COL
        ).withColumnRenamed("column_name", "sensor")


def sensor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the raw sensors and the failure flag, using pairwise-complete rows."""
    telemetry, failure_log = read_tables(
        spark, data_dir, ["telemetry", "failure_log"]
    ).values()
    return correlation_table(
        with_failure_flag(telemetry.where(HAS_KEY), failure_log),
        [*SENSORS, FAILURE_FLAG_COL],
    )


def feature_eda_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, top: int = 6
) -> DataFrame:
    """Return the missing value count, class means and label correlation of each engineered feature.

    Writes the class distribution, the correlation matrix and box-plot statistics of the top features as CSV reports.
    """
    feature_cols = FeatureSpec().features
    with staged_features(
        build_fleet_features(read_history(spark, data_dir)).drop(*KEY_COLS)
    ) as features_df:
        comparison_df = profile.compare_classes(features_df, feature_cols, LABEL_COL)
        comparison_rows = comparison_df.collect()
        top_features = [row.feature for row in comparison_rows if row.diff_rank <= top]
        reports = {
            "class_shares": lambda: profile.category_counts({LABEL_COL: features_df}),
            "correlations": lambda: correlation_table(
                features_df, [*feature_cols, LABEL_COL]
            ),
            "top_feature_box_statistics": lambda: profile.box_statistics(
                features_df, top_features, LABEL_COL
            ),
        }
        write_reports(spark, reports, resolve_output_folder(spark, output_dir))
    return create_small_df(spark, comparison_rows, comparison_df.schema)


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full correlation matrix of the engineered features and the label."""
    features_df = build_fleet_features(read_history(spark, data_dir)).drop(*KEY_COLS)
    with numeric_scan_settings(spark):
        return correlation_table(features_df, features_df.columns).drop("n_pairs")


def top_feature_box_stats(
    spark: SparkSession, data_dir: str, *, top: int = 6
) -> DataFrame:
    """Compute per-class box-plot statistics for the labelled record features whose mean rises most before a failure."""
    records = read_labelled_records(spark, data_dir)
    comparison_df = profile.compare_classes(records, SENSOR_FEATURES, LABEL_COL).select(
        "feature", "diff", "diff_rank"
    )
    top_rows = comparison_df.where(f"diff IS NOT NULL AND diff_rank <= {top}").collect()
    box_stats_df = profile.box_statistics(
        records, [row.feature for row in top_rows], LABEL_COL
    )
    ranks_df = create_small_df(spark, top_rows, comparison_df.schema)
    ranked_df = box_stats_df.withColumnRenamed("column_name", "feature").join(
        ranks_df, "feature"
    )
    return ranked_df.selectExpr(
        "feature", LABEL_COL, "diff", "diff_rank", *box_stats_df.columns[2:]
    )


def decile_event_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate by feature decile for the labelled records."""
    return profile.event_rate_by_quantile(
        read_labelled_records(spark, data_dir), SENSOR_FEATURES, LABEL_COL
    )


def fleet_decile_event_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet's failure rate by decile of each engineered feature."""
    with staged_features(
        build_fleet_features(read_history(spark, data_dir)).drop(*KEY_COLS)
    ) as features_df:
        return profile.event_rate_by_quantile(
            features_df, FeatureSpec().features, LABEL_COL
        )


def _find_numeric_columns(timeline: DataFrame) -> list[str]:
    return find_columns(timeline, of_type=NumericType, exclude=[MACHINE_COL])
