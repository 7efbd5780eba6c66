"""Data quality audits of the raw input tables."""

from pyspark.sql import DataFrame, SparkSession

from wearline.errors import DataQualityError
from wearline.functions.sql import literal
from wearline.operators import quality
from wearline.operators.columns import aggregate, union_all
from wearline.operators.profile import (
    category_counts,
    count_missing_values,
    summarise_tables,
)
from wearline.schema import (
    EVENT_LOGS,
    FLEET_TABLES,
    KEY_COLS,
    LABEL_COL,
    SENSORS,
    TABLE_SCHEMAS,
)
from wearline.sources.storage import materialise, resolve_output_folder, write_table
from wearline.sources.tables import read_table, read_tables

__all__ = [
    "table_overview",
    "missing_profile",
    "value_counts",
    "range_guard",
    "duplicate_key_audit",
    "collapse_duplicates",
    "reading_gap_audit",
    "stuck_sensor_days",
    "orphan_events",
]

# Maps each categorical column to its source table.
CATEGORICAL_COLUMNS = {
    "failure": "failure_log",
    "error_id": "error_log",
    "comp": "maint_log",
    "model": "machines",
    LABEL_COL: "scoring_records",
}


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and time span of each of the five fleet tables."""
    return summarise_tables(read_tables(spark, data_dir, FLEET_TABLES))


def missing_profile(spark: SparkSession, data_dir: str, *, top: int = 15) -> DataFrame:
    """List the columns with the most null and NaN values in each input table."""
    tables = read_tables(spark, data_dir, [*FLEET_TABLES, "scoring_records"])
    return count_missing_values(tables).where(f"missing_rank <= {top}")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed components, error codes, serviced components, machine models and labels by exact value."""
    tables = read_tables(spark, data_dir, CATEGORICAL_COLUMNS.values())
    return category_counts(
        {column: tables[table] for column, table in CATEGORICAL_COLUMNS.items()}
    )


def range_guard(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Count missing and out-of-range values per sensor. If `strict`, raise `DataQualityError` on any violation."""
    report = quality.count_range_violations(read_table(spark, data_dir, "telemetry"))
    if strict and (failed_checks := report.where("NOT passed").collect()):
        violation_summary = ", ".join(
            f"{row.sensor} ({row.n_violations})" for row in failed_checks
        )
        raise DataQualityError(
            f"Sensors are missing or out of range: {violation_summary}"
        )
    return report


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate (machine, timestamp) keys in the telemetry and in each event log."""
    return quality.count_duplicate_keys(
        read_tables(spark, data_dir, ["telemetry", *EVENT_LOGS])
    )


def collapse_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings to one row per machine and timestamp, averaging the finite values."""
    return quality.merge_duplicate_keys(
        read_table(spark, data_dir, "telemetry"), means=SENSORS
    )


def reading_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each machine's readings are hourly, as row-based windows assume."""
    return quality.summarise_reading_intervals(read_table(spark, data_dir, "telemetry"))


def stuck_sensor_days(
    spark: SparkSession, data_dir: str, *, min_hours: int = 12
) -> DataFrame:
    """Find days on which a sensor reported a constant value or none. Range checks do not detect stuck sensors."""
    return quality.find_flatline_days(
        read_table(spark, data_dir, "telemetry"), min_hours
    )


def orphan_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each log's events that are matched or dropped by the exact-timestamp join, by reason.

    Writes unmatched events to ``lost_events``, grouping identical events into one row with their count in ``n``.
    """
    tables = read_tables(spark, data_dir, ["telemetry", *EVENT_LOGS])
    events = union_all(
        tables[log_name]
        .selectExpr(literal(log_name), *TABLE_SCHEMAS[log_name])
        .toDF("table_name", *KEY_COLS, "code")
        for log_name in EVENT_LOGS
    )
    classified_events = materialise(
        quality.classify_event_matches(tables["telemetry"], events)
    )
    write_table(
        classified_events.where("fate != 'attached'"),
        f"{resolve_output_folder(spark, output_dir)}/lost_events",
    )
    counts = aggregate(classified_events, ["table_name", "fate"], {"n": "sum(n)"})
    return counts.selectExpr("*", "n / sum(n) OVER (PARTITION BY table_name) AS share")
