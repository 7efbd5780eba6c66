import pytest
from pyspark.sql.types import NumericType

from tests.datasets import make_event, make_reading
from tests.support import INF, NAN, timestamp_at, collect_by_key, column
from wearline.errors import DataQualityError, MissingInputError
from wearline.operators import columns, quality
from wearline.plans import audits, exploration


def test_find_columns_filters_by_name_and_type(spark):
    df = spark.createDataFrame(
        [], "id bigint, error_a int, error_b string, late_error double"
    )
    assert columns.find_columns(df, prefix="error_") == ["error_a", "error_b"]
    assert columns.find_columns(df, containing="error", of_type=NumericType) == [
        "error_a",
        "late_error",
    ]
    assert columns.find_columns(
        df, among=["absent", "error_b", "id"], exclude=["id"]
    ) == ["error_b"]


def test_require_columns_reports_table_and_missing_columns(spark):
    with pytest.raises(
        MissingInputError, match="'machines' lacks required columns: age, model"
    ):
        columns.require_columns(spark.range(1), ["model", "id", "age"], "machines")


def test_fills_non_finite_values_with_defaults(spark):
    df = spark.createDataFrame([(1, NAN), (2, -INF), (3, 2.0)], "id int, x double")
    filled_df = columns.fill_defaults(
        columns.nullify_non_finite(df), {"x": 0.0, "flag": 1}
    )
    assert sorted(filled_df.collect()) == [(1, 0.0, 1), (2, 0.0, 1), (3, 2.0, 1)]


def test_sums_any_number_of_duplicate_columns(spark):
    df = spark.createDataFrame(
        [(1, None, None, 4), (None, 7, None, None)], "a int, b int, c int, d int"
    )
    merged_df = columns.sum_duplicate_columns(df.toDF("n", "n_1", "n", "n"))
    assert merged_df.columns == ["n", "n_1"]
    assert merged_df.collect() == [(5, None), (0, 7)]


def test_strict_parse_raises_on_invalid_timestamps(spark):
    df = spark.createDataFrame(
        [("2024-03-01 01:00:00",), ("yesterday",)], "datetime string"
    )
    assert column(
        quality.parse_event_time(df, strict=False), "datetime", "datetime"
    ) == [None, timestamp_at(1)]
    with pytest.raises(DataQualityError, match="1 missing or unreadable"):
        quality.parse_event_time(df)


def test_range_guard_bounds_are_inclusive_and_strict_error_names_sensor(
    spark, make_folder
):
    data_dir = make_folder(
        telemetry=[
            make_reading(1, 0, volt=volt)
            for volt in (90.0, 270.0, 270.01, INF, -INF, None, NAN)
        ]
    )
    report = collect_by_key(audits.range_guard(spark, data_dir), "sensor")
    assert (
        report["volt"].n_missing,
        report["volt"].n_below,
        report["volt"].n_above,
    ) == (2, 1, 2)
    assert report["rotate"].passed
    with pytest.raises(DataQualityError, match=r"volt \(5\)$"):
        audits.range_guard(spark, data_dir, strict=True)


def test_unmatched_events_are_written_with_match_status(spark, make_folder, tmp_path):
    events = [
        make_event(1, 0, "kept"),
        make_event(1, 1, "a"),
        make_event(1, 2, "b"),
        make_event(2, 0, "c"),
        make_event(None, 0, "d"),
    ]
    audits.orphan_events(
        spark,
        make_folder(
            telemetry=[make_reading(1, 0), make_reading(1, 1, volt=0.0)],
            error_log=events,
        ),
        tmp_path,
    )
    match_statuses = column(
        spark.read.parquet(f"{tmp_path}/lost_events"), "fate", "code"
    )
    assert match_statuses == [
        "invalid_reading",
        "no_reading",
        "unknown_machine",
        "no_key",
    ]


def test_timeline_report_writes_profiles(spark, make_folder, tmp_path):
    data_dir = make_folder(
        telemetry=[make_reading(1, hour) for hour in range(4)],
        failure_log=[make_event(1, 2, "comp3")],
    )
    exploration.timeline_eda_report(spark, data_dir, tmp_path)
    assert len(list(tmp_path.glob("*.csv/part-*.csv"))) == 7
    failures_df = spark.read.csv(f"{tmp_path}/failures_per_component.csv", header=True)
    assert {row.category: row.n for row in failures_df.collect()} == {
        "0": "3",
        "comp3": "1",
    }


def test_timeline_report_raises_on_duplicate_keys_after_cleaning(spark, make_folder):
    data_dir = make_folder(
        telemetry=[make_reading(1, 0)], machines=[(1, "a", 1), (1, "b", 2)]
    )
    with pytest.raises(DataQualityError, match="repeat after cleaning"):
        exploration.timeline_eda_report(spark, data_dir)
