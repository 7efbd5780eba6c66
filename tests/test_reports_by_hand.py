"""Check reports against hand-computed results, covering ties, boundary values and missing classes."""

import math

import pytest

from tests.datasets import make_event, make_reading, write_dataset
from tests.support import NAN, timestamp_at
from wearline.operators.model import RiskModel
from wearline.operators.preprocess import FeatureScale
from wearline.plans import audits, exploration, fleet
from wearline.sources.models import save_model

CALM, ALARMING = 30.0, 50.0


def sigmoid(log_odds):
    return 1 / (1 + math.exp(-log_odds))


def assert_rows(df, expected):
    actual = sorted(map(tuple, df.collect()))
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert list(row) == [
            pytest.approx(value) if isinstance(value, float) else value
            for value in expected_row
        ]


def record(record_id, label, first_feature, second_feature=None):
    """Build a feature record with all but the first two features set to null."""
    return (
        record_id,
        timestamp_at(record_id),
        first_feature,
        second_feature,
        *[None] * 12,
        label,
    )


@pytest.fixture(scope="module")
def model_dir(spark, tmp_path_factory):
    """Save a model with log-odds (mean vibration - 40) / 10: -1 for a CALM window, 1 (flagged) for an ALARMING one."""
    scales = (
        FeatureScale("volt_mean_14d", 0.0, 170.0, 1.0),
        FeatureScale("vibration_mean_14d", 0.0, 40.0, 10.0),
    )
    output_dir = str(tmp_path_factory.mktemp("model"))
    save_model(spark, RiskModel(scales, (1.0, 1.0), 0.0, "l2"), output_dir)
    return output_dir


@pytest.fixture(scope="module")
def fleet_dir(tmp_path_factory, small_dir):
    """Write readings one window apart, so each window contains one reading and each label covers the next window."""
    vibrations = {
        1: [CALM, ALARMING, ALARMING, CALM, ALARMING],
        2: [ALARMING, CALM, ALARMING],
        3: [CALM, CALM],
    }
    telemetry = [
        make_reading(machine_id, 336 * window_idx, vibration=value)
        for machine_id, values in vibrations.items()
        for window_idx, value in enumerate(values)
    ]
    failures = [
        make_event(1, 672, "comp2"),
        make_event(1, 672, "comp1"),
        make_event(3, 10, None),
        make_event(9, 5, "comp3"),
    ]
    return write_dataset(
        tmp_path_factory.mktemp("fleet"),
        small_dir,
        telemetry=[*telemetry, make_reading(3, 9_000, volt=0.0)],
        failure_log=[*failures, make_event(2, 0, "comp4"), make_event(2, 0.5, "comp4")],
        machines=[(1, "a", 5), (2, "A", None), (4, "a", 1)],
    )


def test_alert_episodes_close_on_low_risk_reading_and_stay_open_at_end_of_data(
    spark, fleet_dir, model_dir
):
    assert_rows(
        fleet.fleet_alert_episodes(spark, fleet_dir, model_dir=model_dir),
        [
            (1, timestamp_at(336), timestamp_at(672), 2, sigmoid(1), "confirmed"),
            (1, timestamp_at(1_344), timestamp_at(1_344), 1, sigmoid(1), "open"),
            (2, timestamp_at(0), timestamp_at(0), 1, sigmoid(1), "false_alarm"),
            (2, timestamp_at(672), timestamp_at(672), 1, sigmoid(1), "open"),
        ],
    )


def test_latest_risk_breaks_ties_by_machine_id_and_ignores_invalid_readings(
    spark, fleet_dir, model_dir
):
    assert_rows(
        fleet.fleet_latest_risk(spark, fleet_dir, model_dir=model_dir),
        [
            (
                1,
                timestamp_at(1_344),
                "a",
                5,
                sigmoid(1),
                1,
                1,
                "vibration_mean_14d",
                1.0,
            ),
            (
                2,
                timestamp_at(672),
                "A",
                None,
                sigmoid(1),
                1,
                2,
                "vibration_mean_14d",
                1.0,
            ),
            (3, timestamp_at(336), None, None, sigmoid(-1), 0, 3, "volt_mean_14d", 0.0),
        ],
    )


def test_backtest_auc_counts_ties_as_half_and_is_null_without_failures(
    spark, fleet_dir, model_dir
):
    assert_rows(
        fleet.fleet_backtest(spark, fleet_dir, model_dir=model_dir),
        [
            ("A", 1, 2, 1, 1, 0, 0, 0.0, 0.0, None),
            ("a", 1, 4, 2, 1, 0, 1, 0.5, 1.0, 2.5 / 3),
            ("unknown", 1, 1, 1, 0, 0, 0, 0.0, 0.0, None),
        ],
    )


def test_lead_time_lookback_includes_window_start_and_excludes_failure_time(
    spark, fleet_dir, model_dir
):
    assert_rows(
        fleet.failure_lead_times(spark, fleet_dir, model_dir=model_dir),
        [
            (1, timestamp_at(672), "comp1", 1, 1, "warned", 336.0, sigmoid(1)),
            (2, timestamp_at(0), "comp4", 0, 0, "unobserved", None, None),
            (2, timestamp_at(0.5), "comp4", 1, 1, "warned", 0.5, sigmoid(1)),
            (3, timestamp_at(10), None, 1, 0, "missed", None, sigmoid(-1)),
            (9, timestamp_at(5), "comp3", 0, 0, "unobserved", None, None),
        ],
    )


def test_deciles_merge_duplicate_edges_and_use_right_closed_bins(spark, make_folder):
    values = [1.0] * 6 + [2.0, 2.0, 3.0, 4.0, 4.0]
    labels = [0, 0, 0, 0, 1, 1, 0, 0, 1, 1, 0]
    records = [
        record(record_id, label, value, 7.0)
        for record_id, (value, label) in enumerate(zip(values, labels))
    ]
    data_dir = make_folder(
        scoring_records=[*records, record(20, -1, 99.0), record(21, 1, NAN)]
    )
    feature = "volt_mean_14d"
    assert_rows(
        exploration.decile_event_rate(spark, data_dir),
        [
            (feature, 1, 1.0, 2.0, 8, 0.25),
            (feature, 2, 2.0, 3.0, 1, 1.0),
            (feature, 3, 3.0, 4.0, 2, 0.5),
        ],
    )


def test_fleet_deciles_exclude_constant_features(spark, make_folder):
    hours = [0, 1, 2, 3, 4, 5, 24, 25, 48, 72, 73]
    data_dir = make_folder(
        telemetry=[make_reading(1, hour) for hour in hours],
        failure_log=[make_event(1, 25, "comp1")],
    )
    assert_rows(
        exploration.fleet_decile_event_rate(spark, data_dir),
        [
            ("age_days", 1, 0.0, 1.0, 8, 7 / 8),
            ("age_days", 2, 1.0, 2.0, 1, 0.0),
            ("age_days", 3, 2.0, 3.0, 2, 0.0),
            ("past_failures", 1, 0.0, 1.0, 11, 7 / 11),
        ],
    )


def test_histogram_uses_left_closed_bins_and_widens_range_for_constant_sensor(
    spark, make_folder
):
    volts = [100.0, 100.0, 110.0 - 1e-6, 110.0 - 1e-10, 110.0, 140.0, 300.0]
    data_dir = make_folder(
        telemetry=[make_reading(1, hour, volt=volt) for hour, volt in enumerate(volts)]
    )
    histogram_df = exploration.sensor_histogram(spark, data_dir, bins=4)
    assert_rows(
        histogram_df.where("sensor = 'volt'").drop("sensor"),
        [
            (1, 100.0, 110.0, 3),
            (2, 110.0, 120.0, 2),
            (3, 120.0, 130.0, 0),
            (4, 130.0, 140.0, 1),
        ],
    )
    assert_rows(
        histogram_df.where("sensor = 'vibration'").drop("sensor"),
        [
            (1, 39.5, 39.75, 0),
            (2, 39.75, 40.0, 0),
            (3, 40.0, 40.25, 6),
            (4, 40.25, 40.5, 0),
        ],
    )


# The quartiles are 150, 155 and 160, so the 1.5 * IQR fences are at 135 and 175.
BOX_PLOT_VALUES = [134.0, 150.0, 150.0, 150.0, 155.0, 160.0, 160.0, 175.0, 176.0]
EXPECTED_BOX_STATS = (9, 150.0, 155.0, 160.0, 150.0, 175.0, 2)


def test_box_stats_use_inclusive_fences_and_omit_missing_class(spark, make_folder):
    data_dir = make_folder(
        telemetry=[
            make_reading(1, hour, volt=volt)
            for hour, volt in enumerate(BOX_PLOT_VALUES)
        ]
    )
    box_stats_df = exploration.sensor_box_stats(spark, data_dir).where(
        "sensor IN ('rotate', 'volt')"
    )
    assert_rows(
        box_stats_df,
        [("rotate", 0, 9, *[450.0] * 5, 0), ("volt", 0, *EXPECTED_BOX_STATS)],
    )


def test_top_features_exclude_feature_that_is_all_null_in_one_class(spark, make_folder):
    records = [
        record(record_id, 0, value, 1.0)
        for record_id, value in enumerate(BOX_PLOT_VALUES)
    ]
    data_dir = make_folder(
        scoring_records=[*records, record(10, 1, 200.0), record(11, 1, 200.0)]
    )
    mean_diff_and_rank = (200 - sum(BOX_PLOT_VALUES) / 9, 1)
    assert_rows(
        exploration.top_feature_box_stats(spark, data_dir),
        [
            ("volt_mean_14d", 0, *mean_diff_and_rank, *EXPECTED_BOX_STATS),
            ("volt_mean_14d", 1, *mean_diff_and_rank, 2, *[200.0] * 5, 0),
        ],
    )


def test_reading_gaps_use_distinct_timestamps_at_microsecond_precision(
    spark, make_folder
):
    microsecond = 1 / 3.6e9
    hours = {1: [0, 1, 1, 2], 2: [0, 1 + microsecond, 2, None], 3: [7]}
    data_dir = make_folder(
        telemetry=[
            make_reading(machine_id, hour, volt=None)
            for machine_id in hours
            for hour in hours[machine_id]
        ]
    )
    assert_rows(
        audits.reading_gap_audit(spark, data_dir),
        [
            (1, 3, timestamp_at(0), timestamp_at(2), 0, 0, 1.0, True),
            (2, 3, timestamp_at(0), timestamp_at(2), 1, 1, 1 + microsecond, False),
            (3, 1, timestamp_at(7), timestamp_at(7), 0, 0, None, True),
        ],
    )


def test_sensor_is_stuck_only_if_non_missing_values_span_minimum_duration(
    spark, make_folder
):
    telemetry = [
        make_reading(1, 0, volt=170.0, rotate=None, pressure=100.0, vibration=40.0),
        make_reading(1, 11, volt=170.0, rotate=NAN, pressure=None, vibration=40.0),
        make_reading(1, 12, volt=170.0, rotate=None, pressure=None, vibration=NAN),
    ]
    assert_rows(
        audits.stuck_sensor_days(spark, make_folder(telemetry=telemetry)),
        [
            (1, timestamp_at(0), "rotate", "dead", None, 3),
            (1, timestamp_at(0), "volt", "stuck", 170.0, 3),
        ],
    )
