import json

import pytest
from pyspark.errors import PySparkException
from tests.support import timestamp_at, column
from wearline.errors import MissingInputError
from wearline.operators.features import (
    FeatureSpec,
    build_features,
    build_row_frame_features,
)
from wearline.plans import exploration, features
from wearline.schema import KEY_COLS

SPEC = FeatureSpec(window_hours=3, sensors=["x"])


@pytest.fixture
def timeline(spark):
    def make_timeline(values, hours=None, flags=None, machine=1):
        rows = zip(hours or range(len(values)), values, flags or [0] * len(values))
        schema = (
            "machine_id bigint, datetime timestamp_ntz, x double, failure_event int"
        )
        return spark.createDataFrame(
            [
                (machine, timestamp_at(hour), float(value), flag)
                for hour, value, flag in rows
            ],
            schema,
        )

    return make_timeline


def test_rolling_statistics_match_known_values(timeline):
    actual = build_features(timeline([1, 3, 5, 7]), SPEC).orderBy(KEY_COLS).toPandas()
    assert list(actual) == [*KEY_COLS, *SPEC.features, "fail_next_3h"]
    assert actual.x_min_3h.tolist() == [1, 1, 1, 3]
    assert actual.x_range_3h.tolist() == [0, 2, 4, 4]
    assert actual.x_mean_3h.tolist() == [1, 2, 3, 5]
    assert actual.x_std_3h.tolist() == pytest.approx([0, 1, 1.632993, 1.632993])
    assert actual.x_rstd_3h.tolist() == pytest.approx([0, 0.5, 0.544331, 0.3265986])
    assert actual.error_count_3h.tolist() == [0, 0, 0, 0]


def test_range_frames_respect_time_gaps_and_row_frames_do_not(timeline):
    gapped_df = timeline([1, 2, 3], hours=[0, 1, 10])
    assert column(build_features(gapped_df, SPEC), "x_mean_3h", KEY_COLS)[-1] == 3
    assert (
        column(build_row_frame_features(gapped_df, SPEC), "x_mean_3h", KEY_COLS)[-1]
        == 2
    )


@pytest.mark.parametrize(
    ("flags", "forward", "trailing"),
    [
        ([0, 0, 0, 0, 1, 0, 0, 0], [0, 1, 1, 1, 0, 0, 0, 0], [0, 0, 0, 1, 1, 1, 0, 0]),
        ([1, 0, 0], [0, 0, 0], [0, 0, 0]),
    ],
)
def test_label_is_forward_looking_and_row_frame_label_is_mostly_trailing(
    timeline, flags, forward, trailing
):
    df = timeline(flags, flags=flags)
    assert column(build_features(df, SPEC), SPEC.label, KEY_COLS) == forward
    assert column(build_row_frame_features(df, SPEC), SPEC.label, KEY_COLS) == trailing


def test_history_is_partitioned_by_machine_and_age_counts_whole_days(timeline):
    df = timeline([0, 0, 0], hours=[23, 25, 47], flags=[1, 0, 1]).union(
        timeline([0, 0], machine=2)
    )
    features_df = build_features(df, SPEC)
    assert column(features_df, "past_failures", KEY_COLS) == [0, 1, 1, 0, 0]
    assert column(features_df, "age_days", KEY_COLS) == [0, 0, 1, 0, 0]


def test_supports_custom_column_names_and_requires_failure_flag_only_for_label(
    timeline,
):
    renamed_df = timeline([1, 2]).toDF("unit id", "seen at", "x", "unused")
    spec_kwargs = {"sensors": ["x"], "machine": "unit id", "time": "seen at"}
    assert column(
        build_features(renamed_df, FeatureSpec(with_label=False, **spec_kwargs)),
        "x_max_14d",
        "seen at",
    ) == [1, 2]
    with pytest.raises(MissingInputError, match="failure_event"):
        build_features(renamed_df, FeatureSpec(**spec_kwargs))


def test_build_features_raises_on_null_timestamp(timeline):
    df = timeline([1, 2]).selectExpr(
        "* EXCEPT (datetime)", "if(x = 1, datetime, NULL) AS datetime"
    )
    with pytest.raises(PySparkException, match="has no time"):
        build_features(df, SPEC).collect()


def test_feature_table_applies_options_and_writes_feature_order(
    spark, small_dir, tmp_path
):
    features_df = features.feature_table(
        spark, small_dir, tmp_path, window_hours=36, sensors=["volt"], with_label=False
    )
    feature_names = json.loads((tmp_path / "feature_names.json").read_text())
    assert features_df.columns == [*KEY_COLS, *feature_names]
    assert (len(feature_names), feature_names[0], feature_names[-1]) == (
        11,
        "volt_min_36h",
        "error_per_maint_36h",
    )
    assert spark.read.parquet(f"{tmp_path}/quarantine/readings").count() > 0


def test_feature_report_writes_profiles(spark, small_dir, tmp_path):
    exploration.feature_eda_report(spark, small_dir, tmp_path)
    row_counts = {
        path.stem: spark.read.csv(str(path), header=True).count()
        for path in tmp_path.glob("*.csv")
    }
    assert row_counts == {
        "class_shares": 2,
        "correlations": 900,
        "top_feature_box_statistics": 12,
    }
