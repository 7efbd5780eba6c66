"""Test onboarding fleets with non-default sensors and event codes."""

import pandas as pd
import pytest

from tests.datasets import make_event, make_reading
from tests.support import INF, timestamp_at, column
from wearline.errors import MissingInputError
from wearline.plans import features
from wearline.sources.reports import read_json

# Synthetic codes chosen to cause column name collisions or break unescaped SQL.
CODES = ["hot", "HOT", "hot ", "count", "a`b.${c}'", "ı", "i"]


@pytest.fixture
def folder(make_folder):
    """Create a dataset with no pressure column and an extra temperature column whose last value is infinite."""
    data_dir = make_folder(
        telemetry=[make_reading(1, hour) for hour in (0, 1, 1, 2)],
        error_log=[make_event(1, 1, code) for code in [*CODES, "hot", None]],
        maint_log=[make_event(1, 0, "belt")],
    )
    path = f"{data_dir}/telemetry.parquet"
    pd.read_parquet(path).drop(columns="pressure").assign(
        temperature=[10.0, 20.0, 40.0, INF]
    ).to_parquet(path)
    return data_dir


def test_feature_table_includes_custom_sensor(spark, folder, tmp_path):
    features_df = features.feature_table(
        spark, folder, tmp_path, sensors=["temperature"]
    )
    assert column(features_df, "temperature_mean_14d", "datetime") == [10.0, 20.0]
    assert pd.read_parquet(tmp_path / "quarantine/readings").broken_rule.tolist() == [
        "bad_temperature"
    ]
    with pytest.raises(MissingInputError, match="lacks required columns: pressure"):
        features.feature_table(spark, folder, sensors=["pressure"])


def test_onboarding_adds_column_per_event_code_and_skips_missing_sensors(
    spark, folder, tmp_path
):
    df = features.onboard_fleet(spark, folder, tmp_path)
    assert [name.partition("_")[0] for name in df.columns if "_mean_" in name] == [
        "volt",
        "rotate",
        "vibration",
    ]
    assert df.orderBy("datetime").select(
        "datetime", "error_codes", "maint_codes", "error_count_14d"
    ).collect() == [
        (timestamp_at(0), None, "belt=1", 0.0),
        (timestamp_at(1), "HOT=1,a`b.${c}'=1,count=1,hot=2,hot =1,i=1,ı=1", None, 8.0),
        (timestamp_at(2), None, None, 8.0),
    ]
    col_by_code = read_json(spark, f"{tmp_path}/event_columns.json")["error_codes"]
    totals = pd.read_parquet(tmp_path / "timeline").sum(numeric_only=True)
    assert {code: totals[name] for code, name in col_by_code.items()} == {
        **dict.fromkeys(CODES, 1),
        "hot": 2,
    }
