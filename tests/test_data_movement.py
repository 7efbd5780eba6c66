"""Tests for the number and width of shuffles and writes, which determine disk usage for a large fleet."""

import re
import shutil
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.datasets import make_event, make_reading
from tests.support import INF, NAN, assert_same_rows, timestamp_at, run_sql
from wearline.operators import selection
from wearline.operators.alerts import find_flagged_runs, merge_runs
from wearline.operators.distribution import Distribution
from wearline.operators.model import RiskModel
from wearline.operators.preprocess import FeatureScale
from wearline.operators.quality import classify_event_matches
from wearline.operators.ranking import Ranking
from wearline.plans import exploration, exploration_sql, features, fleet
from wearline.schema import EVENT_LOGS, SENSORS
from wearline.session import overridden
from wearline.sources import incremental, storage
from wearline.sources.models import save_model
from wearline.sources.tables import read_history
from wearline.streaming.readings import stream_timeline_upsert
from wearline.streaming.readings_sql import STREAMED_TIMELINE


@pytest.fixture
def fleet_dir(make_folder):
    """Create two regular machines (one with a late-arriving reading) and a skewed one large enough to be chunked."""
    hours_by_machine = {
        1: range(0, 900, 3),
        2: range(100, 700, 5),
        3: [step / 7 for step in range(6_000)],
    }
    readings = [
        make_reading(m, h, volt=150.0 + h * 7 % 23, arrived=h)
        for m, hours in hours_by_machine.items()
        for h in hours
    ]
    return make_folder(
        telemetry=[*readings, make_reading(1, 30, volt=250.0, arrived=899)],
        failure_log=[make_event(1, 300, "comp1"), make_event(3, 400, "comp2")],
        error_log=[
            make_event(1, 33, "error1"),
            make_event(3, 10, "error2"),
            make_event(2, 1, "error1"),
        ],
        maint_log=[make_event(3, 10, "comp1")],
        machines=[(1, "a", 3), (3, "b", 4)],
    )


@pytest.fixture
def writes(monkeypatch):
    """Record the path and DataFrame of every Parquet write."""
    calls, original_write = [], storage.write_parquet

    def spy_write(df, path, *args, **kwargs):
        calls.append((path, df))
        original_write(df, path, *args, **kwargs)

    for module in (storage, incremental):
        monkeypatch.setattr(module, "write_parquet", spy_write)
    return calls


@pytest.fixture
def sorted_values(monkeypatch):
    """Record how many values each Distribution shuffle sends for sorting."""
    sizes, original_gather = [], Distribution._gather

    def spy_gather(distribution, bins):
        sizes.append(bins.n.sum())
        return original_gather(distribution, bins)

    monkeypatch.setattr(Distribution, "_gather", spy_gather)
    return sizes


def shuffle_input_columns(df):
    """Return the input columns of each shuffle in the query plan as a string. Reused exchanges count once."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return {
        re.sub(r"#\d+L?", "", columns)
        for columns in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    }


def sensor_shuffles(df):
    """Return the shuffles that carry sensor data, either raw or as partial aggregates (sum, count) for the means."""
    return [
        columns
        for columns in shuffle_input_columns(df)
        if re.search(r"\bvolt\b|sum, count, sum, count", columns)
    ]


def input_size_bytes(df):
    return sum(
        storage.get_size_bytes(df.sparkSession, path) for path in df.inputFiles()
    )


def compression_codecs(directory):
    footers = [pq.read_metadata(path) for path in directory.rglob("*.parquet")]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_staged_features_are_lossless_without_storing_derived_columns(
    spark, fleet_dir, writes
):
    features_df = storage.materialise(
        features.build_fleet_features(read_history(spark, fleet_dir))
    )
    original_conf = spark.conf.getAll
    with features.staged_features(features_df) as staged_df:
        assert_same_rows(staged_df, features_df, tolerance=0)
    assert (
        len(writes[-1][1].columns) == len(features_df.columns) - 8
        and spark.conf.getAll == original_conf
    )


def test_staged_means_and_stddevs_compress_below_eight_bytes_per_value(
    spark, make_folder
):
    # Use full-precision synthetic readings so that short decimals don't inflate the compression ratio.
    samples = (
        np.random.default_rng(1)
        .normal([170, 450, 100, 40], [10, 40, 8, 4], (20_000, 4))
        .tolist()
    )
    readings = [
        make_reading(n // 2_500, n % 2_500, **dict(zip(SENSORS, values)))
        for n, values in enumerate(samples)
    ]
    history = read_history(spark, make_folder(telemetry=readings))
    with features.staged_features(features.build_fleet_features(history)) as staged_df:
        assert (
            staged_df.count() == 20_000
            and input_size_bytes(staged_df) < 20_000 * 8 * 6.6
        )


def test_gradual_column_round_trip_is_bit_exact(spark):
    powers = np.ldexp(1.0, np.arange(-1_074, 1_024))
    edge_cases = np.array(
        [
            *powers,
            *np.nextafter(powers, 0),
            *np.nextafter(powers, INF),
            np.finfo(float).max,
            INF,
            NAN,
        ]
    )
    values = [
        *edge_cases,
        *-edge_cases,
        *np.frombuffer(np.random.default_rng(1).bytes(80_000)),
        None,
    ]
    df = spark.createDataFrame(pa.table({"x": values, "id": range(len(values))}))
    with storage.staged(df, gradual=["x"]) as staged_df:
        assert staged_df.dtypes == df.dtypes
        actual = staged_df.toArrow().sort_by("id")["x"].to_pylist()
    assert actual[-1] is None and [value.hex() for value in actual[:-1]] == [
        value.hex() for value in values[:-1]
    ]


@pytest.mark.parametrize("chosen, in_force", [(None, "32m"), ("1g", "1g")])
def test_readings_scan_uses_small_splits_unless_user_configured(
    spark, fleet_dir, monkeypatch, chosen, in_force
):
    conf_key = "spark.sql.files.maxPartitionBytes"
    observed = []
    original_write = storage.write_parquet

    def spy_write(*args, **kwargs):
        observed.append(spark.conf.get(conf_key, None))
        original_write(*args, **kwargs)

    monkeypatch.setattr(storage, "write_parquet", spy_write)
    features_df = features.build_fleet_features(read_history(spark, fleet_dir))
    with overridden(
        spark, {conf_key: chosen} if chosen else {}
    ), features.staged_features(features_df):
        assert observed == [in_force] and spark.conf.get(conf_key, None) == chosen


def test_selects_feature_with_duplicate_values_without_full_shuffle(spark, monkeypatch):
    shuffled_counts = Counter()
    original_count = selection._count_distinct

    def spy_count_distinct(values_df):
        shuffled_counts.update(dict(values_df.groupBy("idx").count().collect()))
        return original_count(values_df)

    monkeypatch.setattr(selection, "_count_distinct", spy_count_distinct)
    df = spark.range(100_000).selectExpr(
        "id % 10007 AS tenth", "id % 1001 AS above", "id % 1000 AS at_limit"
    )
    assert selection.selected(selection.assess_features(df, df.columns)) == [
        "tenth",
        "above",
    ]
    assert shuffled_counts[0] < 25_000


def make_split_df_and_model(spark):
    """Return a 3,000-row DataFrame with many tied scores and a 20% test split, plus a model to score it."""
    exprs = [
        "id * 37 % 1009 / 250 AS x",
        "int(id * 37 % 1009 + id % 7 * 90 > 900) AS y",
    ]
    df = spark.range(3_000).selectExpr(
        *exprs, "if(id % 5 = 0, 'test', 'train') AS split"
    )
    return df, RiskModel((FeatureScale("x", 0.0, 2.0, 1.0),), (1.0,), 0.0, "l1")


def test_thresholds_are_consistent_when_scores_fall_in_one_bin(spark):
    df, _ = make_split_df_and_model(spark)
    ranking = Ranking(df, "y", ["0.5 + x * 1e-9"], max_range_rows=500)
    assert ranking.metrics_and_cuts([7, 200])[1] == ranking.best_cuts([7, 200])


def test_feature_correlation_does_not_stage_features(spark, fleet_dir, writes):
    correlations_df = exploration.feature_correlation(spark, fleet_dir)
    assert not writes
    assert_same_rows(
        correlations_df, run_sql(fleet_dir, exploration_sql.FEATURE_CORRELATIONS)
    )


def test_large_timeline_micro_batch_is_not_rebalanced_by_day(
    spark, fleet_dir, tmp_path, writes, monkeypatch
):
    monkeypatch.setattr(incremental, "_MANY_ROWS", 1_000)
    for name in ("telemetry", *EVENT_LOGS):
        (tmp_path / name).mkdir()
        shutil.copy(f"{fleet_dir}/{name}.parquet", tmp_path / name)
    timeline_df = stream_timeline_upsert(
        spark, tmp_path, tmp_path / "output", register_dir=fleet_dir
    ).wait()
    ((_, batch_df),) = writes
    assert "Rebalance" not in batch_df._jdf.queryExecution().analyzed().toString()
    assert_same_rows(timeline_df, run_sql(fleet_dir, STREAMED_TIMELINE))


def test_event_matching_aggregates_only_joined_readings(spark, fleet_dir):
    history = read_history(spark, fleet_dir)
    matches_df = classify_event_matches(history.telemetry, history.error_log)
    plan_below_agg = (
        matches_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("partial_max(")[2]
    )
    plan_above_scan = plan_below_agg.partition("FileScan")[0]
    assert (
        "ShuffledHashJoin" in plan_above_scan
        and "BuildRight" in plan_above_scan
        and "Sort" not in plan_above_scan
    )
    assert sorted(row.fate for row in matches_df.collect()) == [
        "attached",
        "attached",
        "no_reading",
    ]


@pytest.mark.parametrize(
    "job", [fleet.fleet_backtest, fleet.fleet_alert_episodes, fleet.failure_lead_times]
)
def test_scoring_history_shuffles_readings_once(spark, fleet_dir, writes, job):
    job(spark, fleet_dir)
    assert [len(sensor_shuffles(df)) for _, df in writes if "proba" in df.columns] == [
        1
    ]


@pytest.mark.parametrize("feature", ["volt_mean_14d", "age_days"])
def test_alerts_store_runs_instead_of_every_prediction(
    spark, fleet_dir, tmp_path, writes, feature
):
    save_model(
        spark,
        RiskModel((FeatureScale(feature, 0.0, 0.0, 1.0),), (1.0,), 0.0, "l1"),
        str(tmp_path),
    )
    writes.clear()
    alerts = fleet.fleet_alert_episodes(
        spark, fleet_dir, model_dir=str(tmp_path)
    ).collect()
    assert sorted((alert.machine_id, alert.n_readings) for alert in alerts) == [
        (1, 300),
        (2, 120),
        (3, 6_000),
    ]
    assert (
        len(alerts) < sum(spark.read.parquet(path).count() for path, _ in writes) < 10
    )


@pytest.mark.parametrize("order", ["id", "-id", "hash(id)"])
def test_alert_runs_merge_regardless_of_row_order_and_partitioning(spark, order):
    df = (
        spark.range(0, 40, 1, 3)
        .selectExpr("id", f"{order} AS place")
        .sortWithinPartitions("place")
    )
    predictions_df = df.selectExpr(
        "id DIV 30 AS machine_id",
        "id % 30 AS row_no",
        f"timestampadd(HOUR, id % 30, TIMESTAMP_NTZ '{timestamp_at(0)}') AS datetime",
        "int(id = 3) AS fail_next_14d",
        "id NOT IN (29, 39) AS complete",
        "id % 8 / 8 AS proba",
        "int(id NOT IN (0, 20, 21, 38, 39)) AS pred",
    )
    assert sorted(
        map(tuple, merge_runs(find_flagged_runs(predictions_df)).collect())
    ) == [
        (0, timestamp_at(1), timestamp_at(19), 19, 7 / 8, "confirmed"),
        (0, timestamp_at(22), timestamp_at(29), 8, 7 / 8, "open"),
        (1, timestamp_at(0), timestamp_at(7), 8, 7 / 8, "false_alarm"),
    ]
