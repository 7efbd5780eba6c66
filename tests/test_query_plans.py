"""Test the physical plan properties that jobs need to scale on a large cluster."""

import re

import pytest

from wearline.operators.model import predict
from wearline.operators.timeline import (
    TimelineSpec,
    join_machine_metadata,
    merge_history,
)
from wearline.plans import (
    audits,
    evaluation,
    explanation,
    exploration,
    features,
    preparation,
    scoring,
)
from wearline.sources.models import load_model
from wearline.sources.tables import read_fleet, read_history, read_records


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def large_tables(spark):
    """Disable automatic broadcast joins so that queries are planned as they would be for large tables."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)


pytestmark = pytest.mark.usefixtures("large_tables")


def test_timeline_pushes_down_filters_and_does_not_force_broadcast(spark, medium_dir):
    history, machines_df = read_fleet(spark, medium_dir)
    plan = get_executed_plan(join_machine_metadata(merge_history(history), machines_df))
    assert "GreaterThanOrEqual(volt,90.0)" in plan and "partial_avg(volt" in plan
    assert "ingested_at" not in plan and "Broadcast" not in plan
    assert not re.search(r"hashpartitioning\(machine_id#\d+L, \d+\)", plan)
    assert "Generate" not in plan


def test_features_chunk_skewed_machine_and_do_not_shuffle_wide_rows(spark, awkward_dir):
    plan = get_executed_plan(
        features.build_fleet_features(read_history(spark, awkward_dir))
    )
    downstream_plan, upstream_plan = plan.split("FlatMapCoGroupsInArrow")
    assert "Exchange" not in downstream_plan
    assert re.search(r"hashpartitioning\(machine_id#\d+L, _chunk", upstream_plan)


@pytest.mark.parametrize("labels_only", [False, True])
def test_rows_and_chunk_summaries_share_one_telemetry_scan(
    spark, awkward_dir, labels_only
):
    history = read_history(spark, awkward_dir)
    df = (
        features.horizon_labels(spark, awkward_dir)
        if labels_only
        else features.build_fleet_features(history)
    )
    df.collect()
    final_plan = get_executed_plan(df).partition("== Initial Plan ==")[0]
    assert (
        len(re.findall(r"FileScan parquet \[[^]]*volt", final_plan)) == 1
        and "ReusedExchange" in final_plan
    )


def test_event_codes_are_pivoted_after_last_shuffle(spark, small_dir):
    spec = TimelineSpec(error_codes=[f"error{idx}" for idx in range(300)])
    plan = get_executed_plan(merge_history(read_history(spark, small_dir), spec))
    assert "error_error0" in plan and "error_error" not in plan.partition("Join")[2]


@pytest.mark.parametrize(
    "job",
    [
        features.horizon_labels,
        features.feature_table_row_frames,
        audits.reading_gap_audit,
        evaluation.roc_curve,
    ],
    ids=lambda job: job.__name__,
)
def test_order_dependent_jobs_avoid_single_partition_and_cartesian_product(
    spark, medium_dir, job
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|BatchEvalPython",
        get_executed_plan(job(spark, medium_dir)),
    )


@pytest.mark.parametrize(
    "job",
    [
        preparation.standard_scale,
        preparation.stratified_folds,
        preparation.sample_records,
        explanation.linear_shap,
    ],
    ids=lambda job: job.__name__,
)
def test_fitted_transforms_avoid_shuffles_and_python_udfs(spark, small_dir, job):
    assert not re.search(
        "Exchange|Arrow|Python", get_executed_plan(job(spark, small_dir))
    )


def test_histogram_runs_without_python_worker(spark, small_dir, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "/no/such/python")
    assert exploration.sensor_histogram(spark, small_dir).count() == 200


def test_scoring_prunes_unused_feature_columns(spark, small_dir):
    plan = get_executed_plan(
        predict(
            read_records(spark, small_dir), load_model(spark, small_dir, "compact")
        ).select("proba")
    )
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":double") == 4


def test_request_body_is_parsed_once(spark, small_dir):
    assert (
        get_executed_plan(scoring.parse_request_records(spark, small_dir)).count(
            "parseJson"
        )
        == 1
    )
