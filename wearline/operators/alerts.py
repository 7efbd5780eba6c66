"""Alerts: runs of consecutive readings from one machine that a model has flagged."""

from functools import partial

from pyspark.sql import DataFrame

from wearline.kernels.alerts import collapse_runs
from wearline.operators.columns import aggregate
from wearline.operators.scan import SeriesLayout, sum_preceding
from wearline.schema import LABEL_COL, MACHINE_COL, TIME_COL


def find_flagged_runs(predictions: DataFrame) -> DataFrame:
    """Return one row per run of flagged predictions with consecutive ``row_no`` values, with its maximum ``proba``.

    Avoids a shuffle by collapsing rows that are adjacent within a partition, as they are after a window operation.
    Row order only affects how many runs an alert is split into.
    """
    flagged_df = predictions.where("pred = 1").select(
        MACHINE_COL, "row_no", TIME_COL, "proba", LABEL_COL, "complete"
    )
    run_exprs = [
        MACHINE_COL,
        "row_no",
        "1L AS n_readings",
        f"{TIME_COL} AS started_at",
        f"{TIME_COL} AS ended_at",
    ]
    run_schema = flagged_df.selectExpr(
        *run_exprs, "proba", LABEL_COL, "complete"
    ).schema.toNullable()
    return flagged_df.mapInArrow(partial(collapse_runs, run_schema.names), run_schema)


def merge_runs(runs: DataFrame) -> DataFrame:
    """Merge runs from `find_flagged_runs` into alerts if no unflagged reading separates them. Reads `runs` twice."""
    prefix_df = SeriesLayout(runs, [MACHINE_COL], "row_no").scan(
        runs, "row_no", {"flagged": sum_preceding("n_readings")}
    )
    alert_aggs = {
        "started_at": "min(started_at)",
        "ended_at": "max(ended_at)",
        "n_readings": "sum(n_readings)",
        "peak_proba": "max(proba)",
        "outcome": f"CASE WHEN max({LABEL_COL}) = 1 THEN 'confirmed' WHEN min(complete) THEN 'false_alarm' ELSE 'open' END",
    }
    keyed_df = prefix_df.selectExpr("*", "row_no - flagged AS calm_before")
    return aggregate(keyed_df, [MACHINE_COL, "calm_before"], alert_aggs).drop(
        "calm_before"
    )
