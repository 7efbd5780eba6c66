"""Warning lead times, based on the model's predictions before each failure."""

from pyspark.sql import DataFrame

from wearline.functions.temporal import MICROS_PER_HOUR, epoch_micros
from wearline.operators.columns import aggregate, union_all
from wearline.operators.quality import HAS_KEY
from wearline.operators.scan import (
    SeriesLayout,
    next_value,
    previous_value,
    sum_preceding,
)
from wearline.schema import KEY_COLS, MACHINE_COL, TIME_COL, WINDOW_HOURS

_SCANS = {
    "rows_before": sum_preceding("int(pred IS NOT NULL)"),
    "flagged_before": sum_preceding("pred"),
    "next_flagged": next_value("if(pred = 1, micros, NULL)"),
    "latest": previous_value("nvl2(pred, struct(micros, proba), NULL)"),
}


def compute_lead_times(
    predictions_df: DataFrame, failure_log_df: DataFrame, hours: int = WINDOW_HOURS
) -> DataFrame:
    """Summarise ``proba`` and ``pred`` over [time - hours, time) for each machine and failure time.

    ``status`` is 'unobserved' if the window has no predictions, 'missed' if none is positive, and otherwise 'warned',
    with the lead time in ``lead_hours``. A range join would duplicate a large machine's rows for each failure. Instead,
    marker rows are inserted at both window boundaries, and window metrics are differences of running values there.
    """
    failures_df = aggregate(
        failure_log_df.where(HAS_KEY), KEY_COLS, {"failure": "min(failure)"}
    )
    markers_df = failures_df.selectExpr(
        "*", "explode(array(-1, 1)) AS side"
    ).selectExpr(
        "*",
        f"{epoch_micros(TIME_COL)} - if(side < 0, {hours * MICROS_PER_HOUR}, 0) AS micros",
    )
    combined_df = union_all(
        [
            markers_df,
            predictions_df.selectExpr(
                MACHINE_COL, f"{epoch_micros(TIME_COL)} AS micros", "proba", "pred"
            ),
        ]
    )
    # Nulls sort first, so a marker precedes a prediction with the same timestamp.
    scanned_df = SeriesLayout(combined_df, [MACHINE_COL], "micros").scan(
        combined_df, "micros", _SCANS, ties=["pred"]
    )
    agg_exprs = {
        "n_rows": "sum(side * rows_before)",
        "n_flagged": "sum(side * flagged_before)",
        "lead": "max(micros) - min(next_flagged)",
        "last_proba": "max(if(side > 0, latest.proba, NULL))",
    }
    return aggregate(
        scanned_df.where("side IS NOT NULL"), [*KEY_COLS, "failure"], agg_exprs
    ).selectExpr(
        *[*KEY_COLS, "failure", "n_rows", "n_flagged"],
        "CASE WHEN n_rows = 0 THEN 'unobserved' WHEN n_flagged = 0 THEN 'missed' ELSE 'warned' END AS status",
        f"if(n_flagged > 0, lead / {MICROS_PER_HOUR}, NULL) AS lead_hours",
        "if(n_rows > 0, last_proba, NULL) AS last_proba",
    )
