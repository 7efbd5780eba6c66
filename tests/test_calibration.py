import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import INF, NAN, column
from wearline.errors import ModelError
from wearline.kernels import hull
from wearline.operators.calibration import calibrate, fit_calibration
from wearline.operators.columns import create_small_df
from wearline.plans import fleet
from wearline.sources.models import load_calibration
from wearline.sources.reports import read_json


def brute_force_isotonic(n, pos):
    """Compute the isotonic (non-decreasing least-squares) regression using the max-min formula."""
    n, pos = np.cumsum([0, *n]), np.cumsum([0, *pos])
    indices = range(len(n) - 1)
    return [
        max(((pos[k + 1 :] - pos[i]) / (n[k + 1 :] - n[i])).min() for i in range(k + 1))
        for k in indices
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(0, 3)).filter(any),
        min_size=1,
        max_size=30,
    ),
    st.randoms(),
)
def test_merged_hulls_match_isotonic_regression_for_any_partitioning(counts, rng):
    neg, pos = np.transpose(counts)
    n = neg + pos
    permutation = rng.sample(range(len(counts)), len(counts))
    points = {
        "value": np.arange(len(n), dtype=float),
        "below": n.cumsum() - n,
        "pos_below": pos.cumsum() - pos,
    }
    batches = [
        pa.record_batch(points).take(permutation[start::3])
        for start in range(min(len(n), 3))
    ]
    (steps,) = hull.steps(
        [vertices for batch in batches for vertices in hull.lower_hull([batch])],
        n.sum(),
        pos.sum(),
    )
    step_indices = (
        steps["from_score"].to_numpy().searchsorted(points["value"], side="right") - 1
    )
    assert steps["calibrated"].to_numpy()[
        step_indices
    ].tolist() == brute_force_isotonic(n, pos)


def test_calibration_matches_brute_force_and_preserves_failure_rate(spark):
    rng = np.random.default_rng(8)
    scores = np.concatenate([rng.random(3_000).round(2), rng.random(200) * 1e-3])
    pdf = pd.DataFrame({"proba": scores, "y": rng.binomial(1, scores**2)})
    df = spark.createDataFrame(pdf).repartition(5)
    actual = calibrate(df, fit_calibration(df, "y")).toPandas()
    counts = pdf.groupby("proba").y.agg(["size", "sum"])
    assert actual.groupby("proba").calibrated.first().tolist() == brute_force_isotonic(
        counts["size"], counts["sum"]
    )
    assert len(actual) == len(pdf) and actual.calibrated.mean() == pytest.approx(
        pdf.y.mean()
    )


def test_calibrate_applies_step_function_without_interpolation(spark):
    train_rows = [
        (0.2, 0),
        (0.4, 1),
        (0.5, 0),
        (0.8, 1),
        (0.9, None),
        (NAN, 0),
        (0.95, -1),
    ]
    calibration_df = fit_calibration(
        create_small_df(spark, train_rows, "proba double, y int"), "y"
    )
    assert calibration_df.collect() == [
        (-INF, 0.4, 1, 0.0),
        (0.4, 0.8, 2, 0.5),
        (0.8, INF, 1, 1.0),
    ]
    scores = [0.0, 0.4 - 1e-11, 0.4 - 1e-13, 0.79, 0.8, 1.0, None, NAN, -INF, INF]
    scores_df = create_small_df(spark, enumerate(scores), "id int, proba double")
    assert column(calibrate(scores_df, calibration_df), "calibrated", "id") == [
        0,
        0,
        0.5,
        0.5,
        1,
        1,
        *[None] * 4,
    ]


def test_job_saves_reusable_calibration_and_quality_report(spark, small_dir, tmp_path):
    with pytest.raises(ModelError, match="no saved calibration"):
        load_calibration(spark, str(tmp_path))
    result_df = fleet.calibrate_fleet_risk(
        spark, small_dir, tmp_path
    ).withColumnRenamed("calibrated", "first")
    recalibrated = calibrate(
        result_df, load_calibration(spark, str(tmp_path))
    ).toPandas()
    assert len(recalibrated) > 0 and recalibrated.calibrated.equals(
        recalibrated["first"]
    )
    assert read_json(spark, f"{tmp_path}/calibration_quality.json") == pytest.approx(
        {
            "n_rows": len(recalibrated),
            "failure_share": recalibrated.fail_next_14d.mean(),
            "mean_proba_before": recalibrated.proba.mean(),
            "mean_squared_error_before": (
                (recalibrated.proba - recalibrated.fail_next_14d) ** 2
            ).mean(),
            "mean_proba_after": recalibrated.calibrated.mean(),
            "mean_squared_error_after": (
                (recalibrated.calibrated - recalibrated.fail_next_14d) ** 2
            ).mean(),
        }
    )
