import numpy as np
import pandas as pd
import pytest
from tests.support import INF, NAN
from wearline.operators.correlation import compute_correlations
from wearline.operators.selection import (
    SelectionRules,
    assess_features,
    drop_collinear,
    compute_r_squared,
)
from wearline.plans import features


def test_correlations_use_pairwise_complete_rows_and_are_shift_invariant(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(rng.normal(size=(500, 3)), columns=["a", "b", "c"]).cumsum(
        axis=1
    )
    pdf.loc[:99, "a"], pdf.loc[100:, "c"], pdf.loc[0, "b"] = NAN, 0.1, INF
    actual = compute_correlations(
        spark.createDataFrame(pdf.assign(b=pdf.b + 1e6)), list(pdf)
    )
    np.testing.assert_allclose(actual.r, pdf.replace(INF, NAN).corr(), atol=1e-9)
    assert actual.n_pairs.tolist() == [
        [400, 400, 400],
        [400, 499, 499],
        [400, 499, 500],
    ]


@pytest.mark.parametrize("faulty", [101, 4_000])
@pytest.mark.parametrize("step, partitions", [(1, 1), (-1, 1), (1, 7)])
def test_correlation_ignores_outliers_in_incomplete_rows_regardless_of_order(
    spark, faulty, step, partitions
):
    pdf = pd.DataFrame(
        np.random.default_rng(2).normal(size=(5_000, 2)), columns=["volt", "rotate"]
    ).cumsum(axis=1)
    expected = pdf[faulty:].corr().volt["rotate"]
    pdf[:faulty] = [2.0**32 - 1, NAN]
    df = spark.createDataFrame(pdf[::step]).coalesce(partitions)
    assert compute_correlations(df, list(pdf)).r[0, 1] == pytest.approx(
        expected, abs=1e-12
    )


def test_vif_r_squared_matches_hand_computed_values(spark):
    df = spark.createDataFrame(
        [(1, 1, 5), (2, 3, 5), (3, 2, 5), (4, 4, 5)], "x int, y int, flat int"
    )
    assert compute_r_squared(df, df.columns) == pytest.approx({"x": 0.64, "y": 0.64})


def test_drops_first_perfectly_collinear_feature_and_keeps_at_least_two(spark):
    df = spark.range(50).selectExpr("id AS a", "2 * id AS b", "7 - id AS c")
    results = drop_collinear(df, df.columns)
    assert [(result.status, result.drop_step, result.vif) for result in results] == [
        ("dropped", 1, INF),
        ("kept", None, INF),
        ("kept", None, INF),
    ]


def test_reports_status_per_rule_and_applies_distinct_ratio_threshold_exactly(spark):
    status_by_expr = {
        "1 + rand(1) * 1e-12": "constant",
        "double(NULL)": "constant",
        "if(id % 100 < 31, NULL, rand(2))": "too_missing",
        "if(id % 100 < 30, double('nan'), rand(3))": "selected",
        "sin(id) + cos(3 * id)": "high_vif",
        "sin(id)": "selected",
        "cos(3 * id)": "selected",
        "rand(4) * 0.003": "low_variance",
        "id % 1000": "low_variance",
        "id % 1001": "selected",
    }
    feature_cols = [f"f{idx}" for idx in range(len(status_by_expr))]
    df = spark.range(100_000).selectExpr(*status_by_expr).toDF(*feature_cols)
    assert [result.status for result in assess_features(df, feature_cols)] == list(
        status_by_expr.values()
    )
    assert (
        assess_features(df, feature_cols, SelectionRules(min_distinct_share=0))[
            -2
        ].status
        == "selected"
    )
