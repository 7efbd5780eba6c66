import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from tests import brute_force
from tests.support import NAN, collect_by_key
from wearline.operators.model import RiskModel, predict
from wearline.operators.preprocess import FeatureScale
from wearline.operators.ranking import Ranking, auc_by_group, compare_samples
from wearline.plans import evaluation as jobs


def make_ranking(spark, labels, scores):
    return Ranking(
        spark.createDataFrame(pd.DataFrame({"y": labels, "proba": scores})),
        "y",
        ["proba"],
    )


def test_metrics_and_threshold_match_known_values(spark):
    ranking = make_ranking(spark, [0, 0, 1, 1, 1, -1], [0.1, 0.4, 0.35, 0.8, NAN, 0.9])
    assert ranking.metrics()[0] == pytest.approx((2, 2, 0.75, 0.5, 5 / 6))
    assert ranking.best_cuts([4])[0][4] == pytest.approx((0.2875, 1, 1, 0, 2))
    assert [row[2:4] for row in ranking.roc_points().orderBy("point").collect()] == [
        (0, 0),
        (1, 0),
        (1, 1),
        (2, 1),
        (2, 2),
    ]


@pytest.mark.parametrize(
    ("labels", "scores", "expected"),
    [
        ([0, 1, 1, 1], [0.3] * 4, (3, 1, 0.5, 0.0, 0.75)),
        ([0, 1], [0.3, 0.3 + 1e-9], (1, 1, 1.0, 0.0, 1.0)),
        ([0, 0], [0.1, 0.2], (0, 2, None, 0.0, 0.0)),
        ([1], [0.1], (1, 0, None, 0.0, 1.0)),
    ],
)
def test_metrics_handle_ties_and_missing_classes(spark, labels, scores, expected):
    assert make_ranking(spark, labels, scores).metrics() == [expected]


def test_scores_within_tolerance_are_treated_as_ties(spark):
    ranking = make_ranking(spark, [0, 1], [0.5, 0.5 + 1e-13])
    assert ranking.best_cuts([2])[0][2].ks == 1
    assert ranking.best_cuts([2], tolerance=1e-12)[0][2].ks == 0


@pytest.mark.parametrize("spread", [1.0, 1e-4], ids=["spread_out", "crowded"])
def test_exact_and_approx_metrics_match_brute_force(spark, spread):
    rng = np.random.default_rng(11)
    labels = rng.binomial(1, 0.3, 3_000)
    scores = np.where(
        rng.random(3_000) < 1 / 3, 0.5, 1 / (1 + np.exp(-spread * rng.normal(labels)))
    )
    auc = brute_force.auc(labels, scores)
    ks = brute_force.ks(labels, scores)

    ranking = make_ranking(spark, labels, scores)
    assert ranking.metrics()[0][2:] == pytest.approx(
        (auc, ks, brute_force.average_precision(labels, scores)), abs=1e-12
    )
    assert ranking.best_cuts()[0][200].threshold == pytest.approx(
        brute_force.best_threshold(labels, scores, 200), abs=1e-14
    )
    (estimate,) = ranking.estimates()
    ks_at_threshold = brute_force.ks_at_threshold(labels, scores, estimate.threshold)
    assert (estimate.auc, estimate.ks, ks_at_threshold) == pytest.approx(
        (auc, ks, ks), abs=0.002
    )


def test_auc_by_group_matches_spark_ml(spark):
    scored_df = spark.range(30_000).selectExpr(
        "if(id < 10, string(id), 'large') AS make",
        "int(id % 4 = 0) AS y",
        "round(abs(sin(id)) + int(id % 4 = 0) / 5, 4) AS proba",
    )
    auc_by_make = dict(auc_by_group(scored_df, ["make"], "y").collect())
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="proba", labelCol="y", numBins=0
    )
    assert auc_by_make.pop("large") == pytest.approx(
        evaluator.evaluate(scored_df.where("make = 'large'")), abs=1e-12
    )
    assert list(auc_by_make.values()) == [None] * 10


def test_approx_metrics_job_matches_exact_jobs_within_tolerance(
    spark, medium_dir, empty_dir
):
    exact_by_model = collect_by_key(
        jobs.roc_auc(spark, medium_dir).join(
            jobs.ks_statistic(spark, medium_dir), "model_name"
        ),
        "model_name",
    )
    for row in jobs.ranking_metrics_approx(spark, medium_dir).collect():
        expected = exact_by_model[row.model_name]
        assert row[1:5] == pytest.approx(
            (expected.n_pos, expected.n_neg, expected.auc, expected.ks), abs=0.002
        )
    assert {
        row[1:] for row in jobs.ranking_metrics_approx(spark, empty_dir).collect()
    } == {(0, 0, None, None, None)}


def test_two_sample_ks_matches_known_values(spark):
    first_df = spark.range(4).toDF("x")
    second_df = spark.range(2, 6).toDF("x")
    assert compare_samples(first_df, second_df, ["x"]).first() == (
        "x",
        4,
        4,
        0.5,
        2.0,
        pytest.approx(0.699374, abs=1e-6),
    )


class TestExplanation:
    MODEL = RiskModel(
        (FeatureScale("a", 0.0, 0.0, 1.0), FeatureScale("b", 0.0, 0.0, 1.0)),
        (2.0, -1.0),
        0.5,
        "l1",
    )

    @pytest.fixture
    def rows(self, spark):
        return spark.createDataFrame(
            [(2, 1.0, 3.0), (1, 1.0, 3.0), (3, -2.0, -3.0)],
            "id int, a double, b double",
        )

    def test_threshold_is_inclusive(self, spark):
        assert predict(
            spark.range(1).selectExpr("-0.25D AS a"), self.MODEL, "0.5D"
        ).first()[-2:] == (0.5, 1)

    def test_returns_valid_probability_on_overflow(self, spark):
        model = RiskModel(self.MODEL.scales, (2.0, -3.0), 0.0, "l1")
        assert (
            0
            <= predict(
                spark.range(1).selectExpr("1.7e308D AS a", "1.7e308D AS b"), model
            )
            .first()
            .proba
            <= 1
        )
