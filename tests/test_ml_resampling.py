"""Test that resampling stages apply only when fitting a Chain, never when scoring."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import CrossValidator

from tests.support import NAN
from wearline import ml
from wearline.errors import TrainingError
from wearline.operators.sampling import undersample
from wearline.plans import pipelines
from wearline.sources.models import load_model

COLUMNS = ["wear", "heat"]


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(6)
    wear, heat = rng.lognormal(size=(2, 300))
    columns = {"wear": wear, "heat": np.where(rng.random(300) < 0.1, NAN, heat)}
    return pd.DataFrame(
        {"id": range(300), "label": rng.binomial(1, 0.15, 300), **columns}
    )


@pytest.fixture(scope="module")
def rows(spark, frame):
    return spark.createDataFrame(frame).coalesce(1).cache()


@pytest.fixture
def chain(spark):
    stages = [
        VectorAssembler(inputCols=COLUMNS, outputCol="raw", handleInvalid="keep"),
        ml.ClassCapper(featuresCol="raw", quantile=0.9),
        ml.Undersampler(keyCols=["id"]),
        ml.Standardiser(inputCol="raw", outputCol="features"),
    ]
    return ml.Chain(stages=stages)


def test_resampling_applies_to_fit_but_not_transform(frame, rows, chain):
    _, capper, sampler, _ = chain.getStages()
    resampled_model, baseline_model = chain.fit(
        rows, [{}, {capper.quantile: 1.0, sampler.ratio: math.inf}]
    )

    capped_pdf = frame[COLUMNS].copy()
    is_negative = frame.label == 0
    capped_pdf[is_negative] = capped_pdf[is_negative].clip(
        upper=capped_pdf[is_negative].quantile(0.9), axis=1
    )
    sampled_ids = [row.id for row in undersample(rows, ["id"], "label").collect()]
    assert len(sampled_ids) == 3 * frame.label.sum()
    np.testing.assert_allclose(
        baseline_model.stages[-1].getOrDefault("means"), frame[COLUMNS].mean()
    )

    expected = (
        (frame[COLUMNS] - capped_pdf.loc[sampled_ids].mean())
        / capped_pdf.loc[sampled_ids].std(ddof=0)
    ).wear
    scored_rows = sorted(
        resampled_model.transform(rows.drop("label")).select("id", "features").collect()
    )
    np.testing.assert_allclose([row.features[0] for row in scored_rows], expected)
    np.testing.assert_allclose(
        resampled_model.stages[-1].getOrDefault("means"),
        capped_pdf.loc[sampled_ids].mean(),
    )


def test_rejects_plain_pipeline_and_out_of_range_quantile(rows, chain):
    with pytest.raises(TrainingError, match="must be a stage of a Chain"):
        Pipeline(stages=chain.getStages()).fit(rows)
    with pytest.raises(ValueError, match="quantile must be"):
        chain.fit(rows, {chain.getStages()[1].quantile: 99.0})


def test_cross_validator_round_trip_preserves_chain_and_resampler_params(
    chain, tmp_path
):
    grid = [{chain.getStages()[2].ratio: ratio} for ratio in (1.0, 3.0)]
    CrossValidator(
        estimator=chain, estimatorParamMaps=grid, evaluator=ml.RankingEvaluator()
    ).save(f"{tmp_path}/search")
    loaded_cv = CrossValidator.load(f"{tmp_path}/search")
    _, capper, sampler, _ = loaded_cv.getEstimator().getStages()
    assert (
        type(loaded_cv.getEstimator()) is ml.Chain
        and capper.getOrDefault("quantile") == 0.9
    )
    assert [params[sampler.ratio] for params in loaded_cv.getEstimatorParamMaps()] == [
        1.0,
        3.0,
    ]


def test_tune_resampling_reports_and_saves_best_model(spark, small_dir, tmp_path):
    report_df = pipelines.tune_resampling(
        spark, small_dir, tmp_path, cap_quantiles=[0.99], grid=[0.05], n_folds=2
    )
    report = report_df.toPandas()
    assert (
        list(report.ratio) == [math.inf, 2.0]
        and report.mean_auc.nunique() == 2
        and report.mean_auc.min() > 0.6
    )
    assert list(report.index[report.is_best]) == [report.mean_ks.idxmax()]
    exported_model = ml.risk_model_of(ml.load_pipeline(spark, f"{tmp_path}/chain"))
    assert load_model(spark, str(tmp_path)).coefficients == exported_model.coefficients


def test_tune_resampling_overrides_arrow_batch_size_and_restores_session_conf(
    spark, small_dir, monkeypatch
):
    session = spark.newSession()
    original_conf = session.conf.getAll

    def raise_with_batch_size(*_):
        raise InterruptedError(
            session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        )

    monkeypatch.setattr(ml, "cross_validate", raise_with_batch_size)
    with pytest.raises(InterruptedError, match=str(2**31 - 1)):
        pipelines.tune_resampling(session, small_dir)
    assert session.conf.getAll == original_conf
