"""Test that Spark ML pipelines convert to equivalent risk models and that unsupported pipelines are rejected."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml import feature as builtin
from pyspark.ml.classification import LogisticRegression

from tests.support import NAN
from wearline import ml
from wearline.errors import ModelError
from wearline.ml.base import positive_class_score
from wearline.ml.classification import build_logistic_model
from wearline.operators.model import RiskModel, predict
from wearline.operators.preprocess import FeatureScale
from wearline.plans import pipelines
from wearline.sources.models import load_model

COLUMNS = ["load", "flat", "heat"]
SCALES = (
    FeatureScale("volt_mean_14d", 170.0, 171.5, 4.0),
    FeatureScale("odd `name`, (1D)", -1e-7, 0.0, 2.5e12),
)
MODEL = RiskModel(SCALES, (0.8, -0.3), -1.25, "l1", threshold=0.41)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(2)
    load, heat = rng.normal(size=(2, 200))
    columns = {
        "load": 50 + 7 * load,
        "flat": 3.0,
        "heat": np.where(rng.random(200) < 0.2, NAN, heat),
    }
    pdf = pd.DataFrame(
        {"label": rng.binomial(1, 1 / (1 + np.exp(-load - heat))), **columns}
    )
    return spark.createDataFrame(pdf).coalesce(1).cache()


@pytest.fixture(scope="module")
def filling(rows):
    imputed_cols = [f"{name}_filled" for name in COLUMNS]
    imputer = builtin.Imputer(inputCols=COLUMNS, outputCols=imputed_cols)
    return Pipeline(
        stages=[
            imputer,
            builtin.VectorAssembler(inputCols=imputed_cols, outputCol="raw"),
        ]
    ).fit(rows)


def assert_predictions_match(pipeline, rows):
    scored_df = predict(pipeline.transform(rows), ml.risk_model_of(pipeline))
    pdf = scored_df.select(
        "proba", "pred", "prediction", positive_class_score(scored_df).alias("expected")
    ).toPandas()
    np.testing.assert_allclose(
        pdf.proba, pdf.expected, rtol=0, atol=1e-12, equal_nan=False
    )
    assert list(pdf.pred) == list(pdf.prediction)


@pytest.mark.parametrize(
    "kind, params",
    [
        (builtin.StandardScaler, {}),
        (builtin.StandardScaler, {"withMean": True, "withStd": False}),
        (builtin.RobustScaler, {"withCentering": True}),
        (builtin.MinMaxScaler, {"min": -1.0, "max": 3.0}),
    ],
)
def test_converts_builtin_scalers_including_constant_feature(
    rows, filling, kind, params
):
    scaler = kind(inputCol="raw", outputCol="features", **params).fit(
        filling.transform(rows)
    )
    assert_predictions_match(
        PipelineModel(
            [filling, scaler, build_logistic_model("given", [0.1, 0.7, -0.9], -0.4)]
        ),
        rows,
    )


def test_converts_feature_selection_reordering_and_imputation_after_scaling(rows):
    stages = [
        builtin.VectorAssembler(
            inputCols=COLUMNS, outputCol="raw", handleInvalid="keep"
        ),
        builtin.MinMaxScaler(inputCol="raw", outputCol="unit"),
        ml.MedianImputer(inputCol="unit", outputCol="filled"),
        builtin.VarianceThresholdSelector(featuresCol="filled", outputCol="varying"),
        builtin.VectorSlicer(inputCol="varying", outputCol="swapped", indices=[1, 0]),
        builtin.StandardScaler(inputCol="swapped", outputCol="features", withMean=True),
        LogisticRegression(maxIter=2, threshold=0.3),
    ]
    pipeline = Pipeline(stages=stages).fit(rows)
    assert ml.risk_model_of(pipeline).features == ["heat", "load"]
    assert_predictions_match(pipeline, rows)


def test_exported_model_round_trips_exactly(spark):
    assert ml.risk_model_of(ml.portable_pipeline(MODEL)) == MODEL


def test_rejects_unsupported_pipelines(filling):
    def make_assembler(*input_cols):
        return builtin.VectorAssembler(inputCols=list(input_cols), outputCol="features")

    filtered_sql = (
        ml.portable_pipeline(MODEL).stages[0].getStatement() + " WHERE load > 0"
    )
    unsupported_cases = [
        (
            "cannot express",
            [filling, builtin.Normalizer(inputCol="raw", outputCol="features")],
        ),
        ("cannot express", [builtin.SQLTransformer(statement=filtered_sql)]),
        (
            "fills the missing values of heat",
            [filling, make_assembler("load_filled", "heat")],
        ),
        ("none of them twice", [filling, make_assembler("load_filled", "load_filled")]),
        ("from numeric columns", []),
    ]
    for expected_error, stages in unsupported_cases:
        with pytest.raises(ModelError, match=expected_error):
            ml.risk_model_of(
                PipelineModel([*stages, build_logistic_model("given", [1.0, 1.0], 0.0)])
            )


def test_import_pipeline_saves_model_only_if_scores_match(
    spark, small_dir, tmp_path, monkeypatch
):
    model = replace(MODEL, scales=SCALES[:1], coefficients=(0.8,))
    pipeline_path = ml.save_pipeline(
        spark, ml.portable_pipeline(model), f"{tmp_path}/pipeline"
    )
    scores_df = pipelines.import_pipeline(
        spark, small_dir, pipeline_path, f"{tmp_path}/served"
    )
    assert scores_df.count() == len(
        pd.read_parquet(f"{small_dir}/scoring_records.parquet")
    )

    monkeypatch.setattr(ml, "risk_model_of", lambda _: replace(model, intercept=-1.2))
    with pytest.raises(ModelError, match="differs from the pipeline"):
        pipelines.import_pipeline(spark, small_dir, pipeline_path, f"{tmp_path}/served")
    assert load_model(spark, f"{tmp_path}/served") == model
