"""Save and load models.

A model folder contains two small Parquet tables that any tool can read: ``saved_models`` with one row per
model, and ``model_features`` with each feature's index, median, scaling parameters and coefficient. The columns
``revision`` (which links the two tables of one save), ``threshold`` and ``settings`` are optional.
"""

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from wearline.errors import ModelError
from wearline.functions.sql import literal
from wearline.operators.calibration import CALIBRATION_SCHEMA
from wearline.operators.columns import create_small_df
from wearline.operators.model import DEFAULT_THRESHOLD, SERVED_MODEL, RiskModel
from wearline.operators.preprocess import FeatureScale, Scales
from wearline.session import run_concurrently
from wearline.sources.reports import read_json, write_json
from wearline.sources.storage import exists, write_table

_SCHEMAS = {
    "saved_models": "model_name string, revision string, penalty string, "
    "intercept double, threshold double, settings string",
    "model_features": "model_name string, revision string, idx int, feature string, "
    "impute_median double, scaler_mean double, scaler_std double, coef double",
}

# Models are inlined into queries as literals, so reject a folder with more coefficients than this.
_MAX_ROWS = 10_000

SELECTED_FEATURES_FILE = "selected_features.json"


def save_model(spark: SparkSession, model: RiskModel, folder: str) -> None:
    """Write all artifacts needed for scoring, overwriting any models already saved in the folder."""
    model_key = (model.name, uuid.uuid4().hex)
    model_row = (
        *model_key,
        model.penalty,
        model.intercept,
        model.threshold,
        json.dumps(dict(model.settings)),
    )
    feature_rows = [
        (*model_key, idx, *astuple(scale), model.coefficients[idx])
        for idx, scale in enumerate(model.scales)
    ]

    def write_rows(table: str, rows: Sequence[tuple]) -> DataFrame:
        return write_table(
            create_small_df(spark, rows, _SCHEMAS[table]).coalesce(1),
            f"{folder}/{table}.parquet",
        )

    run_concurrently(
        spark,
        lambda: write_rows("saved_models", [model_row]),
        lambda: write_rows("model_features", feature_rows),
    )
    write_json(spark, model.describe(), f"{folder}/model.json")


def load_models(
    spark: SparkSession, folder: str, name: str | None = None
) -> list[RiskModel]:
    """Load all models in the folder, or only the named one. Raise ModelError if anything scoring needs is missing."""
    model_rows, feature_rows = run_concurrently(
        spark, *(partial(_read_rows, spark, folder, table, name) for table in _SCHEMAS)
    )
    if not model_rows:
        raise ModelError(
            f"{folder} has no model" + (f" named '{name}'" if name else "")
        )
    return [
        _build_model(
            model, [row for row in feature_rows if row.model_name == model.model_name]
        )
        for model in model_rows
    ]


def load_model(spark: SparkSession, folder: str, name: str = SERVED_MODEL) -> RiskModel:
    """Load the named model, defaulting to the served model."""
    return load_models(spark, folder, name)[0]


def load_without_intercept(
    spark: SparkSession, folder: str, name: str = SERVED_MODEL
) -> RiskModel:
    """Load a partial model from ``model_features`` only, for record alignment and risk attribution but not scoring."""
    feature_rows = _read_rows(spark, folder, "model_features", name)
    if not feature_rows:
        raise ModelError(f"{folder} has no model named '{name}'")
    placeholders = {
        "penalty": "",
        "intercept": 0.0,
        "threshold": None,
        "settings": None,
    }
    return _build_model(
        Row(model_name=name, revision=feature_rows[0].revision, **placeholders),
        feature_rows,
    )


def load_selected_features(
    spark: SparkSession, folder: str, model: RiskModel
) -> list[str]:
    """Load the selected features saved with the model, falling back to the model's ordered feature list."""
    return read_json(spark, f"{folder}/{SELECTED_FEATURES_FILE}") or model.features


def save_scales(spark: SparkSession, scales: Scales, path: str) -> None:
    """Write fitted medians, means and standard deviations as JSON, for preprocessing other records."""
    write_json(spark, [vars(scale) for scale in scales], path)


def load_scales(spark: SparkSession, path: str) -> Scales:
    """Load the scaling parameters written by `save_scales`."""
    entries = read_json(spark, path)
    if entries is None:
        raise ModelError(f"There is no saved scaling at {path}")
    return tuple(FeatureScale(**entry) for entry in entries)


def save_calibration(calibration_df: DataFrame, folder: str) -> DataFrame:
    """Write the calibration steps from `fit_calibration` and return the stored table."""
    return write_table(calibration_df, f"{folder}/calibration.parquet")


def load_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Load the table written by `save_calibration`, which `calibrate` can apply to any scores from the same model."""
    if not exists(spark, f"{folder}/calibration.parquet/_SUCCESS"):
        raise ModelError(f"{folder} has no saved calibration")
    return spark.read.schema(CALIBRATION_SCHEMA).parquet(
        f"{folder}/calibration.parquet"
    )


def _read_rows(
    spark: SparkSession, folder: str, table: str, name: str | None
) -> list[Row]:
    path = f"{folder}/{table}.parquet"
    if not exists(spark, path):
        raise ModelError(
            f"{folder} has no table '{table}'; train and save a model first"
        )
    df = spark.read.schema(_SCHEMAS[table]).parquet(path)
    rows = (
        df.where(f"model_name = {literal(name)}" if name else "true")
        .coalesce(1)
        .take(_MAX_ROWS + 1)
    )
    if len(rows) > _MAX_ROWS:
        raise ModelError(
            f"Table '{table}' has over {_MAX_ROWS} rows; load its models by name"
        )
    return rows


def _build_model(model: Row, feature_rows: Sequence[Row]) -> RiskModel:
    def is_finite(value: float | None) -> bool:
        return value is not None and math.isfinite(value)

    if not is_finite(model.intercept):
        raise ModelError(f"Model '{model.model_name}' has no intercept")
    if not feature_rows or {row.idx for row in feature_rows} != set(
        range(len(feature_rows))
    ):
        raise ModelError(f"Model '{model.model_name}' has no complete feature order")
    if any(row.revision != model.revision for row in feature_rows):
        raise ModelError(
            f"Model '{model.model_name}' was only half replaced; save it again"
        )
    sorted_rows = sorted(feature_rows, key=lambda row: row.idx)
    for row in sorted_rows:
        for field in ("impute_median", "scaler_mean", "scaler_std", "coef"):
            if not is_finite(row[field]) or (field == "scaler_std" and row[field] <= 0):
                raise ModelError(
                    f"Model '{model.model_name}' has no usable {field} for '{row.feature}'"
                )
    return RiskModel(
        scales=tuple(
            FeatureScale(
                row.feature, row.impute_median, row.scaler_mean, row.scaler_std
            )
            for row in sorted_rows
        ),
        coefficients=tuple(row.coef for row in sorted_rows),
        intercept=model.intercept,
        penalty=model.penalty,
        name=model.model_name,
        threshold=DEFAULT_THRESHOLD if model.threshold is None else model.threshold,
        settings=json.loads(model.settings or "{}"),
    )
