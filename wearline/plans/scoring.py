"""Jobs that score feature records and JSON requests with a saved model.

Models are loaded from `model_dir`, which defaults to `data_dir`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wearline.operators.model import (
    SERVED_MODEL,
    RiskModel,
    melt_model_features,
    predict,
    get_highest_risk_rows,
    with_message,
)
from wearline.operators.ranking import compare_samples
from wearline.schema import RECORD_ID_COL, SENSOR_FEATURES
from wearline.session import cached, run_concurrently
from wearline.sources import requests
from wearline.sources.models import load_model, load_models, load_without_intercept
from wearline.sources.requests import REQUEST_ID_COL
from wearline.sources.storage import (
    reserve_output_path,
    materialise,
    resolve_output_folder,
    write_table,
)
from wearline.sources.tables import read_labelled_records, read_records, read_table

__all__ = [
    "align_features",
    "score_batch",
    "top_risk",
    "validate_requests",
    "parse_request_records",
    "score_requests",
    "request_drift_ks",
]


def align_features(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    model_name: str = "compact",
) -> DataFrame:
    """Align records to a saved model's feature order. Absent features are null and unknown columns are ignored."""
    model = load_without_intercept(spark, model_dir or data_dir, model_name)
    return melt_model_features(
        read_records(spark, data_dir, required=()), model.scales, [RECORD_ID_COL]
    )


def score_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    model_name: str = SERVED_MODEL,
) -> DataFrame:
    """Compute each record's failure probability, predicted class and message, and write them to ``scores``."""
    records, (model,) = read_records_and_models(spark, data_dir, model_dir, model_name)
    scores_df = with_message(predict(records, model)).selectExpr(
        RECORD_ID_COL, "proba", "pred", "message"
    )
    return write_table(scores_df, f"{resolve_output_folder(spark, output_dir)}/scores")


def top_risk(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Return the record with the highest failure probability for each saved model, breaking ties by lowest ID."""
    return get_highest_risk_rows(
        *read_records_and_models(spark, data_dir, model_dir), RECORD_ID_COL
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every scoring request against the request schema, and report the reason for any rejection."""
    parsed_df = requests.parse_requests(read_table(spark, data_dir, "predict_requests"))
    return parsed_df.selectExpr(
        REQUEST_ID_COL, "status", "array_size(records) AS n_records", "threshold"
    )


def parse_request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the valid scoring requests into one typed feature row per record."""
    records = requests.explode_request_records(
        requests.parse_requests(read_table(spark, data_dir, "predict_requests"))
    )
    return records.where("record_idx IS NOT NULL").selectExpr(
        REQUEST_ID_COL, "record_idx", "received_at", *SENSOR_FEATURES
    )


def score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    model_name: str = SERVED_MODEL,
) -> DataFrame:
    """Deduplicate and score a backlog of JSON requests, applying each request's own threshold.

    Writes ``results``, ``responses`` (one JSON line per valid request) and ``quarantine/requests``.
    """
    model = load_model(spark, model_dir or data_dir, model_name)
    output_path = resolve_output_folder(spark, output_dir)
    return score_backlog(
        read_table(spark, data_dir, "predict_requests"),
        model,
        model.features,
        output_path,
    )


def request_drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift by comparing each feature's distribution in the scoring requests and the labelled records."""
    request_features_df = materialise(
        parse_request_records(spark, data_dir).selectExpr(*SENSOR_FEATURES)
    )
    drift_df = compare_samples(
        read_labelled_records(spark, data_dir), request_features_df, SENSOR_FEATURES
    )
    return drift_df.selectExpr(
        "feature",
        "n_first AS n_records",
        "n_second AS n_requests",
        "ks_stat",
        "mean_shift",
    )


def score_backlog(
    requests_df: DataFrame, model: RiskModel, features: Sequence[str], output_path: str
) -> DataFrame:
    """Score requests that may contain any of `features`, and return the results.

    Writes ``results``, ``responses`` and ``quarantine/requests`` under `output_path`.
    """
    spark = requests_df.sparkSession
    with cached(
        requests.parse_requests(requests_df, features, model.threshold)
    ) as parsed_df:
        results_df = write_table(
            requests.answer_requests(parsed_df, model, features),
            f"{output_path}/results",
        )
        run_concurrently(
            spark,
            lambda: requests.build_responses(results_df).write.json(
                reserve_output_path(spark, f"{output_path}/responses"), mode="overwrite"
            ),
            lambda: write_table(
                requests.get_rejected_requests(parsed_df),
                f"{output_path}/quarantine/requests",
            ),
        )
    return results_df


def read_records_and_models(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    model_name: str | None = None,
) -> tuple[DataFrame, list[RiskModel]]:
    """Load the records and the named model, or all models if none is named. Feature columns are optional."""
    records, models = run_concurrently(
        spark,
        lambda: read_records(spark, data_dir, required=()),
        lambda: load_models(spark, model_dir or data_dir, model_name),
    )
    return records, models
