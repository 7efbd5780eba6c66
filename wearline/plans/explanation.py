"""Jobs that explain the saved models with SHAP values, using the labelled records as the background dataset.

Models are loaded from `model_dir`, which defaults to the data directory.
"""

from pyspark.sql import DataFrame, SparkSession

from wearline.operators.explain import Explainer
from wearline.operators.model import SERVED_MODEL
from wearline.operators.sampling import filter_labelled
from wearline.plans.scoring import read_records_and_models
from wearline.schema import LABEL_COL, RECORD_ID_COL
from wearline.sources.models import load_without_intercept
from wearline.sources.tables import read_records

__all__ = ["linear_shap", "shap_waterfall", "shap_global"]


def linear_shap(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    model_name: str = SERVED_MODEL
) -> DataFrame:
    """Compute per-feature SHAP values for every record's predicted risk, in log-odds."""
    records, explainer = _load_records_and_explainer(
        spark, data_dir, model_dir, model_name
    )
    return explainer.attributions(records, [RECORD_ID_COL]).drop("idx")


def shap_waterfall(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    model_name: str = SERVED_MODEL
) -> DataFrame:
    """Return the SHAP values of the highest-risk record, ranked by absolute contribution."""
    records, explainer = _load_records_and_explainer(
        spark, data_dir, model_dir, model_name
    )
    return explainer.waterfall(records, [RECORD_ID_COL])


def shap_global(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    model_name: str = SERVED_MODEL
) -> DataFrame:
    """Summarise the magnitude and direction of each feature's effect on a saved model's predictions."""
    model = load_without_intercept(spark, model_dir or data_dir, model_name)
    records = read_records(spark, data_dir, required=())
    return (
        Explainer.against(model, filter_labelled(records, LABEL_COL))
        .summary(records)
        .drop("idx")
    )


def _load_records_and_explainer(
    spark: SparkSession, data_dir: str, model_dir: str | None, model_name: str
) -> tuple[DataFrame, Explainer]:
    records, (model,) = read_records_and_models(spark, data_dir, model_dir, model_name)
    return records, Explainer.against(model, filter_labelled(records, LABEL_COL))
