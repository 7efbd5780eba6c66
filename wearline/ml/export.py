"""Saving and loading models in the native Spark ML format."""

import math
import re
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import SQLTransformer, StandardScalerModel, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import SparkSession

from wearline.errors import ModelError
from wearline.functions.numeric import finite
from wearline.functions.sql import literal, quoted
from wearline.ml.classification import build_logistic_model
from wearline.operators.model import RiskModel
from wearline.sources.storage import escape_glob, find, write_text

# Maps each imputed column to its source feature and imputation value.
Imputations = Mapping[str, tuple[str, float]]

_IMPUTATION_PATTERN = re.compile(
    r"double\(`((?:[^`]|``)*)`\), NULL\), \(([-+.e\d]+)D\)\) AS (filled_\d+)"
)


def portable_pipeline(model: RiskModel) -> PipelineModel:
    """Convert the model to a pipeline of built-in stages, which any Spark application can use without this library.

    The input must have a column for each of the model's features. The pipeline adds the standard ``features``,
    ``rawPrediction``, ``probability`` and ``prediction`` columns.
    """
    imputations = {
        f"filled_{idx}": (scale.feature, scale.impute_median)
        for idx, scale in enumerate(model.scales)
    }
    moments = [
        Vectors.dense([getattr(s, name) for s in model.scales])
        for name in ("scaler_std", "scaler_mean")
    ]
    java_class = "org.apache.spark.ml.feature.StandardScalerModel"
    scaler = StandardScalerModel(
        JavaWrapper._new_java_obj(
            java_class, StandardScalerModel._randomUID(), *moments
        )
    )
    scaler.set(scaler.withMean, True)
    classifier = build_logistic_model(
        LogisticRegressionModel._randomUID(), model.coefficients, model.intercept
    )
    classifier.set(classifier.elasticNetParam, float(model.penalty == "l1"))
    return PipelineModel(
        [
            SQLTransformer(statement=_build_imputation_sql(imputations)),
            VectorAssembler(inputCols=list(imputations), outputCol="filled_features"),
            scaler.setInputCol("filled_features").setOutputCol("features"),
            # Spark's threshold is exclusive (>), while a RiskModel's is inclusive (>=).
            classifier.setThreshold(math.nextafter(model.threshold, 0)),
            SQLTransformer(
                statement=f"SELECT * EXCEPT ({', '.join(imputations)}, filled_features) FROM __THIS__"
            ),
        ]
    )


def parse_imputations(stage: SQLTransformer) -> Imputations:
    """Parse the imputations from the first stage of a `portable_pipeline`. The result is empty for any other SQL."""
    matches = _IMPUTATION_PATTERN.findall(stage.getStatement())
    imputations = {
        name: (feature.replace("``", "`"), float(value))
        for feature, value, name in matches
    }
    return (
        imputations
        if stage.getStatement() == _build_imputation_sql(imputations)
        else {}
    )


def save_pipeline(spark: SparkSession, model: PipelineModel, folder: str) -> str:
    """Save the model as the folder's next version (1, 2, ...), and return a path for ``PipelineModel.load``.

    Earlier versions are retained, so concurrent readers are unaffected. A version is complete once its ``_SUCCESS``
    marker is written.
    """
    path = f"{folder}/{max(_list_versions(spark, folder, ''), default=0) + 1}"
    model.write().session(spark).save(path)
    write_text(spark, "", f"{path}/_SUCCESS")
    return path


def load_pipeline(
    spark: SparkSession, folder: str, version: int | None = None
) -> PipelineModel:
    """Load the given version, or the latest complete one. Raises `ModelError` if any part of it is missing."""
    complete_versions = _list_versions(spark, folder, "/_SUCCESS")
    if (
        version := version or max(complete_versions, default=1)
    ) not in complete_versions:
        raise ModelError(f"{folder} has no saved pipeline of version {version}")
    return read_pipeline(spark, f"{folder}/{version}")


def read_pipeline(spark: SparkSession, path: str) -> PipelineModel:
    """Load a pipeline written by ``PipelineModel.save``. Raises `ModelError` if any part is missing or unreadable."""
    try:
        return PipelineModel.read().session(spark).load(path)
    # Spark's reader raises a TypeError if the metadata folder exists but its file is missing.
    except (PySparkException, Py4JJavaError, TypeError) as error:
        raise ModelError(
            f"A part of the pipeline in {path} is missing or unreadable"
        ) from error


def _build_imputation_sql(imputations: Imputations) -> str:
    select_exprs = (
        f"coalesce({finite(f'double({quoted(feature)})')}, {literal(float(value))}) AS {name}"
        for name, (feature, value) in imputations.items()
    )
    return f"SELECT *, {', '.join(select_exprs)} FROM __THIS__"


def _list_versions(spark: SparkSession, folder: str, marker: str) -> list[int]:
    paths = find(spark, f"{escape_glob(folder)}/*{marker}")
    return [
        int(match[1])
        for path in paths
        if (match := re.search(rf"/(\d+){marker}$", path))
    ]
