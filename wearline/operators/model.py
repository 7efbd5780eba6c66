"""Failure risk model and scoring functions."""

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from wearline.functions.numeric import sigmoid
from wearline.functions.sql import array, literal, quoted
from wearline.operators.columns import column_name_at, create_small_df
from wearline.operators.preprocess import Scales

SERVED_MODEL = "baseline"

# Decision threshold for models saved without one, and result messages indexed by predicted class.
DEFAULT_THRESHOLD = 0.393
MESSAGES = (
    "It is unlikely to fail in the next 14 days.",
    "It will probably fail in the next 14 days.",
)


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression model with the imputation and scaling parameters used in training.

    Parameters are inlined into the query as literals, so scoring needs no join, shuffle or Python worker and
    works on both batch and streaming DataFrames.
    """

    scales: Scales
    coefficients: tuple[float, ...]
    intercept: float
    penalty: str
    name: str = SERVED_MODEL
    threshold: float = DEFAULT_THRESHOLD
    settings: Mapping[str, object] = field(default_factory=dict, compare=False)

    @property
    def features(self) -> list[str]:
        """The feature names, in model order."""
        return [scale.feature for scale in self.scales]

    def effects(self, df: DataFrame) -> list[str]:
        """Return SQL expressions for each feature's contribution to the log-odds."""
        return [
            f"{literal(coef)} * {scale.standardised(df)}" if coef else "0D"
            for scale, coef in zip(self.scales, self.coefficients)
        ]

    def log_odds(self, df: DataFrame) -> str:
        """Return a SQL expression for the log-odds of failure. If effects overflow with opposite signs, the sum is 0."""
        return (
            f"({literal(self.intercept)} + nanvl({' + '.join(self.effects(df))}, 0D))"
        )

    def probability(self, df: DataFrame) -> str:
        """Return a SQL expression for the probability of failure."""
        return sigmoid(self.log_odds(df))

    def describe(self) -> dict[str, object]:
        """Return the model's settings and feature order as a JSON-serializable dict."""
        metadata = {
            "model_name": self.name,
            "penalty": self.penalty,
            "threshold": self.threshold,
        }
        return {**metadata, **self.settings, "feature_order": self.features}


def predict(df: DataFrame, model: RiskModel, threshold: str | None = None) -> DataFrame:
    """Add ``proba`` and the predicted class ``pred``. A `threshold` SQL expression overrides the model's threshold."""
    scored_df = df.selectExpr("*", f"{model.probability(df)} AS proba")
    return scored_df.selectExpr(
        "*", f"int(proba >= {threshold or literal(model.threshold)}) AS pred"
    )


def with_message(predictions_df: DataFrame) -> DataFrame:
    """Add a human-readable ``message`` for each prediction."""
    return predictions_df.selectExpr(
        "*", f"if(pred = 1, {literal(MESSAGES[1])}, {literal(MESSAGES[0])}) AS message"
    )


def score_with_models(
    df: DataFrame, models: Sequence[RiskModel], keep: Sequence[str]
) -> DataFrame:
    """Score with all models in a single scan, returning ``model_name``, ``proba`` and ``pred`` per row and model."""
    scores = array(
        f"struct({literal(m.name)}, {m.probability(df)}, {literal(m.threshold)})"
        for m in models
    )
    passthrough_cols = list(map(quoted, keep))
    scored_df = df.selectExpr(
        *passthrough_cols, f"inline({scores}) AS (model_name, proba, _threshold)"
    )
    return scored_df.selectExpr(
        *passthrough_cols, "model_name", "proba", "int(proba >= _threshold) AS pred"
    )


def get_highest_risk_rows(
    df: DataFrame, models: Sequence[RiskModel], key_col: str
) -> DataFrame:
    """Return the key and ``proba`` of each model's highest-scoring row, breaking ties by lowest key."""
    top_rows_expr = array(
        f"min(struct(-{model.probability(df)} AS negated, {quoted(key_col)} AS id))"
        for model in models
    )
    top_rows_df = (
        df.selectExpr(f"{top_rows_expr} AS best")
        .selectExpr("posexplode(best) AS (idx, top)")
        .where("top IS NOT NULL")
    )
    name_expr = column_name_at([model.name for model in models])
    return top_rows_df.selectExpr(
        f"{name_expr} AS model_name",
        f"top.id AS {quoted(key_col)}",
        "-top.negated AS proba",
    )


def melt_model_features(
    df: DataFrame, scales: Scales, key_cols: Sequence[str]
) -> DataFrame:
    """Unpivot the features to long format, in model order, with each ``raw_value`` and its standardised value ``z``."""
    feature_structs = array(
        f"struct({idx}, {literal(scale.feature)}, {scale.raw(df)}, {scale.standardised(df)})"
        for idx, scale in enumerate(scales)
    )
    return df.selectExpr(
        *map(quoted, key_cols),
        f"inline({feature_structs}) AS (idx, feature, raw_value, z)",
    )


def coefficient_table(
    spark: SparkSession, model: RiskModel, candidates: Sequence[str] | None = None
) -> DataFrame:
    """Return each feature's preprocessing parameters and coefficient, sorted by descending absolute coefficient.

    ``idx`` is the feature's index in the model or, if given, in the `candidates` that the model was fitted from.
    """
    ranked_coefs = sorted(
        enumerate(model.coefficients), key=lambda entry: -abs(entry[1])
    )
    rows = []
    for rank, (idx, coef) in enumerate(ranked_coefs, start=1):
        feature, *preprocessing = astuple(model.scales[idx])
        feature_idx = (candidates or model.features).index(feature)
        rows.append((feature, feature_idx, *preprocessing, coef, model.intercept, rank))
    return create_small_df(
        spark,
        rows,
        "feature string, idx int, impute_median double, scaler_mean double, scaler_std double, "
        "coef double, intercept double, abs_rank int",
    )
