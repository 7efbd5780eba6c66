"""Feature imputation, standardisation and outlier capping."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

from pyspark.sql import DataFrame

from wearline.functions.numeric import EDGE_TOLERANCE, finite, kolmogorov_tail
from wearline.functions.sql import literal, literal_array, quoted
from wearline.operators.columns import (
    aggregate,
    materialize_report,
    reindex_by_feature,
    melt,
    create_small_df,
    with_columns,
)
from wearline.operators.distribution import (
    Distribution,
    SeriesSummary,
    column_quantiles,
)

CAP_QUANTILE = 0.99
CAPPING_SCHEMA = "feature string, n bigint, cap double, ks_stat double, p_value double"


@dataclass(frozen=True)
class FeatureScale:
    """Imputation and standardisation parameters for one feature."""

    feature: str
    impute_median: float
    scaler_mean: float
    scaler_std: float

    def raw(self, df: DataFrame) -> str:
        """Return SQL for the feature value, or null if it is not finite or `df` has no column of that exact name."""
        return (
            finite(f"double({quoted(self.feature)})")
            if self.feature in df.columns
            else "double(NULL)"
        )

    def filled(self, df: DataFrame) -> str:
        """Return SQL for the feature with missing values imputed with the median."""
        return f"coalesce({self.raw(df)}, {literal(self.impute_median)})"

    def standardised(self, df: DataFrame) -> str:
        """Return SQL for the z-score of the imputed feature."""
        return f"(({self.filled(df)} - {literal(self.scaler_mean)}) / {literal(self.scaler_std)})"


Scales = tuple[FeatureScale, ...]


def fit_scales(df: DataFrame, features: Sequence[str]) -> Scales:
    """Compute each feature's exact median, and its mean and population standard deviation after median imputation.

    Constant features get a standard deviation of 1. Features with no finite values are omitted.
    """
    return fit_subset_scales(df, features, ["true"])[0]


def fit_subset_scales(
    df: DataFrame, features: Sequence[str], subsets: Sequence[str]
) -> list[Scales]:
    """Compute `fit_scales` for each filter condition in `subsets`, sharing passes over the data.

    Every result has the same features. A feature missing from only some subsets is a constant 0 in those subsets.
    """
    distribution = Distribution(df, list(map(quoted, features)), subsets)
    stats = list(
        zip(cycle(features), distribution.summaries, distribution.quantiles([0.5]))
    )
    non_empty = {name for name, summary, _ in stats if summary.n}
    scales = (
        _compute_feature_scale(name, summary, *median)
        for name, summary, median in stats
        if name in non_empty
    )
    return [tuple(islice(scales, len(non_empty))) for _ in subsets]


def fit_moments(df: DataFrame, features: Sequence[str]) -> Scales:
    """Fit scales in a single pass using mean imputation. A feature with no values becomes a constant 0."""
    summaries = Distribution(df, list(map(quoted, features))).summaries
    return tuple(
        _compute_feature_scale(name, summary, summary.mean or 0.0)
        for name, summary in zip(features, summaries)
    )


def _compute_feature_scale(
    feature: str, summary: SeriesSummary, median: float = 0.0
) -> FeatureScale:
    """Compute a feature's scale by combining the moments of its observed and imputed values."""
    if summary.lo == summary.hi:
        return FeatureScale(feature, median, median, 1.0)
    n_rows = summary.n + summary.missing
    delta = median - summary.mean
    mean = summary.mean + delta * summary.missing / n_rows
    sum_squares = summary.squares + delta * delta * summary.n * summary.missing / n_rows
    return FeatureScale(feature, median, mean, math.sqrt(sum_squares / n_rows) or 1.0)


def fill_missing(df: DataFrame, medians: Mapping[str, float | None]) -> DataFrame:
    """Impute null, NaN and infinite values with each column's median."""
    imputed = {
        name: f"coalesce({finite(quoted(name))}, {literal(median)})"
        for name, median in medians.items()
    }
    return with_columns(df, imputed)


def standardise(df: DataFrame, scales: Scales) -> DataFrame:
    """Replace each feature with its imputed and standardised value."""
    return with_columns(df, {scale.feature: scale.standardised(df) for scale in scales})


def fit_caps(
    df: DataFrame, features: Sequence[str], label: str, level: float = CAP_QUANTILE
) -> dict[str, float]:
    """Return each feature's exact `level` quantile in class 0, omitting features with no finite values there."""
    return column_quantiles(df.where(f"{quoted(label)} = 0"), features, level)


def apply_caps(
    df: DataFrame, caps: Mapping[str, float | None], label: str
) -> DataFrame:
    """Clip class 0 values to their cap. Failure rows are not clipped because their outliers carry the signal."""
    capped = {}
    for name, cap in caps.items():
        value = finite(quoted(name))
        capped[name] = (
            f"if({quoted(label)} = 0 AND {value} > {literal(cap)}, {literal(cap)}, {value})"
        )
    return with_columns(df, capped)


def measure_capping_effect(
    df: DataFrame, features: Sequence[str], caps: Mapping[str, float], label: str
) -> DataFrame:
    """Run a two-sample KS test per feature on class 0 before and after capping, largest statistic first.

    The two CDFs are identical below the cap and differ most at the cap, so the statistic equals
    the fraction of values above the cap and can be computed without a sort.
    """
    cap = f"double({literal_array(caps.get(name) for name in features)}[idx])"
    stats_df = aggregate(
        melt(df.where(f"{quoted(label)} = 0"), features),
        ["idx"],
        {
            "n": "count(value)",
            "ks_stat": f"try_divide(count_if(value > {cap} + {EDGE_TOLERANCE}), count(value))",
        },
    )
    p_value = kolmogorov_tail("sqrt(n / 2) * ks_stat")
    return materialize_report(
        reindex_by_feature(stats_df, features)
        .selectExpr(
            "feature",
            "coalesce(n, 0) AS n",
            f"{cap} AS cap",
            "ks_stat",
            f"{p_value} AS p_value",
        )
        .sortWithinPartitions("ks_stat", "feature", ascending=[False, True])
    )


def estimate_medians_and_caps(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    level: float = CAP_QUANTILE,
    max_error: float = 0.001,
) -> DataFrame:
    """Estimate imputation medians and class 0 caps within relative rank error `max_error`, without shuffling values."""
    n_features = len(features)
    distribution = Distribution(
        df, list(map(quoted, features)), ["true", f"{quoted(label)} = 0"]
    )
    counts = [summary.n for summary in distribution.summaries]
    estimates = distribution.estimates(
        [0.5] * n_features + [level] * n_features, max_error
    )
    return create_small_df(
        df.sparkSession,
        zip(
            features,
            counts[:n_features],
            counts[n_features:],
            estimates[:n_features],
            estimates[n_features:],
        ),
        "feature string, n_values bigint, n_class0 bigint, impute_median double, cap double",
    )
