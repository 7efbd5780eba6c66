"""Jobs that prepare feature records for training: imputation, scaling, capping, sampling and splitting."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wearline.operators import preprocess, sampling
from wearline.operators.columns import nullify_non_finite
from wearline.operators.distribution import column_quantiles
from wearline.operators.sampling import FOLD, SEED, SPLIT
from wearline.schema import LABEL_COL, RECORD_ID_COL, SENSOR_FEATURES, TIME_COL
from wearline.session import run_concurrently
from wearline.sources.models import save_scales
from wearline.sources.reports import write_csv, write_json
from wearline.sources.storage import resolve_output_folder
from wearline.sources.tables import read_labelled_records, read_records

__all__ = [
    "median_impute",
    "standard_scale",
    "winsorize_class0",
    "winsor_ks_report",
    "medians_and_caps_approx",
    "sample_records",
    "stratified_split",
    "chronological_split",
    "stratified_folds",
    "undersample_negatives",
    "class_weights",
]

_RECORD_COLUMNS = [RECORD_ID_COL, *SENSOR_FEATURES]


def median_impute(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute each feature's missing values with its exact median.

    Writes ``medians.json``, which `preprocess.fill_missing` can apply to other records.
    """
    records = read_records(spark, data_dir).selectExpr(*_RECORD_COLUMNS)
    medians = dict.fromkeys(SENSOR_FEATURES) | column_quantiles(
        records, SENSOR_FEATURES, 0.5
    )
    write_json(
        spark, medians, f"{resolve_output_folder(spark, output_dir)}/medians.json"
    )
    return preprocess.fill_missing(records, medians)


def standard_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute and standardise the features to produce a model's design matrix.

    Writes ``scales.json``, which `load_scales` reads back for `preprocess.standardise`.
    """
    records = read_records(spark, data_dir).selectExpr(*_RECORD_COLUMNS)
    scales = preprocess.fit_scales(records, SENSOR_FEATURES)
    save_scales(
        spark, scales, f"{resolve_output_folder(spark, output_dir)}/scales.json"
    )
    empty_features = set(SENSOR_FEATURES).difference(scale.feature for scale in scales)
    return preprocess.standardise(nullify_non_finite(records, empty_features), scales)


def winsorize_class0(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cap_quantile: float = preprocess.CAP_QUANTILE,
) -> DataFrame:
    """Cap upper outliers in the negative (non-failing) class at that class's quantile, and write ``caps.json``."""
    records = read_labelled_records(spark, data_dir).selectExpr(
        *_RECORD_COLUMNS, LABEL_COL
    )
    caps = dict.fromkeys(SENSOR_FEATURES) | preprocess.fit_caps(
        records, SENSOR_FEATURES, LABEL_COL, cap_quantile
    )
    write_json(spark, caps, f"{resolve_output_folder(spark, output_dir)}/caps.json")
    return preprocess.apply_caps(records, caps, LABEL_COL)


def winsor_ks_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cap_quantile: float = preprocess.CAP_QUANTILE,
) -> DataFrame:
    """Run a per-feature KS test of capped against uncapped negative-class values, and write ``capping_ks.csv``."""
    records = read_labelled_records(spark, data_dir)
    caps = preprocess.fit_caps(records, SENSOR_FEATURES, LABEL_COL, cap_quantile)
    report_df = preprocess.measure_capping_effect(
        records, SENSOR_FEATURES, caps, LABEL_COL
    )
    write_csv(report_df, f"{resolve_output_folder(spark, output_dir)}/capping_ks.csv")
    return report_df


def medians_and_caps_approx(
    spark: SparkSession, data_dir: str, *, cap_quantile: float = preprocess.CAP_QUANTILE
) -> DataFrame:
    """Estimate the imputation medians and class 0 caps from histograms, with a rank error of at most 0.1%."""
    return preprocess.estimate_medians_and_caps(
        read_records(spark, data_dir), SENSOR_FEATURES, LABEL_COL, cap_quantile
    )


def sample_records(
    spark: SparkSession, data_dir: str, *, size: int = 5_000, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible, fixed-size uniform sample of records for plotting and inspection."""
    return sampling.sample_fixed_size(
        read_records(spark, data_dir), [RECORD_ID_COL], size, seed
    ).selectExpr(*_RECORD_COLUMNS, LABEL_COL)


def stratified_split(
    spark: SparkSession, data_dir: str, *, test_size: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Randomly split the labelled records into training and test sets, stratified by label."""
    records = read_labelled_records(spark, data_dir)
    return sampling.split_stratified(
        records, [RECORD_ID_COL], LABEL_COL, test_size, seed
    ).selectExpr(RECORD_ID_COL, LABEL_COL, SPLIT)


def chronological_split(
    spark: SparkSession, data_dir: str, *, test_size: float = 0.2
) -> DataFrame:
    """Split the labelled records by time, with a gap of one label horizon between the training and test sets."""
    records = read_labelled_records(spark, data_dir)
    return sampling.split_chronologically(records, test_size).selectExpr(
        RECORD_ID_COL, TIME_COL, LABEL_COL, SPLIT
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, *, n_folds: int = 3, seed: int = SEED
) -> DataFrame:
    """Randomly assign the labelled records to cross-validation folds, stratified by label."""
    records = read_labelled_records(spark, data_dir)
    return sampling.assign_folds(
        records, [RECORD_ID_COL], LABEL_COL, n_folds, seed
    ).selectExpr(RECORD_ID_COL, LABEL_COL, FOLD)


def undersample_negatives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    ratio: float = 2.0,
    seed: int = SEED,
) -> DataFrame:
    """Keep all positive (failing) records and sample `ratio` times as many negatives.

    Writes the class counts and their ratio, before and after undersampling, to ``class_ratio.json``.
    """
    records = read_labelled_records(spark, data_dir).selectExpr(
        *_RECORD_COLUMNS, LABEL_COL
    )
    sampled_df = sampling.undersample(records, [RECORD_ID_COL], LABEL_COL, ratio, seed)
    class_counts = run_concurrently(
        spark,
        *[partial(sampling.class_sizes, df, LABEL_COL) for df in (records, sampled_df)],
    )
    report = {
        phase: {
            "negatives": n_neg,
            "positives": n_pos,
            "ratio": n_neg / n_pos if n_pos else None,
        }
        for phase, (n_neg, n_pos) in zip(("before", "after"), class_counts)
    }
    write_json(
        spark, report, f"{resolve_output_folder(spark, output_dir)}/class_ratio.json"
    )
    return sampled_df


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a balanced class weight to each labelled record so that both classes contribute equally to training."""
    return sampling.with_class_weights(
        read_labelled_records(spark, data_dir).selectExpr(RECORD_ID_COL, LABEL_COL),
        LABEL_COL,
    )
