import math

import numpy as np
import pandas as pd
import pytest

from tests.support import INF, timestamp_at, column
from wearline.errors import TrainingError
from wearline.operators import preprocess, sampling
from wearline.operators.preprocess import FeatureScale
from wearline.plans import preparation
from wearline.schema import LABEL_COL
from wearline.sources.models import load_scales
from wearline.sources.reports import read_json


def make_labelled_df(spark, n_negative, n_positive):
    return spark.range(n_negative + n_positive).selectExpr(
        "id", f"int(id >= {n_negative}) AS y"
    )


def selection_rate_by_quarter(is_selected):
    return [quarter.mean() for quarter in np.array_split(np.asarray(is_selected), 4)]


def test_fit_scales_matches_hand_computed_values(spark):
    values = [
        (1.0, 5.0, None),
        (2.0, 5.0, None),
        (INF, None, None),
        (4.0, 5.0, None),
        (10.0, 5.0, None),
    ]
    df = spark.createDataFrame(values, "x double, flat double, absent double")
    x_scale, constant_scale = preprocess.fit_scales(df, df.columns)
    assert (
        x_scale.impute_median,
        x_scale.scaler_mean,
        x_scale.scaler_std,
    ) == pytest.approx((3, 4, math.sqrt(10)))
    assert constant_scale == FeatureScale("flat", 5.0, 5.0, 1.0)


def test_capping_matches_hand_computed_values(spark):
    df = spark.createDataFrame(
        [(1.0, 0), (2.0, 0), (3.0, 0), (4.0, 0), (100.0, 0), (200.0, 1)],
        "x double, y int",
    )
    caps = preprocess.fit_caps(df, ["x"], "y", 0.75)
    assert column(preprocess.apply_caps(df, caps, "y"), "x", "x") == [
        1,
        2,
        3,
        4,
        4,
        200,
    ]
    assert preprocess.measure_capping_effect(df, ["x"], caps, "y").first()[:4] == (
        "x",
        5,
        4.0,
        0.2,
    )


def test_saved_medians_and_scales_apply_to_new_records(spark, small_dir, tmp_path):
    preparation.median_impute(spark, small_dir, tmp_path)
    preparation.standard_scale(spark, small_dir, tmp_path)
    medians = read_json(spark, f"{tmp_path}/medians.json")
    scales = load_scales(spark, f"{tmp_path}/scales.json")
    all_null_df = spark.range(1).selectExpr(
        *[f"double(NULL) AS {name}" for name in medians]
    )
    assert preprocess.fill_missing(all_null_df, medians).first().asDict() == medians
    expected = [(medians[s.feature] - s.scaler_mean) / s.scaler_std for s in scales]
    assert list(preprocess.standardise(all_null_df, scales).first()) == expected


def test_winsorization_writes_caps_and_ks_report(spark, small_dir, tmp_path):
    preparation.winsorize_class0(spark, small_dir, tmp_path)
    preparation.winsor_ks_report(spark, small_dir, tmp_path)
    report = pd.read_csv(next(tmp_path.glob("capping_ks.csv/part-*.csv")))
    assert report.ks_stat.is_monotonic_decreasing
    assert dict(zip(report.feature, report.cap)) == pytest.approx(
        read_json(spark, f"{tmp_path}/caps.json")
    )


@pytest.mark.parametrize(
    ("n_0", "n_1"), [(0, 0), (1, 0), (2, 2), (11, 4), (1_001, 332)]
)
def test_splits_and_folds_have_exact_sizes(spark, n_0, n_1):
    pdf = sampling.assign_folds(
        sampling.split_stratified(make_labelled_df(spark, n_0, n_1), ["id"], "y"),
        ["id"],
        "y",
    ).toPandas()
    test_pdf = pdf[pdf.split == "test"]
    assert len(test_pdf) == -(-len(pdf) // 5)
    assert abs(test_pdf.y.sum() - len(test_pdf) * n_1 / max(len(pdf), 1)) < 1
    for subset in (pdf, pdf[pdf.y == 0], pdf[pdf.y == 1]):
        assert np.ptp(np.bincount(subset.fold.astype(int), minlength=3)) <= 1


@pytest.mark.parametrize(
    ("n_1", "ratio", "kept"), [(3, 2, 9), (3, 4, 13), (3, 1.5, 7), (0, 2, 0)]
)
def test_undersampling_keeps_every_positive(spark, n_1, ratio, kept):
    sampled_df = sampling.undersample(
        make_labelled_df(spark, 10, n_1), ["id"], "y", ratio
    )
    assert sampling.class_sizes(sampled_df, "y") == (kept - n_1, n_1)


@pytest.mark.parametrize("odd_label", ["-1", "NULL"])
def test_undersampling_rejects_non_binary_labels(spark, odd_label):
    with pytest.raises(TrainingError, match="must be 0 or 1"):
        sampling.undersample(
            spark.range(9).selectExpr("id", f"if(id = 0, {odd_label}, id % 2) AS y"),
            ["id"],
            "y",
        )


def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark):
    df = make_labelled_df(spark, 300, 100)

    def collect_sample(input_df, seed):
        sampled_df = sampling.sample_fixed_size(
            sampling.split_stratified(input_df, ["id"], "y", seed=seed),
            ["id"],
            50,
            seed,
        )
        return sorted(sampled_df.collect())

    assert (
        collect_sample(df, 1)
        == collect_sample(df.orderBy("y", ascending=False).repartition(7), 1)
        != collect_sample(df, 2)
    )


def test_sampling_is_not_biased_by_record_id(spark, medium_dir, tmp_path):
    records = pd.read_parquet(f"{medium_dir}/scoring_records.parquet").sort_values(
        "record_id"
    )
    sample = preparation.sample_records(spark, medium_dir).toPandas()
    assert sample.record_id.nunique() == len(sample) == 5_000
    assert selection_rate_by_quarter(
        records.record_id.isin(sample.record_id)
    ) == pytest.approx([5_000 / len(records)] * 4, abs=0.035)

    split = (
        preparation.stratified_split(spark, medium_dir).orderBy("record_id").toPandas()
    )
    tolerance = 4 / math.sqrt(len(split))
    assert selection_rate_by_quarter(split.split == "test") == pytest.approx(
        [0.2] * 4, abs=tolerance
    )
    folds = (
        preparation.stratified_folds(spark, medium_dir).orderBy("record_id").toPandas()
    )
    assert (folds.fold.diff() == 0).mean() == pytest.approx(1 / 3, abs=tolerance)

    undersampled = preparation.undersample_negatives(
        spark, medium_dir, tmp_path
    ).toPandas()
    is_sampled = records[records[LABEL_COL] == 0].record_id.isin(undersampled.record_id)
    assert selection_rate_by_quarter(is_sampled) == pytest.approx(
        [is_sampled.mean()] * 4, abs=tolerance
    )
    report = read_json(spark, f"{tmp_path}/class_ratio.json")
    assert report["before"]["ratio"] > report["after"]["ratio"] == 2


def test_chronological_split_leaves_gap_and_keeps_tied_timestamps_together(spark):
    df = spark.createDataFrame(
        [(timestamp_at(hour),) for hour in (0, 1, 2, 3, 3, 3, 3, 3, 3, 4)],
        "datetime timestamp_ntz",
    )
    splits = column(
        sampling.split_chronologically(df, gap_hours=2), "split", "datetime"
    )
    assert splits == ["train"] * 2 + ["gap"] * 7 + ["test"]
