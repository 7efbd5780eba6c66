import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import INF, NAN
from wearline.kernels.distribution import RangeKernel
from wearline.operators.columns import create_small_df
from wearline.operators.distribution import RangeStats, Distribution, column_quantiles
from wearline.operators.ranking import Ranking
from wearline.plans import exploration, preparation

QUANTILE_LEVELS = [0, 0.01, 0.3, 0.5, 0.99, 1]


@pytest.fixture(scope="module")
def frame():
    rng, n = np.random.default_rng(5), 6_001
    return pd.DataFrame(
        {
            "signed": rng.normal(size=n),
            "heavy_tailed": np.exp(rng.uniform(-300, 300, n)),
            "crowded": 1e6 + rng.normal(size=n),
            "a_third_tied": np.where(
                rng.random(n) < 1 / 3, 0.7, 0.7 + rng.normal(size=n) * 1e-9
            ),
            "with_gaps": rng.choice([NAN, INF, -INF, 0.0, -0.0, 2.0], n),
        }
    )


@pytest.fixture(scope="module", params=[50, 100_000], ids=["divided", "whole"])
def values(spark, frame, request):
    df = spark.createDataFrame(frame).repartition(3)
    return Distribution(
        df,
        list(frame),
        ["true", "signed > 1"],
        "crowded > 1e6",
        max_range_rows=request.param,
    )


def iter_series(frame):
    for subset in (frame, frame[frame.signed > 1]):
        for name in frame:
            finite = subset[np.isfinite(subset[name])]
            yield finite[name], finite.crowded > 1e6, len(subset) - len(finite)


def test_quantiles_are_exact(frame, values):
    expected = [
        np.quantile(series, QUANTILE_LEVELS) for series, *_ in iter_series(frame)
    ]
    np.testing.assert_allclose(values.quantiles(QUANTILE_LEVELS), expected, rtol=1e-12)


def test_first_pass_computes_summary_statistics(frame, values):
    for summary, (series, is_positive, n_missing) in zip(
        values.summaries, iter_series(frame), strict=True
    ):
        assert summary[:5] == (
            len(series),
            is_positive.sum(),
            series.min(),
            series.max(),
            n_missing,
        )
        assert (summary.mean, summary.std) == pytest.approx(
            (series.mean(), series.std()), rel=1e-8, abs=1e-9
        )


def test_cumulative_counts_are_exact(frame, values):
    actual = values.cumulative().orderBy("series", "range_id", "place").toPandas()
    for (_, counts), (series, is_positive, _) in zip(
        actual.groupby("series"), iter_series(frame), strict=True
    ):
        expected = is_positive.groupby(series).agg(["size", "sum"])
        np.testing.assert_array_equal(counts.value, expected.index)
        np.testing.assert_array_equal(counts[["n", "pos"]], expected)
        np.testing.assert_array_equal(
            counts[["below", "pos_below"]], expected.cumsum() - expected
        )


def test_range_partition_size_is_bounded(spark, frame):
    distribution = Distribution(
        spark.createDataFrame(frame), ["crowded", "a_third_tied"], max_range_rows=200
    )
    assert (
        distribution.cumulative()
        .groupBy("range_id", "part")
        .count()
        .selectExpr("max(count)")
        .first()[0]
        <= 400
    )


def test_rows_collected_to_driver_do_not_grow_with_input_size(spark, monkeypatch):
    df_class = type(spark.range(1))
    collected_counts = []

    def with_row_counter(action):
        def wrapper(df):
            collected_counts[-1] += len(result := action(df))
            return result

        return wrapper

    for name in ("collect", "toArrow"):
        monkeypatch.setattr(df_class, name, with_row_counter(getattr(df_class, name)))
    for n in (20_000, 200_000):
        collected_counts.append(0)
        scores_df = spark.range(n).selectExpr(
            f"0.5 + id / {2 * n} AS score", "id % 2 AS y"
        )
        (metrics,) = Ranking(scores_df, "y", ["score"], max_range_rows=40).metrics()
        assert metrics.auc == pytest.approx(0.5 + 1 / n, abs=1e-12)
    assert 0 < collected_counts[1] <= collected_counts[0] < 300


def test_ranges_are_inclusive_and_may_overlap_or_be_empty(spark):
    distribution = Distribution(spark.range(10), ["id"], positive="id % 2 = 1")
    assert distribution.count([[(2, 5), (-INF, 2.5), (3.2, 3.4), (5, 4)]]) == [
        [(4, 2, 2, 5), (3, 1, 0, 2), RangeStats(), RangeStats()]
    ]


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.none() | st.floats(-1e100, 1e100), max_size=30),
    st.sampled_from(QUANTILE_LEVELS),
)
def test_column_quantiles_match_numpy(spark, numbers, level):
    non_null = [number for number in numbers if number is not None]
    actual = column_quantiles(
        create_small_df(spark, zip(numbers), "x double"), ["x"], level
    )
    assert actual == pytest.approx(
        {"x": np.quantile(non_null, level)} if non_null else {}, rel=1e-12
    )


def is_close_in_rank(estimate, values, level):
    return (values < estimate).mean() <= level + 0.001 and (
        values <= estimate
    ).mean() >= level - 0.001


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_approx_quartiles_are_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    readings = pd.read_parquet(f"{data_dir}/telemetry.parquet").drop(
        columns=["datetime", "ingested_at"]
    )
    groups = (
        readings.melt("machine_id")
        .query("abs(value) < inf")
        .groupby(["machine_id", "variable"])
        .value
    )
    summaries = exploration.numeric_summary_approx(spark, data_dir).collect()
    assert len(summaries) == groups.ngroups
    for row in summaries:
        series = groups.get_group((row.machine_id, row.sensor))
        assert (row.n, row.mean, row.minimum, row.maximum) == pytest.approx(
            (len(series), series.mean(), series.min(), series.max())
        )
        assert row.std == (pytest.approx(series.std()) if row.n > 1 else None)
        assert all(
            is_close_in_rank(row[name], series, q)
            for name, q in [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]
        )


def test_approx_medians_and_caps_are_within_rank_error_bound(spark, medium_dir):
    records = pd.read_parquet(f"{medium_dir}/scoring_records.parquet")
    for row in preparation.medians_and_caps_approx(spark, medium_dir).collect():
        series = records[row.feature][np.isfinite(records[row.feature])]
        class0 = series[records.fail_next_14d == 0]
        assert (row.n_values, row.n_class0) == (len(series), len(class0))
        assert is_close_in_rank(row.impute_median, series, 0.5) and is_close_in_rank(
            row.cap, class0, 0.99
        )


def test_metrics_on_dense_scores_avoid_per_score_rows_and_chunked_scan(
    spark, monkeypatch
):
    for name in ("cumulative", "_accumulate_crowded"):
        monkeypatch.delattr(Distribution, name)
    n = 60_000
    df = spark.range(n).selectExpr(f"0.5 + id / {500 * n} AS score", "id % 2 AS y")
    (metrics,) = Ranking(df, "y", ["score"], max_range_rows=5_000).metrics()
    true_positives = np.arange(1, n // 2 + 1)
    assert metrics == pytest.approx(
        (
            n / 2,
            n / 2,
            0.5 + 1 / n,
            2 / n,
            np.mean(true_positives / (2 * true_positives - 1)),
        ),
        abs=1e-12,
    )


def test_range_kernel_sorts_only_values_in_range(monkeypatch):
    values = np.arange(1_000.0)[::-1].copy()
    sort_sizes = []
    original_sort = np.sort
    batch = pa.record_batch(
        {"positive": values % 2 == 1, "member": values != 501, "value": values}
    )
    kernel = RangeKernel(
        1, {"series": np.array([0]), "lo": np.array([500.0]), "hi": np.array([503.0])}
    )
    monkeypatch.setattr(
        np, "sort", lambda array: sort_sizes.append(len(array)) or original_sort(array)
    )
    (counts,) = kernel.count_values(iter([batch]))
    assert counts.to_pylist() == [
        {"range_id": 0, "value": [500, 502, 503], "n": [1, 1, 1], "pos": [0, 0, 1]}
    ]
    assert max(sort_sizes) == 3


def test_pass_that_splits_one_bin_refines_all_quantiles(spark, monkeypatch):
    shuffle_sizes = []
    original_accumulate = Distribution._accumulate

    def spy_accumulate(self, bins, ranks):
        shuffle_sizes.append(bins.n.sum())
        return original_accumulate(self, bins, ranks)

    monkeypatch.setattr(Distribution, "_accumulate", spy_accumulate)
    df = spark.range(6_000).selectExpr("if(id < 2000, 1 + id / 1e6, 2 + id / 5e4) AS x")
    (actual,) = Distribution(df, ["x"], max_range_rows=1_000).quantiles(QUANTILE_LEVELS)
    assert (
        actual
        == pytest.approx(np.quantile(df.toPandas().x, QUANTILE_LEVELS), rel=1e-12)
        and sum(shuffle_sizes) < 100
    )
