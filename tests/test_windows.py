"""Test that chunking a series preserves results and spreads skewed series across tasks."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.support import TINY_SKEW_LIMITS, assert_same_rows
from wearline.kernels.windows import WindowKernel, merge
from wearline.operators.joins import join_skewed
from wearline.operators.rolling import rolling_row_stats, rolling_range_stats
from wearline.operators.scan import (
    SeriesLayout,
    next_value,
    series_aggregate,
    previous_value,
    sum_preceding,
)
from wearline.session import overridden

EVENT_TIME = "if(events > 0, t, NULL)"
SCANS = {
    "earlier": sum_preceding("events"),
    "total": series_aggregate("sum", "events"),
    "start": series_aggregate("min", "t"),
    "end": series_aggregate("max", "t"),
    "next": next_value(EVENT_TIME),
    "previous": previous_value(EVENT_TIME),
}


@pytest.fixture(scope="module")
def frame():
    """Build two ordinary series and a skewed one with a burst, a gap, NaN and constant runs, and extreme outliers."""
    rng = np.random.default_rng(3)
    skewed_times = np.unique(
        np.concatenate(
            [
                rng.integers(-9_000, 9_000, 700),
                np.arange(500),
                rng.integers(40_000, 45_000, 300),
            ]
        )
    )
    times = {"busy": skewed_times, "steady": np.arange(0, 9_000, 100), "single": [5]}
    pdf = pd.concat(
        [pd.DataFrame({"series": name, "t": t}) for name, t in times.items()],
        ignore_index=True,
    )
    pdf["x"] = 1e6 + rng.normal(size=len(pdf))
    pdf.loc[200:330, "x"] = np.nan
    pdf.loc[1_000:1_150, "x"] = 0.1
    pdf.loc[[50, 600], "x"] = [1e15, np.inf]
    return pdf.assign(events=rng.binomial(2, 0.01, len(pdf)))


@pytest.fixture(scope="module")
def rows(spark, frame):
    return spark.createDataFrame(frame).repartition(3)


def brute_force_windows(frame, order_col, width):
    results = []
    for _, group in frame.groupby("series"):
        positions, x, events = (
            group[name].to_numpy() for name in (order_col, "x", "events")
        )
        for end in positions:
            in_window = (positions > end - width) & (positions <= end)
            values = x[in_window & np.isfinite(x)]
            stats = (
                [values.min(), values.max(), values.mean(), values.std()]
                if len(values)
                else [np.nan] * 3 + [0]
            )
            results.append([*stats, events[in_window].sum()])
    return np.array(results)


def collect_window_results(df, order_col):
    return (
        df.orderBy("series", order_col)
        .select("x_min", "x_max", "x_mean", "x_std", "events_sum")
        .toPandas()
    )


def native_window_scans(df):
    over_clause = "OVER (PARTITION BY series ORDER BY t ROWS BETWEEN"
    return df.selectExpr(
        "series",
        "t",
        f"coalesce(sum(events) {over_clause} UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier",
        "sum(events) OVER (PARTITION BY series) AS total",
        "min(t) OVER (PARTITION BY series) AS start",
        "max(t) OVER (PARTITION BY series) AS end",
        f"min({EVENT_TIME}) {over_clause} 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next",
        f"max({EVENT_TIME}) {over_clause} UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous",
    )


@pytest.mark.parametrize("chunk_rows", [10, 150, 100_000])
@pytest.mark.parametrize("width", [1, 700, 30_000])
def test_rolling_range_stats_match_brute_force(frame, rows, width, chunk_rows):
    layout = SeriesLayout(rows, ["series"], "t", reach=width, chunk_rows=chunk_rows)
    assert layout.has_cuts == (chunk_rows < len(frame))
    stats_df = rolling_range_stats(
        rows,
        layout,
        "t",
        width,
        keep=[],
        described=["x"],
        summed=["events"],
        scans=SCANS,
    )
    np.testing.assert_allclose(
        collect_window_results(stats_df, "t"),
        brute_force_windows(frame, "t", width),
        rtol=1e-9,
        atol=1e-9,
    )
    assert_same_rows(stats_df.select("series", "t", *SCANS), native_window_scans(rows))


@pytest.mark.parametrize("width", [1, 2, 9])
def test_rolling_row_stats_match_brute_force(spark, frame, width):
    numbered_pdf = frame.assign(row=frame.groupby("series").cumcount())
    df = spark.createDataFrame(numbered_pdf)
    stats_df = rolling_row_stats(
        df, ["series"], "row", width, keep=[], described=["x"], summed=["events"]
    )
    expected = brute_force_windows(numbered_pdf, "row", width)
    np.testing.assert_allclose(
        collect_window_results(stats_df, "row"), expected, rtol=1e-9, atol=1e-9
    )


@pytest.mark.parametrize("chunk_rows", [10, 100_000])
def test_scans_match_native_window_functions(rows, chunk_rows):
    layout = SeriesLayout(rows, ["series"], "t", chunk_rows=chunk_rows)
    assert_same_rows(
        layout.scan(rows, "t", SCANS).select("series", "t", *SCANS),
        native_window_scans(rows),
    )


def test_oversized_chunk_summaries_are_chunked_recursively(rows):
    layout = SeriesLayout(rows, ["series"], "t", chunk_rows=100, fan_in=3)
    scanned_df = layout.scan(rows, "t", SCANS).select("series", "t", *SCANS)
    assert (
        "_outside__outside_earlier"
        in scanned_df._jdf.queryExecution().optimizedPlan().toString()
    )
    assert_same_rows(scanned_df, native_window_scans(rows))


@pytest.mark.parametrize(
    "position", ["id", "-id * id * id", "exp(-id / 500)", "1 + id * 2.3e-16D"]
)
def test_chunks_are_ordered_and_bounded_for_any_position_distribution(spark, position):
    df = spark.range(4_000).selectExpr("1 AS series", f"{position} AS t")
    chunked_pdf = (
        SeriesLayout(df, ["series"], "t", chunk_rows=5)
        .locate(df, "t", "chunk")
        .toPandas()
        .sort_values("t")
    )
    assert (
        chunked_pdf.chunk.is_monotonic_increasing
        and chunked_pdf.chunk.value_counts().max() <= 10
    )


def test_chunking_handles_more_series_than_fetch_limit(spark, monkeypatch):
    monkeypatch.setattr("wearline.operators.scan._FETCHED_SERIES", 1_000)
    df = spark.range(45_000).selectExpr(
        "if(id < 44000, id % 1100, id) AS series", "id AS t", "id % 7 DIV 6 AS events"
    )
    layout = SeriesLayout(df, ["series"], "t", chunk_rows=8)
    assert layout.cut_series(df).count() == 44_000
    assert (
        layout.locate(df, "t", "chunk")
        .groupBy("series", "chunk")
        .count()
        .toPandas()["count"]
        .max()
        <= 16
    )
    assert_same_rows(
        layout.scan(df, "t", SCANS).select("series", "t", *SCANS),
        native_window_scans(df),
    )


def test_burst_is_spread_across_chunks_at_window_entry_and_expiry(spark):
    width = 10**9
    df = spark.range(300_000).selectExpr(
        "if(id < 150000, 0, id % 500) AS series", "if(id < 100000, id, id * 50000) AS t"
    )
    layout = SeriesLayout(df, ["series"], "t", reach=width, chunk_rows=2_000)
    chunked_df = layout.locate(layout.locate(df, "t", "own"), f"t + {width}", "expiry")
    for chunk_col in ("own", "expiry"):
        assert (
            chunked_df.groupBy("series", chunk_col)
            .count()
            .selectExpr("max(count)")
            .first()[0]
            <= 4_000
        )


def test_skew_join_with_aggregated_lookup_matches_plain_join_and_splits_hot_key(spark):
    df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 < 2, 0, nullif(id % 100, 5)) AS key"
    )
    lookup_df = (
        spark.range(100)
        .selectExpr("id % 50 AS key")
        .groupBy("key")
        .count()
        .hint("merge")
    )
    with overridden(spark, TINY_SKEW_LIMITS):
        joined_df = join_skewed(df, lookup_df, ["key"], "left")
        assert_same_rows(
            joined_df, df.join(lookup_df, "key", "left").select(joined_df.columns)
        )
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("width", [1, 50, 700, 30_000])
def test_window_kernel_merges_once_for_any_width(frame, width, monkeypatch):
    merge_calls = []
    skewed_pdf = frame[frame.series == "busy"]
    monkeypatch.setattr("wearline.kernels.windows._LONG_WINDOW", 1)
    monkeypatch.setattr(
        "wearline.kernels.windows.merge",
        lambda *args: merge_calls.append(1) or merge(*args),
    )
    kernel = WindowKernel(["series"], "t", ["t"], width, ["x"], ["events"], {})
    actual = (
        kernel.windows(pa.Table.from_pandas(skewed_pdf.assign(_own=True)), None)
        .drop_columns("t")
        .to_pandas()
    )
    np.testing.assert_allclose(
        actual, brute_force_windows(skewed_pdf, "t", width), rtol=1e-9, atol=1e-9
    )
    assert len(merge_calls) == 1


def test_identical_short_windows_produce_identical_stats():
    periodic_values = np.tile([186.47, 171.02, 203.91, 184.45, 166.3], 40)
    table = pa.table(
        {"t": np.arange(200), "x": periodic_values, "_own": np.full(200, True)}
    )
    actual = (
        WindowKernel([], "t", ["t"], 8, ["x"], [], {}).windows(table, None).to_pandas()
    )
    assert len(actual[7:].drop_duplicates(["x_mean", "x_std"])) == 5
