"""Table and column profiling: summary statistics, histograms and box plot statistics.

Null, NaN and infinite values are ignored unless stated otherwise.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from wearline.functions.numeric import EDGE_TOLERANCE, finite
from wearline.functions.sql import array, literal, literal_array, quoted
from wearline.operators.columns import (
    aggregate,
    find_columns,
    reindex_by_feature,
    melt,
    column_name_at,
    create_small_df,
    union_all,
)
from wearline.operators.distribution import RangeStats, Distribution
from wearline.operators.quality import count_rule_matches
from wearline.schema import TIME_COL

QUARTILES = (0.25, 0.5, 0.75)

# The relative rank error of `percentile_approx` is at most 1 / accuracy.
_SKETCH_ACCURACY = 5_000


def summarise_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, column count and time range of each table."""

    def summarise_table(name: str, df: DataFrame) -> DataFrame:
        time_expr = (
            TIME_COL if TIME_COL in df.columns else "CAST(NULL AS TIMESTAMP_NTZ)"
        )
        size_exprs = {
            "table_name": literal(name),
            "n_rows": "count(*)",
            "n_columns": literal(len(df.columns)),
        }
        return aggregate(
            df,
            [],
            {
                **size_exprs,
                "first_time": f"min({time_expr})",
                "last_time": f"max({time_expr})",
            },
        )

    return union_all(summarise_table(name, df) for name, df in tables.items())


def get_top_rows(
    df: DataFrame, order_by: Sequence[str], limit: int, rank_col: str = "row_no"
) -> DataFrame:
    """Return the first `limit` rows by ascending `order_by`, numbered from 1. Each task keeps only its local top N."""
    top_df = df.orderBy(*map(F.expr, order_by)).limit(limit)
    return top_df.selectExpr(
        f"row_number() OVER (ORDER BY {', '.join(order_by)}) AS {rank_col}", "*"
    )


def count_missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rank each table's columns by their null and NaN count. Infinite values do not count as missing."""

    def count_missing(name: str, df: DataFrame) -> DataFrame:
        float_cols = set(find_columns(df, of_type=(DoubleType, FloatType)))
        rules = {
            column: (
                "{0} IS NULL OR isnan({0})" if column in float_cols else "{0} IS NULL"
            ).format(quoted(column))
            for column in df.columns
        }
        return count_rule_matches(df, rules).selectExpr(
            f"{literal(name)} AS table_name", "*"
        )

    return union_all(count_missing(name, df) for name, df in tables.items()).selectExpr(
        "table_name",
        "rule AS column_name",
        "n AS n_missing",
        "try_divide(n, n_rows) AS missing_share",
        "row_number() OVER (PARTITION BY table_name ORDER BY n DESC, rule) AS missing_rank",
    )


def category_counts(tables_by_column: Mapping[str, DataFrame]) -> DataFrame:
    """Return the count and proportion of each non-null value, given a mapping of column name to source table."""
    values_df = union_all(
        df.selectExpr(
            f"{literal(name)} AS column_name", f"string({quoted(name)}) AS category"
        )
        for name, df in tables_by_column.items()
    )
    counts_df = aggregate(
        values_df.where("category IS NOT NULL"),
        ["column_name", "category"],
        {"n": "count(*)"},
    )
    totals_df = F.broadcast(aggregate(counts_df, ["column_name"], {"total": "sum(n)"}))
    return counts_df.join(totals_df, "column_name").selectExpr(
        "column_name", "category", "n", "n / total AS share"
    )


def summarise(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each column."""
    distribution = Distribution(df, list(map(quoted, columns)))
    records = [
        (
            name,
            summary.n,
            summary.mean,
            summary.std,
            summary.lo,
            *(quartiles or [None] * 3),
            summary.hi,
        )
        for name, summary, quartiles in zip(
            columns, distribution.summaries, distribution.quantiles(QUARTILES)
        )
    ]
    return create_small_df(
        df.sparkSession,
        records,
        "column_name string, n bigint, mean double, std double, "
        "minimum double, q1 double, median double, q3 double, maximum double",
    )


def summarise_approx(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute the `summarise` statistics per group in one pass, with approximate quartiles from a mergeable sketch.

    Scales to any number of groups. In a time-ordered table each partition holds a few rows from many groups, so
    partial sketches would be larger than the input. Rows are therefore rebalanced by group first, which also
    splits skewed groups.
    """

    def build_summary_expr(x: str) -> str:
        return f"""struct(
            count({x}) AS n,
            if(min({x}) = max({x}), min({x}), avg({x})) AS mean,
            if(min({x}) = max({x}) AND count({x}) > 1, 0D, stddev_samp({x})) AS std,
            min({x}) AS minimum,
            percentile_approx({x}, {literal_array(QUARTILES)}, {_SKETCH_ACCURACY}) AS q,
            max({x}) AS maximum)"""

    group_cols = list(map(quoted, by))
    summaries = array(
        build_summary_expr(finite(f"double({quoted(name)})")) for name in columns
    )
    stat_exprs = [
        "s.n",
        "s.mean",
        "s.std",
        "s.minimum",
        "s.q[0] AS q1",
        "s.q[1] AS median",
        "s.q[2] AS q3",
        "s.maximum",
    ]
    return (
        aggregate(df.hint("rebalance", *by), by, {"summaries": summaries})
        .selectExpr(*group_cols, "posexplode(summaries) AS (idx, s)")
        .where("s.n > 0")
        .selectExpr(
            *group_cols, f"{column_name_at(columns)} AS column_name", *stat_exprs
        )
    )


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 50) -> DataFrame:
    """Return an equal-width histogram over each column's range, including empty bins. The last bin is closed."""
    values = [finite(f"double({quoted(name)})") for name in columns]
    (min_max,) = df.selectExpr(
        array(f"array(min({value}), max({value}))" for value in values)
    ).first()
    ranges = [
        (lo, hi) if lo is None or lo < hi else (lo - 0.5, hi + 0.5)
        for lo, hi in min_max
    ]
    lo, hi = (f"double({literal_array(bounds)}[idx])" for bounds in zip(*ranges))
    bin_expr = f"int(least(width_bucket(value + {literal(EDGE_TOLERANCE)}, {lo}, {hi}, {bins}), {bins}))"
    binned_df = (
        melt(df, columns)
        .where("value IS NOT NULL")
        .selectExpr("idx", f"{bin_expr} AS bin")
    )
    counts = {
        (idx, bin_number): n
        for idx, bin_number, n in binned_df.groupBy("idx", "bin").count().collect()
    }
    records = [
        (columns[idx], bin_number, *edges, counts.get((idx, bin_number), 0))
        for idx, value_range in enumerate(ranges)
        if None not in value_range
        for bin_number, edges in enumerate(
            pairwise(np.linspace(*value_range, bins + 1).tolist()), start=1
        )
    ]
    return create_small_df(
        df.sparkSession,
        records,
        "column_name string, bin int, lo double, hi double, n bigint",
    )


def event_rate_by_quantile(
    df: DataFrame, columns: Sequence[str], label: str, bins: int = 10
) -> DataFrame:
    """Return each column's class 1 rate per exact quantile bin. Duplicate edges are dropped and ties share a bin."""
    distribution = Distribution(
        df, list(map(quoted, columns)), positive=f"{quoted(label)} = 1"
    )
    edges = [
        sorted(set(quantiles))
        for quantiles in distribution.quantiles(
            [step / bins for step in range(bins + 1)]
        )
    ]
    rates = [
        (*bin_fields, stats.n, stats.pos / stats.n if stats.n else None)
        for *bin_fields, stats in _count_bins(distribution, columns, edges)
    ]
    schema = (
        "feature string, bin int, lo double, hi double, n bigint, event_rate double"
    )
    return create_small_df(df.sparkSession, rates, schema)


def _count_bins(
    distribution: Distribution, columns: Sequence[str], edges: Sequence[Sequence[float]]
) -> Iterator[tuple[str, int, float, float, RangeStats]]:
    """Yield the column name, bin number, edges and stats of each bin. Values on an inner edge go to the lower bin."""
    ranges = []
    for column_edges in edges:
        bounds = [
            -math.inf,
            *(edge + EDGE_TOLERANCE for edge in column_edges[1:-1]),
            math.inf,
        ]
        ranges.append(
            [(lo, math.nextafter(hi, -math.inf)) for lo, hi in pairwise(bounds)]
        )
    for name, column_edges, bin_stats in zip(
        columns, edges, distribution.count(ranges)
    ):
        for bin_number, ((lo, hi), stats) in enumerate(
            zip(pairwise(column_edges), bin_stats), start=1
        ):
            yield name, bin_number, lo, hi, stats


def box_statistics(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Return exact quartiles, whiskers within 1.5 IQR and the outlier count for each column and class (0 or 1)."""
    distribution = Distribution(
        df, list(map(quoted, columns)), [f"{quoted(label)} = 0", f"{quoted(label)} = 1"]
    )
    quartiles = distribution.quantiles(QUARTILES)

    def compute_fences(q1: float, _: float, q3: float) -> tuple[float, float]:
        margin = 1.5 * (q3 - q1) + EDGE_TOLERANCE
        return q1 - margin, q3 + margin

    inlier_stats = distribution.count(
        [[compute_fences(*box)] if box else [] for box in quartiles]
    )
    records = []
    for (cls, name), summary, box, stats in zip(
        product((0, 1), columns), distribution.summaries, quartiles, inlier_stats
    ):
        for inliers in stats:
            whiskers = min(box[0], inliers.lo), max(box[2], inliers.hi)
            records.append(
                (name, cls, summary.n, *box, *whiskers, summary.n - inliers.n)
            )
    return create_small_df(
        df.sparkSession,
        records,
        f"column_name string, {quoted(label)} int, n bigint, q1 double, median double, q3 double, "
        "whisker_lo double, whisker_hi double, n_outliers bigint",
    )


def compare_classes(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Return each column's class 0 and class 1 means, ranked by signed difference, and its correlation with the label.

    For a binary label, Pearson's r follows from the mean difference, so one pass yields both and their signs agree.
    """
    long_df = melt(
        df.where(f"{quoted(label)} IN (0, 1)"), columns, [f"{quoted(label)} AS class"]
    )
    agg_exprs = {
        "n_missing": "count(*) - count(value)",
        "spread": "if(min(value) < max(value), stddev_pop(value), NULL)",
    }
    for cls in (0, 1):
        value_in_class = f"if(class = {cls}, value, NULL)"
        is_constant = f"min(value) = max(value) AND count({value_in_class}) > 0"
        agg_exprs[f"n_{cls}"] = f"count({value_in_class})"
        agg_exprs[f"mean_{cls}"] = (
            f"if({is_constant}, min(value), avg({value_in_class}))"
        )
    return reindex_by_feature(
        aggregate(long_df, ["idx"], agg_exprs), columns
    ).selectExpr(
        "feature",
        "coalesce(n_missing, 0) AS n_missing",
        "mean_0",
        "mean_1",
        "mean_1 - mean_0 AS diff",
        "row_number() OVER (ORDER BY mean_1 - mean_0 DESC NULLS LAST, idx) AS diff_rank",
        "try_divide((mean_1 - mean_0) * sqrt(double(n_0) * n_1), (n_0 + n_1) * spread) AS label_corr",
    )
