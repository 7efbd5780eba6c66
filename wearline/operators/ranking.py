"""Ranking metrics for binary classification: ROC, KS, average precision and threshold selection."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.numeric import kolmogorov_tail, ratio
from wearline.functions.sql import literal_array, quoted
from wearline.kernels.distribution import RANKING_SUMS_SCHEMA, ranking_sums
from wearline.operators.columns import (
    aggregate,
    reindex_by_feature,
    create_small_df,
    union_all,
)
from wearline.operators.distribution import MAX_RANGE_ROWS, Distribution
from wearline.operators.scan import SeriesLayout, sum_preceding
from wearline.sources.storage import staged

# Tolerance for threshold comparisons where floating-point rounding should not affect the prediction.
SCORE_TOLERANCE = 1e-12

_KS_STATISTIC = "max(abs(try_divide(tp, n_pos) - try_divide(fp, n_neg)))"


class RankingMetrics(NamedTuple):
    """Class counts, ROC AUC, Kolmogorov-Smirnov statistic and average precision."""

    n_pos: int = 0
    n_neg: int = 0
    auc: float | None = None
    ks: float = 0.0
    ap: float = 0.0


class RankingEstimate(NamedTuple):
    """Class counts, with estimates of the AUC, the maximum TPR - FPR and a threshold that attains it."""

    n_pos: int
    n_neg: int
    auc: float | None = None
    ks: float | None = None
    threshold: float | None = None


class OperatingPoint(NamedTuple):
    """A threshold and its confusion matrix counts. The rate for an absent class is 0."""

    threshold: float
    tn: int
    fp: int
    fn: int
    tp: int

    @property
    def tpr(self) -> float:
        """True positive rate."""
        return self.tp / max(self.tp + self.fn, 1)

    @property
    def fpr(self) -> float:
        """False positive rate."""
        return self.fp / max(self.fp + self.tn, 1)

    @property
    def ks(self) -> float:
        """TPR - FPR, computed with a single division so that rounding does not break ties."""
        n_pos = max(self.tp + self.fn, 1)
        n_neg = max(self.fp + self.tn, 1)
        return (self.tp * n_neg - self.fp * n_pos) / (n_pos * n_neg)


class Ranking:
    """Evaluate a small number of score series against a binary label, one series per (subset, score) pair.

    `scores` and `subsets` are SQL expressions, and results are ordered by subset. Scores are not rounded or binned
    unless a method says so, and ties share a threshold. Rows without a finite score or a 0/1 label are excluded.
    """

    def __init__(
        self,
        df: DataFrame,
        label: str,
        scores: Sequence[str],
        subsets: Sequence[str] = ("true",),
        *,
        max_range_rows: int = MAX_RANGE_ROWS,
    ):
        labelled_df = df.where(f"{quoted(label)} IN (0, 1)")
        is_positive = f"{quoted(label)} = 1"
        self._scores = Distribution(
            labelled_df, scores, subsets, is_positive, max_range_rows=max_range_rows
        )
        self.n_pos = [summary.pos for summary in self._scores.summaries]
        self.n_neg = [summary.n - summary.pos for summary in self._scores.summaries]
        self._stored: dict[int, DataFrame] = {}

    @contextmanager
    def counted_once(self, series: int = 0) -> Iterator[None]:
        """Materialise a series' counts for reuse by its metrics and curves. Consume the curves inside the block."""
        with staged(
            self._scores.cumulative(series), dense=True, gradual=["value"]
        ) as cumulative_df:
            self._stored[series] = cumulative_df
            try:
                yield
            finally:
                del self._stored[series]

    def metrics(self) -> list[RankingMetrics]:
        """Return exact metrics. If a class is absent, AUC is None and KS is 0; near-constant scores also give KS 0."""
        return self._measure([[] for _ in self.n_pos])[0]

    def metrics_and_cuts(
        self, n_bins: Sequence[int] = (200,), tolerance: float = 0.0
    ) -> tuple[list[RankingMetrics], list[dict[int, OperatingPoint]]]:
        """Compute `metrics` and `best_cuts` with one shuffle by reading the quantiles from the sorted scores."""
        metrics, scores_at_ranks = self._measure(
            self._scores.quantile_ranks(_levels(n_bins))
        )
        return metrics, self.best_cuts(n_bins, tolerance, scores_at_ranks)

    def estimates(self, max_error: float = 0.002) -> list[RankingEstimate]:
        """Estimate the metrics to within `max_error` from a histogram, without shuffling the scores.

        Only the order within each bin is unknown. A bin's KS error is at most the smaller of its two class
        fractions, and the largest such bound also limits the total AUC error. Bins are split until the bound
        is within `max_error`.
        """
        n_pos = np.maximum(self.n_pos, 1)
        n_neg = np.maximum(self.n_neg, 1)

        def needs_split(bins: pd.DataFrame) -> pd.Series:
            return (
                np.minimum(
                    bins.pos / n_pos[bins.series],
                    (bins.n - bins.pos) / n_neg[bins.series],
                )
                > max_error
            )

        estimates = [
            RankingEstimate(*class_counts)
            for class_counts in zip(self.n_pos, self.n_neg)
        ]
        for series, bins in self._scores.histogram(needs_split).groupby("series"):
            positives = self.n_pos[series]
            negatives = self.n_neg[series]
            if positives and negatives:
                tnr = (bins.below - bins.pos_below) / negatives
                auc = (bins.pos / positives) @ (
                    tnr + (bins.n - bins.pos) / negatives / 2
                )
                ks_values = tnr - bins.pos_below / positives
                estimates[series] = RankingEstimate(
                    positives,
                    negatives,
                    auc,
                    ks_values.max(),
                    bins.lo[ks_values.idxmax()],
                )
        return estimates

    def best_cuts(
        self,
        n_bins: Sequence[int] = (200,),
        tolerance: float = 0.0,
        known: pd.DataFrame | None = None,
    ) -> list[dict[int, OperatingPoint]]:
        """Return the operating point that maximises TPR - FPR for each series and grid size in `n_bins`.

        Candidate thresholds are the score quantiles 0, 1/n_bins, ..., 1, and ties go to the lowest. A row is predicted
        positive if score >= threshold - tolerance. An empty series has no operating points.
        For `known`, see `Distribution.quantiles`.
        """
        levels = _levels(n_bins)
        candidates = self._scores.quantiles(levels, known)
        ranges = []
        for thresholds in candidates:
            starts = [threshold - tolerance for threshold in thresholds]
            ranges.append(
                [
                    (lo, math.nextafter(hi, -math.inf))
                    for lo, hi in zip(starts, [*starts[1:], math.inf])
                ]
            )

        best_points = []
        for thresholds, range_stats, n_pos, n_neg in zip(
            candidates, self._scores.count(ranges), self.n_pos, self.n_neg
        ):
            tns = accumulate((stats.n - stats.pos for stats in range_stats), initial=0)
            fns = accumulate((stats.pos for stats in range_stats), initial=0)
            points = {
                level: OperatingPoint(t, tn, n_neg - tn, fn, n_pos - fn)
                for level, t, tn, fn in zip(levels, thresholds, tns, fns)
            }
            grids = {
                size: [points[step / size] for step in range(size + 1)]
                for size in n_bins
                if points
            }
            best_points.append(
                {
                    size: max(grid, key=lambda point: point.ks)
                    for size, grid in grids.items()
                }
            )
        return best_points

    def roc_points(self, series: int = 0) -> DataFrame:
        """Return the full ROC curve of a series, numbered by descending threshold with the origin as point 0."""
        points_df = self._numbered(series).selectExpr(
            "n_points - lower", "value", "tp", "fp"
        )
        schema = "point bigint, threshold double, tp bigint, fp bigint"
        rates = [
            f"try_divide(tp, {self.n_pos[series]}) AS tpr",
            f"try_divide(fp, {self.n_neg[series]}) AS fpr",
        ]
        return (
            create_small_df(points_df.sparkSession, [(0, None, 0, 0)], schema)
            .union(points_df)
            .selectExpr("*", *rates)
        )

    def ks_points(self, series: int = 0) -> DataFrame:
        """Return the empirical score CDF of each class in a series, numbered by ascending score."""
        return self._numbered(series).selectExpr(
            "lower + 1 AS point",
            "value AS proba",
            f"{ratio('n_pos - tp + pos', 'n_pos')} AS cum_pos",
            f"{ratio('n_neg - fp + neg', 'n_neg')} AS cum_neg",
        )

    def counts(self, series: int | None = None) -> DataFrame:
        """Return per-class row counts for each distinct score: at that score, at or above it, and in total."""
        n_pos, n_neg = (
            f"{literal_array(totals)}[int(series)]"
            for totals in (self.n_pos, self.n_neg)
        )
        cumulative_df = (
            self._stored[series]
            if series in self._stored
            else self._scores.cumulative(series)
        )
        return cumulative_df.selectExpr(
            "*",
            "n - pos AS neg",
            f"{n_pos} - pos_below AS tp",
            f"{n_neg} - (below - pos_below) AS fp",
            f"{n_pos} AS n_pos",
            f"{n_neg} AS n_neg",
        )

    def _measure(
        self, ranks: Sequence[Sequence[int]]
    ) -> tuple[list[RankingMetrics], pd.DataFrame]:
        """Compute the metrics and look up the scores at the given `ranks` of each series."""
        is_near_constant = "max(hi) - min(lo) <= 1e-8 + 1e-5 * abs(min(lo))"
        metric_exprs = {
            "n_pos": "sum(pos)",
            "n_neg": "sum(neg)",
            "auc": "try_divide(sum(area), double(sum(pos)) * sum(neg))",
            "ks": f"if({is_near_constant}, 0D, max(gap))",
            "ap": ratio("sum(precisions)", "sum(pos)"),
        }
        kernel = partial(ranking_sums, self.n_pos, self.n_neg, ranks)
        partial_sums_df = self._scores.reduce_parts(
            kernel, RANKING_SUMS_SCHEMA, self._stored
        )
        rank_exprs = {"at_ranks": "flatten(collect_list(arrays_zip(below, value)))"}
        metric_rows = aggregate(
            partial_sums_df, ["series"], metric_exprs | rank_exprs
        ).collect()
        by_series = {series: values for series, *values, _ in metric_rows}
        scores = [(row.series, *score) for row in metric_rows for score in row.at_ranks]
        scores_at_ranks = pd.DataFrame(scores, columns=["series", "below", "value"])
        return [
            RankingMetrics(*by_series.get(series, ()))
            for series in range(len(self.n_pos))
        ], scores_at_ranks

    def _numbered(self, series: int) -> DataFrame:
        """Return `counts` with each score's zero-based dense rank ``lower`` and the distinct score count ``n_points``.

        The range offsets are small enough to broadcast because there are no more ranges than bins.
        """
        counts_df = self.counts(series)
        offsets_df = aggregate(
            counts_df, ["series", "range_id"], {"size": "count(*)"}
        ).selectExpr(
            "range_id",
            "sum(size) OVER (PARTITION BY series ORDER BY range_id) - size AS earlier",
            "sum(size) OVER (PARTITION BY series) AS n_points",
        )
        return counts_df.join(F.broadcast(offsets_df), "range_id").selectExpr(
            "*", "earlier + place AS lower"
        )


def auc_by_group(scored_df: DataFrame, by: Sequence[str], label: str) -> DataFrame:
    """Compute the exact ``auc`` of ``proba`` for any number of groups. AUC is null for single-class groups."""
    counts_df = aggregate(
        scored_df,
        [*by, "proba"],
        {"pos": f"sum({quoted(label)})", "neg": f"sum(1 - {quoted(label)})"},
    )
    ranked_df = SeriesLayout(scored_df, by, "proba").scan(
        counts_df, "proba", {"beaten": sum_preceding("neg")}
    )
    return aggregate(
        ranked_df,
        by,
        {
            "auc": "try_divide(sum(pos * (beaten + neg / 2)), double(sum(pos)) * sum(neg))"
        },
    )


def compare_samples(
    first_df: DataFrame, second_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return both samples' finite value counts, the exact two-sample KS test and the mean shift for each column."""
    value_cols = list(map(quoted, columns))
    pooled_df = union_all(
        df.selectExpr(*value_cols, f"{idx} AS _sample")
        for idx, df in enumerate([first_df, second_df])
    )
    agg_exprs = {
        "n_first": "sum(neg)",
        "n_second": "sum(pos)",
        "ks_stat": _KS_STATISTIC,
        "mean_shift": "sum(value * try_divide(pos, n_pos)) - sum(value * try_divide(neg, n_neg))",
    }
    stats_df = aggregate(
        Ranking(pooled_df, "_sample", value_cols).counts(), ["series"], agg_exprs
    )
    p_value = kolmogorov_tail(
        "ks_stat * sqrt(double(n_first) * n_second / (n_first + n_second))"
    )
    result_df = stats_df.selectExpr(
        "int(series) AS idx", *agg_exprs, f"{p_value} AS p_value"
    )
    return (
        reindex_by_feature(result_df, columns)
        .fillna(0, ["n_first", "n_second"])
        .drop("idx")
    )


def _levels(n_bins: Sequence[int]) -> list[float]:
    return sorted({step / size for size in n_bins for step in range(size + 1)})
