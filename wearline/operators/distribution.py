"""Exact quantiles and cumulative counts over entire columns, without a global sort.

Spark's `percentile` collects every distinct value in a single task, as does an unpartitioned window.
This module builds a histogram first. That gives the exact number of values below each bin, so each range of bins can
be sorted and accumulated in a separate task, and a quantile only needs the bin that contains its rank.
A bin of identical values reduces to a single count. Bins too large for one task are split. Quantiles use additional
passes with a fixed number of bins. Cumulative counts use at most one such pass, then split the bins into chunks that
stay in Spark and compute prefix sums over them. The driver therefore holds 128 bins per binary order of magnitude in
the data, plus a fixed number per additional pass, regardless of the row count.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from wearline.functions.sql import quoted
from wearline.kernels.distribution import RangeKernel
from wearline.operators.columns import aggregate, create_small_df, union_all
from wearline.operators.scan import SeriesLayout, sum_preceding
from wearline.session import get_shuffle_partition_count

# Values are binned by sign, exponent and leading mantissa bits. This preserves their ordering and
# does not require knowing the value range in advance.
_MANTISSA_BITS = 52
_INITIAL_BITS = 7
# Approximate total number of bins that one pass splits the oversized bins into.
_BINS_PER_PASS = 2**15
# Bounds on the number of values sorted by one task.
_MIN_RANGE_ROWS = 20_000
MAX_RANGE_ROWS = 500_000

_PIECE_SCHEMA = (
    "range_id bigint, value array<double>, n array<bigint>, pos array<bigint>"
)
_CUMULATIVE_SCHEMA = "series bigint, range_id bigint, place bigint, value double, n bigint, pos bigint, below bigint, pos_below bigint"


class RangeStats(NamedTuple):
    """Count, positive count, minimum and maximum of the values in a range."""

    n: int = 0
    pos: int = 0
    lo: float | None = None
    hi: float | None = None


class SeriesSummary(NamedTuple):
    """`RangeStats` for an entire series, plus its missing count, mean and sum of squared deviations."""

    n: int = 0
    pos: int = 0
    lo: float | None = None
    hi: float | None = None
    missing: int = 0
    mean: float | None = None
    squares: float = 0.0

    @property
    def std(self) -> float | None:
        """The sample standard deviation."""
        return math.sqrt(self.squares / (self.n - 1)) if self.n > 1 else None


class Distribution:
    """Distribution of the finite values in a few series, one per combination of `subsets` and `columns`.

    `columns`, `subsets` and `positive` (which flags rows to count separately) are SQL expressions. Series are
    indexed by subset, then column, and share every pass over the data. The constructor runs the first pass. Every
    pass must see identical values, so materialize the input first if it comes from floating-point aggregates.
    """

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str],
        subsets: Sequence[str] = ("true",),
        positive: str = "false",
        *,
        max_range_rows: int = MAX_RANGE_ROWS,
    ):
        exprs = [
            *(f"({flag}) IS TRUE" for flag in (positive, *subsets)),
            *(f"double({column})" for column in columns),
        ]
        self._rows = df.selectExpr(
            *[f"{expr} AS _{idx}" for idx, expr in enumerate(exprs)]
        )
        self._n_subsets = len(subsets)
        series_ids = np.arange(len(subsets) * len(columns))
        full_ranges = pd.DataFrame(
            {
                "series": series_ids,
                "lo": -np.inf,
                "hi": np.inf,
                "below": 0,
                "pos_below": 0,
            }
        )
        bins = self._divide(full_ranges, _INITIAL_BITS)
        self.summaries = [
            _summarise_bins(bins[bins.series == series]) for series in series_ids
        ]

        self._bins = bins[bins.lo < np.inf]
        total = int(self._bins.n.sum())
        self._max_rows = max_range_rows
        self._range_rows = min(
            max(
                total // (2 * get_shuffle_partition_count(df.sparkSession)),
                _MIN_RANGE_ROWS,
            ),
            self._max_rows,
        )

    def values_at(self, ranks: Sequence[Sequence[int]]) -> list[list[float]]:
        """Return the values at the given zero-based ranks for each series. Ranks must be less than the series size."""
        unique_ranks = {
            series: np.unique(np.array(series_ranks, np.int64))
            for series, series_ranks in enumerate(ranks)
        }

        def flag_all_if_any_oversized(bins: pd.DataFrame) -> pd.Series:
            """Flag all bins if any is oversized: splitting them all costs the same pass and reduces the shuffle."""
            return pd.Series(
                ((bins.n > self._max_rows) & (bins.lo < bins.hi)).any(),
                bins.index,
                dtype=bool,
            )

        bins = self._refine(
            partial(_select_bins_for_ranks, ranks), flag_all_if_any_oversized
        )
        known = bins[bins.lo == bins.hi].rename(columns={"lo": "value"})
        if len(known) < len(bins):
            computed = (
                self._accumulate(bins[bins.lo < bins.hi], unique_ranks)
                .toArrow()
                .to_pandas()
            )
            known = pd.concat(
                [
                    pdf[["series", "below", "value"]]
                    for pdf in (known, computed)
                    if len(pdf)
                ]
            )
        return _lookup_rank_values(ranks, known)

    def quantiles(
        self, levels: Sequence[float], known: pd.DataFrame | None = None
    ) -> list[list[float]]:
        """Return each series' quantiles, linearly interpolated at level * (n - 1). An empty series gives an empty list.

        To avoid a pass over the data, supply the `cumulative` rows that cover the `quantile_ranks` as `known`.
        """
        ranks = self.quantile_ranks(levels)
        rank_values = (
            self.values_at(ranks)
            if known is None
            else _lookup_rank_values(ranks, known)
        )
        return [
            [
                lower + float(position % 1) * (upper - lower)
                for position, lower, upper in zip(
                    positions, values, values[len(positions) :]
                )
            ]
            for positions, values in zip(self._places(levels), rank_values)
        ]

    def quantile_ranks(self, levels: Sequence[float]) -> list[list[int]]:
        """Return the ranks that bracket each series' `quantiles`: all lower ranks, then all upper ranks."""
        return [
            [*map(math.floor, positions), *map(math.ceil, positions)]
            for positions in self._places(levels)
        ]

    def estimates(
        self, levels: Sequence[float], max_error: float
    ) -> list[float | None]:
        """Approximate one quantile per series, within relative rank error `max_error`, without shuffling values."""
        sizes = np.array([summary.n for summary in self.summaries])
        counts = [
            math.ceil(exact_share(level) * summary.n)
            for level, summary in zip(levels, self.summaries)
        ]
        ranks = [
            [max(count - 1, 0)] if size else [] for count, size in zip(counts, sizes)
        ]
        bins = self._refine(
            partial(_select_bins_for_ranks, ranks),
            lambda bins: bins.n > max_error * sizes[bins.series],
        )
        return [
            next(iter(series_bins.lo), None)
            for series_bins in _find_bins_per_series(ranks, bins)
        ]

    def count(
        self, ranges: Sequence[Sequence[tuple[float, float]]]
    ) -> list[list[RangeStats]]:
        """Return the `RangeStats` of each closed range (lo, hi) for each series."""
        flat_ranges = [
            (series, lo, hi)
            for series, series_ranges in enumerate(ranges)
            for lo, hi in series_ranges
        ]
        bins = self._count_bins(
            pd.DataFrame(flat_ranges, columns=["series", "lo", "hi"]), mask=0
        )
        stats_by_id = dict(
            zip(
                bins.range_id,
                map(
                    RangeStats._make,
                    bins[list(RangeStats._fields)].itertuples(index=False),
                ),
            )
        )
        ordered_stats = (
            stats_by_id.get(range_id, RangeStats())
            for range_id in range(len(flat_ranges))
        )
        return [
            [next(ordered_stats) for _ in series_ranges] for series_ranges in ranges
        ]

    def cumulative(self, series: int | None = None) -> DataFrame:
        """Return cumulative counts with one row per distinct ``value``, for one ``series`` or all of them.

        ``n`` and ``pos`` count the rows and positives at that value; ``below`` and ``pos_below`` count those below it.
        ``range_id`` and the position within the range, ``place``, increase with the value. There are at most as many
        ranges as bins. Each ``part`` of a range is sorted by a single task.
        """
        sortable_bins, oversized_bins = self._split_crowded(series)
        counts_df = self._accumulate(sortable_bins).selectExpr("*", "0D AS part")
        return (
            counts_df.unionByName(self._accumulate_crowded(oversized_bins))
            if len(oversized_bins)
            else counts_df
        )

    def reduce_parts(
        self,
        reduce_fn: Callable[[pa.Table], pa.Table],
        schema: str,
        materialized: Mapping[int, DataFrame] | None = None,
    ) -> DataFrame:
        """Apply `reduce_fn` to each part of `cumulative` where that part is sorted. Row order is not guaranteed.

        A series whose `cumulative` output is in `materialized` is not sorted again; each batch read is one part.
        """

        def reduce_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield from reduce_fn(pa.table(batch)).to_batches()

        materialized = materialized or {}
        sortable_bins, oversized_bins = (
            bins[~bins.series.isin(list(materialized))]
            for bins in self._split_crowded()
        )
        grouped_ranges, kernel = self._gather(sortable_bins)
        reduced_dfs = [
            grouped_ranges.applyInArrow(
                lambda group: reduce_fn(kernel.accumulate(group, None)), schema
            )
        ]
        if len(oversized_bins):
            grouped_parts = self._accumulate_crowded(oversized_bins).groupBy(
                "range_id", "part"
            )
            reduced_dfs.append(
                grouped_parts.applyInArrow(lambda part: reduce_fn(part), schema)
            )
        return union_all(
            [
                *reduced_dfs,
                *(
                    counts_df.mapInArrow(reduce_batches, schema)
                    for counts_df in materialized.values()
                ),
            ]
        )

    def histogram(
        self, should_split: Callable[[pd.DataFrame], pd.Series]
    ) -> pd.DataFrame:
        """Return bins from ``lo`` to ``hi`` with the `cumulative` count columns, refined while `should_split` holds."""
        return self._refine(lambda bins: bins, should_split)

    def _places(self, levels: Sequence[float]) -> list[list[Fraction]]:
        exact_levels = list(map(exact_share, levels))
        return [
            [level * (summary.n - 1) for level in exact_levels if summary.n]
            for summary in self.summaries
        ]

    def _refine(
        self,
        select_bins: Callable[[pd.DataFrame], pd.DataFrame],
        should_split: Callable[[pd.DataFrame], pd.Series],
    ) -> pd.DataFrame:
        """Split the selected bins until each has a single distinct value or no longer matches `should_split`."""
        bins = select_bins(self._bins)
        bits = _INITIAL_BITS
        while (split_mask := should_split(bins) & (bins.lo < bins.hi)).any():
            refined_bins, bits = self._with_finer(bins, split_mask, bits)
            bins = select_bins(refined_bins)
        return bins

    def _with_finer(
        self, bins: pd.DataFrame, split_mask: pd.Series, bits: int
    ) -> tuple[pd.DataFrame, int]:
        """Split the flagged bins in one pass. Return all bins and the new number of mantissa bits used for binning."""
        splits_per_bin = max(_BINS_PER_PASS / split_mask.sum(), 4)
        bits = min(bits + math.ceil(math.log2(splits_per_bin)), _MANTISSA_BITS)
        refined_bins = pd.concat(
            [bins[~split_mask], self._divide(bins[split_mask], bits)]
        )
        return refined_bins.sort_values(["series", "lo"], ignore_index=True), bits

    @cached_property
    def _finer_bins(self) -> pd.DataFrame:
        """Bins after one extra split, which is cheaper than a chunked scan and leaves only tight clusters oversized."""
        is_large = (self._bins.n > max(self._max_rows, _MIN_RANGE_ROWS)) & (
            self._bins.lo < self._bins.hi
        )
        return (
            self._with_finer(self._bins, is_large, _INITIAL_BITS)[0]
            if is_large.any()
            else self._bins
        )

    def _split_crowded(
        self, series: int | None = None
    ) -> tuple[pd.DataFrame, pd.DataFrame]:
        """Separate the bins that a single task can sort from the oversized ones."""
        bins = (
            self._finer_bins
            if series is None
            else self._finer_bins[self._finer_bins.series == series]
        )
        is_oversized = (bins.n > self._max_rows) & (bins.lo < bins.hi)
        return bins[~is_oversized], bins[is_oversized]

    def _divide(self, ranges: pd.DataFrame, bits: int) -> pd.DataFrame:
        bins = self._count_bins(ranges, mask=-1 << (_MANTISSA_BITS - bits))
        parents = ranges.iloc[bins.range_id].reset_index(drop=True)
        prefix_sums = (
            bins.groupby("range_id")[["n", "pos"]].cumsum() - bins[["n", "pos"]]
        )
        return bins.assign(
            series=parents.series,
            below=parents.below + prefix_sums.n,
            pos_below=parents.pos_below + prefix_sums.pos,
        )

    def _count_bins(self, ranges: pd.DataFrame, mask: int) -> pd.DataFrame:
        partial_counts_df = (
            self._rows if len(ranges) else self._rows.limit(0)
        ).mapInArrow(
            partial(self._kernel(ranges).count_bins, mask),
            "range_id bigint, bin double, lo double, hi double, n bigint, pos bigint, offsets double, squares double",
        )
        agg_exprs = {"lo": "min(lo)", "hi": "max(hi)"}
        agg_exprs |= {
            name: f"sum({name})" for name in ("n", "pos", "offsets", "squares")
        }
        bins = (
            aggregate(partial_counts_df, ["range_id", "bin"], agg_exprs)
            .toArrow()
            .to_pandas()
        )
        return bins.sort_values(["range_id", "lo"], ignore_index=True)

    def _accumulate(
        self, bins: pd.DataFrame, ranks: dict[int, np.ndarray] | None = None
    ) -> DataFrame:
        grouped_ranges, kernel = self._gather(bins)
        return grouped_ranges.applyInArrow(
            lambda group: kernel.accumulate(group, ranks), _CUMULATIVE_SCHEMA
        )

    def _gather(self, bins: pd.DataFrame) -> tuple[GroupedData, RangeKernel]:
        """Merge adjacent bins into ranges. Return the values grouped by range and the kernel for those ranges."""
        adjacent_bins = bins.groupby(
            [bins.series, bins.below.rename("block") // self._range_rows]
        )
        ranges = adjacent_bins.agg(
            {"lo": "min", "hi": "max", "below": "min", "pos_below": "min"}
        ).reset_index()
        kernel = self._kernel(ranges.assign(id=self._range_ids(ranges)))
        return (
            self._rows.mapInArrow(kernel.count_values, _PIECE_SCHEMA).groupBy(
                "range_id"
            ),
            kernel,
        )

    def _accumulate_crowded(self, bins: pd.DataFrame) -> DataFrame:
        """Like `_accumulate`, but treat each oversized bin as its own range and scan it in chunks as a series."""
        partial_counts_df = self._rows.mapInArrow(
            self._kernel(bins).count_values, _PIECE_SCHEMA
        )
        values_df = partial_counts_df.selectExpr(
            "range_id AS bin", "inline(arrays_zip(value, n, pos))"
        )
        counts_df = aggregate(
            values_df, ["bin", "value"], {"n": "sum(n)", "pos": "sum(pos)"}
        )
        scans = {
            "place": sum_preceding("1"),
            "n_before": sum_preceding("n"),
            "pos_before": sum_preceding("pos"),
        }
        layout = SeriesLayout(values_df, ["bin"], "value", chunk_rows=self._max_rows)
        bin_offsets = bins[["series", "below", "pos_below"]].assign(
            range_id=self._range_ids(bins)
        )
        schema = (
            "bin bigint, series bigint, below bigint, pos_below bigint, range_id bigint"
        )
        bin_offsets = create_small_df(
            self._rows.sparkSession,
            bin_offsets.reset_index(drop=True).itertuples(),
            schema,
        )
        return (
            layout.scan(counts_df, "value", scans, chunk_as="part")
            .join(bin_offsets.hint("broadcast"), "bin")
            .selectExpr(
                *["series", "range_id", "place", "value", "n", "pos", "part"],
                *["below + n_before AS below", "pos_below + pos_before AS pos_below"],
            )
        )

    def _range_ids(self, ranges: pd.DataFrame) -> np.ndarray:
        """Return each range's ID: the number of values that precede it in its own and all earlier series."""
        series_offsets = np.cumsum([0, *(summary.n for summary in self.summaries)])
        return series_offsets[ranges.series.to_numpy(np.int64)] + ranges.below.to_numpy(
            np.int64
        )

    def _kernel(self, ranges: pd.DataFrame) -> RangeKernel:
        range_metadata = ranges.filter(
            ["id", "series", "lo", "hi", "below", "pos_below"]
        )
        return RangeKernel(
            self._n_subsets,
            {name: column.to_numpy() for name, column in range_metadata.items()},
        )


def column_quantiles(
    df: DataFrame, columns: Sequence[str], level: float
) -> dict[str, float]:
    """Return the exact quantile at `level` for each column, omitting columns with no finite values."""
    quantiles = (
        Distribution(df, list(map(quoted, columns))).quantiles([level])
        if columns
        else []
    )
    return {name: values[0] for name, values in zip(columns, quantiles) if values}


def exact_share(level: float) -> Fraction:
    """Convert a proportion to an exact fraction, so that 0.3 of 10 is exactly 3 rather than slightly less."""
    if not 0 <= level <= 1:
        raise ValueError(f"A share lies between 0 and 1, not at {level}")
    return Fraction(level).limit_denominator(10**9)


def _find_bins_per_series(
    ranks: Sequence[Sequence[int]], bins: pd.DataFrame
) -> Iterator[pd.DataFrame]:
    """For each series, yield the bins that contain its ranks, one row per rank."""
    for series, series_ranks in enumerate(ranks):
        candidates = bins[bins.series == series]
        yield candidates.iloc[
            np.searchsorted(candidates.below, series_ranks, side="right") - 1
        ]


def _lookup_rank_values(
    ranks: Sequence[Sequence[int]], known: pd.DataFrame
) -> list[list[float]]:
    return [
        series_bins.value.tolist()
        for series_bins in _find_bins_per_series(ranks, known.sort_values("below"))
    ]


def _select_bins_for_ranks(
    ranks: Sequence[Sequence[int]], bins: pd.DataFrame
) -> pd.DataFrame:
    return bins.loc[
        sorted(
            {
                label
                for series_bins in _find_bins_per_series(ranks, bins)
                for label in series_bins.index
            }
        )
    ]


def _summarise_bins(bins: pd.DataFrame) -> SeriesSummary:
    """Summarise a series from its bins. Moments are relative to each bin's edge, so large offsets lose no precision."""
    missing, bins = int(bins.n[bins.lo == np.inf].sum()), bins[bins.lo < np.inf]
    if bins.empty:
        return SeriesSummary(missing=missing)
    n, lo, hi, offsets = (
        bins[name].to_numpy() for name in ("n", "lo", "hi", "offsets")
    )
    means = np.where(lo == hi, lo, bins.bin + offsets / n)
    mean = means @ (n / n.sum())
    squares = (
        np.where(lo == hi, 0.0, np.maximum(bins.squares - offsets**2 / n, 0.0)).sum()
        + n @ (means - mean) ** 2
    )
    return SeriesSummary(
        int(n.sum()),
        int(bins.pos.sum()),
        float(lo[0]),
        float(hi[-1]),
        missing,
        float(mean),
        float(squares),
    )
