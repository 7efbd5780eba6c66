"""Per-partition value counts by range, and cumulative counts within each range."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import batched, product

import numpy as np
import pyarrow as pa

# Number of Arrow batches combined into one sorted run.
_BATCHES_PER_RUN = 25

RANKING_SUMS_SCHEMA = (
    "series bigint, pos bigint, neg bigint, lo double, hi double, area double, gap double, precisions double, "
    "below array<bigint>, value array<double>"
)


class RangeKernel:
    """Executor-side steps of `operators.distribution.Distribution`.

    Each batch contains the positive label flag, one membership flag per subset, and then the value columns.
    `ranges` contains equal-length arrays, sorted by ``series``, that define closed ranges from ``lo`` to ``hi``.
    Missing values are treated as infinity.
    """

    def __init__(self, n_subsets: int, ranges: Mapping[str, np.ndarray]):
        self.n_subsets = n_subsets
        self.ranges = ranges

    def count_bins(
        self, mask: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield bin statistics for each range. Values are binned by applying `mask` to their bit patterns."""
        for range_id, values, positives in self._runs(batches):
            bins = (values.view(np.int64) & mask).view(np.float64)
            starts, stats = _count(range_id, bins, values, positives)
            with np.errstate(invalid="ignore", over="ignore"):
                offsets = values - bins
                sums = {
                    "offsets": np.add.reduceat(offsets, starts),
                    "squares": np.add.reduceat(offsets**2, starts),
                }
            yield pa.record_batch(
                {"range_id": range_id[starts], "bin": bins[starts], **stats, **sums}
            )

    def count_values(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield one row per range, packing its distinct values and counts into arrays to reduce shuffle cost."""
        for range_id, values, positives in self._runs(batches):
            starts, stats = _count(range_id, values, values, positives)
            range_starts = np.flatnonzero(np.diff(range_id[starts], prepend=-1))
            list_offsets = pa.array(np.append(range_starts, len(starts)), pa.int32())
            arrays = [
                pa.ListArray.from_arrays(list_offsets, stats[name])
                for name in ("lo", "n", "pos")
            ]
            yield pa.record_batch(
                [range_id[starts[range_starts]], *arrays],
                ["range_id", "value", "n", "pos"],
            )

    def accumulate(
        self, partials: pa.Table, ranks: Mapping[int, np.ndarray] | None
    ) -> pa.Table:
        """Return one range's sorted distinct values with the counts below each, filtered to `ranks` if given."""
        range_id = partials["range_id"][0].as_py()
        series = self.ranges["series"][range_id]
        values, *counts = (
            partials[name].combine_chunks().flatten().to_numpy()
            for name in ("value", "n", "pos")
        )
        distinct, inverse = np.unique(values, return_inverse=True)
        n, pos = (np.bincount(inverse, weights).astype(np.int64) for weights in counts)
        below = self.ranges["below"][range_id] + n.cumsum() - n
        table = pa.table(
            {
                "series": np.full(len(n), series),
                "range_id": np.full(len(n), self.ranges["id"][range_id]),
                "place": np.arange(len(n)),
                "value": distinct,
                "n": n,
                "pos": pos,
                "below": below,
                "pos_below": self.ranges["pos_below"][range_id] + pos.cumsum() - pos,
            }
        )
        if ranks is None:
            return table
        return table.filter(_contains_any_rank(ranks[series], below, n))

    def _runs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (range IDs, sorted in-range values, sorted positive-class values) per series and run of batches."""
        for run in batched(batches, _BATCHES_PER_RUN):
            is_positive, *fields = (
                column.to_numpy() for column in pa.Table.from_batches(run).columns
            )
            columns = [
                np.where(np.isfinite(column), column + 0.0, np.inf)
                for column in fields[self.n_subsets :]
            ]
            for series, (in_subset, column) in enumerate(
                product(fields[: self.n_subsets], columns)
            ):
                range_ids = np.arange(
                    *np.searchsorted(self.ranges["series"], [series, series + 1])
                )
                if not len(range_ids):
                    continue
                lo = self.ranges["lo"][range_ids]
                hi = self.ranges["hi"][range_ids]
                in_bounds = in_subset & ~((column < lo.min()) | (column > hi.max()))
                sorted_values = np.sort(column[in_bounds])
                starts = np.searchsorted(sorted_values, lo)
                sizes = np.maximum(
                    np.searchsorted(sorted_values, hi, side="right") - starts, 0
                )
                if sizes.any():
                    indices = np.arange(sizes.sum()) + np.repeat(
                        starts - (sizes.cumsum() - sizes), sizes
                    )
                    yield np.repeat(range_ids, sizes), sorted_values[indices], np.sort(
                        column[in_bounds & is_positive]
                    )


def ranking_sums(
    n_pos: Sequence[int],
    n_neg: Sequence[int],
    ranks: Sequence[Sequence[int]],
    counts: pa.Table,
) -> pa.Table:
    """Reduce a slice of a series' cumulative counts to one RANKING_SUMS_SCHEMA row of partial ranking metrics.

    The row also lists each ``value`` found at one of the series' `ranks` and the number of rows ``below`` it.
    """
    series = counts["series"][0].as_py()
    value, n, pos, below, pos_below = (
        counts[name].to_numpy() for name in ("value", "n", "pos", "below", "pos_below")
    )
    neg = n - pos
    tp = n_pos[series] - pos_below
    fp = n_neg[series] - (below - pos_below)
    sums = {
        "series": series,
        "pos": pos.sum(),
        "neg": neg.sum(),
        "lo": value.min(),
        "hi": value.max(),
    }
    sums["area"] = (neg * (tp - pos / 2)).sum()
    sums["gap"] = (
        np.abs(tp / n_pos[series] - fp / n_neg[series]).max()
        if n_pos[series] and n_neg[series]
        else 0.0
    )
    sums["precisions"] = (pos * (tp / (tp + fp))).sum()
    rank_mask = _contains_any_rank(np.sort(ranks[series]), below, n)
    return pa.Table.from_pylist(
        [sums | {"below": below[rank_mask], "value": value[rank_mask]}]
    )


def _contains_any_rank(
    ranks: np.ndarray, below: np.ndarray, n: np.ndarray
) -> np.ndarray:
    """Return a mask of the intervals [below, below + n) that contain any of `ranks`, which must be ascending."""
    return np.searchsorted(ranks, below) < np.searchsorted(ranks, below + n)


def _count(
    range_id: np.ndarray, bins: np.ndarray, values: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return each bin's start index in the sorted values, along with its min, max, count and positive count."""
    starts = np.flatnonzero(
        np.append(True, (bins[1:] != bins[:-1]) | (range_id[1:] != range_id[:-1]))
    )
    stops = np.append(starts[1:], len(values))
    lo, hi = values[starts], values[stops - 1]
    pos = np.searchsorted(positives, hi, side="right") - np.searchsorted(positives, lo)
    return starts, {"lo": lo, "hi": hi, "n": stops - starts, "pos": pos}
