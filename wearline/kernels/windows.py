"""Trailing-window statistics for one chunk of one series."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

# The fields of a partial aggregate, with their values for an empty range.
PARTIAL_DEFAULTS = {"n": 0.0, "mean": 0.0, "squares": 0.0, "lo": np.nan, "hi": np.nan}

# The ufunc and identity element of each scan function. For min and max, the identity doubles as a null sentinel.
_REDUCERS = {
    "sum": (np.add, 0),
    "min": (np.minimum, 2**63 - 1),
    "max": (np.maximum, -(2**63)),
}

# For windows of at least this many rows, `_BlockedWindows` is several times faster than `merge_ranges`.
_LONG_WINDOW = 4_096
# Scaling by a power of two adds no rounding error and keeps sums of very large values from overflowing.
_OVERFLOW_GUARD_SCALE = 2.0**-32


def merge(left: Sequence[np.ndarray], right: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Merge two partial aggregates without catastrophic cancellation (Chan, Golub and LeVeque, 1983)."""
    (n_a, mean_a, squares_a, lo_a, hi_a), (n_b, mean_b, squares_b, lo_b, hi_b) = (
        left,
        right,
    )
    n = n_a + n_b
    delta = mean_b - mean_a
    shift = delta * (n_b / np.maximum(n, 1))
    return [
        n,
        mean_a + shift,
        squares_a + squares_b + n_a * delta * shift,
        np.fmin(lo_a, lo_b),
        np.fmax(hi_a, hi_b),
    ]


def merge_ranges(
    partials: Sequence[np.ndarray], start: np.ndarray, stop: np.ndarray
) -> list[np.ndarray]:
    """Merge partials[start:stop] for many ranges at once by decomposing each into power-of-two segments."""
    length = stop - start
    merged = [np.full(len(start), default) for default in PARTIAL_DEFAULTS.values()]
    for bit in range(int(length.max(initial=0)).bit_length()):
        step = 1 << bit
        active = np.flatnonzero(length & step)
        segment_start = start[active] + (length[active] & (step - 1))
        updated = merge(
            [field[active] for field in merged],
            [field[segment_start] for field in partials],
        )
        for field, values in zip(merged, updated):
            field[active] = values
        partials = merge(
            [field[:-step] for field in partials], [field[step:] for field in partials]
        )
    return merged


def _singleton_partials(values: np.ndarray) -> list[np.ndarray]:
    """Return one partial aggregate per value. Non-finite values produce an empty aggregate."""
    is_finite = np.isfinite(values)
    extremes = np.where(is_finite, values, np.nan)
    return [
        is_finite.astype(float),
        np.where(is_finite, values, 0.0),
        np.zeros(len(values)),
        extremes,
        extremes,
    ]


def _prefix_partials(values: np.ndarray) -> list[np.ndarray]:
    """Compute partial aggregates for every prefix of each row, ignoring NaNs (Welford, 1962).

    Values are centred on the row's first valid value. Every non-empty prefix contains it, so an outlier in another
    window cannot reduce precision.
    """
    is_valid = ~np.isnan(values)
    n = is_valid.cumsum(axis=1, dtype=float)
    origin = values[np.arange(len(values)), is_valid.argmax(axis=1), None]
    offsets = np.where(is_valid, values - origin, 0.0)
    mean = (offsets * _OVERFLOW_GUARD_SCALE).cumsum(axis=1) / (
        np.maximum(n, 1) * _OVERFLOW_GUARD_SCALE
    )
    delta = np.where(is_valid, offsets - mean, 0.0)
    squares = (delta * delta * (n / np.maximum(n - 1, 1))).cumsum(axis=1)
    extremes = [ufunc.accumulate(values, axis=1) for ufunc in (np.fmin, np.fmax)]
    return [n, np.where(n > 0, origin + mean, 0.0), squares, *extremes]


class _BlockedWindows:
    """Aggregates windows [start, stop) over rows sorted by position in constant time per row (van Herk, 1992).

    Positions are split into blocks of the window width, so each window is a suffix of one block plus a prefix of the
    next. Blocks of similar size share a padded index grid, where each has one forward and one reversed row.
    Accumulating along a grid row gives, at column c, the aggregate of the block's first c values in that direction.
    """

    def __init__(
        self, position: np.ndarray, width: int, start: np.ndarray, stop: np.ndarray
    ):
        _, block_starts, block_ids, sizes = np.unique(
            position // width,
            return_index=True,
            return_inverse=True,
            return_counts=True,
        )
        fits_one_grid = len(sizes) * sizes.max() <= 2 * len(position)
        size_buckets = np.zeros_like(sizes) if fits_one_grid else np.frexp(sizes)[1]
        self._grids = []
        forward = np.empty_like(block_starts)
        backward = np.empty_like(block_starts)
        offset = 0
        for bucket in np.unique(size_buckets):
            blocks = np.flatnonzero(size_buckets == bucket)
            begin = block_starts[blocks, None]
            size = sizes[blocks, None]
            step = np.arange(size.max() + 1)
            grid = np.where(
                (step > 0) & (step <= size), [begin + step - 1, begin + size - step], -1
            )
            forward[blocks], backward[blocks] = np.arange(
                offset, offset + grid.size, len(step)
            ).reshape(2, -1)
            self._grids.append(grid.reshape(-1, len(step)))
            offset += grid.size
        boundary = block_starts[block_ids[stop - 1]]
        self._suffix = backward[block_ids[start]] + boundary - start
        self._prefix = forward[block_ids[boundary]] + stop - boundary

    def partials(self, values: np.ndarray) -> list[np.ndarray]:
        """Return the partial aggregate of the finite values in each window."""
        padded = np.append(np.where(np.isfinite(values), values, np.nan), np.nan)
        cumulative = [
            np.concatenate(parts, axis=None)
            for parts in zip(*(_prefix_partials(padded[grid]) for grid in self._grids))
        ]
        return merge(
            [field[self._suffix] for field in cumulative],
            [field[self._prefix] for field in cumulative],
        )


def _sum_ranges(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    prefix_sums = np.append(0, values).cumsum()
    return prefix_sums[stop] - prefix_sums[start]


def _reduce_outside(
    function: str, frame: str, values: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    """Reduce values[:start] (frame 'before'), values[stop:] ('after') or both ('all') for each range."""
    reducer, identity = _REDUCERS[function]
    before = (
        identity
        if frame == "after"
        else reducer.accumulate(np.append(identity, values))[start]
    )
    after = (
        identity
        if frame == "before"
        else reducer.accumulate(np.append(values, identity)[::-1])[::-1][stop]
    )
    return reducer(before, after)


def _column_to_numpy(table: pa.Table, name: str, fill_value: float = 0) -> np.ndarray:
    column = table[name]
    return (column.fill_null(fill_value) if column.null_count else column).to_numpy()


def _read_partials(table: pa.Table, name: str) -> list[np.ndarray]:
    return [
        _column_to_numpy(table, f"{name}_{field}", default)
        for field, default in PARTIAL_DEFAULTS.items()
    ]


class WindowKernel:
    """The two executor-side steps of `operators.rolling.rolling_range_stats`."""

    def __init__(
        self,
        by: Sequence[str],
        position: str,
        kept: Sequence[str],
        width: int,
        described: Sequence[str],
        summed: Sequence[str],
        scans: Mapping[str, tuple[str, str]],
    ):
        self.by = list(by)
        self.position = position
        self.kept = list(kept)
        self.width = width
        self.described = described
        self.summed = summed
        self.scans = scans

    def surroundings(self, summaries: pa.Table) -> pa.Table:
        """For each chunk of a series, aggregate the rows that affect all of its results but are not shuffled to it."""
        summaries = summaries.sort_by(
            [("_chunk", "ascending"), ("_expiry_chunk", "ascending")]
        )
        chunk_ids = _column_to_numpy(summaries, "_chunk")
        expiry_chunk_ids = _column_to_numpy(summaries, "_expiry_chunk")
        chunks, chunk_start = np.unique(chunk_ids, return_index=True)
        chunk_stop = np.searchsorted(chunk_ids, chunks, side="right")
        first_unexpired = np.minimum(
            np.searchsorted(expiry_chunk_ids, chunks, side="right"), chunk_start
        )

        result = {
            name: summaries[name].take(chunk_start) for name in [*self.by, "_chunk"]
        }
        for name in self.described:
            merged = merge_ranges(
                _read_partials(summaries, name), first_unexpired, chunk_start
            )
            result |= {
                f"{name}_{field}": values
                for field, values in zip(PARTIAL_DEFAULTS, merged)
            }
        for name in self.summed:
            result[name] = _sum_ranges(
                _column_to_numpy(summaries, name), first_unexpired, chunk_start
            )
        for name, (function, frame) in self.scans.items():
            values = _column_to_numpy(summaries, name, _REDUCERS[function][1])
            result[name] = _reduce_outside(
                function, frame, values, chunk_start, chunk_stop
            )
        return pa.table(result)

    def windows(self, rows: pa.Table, context: pa.Table | None) -> pa.Table:
        """Compute the window results for a chunk's rows. `rows` also includes earlier rows that expire in the chunk."""
        rows = rows.take(np.argsort(_column_to_numpy(rows, self.position)))
        position = _column_to_numpy(rows, self.position)
        in_chunk = _column_to_numpy(rows, "_own")
        indices = np.flatnonzero(in_chunk)
        start = np.searchsorted(position, position[indices] - self.width, side="right")
        stop = indices + 1

        result = dict(
            zip(
                self.kept,
                rows.select(self.kept).slice(len(rows) - len(indices)).columns,
            )
        )
        has_long_window = (stop - start).max(initial=0) >= _LONG_WINDOW
        blocked = (
            _BlockedWindows(position, self.width, start, stop)
            if has_long_window
            else None
        )
        for name in self.described:
            values = _column_to_numpy(rows, name, np.nan)
            merged = (
                blocked.partials(values)
                if blocked
                else merge_ranges(_singleton_partials(values), start, stop)
            )
            n, mean, squares, lo, hi = (
                merge(merged, _read_partials(context, name)) if context else merged
            )
            for statistic, column in (("min", lo), ("max", hi), ("mean", mean)):
                result[f"{name}_{statistic}"] = (
                    column if n.all() else pa.array(column, mask=n == 0)
                )
            result[f"{name}_std"] = np.where(
                lo < hi, np.sqrt(squares / np.maximum(n, 1)), 0.0
            )
        for name in self.summed:
            context_sum = _column_to_numpy(context, name) if context else 0
            result[f"{name}_sum"] = (
                _sum_ranges(_column_to_numpy(rows, name), start, stop) + context_sum
            )
        for name, (function, frame) in self.scans.items():
            reducer, identity = _REDUCERS[function]
            values = np.where(
                in_chunk, _column_to_numpy(rows, name, identity), identity
            )
            local_scan = _reduce_outside(
                function, frame, values, indices, indices if frame == "all" else stop
            )
            scanned = (
                reducer(local_scan, _column_to_numpy(context, name))
                if context
                else local_scan
            )
            result[name] = (
                scanned
                if function == "sum"
                else pa.array(scanned, mask=scanned == identity)
            )
        return pa.table(result)
