"""Pairwise central moments for computing column correlations."""

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa

# Computed over the rows where columns a and b are both finite: the row count, the mean of a, the sum of
# squared deviations of a, and the sum of the products of both columns' deviations (co-moment).
MOMENTS = ("n", "mean", "scatter", "product")


def pair_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition to one row per ordered column pair (a, b): its flat index ``slot``, MOMENTS and b's mean."""
    total = None
    for batch in batches:
        moments = _compute_batch_moments(
            np.vstack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
        )
        total = moments if total is None else _merge_moments(total, moments)
    if total is not None:
        columns = {name: matrix.ravel() for name, matrix in zip(MOMENTS, total)}
        yield pa.record_batch(
            {
                "slot": np.arange(total[0].size),
                **columns,
                "other_mean": total[1].T.ravel(),
            }
        )


def _compute_batch_moments(values: np.ndarray) -> np.ndarray:
    """Return one matrix per entry in MOMENTS. Columns with the same missing-value pattern share matrix products."""
    is_finite, groups = np.isfinite(values), {}
    for column, mask in enumerate(is_finite):
        groups.setdefault(mask.tobytes(), []).append(column)
    moments = np.zeros((len(MOMENTS), len(values), len(values)))
    # Cross-group pairs also overwrite the within-group entries, so pair each group with itself last.
    for left, right in sorted(
        combinations_with_replacement(groups.values(), 2),
        key=lambda pair: pair[0] == pair[1],
    ):
        columns = np.union1d(left, right)
        valid_values = values[columns].compress(
            is_finite[left[0]] & is_finite[right[0]], axis=1
        )
        if valid_values.size:
            # Subtract the first value so that a constant column has exactly zero deviation despite rounding.
            offsets = valid_values - valid_values[:, :1]
            shift = offsets.mean(axis=1, keepdims=True)
            offsets -= shift
            products = offsets @ offsets.T
            stats = (
                valid_values.shape[1],
                valid_values[:, :1] + shift,
                products.diagonal()[:, None],
                products,
            )
            moments[:, columns[:, None], columns] = np.broadcast_arrays(*stats)
    return moments


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the moments of two disjoint sets of rows (Chan, Golub and LeVeque, 1983)."""
    n, delta = left[0] + right[0], right[1] - left[1]
    right_weight = right[0] / np.maximum(n, 1)
    scaled_delta = left[0] * right_weight * delta
    scatter = left[2] + right[2] + scaled_delta * delta
    product = left[3] + right[3] + scaled_delta * delta.T
    return np.array([n, left[1] + right_weight * delta, scatter, product])
