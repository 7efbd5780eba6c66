"""Plan how to pack pieces into sequences using only the histogram of their lengths.

A pattern lists the lengths that share a sequence. Patterns of up to three lengths that exactly fill a sequence get
repeat counts by non-negative least squares against the histogram (Krell, Kosec, Perez and Fitzgibbon, 2021). The
counts are rounded, and the residual pieces are packed with best-fit decreasing. The cost scales with the sequence
capacity, not with the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from dataclasses import dataclass

import numpy as np

# (length, pieces per sequence) pairs, in descending order of length.
Pattern = tuple[tuple[int, int], ...]

_PRICING_STEPS = 24
_GRADIENT_STEPS = 150
# Each rounding attempt reserves this fraction of every fitted count, to be packed with the long residual pieces.
_RESERVE_FRACTIONS = (0.0, 0.02, 0.1, 0.3, 0.7)


@dataclass(frozen=True)
class PackingPlan:
    """Sequence counts per pattern: `fitted` from least squares, and `residual` from packing the remaining pieces."""

    fitted: Counter[Pattern]
    residual: Counter[Pattern]

    @property
    def n_sequences(self) -> int:
        return self.fitted.total() + self.residual.total()


def plan_packing(histogram: np.ndarray) -> PackingPlan:
    """Return a plan with exactly histogram[n] slots for each length n from 1 to the capacity (the last index)."""
    patterns, repeats = fit_patterns(histogram)
    roundings = (
        _round_repeats(patterns, repeats * (1 - reserve), histogram)
        for reserve in _RESERVE_FRACTIONS
    )
    return min(
        (
            PackingPlan(fitted, best_fit_decreasing(remaining))
            for fitted, remaining in roundings
        ),
        key=lambda plan: plan.n_sequences,
    )


def fit_patterns(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return length triples that sum to the capacity (0 means no piece) and their least-squares repeat counts.

    Each length's error is weighted by that length, since a long residual piece wastes more space. Few of the
    capacity^2 / 12 patterns get a nonzero count, so this uses column generation: each step searches all patterns for
    those that reduce the error fastest, and solves for these together with the active ones.
    """
    weights = np.linspace(0, 1, len(histogram))
    present_lengths = np.append(0, np.flatnonzero(histogram))
    patterns = np.empty((0, 3), np.int64)
    repeats = np.empty(0)
    for _ in range(_PRICING_STEPS):
        new_patterns = _price_patterns(
            weights
            * (histogram - _count_slots_by_length(patterns, repeats, len(histogram))),
            present_lengths,
        )
        if not len(new_patterns):
            break
        patterns, inverse_indices = np.unique(
            np.concatenate([patterns, new_patterns]), axis=0, return_inverse=True
        )
        repeats = _projected_gradient_descent(
            patterns,
            np.bincount(inverse_indices[: len(repeats)], repeats, len(patterns)),
            histogram,
            weights,
        )
        patterns = patterns[repeats > 0]
        repeats = repeats[repeats > 0]
    return patterns, repeats


def best_fit_decreasing(histogram: np.ndarray) -> Counter[Pattern]:
    """Assign each piece, longest first, to the fullest sequence it fits in. Identical sequences are updated in bulk."""
    groups: list[tuple[int, Pattern, int]] = [
        (len(histogram) - 1, (), int(histogram.sum()))
    ]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        n_unassigned = int(histogram[length])
        while n_unassigned:
            free_space, pattern, n_sequences = groups.pop(
                bisect_left(groups, (length,))
            )
            per_sequence = min(free_space // length, n_unassigned)
            n_filled = min(n_sequences, n_unassigned // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    (*pattern, (length, per_sequence)),
                    n_filled,
                ),
            )
            if n_filled < n_sequences:
                insort(groups, (free_space, pattern, n_sequences - n_filled))
            n_unassigned -= per_sequence * n_filled
    pattern_counts: Counter[Pattern] = Counter()
    for _, pattern, n_sequences in groups:
        pattern_counts[pattern] += n_sequences
    del pattern_counts[()]
    return pattern_counts


def _count_slots_by_length(
    patterns: np.ndarray, repeats: np.ndarray, n_lengths: int
) -> np.ndarray:
    return np.bincount(patterns.ravel(), np.repeat(repeats, 3), n_lengths)


def _price_patterns(shortfall: np.ndarray, present_lengths: np.ndarray) -> np.ndarray:
    """For each length with too few slots, find its pattern of present lengths with the highest total shortfall."""
    gain = np.full(len(shortfall), -np.inf)
    capacity = len(shortfall) - 1
    gain[present_lengths] = shortfall[present_lengths]
    new_patterns = []
    for length in np.flatnonzero(gain > 1e-6).tolist():
        free_space = capacity - length
        pair_gains = (
            gain[: free_space // 2 + 1]
            + gain[free_space - free_space // 2 : free_space + 1][::-1]
        )
        paired_length = int(pair_gains.argmax())
        if gain[length] + pair_gains[paired_length] > 1e-6:
            new_patterns.append(
                sorted(
                    (length, paired_length, free_space - paired_length), reverse=True
                )
            )
            # Discount the selected lengths so they do not dominate every pattern and exclude the next best ones.
            gain[[paired_length, free_space - paired_length]] -= (
                gain[length] + pair_gains[paired_length]
            ) / 3
            gain[0] = 0
    return np.array(new_patterns, np.int64).reshape(-1, 3)


def _projected_gradient_descent(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run accelerated projected gradient descent (Beck and Teboulle, 2009), preconditioned by the Hessian row sums."""
    step_sizes = 1 / (
        weights
        * _count_slots_by_length(patterns, np.ones(len(patterns)), len(histogram))
    )[patterns].sum(axis=1)
    lookahead = repeats
    for iteration in range(_GRADIENT_STEPS):
        shortfall = weights * (
            histogram - _count_slots_by_length(patterns, lookahead, len(histogram))
        )
        updated = np.maximum(
            lookahead + step_sizes * sum(shortfall[lengths] for lengths in patterns.T),
            0,
        )
        repeats, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - repeats
        )
    return repeats


def _round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[Counter[Pattern], np.ndarray]:
    """Round repeat counts, largest first and capped by the available pieces. Also return the residual histogram."""
    fitted: Counter[Pattern] = Counter()
    remaining = histogram.tolist()
    for row in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats > 0.5)]:
        pattern = tuple(Counter(filter(None, patterns[row].tolist())).items())
        if count := min(
            round(repeats[row]),
            *(remaining[length] // per_sequence for length, per_sequence in pattern),
        ):
            fitted[pattern] = count
            for length, per_sequence in pattern:
                remaining[length] -= count * per_sequence
    return fitted, np.array(remaining)
