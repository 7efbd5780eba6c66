"""Exact-size sampling, train/test splits and cross-validation folds, without shuffling the rows.

Each row gets a pseudo-random value from a seeded hash of its unique key. The m lowest values form a uniform
sample of exactly m rows, and once the m-th lowest is known, selecting them is a simple threshold filter. Results
are therefore independent of row order and partitioning, and deterministic across task retries.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.errors import TrainingError
from wearline.functions.sql import literal, literal_array, quoted
from wearline.functions.temporal import epoch_micros, from_epoch_micros
from wearline.operators.columns import with_columns
from wearline.operators.distribution import Distribution, exact_share
from wearline.schema import TIME_COL, WINDOW_HOURS

SEED = 42
FOLD = "fold"
SPLIT = "split"
IS_TRAIN = f"{SPLIT} = 'train'"
IS_TEST = f"{SPLIT} = 'test'"


def filter_labelled(rows: DataFrame, label: str) -> DataFrame:
    """Return the rows whose label is 0 or 1."""
    return rows.where(f"{quoted(label)} IN (0, 1)")


def class_sizes(rows: DataFrame, label: str) -> tuple[int, int]:
    """Return the row counts of class 0 and class 1. Raise `TrainingError` for any other label, including null."""
    (counts,) = rows.selectExpr(
        *[f"count_if({stratum})" for stratum in _strata(label)]
    ).collect()
    return _binary_class_sizes(counts, label)


def balanced_weights(sizes: Sequence[int]) -> list[float]:
    """Return per-class row weights that give every non-empty class the same total weight."""
    return [
        sum(sizes) / (sum(map(bool, sizes)) * size) if size else 0.0 for size in sizes
    ]


def with_class_weights(rows: DataFrame, label: str) -> DataFrame:
    """Add a ``weight`` column with each row's balanced class weight."""
    weights = literal_array(balanced_weights(class_sizes(rows, label)))
    return with_columns(rows, {"weight": f"{weights}[int({quoted(label)})]"})


def sample_fixed_size(
    rows: DataFrame, keys: Sequence[str], size: int, seed: int = SEED
) -> DataFrame:
    """Return a uniform sample of exactly `size` rows, or all rows if there are fewer. It must fit in one task."""
    return rows.orderBy(
        F.expr(_draw(keys, f"sample {seed}")), *map(quoted, keys)
    ).limit(size)


def split_stratified(
    rows: DataFrame,
    keys: Sequence[str],
    label: str,
    test_size: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Add a stratified ``split`` column: 'test' for a `test_size` fraction of the rows, rounded up, else 'train'."""
    return split_and_count(rows, keys, label, test_size, seed)[0]


def split_and_count(
    rows: DataFrame,
    keys: Sequence[str],
    label: str,
    test_size: float = 0.2,
    seed: int = SEED,
) -> tuple[DataFrame, tuple[int, int]]:
    """Return the result of `split_stratified` and the training set's `class_sizes`, without an extra pass."""
    sampler = _StratifiedSampler(rows, keys, f"split {seed}", _strata(label))
    n_neg, n_pos = _binary_class_sizes(sampler.sizes, label)
    n_test = math.ceil(_parse_test_size(test_size) * (n_neg + n_pos))
    n_test_pos = round(Fraction(n_test * n_pos, max(n_neg + n_pos, 1)))
    split_expr = f"if({sampler.deal([[n_test - n_test_pos], [n_test_pos]])} = 0, 'test', 'train')"
    return with_columns(rows, {SPLIT: split_expr}), (
        n_neg - (n_test - n_test_pos),
        n_pos - n_test_pos,
    )


def assign_folds(
    rows: DataFrame, keys: Sequence[str], label: str, n_folds: int = 3, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold`` column. Fold sizes differ by at most one, within each class and overall."""
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    sampler = _StratifiedSampler(rows, keys, f"folds {seed}", _strata(label))
    n_neg, n_pos = _binary_class_sizes(sampler.sizes, label)
    # Assign class 0's remainder to the last folds and class 1's to the first, to keep total fold sizes balanced.
    neg_fold_sizes = [(n_neg + fold) // n_folds for fold in range(n_folds)]
    pos_fold_sizes = [(n_pos + fold) // n_folds for fold in reversed(range(n_folds))]
    return with_columns(rows, {FOLD: sampler.deal([neg_fold_sizes, pos_fold_sizes])})


def undersample(
    rows: DataFrame,
    keys: Sequence[str],
    label: str,
    ratio: float = 2.0,
    seed: int = SEED,
) -> DataFrame:
    """Keep all positives and uniformly sample `ratio` times as many negatives, or all negatives if there are fewer."""
    if ratio < 0:
        raise ValueError("The ratio of negatives to positives cannot be negative")
    sampler = _StratifiedSampler(rows, keys, f"undersample {seed}", _strata(label))
    _, n_pos = _binary_class_sizes(sampler.sizes, label)
    return rows.where(
        f"{sampler.deal([[math.floor(Fraction(str(ratio)) * n_pos)]])} = 0"
    )


def split_chronologically(
    rows: DataFrame,
    test_size: float = 0.2,
    gap_hours: int = WINDOW_HOURS,
    time_col: str = TIME_COL,
) -> DataFrame:
    """Add a time-based ``split`` column, dropping rows with a null timestamp.

    At most the latest `test_size` fraction is 'test', and the earliest rows are 'train'. A 'gap' of one label
    horizon separates them, so that training labels do not leak information from the test period.
    """
    timestamped_df = rows.where(f"{quoted(time_col)} IS NOT NULL")
    time_dist = Distribution(timestamped_df, [epoch_micros(quoted(time_col))])
    n_before_test = math.ceil(
        (1 - _parse_test_size(test_size)) * time_dist.summaries[0].n
    )
    cutoff = literal(
        from_epoch_micros(
            time_dist.values_at([[n_before_test - 1]])[0][0] if n_before_test else 0
        )
    )
    split_expr = f"""CASE WHEN {quoted(time_col)} > {cutoff} THEN 'test'
                     WHEN {quoted(time_col)} <= {cutoff} - INTERVAL {gap_hours} HOURS THEN 'train' ELSE 'gap' END"""
    return with_columns(timestamped_df, {SPLIT: split_expr})


def _draw(keys: Sequence[str], salt: str) -> str:
    """Return a SQL expression for a salted 53-bit hash of the row's keys, which a double can represent exactly."""
    return f"shiftrightunsigned(xxhash64({literal(salt)}, {', '.join(map(quoted, keys))}), 11)"


class _StratifiedSampler:
    """Assigns rows to exact-size buckets using the distribution of their hashes within each stratum."""

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], salt: str, strata: Sequence[str]
    ):
        self._draw = _draw(keys, salt)
        self._strata = strata
        self._draws = Distribution(rows, [self._draw], strata)
        self.sizes = [summary.n for summary in self._draws.summaries]

    def deal(self, bucket_sizes: Sequence[Sequence[int]]) -> str:
        """Return a SQL expression for a row's bucket index.

        In each stratum, buckets 0, 1, ... get the given numbers of rows, and a final bucket gets the remainder.
        """
        ranks = [
            [rank for rank in accumulate(sizes) if rank < size]
            for sizes, size in zip(bucket_sizes, self.sizes)
        ]
        cases = [
            f"WHEN {stratum} THEN {' + '.join(f'int({self._draw} >= {int(cutoff)})' for cutoff in cutoffs) or 0}"
            for stratum, cutoffs in zip(self._strata, self._draws.values_at(ranks))
        ]
        return f"CASE {' '.join(cases)} ELSE 0 END"


def _strata(label: str) -> list[str]:
    return [
        f"{quoted(label)} = 0",
        f"{quoted(label)} = 1",
        f"({quoted(label)} IN (0, 1)) IS NOT TRUE",
    ]


def _binary_class_sizes(stratum_sizes: Sequence[int], label: str) -> tuple[int, int]:
    n_neg, n_pos, n_invalid = stratum_sizes
    if n_invalid:
        raise TrainingError(
            f"Label '{label}' must be 0 or 1, but is not in {n_invalid} rows"
        )
    return n_neg, n_pos


def _parse_test_size(test_size: float) -> Fraction:
    if not 0 < test_size < 1:
        raise ValueError(f"test_size must lie between 0 and 1, not at {test_size}")
    return exact_share(test_size)
