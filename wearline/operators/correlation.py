"""Single-pass Pearson correlations across many columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from wearline.functions.sql import quoted
from wearline.kernels.moments import MOMENTS, pair_moments
from wearline.operators.columns import aggregate, create_small_df


@dataclass(frozen=True)
class Correlations:
    """Pairwise counts and correlations over rows where both columns are finite; `r` is NaN if either is constant."""

    n_rows: int
    n_pairs: np.ndarray
    r: np.ndarray
    # Sample standard deviation of each column; 0 if it has fewer than two values.
    std: np.ndarray


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> Correlations:
    """Compute all pairwise correlations, using a few matrix products per batch instead of hundreds of `corr` calls."""
    values_df = df.selectExpr(
        "1D AS one",
        *[f"double({quoted(name)}) AS _{idx}" for idx, name in enumerate(columns)],
    )
    moments = _aggregate_moments(values_df)
    n, scatter, products = moments[:, 1:, 1:]

    norms = np.sqrt(np.where(scatter > 0, scatter, np.nan))
    r = np.clip((products + products.T) / 2 / (norms * norms.T), -1.0, 1.0)
    np.fill_diagonal(r, np.sign(r.diagonal()))
    std = np.nan_to_num(norms.diagonal()) / np.sqrt(np.maximum(n.diagonal() - 1, 1))
    return Correlations(int(moments[0, 0, 0]), n.astype(np.int64), r, std)


def correlation_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `compute_correlations` as a DataFrame with one row per ordered column pair and null instead of NaN."""
    correlations = compute_correlations(df, columns)
    entries = zip(
        product(columns, repeat=2), correlations.n_pairs.flat, correlations.r.flat
    )
    rows = [
        (*names, n_pairs, None if np.isnan(r) else r) for names, n_pairs, r in entries
    ]
    return create_small_df(
        df.sparkSession,
        rows,
        "column_a string, column_b string, n_pairs bigint, r double",
    )


def _aggregate_moments(values_df: DataFrame) -> np.ndarray:
    """Compute the n, scatter and product matrices per partition and merge them on the executors.

    Partition means are centred on those of the largest partition, so a large offset causes no loss of precision.
    """
    schema = ", ".join(
        ["slot bigint", *(f"{name} double" for name in (*MOMENTS, "other_mean"))]
    )
    partial_moments_df = values_df.mapInArrow(pair_moments, schema).where("n > 0")
    centred_df = partial_moments_df.selectExpr(
        "*",
        "mean - max_by(mean, n) OVER (PARTITION BY slot) AS a",
        "other_mean - max_by(other_mean, n) OVER (PARTITION BY slot) AS b",
    )
    agg_exprs = {
        "n": "sum(n)",
        "scatter": "sum(scatter + n * a * a) - sum(n * a) * sum(n * a) / sum(n)",
        "product": "sum(product + n * a * b) - sum(n * a) * sum(n * b) / sum(n)",
    }
    slots, *sums = (
        column.to_numpy()
        for column in aggregate(centred_df, ["slot"], agg_exprs).toArrow().columns
    )
    n_cols = len(values_df.columns)
    moments = np.zeros((len(agg_exprs), n_cols * n_cols))
    moments[:, slots] = sums
    return moments.reshape(-1, n_cols, n_cols)
