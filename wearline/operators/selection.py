"""Feature selection by screening, variance inflation and low variance.

The cluster reduces the rows to per-column statistics and one correlation matrix. Every step of the
stepwise search reads only that matrix, so the number of passes does not grow with the features dropped.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from wearline.functions.numeric import finite, ratio
from wearline.functions.sql import array, literal_array, quoted
from wearline.operators.columns import aggregate, reindex_by_feature, melt
from wearline.operators.correlation import compute_correlations
from wearline.operators.distribution import column_quantiles, exact_share
from wearline.operators.preprocess import fill_missing

# A feature whose unexplained share of variance is below this counts as a combination of the others.
_PERFECT_FIT_TOLERANCE = 1e-10
# A theta sketch of this size is exact for small counts and has a standard error of 0.8% for large ones.
_DISTINCT_ESTIMATE = "theta_sketch_estimate(theta_sketch_agg({}, 14))"
# A further count of distinct values aims at this multiple of the number that a feature needs.
_COUNT_MARGIN = Fraction(3, 2)
# Shuffling this many distinct values costs less than one more pass.
_LOW_CARDINALITY_LIMIT = 1_000


@dataclass(frozen=True)
class SelectionRules:
    """The limits that a feature must keep. The distinct share falls as a table grows; 0 turns that rule off."""

    max_missing_share: float = 0.30
    max_vif: float = 5.0
    min_distinct_share: float = 0.01
    min_std: float = 0.001


@dataclass(frozen=True)
class SelectionResult:
    """What became of one candidate, and why."""

    feature: str
    idx: int
    status: str
    drop_step: int | None = None
    vif: float | None = None


def screen_features(
    rows: DataFrame, candidates: Sequence[str], rules: SelectionRules = SelectionRules()
) -> DataFrame:
    """Per candidate, its missing values and whether it is 'constant', 'too_missing' or 'kept'."""
    missing = "(count(*) - count(value))"
    status = f"""CASE WHEN min(value) <=> max(value) THEN 'constant'
                      WHEN {missing} / count(*) > {rules.max_missing_share} THEN 'too_missing' ELSE 'kept' END"""
    screening = {
        "n_missing": missing,
        "missing_share": f"{missing} / count(*)",
        "status": status,
    }
    screened = aggregate(melt(rows, candidates), ["idx"], screening)
    return (
        reindex_by_feature(screened, candidates)
        .fillna({"n_missing": 0, "status": "constant"})
        .drop("idx")
    )


def low_variance(
    rows: DataFrame,
    candidates: Sequence[str],
    rules: SelectionRules = SelectionRules(),
    *,
    exact: bool = True,
) -> DataFrame:
    """Per candidate, its distinct values and sample deviation, and whether either is too small to keep it.

    An exact count shuffles the distinct values; an estimate shuffles only sketches.
    """
    values = melt(rows, candidates)
    spread = {
        "n_rows": "count(*)",
        "std": "if(min(value) = max(value) AND count(value) > 1, 0D, stddev_samp(value))",
    }
    if exact:
        distinct = _count_distinct(values)
    else:
        sketches = array(
            _DISTINCT_ESTIMATE.format(finite(f"double({quoted(name)})"))
            for name in candidates
        )
        distinct = rows.selectExpr(f"{sketches} AS counts").selectExpr(
            "posexplode(counts) AS (idx, n_distinct)"
        )
    measured = aggregate(values, ["idx"], spread).join(
        distinct.hint("broadcast"), "idx"
    )
    share = ratio("n_distinct", "n_rows")
    return (
        reindex_by_feature(measured, candidates)
        .fillna(0, ["n_rows", "n_distinct"])
        .selectExpr(
            "feature",
            "n_rows",
            "n_distinct",
            f"{share} AS distinct_share",
            "std",
            f"{share} <= {rules.min_distinct_share} OR coalesce(std <= {rules.min_std}, false) AS dropped",
        )
    )


def compute_r_squared(rows: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """R squared of each median-filled feature's least-squares fit on the others. Constant ones are left out."""
    return _r_squared_from_correlations(_imputed_correlations(rows, features))


def vif_from_r_squared(r_squared: float) -> float:
    """The variance inflation factor that belongs to an R squared."""
    return math.inf if 1 - r_squared < _PERFECT_FIT_TOLERANCE else 1 / (1 - r_squared)


def drop_collinear(
    rows: DataFrame, features: Sequence[str], max_vif: float = SelectionRules.max_vif
) -> list[SelectionResult]:
    """Drop the most inflated median-filled feature until none exceeds the limit: 'dropped', 'kept' or 'constant'."""
    steps = _eliminate_by_vif(_imputed_correlations(rows, features), max_vif)
    return [
        (
            SelectionResult(
                name, idx, "dropped" if steps[name][0] else "kept", *steps[name]
            )
            if name in steps
            else SelectionResult(name, idx, "constant")
        )
        for idx, name in enumerate(features)
    ]


def assess_features(
    rows: DataFrame, candidates: Sequence[str], rules: SelectionRules = SelectionRules()
) -> list[SelectionResult]:
    """The first of 'constant', 'too_missing', 'high_vif' and 'low_variance' that applies, else 'selected'.

    Values are told apart at nine decimals, so that rounding noise in a computed feature is no variety.
    """
    found = compute_correlations(rows, candidates)
    std = dict(zip(candidates, found.std))
    missing = dict(
        zip(
            candidates, (found.n_rows - found.n_pairs.diagonal()) / max(found.n_rows, 1)
        )
    )
    nearly_flat = _count_distinct_rounded(
        rows, [name for name in candidates if std[name] < 1e-8]
    )
    status = {
        name: "too_missing"
        for name in candidates
        if missing[name] > rules.max_missing_share
    }
    status |= {
        name: "constant" for name, n_distinct in nearly_flat.items() if n_distinct <= 1
    }

    screened = [name for name in candidates if name not in status]
    if any(missing[name] for name in screened):
        matrix = _imputed_correlations(rows, screened)
    else:
        matrix = _drop_constant_features(
            pd.DataFrame(found.r, list(candidates), list(candidates)).loc[
                screened, screened
            ]
        )
    steps = _eliminate_by_vif(matrix, rules.max_vif)
    status |= {name: "high_vif" for name, (drop_step, _) in steps.items() if drop_step}

    spread_out = [
        name for name in screened if name not in status and std[name] > rules.min_std
    ]
    varied = _find_high_cardinality_features(
        rows, spread_out, exact_share(rules.min_distinct_share), found.n_rows
    )
    status = {
        name: "selected" if name in varied else "low_variance" for name in candidates
    } | status
    return [
        SelectionResult(name, idx, status[name], *steps.get(name, ()))
        for idx, name in enumerate(candidates)
    ]


def selected(verdicts: Sequence[SelectionResult]) -> list[str]:
    """The features that passed every rule, in their original order."""
    return [verdict.feature for verdict in verdicts if verdict.status == "selected"]


def _find_high_cardinality_features(
    rows: DataFrame, features: Sequence[str], share: Fraction, n_rows: int
) -> list[str]:
    """Exactly those features whose distinct values, at nine decimals, are more than the share of the rows.

    Counting in full shuffles every value of a continuous feature. Such a feature passes on the values in a
    small part of the hash space alone. Values repeat more as a table grows, so one that falls short gets the larger
    part that its count calls for. Only those near or below the share, which mostly repeat, are counted in full.
    """
    limit, passed = share * n_rows, set()
    if limit < 1:
        return list(features)
    parts, aim = dict.fromkeys(features, 3 * share), max(
        _COUNT_MARGIN * limit, _LOW_CARDINALITY_LIMIT
    )
    while parts:
        counts = _count_distinct_rounded(rows, list(parts), list(parts.values()))
        passed |= {name for name in parts if counts[name] > limit}
        undecided = [name for name in parts if name not in passed and parts[name] < 1]
        parts = {name: parts[name] * aim / max(counts[name], 1) for name in undecided}
    return [name for name in features if name in passed]


def _count_distinct_rounded(
    rows: DataFrame, features: Sequence[str], parts: Sequence[Fraction] = ()
) -> dict[str, int]:
    """Each feature's distinct values at nine decimals; a lower bound if only its part of the hash space is counted."""
    if not features:
        return {}
    values = melt(rows, features).selectExpr("idx", "rint(value * 1e9) AS value")
    if any(part < 1 for part in parts):
        ends = literal_array(int(min(part, 1) * 2**62) for part in parts)
        values = values.where(f"shiftrightunsigned(xxhash64(value), 2) < {ends}[idx]")
    found = dict(_count_distinct(values).collect())
    return {name: found.get(idx, 0) for idx, name in enumerate(features)}


def _count_distinct(values: DataFrame) -> DataFrame:
    return aggregate(values, ["idx"], {"n_distinct": "count(DISTINCT value)"})


def _imputed_correlations(rows: DataFrame, features: Sequence[str]) -> pd.DataFrame:
    """The correlation matrix of the median-filled features that vary."""
    filled = fill_missing(rows, column_quantiles(rows, features, 0.5))
    return _drop_constant_features(
        pd.DataFrame(
            compute_correlations(filled, features).r, list(features), list(features)
        )
    )


def _drop_constant_features(matrix: pd.DataFrame) -> pd.DataFrame:
    varies = np.isfinite(np.diag(matrix))
    return matrix.loc[varies, varies]


def _r_squared_from_correlations(matrix: pd.DataFrame) -> dict[str, float]:
    """R squared of each feature on the rest. Least squares, unlike an inverse, copes with exact combinations."""
    r, shares = matrix.to_numpy(), {}
    for target, name in enumerate(matrix.index):
        others = np.delete(np.arange(len(r)), target)
        weights = np.linalg.lstsq(
            r[np.ix_(others, others)], r[others, target], rcond=1e-13
        )[0]
        shares[name] = float(np.clip(weights @ r[others, target], 0.0, 1.0))
    return shares


def _eliminate_by_vif(
    matrix: pd.DataFrame, max_vif: float
) -> dict[str, tuple[int | None, float]]:
    """Per feature, the step at which it is dropped (None if it stays) and its last inflation factor."""
    dropped: dict[str, tuple[int | None, float]] = {}
    while True:
        factors = {
            name: vif_from_r_squared(r_squared)
            for name, r_squared in _r_squared_from_correlations(matrix).items()
        }
        if len(factors) <= 2 or (largest := max(factors.values())) <= max_vif:
            return dropped | {name: (None, factor) for name, factor in factors.items()}
        worst = next(
            name
            for name, factor in factors.items()
            if math.isclose(factor, largest, rel_tol=1e-11)
        )
        dropped[worst] = (len(dropped) + 1, factors[worst])
        matrix = matrix.drop(index=worst, columns=worst)
