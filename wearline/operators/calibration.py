"""Probability calibration of model scores by exact isotonic regression.

Plot cumulative failures against cumulative row count, in ascending score order. The non-decreasing least-squares fit
is the slope of that curve's lower convex hull (Barlow et al., 1972). The hull of the per-partition hulls equals the
global hull for any partitioning, so each task emits only its hull vertices: typically about the cube root of its row
count. The calibration table is a DataFrame and is never collected to the driver.
"""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.sql import literal, quoted
from wearline.kernels.hull import lower_hull, steps
from wearline.operators.distribution import Distribution
from wearline.operators.ranking import SCORE_TOLERANCE
from wearline.operators.sampling import filter_labelled
from wearline.session import get_shuffle_partition_count

CALIBRATION_SCHEMA = (
    "from_score double, to_score double, n_rows bigint, calibrated double"
)


def fit_calibration(
    df: DataFrame, label_col: str, score_col: str = "proba"
) -> DataFrame:
    """Fit a step function that maps scores in [from_score, to_score) to the probability ``calibrated``.

    Each step starts at an observed score, except that the first and last steps are open-ended. Rows without a finite
    score or a label are ignored; if no rows remain, the result is empty.
    """
    distribution = Distribution(
        filter_labelled(df, label_col),
        [quoted(score_col)],
        positive=f"{quoted(label_col)} = 1",
    )
    vertices_df = distribution.cumulative().select("value", "below", "pos_below")
    for n_partitions in (math.isqrt(get_shuffle_partition_count(df.sparkSession)), 1):
        vertices_df = vertices_df.mapInArrow(
            lower_hull, vertices_df.schema
        ).repartition(n_partitions, "below")
    (summary,) = distribution.summaries
    return vertices_df.mapInArrow(
        partial(steps, n=summary.n, n_pos=summary.pos), CALIBRATION_SCHEMA
    )


def calibrate(
    df: DataFrame, calibration_df: DataFrame, score_col: str = "proba"
) -> DataFrame:
    """Add ``calibrated`` from the step that contains each row's score, or null if the score is not finite.

    The range join uses narrow log-odds buckets as its join key, so each row is compared with only a few steps
    regardless of how many there are.
    """
    buckets = f"explode(sequence({_log_odds_bucket('from_score')}, {_log_odds_bucket('to_score')})) AS _cell"
    lookup_df = calibration_df.selectExpr(
        buckets, "from_score AS _from", "to_score AS _to", "calibrated"
    )
    score = f"({quoted(score_col)} + {literal(SCORE_TOLERANCE)})"
    join_cond = f"{_log_odds_bucket(score)} = _cell AND {score} >= _from AND {score} < _to AND {score} > double('-inf')"
    return (
        df.drop("calibrated")
        .join(lookup_df, F.expr(join_cond), "left")
        .drop("_cell", "_from", "_to")
    )


def evaluate_calibration(
    calibrated_df: DataFrame, label_col: str, score_col: str = "proba"
) -> DataFrame:
    """Return one row with the failure rate, and the mean probability and Brier score before and after calibration."""
    agg_exprs = ["count(*) AS n_rows", f"avg({quoted(label_col)}) AS failure_share"]
    for suffix, probability in (("before", quoted(score_col)), ("after", "calibrated")):
        agg_exprs.append(f"avg({probability}) AS mean_proba_{suffix}")
        agg_exprs.append(
            f"avg(pow({probability} - {quoted(label_col)}, 2)) AS mean_squared_error_{suffix}"
        )
    return calibrated_df.selectExpr(*agg_exprs)


def _log_odds_bucket(probability: str) -> str:
    clipped = f"least(greatest({probability}, 1e-12), 1 - 1e-12)"
    return f"floor(256 * ln({clipped} / (1 - {clipped})))"
