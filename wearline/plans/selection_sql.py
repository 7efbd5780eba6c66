"""DuckDB reference queries for the feature filters in `selection`."""

from wearline.schema import SENSOR_FEATURES

_CANDIDATE_PROFILES = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS feature, count(*) AS n_rows, count(*) - count(x) AS n_missing,
               count(DISTINCT x) AS n_distinct, stddev_samp(x) AS std
        FROM (SELECT if(isfinite({name}), {name}, NULL) AS x FROM scoring_records)"""
    for name in [*SENSOR_FEATURES, "error_count_14d", "past_failures", "window_hours"]
)

SCREENED_CANDIDATES = f"""
SELECT feature, n_missing, n_missing / nullif(n_rows, 0) AS missing_share,
       CASE WHEN n_distinct <= 1 THEN 'constant' WHEN 10 * n_missing > 3 * n_rows THEN 'too_missing'
            ELSE 'kept' END AS status
FROM ({_CANDIDATE_PROFILES})
"""

LOW_VARIANCE_FLAGS = f"""
SELECT feature, n_distinct, n_distinct / greatest(n_rows, 1) AS distinct_share, std,
       100 * n_distinct <= n_rows OR coalesce(std <= 0.001, false) AS dropped
FROM ({_CANDIDATE_PROFILES})
"""
