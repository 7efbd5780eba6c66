"""DuckDB reference queries for the jobs in `preparation` that involve no randomness."""

from wearline.schema import SENSOR_FEATURES

SENSOR_FEATURE_LIST = f"""
SELECT unnest(names) AS feature, generate_subscripts(names, 1) - 1 AS idx FROM (SELECT {list(SENSOR_FEATURES)} AS names)
"""


def _format_per_feature(expression: str) -> str:
    return ", ".join(f"{expression.format(name)} AS {name}" for name in SENSOR_FEATURES)


_FINITE_RECORDS = f"""
SELECT record_id, {_format_per_feature('if(isfinite({0}), {0}, NULL)')}, fail_next_14d FROM scoring_records
"""

LABELLED_VALUES = f"""
FROM (UNPIVOT ({_FINITE_RECORDS}) ON {", ".join(SENSOR_FEATURES)} INTO NAME feature VALUE value)
WHERE fail_next_14d IN (0, 1)
"""

MEDIAN_FILLED_RECORDS = f"""
SELECT record_id, {_format_per_feature('coalesce({0}, median({0}) OVER ())')} FROM ({_FINITE_RECORDS})
"""

_Z_SCORE = "if(min({0}) OVER () = max({0}) OVER (), 0, ({0} - avg({0}) OVER ()) / stddev_pop({0}) OVER ())"
STANDARDISED_RECORDS = (
    f"SELECT record_id, {_format_per_feature(_Z_SCORE)} FROM ({MEDIAN_FILLED_RECORDS})"
)

_CAP = "quantile_cont({0}, 0.99) OVER (PARTITION BY fail_next_14d)"
CAPPED_RECORDS = f"""
SELECT record_id, {_format_per_feature(f"if(fail_next_14d = 0 AND {{0}} > {_CAP}, {_CAP}, {{0}})")}, fail_next_14d
FROM ({_FINITE_RECORDS}) WHERE fail_next_14d IN (0, 1)
"""

CAPPING_EFFECT = f"""
WITH before AS (
    SELECT feature, value, quantile_cont(value, 0.99) OVER (PARTITION BY feature) AS cap
    FROM ({LABELLED_VALUES}) WHERE fail_next_14d = 0),
both_samples AS (
    SELECT feature, cap, value, 1 AS side FROM before
    UNION ALL SELECT feature, cap, if(value > cap + 1e-9, cap, value), -1 FROM before),
tested AS (
    SELECT feature, count(*) // 2 AS n, any_value(cap) AS cap, max(abs(gap)) / n AS ks_stat
    FROM (SELECT *, sum(side) OVER (PARTITION BY feature ORDER BY value) AS gap FROM both_samples) GROUP BY feature)
SELECT feature, coalesce(n, 0) AS n, cap, ks_stat,
       if(ks_stat = 0, 1, 2 * list_sum([pow(-1, k - 1) * exp(-k * k * n * ks_stat ** 2)
           FOR k IN range(1, 5000)])) AS p_value
FROM ({SENSOR_FEATURE_LIST}) LEFT JOIN tested USING (feature)
"""

SPLIT_BY_TIME = """
WITH timed AS (FROM scoring_records WHERE fail_next_14d IN (0, 1) AND datetime IS NOT NULL),
cutoff AS (SELECT datetime FROM timed QUALIFY row_number() OVER (ORDER BY datetime) = (4 * count(*) OVER () + 4) // 5)
SELECT record_id, datetime, fail_next_14d,
       CASE WHEN datetime > (FROM cutoff) THEN 'test'
            WHEN datetime + INTERVAL 336 HOURS <= (FROM cutoff) THEN 'train' ELSE 'gap' END AS split
FROM timed
"""

BALANCED_WEIGHTS = """
SELECT record_id, fail_next_14d,
       count(*) OVER () / (count(DISTINCT fail_next_14d) OVER () * count(*) OVER (PARTITION BY fail_next_14d)) AS weight
FROM scoring_records WHERE fail_next_14d IN (0, 1)
"""
