"""DuckDB reference queries for the jobs in `exploration`."""

from wearline.operators.features import FeatureSpec
from wearline.operators.timeline import COUNT_COLUMNS
from wearline.plans.features_sql import FEATURE_TABLE
from wearline.plans.preparation_sql import LABELLED_VALUES, SENSOR_FEATURE_LIST
from wearline.plans.timeline_sql import IS_VALID, TIMELINE, VALID_READINGS
from wearline.schema import LABEL_COL, SENSORS

_UNION = "\nUNION ALL\n"
_FEATURES = FeatureSpec().features
_FAILED = "EXISTS (FROM failure_log AS f WHERE f.machine_id = r.machine_id AND f.datetime = r.datetime)::INT"


def _correlation_sql(col_a: str, col_b: str) -> str:
    return f"if(max({col_a}) > min({col_a}) AND max({col_b}) > min({col_b}), corr({col_a}, {col_b}), NULL)"


def _box_statistics_sql(values_sql: str, group_cols: str) -> str:
    return f"""
    SELECT {group_cols}, count(*) AS n, q[1] AS q1, q[2] AS median, q[3] AS q3,
           least(q[1], min(value) FILTER (inside)) AS whisker_lo,
           greatest(q[3], max(value) FILTER (inside)) AS whisker_hi,
           count(*) FILTER (NOT inside) AS n_outliers
    FROM (SELECT *, value BETWEEN q[1] - 1.5 * (q[3] - q[1]) - 1e-9 AND q[3] + 1.5 * (q[3] - q[1]) + 1e-9 AS inside
          FROM ({values_sql}) JOIN (SELECT {group_cols},
              quantile_cont(value, [0.25, 0.5, 0.75]) AS q FROM ({values_sql}) GROUP BY ALL)
          USING ({group_cols}))
    GROUP BY {group_cols}, q
    """


TIMELINE_TOTALS = f"""
UNPIVOT (
    SELECT (SELECT count(*) FROM telemetry) AS readings,
           (SELECT count(*) FROM telemetry WHERE NOT {IS_VALID}) AS invalid_readings,
           (SELECT count(*) - count(DISTINCT (machine_id, datetime)) FROM ({VALID_READINGS})) AS surplus_readings,
           count(*) AS timeline_rows, count(DISTINCT machine_id) AS machines,
           count(*) FILTER (failure_event = 1) AS failures,
           count(*) FILTER (failure_event = 1 AND failure IS NULL) AS failures_without_type,
           count(*) FILTER (failure_event = 1 AND error_count = 0) AS failures_without_error,
           coalesce(sum(COLUMNS('^(error|maint)_')), 0)::BIGINT
    FROM ({TIMELINE}))
ON COLUMNS(*) INTO NAME metric VALUE total
"""

TIMELINE_SUMMARY = f"WITH timeline AS MATERIALIZED ({TIMELINE})\n" + _UNION.join(
    f"""SELECT '{name}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
               quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS maximum
        FROM (SELECT {name}::DOUBLE AS x FROM timeline)"""
    for name in ["age", *SENSORS, "failure_event", *COUNT_COLUMNS]
)

SENSOR_HISTOGRAMS = f"""
WITH readings AS (UNPIVOT ({VALID_READINGS}) ON {", ".join(SENSORS)} INTO NAME sensor VALUE value),
spans AS (
    SELECT sensor, if(min(value) = max(value), 0.5, 0) AS pad, min(value) - pad AS a, max(value) + pad AS b
    FROM readings GROUP BY sensor),
bins AS (
    SELECT sensor, bin::INT AS bin, a + (b - a) / 50 * (bin - 1) AS lo, a + (b - a) / 50 * bin AS hi
    FROM (SELECT *, unnest(range(1, 51)) AS bin FROM spans))
SELECT bins.sensor, bin, lo, hi, count(value) AS n
FROM bins LEFT JOIN readings
    ON bins.sensor = readings.sensor AND value >= lo - 1e-9 AND value < if(bin = 50, hi + 1, hi - 1e-9)
GROUP BY ALL
"""

SENSOR_BOXES = _box_statistics_sql(
    f"""UNPIVOT (SELECT *, {_FAILED} AS failure_event FROM ({VALID_READINGS}) AS r)
        ON {", ".join(SENSORS)} INTO NAME sensor VALUE value""",
    "sensor, failure_event",
)

SENSOR_CORRELATIONS = f"""
WITH flagged AS MATERIALIZED (
    SELECT *, ({_FAILED})::DOUBLE AS failure_event FROM telemetry AS r WHERE machine_id IS NOT NULL
           AND datetime IS NOT NULL)
""" + _UNION.join(
    f"""SELECT '{col_a}' AS column_a, '{col_b}' AS column_b, count(*) AS n_pairs, {_correlation_sql(col_a, col_b)} AS r
        FROM flagged WHERE isfinite({col_a}) AND isfinite({col_b})"""
    for col_a in [*SENSORS, "failure_event"]
    for col_b in [*SENSORS, "failure_event"]
)

_CLASS_MEANS = _UNION.join(
    f"""SELECT '{name}' AS feature, {idx} AS idx, count(*) FILTER ({name} IS NULL OR isnan({name})) AS n_missing,
               avg({name}) FILTER ({LABEL_COL} = 0) AS mean_0, avg({name}) FILTER ({LABEL_COL} = 1) AS mean_1,
               {_correlation_sql(name, LABEL_COL)} AS label_corr FROM features"""
    for idx, name in enumerate(_FEATURES)
)

FEATURE_CLASS_COMPARISON = f"""
WITH features AS MATERIALIZED ({FEATURE_TABLE})
SELECT feature, n_missing, mean_0, mean_1, mean_1 - mean_0 AS diff,
       row_number() OVER (ORDER BY mean_1 - mean_0 DESC NULLS LAST, idx)::INT AS diff_rank, label_corr
FROM ({_CLASS_MEANS})
"""

_CORRELATION_COLUMNS = [*_FEATURES, LABEL_COL]

FEATURE_CORRELATIONS = f"WITH features AS MATERIALIZED ({FEATURE_TABLE})\n" + _UNION.join(
    f"""SELECT '{col_a}' AS column_a, unnest({_CORRELATION_COLUMNS}) AS column_b,
               unnest([{", ".join(_correlation_sql(col_a, col_b) for col_b in _CORRELATION_COLUMNS)}]) AS r FROM features"""
    for col_a in _CORRELATION_COLUMNS
)

_FEATURES_BY_MEAN_DIFF = f"""
SELECT feature, diff, row_number() OVER (ORDER BY diff DESC, idx)::INT AS diff_rank
FROM (SELECT feature, avg(value) FILTER ({LABEL_COL} = 1) - avg(value) FILTER ({LABEL_COL} = 0) AS diff
      FROM ({LABELLED_VALUES}) GROUP BY feature)
JOIN ({SENSOR_FEATURE_LIST}) USING (feature)
WHERE diff IS NOT NULL QUALIFY diff_rank <= 6
"""

TOP_FEATURE_BOXES = f"""
SELECT feature, {LABEL_COL}, diff, diff_rank, n, q1, median, q3, whisker_lo, whisker_hi, n_outliers
FROM ({_box_statistics_sql(LABELLED_VALUES, f"feature, {LABEL_COL}")}) JOIN ({_FEATURES_BY_MEAN_DIFF}) USING (feature)
"""


def _event_rate_by_decile_sql(values_sql: str) -> str:
    return f"""
    WITH records AS MATERIALIZED ({values_sql}),
    edges AS (
        SELECT DISTINCT feature, round(unnest(quantile_cont(value, {[step / 10 for step in range(11)]})), 11) AS edge
        FROM records GROUP BY feature),
    bins AS (
        SELECT feature, (row_number() OVER upwards)::INT AS bin, edge AS lo, lead(edge) OVER upwards AS hi
        FROM edges WINDOW upwards AS (PARTITION BY feature ORDER BY edge) QUALIFY hi IS NOT NULL)
    SELECT bins.feature, bin, lo, hi, count(value) AS n, avg({LABEL_COL}) AS event_rate
    FROM bins LEFT JOIN records
        ON bins.feature = records.feature AND value > if(bin = 1, lo - 1, lo + 1e-9) AND value <= hi + 1e-9
    GROUP BY ALL
    """


EVENT_RATE_BY_DECILE = _event_rate_by_decile_sql(LABELLED_VALUES)

FLEET_EVENT_RATE_BY_DECILE = _event_rate_by_decile_sql(
    f"UNPIVOT ({FEATURE_TABLE}) ON {', '.join(_FEATURES)} INTO NAME feature VALUE value"
)
