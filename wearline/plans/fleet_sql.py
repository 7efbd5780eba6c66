"""DuckDB reference queries for the jobs in `fleet`."""

from wearline.plans.evaluation_sql import CONFUSION_COUNTS, auc_sql
from wearline.plans.features_sql import FEATURE_TABLE, HORIZON_LABELS
from wearline.plans.scoring_sql import build_scoring_query, standardised

_KEY = "machine_id, datetime"
_SENSOR_FEATURES = f"SELECT {_KEY}, COLUMNS('^(volt|rotate|pressure|vibration)_') FROM ({FEATURE_TABLE})"

LATEST_FEATURES = f"FROM ({_SENSOR_FEATURES}) QUALIFY datetime = max(datetime) OVER (PARTITION BY machine_id)"


def _risk_sql(features_query: str) -> str:
    return f"""
    WITH features AS MATERIALIZED ({features_query})
    SELECT {_KEY}, proba, (proba >= 0.393)::INT AS pred FROM ({build_scoring_query("features", _KEY)}) WHERE model_name = 'baseline'
    """


RISK_HISTORY = _risk_sql(_SENSOR_FEATURES)

LATEST_RISK = f"""
WITH latest AS MATERIALIZED ({LATEST_FEATURES})
SELECT {_KEY}, model, age, proba, pred, row_number() OVER (ORDER BY proba DESC, machine_id) AS risk_rank,
       feature AS top_feature, coef * z AS top_effect
FROM ({_risk_sql("FROM latest")})
JOIN (FROM ({standardised("latest", _KEY)}) WHERE model_name = 'baseline'
      QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY coef * z DESC, idx) = 1) USING ({_KEY})
LEFT JOIN machines USING (machine_id)
"""

BACKTEST_BY_MAKE = f"""
WITH outcomes AS MATERIALIZED (
    SELECT coalesce(model, 'unknown') AS model, machine_id, proba, pred = 1 AS flagged, fail_next_14d AS y
    FROM ({RISK_HISTORY}) JOIN ({HORIZON_LABELS}) USING ({_KEY}) LEFT JOIN machines USING (machine_id)
    WHERE complete_14d)
SELECT * EXCLUDE (n_pos, n_neg)
FROM (SELECT model, count(DISTINCT machine_id) AS n_machines, count(*) AS n_rows, {CONFUSION_COUNTS},
             tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall
      FROM outcomes GROUP BY model)
JOIN ({auc_sql("outcomes", "model")}) USING (model)
"""

# Isotonic regression: in ascending score order, each step is the longest run of scores with the lowest failure rate.
CALIBRATED_TEST_RISK = f"""
WITH RECURSIVE known AS MATERIALIZED (
    SELECT {_KEY}, fail_next_14d, proba FROM ({RISK_HISTORY}) JOIN ({HORIZON_LABELS}) USING ({_KEY})
    WHERE complete_14d),
cutoff AS (SELECT datetime FROM known QUALIFY row_number() OVER (ORDER BY datetime) = (4 * count(*) OVER () + 4) // 5),
totals AS MATERIALIZED (
    SELECT proba, sum(count(*)) OVER (ORDER BY proba) AS n, sum(sum(fail_next_14d)) OVER (ORDER BY proba) AS failed
    FROM known WHERE datetime + INTERVAL 336 HOURS <= (FROM cutoff) GROUP BY proba),
steps(n, failed, from_proba, calibrated) AS (
    SELECT 0::HUGEINT, 0::HUGEINT, NULL::DOUBLE, NULL::DOUBLE
    UNION ALL
    (SELECT t.n, t.failed, if(s.n = 0, -1, min(t.proba) OVER ()), (t.failed - s.failed) / (t.n - s.n) AS share
     FROM steps s JOIN totals t ON t.n > s.n QUALIFY row_number() OVER (ORDER BY share, t.n DESC) = 1))
SELECT {_KEY}, fail_next_14d, proba, calibrated
FROM (FROM known WHERE datetime > (FROM cutoff)) ASOF JOIN (FROM steps WHERE n > 0) ON proba + 1e-12 >= from_proba
"""

ALERT_EPISODES = f"""
SELECT machine_id, min(datetime) AS started_at, max(datetime) AS ended_at, count(*) AS n_readings,
       max(proba) AS peak_proba,
       if(bool_or(fail_next_14d = 1), 'confirmed', if(bool_and(complete_14d), 'false_alarm', 'open')) AS outcome
FROM (SELECT *, sum(1 - pred) OVER (PARTITION BY machine_id ORDER BY datetime) AS calm_readings
      FROM ({RISK_HISTORY}) JOIN ({HORIZON_LABELS}) USING ({_KEY}))
WHERE pred = 1
GROUP BY machine_id, calm_readings
"""

FAILURE_LEAD_TIMES = f"""
SELECT f.machine_id, f.datetime, f.failure, count(proba) AS n_rows, count(*) FILTER (pred = 1) AS n_flagged,
       CASE WHEN n_rows = 0 THEN 'unobserved' WHEN n_flagged = 0 THEN 'missed' ELSE 'warned' END AS status,
       (epoch_us(f.datetime) - min(epoch_us(r.datetime)) FILTER (pred = 1)) / 3600e6 AS lead_hours,
       arg_max(proba, r.datetime) AS last_proba
FROM (SELECT {_KEY}, min(failure) AS failure FROM failure_log
      WHERE machine_id IS NOT NULL AND datetime IS NOT NULL GROUP BY ALL) f
LEFT JOIN ({RISK_HISTORY}) r
    ON r.machine_id = f.machine_id AND r.datetime >= f.datetime - INTERVAL 336 HOURS AND r.datetime < f.datetime
GROUP BY f.machine_id, f.datetime, f.failure
"""
