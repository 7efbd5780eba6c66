"""DuckDB reference queries for the jobs in `scoring`."""

from wearline.plans.preparation_sql import LABELLED_VALUES, SENSOR_FEATURE_LIST
from wearline.schema import SENSOR_FEATURES

_PREDICTION_MESSAGE = "if(pred = 1, 'It will probably fail in the next 14 days.', 'It is unlikely to fail in the next 14 days.')"


def standardised(table: str, keys: str) -> str:
    """Build a query that returns the raw and standardised value for each input row, saved model and feature."""
    return f"""
    SELECT {keys}, model_name, idx, feature, coef, raw_value,
           (coalesce(raw_value, impute_median) - scaler_mean) / scaler_std AS z
    FROM (SELECT {keys}, unnest((SELECT list(model_features) FROM model_features), recursive := true) FROM {table})
    LEFT JOIN (FROM (UNPIVOT (SELECT {keys}, COLUMNS('_14d$|^past_failures$|^window_hours$')::DOUBLE FROM {table})
                     ON COLUMNS(* EXCLUDE ({keys})) INTO NAME feature VALUE raw_value)
               WHERE isfinite(raw_value)) USING ({keys}, feature)
    """


def build_scoring_query(table: str, keys: str) -> str:
    """Build a query that returns the failure probability for each input row and saved model."""
    return f"""
    SELECT {keys}, model_name, 1 / (1 + exp(-(intercept + sum(coef * z ORDER BY idx)))) AS proba
    FROM ({standardised(table, keys)}) JOIN saved_models USING (model_name)
    GROUP BY {keys}, model_name, intercept
    """


def _is_numeric_or_null(json_expr: str) -> str:
    is_decimal = rf"regexp_full_match({json_expr} ->> '$', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    return f"""(coalesce(json_type({json_expr}), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
                OR (json_type({json_expr}) = 'VARCHAR' AND {is_decimal}))"""


STANDARDISED_RECORDS = standardised("scoring_records", "record_id")
RECORD_SCORES = build_scoring_query("scoring_records", "record_id")

ALIGNED_RECORDS = f"""
SELECT record_id, idx, feature, raw_value, z FROM ({STANDARDISED_RECORDS}) WHERE model_name = 'compact'
"""

RECORD_PREDICTIONS = f"""
SELECT record_id, proba, (proba >= 0.393)::INT AS pred, {_PREDICTION_MESSAGE} AS message
FROM ({RECORD_SCORES}) WHERE model_name = 'baseline'
"""

TOP_RISK_RECORDS = f"""
SELECT model_name, record_id, proba FROM ({RECORD_SCORES})
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY proba DESC, record_id) = 1
"""

# DuckDB uses the first of any duplicate JSON keys and accepts NaN, so this query only applies to bodies with neither.
_VALIDATED_REQUESTS = f"""
SELECT request_id, received_at, records, coalesce(try_cast(own ->> '$' AS DOUBLE), 0.393) AS threshold,
       CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN json_type(document, '$.records') IS DISTINCT FROM 'ARRAY'
                 OR len([r FOR r IN records IF json_type(r) IS DISTINCT FROM 'OBJECT']) > 0 THEN 'bad_records'
            WHEN len([v FOR v IN flatten([json_extract(r, {[f"$.{name}" for name in SENSOR_FEATURES]})
                FOR r IN records])
                      IF NOT {_is_numeric_or_null("v")}]) > 0 THEN 'bad_value'
            WHEN NOT {_is_numeric_or_null("own")} OR threshold NOT BETWEEN 0 AND 1 THEN 'bad_threshold'
            WHEN len(records) = 0 THEN 'empty_records' ELSE 'ok' END AS status
FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS document,
             json_extract(document, '$.records[*]') AS records, json_extract(document, '$.threshold') AS own
      FROM (SELECT DISTINCT * FROM predict_requests))
"""

REQUEST_STATUSES = f"""
SELECT request_id, status, if(status = 'ok', len(records), NULL)::INT AS n_records,
       if(status = 'ok', threshold, NULL) AS threshold
FROM ({_VALIDATED_REQUESTS})
"""

REQUEST_RECORDS = f"""
SELECT request_id, record_idx, received_at,
       {", ".join(f"(r ->> '$.{name}')::DOUBLE AS {name}" for name in SENSOR_FEATURES)}
FROM (SELECT request_id, received_at, unnest(records) AS r, (generate_subscripts(records, 1) - 1)::INT AS record_idx
      FROM ({_VALIDATED_REQUESTS}) WHERE status = 'ok')
"""

REQUEST_RESULTS = f"""
WITH requested AS MATERIALIZED ({REQUEST_RECORDS})
SELECT request_id, record_idx, proba, threshold, (proba >= threshold)::INT AS pred, {_PREDICTION_MESSAGE} AS message
FROM ({build_scoring_query("requested", "request_id, record_idx")}) JOIN ({REQUEST_STATUSES}) USING (request_id)
WHERE model_name = 'baseline'
"""

REQUEST_DRIFT = f"""
WITH pooled AS (
    SELECT feature, value, 0 AS requested FROM ({LABELLED_VALUES})
    UNION ALL
    SELECT feature, value, 1 FROM (UNPIVOT ({REQUEST_RECORDS}) ON COLUMNS('_14d$') INTO NAME feature VALUE value)
    WHERE isfinite(value)),
gaps AS (
    SELECT *, sum(requested) OVER upwards / nullif(sum(requested) OVER whole, 0)
              - sum(1 - requested) OVER upwards / nullif(sum(1 - requested) OVER whole, 0) AS gap
    FROM pooled WINDOW whole AS (PARTITION BY feature), upwards AS (PARTITION BY feature ORDER BY value))
SELECT feature, count(*) FILTER (requested = 0) AS n_records, count(*) FILTER (requested = 1) AS n_requests,
       max(abs(gap)) AS ks_stat, avg(value) FILTER (requested = 1) - avg(value) FILTER (requested = 0) AS mean_shift
FROM ({SENSOR_FEATURE_LIST}) LEFT JOIN gaps USING (feature)
GROUP BY feature
"""
