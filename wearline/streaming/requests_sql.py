"""DuckDB reference queries for the expected output of the `requests` jobs once all input is processed."""

from wearline.plans.scoring_sql import REQUEST_RESULTS, REQUEST_STATUSES

STREAMED_RESULTS = REQUEST_RESULTS

HOURLY_REQUESTS = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(DISTINCT request_id) AS n_requests,
       count(*) FILTER (status != 'ok') AS n_refused, count(proba) AS n_records,
       count(*) FILTER (pred = 1) AS n_alerts, avg(proba) AS mean_proba
FROM (SELECT DISTINCT request_id, received_at FROM predict_requests)
JOIN ({REQUEST_STATUSES}) USING (request_id)
LEFT JOIN ({REQUEST_RESULTS}) USING (request_id)
GROUP BY hour_start
"""
