"""DuckDB reference queries for the expected output of the `readings` jobs once all input is processed."""

from wearline.plans.fleet_sql import LATEST_FEATURES, LATEST_RISK
from wearline.plans.timeline_sql import AVERAGED_READINGS, IS_VALID, TIMELINE
from wearline.schema import SENSOR_FEATURES

STREAMED_TIMELINE = TIMELINE

DAILY_VIOLATIONS = f"""
SELECT machine_id, datetime::DATE::TIMESTAMP AS day_start, count(*) AS n_readings,
       count(*) FILTER (NOT {IS_VALID}) AS n_invalid,
       n_readings - count(*) FILTER (volt BETWEEN 90 AND 270) AS bad_volt,
       n_readings - count(*) FILTER (rotate BETWEEN 100 AND 800) AS bad_rotate,
       n_readings - count(*) FILTER (pressure BETWEEN 40 AND 200) AS bad_pressure,
       n_readings - count(*) FILTER (vibration BETWEEN 0 AND 100) AS bad_vibration
FROM telemetry WHERE machine_id IS NOT NULL AND datetime IS NOT NULL
GROUP BY machine_id, day_start
"""

CURRENT_MACHINE_RISK = f"""
SELECT machine_id, datetime,
       (SELECT count(*) FROM ({AVERAGED_READINGS}) AS point
        WHERE point.machine_id = latest.machine_id
            AND point.datetime > latest.datetime - INTERVAL 336 HOURS) AS n_points,
       {", ".join(SENSOR_FEATURES)}, proba, pred
FROM ({LATEST_FEATURES}) AS latest JOIN ({LATEST_RISK}) USING (machine_id, datetime)
"""
