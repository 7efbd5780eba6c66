"""DuckDB reference queries for the jobs in `audits`."""

from wearline.plans.timeline_sql import IS_VALID
from wearline.schema import EVENT_LOGS, FLEET_TABLES, SENSORS

_UNION = "\nUNION ALL\n"

TABLE_SIZES = _UNION.join(
    f"""SELECT '{table}' AS table_name, count(*) AS n_rows, (SELECT count(*)::INT FROM (DESCRIBE {table})) AS n_columns,
               min({time_expr}) AS first_time, max({time_expr}) AS last_time FROM {table}"""
    for table, time_expr in {
        **dict.fromkeys(FLEET_TABLES, "datetime"),
        "machines": "NULL::TIMESTAMP",
    }.items()
)

_MISSING_COUNTS = _UNION.join(
    f"""FROM (UNPIVOT (SELECT '{table}' AS table_name, count(*) AS n_rows,
                              count(nullif(COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE'
                                           AND COLUMNS(*)::VARCHAR LIKE '%nan'), false)) FROM {table})
              ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE n_missing)"""
    for table in [*FLEET_TABLES, "scoring_records"]
)

MOST_MISSING_COLUMNS = f"""
SELECT table_name, column_name, n_missing, n_missing / nullif(n_rows, 0) AS missing_share,
       row_number() OVER (PARTITION BY table_name ORDER BY n_missing DESC, column_name)::INT AS missing_rank
FROM ({_MISSING_COUNTS})
QUALIFY missing_rank <= 15
"""

CATEGORY_COUNTS = """
SELECT column_name, category, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM (SELECT 'failure' AS column_name, failure AS category FROM failure_log
      UNION ALL SELECT 'error_id', error_id FROM error_log
      UNION ALL SELECT 'comp', comp FROM maint_log
      UNION ALL SELECT 'model', model FROM machines
      UNION ALL SELECT 'fail_next_14d', fail_next_14d::VARCHAR FROM scoring_records)
WHERE category IS NOT NULL
GROUP BY column_name, category
"""

RANGE_VIOLATIONS = _UNION.join(
    f"""SELECT '{sensor}' AS sensor, {lo}::DOUBLE AS lo, {hi}::DOUBLE AS hi, count(*) AS n_rows,
               count(*) FILTER ({sensor} IS NULL OR isnan({sensor})) AS n_missing,
               count(*) FILTER ({sensor} < {lo}) AS n_below,
               count(*) FILTER ({sensor} > {hi} AND NOT isnan({sensor})) AS n_above,
               n_missing + n_below + n_above AS n_violations, n_violations = 0 AS passed FROM telemetry"""
    for sensor, lo, hi in [
        ("volt", 90, 270),
        ("rotate", 100, 800),
        ("pressure", 40, 200),
        ("vibration", 0, 100),
    ]
)

DUPLICATE_KEY_COUNTS = _UNION.join(
    f"""SELECT '{table}' AS table_name, count(*) FILTER (NOT keyed) AS n_null_key, count(*) FILTER (keyed) AS n_keyed,
               count(*) FILTER (keyed AND copy = 1) AS n_keys, count(*) FILTER (keyed AND copy = 2) AS duplicated_keys,
               count(*) FILTER (keyed AND copies > 1) AS rows_in_duplicates,
               count(*) FILTER (keyed AND copy > 1) AS surplus_rows
        FROM (SELECT machine_id IS NOT NULL AND datetime IS NOT NULL AS keyed,
                     row_number() OVER same_key AS copy, count(*) OVER same_key AS copies
              FROM {table} WINDOW same_key AS (PARTITION BY machine_id, datetime))"""
    for table in ["telemetry", *EVENT_LOGS]
)

DEDUPLICATED_READINGS = f"""
SELECT machine_id, datetime, {", ".join(f"avg({s}) FILTER (isfinite({s})) AS {s}" for s in SENSORS)},
       count(*) AS n_readings
FROM telemetry WHERE machine_id IS NOT NULL AND datetime IS NOT NULL
GROUP BY machine_id, datetime
"""

READING_INTERVALS = """
SELECT machine_id, count(*) AS n_times, min(datetime) AS first_time, max(datetime) AS last_time,
       count(*) FILTER (step > 3600e6) AS n_gaps, count(*) FILTER (step < 3600e6) AS n_short,
       max(step) / 3600e6 AS longest_step_hours, n_gaps + n_short = 0 AS is_hourly
FROM (SELECT *, epoch_us(datetime) - lag(epoch_us(datetime)) OVER (PARTITION BY machine_id ORDER BY datetime) AS step
      FROM (SELECT DISTINCT machine_id, datetime FROM telemetry WHERE machine_id IS NOT NULL AND datetime IS NOT NULL))
GROUP BY machine_id
"""

FLATLINE_DAYS = _UNION.join(
    f"""SELECT machine_id, datetime::DATE::TIMESTAMP AS day_start, '{sensor}' AS sensor,
               if(count(x) = 0, 'dead', 'stuck') AS fault, any_value(x) AS value, count(*) AS n_readings
        FROM (SELECT *, if(isfinite({sensor}), {sensor}, NULL) AS x FROM telemetry WHERE machine_id IS NOT NULL)
        GROUP BY machine_id, day_start
        HAVING CASE count(DISTINCT x)
               WHEN 0 THEN min(datetime) + INTERVAL 12 HOURS <= max(datetime)
               WHEN 1 THEN min(datetime) FILTER (x IS NOT NULL) + INTERVAL 12 HOURS
                           <= max(datetime) FILTER (x IS NOT NULL) END"""
    for sensor in SENSORS
)

_EVENTS = _UNION.join(
    f"SELECT '{log_name}' AS table_name, machine_id AS m, datetime AS t FROM {log_name}"
    for log_name in EVENT_LOGS
)

EVENT_MATCH_COUNTS = f"""
WITH events AS ({_EVENTS}),
fates AS (
    SELECT table_name,
           CASE WHEN m IS NULL OR t IS NULL THEN 'no_key'
                WHEN EXISTS (FROM telemetry WHERE machine_id = m AND datetime = t AND {IS_VALID}) THEN 'attached'
                WHEN EXISTS (FROM telemetry WHERE machine_id = m AND datetime = t) THEN 'invalid_reading'
                WHEN EXISTS (FROM telemetry WHERE machine_id = m) THEN 'no_reading'
                ELSE 'unknown_machine' END AS fate
    FROM events)
SELECT table_name, fate, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share
FROM fates GROUP BY table_name, fate
"""
