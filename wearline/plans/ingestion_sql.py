"""DuckDB reference queries for the jobs in `ingestion`, for files packed into the ``csv_files`` table."""

from wearline.plans.timeline_sql import TIMELINE


def _split_csv_line(line_expr: str) -> str:
    raw_fields = (
        f"""regexp_extract_all({line_expr} || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1)"""
    )
    return f"""[if(trim(c) LIKE '"%"', replace(trim(c)[2:-2], '""', '"'), c) FOR c IN {raw_fields}]"""


def _get_field(header: str) -> str:
    return f"nullif(trim(cells[list_position(names, '{header}')], ' '), '')"


def _cast_field(header: str, pattern: str, data_type: str) -> str:
    return f"if(regexp_full_match({_get_field(header)}, '{pattern}'), try_cast({_get_field(header)} AS {data_type}), NULL)"


def _parse_sensor(name: str) -> str:
    value_expr = _cast_field(name, r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", "DOUBLE")
    return f"if(isfinite({value_expr}), {value_expr}, NULL) AS {name}"


_FILES_AND_RECORDS = rf"""
split_files AS (
    SELECT file_id, kind, regexp_split_to_array(regexp_replace(coalesce(csv_text, ''), '^\x{{FEFF}}', ''),
           '\r?\n') AS lines,
           CASE kind WHEN 'telemetry' THEN ['datetime', 'machineID', 'pressure', 'rotate', 'vibration', 'volt']
                     WHEN 'failures' THEN ['datetime', 'failure', 'machineID']
                     WHEN 'errors' THEN ['datetime', 'errorID', 'machineID']
                     WHEN 'maint' THEN ['comp', 'datetime', 'machineID']
                     WHEN 'machines' THEN ['age', 'machineID', 'model'] END AS required
    FROM csv_files),
headers AS (SELECT *, {_split_csv_line("lines[1]")} AS names FROM split_files),
files AS (SELECT *, [name FOR name IN required IF NOT list_contains(names, name)] AS lacking FROM headers),
record_lines AS (
    SELECT file_id, kind, names, unnest(body) AS line, generate_subscripts(body, 1)::INT AS record_no
    FROM (SELECT *, [line FOR line IN lines[2:] IF line != ''] AS body FROM files WHERE len(lacking) = 0)),
records AS MATERIALIZED (
    SELECT file_id, kind, record_no, {_cast_field("machineID", r"[+-]?\d+", "BIGINT")} AS machine_id,
           {_cast_field("datetime", r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d", "TIMESTAMP")} AS datetime,
           {", ".join(map(_parse_sensor, ["volt", "rotate", "pressure", "vibration"]))},
           {_get_field("failure")} AS failure, {_get_field("errorID")} AS error_id, {_get_field("comp")} AS comp,
           {_get_field("model")} AS model, {_cast_field("age", r"[+-]?\d+", "INT")} AS age,
           machine_id IS NOT NULL AND (datetime IS NOT NULL OR kind = 'machines') AS accepted
    FROM (SELECT *, {_split_csv_line("line")} AS cells FROM record_lines))
"""

FILE_RECEIPTS = f"""
WITH {_FILES_AND_RECORDS}
SELECT file_id, kind,
       CASE WHEN lacking IS NULL THEN 'unknown_kind' WHEN len(lacking) > 0 THEN 'missing_columns'
            ELSE 'loaded' END AS status,
       nullif(array_to_string(lacking, ','), '') AS missing,
       coalesce(loaded, 0) AS rows_loaded, coalesce(rejected, 0) AS rows_rejected
FROM files
LEFT JOIN (SELECT file_id, count(*) FILTER (accepted) AS loaded, count(*) FILTER (NOT accepted) AS rejected
           FROM records GROUP BY file_id) USING (file_id)
"""

TELEMETRY_RECORDS = f"""
WITH {_FILES_AND_RECORDS}
SELECT file_id, record_no, machine_id, datetime, volt, rotate, pressure, vibration FROM records WHERE kind = 'telemetry'
"""

INGESTED_TIMELINE = f"""
WITH {_FILES_AND_RECORDS},
telemetry AS (FROM records WHERE accepted AND kind = 'telemetry'),
failure_log AS (SELECT machine_id, datetime, failure FROM records WHERE accepted AND kind = 'failures'),
error_log AS (SELECT machine_id, datetime, error_id FROM records WHERE accepted AND kind = 'errors'),
maint_log AS (SELECT machine_id, datetime, comp FROM records WHERE accepted AND kind = 'maint'),
machines AS (
    SELECT machine_id, model, age FROM records WHERE accepted AND kind = 'machines'
    QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY file_id, record_no) = 1)
{TIMELINE}
"""
