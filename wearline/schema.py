"""Column names, table schemas and physical sensor ranges for the fleet data."""

MACHINE_COL = "machine_id"
TIME_COL = "datetime"
KEY_COLS = [MACHINE_COL, TIME_COL]
FAILURE_FLAG_COL = "failure_event"
RECORD_ID_COL = "record_id"
LABEL_COL = "fail_next_14d"

WINDOW_HOURS = 336

# Inclusive physical range of each sensor.
SENSOR_RANGES = {
    "volt": (90.0, 270.0),
    "rotate": (100.0, 800.0),
    "pressure": (40.0, 200.0),
    "vibration": (0.0, 100.0),
}
SENSORS = tuple(SENSOR_RANGES)

# Event codes that are pivoted into separate timeline columns.
ERROR_CODES = ("error1", "error2", "error3", "error4", "error5")
COMPONENTS = ("comp1", "comp2", "comp3", "comp4")

# Sensor statistics that external equipment sends for scoring, in the served model's feature order.
SENSOR_FEATURES = (
    "volt_mean_14d",
    "volt_range_14d",
    "volt_rstd_14d",
    "rotate_mean_14d",
    "rotate_std_14d",
    "rotate_range_14d",
    "pressure_mean_14d",
    "pressure_range_14d",
    "vibration_mean_14d",
    "vibration_range_14d",
    "vibration_rstd_14d",
)

_KEY_TYPES = {MACHINE_COL: "bigint", TIME_COL: "timestamp_ntz"}

# Required columns of each input table. Extra columns pass through unchanged.
TABLE_SCHEMAS = {
    "telemetry": {**_KEY_TYPES, **dict.fromkeys(SENSORS, "double")},
    "failure_log": {**_KEY_TYPES, "failure": "string"},
    "error_log": {**_KEY_TYPES, "error_id": "string"},
    "maint_log": {**_KEY_TYPES, "comp": "string"},
    "machines": {MACHINE_COL: "bigint", "model": "string", "age": "int"},
    "csv_files": {"file_id": "bigint", "kind": "string", "csv_text": "string"},
    "scoring_records": {RECORD_ID_COL: "bigint"},
    "predict_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
}

# Upstream CSV names for each table, and for the columns whose header differs from the internal name.
CSV_KINDS = {
    "telemetry": "telemetry",
    "failure_log": "failures",
    "error_log": "errors",
    "maint_log": "maint",
    "machines": "machines",
}
CSV_HEADERS = {MACHINE_COL: "machineID", "error_id": "errorID"}

EVENT_LOGS = ("failure_log", "error_log", "maint_log")
FLEET_TABLES = ("telemetry", *EVENT_LOGS, "machines")


def table_ddl(table: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in TABLE_SCHEMAS[table].items()
    )
