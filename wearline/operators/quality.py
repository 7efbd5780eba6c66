"""Validation rules and data quality checks for sensor readings."""

import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.errors import DataQualityError
from wearline.functions.numeric import finite
from wearline.functions.sql import array, literal, literal_array, quoted
from wearline.functions.temporal import MICROS_PER_HOUR, day_start, epoch_micros
from wearline.operators.columns import (
    aggregate,
    column_name_at,
    union_all,
    with_columns,
)
from wearline.operators.joins import join_by_machine, join_skewed
from wearline.operators.scan import SeriesLayout, aggregate_by_keys, previous_value
from wearline.schema import KEY_COLS, MACHINE_COL, SENSOR_RANGES, SENSORS, TIME_COL

HAS_KEY = f"({MACHINE_COL} IS NOT NULL AND {TIME_COL} IS NOT NULL)"


def in_range(sensor: str) -> str:
    """Return a SQL predicate checking that a sensor is within its physical range, or finite if none is defined.

    The predicate never evaluates to null and is simple enough to be pushed down to the file scan.
    """
    lo, hi = map(
        literal, SENSOR_RANGES.get(sensor, (-sys.float_info.max, sys.float_info.max))
    )
    return f"({quoted(sensor)} IS NOT NULL AND {quoted(sensor)} >= {lo} AND {quoted(sensor)} <= {hi})"


def validation_rules(sensors: Sequence[str] = SENSORS) -> dict[str, str]:
    """Return the predicates a valid reading must satisfy, keyed by the violation name used in quarantine."""
    key_rules = {
        "no_machine": f"({MACHINE_COL} IS NOT NULL)",
        "no_time": f"({TIME_COL} IS NOT NULL)",
    }
    return key_rules | {f"bad_{sensor}": in_range(sensor) for sensor in sensors}


def is_valid(sensors: Sequence[str]) -> str:
    """Return a SQL predicate checking that a reading passes all validation rules for `sensors`."""
    return f"({' AND '.join(validation_rules(sensors).values())})"


IS_VALID = is_valid(SENSORS)


def filter_valid_readings(
    telemetry: DataFrame, sensors: Sequence[str] = SENSORS
) -> DataFrame:
    """Return the readings that have a machine ID, a timestamp and all sensor values in range."""
    return telemetry.where(is_valid(sensors))


def invalid_readings(
    telemetry: DataFrame, sensors: Sequence[str] = SENSORS
) -> DataFrame:
    """Return the readings that fail validation, with comma-separated rule names in ``broken_rule``."""
    failed_rules = ", ".join(
        f"if({rule}, NULL, {literal(name)})"
        for name, rule in validation_rules(sensors).items()
    )
    return telemetry.where(f"NOT {is_valid(sensors)}").selectExpr(
        "*", f"concat_ws(',', {failed_rules}) AS broken_rule"
    )


def require_valid_readings(
    telemetry: DataFrame, sensors: Sequence[str] = SENSORS
) -> None:
    """Raise `DataQualityError` listing the violated rules if any reading is invalid."""
    counts_df = count_rule_matches(
        telemetry,
        {
            name: f"NOT {condition}"
            for name, condition in validation_rules(sensors).items()
        },
    )
    violations = [f"{row.rule} ({row.n})" for row in counts_df.where("n > 0").collect()]
    if violations:
        raise DataQualityError(
            f"Table 'telemetry' has invalid readings: {', '.join(violations)}"
        )


def count_rule_matches(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return the matching row count ``n`` and the total row count for each named predicate, in one pass."""
    counts_df = df.selectExpr(
        f"{array(f'count_if({rule})' for rule in rules.values())} AS counts",
        "count(*) AS n_rows",
    )
    per_rule_df = counts_df.selectExpr("posexplode(counts) AS (idx, n)", "n_rows")
    return per_rule_df.selectExpr(
        f"{column_name_at(list(rules))} AS rule", "n", "n_rows"
    )


def parse_event_time(
    df: DataFrame, column: str = TIME_COL, strict: bool = True
) -> DataFrame:
    """Cast a column to a timestamp without a zone. If `strict`, stop on a missing or unreadable time."""
    parsed_df = with_columns(
        df, {column: f"try_cast({quoted(column)} AS TIMESTAMP_NTZ)"}
    )
    if strict and (n_invalid := parsed_df.where(f"{quoted(column)} IS NULL").count()):
        raise DataQualityError(
            f"Column '{column}' has {n_invalid} missing or unreadable times"
        )
    return parsed_df


def count_range_violations(
    df: DataFrame, ranges: Mapping[str, tuple[float, float]] = SENSOR_RANGES
) -> DataFrame:
    """Count the missing, below-range and above-range values of each sensor. Range bounds are inclusive."""
    lows, highs = (
        literal_array(map(float, bounds)) for bounds in zip(*ranges.values())
    )
    values_df = df.selectExpr(
        *[f"nanvl({quoted(sensor)}, NULL) AS {quoted(sensor)}" for sensor in ranges]
    )
    counts = array(
        f"""struct(count_if({sensor} IS NULL) AS n_missing, count_if({sensor} < {lows}[{idx}]) AS n_below,
                   count_if({sensor} > {highs}[{idx}]) AS n_above)"""
        for idx, sensor in enumerate(map(quoted, ranges))
    )
    return (
        values_df.selectExpr("count(*) AS n_rows", f"{counts} AS counts")
        .selectExpr("n_rows", "posexplode(counts) AS (idx, found)")
        .selectExpr(
            f"{column_name_at(list(ranges))} AS sensor",
            f"{lows}[idx] AS lo",
            f"{highs}[idx] AS hi",
            "n_rows",
            "found.*",
        )
        .selectExpr("*", "n_missing + n_below + n_above AS n_violations")
        .selectExpr("*", "n_violations = 0 AS passed")
    )


def count_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicate and null (machine, time) keys in each table."""
    agg_exprs = {
        "n_null_key": f"coalesce(sum(if({HAS_KEY}, 0, n)), 0)",
        "n_keyed": f"coalesce(sum(if({HAS_KEY}, n, 0)), 0)",
        "n_keys": f"count_if({HAS_KEY})",
        "duplicated_keys": f"count_if({HAS_KEY} AND n > 1)",
        "rows_in_duplicates": f"coalesce(sum(if({HAS_KEY} AND n > 1, n, 0)), 0)",
        "surplus_rows": f"coalesce(sum(if({HAS_KEY}, n - 1, 0)), 0)",
    }
    return union_all(
        aggregate(
            aggregate(df, KEY_COLS, {"n": "count(*)"}),
            [],
            {"table_name": literal(name), **agg_exprs},
        )
        for name, df in tables.items()
    )


def merge_duplicate_keys(
    df: DataFrame,
    *,
    means: Sequence[str] = (),
    sums: Sequence[str] = (),
    flags: Sequence[str] = (),
    attributes: Sequence[str] = (),
    layout: SeriesLayout | None = None,
) -> DataFrame:
    """Deduplicate to one row per (machine, time) key, with the number of source rows in ``n_readings``.

    `means` are averaged over their finite values, `sums` are summed and `flags` are set if set in any row.
    `attributes` take the minimum non-null value, since rows are unordered and have no deterministic first value.
    If `layout` is given, later window operations over it need no additional shuffle.
    """
    agg_exprs = {name: f"avg({finite(quoted(name))})" for name in means}
    for agg_func, names in (("sum", sums), ("max", flags), ("min", attributes)):
        agg_exprs |= {name: f"{agg_func}({quoted(name)})" for name in names}
    keyed_df = df.where(HAS_KEY).selectExpr(*KEY_COLS, *map(quoted, agg_exprs))
    return aggregate_by_keys(
        keyed_df, KEY_COLS, {**agg_exprs, "n_readings": "count(*)"}, layout
    )


def summarise_reading_intervals(telemetry: DataFrame) -> DataFrame:
    """Summarise how the intervals between each machine's distinct timestamps deviate from one hour."""
    keys_df = telemetry.where(HAS_KEY).select(KEY_COLS)
    layout = SeriesLayout(keys_df, [MACHINE_COL], epoch_micros(TIME_COL))
    timestamps_df = keys_df.distinct().selectExpr(
        "*", f"{epoch_micros(TIME_COL)} AS micros"
    )
    lagged_df = layout.scan(
        timestamps_df, "micros", {"before": previous_value("micros")}
    )
    agg_exprs = {
        "n_times": "count(*)",
        "first_time": f"min({TIME_COL})",
        "last_time": f"max({TIME_COL})",
        "n_gaps": f"count_if(micros - before > {MICROS_PER_HOUR})",
        "n_short": f"count_if(micros - before < {MICROS_PER_HOUR})",
        "longest_step_hours": f"max(micros - before) / {MICROS_PER_HOUR}",
    }
    return aggregate(lagged_df, [MACHINE_COL], agg_exprs).selectExpr(
        "*", "n_gaps + n_short = 0 AS is_hourly"
    )


def classify_event_matches(telemetry: DataFrame, events: DataFrame) -> DataFrame:
    """Return distinct events with their occurrence count ``n`` and exact-timestamp join status ``fate``.

    Uses a shuffle hash join, so each task holds only its partition of the event keys and the readings are
    streamed without being sorted or grouped.
    """
    distinct_events = aggregate(events, events.columns, {"n": "count(*)"})
    event_keys = events.where(HAS_KEY).select(KEY_COLS).distinct().hint("shuffle_hash")
    readings = telemetry.where(HAS_KEY).selectExpr(*KEY_COLS, f"{IS_VALID} AS _valid")
    matched_keys = aggregate(
        join_skewed(readings, event_keys, KEY_COLS), KEY_COLS, {"_valid": "max(_valid)"}
    )
    known_machines = (
        telemetry.select(MACHINE_COL).distinct().withColumn("_reports", F.lit(True))
    )
    status_expr = f"""CASE WHEN NOT {HAS_KEY} THEN 'no_key' WHEN _valid THEN 'attached' WHEN NOT _valid THEN 'invalid_reading'
                    WHEN _reports THEN 'no_reading' ELSE 'unknown_machine' END"""
    joined_df = join_by_machine(
        distinct_events.join(matched_keys, KEY_COLS, "left"), known_machines
    )
    return joined_df.selectExpr(
        *map(quoted, distinct_events.columns), f"{status_expr} AS fate"
    )


def find_flatline_days(telemetry: DataFrame, min_hours: int) -> DataFrame:
    """Return the days on which a machine's sensor was 'stuck' or 'dead'.

    A sensor is stuck if its finite values are all equal and span at least `min_hours`. It is dead if the readings
    span at least `min_hours` but contain no finite value for it.
    """

    def build_stats_expr(sensor: str) -> str:
        value = finite(sensor)
        measured_at = f"nvl2({value}, {TIME_COL}, NULL)"
        time_span = f"coalesce(max({measured_at}) - min({measured_at}), max({TIME_COL}) - min({TIME_COL}))"
        return f"struct('{sensor}', min({value}), max({value}), {time_span})"

    readings = telemetry.where(HAS_KEY).selectExpr(
        "*", f"{day_start(TIME_COL)} AS day_start"
    )
    agg_exprs = {
        "n_readings": "count(*)",
        "figures": array(map(build_stats_expr, SENSORS)),
    }
    return (
        aggregate(readings, [MACHINE_COL, "day_start"], agg_exprs)
        .selectExpr(
            MACHINE_COL,
            "day_start",
            "n_readings",
            "inline(figures) AS (sensor, value, largest, covered)",
        )
        .where(f"value <=> largest AND covered >= INTERVAL {min_hours} HOURS")
        .selectExpr(
            MACHINE_COL,
            "day_start",
            "sensor",
            "if(value IS NULL, 'dead', 'stuck') AS fault",
            "value",
            "n_readings",
        )
    )
