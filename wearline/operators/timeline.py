"""Build the timeline by joining readings, events and machine metadata on exact machine and timestamp.

Every input is aggregated to one row per join key first. Joins therefore never fan out, and neither a
high-volume machine nor a heavily duplicated row causes task skew.

Event counts are stored in one map per log, holding the codes that occur at a machine and timestamp.
`expand_count_maps` gives each code a column only after the last shuffle, so the number of codes adds no cost
until the table is written.

If window computations follow, pass their `layout`: rows are then merged in the tasks that compute the windows, so
both steps share one shuffle. Duplicates of a reading then stream through one task, which keeps only running sums.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wearline.errors import DataQualityError
from wearline.functions.sql import literal, literal_array, quoted
from wearline.operators.columns import (
    aggregate,
    fill_defaults,
    require_columns,
    union_all,
    deduplicate_names,
    with_columns,
)
from wearline.operators.joins import join_by_machine_and_time, join_by_machine
from wearline.operators.quality import HAS_KEY, filter_valid_readings
from wearline.operators.scan import SeriesLayout, aggregate_by_keys
from wearline.schema import (
    COMPONENTS,
    ERROR_CODES,
    FAILURE_FLAG_COL,
    KEY_COLS,
    MACHINE_COL,
    SENSORS,
)
from wearline.session import get_shuffle_partition_count


@dataclass(frozen=True)
class History:
    """A fleet's telemetry and its three event logs."""

    telemetry: DataFrame
    failure_log: DataFrame
    error_log: DataFrame
    maint_log: DataFrame

    def where(self, condition: str) -> "History":
        """Filter every table by the given condition."""
        return History(**{name: df.where(condition) for name, df in vars(self).items()})


@dataclass(frozen=True)
class TimelineSpec:
    """The sensors that must be in range for a valid reading, and the event codes that get their own count column."""

    sensors: Sequence[str] = SENSORS
    error_codes: Sequence[str] = ERROR_CODES
    components: Sequence[str] = COMPONENTS

    @classmethod
    def of(
        cls,
        history: History,
        sensors: Sequence[str] | None = None,
        error_codes: Sequence[str] | None = None,
        components: Sequence[str] | None = None,
    ) -> "TimelineSpec":
        """Build a spec, defaulting any list that is None to the known sensors or distinct codes in `history`."""
        sensors = find_known_sensors(history.telemetry) if sensors is None else sensors
        require_columns(history.telemetry, sensors or SENSORS, "telemetry")
        return cls(
            sensors,
            (
                _collect_distinct_codes(history.error_log, "error_id")
                if error_codes is None
                else error_codes
            ),
            (
                _collect_distinct_codes(history.maint_log, "comp")
                if components is None
                else components
            ),
        )

    @property
    def error_columns(self) -> dict[str, str]:
        """Mapping from error code to count column name."""
        return _column_names("error", self.error_codes)

    @property
    def maint_columns(self) -> dict[str, str]:
        """Mapping from serviced component to count column name."""
        return _column_names("maint", self.components)

    @property
    def code_columns(self) -> dict[str, dict[str, str]]:
        """The code-to-column-name mapping for each of the two count maps."""
        return {"error_codes": self.error_columns, "maint_codes": self.maint_columns}


TOTALS_ONLY = TimelineSpec(error_codes=(), components=())

# Spark sizes partitions by the unexpanded rows. Above this many codes, repartition across all tasks before expanding.
_SMALL_CODE_SET_LIMIT = 128

# Count map column -> (code column in the source log, total column counting rows with any code).
_CODE_MAP_SOURCES = {
    "error_codes": ("error_id", "error_count"),
    "maint_codes": ("comp", "maint_count"),
}


def _column_names(prefix: str, codes: Sequence[str]) -> dict[str, str]:
    """Map codes to unique column names. Spark is case-insensitive, so codes differing only in case are numbered."""
    return dict(
        zip(
            codes,
            deduplicate_names(
                [f"{prefix}_count", *(f"{prefix}_{code}" for code in codes)]
            )[1:],
        )
    )


def _default_count_aggregates() -> dict[str, str]:
    """Return count expressions for the few default codes and each total, for single-step aggregation."""
    count_aggs = {}
    for map_col, (code_col, total_col) in _CODE_MAP_SOURCES.items():
        names_by_code = TimelineSpec().code_columns[map_col]
        count_aggs |= {
            name: f"count_if({code_col} = {literal(code)})"
            for code, name in names_by_code.items()
        }
        count_aggs[total_col] = f"count({code_col})"
    return count_aggs


_SENSOR_MEANS = {sensor: f"avg({sensor})" for sensor in SENSORS}
_FAILURE_AGGREGATES = {
    FAILURE_FLAG_COL: f"coalesce(max({FAILURE_FLAG_COL}), 0)",
    "failure": "min(failure)",
}
_EVENT_AGGREGATES = _FAILURE_AGGREGATES | _default_count_aggregates()

COUNT_COLUMNS = tuple(_default_count_aggregates())
ERROR_COLUMNS = tuple(name for name in COUNT_COLUMNS if name.startswith("error_"))
MAINT_COLUMNS = tuple(name for name in COUNT_COLUMNS if name.startswith("maint_"))
TIMELINE_COLUMNS = (*KEY_COLS, "model", "age", *SENSORS, *_EVENT_AGGREGATES)

# Aggregates that merge partial `aggregate_observations` rows with the same key, after machine metadata is joined.
PARTIAL_ROW_MERGE = {
    **{name: f"min({name})" for name in ("model", "age")},
    **{
        sensor: f"sum({sensor} * n_readings) / nullif(sum(n_readings), 0)"
        for sensor in SENSORS
    },
    **_FAILURE_AGGREGATES,
    **{name: f"sum({name})" for name in (*COUNT_COLUMNS, "n_readings")},
}

_EVENT_DEFAULTS = dict.fromkeys([FAILURE_FLAG_COL, *COUNT_COLUMNS], 0)


def find_known_sensors(telemetry: DataFrame) -> list[str]:
    """Return the sensor columns in `telemetry` that have a known valid range."""
    return [sensor for sensor in SENSORS if sensor in telemetry.columns]


def average_readings(
    telemetry: DataFrame,
    sensors: Sequence[str] = SENSORS,
    layout: SeriesLayout | None = None,
) -> DataFrame:
    """Average each sensor over the valid readings, returning one row per machine and timestamp."""
    readings = filter_valid_readings(telemetry, sensors).selectExpr(
        *KEY_COLS, *map(quoted, sensors)
    )
    return aggregate_by_keys(
        readings, KEY_COLS, {name: f"avg({quoted(name)})" for name in sensors}, layout
    )


def with_failure_flag(readings: DataFrame, failure_log: DataFrame) -> DataFrame:
    """Add ``failure_event`` to raw readings: 1 if a failure is logged for that machine and timestamp, else 0."""
    return fill_defaults(
        join_by_machine_and_time(readings, _distinct_failure_keys(failure_log)),
        {FAILURE_FLAG_COL: 0},
    )


def build_flagged_points(
    telemetry: DataFrame, failure_log: DataFrame, layout: SeriesLayout | None = None
) -> DataFrame:
    """Build a timeline with only the sensors and ``failure_event``, for jobs that need no other log."""
    return fill_defaults(
        _join_readings_with_events(
            telemetry, SENSORS, _distinct_failure_keys(failure_log), layout
        ),
        {FAILURE_FLAG_COL: 0},
    )


def merge_history(
    history: History,
    spec: TimelineSpec = TimelineSpec(),
    layout: SeriesLayout | None = None,
) -> DataFrame:
    """Build the timeline without machine metadata: averaged valid readings joined to events on exact timestamp."""
    return expand_count_maps(merge_sparse(history, spec, layout), spec)


def merge_sparse(
    history: History,
    spec: TimelineSpec = TimelineSpec(),
    layout: SeriesLayout | None = None,
) -> DataFrame:
    """Like `merge_history`, but keep the counts in the ``error_codes`` and ``maint_codes`` maps.

    A map is null or empty where no listed code occurs.
    """
    events = _count_codes(_union_all_events(history), spec, _FAILURE_AGGREGATES)
    merged_df = _join_readings_with_events(
        history.telemetry, spec.sensors, events, layout
    )
    return fill_defaults(
        merged_df,
        dict.fromkeys(
            [
                FAILURE_FLAG_COL,
                *(total_col for _, total_col in _CODE_MAP_SOURCES.values()),
            ],
            0,
        ),
    )


def expand_count_maps(df: DataFrame, spec: TimelineSpec = TimelineSpec()) -> DataFrame:
    """Replace each count map with one column per listed code, preserving column order."""
    code_columns = spec.code_columns
    array_exprs = {}
    output_exprs = {}
    if sum(map(len, code_columns.values())) > _SMALL_CODE_SET_LIMIT:
        df = df.repartition(get_shuffle_partition_count(df.sparkSession), *KEY_COLS)
    for map_col, names_by_code in code_columns.items():
        codes_expr = f"CAST({literal_array(names_by_code)} AS array<string>)"
        lookup_expr = f"transform({codes_expr}, code -> coalesce(try_element_at({map_col}, code), 0))"
        array_exprs[map_col] = (
            f"if(size({map_col}) > 0, {lookup_expr}, array_repeat(0L, {len(names_by_code)}))"
        )
    for column in df.columns:
        if column in code_columns:
            output_exprs |= {
                name: f"{column}[{index}]"
                for index, name in enumerate(code_columns[column].values())
            }
        else:
            output_exprs[column] = quoted(column)
    # Codes can contain any character, so name their columns only after the SQL is parsed.
    return (
        with_columns(df, array_exprs)
        .selectExpr(*output_exprs.values())
        .toDF(*output_exprs)
    )


def union_observations(history: History) -> DataFrame:
    """Union the valid readings and valid events into one batch or streaming DataFrame."""
    return union_all(
        [
            filter_valid_readings(history.telemetry).selectExpr(*KEY_COLS, *SENSORS),
            _union_all_events(history),
        ]
    )


def aggregate_observations(
    observations: DataFrame,
    extra_aggs: Mapping[str, str] | None = None,
    layout: SeriesLayout | None = None,
) -> DataFrame:
    """Aggregate observations by machine and timestamp, including any `extra_aggs`.

    Rows with ``n_readings`` above 0 match those of `merge_history`; the rest are events with no matching reading.
    """
    reading_count_agg = {"n_readings": f"count({SENSORS[0]})"}
    return aggregate_by_keys(
        observations,
        KEY_COLS,
        _SENSOR_MEANS | _EVENT_AGGREGATES | reading_count_agg | dict(extra_aggs or {}),
        layout,
    )


def join_machine_metadata(merged_df: DataFrame, machines: DataFrame) -> DataFrame:
    """Add each machine's model and age to the timeline, or nulls if it is not in `machines`."""
    non_key_cols = [quoted(name) for name in merged_df.columns if name not in KEY_COLS]
    return join_by_machine(
        merged_df, machines.select(MACHINE_COL, "model", "age")
    ).select(*KEY_COLS, "model", "age", *non_key_cols)


def format_code_counts(map_col: str) -> str:
    """Return SQL that formats a count map as 'code=count,...' sorted by code, or null if the map is empty."""
    entries = f"transform(sort_array(map_entries({map_col})), entry -> entry.key || '=' || entry.value)"
    return f"nullif(array_join({entries}, ','), '')"


def merge_with_duplicates(history: History) -> DataFrame:
    """Reproduce the legacy merge that earlier models were trained on, without machine metadata.

    Duplicate readings are kept, and a reading with k failure rows appears k times for each distinct failure.
    The duplicates are generated from the count instead of by joining the log twice.
    """
    exploded_df = _merge_raw_readings(history).selectExpr(
        "*", "explode(sequence(1, _copies)) AS _copy"
    )
    return exploded_df.select(*KEY_COLS, *SENSORS, *_EVENT_AGGREGATES)


def deduplicate_raw_merge(history: History) -> DataFrame:
    """Deduplicate the `merge_with_duplicates` result by machine and timestamp, with the row count in ``n_readings``.

    Sensors are averaged and counts are summed. Duplicates only weight the counts and are never materialised.
    """
    weighted_sums = {name: f"sum({name} * _copies)" for name in COUNT_COLUMNS} | {
        "n_readings": "sum(_copies)"
    }
    return aggregate(
        _merge_raw_readings(history),
        KEY_COLS,
        _SENSOR_MEANS | _FAILURE_AGGREGATES | weighted_sums,
    )


def count_events(
    error_log: DataFrame,
    maint_log: DataFrame,
    error_codes: Sequence[str] | None = ERROR_CODES,
    components: Sequence[str] | None = COMPONENTS,
) -> DataFrame:
    """Count events by machine and timestamp, with a column per listed code and a total that includes unlisted codes.

    If a code list is None, every code in that log gets a column.
    """
    spec = TimelineSpec(
        error_codes=(
            _collect_distinct_codes(error_log, "error_id")
            if error_codes is None
            else error_codes
        ),
        components=(
            _collect_distinct_codes(maint_log, "comp")
            if components is None
            else components
        ),
    )
    return expand_count_maps(
        _count_codes(_union_coded_events(error_log, maint_log), spec, {}), spec
    )


def _join_readings_with_events(
    telemetry: DataFrame,
    sensors: Sequence[str],
    events: DataFrame,
    layout: SeriesLayout | None,
) -> DataFrame:
    """Left join the averaged readings to `events`, which must have one row per machine and timestamp."""
    if layout is None:
        return average_readings(telemetry, sensors).join(events, KEY_COLS, "left")
    # Union to avoid the extra shuffle of a join. Packing the event columns in a struct adds only one null per reading.
    event_cols = [name for name in events.columns if name not in KEY_COLS]
    readings = filter_valid_readings(telemetry, sensors).selectExpr(
        *KEY_COLS, *map(quoted, sensors)
    )
    observations = union_all(
        [
            readings,
            events.selectExpr(*KEY_COLS, f"struct({', '.join(event_cols)}) AS _events"),
        ]
    )
    aggs = {name: f"avg({quoted(name)})" for name in sensors} | {
        "_has_reading": "max(_events IS NULL)"
    }
    aggs |= {name: f"first(_events.{name}, true)" for name in event_cols}
    return (
        aggregate_by_keys(observations, KEY_COLS, aggs, layout)
        .where("_has_reading")
        .drop("_has_reading")
    )


def _count_codes(
    events: DataFrame, spec: TimelineSpec, extra_aggs: Mapping[str, str]
) -> DataFrame:
    """Compute each log's count map and total, plus `extra_aggs`, per machine and timestamp.

    `extra_aggs` run in both aggregation stages, so they must be safe to apply twice.
    Unlisted codes count only towards the total, so the code list bounds the size of each map.
    """
    listed_code_exprs = {}
    per_code_aggs = dict(extra_aggs)
    per_key_aggs = dict(extra_aggs)
    for (map_col, (code_col, total_col)), names_by_code in zip(
        _CODE_MAP_SOURCES.items(), spec.code_columns.values()
    ):
        per_code_aggs[total_col] = f"count({code_col})"
        per_key_aggs |= {
            map_col: "CAST(map() AS map<string, bigint>)",
            total_col: f"sum({total_col})",
        }
        if names_by_code:
            listed_code_exprs[map_col] = (
                f"if({code_col} IN ({', '.join(map(literal, names_by_code))}), {code_col}, NULL)"
            )
            entries = f"collect_list(struct({map_col}, {total_col})) FILTER (WHERE {map_col} IS NOT NULL)"
            per_key_aggs[map_col] = f"map_from_entries({entries})"
    return aggregate(
        aggregate(
            with_columns(events, listed_code_exprs),
            [*KEY_COLS, *listed_code_exprs],
            per_code_aggs,
        ),
        KEY_COLS,
        per_key_aggs,
    )


def _merge_raw_readings(history: History) -> DataFrame:
    """Left join valid readings to events, one row per distinct failure, with the duplicate count in ``_copies``."""
    event_aggs = {**_EVENT_AGGREGATES, "_copies": f"sum({FAILURE_FLAG_COL})"}
    failures = history.failure_log.select(*KEY_COLS, "failure").distinct()
    events = (
        aggregate(_union_all_events(history), KEY_COLS, event_aggs)
        .drop("failure")
        .join(failures, KEY_COLS, "left")
    )
    merged_df = join_by_machine_and_time(
        filter_valid_readings(history.telemetry).selectExpr(*KEY_COLS, *SENSORS), events
    )
    return fill_defaults(merged_df, {**_EVENT_DEFAULTS, "_copies": 1})


def _collect_distinct_codes(event_log: DataFrame, column: str) -> list[str]:
    max_codes = int(event_log.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    codes = (
        event_log.where(f"{HAS_KEY} AND {column} IS NOT NULL")
        .select(column)
        .distinct()
        .take(max_codes + 1)
    )
    if len(codes) > max_codes:
        raise DataQualityError(
            f"Column '{column}' has over {max_codes} codes; name those that should get a column"
        )
    return sorted(code for (code,) in codes)


def _distinct_failure_keys(failure_log: DataFrame) -> DataFrame:
    return (
        failure_log.select(KEY_COLS)
        .distinct()
        .selectExpr("*", f"1 AS {FAILURE_FLAG_COL}")
    )


def _union_coded_events(error_log: DataFrame, maint_log: DataFrame) -> DataFrame:
    error_events = error_log.where("error_id IS NOT NULL").selectExpr(
        *KEY_COLS, "error_id"
    )
    maint_events = maint_log.where("comp IS NOT NULL").selectExpr(*KEY_COLS, "comp")
    return union_all([error_events, maint_events]).where(HAS_KEY)


def _union_all_events(history: History) -> DataFrame:
    failures = history.failure_log.where(HAS_KEY).selectExpr(
        *KEY_COLS, f"1 AS {FAILURE_FLAG_COL}", "failure"
    )
    return union_all(
        [failures, _union_coded_events(history.error_log, history.maint_log)]
    )
