"""Jobs that build features and labels from the fleet's tables."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wearline.functions.sql import array, literal, quoted
from wearline.operators.columns import with_columns
from wearline.operators.features import (
    FeatureSpec,
    build_features,
    build_labels,
    build_row_frame_features,
    build_sensor_features,
    derived_features,
    slowly_changing_features,
    label_name,
    plan_series_layout,
)
from wearline.operators.quality import merge_duplicate_keys
from wearline.operators.timeline import (
    ERROR_COLUMNS,
    MAINT_COLUMNS,
    TOTALS_ONLY,
    History,
    TimelineSpec,
    join_machine_metadata,
    build_flagged_points,
    format_code_counts,
    merge_history,
    merge_sparse,
    find_known_sensors,
    expand_count_maps,
)
from wearline.plans.timeline import quarantine_readings
from wearline.schema import KEY_COLS, SENSORS, TIME_COL, WINDOW_HOURS
from wearline.session import (
    run_concurrently,
    numeric_scan_settings,
    small_partition_settings,
)
from wearline.sources.feature_store import FeatureStore
from wearline.sources.reports import write_json
from wearline.sources.storage import resolve_output_folder, staged, write_table
from wearline.sources.tables import read_fleet, read_history, read_table, read_tables

__all__ = [
    "feature_table",
    "feature_table_row_frames",
    "feature_table_upsert",
    "onboard_fleet",
    "rolling_sensor_stats",
    "horizon_labels",
    "horizon_balance",
]

# Prediction horizons in hours: one day, one week and two weeks.
HORIZONS = (24, 168, 336)


def feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window_hours: int = WINDOW_HOURS,
    sensors: Sequence[str] | None = None,
    with_label: bool = True,
) -> DataFrame:
    """Build the feature table: trailing-window sensor and event features, plus the failure label.

    `sensors` accepts any numeric telemetry columns and defaults to whichever of the four standard sensors exist.
    A reading is valid if both the selected and the standard sensors are in range. Writes ``features``, the ordered
    ``feature_names.json`` and ``quarantine/readings``.
    """
    history = read_history(spark, data_dir, optional=SENSORS)
    output_path = resolve_output_folder(spark, output_dir)
    default_sensors = find_known_sensors(history.telemetry)
    spec = FeatureSpec(
        window_hours, default_sensors if sensors is None else sensors, with_label
    )
    timeline_spec = TimelineSpec.of(
        history,
        list(dict.fromkeys([*default_sensors, *spec.sensors])),
        error_codes=(),
        components=(),
    )
    written_df, _ = run_concurrently(
        spark,
        lambda: write_table(
            build_fleet_features(history, spec, timeline_spec),
            f"{output_path}/features",
            dense=True,
        ),
        lambda: quarantine_readings(
            history.telemetry, output_path, timeline_spec.sensors
        ),
    )
    write_json(spark, spec.features, f"{output_path}/feature_names.json")
    return written_df


def feature_table_row_frames(
    spark: SparkSession, data_dir: str, *, window_rows: int = WINDOW_HOURS
) -> DataFrame:
    """Build the feature table with the legacy logic, for comparison with earlier models.

    Window frames are row-based, events with a known code are double-counted, and the label is mostly backward-looking.
    """
    spec = FeatureSpec(
        window_rows, error_columns=ERROR_COLUMNS, maint_columns=MAINT_COLUMNS
    )
    history = read_history(spark, data_dir)
    layout = plan_series_layout(history.telemetry, spec, row_frames=True)
    return build_row_frame_features(merge_history(history, layout=layout), spec, layout)


def feature_table_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    recent_hours: int = 168,
    audit: bool = False,
) -> DataFrame:
    """Initialise the feature store as of `recent_hours` before the latest reading, then upsert data ingested since.

    Late-arriving rows update the affected features and labels. ``is_new`` marks rows inserted after the initial
    load. Subsequent runs on the same folder process each table incrementally. With `audit`, the job also scans all
    previously processed rows and fails if any have changed.
    """
    history = read_history(spark, data_dir)
    store = FeatureStore(spark, resolve_output_folder(spark, output_dir))
    if not store.features.batches():
        ((max_timestamp,),) = history.telemetry.selectExpr(f"max({TIME_COL})").collect()
        cutoff = literal(
            max_timestamp - timedelta(hours=recent_hours)
            if max_timestamp
            else datetime.max
        )
        store.catch_up(history.where(f"ingested_at < {cutoff}"))
    store.catch_up(history, audit)
    return store.read().selectExpr(
        "* EXCEPT (first_delivery)", "first_delivery > 0 AS is_new"
    )


def onboard_fleet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    sensors: Sequence[str] | None = None,
    error_codes: Sequence[str] | None = None,
    components: Sequence[str] | None = None,
) -> DataFrame:
    """Build the timeline and feature table from the raw tables of a fleet with custom sensors and event codes.

    By default, uses whichever of the four standard sensors exist and adds a count column for each code in the data.
    """
    history, machines = read_fleet(spark, data_dir, optional=SENSORS)
    return publish_onboarding_tables(
        history,
        machines,
        resolve_output_folder(spark, output_dir),
        sensors,
        error_codes,
        components,
    )


def rolling_sensor_stats(
    spark: SparkSession, data_dir: str, *, window_hours: int = 24
) -> DataFrame:
    """Compute rolling statistics per machine and sensor over all finite values, including out-of-range ones."""
    spec = FeatureSpec(window_hours, with_label=False)
    telemetry = read_table(spark, data_dir, "telemetry")
    layout = plan_series_layout(telemetry, spec)
    return build_sensor_features(
        merge_duplicate_keys(telemetry, means=SENSORS, layout=layout), spec, layout
    )


def horizon_labels(
    spark: SparkSession, data_dir: str, *, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Label each valid reading timestamp with whether the machine fails within each horizon (in hours)."""
    telemetry, failure_log = read_tables(
        spark, data_dir, ["telemetry", "failure_log"]
    ).values()
    return build_labels(
        build_flagged_points(telemetry, failure_log),
        horizons,
        plan_series_layout(telemetry),
    )


def horizon_balance(
    spark: SparkSession, data_dir: str, *, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute the class balance for each horizon, to help choose a prediction target."""
    balance_expr = array(
        f"""struct({hours} AS horizon_hours, '{label}' AS label_name, count(*) AS n_rows,
                   count_if({label} = 1) AS n_positive, avg({label}) AS positive_share)"""
        for hours, label in zip(horizons, map(label_name, horizons))
    )
    labels_df = horizon_labels(spark, data_dir, horizons=horizons)
    return labels_df.selectExpr(f"{balance_expr} AS balances").selectExpr(
        "inline(balances)"
    )


def build_fleet_features(
    history: History,
    spec: FeatureSpec = FeatureSpec(),
    timeline: TimelineSpec = TOTALS_ONLY,
) -> DataFrame:
    """Build the feature table from a fleet's history without writing it."""
    layout = plan_series_layout(history.telemetry, spec)
    return build_features(merge_sparse(history, timeline, layout), spec, layout)


@contextmanager
def staged_features(features: DataFrame) -> Iterator[DataFrame]:
    """Stage the default features in a temporary table and tune the session for repeated scans.

    Derived features are recomputed on read instead of being stored.
    """
    spark = features.sparkSession
    derived_exprs = derived_features()
    with numeric_scan_settings(spark), ExitStack() as stack:
        with small_partition_settings(spark):
            staged_df = stack.enter_context(
                staged(
                    features.drop(*derived_exprs),
                    dense=True,
                    gradual=slowly_changing_features(),
                )
            )
        yield with_columns(staged_df, derived_exprs).select(features.columns)


def publish_onboarding_tables(
    history: History,
    machines: DataFrame,
    output_path: str,
    sensors: Sequence[str] | None = None,
    error_codes: Sequence[str] | None = None,
    components: Sequence[str] | None = None,
) -> DataFrame:
    """Write ``timeline`` and ``features`` using only the given sensors, and return the features.

    Each feature row also lists its events in ``error_codes`` and ``maint_codes``. ``event_columns.json`` stores
    the mapping between event codes and timeline count columns, and ``feature_names.json`` stores the feature order.
    """
    spark = machines.sparkSession
    timeline_spec = TimelineSpec.of(history, sensors, error_codes, components)
    spec = FeatureSpec(sensors=timeline_spec.sensors)
    code_columns = timeline_spec.code_columns
    output_cols = list(
        map(quoted, [*KEY_COLS, *code_columns, *spec.features, spec.label])
    )
    layout = plan_series_layout(history.telemetry, spec)
    formatted_df = with_columns(
        merge_sparse(history, timeline_spec, layout),
        {map_col: format_code_counts(map_col) for map_col in code_columns},
    )
    features = build_features(
        formatted_df, spec, layout, keep=list(code_columns)
    ).select(output_cols)
    timeline = expand_count_maps(
        join_machine_metadata(merge_sparse(history, timeline_spec), machines),
        timeline_spec,
    )
    written_df, *_ = run_concurrently(
        spark,
        lambda: write_table(features, f"{output_path}/features", dense=True),
        lambda: write_table(timeline, f"{output_path}/timeline", dense=True),
        lambda: quarantine_readings(
            history.telemetry, output_path, timeline_spec.sensors
        ),
    )
    write_json(spark, code_columns, f"{output_path}/event_columns.json")
    write_json(spark, spec.features, f"{output_path}/feature_names.json")
    return written_df
