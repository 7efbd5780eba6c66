"""Streaming jobs for fleet telemetry and events."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from wearline.errors import ModelError
from wearline.functions.temporal import day_start
from wearline.operators.columns import aggregate
from wearline.operators.features import (
    features_from_summaries,
    history_features,
    get_latest_times,
    readings_in_window,
    summarise_points,
)
from wearline.operators.joins import join_by_machine, join_skewed
from wearline.operators.model import SERVED_MODEL, predict
from wearline.operators.quality import (
    HAS_KEY,
    IS_VALID,
    in_range,
    invalid_readings,
    filter_valid_readings,
)
from wearline.operators.timeline import (
    PARTIAL_ROW_MERGE,
    History,
    join_machine_metadata,
    average_readings,
    union_observations,
    aggregate_observations,
)
from wearline.schema import (
    EVENT_LOGS,
    KEY_COLS,
    MACHINE_COL,
    SENSOR_FEATURES,
    SENSORS,
    TIME_COL,
    WINDOW_HOURS,
)
from wearline.session import cached
from wearline.sources.incremental import DAY_COL, AppendTable, UpsertTable
from wearline.sources.models import load_model
from wearline.sources.tables import read_table
from wearline.streaming.runtime import (
    StreamingJob,
    StreamOptions,
    start_append_stream,
    start_foreach_batch,
    start_upsert_stream,
    read_landing_stream,
)

__all__ = ["stream_range_guard", "stream_timeline_upsert", "stream_machine_risk"]

_QUARANTINE_PATH = "quarantine/readings"
_MACHINE_DAY_KEY = [MACHINE_COL, DAY_COL]
_WINDOW_START_DAY = f"date(window_end - INTERVAL {WINDOW_HOURS} HOURS)"


class LiveTimeline(UpsertTable):
    """Output table of `stream_timeline_upsert`. Events are stored on arrival but hidden until a reading matches."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        options: StreamOptions = StreamOptions(),
    ):
        path = f"{output_dir}/timeline"
        super().__init__(
            spark,
            path,
            KEY_COLS,
            options.batches_per_snapshot,
            dated_by=TIME_COL,
            merge=PARTIAL_ROW_MERGE,
        )

    def read(
        self, before: int | None = None, days: Collection[str] | None = None
    ) -> DataFrame:
        return super().read(before, days).where("n_readings > 0").drop("n_readings")


def stream_range_guard(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    *,
    options: StreamOptions = StreamOptions(),
) -> StreamingJob:
    """Append valid readings to ``clean_readings``, quarantine the rest, and upsert ``daily_violations`` per machine."""
    telemetry_df = read_landing_stream(spark, landing_dir, "telemetry", options)
    agg_exprs = {
        "n_readings": "count(*)",
        "n_invalid": f"count_if(NOT {IS_VALID})",
        **{f"bad_{sensor}": f"count_if(NOT {in_range(sensor)})" for sensor in SENSORS},
    }
    with_day_df = telemetry_df.where(HAS_KEY).selectExpr(
        "*", f"{day_start(TIME_COL)} AS day_start"
    )
    keys = [MACHINE_COL, "day_start"]
    daily_query, daily_table = start_upsert_stream(
        aggregate(with_day_df, keys, agg_exprs),
        keys,
        output_dir,
        "daily_violations",
        options,
    )
    clean_query = start_append_stream(
        filter_valid_readings(telemetry_df), output_dir, "clean_readings", options
    )
    quarantine_query = start_append_stream(
        invalid_readings(telemetry_df), output_dir, _QUARANTINE_PATH, options
    )
    return StreamingJob([daily_query, clean_query, quarantine_query], daily_table)


def stream_timeline_upsert(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    *,
    register_dir: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingJob:
    """Upsert streaming readings and events into ``timeline``, regardless of arrival order.

    The query is stateless. Each batch writes partial means and counts per machine and timestamp, and the table
    merges them with earlier ones, so per-batch cost does not grow with history. The ``machines`` table is
    read from `register_dir`.
    """
    machines_df = read_table(spark, register_dir, "machines")
    timeline = LiveTimeline(spark, output_dir, options)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        timeline.upsert(
            join_machine_metadata(aggregate_observations(batch_df), machines_df),
            batch_id,
            batch_df.count(),
        )

    streams = History(
        *[
            read_landing_stream(spark, landing_dir, table, options)
            for table in ("telemetry", *EVENT_LOGS)
        ]
    )
    upsert_query = start_foreach_batch(
        union_observations(streams), upsert_batch, output_dir, "timeline", options
    )
    quarantine_query = start_append_stream(
        invalid_readings(streams.telemetry), output_dir, _QUARANTINE_PATH, options
    )
    return StreamingJob([upsert_query, quarantine_query], timeline)


def stream_machine_risk(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    *,
    model_dir: str,
    model_name: str = SERVED_MODEL,
    options: StreamOptions = StreamOptions(),
) -> StreamingJob:
    """Upsert each machine's latest 14-day features and failure risk into ``machine_risk``.

    A high-volume machine's window would not fit in one state store entry, so readings are stored in a table
    instead. Windows only move forward, so readings older than the window are not retained. A second table holds
    daily summaries per machine, and a batch recomputes only the days that gain readings or contain the window start.
    Both tables are read and compacted by day, so a batch scans only the days in the windows it updates.
    """
    model = load_model(spark, model_dir, model_name)
    if missing_features := history_features(model.features):
        raise ModelError(
            f"Readings alone do not give the features {', '.join(missing_features)} of model '{model.name}'"
        )
    snapshot_interval = options.batches_per_snapshot
    readings_table = AppendTable(
        spark, f"{output_dir}/recent_readings", snapshot_interval, dated_by=TIME_COL
    )
    daily_table = UpsertTable(
        spark,
        f"{output_dir}/daily_summaries",
        _MACHINE_DAY_KEY,
        snapshot_interval,
        dated_by=DAY_COL,
    )
    risk_table = UpsertTable(
        spark, f"{output_dir}/machine_risk", [MACHINE_COL], snapshot_interval
    )

    def update_risk(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = filter_valid_readings(batch_df)
        previous_risk_df = (
            risk_table.read(before=batch_id)
            if risk_table.batches(before=batch_id)
            else None
        )
        with cached(
            _get_updated_window_ends(valid_df, previous_risk_df)
        ) as window_ends_df:
            start_days, window_days = _collect_window_days(window_ends_df)
            readings_table.append(
                readings_in_window(valid_df, window_ends_df), batch_id
            )
            daily_table.append(
                _recompute_daily_summaries(
                    readings_table, batch_id, window_ends_df, start_days
                ),
                batch_id,
            )
            features_df = features_from_summaries(
                _filter_summaries_to_window(
                    daily_table.read(days=window_days), window_ends_df
                )
            )
            risk_df = predict(features_df, model).selectExpr(
                *KEY_COLS, "n_points", *SENSOR_FEATURES, "proba", "pred"
            )
            risk_table.upsert(risk_df, batch_id)
        if tables_to_compact := [
            table
            for table in (readings_table, daily_table)
            if table.is_snapshot_due(batch_id)
        ]:
            _, retained_days = _collect_window_days(
                risk_table.read().selectExpr(f"{TIME_COL} AS window_end")
            )
            for table in tables_to_compact:
                table.compact(batch_id, retained_days)

    telemetry_df = read_landing_stream(spark, landing_dir, "telemetry", options)
    return StreamingJob(
        [
            start_foreach_batch(
                telemetry_df, update_risk, output_dir, "machine_risk", options
            )
        ],
        risk_table,
    )


def _get_updated_window_ends(arrived: DataFrame, known: DataFrame | None) -> DataFrame:
    """Return the updated window end for each machine that has a new reading in its window."""
    latest_times_df = get_latest_times(arrived)
    if known is None:
        return latest_times_df
    return (
        latest_times_df.join(known.select(KEY_COLS), MACHINE_COL, "left")
        .where(
            f"{TIME_COL} IS NULL OR window_end > {TIME_COL} - INTERVAL {WINDOW_HOURS} HOURS"
        )
        .selectExpr(MACHINE_COL, f"greatest(window_end, {TIME_COL}) AS window_end")
    )


def _collect_window_days(window_ends_df: DataFrame) -> tuple[set[str], set[str]]:
    """Return the windows' start days and all days they span. Only distinct days are collected to the driver."""
    days_df = window_ends_df.selectExpr(
        f"posexplode(sequence({_WINDOW_START_DAY}, date(window_end))) AS (place, {DAY_COL})"
    )
    agg_exprs = [
        f"collect_set(string({DAY_COL})) FILTER (WHERE place = 0)",
        f"collect_set(string({DAY_COL}))",
    ]
    ((start_days, window_days),) = days_df.selectExpr(*agg_exprs).collect()
    return set(start_days), set(window_days)


def _recompute_daily_summaries(
    readings_table: AppendTable,
    batch_id: int,
    window_ends_df: DataFrame,
    start_days: set[str],
) -> DataFrame:
    """Recompute summaries for window start days and days with new readings. Days left empty get null summaries."""
    day_expr = f"date({TIME_COL}) AS {DAY_COL}"
    batch_keys_df = readings_table.read_batches([batch_id]).select(_MACHINE_DAY_KEY)
    changed_keys_df = batch_keys_df.union(
        window_ends_df.selectExpr(MACHINE_COL, _WINDOW_START_DAY)
    ).distinct()
    candidates_df = readings_table.read(
        days={*readings_table.days([batch_id]), *start_days}
    ).selectExpr("*", day_expr)
    readings_df = readings_in_window(
        join_skewed(candidates_df, changed_keys_df, _MACHINE_DAY_KEY, "left_semi"),
        window_ends_df,
    )
    summaries_df = summarise_points(
        average_readings(readings_df).selectExpr("*", day_expr), _MACHINE_DAY_KEY
    )
    return changed_keys_df.join(summaries_df, _MACHINE_DAY_KEY, "left")


def _filter_summaries_to_window(
    summaries: DataFrame, window_ends_df: DataFrame
) -> DataFrame:
    return (
        join_by_machine(summaries, window_ends_df, "inner")
        .where(f"{DAY_COL} >= {_WINDOW_START_DAY}")
        .drop("window_end")
    )
