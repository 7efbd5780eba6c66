"""Rolling-window features and failure labels built from the timeline."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from wearline.functions.numeric import coefficient_of_variation
from wearline.functions.sql import quoted
from wearline.functions.temporal import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    epoch_micros,
    window_suffix,
)
from wearline.operators.columns import aggregate, find_columns, require_columns
from wearline.operators.joins import join_by_machine
from wearline.operators.rolling import (
    STATISTICS,
    rolling_row_stats,
    rolling_range_stats,
)
from wearline.operators.scan import (
    Scan,
    SeriesLayout,
    next_value,
    series_aggregate,
    get_partition_columns,
    sum_preceding,
)
from wearline.operators.timeline import average_readings
from wearline.schema import (
    FAILURE_FLAG_COL,
    MACHINE_COL,
    SENSORS,
    TIME_COL,
    WINDOW_HOURS,
)

_LOOKBACK_SCANS = {
    "_first": series_aggregate("min", "_micros"),
    "_past_failures": sum_preceding("_failed"),
}
_LOOKAHEAD_SCANS = {
    "_last": series_aggregate("max", "_micros"),
    "_next_failure": next_value("if(_failed = 1, _micros, NULL)"),
}


@dataclass(frozen=True)
class FeatureSpec:
    """Feature options and input column names for a table with one row per machine and timestamp.

    Labels near the end of a machine's data are right-censored: 0 only means "no failure so far". `with_completeness`
    adds a ``complete`` column that is false for those rows. `with_row_numbers` adds ``row_no``, the zero-based row
    number within each machine.
    """

    window_hours: int = WINDOW_HOURS
    sensors: Sequence[str] = SENSORS
    with_label: bool = True
    with_completeness: bool = False
    error_columns: Sequence[str] = ("error_count",)
    maint_columns: Sequence[str] = ("maint_count",)
    machine: str = MACHINE_COL
    time: str = TIME_COL
    failure_flag: str = FAILURE_FLAG_COL
    with_row_numbers: bool = False

    def __post_init__(self):
        if self.window_hours < 1:
            raise ValueError("window_hours must be at least 1")

    @property
    def suffix(self) -> str:
        """The column name suffix for the window length."""
        return window_suffix(self.window_hours)

    @property
    def width(self) -> int:
        """The window length in microseconds."""
        return self.window_hours * MICROS_PER_HOUR

    @property
    def label(self) -> str:
        """The name of the label column."""
        return label_name(self.window_hours)

    @property
    def features(self) -> list[str]:
        """The names of the feature columns, in order."""
        return list(_feature_columns(self))


def label_name(horizon_hours: int) -> str:
    """Return the name of the label column for failure within `horizon_hours`."""
    return f"fail_next_{window_suffix(horizon_hours)}"


def sensor_features(sensors: Sequence[str], suffix: str) -> dict[str, str]:
    """Return SQL expressions for the six features of each sensor x, based on x_min, x_max, x_mean and x_std."""
    features = {}
    for sensor in sensors:
        base_stats = {
            statistic: quoted(f"{sensor}_{statistic}") for statistic in STATISTICS
        }
        statistics = base_stats | _derived_statistics(*base_stats.values())
        features |= {
            f"{sensor}_{statistic}_{suffix}": expr
            for statistic, expr in statistics.items()
        }
    return features


def derived_features(spec: FeatureSpec = FeatureSpec()) -> dict[str, str]:
    """Return SQL expressions for the sensor features that can be derived exactly from others in the same row."""
    derived = {}
    for sensor in spec.sensors:
        statistics = _derived_statistics(
            *(quoted(f"{sensor}_{name}_{spec.suffix}") for name in STATISTICS)
        )
        derived |= {
            f"{sensor}_{name}_{spec.suffix}": expr for name, expr in statistics.items()
        }
    return derived


def slowly_changing_features(spec: FeatureSpec = FeatureSpec()) -> list[str]:
    """Return the sensor features that rarely repeat exactly but change little between consecutive readings."""
    return [
        f"{sensor}_{name}_{spec.suffix}"
        for sensor in spec.sensors
        for name in ("mean", "std")
    ]


def _derived_statistics(
    min_expr: str, max_expr: str, mean_expr: str, std_expr: str
) -> dict[str, str]:
    return {
        "range": f"{max_expr} - {min_expr}",
        "rstd": coefficient_of_variation(std_expr, mean_expr),
    }


def history_features(
    names: Sequence[str], spec: FeatureSpec = FeatureSpec()
) -> list[str]:
    """Return the features in `names` that come from event logs or a machine's full history rather than sensors."""
    return [name for name in replace(spec, sensors=()).features if name in names]


def plan_series_layout(
    readings_df: DataFrame, spec: FeatureSpec = FeatureSpec(), row_frames: bool = False
) -> SeriesLayout:
    """Plan which machines to split across tasks. Raw readings work as well as the timeline and are cheaper.

    With `row_frames`, windows are row-based, so no row is needed again at a fixed time offset.
    """
    micros = epoch_micros(quoted(spec.time))
    reach = 0 if row_frames else spec.width
    return SeriesLayout(
        readings_df, [spec.machine], micros, reach=reach, row_key=[spec.time]
    )


def build_sensor_features(
    points_df: DataFrame,
    spec: FeatureSpec = FeatureSpec(with_label=False),
    layout: SeriesLayout | None = None,
) -> DataFrame:
    """Like `build_features`, but compute only the sensor statistics."""
    rolling_df = rolling_range_stats(
        _select_window_inputs(points_df, spec),
        layout or plan_series_layout(points_df, spec),
        "_micros",
        spec.width,
        keep=[spec.time],
        described=spec.sensors,
        scans=_optional_scans(spec),
    )
    return _select_with_keys(
        rolling_df,
        spec,
        sensor_features(spec.sensors, spec.suffix) | _optional_columns(spec),
    )


def build_features(
    timeline_df: DataFrame,
    spec: FeatureSpec = FeatureSpec(),
    layout: SeriesLayout | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute each row's features over (time - window, time] and its failure label over (time, time + window].

    Event columns missing from the timeline are treated as 0. The `keep` columns are passed through.
    """
    rolling_df = rolling_range_stats(
        _select_window_inputs(timeline_df, spec, keep),
        layout or plan_series_layout(timeline_df, spec),
        "_micros",
        spec.width,
        keep=[spec.time, *keep],
        described=spec.sensors,
        summed=["_errors", "_maint"],
        scans=_LOOKBACK_SCANS | _optional_scans(spec),
    )
    passthrough_exprs = {name: quoted(name) for name in keep}
    return _select_with_keys(
        rolling_df,
        spec,
        _feature_columns(spec) | _optional_columns(spec) | passthrough_exprs,
    )


def build_row_frame_features(
    timeline_df: DataFrame,
    spec: FeatureSpec = FeatureSpec(),
    layout: SeriesLayout | None = None,
) -> DataFrame:
    """Compute the legacy features, where a window is `window_hours` rows regardless of the time they span.

    The label uses the same window shifted one row ahead, so it mostly reflects failures that have already
    happened. Use it for comparisons only, not for training.
    """
    scans = {
        **_LOOKBACK_SCANS,
        **_LOOKAHEAD_SCANS,
        "_row": sum_preceding("1"),
        "_next": next_value("_micros"),
    }
    numbered_df = (layout or plan_series_layout(timeline_df, spec)).scan(
        _select_window_inputs(timeline_df, spec), "_micros", scans
    )
    rolling_df = rolling_row_stats(
        numbered_df.selectExpr("*", "int(_next = _next_failure) AS _next_fails"),
        [spec.machine],
        "_row",
        spec.window_hours,
        keep=[spec.time, "_micros", *_LOOKBACK_SCANS],
        described=spec.sensors,
        summed=["_errors", "_maint", "_next_fails"],
    )
    label = {spec.label: "int(_next_fails_sum > 0)"} if spec.with_label else {}
    return _select_with_keys(rolling_df, spec, _feature_columns(spec) | label)


def build_labels(
    points_df: DataFrame, horizons: Sequence[int], layout: SeriesLayout | None = None
) -> DataFrame:
    """Build one label per horizon (in hours), plus a flag for whether the machine's data covers the longest one."""
    spec = FeatureSpec(window_hours=max(horizons), sensors=())
    lookahead_df = (layout or plan_series_layout(points_df, spec)).scan(
        _select_window_inputs(points_df, spec), "_micros", _LOOKAHEAD_SCANS
    )
    labels = {label_name(hours): _fails_within(hours) for hours in horizons}
    return _select_with_keys(
        lookahead_df,
        spec,
        {**labels, f"complete_{spec.suffix}": _horizon_is_complete(spec.window_hours)},
    )


def get_latest_times(readings_df: DataFrame) -> DataFrame:
    """Return each machine's latest timestamp as ``window_end``."""
    return aggregate(readings_df, [MACHINE_COL], {"window_end": f"max({TIME_COL})"})


def readings_in_window(
    readings_df: DataFrame, window_ends_df: DataFrame, hours: int = WINDOW_HOURS
) -> DataFrame:
    """Filter to the readings later than their machine's ``window_end`` minus `hours`."""
    joined_df = join_by_machine(readings_df, window_ends_df, "inner")
    return joined_df.where(f"{TIME_COL} > window_end - INTERVAL {hours} HOURS").drop(
        "window_end"
    )


def build_latest_features(
    readings_df: DataFrame, window_ends_df: DataFrame, hours: int = WINDOW_HOURS
) -> DataFrame:
    """Compute sensor features and ``n_points`` at each machine's latest timestamp, from valid readings.

    A single window per machine is a plain aggregation, which is much cheaper than a rolling window for every row.
    """
    points_df = average_readings(readings_in_window(readings_df, window_ends_df, hours))
    return _build_window_features(summarise_points(points_df, [MACHINE_COL]), hours)


def summarise_points(points_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate each group to its latest timestamp, ``n_points`` and the STATISTICS of each sensor."""
    agg_exprs = {TIME_COL: f"max({TIME_COL})", "n_points": "count(*)"}
    for sensor in SENSORS:
        agg_exprs |= _sensor_statistics(
            sensor,
            *(f"{name}({sensor})" for name in ("min", "max", "avg", "stddev_pop")),
        )
    return aggregate(points_df, group_cols, agg_exprs)


def features_from_summaries(
    summaries_df: DataFrame, hours: int = WINDOW_HOURS
) -> DataFrame:
    """Like `build_latest_features`, but merge a few partial (e.g. daily) `summarise_points` rows per machine."""
    machine_window = f"OVER (PARTITION BY {MACHINE_COL})"
    agg_exprs = {TIME_COL: f"max({TIME_COL})", "n_points": "sum(n_points)"}
    weighted_means = []
    for sensor in SENSORS:
        min_col, max_col, mean_col, std_col = (
            f"{sensor}_{statistic}" for statistic in STATISTICS
        )
        weighted_means.append(
            f"sum(n_points * {mean_col}) {machine_window} / sum(n_points) {machine_window} AS {sensor}_centre"
        )
        variance = f"sum(n_points * (pow({std_col}, 2) + pow({mean_col} - {sensor}_centre, 2))) / sum(n_points)"
        agg_exprs |= _sensor_statistics(
            sensor,
            f"min({min_col})",
            f"max({max_col})",
            f"min({sensor}_centre)",
            f"sqrt({variance})",
        )
    with_means_df = summaries_df.where("n_points > 0").selectExpr("*", *weighted_means)
    return _build_window_features(
        aggregate(with_means_df, [MACHINE_COL], agg_exprs), hours
    )


def _sensor_statistics(
    sensor: str, min_expr: str, max_expr: str, mean_expr: str, std_expr: str
) -> dict[str, str]:
    """Return SQL expressions for a sensor's STATISTICS, avoiding rounding error when its values are constant."""
    exprs = (
        min_expr,
        max_expr,
        f"if({min_expr} < {max_expr}, {mean_expr}, {min_expr})",
        f"if({min_expr} < {max_expr}, {std_expr}, 0D)",
    )
    return {f"{sensor}_{name}": expr for name, expr in zip(STATISTICS, exprs)}


def _build_window_features(summaries_df: DataFrame, hours: int) -> DataFrame:
    features = {
        "n_points": "n_points",
        **sensor_features(SENSORS, window_suffix(hours)),
    }
    return _select_with_keys(summaries_df, FeatureSpec(), features)


def _select_window_inputs(
    df: DataFrame, spec: FeatureSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Select only the columns that the windows need, to reduce the shuffle size."""
    input_cols = [spec.machine, spec.time, *spec.sensors, *keep]
    require_columns(
        df,
        [*input_cols, spec.failure_flag] if spec.with_label else input_cols,
        "timeline",
    )

    def sum_columns(columns: Sequence[str]) -> str:
        return (
            " + ".join(
                f"coalesce({quoted(name)}, 0)"
                for name in find_columns(df, among=columns)
            )
            or "0"
        )

    return df.selectExpr(
        *map(quoted, input_cols),
        f"coalesce({epoch_micros(quoted(spec.time))}, raise_error('A timeline row has no time')) AS _micros",
        f"{sum_columns(spec.error_columns)} AS _errors",
        f"{sum_columns(spec.maint_columns)} AS _maint",
        f"{sum_columns([spec.failure_flag])} AS _failed",
        *get_partition_columns(df),
    )


def _feature_columns(spec: FeatureSpec) -> dict[str, str]:
    return {
        **sensor_features(spec.sensors, spec.suffix),
        f"error_count_{spec.suffix}": "double(_errors_sum)",
        f"maint_count_{spec.suffix}": "double(_maint_sum)",
        "age_days": f"double((_micros - _first) DIV {MICROS_PER_DAY})",
        "past_failures": "double(_past_failures)",
        f"error_per_maint_{spec.suffix}": "_errors_sum / (_maint_sum + 1)",
    }


def _optional_scans(spec: FeatureSpec) -> dict[str, Scan]:
    lookahead_scans = (
        _LOOKAHEAD_SCANS if spec.with_label or spec.with_completeness else {}
    )
    return lookahead_scans | (
        {"_row": sum_preceding("1")} if spec.with_row_numbers else {}
    )


def _optional_columns(spec: FeatureSpec) -> dict[str, str]:
    columns = {spec.label: _fails_within(spec.window_hours)} if spec.with_label else {}
    if spec.with_completeness:
        columns["complete"] = _horizon_is_complete(spec.window_hours)
    if spec.with_row_numbers:
        columns["row_no"] = "_row"
    return columns


def _fails_within(hours: int) -> str:
    return f"if(_next_failure - _micros <= {hours * MICROS_PER_HOUR}, 1, 0)"


def _horizon_is_complete(hours: int) -> str:
    return f"_last - _micros >= {hours * MICROS_PER_HOUR}"


def _select_with_keys(
    df: DataFrame, spec: FeatureSpec, columns: dict[str, str]
) -> DataFrame:
    aliased_exprs = [f"{expr} AS {quoted(name)}" for name, expr in columns.items()]
    return df.selectExpr(quoted(spec.machine), quoted(spec.time), *aliased_exprs)
