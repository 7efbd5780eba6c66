"""Window functions over series that are too long for a single task.

A long series is split into consecutive chunks. Each window function runs over the rows within a chunk, and over one
summary row per chunk, which supplies the aggregates of the preceding and following chunks. If there are too many
summaries for one task, they are chunked recursively. Rows and summaries are read from the same shuffle. Chunk
boundaries affect only load balancing, never the result.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.sql import literal, quoted
from wearline.operators.columns import aggregate, create_small_df, with_columns
from wearline.operators.joins import join_skewed
from wearline.session import cached, get_shuffle_partition_count
from wearline.sources.storage import materialise

CHUNK = "_chunk"
# Partition by the chunk's hash, because Spark would add another shuffle for a double-typed key.
CHUNK_ID = "_chunk_id"
# The chunk in which a row expires from the trailing window. Null in the replica that is sent to that chunk.
EXPIRY_CHUNK = "_expiry_chunk"
_PARTITION_COLUMNS = (CHUNK_ID, CHUNK, EXPIRY_CHUNK)
_UNSPLIT_CHUNK = "double('-inf')"
IS_CHUNKED = f"({CHUNK_ID} != xxhash64({_UNSPLIT_CHUNK}))"
IS_PRIMARY_ROW = f"({EXPIRY_CHUNK} IS NOT NULL)"

# Aim for a few chunks per task, with the target rows per chunk clamped to these limits.
_CHUNKS_PER_TASK = 4
_MIN_CHUNK_ROWS = 3_000
_MAX_CHUNK_ROWS = 200_000
# Approximate rows per task for large tables, so that per-task merge and sort work does not grow with the table.
_TASK_ROWS = 500_000
# Chunk boundaries are planned from a hash-based sample of about this many rows per full chunk. A chunk is split if its
# sample count exceeds 1.5 times the target; one of twice the target size is missed with probability below 1e-15.
_SAMPLES_PER_CHUNK = 512
_CHUNK_OVERFLOW_FACTOR = 1.5
# Step sizes for up to this many series are inlined as literals in the query plan; beyond that they are materialised.
_FETCHED_SERIES = 2_000

_EXTENT_AGGREGATES = {
    "_marks": "greatest(count_if(_delay = 0), count_if(_delay > 0))",
    "_lo": "double(min(_at + _delay))",
    "_hi": "double(max(_at + _delay))",
}


@dataclass(frozen=True)
class Scan:
    """A window aggregate of `value` over the preceding rows, the following rows, or the entire series."""

    function: Literal["sum", "min", "max"]
    value: str
    frame: Literal["before", "after", "all"]

    def over(self, value: str, window_spec: str) -> str:
        """Return the SQL window expression that applies this scan to `value`."""
        if self.frame == "after":
            return f"lead({value}) IGNORE NULLS OVER ({window_spec})"
        frame_end = "1 PRECEDING" if self.frame == "before" else "UNBOUNDED FOLLOWING"
        return f"{self.function}({value}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"

    def merge(self, within_chunk: str, across_chunks: str) -> str:
        """Return a SQL expression that combines the within-chunk result with the scan over the chunk summaries."""
        if self.frame == "all":
            return f"coalesce({across_chunks}, {within_chunk})"
        if self.function == "sum":
            return f"coalesce({within_chunk}, 0) + coalesce({across_chunks}, 0)"
        return f"{'least' if self.function == 'min' else 'greatest'}({within_chunk}, {across_chunks})"


def sum_preceding(value: str) -> Scan:
    """Return a scan that sums all preceding rows, giving 0 for the first row."""
    return Scan("sum", value, "before")


def series_aggregate(function: Literal["sum", "min", "max"], value: str) -> Scan:
    """Return a scan that aggregates over the entire series."""
    return Scan(function, value, "all")


def next_value(value: str) -> Scan:
    """Return a scan for the next non-null value of an expression that increases monotonically along the series."""
    return Scan("min", value, "after")


def previous_value(value: str) -> Scan:
    """Return a scan for the previous non-null value of an expression that increases monotonically along the series."""
    return Scan("max", value, "before")


def scan_chunks(
    df: DataFrame, by: Sequence[str], order_by: str, scans: Mapping[str, Scan]
) -> DataFrame:
    """Add one column per scan, ordering each series by its existing CHUNK column and then `order_by`. Drop CHUNK."""
    chunk_aggs, summary_scans = _build_chunk_aggregates(scans)
    carry_df = _apply_window_scans(
        aggregate(df, [*by, CHUNK], chunk_aggs), by, CHUNK, summary_scans
    )
    return _combine_scan_results(
        _apply_window_scans(df, [*by, CHUNK], order_by, scans).join(
            carry_df, [*by, CHUNK], "left"
        ),
        scans,
    ).drop(CHUNK)


def force_shuffle_reuse(shuffled_df: DataFrame) -> DataFrame:
    """Add a no-op filter so that all consumers of the DataFrame reuse the same shuffle.

    Spark reuses an exchange only if the plans below it are identical, which per-consumer predicate pushdown and
    column pruning prevent. A filter that references every column and the partition ID blocks both optimisations.
    """
    hashable_exprs = [
        f"isnull({quoted(name)})" if "map<" in dtype else quoted(name)
        for name, dtype in shuffled_df.dtypes
    ]
    return shuffled_df.where(
        f"spark_partition_id() >= least(hash({', '.join(hashable_exprs)}), 0)"
    )


def get_partition_columns(df: DataFrame) -> list[str]:
    """Return the partition columns added by `SeriesLayout.deal`, or an empty list if it has not been applied."""
    return list(_PARTITION_COLUMNS) if CHUNK_ID in df.columns else []


def aggregate_by_keys(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, str],
    layout: "SeriesLayout | None" = None,
) -> DataFrame:
    """Aggregate by `keys`, which must determine a row's series and position.

    With a `layout`, the rows are first repartitioned with all their columns and then aggregated within each partition.
    The result keeps its partition columns, so that windows over the same layout need no additional shuffle.
    """
    if layout is None:
        return aggregate(df, keys, aggregates)
    return aggregate(layout.deal(df), [*keys, *_PARTITION_COLUMNS], aggregates)


class SeriesLayout:
    """Range-partitioning plan for the series identified by the non-null `by` columns. Short series are not split.

    The constructor reads the series keys and their finite `position` once, and samples a few rows per thousand. Long
    series are split into equal-width chunks, and chunks that still have too many samples are split repeatedly until
    none has more than twice `chunk_rows` rows at distinct positions, regardless of skew. `reach` is the width of a
    trailing window: each row is processed again when it expires from the window, and the same bound applies to
    expiring rows. If `row_key` is given, these columns identify rows instead of the position. Small tables get smaller
    chunks, to keep all tasks busy. The number of chunks and series is unbounded, and each task scans at most about
    `fan_in` summaries.
    """

    def __init__(
        self,
        df: DataFrame,
        by: Sequence[str],
        position: str,
        *,
        reach: int = 0,
        row_key: Sequence[str] = (),
        chunk_rows: int = _MAX_CHUNK_ROWS,
        fan_in: int = _MAX_CHUNK_ROWS,
    ):
        self.by = list(by)
        self.reach = reach
        self._position = position
        self._levels: list[DataFrame] = []
        self._of_summaries: SeriesLayout | None = None
        rows_per_sample = max(chunk_rows // _SAMPLES_PER_CHUNK, 1)
        hash_key = ", ".join(
            [*map(quoted, by), *(map(quoted, row_key) if row_key else [position])]
        )
        sampled_df = df.where(f"pmod(xxhash64({hash_key}), {rows_per_sample}) = 0")
        positions_df = sampled_df.selectExpr(
            *map(quoted, [*by, *row_key]), f"{position} AS _at"
        ).dropna(subset=[*by, "_at"])
        with cached(positions_df.distinct()) as samples_df:
            chunk_samples = chunk_rows / rows_per_sample
            total_samples, max_series_samples = self._cut_evenly(
                samples_df,
                min(_MIN_CHUNK_ROWS / rows_per_sample, chunk_samples),
                chunk_samples,
            )
            self.estimated_rows = total_samples * rows_per_sample
            if (
                self.has_cuts
                and max_series_samples > _CHUNK_OVERFLOW_FACTOR * chunk_samples
            ):
                self._cut_clusters(samples_df, reach, chunk_samples)
            if max_series_samples > _CHUNK_OVERFLOW_FACTOR * chunk_samples * fan_in:
                self._of_summaries = SeriesLayout(
                    samples_df,
                    by,
                    "_at",
                    chunk_rows=int(chunk_samples * fan_in),
                    fan_in=fan_in,
                )

    @property
    def has_cuts(self) -> bool:
        """Whether any series is split into multiple chunks."""
        return bool(self._levels)

    def cut_series(self, df: DataFrame) -> DataFrame:
        """Return only the rows of series that are split into chunks."""
        return join_skewed(df, self._levels[0].select(self.by), self.by, "left_semi")

    def locate(self, df: DataFrame, position: str, name: str = CHUNK) -> DataFrame:
        """Add a column with the chunk of the row's series that contains `position`, identified by its start."""
        return self.locate_each(df, {name: position})

    def locate_each(self, df: DataFrame, positions: Mapping[str, str]) -> DataFrame:
        """Apply `locate` to several named positions, sharing a single series lookup."""

        def refine_chunks(
            df: DataFrame,
            steps_df: DataFrame,
            join_keys: Sequence[str],
            names: Iterable[str],
        ) -> DataFrame:
            chunk_starts = {
                name: f"coalesce(floor(double({positions[name]}) / _step) * _step, {name})"
                for name in names
            }
            return with_columns(
                join_skewed(
                    df, steps_df.select(*join_keys, "_step"), join_keys, "left"
                ),
                chunk_starts,
            ).drop("_step")

        df = with_columns(df, dict.fromkeys(positions, _UNSPLIT_CHUNK))
        if self.has_cuts:
            df = refine_chunks(df, self._levels[0], self.by, positions)
        for steps_df, name in product(self._levels[1:], positions):
            df = refine_chunks(
                df, steps_df.withColumnRenamed(CHUNK, name), [*self.by, name], [name]
            )
        return df

    def deal(
        self, df: DataFrame, position: str | None = None, reach: int | None = None
    ) -> DataFrame:
        """Repartition by chunk, replicating each row to the chunk at `position + reach` if that is a different one.

        `position` and `reach` default to the layout's own. Adds the columns listed by `get_partition_columns`.
        """
        position = position or self._position
        reach = self.reach if reach is None else reach
        chunked_df = self.locate_each(
            df, {CHUNK: position, EXPIRY_CHUNK: f"{position} + {reach}"}
        )
        if not (self.has_cuts and reach):
            return self._shuffled(chunked_df)
        is_primary_expr = f"explode(if({CHUNK} = {EXPIRY_CHUNK}, array(true), array(true, false))) AS _own"
        routing_exprs = {
            CHUNK: f"if(_own, {CHUNK}, {EXPIRY_CHUNK})",
            EXPIRY_CHUNK: f"if(_own, {EXPIRY_CHUNK}, NULL)",
        }
        return self._shuffled(
            with_columns(
                chunked_df.selectExpr("*", is_primary_expr), routing_exprs
            ).drop("_own")
        )

    def scan(
        self,
        df: DataFrame,
        position: str,
        scans: Mapping[str, Scan],
        ties: Sequence[str] = (),
        chunk_as: str | None = None,
    ) -> DataFrame:
        """Add one column per scan, ordering each series by `position` and then `ties`.

        If `chunk_as` is given, the chunk is also added under that name. Rows already repartitioned by this layout's
        `deal` are not shuffled again and keep their partition columns.
        """
        keys = [*self.by, CHUNK_ID]
        order_by = ", ".join([position, *ties])
        partitioned_df = (
            df.where(IS_PRIMARY_ROW)
            if get_partition_columns(df)
            else self._shuffled(self.locate(df, position))
        )
        chunk_aggs, summary_scans = _build_chunk_aggregates(scans)
        scanned_df = _apply_window_scans(partitioned_df, keys, order_by, scans)
        if self.has_cuts:
            summaries_df = aggregate(
                partitioned_df.where(IS_CHUNKED),
                keys,
                {"_start": f"min({CHUNK})", **chunk_aggs},
            )
            carry_df = self._scan_summaries(summaries_df.drop(CHUNK_ID), summary_scans)
            carry_df = carry_df.selectExpr(
                "* EXCEPT (_start)", f"xxhash64(_start) AS {CHUNK_ID}"
            )
            scanned_df = scanned_df.join(carry_df, keys, "left")
        else:
            scanned_df = with_columns(scanned_df, dict.fromkeys(summary_scans, "NULL"))
        scanned_df = with_columns(
            _combine_scan_results(scanned_df, scans),
            {chunk_as: CHUNK} if chunk_as else {},
        )
        return (
            scanned_df
            if get_partition_columns(df)
            else scanned_df.drop(CHUNK, CHUNK_ID)
        )

    def _shuffled(self, chunked_df: DataFrame) -> DataFrame:
        df = chunked_df.selectExpr("*", f"xxhash64({CHUNK}) AS {CHUNK_ID}")
        keys = [*self.by, CHUNK_ID] if self.has_cuts else self.by
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        tasks_per_core = math.ceil(self.estimated_rows / (_TASK_ROWS * n_cores))
        shuffled_df = (
            df.repartition(tasks_per_core * n_cores, *keys)
            if tasks_per_core > 1
            else df.repartition(*keys)
        )
        return force_shuffle_reuse(shuffled_df) if self.has_cuts else shuffled_df

    def _scan_summaries(
        self, summaries_df: DataFrame, scans: Mapping[str, Scan]
    ) -> DataFrame:
        if self._of_summaries:
            return self._of_summaries.scan(summaries_df, "_start", scans)
        return _apply_window_scans(summaries_df, self.by, "_start", scans)

    def _cut_evenly(
        self, samples_df: DataFrame, min_samples: float, max_samples: float
    ) -> tuple[int, int]:
        """Split long series into equal-width chunks, targeting between `min_samples` and `max_samples` per chunk.

        Return the total sample count and the sample count of the longest series.
        """
        spark = samples_df.sparkSession
        zero_delay_df = samples_df.selectExpr("*", "0 AS _delay")
        extent_aggs = [
            F.expr(f"{value} AS {name}") for name, value in _EXTENT_AGGREGATES.items()
        ]
        rollup_df = zero_delay_df.groupingSets([self.by, []], *self.by).agg(
            *extent_aggs
        )
        top_extents = rollup_df.orderBy(F.desc("_marks"), *self.by).take(
            _FETCHED_SERIES + 1
        )
        if not top_extents:
            return 0, 0
        grand_total, *longest_series = top_extents
        target_samples = min(
            max(
                grand_total["_marks"]
                / (_CHUNKS_PER_TASK * get_shuffle_partition_count(spark)),
                min_samples,
            ),
            max_samples,
        )
        oversized_series = [
            series
            for series in longest_series
            if series["_marks"] > _CHUNK_OVERFLOW_FACTOR * target_samples
        ]
        if len(oversized_series) == _FETCHED_SERIES:
            self._levels.append(
                materialise(
                    _steps(
                        aggregate(zero_delay_df, self.by, _EXTENT_AGGREGATES),
                        target_samples,
                    )
                )
            )
        elif oversized_series:
            self._levels.append(
                _steps(
                    create_small_df(spark, oversized_series, rollup_df.schema),
                    target_samples,
                )
            )
        return grand_total["_marks"], longest_series[0]["_marks"]

    def _cut_clusters(
        self, samples_df: DataFrame, reach: int, target_samples: float
    ) -> None:
        """Repeatedly split skewed chunks, where too many samples either enter or expire from the window."""
        events_df = self.cut_series(samples_df).selectExpr(
            "*", f"explode(array_distinct(array(0, {reach}))) AS _delay"
        )
        while True:
            extents_df = aggregate(
                self.locate(events_df, "_at + _delay"),
                [*self.by, CHUNK],
                _EXTENT_AGGREGATES,
            )
            if (steps_df := materialise(_steps(extents_df, target_samples))).isEmpty():
                return
            self._levels.append(steps_df)


def _steps(extents_df: DataFrame, target_samples: float) -> DataFrame:
    """Compute the chunk width, ``_step``, that splits each oversized range into chunks of the target size.

    Steps are powers of two, so chunks nest without rounding error, and are never finer than double precision allows.
    """
    min_step_exprs = (
        f"greatest(-_lo, _hi) * {literal(2.0**-53)}, {literal(math.ulp(0.0))}"
    )
    step_expr = f"pow(2, floor(log2(greatest((_hi - _lo) / _marks * {literal(target_samples)}, {min_step_exprs}))))"
    oversized_df = extents_df.where(
        f"_marks > {literal(_CHUNK_OVERFLOW_FACTOR * target_samples)} AND _lo < _hi"
    )
    return oversized_df.selectExpr(
        f"* EXCEPT ({', '.join(_EXTENT_AGGREGATES)})", f"{step_expr} AS _step"
    )


def _apply_window_scans(
    df: DataFrame, keys: Sequence[str], order_by: str, scans: Mapping[str, Scan]
) -> DataFrame:
    window_spec = f"PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {order_by}"
    return with_columns(
        df, {name: scan.over(scan.value, window_spec) for name, scan in scans.items()}
    )


def _build_chunk_aggregates(
    scans: Mapping[str, Scan],
) -> tuple[dict[str, str], dict[str, Scan]]:
    """Return the aggregate expressions that summarise a chunk, and the scans to run over those summaries."""
    prefixed_scans = {f"_outside_{name}": scan for name, scan in scans.items()}
    chunk_aggs = {
        name: f"{scan.function}({scan.value})" for name, scan in prefixed_scans.items()
    }
    return chunk_aggs, {
        name: replace(scan, value=name) for name, scan in prefixed_scans.items()
    }


def _combine_scan_results(
    scanned_df: DataFrame, scans: Mapping[str, Scan]
) -> DataFrame:
    merged_exprs = {
        name: scan.merge(name, f"_outside_{name}") for name, scan in scans.items()
    }
    return with_columns(scanned_df, merged_exprs).drop(
        *(f"_outside_{name}" for name in scans)
    )
