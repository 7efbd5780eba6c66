"""Rolling window statistics for series of any length and density.

Spark's sliding window frames re-aggregate the whole frame for every row and process each series in a single
task. This module splits long series into chunks and shuffles each row to at most two of them: its own chunk
and the chunk where it expires from the window. In the chunks between, the row is part of every window, so
those chunks receive one pre-aggregated summary of such rows instead. No task has to hold a whole window, and
the per-row cost within a task is bounded regardless of window width. The summaries reuse the same shuffle as
the rows, so the input is computed only once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from wearline.functions.numeric import finite
from wearline.functions.sql import quoted
from wearline.kernels.windows import WindowKernel
from wearline.operators.columns import aggregate
from wearline.operators.scan import (
    CHUNK,
    CHUNK_ID,
    EXPIRY_CHUNK,
    IS_CHUNKED,
    IS_PRIMARY_ROW,
    Scan,
    SeriesLayout,
    get_partition_columns,
)

STATISTICS = ("min", "max", "mean", "std")

_WINDOWS_PER_BLOCK = 32

# SQL templates for the partial aggregates that the kernel uses to summarise a range of values.
_PARTIAL_AGGREGATES = {
    "n": "double(count({0}))",
    "mean": "avg({0})",
    "squares": "var_pop({0}) * count({0})",
    "lo": "min({0})",
    "hi": "max({0})",
}


def rolling_range_stats(
    df: DataFrame,
    layout: SeriesLayout,
    position: str,
    width: int,
    *,
    keep: Sequence[str],
    described: Sequence[str] = (),
    summed: Sequence[str] = (),
    scans: Mapping[str, Scan] | None = None,
) -> DataFrame:
    """Compute rolling statistics for each row over the range (position - width, position] of its series.

    `position` names an integer column that is unique within a series. The result has the series keys, the position
    and the `keep` columns, plus x_min, x_max, x_mean and x_std (population) over the finite values of each
    `described` column x, x_sum for each `summed` integer column, and the integer `scans`, which are computed here
    to avoid another shuffle. Input already partitioned by `layout` is not shuffled again.
    """
    scans, by = scans or {}, layout.by
    input_df, kernel, schema = _prepare_window_kernel(
        df, by, position, width, keep, described, summed, scans
    )
    if get_partition_columns(df) and layout.reach != width:
        raise ValueError(
            f"The rows were dealt for windows of width {layout.reach}, not {width}"
        )
    partitioned_df = (
        input_df
        if get_partition_columns(df)
        else layout.deal(input_df, quoted(position), width)
    )
    chunks = partitioned_df.selectExpr(
        f"* EXCEPT ({CHUNK}, {EXPIRY_CHUNK})", f"{IS_PRIMARY_ROW} AS _own"
    ).groupBy(*by, CHUNK_ID)
    if not layout.has_cuts:
        return chunks.applyInArrow(lambda series: kernel.windows(series, None), schema)

    agg_exprs = {
        f"{name}_{suffix}": template.format(finite(quoted(name)))
        for name in described
        for suffix, template in _PARTIAL_AGGREGATES.items()
    }
    agg_exprs |= {name: f"sum({quoted(name)})" for name in summed}
    agg_exprs |= {name: f"{scan.function}({name})" for name, scan in scans.items()}
    primary_df = partitioned_df.where(f"{IS_PRIMARY_ROW} AND {IS_CHUNKED}")
    summaries_df = aggregate(
        primary_df, [*by, *get_partition_columns(partitioned_df)], agg_exprs
    ).drop(CHUNK_ID)
    context_df = summaries_df.groupBy(by).applyInArrow(
        lambda series: kernel.surroundings(series),
        summaries_df.drop(EXPIRY_CHUNK).schema.toNullable(),
    )
    cogrouped = chunks.cogroup(
        context_df.selectExpr("*", f"xxhash64({CHUNK}) AS {CHUNK_ID}").groupBy(
            *by, CHUNK_ID
        )
    )
    return cogrouped.applyInArrow(
        lambda chunk, context: kernel.windows(chunk, context), schema
    )


def rolling_row_stats(
    df: DataFrame,
    by: Sequence[str],
    row_number: str,
    width: int,
    *,
    keep: Sequence[str],
    described: Sequence[str] = (),
    summed: Sequence[str] = (),
) -> DataFrame:
    """Compute `rolling_range_stats` over the last `width` rows of each series, with rows numbered 0, 1, 2, ...

    Row-based windows are bounded in size, so fixed blocks that overlap by one window need no summaries. If the
    input is already partitioned by a layout, only the series split into chunks are reshuffled into blocks.
    """
    input_df, kernel, schema = _prepare_window_kernel(
        df, by, row_number, width, keep, described, summed, {}
    )

    def apply_kernel(chunked_df: DataFrame, chunk_col: str) -> DataFrame:
        return chunked_df.groupBy(*by, chunk_col).applyInArrow(
            lambda chunk: kernel.windows(chunk, None), schema
        )

    if not get_partition_columns(df):
        return apply_kernel(
            _assign_overlapping_blocks(input_df, row_number, width), CHUNK
        )
    unchunked_df = input_df.where(f"NOT {IS_CHUNKED}").selectExpr(
        f"* EXCEPT ({CHUNK}, {EXPIRY_CHUNK})", "true AS _own"
    )
    blocks_df = _assign_overlapping_blocks(
        input_df.where(IS_CHUNKED).drop(*get_partition_columns(df)), row_number, width
    )
    return apply_kernel(unchunked_df, CHUNK_ID).unionByName(
        apply_kernel(blocks_df, CHUNK)
    )


def _assign_overlapping_blocks(df: DataFrame, row_number: str, width: int) -> DataFrame:
    """Add each row's block number as CHUNK, replicating rows that also fall in a window of the next block."""
    block_size = _WINDOWS_PER_BLOCK * width
    overlaps_next = f"{quoted(row_number)} % {block_size} > {block_size - width}"
    replicated_df = df.selectExpr(
        "*", f"explode(if({overlaps_next}, array(true, false), array(true))) AS _own"
    )
    return replicated_df.selectExpr(
        "*", f"{quoted(row_number)} DIV {block_size} + int(NOT _own) AS {CHUNK}"
    )


def _prepare_window_kernel(
    df: DataFrame,
    by: Sequence[str],
    position: str,
    width: int,
    keep: Sequence[str],
    described: Sequence[str],
    summed: Sequence[str],
    scans: Mapping[str, Scan],
) -> tuple[DataFrame, WindowKernel, StructType]:
    """Return the kernel's input DataFrame, the kernel and its output schema."""
    passthrough_cols = [*by, position, *keep]
    input_df = df.selectExpr(
        *map(quoted, passthrough_cols),
        *[f"double({name}) AS {name}" for name in map(quoted, described)],
        *[f"bigint({name}) AS {name}" for name in map(quoted, summed)],
        *[f"bigint({scan.value}) AS {name}" for name, scan in scans.items()],
        *get_partition_columns(df),
    )
    schema = StructType(
        input_df.schema.fields[: len(passthrough_cols)]
        + [
            StructField(f"{name}_{statistic}", DoubleType())
            for name in described
            for statistic in STATISTICS
        ]
        + [
            StructField(name, LongType())
            for name in [*(f"{name}_sum" for name in summed), *scans]
        ]
    )
    frames = {name: (scan.function, scan.frame) for name, scan in scans.items()}
    return (
        input_df,
        WindowKernel(by, position, passthrough_cols, width, described, summed, frames),
        schema.toNullable(),
    )
