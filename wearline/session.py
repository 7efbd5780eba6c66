"""SparkSession creation and configuration, with helpers for concurrent actions and caching."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Static settings that can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Training jobs run the same generated code over many passes, so keep the compiled classes cached.
    "spark.sql.codegen.cache.maxEntries": "5000",
}

# Performance settings. They do not affect results, and no job leaves them set in a caller's session.
TUNING_SETTINGS = {
    # The JVM does not JIT-compile methods above this size, and model scoring expressions generate large ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Let stages with identical generated code share one compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
    # A reading compresses to about ten bytes, so even a small file is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "2m",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce cached partitions by size, to avoid writing many small files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# For numeric-only workloads: limit Arrow batches by row count alone, since checking the byte size after every row
# halves throughput. Long strings still need the byte limit.
NARROW_ROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}

# Number of active `preferred` contexts using each (session, setting) pair.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_setting_ref_counts_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("wearline").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply any TUNING_SETTINGS that are not already set, and return the session."""
    for name, value in filter_unset_settings(spark, TUNING_SETTINGS).items():
        spark.conf.set(name, value)
    return spark


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the subset of `settings` that is not explicitly set on the session."""
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings and restore them on exit. No other thread may use these settings in the meantime."""
    previous_values = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def preferred(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply settings that are not already set, and unset each when the last context using it, in any thread, exits."""
    with _setting_ref_counts_lock:
        unset_settings = filter_unset_settings(spark, settings)
        acquired_keys = [
            (spark, name)
            for name in settings
            if name in unset_settings or (spark, name) in _setting_ref_counts
        ]
        _setting_ref_counts.update(acquired_keys)
        for name, value in unset_settings.items():
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _setting_ref_counts_lock:
            _setting_ref_counts.subtract(acquired_keys)
            for key in acquired_keys:
                if not _setting_ref_counts[key]:
                    del _setting_ref_counts[key]
                    spark.conf.unset(key[1])


def numeric_scan_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply defaults that speed up scans over many numeric columns. Not suitable for long strings."""
    method_limit_key = "spark.sql.codegen.hugeMethodLimit"
    return preferred(
        spark,
        {**NARROW_ROW_SETTINGS, method_limit_key: TUNING_SETTINGS[method_limit_key]},
    )


def small_partition_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily default to input partitions small enough to fit in task memory during a shuffle.

    A reading takes about ten bytes on disk but a hundred in memory, and spilled data is written to disk twice.
    """
    return preferred(spark, {"spark.sql.files.maxPartitionBytes": "32m"})


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the session's partition count for a large shuffle."""
    settings = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    )
    partition_counts = [int(spark.conf.get(name, None) or 1) for name in settings]
    return max(spark.sparkContext.defaultParallelism, *partition_counts)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Spark recomputes cached partitions if an executor is lost."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
