"""Shared source, trigger, checkpoint and state store setup for streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wearline.schema import table_ddl
from wearline.session import overridden, filter_unset_settings
from wearline.sources.incremental import BATCHES_PER_SNAPSHOT, AppendTable, UpsertTable
from wearline.sources.storage import reserve_output_path

# Stateful queries keep state for every key seen. RocksDB stores it on disk and checkpoints only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Input, trigger and state options for a streaming job."""

    files_per_batch: int = 1_000
    # Trigger interval, such as '30 seconds'. If unset, the job processes the available files and stops.
    interval: str | None = None
    # Defaults to the session's shuffle partitions. Fixed on first start for the lifetime of the checkpoint.
    state_partitions: int | None = None
    batches_per_snapshot: int = BATCHES_PER_SNAPSHOT


@dataclass(frozen=True)
class StreamingJob:
    """A job's running queries and its output table."""

    queries: Sequence[StreamingQuery]
    table: AppendTable

    def wait(self) -> DataFrame:
        """Block until all queries terminate and return the output table. If one fails, the others are stopped."""
        try:
            active_queries = self.queries
            while active_queries := [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]:
                continue
        finally:
            self.stop()
        return self.table.read()

    def stop(self) -> None:
        """Stop all queries. An interrupted batch is replayed on restart."""
        for query in self.queries:
            query.stop()


def read_landing_stream(
    spark: SparkSession, landing_dir: str, table: str, options: StreamOptions
) -> DataFrame:
    """Read a table's landing directory as a stream, using its declared schema."""
    reader = spark.readStream.schema(table_ddl(table))
    return reader.option("maxFilesPerTrigger", options.files_per_batch).parquet(
        f"{landing_dir}/{table}"
    )


def start_foreach_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output_dir: str,
    name: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that passes each batch's new or updated rows to `handler`. A restart may replay the last batch."""
    writer = df.writeStream.outputMode("update").foreachBatch(handler)
    return _start_query(
        df.sparkSession, writer, f"{output_dir}/checkpoints/{name}", options
    )


def start_upsert_stream(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    name: str,
    options: StreamOptions,
) -> tuple[StreamingQuery, UpsertTable]:
    """Start a query that upserts each batch's updated rows from a streaming aggregation."""
    table = UpsertTable(
        aggregated_df.sparkSession,
        f"{output_dir}/{name}",
        keys,
        options.batches_per_snapshot,
    )
    return (
        start_foreach_batch(aggregated_df, table.upsert, output_dir, name, options),
        table,
    )


def start_append_stream(
    df: DataFrame, output_dir: str, name: str, options: StreamOptions
) -> StreamingQuery:
    """Start a query that appends a stream to a Parquet table with exactly-once semantics."""
    writer = df.writeStream.format("parquet").option(
        "path", reserve_output_path(df.sparkSession, f"{output_dir}/{name}")
    )
    return _start_query(
        df.sparkSession, writer, f"{output_dir}/checkpoints/{name}", options
    )


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query. It copies the session config at startup, so the overrides are applied only while it starts."""
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    partition_settings = (
        {"spark.sql.shuffle.partitions": str(options.state_partitions)}
        if options.state_partitions
        else {}
    )
    with overridden(
        spark, filter_unset_settings(spark, _STATE_SETTINGS) | partition_settings
    ):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
