"""DataFrame utilities shared by the corpus operators: join keys, result joins and scratch tables."""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.session import overridden, filter_unset_settings
from wearline.sources.storage import materialise, staged

Stage = Callable[[DataFrame], DataFrame]

# Temporary column names. The random suffix prevents collisions with the caller's columns.
KEY, FACTS = (f"{name}_{uuid.uuid4().hex}" for name in ("key", "facts"))

# Spark settings applied while writing a table, unless the user has already set them.
_WRITE_SETTINGS = {
    # Shuffle files are not read again after the write, so delete them without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def document_key() -> Column:
    """Return a deterministic join key that distinguishes documents even when ids are null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_hash")
    )


def join_facts(rows: DataFrame, facts: DataFrame, key: Column) -> DataFrame:
    """Left join `facts` on its unique ``key``, adding its other columns as a FACTS struct (null if unmatched)."""
    # Computing the key as a separate column lets Spark prune the text before the shuffle if it is not selected.
    packed_facts = facts.select(
        F.col("key").alias(KEY), F.struct(*facts.drop("key").columns).alias(FACTS)
    )
    return rows.withColumn(KEY, key).join(packed_facts, KEY, "left").drop(KEY)


def broadcast_within(rows: DataFrame, count: int, limit: int) -> DataFrame:
    """Add a broadcast hint if the measured `count` is at most `limit`; otherwise return `rows` unchanged."""
    return F.broadcast(rows) if count <= limit else rows


def create_lookup_table(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame of constants that executors can read without a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>"))
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared folder and read them back. The table is kept until the application ends."""
    with _override_write_settings(rows.sparkSession):
        return materialise(rows)


@contextmanager
def scratch_tables() -> Iterator[Stage]:
    """Yield a function that writes a DataFrame to the shared folder and reads it back. Tables are removed on exit.

    A staged table survives executor loss, truncates the lineage and gives Spark accurate size statistics.
    """
    with ExitStack() as stack:

        def stage(rows: DataFrame) -> DataFrame:
            with _override_write_settings(rows.sparkSession):
                return stack.enter_context(staged(rows))

        yield stage


def _override_write_settings(spark: SparkSession) -> AbstractContextManager[None]:
    return overridden(spark, filter_unset_settings(spark, _WRITE_SETTINGS))
