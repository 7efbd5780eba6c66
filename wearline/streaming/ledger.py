"""Track processed IDs in files instead of the state store to deduplicate a stream across batches."""

from pyspark.sql import DataFrame, SparkSession

from wearline.functions.sql import quoted
from wearline.sources.storage import (
    reserve_output_path,
    escape_glob,
    find,
    read_text,
    write_parquet,
    write_text,
)


class SeenIdStore:
    """IDs seen in earlier batches, partitioned by the date of `time`, which must be the same on every redelivery.

    A watermark would bound streaming state only by dropping late rows. This store allows arbitrarily late rows:
    lookups read only recent batches and the matching day partitions, so per-batch cost does not grow with history.

    Each batch writes its IDs to a directory under ``recent``. Every `batches_per_compaction` batches, these are
    compacted into ``days`` and are not read again. Only committed batches are compacted, and duplicate IDs in the
    store are harmless, so any interrupted step is safe to retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        time: str,
        batches_per_compaction: int,
    ):
        self._spark = spark
        self._path = reserve_output_path(spark, path)
        self._key = key
        self._day = f"coalesce(unix_date(date({quoted(time)})), 0) AS day"
        self._batches_per_filing = batches_per_compaction

    def unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return rows whose ID was not seen in an earlier batch. Batch IDs must be consecutive, starting at 0."""
        ids_df = df.select(quoted(self._key))
        first_recent_id = self._file_before(batch_id)
        paths = self._recent_folders(first_recent_id, batch_id)
        if first_recent_id and (days := df.selectExpr(self._day).distinct().collect()):
            day_pattern = ",".join(str(day) for (day,) in days)
            paths += map(
                escape_glob,
                find(
                    self._spark, f"{escape_glob(self._path)}/days/day={{{day_pattern}}}"
                ),
            )
        if not paths:
            return df
        seen_ids_df = df.sparkSession.read.schema(ids_df.schema).parquet(
            *paths, recursiveFileLookup=True
        )
        # Semi join first so Spark can broadcast a small batch, which an anti join alone would not allow.
        duplicate_ids_df = seen_ids_df.join(ids_df.distinct(), self._key, "left_semi")
        return df.join(duplicate_ids_df, self._key, "left_anti")

    def record(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's IDs, overwriting any previous attempt at the same batch."""
        write_parquet(
            df.selectExpr(quoted(self._key), self._day),
            f"{self._path}/recent/{batch_id}",
        )

    def _file_before(self, batch_id: int) -> int:
        """Compact earlier batches into day partitions when due, and return the first uncompacted batch ID."""
        marker = read_text(self._spark, f"{self._path}/_first_recent") or ""
        first_recent_id = int(marker) if marker.endswith("\n") else 0
        if batch_id - first_recent_id < self._batches_per_filing:
            return first_recent_id
        recent_df = self._spark.read.parquet(
            *self._recent_folders(first_recent_id, batch_id)
        )
        recent_df.hint("rebalance", "day").write.parquet(
            f"{self._path}/days", mode="append", partitionBy="day"
        )
        write_text(self._spark, f"{batch_id}\n", f"{self._path}/_first_recent")
        return batch_id

    def _recent_folders(self, start: int, stop: int) -> list[str]:
        return [
            f"{escape_glob(self._path)}/recent/{batch_id}"
            for batch_id in range(start, stop)
        ]
