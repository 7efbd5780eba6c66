"""Incremental Parquet tables written in numbered batches, so that writes are idempotent and safe to interrupt.

Each batch has its own folder and becomes visible once Spark writes its ``_SUCCESS`` marker. Rewriting a batch
overwrites only that folder. A snapshot supersedes all batches up to its number, and later batches go to a new
``since=<snapshot>`` folder. Superseded batches are never listed or read again, and can be archived.

A table partitioned by day is compacted per partition: a snapshot contains only the days that changed, and the
manifest ``_earlier_days/<snapshot>.json`` maps each remaining day to the snapshot that contains it. Reading a day
therefore opens one partition of one snapshot and a bounded number of batches, and the cost of a snapshot depends
on the partitions it rewrites rather than on the age of the table.
"""

import json
import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wearline.errors import MissingInputError
from wearline.functions.sql import quoted
from wearline.operators.columns import aggregate, with_columns
from wearline.session import preferred
from wearline.sources.storage import (
    reserve_output_path,
    exists,
    find,
    limit_listing_parallelism,
    read_text,
    get_size_bytes,
    write_parquet,
    write_text,
)

DAY_COL = "day"

# A partitioned table is compacted after this many batches. An unpartitioned table needs a full rewrite, so it must
# also have grown by this ratio, which keeps compaction cost proportional to the data written.
BATCHES_PER_SNAPSHOT = 50
_SNAPSHOT_GROWTH_RATIO = 0.25

# Every file has a fixed overhead, so use several tasks even for a small write that spans many partitions.
_PARTITIONED_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}

# Above this row count, shuffling full rows costs more than the small files it would avoid.
_MANY_ROWS = 500_000


class AppendTable:
    """An append-only table made up of batches, optionally partitioned by the date of the `dated_by` column."""

    # Whether to write files with the `dense` option of `write_parquet`.
    dense = False
    # Whether a new table is partitioned by week, in which case DAY_COL holds the Monday of each row's week.
    weekly = False

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
        *,
        dated_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.batches_per_snapshot = batches_per_snapshot
        self.dated_by = dated_by

    def append(self, df: DataFrame, batch: int, expected_rows: int = 0) -> None:
        """Write `df` as the given batch. Partitioned data is rebalanced by day unless `expected_rows` is large."""
        reserve_output_path(self.spark, self.path)
        self._write(df, self._batch_folders([batch])[0], expected_rows)

    def compact(self, batch: int, retained_days: Collection[str] | None = None) -> None:
        """Compact batches up to `batch` into a snapshot if one is due, keeping only `retained_days` if given."""
        if not self.is_snapshot_due(batch):
            return
        changed_days = None
        if self.dated_by:
            snapshot, deltas = self._parts(before=batch + 1)
            snapshot_by_day = self._holders(snapshot) | dict.fromkeys(
                self.days(deltas), batch
            )
            active_days = (
                snapshot_by_day.keys()
                if retained_days is None
                else snapshot_by_day.keys() & retained_days
            )
            manifest = {
                day: snapshot_by_day[day]
                for day in sorted(active_days)
                if snapshot_by_day[day] != batch
            }
            write_text(
                self.spark,
                json.dumps(manifest),
                f"{self.path}/_earlier_days/{batch}.json",
            )
            changed_days = active_days - manifest.keys()
        df = self._stored(before=batch + 1, days=changed_days)
        write_text(self.spark, f"{batch}\n", f"{self.path}/_latest_snapshot")
        self._write(df, f"{self.path}/snapshot={batch}")

    def is_snapshot_due(self, batch: int) -> bool:
        """Return whether the table has enough batches and, if unpartitioned, enough growth to justify compaction."""
        if self.dated_by:
            return len(self._parts(before=batch + 1)[1]) >= self.batches_per_snapshot
        if (batch + 1) % self.batches_per_snapshot:
            return False
        snapshot, deltas = self._parts(before=batch + 1)
        if not deltas:
            return False
        added_bytes = get_size_bytes(self.spark, self._since(snapshot))
        if snapshot is None:
            return added_bytes > (1 + _SNAPSHOT_GROWTH_RATIO) * get_size_bytes(
                self.spark, self._batch_folders(deltas)[0]
            )
        return added_bytes > _SNAPSHOT_GROWTH_RATIO * get_size_bytes(
            self.spark, f"{self.path}/snapshot={snapshot}"
        )

    def batches(self, before: int | None = None) -> list[int]:
        """Return the numbers of the latest snapshot and the committed batches after it, in ascending order."""
        snapshot, deltas = self._parts(before)
        return deltas if snapshot is None else [snapshot, *deltas]

    def days(self, batches: Sequence[int]) -> list[str]:
        """Return the sorted days that have data in the given batches, based on their partition folders."""
        return sorted(
            {
                day
                for folder in self._batch_folders(batches)
                for day in self._days_in(folder)
            }
        )

    def read_batches(
        self, batches: Sequence[int], days: Collection[str] | None = None
    ) -> DataFrame:
        """Read the given batches since the latest snapshot, with a ``batch`` column and, if partitioned, DAY_COL."""
        if not batches:
            raise MissingInputError(f"Nothing has been written to {self.path} yet")
        folders = self._batch_folders(batches)
        paths = (
            [_build_partition_glob(folder, days) for folder in folders]
            if self.dated_by and days is not None
            else folders
        )
        return self._scan(folders[0].rpartition("/")[0], paths, "batch")

    def read(
        self, before: int | None = None, days: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current table, or its state before a batch. With `days`, only those partitions' files are listed."""
        return self._stored(before, days)

    def _stored(
        self, before: int | None, days: Collection[str] | None = None
    ) -> DataFrame:
        derived_cols = [] if self.dated_by in (None, DAY_COL) else [DAY_COL]
        snapshot, deltas = self._parts(before)
        if snapshot is None:
            base_df = self.read_batches(deltas[:1], days).drop("batch", *derived_cols)
            deltas = deltas[1:]
        else:
            base_df = self._scan(
                self.path, self._snapshot_paths(snapshot, days), "snapshot"
            ).drop("snapshot", *derived_cols)
        return (
            self._combine(
                base_df, self.read_batches(deltas, days).drop(*derived_cols), deltas
            )
            if deltas
            else base_df
        )

    def _snapshot_paths(self, snapshot: int, days: Collection[str] | None) -> list[str]:
        """Return the paths of a snapshot's data, optionally pruned to the given days."""
        if not self.dated_by:
            return [f"{self.path}/snapshot={snapshot}"]
        snapshot_by_day = self._holders(snapshot)
        days_by_snapshot = {snapshot: []}
        for day in (
            snapshot_by_day.keys() if days is None else snapshot_by_day.keys() & days
        ):
            days_by_snapshot.setdefault(snapshot_by_day[day], []).append(day)
        return [
            _build_partition_glob(f"{self.path}/snapshot={number}", snapshot_days)
            for number, snapshot_days in days_by_snapshot.items()
        ]

    def _holders(self, snapshot: int | None) -> dict[str, int]:
        """Map each day with data as of `snapshot` to the snapshot that stores its partition."""
        if snapshot is None:
            return {}
        manifest = json.loads(
            read_text(self.spark, f"{self.path}/_earlier_days/{snapshot}.json") or "{}"
        )
        return manifest | dict.fromkeys(
            self._days_in(f"{self.path}/snapshot={snapshot}"), snapshot
        )

    def _days_in(self, folder: str) -> list[str]:
        return [
            path.rpartition("=")[2]
            for path in find(self.spark, f"{folder}/{DAY_COL}=*")
        ]

    def _scan(
        self, base_path: str, paths: Sequence[str], version_col: str
    ) -> DataFrame:
        """Read paths in committed ``<base_path>/<version_col>=<number>`` folders, adding the number as a column."""
        reader = self.spark.read.schema(self._schema().add(version_col, "long")).option(
            "basePath", base_path
        )
        with limit_listing_parallelism(self.spark):
            return reader.parquet(*paths)

    def _combine(
        self, base_df: DataFrame, changes_df: DataFrame, batches: Sequence[int]
    ) -> DataFrame:
        return base_df.unionByName(changes_df.drop("batch"))

    def _write(self, df: DataFrame, folder: str, expected_rows: int = 0) -> None:
        is_new = not read_text(self.spark, f"{self.path}/_schema.json")
        if is_new and self.weekly:
            write_text(self.spark, "", f"{self.path}/_weekly")
        if self.dated_by:
            day_expr = f"date({quoted(self.dated_by)})"
            is_weekly = exists(self.spark, f"{self.path}/_weekly")
            df = with_columns(
                df, {DAY_COL: f"trunc({day_expr}, 'week')" if is_weekly else day_expr}
            )
        # Persist the schema, because an empty batch has no file to infer it from.
        if is_new:
            write_text(self.spark, df.schema.json(), f"{self.path}/_schema.json")
        if should_rebalance := self.dated_by and expected_rows <= _MANY_ROWS:
            df = df.hint("rebalance", DAY_COL)
        with preferred(
            df.sparkSession, _PARTITIONED_WRITE_SETTINGS if should_rebalance else {}
        ):
            write_parquet(df, folder, [DAY_COL] if self.dated_by else [], self.dense)

    def _schema(self) -> StructType:
        return StructType.fromJson(
            json.loads(read_text(self.spark, f"{self.path}/_schema.json"))
        )

    def _parts(self, before: int | None) -> tuple[int | None, list[int]]:
        """Return the latest snapshot, if any, and the delta batches committed after it."""
        snapshot = self._latest_snapshot(before)
        return snapshot, self._complete(f"{self._since(snapshot)}/batch", before)

    def _latest_snapshot(self, before: int | None) -> int | None:
        """Return the number of the latest committed snapshot, if any.

        The pointer file is updated before the snapshot is written. Other snapshots are listed only if it refers to
        one that is incomplete or not earlier than `before`.
        """
        pointer = read_text(self.spark, f"{self.path}/_latest_snapshot")
        if pointer is None:
            return None
        is_usable = pointer.endswith("\n") and (before is None or int(pointer) < before)
        if is_usable and exists(
            self.spark, f"{self.path}/snapshot={int(pointer)}/_SUCCESS"
        ):
            return int(pointer)
        return max(self._complete(f"{self.path}/snapshot", before), default=None)

    def _since(self, snapshot: int | None) -> str:
        return self.path if snapshot is None else f"{self.path}/since={snapshot}"

    def _batch_folders(self, batches: Sequence[int]) -> list[str]:
        folder = self._since(self._latest_snapshot(before=min(batches, default=None)))
        return [f"{folder}/batch={batch}" for batch in batches]

    def _complete(self, prefix: str, before: int | None) -> list[int]:
        markers = find(self.spark, f"{prefix}=*/_SUCCESS")
        numbers = sorted(
            int(re.search(r"=(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )
        return [number for number in numbers if before is None or number < before]


class UpsertTable(AppendTable):
    """A table with one row per key. Newer rows replace older ones, or are aggregated with them using `merge`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
        *,
        dated_by: str | None = None,
        merge: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, path, batches_per_snapshot, dated_by=dated_by)
        self.keys = list(keys)
        self.merge = merge

    def upsert(self, df: DataFrame, batch: int, expected_rows: int = 0) -> None:
        """Upsert the rows of `df`, which must be unique by key. Only these are written, unless a snapshot is due."""
        self.append(df, batch, expected_rows)
        self.compact(batch)

    def _combine(
        self, base_df: DataFrame, changes_df: DataFrame, batches: Sequence[int]
    ) -> DataFrame:
        unchanged_df = base_df.join(
            changes_df.select(self.keys), self.keys, "left_anti"
        )
        if self.merge:
            matched_df = base_df.join(
                changes_df.select(self.keys), self.keys, "left_semi"
            )
            changes_df = aggregate(
                matched_df.unionByName(changes_df.drop("batch")), self.keys, self.merge
            )
        elif len(batches) > 1:
            recency_rank = f"row_number() OVER (PARTITION BY {', '.join(map(quoted, self.keys))} ORDER BY batch DESC)"
            changes_df = changes_df.selectExpr("*", f"{recency_rank} AS _age").where(
                "_age = 1"
            )
        return changes_df.drop("batch", "_age").unionByName(unchanged_df)


def _build_partition_glob(folder: str, days: Collection[str]) -> str:
    """Build a glob for the given day partitions.

    Spark fails on a glob with no matches, so this one also matches the ``_SUCCESS`` marker, which the reader skips.
    """
    names = ",".join(["_SUCCESS", *(f"{DAY_COL}={day}" for day in sorted(days))])
    return f"{folder}/{{{names}}}"


def format_sql_date_list(days: Collection[str]) -> str:
    """Format days as a list of SQL date literals, falling back to a null date because the list cannot be empty."""
    return ", ".join(f"DATE '{day}'" for day in days) or "date(NULL)"
