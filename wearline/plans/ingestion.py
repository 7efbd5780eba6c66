"""Jobs that ingest CSV files from a landing folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wearline.errors import DataQualityError, MissingInputError
from wearline.operators.columns import aggregate
from wearline.operators.timeline import History
from wearline.plans.timeline import publish_timeline
from wearline.schema import CSV_KINDS, TABLE_SCHEMAS, TIME_COL
from wearline.session import cached, run_concurrently
from wearline.sources.deliveries import (
    FILES_PER_LOAD,
    LINEAGE_COLS,
    DUPLICATE_ID_STATUS,
    Deliveries,
    deduplicate_machines,
    read_new_deliveries,
    read_deliveries,
    get_valid_records,
    get_rejected_records,
)
from wearline.sources.incremental import AppendTable
from wearline.sources.storage import resolve_output_folder

__all__ = ["ingest_csv_files", "csv_to_timeline", "parse_telemetry_csv"]


def ingest_csv_files(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
    files_per_load: int = FILES_PER_LOAD,
) -> DataFrame:
    """Load new CSV files from a landing folder into the five typed tables and return one receipt per file ID.

    Rejected files and records are quarantined with a reason. With `strict`, a file with missing required columns
    raises `MissingInputError` instead. A backlog is processed in batches of about `files_per_load` standalone files.
    Each batch's receipts are written last and act as the checkpoint, so a restart repeats only the interrupted batch.
    Standalone files with a receipt are never reread, and files with a duplicate ID are rejected.
    """
    output_path = resolve_output_folder(spark, output_dir)
    receipts = AppendTable(spark, f"{output_path}/receipts")
    committed_batch_ids = receipts.batches()
    new_batches = read_new_deliveries(
        spark,
        landing_dir,
        receipts.read() if committed_batch_ids else None,
        files_per_load,
    )
    for batch_id, deliveries in enumerate(
        new_batches, start=max(committed_batch_ids, default=-1) + 1
    ):
        if strict and (
            invalid_file := deliveries.files.where("status = 'missing_columns'")
            .orderBy("file_id")
            .first()
        ):
            raise MissingInputError(
                f"File {invalid_file.file_id} of table '{invalid_file.kind}' lacks required columns: {invalid_file.missing}"
            )
        _write_batch(deliveries, output_path, receipts, batch_id)
    return receipts.read().where(f"status != '{DUPLICATE_ID_STATUS}'").drop("path")


def read_ingested(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """Read the five tables from the batches committed by `ingest_csv_files`, deduplicating machines."""
    batch_ids = AppendTable(spark, f"{output_dir}/receipts").batches()
    readers = [
        partial(AppendTable(spark, f"{output_dir}/{table}").read_batches, batch_ids)
        for table in CSV_KINDS
    ]
    tables = {
        table: df.drop("batch")
        for table, df in zip(CSV_KINDS, run_concurrently(spark, *readers))
    }
    return {**tables, "machines": deduplicate_machines(tables["machines"])}


def csv_to_timeline(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Ingest CSV files from a landing folder and write the validated timeline for all data loaded so far."""
    output_path = resolve_output_folder(spark, output_dir)
    ingest_csv_files(spark, landing_dir, output_path, strict=strict)
    tables = read_ingested(spark, output_path)
    machines = tables.pop("machines")
    return publish_timeline(History(**tables), machines, output_path, strict)


def parse_telemetry_csv(
    spark: SparkSession, landing_dir: str, *, strict: bool = False
) -> DataFrame:
    """Parse telemetry CSV files into typed records with lineage columns, setting unparseable values to null.

    With `strict`, a missing or unparseable timestamp raises `DataQualityError`.
    """
    records = read_deliveries(spark, landing_dir).records.where(
        f"kind = '{CSV_KINDS['telemetry']}'"
    )
    if strict and (
        invalid_record := records.where(f"{TIME_COL} IS NULL")
        .orderBy(LINEAGE_COLS)
        .first()
    ):
        raise DataQualityError(
            f"Record {invalid_record.record_no} of file {invalid_record.file_id} has no readable time"
        )
    return records.selectExpr(
        "file_id", "int(record_no) AS record_no", *TABLE_SCHEMAS["telemetry"]
    )


def _write_batch(
    deliveries: Deliveries, output_path: str, receipts: AppendTable, load: int
) -> None:
    spark = receipts.spark
    with cached(deliveries.records) as records, cached(deliveries.files) as files:
        tables = {table: get_valid_records(records, table) for table in CSV_KINDS}
        tables["quarantine/files"] = files.where("status != 'loaded'")
        tables["quarantine/records"] = get_rejected_records(records)
        writers = [
            partial(AppendTable(spark, f"{output_path}/{name}").append, df, load)
            for name, df in tables.items()
        ]
        run_concurrently(spark, *writers)
        count_aggs = {
            "rows_loaded": "count_if(reason IS NULL)",
            "rows_rejected": "count(reason)",
        }
        counts_df = aggregate(
            records, ["file_id"], {"status": "'loaded'", **count_aggs}
        )
        receipts_df = files.join(counts_df, ["file_id", "status"], "left").fillna(
            0, list(count_aggs)
        )
        receipts.append(receipts_df.select(*files.columns, *count_aggs), load)
