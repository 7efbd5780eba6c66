"""Read input tables from a data directory and enforce their declared schemas."""

from collections.abc import Collection, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.errors import MissingInputError
from wearline.functions.text import parse_cell
from wearline.operators.columns import require_columns, with_columns
from wearline.operators.quality import parse_event_time
from wearline.operators.sampling import filter_labelled
from wearline.operators.timeline import History
from wearline.schema import (
    CSV_HEADERS,
    CSV_KINDS,
    EVENT_LOGS,
    FLEET_TABLES,
    LABEL_COL,
    SENSOR_FEATURES,
    TABLE_SCHEMAS,
    TIME_COL,
)
from wearline.session import run_concurrently
from wearline.sources.storage import exists, find


def read_table(
    spark: SparkSession, data_dir: str, table: str, optional: Collection[str] = ()
) -> DataFrame:
    """Read ``<table>.parquet``, falling back to ``*<kind>.csv`` files for fleet tables.

    All declared columns are required except those listed in `optional`.
    """
    parquet_path = f"{data_dir}/{table}.parquet"
    if exists(spark, parquet_path):
        return enforce_schema(spark.read.parquet(parquet_path), table, optional)
    if table in CSV_KINDS and (
        csv_paths := find(spark, f"{data_dir}/*{CSV_KINDS[table]}.csv")
    ):
        return read_csv_table(spark, csv_paths, table, optional)
    raise MissingInputError(f"Table '{table}' is not in {data_dir}")


def read_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[str],
    optional: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Read several tables concurrently and return them keyed by table name."""
    readers = {
        table: partial(read_table, spark, data_dir, table, optional) for table in tables
    }
    return dict(zip(readers, run_concurrently(spark, *readers.values())))


def read_history(
    spark: SparkSession, data_dir: str, optional: Collection[str] = ()
) -> History:
    """Read the telemetry and event log tables."""
    return History(**read_tables(spark, data_dir, ["telemetry", *EVENT_LOGS], optional))


def read_fleet(
    spark: SparkSession, data_dir: str, optional: Collection[str] = ()
) -> tuple[History, DataFrame]:
    """Read the fleet history and the machine metadata table."""
    tables = read_tables(spark, data_dir, FLEET_TABLES, optional)
    machines_df = tables.pop("machines")
    return History(**tables), machines_df


def read_records(
    spark: SparkSession, data_dir: str, required: Iterable[str] = SENSOR_FEATURES
) -> DataFrame:
    """Read the feature records submitted by external equipment."""
    records_df = read_table(spark, data_dir, "scoring_records")
    require_columns(records_df, required, "scoring_records")
    return records_df


def read_labelled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feature records that have a label."""
    return filter_labelled(
        read_records(spark, data_dir, [*SENSOR_FEATURES, LABEL_COL]), LABEL_COL
    )


def read_csv_table(
    spark: SparkSession,
    paths: str | list[str],
    table: str,
    optional: Collection[str] = (),
) -> DataFrame:
    """Read CSV files with the same header. Columns are matched by name, and unparseable values become null."""
    raw_df = spark.read.csv(paths, header=True, escape='"', enforceSchema=False)
    renamed_df = raw_df.withColumnsRenamed(
        {header: name for name, header in CSV_HEADERS.items()}
    )
    expected_types = _validate_columns(renamed_df, table, optional)
    parse_exprs = {
        name: parse_cell(f"trim({name})", dtype)
        for name, dtype in expected_types.items()
        if name != TIME_COL
    }
    typed_df = with_columns(renamed_df, parse_exprs)
    return (
        parse_event_time(typed_df, strict=False)
        if TIME_COL in expected_types
        else typed_df
    )


def enforce_schema(
    df: DataFrame, table: str, optional: Collection[str] = ()
) -> DataFrame:
    """Check that the required columns exist and cast mismatched columns to their declared types."""
    actual_types = dict(df.dtypes)
    expected_types = _validate_columns(df, table, optional)
    casts = {
        name: F.col(name).try_cast(dtype)
        for name, dtype in expected_types.items()
        if actual_types[name] != dtype
    }
    return df.withColumns(casts) if casts else df


def _validate_columns(
    df: DataFrame, table: str, optional: Collection[str]
) -> dict[str, str]:
    """Return the declared types of the schema columns present in `df`. Raise if a required column is missing."""
    expected_types = {
        name: dtype
        for name, dtype in TABLE_SCHEMAS[table].items()
        if name in df.columns or name not in optional
    }
    require_columns(df, expected_types, table)
    return expected_types
