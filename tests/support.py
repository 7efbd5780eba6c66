"""Helpers for building test data and comparing results against DuckDB."""

from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NAN, INF = float("nan"), float("inf")
START = datetime(2024, 3, 1)

# AQE settings that treat a few kilobytes of data for one key as a skewed partition.
TINY_SKEW_LIMITS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def timestamp_at(hours):
    return START + timedelta(hours=hours)


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def column(df, name, order_by):
    """Collect one DataFrame column as a list, sorted by `order_by`."""
    return [row[name] for row in df.orderBy(order_by).collect()]


def collect_by_key(df, key):
    return {row[key]: row for row in df.collect()}


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert equal columns, types and rows, ignoring row order. Floats may differ by `tolerance`; nulls must match."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    actual, expected = (
        table.sort_by([(field.name, "ascending") for field in fields])
        for table in (actual, expected)
    )
    for field in fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                rtol=tolerance,
                atol=tolerance,
                err_msg=field.name,
            )
            assert pc.is_null(actual_col).equals(pc.is_null(expected_col)), field.name
        elif not actual_col.equals(expected_col):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][field.name] != pair[1][field.name]
            )
            raise AssertionError(
                f"{field.name} differs: {actual_row} is not {expected_row}"
            )
