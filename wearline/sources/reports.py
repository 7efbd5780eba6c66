"""Small CSV and JSON reports, whose size scales with the number of features rather than the number of rows."""

import json
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wearline.session import run_concurrently
from wearline.sources.storage import reserve_output_path, read_text, write_text


def write_csv(df: DataFrame, path: str) -> None:
    """Write a report to a folder as a single CSV file with a header, preserving row order."""
    csv_options = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.coalesce(1).write.csv(
        reserve_output_path(df.sparkSession, path),
        mode="overwrite",
        header=True,
        **csv_options,
    )


def write_reports(
    spark: SparkSession, reports: Mapping[str, Callable[[], DataFrame]], folder: str
) -> None:
    """Compute the reports concurrently and write each as ``<name>.csv``."""

    def write_report(name: str) -> None:
        write_csv(reports[name](), f"{folder}/{name}.csv")

    run_concurrently(spark, *[partial(write_report, name) for name in reports])


def write_json(spark: SparkSession, document: Any, path: str) -> None:
    """Write a single JSON document."""
    write_text(
        spark,
        json.dumps(document, indent=2, allow_nan=False) + "\n",
        reserve_output_path(spark, path),
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a single JSON document, or return None if the file does not exist."""
    text = read_text(spark, path)
    return None if text is None else json.loads(text)
