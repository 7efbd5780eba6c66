"""Helpers for selecting, validating, cleaning and reshaping DataFrame columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DoubleType, FloatType, StructType

from wearline.errors import MissingInputError
from wearline.functions.numeric import finite
from wearline.functions.sql import Constant, array, literal, literal_array, quoted


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise `MissingInputError` if any required column is missing."""
    missing = sorted(set(required).difference(df.columns))
    if missing:
        raise MissingInputError(
            f"Table '{table_name}' lacks required columns: {', '.join(missing)}"
        )


def find_columns(
    df: DataFrame,
    *,
    among: Iterable[str] | None = None,
    prefix: str = "",
    containing: str = "",
    of_type: type[DataType] | tuple[type[DataType], ...] = DataType,
    exclude: Iterable[str] = (),
) -> list[str]:
    """Return the names of the columns that match all given filters, in schema order."""
    eligible = set(df.columns if among is None else among).difference(exclude)
    type_matches = [
        field.name for field in df.schema if isinstance(field.dataType, of_type)
    ]
    return [
        name
        for name in type_matches
        if name in eligible and name.startswith(prefix) and containing in name
    ]


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns like `DataFrame.withColumns`, using SQL expression strings."""
    existing_exprs = {name: quoted(name) for name in df.columns}
    new_exprs = {
        name: f"{expression} AS {quoted(name)}"
        for name, expression in expressions.items()
    }
    return df.selectExpr(*(existing_exprs | new_exprs).values())


def aggregate(
    df: DataFrame, group_cols: Sequence[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Run `groupBy(...).agg(...)` using SQL expression strings."""
    return df.groupBy(*group_cols).agg(
        *[F.expr(f"{expr} AS {quoted(name)}") for name, expr in agg_exprs.items()]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from local rows, such as fitted values or a report. Using Arrow avoids a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def materialize_report(report_df: DataFrame) -> DataFrame:
    """Collect a small report (a few rows per feature) and recreate it without lineage to its input."""
    return create_small_df(
        report_df.sparkSession, report_df.collect(), report_df.schema
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, Constant]) -> DataFrame:
    """Fill nulls with each column's default, adding any missing column with its default value."""
    existing_cols = set(df.columns)
    fill_exprs = {
        name: (
            f"coalesce({quoted(name)}, {literal(value)})"
            if name in existing_cols
            else literal(value)
        )
        for name, value in defaults.items()
    }
    return with_columns(df, fill_exprs)


def nullify_non_finite(
    df: DataFrame, columns: Iterable[str] | None = None
) -> DataFrame:
    """Replace NaN and infinite values with nulls, by default in every floating-point column."""
    float_cols = find_columns(df, among=columns, of_type=(DoubleType, FloatType))
    return with_columns(df, {name: finite(quoted(name)) for name in float_cols})


def melt(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot `columns` to long format: the `keep` expressions, the column index ``idx`` and its ``value``.

    NaN and infinite values become null. Grouping by ``idx`` keeps the query plan narrow for any number of columns.
    """
    values = array(finite(f"double({quoted(name)})") for name in columns)
    return df.selectExpr(
        *keep, f"posexplode(CAST({values} AS ARRAY<DOUBLE>)) AS (idx, value)"
    )


def column_name_at(columns: Sequence[str], idx: str = "idx") -> str:
    """Return a SQL expression that maps the ``idx`` produced by `melt` back to its column name."""
    return f"string({literal_array(columns)}[{idx}])"


def reindex_by_feature(agg_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``feature`` names to an aggregate over `melt`, with a row for every feature even if the input is empty."""
    feature_names_df = create_small_df(
        agg_df.sparkSession, enumerate(columns), "idx int, feature string"
    )
    return feature_names_df.join(agg_df.hint("broadcast"), "idx", "left").coalesce(1)


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Make names unique by appending _1, _2, ... to duplicates. Matching is case-insensitive, as in Spark."""
    seen: dict[str, str] = {}
    for name in names:
        candidate, suffix = name, 0
        while candidate.upper().lower() in seen:
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen[candidate.upper().lower()] = candidate
    return list(seen.values())


def sum_duplicate_columns(df: DataFrame) -> DataFrame:
    """Replace same-named columns with their sum, treating nulls as 0 and keeping the first one's position."""
    unique_names = deduplicate_names(df.columns)
    aliases_by_name: dict[str, list[str]] = {}
    for name, alias in zip(df.columns, unique_names):
        aliases_by_name.setdefault(name, []).append(quoted(alias))
    merged_exprs = [
        (
            aliases[0]
            if len(aliases) == 1
            else " + ".join(f"coalesce({alias}, 0)" for alias in aliases)
        )
        for aliases in aliases_by_name.values()
    ]
    return df.toDF(*unique_names).selectExpr(*merged_exprs).toDF(*aliases_by_name)
