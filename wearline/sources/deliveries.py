"""Ingest CSV files that other sites deliver to a landing folder.

A file is either standalone, at ``<kind>/<file_id>.csv``, or packed with many others as a row
(file_id, kind, csv_text) of ``csv_files.parquet``. Each file has its own header, but Spark's CSV reader
applies one schema to all files, so files are read as text and each line is joined to its file's header.
Each file is processed only once, so senders should give it its final name only after it is fully written.
Files are deduplicated by ID. Among new files with the same ID, a packed file takes precedence, then the lowest path.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wearline.errors import MissingInputError
from wearline.functions.sql import array, literal, literal_array
from wearline.functions.text import csv_cells, parse_cell
from wearline.operators.columns import aggregate, union_all
from wearline.operators.joins import join_skewed
from wearline.operators.scan import CHUNK, scan_chunks, sum_preceding
from wearline.schema import CSV_HEADERS, CSV_KINDS, MACHINE_COL, TABLE_SCHEMAS, TIME_COL
from wearline.sources.storage import (
    escape_glob,
    exists,
    list_input_files,
    limit_listing_parallelism,
    staged,
)
from wearline.sources.tables import read_table

DUPLICATE_ID_STATUS = "repeated_id"
LINEAGE_COLS = ["file_id", "record_no"]
FILES_PER_LOAD = 20_000

_COLUMN_TYPES = {
    name: dtype for table in CSV_KINDS for name, dtype in TABLE_SCHEMAS[table].items()
}
_SHOULD_READ_STANDALONE = "NOT (is_packed OR is_repeat)"
_LINE_BREAK = r"r'\r?\n'"


@dataclass(frozen=True)
class Deliveries:
    """Delivered files with their ``status``, and the typed records of the files whose status is 'loaded'."""

    files: DataFrame
    records: DataFrame


def read_deliveries(spark: SparkSession, landing_dir: str) -> Deliveries:
    """Read all files in the landing folder.

    A rejected file has status 'repeated_id', 'unknown_kind' or 'missing_columns' (with the columns in ``missing``).
    Each record has the columns of all five tables, null where a value is missing or unparseable, and a ``reason``
    if it is rejected.
    """
    packed_df, text_df, listing_df = _discover_files(spark, landing_dir, seen=None)
    return _build_deliveries(packed_df, text_df, listing_df)


def read_new_deliveries(
    spark: SparkSession,
    landing_dir: str,
    seen: DataFrame | None,
    files_per_load: int = FILES_PER_LOAD,
) -> Iterator[Deliveries]:
    """Incremental `read_deliveries`: yield batches of the files not listed in `seen` by ``path`` and ``file_id``.

    Previously seen standalone files are listed but never opened: each batch reads an explicit list of about
    `files_per_load` paths. All packed files go in the first batch, and their text is read only from row groups that
    overlap the range of new IDs. A rejected duplicate never precedes the file it duplicates. If `seen` is None, at
    least one batch is yielded. Consume each batch before requesting the next.
    """
    packed_df, text_df, listing_df = _discover_files(spark, landing_dir, seen)
    if text_df is None and seen is None:
        yield _build_deliveries(packed_df, None, listing_df)
        return
    with staged(listing_df) as new_df:
        id_range_exprs = [
            f"{agg}(file_id) FILTER (WHERE is_packed)" for agg in ("min", "max")
        ]
        n_packed, n_standalone, *id_bounds = new_df.selectExpr(
            "count_if(is_packed)", "count_if(NOT is_packed)", *id_range_exprs
        ).first()
        if n_packed and seen is not None:
            packed_df = packed_df.where(packed_df.file_id.between(*id_bounds)).join(
                seen, "file_id", "left_anti"
            )
        n_batches = max(
            math.ceil(n_standalone / files_per_load), int(n_packed > 0 or seen is None)
        )
        for batch in range(n_batches):
            batch_df = new_df.where(
                f"if(is_packed, 0, pmod(xxhash64(file_id), {n_batches})) = {batch}"
            )
            paths = [
                escape_glob(f"{landing_dir}/{file.path}")
                for file in batch_df.where(_SHOULD_READ_STANDALONE).collect()
            ]
            lines_df = None if text_df is None else _read_lines(spark, paths)
            yield _build_deliveries(
                packed_df if batch == 0 and n_packed else None, lines_df, batch_df
            )


def get_valid_records(records_df: DataFrame, table: str) -> DataFrame:
    """Return the valid records of one fleet table, with their lineage columns."""
    valid_df = records_df.where(
        f"kind = {literal(CSV_KINDS[table])} AND reason IS NULL"
    )
    return valid_df.selectExpr(*TABLE_SCHEMAS[table], *LINEAGE_COLS)


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the records with an invalid machine ID or timestamp, with their ``reason`` and raw line."""
    return records_df.where("reason IS NOT NULL").select(
        *LINEAGE_COLS, "kind", "reason", "line"
    )


def deduplicate_machines(machines_df: DataFrame) -> DataFrame:
    """Return one row per machine, taking all values from its first record in the file with the lowest ID."""
    first_df = aggregate(
        machines_df,
        [MACHINE_COL],
        {"listing": "min(struct(file_id, record_no, model, age))"},
    )
    return first_df.selectExpr(MACHINE_COL, "listing.model", "listing.age")


def _discover_files(
    spark: SparkSession, landing_dir: str, seen: DataFrame | None
) -> tuple[DataFrame | None, DataFrame | None, DataFrame]:
    """Return the packed files and standalone file lines (each None if absent), plus a listing of unseen files."""
    packed_df = _read_packed_files(spark, landing_dir)
    text_df = _read_standalone_text(spark, landing_dir)
    listings = (
        []
        if packed_df is None
        else [packed_df.selectExpr("file_id", "kind", "path", "true AS is_packed")]
    )
    if text_df is not None:
        listings.append(
            _add_file_metadata(list_input_files(text_df), "uri").selectExpr(
                "* EXCEPT (uri)", "false AS is_packed"
            )
        )
    if not listings:
        raise MissingInputError(f"There are no CSV deliveries in {landing_dir}")
    return packed_df, text_df, _flag_duplicate_files(union_all(listings), seen)


def _build_deliveries(
    packed_df: DataFrame | None, text_df: DataFrame | None, listing_df: DataFrame
) -> Deliveries:
    sources = [] if packed_df is None else [_unpack_files(packed_df)]
    if text_df is not None:
        sources.append(
            _read_standalone_files(text_df, listing_df.where(_SHOULD_READ_STANDALONE))
        )
    files_df, lines_df = (union_all(dfs) for dfs in zip(*sources))
    duplicates_df = listing_df.where("is_repeat").selectExpr(
        "*", f"'{DUPLICATE_ID_STATUS}' AS status"
    )
    return Deliveries(
        union_all([files_df, duplicates_df]).select(
            "file_id", "kind", "status", "missing", "path"
        ),
        _parse_lines(lines_df),
    )


def _to_csv_headers(columns: Iterable[str]) -> list[str]:
    return [CSV_HEADERS.get(name, name) for name in columns]


def _validate_headers(files_df: DataFrame) -> DataFrame:
    """Replace each file's ``header`` with its status, missing columns and known column positions (``places``)."""
    required_header_cases = " ".join(
        f"WHEN {literal(kind)} THEN {literal_array(sorted(_to_csv_headers(TABLE_SCHEMAS[table])))}"
        for table, kind in CSV_KINDS.items()
    )
    positions_expr = array(
        f"int(array_position(names, {literal(header)})) - 1"
        for header in _to_csv_headers(_COLUMN_TYPES)
    )
    return (
        files_df.selectExpr(
            "*", r"regexp_replace(coalesce(header, ''), r'\A\x{FEFF}', '') AS unmarked"
        )
        .selectExpr("*", f"{csv_cells('unmarked')} AS names")
        .selectExpr(
            "*",
            f"array_except(CASE kind {required_header_cases} END, names) AS lacking",
        )
        .selectExpr(
            "* EXCEPT (header, unmarked, names, lacking)",
            """CASE WHEN lacking IS NULL THEN 'unknown_kind'
                    WHEN size(lacking) > 0 THEN 'missing_columns' ELSE 'loaded' END AS status""",
            "nullif(array_join(lacking, ','), '') AS missing",
            f"{positions_expr} AS places",
        )
    )


def _read_packed_files(spark: SparkSession, landing_dir: str) -> DataFrame | None:
    if not exists(spark, f"{landing_dir}/csv_files.parquet"):
        return None
    files_df = read_table(spark, landing_dir, "csv_files")
    return files_df.selectExpr(
        *TABLE_SCHEMAS["csv_files"], "'csv_files.parquet#' || file_id AS path"
    )


def _read_lines(spark: SparkSession, patterns: list[str]) -> DataFrame:
    with limit_listing_parallelism(spark):
        return spark.read.schema("line string").text(patterns)


def _read_standalone_text(spark: SparkSession, landing_dir: str) -> DataFrame | None:
    try:
        return _read_lines(spark, [f"{escape_glob(str(landing_dir))}/*/*.csv"])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _flag_duplicate_files(listing_df: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Return the unseen files, with ``is_repeat`` set where another file already uses the same ID."""
    listing_df = listing_df.selectExpr("*", "false AS is_seen")
    if seen is not None:
        processed_df = seen.selectExpr("file_id", "path", "true AS is_seen")
        listing_df = union_all(
            [listing_df.join(seen, "path", "left_anti"), processed_df]
        )
    prev_path = "lag(path) OVER (PARTITION BY file_id ORDER BY is_seen DESC, is_packed DESC, path)"
    is_duplicate = f"if({prev_path} = path, raise_error('Two packed files have the id ' || file_id), {prev_path} IS NOT NULL)"
    return listing_df.selectExpr("*", f"{is_duplicate} AS is_repeat").where(
        "NOT is_seen"
    )


def _unpack_files(packed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the packed files and their lines. Lines are rebalanced before parsing, as file sizes may be skewed."""
    files_df = _validate_headers(
        packed_df.selectExpr("*", f"split(csv_text, {_LINE_BREAK}, 2)[0] AS header")
    )
    # A loaded file's header is never empty, so it is at position 0 and records are numbered from 1.
    non_empty_lines = f"array_remove(split(csv_text, {_LINE_BREAK}), '')"
    lines_df = files_df.selectExpr(
        "file_id",
        "kind",
        "places",
        f"posexplode(if(status = 'loaded', {non_empty_lines}, NULL)) AS (record_no, line)",
    )
    return files_df.drop("csv_text"), lines_df.where("record_no > 0").hint(
        "rebalance", *LINEAGE_COLS
    )


def _add_file_metadata(df: DataFrame, uri_col: str) -> DataFrame:
    """Add a standalone file's relative path, kind and ID. For a non-numeric file name, the ID is a hash of the path."""
    path = f"substring_index(url_decode(replace({uri_col}, '+', '%2B')), '/', -2)"
    stem = f"regexp_extract({path}, r'([^/]*)[.]csv$')"
    file_id = f"coalesce({parse_cell(stem, 'bigint')}, xxhash64({path}))"
    return df.selectExpr(
        "*",
        f"{path} AS path",
        f"{file_id} AS file_id",
        f"split_part({path}, '/', 1) AS kind",
    )


def _read_standalone_files(
    text_df: DataFrame, listing_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the listed files and their lines. Large files are read and numbered block by block."""
    block_expr = f"_metadata.file_block_start AS {CHUNK}"
    lines_df = _add_file_metadata(
        text_df.selectExpr("line", "_metadata.file_path", block_expr), "file_path"
    )
    lines_df = lines_df.selectExpr(
        "line", "path", CHUNK, "monotonically_increasing_id() AS place"
    )
    lines_df = join_skewed(lines_df, listing_df.select("path"), ["path"], "left_semi")

    headers_df = aggregate(
        lines_df.where(f"{CHUNK} = 0"), ["path"], {"header": "min_by(line, place)"}
    )
    files_df = _validate_headers(listing_df.join(headers_df, "path", "left"))
    non_empty_df = lines_df.where("line != ''")
    numbered_df = scan_chunks(
        non_empty_df, ["path"], "place", {"record_no": sum_preceding("1")}
    ).where("record_no > 0")
    loaded_df = files_df.where("status = 'loaded'").select(
        "path", "file_id", "kind", "places"
    )
    return files_df, join_skewed(numbered_df.drop("place"), loaded_df, ["path"]).drop(
        "path"
    )


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    base_cols = ["file_id", "kind", "bigint(record_no) AS record_no", "line"]
    split_df = lines_df.selectExpr(
        *base_cols, "places", f"{csv_cells('line')} AS cells"
    )
    cell_exprs = [
        f"trim(get(cells, places[{idx}])) AS {name}"
        for idx, name in enumerate(_COLUMN_TYPES)
    ]
    cells_df = split_df.selectExpr(*base_cols, *cell_exprs)
    typed_df = cells_df.selectExpr(
        *base_cols,
        *[
            f"{parse_cell(name, dtype)} AS {name}"
            for name, dtype in _COLUMN_TYPES.items()
        ],
    )
    reason_expr = f"""CASE WHEN {MACHINE_COL} IS NULL THEN 'bad_machine_id'
                      WHEN {TIME_COL} IS NULL AND kind != {literal(CSV_KINDS["machines"])} THEN 'bad_datetime' END"""
    return typed_df.selectExpr("*", f"{reason_expr} AS reason")
