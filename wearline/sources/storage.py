"""File system and Parquet utilities for storage shared by all executors."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from wearline.errors import OutputError
from wearline.functions.numeric import decompose_double
from wearline.functions.sql import quoted
from wearline.operators.columns import with_columns
from wearline.session import preferred


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects, so that any URI scheme Spark can read is supported."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, fs_path = _resolve_hadoop_path(spark, path)
    return fs.exists(fs_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes."""
    fs, fs_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(fs_path).getLength()


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, fs_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(fs_path) or []]


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits parallel file listing to one task per core instead of one per path."""
    cores = str(spark.sparkContext.defaultParallelism)
    return preferred(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": cores}
    )


def list_input_files(rows: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of a DataFrame, including empty files. The list stays in the JVM."""
    spark = rows.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        rows._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file. Raise OutputError if the destination exists or the rename fails."""
    fs, fs_path = _resolve_hadoop_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        fs_path, _resolve_hadoop_path(spark, new_path)[1]
    ):
        raise OutputError(f"{path} cannot be renamed to {new_path}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def sanitise_folder_name(name: str) -> str:
    """Percent-encode an untrusted name as a single safe path segment."""
    return quote(name, safe="").replace(".", "%2E") or "%"


def reserve_output_path(spark: SparkSession, path: str) -> str:
    """Reserve an output path by writing a hidden marker file next to it, and return the path.

    Jobs may overwrite only their own output, so existing data at a path without a marker raises OutputError.
    """
    folder, _, name = path.rpartition("/")
    marker = f"{folder or '.'}/.{name}.wearline"
    if not exists(spark, marker):
        fs, fs_path = _resolve_hadoop_path(spark, path)
        if fs.exists(fs_path) and len(fs.listStatus(fs_path)):
            raise OutputError(
                f"{path} exists and is no earlier output of a job; choose another folder"
            )
        write_text(spark, "", marker)
    return path


def write_text(spark: SparkSession, text: str, path: str) -> None:
    """Write a short string to a single text file."""
    fs, fs_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(fs_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, fs_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(fs_path):
        return None
    stream = fs.open(fs_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise OutputError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wearline-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder on shared storage that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark).rstrip('/')}/wearline-{uuid.uuid4().hex}"
    fs, fs_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(fs_path)
    fs.deleteOnExit(fs_path)
    return folder


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, or a new scratch folder for callers that only need the returned rows."""
    return str(output_dir) if output_dir else create_scratch_folder(spark)


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    dense: bool = False,
    stepped: Sequence[str] = (),
) -> None:
    """Write Parquet to a new or reserved path.

    Most double columns have high cardinality, so dictionary encoding is disabled for them by default. Readings and
    window minima and maxima do repeat, so `dense` keeps dictionary encoding and uses a stronger codec (zstd).
    The integer fields in `stepped` are delta-encoded.
    """
    plain_options = {
        f"parquet.enable.dictionary#{name}": "false"
        for name, dtype in rows.dtypes
        if dtype == "double"
    }
    encoding = (
        {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
        if dense
        else plain_options
    )
    if stepped:
        encoding |= {f"parquet.enable.dictionary#{name}": "false" for name in stepped}
        encoding["parquet.writer.version"] = "v2"
    commit_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
    rows.write.options(**encoding, **commit_options).parquet(
        path, mode="overwrite", partitionBy=list(partition_by)
    )


def write_table(rows: DataFrame, path: str, dense: bool = False) -> DataFrame:
    """Write a job's output table, overwriting any previous run's, and return a DataFrame that reads it back."""
    return _write_and_reload(rows, reserve_output_path(rows.sparkSession, path), dense)


def _write_and_reload(
    rows: DataFrame, path: str, dense: bool = False, stepped: Sequence[str] = ()
) -> DataFrame:
    write_parquet(rows, path, dense=dense, stepped=stepped)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialise(rows: DataFrame) -> DataFrame:
    """Persist a DataFrame as Parquet until the application exits, for lazy results that read it several times."""
    return _write_and_reload(rows, f"{create_scratch_folder(rows.sparkSession)}/rows")


@contextmanager
def staged(
    rows: DataFrame, dense: bool = False, gradual: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Stage a DataFrame as a temporary Parquet table, for steps that scan it repeatedly.

    Unlike a cache, it survives executor loss, truncates lineage and is read column by column. Its scratch folder
    is deleted when the context exits, so no lazy result may depend on it afterwards.

    `gradual` names double columns that change little from row to row. They are losslessly converted to integers,
    which Parquet delta-encodes.
    """
    encoded_df = (
        with_columns(rows, {name: decompose_double(quoted(name)) for name in gradual})
        if gradual
        else rows
    )
    decode_exprs = {
        name: f"{quoted(name)}.units * {quoted(name)}.unit" for name in gradual
    }
    folder = create_scratch_folder(rows.sparkSession)
    try:
        staged_df = _write_and_reload(
            encoded_df, f"{folder}/rows", dense, [f"{name}.units" for name in gradual]
        )
        yield with_columns(staged_df, decode_exprs) if gradual else staged_df
    finally:
        fs, fs_path = _resolve_hadoop_path(rows.sparkSession, folder)
        fs.delete(fs_path, True)
