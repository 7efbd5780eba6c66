"""Read and write web archives in the Zstandard WARC format (``.warc.zst``).

Each file starts with a compression dictionary in a skippable frame, followed by one frame per record, so records can
be decoded one at a time. I/O goes through Spark's own file source and commit protocol, so any storage that Spark
supports works, and a lost executor leaves no partial file behind.

Edge cases: a null html is an empty payload, and a null url is written as ``about:blank``. Whitespace and control
characters in a url are percent-encoded so they cannot corrupt a header. Every row produces a record, and duplicates of
a payload's response row are also written as responses. A page with a null id is the response only if no page with an
id has the same payload. Empty input writes no archives, and other columns are ignored regardless of their names.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wearline.llm.frames import FACTS, join_facts, scratch_tables
from wearline.llm.kernels.archives import (
    FRAME_MAGIC,
    RECORD_SCHEMA,
    SKIPPABLE_MAGIC,
    compress_records,
    read_archives,
    skippable_frame,
)
from wearline.operators.joins import join_skewed
from wearline.sources.storage import escape_glob, find, rename, write_text

# These options make the text source stream a file's raw bytes to one task, split on the frame magic number.
# Hadoop's pass-through codec replaces its Zstandard codec, which does not support dictionaries.
_PASSTHROUGH_CODEC_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".zst",
    # The same setting, under the key used by Spark's shaded Hadoop client.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".zst",
    "lineSep": FRAME_MAGIC.decode("ISO-8859-1"),
    "encoding": "ISO-8859-1",
}


def read_warc(
    spark: SparkSession,
    paths: str | Sequence[str],
    strict: bool = True,
    max_record_bytes: int = 2**30,
) -> DataFrame:
    """Read the records of all ``.warc.zst`` files at or under `paths`.

    Each file is streamed through one task, so memory usage depends on the record size rather than the file size.

    Columns: path, offset (of the frame), headers (keyed by lowercase name), payload (without HTTP headers; null for a
    revisit), payload_bytes (for a revisit, the size its HTTP headers declare), error, record_type, record_id,
    target_uri and payload_digest. The version, mandatory headers, Content-Length, record terminator, digests and frame
    checksums are validated. An invalid record fails the query if `strict`, and otherwise yields a row with only path,
    offset and error.
    """
    files = spark.read.options(**_PASSTHROUGH_CODEC_OPTIONS).text(
        paths, pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    chunks = files.selectExpr(
        "_metadata.file_path AS uri", "_metadata.file_size", "binary(value) AS piece"
    )
    records = chunks.mapInArrow(
        partial(read_archives, max_record_bytes=max_record_bytes),
        from_arrow_schema(RECORD_SCHEMA),
    )
    if strict:
        error_message = (
            "format_string('Invalid record in %s at byte %d: %s', path, offset, error)"
        )
        records = records.where(f"assert_true(error IS NULL, {error_message}) IS NULL")
    header_by_column = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "target_uri": "warc-target-uri",
        "payload_digest": "warc-payload-digest",
    }
    return records.withColumns(
        {
            column: F.col("headers")[header]
            for column, header in header_by_column.items()
        }
    )


def restore_payloads(records: DataFrame) -> DataFrame:
    """Fill in each revisit record's payload from a response with the same digest, if one exists."""
    responses = records.where("record_type = 'response'").selectExpr(
        "payload_digest AS key", "payload"
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = join_facts(
        records.where(is_revisit),
        responses.dropDuplicates(["key"]),
        F.col("payload_digest"),
    )
    return records.where(~is_revisit).unionByName(
        revisits.withColumn("payload", F.col(FACTS)["payload"]).drop(FACTS)
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime = datetime(1970, 1, 1),
    min_revisit_bytes: int = 100,
    level: int = 3,
    dictionary_bytes: int = 2**16,
) -> None:
    """Write one record per (page_id, url, html) row to a new folder, with one archive per task.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest page_id is the response and
    the others are revisits of it. Ids are written to the WARC-Page-ID and WARC-Refers-To-Page-ID headers, and
    `captured_at` is interpreted as UTC. The output is complete once the folder has a ``_SUCCESS`` file.
    """
    spark = pages.sparkSession
    captures = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "coalesce(html, '') AS payload"
    )
    captures = captures.withColumn("digest", F.sha2("payload", 256))
    with scratch_tables() as stage:
        page_digests = stage(
            captures.where(F.octet_length("payload") >= min_revisit_bytes).select(
                "page_id", "digest"
            )
        )
        captures = join_facts(
            captures, stage(_find_revisits(page_digests)), F.struct("page_id", "digest")
        )
        records = captures.selectExpr("*", f"{FACTS}.refers_to").selectExpr(
            f"{_record_bytes_expr(captured_at)} AS record"
        )
        kernel = partial(
            compress_records, level=level, dictionary_bytes=dictionary_bytes
        )
        # The text writer passes bytes through unchanged. The line separator is an empty frame, which readers skip.
        records.mapInArrow(kernel, "part binary").select(
            F.col("part").cast("string")
        ).write.options(
            maxRecordsPerFile=0,
            **{"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"},
        ).text(
            folder,
            compression="none",
            lineSep=skippable_frame(SKIPPABLE_MAGIC[0], b"").decode(),
        )
    for path in find(spark, f"{escape_glob(folder)}/part-*.txt"):
        rename(spark, path, f"{path.removesuffix('.txt')}.warc.zst")
    write_text(spark, "", f"{folder}/_SUCCESS")


def _find_revisits(page_digests: DataFrame) -> DataFrame:
    """Return the key (page_id, digest) of each page with a duplicate payload, and the original's id as refers_to."""
    responses = (
        page_digests.groupBy("digest")
        .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
        .where("n > 1")
    )
    revisits = join_skewed(page_digests, responses, ["digest"]).where(
        "page_id IS DISTINCT FROM refers_to"
    )
    return revisits.selectExpr("struct(page_id, digest) AS key", "refers_to").distinct()


def _record_bytes_expr(captured_at: datetime) -> str:
    """Return SQL that serializes a WARC record from the page_id, url, payload, digest and refers_to columns."""
    http_headers = r"'HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: '"
    block = rf"({http_headers} || octet_length(payload) || '\r\n\r\n' || if(refers_to IS NULL, payload, ''))"
    needs_escaping = r"RLIKE r'[\x00-\x20\x7F]'"
    escaped_url = f"array_join(transform(split(url, ''), c -> if(c {needs_escaping}, '%' || hex(c), c)), '')"
    fields = {
        "WARC-Type": "if(refers_to IS NULL, 'response', 'revisit')",
        "WARC-Record-ID": _record_id_expr("page_id"),
        "WARC-Date": f"'{captured_at:%Y-%m-%dT%H:%M:%SZ}'",
        "WARC-Target-URI": f"coalesce(if(url {needs_escaping}, {escaped_url}, url), 'about:blank')",
        "WARC-Payload-Digest": "'sha256:' || digest",
        "WARC-Page-ID": "page_id",
        "WARC-Profile": "nvl2(refers_to, 'http://netpreserve.org/warc/1.1/revisit/identical-payload-digest', NULL)",
        "WARC-Refers-To": f"nvl2(refers_to, {_record_id_expr('refers_to')}, NULL)",
        "WARC-Refers-To-Page-ID": "refers_to",
        "Content-Type": "'application/http; msgtype=response'",
        "Content-Length": f"octet_length({block})",
    }
    # A null field value produces a null line, which concat_ws skips.
    header_lines = ", ".join(f"'{name}: ' || {value}" for name, value in fields.items())
    return (
        rf"binary(concat_ws('\r\n', 'WARC/1.1', {header_lines}, '', {block}, '', ''))"
    )


def _record_id_expr(page_id: str) -> str:
    """Return SQL for a deterministic UUID from the page id and payload digest, so task retries write the same id."""
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    replacement = "<urn:uuid:$1-$2-3$3-8$4-$5>"
    return f"regexp_replace(md5(concat_ws(' ', string({page_id}), digest)), '{pattern}', '{replacement}')"
