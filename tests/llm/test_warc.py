"""Tests for WARC reading and writing, using synthetic pages and archives (some deliberately corrupted)."""

import base64
import hashlib
import io
import random
import struct

import pytest
import zstandard
from pyspark.errors import PySparkException

from tests.llm.corpus import random_text, table, with_conflicting_columns
from wearline.llm.jobs import archive_round_trip
from wearline.llm.warc import read_warc, restore_payloads, write_warc
from wearline.session import overridden

PAGES_SCHEMA = "page_id long, url string, html string"


def record(block=b"body", version="WARC/1.0", **header_overrides):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:test:1>",
        "WARC-Date": "2024-03-01T00:00:00Z",
        "WARC-Block-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        "Content-Length": len(block),
    } | {name.replace("_", "-"): value for name, value in header_overrides.items()}
    header_text = "\r\n".join(
        [
            version,
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    return header_text.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    shared_html, short_html = "é" * 50, "x" * 99
    rows = [
        *[
            (3, "http://a/", shared_html),
            (2, "http://b/", shared_html),
            (2, "http://b/", shared_html),
            (None, None, shared_html),
        ],
        *[
            (4, "http://c/ d\r\nWARC-Type: x", short_html),
            (5, "", short_html),
            (6, "http://e/", None),
            (7, "http://f/", ""),
        ],
        *[
            (8, "http://g/", "\r\n\r\nWARC/1.1\r\n\0"),
            (9, "http://h/", random_text(40_000, "long")),
        ],
    ]
    write_warc(
        with_conflicting_columns(table(spark, rows, PAGES_SCHEMA)), f"{tmp_path}/warc"
    )
    records_df = read_warc(spark, f"{tmp_path}/warc")
    id_exprs = (
        "bigint(headers['warc-page-id']) AS page_id",
        "bigint(headers['warc-refers-to-page-id']) AS refers_to",
    )
    actual = (
        restore_payloads(records_df)
        .selectExpr("*", *id_exprs)
        .orderBy("page_id")
        .collect()
    )
    payloads = [
        (html or "").encode()
        for _, _, html in sorted(rows, key=lambda row: row[0] or 0)
    ]
    assert [(row.payload, row.payload_bytes) for row in actual] == [
        (payload, len(payload)) for payload in payloads
    ]
    assert [row.payload_digest[7:] for row in actual] == [
        hashlib.sha256(payload).hexdigest() for payload in payloads
    ]
    revisits = [row for row in actual if row.record_type == "revisit"]
    assert [(row.page_id, row.refers_to) for row in revisits] == [(None, 2), (3, 2)]
    assert {row.headers["warc-refers-to"] for row in revisits} == {actual[1].record_id}
    assert (actual[0].target_uri, actual[4].target_uri) == (
        "about:blank",
        "http://c/%20d%0D%0AWARC-Type:%20x",
    )
    assert records_df.where("payload IS NULL").count() == 2


def test_revisits_match_brute_force_with_skewed_payloads(spark, tmp_path):
    rng = random.Random(4)
    payloads = {
        n: "p" * rng.choice([120, 95 + n % 10, n % 300])
        for n in rng.sample(range(999), 300)
    }
    table(
        spark, [(n, None, html) for n, html in payloads.items()], PAGES_SCHEMA
    ).write.parquet(f"{tmp_path}/pages.parquet")
    canonical_ids = {
        n: min(other for other in payloads if payloads[other] == html)
        for n, html in payloads.items()
    }
    expected = {
        n: canonical_ids[n] if len(html) >= 100 and canonical_ids[n] != n else None
        for n, html in payloads.items()
    }
    actual = archive_round_trip(spark, str(tmp_path)).collect()
    assert {row.page_id: row.refers_to for row in actual} == expected
    assert all(
        (row.record_type == "response") == (row.refers_to is None) for row in actual
    )


def test_output_starts_with_dictionary_frame_and_decodes_with_standard_zstd(
    spark, tmp_path
):
    pages_df = table(
        spark,
        [(n, f"http://a/{n}", f"<p>{random_text(5, n)}</p>") for n in range(200)],
        PAGES_SCHEMA,
    )
    write_warc(pages_df.coalesce(1), f"{tmp_path}/warc")
    (path,) = tmp_path.glob("warc/*.warc.zst")
    archive = path.read_bytes()
    magic, length = struct.unpack_from("<II", archive)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + length])
    )
    decoder = zstandard.ZstdDecompressor(dict_data=dictionary)
    reader = decoder.stream_reader(io.BytesIO(archive), read_across_frames=True)
    assert magic == 0x184D2A5D and reader.readall().count(b"WARC/1.1\r\n") == 200
    offsets = [row.offset for row in read_warc(spark, str(path)).collect()]
    assert {
        zstandard.get_frame_parameters(archive[offset:]).dict_id for offset in offsets
    } == {dictionary.dict_id()}
    assert len(set(offsets)) == 200
    with pytest.raises(PySparkException, match="already exists"):
        write_warc(pages_df, f"{tmp_path}/warc")


def test_non_strict_read_reports_corrupt_records_and_continues(spark, tmp_path):
    dictionary = zstandard.train_dictionary(
        2_000, [record(random_text(3, seed).encode()) for seed in range(100)]
    )
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True
    ).compress
    valid_frame = compress(record(X_Note="folded\r\n  line"))
    corrupt_frames = {
        "Content-Length is 5": compress(record(Content_Length=5)),
        "Content-Length is 4": compress(record() + record()),
        "malformed Content-Length": compress(record(Content_Length=-4)),
        "missing header warc-date": compress(record(WARC_Date=None)),
        "malformed header line": compress(record(X_Note="a\r\nno colon")),
        "unknown version": compress(record(version="WARC/9")),
        "warc-block-digest does not match": compress(
            record().replace(b"body", b"b0dy")
        ),
        "more than 5000 bytes": compress(record(b"x" * 6_000)),
        "checksum": valid_frame[:-1] + bytes([valid_frame[-1] ^ 1]),
    }
    dict_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary.as_bytes()))
        + dictionary.as_bytes()
    )
    (tmp_path / "a.warc.zst").write_bytes(
        dict_frame + valid_frame.join([*corrupt_frames.values(), valid_frame[:20]])
    )
    actual = (
        read_warc(spark, str(tmp_path), strict=False, max_record_bytes=5_000)
        .orderBy("offset")
        .collect()
    )
    assert all(
        reason in row.error
        for reason, row in zip([*corrupt_frames, "cut off"], actual[::2], strict=True)
    )
    assert [(row.payload, row.headers["x-note"]) for row in actual[1::2]] == [
        (b"body", "folded line")
    ] * len(corrupt_frames)
    with pytest.raises(
        PySparkException,
        match=f"a.warc.zst at byte {len(dict_frame)}: Content-Length is 5",
    ):
        read_warc(spark, str(tmp_path)).count()


def test_streams_entire_file_regardless_of_split_and_size_limits(spark, tmp_path):
    """Random bytes are stored uncompressed, so the magic numbers in these payloads also appear inside their frames."""
    rng = random.Random(2)
    payloads = [
        zstandard.FRAME_HEADER.join(rng.randbytes(9_000) for _ in range(3))
        for _ in range(150)
    ]
    frames = [zstandard.compress(record(payload), -5) for payload in payloads]
    skippable_frame = struct.pack("<II", 0x184D2A51, len(payloads[0])) + payloads[0]
    assert all(frame.count(zstandard.FRAME_HEADER) > 1 for frame in frames)
    (tmp_path / "a b.warc.zst").write_bytes(skippable_frame.join(frames))
    limits = {"files.maxPartitionBytes": 50_000, "sources.binaryFile.maxLength": 50_000}
    limits["execution.arrow.maxRecordsPerBatch"] = 7
    with overridden(
        spark, {f"spark.sql.{name}": str(value) for name, value in limits.items()}
    ):
        actual = read_warc(spark, str(tmp_path)).collect()
    assert [row.payload for row in actual] == payloads and actual[0].path.endswith(
        "/a b.warc.zst"
    )
    assert actual[-1].offset == len(skippable_frame.join(frames)) - len(frames[-1])


def test_parses_files_in_one_task_independently_and_deduplicates_paths(spark, tmp_path):
    valid_frame = zstandard.compress(record())
    contents = {
        "cut": valid_frame + zstandard.FRAME_HEADER,
        "empty": b"",
        "text": "\ufeffno archive".encode(),
        "whole": valid_frame,
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.warc.zst").write_bytes(content)
    paths = [f"{tmp_path}/{name}.warc.zst" for name in [*contents, "cut", "whole"]]
    with overridden(spark, {"spark.sql.files.minPartitionNum": "1"}):
        actual = read_warc(spark, paths, strict=False).collect()
    outcomes = sorted(
        (row.path.rpartition("/")[2].partition(".")[0], row.offset, not row.error)
        for row in actual
    )
    assert outcomes == [
        ("cut", 0, True),
        ("cut", len(valid_frame), False),
        ("text", 0, False),
        ("whole", 0, True),
    ]
