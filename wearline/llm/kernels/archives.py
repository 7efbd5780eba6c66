"""Encode and decode Zstandard WARC files: an optional dictionary in a skippable frame, then one frame per record."""

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
import zstandard

from wearline.llm.kernels.words import slice_batches_by_bytes

# Magic numbers and mandatory fields of the Zstandard and WARC formats.
FRAME_MAGIC = zstandard.FRAME_HEADER
SKIPPABLE_MAGIC = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D
_WARC_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")

_SKIPPABLE_HEAD, _SKIPPABLE_HEAD_BYTES = "<II", 8
_HEADER_TERMINATOR = b"\r\n\r\n"
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\ncontent-length:[ \t]*(\d{1,18})\b", re.IGNORECASE
)
_READ_CHUNK_BYTES = 2**12
_BATCH_BYTES = 2**22

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "error": pa.string(),
    }
)


def skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEAD, magic, len(content)) + content


def compress_records(
    batches: Iterable[pa.RecordBatch], level: int, dictionary_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Compress the binary ``record`` column into consecutive parts of one archive. The first batch trains the dictionary."""
    record_batches = (
        batch["record"].to_pylist()
        for batch in slice_batches_by_bytes(batches, "record")
    )
    if not (first_batch := next(record_batches, None)):
        return
    try:
        dictionary = zstandard.train_dictionary(
            dictionary_bytes, first_batch, k=512, d=8, level=level
        )
        dictionary_frame = skippable_frame(
            DICTIONARY_MAGIC, zstandard.compress(dictionary.as_bytes())
        )
        yield pa.record_batch({"part": [dictionary_frame]})
    except zstandard.ZstdError:
        # Too few records to train a dictionary, which is optional in this format.
        dictionary = None
    compressor = zstandard.ZstdCompressor(
        level=level, dict_data=dictionary, write_checksum=True
    )
    for records in chain([first_batch], record_batches):
        yield pa.record_batch({"part": [b"".join(map(compressor.compress, records))]})


def read_archives(
    batches: Iterable[pa.RecordBatch], max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Parse files given as (uri, file_size, piece) rows into RECORD_SCHEMA batches of a few megabytes each.

    The pieces are the result of splitting a file on the frame magic number, and must arrive in order.
    """
    rows, batch_bytes = [], 0
    for path, archive in _iter_archives(batches):
        for row in _iter_records(archive, max_record_bytes):
            rows.append({"path": path, **row})
            batch_bytes += len(row.get("payload") or b"") + 1024
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


class _ArchiveBuffer:
    """A buffer over a file streamed in parts, which retains only the bytes from the current frame onward."""

    def __init__(self, parts: Iterable[bytes], size: int) -> None:
        self.size = size
        self._parts = iter(parts)
        self._held = bytearray()
        self._stop = 0

    def read(self, offset: int, length: int) -> bytearray:
        """Read `length` bytes at `offset`, or fewer at the end of the file."""
        while (
            self._stop < offset + length
            and (part := next(self._parts, None)) is not None
        ):
            self._held += part
            self._stop += len(part)
        start = offset - self._stop + len(self._held)
        return self._held[start : start + length]

    def release(self, offset: int) -> None:
        """Discard all bytes before `offset`."""
        while self._stop < offset and (part := next(self._parts, None)) is not None:
            self._held, self._stop = bytearray(part), self._stop + len(part)
        del self._held[: offset - self._stop + len(self._held)]

    def next_frame(self, offset: int) -> int:
        """Return the offset of the first frame magic number at or after `offset`, or the file size if there is none."""
        while chunk := self.read(offset, _READ_CHUNK_BYTES + len(FRAME_MAGIC)):
            if FRAME_MAGIC in chunk:
                return offset + chunk.index(FRAME_MAGIC)
            offset += _READ_CHUNK_BYTES
        return self.size


def _iter_archives(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, _ArchiveBuffer]]:
    rows = chain.from_iterable(
        zip(*batch.to_pydict().values())
        for batch in slice_batches_by_bytes(batches, "piece")
    )
    for (uri, size), file_rows in groupby(rows, itemgetter(0, 1)):
        yield unquote(uri), _ArchiveBuffer(
            _restore_magic_numbers(map(itemgetter(2), file_rows), size), size
        )


def _restore_magic_numbers(pieces: Iterator[bytes], size: int) -> Iterator[bytes]:
    """Yield a file's parts with the magic numbers restored. A trailing one has no piece, so is inferred from `size`."""
    for part in chain([next(pieces)], (FRAME_MAGIC + piece for piece in pieces)):
        size -= len(part)
        yield part
    if size >= len(FRAME_MAGIC):
        yield FRAME_MAGIC


def _iter_records(archive: _ArchiveBuffer, max_bytes: int) -> Iterator[dict]:
    """Yield one row per record or error. After a corrupt frame, reading resumes at the next frame's magic number."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < archive.size:
        next_offset = None
        try:
            magic, length = struct.unpack(
                _SKIPPABLE_HEAD, archive.read(offset, _SKIPPABLE_HEAD_BYTES)
            )
            if magic not in SKIPPABLE_MAGIC:
                record, next_offset = _decode_frame(
                    decompressor, archive, offset, max_bytes
                )
                yield {"offset": offset, **_parse_record(record)}
            elif (frame_end := offset + _SKIPPABLE_HEAD_BYTES + length) > archive.size:
                raise ValueError("skippable frame is cut off")
            else:
                next_offset = frame_end
                if magic == DICTIONARY_MAGIC and offset == 0:
                    decompressor = _build_dictionary_decompressor(
                        archive, length, max_bytes
                    )
        except struct.error:
            yield {"offset": offset, "error": "frame is cut off"}
        except (ValueError, zstandard.ZstdError) as exc:
            yield {"offset": offset, "error": str(exc)}
        offset = archive.next_frame(offset + 1) if next_offset is None else next_offset
        archive.release(offset)


def _build_dictionary_decompressor(
    archive: _ArchiveBuffer, length: int, max_bytes: int
) -> zstandard.ZstdDecompressor:
    """Build a decompressor from the dictionary in the first frame. The dictionary may itself be compressed."""
    if length > max_bytes:
        raise ValueError(f"dictionary has more than {max_bytes} bytes")
    content = bytes(archive.read(_SKIPPABLE_HEAD_BYTES, length))
    if content.startswith(FRAME_MAGIC):
        content, _ = _decode_frame(
            zstandard.ZstdDecompressor(),
            _ArchiveBuffer([content], length),
            0,
            max_bytes,
        )
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))


def _decode_frame(
    decompressor: zstandard.ZstdDecompressor,
    archive: _ArchiveBuffer,
    offset: int,
    max_bytes: int,
) -> tuple[bytes, int]:
    """Decompress the frame at `offset`, and return its content and end offset."""
    stream = decompressor.decompressobj()
    content = bytearray()
    while not stream.eof:
        if not (chunk := archive.read(offset, _READ_CHUNK_BYTES)):
            raise ValueError("frame is cut off")
        content += stream.decompress(chunk)
        offset += len(chunk)
        if len(content) > max_bytes:
            raise ValueError(f"record has more than {max_bytes} bytes")
    return bytes(content), offset - len(stream.unused_data)


def _parse_record(record: bytes) -> dict:
    raw_headers, _, body = record.partition(_HEADER_TERMINATOR)
    headers = _parse_headers(raw_headers.decode())
    length = int(headers["content-length"])
    if body[length:] != _HEADER_TERMINATOR:
        raise ValueError(
            f"Content-Length is {length}, but the block has {len(body) - len(_HEADER_TERMINATOR)} bytes"
        )
    http_headers, payload = b"", body[:length]
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = payload.partition(_HEADER_TERMINATOR)
    if headers["warc-type"] == "revisit":
        length_match = _CONTENT_LENGTH_PATTERN.search(http_headers)
        return {
            "headers": headers,
            "payload_bytes": int(length_match[1]) if length_match else None,
        }
    _check_digest(headers, "warc-block-digest", body[:length])
    if "warc-truncated" not in headers and "warc-segment-number" not in headers:
        _check_digest(headers, "warc-payload-digest", payload)
    return {"headers": headers, "payload": payload, "payload_bytes": len(payload)}


def _parse_headers(raw_headers: str) -> dict[str, str]:
    """Parse WARC headers into a dict keyed by lowercase name, unfolding folded lines and joining repeated headers."""
    version, *lines = re.sub(r"\r\n[ \t]+", " ", raw_headers).split("\r\n")
    if version not in _WARC_VERSIONS:
        raise ValueError(f"unknown version line {version[:20]!r}")
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not (name and colon):
            raise ValueError(f"malformed header line {line[:40]!r}")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if missing := [name for name in _REQUIRED_HEADERS if not headers.get(name)]:
        raise ValueError(f"missing header {', '.join(missing)}")
    if not headers["content-length"].isdecimal() or not _DATE_PATTERN.fullmatch(
        headers["warc-date"]
    ):
        raise ValueError("malformed Content-Length or WARC-Date")
    return headers


def _check_digest(headers: dict[str, str], header_name: str, content: bytes) -> None:
    """Validate `content` against a hex or base32 digest header. Missing digests and unknown algorithms are skipped."""
    algorithm, _, expected = headers.get(header_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise ValueError(f"{header_name} does not match")
