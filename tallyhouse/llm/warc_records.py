"""Read and write WARC (ISO 28500) archives as DataFrames with one row per record."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, substring

from tallyhouse.llm.batches import SLICE_BYTES

Headers = list[tuple[str, str]]

_RECORD_END = "\r\n\r\n"
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_LINE_END = re.compile(r"\r?\n(?![ \t])")
_HEADER_FOLD = re.compile(r"[\r\n]+[ \t]*")
_CONTENT_LENGTH = re.compile(rb"(?i)content-length:\s*(\d{1,18})\s*")
_VERSION = re.compile(rb"WARC/\d\.\d+\r?\n")


def split_message(message: bytes) -> tuple[str, Headers, bytes]:
    """Split a WARC record or HTTP message into its start line, ordered headers and body."""
    head, *body = _HEAD_END.split(message, maxsplit=1)
    start_line, *lines = _LINE_END.split(head.decode(errors="replace"))
    fields = (_HEADER_FOLD.sub(" ", line).partition(":") for line in lines)
    headers = [(name.strip(), value.strip()) for name, colon, value in fields if colon]
    return start_line, headers, b"".join(body)


def format_record(headers: Headers, block: bytes) -> bytes:
    """Serialize a WARC record, adding the version line, `Content-Length` and record terminator."""
    lines = [
        "WARC/1.1",
        *map(": ".join, headers),
        f"Content-Length: {len(block)}{_RECORD_END}",
    ]
    return b"".join(["\r\n".join(lines).encode(), block, _RECORD_END.encode()])


def digest(content: bytes) -> str:
    """Compute the conventional WARC digest: base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def verify_digest(expected: str, content: bytes) -> bool | None:
    """Check a hex or base32 digest against `content`. Return None for an unknown algorithm."""
    algorithm, _, value = expected.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    if value == actual.hex():
        return True
    return value.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives under `path` as `(file, offset, record)` rows.

    Each file is read by a single task and is limited to 2 GB; records are emitted in small batches.
    `offset` is in uncompressed bytes. To avoid silent data loss, truncated records and unparsed
    bytes between records are also returned, and corrupt compression ends a file with a null record.
    """
    schema = pa.schema(
        {"file": pa.string(), "offset": pa.int64(), "record": pa.binary()}
    )

    def split_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                for offset, record in _iter_records_with_offsets(content.as_buffer()):
                    rows.append({"file": file, "offset": offset, "record": record})
                    buffered_bytes += len(record or b"")
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    schema_ddl = "file string, offset bigint, record binary"
    return files.select("path", "content").mapInArrow(split_archives, schema_ddl)


def write_warc(
    records: DataFrame,
    path: str,
    compression: str = "gzip",
    records_per_file: int = 20_000,
) -> None:
    """Write non-null values of the `record` column as WARC files in the new directory `path`.

    `gzip` compression is applied per file, not per record.
    """
    # The text writer preserves raw bytes and re-appends the record terminator stripped here.
    unterminated = substring("record", 1, length("record") - len(_RECORD_END)).cast(
        "string"
    )
    writer = records.filter(col("record").isNotNull()).select(unterminated).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        path, compression, _RECORD_END
    )


def _iter_records_with_offsets(
    content: pa.Buffer,
) -> Iterator[tuple[int, bytes | None]]:
    stream = io.BufferedReader(pa.BufferReader(content))
    offset = 0
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for record in _iter_records(stream):
            if not record.isspace():
                yield offset, record
            offset += len(record)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield offset, None


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield each record, framed by its `Content-Length`, and any unparsed bytes between records."""
    unparsed = []
    while line := stream.readline():
        if not _VERSION.fullmatch(line):
            unparsed.append(line)
            continue
        if unparsed:
            yield b"".join(unparsed)
        parts, unparsed, remaining = [line], [], 0
        while line.strip():
            parts.append(line := stream.readline())
            if length_match := _CONTENT_LENGTH.fullmatch(line):
                remaining = int(length_match[1]) + len(_RECORD_END)
        while remaining and (part := stream.read(min(remaining, SLICE_BYTES))):
            parts.append(part)
            remaining -= len(part)
        yield b"".join(parts)
    if unparsed:
        yield b"".join(unparsed)
