"""Derive metadata (WAT) and plain-text (WET) records from WARC response records."""

import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.batches import iter_slices
from tallyhouse.llm.page_content import PageContent, extract_page_content
from tallyhouse.llm.warc_records import (
    Headers,
    digest,
    verify_digest,
    format_record,
    read_warc,
    split_message,
    write_warc,
)
from tallyhouse.scratch import write_scratch_table

_DERIVATIVE_SCHEMA = (
    "warc_type string, record_id string, refers_to string, target_uri string, warc_date string, "
    "source_digest string, source_intact boolean, block_digest string, content_length bigint, "
    "record binary, error string"
)
_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}
_HTML_TYPES = ("text/html", "application/xhtml+xml", "")
_CHARSET = re.compile(rb"""(?i)charset\s*=\s*["']?([\w-]+)""")
_CHUNK_SIZE = re.compile(rb"\s*+([0-9a-fA-F]{1,15})[^\n]*\n")

# Bodies that decompress past this limit are reported as errors to avoid exhausting worker memory.
_MAX_DECOMPRESSED_BYTES = 256 << 20


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build `metadata` and `conversion` records for each response in the binary `record` column.

    Both reference the response in `WARC-Refers-To`, copy its target URI, date and payload digest,
    and include their own block digest; the metadata record also references the conversion record.
    The metadata block is JSON with all source WARC and HTTP headers plus the page's title, meta
    tags and links. The conversion block is the page text in UTF-8. Record ids are deterministic,
    so task retries and duplicate rows produce identical records. No shuffle is required.

    Each row holds the serialized `record`, ready for `write_warc`, and its main headers as columns.
    `source_intact` indicates whether the source digests match, and is null if none are declared.
    An empty page yields an empty conversion. A non-text body yields only the metadata record, as
    does an undecodable body, which also sets `error`. A null, malformed or truncated record yields
    one row with only `error` set. Non-response records are skipped.
    """
    schema = StructType.fromDDL(_DERIVATIVE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_slices(batch["record"]):
                sources = batch["record"][batch_slice].to_pylist()
                rows = [
                    row for source in sources for row in _derive_records(source or b"")
                ]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return records.select("record").mapInArrow(derive_batches, schema)


def derive_archives(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write derivatives of the archives in `input_dir` to new `wat` and `wet` output directories.

    Returns record counts by type and error.
    """
    derived = write_scratch_table(
        build_derivatives(read_warc(spark, input_dir)), "derivatives"
    )
    for subdir, warc_type in (("wat", "metadata"), ("wet", "conversion")):
        write_warc(
            derived.where(derived.warc_type == warc_type), f"{output_dir}/{subdir}"
        )
    return derived.groupBy("warc_type", "error").count()


def _derive_records(source: bytes) -> list[dict]:
    version, headers, body = split_message(source)
    warc_fields = _index_headers(headers)
    has_length = re.fullmatch("[0-9]{1,18}", warc_fields.get("content-length", ""))
    if not version.startswith("WARC/") or not has_length:
        return [{"error": "not a WARC record"}]
    if warc_fields.get("warc-type") != "response":
        return []
    length = int(warc_fields["content-length"])
    if len(body) < length or not warc_fields.get("warc-record-id"):
        return [
            {"error": "record is cut off" if len(body) < length else "record has no id"}
        ]

    block = body[:length]
    is_http = block.startswith(b"HTTP/")
    status, http_headers, payload = split_message(block) if is_http else ("", [], block)
    digest_checks = {
        verify_digest(warc_fields.get("warc-block-digest", ""), block),
        verify_digest(warc_fields.get("warc-payload-digest", ""), payload),
    } - {None}
    provenance = {
        "refers_to": warc_fields["warc-record-id"],
        "target_uri": warc_fields.get("warc-target-uri"),
        "warc_date": warc_fields.get("warc-date"),
        "source_digest": warc_fields.get("warc-payload-digest") or digest(payload),
        "source_intact": all(digest_checks) if digest_checks else None,
    }
    try:
        content = _extract_content(
            payload, _index_headers(http_headers) if is_http else warc_fields
        )
    except (ValueError, zlib.error) as error:
        content, provenance["error"] = None, f"body cannot be unpacked: {error}"

    response = {"Status-Line": status, "Headers": _headers_to_json_object(http_headers)}
    response |= {
        "Entity-Length": len(payload),
        "Entity-Digest": provenance["source_digest"],
    }
    conversions = []
    if content:
        page = {
            "Head": {"Title": content.title, "Metas": content.metas},
            "Links": content.links,
        }
        response["HTML-Metadata"] = page
        conversions.append(
            _build_derivative_record(
                "conversion", content.text.encode(), provenance, []
            )
        )
    envelope = {
        "Format": version,
        "WARC-Header-Metadata": _headers_to_json_object(headers),
        "Payload-Metadata": {"HTTP-Response-Metadata": response},
    }
    extra_headers = [
        ("WARC-Concurrent-To", conversion["record_id"]) for conversion in conversions
    ]
    metadata = json.dumps({"Envelope": envelope}).encode()
    return [
        _build_derivative_record("metadata", metadata, provenance, extra_headers),
        *conversions,
    ]


def _build_derivative_record(
    warc_type: str, block: bytes, provenance: dict, extra_headers: Headers
) -> dict:
    block_digest = digest(block)
    uuid_name = f"{provenance['refers_to']} {warc_type} {block_digest}"
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>"
    headers = [
        ("WARC-Type", warc_type),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", provenance["warc_date"]),
        ("WARC-Target-URI", provenance["target_uri"]),
        ("WARC-Refers-To", provenance["refers_to"]),
        *extra_headers,
        ("WARC-Source-Payload-Digest", provenance["source_digest"]),
        ("WARC-Block-Digest", block_digest),
        ("Content-Type", _CONTENT_TYPES[warc_type]),
    ]
    return provenance | {
        "warc_type": warc_type,
        "record_id": record_id,
        "block_digest": block_digest,
        "content_length": len(block),
        "record": format_record([header for header in headers if header[1]], block),
    }


def _index_headers(headers: Headers) -> dict[str, str]:
    return {name.lower(): value for name, value in reversed(headers)}


def _headers_to_json_object(headers: Headers) -> dict[str, str | list[str]]:
    """Convert headers to a JSON object, collecting the values of repeated headers into lists."""
    grouped = {}
    for name, value in headers:
        grouped.setdefault(name, []).append(value)
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in grouped.items()
    }


def _extract_content(payload: bytes, headers: dict[str, str]) -> PageContent | None:
    """Decode the payload and extract its page content. Return None for non-text media types."""
    content_type = headers.get("content-type", "")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in _HTML_TYPES and not media_type.startswith("text/"):
        return None
    if "chunked" in headers.get("transfer-encoding", "").lower():
        payload = _decode_chunked(payload)
    body = _decompress(payload, headers.get("content-encoding", "").lower())
    charset = _CHARSET.search(content_type.encode()) or _CHARSET.search(body, 0, 1024)
    try:
        text = body.decode(charset[1].decode() if charset else "utf-8", "replace")
    except (LookupError, UnicodeError):
        text = body.decode(errors="replace")
    # Some codecs produce lone surrogates, which cannot be encoded as UTF-8.
    text = text.encode(errors="replace").decode("utf-8-sig")
    return (
        extract_page_content(text)
        if media_type in _HTML_TYPES
        else PageContent("", text, [], [])
    )


def _decode_chunked(payload: bytes) -> bytes:
    """Decode chunked transfer encoding if present. Many crawlers decode it but keep the header."""
    chunks, offset = [], 0
    while (size_match := _CHUNK_SIZE.match(payload, offset)) and (
        size := int(size_match[1], 16)
    ):
        offset = size_match.end() + size
        chunks.append(payload[size_match.end() : offset])
    return b"".join(chunks) if chunks or size_match else payload


def _decompress(body: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity"):
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown encoding {encoding}")
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
    decompressed = decompressor.decompress(body, _MAX_DECOMPRESSED_BYTES)
    if decompressor.unconsumed_tail:
        raise ValueError(f"more than {_MAX_DECOMPRESSED_BYTES} bytes")
    return decompressed
