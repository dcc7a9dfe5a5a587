"""Tests for WARC I/O and WAT/WET derivatives on synthetic records, some deliberately corrupt."""

import base64
import gzip
import hashlib
import json
from email.parser import BytesHeaderParser

import pytest

from tallyhouse.llm.__main__ import main
from tallyhouse.llm.page_content import extract_page_content
from tallyhouse.llm.warc_derivatives import build_derivatives
from tallyhouse.llm.warc_records import read_warc, write_warc
from tests.compare import assert_rows
from tests.llm.samples import with_conflicting_columns

SAMPLE_HTML = (
    "<!DOCTYPE html><title> A &amp; B </title><META name=robots content='none'>"
    "<script>var x = '<p>no</p>'</script><style>p {}</style><!-- <a href=no> -->"
    '<p>Caf&eacute;\n <b>op</b>en<br><a title="a>b" href="/x?a=1&amp;b=2">1 &lt; 2</a>'
).encode()


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def response(
    body, headers="Content-Type: text/html", name="1", kind="response", digest=None
):
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{name}>\r\n"
        "WARC-Date: 2020-01-02T03:04:05Z\r\nWARC-Target-URI: http://a.example/\r\n"
        f"WARC-Payload-Digest: {digest or sha1(body)}\r\ncontent-length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def parse_warc_record(record):
    """Return a record's headers and content block, asserting valid framing and block digest."""
    warc_header, _, rest = record.partition(b"\r\n\r\n")
    headers = BytesHeaderParser().parsebytes(warc_header.removeprefix(b"WARC/1.1\r\n"))
    block = rest[: int(headers["Content-Length"])]
    assert rest == block + b"\r\n\r\n" and headers["WARC-Block-Digest"] == sha1(block)
    return headers, block


@pytest.fixture
def table(frame):
    return lambda records: with_conflicting_columns(
        frame([(r,) for r in records], "record binary")
    )


def test_derivatives_are_linked_and_preserve_source_headers(table):
    source = response(SAMPLE_HTML, "Content-Type: text/html\r\nVia: a\r\nVia: b,\r\n c")
    rows = build_derivatives(table([source, source])).collect()
    assert rows[:2] == rows[2:] and rows[0].source_intact
    (metadata, wat_json), (conversion, text) = (
        parse_warc_record(row.record) for row in rows[:2]
    )
    assert (metadata["WARC-Type"], conversion["WARC-Type"]) == (
        "metadata",
        "conversion",
    )
    assert (
        metadata["WARC-Concurrent-To"]
        == conversion["WARC-Record-ID"]
        != rows[0].record_id
    )
    for headers in (metadata, conversion):
        assert headers["WARC-Refers-To"] == "<urn:test:1>"
        assert headers["WARC-Target-URI"] == "http://a.example/"
        assert headers["WARC-Date"] == "2020-01-02T03:04:05Z"
        assert headers["WARC-Source-Payload-Digest"] == sha1(SAMPLE_HTML)

    assert text.decode() == "A & B\nCafé open\n1 < 2"
    envelope = json.loads(wat_json)["Envelope"]
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert envelope["WARC-Header-Metadata"]["WARC-Payload-Digest"] == sha1(SAMPLE_HTML)
    assert http_metadata["Headers"] == {
        "Content-Type": "text/html",
        "Via": ["a", "b, c"],
    }
    assert http_metadata["HTML-Metadata"] == {
        "Head": {"Title": "A & B", "Metas": [{"name": "robots", "content": "none"}]},
        "Links": [{"path": "A@/href", "url": "/x?a=1&b=2"}],
    }


def test_bodies_are_decompressed_and_decoded(table):
    cases = [
        (b"\xe9", "Content-Type: text/html; charset=latin-1", "é"),
        (b"<meta charset=cp1252>\x80", "Server: x", "€"),
        (b"\xff", "Content-Type: text/html; charset=none", "�"),
        (b"a  <b>", "Content-Type: text/plain", "a  <b>"),
        (gzip.compress(b"<p>x"), "Content-Encoding: gzip", "x"),
        (b"2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n", "Transfer-Encoding: chunked", "abc"),
        (b"", "Server: x", ""),
        (b"<p>x" * 200_000 + b"y", "Server: x", "x\n" * 199_999 + "xy"),
    ]
    rows = build_derivatives(table([response(*case[:2]) for case in cases])).collect()
    texts = [
        parse_warc_record(row.record)[1].decode()
        for row in rows
        if row.warc_type == "conversion"
    ]
    assert texts == [text for *_, text in cases]


def test_handles_malformed_and_unsupported_records(table):
    records = [
        None,
        b"",
        b"junk",
        response(SAMPLE_HTML)[:-30],
        response(b"x", kind="request"),
    ]
    records += [response(b"x", "Content-Type: image/png", digest=sha1(b"y"))]
    records += [response(b"x", "Content-Encoding: br")]
    actual_df = build_derivatives(table(records)).select(
        "warc_type", "source_intact", "error"
    )
    expected = [(None, None, "not a WARC record")] * 3 + [
        (None, None, "record is cut off")
    ]
    expected += [("metadata", False, None)]
    expected += [("metadata", True, "body cannot be unpacked: unknown encoding br")]
    assert_rows(actual_df, expected)
    assert build_derivatives(table([])).isEmpty()


@pytest.mark.parametrize(
    "unit", ["<", "<a ", '<a b="', "<!--", "<script>", "&#9", "<a href=x"]
)
def test_unclosed_markup_takes_linear_time(unit):
    assert extract_page_content(
        "start " + unit * 100_000 + "&#" + "0" * 5000
    ).text.startswith("start")


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_arbitrary_bytes_round_trip_through_warc_files(
    spark, table, chance, tmp_path, compression
):
    bodies = [chance.randbytes(n) for n in range(50)] + [
        response(b"inner"),
        b"\r\n\r\n",
    ]
    records = [response(body, name=n) for n, body in enumerate(bodies)]
    write_warc(table([*records, None]), str(tmp_path / "crawl"), compression)
    actual_df = read_warc(spark, str(tmp_path / "crawl"))
    assert_rows(actual_df.select("record"), [(record,) for record in records])


def test_reader_reports_corrupt_data_and_reads_remaining_records(spark, tmp_path):
    record = response(SAMPLE_HTML)
    size = len(response(SAMPLE_HTML))
    (tmp_path / "plain.warc").write_bytes(record + b"junk\n" + record + record[:40])
    (tmp_path / "members.warc.gz").write_bytes(gzip.compress(record) * 2 + b"junk")
    plain_rows = [
        (0, record),
        (size, b"junk\n"),
        (size + 5, record),
        (2 * size + 5, record[:40]),
    ]
    gzip_rows = [(0, record), (size, record), (2 * size, None)]
    assert_rows(read_warc(spark, str(tmp_path)).drop("file"), plain_rows + gzip_rows)


def test_cli_writes_wat_and_wet_archives(spark, table, tmp_path):
    write_warc(table([response(SAMPLE_HTML)]), str(tmp_path / "crawl"))
    main(["warc", str(tmp_path / "crawl"), str(tmp_path / "out")])
    for subdir, warc_type in (("wat", "metadata"), ("wet", "conversion")):
        (row,) = read_warc(spark, str(tmp_path / "out" / subdir)).collect()
        assert parse_warc_record(row.record)[0]["WARC-Type"] == warc_type
