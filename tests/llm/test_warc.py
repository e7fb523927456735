"""Tests for reading and writing WARC files. All pages and archives are synthetic."""

import base64
import gzip
import hashlib
import zlib
from datetime import datetime, timezone

import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, create_df
from windrow.llm import warc

WARC_LIKE_PAYLOAD = "<p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\né\x00WARC/1.WARC/1."
PAGES = [
    (5, "https://example.org/b", "<p>same</p>"),
    (2, "https://example.org/a", "<p>same</p>"),
    (None, "https://example.org/no-id", "<p>same</p>"),
    (5, "https://example.org/b", "<p>same</p>"),
    (5, "https://example.org/b", "<p>same id, other payload</p>"),
    (7, None, None),
    (8, "https://example.org/é WARC/1.\r\nWARC-Type: forged", ""),
    (9, "https://example.org/tie", WARC_LIKE_PAYLOAD),
    (9, "https://example.org/tie", WARC_LIKE_PAYLOAD),
    (10, "https://example.org/c", WARC_LIKE_PAYLOAD),
]
COLUMNS = [
    "page_id",
    "record_type",
    "refers_to",
    "payload_bytes",
    "payload_digest",
    "payload",
]


def write(spark, folder, rows, **options) -> str:
    pages_df = with_conflicting_columns(
        create_df(spark, rows, "page_id BIGINT, url STRING, html STRING")
    )
    warc.write_archives(pages_df, str(folder / "archives"), **options)
    return str(folder / "archives")


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected_rows(rows, min_bytes=0):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        first_id = min(
            other_id
            for other_id, _, other_html in rows
            if other_id is not None and (other_html or "") == (html or "")
        )
        type_and_reference = (
            ("response", None)
            if page_id == first_id or len(payload) < min_bytes
            else ("revisit", first_id)
        )
        yield page_id, *type_and_reference, len(payload), sha1(payload), payload


@pytest.mark.parametrize("min_bytes", [0, 12])
def test_round_trip_preserves_all_pages(spark, tmp_path, min_bytes):
    folder = write(
        spark, tmp_path, PAGES, min_revisit_bytes=min_bytes, records_per_file=3
    )
    actual_df = warc.resolve_revisits(warc.read_archives(spark, folder))
    assert_same_rows(actual_df.select(COLUMNS), expected_rows(PAGES, min_bytes))


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "https://example.org/", "long " * 3_500_000), *PAGES[:2]]],
    ids=len,
)
def test_handles_empty_input_and_large_page(spark, tmp_path, rows):
    actual_df = warc.resolve_revisits(
        warc.read_archives(spark, write(spark, tmp_path, rows), payloads=False)
    )
    assert_same_rows(
        actual_df.select(COLUMNS[:-1]), [row[:-1] for row in expected_rows(rows)]
    )


def test_each_record_is_a_gzip_member_and_revisits_omit_payload(spark, tmp_path):
    write(
        spark,
        tmp_path,
        PAGES[:2],
        captured_at=datetime(2026, 4, 1, tzinfo=timezone.utc),
    )
    records = []
    for data in (path.read_bytes() for path in tmp_path.glob("archives/*.warc.gz")):
        while data:
            decompressor = zlib.decompressobj(wbits=31)
            header, _, block = (
                decompressor.decompress(data).decode().partition("\r\n\r\n")
            )
            version, *lines = header.split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            assert (
                decompressor.eof,
                version,
                block[int(fields["Content-Length"]) :],
            ) == (True, "WARC/1.1", "\r\n\r\n")
            records.append(fields | {"block": block})
            data = decompressor.unused_data
    response, revisit = sorted(records, key=lambda record: record["WARC-Type"])
    assert "<p>same</p>" in response["block"] and "<p>" not in revisit["block"]
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == "https://example.org/a"
    assert (revisit["WARC-Profile"], revisit["WARC-Date"]) == (
        warc.REVISIT_PROFILE,
        "2026-04-01T00:00:00Z",
    )


def build_external_record(
    record_type: str, record_id: int, payload: bytes, digest_input: bytes
) -> bytes:
    block = b"HTTP/1.0 200 OK\r\n\r\n" + payload
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <urn:x:{record_id}>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
    header += f"WARC-Payload-Digest: sha1:{sha1(digest_input)}\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_revisits_from_external_writers_are_resolved_by_digest(spark, tmp_path):
    records = [("request", 0, b"", b""), ("response", 1, b"x", b"x")]
    records += [("revisit", 2, b"", b"x"), ("revisit", 3, b"", b"?")]
    (tmp_path / "crawl.warc.gz").write_bytes(
        gzip.compress(b"".join(build_external_record(*record) for record in records))
    )
    actual_df = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path))).select(
        "record_id", "payload"
    )
    assert_same_rows(
        actual_df, [("<urn:x:1>", b"x"), ("<urn:x:2>", b"x"), ("<urn:x:3>", None)]
    )


@pytest.mark.parametrize(
    "stated, kept, message",
    [(b"other", None, "match its digest"), (b"text", -6, "ends within")],
)
def test_reading_corrupt_archive_raises(spark, tmp_path, stated, kept, message):
    (tmp_path / "broken.warc.gz").write_bytes(
        gzip.compress(build_external_record("response", 1, b"text", stated)[:kept])
    )
    with pytest.raises(Exception, match=message):
        warc.read_archives(spark, str(tmp_path)).collect()
