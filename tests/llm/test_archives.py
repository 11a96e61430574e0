"""Web archives: an exact round trip, and records that must be refused. The pages are made up."""

from __future__ import annotations

import base64
import hashlib
import io

import pytest

from mempulse.llm.warc import CorruptArchive, format_record, parse_record, read_archive, read_archives, write_archive, write_archives

from .rows import folder

PAGES = [
    (1, "http://a.example/", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "http://b.example/\r\nX: 1", None),
    (4, "", ""), (5, "http://c.example/", "<p>é \U0001f600</p>\r\n\r\n" * 40_000), (6, "u", "<p>same</p>"),
    (None, "no id", "<p>own</p>"),
]


def test_round_trip(spark):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    got = {r.page_id: r for r in read_archives(write_archives(pages.repartition(3), folder())).collect()}
    latest = {1: 6, 2: 6, 3: 4}
    for page_id, _, html in PAGES:
        payload, row = (html or "").encode(), got.pop(page_id)
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == ("revisit" if page_id in latest else "response", latest.get(page_id))
        assert row.payload == (None if page_id in latest else payload)
    assert not got
    assert read_archives(write_archives(pages.limit(0), folder())).count() == 0


def _record() -> bytes:
    digest = hashlib.sha1(b"hello").hexdigest()
    return format_record({"page_id": 1, "url": "u", "payload": b"hello", "digest": digest, "refers_to": None})


@pytest.mark.parametrize(
    "old, new",
    [(b"hello", b"jello"), (b"WARC/1.1", b"HTTP/1.1"), (b"WARC-Date", b"Date"), (b"Content-Length: 5", b"Content-Length: 4"),
     (b"urn:page:1", b"urn:x:1"), (b"\r\n\r\nhello", b"\r\nhello"), (b"response\r\nWARC-Record", b"revisit\r\nWARC-Record")],
)
def test_invalid_records_are_refused(old, new):
    assert parse_record(_record())["payload"] == b"hello"
    with pytest.raises(CorruptArchive):
        parse_record(_record().replace(old, new))


def test_cut_off_archives_are_refused():
    out = io.BytesIO()
    write_archive(out, [_record()] * 3)
    assert list(read_archive(io.BytesIO(out.getvalue()))) == [_record()] * 3
    for data in (out.getvalue()[:-5], out.getvalue()[1:], b""):
        with pytest.raises(CorruptArchive):
            list(read_archive(io.BytesIO(data)))
