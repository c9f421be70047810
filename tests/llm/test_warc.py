"""WARC archives by an exact round trip."""

from __future__ import annotations

import base64
import gzip
import hashlib
from pathlib import Path

from lectern.llm import warc

PAGES = [
    (1, "http://a/1", "<p>same</p>"),
    (2, "http://a/2", "<p>same</p>"),
    (3, "http://b/\r\nWARC-Type: x", "line\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nforged"),
    (4, None, "é" * 5000 + "\r\n\r\n"),
    (5, "u", None),
    (6, "u", ""),
    (7, "u", "<p>same</p>"),
    (8, "u", "\r\n\r\n\r\n"),
    (9, "u", "x" * 300_000),
    (None, "u", "<p>same</p>"),
    (None, "u", "alone"),
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def expected(pages, least):
    last = {}
    for page, _, html in pages:
        if page is not None:
            last[html or ""] = max(last.get(html or "", page), page)
    rows = []
    for page, _, html in pages:
        size, original = len((html or "").encode()), last.get(html or "")
        revisit = size >= least and original is not None and original != page
        rows.append((page, size, digest(html), "revisit" if revisit else "response", original if revisit else None))
    return sorted(rows, key=str)


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string").selectExpr("*", "'x' as digest")
    for least in (0, 12):
        path = f"{tmp_path}/archive-{least}"
        archive_id = warc.write_archives(pages.repartition(3), path, min_revisit_bytes=least)
        records = warc.read_archives(spark, path, archive_id)
        assert sorted(map(tuple, warc.resolve_revisits(records).collect()), key=str) == expected(PAGES, least)
        payloads = {r.page_id: bytes(r.payload) for r in records.where("record_type = 'response'").collect()}
        assert payloads[3] == PAGES[2][2].encode() and payloads[4] == PAGES[3][2].encode() and payloads[8] == b"\r\n\r\n\r\n"


REQUIRED = {b"WARC-Type", b"WARC-Record-ID", b"WARC-Date", b"Content-Length"}
REQUIRED_BY_TYPE = {
    b"warcinfo": {b"Content-Type"},
    b"response": {b"WARC-Target-URI", b"WARC-Payload-Digest", b"Content-Type"},
    b"revisit": {b"WARC-Target-URI", b"WARC-Payload-Digest", b"WARC-Profile", b"WARC-Refers-To"},
}


def test_files_are_archives(spark, tmp_path):
    """Every record starts with its version line, ends where its length says and has the headers of its type."""
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string")
    archives = [warc.write_archives(pages.coalesce(1), f"{tmp_path}/archive-{n}") for n in (1, 2)]
    records = []
    for file in Path(tmp_path).glob("archive-*/part-*"):
        raw = gzip.decompress(file.read_bytes())
        while raw:
            header, _, rest = raw.partition(b"\r\n\r\n")
            version, *lines = header.split(b"\r\n")
            assert version == b"WARC/1.1"
            fields = dict(line.split(b": ", 1) for line in lines)
            assert len(fields) == len(lines) and REQUIRED | REQUIRED_BY_TYPE[fields[b"WARC-Type"]] <= set(fields)
            size = int(fields[b"Content-Length"])
            assert rest[size : size + 4] == b"\r\n\r\n"
            raw = rest[size + 4 :]
            records.append(fields)
    assert len(records) == 2 * (len(PAGES) + 1)
    ids = {r[b"WARC-Record-ID"] for r in records}
    assert len(ids) == len(records)
    assert {b"<urn:uuid:%s>" % a.encode() for a in archives} == {r[b"WARC-Warcinfo-ID"] for r in records if b"WARC-Warcinfo-ID" in r} <= ids
    assert {r[b"WARC-Refers-To"] for r in records if b"WARC-Refers-To" in r} <= ids
