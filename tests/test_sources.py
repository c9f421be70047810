"""Parsing landed files, parse failures, snapshot round trips and ingest laws."""

from __future__ import annotations

import math
import os
import zlib
from datetime import datetime, timedelta, timezone

import pytest
from lectern.schemas import FILES, HISTORY
from lectern.sources import files as landed
from lectern.sources import history as hist
from lectern.sources.commits import append_history_once
from lectern.sources.files import read_landing_files

TS = datetime(2026, 8, 1, 12, 0, tzinfo=timezone.utc)


def _pdf(stream: bytes, flate: bool = False) -> bytes:
    # A minimal one-page PDF made up for the test.
    data = zlib.compress(stream) if flate else stream
    filt = b" /Filter /FlateDecode" if flate else b""
    return (
        b"%PDF-1.4\n1 0 obj\n<< /Type /Catalog /Pages 2 0 R >>\nendobj\n"
        b"5 0 obj\n<< /Length " + str(len(data)).encode() + filt + b" >>\nstream\n" + data + b"\nendstream\nendobj\n"
        b"trailer\n<< /Root 1 0 R >>\n%%EOF\n"
    )


def _pages(drawn: list[bytes], order: list[int]) -> bytes:
    # Made-up PDF whose page tree shows the drawn streams in another order than the file has them.
    head = b"%PDF-1.4\n1 0 obj\n<< /Type /Catalog /Pages 2 0 R >>\nendobj\n"
    kids = b" ".join(b"%d 0 R" % (10 + i) for i in order)
    head += b"2 0 obj\n<< /Type /Pages /Kids [" + kids + b"] /Count %d >>\nendobj\n" % len(order)
    for i, data in enumerate(drawn):
        head += b"%d 0 obj\n<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>\nendobj\n" % (10 + i, 50 + i)
        head += b"%d 0 obj\n<< /Length %d >>\nstream\n" % (50 + i, len(data)) + data + b"\nendstream\nendobj\n"
    return head + b"trailer\n<< /Root 1 0 R >>\n%%EOF\n"


def test_every_file_of_a_folder(spark, tmp_path):
    """Empty files, hidden names and deep folders, with times to the microsecond."""
    at = {"a/_notes.txt": 5, "a/b/c/empty.txt": 6, ".hidden.html": 7, "ñ x.txt": 8, "big.pdf": 9}
    for name, micro in at.items():
        file = tmp_path / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(b"" if "empty" in name else name.encode() * (9_000_000 if "big" in name else 1))
        os.utime(file, ns=(0, 1_780_000_000_000_000_000 + micro * 1000))
    read = read_landing_files(spark, str(tmp_path))
    assert read.columns == ["path", "modificationTime", "length", "content"]
    found = {r.path: (r.modificationTime.microsecond, r.length, bytes(r.content)) for r in read.collect()}
    assert found == {f"{tmp_path}/{n}": (m, len(b := (tmp_path / n).read_bytes()), b) for n, m in at.items()}
    after = datetime.fromtimestamp(1_780_000_000, timezone.utc) + timedelta(microseconds=6)
    late = read_landing_files(spark, str(tmp_path), glob="*.txt", modified_after=after)
    assert [r.path for r in late.select("path").collect()] == [f"{tmp_path}/ñ x.txt"]
    (tmp_path / "none").mkdir()
    assert read_landing_files(spark, f"file:{tmp_path}/none").collect() == []


def _files(spark, rows):
    return spark.createDataFrame([(p, TS, len(c), c) for p, c in rows], FILES)


def test_text_files_and_failures(spark):
    # Made-up files, some deliberately broken: Latin-1 bytes, an empty file, a truncated PDF.
    files = _files(
        spark,
        [
            ("s3a://b/x/Notes.TXT", "\ufeffuno\r\ndos\n\ntres\n".encode()),
            ("s3a://b/y/latin.txt", "caf\xe9".encode("latin-1")),
            ("s3a://b/y/empty.txt", b""),
            ("s3a://b/y/a.docx", b"PK\x03\x04"),
            ("s3a://b/y/cut.pdf", b"%PDF-1.4\n1 0 obj"),
            ("s3a://b/y/_hidden.html", b"<p>ok</p>"),
        ],
    )
    items = sorted((r.item_index, r.text, r.title, r.label) for r in landed.parse_text_files(files).collect())
    assert items == [(0, "uno\r", "Notes", "text"), (1, "dos", "Notes", "text"), (2, "", "Notes", "text"),
                     (3, "tres", "Notes", "text"), (4, "", "Notes", "text")]
    reasons = {r.path.rsplit("/", 1)[-1]: r.reason for r in landed.parse_failures(files).collect()}
    assert reasons == {"latin.txt": "encoding", "empty.txt": "empty", "a.docx": "unsupported", "cut.pdf": "unreadable"}
    listed = {r.file_name: (r.extension, r.content_md5) for r in landed.list_source_files(files).collect()}
    assert listed["Notes.TXT"][0] == "txt" and listed["_hidden.html"][0] == "html"
    assert listed["empty.txt"][1] == "d41d8cd98f00b204e9800998ecf8427e"


def test_commit_unit_runs_once(spark, scratch):
    path = f"{scratch}/history-once"
    recs = spark.createDataFrame([("a", "x", None, TS, "2026-08-01", [0.0] * 64)], HISTORY)
    assert append_history_once(spark, recs, path, "unit-1")
    assert not append_history_once(spark, recs, path, "unit-1")
    assert hist.read_history(spark, path).count() == 1


def test_items_of_few_files_are_held_at_a_time():
    import pyarrow as pa

    n = 10 * landed.FILES_AT_ONCE
    columns = {"path": [f"{i}.x" for i in range(n)], "_title": ["t"] * n, "_ext": ["x"] * n, "content": [b"a"] * n}
    parse = landed._parse_batches({"x": lambda: lambda content: [("text", "a"), ("text", "b")]})
    found = list(parse([pa.RecordBatch.from_pydict(columns)]))
    assert len(found) == 10 and {b.num_rows for b in found} == {2 * landed.FILES_AT_ONCE}
