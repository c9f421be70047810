"""Body text, chunk numbering, ids and metadata, records and empty documents."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from lectern.functions.splitter import split_text
from lectern.operators import chunking, extract

ITEMS = "path string, title string, item_index int, label string, text string"


def test_body_text_worked_example(spark):
    rows = [
        ("in/a.pdf", "a", 0, "title", "Report"),
        ("in/a.pdf", "a", 1, "text", "  First paragraph.\n"),
        ("in/a.pdf", "a", 2, "text", " \t "),
        ("in/a.pdf", "a", 3, "list_item", "A bullet"),
        ("in/a.pdf", "a", 4, "text", "¿Qué pasó?"),
        ("in/a.pdf", "a", 4, "text", "¿Qué pasó?"),  # exact repeat counts once
        ("in/a.pdf", "a", 5, "Text", "wrong case label"),
        ("in/a.pdf", "a", 6, None, "null label"),
        ("in/a.pdf", "a", 7, "text", None),
        ("in/a.pdf", "a", 8, "text", "​zero width stays　"),
    ]
    out = sorted(
        (r.item_index, r.text) for r in extract.body_text(spark.createDataFrame(rows, ITEMS)).collect()
    )
    assert out == [(1, "First paragraph."), (4, "¿Qué pasó?"), (8, "​zero width stays")]


def test_numbering_ids_and_metadata(spark):
    rows = [("in/2024/report.pdf", "report", 0, "text", "aaa bbb ccc ddd"), ("in/2024/report.pdf", "report", 1, "text", "xy")]
    body = extract.body_text(spark.createDataFrame(rows, ITEMS))
    out = sorted(
        (r.id, r.chunk, r.metadata.chunk_index, r.metadata.chunk_size, r.metadata.source, r.metadata.title)
        for r in chunking.chunk_documents(body, 8, 0).collect()
    )
    assert out == [
        ("report.pdf_chunk_0", "aaa bbb", 0, 7, "report.pdf", "report"),
        ("report.pdf_chunk_1", "ccc ddd", 1, 7, "report.pdf", "report"),
        ("report.pdf_chunk_2", "xy", 2, 2, "report.pdf", "report"),
    ]


def test_numbering_across_blocks_with_gaps_and_same_names(spark):
    # Item indexes with gaps, spanning several numbering blocks, in two folders with one file name.
    texts = {i * 3: " ".join(f"w{i}x{j}" for j in range(i % 5 + 1)) for i in range(700)}
    rows = [(f"{folder}/doc.txt", "doc", i, "text", t) for folder in ("a", "b") for i, t in texts.items()]
    chunks = chunking.chunk_documents(extract.body_text(spark.createDataFrame(rows, ITEMS)), 12, 4)
    got = sorted((r.path, r.metadata.chunk_index, r.chunk) for r in chunks.collect())
    expected = []
    for folder in ("a", "b"):
        n = 0
        for i in sorted(texts):
            for c in split_text(texts[i], 12, 4):
                expected.append((f"{folder}/doc.txt", n, c))
                n += 1
    assert got == sorted(expected)
    ids = [r.id for r in chunks.collect()]
    assert len(ids) == 2 * len(set(ids))  # same-named files give equal ids; both kept


def test_chunk_records_stamp_one_time_and_utc_date(spark):
    rows = [("x/n.txt", "n", 0, "text", "hola mundo")]
    chunks = chunking.chunk_documents(extract.body_text(spark.createDataFrame(rows, ITEMS)))
    ts = datetime(2026, 12, 31, 23, 30, tzinfo=timezone.utc)
    rec = chunking.chunk_records(chunks, ts).collect()
    assert len(rec) == 1
    assert rec[0].processed_dt == "2026-12-31"
    assert len(rec[0].embeddings) == 64
    with pytest.raises(ValueError):
        chunking.chunk_records(chunks, datetime(2026, 1, 1))


def test_empty_documents(spark):
    rows = [
        ("p/a.pdf", "a", 0, "title", "Only a title"),
        ("p/a.pdf", "a", 1, "text", "   "),
        ("p/a.pdf", "a", 1, "text", "   "),
        ("p/b.pdf", "b", 0, "text", "body"),
        ("p/c.pdf", "c", 0, "page_footer", "footer"),
    ]
    out = sorted((r.path, r.n_items) for r in extract.empty_documents(spark.createDataFrame(rows, ITEMS)).collect())
    assert out == [("p/a.pdf", 2), ("p/c.pdf", 1)]


def test_split_chunks_positions(spark):
    rows = [("p/a.txt", "a", 3, "text", "One two. Three four. Five.")]
    out = chunking.split_chunks(extract.body_text(spark.createDataFrame(rows, ITEMS)), 15, 0).collect()
    assert sorted((r.item_index, r.pos, r.chunk) for r in out) == [
        (3, 0, "One two"),
        (3, 1, ". Three four"),
        (3, 2, ". Five."),
    ]


def test_distinct_items_at_one_position_are_both_numbered(spark):
    # Two different texts delivered under the same item position of one document.
    rows = [("p/a.txt", "a", 0, "text", "first"), ("p/a.txt", "a", 1, "text", "alpha"), ("p/a.txt", "a", 1, "text", "beta")]
    out = chunking.chunk_documents(extract.body_text(spark.createDataFrame(rows, ITEMS))).collect()
    assert sorted(r.metadata.chunk_index for r in out) == [0, 1, 2]
    assert sorted(r.chunk for r in out) == ["alpha", "beta", "first"]
    assert [r.chunk for r in out if r.metadata.chunk_index == 0] == ["first"]
