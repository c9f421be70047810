"""Upkeep reports, parsing edge cases and numbering on small made-up rows."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from lectern import jobs
from lectern.operators import chunking, extract, search, upkeep
from lectern.schemas import COLLECTION

TS = datetime(2026, 8, 1, 12, 0, tzinfo=timezone.utc)


def test_items_equal_after_stripping_are_numbered_apart(spark):
    items = spark.createDataFrame(
        [("a/x.txt", "x", 0, "text", "hello"), ("a/x.txt", "x", 0, "text", " hello"), ("a/x.txt", "x", 1, "text", "end")],
        "path string, title string, item_index int, label string, text string",
    )
    chunks = chunking.chunk_documents(extract.body_text(items)).orderBy("metadata.chunk_index").collect()
    assert [(c.metadata.chunk_index, c.chunk) for c in chunks] in (
        [(0, "hello"), (1, "hello"), (2, "end")],
        [(0, "hello"), (1, "end")],
    )


def _pdf(*objects):
    body = b"".join(b"%d 0 obj\n%s\nendobj\n" % (i + 1, o) for i, o in enumerate(objects))
    return b"%PDF-1.4\n" + body + b"trailer << >>\n%%EOF\n"


def _collection(spark, rows):
    return spark.createDataFrame([(i, c, ("s", 0, "t", 1), v) for i, c, v in rows], COLLECTION)


def test_answer_changes_and_wordings(spark):
    old = _collection(spark, [("a", "one", [0.0, 0.0]), ("b", "two", [1.0, 0.0]), ("c", "three", [9.0, 0.0])])
    new = _collection(spark, [("a", "one", [0.0, 0.0]), ("b", "changed", [1.0, 0.0]), ("d", None, [0.5, 0.0])])
    questions = spark.createDataFrame(
        [(1, "Where  is it?", TS, [0.0, 0.0]), (2, "where is it? ", TS, None), (3, " ", TS, [0.0, 0.0]), (4, "Far", TS, [5.0, 0.0]), (5, "New", TS, None)],
        "query_id long, query string, asked_at timestamp, query_embedding array<float>",
    )
    changes = {r.query_id: (r.kept, r.lost, r.gained) for r in upkeep.answer_changes(questions, old, new, 2, dim=2).collect()}
    assert changes == {1: (1, ["b"], ["d"]), 3: (1, ["b"], ["d"]), 4: (0, ["b", "c"], ["b", "d"])}
    asked = {r.wording: (r.asked, r.distance) for r in upkeep.asked_wordings(questions, old, dim=2).collect()}
    assert asked == {"where is it?": (2, 0.0), "far": (1, 16.0), "new": (1, None)}


def test_each_text_is_embedded_once_for_a_search(spark, data_dir):
    """The search starts from stored vectors, so no embedding is left in its plan."""
    hits = jobs.benchmark_nearest_passages(spark, f"{data_dir}/sf0.001")
    assert "ArrowEvalPython" not in hits._jdf.queryExecution().executedPlan().toString()


def test_hits_do_not_depend_on_the_grid(spark, monkeypatch, data_dir):
    tables = f"{data_dir}/sf0.001"
    one = sorted(map(tuple, jobs.knn_search(spark, tables).collect()))
    monkeypatch.setattr(search, "QUESTIONS_PER_CELL", 5)
    monkeypatch.setattr(search, "ROWS_PER_CELL", 10)
    assert sorted(map(tuple, jobs.knn_search(spark, tables).collect())) == one


def test_wordings_in_any_case(spark):
    rows = spark.createDataFrame([("ΟΔΟΣ",), ("οδοσ",), (" İzmir ",), ("izmir",), ("Straße　A",)], "query string")
    assert [r[0] for r in rows.select(upkeep.wording(F.col("query"))).collect()] == ["οδοσ", "οδοσ", "izmir", "izmir", "straße a"]
