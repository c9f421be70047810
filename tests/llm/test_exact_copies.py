"""Exact duplicates against SQL and plain grouping."""

from __future__ import annotations

import hashlib

import pytest

from lectern.llm import exact_copies


def plain(rows):
    fold = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    groups = {}
    for row in rows:
        groups.setdefault(fold(row[1]), []).append(row[0])
    out = []
    for row in rows:
        ids = groups[fold(row[1])]
        keep = max((i for i in ids if i is not None), default=None)
        out.append((row[0], keep, len(ids), row[0] == keep, hashlib.sha256(fold(row[1]).encode()).hexdigest()))
    return out


def sort(rows):
    return sorted(rows, key=lambda t: tuple((x is None, x) for x in t))


@pytest.mark.parametrize("table_bytes", [10, 3000, 64_000_000])
def test_groups_whatever_the_table_holds(odd_docs, odd_rows, table_bytes):
    """Small tables force texts to be partitioned again and again."""
    docs = odd_docs.where("doc_id < 20 or doc_id > 75 or doc_id is null") if table_bytes == 10 else odd_docs
    rows = [r for r in odd_rows if table_bytes > 10 or r[0] is None or r[0] < 20 or r[0] > 75]
    found = exact_copies.exact_copies(docs.repartition(3), table_bytes=table_bytes)
    assert sort(map(tuple, found.collect())) == sort(plain(rows))


def test_one_document_per_text_stays_whole(odd_docs, odd_rows):
    kept = exact_copies.without_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    expected = {r[1:] for r in plain(odd_rows)}
    assert kept.count() == len({r[3] for r in expected})
    ids = {r.doc_id for r in kept.collect()}
    assert ids == {r[0] for r in expected}


def test_no_documents(no_docs):
    assert exact_copies.exact_copies(no_docs).collect() == []
    assert exact_copies.without_copies(no_docs).collect() == []


def test_more_texts_need_no_more_rounds(spark, monkeypatch):
    """Each round gets as many buckets as the texts that are left need."""
    rounds, saved = [], exact_copies.saved
    monkeypatch.setattr(exact_copies, "saved", lambda *a: rounds.append(1) or saved(*a))
    for number in (200, 2000):
        docs = spark.createDataFrame([(i, f"text {i:06d} " * 3) for i in range(number)], "doc_id bigint, text string")
        rounds.clear()
        assert exact_copies.groups_of_copies(docs, table_bytes=1500).count() == number
        assert len(rounds) <= 3
