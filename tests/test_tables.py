"""Laws of the tie-tolerant and approximate queries on the small and odd tables."""

from __future__ import annotations

import math

import pytest

from lectern import jobs


def _key(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_key(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_key(x) for x in v)
    return v


def _row(r, cols):
    return tuple(_key(r[c]) for c in cols)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latest_per_id_laws(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    history = spark.read.parquet(f"{tables}/chunk_history.parquet").collect()
    cols = ["id", "processed_at", "processed_dt", "chunk", "metadata", "embeddings"]
    rows = {_row(r, cols) for r in history}
    newest = {}
    for r in history:
        t = r["processed_at"]
        if r["id"] not in newest or (t is not None and (newest[r["id"]] is None or t > newest[r["id"]])):
            newest[r["id"]] = t
    view = jobs.latest_per_id(spark, tables).collect()
    assert len(view) == len({r["id"] for r in history})
    for r in view:
        assert _row(r, cols) in rows
        assert r["processed_at"] == newest[r["id"]]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ann_search_laws_and_recall(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    exact = jobs.knn_search(spark, tables).collect()
    approx = jobs.ann_search(spark, tables).collect()
    kth = {}
    for r in exact:
        kth[r.query_id] = max(kth.get(r.query_id, 0.0), r.distance)
    by_q = {}
    for r in approx:
        by_q.setdefault(r.query_id, []).append(r)
    assert set(by_q) == set(kth)
    shares = []
    for q, hits in by_q.items():
        hits.sort(key=lambda r: r.rank)
        assert [h.rank for h in hits] == list(range(1, len(hits) + 1))
        assert len({h.id for h in hits}) == len(hits) == 3
        assert all(a.distance <= b.distance for a, b in zip(hits, hits[1:]))
        shares.append(sum(h.distance <= kth[q] * (1 + 1e-9) for h in hits) / len(hits))
    assert sum(shares) / len(shares) >= 0.9


def test_approximate_summaries_within_bounds(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    history = spark.read.parquet(f"{tables}/chunk_history.parquet").collect()
    exact = {}
    for r in history:
        if r["id"] is not None:
            exact.setdefault(r["processed_dt"], set()).add(r["id"])
    for r in jobs.approx_history_summary(spark, tables).collect():
        n = len(exact.get(r.processed_dt, ()))
        assert abs(r.approx_ids - n) <= max(2, 0.05 * n)
    lengths = sorted(len(r["chunk"]) for r in history if r["chunk"] is not None)
    q = jobs.chunk_length_quantiles(spark, tables).collect()[0]
    assert q.n == len(lengths) and q.max_len == lengths[-1]
    for p, v in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
        below = sum(x < v for x in lengths)
        at_most = sum(x <= v for x in lengths)
        assert below <= (p + 0.01) * len(lengths) and at_most >= (p - 0.01) * len(lengths)


def test_chunk_overlap_audit_against_pairs(spark):
    from lectern.operators import audit, extract

    rows = [("d/a.txt", "a", 0, "text", "aaa bbb ccc ddd eee"), ("d/a.txt", "a", 1, "text", "fff"), ("d/b.txt", "b", 0, "text", "x")]
    items = spark.createDataFrame(rows, "path string, title string, item_index int, label string, text string")
    got = {r.path: r for r in audit.chunk_overlap_audit(extract.body_text(items), 8, 4).collect()}
    # chunks of a.txt: "aaa bbb", "bbb ccc", "ccc ddd", "ddd eee", "fff"; shared: 3, 3, 3, 0
    assert got["d/a.txt"].chunks == 5 and got["d/a.txt"].pairs == 4
    assert got["d/a.txt"].max_shared == 3 and abs(got["d/a.txt"].mean_shared - 2.25) < 1e-9
    assert got["d/b.txt"].pairs == 0 and got["d/b.txt"].max_shared == 0


def test_answer_source_diversity(spark):
    from lectern.operators import search

    hits = spark.createDataFrame(
        [(1, 1, "a", "x", "s1", 0.1), (1, 2, "b", "y", "s1", 0.2), (1, 3, "c", "z", "s2", 0.3), (2, 1, "a", "x", None, 0.1)],
        "query_id long, rank int, id string, chunk string, source string, distance double",
    )
    got = {r.query_id: (r.hits, r.distinct_sources, round(r.top_source_share, 6)) for r in search.answer_source_diversity(hits).collect()}
    assert got == {1: (3, 2, round(2 / 3, 6)), 2: (1, 1, 1.0)}
