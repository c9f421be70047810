"""Exact and approximate search, answer records and JSON Lines sinks."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

import pytest

from lectern.operators import cells, search
from lectern.schemas import COLLECTION

RUN = datetime(2026, 12, 1, 8, 0, tzinfo=timezone.utc)


def _collection(spark, vecs):
    return spark.createDataFrame([(k, f"text {k}", None, v) for k, v in vecs.items()], COLLECTION)


def _questions(spark, vecs):
    return spark.createDataFrame(
        [(i, f"q{i}", v) for i, v in enumerate(vecs)], "query_id long, query string, query_embedding array<float>"
    )


def _hits(df):
    return [(r.id, round(r.distance, 6)) for r in df.orderBy("query_id", "rank").collect()]


def test_worked_examples(spark):
    coll = _collection(spark, {"a": [0.0, 0.0], "b": [1.0, 0.0], "c": [0.0, 1.0], "d": [3.0, 4.0]})
    assert _hits(search.knn_search(coll, _questions(spark, [[0.0, 0.0]]), 3, dim=2)) == [("a", 0), ("b", 1), ("c", 1)]
    assert _hits(search.knn_search(coll, _questions(spark, [[3.0, 3.0]]), 3, dim=2)) == [("d", 1), ("b", 13), ("c", 13)]
    assert _hits(search.knn_search(coll, _questions(spark, [[0.0, 0.0]]), 10, dim=2)) == [
        ("a", 0), ("b", 1), ("c", 1), ("d", 25),
    ]
    bad = _questions(spark, [[0.0, 0.0, 0.0], None, [float("nan"), 0.0]])
    assert search.knn_search(coll, bad, 3, dim=2).count() == 0
    assert sorted(r.reason for r in search.invalid_questions(bad, dim=2).collect()) == [
        "non_finite", "null_vector", "wrong_length",
    ]


def test_empty_collection_gives_empty_results(spark):
    empty = spark.createDataFrame([], COLLECTION)
    qs = _questions(spark, [[0.0] * 64])
    answers = search.assemble_answers(qs, search.knn_hits(empty, qs), RUN).collect()
    assert len(answers) == 1 and answers[0].results == []
    assert answers[0].processed_at == "2026-12-01T08:00:00.000000"


def test_repeated_questions_each_get_hits_and_blocks_agree(spark, monkeypatch):
    import random

    rnd = random.Random(3)
    coll = _collection(spark, {f"r{i}": [rnd.random() for _ in range(8)] for i in range(300)})
    qv = [[rnd.random() for _ in range(8)] for _ in range(40)]
    qs = _questions(spark, qv + qv[:5])
    one = search.knn_hits(coll, qs, 3, dim=8)
    monkeypatch.setattr(search, "QUESTIONS_PER_CELL", 10)
    monkeypatch.setattr(search, "ROWS_PER_CELL", 40)
    many = search.knn_hits(coll, qs, 3, dim=8)
    assert one.count() == 45 * 3
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    # brute force
    vecs = {r.id: r.embeddings for r in coll.collect()}
    for q in range(45):
        v = (qv + qv[:5])[q]
        best = sorted(vecs, key=lambda k: (sum((a - b) ** 2 for a, b in zip(v, vecs[k])), k))[:3]
        got = [r.id for r in one.where(f"query_id = {q}").orderBy("rank").collect()]
        assert got == best


def test_cells_laws_and_full_probe_equals_exact(spark):
    import numpy as np

    rnd = np.random.default_rng(5)
    centers = rnd.normal(size=(6, 8)) * 4
    vecs = {f"r{i}": (centers[i % 6] + rnd.normal(size=8)).tolist() for i in range(240)}
    coll = _collection(spark, vecs)
    index = cells.fit_vector_cells(coll, cells=6, seed=1, dim=8)
    assign = {r.id: r.cell for r in index.assign(coll, dim=8).collect()}
    cent = index.centroids
    x = np.array([vecs[k] for k in sorted(vecs)])
    a = np.array([assign[k] for k in sorted(vecs)])
    d = ((x[:, None, :] - cent[None, :, :]) ** 2).sum(-1)
    assert (d[np.arange(len(a)), a] <= d.min(axis=1) + 1e-9).all()
    for c in range(6):
        assert (a == c).any()
        assert np.allclose(x[a == c].mean(axis=0), cent[c], atol=1e-4)
    again = cells.fit_vector_cells(coll, cells=6, seed=1, dim=8)
    assert np.allclose(again.centroids, cent)
    qs = _questions(spark, [rnd.normal(size=8).tolist() for _ in range(30)])
    exact = search.knn_search(coll, qs, 3, dim=8)
    full = cells.ann_search(coll, qs, index, 3, nprobe=6, dim=8)
    assert sorted(map(tuple, exact.collect())) == sorted(map(tuple, full.collect()))
    approx = cells.ann_search(coll, qs, index, 3, nprobe=1, dim=8)
    assert approx.count() == 90
    rec = cells.recall_at_k(approx, exact).where("scope = 'overall'").collect()[0]
    assert 0 < rec.recall <= 1


def test_blank_questions_tie_with_every_row_in_bounded_memory():
    """Every row is equally far from a question without words; only k pairs per question are kept."""
    import numpy as np

    rows = np.zeros((8192, 64))
    rows[np.arange(8192), np.arange(8192) % 64] = 1.0
    qi, ci, distance = search.top_k_pairs(np.zeros((600, 64)), rows, 3)
    assert qi.tolist() == [q for q in range(600) for _ in range(3)] and ci.tolist() == [0, 1, 2] * 600
    assert set(distance.tolist()) == {1.0}


def test_repeated_vectors_give_no_more_cells_than_vectors(spark):
    coll = _collection(spark, {f"r{i}": [float(i % 3), 0.0] for i in range(60)})
    index = cells.fit_vector_cells(coll, cells=8, seed=1, dim=2)
    assert len(index.centroids) == 3
    assert index.assign(coll, dim=2).select("cell").distinct().count() == 3


def test_split_cells_and_question_blocks_keep_exact_results(spark, monkeypatch):
    import numpy as np

    rnd = np.random.default_rng(9)
    # one dominant cluster holding most rows, to force row buckets and question blocks
    vecs = {f"h{i}": (rnd.normal(size=6) * 0.1).tolist() for i in range(150)}
    vecs.update({f"r{i}": (rnd.normal(size=6) * 3).tolist() for i in range(40)})
    coll = _collection(spark, vecs)
    qs = _questions(spark, [(rnd.normal(size=6) * 0.2).tolist() for _ in range(25)])
    index = cells.fit_vector_cells(coll, cells=4, seed=3, dim=6)
    monkeypatch.setattr(cells, "MAX_ROWS_PER_GROUP", 7)
    monkeypatch.setattr(cells, "MAX_QUESTIONS_PER_GROUP", 3)
    full = cells.ann_search(coll, qs, index, 3, nprobe=4, dim=6)
    exact = search.knn_search(coll, qs, 3, dim=6)
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, exact.collect()))


def test_stored_index_is_searched_like_the_collection(spark, tmp_path):
    import numpy as np

    rnd = np.random.default_rng(4)
    coll = _collection(spark, {f"r{i}": rnd.normal(size=6).tolist() for i in range(200)})
    qs = _questions(spark, [rnd.normal(size=6).tolist() for _ in range(20)] + [None])
    with pytest.raises(ValueError, match="no index"):
        cells.search_index(spark, f"{tmp_path}/index", qs, dim=6)
    index = cells.write_index(coll, f"{tmp_path}/index", cells=9, seed=2, dim=6)
    exact = sorted(map(tuple, search.knn_search(coll, qs, 3, dim=6).collect()))
    assert sorted(map(tuple, cells.search_index(spark, f"{tmp_path}/index", qs, 3, nprobe=9, dim=6).collect())) == exact
    some = sorted(map(tuple, cells.search_index(spark, f"{tmp_path}/index", qs, 3, nprobe=2, dim=6).collect()))
    assert some == sorted(map(tuple, cells.ann_search(coll, qs, index, 3, nprobe=2, dim=6).collect())) and len(some) == 60
    cells.write_index(coll.limit(0), f"{tmp_path}/index", dim=6)
    assert cells.search_index(spark, f"{tmp_path}/index", qs, dim=6).count() == 0


def test_sides_are_sent_a_bounded_number_of_times():
    """A side's vectors are repeated once for each part of the other side."""
    for questions, rows in ((20_000, 24_000), (200_000, 240_000)):
        assert search.parts(questions, search.QUESTIONS_PER_CELL) == search.parts(rows, search.ROWS_PER_CELL) == 8
    assert search.parts(0, 10) == 1 and search.parts(45, 10) == 5


def test_equal_vectors_and_large_numbers_keep_exact_hits():
    import numpy as np

    rnd = np.random.default_rng(2)
    for scale, offset, k in ((1.0, 0.0, 3), (1e-25, 0.0, 2), (1e25, 0.0, 3), (1.0, 100.0, 5)):
        rows = np.repeat(rnd.integers(-2, 3, (900, 4)), 4, axis=0)[rnd.permutation(3600)] * scale + offset
        asked = np.vstack([np.zeros((3, 4)), rows[:40], rnd.normal(size=(40, 4)) * scale])
        exact = np.cumsum((asked[:, None] - rows[None]) ** 2, axis=2)[:, :, -1]
        best = np.argsort(exact, axis=1, kind="stable")[:, :k]
        qi, ci, distance = search.top_k_pairs(asked, rows, k)
        assert (qi.reshape(-1, k) == np.arange(len(asked))[:, None]).all() and (ci.reshape(-1, k) == best).all()
        assert (distance.reshape(-1, k) == np.take_along_axis(exact, best, axis=1)).all()


def test_probing_many_cells_takes_bounded_memory():
    import tracemalloc
    from types import SimpleNamespace

    import numpy as np
    import pyarrow as pa

    rnd = np.random.default_rng(3)
    parts = rnd.normal(size=(1000, 64)), np.full(1000, 9), np.ones(1000, np.int64)
    vectors = pa.ListArray.from_arrays(np.arange(0, 64 * 10_001, 64, dtype=np.int32), rnd.normal(size=640_000))
    batch = pa.RecordBatch.from_arrays([pa.array(range(10_000)), vectors], names=["query_id", "v"])
    tracemalloc.start()
    try:
        found = sum(b.num_rows for b in cells._probe(SimpleNamespace(value=parts), 3, 64, 64, "v")([batch]))
        assert found == 640_000 and tracemalloc.get_traced_memory()[1] < 100e6
    finally:
        tracemalloc.stop()


def test_cells_stay_few_where_both_sides_are_large():
    """What is sent grows with the input, not with the product of both sides."""
    assert search.parts(1_200_000, search.QUESTIONS_PER_CELL) == search.parts(1_450_000, search.ROWS_PER_CELL) == 8


def test_hits_tell_the_distance_of_another_vector(spark):
    rows = spark.createDataFrame([("a", [0.0, 1.0], [3.0, 0.0]), ("b", [0.0, 2.0], [0.0, 0.0])], "id string, vector array<float>, exact array<float>")
    hits = search.nearest_rows(rows, _questions(spark, [[0.0, 0.0]]), 2, dim=2).orderBy("rank").collect()
    assert [(h.id, h.distance, h.exact) for h in hits] == [("a", 1.0, 9.0), ("b", 4.0, 0.0)]


def test_fitting_compares_rows_with_the_centroids_once(monkeypatch):
    from types import SimpleNamespace

    import numpy as np
    import pyarrow as pa

    calls, nearest = [], cells._nearest
    monkeypatch.setattr(cells, "_nearest", lambda x, cent: calls.append(len(x)) or nearest(x, cent))
    cent = SimpleNamespace(value=np.array([[0.0, 0.0], [9.0, 9.0]]))

    def marks(*vectors):
        batch = pa.RecordBatch.from_arrays([pa.array(vectors, pa.list_(pa.float32()))], names=["embeddings"])
        (stats,) = cells._assign_stats(cent, 2)([batch])
        return {r["cell"]: (r["n"], r["mark"]) for r in stats.to_pylist() if r["cell"] >= 0}

    first = marks([0, 1], [1, 0], [8, 9])
    assert calls == [3] and marks([8, 9], [1, 0], [0, 1]) == first
    assert marks([0, 1], [2, 0], [8, 9])[0] != first[0]


def test_distances_are_screened_in_small_blocks():
    import tracemalloc

    import numpy as np

    rnd = np.random.default_rng(5)
    rows, asked = rnd.normal(size=(16_384, 4)).astype(np.float32), rnd.normal(size=(512, 4)).astype(np.float32)
    tracemalloc.start()
    _, ci, _ = search.top_k_pairs(asked, rows, 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ci.tolist() == [int(((rows.astype(float) - q) ** 2).sum(axis=1).argmin()) for q in asked.astype(float)]
    assert peak < 12_000_000


def test_few_rows_are_scored_exactly(monkeypatch):
    """Rows of a group that a hit is in are screened one by one before any exact distance."""
    import numpy as np

    rnd = np.random.default_rng(6)
    rows, asked = rnd.normal(size=(5_000, 16)).astype(np.float32), rnd.normal(size=(700, 16)).astype(np.float32)
    rows[4_990:] = rows[:10]
    asked[:10] = rows[:10]
    scored, distances = [], search._distances
    monkeypatch.setattr(search, "_distances", lambda q, c, qi, ci: scored.append(len(qi)) or distances(q, c, qi, ci))
    _, ci, _ = search.top_k_pairs(asked, rows, 3)
    exact = ((asked[:, None].astype(float) - rows[None]) ** 2).sum(axis=2)
    assert (ci.reshape(-1, 3) == np.argsort(exact, axis=1, kind="stable")[:, :3]).all()
    assert sum(scored) < 4 * len(asked)
