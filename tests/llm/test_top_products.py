"""Top inner products against a plain comparison of all rows."""

from __future__ import annotations

import math
import random

from lectern.llm import top_products


def plain(queries, rows, k):
    use = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, v in use:
        if q in queries:
            found = sorted((-sum(a * b for a, b in zip(v, w, strict=False)), i) for i, w in use if i != q)
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(found[:k])]
    return sorted(out)


def test_scores_ranks_and_ties(spark, monkeypatch):
    monkeypatch.setattr(top_products, "QUERIES_PER_CELL", 7)
    monkeypatch.setattr(top_products, "CANDIDATES_PER_CELL", 40)
    rng = random.Random(2)
    rows = [(i, [rng.choice([-0.51, 0.0, 0.013, 0.25, 0.7]) for _ in range(6)]) for i in range(150)]
    rows += [(i, rows[3][1]) for i in range(150, 190)]  # one vector under many ids
    rows += [(200, None), (201, [0.1, None, 0.2]), (202, [float("nan")] * 6), (203, [float("inf")] * 6), (204, []), (205, [1.0]), (None, [1.0] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").selectExpr("*", "1 as score", "2 as id")
    found = top_products.top_products(vectors.where("vec_id % 5 = 0"), vectors, "vec_id", "embedding", k=9)
    rows32 = [(r.vec_id, r.embedding) for r in vectors.collect()]
    queries = {i for i in range(0, 300, 5)}
    assert sorted(map(tuple, found.collect())) == plain(queries, rows32, 9)


def test_fewer_candidates_than_asked_for(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [0.5]), (2, [1.0])], "vec_id bigint, embedding array<float>")
    found = top_products.top_products(vectors.where("vec_id = 0"), vectors, "vec_id", "embedding")
    assert sorted(map(tuple, found.collect())) == [(0, 1, 2, 4096), (0, 2, 1, 2048)]
    assert top_products.top_products(vectors.limit(0), vectors.limit(0), "vec_id", "embedding").collect() == []


def test_repeated_queries_keep_all_neighbours(spark):
    vectors = spark.createDataFrame([(i, [float(i)]) for i in range(1, 6)], "vec_id bigint, embedding array<float>")
    queries = spark.createDataFrame([(9, [1.0]), (9, [1.0]), (9, [-1.0])], vectors.schema)
    found = top_products.top_products(queries, vectors, "vec_id", "embedding", k=4, scale=1.0)
    best = [(9, n + 1, 5 - n, 5 - n) for n in range(4)] + [(9, n, n, -n) for n in range(1, 5)]
    assert sorted(map(tuple, found.collect())) == sorted(best)
