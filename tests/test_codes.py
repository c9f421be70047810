"""Compressed vectors: laws of the codes, and search over them against exact search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lectern import jobs
from lectern.operators import cells, codes, search
from lectern.schemas import COLLECTION


def valid(v):
    return v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_codes_find_the_nearest_rows(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    rows = {r.id: r.embeddings for r in spark.read.parquet(f"{tables}/collection_rows.parquet").collect() if valid(r.embeddings)}
    got = jobs.compress_vectors(spark, tables).collect()
    assert sorted(r.id for r in got) == sorted(rows)
    by_vector, by_code = {}, {}
    for r in got:
        assert len(r.code) == 32 and valid(r.decoded)
        assert by_vector.setdefault(tuple(rows[r.id]), r.code) == r.code
        assert by_code.setdefault(bytes(r.code), r.decoded) == r.decoded

    exact = np.array([rows[r.id] for r in got], dtype=np.float64)
    decoded = np.array([r.decoded for r in got], dtype=np.float64)
    shares = []
    for q in spark.read.parquet(f"{tables}/questions.parquet").select("query_embedding").collect():
        if valid(q.query_embedding):
            v = np.array(q.query_embedding)
            distance = ((exact - v) ** 2).sum(axis=1)
            near = np.argsort(((decoded - v) ** 2).sum(axis=1), kind="stable")[:30]
            shares.append(np.mean(np.sort(distance[near])[:3] <= np.sort(distance)[:3][-1] + 1e-9))
    assert np.mean(shares) >= 0.95


def test_search_with_a_stored_book(spark, data_dir, tmp_path):
    """Rows that the book was not fitted on are encoded and found too; the same seed gives the same book."""
    collection = spark.read.parquet(f"{data_dir}/sf0.1/collection_rows.parquet")
    questions = spark.read.parquet(f"{data_dir}/sf0.01/questions.parquet")
    half = collection.where("crc32(id) % 2 = 0")
    codes.write_code_book(codes.fit_code_book(half, 3), f"{tmp_path}/book")
    book = codes.read_code_book(spark, f"{tmp_path}/book")
    again = codes.fit_code_book(half.repartition(5), 3)
    assert sorted(book.collect()) == sorted(again.collect())
    found = codes.search_codes(codes.encode(collection, book), collection, questions)
    recall = cells.recall_at_k(found, search.knn_search(collection, questions)).where("scope = 'overall'").first()
    assert recall.recall >= 0.95


def test_empty_and_invalid_vectors(spark):
    rows = spark.createDataFrame([("a", "x", None, None), ("b", "x", None, [1.0]), ("c", "x", None, [float("nan")] * 64)], COLLECTION)
    for given in (rows, rows.limit(0)):
        coded = codes.encode(given, codes.fit_code_book(given, 1))
        assert [(r.code, r.decoded) for r in coded.collect()] == [(None, None)] * given.count()


def test_parts_are_fitted_in_tasks_of_their_own(spark):
    rows = spark.createDataFrame([(str(i), None, None, [float(i + j) for j in range(64)]) for i in range(3)], COLLECTION)
    assert codes.fit_code_book(rows, 1).rdd.getNumPartitions() == 4 * codes.PARTS
