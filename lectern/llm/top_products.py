"""Exact top-k search by inner product, accumulated term at a time.

Vectors become sparse integer rows.  Queries and candidates are dealt over a grid
of cells of bounded size, so every query meets every candidate in exactly one
cell and neither side is ever whole in one task or on Spark's driver.  Inside a
cell each non-zero term of a query adds its weighted postings to a dense array of
scores, and a partition selection keeps the best k; the k best of all cells are
merged per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.tables import saved

QUERIES_PER_CELL = 4096
CANDIDATES_PER_CELL = 8192


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows whose vector and components are all present and finite."""
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return vectors.select(F.col(id_col).alias("id"), vector.alias("vector")).where(vector.isNotNull() & finite)


def _matrix(column: pa.ChunkedArray, scale: float) -> np.ndarray:
    """Integer vectors as columns: one row per term, short vectors filled with zeros."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    values = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int64)
    out = np.zeros((int(lengths.max(initial=0)), len(lengths)), np.int64)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    out[np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths), owner] = values
    return out


def best_in_cell(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, postings: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best candidates: places of the queries, candidate ids, scores.

    `queries` and `postings` hold one row per term; `ids` is sorted.  Candidates
    that bear the query's own id are left out.
    """
    terms = min(len(queries), len(postings))
    scores, weighted = np.empty(len(ids), np.int64), np.empty(len(ids), np.int64)
    found = []
    for n, own in enumerate(query_ids):
        scores[:] = 0
        for term in np.flatnonzero(queries[:terms, n]):
            np.multiply(postings[term], queries[term, n], out=weighted)
            np.add(scores, weighted, out=scores)
        first, last = np.searchsorted(ids, own), np.searchsorted(ids, own, side="right")
        wanted = k + last - first
        place = np.arange(len(ids))
        if wanted < len(ids):
            place = np.flatnonzero(scores >= np.partition(scores, len(ids) - wanted)[len(ids) - wanted])
        place = place[(place < first) | (place >= last)]
        place = place[np.argsort(-scores[place], kind="stable")[:k]]
        found.append((np.full(len(place), n), ids[place], scores[place]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def top_products(
    queries: DataFrame, candidates: DataFrame, id_col: str, vector_col: str, k: int = 20, scale: float = 64.0
) -> DataFrame:
    """Each query's k highest inner products: query_id, rank from 1, id, score.

    A component x counts as floor(scale * x).  Ties go to the smaller id.  A query
    does not find rows bearing its own id.  Rows without an id, and vectors that are
    null or hold null or non-finite components, take no part.  Missing components of
    shorter vectors count as 0; scores are 64-bit integers.  Candidates repeated
    under one id are each returned.  Equal query rows count as one; different vectors
    under one query id are each searched and ranked by themselves.
    """
    queries = _usable(queries, id_col, vector_col).where("id is not null").distinct()
    queries = queries.withColumn("query_key", F.xxhash64("vector"))
    candidates = _usable(candidates, id_col, vector_col).where("id is not null")
    rows = max(1, math.ceil(queries.count() / QUERIES_PER_CELL))
    cols = max(1, math.ceil(candidates.count() / CANDIDATES_PER_CELL))

    def dealt(side: DataFrame, own: str, own_cells: int, other: str, other_cells: int) -> DataFrame:
        number = F.pmod(F.xxhash64("id"), F.lit(own_cells)).cast("int").alias(own)
        return side.select("*", number, F.explode(F.sequence(F.lit(0), F.lit(other_cells - 1))).alias(other))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "query_key", "id", "score"]
        if not left.num_rows or not right.num_rows:
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        right = right.take(pc.sort_indices(right["id"]))
        ids, query_ids = right["id"].to_numpy(), left["id"].to_numpy()
        place, *found = best_in_cell(query_ids, _matrix(left["vector"], scale), ids, _matrix(right["vector"], scale), k)
        return pa.table(dict(zip(names, (query_ids[place], left["query_key"].to_numpy()[place], *found), strict=True)))

    left = dealt(queries, "row", rows, "col", cols).withColumn("id", F.col("id").cast("bigint"))
    right = dealt(candidates, "col", cols, "row", rows).withColumn("id", F.col("id").cast("bigint"))
    partial = (
        left.groupBy("row", "col")
        .cogroup(right.groupBy("row", "col"))
        .applyInArrow(search, "query_id bigint, query_key bigint, id bigint, score bigint")
    )
    order = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "id")
    ranked = saved(partial, "partial-top-products").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
