"""Exact top-k similarity search and answer records.

Questions and collection rows are dealt over a grid of cells of bounded size, so
that every question meets every row in exactly one cell and neither side is ever
whole in one task.  A cell scores its vectors with NumPy and keeps the k best rows
of each question; the cells' results are merged per question with a ranking window,
and only the final hits are joined with their text.

Distances are squared Euclidean distances computed in double from the float
values; ties are ordered by id.  Lower is nearer.
"""

from __future__ import annotations

import math
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from lectern.functions.vectors import is_valid_vector
from lectern.schemas import DIM, TOP_K

QUESTIONS_PER_CELL = 262_144
ROWS_PER_CELL = 262_144
"""Greatest size of a cell, which takes about half a GB.  Every further cell sends the other side's vectors once more."""

SPREAD = 8
"""Parts that either side is cut into, if it has some thousand rows, to keep many tasks busy."""

_QUESTIONS_AT_ONCE = 512
_ROWS_AT_ONCE = 256
"""Sides of the distance matrix that is computed at a time; half a MB stays in a processor core's own cache."""

_GROUP = 64
"""Rows that are screened together by the least of their distances, where hits are rare among the rows.  Divides _ROWS_AT_ONCE."""

_GROUPS_AT_ONCE = 1024
"""Groups whose rows are screened one by one at a time."""

_EXACT_PAIRS = 65_536
"""Pairs whose distance is recomputed exactly at a time."""

HITS = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("chunk", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("distance", T.DoubleType()),
    ]
)


def vectors_of(column: pa.Array, dim: int, kind: type | None = np.float64) -> np.ndarray:
    """(n, dim) matrix of a list<float> Arrow column of equal-length lists; no `kind` keeps the column's own."""
    flat = column.flatten() if hasattr(column, "flatten") else pa.concat_arrays([c.flatten() for c in column.chunks])
    return np.asarray(flat.to_numpy(zero_copy_only=False), dtype=kind).reshape(-1, dim)


def _distinct(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of the first of every set of equal vectors, and each vector's set."""
    whole = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.shape[1] * vectors.itemsize))).ravel()
    _, first, which = np.unique(whole, return_index=True, return_inverse=True)
    return first, which.ravel()


def _first_copies(c: np.ndarray, k: int) -> np.ndarray:
    """Positions of the rows that fewer than k equal rows precede: no other row can be among k hits."""
    which = _distinct(c)[1]
    order = np.argsort(which, kind="stable")
    which = which[order]
    return np.sort(order[np.arange(len(c)) - np.searchsorted(which, which) < k])


def _distances(q: np.ndarray, c: np.ndarray, qi: np.ndarray, ci: np.ndarray) -> np.ndarray:
    """Squared distance of every given pair, in double."""
    exact = np.zeros(len(qi))
    for at in range(0, len(qi), _EXACT_PAIRS):
        part = slice(at, at + _EXACT_PAIRS)
        diff = q[qi[part]].astype(np.float64) - c[ci[part]]
        # Summed left to right, as a SQL aggregate over the positions would.
        exact[part] = np.cumsum(diff * diff, axis=1)[:, -1]
    return exact


def _best(qi: np.ndarray, ci: np.ndarray, exact: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest of every question among the given pairs, question after question."""
    order = np.lexsort((ci, exact, qi))
    qi, ci, exact = qi[order], ci[order], exact[order]
    best = np.arange(len(qi)) - np.searchsorted(qi, qi) < k
    return qi[best], ci[best], exact[best]


def _screened(q: np.ndarray, c: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and exact distances of every question's k nearest rows, k at most len(c), as matrices.

    ||c||^2 - 2 q.c orders a question's rows as their distances do.  It is computed in
    single precision, and only the least value of each group of rows is kept.  Groups
    within the rounding error of the k-th least can hold a hit.  Their rows are screened
    once more, one by one, and the few that are left are scored exactly.
    """
    dim = c.shape[1]
    lengths = [np.sqrt(np.einsum("ij,ij->i", v, v, dtype=np.float64)) for v in (q, c)]
    longest = lengths[1].max()
    kind = np.float32 if max(longest, lengths[0].max()) < 1e15 else np.float64
    error = 4 * (dim + 4) * np.finfo(kind).eps * (lengths[0] + longest) ** 2 + 1e-30
    size = _GROUP if len(c) > 400 * k else 1
    groups = math.ceil(len(c) / size)
    sides = np.zeros((groups * size, dim + 1), kind)
    np.multiply(c, -2, out=sides[: len(c), :dim], dtype=kind, casting="same_kind")
    sides[: len(c), dim] = lengths[1] ** 2
    sides[len(c) :, dim] = np.finfo(kind).max
    grouped = sides.reshape(groups, size, dim + 1)
    found = []
    for start in range(0, len(q), _QUESTIONS_AT_ONCE):
        asked = q[start : start + _QUESTIONS_AT_ONCE]
        left = np.hstack([asked, np.ones((len(asked), 1))]).astype(kind)
        right = np.ascontiguousarray(left.T)
        scores = np.empty((_ROWS_AT_ONCE, len(asked)), kind)
        least = np.empty((groups, len(asked)), kind)
        for at in range(0, len(sides), _ROWS_AT_ONCE):
            rows = sides[at : at + _ROWS_AT_ONCE]
            of_rows = np.matmul(rows, right, out=scores[: len(rows)]).reshape(-1, size, len(asked))
            of_rows.min(axis=1, out=least[at // size : at // size + len(of_rows)])
        limit = np.full(len(asked), np.finfo(kind).max / 2, np.float64)
        if groups > k:
            nearest = np.partition(least, k - 1, axis=0)[k - 1].astype(np.float64)
            limit = np.minimum(limit, nearest + error[start : start + len(asked)])
        limit = np.nextafter(limit.astype(kind), kind(np.inf))
        group, qi = np.nonzero(least <= limit)
        near = []
        for at in range(0, len(qi), _GROUPS_AT_ONCE):
            of, rows = qi[at : at + _GROUPS_AT_ONCE], group[at : at + _GROUPS_AT_ONCE]
            again = np.matmul(grouped[rows], left[of, :, None])[:, :, 0]
            pair, row = np.nonzero(again <= limit[of, None])
            of, rows = of[pair], rows[pair] * size + row
            near.append(_best(of, rows, _distances(asked, c, of, rows), k))
        found.append(_best(*(np.concatenate(x) for x in zip(*near)), k)[1:])
    rows, distances = (np.concatenate(x).reshape(len(q), k) for x in zip(*found))
    return rows, distances


def top_k_pairs(q: np.ndarray, c: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each question's k nearest rows: positions of question and row, and exact distance.

    Ties go to the row that comes first in `c`.  Distances are sums of squared differences
    in position order.  Equal questions are searched once, and of equal rows only the
    first k are compared.  Memory stays bounded even where all rows tie.
    """
    if len(c) == 0 or len(q) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    k = min(k, len(c))
    kept = _first_copies(c, k)
    first, which = _distinct(q)
    rows, distances = _screened(q[first], c if len(kept) == len(c) else c[kept], k)
    return np.repeat(np.arange(len(q)), k), kept[rows[which]].ravel(), distances[which].ravel()


def _search_cell(k: int, dim: int):
    def run(questions: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.take(pc.sort_indices(rows["id"]))
        q, c = (vectors_of(t["vector"].combine_chunks(), dim, None) for t in (questions, rows))
        qi, ci, distance = top_k_pairs(q, c, k)
        found = [t[key].take(pa.array(at)) for t, key, at in ((questions, "query_id", qi), (rows, "id", ci))]
        hits = {"query_id": found[0], "id": found[1], "distance": distance}
        if "exact" in rows.column_names:
            hits["exact"] = _distances(q, vectors_of(rows["exact"].combine_chunks(), dim, None), qi, ci)
        return pa.table(hits)

    return run


def invalid_questions(questions: DataFrame, vector_col: str = "query_embedding", dim: int = DIM) -> DataFrame:
    """Questions that cannot be searched, with the reason: null, wrong-length or non-finite vector."""
    v = F.col(vector_col)
    reason = (
        F.when(v.isNull(), F.lit("null_vector"))
        .when(F.size(v) != dim, F.lit("wrong_length"))
        .otherwise(F.lit("non_finite"))
    )
    return questions.where(~is_valid_vector(vector_col, dim)).select("query_id", reason.alias("reason"))


def searchable_collection(collection: DataFrame, dim: int = DIM) -> DataFrame:
    return collection.where(is_valid_vector("embeddings", dim) & F.col("id").isNotNull()).select(
        "id", "chunk", F.col("metadata.source").alias("source"), "embeddings"
    )


def ranked(partials: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("query_id").orderBy(F.col("distance").asc(), F.col("id").asc())
    return partials.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def dealt(side: DataFrame, key: str, own: str, cells: int, other: str, others: int) -> DataFrame:
    """Rows dealt over `cells` rows or columns of a grid by `key`, and repeated over all of the `others`."""
    number = F.pmod(F.xxhash64(key), F.lit(cells)).cast("int").alias(own)
    return side.select("*", number, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))


def parts(rows: int, most: int) -> int:
    """Parts of at most about `most` rows that a side of the grid is cut into."""
    return max(1, math.ceil(rows / most), min(SPREAD, rows // 1024))


def met(left: DataFrame, right: DataFrame, cells: int) -> PandasCogroupedOps:
    """Both sides grouped by cell, to be scored cell by cell.

    Cells take long for their size in bytes, so they get partitions of their own.
    """
    sides = (side.repartition(4 * cells, "_down", "_across").groupBy("_down", "_across") for side in (left, right))
    return next(sides).cogroup(next(sides))


def nearest_rows(
    rows: DataFrame,
    questions: DataFrame,
    k: int = TOP_K,
    vector_col: str = "query_embedding",
    dim: int = DIM,
) -> DataFrame:
    """Each valid question's k nearest rows (id, vector), by exact search: query_id, rank, id, distance.

    Rows that also have a vector `exact` are ranked by `vector` alone; their hits get a column
    `exact` with the distance of that other vector.  Both sides are read more than once, first
    for their row counts, from which the number of cells follows: store vectors that are
    computed on the way in.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid = questions.where(is_valid_vector(vector_col, dim)).select("query_id", F.col(vector_col).alias("vector"))
    down = parts(questions.count(), QUESTIONS_PER_CELL)
    across = parts(rows.count(), ROWS_PER_CELL)

    left = dealt(valid, "query_id", "_down", down, "_across", across)
    right = dealt(rows, "id", "_across", across, "_down", down)
    columns = ["distance", *(c for c in rows.columns if c == "exact")]
    schema = ", ".join(["query_id long", "id string", *(f"{c} double" for c in columns)])
    partials = met(left, right, down * across).applyInArrow(_search_cell(k, dim), schema)
    return ranked(partials, k).select("query_id", F.col("rank").cast("int"), "id", *columns)


def nearest_ids(
    collection: DataFrame, questions: DataFrame, k: int = TOP_K, vector_col: str = "query_embedding", dim: int = DIM
) -> DataFrame:
    """Exact top-k hits without their texts: query_id, rank, id, distance."""
    rows = searchable_collection(collection, dim).select("id", F.col("embeddings").alias("vector"))
    return nearest_rows(rows, questions, k, vector_col, dim)


def knn_hits(
    collection: DataFrame,
    questions: DataFrame,
    k: int = TOP_K,
    vector_col: str = "query_embedding",
    dim: int = DIM,
) -> DataFrame:
    """Exact top-k hits with the hit's source: query_id, rank, id, chunk, source, distance.

    `collection` has one row per id.  Texts are read for the hits only, and nothing is copied.
    """
    hits = nearest_ids(collection, questions, k, vector_col, dim)
    texts = searchable_collection(collection, dim).drop("embeddings")
    return hits.join(texts, "id").select("query_id", "rank", "id", "chunk", "source", "distance")


def knn_search(
    collection: DataFrame,
    questions: DataFrame,
    k: int = TOP_K,
    vector_col: str = "query_embedding",
    dim: int = DIM,
) -> DataFrame:
    """Each valid question's k nearest collection rows: query_id, rank, id, chunk, distance.

    A question takes part when its vector has `dim` finite floats; the others
    are listed by `invalid_questions`.  Repeated questions each get their hits.
    """
    return knn_hits(collection, questions, k, vector_col, dim).select("query_id", "rank", "id", "chunk", "distance")


def iso_text(run_ts: datetime) -> str:
    """run_ts as ISO 8601 text in UTC with six fractional digits and no offset."""
    if run_ts.tzinfo is None:
        raise ValueError("run_ts must be timezone-aware")
    return run_ts.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")


def assemble_answers(questions: DataFrame, hits: DataFrame, run_ts: datetime) -> DataFrame:
    """One answer record per question: query_id, processed_at, query, results.

    results lists the question's hits in rank order as {text, similarity},
    where similarity holds the distance (lower is nearer); a question without
    hits gets an empty array.  Each question has at most k hits, so the nested
    lists are bounded.
    """
    nested = hits.groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", F.col("chunk").alias("text"), F.col("distance").alias("similarity")))).alias("_hits")
    )
    empty = F.array().cast(T.ArrayType(T.StructType([T.StructField("text", T.StringType()), T.StructField("similarity", T.DoubleType())])))
    return questions.select("query_id", "query").join(nested, "query_id", "left").select(
        "query_id",
        F.lit(iso_text(run_ts)).alias("processed_at"),
        "query",
        F.coalesce(
            F.transform("_hits", lambda h: F.struct(h["text"].alias("text"), h["similarity"].alias("similarity"))),
            empty,
        ).alias("results"),
    )


def hits_per_source(hits: DataFrame) -> DataFrame:
    """Per hit source: hits, distinct questions reached, first-place hits."""
    return hits.groupBy("source").agg(
        F.count(F.lit(1)).alias("hits"),
        F.countDistinct("query_id").alias("questions"),
        F.count_if(F.col("rank") == 1).alias("top_hits"),
    )


def answer_source_diversity(hits: DataFrame) -> DataFrame:
    """Per question: hits, distinct source files among them, and the share of the most frequent source.

    An answer whose hits all come from one document is crowded by it; this
    flags such questions.  Two grouped aggregations (question and source,
    then question), each with at most k rows per question.
    """
    per_source = hits.groupBy("query_id", "source").agg(F.count(F.lit(1)).alias("_n"))
    return per_source.groupBy("query_id").agg(
        F.sum("_n").cast("long").alias("hits"),
        F.count(F.lit(1)).cast("long").alias("distinct_sources"),
        (F.max("_n") / F.sum("_n")).alias("top_source_share"),
    )
