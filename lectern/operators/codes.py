"""Vectors in an eighth of their size by product quantisation, and search over them.

A vector is cut into parts, and each part is replaced by the number of the nearest of
256 centres.  The centres of all parts form the code book: a small table of fixed size,
fitted on a bounded sample and stored, with which later vectors are encoded too.
A search ranks decoded vectors first and then compares the best candidates exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.vectors import is_valid_vector
from lectern.operators.search import nearest_rows, ranked
from lectern.schemas import DIM, TOP_K
from lectern.sources.storage import stored

PARTS = 32
"""Parts of a vector, and bytes of its code."""

ENTRIES = 256
SAMPLE_ROWS = 20_000
"""Vectors that the code book is fitted on at most; every vector is encoded."""

CANDIDATES = 30
"""Rows per question whose exact distance is computed."""

_ROWS_AT_ONCE = 4096
_LEAST_GAIN = 1e-3


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre, the first of equally near ones, and its squared distance."""
    near, distance = np.zeros(len(points), np.int64), np.zeros(len(points))
    for at in range(0, len(points), _ROWS_AT_ONCE):
        part = points[at : at + _ROWS_AT_ONCE]
        # Element by element: a matrix product could round equal points differently.
        d = sum((part[:, i, None] - centres[None, :, i]) ** 2 for i in range(points.shape[1]))
        near[at : at + len(part)] = d.argmin(axis=1)
        distance[at : at + len(part)] = d.min(axis=1)
    return near, distance


def _centres(points: np.ndarray, seed: int) -> np.ndarray:
    """Centres of the points by k-means, which ends when a step gains less than a thousandth."""
    values, weights = np.unique(points, axis=0, return_counts=True)
    if len(values) <= ENTRIES:
        return np.concatenate([values, np.repeat(values[-1:], ENTRIES - len(values), axis=0)])
    centres = values[np.sort(np.random.default_rng(seed).choice(len(values), ENTRIES, replace=False))]
    before = np.inf
    while True:
        near, distance = _nearest(values, centres)
        error = float(distance @ weights)
        if error >= before * (1 - _LEAST_GAIN):
            return centres
        before = error
        total = np.bincount(near, weights, ENTRIES)
        sums = np.stack([np.bincount(near, weights * v, ENTRIES) for v in values.T], axis=1)
        centres = np.where(total[:, None] > 0, sums / np.maximum(total, 1)[:, None], centres)


def fit_code_book(vectors: DataFrame, seed: int, vector_col: str = "embeddings", dim: int = DIM) -> DataFrame:
    """The code book of the valid vectors: part, centres.  No valid vector gives an empty book.

    The sample holds the vectors whose seeded hashes are smallest, so it depends on
    nothing but the vectors and the seed.
    """
    if dim % PARTS:
        raise ValueError(f"vectors of {dim} numbers cannot be cut into {PARTS} equal parts")
    width = dim // PARTS
    valid = vectors.where(is_valid_vector(vector_col, dim)).select(F.col(vector_col).alias("vector"))
    sample = valid.orderBy(F.xxhash64("vector", F.lit(seed)), "vector").limit(SAMPLE_ROWS)
    cut = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda p: F.slice("vector", p * width + 1, width))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        centres = _centres(np.stack(group["point"]).astype(np.float64), seed).astype(np.float32)
        return pd.DataFrame({"part": [group["part"].iloc[0]], "centres": [centres.tolist()]})

    # Parts are few and small but take long, so they get partitions of their own.
    points = sample.select(F.posexplode(cut).alias("part", "point")).repartition(4 * PARTS, "part")
    return points.groupBy("part").applyInPandas(fit, "part int, centres array<array<float>>")


def _book_array(book: DataFrame) -> np.ndarray:
    """The book as an array of PARTS x ENTRIES x width numbers, a few KB."""
    rows = sorted(book.collect(), key=lambda r: r["part"])
    return np.array([r["centres"] for r in rows], dtype=np.float32)


def encode(vectors: DataFrame, book: DataFrame, vector_col: str = "embeddings", dim: int = DIM) -> DataFrame:
    """Add `code` (binary) and `decoded` (floats), both null where the vector is not valid."""
    centres = _book_array(book)

    @F.pandas_udf("binary")
    def codes(column: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(column), dtype=object)
        given = np.flatnonzero(column.notna())
        if len(given):
            points = np.stack(column.iloc[given]).astype(np.float64).reshape(len(given), PARTS, -1)
            found = np.stack([_nearest(points[:, p], centres[p].astype(np.float64))[0] for p in range(PARTS)], axis=1)
            out.iloc[given] = [row.tobytes() for row in found.astype(np.uint8)]
        return out

    @F.pandas_udf("array<float>")
    def decode(column: pd.Series) -> pd.Series:
        part = np.arange(PARTS)
        return pd.Series([None if c is None else centres[part, np.frombuffer(c, np.uint8)].ravel() for c in column], dtype=object)

    coded = vectors.withColumn("code", codes(F.when(is_valid_vector(vector_col, dim), F.col(vector_col))))
    return coded.withColumn("decoded", decode("code"))


def write_code_book(book: DataFrame, path: str) -> None:
    book.write.parquet(path)


def read_code_book(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def search_codes(
    coded: DataFrame,
    collection: DataFrame,
    questions: DataFrame,
    k: int = TOP_K,
    candidates: int = CANDIDATES,
    vector_col: str = "query_embedding",
    dim: int = DIM,
) -> DataFrame:
    """Each question's k nearest rows among the `candidates` whose decoded vectors are nearest.

    `coded` has id and decoded.  Columns: query_id, rank, id, distance, which is exact.
    """
    valid = collection.where(is_valid_vector("embeddings", dim)).select("id", F.col("embeddings").alias("exact"))
    both = coded.select("id", F.col("decoded").alias("vector")).join(valid, "id")
    found = nearest_rows(stored(both, "vectors-and-codes"), questions, candidates, vector_col, dim)
    exact = found.select("query_id", "id", F.col("exact").alias("distance"))
    return ranked(exact, k).select("query_id", F.col("rank").cast("int"), "id", "distance")
