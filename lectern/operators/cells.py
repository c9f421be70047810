"""Vector cells (an inverted-file index) and approximate top-k search through them.

build_vector_cells runs Lloyd's k-means as Spark jobs: the centroids (one per
cell, about the square root of the collection size) are broadcast, every task
assigns its rows and emits per-cell partial sums, and one grouped aggregation
per iteration yields the new centroids.  It iterates until no assignment
changes.

write_index stores the collection's rows in the order of their cells, beside the
centroids; search_index loads the centroids and reads the vectors of the probed
cells only.  ann_search does the same for a collection without a stored index.

A search sends each question to its nearest cells and scores it only
against the rows of those cells.  Rows and questions meet in groups keyed by
(cell, row bucket, question block); a cell holding many rows is split into
several row buckets and a cell probed by many questions into several question
blocks, so every group is bounded and no question-by-row pair becomes a row.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.functions.vectors import is_valid_vector
from lectern.operators.search import ranked, searchable_collection, top_k_pairs, vectors_of
from lectern.schemas import DIM, TOP_K
from lectern.sources import versioned
from lectern.sources.storage import stored

MAX_ROWS_PER_GROUP = 20_000
MAX_QUESTIONS_PER_GROUP = 2_000

_VECTORS_AT_ONCE = 512
"""Vectors that are compared with all centroids at a time; there are more centroids in larger collections."""


def _nearest(x: np.ndarray, cent: np.ndarray) -> np.ndarray:
    """Index of the nearest centroid per row; ties go to the lowest cell."""
    lengths, near = (cent * cent).sum(axis=1), np.zeros(len(x), np.int64)
    for at in range(0, len(x), _VECTORS_AT_ONCE):
        part = slice(at, at + _VECTORS_AT_ONCE)
        near[part] = np.argmin(lengths[None, :] - 2.0 * (x[part] @ cent.T), axis=1)
    return near


_STATS = T.StructType(
    [
        T.StructField("cell", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("mark", T.LongType()),
        T.StructField("far", T.DoubleType()),
        T.StructField("vec", T.ArrayType(T.DoubleType())),
    ]
)


def _marks(x: np.ndarray) -> np.ndarray:
    """A hash of 32 bits per vector.  Their sum over a cell changes when the cell's rows do."""
    odd = np.random.default_rng(0).integers(0, 2**63, x.shape[1], np.uint64) * np.uint64(2) + np.uint64(1)
    mixed = (np.ascontiguousarray(x).view(np.uint64) * odd).sum(axis=1)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * odd[0]
    return (mixed >> np.uint64(32)).astype(np.int64)


def _assign_stats(bc, dim: int):
    def run(batches):
        cent = bc.value
        c = len(cent)
        sums = np.zeros((c, dim))
        counts = np.zeros(c, dtype=np.int64)
        marks = np.zeros(c, dtype=np.int64)
        far_d, far_v = -1.0, None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = vectors_of(batch.column("embeddings"), dim)
            a = _nearest(x, cent)
            np.add.at(sums, a, x)
            np.add.at(marks, a, _marks(x))
            counts += np.bincount(a, minlength=c)
            dist = ((x - cent[a]) ** 2).sum(axis=1)
            j = int(np.argmax(dist))
            if dist[j] > far_d:
                far_d, far_v = float(dist[j]), x[j].tolist()
        nz = np.nonzero(counts)[0]
        cells = nz.tolist() + [-2]
        ns = counts[nz].tolist() + [0]
        ms = marks[nz].tolist() + [0]
        fars = [0.0] * len(nz) + [far_d]
        vecs = [sums[i].tolist() for i in nz] + [far_v]
        yield pa.RecordBatch.from_pydict(
            {"cell": cells, "n": ns, "mark": ms, "far": fars, "vec": vecs},
            schema=pa.schema(
                [
                    ("cell", pa.int32()),
                    ("n", pa.int64()),
                    ("mark", pa.int64()),
                    ("far", pa.float64()),
                    ("vec", pa.list_(pa.float64())),
                ]
            ),
        )

    return run


def _assign(bc, dim: int):
    def run(batches):
        cent = bc.value
        for batch in batches:
            x = vectors_of(batch.column("embeddings"), dim) if batch.num_rows else np.zeros((0, dim))
            a = _nearest(x, cent) if len(x) else np.zeros(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(a.astype(np.int32), type=pa.int32())],
                names=["id", "cell"],
            )

    return run


def _merge_stats(batches):
    """Totals per cell; all rows of a cell are in one partition, one from each task."""
    totals: dict[int, list] = {}
    for batch in batches:
        for cell, n, mark, far, vec in zip(*(c.to_pylist() for c in batch.columns)):
            vec = None if vec is None else np.asarray(vec)
            if cell not in totals:
                totals[cell] = [n, mark, far, vec]
                continue
            held = totals[cell]
            if cell >= 0:
                held[3] = held[3] + vec
            elif vec is not None and (held[3] is None or far > held[2]):
                held[3] = vec
            held[:3] = held[0] + n, held[1] + mark, max(held[2], far)
    columns = [list(totals), *(list(c) for c in zip(*totals.values()))] if totals else [[]] * 5
    types = [pa.int32(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.float64())]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=_STATS.names)


def _reduce_stats(stats: DataFrame) -> pd.DataFrame:
    """Per-cell totals of one iteration: cell, n, mark, far, vec (a sum, or the farthest row of cell -2)."""
    return stats.repartition("cell").mapInArrow(_merge_stats, _STATS).toPandas()


class VectorCells:
    """A fitted cell index: centroids (c, dim) and the fit's iteration count."""

    def __init__(self, centroids: np.ndarray, iterations: int):
        self.centroids = centroids
        self.iterations = iterations

    def assign(self, collection: DataFrame, dim: int = DIM) -> DataFrame:
        """(id, cell) of every searchable row: its nearest centroid, ties to the lowest cell."""
        bc = collection.sparkSession.sparkContext.broadcast(self.centroids)
        return searchable_collection(collection, dim).select("id", "embeddings").mapInArrow(
            _assign(bc, dim), "id string, cell int"
        )

    def centroid_table(self, spark) -> DataFrame:
        rows = [(i, [float(v) for v in c]) for i, c in enumerate(self.centroids)]
        return spark.createDataFrame(rows, "cell int, centroid array<double>")


def fit_vector_cells(
    collection: DataFrame,
    cells: int | None = None,
    seed: int = 0,
    dim: int = DIM,
) -> VectorCells:
    """Lloyd's k-means over the collection's valid vectors until assignments stop changing.

    Starts from the distinct vectors with the smallest seeded hash, so the same seed
    and input give the same cells, and there are never more cells than distinct
    vectors.  A cell that empties is re-seeded with the row farthest from its
    centroid; when every row lies on its centroid, empty cells stay empty.
    """
    from pyspark import StorageLevel

    spark = collection.sparkSession
    # Every iteration scans the vectors again; keep them cached for the fit.
    rows = searchable_collection(collection, dim).select("id", "embeddings").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit(spark, rows, cells, seed, dim)
    finally:
        rows.unpersist()


def _fit(spark, rows: DataFrame, cells: int | None, seed: int, dim: int) -> VectorCells:
    n = rows.count()
    if n == 0:
        return VectorCells(np.zeros((0, dim)), 0)
    c = cells if cells is not None else max(1, int(round(math.sqrt(n))))
    distinct = rows.select("embeddings").distinct().orderBy(F.xxhash64("embeddings", F.lit(seed)), "embeddings")
    start = distinct.limit(max(1, c)).toArrow()
    cent = vectors_of(start.column("embeddings").combine_chunks(), dim)
    c = len(cent)
    before = None
    it = 0
    while True:
        it += 1
        bc = spark.sparkContext.broadcast(cent)
        stats = rows.mapInArrow(_assign_stats(bc, dim), _STATS)
        agg = _reduce_stats(stats)
        bc.unpersist()
        new = cent.copy()
        filled = np.zeros(c, dtype=bool)
        held = {}
        far, far_vec = 0.0, None
        for r in agg.itertuples(index=False):
            cell = int(r[0])
            if cell == -2:
                far, far_vec = float(r[3]), r[4]
            else:
                new[cell] = np.asarray(r[4], dtype=np.float64) / float(r[1])
                filled[cell] = True
                held[cell] = int(r[1]), int(r[2])
        empty = np.nonzero(~filled)[0]
        if held == before and (len(empty) == 0 or far <= 0):
            break
        if len(empty):
            seeds = [far_vec] if far_vec is not None else []
            if len(empty) > 1:
                seeds = [
                    r["vec"]
                    for r in stats.where((F.col("cell") == -2) & F.col("vec").isNotNull())
                    .orderBy(F.col("far").desc())
                    .limit(len(empty))
                    .collect()
                ]
            for cell, v in zip(empty, seeds):
                new[cell] = np.asarray(v, dtype=np.float64)
        before, cent = held, new
    return VectorCells(cent, it)


def build_vector_cells(
    collection: DataFrame,
    cells: int | None = None,
    seed: int = 0,
    centroids_path: str | None = None,
    dim: int = DIM,
) -> DataFrame:
    """(id, cell) for every collection row; publishes the centroid table (cell, centroid) when a path is given."""
    index = fit_vector_cells(collection, cells, seed, dim)
    if centroids_path is not None:
        table = index.centroid_table(collection.sparkSession)
        versioned.publish(
            collection.sparkSession, centroids_path, lambda target: table.write.mode("errorifexists").parquet(target)
        )
    return index.assign(collection, dim)


def _probe(bc, k: int, nprobe: int, dim: int, vector_col: str):
    def run(batches):
        cent, sizes, row_buckets = bc.value
        for batch in (b.slice(at, _VECTORS_AT_ONCE) for b in batches for at in range(0, b.num_rows, _VECTORS_AT_ONCE)):
            q = vectors_of(batch.column(vector_col), dim)
            d = (cent * cent).sum(axis=1)[None, :] - 2.0 * (q @ cent.T)
            order = np.argsort(d, axis=1, kind="stable")
            held = sizes[order]
            before = np.cumsum(held, axis=1) - held  # rows in nearer cells
            qi, at = np.nonzero(((np.arange(len(cent)) < nprobe) | (before < k)) & (held > 0))
            buckets = row_buckets[order[qi, at]]
            qi, cell = np.repeat(qi, buckets), np.repeat(order[qi, at], buckets)
            sub = np.arange(len(qi)) - np.repeat(np.cumsum(buckets) - buckets, buckets)
            vectors = pa.ListArray.from_arrays(np.arange(0, (len(qi) + 1) * dim, dim, dtype=np.int32), q[qi].ravel())
            columns = [batch.column("query_id").take(pa.array(qi)), pa.array(cell.astype(np.int32)), pa.array(sub.astype(np.int32)), vectors]
            yield pa.RecordBatch.from_arrays(columns, names=["query_id", "cell", "sub", "qvec"])

    return run


def _score_group(k: int, dim: int):
    def run(questions: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.take(pc.sort_indices(rows["id"]))
        q = vectors_of(questions["qvec"].combine_chunks(), dim)
        c = vectors_of(rows["embeddings"].combine_chunks(), dim)
        qi, ci, distance = top_k_pairs(q, c, k)
        hits = rows.select(["id", "cell"]).take(pa.array(ci))
        return pa.table(
            {"query_id": questions["query_id"].take(pa.array(qi)), "id": hits["id"], "cell": hits["cell"], "distance": distance}
        )

    return run


def _search_cells(
    rows: DataFrame, centroids: np.ndarray, questions: DataFrame, k: int, nprobe: int | None, vector_col: str, dim: int
) -> DataFrame:
    """Approximate top-k of stored rows (id, chunk, source, embeddings, cell): query_id, rank, id, chunk, source, distance.

    Each question probes its `nprobe` nearest cells (default: twice the square
    root of the cell count, at least 8), more if those hold fewer than k rows;
    candidates are re-ranked by exact distance, ties by id.  Texts are read for
    the final hits only.
    """
    spark = rows.sparkSession
    c = len(centroids)
    if c == 0:
        return spark.createDataFrame([], "query_id long, rank int, id string, chunk string, source string, distance double")
    nprobe = nprobe or max(8, 2 * math.ceil(math.sqrt(c)))
    sizes = np.zeros(c, dtype=np.int64)
    for r in rows.groupBy("cell").count().collect():
        sizes[r["cell"]] = r["count"]
    row_buckets = np.maximum(1, np.ceil(sizes / MAX_ROWS_PER_GROUP)).astype(np.int64)
    valid = questions.where(is_valid_vector(vector_col, dim)).select("query_id", vector_col)
    bprobe = spark.sparkContext.broadcast((centroids, sizes, row_buckets))
    probes = stored(
        valid.mapInArrow(_probe(bprobe, k, nprobe, dim, vector_col), "query_id long, cell int, sub int, qvec array<double>"),
        "probes",
    )
    load = {r["cell"]: r["count"] for r in probes.where("sub = 0").groupBy("cell").count().collect()}
    # One row per probed cell (the cell count bounds it): how many row buckets and
    # question blocks the cell is split into.  Broadcast to both sides.
    split = F.broadcast(
        spark.createDataFrame(
            [(cell, int(row_buckets[cell]), math.ceil(n / MAX_QUESTIONS_PER_GROUP)) for cell, n in load.items()],
            "cell int, _rb int, _qb int",
        )
    )
    q_side = probes.join(split, "cell").withColumn("qb", F.pmod(F.xxhash64("query_id"), F.col("_qb")).cast("int"))
    r_side = (
        rows.where(F.col("cell").isin(*load))
        .select("id", "embeddings", "cell")
        .join(split, "cell")
        .withColumn("sub", F.pmod(F.xxhash64("id"), F.col("_rb")).cast("int"))
        .withColumn("qb", F.explode(F.sequence(F.lit(0), F.col("_qb") - 1)))
    )
    partials = (
        q_side.select("query_id", "cell", "sub", "qb", "qvec")
        .groupBy("cell", "sub", "qb")
        .cogroup(r_side.select("id", "embeddings", "cell", "sub", "qb").groupBy("cell", "sub", "qb"))
        .applyInArrow(_score_group(k, dim), "query_id long, id string, cell int, distance double")
    )
    hits = ranked(partials, k).select("query_id", F.col("rank").cast("int"), "id", "cell", "distance")
    return hits.join(rows.select("id", "cell", "chunk", "source"), ["id", "cell"]).select(
        "query_id", "rank", "id", "chunk", "source", "distance"
    )


def _rows_with_cells(collection: DataFrame, index: VectorCells, dim: int) -> DataFrame:
    centroids = collection.sparkSession.sparkContext.broadcast(index.centroids)
    return searchable_collection(collection, dim).mapInArrow(
        _assign_rows(centroids, dim), "id string, chunk string, source string, embeddings array<float>, cell int"
    )


def _assign_rows(bc, dim: int):
    def run(batches):
        cent = bc.value
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = vectors_of(batch.column("embeddings"), dim)
            a = _nearest(x, cent)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("chunk"),
                    batch.column("source"),
                    batch.column("embeddings"),
                    pa.array(a.astype(np.int32), type=pa.int32()),
                ],
                names=["id", "chunk", "source", "embeddings", "cell"],
            )

    return run


def ann_search(
    collection: DataFrame,
    questions: DataFrame,
    index: VectorCells | None = None,
    k: int = TOP_K,
    nprobe: int | None = None,
    seed: int = 0,
    vector_col: str = "query_embedding",
    dim: int = DIM,
) -> DataFrame:
    """Approximate top-k search: query_id, rank, id, chunk, distance (fits the cells when none are given).

    Collections that are searched again are better stored with `write_index`.
    """
    index = index or fit_vector_cells(collection, seed=seed, dim=dim)
    rows = stored(_rows_with_cells(collection, index, dim), "rows-with-cells")
    return _search_cells(rows, index.centroids, questions, k, nprobe, vector_col, dim).drop("source")


def write_index(collection: DataFrame, root: str, cells: int | None = None, seed: int = 0, dim: int = DIM) -> VectorCells:
    """Fit the cells and publish the collection's rows in cell order, with the centroids, as a new version of `root`."""
    spark = collection.sparkSession
    index = fit_vector_cells(collection, cells, seed, dim)

    def write(target: str) -> None:
        index.centroid_table(spark).write.parquet(f"{target}/centroids")
        # By range, so that a reader skips the cells it does not probe and a large cell fills several files.
        rows = _rows_with_cells(collection, index, dim)
        rows.repartitionByRange("cell", "id").sortWithinPartitions("cell", "id").write.parquet(f"{target}/rows")

    versioned.publish(spark, root, write)
    return index


def search_index(
    spark: SparkSession,
    root: str,
    questions: DataFrame,
    k: int = TOP_K,
    nprobe: int | None = None,
    vector_col: str = "query_embedding",
    dim: int = DIM,
) -> DataFrame:
    """Approximate top-k search of the newest index under `root`: query_id, rank, id, chunk, distance."""
    path = versioned.latest_path(spark, root)
    if path is None:
        raise ValueError(f"no index under {root}")
    found = spark.read.parquet(f"{path}/centroids").orderBy("cell").collect()
    centroids = np.array([r["centroid"] for r in found]).reshape(-1, dim)
    rows = spark.read.parquet(f"{path}/rows")
    return _search_cells(rows, centroids, questions, k, nprobe, vector_col, dim).drop("source")


def recall_at_k(approx: DataFrame, exact: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per question, the share of approximate hits at most as far as the exact k-th hit; plus an overall row.

    Output: scope ("question" or "overall"), query_id (null for overall),
    hits, relevant, recall.
    """
    kth = exact.groupBy("query_id").agg(F.max("distance").alias("_kth"))
    per_q = (
        approx.join(kth, "query_id")
        .groupBy("query_id")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.count_if(F.col("distance") <= F.col("_kth") * (1 + 1e-9) + 1e-12).alias("relevant"),
        )
        .withColumn("recall", F.col("relevant") / F.col("hits"))
    )
    overall = per_q.agg(
        F.sum("hits").alias("hits"), F.sum("relevant").alias("relevant"), F.avg("recall").alias("recall")
    )
    return per_q.select(F.lit("question").alias("scope"), "query_id", "hits", "relevant", "recall").unionByName(
        overall.select(
            F.lit("overall").alias("scope"), F.lit(None).cast("long").alias("query_id"), "hits", "relevant", "recall"
        )
    )
