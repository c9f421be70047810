"""Hits made ready for a reader: with their neighbouring chunks, or chosen to differ from each other."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.operators.search import knn_hits, nearest_ids
from lectern.schemas import DIM, TOP_K


def answer_contexts(
    collection: DataFrame,
    questions: DataFrame,
    k: int = TOP_K,
    around: int = 1,
    vector_col: str = "query_embedding",
    dim: int = DIM,
) -> DataFrame:
    """Each question's hits with `around` chunks before and after them, as passages of one source.

    Stretches of a source that overlap or follow each other become one row, so no chunk
    serves a question twice: query_id, source, first_chunk, last_chunk, passages (texts
    in chunk order) and distance (of the nearest hit).  A hit without a source or a
    chunk number stands alone.
    """
    place = collection.select("id", F.col("metadata.chunk_index").cast("long").alias("number"))
    hits = knn_hits(collection, questions, k, vector_col, dim).join(place, "id")
    placed = F.col("source").isNotNull() & F.col("number").isNotNull()
    alone = hits.where(~placed).select(
        "query_id",
        "source",
        F.lit(None).cast("int").alias("first_chunk"),
        F.lit(None).cast("int").alias("last_chunk"),
        F.array_compact(F.array("chunk")).alias("passages"),
        "distance",
    )

    in_order = Window.partitionBy("query_id", "source").orderBy("number")
    apart = F.coalesce(F.col("number") - F.lag("number").over(in_order) > 2 * around + 1, F.lit(True))
    stretches = (
        hits.where(placed)
        .withColumn("apart", apart.cast("int"))
        .withColumn("stretch", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("query_id", "source", "stretch")
        .agg(F.min("number").alias("low"), F.max("number").alias("high"), F.min("distance").alias("distance"))
        .withColumn("number", F.explode(F.sequence(F.col("low") - around, F.col("high") + around)))
    )
    chunks = collection.select(
        F.col("metadata.source").alias("source"), F.col("metadata.chunk_index").cast("long").alias("number"), "id", "chunk"
    )
    in_place = F.array_sort(F.collect_list(F.struct("number", "id", "chunk")))
    together = (
        stretches.join(chunks, ["source", "number"])
        .groupBy("query_id", "source", "stretch")
        .agg(
            F.min("number").cast("int").alias("first_chunk"),
            F.max("number").cast("int").alias("last_chunk"),
            F.array_compact(in_place["chunk"]).alias("passages"),
            F.min("distance").alias("distance"),
        )
        .drop("stretch")
    )
    return together.unionByName(alone)


def choose_diverse(question: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[int, float]]:
    """Positions and scores of up to k vectors, each near the question and far from those before it.

    A score is half the cosine similarity to the question less half the greatest
    similarity to a vector already chosen.  Equal scores (to 6 decimals) go to the first.
    """
    every = np.vstack([question, vectors])
    products = (every[:, None, :] * every[None, :, :]).sum(axis=2)
    lengths = np.sqrt(np.outer(products.diagonal(), products.diagonal()))
    similar = np.divide(products, lengths, out=np.zeros_like(products), where=lengths > 0)
    near, similar = similar[0, 1:], similar[1:, 1:]
    left, chosen = list(range(len(vectors))), []
    while left and len(chosen) < k:
        taken = [i for i, _ in chosen]
        scores = 0.5 * near[left] - (0.5 * similar[np.ix_(left, taken)].max(axis=1) if taken else 0.0)
        best = int(np.argmax(np.round(scores, 6)))
        chosen.append((left.pop(best), float(scores[best])))
    return chosen


def diverse_search(
    collection: DataFrame,
    questions: DataFrame,
    k: int = TOP_K,
    pool: int = 20,
    vector_col: str = "query_embedding",
    dim: int = DIM,
) -> DataFrame:
    """Of each question's `pool` nearest chunks, k that also differ: query_id, rank, id, chunk, score."""
    hits = nearest_ids(collection, questions, pool, vector_col, dim).select("query_id", "id")
    candidates = (
        hits.join(collection.select("id", "embeddings"), "id")
        .groupBy("query_id")
        .agg(F.array_sort(F.collect_list(F.struct("id", "embeddings"))).alias("found"))
        .join(questions.select("query_id", F.col(vector_col).alias("question")), "query_id")
    )

    def choose(batches):
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                vectors = np.array([f["embeddings"] for f in row["found"]], np.float64)
                for rank, (i, score) in enumerate(choose_diverse(np.array(row["question"], np.float64), vectors, k), 1):
                    rows.append((row["query_id"], rank, row["found"][i]["id"], score))
            kinds = (pa.int64(), pa.int32(), pa.string(), pa.float64())
            columns = zip(*rows) if rows else [[]] * 4
            names = ["query_id", "rank", "id", "score"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)

    chosen = candidates.mapInArrow(choose, "query_id long, rank int, id string, score double")
    # Texts are long: they join the few chosen hits, not the whole pool.
    texts = collection.groupBy("id").agg(F.min("chunk").alias("chunk"))
    return chosen.join(texts, "id").select("query_id", "rank", "id", "chunk", "score")
