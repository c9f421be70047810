"""Keeping a collection honest: outdated chunks, old vectors, and what a new version would change."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions.text import WHITESPACE, simple_lower
from lectern.functions.vectors import is_valid_vector
from lectern.operators.search import knn_hits
from lectern.operators.skew import join_per_key
from lectern.operators.versions import latest_per_id
from lectern.schemas import COLLECTION_COLUMNS, DIM, TOP_K


def vectors_by_other_models(vector_log: DataFrame, new_model: str) -> DataFrame:
    """For every logged id, whether its newest vector is by another model than `new_model`: id, other.

    Where several rows tie, it counts as new only if all of them name `new_model`.
    """
    newest = F.max(F.struct("written_at", (F.col("model") != new_model).alias("other")))
    return vector_log.groupBy("id").agg(newest["other"].alias("other"))


def model_migration_report(history: DataFrame, vector_log: DataFrame, new_model: str) -> DataFrame:
    """Per source, current chunks and how many still carry a vector of another model: source, chunks, old_chunks, unlogged.

    A chunk's vector is by the model of its id's newest log row.
    """
    current = latest_per_id(history).where("id is not null").select("id", F.col("metadata.source").alias("source"))
    return (
        current.join(vectors_by_other_models(vector_log, new_model), "id", "left")
        .groupBy("source")
        .agg(
            F.count("*").alias("chunks"),
            F.count_if("other").alias("old_chunks"),
            F.count_if(F.col("other").isNull()).alias("unlogged"),
        )
    )


def marked_outdated(collection: DataFrame, history: DataFrame, span: timedelta = timedelta(hours=1)) -> DataFrame:
    """The collection with `outdated`: whether its source's newest ingest no longer produced the chunk.

    An ingest of one file takes `span` at most.  Rows without a source, or whose
    source has no history, are never outdated.
    """
    ids = history.groupBy("id").agg(
        F.max("processed_at").alias("_written"), F.max(F.col("processed_at").isNull()).alias("_undated")
    )
    sources = (
        history.groupBy(F.col("metadata.source").alias("_source")).agg(F.max("processed_at").alias("_newest")).where("_source is not null")
    )
    fresh = F.col("_undated") | (F.col("_written") >= F.col("_newest") - F.lit(span))
    dated = collection.join(ids, "id", "left").withColumn("_source", F.col("metadata.source"))
    return (
        join_per_key(dated, sources, ["_source"], "id", "left")
        .select(*COLLECTION_COLUMNS, (F.col("_newest").isNotNull() & ~F.coalesce(fresh, F.lit(False))).alias("outdated"))
    )


def wording(query: Column) -> Column:
    """A question's text without differences of case and white space.

    Case is changed letter by letter, so that a capital sigma at the end of a word does not
    make a wording of its own.
    """
    return F.trim(F.regexp_replace(simple_lower(query), f"[{WHITESPACE}]+", " "))


def asked_wordings(questions: DataFrame, collection: DataFrame, dim: int = DIM) -> DataFrame:
    """Every wording with how often and when it was asked, and the distance of its nearest chunk.

    Columns: wording, asked, first_asked, last_asked, distance.  The distance is null
    where no question of that wording has a valid vector.
    """
    nearest = knn_hits(collection, questions, 1, dim=dim).select("query_id", "distance")
    asked = questions.select("query_id", wording(F.col("query")).alias("wording"), "asked_at").where("wording <> ''")
    return (
        asked.join(nearest, "query_id", "left")
        .groupBy("wording")
        .agg(
            F.count("*").alias("asked"),
            F.min("asked_at").alias("first_asked"),
            F.max("asked_at").alias("last_asked"),
            F.min("distance").alias("distance"),
        )
    )


def answer_changes(
    questions: DataFrame, old: DataFrame, new: DataFrame, k: int = TOP_K, vector_col: str = "query_embedding", dim: int = DIM
) -> DataFrame:
    """Per question, what its hits lose and gain between two collections: query_id, kept, lost, gained.

    Hits are the same if id and chunk are equal; `lost` and `gained` are ids in rank order.
    """

    def hits(collection: DataFrame, name: str) -> DataFrame:
        found = knn_hits(collection, questions, k, vector_col, dim)
        ranked = F.array_sort(F.collect_list(F.struct("rank", "id", "chunk")))
        return found.groupBy("query_id").agg(F.transform(ranked, lambda h: F.struct(h["id"].alias("id"), h["chunk"].alias("chunk"))).alias(name))

    def without(one: str, other: str) -> Column:
        return F.filter(one, lambda h: ~F.exists(other, lambda g: g["id"].eqNullSafe(h["id"]) & g["chunk"].eqNullSafe(h["chunk"])))

    none = F.array().cast("array<struct<id: string, chunk: string>>")
    both = (
        questions.where(is_valid_vector(vector_col, dim))
        .select("query_id")
        .join(hits(old, "_old"), "query_id", "left")
        .join(hits(new, "_new"), "query_id", "left")
        .withColumns({c: F.coalesce(c, none) for c in ("_old", "_new")})
    )
    lost = without("_old", "_new")
    return both.select(
        "query_id",
        (F.size("_old") - F.size(lost)).alias("kept"),
        lost["id"].alias("lost"),
        without("_new", "_old")["id"].alias("gained"),
    )
