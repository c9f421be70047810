"""Monitoring and audit queries over the history, the collection and landed files.

All are grouped aggregations with map-side partial aggregation, so a key
holding a large share of the rows (one handbook, one busy day) never sends
more than one partial row per map partition through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.text import file_name, utc_date_string
from lectern.functions.vectors import is_valid_vector
from lectern.operators.skew import join_per_key
from lectern.schemas import CHUNK_OVERLAP, CHUNK_SIZE, DIM, SEPARATORS


def history_run_summary(history: DataFrame, dim: int = DIM) -> DataFrame:
    """Per processed_dt: rows, distinct non-null ids, distinct sources, rows with invalid vectors."""
    return history.groupBy("processed_dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("id").alias("distinct_ids"),
        F.countDistinct("metadata.source").alias("sources"),
        F.count_if(~is_valid_vector("embeddings", dim)).alias("bad_vectors"),
    )


def approx_history_summary(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per processed_dt: exact rows and HyperLogLog++ estimate of distinct ids.

    Cheap at any scale: one pass, fixed-size sketches per day, no shuffle of ids.
    """
    return history.groupBy("processed_dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id", rsd).alias("approx_ids"),
    )


def chunk_length_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """n, max_len and approximate p50/p90/p99 of chunk lengths in code points.

    percentile_approx keeps a bounded sketch per partition; relative rank
    error is 1/accuracy.
    """
    lengths = history.where(F.col("chunk").isNotNull()).select(F.length("chunk").alias("len"))
    return lengths.agg(
        F.count(F.lit(1)).alias("n"),
        F.max("len").cast("int").alias("max_len"),
        F.percentile_approx("len", 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx("len", 0.9, accuracy).cast("int").alias("p90"),
        F.percentile_approx("len", 0.99, accuracy).cast("int").alias("p99"),
    )


def _canonical_vector(col: str):
    # -0.0 and 0.0 are one value for repeat detection; NaN already equals NaN in Spark.
    return F.transform(F.col(col), lambda x: F.when(x == F.lit(0.0), F.lit(0.0).cast("float")).otherwise(x))


def repeated_history_rows(history: DataFrame) -> DataFrame:
    """Distinct history rows that occur at least twice, with their number of copies.

    Every column takes part in the comparison, nulls equal, vectors element by
    element.  Output: id, processed_at, processed_dt, copies.
    """
    keyed = history.select(
        "id",
        "chunk",
        "metadata",
        "processed_at",
        "processed_dt",
        _canonical_vector("embeddings").alias("_vec"),
    )
    return (
        keyed.groupBy("id", "chunk", "metadata", "processed_at", "processed_dt", "_vec")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("id", "processed_at", "processed_dt", "copies")
    )


REASONS = ("null_id", "null_time", "null_chunk", "null_metadata", "bad_vector", "size_mismatch", "date_mismatch")


def _first_failure(dim: int):
    return (
        F.when(F.col("id").isNull(), F.lit("null_id"))
        .when(F.col("processed_at").isNull(), F.lit("null_time"))
        .when(F.col("chunk").isNull(), F.lit("null_chunk"))
        .when(F.col("metadata").isNull(), F.lit("null_metadata"))
        .when(~is_valid_vector("embeddings", dim), F.lit("bad_vector"))
        .when(
            F.col("metadata.chunk_size").isNull() | (F.col("metadata.chunk_size") != F.length("chunk")),
            F.lit("size_mismatch"),
        )
        .when(
            F.col("processed_dt").isNull() | (F.col("processed_dt") != utc_date_string(F.col("processed_at"))),
            F.lit("date_mismatch"),
        )
    )


def quarantine_rows(history: DataFrame, dim: int = DIM) -> DataFrame:
    """Whole history rows that fail a check, with the first failing reason."""
    return history.withColumn("reason", _first_failure(dim)).where(F.col("reason").isNotNull())


def validate_history(history: DataFrame, dim: int = DIM) -> DataFrame:
    """id, processed_at, processed_dt and reason of every failing history row (repeats each reported)."""
    return quarantine_rows(history, dim).select("id", "processed_at", "processed_dt", "reason")


def reason_counts(quarantined: DataFrame) -> DataFrame:
    return quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def source_versions(history: DataFrame) -> DataFrame:
    """Per source and ingest day: ids written, ids added and dropped since the source's previous day.

    A source's days are numbered by a dense rank over its (few) day rows.  For
    every (source, id), lag and lead over the days it appears on tell whether
    it was written on the source's previous day (else it is added) and on the
    next day (else it is dropped there).  Those windows hold one row per day an
    id appears on, so no step holds all ids of a source in one task.  The
    source is wrapped in a struct so that a null source groups and joins like
    a value.
    """
    rows = history.where(F.col("metadata").isNotNull() & F.col("id").isNotNull()).select(
        F.struct(F.col("metadata.source").alias("s")).alias("_src"), "processed_dt", "id"
    )
    days = (
        rows.groupBy("_src", "processed_dt")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("_day", F.dense_rank().over(Window.partitionBy("_src").orderBy("processed_dt")))
    )
    per_id = Window.partitionBy("_src", "id").orderBy("_day")
    written_ids = rows.dropDuplicates(["_src", "processed_dt", "id"])
    marks = (
        join_per_key(written_ids, days.select("_src", "processed_dt", "_day"), ["_src", "processed_dt"], "id")
        .select(
            "_src",
            "_day",
            F.coalesce(F.lag("_day").over(per_id) != F.col("_day") - 1, F.lit(True)).alias("_added"),
            F.coalesce(F.lead("_day").over(per_id) != F.col("_day") + 1, F.lit(True)).alias("_gone_next"),
        )
    )
    written = marks.groupBy("_src", "_day").agg(
        F.count(F.lit(1)).alias("ids"), F.count_if("_added").alias("added")
    )
    dropped = (
        marks.where("_gone_next")
        .groupBy("_src", (F.col("_day") + 1).alias("_day"))
        .agg(F.count(F.lit(1)).alias("dropped"))
    )
    out = days.join(written, ["_src", "_day"], "left").join(dropped, ["_src", "_day"], "left")
    return out.select(
        F.col("_src.s").alias("source"),
        "processed_dt",
        F.coalesce("ids", F.lit(0)).cast("long").alias("ids"),
        F.coalesce("added", F.lit(0)).cast("long").alias("added"),
        F.when(F.col("_day") == 1, F.lit(0)).otherwise(F.coalesce("dropped", F.lit(0))).cast("long").alias("dropped"),
        F.col("rows").cast("long").alias("rows"),
    )


def duplicate_chunk_texts(collection: DataFrame) -> DataFrame:
    """Chunk texts held by at least two collection rows: chunk, n_ids, ids (sorted)."""
    return (
        collection.where(F.col("chunk").isNotNull())
        .groupBy("chunk")
        .agg(F.count(F.lit(1)).alias("n_ids"), F.array_sort(F.collect_list("id")).alias("ids"))
        .where(F.col("n_ids") > 1)
    )


def colliding_file_names(files: DataFrame) -> DataFrame:
    """File names shared by several distinct landed paths: file_name, n_paths, paths (sorted)."""
    return (
        files.select("path", file_name("path").alias("file_name"))
        .dropDuplicates(["path"])
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("n_paths"), F.array_sort(F.collect_list("path")).alias("paths"))
        .where(F.col("n_paths") > 1)
    )


def _shared_prefix_len(prev: str | None, cur: str | None, limit: int) -> int:
    """Length of the longest suffix of `prev` that is also a prefix of `cur` (at most `limit`)."""
    if not prev or not cur:
        return 0
    for n in range(min(limit, len(prev), len(cur)), 0, -1):
        if prev.endswith(cur[:n]):
            return n
    return 0


def _overlap_stats(size: int, overlap: int, separators):
    import pyarrow as pa

    from lectern.functions.splitter import split_text

    seps = tuple(separators)

    def run(batches):
        for batch in batches:
            n, total, top = [], [], []
            for text in batch.column("text").to_pylist():
                chunks = split_text(text, size, overlap, seps)
                shared = [_shared_prefix_len(a, b, size) for a, b in zip(chunks, chunks[1:])]
                n.append(len(chunks))
                total.append(sum(shared))
                top.append(max(shared, default=0))
            yield pa.RecordBatch.from_arrays(
                [batch.column("path"), pa.array(n, pa.int64()), pa.array(total, pa.int64()), pa.array(top, pa.int32())],
                names=["path", "n", "shared", "top"],
            )

    return run


def chunk_overlap_audit(
    body: DataFrame,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
    separators=SEPARATORS,
) -> DataFrame:
    """Per document: chunks, pairs of consecutive chunks, and characters they share (mean, max).

    Chunks never overlap across items, so the shared lengths (longest suffix
    of a chunk that starts the next one) are measured within each item while
    it is split, in one Python pass over the body items; a grouped sum per
    document (partial aggregation, so a long document costs one partial row
    per task) gives the totals.  A document with n chunks has n - 1 pairs.
    """
    stats = body.select("path", "text").mapInArrow(
        _overlap_stats(size, overlap, separators), "path string, n long, shared long, top int"
    )
    per_doc = stats.groupBy("path").agg(
        F.sum("n").alias("chunks"), F.sum("shared").alias("_shared"), F.max("top").alias("max_shared")
    )
    pairs = F.greatest(F.col("chunks") - 1, F.lit(0))
    return per_doc.where(F.col("chunks") > 0).select(
        "path",
        F.col("chunks").cast("long").alias("chunks"),
        pairs.cast("long").alias("pairs"),
        F.when(pairs > 0, F.col("_shared") / pairs).otherwise(F.lit(0.0)).alias("mean_shared"),
        F.col("max_shared").cast("int").alias("max_shared"),
    )
