"""Streaming versions of ingest, index and answer.

Each reads its input with readStream and a fixed schema and processes
micro-batches with foreachBatch; the streaming checkpoint records which input
was taken, and every micro-batch's output is committed exactly once under its
batch id, so a restart neither drops nor repeats input.  A micro-batch of
files or questions is simply read again by each of its consumers (the source
files are the cheapest copy).
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lectern.operators.search import assemble_answers
from lectern.operators.upsert import incoming_rows, rejected_rows
from lectern.plans.answer import question_hits
from lectern.plans.ingest import outcome_records, outcome_report
from lectern.schemas import CHUNK_OVERLAP, CHUNK_SIZE, COLLECTION_COLUMNS, DIM, FILES, HISTORY, QUESTIONS, TOP_K
from lectern.sources import collection as store
from lectern.sources import storage
from lectern.sources.commits import append_history_once, is_committed, write_once
from lectern.sources.files import ParserFactory, parse_outcomes
from lectern.sources.jsonl import TIMESTAMP_FORMAT
from lectern.sources.storage import reliable_checkpoint, stored


def _start(stream: DataFrame, fn, checkpoint: str, available_now: bool, name: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_ingest_files(
    spark: SparkSession,
    landing: str | DataFrame,
    history_path: str,
    checkpoint: str,
    report_path: str | None = None,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
    embedder_factory=None,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    parsers: Mapping[str, ParserFactory] | None = None,
) -> StreamingQuery:
    """Ingest files as they land: each micro-batch's chunk records are appended to the history.

    All rows of a micro-batch carry the batch's start time as processed_at.
    `landing` is a folder, or a stream of files (path, modificationTime, length,
    content) from elsewhere.  Spark's file sources never list empty files or names
    starting with "_" or "."; a stream that holds such files has them ingested.
    """
    reader = spark.readStream.format("binaryFile").schema(FILES).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.load(landing) if isinstance(landing, str) else landing

    def batch(files: DataFrame, batch_id: int) -> None:
        key = f"ingest-batch-{batch_id:010d}"
        if is_committed(spark, history_path, key):
            return
        run_ts = datetime.now(timezone.utc)
        files = files.select("path", "modificationTime", "length", "content")
        outcomes = stored(parse_outcomes(files, parsers), "parsed-files")
        records = outcome_records(outcomes, run_ts, size, overlap, embedder_factory)
        if report_path is not None:
            write_once(spark, outcome_report(files, outcomes), report_path, key, "parquet")
        append_history_once(spark, records, history_path, key)

    return _start(stream, batch, checkpoint, available_now, None)


def stream_index_history(
    spark: SparkSession,
    history_folder: str,
    base_collection: DataFrame,
    collection_root: str,
    checkpoint: str,
    dim: int = DIM,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep the collection current while history rows arrive in any order.

    A streaming aggregation keeps, per id, the newest row seen so far (Spark's
    state store holds it, so a late older row never wins).  Each micro-batch
    receives the ids whose newest row changed and publishes a new collection
    version that rewrites only the buckets these ids are in: valid newest rows replace the id's row, and an id whose newest
    row is invalid (null id, bad vector) keeps its row of the starting
    collection; such rows are committed to `<collection_root>/_skipped`.  The
    result equals curating the whole history at once.
    """
    reader = spark.readStream.schema(HISTORY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.parquet(history_folder)
    order = F.struct(
        F.col("processed_at"),
        F.col("processed_dt"),
        F.col("chunk"),
        F.xxhash64("metadata", "embeddings").alias("_h"),
    )
    newest = rows.groupBy("id").agg(F.max_by(F.struct(*HISTORY.fieldNames()), order).alias("_row"))
    base_root = f"{collection_root}/_base"
    if not store.committed_versions(spark, base_root):
        store.write_collection_version(spark, base_collection.select(*COLLECTION_COLUMNS), base_root)

    def batch(changed: DataFrame, batch_id: int) -> None:
        marker = f"{collection_root}/_stream_batches/{batch_id:010d}"
        if storage.exists(spark, marker):
            return
        # The changed rows come out of the state store; materialise them once
        # rather than re-running the stateful step for every consumer.
        changed = reliable_checkpoint(changed.select("_row.*"))
        base = store.read_collection(spark, base_root)
        if not store.committed_versions(spark, collection_root):
            store.write_buckets(spark, base, collection_root)
        valid = incoming_rows(changed, dim)
        skipped = rejected_rows(changed, dim)
        write_once(spark, skipped, f"{collection_root}/_skipped", f"index-batch-{batch_id:010d}", "parquet")
        invalid_ids = changed.where(F.col("id").isNotNull()).join(valid.select("id"), "id", "left_anti").select("id")
        restored = base.join(invalid_ids, "id", "left_semi")
        ids = changed.where("id is not null").select("id")
        store.merge_buckets(spark, ids, valid.unionByName(restored), collection_root, {"batch": batch_id})
        storage.write_marker(spark, marker, "")

    writer = newest.writeStream.outputMode("update").foreachBatch(batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_answer_questions(
    spark: SparkSession,
    questions_folder: str,
    collection: DataFrame,
    answers_root: str,
    checkpoint: str,
    k: int = TOP_K,
    embedder_factory=None,
    dim: int = DIM,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Answer questions as they arrive; each micro-batch's answers are committed once as JSON Lines.

    processed_at is the micro-batch's start time.  Late questions are
    answered like any other.
    """
    reader = spark.readStream.schema(QUESTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(questions_folder)

    def batch(questions: DataFrame, batch_id: int) -> None:
        key = f"answers-batch-{batch_id:010d}"
        if is_committed(spark, answers_root, key):
            return
        run_ts = datetime.now(timezone.utc)
        hits = question_hits(questions, collection, k, embedder_factory, dim)
        answers = assemble_answers(questions, hits, run_ts).orderBy("query_id")
        write_once(spark, answers, answers_root, key, "json", timestampFormat=TIMESTAMP_FORMAT, ignoreNullFields="false")

    return _start(stream, batch, checkpoint, available_now, None)
