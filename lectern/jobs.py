"""Ready-to-run jobs over a folder of input tables.

Each function takes a SparkSession and a folder holding the input tables as
Parquet (`<name>.parquet`: raw_files, doc_items, chunk_history,
collection_rows, questions, documents, benchmark) and returns the job's
result as a DataFrame.  Jobs that write (history appends, collection versions,
JSON Lines) write into a fresh folder under the session's shared checkpoint
location and return what they wrote, read back.

The fixed parameters below are the defaults a scheduled run would pass.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.embedders import hash_embedder_factory
from lectern.functions.parsers import parse_markdown
from lectern.functions.text import extension, file_name
from lectern.operators import audit, cells, chunking, codes, extract, hybrid, passages, periods, search, upkeep, upsert, versions
from lectern.operators.embedding import embed_column
from lectern.plans import answer as answer_plan
from lectern.plans import benchmark as bench_plan
from lectern.plans import curate as curate_plan
from lectern.plans import derived
from lectern.plans import history as history_plan
from lectern.plans import ingest as ingest_plan
from lectern.plans import model_change
from lectern.schemas import CHANGES, CURRENT_VIEW, DIM
from lectern.sources import collection as store
from lectern.sources import files as landed
from lectern.sources import history as hist
from lectern.sources import jsonl
from lectern.sources.storage import new_work_dir, stored

RUN_TS = datetime(2027, 1, 4, 8, 0, 0, tzinfo=timezone.utc)
"""Timestamp stamped on the rows of a run started by these jobs."""

LAST_RUN_TS = datetime(2026, 10, 1, 0, 0, 0, tzinfo=timezone.utc)
"""End of the previous run, for the incremental ingest."""

AS_OF_DT = "2026-10-01"
"""Day of the historical current view."""

HISTORY_FROM_DT = "2026-08-01"
HISTORY_TO_DT = "2026-10-31"
"""Day range of the history read."""

COMPACT_BEFORE_DT = "2026-10-01"
"""Day from which on the history keeps every row."""

EXPORTED_BEFORE_DT = "2026-12-01"
"""Day from which on other systems have not received the history's changes."""

GROWTH_SPANS = (7, 30, 90)
"""Days of the periods whose growth is monitored."""

CELL_SEED = 7

NEW_MODEL = "text-embed-2"
"""Model that a re-embedding run moves the collection to."""

MAX_ANSWER_DISTANCE = 1.0
"""Distance beyond which a question's nearest chunk does not answer it."""


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.read_history(spark, f"{tables_dir.rstrip('/')}/chunk_history.parquet")


def _collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.read_collection(spark, f"{tables_dir.rstrip('/')}/collection_rows.parquet")


def _embedder():
    return hash_embedder_factory(DIM)


def import_history(spark: SparkSession, tables_dir: str) -> str:
    """Copy the history table into a fresh partitioned history folder; returns its path."""
    path = new_work_dir(spark, "history")
    hist.copy_history(_history(spark, tables_dir), path)
    return path


def import_collection(spark: SparkSession, tables_dir: str) -> str:
    """Adopt the collection table as version 1 of a fresh collection root; returns the root."""
    root = new_work_dir(spark, "collection")
    store.write_collection_version(spark, _collection(spark, tables_dir), root, {"imported": True})
    return root


# -- sources and sinks ------------------------------------------------------


def read_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collection as a table (newest complete version, or the plain table given)."""
    return _collection(spark, tables_dir)


def read_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows of the days HISTORY_FROM_DT..HISTORY_TO_DT, read with the declared schema.

    Only those days' partitions are scanned.
    """
    return hist.read_history(
        spark, f"{tables_dir.rstrip('/')}/chunk_history.parquet", HISTORY_FROM_DT, HISTORY_TO_DT
    )


def append_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append one run's chunk records (from doc_items) to a copy of the history; returns the whole history read back."""
    path = import_history(spark, tables_dir)
    items = _table(spark, tables_dir, "doc_items")
    chunks = chunking.chunk_documents(extract.body_text(items))
    hist.append_history(chunking.chunk_records(chunks, RUN_TS, _embedder()), path)
    return hist.read_history(spark, path)


def export_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the current view as JSON Lines and read it back."""
    folder = new_work_dir(spark, "snapshot")
    jsonl.export_snapshot(versions.latest_per_id(_history(spark, tables_dir)), folder)
    return jsonl.read_jsonl(spark, folder, CURRENT_VIEW)


def list_source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file with file name, extension, size, modification time and MD5 digest."""
    return landed.list_source_files(_table(spark, tables_dir, "raw_files"))


def parse_text_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled items of the .txt files: one text item per line."""
    return landed.parse_text_files(_table(spark, tables_dir, "raw_files"))


def parse_html_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled items of the HTML files: paragraphs, headings, list items, footers."""
    return landed.parse_html_files(_table(spark, tables_dir, "raw_files"))


def parse_pdf_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled items of the PDF files: paragraphs of the text layer in reading order."""
    return landed.parse_pdf_files(_table(spark, tables_dir, "raw_files"))


def parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that cannot be parsed, with the reason (empty, unsupported, encoding, unreadable)."""
    return landed.parse_failures(_table(spark, tables_dir, "raw_files"))


def write_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer records written as JSON Lines in question order (refusing to overwrite), read back in file order."""
    folder = new_work_dir(spark, "answers")
    answers = search.assemble_answers(
        _table(spark, tables_dir, "questions"),
        search.knn_hits(_collection(spark, tables_dir), _table(spark, tables_dir, "questions")),
        RUN_TS,
    )
    jsonl.write_answers(answers, folder, "errorifexists")
    return jsonl.read_answers(spark, folder)


# -- extraction and chunking --------------------------------------------------


def body_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body-text items of the parsed documents, de-duplicated and stripped of white space."""
    return extract.body_text(_table(spark, tables_dir, "doc_items"))


def empty_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed documents without any body text, which would give no chunks."""
    return extract.empty_documents(_table(spark, tables_dir, "doc_items"))


def split_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunks of every body item (750 characters, overlap 100), with their position in the item."""
    return chunking.split_chunks(extract.body_text(_table(spark, tables_dir, "doc_items")))


def chunk_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunks of every document with id, document-wide index and metadata."""
    return chunking.chunk_documents(extract.body_text(_table(spark, tables_dir, "doc_items")))


def chunk_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History records for one run: chunks with ids, metadata, embeddings and the run's time and date."""
    chunks = chunking.chunk_documents(extract.body_text(_table(spark, tables_dir, "doc_items")))
    return chunking.chunk_records(chunks, RUN_TS, _embedder())


def embed_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One embedding per chunk, computed once per task-built model in Arrow batches."""
    chunks = chunking.chunk_documents(extract.body_text(_table(spark, tables_dir, "doc_items")))
    return embed_column(chunks, "chunk", "embedding", _embedder()).select("path", "id", "embedding")


def embed_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One embedding per question text, with the same model and method as the chunks."""
    return answer_plan.embed_questions(_table(spark, tables_dir, "questions"), _embedder())


def hash_embed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default hash embedding of every question text (64 dimensions)."""
    return answer_plan.embed_questions(_table(spark, tables_dir, "questions"), hash_embedder_factory(DIM))


# -- current view and collection ---------------------------------------------


def latest_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current view: newest history row of every chunk id."""
    return versions.latest_per_id(_history(spark, tables_dir))


def latest_drop_stale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current view without ids that their source's newest ingest day no longer wrote."""
    return versions.latest_drop_stale(_history(spark, tables_dir))


def latest_as_of_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current view as it stood at the end of AS_OF_DT."""
    return versions.latest_as_of_date(_history(spark, tables_dir), AS_OF_DT)


def stale_chunk_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids still current although their source's newest ingest day no longer wrote them."""
    return versions.stale_chunk_ids(_history(spark, tables_dir))


def upsert_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the valid current view into the collection by id, published as a new version; returns it.

    Rows that cannot enter the collection are reported in a folder of their own.
    """
    root = new_work_dir(spark, "collection")
    history = f"{tables_dir.rstrip('/')}/chunk_history.parquet"
    curate_plan.upsert_version(spark, _collection(spark, tables_dir), history, root, new_work_dir(spark, "rejected"))
    return store.read_collection(spark, root)


def collection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows sent in the upsert, rows rejected, and rows in the collection afterwards."""
    return upsert.collection_counts(_collection(spark, tables_dir), _history(spark, tables_dir))


def upsert_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every id before the upsert: inserted, updated, unchanged or untouched."""
    return upsert.upsert_change_report(_collection(spark, tables_dir), _history(spark, tables_dir))


def rebuild_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A collection rebuilt from the history alone, published as a new version; returns it."""
    root = new_work_dir(spark, "collection")
    curate_plan.rebuild_collection_version(spark, f"{tables_dir.rstrip('/')}/chunk_history.parquet", root, new_work_dir(spark, "rejected"))
    return store.read_collection(spark, root)


def curate_and_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curate-and-index run on a copy of the collection; returns the collection afterwards.

    Exports the snapshot, quarantines rows that cannot be indexed and
    publishes the merged collection as a new version.
    """
    root = import_collection(spark, tables_dir)
    out = new_work_dir(spark, "curate")
    curate_plan.curate_and_index(
        spark, f"{tables_dir.rstrip('/')}/chunk_history.parquet", root, f"{out}/snapshot", f"{out}/rejected"
    )
    return store.read_collection(spark, root)


def backfill_missing_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-embed current chunks with missing or invalid vectors, appended as a new run; returns the new rows."""
    path = import_history(spark, tables_dir)
    curate_plan.backfill_missing_embeddings(spark, path, RUN_TS, _embedder())
    return hist.read_history(spark, path).where(F.col("processed_at") == F.lit(RUN_TS).cast("timestamp"))


def reembed_current_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-embed every current chunk (each distinct text once) into a fresh collection version; returns it."""
    root = new_work_dir(spark, "collection")
    curate_plan.reembed_current_view(spark, f"{tables_dir.rstrip('/')}/chunk_history.parquet", root, _embedder())
    return store.read_collection(spark, root)


# -- audits -----------------------------------------------------------------


def history_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per history day: rows, distinct ids, sources and rows with invalid vectors."""
    return audit.history_run_summary(_history(spark, tables_dir))


def approx_history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per history day: exact rows and estimated distinct ids (HyperLogLog)."""
    return audit.approx_history_summary(_history(spark, tables_dir))


def chunk_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, maximum and approximate p50/p90/p99 of stored chunk lengths."""
    return audit.chunk_length_quantiles(_history(spark, tables_dir))


def repeated_history_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows appended more than once, with their number of copies."""
    return audit.repeated_history_rows(_history(spark, tables_dir))


def validate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows failing a check, with the first failing reason.

    The failing rows are also written whole to a quarantine table, with a
    count per reason beside it.
    """
    quarantine = new_work_dir(spark, "quarantine")
    rows = audit.quarantine_rows(_history(spark, tables_dir))
    rows.write.mode("errorifexists").parquet(quarantine)
    stored = spark.read.parquet(quarantine)
    audit.reason_counts(stored).write.mode("errorifexists").parquet(f"{quarantine}-counts")
    return stored.select("id", "processed_at", "processed_dt", "reason")


def source_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and ingest day: ids written, added and dropped since the previous day."""
    return audit.source_versions(_history(spark, tables_dir))


def duplicate_chunk_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunk texts held by several collection ids."""
    return audit.duplicate_chunk_texts(_collection(spark, tables_dir))


def colliding_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File names shared by several landed paths, whose chunk ids would collide."""
    return audit.colliding_file_names(_table(spark, tables_dir, "raw_files"))


# -- ingest and the whole run --------------------------------------------------


def ingest_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every landed file into a fresh history (report of unusable files included); returns the rows appended."""
    history_path = new_work_dir(spark, "history")
    report = new_work_dir(spark, "ingest-report")
    return ingest_plan.ingest_documents(
        _table(spark, tables_dir, "raw_files"), history_path, RUN_TS, report, embedder_factory=_embedder()
    )


def ingest_markdown_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the Markdown files through a parser passed to the run; returns the rows appended."""
    files = _table(spark, tables_dir, "raw_files").where(extension(file_name("path")) == "md")
    return ingest_plan.ingest_documents(
        files,
        new_work_dir(spark, "history"),
        RUN_TS,
        new_work_dir(spark, "ingest-report"),
        embedder_factory=_embedder(),
        parsers={"md": lambda: parse_markdown},
    )


def ingest_changed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest only the files modified after LAST_RUN_TS; returns the rows appended."""
    history_path = new_work_dir(spark, "history")
    return ingest_plan.ingest_changed_files(
        _table(spark, tables_dir, "raw_files"), history_path, LAST_RUN_TS, RUN_TS, embedder_factory=_embedder()
    )


def ingest_index_answer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole run on copies of the history and collection: ingest, curate and index, answer; returns the answers."""
    history_path = import_history(spark, tables_dir)
    root = import_collection(spark, tables_dir)
    out = new_work_dir(spark, "run")
    return answer_plan.ingest_index_answer(
        spark,
        _table(spark, tables_dir, "raw_files"),
        _table(spark, tables_dir, "questions"),
        history_path,
        root,
        out,
        RUN_TS,
        embedder_factory=_embedder(),
    )


def answer_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every question (embedded with the chunk model) from the collection.

    The records are written as JSON Lines in question order and returned.
    """
    folder = new_work_dir(spark, "answers")
    return answer_plan.answer_questions(
        _table(spark, tables_dir, "questions"), _collection(spark, tables_dir), RUN_TS, folder,
        "errorifexists", embedder_factory=_embedder(),
    )


# -- search -----------------------------------------------------------------


def knn_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact top-3 collection rows per question by squared Euclidean distance (invalid questions are reported)."""
    questions = _table(spark, tables_dir, "questions")
    search.invalid_questions(questions).write.mode("errorifexists").parquet(new_work_dir(spark, "invalid-questions"))
    return search.knn_search(_collection(spark, tables_dir), questions)


def assemble_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested answer record per question from its exact top-3 hits."""
    questions = _table(spark, tables_dir, "questions")
    return search.assemble_answers(questions, search.knn_hits(_collection(spark, tables_dir), questions), RUN_TS)


def hits_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: hits, questions reached and first-place hits of the exact search."""
    hits = search.knn_hits(_collection(spark, tables_dir), _table(spark, tables_dir, "questions"))
    return search.hits_per_source(hits)


def build_vector_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cell (nearest k-means centroid) of every collection row; the centroid table is published too."""
    centroids = new_work_dir(spark, "centroids")
    return cells.build_vector_cells(_collection(spark, tables_dir), seed=CELL_SEED, centroids_path=centroids)


def ann_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the collection by vector cells, then search the stored index for each question's top 3."""
    root = new_work_dir(spark, "vector-index")
    cells.write_index(_collection(spark, tables_dir), root, seed=CELL_SEED)
    return cells.search_index(spark, root, _table(spark, tables_dir, "questions"))


def ann_recall_at_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall of the approximate search against the exact one, per question and overall."""
    collection = _collection(spark, tables_dir)
    questions = _table(spark, tables_dir, "questions")
    approx = cells.ann_search(collection, questions, seed=CELL_SEED)
    return cells.recall_at_k(approx, search.nearest_ids(collection, questions))


def benchmark_nearest_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 3 nearest document chunks of every benchmark passage, with the hash embedder."""
    return bench_plan.benchmark_nearest_passages(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )


def benchmark_retrieval_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For passages quoted verbatim in documents, whether their top 3 hits include such a document."""
    return bench_plan.benchmark_retrieval_check(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )


def answer_contexts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each question's nearest chunks with the chunks around them, merged into passages per source."""
    return passages.answer_contexts(_collection(spark, tables_dir), _table(spark, tables_dir, "questions"))


def diverse_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """3 near chunks per question that also differ from each other."""
    return passages.diverse_search(_collection(spark, tables_dir), _table(spark, tables_dir, "questions"))


def hybrid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each question's 3 best chunks by vector and by shared words together."""
    collection = _collection(spark, tables_dir)
    index = stored(hybrid.inverted_index(collection), "inverted-index")
    return hybrid.hybrid_search(collection, index, _table(spark, tables_dir, "questions"))


# -- reports ------------------------------------------------------------------


def ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that give no chunk records in a run, with the reason."""
    return ingest_plan.ingest_report(_table(spark, tables_dir, "raw_files"))


def validation_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of quarantined history rows per first failing reason."""
    return audit.reason_counts(audit.quarantine_rows(_history(spark, tables_dir)))


# -- chunking parts and the whole run under their operator names ------------------


def parse_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled items of every parseable landed file, parser chosen by extension."""
    return landed.parse_documents(_table(spark, tables_dir, "raw_files"))


def _chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chunking.chunk_documents(extract.body_text(_table(spark, tables_dir, "doc_items")))


def number_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document-wide chunk numbers: path, chunk_index, chunk."""
    return _chunks(spark, tables_dir).select("path", F.col("metadata.chunk_index").alias("chunk_index"), "chunk")


def chunk_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunk keys `<file name>_chunk_<i>`: path, chunk_index, id."""
    return _chunks(spark, tables_dir).select("path", F.col("metadata.chunk_index").alias("chunk_index"), "id")


def chunk_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunk metadata {source, chunk_index, title, chunk_size}: path, id, metadata."""
    return _chunks(spark, tables_dir).select("path", "id", "metadata")


def chunk_overlap_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters consecutive chunks of each document share, against the configured overlap."""
    return audit.chunk_overlap_audit(extract.body_text(_table(spark, tables_dir, "doc_items")))


def answer_source_diversity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many distinct source files each question's top hits come from."""
    hits = search.knn_hits(_collection(spark, tables_dir), _table(spark, tables_dir, "questions"))
    return search.answer_source_diversity(hits)


def chunk_size_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunk lengths per document language, to tune the chunk size per language."""
    return bench_plan.chunk_size_by_language(_table(spark, tables_dir, "documents"))


# -- upkeep -------------------------------------------------------------------


def reindex_after_model_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, how many current chunks still carry vectors of the old model."""
    log = _table(spark, tables_dir, "vector_log")
    return upkeep.model_migration_report(_history(spark, tables_dir), log, NEW_MODEL)


def prune_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collection without chunks that their file's newest ingest no longer produced, as a new version.

    The deleted ids are listed in a folder of their own.
    """
    marked = stored(upkeep.marked_outdated(_collection(spark, tables_dir), _history(spark, tables_dir)), "outdated")
    marked.where("outdated").select("id").write.parquet(new_work_dir(spark, "deleted-ids"))
    root = new_work_dir(spark, "collection")
    store.write_collection_version(spark, marked.where("not outdated").drop("outdated"), root)
    return store.read_collection(spark, root)


def compact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history without superseded and repeated rows of the days before COMPACT_BEFORE_DT."""
    archive, removed = new_work_dir(spark, "history-archive"), new_work_dir(spark, "removed-rows")
    return history_plan.compact_history(
        spark, f"{tables_dir.rstrip('/')}/chunk_history.parquet", archive, COMPACT_BEFORE_DT, removed
    )


def move_history_format(spark: SparkSession, tables_dir: str, fmt: str = "orc") -> DataFrame:
    """The whole history moved to a table in another format, compared and read back."""
    return history_plan.move_history(_history(spark, tables_dir), new_work_dir(spark, f"history-{fmt}"), fmt)


def knowledge_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Question wordings with no near chunk, and how often they are asked.

    Wordings that have no valid vector yet are listed in a folder of their own.
    """
    asked = stored(
        upkeep.asked_wordings(_table(spark, tables_dir, "questions"), _collection(spark, tables_dir)), "wordings"
    )
    asked.where("distance is null").write.parquet(new_work_dir(spark, "wordings-not-judged"))
    return asked.where(F.col("distance") > MAX_ANSWER_DISTANCE)


def answer_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question, which hits it would lose and gain if the history were indexed now; publishes nothing."""
    old = _collection(spark, tables_dir)
    new = stored(upsert.upsert_from_history(old, _history(spark, tables_dir)), "new-collection")
    return upkeep.answer_changes(_table(spark, tables_dir, "questions"), old, new)


def ingest_all_or_nothing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The files that give no chunks; only if there are none, the whole run is done."""
    failing = stored(ingest_report(spark, tables_dir), "failing-files")
    if failing.isEmpty():
        ingest_index_answer(spark, tables_dir)
    return failing


def export_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunks added or changed since the last export, written as JSON Lines and read back.

    The last export left a stored view of the days before EXPORTED_BEFORE_DT; only later
    days are read for the changes, and the view covers them afterwards.
    """
    history = _history(spark, tables_dir)
    root, folder = new_work_dir(spark, "current-view"), new_work_dir(spark, "changes")
    derived.update_current_view(history.where(F.col("processed_dt") < EXPORTED_BEFORE_DT), root)
    derived.export_changes(history, root, folder)
    return jsonl.read_jsonl(spark, folder, CHANGES)


def distinct_chunks_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and estimated distinct chunks and files of the 7, 30 and 90 days up to every day.

    Answered from stored summaries of single days.  Days that are no dates are listed in a
    folder of their own.
    """
    summaries = derived.update_day_summaries(_history(spark, tables_dir), new_work_dir(spark, "day-summaries"))
    undated = summaries.where(periods.day_of(F.col("processed_dt")).isNull())
    undated.select("processed_dt", "rows").write.parquet(new_work_dir(spark, "undated-rows"))
    return periods.growth_by_period(summaries, GROWTH_SPANS)


def compress_vectors(spark: SparkSession, tables_dir: str, seed: int = CELL_SEED) -> DataFrame:
    """The collection's vectors as codes of 32 bytes, with the vectors that the codes stand for.

    Rows without a valid vector, and how well a search over the codes does on the
    questions, are written to folders of their own.
    """
    collection, questions = _collection(spark, tables_dir), _table(spark, tables_dir, "questions")
    book_path = new_work_dir(spark, "code-book")
    codes.write_code_book(codes.fit_code_book(collection, seed), book_path)
    coded = codes.encode(collection, codes.read_code_book(spark, book_path)).select("id", "code", "decoded")
    coded = stored(coded, "vector-codes")
    coded.where("code is null").select("id").write.parquet(new_work_dir(spark, "rows-without-code"))
    coded = coded.where("code is not null")
    found = codes.search_codes(coded, collection, questions)
    recall = cells.recall_at_k(found, search.nearest_ids(collection, questions))
    recall.where("scope = 'overall'").write.parquet(new_work_dir(spark, "code-recall"))
    return coded


def finish_model_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New history rows for the current chunks that NEW_MODEL has not embedded, appended to a copy of the history."""
    log_path = new_work_dir(spark, "vector-log")
    _table(spark, tables_dir, "vector_log").write.parquet(log_path)
    return model_change.finish_model_change(spark, import_history(spark, tables_dir), log_path, NEW_MODEL, RUN_TS, _embedder())
