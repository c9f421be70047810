"""Reference SQL (DuckDB dialect) stating the results of the fully determined queries.

Each `<name>.sql` file lies beside the code of the query it describes and
reads the input tables as views named after them (raw_files, doc_items,
chunk_history, collection_rows, questions).  The test suite runs them against
the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

QUERY_SQL_FILES = {
    "colliding_file_names": "sources/colliding_file_names.sql",
    "list_source_files": "sources/list_source_files.sql",
    "read_history": "sources/read_history.sql",
    "history_run_summary": "operators/history_run_summary.sql",
    "validate_history": "operators/validate_history.sql",
    "repeated_history_rows": "operators/repeated_history_rows.sql",
    "source_versions": "operators/source_versions.sql",
    "duplicate_chunk_texts": "operators/duplicate_chunk_texts.sql",
    "body_text": "operators/body_text.sql",
    "empty_documents": "operators/empty_documents.sql",
    "knn_search": "operators/knn_search.sql",
    "hits_per_source": "operators/hits_per_source.sql",
    "hash_embed_text": "functions/hash_embed_text.sql",
    "read_collection": "sources/read_collection.sql",
    "parse_failures": "sources/parse_failures.sql",
    "parse_text_files": "sources/parse_text_files.sql",
    "assemble_answers": "operators/assemble_answers.sql",
    "answer_source_diversity": "operators/answer_source_diversity.sql",
    "reindex_after_model_change_report": "operators/reindex_after_model_change_report.sql",
    "prune_collection": "operators/prune_collection.sql",
}


def reference_sql(name: str) -> str:
    """The SQL text of one query."""
    return (_HERE / QUERY_SQL_FILES[name]).read_text(encoding="utf-8")


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in QUERY_SQL_FILES}
