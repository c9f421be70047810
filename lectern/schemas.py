"""Table schemas shared by every job.

The chunk record is the one declared schema of the history table; the
collection keeps one row per chunk id; answers are nested hit lists.
"""

from __future__ import annotations

from pyspark.sql import types as T

DIM = 64
"""Vector dimension of the collection and of the default hash embedder."""

CHUNK_SIZE = 750
CHUNK_OVERLAP = 100
TOP_K = 3

SEPARATORS = ("\n\n", "\n", ".", "!", "?", " ", "")
"""Splitter separators in priority order: paragraph, line, sentence marks, word, character."""

METADATA = T.StructType(
    [
        T.StructField("source", T.StringType(), True),
        T.StructField("chunk_index", T.IntegerType(), True),
        T.StructField("title", T.StringType(), True),
        T.StructField("chunk_size", T.IntegerType(), True),
    ]
)

VECTOR = T.ArrayType(T.FloatType(), True)

HISTORY = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("chunk", T.StringType(), True),
        T.StructField("metadata", METADATA, True),
        T.StructField("processed_at", T.TimestampType(), True),
        T.StructField("processed_dt", T.StringType(), True),
        T.StructField("embeddings", VECTOR, True),
    ]
)
HISTORY_COLUMNS = [f.name for f in HISTORY.fields]

CURRENT_VIEW_COLUMNS = ["id", "processed_at", "processed_dt", "chunk", "metadata", "embeddings"]
CURRENT_VIEW = T.StructType([HISTORY[name] for name in CURRENT_VIEW_COLUMNS])

COLLECTION = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("chunk", T.StringType(), True),
        T.StructField("metadata", METADATA, True),
        T.StructField("embeddings", VECTOR, True),
    ]
)
COLLECTION_COLUMNS = [f.name for f in COLLECTION.fields]

CHANGES = T.StructType([COLLECTION["id"], T.StructField("change", T.StringType(), True), *COLLECTION.fields[1:]])
"""Chunks that were added to or changed in the current view."""

FILES = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("modificationTime", T.TimestampType(), True),
        T.StructField("length", T.LongType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)

ITEMS = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("title", T.StringType(), True),
        T.StructField("item_index", T.IntegerType(), True),
        T.StructField("label", T.StringType(), True),
        T.StructField("text", T.StringType(), True),
    ]
)

QUESTIONS = T.StructType(
    [
        T.StructField("query_id", T.LongType(), True),
        T.StructField("query", T.StringType(), True),
        T.StructField("lang", T.StringType(), True),
        T.StructField("asked_at", T.TimestampType(), True),
        T.StructField("query_embedding", VECTOR, True),
    ]
)

HIT = T.StructType(
    [
        T.StructField("text", T.StringType(), True),
        T.StructField("similarity", T.DoubleType(), True),
    ]
)

ANSWER = T.StructType(
    [
        T.StructField("processed_at", T.StringType(), True),
        T.StructField("query", T.StringType(), True),
        T.StructField("results", T.ArrayType(HIT, True), True),
    ]
)
