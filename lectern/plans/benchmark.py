"""Smallest end-to-end retrieval over a document table and a benchmark of passages.

Documents become one file each (path <source>/doc_<doc_id>.txt, title
doc_<doc_id>) whose lines are body items; they are chunked and hash-embedded,
and every benchmark passage is answered with its nearest chunks.  The check
then asks whether passages quoted verbatim in documents retrieve those
documents.
"""

from __future__ import annotations

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.embedders import hash_embedder_factory
from lectern.operators.chunking import chunk_documents
from lectern.operators.embedding import embed_column
from lectern.operators.extract import body_text
from lectern.operators.search import knn_hits
from lectern.schemas import CHUNK_OVERLAP, CHUNK_SIZE, DIM, TOP_K
from lectern.sources.storage import stored

MAX_PATTERN_BYTES = 64 * 1024 * 1024
"""Largest total size of benchmark passages shipped to every task at once for substring search."""


def document_items(documents: DataFrame) -> DataFrame:
    """Items of a document table: one "text" item per line, cut at every "\\n"."""
    name = F.concat(F.lit("doc_"), F.col("doc_id").cast("string"))
    return documents.where(F.col("text").isNotNull()).select(
        F.concat(F.coalesce("source", F.lit("")), F.lit("/"), name, F.lit(".txt")).alias("path"),
        name.alias("title"),
        F.posexplode(F.split("text", "\n", -1)).alias("item_index", "text"),
    ).select("path", "title", F.col("item_index").cast("int"), F.lit("text").alias("label"), "text")


def benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
    k: int = TOP_K,
    dim: int = DIM,
) -> DataFrame:
    """Each benchmark passage's k nearest chunks: item_id, rank, id, chunk, distance, source."""
    factory = hash_embedder_factory(dim)
    chunks = chunk_documents(body_text(document_items(documents)), size, overlap)
    collection = embed_column(chunks.select("id", "chunk", "metadata"), "chunk", "embeddings", factory)
    questions = embed_column(
        benchmark.select(F.col("item_id").alias("query_id"), "text"), "text", "_vec", factory
    )
    hits = knn_hits(stored(collection, "embedded-chunks"), stored(questions, "embedded-questions"), k, vector_col="_vec", dim=dim)
    return hits.select(F.col("query_id").alias("item_id"), "rank", "id", "chunk", "distance", "source")


def benchmark_nearest_passages(
    documents: DataFrame, benchmark: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP, k: int = TOP_K
) -> DataFrame:
    """item_id, rank, id, chunk, distance."""
    return benchmark_hits(documents, benchmark, size, overlap, k).drop("source")


def _matcher(bc):
    def run(batches):
        patterns = bc.value
        automaton = ahocorasick.Automaton()
        for text, ids in patterns.items():
            automaton.add_word(text, ids)
        automaton.make_automaton()
        for batch in batches:
            out_doc, out_item = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                if not text or len(automaton) == 0:
                    continue
                seen = set()
                for _, ids in automaton.iter(text):
                    seen.update(ids)
                for item in seen:
                    out_doc.append(doc_id)
                    out_item.append(item)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": out_doc, "item_id": out_item},
                schema=pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64())]),
            )

    return run


def passage_sources(
    documents: DataFrame, benchmark: DataFrame, max_pattern_bytes: int = MAX_PATTERN_BYTES
) -> DataFrame:
    """(doc_id, item_id) for every document containing a benchmark passage verbatim.

    The passages are broadcast in blocks of checked total size and matched in
    one Aho-Corasick pass per task and block over the documents, so no
    document is paired with every passage.  A passage set larger than one
    block is split by a hash of item_id; the blocks together hold every
    passage and their matches are unioned.
    """
    spark = documents.sparkSession
    passages = benchmark.where(F.col("text").isNotNull() & (F.length("text") > 0)).select("item_id", "text")
    total = passages.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("b")).collect()[0]["b"]
    blocks = max(1, -(-int(total) // max_pattern_bytes))
    if blocks == 1:
        pieces = [passages]
    else:
        keyed = passages.withColumn("_block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)))
        pieces = [keyed.where(F.col("_block") == b) for b in range(blocks)]
    parts = []
    for piece in pieces:
        patterns: dict[str, list[int]] = {}
        for row in piece.select("item_id", "text").toLocalIterator():
            patterns.setdefault(row["text"], []).append(int(row["item_id"]))
        bc = spark.sparkContext.broadcast(patterns)
        parts.append(documents.select("doc_id", "text").mapInArrow(_matcher(bc), "doc_id long, item_id long"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def benchmark_retrieval_check(
    documents: DataFrame, benchmark: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP, k: int = TOP_K
) -> DataFrame:
    """For passages quoted verbatim in documents: item_id, sources, found, best_rank."""
    matches = passage_sources(documents, benchmark).select(
        "item_id", F.concat(F.lit("doc_"), F.col("doc_id").cast("string"), F.lit(".txt")).alias("source")
    )
    sources = matches.groupBy("item_id").agg(F.countDistinct("source").alias("sources"))
    hits = benchmark_hits(documents, benchmark, size, overlap, k).select("item_id", "rank", "source")
    best = hits.join(matches.distinct(), ["item_id", "source"]).groupBy("item_id").agg(F.min("rank").alias("best_rank"))
    return sources.join(best, "item_id", "left").select(
        "item_id",
        F.col("sources").cast("long"),
        F.col("best_rank").isNotNull().alias("found"),
        F.col("best_rank").cast("int"),
    )


def document_paths(documents: DataFrame) -> DataFrame:
    """(path, lang) of every document, with the path document_items gives it."""
    name = F.concat(F.lit("doc_"), F.col("doc_id").cast("string"))
    return documents.select(
        F.concat(F.coalesce("source", F.lit("")), F.lit("/"), name, F.lit(".txt")).alias("path"),
        F.coalesce(F.col("lang"), F.lit("unknown")).alias("lang"),
    )


def chunk_size_by_language(
    documents: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP, accuracy: int = 10_000
) -> DataFrame:
    """Chunk lengths per document language: documents, chunks, mean, approximate p50/p90, max.

    Languages with long words or no spaces fill chunks differently; this
    shows how the size and overlap settings land per language.  The chunks
    meet their document's language by an equi-join on the document path
    (unique per document), then one grouped aggregation per language with
    partial aggregation and bounded quantile sketches.  Documents are counted
    by their first chunks: a distinct count beside the quantiles would keep and
    merge a sketch for every document.
    """
    chunks = chunk_documents(body_text(document_items(documents)), size, overlap)
    chunks = chunks.select("path", F.length("chunk").alias("len"), (F.col("metadata.chunk_index") == 0).alias("_first"))
    # A document given twice in one language has all its chunks counted twice, but is one document.
    nth = F.row_number().over(Window.partitionBy("path", "lang").orderBy(F.lit(0)))
    lengths = chunks.join(document_paths(documents).withColumn("_nth", nth), "path")
    return lengths.groupBy("lang").agg(
        F.count_if(F.col("_first") & (F.col("_nth") == 1)).alias("documents"),
        F.count(F.lit(1)).alias("chunks"),
        F.avg("len").alias("mean_len"),
        F.percentile_approx("len", 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx("len", 0.9, accuracy).cast("int").alias("p90"),
        F.max("len").cast("int").alias("max_len"),
    )
