"""Chunking: split body items, number chunks per document, build chunk records.

The split runs in Python (Arrow batches) because the greedy merge is
sequential per item; everything else is built-in expressions.  Numbering is
a prefix sum of per-item chunk counts computed in two levels (blocks of items,
then blocks within a document), so a document holding a large share of all
items never lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.functions.splitter import split_text
from lectern.functions.text import file_name
from lectern.operators.embedding import embed_column
from lectern.schemas import CHUNK_OVERLAP, CHUNK_SIZE, HISTORY_COLUMNS, SEPARATORS

ITEMS_PER_BLOCK = 256
"""Items per numbering block; bounds the rows any single window partition sees."""

_SPLIT_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("item_index", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("chunks", T.ArrayType(T.StringType())),
    ]
)


def _splitter(size: int, overlap: int, separators: Sequence[str]):
    seps = tuple(separators)

    def run(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            chunks = [split_text(t, size, overlap, seps) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("path"),
                    batch.column("title"),
                    batch.column("item_index"),
                    batch.column("text"),
                    pa.array(chunks, type=pa.list_(pa.string())),
                ],
                schema=pa.schema(
                    [
                        ("path", pa.string()),
                        ("title", pa.string()),
                        ("item_index", pa.int32()),
                        ("text", pa.string()),
                        ("chunks", pa.list_(pa.string())),
                    ]
                ),
            )

    return run


def split_items(
    body: DataFrame,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
    separators: Sequence[str] = SEPARATORS,
) -> DataFrame:
    """One row per body item with its chunks as an array (path, title, item_index, text, chunks)."""
    if overlap > size:
        raise ValueError(f"chunk overlap {overlap} is larger than chunk size {size}")
    return body.select("path", "title", "item_index", "text").mapInArrow(
        _splitter(size, overlap, separators), _SPLIT_SCHEMA
    )


def split_chunks(
    body: DataFrame,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
    separators: Sequence[str] = SEPARATORS,
) -> DataFrame:
    """Chunks of each body item separately: path, item_index, pos, chunk.

    Chunks never span items and overlap never crosses an item; pos counts
    from 0 within the item.
    """
    return split_items(body, size, overlap, separators).select(
        "path", "item_index", F.posexplode("chunks").alias("pos", "chunk")
    )


def _item_offsets(counts: DataFrame) -> DataFrame:
    """First chunk number of every item: the prefix sum of counts within its path.

    `counts` has path, item_index, _tb (tie-break among distinct rows of one
    item position) and n.  Level one numbers items within blocks of
    ITEMS_PER_BLOCK items; level two sums whole blocks of a path.  Both levels
    come from one window over (path, block), so every window partition holds
    at most one block of items or one row per block, and both branches read the
    counts through the same exchange (the counting pass runs once).
    """
    ordered = Window.partitionBy("path", "_block").orderBy("item_index", "_tb")
    within = (
        counts.withColumn("_block", F.floor(F.col("item_index") / F.lit(ITEMS_PER_BLOCK)))
        .where(F.col("_block").isNotNull())
        .select(
            "path",
            "item_index",
            "_tb",
            "_block",
            F.sum("n").over(ordered.rowsBetween(Window.unboundedPreceding, -1)).alias("_within"),
            F.sum("n").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_block_n"),
        )
    )
    block_start = (
        within.select("path", "_block", "_block_n")
        .dropDuplicates(["path", "_block"])
        .select(
            "path",
            "_block",
            F.sum("_block_n")
            .over(Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
            .alias("_block_start"),
        )
    )
    return within.join(block_start, ["path", "_block"]).select(
        "path",
        "item_index",
        "_tb",
        (F.coalesce(F.col("_block_start"), F.lit(0)) + F.coalesce(F.col("_within"), F.lit(0))).alias("_offset"),
    )


_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("item_index", T.IntegerType()),
        T.StructField("_tb", T.LongType()),
        T.StructField("n", T.IntegerType()),
    ]
)

_NUMBERED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("chunk_index", T.IntegerType()),
        T.StructField("chunk", T.StringType()),
    ]
)


def _counter(size: int, overlap: int, separators: Sequence[str]):
    seps = tuple(separators)

    def run(batches):
        for batch in batches:
            n = [len(split_text(t, size, overlap, seps)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("path"), batch.column("item_index"), batch.column("_tb"), pa.array(n, type=pa.int32())],
                names=["path", "item_index", "_tb", "n"],
            )

    return run


def _numbered(size: int, overlap: int, separators: Sequence[str]):
    seps = tuple(separators)

    def run(batches):
        for batch in batches:
            paths, titles, idx, chunks = [], [], [], []
            cols = [batch.column(c).to_pylist() for c in ("path", "title", "_offset", "text")]
            for path, title, offset, text in zip(*cols):
                for pos, chunk in enumerate(split_text(text, size, overlap, seps)):
                    paths.append(path)
                    titles.append(title)
                    idx.append(int(offset) + pos)
                    chunks.append(chunk)
            yield pa.RecordBatch.from_pydict(
                {"path": paths, "title": titles, "chunk_index": idx, "chunk": chunks},
                schema=pa.schema(
                    [("path", pa.string()), ("title", pa.string()), ("chunk_index", pa.int32()), ("chunk", pa.string())]
                ),
            )

    return run


def chunk_documents(
    body: DataFrame,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
    separators: Sequence[str] = SEPARATORS,
    id_from: str = "file_name",
) -> DataFrame:
    """Chunks of every document with id, document-wide index and metadata.

    chunk_index numbers a document's chunks 0..n-1 by item_index, then split
    position.  id is `<file name>_chunk_<i>`; with id_from="path" the full path
    is used instead, so same-named files in different folders stop colliding.
    Output: path, id, chunk, metadata{source, chunk_index, title, chunk_size}.

    The body text moves through the network once.  A first pass over it
    counts each item's chunks; the per-item offsets (a prefix sum, small rows
    without text) are joined back on exactly (path, item_index), the body's
    own hash partitioning, so only the offsets shuffle; a second pass splits
    again and emits the numbered chunks.  Splitting twice costs CPU on the
    executors instead of a second shuffle or a materialised copy of the text.
    """
    if overlap > size:
        raise ValueError(f"chunk overlap {overlap} is larger than chunk size {size}")
    # Items may be equal once stripped; numbering equal ones keeps the tie-break unique.
    nth = F.row_number().over(Window.partitionBy("path", "item_index", "title", "text").orderBy(F.lit(0)))
    keyed = body.select("path", "title", "item_index", "text", F.xxhash64("title", "text", nth).alias("_tb"))
    counts = keyed.select("path", "item_index", "_tb", "text").mapInArrow(
        _counter(size, overlap, separators), _COUNT_SCHEMA
    )
    offsets = _item_offsets(counts).select(
        F.col("path").alias("_o_path"), F.col("item_index").alias("_o_index"), F.col("_tb").alias("_o_tb"), "_offset"
    )
    # Equality on (path, item_index) only is the join key; the tie-break between
    # distinct rows of one item position is a residual condition (an XOR test,
    # which neither overflows nor becomes a third join key).
    cond = (
        (keyed["path"] == offsets["_o_path"])
        & (keyed["item_index"] == offsets["_o_index"])
        & (keyed["_tb"].bitwiseXOR(offsets["_o_tb"]) == F.lit(0).cast("long"))
    )
    located = keyed.join(offsets, cond).select("path", "title", "_offset", "text")
    chunks = located.mapInArrow(_numbered(size, overlap, separators), _NUMBERED_SCHEMA)
    name = file_name("path")
    key = name if id_from == "file_name" else F.col("path")
    return chunks.select(
        "path",
        F.concat(key, F.lit("_chunk_"), F.col("chunk_index").cast("string")).alias("id"),
        "chunk",
        F.struct(
            name.alias("source"),
            F.col("chunk_index").alias("chunk_index"),
            F.col("title").alias("title"),
            F.length("chunk").cast("int").alias("chunk_size"),
        ).alias("metadata"),
    )


def chunk_records(
    chunks: DataFrame,
    run_ts: datetime,
    embedder_factory=None,
    embed=embed_column,
) -> DataFrame:
    """History records for one run: id, chunk, metadata, processed_at, processed_dt, embeddings.

    One `run_ts` stamps every row and processed_dt is its UTC date, so time
    and date always agree.  Every chunk is embedded exactly once, by `embed`, which takes
    the arguments of `embed_column`.
    """
    if run_ts.tzinfo is None:
        raise ValueError("run_ts must be timezone-aware")
    day = run_ts.astimezone(timezone.utc).strftime("%Y-%m-%d")
    embedded = embed(chunks, "chunk", "embeddings", embedder_factory)
    return embedded.select(
        "id",
        "chunk",
        "metadata",
        F.lit(run_ts).cast("timestamp").alias("processed_at"),
        F.lit(day).alias("processed_dt"),
        "embeddings",
    ).select(*HISTORY_COLUMNS)
