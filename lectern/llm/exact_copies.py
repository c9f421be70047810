"""Exact duplicates by Grace hash partitioning and complete content comparison.

Every task first folds equal texts of its own input, so a text held by a third of
all rows costs one row per task.  The distinct texts are then partitioned by hash
into shuffle files, and each bucket goes through an open-addressing table that
compares complete contents.  A table takes texts up to a fixed size in bytes, and there are
so many buckets that they should half fill it.  Texts that still don't fit are partitioned
again by another hash, until every bucket fits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.tables import row_key, rows_with_keys, saved

#: Bytes of text that a task's table holds.
TABLE_BYTES = 64_000_000

#: What a table needs for a text besides its bytes.
_ENTRY_BYTES = 100

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text_col: str) -> Column:
    """The text with A-Z in lower case; null counts as empty."""
    return F.coalesce(F.translate(F.col(text_col).cast("string"), _UPPER, _LOWER), F.lit(""))


def _folding(table_bytes: int, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Folds rows (content, keep_id, group_size) of equal content.

    Once the table is full, contents that are not in it pass through unfolded.  With
    `last`, what the table holds is final: the digest stands in for the content.
    """
    names = ["content", "keep_id", "group_size", "text_sha256"]

    def out(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.binary(), pa.int64(), pa.int64(), pa.string()]
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[bytes, list] = {}
        held = 0
        for batch in batches:
            passed = []
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                for content, keep, size in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    entry = table.get(content)
                    if entry is not None:
                        entry[0] = keep if entry[0] is None else entry[0] if keep is None else max(entry[0], keep)
                        entry[1] += size
                    elif held + len(content) <= table_bytes or not table:
                        table[content] = [keep, size]
                        held += len(content) + _ENTRY_BYTES
                    else:
                        passed.append((content, keep, size, None))
            if passed:
                yield out(passed)
        rows = []
        waiting = 0
        while table:
            content, (keep, size) = table.popitem()
            digest = hashlib.sha256(content).hexdigest() if last else None
            rows.append((None if last else content, keep, size, digest))
            waiting += 0 if last else len(content)
            if len(rows) == 5000 or waiting > 8_000_000:
                yield out(rows)
                rows, waiting = [], 0
        yield out(rows)

    return run


def groups_of_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """One row per distinct text: text_sha256, keep_id (largest id) and group_size."""
    schema = "content binary, keep_id bigint, group_size bigint, text_sha256 string"
    rest = docs.select(
        normalised(text_col).cast("binary").alias("content"), F.col(id_col).cast("bigint"), F.lit(1).cast("bigint")
    ).mapInArrow(_folding(table_bytes, last=False), schema)
    groups, level = None, 0
    texts, size = docs.agg(F.count("*"), F.sum(F.octet_length(F.col(text_col).cast("string")))).first()
    while True:
        bucket = F.xxhash64(F.lit(level), "content")
        number = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), min(texts, 2 * ((size or 0) + _ENTRY_BYTES * texts) // table_bytes))
        dealt = rest.select("content", "keep_id", "group_size").repartition(number, bucket)
        found = saved(dealt.mapInArrow(_folding(table_bytes, last=True), schema), "copies")
        done = found.where("content is null").drop("content")
        groups = done if groups is None else groups.unionByName(done)
        rest, level = found.where("content is not null"), level + 1
        texts, size = rest.agg(F.count("*"), F.sum(F.octet_length("content"))).first()
        if not texts:
            return groups


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """One row per document with the document that stands for its text.

    Texts are equal when identical after lower-casing A-Z only; null counts as empty.
    `keep_id` is the largest id of equal texts, `group_size` their number, `kept`
    whether the row bears that id, and `text_sha256` the digest of the normalised text.
    Rows without an id are counted, and kept only where no equal text has an id.  Rows
    repeated under one id are each reported alike; an empty table gives no rows.
    """
    groups = groups_of_copies(docs, id_col, text_col, **options)
    own = docs.select(F.col(id_col), F.sha2(normalised(text_col).cast("binary"), 256).alias("text_sha256"))
    return own.join(groups, "text_sha256").select(
        id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """The documents of which exactly one per distinct text remains, with all their columns."""
    groups = groups_of_copies(docs, id_col, text_col, **options)
    digest = F.sha2(normalised(text_col).cast("binary"), 256)
    name = "_text_digest_"
    kept = rows_with_keys(
        docs.withColumn(name, digest), groups.select(*row_key("keep_id", "text_sha256")), [id_col, name], one_each=True
    )
    return kept.drop(name)
