"""Body text of parsed documents, and documents that have none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.text import strip_ws

BODY_LABEL = "text"


def body_text(items: DataFrame) -> DataFrame:
    """Items labelled exactly "text" whose stripped text is non-empty.

    Exact repeated item rows (a document delivered twice) count once.  The
    filter runs before the de-duplication so that only body items shuffle, and
    the one shuffle hashes on (path, item_index), which de-duplication and
    the chunk numbering downstream both reuse.
    Output: path, title, item_index, text (stripped).  Path and item_index
    are never null in parsed items; rows without them are not items.
    """
    return (
        items.where(
            (F.col("label") == F.lit(BODY_LABEL))
            & F.col("text").isNotNull()
            & F.col("path").isNotNull()
            & F.col("item_index").isNotNull()
        )
        .select("path", "title", "item_index", "label", "text")
        .repartition("path", "item_index")
        .dropDuplicates()
        .select("path", "title", "item_index", strip_ws("text").alias("text"))
        .where(F.length("text") > 0)
    )


def empty_documents(items: DataFrame) -> DataFrame:
    """Documents (paths) with no body item, with their number of distinct item rows.

    One aggregation over the distinct items: a path is empty when none of
    its items is a non-blank "text" item.
    """
    is_body = (
        (F.col("label") == F.lit(BODY_LABEL)) & F.col("text").isNotNull() & (F.length(strip_ws("text")) > 0)
    )
    return (
        items.select(
            "path",
            "title",
            "item_index",
            "label",
            F.sha2("text", 256).alias("_digest"),
            is_body.alias("_body"),
        )
        .dropDuplicates(["path", "title", "item_index", "label", "_digest", "_body"])
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("n_items"), F.max(F.coalesce("_body", F.lit(False))).alias("_has_body"))
        .where(~F.col("_has_body"))
        .select("path", "n_items")
    )


def require_chunks(items: DataFrame) -> None:
    """Stop a run before anything is written when some parsed document has no body text."""
    empty = empty_documents(items).limit(5).collect()
    if empty:
        raise ValueError(f"documents without body text: {[r['path'] for r in empty]}")
