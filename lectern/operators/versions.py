"""The current view of the history: the newest row of every chunk id.

Built with a ranking window per id.  Spark plans `row_number() == 1` as a
group limit that runs on both sides of the single shuffle by id, so an id with
many versions sends at most one row per map partition across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.operators.skew import join_per_key
from lectern.schemas import CURRENT_VIEW_COLUMNS, HISTORY_COLUMNS


def _newest_first() -> list[Column]:
    # Newest processed_at first, null times oldest.  The remaining keys only
    # make the choice among rows tied on processed_at deterministic; the row
    # kept is always one whole history row.
    return [
        F.col("processed_at").desc_nulls_last(),
        F.col("processed_dt").desc_nulls_last(),
        F.col("chunk").desc_nulls_last(),
        F.xxhash64("metadata", "embeddings").desc(),
    ]


def latest_per_id(history: DataFrame) -> DataFrame:
    """One row per id (null ids form one group): the row with the greatest processed_at.

    All columns come from that row, nulls included.  Columns: id,
    processed_at, processed_dt, chunk, metadata, embeddings.
    """
    w = Window.partitionBy("id").orderBy(*_newest_first())
    return (
        history.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(*CURRENT_VIEW_COLUMNS)
    )


def latest_as_of_date(history: DataFrame, as_of_dt: str) -> DataFrame:
    """The current view as it stood at the end of `as_of_dt` (yyyy-MM-dd, compared as text).

    The date filter is on the partition column, so only partitions up to
    that day are read.
    """
    return latest_per_id(history.where(F.col("processed_dt") <= F.lit(as_of_dt)))


def without_superseded(history: DataFrame) -> DataFrame:
    """The newest rows of every id (null ids form one group), exact repeats reduced to one.

    Rows that tie on processed_at but differ all stay.
    """
    newest = Window.partitionBy("id").orderBy(F.col("processed_at").desc_nulls_last())
    kept = history.withColumn("_rank", F.rank().over(newest)).where("_rank = 1")
    return kept.select(*HISTORY_COLUMNS).dropDuplicates()


def changed_chunks(before: DataFrame, new: DataFrame) -> DataFrame:
    """What `new`, the newest rows of some ids, changes in the current view `before`.

    One row per id that the view lacks ("added"), or whose new row is later and differs in
    chunk, metadata or embeddings ("changed").  Columns: id, change, chunk, metadata, embeddings.
    """
    content = F.struct("chunk", "metadata", "embeddings")
    old = before.select("id", F.col("processed_at").alias("_old_at"), content.alias("_old"))
    later = F.col("processed_at").isNotNull() & (F.col("_old_at").isNull() | (F.col("processed_at") > F.col("_old_at")))
    change = F.when(F.col("_old").isNull(), "added").when(later & ~content.eqNullSafe(F.col("_old")), "changed")
    both = new.where("id is not null").join(old, "id", "left").withColumn("change", change)
    return both.where("change is not null").select("id", "change", "chunk", "metadata", "embeddings")


def source_last_day(history: DataFrame) -> DataFrame:
    """Greatest processed_dt per metadata.source over rows with metadata (source, source_last_dt).

    A grouped max with map-side partial aggregation, so a source holding a
    large share of the rows costs one partial row per map partition.
    """
    return (
        history.where(F.col("metadata").isNotNull())
        .groupBy(F.col("metadata.source").alias("source"))
        .agg(F.max("processed_dt").alias("source_last_dt"))
    )


def _with_source_last_day(history: DataFrame) -> DataFrame:
    view = latest_per_id(history).where(F.col("id").isNotNull() & F.col("metadata").isNotNull())
    # Wrapped in a struct, a null source joins like a value.
    last = source_last_day(history).select(F.struct("source").alias("_source"), "source_last_dt")
    view = view.withColumn("_source", F.struct(F.col("metadata.source").alias("source")))
    return join_per_key(view, last, ["_source"], "id", "left")


def latest_drop_stale(history: DataFrame) -> DataFrame:
    """Current view keeping an id only if its source's newest ingest day wrote it.

    Rows with null id or null metadata are dropped.  Sources compare exactly,
    so same-named files in different folders share one source.
    """
    joined = _with_source_last_day(history)
    return joined.where(F.col("processed_dt") == F.col("source_last_dt")).select(*CURRENT_VIEW_COLUMNS)


def stale_chunk_ids(history: DataFrame) -> DataFrame:
    """Ids still current although their source's newest ingest day did not write them.

    Output: id, source, last_dt (day of the id's newest row), source_last_dt.
    """
    joined = _with_source_last_day(history)
    return joined.where(
        F.col("processed_dt").isNull() | (F.col("processed_dt") < F.col("source_last_dt"))
    ).select(
        "id",
        F.col("metadata.source").alias("source"),
        F.col("processed_dt").alias("last_dt"),
        "source_last_dt",
    )
