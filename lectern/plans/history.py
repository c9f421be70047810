"""Looking after the history table: compacting old days, and moving to another format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators.versions import without_superseded
from lectern.schemas import HISTORY_COLUMNS
from lectern.sources import versioned
from lectern.sources.history import copy_history, read_history
from lectern.sources.storage import stored


def read_compacted_history(spark: SparkSession, history_path: str, archive_root: str) -> DataFrame:
    """The history with its old days read from the newest archive, if there is one."""
    done = versioned.committed(spark, archive_root)
    if not done:
        return read_history(spark, history_path)
    later = read_history(spark, history_path, versioned.read_info(spark, archive_root, done[-1])["before_dt"])
    return read_history(spark, versioned.version_path(archive_root, done[-1])).unionByName(later)


def compact_history(
    spark: SparkSession, history_path: str, archive_root: str, before_dt: str, removed_folder: str | None = None
) -> DataFrame:
    """Archive the days before `before_dt` without superseded and repeated rows; returns the history afterwards.

    Days from `before_dt` on stay where they are, unread and unwritten.  Readers see the
    old days as they were until the archive is complete.  The number of rows removed per
    day is written to `removed_folder`.
    """
    old = read_compacted_history(spark, history_path, archive_root).where(F.col("processed_dt") < before_dt)
    kept = stored(without_superseded(old), "compacted")
    if removed_folder is not None:
        before = old.groupBy("processed_dt").agg(F.count("*").alias("before"))
        after = kept.groupBy("processed_dt").agg(F.count("*").alias("after"))
        removed = (F.col("before") - F.coalesce("after", F.lit(0))).alias("removed")
        before.join(after, "processed_dt", "left").select("processed_dt", removed).write.parquet(removed_folder)
    versioned.publish(spark, archive_root, lambda target: copy_history(kept, target), {"before_dt": before_dt})
    return read_compacted_history(spark, history_path, archive_root)


def history_digest(history: DataFrame) -> tuple:
    """Number of rows and the sum of their hashes; equal for equal rows in any order."""
    exact = history.select(*HISTORY_COLUMNS).withColumn("processed_at", F.unix_micros("processed_at"))
    row = F.to_json(F.struct(*HISTORY_COLUMNS), {"ignoreNullFields": "false"})
    return tuple(exact.agg(F.count("*"), F.sum(F.xxhash64(row).cast("decimal(38,0)"))).first())


def move_history(source: DataFrame, target_path: str, fmt: str) -> DataFrame:
    """Write a whole history to a new table in another format, compare both, and return the new one."""
    copy_history(source, target_path, fmt)
    moved = read_history(source.sparkSession, target_path, fmt=fmt)
    if history_digest(moved) != history_digest(source):
        raise ValueError(f"the {fmt} table at {target_path} differs from the history it was copied from")
    return moved
