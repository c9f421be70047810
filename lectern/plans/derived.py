"""Tables made from the history and brought up to date from new days alone.

A derived table is a versioned folder.  The marker of each version says how many rows
every day of the history had; as the history only grows, a day with the same number of
rows has not changed and is not read again.  Late rows change the count of their day,
and reading a day twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators.periods import DAY_SUMMARY, day_summaries
from lectern.operators.versions import changed_chunks, latest_per_id
from lectern.schemas import CURRENT_VIEW
from lectern.sources import jsonl, versioned
from lectern.sources.storage import stored


def _is_one_of(days: list[str | None]) -> Column:
    found = F.col("processed_dt").isin([d for d in days if d is not None])
    return found | F.col("processed_dt").isNull() if None in days else found


def unread_days(history: DataFrame, root: str) -> tuple[list[str | None], dict]:
    """Days that are new or have grown since the newest version in `root`, and the row counts of all days."""
    spark = history.sparkSession
    counts = {r["processed_dt"]: r["count"] for r in history.groupBy("processed_dt").count().collect()}
    versions = versioned.committed(spark, root)
    seen = versioned.read_info(spark, root, versions[-1])["days"] if versions else {}
    return [day for day, rows in counts.items() if seen.get(day) != rows], counts


def _read(spark: SparkSession, root: str, schema) -> DataFrame:
    path = versioned.latest_path(spark, root)
    return spark.read.schema(schema).parquet(path) if path else spark.createDataFrame([], schema)


def _publish(rows: DataFrame, root: str, counts: dict) -> None:
    versioned.publish(rows.sparkSession, root, lambda target: rows.write.parquet(target), {"days": counts})


def read_current_view(spark: SparkSession, root: str) -> DataFrame:
    """The stored current view; empty before the first update."""
    return _read(spark, root, CURRENT_VIEW)


def update_current_view(history: DataFrame, root: str) -> DataFrame:
    """Merge the history's unread days into the stored current view and return it."""
    spark = history.sparkSession
    days, counts = unread_days(history, root)
    if days:
        new = latest_per_id(history.where(_is_one_of(days)))
        _publish(latest_per_id(read_current_view(spark, root).unionByName(new)), root, counts)
    return read_current_view(spark, root)


def export_changes(history: DataFrame, root: str, folder: str) -> None:
    """Write what the unread days change in the stored current view as JSON Lines, then update the view.

    A run that stops in between exports the same changes again next time.
    """
    spark = history.sparkSession
    days, counts = unread_days(history, root)
    before = read_current_view(spark, root)
    new = stored(latest_per_id(history.where(_is_one_of(days))), "newest-rows")
    jsonl.export_snapshot(changed_chunks(before, new), folder)
    if days:
        _publish(latest_per_id(before.unionByName(new)), root, counts)


def update_day_summaries(history: DataFrame, root: str) -> DataFrame:
    """Summarise the history's unread days and return the stored summaries of all days."""
    spark = history.sparkSession
    days, counts = unread_days(history, root)
    if days:
        kept = _read(spark, root, DAY_SUMMARY).where(~F.coalesce(_is_one_of(days), F.lit(False)))
        _publish(kept.unionByName(day_summaries(history.where(_is_one_of(days)))), root, counts)
    return _read(spark, root, DAY_SUMMARY)
