"""The history table: append-only chunk records, one folder per processed_dt.

Every ingest run appends its records; earlier partitions are never rewritten.
Readers use the declared schema, so processed_dt stays a string and
partition filters on it prune folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.schemas import HISTORY, HISTORY_COLUMNS
from lectern.sources import storage


def conform_records(records: DataFrame) -> DataFrame:
    """Records in the declared column order and types (every field nullable); no extra columns."""
    extra = set(records.columns) - set(HISTORY_COLUMNS)
    if extra:
        raise ValueError(f"records carry columns outside the history schema: {sorted(extra)}")
    got = [(f.name, f.dataType.simpleString()) for f in records.select(*HISTORY_COLUMNS).schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in HISTORY.fields]
    if got != want:
        raise ValueError(f"records do not match the history schema: {got} != {want}")
    return records.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in HISTORY.fields])


def append_history(records: DataFrame, history_path: str, fmt: str = "parquet") -> None:
    """Append one run's records, partitioned by processed_dt; earlier rows stay."""
    (
        conform_records(records)
        .write.format(fmt)
        .mode("append")
        .partitionBy("processed_dt")
        .save(history_path)
    )


def read_history(
    spark: SparkSession,
    history_path: str,
    from_dt: str | None = None,
    to_dt: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """All stored rows (repeats kept) whose processed_dt lies in [from_dt, to_dt].

    Bounds compare as text and are optional.  The day comes from processed_dt,
    never from processed_at.  A missing table reads as empty.
    """
    if not storage.exists(spark, history_path):
        df = spark.createDataFrame([], HISTORY)
    else:
        df = spark.read.format(fmt).schema(HISTORY).load(history_path)
    if from_dt is not None:
        df = df.where(F.col("processed_dt") >= F.lit(from_dt))
    if to_dt is not None:
        df = df.where(F.col("processed_dt") <= F.lit(to_dt))
    return df.select(*HISTORY_COLUMNS)


def copy_history(source: DataFrame, history_path: str, fmt: str = "parquet") -> None:
    """Copy a whole history table (many days) into a partitioned history folder.

    Rows are gathered by day, and Spark splits days that are larger than a partition
    should be, so small days give one file each and no day is left to one task.
    """
    append_history(conform_records(source).hint("rebalance", F.col("processed_dt")), history_path, fmt)
