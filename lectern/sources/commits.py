"""Exactly-once units of output for restartable runs and streams.

A unit (a group of files of an ingest run, a micro-batch of a stream) is
written completely to a fresh staging folder first and published afterwards;
a commit marker records that the unit is done.  Re-running a unit after a
stop skips it when committed, finishes publishing a completely staged unit,
and ignores a staging attempt that never completed.  Nothing written by an
earlier attempt is deleted.

History units are published into the history's processed_dt folders by
renaming each staged file (one atomic rename per file), so the history stays
a plain partitioned Parquet table for every reader.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lectern.sources import storage
from lectern.sources.history import conform_records

_COMMITTED = "_committed"
_STAGING = "_staging"


def _safe(key: str) -> str:
    return "".join(ch if ch.isalnum() or ch in "-_=." else "_" for ch in key)


def is_committed(spark: SparkSession, root: str, unit_key: str) -> bool:
    return storage.exists(spark, f"{root}/{_COMMITTED}/{_safe(unit_key)}")


def committed_units(spark: SparkSession, root: str) -> list[str]:
    return storage.list_dir(spark, f"{root}/{_COMMITTED}")


def _complete_attempt(spark: SparkSession, stage_root: str) -> str | None:
    for name in storage.list_dir(spark, stage_root):
        if storage.exists(spark, f"{stage_root}/{name}/_SUCCESS"):
            return f"{stage_root}/{name}"
    return None


def append_history_once(spark: SparkSession, records: DataFrame, history_path: str, unit_key: str) -> bool:
    """Append `records` to the history exactly once for `unit_key`; False when already committed."""
    key = _safe(unit_key)
    if is_committed(spark, history_path, key):
        return False
    stage_root = f"{history_path}/{_STAGING}/{key}"
    attempt = _complete_attempt(spark, stage_root)
    if attempt is None:
        attempt = f"{stage_root}/attempt={uuid.uuid4().hex[:12]}"
        conform_records(records).write.mode("errorifexists").partitionBy("processed_dt").parquet(attempt)
    prefix = len(storage.qualified(spark, attempt))
    for src in storage.list_files_recursive(spark, attempt):
        rel = src[prefix:].lstrip("/")
        folder, _, name = rel.rpartition("/")
        dst = f"{history_path}/{folder}/{key}-{name}" if folder else f"{history_path}/{key}-{name}"
        if not storage.exists(spark, dst):
            storage.rename(spark, src, dst)
    storage.write_marker(spark, f"{history_path}/{_COMMITTED}/{key}", json.dumps({"attempt": attempt}))
    return True


def write_once(spark: SparkSession, df: DataFrame, root: str, unit_key: str, fmt: str = "json", **options) -> bool:
    """Write `df` as one committed unit under `root`; False when the unit was already committed."""
    key = _safe(unit_key)
    if is_committed(spark, root, key):
        return False
    target = f"{root}/unit={key}-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists").format(fmt)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(target)
    storage.write_marker(spark, f"{root}/{_COMMITTED}/{key}", json.dumps({"path": target}))
    return True


def committed_paths(spark: SparkSession, root: str) -> list[str]:
    """Folders of the committed units under `root`, in unit-key order."""
    out = []
    for key in committed_units(spark, root):
        text = storage.read_marker(spark, f"{root}/{_COMMITTED}/{key}")
        if text:
            out.append(json.loads(text)["path"])
    return out


def read_committed(spark: SparkSession, root: str, schema: StructType, fmt: str = "json", **options) -> DataFrame:
    """Rows of every committed unit under `root` (empty when none)."""
    paths = committed_paths(spark, root)
    if not paths:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).format(fmt)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(paths)
