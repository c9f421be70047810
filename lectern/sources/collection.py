"""The vector collection as a versioned table: one row per chunk id.

Every change writes a complete new version to its own folder and publishes it
with a commit marker only after all its files are written.  Readers take the
newest committed version, so a stopped writer never exposes partial data and
a version is never overwritten while a plan reads it.

Layout under the collection root::

    v=00000003/part-*.parquet      data of version 3
    _commits/00000003              marker written after version 3 is complete

A collection that changes a little at a time is kept in buckets instead.  Its versions hold
only the buckets that changed, and the commit marker names the version that holds each of
the others::

    v=00000004/bucket=17/part-*.parquet

A root that holds a plain Parquet table (no `_commits`) reads as that table,
so an existing collection export can be opened directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.schemas import COLLECTION, COLLECTION_COLUMNS
from lectern.sources import storage, versioned

#: Rows for which a collection in buckets gets one more of them.
ROWS_PER_BUCKET = 500_000
LEAST_BUCKETS = 64

#: Consecutive chunks of a file that share a bucket, so that a changed file touches few.
CHUNKS_TOGETHER = 10_000


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    return versioned.committed(spark, root)


def version_path(root: str, version: int) -> str:
    return versioned.version_path(root, version)


def read_collection(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the newest complete version; an empty table when none exists."""
    latest = versioned.latest_path(spark, root)
    if latest is not None and "places" in (info := read_version_info(spark, root)):
        return _rows_of(spark, root, info["places"])
    if latest is not None:
        return spark.read.schema(COLLECTION).parquet(latest).select(*COLLECTION_COLUMNS)
    if storage.exists(spark, root):
        return spark.read.schema(COLLECTION).parquet(root).select(*COLLECTION_COLUMNS)
    return spark.createDataFrame([], COLLECTION)


def read_version_info(spark: SparkSession, root: str) -> dict | None:
    versions = committed_versions(spark, root)
    if not versions:
        return None
    info = versioned.read_info(spark, root, versions[-1])
    info["version"] = versions[-1]
    return info


def write_collection_version(
    spark: SparkSession,
    rows: DataFrame,
    root: str,
    info: dict | None = None,
) -> int:
    """Write `rows` as the next version and publish it; returns the version number.

    The data goes to a folder no reader uses yet; the commit marker is written
    last (with the row count).  An attempt that stops before the marker leaves
    an unpublished folder that readers ignore, and the next attempt takes a new
    version number.
    """
    payload = dict(info or {})

    def write(target: str) -> None:
        rows.select(*COLLECTION_COLUMNS).write.mode("errorifexists").parquet(target)
        payload["total"] = spark.read.parquet(target).count()

    return versioned.publish(spark, root, write, payload)


def _bucket(chunk_id: Column, buckets: int) -> Column:
    file = F.regexp_replace(chunk_id, "_chunk_[0-9]+$", "")
    number = F.regexp_extract(chunk_id, "_chunk_([0-9]{1,18})$", 1).try_cast("bigint")
    return F.pmod(F.xxhash64(file, F.floor(number / CHUNKS_TOGETHER)), F.lit(buckets)).cast("int")


def _rows_of(spark: SparkSession, root: str, places: dict[str, str]) -> DataFrame:
    paths = [f"{root}/{version}/bucket={bucket}" for bucket, version in places.items()]
    rows = spark.read.schema(COLLECTION).parquet(*paths) if paths else spark.createDataFrame([], COLLECTION)
    return rows.select(*COLLECTION_COLUMNS)


def _publish_buckets(spark: SparkSession, rows: DataFrame, root: str, info: dict, touched: list[str] | None) -> int:
    """Publish a version that holds `rows`; the buckets in `touched`, or all, have no other rows."""
    kept = {b: v for b, v in info.get("places", {}).items() if touched is not None and b not in touched}
    payload = dict(info)

    def write(target: str) -> None:
        numbered = rows.select(*COLLECTION_COLUMNS, _bucket(F.col("id"), info["buckets"]).alias("bucket"))
        numbered.repartition("bucket").write.mode("errorifexists").partitionBy("bucket").parquet(target)
        written = [n.removeprefix("bucket=") for n in storage.list_dir(spark, target) if n.startswith("bucket=")]
        payload["places"] = kept | dict.fromkeys(written, target.rpartition("/")[2])

    return versioned.publish(spark, root, write, payload)


def write_buckets(spark: SparkSession, rows: DataFrame, root: str, info: dict | None = None) -> int:
    """Write `rows`, which are read twice, as a collection in buckets; returns the version number."""
    buckets = max(LEAST_BUCKETS, rows.count() // ROWS_PER_BUCKET)
    return _publish_buckets(spark, rows, root, {**(info or {}), "buckets": buckets}, None)


def merge_buckets(spark: SparkSession, changed: DataFrame, rows: DataFrame, root: str, info: dict | None = None) -> int:
    """Replace the ids in `changed` by `rows` in a collection in buckets; returns the version number.

    Only the buckets that `changed` falls into are read and written.  Ids in `changed` that
    `rows` lacks are gone afterwards; `rows` holds no other ids.
    """
    before = {k: v for k, v in read_version_info(spark, root).items() if k != "version"}
    found = changed.select(_bucket(F.col("id"), before["buckets"]).alias("bucket")).distinct().collect()
    touched = [str(r.bucket) for r in found]
    old = _rows_of(spark, root, {b: v for b, v in before["places"].items() if b in touched})
    merged = old.join(changed.select("id"), "id", "left_anti").unionByName(rows.select(*COLLECTION_COLUMNS))
    return _publish_buckets(spark, merged, root, before | (info or {}), touched)
