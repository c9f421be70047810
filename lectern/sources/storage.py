"""Storage helpers: shared work folders and Hadoop file-system access.

Paths are Hadoop URIs (local paths, HDFS, S3A, ...).  Work folders live under
the cluster's shared checkpoint folder (`spark.checkpoint.dir`), never under a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Taken from `spark.checkpoint.dir` or the context's checkpoint folder.  When
    neither is set, a folder under the SQL warehouse location (shared storage on
    a cluster) is registered as the checkpoint folder.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_lectern_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder path for one run's own outputs."""
    return f"{checkpoint_root(spark)}/lectern/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to a work folder and read it back.

    What follows starts from the files: nothing before is computed again, and a lost
    executor costs no more than the tasks it ran.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of a path (scheme and authority included)."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder; [] when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small UTF-8 marker file."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs(spark, src)
    _, q = _fs(spark, dst)
    parent = q.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(p, q))


def list_files_recursive(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the data files under a folder, skipping hidden names."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    base = len(fs.makeQualified(p).toString())
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        q = st.getPath()
        rel = q.toString()[base:]
        if any(seg.startswith(("_", ".")) for seg in rel.split("/") if seg):
            continue
        out.append(q.toString())
    return sorted(out)


def reliable_checkpoint(df):
    """Checkpoint `df` to the shared checkpoint folder, computing it only once.

    The rows are persisted while the checkpoint is written (otherwise Spark
    computes the plan a second time to write it) and released afterwards; the
    returned DataFrame reads the checkpoint files, so losing an executor
    afterwards costs no recomputation.
    """
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def replace_contents(spark: SparkSession, folder: str, write: Callable[[str], None]) -> None:
    """Run `write(target)` and make its files the only ones that readers of `folder` see.

    The new files are complete before anything changes.  What the folder held is set
    aside in a hidden folder inside it, which Spark's readers skip; nothing is deleted.
    """
    run = uuid.uuid4().hex[:12]
    write(f"{folder}/_new-{run}")
    for name in list_dir(spark, folder):
        if not name.startswith(("_new-", "_replaced-")):
            rename(spark, f"{folder}/{name}", f"{folder}/_replaced-{run}/{name}")
    for name in list_dir(spark, f"{folder}/_new-{run}"):
        rename(spark, f"{folder}/_new-{run}/{name}", f"{folder}/{name}")
