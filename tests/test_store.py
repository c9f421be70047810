"""History appends, the current view, upserts and collection versions."""

from __future__ import annotations

from datetime import datetime, timezone

from lectern.operators import versions
from lectern.schemas import COLLECTION
from lectern.sources import collection as store


def _rec(id_, chunk, ts, dt=None, vec=None, source="a.pdf", idx=0):
    vec = vec if vec is not None else [0.125] * 64
    meta = (source, idx, source.split(".")[0], len(chunk) if chunk else None)
    return (id_, chunk, meta, ts, dt or ts.strftime("%Y-%m-%d"), vec)


T1 = datetime(2024, 1, 1, 10, tzinfo=timezone.utc)
T2 = datetime(2024, 1, 2, 10, tzinfo=timezone.utc)


def test_collection_versions_and_missing_collection(spark, scratch):
    root = f"{scratch}/coll-versions"
    assert store.read_collection(spark, root).count() == 0
    assert store.read_collection(spark, root).schema == COLLECTION
    one = spark.createDataFrame([("a", "A", None, [0.0] * 64)], COLLECTION)
    two = spark.createDataFrame([("a", "A", None, [0.0] * 64), ("b", "B", None, [1.0] * 64)], COLLECTION)
    assert store.write_collection_version(spark, one, root) == 1
    assert store.write_collection_version(spark, two, root) == 2
    # an attempt that stopped before publishing leaves an unpublished folder readers ignore
    spark.createDataFrame([("zzz", "partial", None, [0.0] * 64)], COLLECTION).write.parquet(store.version_path(root, 3))
    assert sorted(r.id for r in store.read_collection(spark, root).collect()) == ["a", "b"]
    assert store.write_collection_version(spark, one, root) == 4
    assert [r.id for r in store.read_collection(spark, root).collect()] == ["a"]


def test_merging_rewrites_only_the_buckets_of_changed_ids(spark, tmp_path):
    root = f"{tmp_path}/collection"
    row = lambda i, text: (i, text, None, [0.5] * 64)
    rows = [row(f"file{f}.txt_chunk_{c}", "old") for f in range(90) for c in range(4)] + [row("no number", "old")]
    store.write_buckets(spark, spark.createDataFrame(rows, COLLECTION), root)
    assert sorted(r.id for r in store.read_collection(spark, root).collect()) == sorted(r[0] for r in rows)

    ids = [f"file7.txt_chunk_{c}" for c in range(4)]
    changed = spark.createDataFrame([(i,) for i in [*ids, "file7.txt_chunk_9"]], "id string")
    new = spark.createDataFrame([row(ids[0], "new"), row("file7.txt_chunk_9", "new")], COLLECTION)
    assert store.merge_buckets(spark, changed, new, root, {"batch": 3}) == 2
    assert len(list((tmp_path / "collection" / "v=00000002").glob("bucket=*"))) == 1
    found = {r.id: r.chunk for r in store.read_collection(spark, root).collect()}
    assert found == {r[0]: "old" for r in rows if r[0] not in ids} | {ids[0]: "new", "file7.txt_chunk_9": "new"}

    everything = spark.createDataFrame([(i,) for i in found], "id string")
    store.merge_buckets(spark, everything, new.limit(0), root)
    assert store.read_collection(spark, root).collect() == []
