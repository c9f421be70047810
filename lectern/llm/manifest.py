"""A Merkle manifest of a dataset, and its versions after single rows have changed.

Every row is a leaf.  The leaves of a group, ordered by id, form a tree in which up to
16 consecutive nodes become their parent; the roots of all groups form one more tree
of the same kind.  A changed row gives a new version of the manifest that shares all
nodes with the first one but the row's ancestors, which are copied.

Trees are worked on in aligned blocks of 256 nodes.  On the way up, a block becomes one
node of the next, far smaller table.  On the way down, each node gets the siblings of
its ancestors, so that a version is followed to the root of the dataset within a block.
No group, however large, meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.ordering import numbered
from lectern.llm.tables import saved

FAN = 16
_LEVELS = 2
_BLOCK = FAN**_LEVELS


def row_digest(*values: Column) -> Column:
    """SHA-256 over values of a row, each with its length in bytes; null differs from every value."""
    part = lambda v: F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
    return F.sha2(F.concat(*[part(v.cast("string")) for v in values]).cast("binary"), 256)


def _joined(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _levels(digests: list[str], total: int) -> list[list[str]]:
    """A block's nodes from its bottom up, as far as the tree of `total` nodes reaches."""
    levels = [digests]
    while total > 1 and len(levels) <= _LEVELS:
        levels.append([_joined(*levels[-1][i : i + FAN]) for i in range(0, len(levels[-1]), FAN)])
        total = -(-total // FAN)
    return levels


def _raised(nodes: DataFrame) -> DataFrame:
    """Each block of nodes as one node of the level above it."""

    def raise_block(block: pa.Table) -> pa.Table:
        block, total = block.sort_by("place"), block["total"][0].as_py()
        top = _levels(block["digest"].to_pylist(), total)[-1][0]
        place = block["place"][0].as_py() // _BLOCK
        return pa.table({"tree": block["tree"][:1], "place": [place], "total": [-(-total // _BLOCK)], "digest": [top]})

    blocks = nodes.select("tree", "place", "total", "digest").groupBy("tree", F.floor(F.col("place") / _BLOCK))
    return blocks.applyInArrow(raise_block, "tree string, place bigint, total bigint, digest string")


def _siblings(digests: list[str], total: int, above: list[str]) -> Iterator[list[str]]:
    """For each node of a block, what stands before and after it and each of its ancestors."""
    levels = _levels(digests, total)[:-1]
    for i in range(len(digests)):
        found, at = [], i
        for level in levels:
            first = at - at % FAN
            found += ["".join(level[first:at]), "".join(level[at + 1 : first + FAN])]
            at //= FAN
        yield found + above


_PATHS = "tree string, place bigint, siblings array<string>, subroot string, root string"


def _lowered(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The siblings of every node's ancestors, from those of the block it is in."""

    def lower(block: pa.Table, over: pa.Table) -> pa.Table:
        block, over = block.sort_by("place"), over.to_pylist()[0]
        found = list(_siblings(block["digest"].to_pylist(), block["total"][0].as_py(), over["siblings"]))
        same = {c: pa.array([over[c]] * len(found), pa.string()) for c in ("subroot", "root")}
        return pa.table({"tree": block["tree"], "place": block["place"], "siblings": found, **same})

    return _under(nodes.select("tree", "place", "total", "digest"), above).applyInArrow(lower, _PATHS)


def _under(nodes: DataFrame, above: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("place") / _BLOCK)).cogroup(above.groupBy("tree", "place"))


def _raised_to_roots(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, then each table of blocks above them, up to one node per tree."""
    tables = [nodes]
    while (tables[-1].agg(F.max("total")).first()[0] or 1) > 1:
        tables.append(saved(_raised(tables[-1]), "manifest-level"))
    return tables


def checked_manifest(
    rows: DataFrame,
    columns: Sequence[str],
    found: Mapping[str, str] | None = None,
    id_col: str = "doc_id",
    group_col: str = "source",
) -> DataFrame:
    """One row per row of the dataset: id, leaf, subroot, root, proof_sha256, folded_root, verified, copied.

    `leaf` is the digest of the row's `columns`, `subroot` the root of its group and
    `root` that of the dataset.  Groups are ordered bytewise, a null group first, rows by
    id, a null id first, and by leaf.  `proof_sha256` is the digest of all siblings from
    the leaf up to the root.

    `found` names, for columns that may have changed since, the columns that hold what is
    there now.  `copied` has the ancestors of the version in which the row is what is
    there now; the last of them, `folded_root`, is its root, and `verified` says whether
    that still is the root of the dataset.  Repeated rows are leaves of their own; an
    empty table gives no rows.
    """
    now = [F.col((found or {}).get(c, c)) for c in columns]
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-"))
    leaves = rows.select(
        F.col(id_col).alias("id"), group.alias("tree"),
        row_digest(*[F.col(c) for c in columns]).alias("digest"), row_digest(*now).alias("now"),
    )
    leaves = numbered(saved(leaves, "manifest-leaves"), ["tree"], ["id", "digest"])
    groups = _raised_to_roots(leaves)

    names = groups[-1].select("tree", "digest")
    names = saved(numbered(names, [], ["tree"]).withColumnRenamed("tree", "name"), "manifest-groups")
    whole = _raised_to_roots(names.withColumn("tree", F.lit("")))
    none = F.array().cast("array<string>")
    paths = whole[-1].select("tree", "place", none.alias("siblings"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    for nodes in whole[-2::-1]:
        paths = _lowered(nodes, paths)
    paths = names.join(paths.drop("tree", "subroot"), "place").select(
        F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("place"), "siblings", F.col("digest").alias("subroot"), "root"
    )
    for nodes in groups[-2:0:-1]:
        paths = _lowered(nodes, saved(paths, "manifest-paths"))

    def follow(block: pa.Table, over: pa.Table) -> pa.Table:
        block, over = block.sort_by("place"), over.to_pylist()[0]
        digests, total = block["digest"].to_pylist(), block["total"][0].as_py()
        proofs, versions = [], []
        for digest, siblings in zip(block["now"].to_pylist(), _siblings(digests, total, over["siblings"]), strict=True):
            proofs.append(_joined(*siblings))
            copied = []
            for before, after in zip(siblings[::2], siblings[1::2], strict=True):
                copied.append(_joined(before, copied[-1] if copied else digest, after))
            versions.append(copied)
        folded = [c[-1] if c else d for c, d in zip(versions, block["now"].to_pylist(), strict=True)]
        same = {c: pa.array([over[c]] * len(folded), pa.string()) for c in ("subroot", "root")}
        return pa.table({
            "id": block["id"], "leaf": block["digest"], **same, "proof_sha256": proofs, "folded_root": folded,
            "verified": [f == over["root"] for f in folded], "copied": pa.array(versions, pa.list_(pa.string())),
        })

    schema = (
        f"id {leaves.schema['id'].dataType.simpleString()}, leaf string, subroot string, root string, "
        "proof_sha256 string, folded_root string, verified boolean, copied array<string>"
    )
    return _under(leaves, paths).applyInArrow(follow, schema).withColumnRenamed("id", id_col)
