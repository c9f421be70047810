"""The trie of conversation beginnings, with totals of every subtree.

Conversations that start with the same turns share a path from the root.  A training
run that caches shared beginnings saves what the trie saves.

Nodes.  The name of a node is a digest of its last turn and its parent's name, so equal
beginnings meet under one name however many conversations have them.

Totals.  They are passed from the deepest nodes to the root by time-forward processing:
a task reads its nodes sorted by depth, the deepest first, and keeps what they send to
their parents in a priority queue, which may spill to disk, until the parents come up.

Shards.  What only one conversation begins with is a path without branches, whose totals
are known.  Beginnings that at most 1,000 conversations share come next.  Such a node goes
to the task of its topmost ancestor of that kind, the root of its shard.  What the shard
roots send is summed up per parent, and the nodes that at most 1,000 times as many share
follow in the same way, until the root of the trie is reached.  No shard grows with the
corpus, and equal conversations cost as much as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.spill import SpillingQueue
from lectern.llm.tables import saved

#: Conversations under one shard root; with each further step, as many times more.
SHARD_CONVERSATIONS = 1000

_ROOT = bytes(16)
_PREFIXES = "conv_id bigint, depth bigint, name binary, parent binary, size bigint, last boolean"


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    yield _batch(held, schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per conversation and number of first turns, from 0: the node that they lead to.

    Takes turns (conv_id, at, digest, size), without a digest where a conversation is only
    named; `last` marks whole conversations.
    """
    schema = pa.schema([
        ("conv_id", pa.int64()), ("depth", pa.int64()), ("name", pa.binary()), ("parent", pa.binary()),
        ("size", pa.int64()), ("last", pa.bool_()),
    ])

    def chain(rows: Iterator[tuple]) -> Iterator[tuple]:
        held = None
        for conv_id, digest, size in rows:
            if held is None or held[0] != conv_id:
                if held:
                    yield *held, True
                held = (conv_id, 0, _ROOT, None, 0)
            if digest is not None:
                yield *held, False
                held = (conv_id, held[1] + 1, sha256(held[2] + digest).digest()[:16], held[2], size)
        if held:
            yield *held, True

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "at").select("conv_id", "digest", "size")
    return ordered.mapInArrow(lambda batches: _in_batches(chain(_rows(batches)), schema), _PREFIXES)


def _end_digests(prefixes: DataFrame) -> DataFrame:
    """For every node at which conversations end, the digest of their ids in order.

    Ids are sorted by ranges and joined to long pieces of text, so that the task that
    digests the ids of a node reads few rows, whatever their number.
    """
    pieces_of = pa.schema([("name", pa.binary()), ("first", pa.int64()), ("piece", pa.string())])
    digest_of = pa.schema([("name", pa.binary()), ("ends_sha256", pa.string())])

    def pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
        name, ids = None, []
        for own, conv_id in rows:
            if own != name or len(ids) == 50_000:
                if ids:
                    yield name, ids[0], ",".join(map(str, ids))
                name, ids = own, []
            ids.append(conv_id)
        if ids:
            yield name, ids[0], ",".join(map(str, ids))

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        name, digest = None, None
        for own, piece in rows:
            if own != name:
                if digest:
                    yield name, digest.hexdigest()
                name, digest = own, sha256(piece.encode())
            else:
                digest.update(b"," + piece.encode())
        if digest:
            yield name, digest.hexdigest()

    ends = prefixes.where("last").select("name", "conv_id")
    ends = ends.repartitionByRange("name", "conv_id").sortWithinPartitions("name", "conv_id")
    joined = ends.mapInArrow(lambda b: _in_batches(pieces(_rows(b)), pieces_of, 100), "name binary, first bigint, piece string")
    joined = joined.repartition("name").sortWithinPartitions("name", "first").select("name", "piece")
    return joined.mapInArrow(lambda b: _in_batches(digests(_rows(b)), digest_of), "name binary, ends_sha256 string")


def _totals(nodes: DataFrame, queue_limit: int) -> DataFrame:
    """Sums up subtrees within shards; takes and returns n_children, n_leaves and saved_tokens.

    What comes in counts for the node alone and for the shards below it, which are done.
    """
    names = ["name", "parent", "n_children", "n_leaves", "saved_tokens"]
    schema = pa.schema([(n, pa.binary() if n in names[:2] else pa.int64()) for n in names])

    def pass_up(rows: Iterator[tuple]) -> Iterator[tuple]:
        queue = SpillingQueue(queue_limit)
        for name, parent, children, leaves, tokens, depth, is_root in rows:
            key = (-depth, name)
            while (sent := queue.first()) and sent[:2] == key:
                queue.pop()
                children, leaves, tokens = children + 1, leaves + sent[2], tokens + sent[3]
            leaves = leaves or 1
            if not is_root:
                queue.push((1 - depth, parent, leaves, tokens))
            yield name, parent, children, leaves, tokens

    ordered = nodes.repartition("shard").sortWithinPartitions(F.desc("depth"), "name").select(*names, "depth", "is_root")
    ddl = "name binary, parent binary, n_children bigint, n_leaves bigint, saved_tokens bigint"
    return ordered.mapInArrow(lambda batches: _in_batches(pass_up(_rows(batches)), schema), ddl)


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_conversations: int = SHARD_CONVERSATIONS,
    queue_limit: int = 500_000,
) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    Takes turns (conv_id, turn, role, text).  `conversations` may name further ones (conv_id)
    that have no turns.  Turns are ordered by `turn`, null first, then by role and text; a
    null role or text counts as empty, and repeated rows are turns of their own.  Turns
    without a conversation take no part.  Columns, all of them long but the last:

    conv_id and depth, the smallest conversation that begins so and the number of turns;
    parent_conv_id, that of the beginning without the last turn (null for the empty one);
    n_convs, the conversations that begin so; n_children, the different next turns;
    n_leaves, the beginnings without a next turn in the subtree, itself included;
    saved_tokens, the characters of last turns in the subtree that need not be stored again;
    ends_sha256, the digest of the ids of the conversations that end here, joined by commas.
    Without any conversation there are no rows.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.octet_length(text("role")).cast("string"), F.lit(":"), text("role"), text("text")).cast("binary"), 256)
    plain = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"), F.struct("turn", text("role").alias("role"), digest.alias("text")).alias("at"),
        F.unhex(digest).alias("digest"), F.length(text("text")).cast("bigint").alias("size"),
    )
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint"))
        plain = plain.unionByName(named, allowMissingColumns=True)
    prefixes = saved(_prefixes(plain), "beginnings")

    nodes = prefixes.groupBy("name").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.max("size").alias("size"), F.count_if("last").alias("n_ends"),
    )
    nodes = saved(nodes, "trie-nodes")
    total = nodes.agg(F.max("n_convs")).first()[0] or 0
    limits = [1, shard_conversations]
    while limits[-1] < total:
        limits.append(limits[-1] * shard_conversations)

    return _with_totals(prefixes, nodes, limits, queue_limit)


def _step(limits: list[int]) -> Column:
    """The step in which a node is worked on, by the number of its conversations."""
    return sum((F.col("n_convs") > limit).cast("int") for limit in limits[:-1]) + F.lit(0)


def _with_totals(prefixes: DataFrame, nodes: DataFrame, limits: list[int], queue_limit: int) -> DataFrame:
    roots = [
        F.min(F.when(F.col("n_convs") <= limit, F.struct("depth", "first"))).alias(f"root_{i}") for i, limit in enumerate(limits)
    ]
    known = nodes.select("name", "n_convs", F.col("conv_id").alias("first"))
    shards = prefixes.select("conv_id", "depth", "name").join(known, "name").groupBy("conv_id").agg(*roots)
    step = _step(limits)
    shard = F.array(*[f"root_{i}" for i in range(len(limits))])[step]
    own = nodes.join(shards, "conv_id").select(
        "name", "parent", "depth", step.alias("step"), shard.alias("shard"), (shard["depth"] == F.col("depth")).alias("is_root"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("tokens"), (F.col("n_convs") - F.col("n_ends")).alias("n_going_on"),
    )
    own = saved(own, "trie-shards")

    done = own.where("step = 0").select(
        "name", "parent", F.col("n_going_on").alias("n_children"), F.lit(1).cast("bigint").alias("n_leaves"), F.col("tokens").alias("saved_tokens")
    )
    for i in range(1, len(limits)):  # each time with what the roots of all shards below have sent
        below = done.join(own.where("is_root").select("name"), "name", "left_semi").groupBy(F.col("parent").alias("name")).agg(
            F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("sent")
        )
        here = own.where(F.col("step") == i).join(below, "name", "left").fillna(0, ["n_children", "n_leaves", "sent"])
        here = here.withColumn("saved_tokens", F.col("tokens") + F.col("sent"))
        done = done.unionByName(saved(_totals(here, queue_limit), "trie-totals"))

    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    facts = nodes.select("name", "conv_id", "depth", "n_convs").join(done, "name")
    facts = facts.join(parents, "parent", "left").join(_end_digests(prefixes), "name", "left")
    return facts.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"),
    )
