"""The trie of conversation beginnings against a plain version, and its queue."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from lectern.llm.prefix_trie import prefix_trie
from lectern.llm.spill import SpillingQueue

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def plain(turns, ids=()):
    key = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", sha256(f"{len((r[2] or '').encode())}:{r[2] or ''}{r[3] or ''}".encode()).hexdigest())
    whole = {c: () for c in [*ids, *(r[0] for r in turns)] if c is not None}
    for c in whole:
        whole[c] = tuple((r[2] or "", r[3] or "") for r in sorted((r for r in turns if r[0] == c), key=key))
    members = {}
    for c, all_turns in whole.items():
        for d in range(len(all_turns) + 1):
            members.setdefault(all_turns[:d], []).append(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[b] for b in below) or 1
        saved[node] = sum(saved[b] for b in below) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(whole[c]) == len(node))
        rows.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children.get(node, [])),
            leaves[node], saved[node], sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=repr)


def trie(spark, turns, ids=None, **options):
    # made-up turns; extra columns bear names that the operator uses
    frame = spark.createDataFrame(turns, SCHEMA).selectExpr("*", "1 as depth", "'x' as name", "2 as size", "'y' as parent").repartition(3)
    named = None if ids is None else spark.createDataFrame([(i, 1) for i in ids], "conv_id bigint, turn int")
    return sorted(map(tuple, prefix_trie(frame, named, **options).collect()), key=repr)


@pytest.mark.parametrize("shard", [2, 5, 1000])
def test_all_nodes_against_a_plain_version(spark, shard):
    """Shards of every size; ties, nulls, repeated turns and a long conversation; many equal conversations."""
    rng = random.Random(5)
    turns = [(c, t, "user", rng.choice(["a", "b", "é\n"]) * t) for c in range(60) for t in range(rng.randint(1, 6))]
    turns += [(c, t, "user", "the same") for c in range(100, 140) for t in range(3)]
    turns += [(200, t, "assistant", str(t)) for t in range(300)]
    turns += [
        (-5, 0, None, None), (-5, 0, None, None), (300, None, "user", ""), (300, 1, None, "z" * 50_000), (300, 1, "user", "a"),
        (None, 1, "user", "no conversation"), (2**62, 3, "us", "era"), (2**62 + 1, 3, "user", "a"),
    ]
    ids = [7, 500, 501, None]
    assert trie(spark, turns, ids, shard_conversations=shard, queue_limit=7) == plain(turns, ids)


def test_no_conversations(spark):
    assert trie(spark, []) == []
    assert trie(spark, [], [4, 2]) == plain([], [4, 2])


def test_queue_beyond_its_limit():
    rng = random.Random(1)
    queue, held = SpillingQueue(limit=10), []
    for _ in range(3000):
        if held and rng.random() < 0.4:
            held.sort()
            assert queue.first() == held[0]
            assert queue.pop() == held.pop(0)
        else:
            item = (rng.randint(0, 50), rng.randint(0, 50))
            held.append(item)
            queue.push(item)
    assert [queue.pop() for _ in held] == sorted(held)
    assert queue.first() is None
