"""Near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from lectern.llm import simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(marks):
    """Smallest index reachable over links of at most 3 bits."""
    root = list(range(len(marks)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(marks)):
        for j in range(i):
            if bin(marks[i] ^ marks[j]).count("1") <= 3:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(marks))]


def test_documents_fall_into_the_groups_of_all_pairs(odd_docs, odd_rows):
    found = simhash.near_duplicate_groups(odd_docs).collect()
    marks = [plain_fingerprint(r[1]) for r in odd_rows]
    groups = plain_groups(marks)
    smallest = {}
    for row, group in zip(odd_rows, groups, strict=True):
        if row[0] is not None:
            smallest[group] = min(smallest.get(group, row[0]), row[0])
    expected = [(r[0], m, smallest.get(g)) for r, m, g in zip(odd_rows, marks, groups, strict=True)]
    order = lambda t: tuple((x is None, x) for x in t)
    assert sorted(((r[0], r[1] % 2**64, r[2]) for r in found), key=order) == sorted(expected, key=order)
    assert len(set(groups)) < len(odd_rows) - 10


def test_every_pair_within_three_bits_shares_a_key():
    rng = random.Random(5)
    for _ in range(3000):
        one = rng.getrandbits(64)
        other = one
        for bit in rng.sample(range(64), rng.randint(0, 3)):
            other ^= 1 << bit
        position, keys = simhash.candidate_keys(np.array([one, other], np.uint64))
        assert set(keys[position == 0]) & set(keys[position == 1])


@pytest.mark.parametrize("crowd", [3, 40, simhash.CROWD])
def test_random_fingerprints_in_chains_and_clusters(spark, crowd):
    rng = random.Random(8)
    marks = [rng.getrandbits(64) for _ in range(200)]
    for _ in range(600):
        one = rng.choice(marks)
        for bit in rng.sample(range(64), rng.randint(1, 5)):
            one ^= 1 << bit
        marks.append(one)
    marks = sorted(set(marks))
    distinct = spark.createDataFrame([(int(np.uint64(m).astype(np.int64)),) for m in marks], "fingerprint bigint")
    links = [(a % 2**64, b % 2**64) for a, b in simhash.fingerprint_links(distinct, crowd).collect()]
    assert all(bin(a ^ b).count("1") <= 3 for a, b in links)
    from lectern.llm.components import connected_components

    roots = connected_components(simhash.fingerprint_links(distinct, crowd)).collect()
    root = {m: m for m in marks} | {n % 2**64: r % 2**64 for n, r in roots}
    ours, plain = {}, {}
    for m, group in zip(marks, plain_groups(marks), strict=True):
        ours.setdefault(root[m], set()).add(m)
        plain.setdefault(group, set()).add(m)
    assert sorted(map(sorted, ours.values())) == sorted(map(sorted, plain.values()))


def test_crowded_keys_are_dealt_over_many(spark):
    """Fingerprints that all share one key end up under many, and close ones still meet."""
    rng = random.Random(2)
    marks = {rng.getrandbits(21) << 43 for _ in range(4000)}
    marks |= {m ^ 1 << rng.randrange(43, 64) for m in list(marks)[:50]}
    batch = pa.RecordBatch.from_arrays([pa.array([7] * len(marks)), pa.array(np.array(sorted(marks), np.uint64).view(np.int64))], names=["key", "fingerprint"])
    (found,) = simhash._split(0)(iter([batch]))
    groups = {}
    for key, mark in zip(*(c.to_pylist() for c in found.columns), strict=True):
        groups.setdefault(key, set()).add(mark % 2**64)
    assert max(map(len, groups.values())) < len(marks) / 10
    near = [(a, a ^ 1 << b) for a in list(marks)[:300] for b in range(43, 64) if a ^ 1 << b in marks]
    assert near and all(any({a, b} <= g for g in groups.values()) for a, b in near)


def test_spanning_links_stay_below_one_per_member():
    center = 0x0123456789ABCDEF
    members = np.array([center] + [center ^ (1 << i) ^ (1 << j) for i in range(64) for j in range(i)], np.uint64)
    left, right = simhash.spanning_links(members)
    assert len(left) == len(right) == len(members) - 1


def test_no_documents(no_docs):
    assert simhash.near_duplicate_groups(no_docs).collect() == []
