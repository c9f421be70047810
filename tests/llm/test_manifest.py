"""The Merkle manifest against a plain version."""

from __future__ import annotations

from hashlib import sha256

import pytest

from lectern.llm.manifest import checked_manifest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def folded(leaves):
    """Root of a tree, and for each leaf the siblings (before, after) on the way up."""
    level, above = leaves, [[] for _ in leaves]
    at = list(range(len(leaves)))
    while len(level) > 1:
        for i, place in enumerate(at):
            first = place // 16 * 16
            above[i].append((level[first:place], level[place + 1 : first + 16]))
            at[i] = place // 16
        level = [digest(*level[i : i + 16]) for i in range(0, len(level), 16)]
    return level[0], above


def plain(rows):
    key = lambda v: (v is not None, v if v is not None else 0)
    text = lambda v: (v is not None, (v or "").encode())
    groups = {}
    for row, now in rows:
        groups.setdefault(row[1], []).append((key(row[0]), leaf(row), leaf(now), row[0]))
    names = sorted(groups, key=text)
    trees = {n: folded([x[1] for x in sorted(groups[n])]) for n in names}
    root, above = folded([trees[n][0] for n in names])
    out = []
    for name, over in zip(names, above, strict=True):
        for (_, own, now, doc_id), siblings in zip(sorted(groups[name]), trees[name][1], strict=True):
            copied = []
            for before, after in siblings + over:
                copied.append(digest(*before, copied[-1] if copied else now, *after))
            top = copied[-1] if copied else now
            proof = digest(*[d for pair in siblings + over for part in pair for d in part])
            out.append((doc_id, own, trees[name][0], root, proof, top, top == root, copied))
    return out


def manifest(spark, rows):
    """Rows as (row, what is there now); extra columns bear names that the operator uses."""
    schema = "doc_id bigint, source string, lang string, n_chars bigint, text string, now string"
    docs = spark.createDataFrame([(*row, now[4]) for row, now in rows], schema).repartition(5)
    docs = docs.selectExpr("*", "1 as place", "'x' as tree", "2 as total", "'y' as digest", "'z' as leaf")
    found = checked_manifest(docs, COLUMNS, {"text": "now"})
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified", "copied"]
    return [tuple(r) for r in found.collect()]


@pytest.mark.parametrize("sources", [1, 3, 290])
def test_all_rows_against_a_plain_version(spark, sources):
    """Groups of one to many blocks, with null and empty values, repeated ids and repeated rows."""
    rows = []
    for i in range(700):
        source = None if i % 11 == 0 else f"s{i % sources}" if i % 2 else "big"
        if sources == 1:
            source = "only"
        rows.append((i, source, ["en", None, ""][i % 3], i * 3, ["Text É " * (i % 5), "", None][i % 3]))
    rows += [rows[7], rows[7], (None, "big", None, None, None), (None, None, None, None, None), (5, "big", "x", 1, "A" * 70_000)]
    rows = [(r, (*r[:4], r[4].lower() if r[4] and i % 5 == 0 else r[4])) for i, r in enumerate(rows)]
    order = lambda t: (t[0] is None, t[0] or 0, t[1:])
    assert sorted(manifest(spark, rows), key=order) == sorted(plain(rows), key=order)


def test_one_row_and_none(spark):
    row = (1, "a", "en", 1, "A")
    assert manifest(spark, [(row, row)]) == plain([(row, row)])
    assert manifest(spark, [(row, (*row[:4], "a"))])[0][6] is False
    docs = spark.createDataFrame([], "doc_id bigint, source string, lang string, n_chars bigint, text string")
    assert checked_manifest(docs, COLUMNS).collect() == []
