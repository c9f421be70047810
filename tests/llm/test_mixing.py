"""The mix against plainly computed targets."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lectern.llm import mixing


def plain_targets(sizes, most=3):
    """Targets by source, resharing what exceeds a cap until nothing does."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    left, open_, out = float(sum(sizes.values())), set(order), {}
    while open_:
        share = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if share * weight[s] > most * sizes[s]}
        if not over:
            return out | {s: share * weight[s] for s in open_}
        for s in over:
            out[s] = float(most * sizes[s])
            left -= out[s]
        open_ -= over
    return out


def test_targets_and_taken_words(spark):
    rng = random.Random(6)
    rows = []
    for i in range(3000):
        source = rng.choice(["b", "a", "Z", "é", None, "", "hot", "hot", "hot", "tiny" if i % 100 == 0 else "hot"])
        rows.append((i, " ".join(["w"] * rng.randint(0, 30)), source))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").selectExpr("*", "1 as size", "1 as _copies_x")
    found = mixing.mix_sources(docs).collect()
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    targets, source_of, taken = plain_targets(sizes), {r[0]: r[2] for r in rows}, dict.fromkeys(sizes, 0)
    assert len(found) == len(rows)
    for r in found:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source] and abs(r.target - targets[source]) < 1e-6 * (1 + targets[source])
        assert r.size == len(rows[r.doc_id][1].split()) and r.taken == r.copies * r["size"] <= 3 * r["size"]
        taken[source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 30 for s in sizes)
    assert sorted(map(tuple, mixing.mix_sources(docs.repartition(5)).collect())) == sorted(map(tuple, found))


def test_documents_of_the_mix(odd_docs, no_docs):
    mixed = mixing.mixed_documents(odd_docs)
    assert mixed.columns == odd_docs.columns
    copies = mixing.mix_sources(odd_docs)
    assert mixed.count() == copies.agg(F.sum("copies")).first()[0]
    assert copies.count() == odd_docs.count()
    assert mixing.mix_sources(no_docs).collect() == [] and mixing.mixed_documents(no_docs).collect() == []


def test_only_spark_expressions(odd_docs):
    plan = mixing.mix_sources(odd_docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
