"""Benchmark retrieval against a brute-force computation in plain Python."""

from __future__ import annotations

import numpy as np

from lectern import jobs
from lectern.functions.embedders import HashEmbedder
from lectern.functions.splitter import split_text


def _brute_force(documents, benchmark, k=3):
    chunks = []  # (id, chunk)
    for d in documents:
        if d["text"] is None:
            continue
        n = 0
        for line in d["text"].split("\n"):
            stripped = line.strip()
            if not stripped:
                continue
            for c in split_text(stripped, 750, 100):
                chunks.append((f"doc_{d['doc_id']}.txt_chunk_{n}", c))
                n += 1
    emb = HashEmbedder(64)
    cv = emb.embed([c for _, c in chunks]).astype(np.float64)
    out = {}
    for b in benchmark:
        if b["text"] is None:
            continue
        q = emb.embed([b["text"]])[0].astype(np.float64)
        d = ((cv - q) ** 2).sum(axis=1)
        order = sorted(range(len(chunks)), key=lambda i: (d[i], chunks[i][0]))[:k]
        out[b["item_id"]] = [(chunks[i][0], d[i]) for i in order]
    return out


def test_nearest_passages_and_check_match_brute_force(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    documents = [r.asDict() for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    benchmark = [r.asDict() for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()]
    expected = _brute_force(documents, benchmark)
    got = {}
    for r in jobs.benchmark_nearest_passages(spark, tables).orderBy("item_id", "rank").collect():
        got.setdefault(r.item_id, []).append((r.id, r.distance))
    assert set(got) == set(expected)
    for item, hits in expected.items():
        assert [h[0] for h in got[item]] == [h[0] for h in hits] or np.allclose(
            [h[1] for h in got[item]], [h[1] for h in hits], rtol=1e-9
        )
        assert np.allclose([h[1] for h in got[item]], [h[1] for h in hits], rtol=1e-9, atol=1e-12)
    check = {r.item_id: r for r in jobs.benchmark_retrieval_check(spark, tables).collect()}
    for b in benchmark:
        if not b["text"]:
            continue
        holders = {f"doc_{d['doc_id']}.txt" for d in documents if d["text"] and b["text"] in d["text"]}
        if not holders:
            assert b["item_id"] not in check
            continue
        row = check[b["item_id"]]
        assert row.sources == len(holders)
        ranks = [i + 1 for i, (cid, _) in enumerate(expected[b["item_id"]]) if cid.split("_chunk_")[0] in holders]
        assert row.found == bool(ranks)
        assert row.best_rank == (min(ranks) if ranks else None)


def test_passage_blocks_give_the_same_matches(spark):
    # Made-up documents and passages.
    docs = spark.createDataFrame(
        [(1, "el niño juega. ¿Dónde está?"), (2, "nada aquí"), (3, "juega y juega"), (4, None)],
        "doc_id long, text string",
    )
    bench = spark.createDataFrame(
        [(10, "juega"), (11, "¿Dónde está?"), (12, "no existe"), (13, ""), (14, None)], "item_id long, text string"
    )
    from lectern.plans.benchmark import passage_sources

    one = sorted(map(tuple, passage_sources(docs, bench).collect()))
    many = sorted(map(tuple, passage_sources(docs, bench, max_pattern_bytes=4).collect()))
    assert one == many == [(1, 10), (1, 11), (3, 10)]


def test_chunk_size_by_language_brute_force(spark, data_dir):
    from lectern import jobs

    tables = f"{data_dir}/sf0.001"
    documents = [r.asDict() for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    expected = {}
    for d in documents:
        if d["text"] is None:
            continue
        lens = [len(c) for line in d["text"].split("\n") if line.strip() for c in split_text(line.strip(), 750, 100)]
        if not lens:
            continue
        e = expected.setdefault(d["lang"] or "unknown", {"docs": 0, "lens": []})
        e["docs"] += 1
        e["lens"] += lens
    got = {r.lang: r for r in jobs.chunk_size_by_language(spark, tables).collect()}
    assert set(got) == set(expected)
    for lang, e in expected.items():
        r = got[lang]
        assert r.documents == e["docs"] and r.chunks == len(e["lens"])
        assert r.max_len == max(e["lens"]) and abs(r.mean_len - sum(e["lens"]) / len(e["lens"])) < 1e-9


def test_chunk_sizes_keep_one_sketch_per_language(spark):
    import re

    from lectern.plans.benchmark import chunk_size_by_language

    rows = [(1, "a", "en", "one\ntwo"), (1, "a", "en", "one\ntwo"), (1, "a", "de", "drei"), (2, "a", None, "x"), (3, "a", "en", " ")]
    out = chunk_size_by_language(spark.createDataFrame(rows, "doc_id long, source string, lang string, text string"))
    assert {r.lang: (r.documents, r.chunks) for r in out.collect()} == {"en": (1, 6), "de": (1, 3), "unknown": (1, 1)}
    sketches = [x for x in out._jdf.queryExecution().sparkPlan().toString().splitlines() if "percentile_approx" in x]
    assert sketches and all(re.search(r"keys=\[lang#\d+\]", x) for x in sketches)
