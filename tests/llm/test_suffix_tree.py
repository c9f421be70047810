"""Suffix tree scores against a plain version, and on held-out texts."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lectern.llm import jobs
from lectern.llm.suffix_tree import suffix_tree_scores

END = object()


def tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [w.decode() for w in lower.encode().split()] + [END]


def plain(rows, longest, least, prior):
    """Scores by the same definitions, one text after another."""
    texts = [(i, tokens(text), trains) for i, text, trains in rows]
    grams = Counter(tuple(t[a : a + n]) for _, t, trains in texts if trains for n in range(1, longest + 2) for a in range(len(t) - n + 1))
    total = sum(len(t) for _, t, trains in texts if trains)
    distinct = sum(1 for g in grams if len(g) == 1)

    def chance(context, word):
        if not context:
            return (grams[word,] + 1) / (total + distinct + 1)
        return (grams[*context, word] + prior * chance(context[1:], word)) / (grams[context] + prior)

    gains = Counter()
    for gram, number in grams.items():
        context, word = gram[:-1], gram[-1]
        if context and grams[context] >= least:
            below = chance(context[1:], word)
            gains[context] += number * math.log((number - 1 + prior * below) / (grams[context] - 1 + prior) / below)
    out = []
    for i, text, trains in texts:
        base = score = contexts = 0
        for at, word in enumerate(text):
            size = 0
            while size < longest and size < at and gains.get(tuple(text[at - size - 1 : at]), 0) > 0:
                size += 1
            base += math.log10(chance((), word))
            score += math.log10(chance(tuple(text[at - size : at]), word))
            contexts += size
        out.append((i, trains, len(text), sum(grams[w,] > 0 for w in text), total, base, score, contexts / len(text)))
    return out


@pytest.mark.parametrize("longest", [1, 2, 4])
def test_scores_against_a_plain_version(odd_rows, odd_docs, longest):
    """Null, empty and long texts, repeated rows, and extra columns with clashing names."""
    trains = (F.col("doc_id") % 3 != 0) & F.col("doc_id").isNotNull()
    rows = [(r[0], r[1], r[0] is not None and r[0] % 3 != 0) for r in odd_rows]
    found = suffix_tree_scores(odd_docs.repartition(4), trains, max_context=longest, least_count=3, prior_count=5.0)
    order = lambda r: (r[0] is None, r[0] or 0, r[2])
    found, expected = sorted(map(tuple, found.collect()), key=order), sorted(plain(rows, longest, 3, 5.0), key=order)
    assert [r[:5] for r in found] == [r[:5] for r in expected]
    for a, b in zip(found, expected, strict=True):
        assert a[5:] == pytest.approx(b[5:], rel=1e-9)
    assert any(r[7] > 0.05 for r in found)


def test_nothing_to_learn_from(odd_docs, no_docs):
    assert suffix_tree_scores(no_docs, F.lit(True)).collect() == []
    found = suffix_tree_scores(odd_docs, F.lit(None).cast("boolean")).collect()
    assert {(r.n_known, r.train_tokens, r.score) for r in found} == {(0, 0, 0.0)}


def test_context_helps_on_unseen_texts(spark, data_dir):
    found = jobs.text_scores(spark, f"{data_dir}/sf0.01").where("held_out")
    base, score, number = found.agg(F.sum("base_score"), F.sum("score"), F.sum("n_tokens")).first()
    assert score / number > base / number + 0.05
