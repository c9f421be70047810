"""Removed passages against a comparison of all windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from lectern.llm import repeats


def plain(texts, window):
    words = [(t or "").encode().split() for t in texts]
    number = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for own in words:
        gone = [False] * len(own)
        for i in range(len(own) - window + 1):
            if number[tuple(own[i : i + window])] > 1:
                gone[i : i + window] = [True] * window
        kept = b" ".join(w for w, g in zip(own, gone, strict=True) if not g).decode()
        out.append((len(own), sum(gone), kept))
    return out


def sort(rows):
    return sorted(rows, key=lambda t: tuple((x is None, x) for x in t))


@pytest.mark.parametrize("block_bytes", [2000, 4_000_000])
def test_odd_documents(odd_docs, odd_rows, monkeypatch, block_bytes):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block_bytes)
    found = sort(map(tuple, repeats.without_repeats(odd_docs).collect()))
    assert found == sort((r[0], *p) for r, p in zip(odd_rows, plain([r[1] for r in odd_rows], 35), strict=True))
    assert 0 < sum(r[2] for r in found)


def test_few_words_in_many_orders(spark):
    """Runs, periods and shifted copies, where names of neighbouring words depend on each other most."""
    rng = random.Random(4)
    base = [rng.choice("abc") for _ in range(300)]
    texts = []
    for _ in range(150):
        parts = []
        for _ in range(rng.randint(0, 4)):
            at = rng.randint(0, 290)
            parts += rng.choice([base[at : at + rng.randint(0, 60)], ["a"] * rng.randint(0, 50), ["a", "b"] * rng.randint(0, 25), [str(rng.random())]])
        texts.append(rng.choice([" ", "\n", " \t "]).join(parts))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    for window in (3, 12, 35):
        found = sorted(map(tuple, repeats.without_repeats(docs, window=window).collect()))
        assert found == [(i, *p) for i, p in enumerate(plain(texts, window))]


def test_no_documents(no_docs):
    assert repeats.without_repeats(no_docs).collect() == []


def test_words_made_to_look_alike(spark):
    """34 shared words, then two long words whose polynomial hashes of 64 bits are equal: nothing repeats."""
    shared = " ".join(f"w{i}" for i in range(34))
    order = [bin(i).count("1") % 2 for i in range(1024)]
    texts = [f"{shared} {''.join(letters[b] for b in order)}" for letters in ("ab", "ba")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(2)
    assert [r.n_removed for r in repeats.without_repeats(docs).collect()] == [0, 0]
    assert [r.n_removed for r in repeats.without_repeats(docs, window=34).collect()] == [34, 34]
