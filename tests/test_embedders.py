"""The default hash embedder and the embedding column operator."""

from __future__ import annotations

import hashlib

import numpy as np

from lectern.functions.embedders import CallableEmbedder, HashEmbedder
from lectern.operators.embedding import embed_column


def _expected(text: str, dim: int = 64) -> np.ndarray:
    import regex

    v = np.zeros(dim)
    for tok in regex.findall(r"[\p{L}\p{N}]+", text.lower()):
        h = hashlib.md5(tok.encode()).hexdigest()
        v[int(h[:8], 16) % dim] += 1 if int(h[8], 16) % 2 == 0 else -1
    n = np.linalg.norm(v)
    return v / n if n else v


def test_matches_definition_and_laws():
    e = HashEmbedder(64)
    texts = ["¿Qué pasó con el niño?", "hola hola mundo", "Ünïcode ß 123", "", "?!..."]
    vecs = e.embed(texts)
    for t, v in zip(texts, vecs):
        assert np.allclose(v, _expected(t), atol=1e-6)
    norms = np.linalg.norm(vecs, axis=1)
    assert np.allclose(norms[:3], 1.0, atol=1e-6)
    assert np.all(vecs[3] == 0) and np.all(vecs[4] == 0)
    assert np.allclose(e.embed(["MUNDO Hola hola"])[0], vecs[1])


def test_simple_case_mapping_and_token_breaks():
    e = HashEmbedder(64)
    assert e.tokens("İSTANBUL ΣΟΦΟΣ") == ["istanbul", "σοφοσ"]
    assert e.tokens("soft­hy​phen é") == ["soft", "hy", "phen", "e"]


def test_embed_column_nulls_and_equal_texts(spark):
    df = spark.createDataFrame([(1, "a b"), (2, None), (3, "a b"), (4, "")], "k int, t string")
    rows = {r.k: r.v for r in embed_column(df, "t", "v").collect()}
    assert rows[2] is None
    assert rows[1] == rows[3]
    assert rows[4] == [0.0] * 64


def test_callable_embedder_checks_shape():
    e = CallableEmbedder(lambda xs: np.ones((len(xs), 3)), dim=3, batch_size=2)
    assert e.embed(["a", "b", "c"]).shape == (3, 3)
