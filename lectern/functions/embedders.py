"""Text embedders: the model behind chunk and question vectors.

An embedder maps a batch of strings to a float32 matrix, one row per text,
and is built once per Spark task from a picklable factory.  The default is a
deterministic signed feature-hashing embedder.  It is lexical, not semantic:
texts that share words are near, paraphrases are not.  Plug a real model in
with :class:`CallableEmbedder`.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd

# Maximal runs of letters (L*) and numbers (N*): within Python's Unicode
# database these are exactly the alphanumeric characters, i.e. word
# characters other than "_".  Combining marks, soft hyphens and zero-width
# spaces are not among them and split tokens.
_TOKEN = re.compile(r"[^\W_]+")

# Characters whose full Unicode lower-case mapping differs from the one-to-one
# (simple) mapping: capital I with dot above, and capital sigma, which str.lower()
# turns into final sigma at the end of a word.
_SIMPLE_LOWER = {0x0130: "i", 0x03A3: "σ"}


_TEXTS_AT_ONCE = 1024
"""Texts whose tokens are held at a time; they take many times the texts' size."""

_MAX_CACHED_TOKENS = 500_000
_TOKEN_CACHES: dict[int, dict[str, tuple[int, float]]] = {}


class HashEmbedder:
    """Signed feature hashing of word tokens into `dim` buckets, L2-normalised.

    Text is lower-cased with the simple one-to-one mapping; tokens are maximal
    runs of letters (L*) and numbers (N*).  Per token occurrence, the MD5 hex
    digest gives the bucket (first 8 hex digits as an unsigned integer, modulo
    dim) and the sign (+1 when the ninth digit is even).  A text without tokens
    is the zero vector.
    """

    def __init__(self, dim: int = 64):
        if dim <= 0:
            raise ValueError("dim must be positive")
        self.dim = dim
        # Shared by every embedder of this dimension in the worker process, so a
        # reused Python worker keeps the vocabulary it has hashed already.
        self._cache = _TOKEN_CACHES.setdefault(dim, {})

    def _token(self, tok: str) -> tuple[int, float]:
        hit = self._cache.get(tok)
        if hit is None:
            digest = hashlib.md5(tok.encode("utf-8")).hexdigest()
            hit = (int(digest[:8], 16) % self.dim, 1.0 if int(digest[8], 16) % 2 == 0 else -1.0)
            if len(self._cache) < _MAX_CACHED_TOKENS:
                self._cache[tok] = hit
        return hit

    def tokens(self, text: str) -> list[str]:
        if "İ" in text or "Σ" in text:
            text = text.translate(_SIMPLE_LOWER)
        return _TOKEN.findall(text.lower())

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        blocks = [self._embed_block(texts[at : at + _TEXTS_AT_ONCE]) for at in range(0, len(texts), _TEXTS_AT_ONCE)]
        return np.concatenate([np.zeros((0, self.dim), np.float32), *blocks])

    def _embed_block(self, texts: Sequence[str]) -> np.ndarray:
        token_lists = [self.tokens(t) for t in texts]
        lengths = np.fromiter((len(t) for t in token_lists), dtype=np.int64, count=len(token_lists))
        out = np.zeros((len(texts), self.dim), dtype=np.float64)
        if lengths.sum():
            # Hash each distinct token once; scatter-add by integer codes.
            codes, uniques = pd.factorize(np.fromiter(itertools.chain.from_iterable(token_lists), dtype=object))
            hashed = [self._token(tok) for tok in uniques]
            buckets = np.fromiter((h[0] for h in hashed), dtype=np.int64, count=len(hashed))
            signs = np.fromiter((h[1] for h in hashed), dtype=np.float64, count=len(hashed))
            rows = np.repeat(np.arange(len(texts)), lengths)
            np.add.at(out, (rows, buckets[codes]), signs[codes])
        norms = np.sqrt((out * out).sum(axis=1, keepdims=True))
        np.divide(out, norms, out=out, where=norms > 0)
        return out.astype(np.float32)


class CallableEmbedder:
    """Adapter for a user model: `fn(list[str]) -> array-like (n, dim)`.

    `fn` is called on batches of at most `batch_size` texts; use it to wrap a
    local model or a client for an embedding service.
    """

    def __init__(self, fn: Callable[[list[str]], object], dim: int, batch_size: int = 256):
        self.fn = fn
        self.dim = dim
        self.batch_size = batch_size

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        parts = []
        for start in range(0, len(texts), self.batch_size):
            block = np.asarray(self.fn(list(texts[start : start + self.batch_size])), dtype=np.float32)
            if block.shape != (min(self.batch_size, len(texts) - start), self.dim):
                raise ValueError(f"embedder returned shape {block.shape}, expected (*, {self.dim})")
            parts.append(block)
        if not parts:
            return np.zeros((0, self.dim), dtype=np.float32)
        return np.concatenate(parts)


EmbedderFactory = Callable[[], object]


def hash_embedder_factory(dim: int = 64) -> EmbedderFactory:
    """Picklable factory for the default embedder."""
    return _HashFactory(dim)


class _HashFactory:
    def __init__(self, dim: int):
        self.dim = dim

    def __call__(self) -> HashEmbedder:
        return HashEmbedder(self.dim)
