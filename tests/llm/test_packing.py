"""Packed sequences by an exact round trip."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from lectern.llm import packing


def test_every_token_is_packed_once(odd_docs, odd_rows):
    pieces = packing.packed(odd_docs.coalesce(2)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.tokens) == 4 * p.length
        documents[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for doc_id, text in {r[0]: r[1] for r in odd_rows if r[0] is not None}.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        copies = 3 if doc_id == 5 else 1
        assert sum(p.length for p in documents[doc_id]) == copies * len(ids)
        assert {p.doc_tokens for p in documents[doc_id]} == {len(ids)}
        for p in documents[doc_id]:
            assert np.frombuffer(p.tokens, "<u4").tolist() == ids[p.start : p.start + p.length]
        if copies == 1:
            ends = [0] + [p.start + p.length for p in sorted(documents[doc_id], key=lambda p: p.start)]
            assert ends[:-1] == sorted(p.start for p in documents[doc_id])
    padding = 0
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        length = sum(p.length for p in parts)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:i]) for i in range(len(parts))]
        assert length <= parts[0].window <= 1024 and len({p.window for p in parts}) == 1
        padding += parts[0].window - length
    assert padding <= 2 * 1024


def test_step_groups_hold_equal_numbers_of_tokens(odd_docs):
    pieces = packing.packed(odd_docs.coalesce(1), step_tokens=4096)
    groups = defaultdict(set)
    for p in pieces.collect():
        groups[p.step_group, p.window].add(p.sequence_id)
    full = [len(s) * window for (_, window), s in groups.items()]
    assert max(full) == 4096 and sum(n == 4096 for n in full) > 5


def test_no_documents(no_docs):
    assert packing.packed(no_docs).collect() == []


def test_special_tokens_and_long_white_space():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoding = packing._encoding(packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    texts = ["a <|endoftext|> b", "x  <|endoftext|><|endoftext|>", "<|endoftext", "a" + " " * 5000 + "b", "\n\t " * 1000 + "<|endoftext|>  c"]
    texts += ["  a" + gap * 1500 + after for gap in (" ", "\n", "\u3000", "\x1c", " \r\n") for after in ("", "b", "1", ".", "\x1c", " b", "\n")]
    for text in texts:
        assert packing.token_ids(encoding, text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(packing.token_ids(encoding, " " * 3_000_000 + "x")) > 1
