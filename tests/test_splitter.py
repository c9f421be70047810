"""The recursive splitter: worked examples and properties."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lectern.functions.splitter import split_text

WORKED = [
    ("Hello world.", 750, 100, ["Hello world."]),
    ("aaa bbb ccc ddd", 8, 4, ["aaa bbb", "bbb ccc", "ccc ddd"]),
    ("aaa bbb ccc ddd", 8, 3, ["aaa bbb", "ccc ddd"]),
    ("One two. Three four. Five.", 15, 0, ["One two", ". Three four", ". Five."]),
    ("aa bb!cc dd.ee", 12, 0, ["aa bb!cc dd", ".ee"]),
    ("ab\ncccc dddd eeee\nfg", 10, 3, ["ab", "cccc dddd", "eeee", "fg"]),
    ("p1\n\np2", 4, 0, ["p1", "p2"]),
    ("abcdefghij", 4, 1, ["abcd", "defg", "ghij"]),
    ("ñ😀ñ😀ñ", 2, 0, ["ñ😀", "ñ😀", "ñ"]),
]


@pytest.mark.parametrize("text,size,overlap,expected", WORKED)
def test_worked_examples(text, size, overlap, expected):
    assert split_text(text, size, overlap) == expected


def test_blank_and_null_give_no_chunks():
    assert split_text(None) == []
    assert split_text("") == []
    assert split_text(" \t　 ") == []


def test_overlap_larger_than_size_is_an_error():
    with pytest.raises(ValueError):
        split_text("abc", 2, 3)


def test_size_one_emits_single_characters_whole():
    # With nothing left to split on, a piece as long as the size is kept as it is.
    assert split_text("a b", 1, 0) == ["a", " ", "b"]


def test_short_text_shortcut_matches_the_merge():
    from lectern.functions import splitter

    for text, size in [("a\n\nb", 4), ("abcd", 4), (".abc", 4), ("x. y! z? w", 10), ("\xa0aa", 3)]:
        out: list[str] = []
        splitter._split(text, splitter.SEPARATORS, size, 0, out)
        assert split_text(text, size, 0) == out


def test_item_of_exactly_size_is_one_chunk():
    text = "x" * 749 + "."
    assert split_text(text, 750, 100) == [text]


_alphabet = st.sampled_from(list("ab .!?\n") + ["ñ", "😀", " ", "​"])


@settings(max_examples=300, deadline=None)
@given(
    text=st.lists(_alphabet, min_size=0, max_size=300).map("".join),
    size=st.integers(min_value=2, max_value=60),
    overlap=st.integers(min_value=0, max_value=60),
)
def test_properties(text, size, overlap):
    if overlap > size:
        with pytest.raises(ValueError):
            split_text(text, size, overlap)
        return
    chunks = split_text(text, size, overlap)
    for c in chunks:
        assert c
        assert c == c.strip()
        assert c in text
        assert len(c) <= size
    # every non-white-space character of the text lies in some chunk
    covered = "".join(chunks)
    for ch in set(text):
        if not ch.isspace():
            assert ch in covered
    # a text no longer than the size is one chunk (white space counts toward the length)
    if text.strip() and len(text) <= size:
        assert chunks == [text.strip()]
