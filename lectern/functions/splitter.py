"""Recursive character splitter: the per-item helper behind split_chunks.

A text is cut on the first separator (in priority order) that occurs in it;
pieces shorter than the chunk size are merged greedily with whole-piece
overlap, longer pieces are split again with the remaining separators.
Lengths are code points (Python string length).  Emitted chunks are stripped
of white space and dropped when empty, so every chunk is a substring of the
input text.
"""

from __future__ import annotations

from collections.abc import Sequence

from lectern.schemas import CHUNK_OVERLAP, CHUNK_SIZE, SEPARATORS


def _cut(text: str, sep: str) -> list[str]:
    """Cut before every non-overlapping occurrence of sep; drop empty pieces."""
    if sep == "":
        return list(text)
    parts = text.split(sep)
    pieces = [parts[0]] + [sep + p for p in parts[1:]]
    return [p for p in pieces if p != ""]


def _emit(buffer: list[str], out: list[str]) -> None:
    chunk = "".join(buffer).strip()
    if chunk:
        out.append(chunk)


def _merge(pieces: list[str], size: int, overlap: int, out: list[str]) -> None:
    buffer: list[str] = []
    lengths: list[int] = []
    total = 0
    start = 0  # buffer[start:] is the live window
    for piece in pieces:
        n = len(piece)
        if total + n > size and len(buffer) > start:
            _emit(buffer[start:], out)
            while total > overlap or (total + n > size and total > 0):
                total -= lengths[start]
                start += 1
        buffer.append(piece)
        lengths.append(n)
        total += n
    if len(buffer) > start:
        _emit(buffer[start:], out)


def _split(text: str, seps: Sequence[str], size: int, overlap: int, out: list[str]) -> None:
    chosen = len(seps) - 1
    for i, sep in enumerate(seps):
        if sep == "" or sep in text:
            chosen = i
            break
    sep = seps[chosen]
    rest = seps[chosen + 1 :] if sep != "" else ()
    run: list[str] = []
    for piece in _cut(text, sep):
        if len(piece) < size:
            run.append(piece)
            continue
        if run:
            _merge(run, size, overlap, out)
            run = []
        if rest:
            _split(piece, rest, size, overlap, out)
        else:
            out.append(piece)
    if run:
        _merge(run, size, overlap, out)


def split_text(
    text: str | None,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
    separators: Sequence[str] = SEPARATORS,
) -> list[str]:
    """Chunks of one text; an empty list for null or blank text."""
    if overlap > size:
        raise ValueError(f"chunk overlap {overlap} is larger than chunk size {size}")
    if size <= 0:
        raise ValueError("chunk size must be positive")
    if not text:
        return []
    if len(text) <= size and size > 1:
        # Pieces of a text this short never exceed the size together, so the
        # whole text is merged into one chunk.  (With size 1, single characters
        # reach the size and are kept as they are, white space included.)
        chunk = text.strip()
        return [chunk] if chunk else []
    out: list[str] = []
    _split(text, tuple(separators), size, overlap, out)
    return out
