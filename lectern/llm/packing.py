"""Packing documents into training sequences of several lengths.

Each task tokenises its documents and packs them on its own.  A document longer
than the longest window fills such windows by itself; what is left of it, like any
shorter document, is routed to the tier of windows that it fills by more than half.
Tiers are packed from long to short, and the gap in a long window is filled with
documents from shorter tiers, the last of them cut to fit.  Windows are powers of two
and full, so only the last one of a task needs padding.  Sequences of one length form
step groups of equal numbers of tokens.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections import deque
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Window lengths in tokens, from long to short.
TIERS = (1024, 512, 256, 128)

#: Documents that wait in a task until its tiers are packed.
WAITING_PIECES = 4096

#: How byte-level BPE splits text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: The vocabulary's special token and its id; the ranks don't list it.
SPECIAL_TOKEN, SPECIAL_ID = "<|endoftext|>", 50256

#: White space too long for the split pattern, whose look-ahead goes back over the whole run.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


def read_ranks(path: str) -> bytes:
    """The token ranks in a .tiktoken file, as its bytes."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def token_ids(encoding: tiktoken.Encoding, text: str) -> array:
    """The ids of a whole text; the special token counts as one where the text spells it out.

    A long run of white space is one piece by itself, but for its last character,
    which belongs to the word behind it.
    """
    ids = array("I")
    for number, part in enumerate(text.split(SPECIAL_TOKEN)):
        if number:
            ids.append(SPECIAL_ID)
        start = 0
        for run in _LONG_SPACE.finditer(part):
            end = run.end() - (run.end() < len(part))
            ids += array("I", encoding.encode_ordinary(part[start : run.start()]))
            ids += array("I", encoding._encode_single_piece(part[run.start() : end]))
            start = end
        ids += array("I", encoding.encode_ordinary(part[start:]))
    return ids


class Packer:
    """Packs the pieces of one task; `sequences` receives (window, [(document, start, tokens), ...])."""

    def __init__(self, tiers: Sequence[int] = TIERS) -> None:
        self.tiers = tuple(tiers)
        self.pools: dict[int, deque] = {t: deque() for t in tiers}
        self.held = 0  # tokens in the pools
        self.sequences: deque = deque()

    def add(self, document: int, tokens: array) -> None:
        longest, start = self.tiers[0], 0
        while len(tokens) - start >= longest:
            self.sequences.append((longest, [(document, start, tokens[start : start + longest])]))
            start += longest
        self.held += len(tokens) - start
        self._route((document, start, tokens[start:]))

    def waiting(self) -> int:
        return sum(map(len, self.pools.values()))

    def _route(self, piece: tuple[int, int, array]) -> None:
        if piece[2]:
            self.pools[min(t for t in self.tiers if t >= len(piece[2]))].append(piece)

    def _next(self, gap: int) -> tuple[int, int, array] | None:
        """A piece for the gap: from the longest tier that fits, else one to cut from the shortest tier."""
        fitting = [t for t in self.tiers if t <= gap and self.pools[t]]
        larger = [t for t in reversed(self.tiers) if self.pools[t]]
        return self.pools[(fitting or larger)[0]].popleft() if larger else None

    def _fill(self, window: int, piece: tuple[int, int, array] | None) -> None:
        pieces, gap = [], window
        while piece:
            document, start, tokens = piece
            pieces.append((document, start, tokens[:gap]))
            self._route((document, start + gap, tokens[gap:]))
            gap -= len(pieces[-1][2])
            piece = self._next(gap) if gap else None
        self.held -= window - gap
        self.sequences.append((window, pieces))

    def pack(self, last: bool = False) -> None:
        """Pack what waits; all but the `last` call leave a rest, so that every window is full."""
        for window in self.tiers:
            while self.pools[window] and self.held >= 2 * self.tiers[0]:
                self._fill(window, self.pools[window].popleft())
        while last and self.held:
            window = next((t for t in self.tiers if t <= self.held), self.tiers[-1])
            self._fill(window, self._next(window))


def packed(
    docs: DataFrame,
    ranks: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_token: int = 0,
    step_tokens: int = 65536,
    tiers: Sequence[int] = TIERS,
) -> DataFrame:
    """One row per piece of a document in a sequence.

    Columns: the id, `start` and `length` in the document's tokens, `tokens` (the ids
    as little-endian unsigned 32-bit integers), `doc_tokens` (with the `end_token` that
    closes each document), `sequence_id`, `offset` in the sequence, `window` (the
    sequence's length with padding) and `step_group` (sequences of one length that
    hold `step_tokens` tokens together).  `ranks` is the path of a .tiktoken file on
    the submitting machine, by default byte_bpe_50k.tiktoken in the folder named by
    TOKENIZER_DIR.  Null and empty texts have the end token alone.  Rows without an id
    and repeated rows are packed like others; an empty table gives no rows.
    """
    merges = read_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    shared = docs.sparkSession.sparkContext.broadcast(merges)
    source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    names = ["id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset", "window", "step_group"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        first_id = TaskContext.get().partitionId() << 36
        packer, known, number, steps = Packer(tiers), {}, 0, dict.fromkeys(tiers, 0)

        def finished() -> Iterator[pa.RecordBatch]:
            nonlocal number
            rows = []
            while packer.sequences:
                window, pieces = packer.sequences.popleft()
                length = sum(len(p[2]) for p in pieces)
                window = window if length == window else tiers[0]
                group = first_id + steps[window] * window // step_tokens * len(tiers) + tiers.index(window)
                offset = 0
                for document, start, tokens in pieces:
                    own_id, total = known[document]
                    if start + len(tokens) == total:
                        del known[document]
                    place = (first_id + number, offset, window, group)
                    rows.append((own_id, start, len(tokens), tokens.tobytes(), total, *place))
                    offset += len(tokens)
                number += 1
                steps[window] += 1
                if len(rows) >= 5000 or (rows and not packer.sequences):
                    columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, names=names)
                    rows = []

        document = 0
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                for own_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    tokens = token_ids(encoding, text or "")
                    tokens.append(end_token)
                    known[document] = (own_id, len(tokens))
                    packer.add(document, tokens)
                    document += 1
                if packer.waiting() > WAITING_PIECES:
                    packer.pack()
                yield from finished()
        packer.pack(last=True)
        yield from finished()

    schema = (
        "id bigint, start bigint, length bigint, tokens binary, doc_tokens bigint, "
        "sequence_id bigint, offset bigint, window int, step_group bigint"
    )
    return source.mapInArrow(run, schema).withColumnRenamed("id", id_col)
