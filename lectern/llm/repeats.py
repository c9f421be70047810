"""Removing passages that repeat anywhere in a corpus, by recompression.

A passage of `window` consecutive words is removed wherever its words also start at
another place.  Comparing every window with every other would move eight bytes per
word of the corpus; recompression finds the few places worth comparing.

Naming.  Every word is named by a hash of its bytes.  Runs of one word are replaced by a
name, then neighbouring names by a name for the pair, over several levels.  Whether two neighbours pair depends on their
names alone, and a name is a hash of what it stands for, so it is the same in every
document without a shared dictionary.  Equal passages therefore carry the same names
inside; only names near their ends can depend on the words around them.

Round 1.  Every window is known by a high-level name well inside it, chosen by the
window's own words.  Spark counts these names over the corpus.  A window whose name
occurs once is unique.  Windows without an inner name, such as those inside a long
run of one word, go to round 2 at once.

Round 2.  The remaining windows are named by all of their words with two independent names
of 64 bits each, and Spark counts those pairs.  Windows that share both are removed.

Text moves between tasks once, packed into blocks of compressed documents, and the
joins of both rounds reuse it.  Each block sends a name once, however often it holds
it, so a passage in a third of all documents costs one name per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.tables import saved

WINDOW = 35
LEVELS = 5

#: Bytes of text in a block, except where one document is longer.
BLOCK_BYTES = 4_000_000

#: Blocks for which one more part of the names is compared on its own; a block sends 6 MB of names at most.
BLOCKS_PER_BUCKET = 16

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIXER = np.uint64(0xBF58476D1CE4E5B9)
_BASE = np.uint64(0x5851F42D4C957F2D)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIXER
    return x ^ (x >> np.uint64(31))


def _join(left: np.ndarray, right: np.ndarray, salt: int) -> np.ndarray:
    """The name of a pair, other than that of the same two swapped."""
    return _mix(left * _GOLDEN + (right ^ (right >> np.uint64(29))) * _BASE + np.uint64(salt))


def _word_names(raw: bytes) -> np.ndarray:
    """Two independent 64-bit names for every word, the halves of a 128-bit hash of its bytes."""
    words = pa.array(raw.split(), pa.binary()).dictionary_encode()
    names = b"".join(map(xxhash.xxh3_128_digest, words.dictionary.to_pylist()))
    return np.frombuffer(names, np.uint64).reshape(-1, 2).T[:, words.indices.to_numpy()]


class Block:
    """Documents as one array of bytes, with the place and the name of every word."""

    def __init__(self, texts: list[bytes]) -> None:
        joined = b" ".join([*texts, b""])
        self.raw = np.frombuffer(joined, np.uint8)
        self.space = (self.raw == 32) | ((self.raw >= 9) & (self.raw <= 13))
        edges = np.flatnonzero(np.diff(np.r_[True, self.space].view(np.int8)))
        self.starts, self.ends = edges[::2], edges[1::2]
        ends = np.cumsum([len(t) + 1 for t in texts])
        self.text_ends = ends
        self.word_ends = np.searchsorted(self.starts, ends)  # of each document
        self.words, self.second_names = _word_names(joined)

    def window_starts(self, window: int) -> np.ndarray:
        """The words at which a window within one document starts."""
        last = np.repeat(self.word_ends, np.diff(np.r_[0, self.word_ends]))
        place = np.arange(len(self.words))
        return place[place + window <= last]


def window_names(words: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Names of whole windows, built from those of 1, 2, 4, ... words."""
    name, width, at = None, 1, 0
    power = words
    while window:
        if window & 1:
            part = power[starts + at]
            name = part if name is None else _join(name, part, 7)
            at += width
        window >>= 1
        if window:
            power = np.r_[_join(power[:-width], power[width:], width), power[len(power) - width :]] if len(power) > width else power
            width *= 2
    return name


def inner_names(
    words: np.ndarray, starts: np.ndarray, window: int, levels: int = LEVELS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """High-level names of a text; for each window the position of one inside it, and whether it has one.

    Which name a window has depends on its words only: names that could reach over
    its ends are left out at every level.
    """
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool)
    first = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])  # runs of one word
    run = np.cumsum(np.r_[True, words[1:] != words[:-1]]) - 1
    length = np.diff(np.r_[first, len(words)])
    names = np.where(length > 1, _join(words[first], length.astype(np.uint64), 3), words[first])
    low, high = run[starts] + 1, run[starts + window - 1]  # inner names: low to high - 1
    for level in range(levels):
        right = (_mix(names + np.uint64(level + 11)) >> np.uint64(63)).astype(bool)  # may join the name before it
        joins = np.r_[~right[:-1] & right[1:], False]
        begins = np.r_[True, ~joins[:-1]]
        place = np.r_[np.cumsum(begins) - 1, begins.sum()]
        after = np.r_[right, False]
        before = np.r_[False, ~right]
        low = place[np.minimum(np.arange(len(names) + 1) + after, len(names))][low]
        high = place[np.arange(len(names) + 1) - before][high]
        kept = np.flatnonzero(begins)
        joined = joins[kept]
        length = np.add.reduceat(length, kept)
        names = np.where(joined, _join(names[kept], names[np.minimum(kept + 1, len(names) - 1)], level + 17), names[kept])
    found = low < high
    best = np.minimum(low, len(names) - 1)
    for step in (1, 2, 3):  # the longest of the first inner names tells most
        other = np.minimum(low + step, len(names) - 1)
        best = np.where((low + step < high) & (length[other] > length[best]), other, best)
    return names, best, found


def _packed_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents (id, text) into blocks (block, ids, sizes, data)."""
    number = TaskContext.get().partitionId() << 32
    compressor = zstandard.ZstdCompressor(level=1)
    ids: list = []
    texts: list[bytes] = []
    held = 0

    def block() -> pa.RecordBatch:
        data = [[number], [ids], [[len(t) for t in texts]], [compressor.compress(b"".join(texts))]]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        columns = [pa.array(d, k) for d, k in zip(data, kinds, strict=True)]
        return pa.RecordBatch.from_arrays(columns, names=["block", "ids", "sizes", "data"])

    for batch in batches:
        for start in range(0, batch.num_rows, 200):
            part = batch.slice(start, 200)
            for own_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                ids.append(own_id)
                texts.append(text or b"")
                held += len(texts[-1])
                if held >= BLOCK_BYTES:
                    yield block()
                    number, ids, texts, held = number + 1, [], [], 0
    if ids:
        yield block()


def _opened(sizes: list[int], data: bytes) -> list[bytes]:
    raw = zstandard.ZstdDecompressor().decompress(data, max_output_size=max(1, sum(sizes)))
    ends = np.cumsum(sizes).tolist()
    return [raw[end - size : end] for end, size in zip(ends, sizes, strict=True)]


def _sent(names: np.ndarray, buckets: int) -> tuple[list[tuple[int, bytes]], np.ndarray, np.ndarray]:
    """Distinct names, rows of one or two numbers, by bucket; how often each occurs here; where each went."""
    order = np.lexsort(names.T[::-1])
    ordered = names[order]
    new = np.r_[True, (ordered[1:] != ordered[:-1]).any(axis=1)][: len(names)]
    place = np.empty(len(names), np.int64)
    place[order] = np.cumsum(new) - 1
    distinct = ordered[new]
    bucket = ((distinct[:, 0] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    ends = (np.flatnonzero(np.diff(bucket, append=-1)) + 1).tolist()
    parts = [(int(bucket[a]), distinct[a:b].tobytes()) for a, b in zip([0, *ends], ends, strict=False)]
    return parts or [(0, b"")], np.bincount(place, minlength=len(distinct)), place  # a block without names has a part, too


def _shared(names: DataFrame, width: int) -> DataFrame:
    """Per block, which of the names it sent occur in other blocks as well.

    Takes and returns one row per block and bucket: `names` in, `shared` (one byte each) out.
    A name has `width` numbers.
    """

    def compare(group: pa.Table) -> pa.Table:
        parts = [np.frombuffer(b, np.uint64).reshape(-1, width) for b in group["names"].to_pylist()]
        every = np.concatenate(parts)
        order = np.lexsort(every.T[::-1])
        every = every[order]
        same = np.r_[False, (every[1:] == every[:-1]).all(axis=1), False]
        shared = np.empty(len(every), np.uint8)
        shared[order] = (same[1:] | same[:-1])[: len(every)]
        found = [part.tobytes() for part in np.split(shared, np.cumsum([len(p) for p in parts])[:-1])]
        return pa.table({"block": group["block"], "bucket": group["bucket"], "shared": pa.array(found, pa.binary())})

    return names.groupBy("bucket").applyInArrow(compare, "block bigint, bucket int, shared binary")


def _per_block(shared: DataFrame, name: str) -> DataFrame:
    parts = F.array_sort(F.collect_list(F.struct("bucket", "shared")))
    return shared.groupBy("block").agg(parts["shared"].alias(name))


def _flags(parts: list[bytes], number: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For every name of a block whether it occurs more than once anywhere."""
    return ((np.frombuffer(b"".join(parts), np.uint8) > 0) | (number > 1))[place]


class _Rounds:
    """What both rounds recompute about a block."""

    def __init__(self, sizes: list[int], data: bytes, window: int, buckets: int) -> None:
        self.block = Block(_opened(sizes, data))
        self.window, self.buckets = window, buckets
        self.starts = self.block.window_starts(window)
        names, self.name_at, self.has_name = inner_names(self.block.words, self.starts, window)
        used = np.zeros(len(names), bool)
        used[self.name_at[self.has_name]] = True
        self.used = np.cumsum(used) - 1
        self.first = _sent(names[used][:, None], buckets)

    def second(self, first: list[bytes]) -> tuple[np.ndarray, tuple]:
        """Windows left after round 1, and their whole names."""
        open_ = ~self.has_name
        open_[self.has_name] = _flags(first, *self.first[1:])[self.used[self.name_at[self.has_name]]]
        starts = self.starts[open_]
        names = np.zeros((0, 2), np.uint64)
        if len(starts):
            names = np.stack([window_names(w, starts, self.window) for w in (self.block.words, self.block.second_names)], axis=1)
        return starts, _sent(names, self.buckets)

    def removed(self, first: list[bytes], second: list[bytes]) -> np.ndarray:
        """For every word whether a repeated window covers it."""
        starts, sent = self.second(first)
        starts = starts[_flags(second, *sent[1:])]
        change = np.zeros(len(self.block.words) + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + self.window, -1)
        return np.cumsum(change[:-1]) > 0


def _kept_texts(block: Block, removed: np.ndarray) -> list[bytes]:
    """Each document's kept words joined by one space."""
    keep = np.zeros(len(block.raw) + 1, np.int8)
    keep[block.starts[~removed]] += 1
    keep[block.ends[~removed] + 1] -= 1  # with the white space behind the word
    keep = np.cumsum(keep[:-1], dtype=np.int8).astype(bool)
    raw = np.where(block.space, np.uint8(32), block.raw)[keep].tobytes()
    ends = np.cumsum(keep)[block.text_ends - 1].tolist()
    return [raw[a : max(a, b - 1)] for a, b in zip([0, *ends[:-1]], ends, strict=True)]


def without_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, buckets: int | None = None
) -> DataFrame:
    """One row per document: its id, n_words, n_removed and `kept`, the remaining text.

    Words are runs of anything but ASCII white space.  A word is removed if a window of
    `window` words of its document covers it whose words also start anywhere else, in
    the same document or another.  What remains is joined by single spaces.  Null and
    empty texts have no words; of repeated rows, no window is unique.  Rows without an
    id are treated like others; an empty table gives no rows.  Windows are compared by
    names of 128 bits.  `buckets` is the number of parts that names are compared in.  By
    default it grows with the text, so that a part fits in a task at any size; there is
    at least one per shuffle partition.
    """
    spark = docs.sparkSession
    plain = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    packed = plain.mapInArrow(_packed_blocks, "block bigint, ids array<bigint>, sizes array<bigint>, data binary")
    blocks = saved(packed, "text-blocks")
    buckets = buckets or max(int(spark.conf.get("spark.sql.shuffle.partitions")), blocks.count() // BLOCKS_PER_BUCKET)
    sent = "block bigint, bucket int, names binary"

    def rows(block: int, parts: list[tuple[int, bytes]]) -> pa.RecordBatch:
        columns = [[block] * len(parts), *zip(*parts, strict=True)]
        columns = [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int32(), pa.binary()), strict=True)]
        return pa.RecordBatch.from_arrays(columns, names=["block", "bucket", "names"])

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield batch.slice(i, 1).to_pylist()[0]

    def first_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in opened(batches):
            yield rows(row["block"], _Rounds(row["sizes"], row["data"], window, buckets).first[0])

    def second_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in opened(batches):
            found = _Rounds(row["sizes"], row["data"], window, buckets)
            yield rows(row["block"], found.second(row["first"])[1][0])

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n_words", "n_removed", "kept"]
        for row in opened(batches):
            found = _Rounds(row["sizes"], row["data"], window, buckets)
            removed = found.removed(row["first"], row["second"])
            ends = found.block.word_ends
            gone = np.r_[0, np.cumsum(removed)][np.r_[0, ends]]
            columns = [
                pa.array(row["ids"], pa.int64()),
                pa.array(np.diff(np.r_[0, ends]).astype(np.int64)),
                pa.array(np.diff(gone).astype(np.int64)),
                pa.array(_kept_texts(found.block, removed), pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    first = saved(_per_block(_shared(blocks.select("block", "sizes", "data").mapInArrow(first_round, sent), 1), "first"), "round-1")
    with_first = blocks.join(first, "block")
    second = _per_block(_shared(with_first.select("block", "sizes", "data", "first").mapInArrow(second_round, sent), 2), "second")
    both = with_first.join(saved(second, "round-2"), "block").select("block", "ids", "sizes", "data", "first", "second")
    result = both.mapInArrow(cleaned, "id bigint, n_words bigint, n_removed bigint, kept binary")
    return result.select(F.col("id").alias(id_col), "n_words", "n_removed", F.col("kept").cast("string").alias("kept"))
