"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A document's fingerprint has 64 bits, each the majority vote of its word shingles'
hashes.  Documents whose fingerprints differ in at most 3 bits are linked, and
linked documents form one group.

Candidates.  The 64 bits fall into three segments of 22, 21 and 21 bits.  The
binary Golay code decodes a segment to the codewords at most 4 bits away (1 or 6
of them); two segments that differ in at most 2 bits share one.  If 3 bits differ
in all, then either some segment is equal and the one after it differs in at most
2 bits, which is one key (equal segment, shared codeword), or each segment differs
in exactly one bit, so that one half of each is equal, which is one of 8 keys made
of halves.  About 24 keys of over 30 bits per distinct fingerprint thus meet every
linked pair, and every meeting is verified bit by bit.

Copies.  Only distinct fingerprints are compared, so any number of equal documents
costs one.  Fingerprints that meet under a key are linked by a spanning forest and
never as all pairs.  Where too many meet, they are split once more: of four parts of 16
bits, two fingerprints at most 3 bits apart have one in common.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.components import connected_components
from lectern.llm.tables import KEY_NAMES, map_texts, row_key, rows_with_keys, saved

MAX_DISTANCE = 3

#: Fingerprints under one key that a task links; more are split first.
CROWD = 20_000

#: Times that a crowded key is split, each time by other parts.
_SPLITS = 3

#: Generator polynomial of the binary Golay code of length 23.
GOLAY_GENERATOR = 0b101011100011

#: First bit and width of each fingerprint segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The unsigned SimHash of a text; 0 where it has no words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Repeated shingles vote repeatedly; a text shorter than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    total = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64, total)
    votes = np.zeros(64, np.int64)
    for start in range(0, total, 8192):
        bits = np.unpackbits(hashes[start : start + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, keep: list[str], text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """The `keep` columns of every row and its `fingerprint` (the 64 bits as a signed long)."""

    def run(texts: list[str | None]) -> list[pa.Array]:
        marks = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        return [pa.array(marks.view(np.int64))]

    return map_texts(docs, keep, text_col, "fingerprint bigint", run)


@lru_cache(maxsize=1)
def _golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits; per syndrome, up to 6 error patterns and their number."""
    upper = np.arange(4096, dtype=np.int64) << 11
    for bit in range(22, 10, -1):
        upper = np.where(upper >> bit & 1, upper ^ (GOLAY_GENERATOR << (bit - 11)), upper)
    errors = np.zeros((2048, 6), np.int64)
    number = np.zeros(2048, np.int64)
    for weight in range(5):
        for bits in combinations(range(23), weight):
            pattern = sum(1 << b for b in bits)
            syndrome = (pattern & 2047) ^ int(upper[pattern >> 11])
            errors[syndrome, number[syndrome]] = pattern
            number[syndrome] += 1
    return upper, errors, number


def nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For 23-bit words, the 12-bit indices of the codewords within 4 bits.

    Returns the position of the word and the codeword's index, one pair per codeword.
    """
    upper, errors, number = _golay_tables()
    syndrome = (words & 2047) ^ upper[words >> 11]
    position = np.repeat(np.arange(len(words)), number[syndrome])
    nth = np.arange(len(position)) - np.repeat(np.cumsum(number[syndrome]) - number[syndrome], number[syndrome])
    return position, (words[position] ^ errors[syndrome[position], nth]) >> 11


def candidate_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which any two fingerprints at most 3 bits apart meet.

    Takes unsigned fingerprints; returns positions and 64-bit keys.
    """
    parts = [(prints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    positions, keys = [], []
    for i, part in enumerate(parts):
        position, codeword = nearby_codewords(parts[(i + 1) % 3])
        positions.append(position)
        keys.append((i << 40) | (part[position] << 12) | codeword)
    for choice in range(8):
        key = np.full(len(prints), 8 + choice, np.int64)
        for i, part in enumerate(parts):
            key = key << 11 | (part >> 11 if choice >> i & 1 else part & 2047)
        positions.append(np.arange(len(prints)))
        keys.append(key)
    return np.concatenate(positions), np.concatenate(keys)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = batch.column(0).to_numpy(zero_copy_only=False)
        position, key = candidate_keys(marks.view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(marks[position])], names=["key", "fingerprint"])


def spanning_links(members: np.ndarray, max_distance: int = MAX_DISTANCE) -> tuple[list[int], list[int]]:
    """Links that connect the members at most `max_distance` bits apart, one per member at most.

    Walks from each member to those not reached yet; a dense group is reached from
    its first members, so the work stays far below all pairs.
    """
    left, right, rest = [], [], members
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            near = np.bitwise_count(rest ^ one) <= max_distance
            if near.any():
                found = rest[near].tolist()
                left += [int(one)] * len(found)
                right += found
                queue += [members.dtype.type(x) for x in found]
                rest = rest[~near]
    return left, right


def _linking(crowd: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links (a, b) within each run of equal keys; the rows come sorted by key.

    Fingerprints of longer runs than `crowd` come back as they are, with their key and no b.
    """

    def rows(a: list[np.ndarray], b: list[np.ndarray], keys: np.ndarray, alone: np.ndarray) -> pa.RecordBatch:
        left, right = (np.concatenate([np.zeros(0, np.uint64), *x]).view(np.int64) for x in (a, b))
        columns = [
            pa.array(np.concatenate([left, alone])), pa.concat_arrays([pa.array(right), pa.nulls(len(alone), pa.int64())]),
            pa.concat_arrays([pa.nulls(len(left), pa.int64()), pa.array(keys)]),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["a", "b", "key"])

    def links(keys: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
        sizes = np.diff(np.r_[starts, len(keys)])
        bits = marks.view(np.uint64)
        pair = starts[sizes == 2]
        pair = pair[np.bitwise_count(bits[pair] ^ bits[pair + 1]) <= MAX_DISTANCE]
        left, right = [bits[pair]], [bits[pair + 1]]
        crowded = np.repeat(sizes > crowd, sizes)
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
            if size <= crowd:
                a, b = spanning_links(bits[start : start + size])
                left.append(np.array(a, np.uint64))
                right.append(np.array(b, np.uint64))
        return rows(left, right, keys[crowded], marks[crowded])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys = held_marks = np.zeros(0, np.int64)
        passing = None  # the crowded key whose fingerprints are being passed on
        for batch in batches:
            keys = np.concatenate([held_keys, batch.column(0).to_numpy(zero_copy_only=False)])
            marks = np.concatenate([held_marks, batch.column(1).to_numpy(zero_copy_only=False)])
            if passing is not None:
                end = np.searchsorted(keys, passing, "right")
                yield rows([], [], keys[:end], marks[:end])
                keys, marks = keys[end:], marks[end:]
            last = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            yield links(keys[:last], marks[:last])
            held_keys, held_marks = keys[last:], marks[last:]
            if len(held_keys):
                passing = None
            if len(held_keys) > crowd:
                passing = held_keys[0]
                yield rows([], [], held_keys, held_marks)
                held_keys = held_marks = np.zeros(0, np.int64)
        yield links(held_keys, held_marks)

    return run


def _split(level: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """New keys for crowded ones (key, fingerprint): each with one of four parts of the fingerprint."""
    order = [(b * (2 * level + 5)) % 64 for b in range(64)]  # other bits belong together at each level
    masks = [np.uint64(sum(1 << b for b in order[i : i + 16])) for i in range(0, 64, 16)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, marks = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            # keys that fall together by chance only bring fingerprints together that are then compared
            own = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            mixed = [(own ^ ((marks.view(np.uint64) & mask) + mask) * np.uint64(0xBF58476D1CE4E5B9)) for mask in masks]
            columns = [pa.array(np.concatenate(mixed).view(np.int64)), pa.array(np.tile(marks, 4))]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "fingerprint"])

    return run


def fingerprint_links(distinct: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints at most 3 bits apart.

    Not every such pair is returned, but every such pair is connected.
    """
    schema = "key bigint, fingerprint bigint"
    keyed, links = distinct.select("fingerprint").mapInArrow(_keyed, schema), None
    for level in range(_SPLITS + 1):
        ordered = keyed.repartition("key").sortWithinPartitions("key")
        limit = crowd if level < _SPLITS else 1 << 62
        found = saved(ordered.mapInArrow(_linking(limit), "a bigint, b bigint, key bigint"), "fingerprint-links")
        pairs = found.where("b is not null").select("a", "b")
        links = pairs if links is None else links.unionByName(pairs)
        crowded = found.where("b is null").select("key", F.col("a").alias("fingerprint"))
        if crowded.isEmpty():
            break
        keyed = crowded.mapInArrow(_split(level), schema)
    return links.distinct()


def _grouped(docs: DataFrame, keep: list[str], id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """The `keep` columns of every row, its fingerprint, `component_id` and `_root_`, which is never null."""
    marks = saved(fingerprints(docs, keep, text_col, shingle_words), "fingerprints")
    smallest = marks.groupBy("fingerprint").agg(F.min(id_col).alias("_first_"))
    roots = saved(connected_components(fingerprint_links(smallest)), "fingerprint-groups")
    rooted = smallest.join(roots, smallest["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "_first_", F.coalesce("root", "fingerprint").alias("_root_")
    )
    groups = rooted.groupBy("_root_").agg(F.min("_first_").alias("component_id"))
    return marks.join(rooted.join(groups, "_root_").drop("_first_"), "fingerprint")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3
) -> DataFrame:
    """One row per document: its id, `fingerprint` and the group it belongs to.

    `component_id` is the smallest id among the documents that can be reached over
    links; a document without links has its own.  Null and blank texts have the
    fingerprint 0 and are linked like others.  Rows without an id are grouped too,
    and a group in which no row has one has a null `component_id`.  Repeated rows
    give repeated results; an empty table gives none.  Other columns are not read.
    """
    grouped = _grouped(docs, [id_col], id_col, text_col, shingle_words)
    return grouped.select(id_col, "fingerprint", "component_id")


def without_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3
) -> DataFrame:
    """The documents with all their columns, one of each group: that with the smallest id."""
    keyed = docs.select(F.col(id_col).alias("_id_"), F.col(text_col).alias("_text_"), *row_key(id_col, text_col))
    grouped = _grouped(keyed, ["_id_", *KEY_NAMES], "_id_", "_text_", shingle_words)
    order = F.struct(F.col("_id_").isNull(), "_id_", *KEY_NAMES)
    first = grouped.groupBy("_root_").agg(F.min(order).alias("first")).select("first.*")
    return rows_with_keys(docs, first, [id_col, text_col], one_each=True)
