"""Scoring texts by a probabilistic suffix tree that the corpus itself trains.

The probability of a token depends on the words before it: on as many of them as pay.
A context is a node of the tree if knowing it, instead of its last words only, makes the
tokens behind it likelier, each judged without its own occurrence.  A token is scored in
the longest context of the tree that stands before it.  A context's counts are smoothed
towards the distribution of its last words, the empty context's towards unseen words.

Tokens become numbers once, in blocks of a few MB of text, which stay where they are.
For each length of context, every block sends its distinct word sequences with their
counts; buckets of sequences are summed up in parallel and each block gets back the
totals of what it sent.  The gain of every context is summed up in the same way.  Neither
the counts nor the tree ever have to fit in one task, and a sequence costs one number per
block however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.tables import saved

#: Words in the longest context.
MAX_CONTEXT = 2

#: A context is tested if the training texts have it so many times.
LEAST_COUNT = 4

#: How many occurrences the distribution of a context's last words counts for.
PRIOR_COUNT = 100.0

#: Bytes of text in a block, except where one document is longer.
BLOCK_BYTES = 4_000_000

#: Blocks for which one more bucket of sequences is summed up on its own.
BLOCKS_PER_BUCKET = 4

#: The end of a text; no word holds a space.
_END = b" "
_BLOCK = "block bigint, ids array<bigint>, training array<boolean>, sizes array<bigint>, words binary, tokens binary"


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed numbers, first all their first bytes, then all second ones and so on."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T
    return zstandard.ZstdCompressor(level=3).compress(planes.tobytes())


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _numbers(parts: list[bytes]) -> np.ndarray:
    return np.concatenate([np.zeros(0), *(_unpacked(p, np.float64) for p in parts)])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents (id, text, training) into blocks of numbered tokens."""
    number = TaskContext.get().partitionId() << 32
    ids, training, sizes, tokens, held = [], [], [], [], 0

    def block() -> pa.RecordBatch:
        encoded = pa.array(tokens, pa.binary()).dictionary_encode()
        words = np.array([xxhash.xxh3_64_intdigest(w) for w in encoded.dictionary.to_pylist()], np.uint64)
        indices = encoded.indices.to_numpy()
        frequent = np.argsort(-np.bincount(indices), kind="stable")  # gets the small numbers, which pack well
        rank = np.empty(len(words), np.int32)
        rank[frequent] = np.arange(len(words))
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
        columns = [[number], [ids], [training], [sizes], [words[frequent].tobytes()], [_packed(rank[indices])]]
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
        return pa.RecordBatch.from_arrays(arrays, names=["block", "ids", "training", "sizes", "words", "tokens"])

    for batch in batches:
        for start in range(0, batch.num_rows, 200):
            for own_id, text, trains in zip(*(c.to_pylist() for c in batch.slice(start, 200).columns), strict=True):
                before = len(tokens)
                tokens += (text or b"").lower().split()
                tokens.append(_END)
                ids.append(own_id)
                training.append(bool(trains))
                sizes.append(len(tokens) - before)
                held += len(text or b"") + 1
                if held >= BLOCK_BYTES:
                    yield block()
                    number, ids, training, sizes, tokens, held = number + 1, [], [], [], [], 0
    if ids:
        yield block()


def _followed(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Names of sequences that are one word longer than their context."""
    x = context * np.uint64(0x9E3779B97F4A7C15) + (word ^ (word >> np.uint64(32)))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(31))


class _Sums:
    """Numbers by key that a block sends, and where the totals go that come back."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray) -> None:
        self.keys, self.place = np.unique(keys, return_inverse=True)
        self.values = np.bincount(self.place, weights, len(self.keys))


class _Block:
    """What is known about the tokens of a block once the totals of `rounds` have come back."""

    def __init__(self, row: dict, rounds: list[list[bytes]], known: tuple[int, int], longest: int, least: int, prior: float) -> None:
        self.row, self.longest, self.least, self.prior = row, longest, least, prior
        tokens = _unpacked(row["tokens"], np.int32)
        self.sizes = np.array(row["sizes"])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.at = np.arange(len(tokens)) - np.repeat(self.starts, self.sizes)  # words before the token
        self.trains = np.repeat(np.array(row["training"], bool), self.sizes).astype(float)
        self.names = [np.frombuffer(row["words"], np.uint64)[tokens]]  # of the sequences of 1, 2, ... words that end with each token
        self.used = [np.arange(len(tokens))]
        self.counts = []  # of these sequences in the training texts
        for answers in rounds[: longest + 1]:
            counts = np.zeros(len(tokens))
            sent = self.to_send()
            counts[self.used[-1]] = _numbers(answers)[sent.place]
            self.counts.append(counts)
        if len(rounds) > longest:
            self._weigh(*known)
        if len(rounds) > longest + 1:
            self.pays = _numbers(rounds[longest + 1]) > 0

    def to_send(self) -> _Sums:
        """The sequences that are one word longer than those counted, where the words before the last are frequent enough."""
        size = len(self.counts)
        if size:
            used = np.flatnonzero(self.at >= size)
            used = used[self.counts[-1][used - 1] >= self.least]
            names = np.zeros(len(self.at), np.uint64)
            names[used] = _followed(self.names[-1][used - 1], self.names[0][used])
            self.names.append(names)
            self.used.append(used)
        return _Sums(self.names[size][self.used[size]], self.trains[self.used[size]])

    def _weigh(self, total: int, distinct: int) -> None:
        """Each token's probability by length of context, and the gain of every context."""
        chance = (self.counts[0] + 1) / (total + distinct + 1)
        self.chances, self.tested, keys, gains = [chance], [], [], []
        for size in range(1, self.longest + 1):
            used = self.used[size]
            context, own = self.counts[size - 1][used - 1], self.counts[size][used]
            below = self.chances[-1][used]
            chance = self.chances[-1].copy()
            chance[used] = (own + self.prior * below) / (context + self.prior)
            self.chances.append(chance)
            trains = self.trains[used] > 0
            without = (own[trains] - 1 + self.prior * below[trains]) / (context[trains] - 1 + self.prior)
            gain = np.zeros(len(used))
            gain[trains] = np.log(without / below[trains])
            keys.append(self.names[size - 1][used - 1])
            gains.append(gain)
            self.tested.append(used)
        self.contexts = _Sums(np.concatenate(keys), np.concatenate(gains))
        short = self.contexts.values.astype(np.float32).view(np.uint32) & np.uint32(0xFFFFFF00)  # five digits, fewer bytes to send
        self.contexts.values = short.view(np.float32).astype(float)

    def scores(self) -> pa.RecordBatch:
        """Per document: tokens, known tokens, base score, score and mean length of context."""
        pays = self.pays[self.contexts.place]
        state = np.zeros(len(self.at), np.int64)
        for size, used in enumerate(self.tested, 1):
            state[used[pays[: len(used)] & (state[used] == size - 1)]] = size
            pays = pays[len(used) :]
        chance = np.array(self.chances)[state, np.arange(len(state))]
        per_text = lambda x: np.add.reduceat(x, self.starts)
        columns = [
            pa.array(self.row["ids"], pa.int64()), pa.array(self.row["training"], pa.bool_()), pa.array(self.sizes),
            pa.array(per_text((self.counts[0] > 0).astype(np.int64))), pa.array(per_text(np.log10(self.chances[0]))),
            pa.array(per_text(np.log10(chance))), pa.array(per_text(state) / self.sizes),
        ]
        return pa.RecordBatch.from_arrays(columns, names=[f"c{i}" for i in range(len(columns))])


def _dealt(block: int, sent: _Sums, buckets: int) -> pa.RecordBatch:
    """Keys, as steps from one to the next, with their values: one row per bucket that gets any."""
    bucket = ((sent.keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    ends = np.flatnonzero(np.diff(bucket, append=-1)) + 1
    rows = list(zip(np.r_[0, ends].tolist(), ends.tolist(), strict=False))
    keys = [_packed(np.diff(sent.keys[a:b], prepend=np.uint64(0))) for a, b in rows]
    columns = [[block] * len(rows), [int(bucket[a]) for a, _ in rows], keys, [_packed(sent.values[a:b]) for a, b in rows]]
    arrays = [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.binary()), strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names=["block", "bucket", "keys", "values"])


def _summed(group: pa.Table, only_signs: bool) -> pa.Table:
    """The totals of a bucket's keys, or their signs, for every block that sent them, and how many are positive."""
    keys = [np.cumsum(_unpacked(k, np.uint64)) for k in group["keys"].to_pylist()]
    values = _numbers(group["values"].to_pylist())
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(place, values, len(distinct))
    found = int((totals > 0).sum())
    totals = np.sign(totals) if only_signs else totals
    parts = np.split(totals[place], np.cumsum([len(k) for k in keys])[:-1])
    return pa.table({
        "block": group["block"], "bucket": group["bucket"], "totals": pa.array([_packed(p) for p in parts], pa.binary()),
        "found": pa.array([found] + [0] * (len(parts) - 1), pa.int64()),
    })


def suffix_tree_scores(
    docs: DataFrame,
    training: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_context: int = MAX_CONTEXT,
    least_count: int = LEAST_COUNT,
    prior_count: float = PRIOR_COUNT,
) -> DataFrame:
    """One row per document: its log10 probability under a model of the `training` documents.

    Tokens are the words, runs of anything but ASCII white space with A-Z in lower case,
    and one end per text.  Columns: the id; `trained`, whether the document trains the
    model; n_tokens; n_known, tokens that training texts have; train_tokens, the tokens of
    all of them; base_score, by counts of single tokens; `score`, by the tree; and
    mean_context, the words of context that its tokens were scored in.

    Null and empty texts are just an end.  A document for which `training` is null does not
    train.  Without training texts all scores are 0.  Repeated rows train repeatedly and are
    scored alike; an empty table gives no rows.  Words and sequences are told apart by 64-bit
    hashes.
    """
    if max_context < 1:
        raise ValueError("max_context must be at least 1")
    spark = docs.sparkSession
    plain = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"), training.alias("t"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = plain.mapInArrow(_blocks, _BLOCK).repartition(parts, "block").persist(StorageLevel.DISK_ONLY)
    trained = F.aggregate(F.zip_with("sizes", "training", lambda n, t: F.when(t, n).otherwise(0)), F.lit(0).cast("bigint"), lambda a, b: a + b)
    number, total = blocks.agg(F.count("*"), F.sum(trained)).first()
    buckets = max(parts, number // BLOCKS_PER_BUCKET)
    known = (total or 0, 0)

    def opened(batches: Iterator[pa.RecordBatch], known: tuple[int, int]) -> Iterator[_Block]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                rounds = [row[f"round_{k}"] or [] for k in range(len(row)) if f"round_{k}" in row]
                yield _Block(row, rounds, known, max_context, least_count, prior_count)

    joined = blocks
    for i in range(max_context + 2):  # sequences of every length, then the gains of contexts
        last = i > max_context

        def send(batches: Iterator[pa.RecordBatch], known: tuple[int, int] = known, last: bool = last) -> Iterator[pa.RecordBatch]:
            for block in opened(batches, known):
                yield _dealt(block.row["block"], block.contexts if last else block.to_send(), buckets)

        sent = joined.mapInArrow(send, "block bigint, bucket bigint, keys binary, values binary")
        answers = sent.groupBy("bucket").applyInArrow(
            lambda group: _summed(group, last), "block bigint, bucket bigint, totals binary, found bigint"
        )
        totals = F.array_sort(F.collect_list(F.struct("bucket", "totals")))["totals"]
        answers = saved(answers.groupBy("block").agg(totals.alias(f"round_{i}"), F.sum("found").alias("found")), "token-totals")
        if i == 0:
            known = (known[0], answers.agg(F.sum("found")).first()[0] or 0)
        joined = joined.join(answers.drop("found"), "block", "left")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in opened(batches, known):
            yield block.scores()

    names = ["trained", "n_tokens", "n_known", "base_score", "score", "mean_context"]
    kinds = ["boolean", "bigint", "bigint", "double", "double", "double"]
    ddl = ", ".join(f"c{i} {k}" for i, k in enumerate(["bigint", *kinds]))
    found = saved(joined.mapInArrow(score, ddl), "text-scores").toDF(id_col, *names)
    blocks.unpersist()
    return found.select(id_col, *names[:3], F.lit(known[0]).cast("bigint").alias("train_tokens"), *names[3:])
