"""Document quality by a classifier and its site, in a hierarchical empirical Bayes model.

A logistic regression on cheap text measures, fitted on labelled documents, gives each
document's own evidence.  Its prior is the quality of the part of the site it comes from:
the mean over the documents under its path, shrunk toward the mean of its host, which is
shrunk toward the mean of all documents.  How strongly sparse sites are shrunk is estimated
from how much hosts and paths differ.  Where nothing else is known, the share of good
documents among the labelled ones counts.

Whether a document is toxic is a question of its own, as insults stand in ordinary
prose.  Words that toxic texts have significantly more often add up to a score, which a
second logistic regression turns into a probability.

Both are fitted on a bounded sample of the labelled documents, and one pass over all texts
then applies both.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.tables import KEY_NAMES, map_texts, row_key, rows_with_keys, saved

#: Labelled documents that the classifiers are fitted on, at most.
FIT_DOCUMENTS = 40_000

#: Likelihood ratio from which on a word counts as more frequent in toxic texts; chance reaches it once in 2,000 words.
SIGNIFICANT = 12.0

_GROUPS = {
    "upper": range(65, 91),
    "lower": range(97, 123),
    "digit": range(48, 58),
    "symbol": [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"?-()"],
    "stop": [ord("."), ord("?")],
    "space": [32, *range(9, 14)],
}
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def _words(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "surrogatepass").translate(_LETTERS).split()


def text_measures(text: str, words: list[bytes], distinct: int) -> list[float]:
    """Length, word length, shares of kinds of characters, and shares of repeated words."""
    raw = text.encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size, number = max(1, len(raw)), max(1, len(words))
    shares = [float(counts[list(group)].sum()) / size for group in _GROUPS.values()]
    neighbours = sum(map(eq, words, words[1:])) / number
    return [float(np.log1p(len(words))), len(raw) / number / 10, *shares, neighbours, distinct / number]


def _marks(words: set[bytes]) -> set[bytes]:
    """Words, and the first five bytes of each, which its inflected forms share."""
    return words | {b"~" + w[:5] for w in words}


def _sample(docs: DataFrame, labels: DataFrame, id_col: str, label_cols: list[str], size: int) -> DataFrame:
    """Labelled texts with their labels (label_0, label_1), at most `size` ids, chosen by hash."""
    label = lambda c: F.max(F.col(c).cast("double") if c in labels.columns else F.lit(None).cast("double"))
    known = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_id_"))
    known = known.agg(*[label(c).alias(f"label_{i}") for i, c in enumerate(label_cols)])
    chosen = known.orderBy(F.xxhash64("_id_"), "_id_").limit(size)  # so few that every task can have them
    return saved(docs.join(F.broadcast(chosen), "_id_").select("_text_", "label_0", "label_1"), "labelled-texts")


def _share(sample: DataFrame, label: str) -> float | None:
    """The share of texts with a label of 1, if both labels are there."""
    rate = sample.agg(F.avg(label)).first()[0]
    return None if rate is None or rate in (0.0, 1.0) else rate


def _fitted(sample: DataFrame, label: str, features: Column) -> LogisticRegressionModel:
    # so many steps are never taken: the fit ends when it no longer improves
    fit = LogisticRegression(featuresCol="x", labelCol="y", regParam=1e-4, maxIter=10_000)
    return fit.fit(saved(sample.where(F.col(label).isNotNull()).select(array_to_vector(features).alias("x"), F.col(label).alias("y")), "measures"))


def _quality_weights(sample: DataFrame) -> tuple[np.ndarray, float]:
    """Weights of the text measures and an offset, which give the evidence for good quality."""

    def run(texts: list[str | None]) -> list[pa.Array]:
        found = [text_measures(t or "", words := _words(t or ""), len(set(words))) for t in texts]
        return [pa.array(found, pa.list_(pa.float64()))]

    rate = _share(sample, "label_0")
    model = _fitted(map_texts(sample, ["label_0"], "_text_", "measures array<double>", run), "label_0", F.col("measures"))
    return model.coefficients.toArray(), float(model.intercept - np.log(rate / (1 - rate)))


def _toxic_words(sample: DataFrame, rate: float) -> dict[bytes, float]:
    """Words that are significantly more frequent in toxic texts, each with its log odds."""

    def run(texts: list[str | None]) -> list[pa.Array]:
        return [pa.array([list(_marks(set(_words(t or "")))) for t in texts], pa.list_(pa.binary()))]

    known = sample.where("label_1 is not null")
    texts, toxic = known.agg(F.count("*"), F.sum("label_1")).first()
    counted = map_texts(known, ["label_1"], "_text_", "words array<binary>", run).select("label_1", F.explode("words").alias("word"))
    counted = counted.groupBy("word").agg(F.count("*").cast("double").alias("n"), F.sum("label_1").alias("t"))
    part = lambda found, expected: F.when(found > 0, found * F.log(found / expected)).otherwise(0.0)
    n, t = F.col("n"), F.col("t")
    ratio = 2 * (
        part(t, n * rate) + part(n - t, n * (1 - rate))
        + part(toxic - t, (texts - n) * rate) + part(texts - n - toxic + t, (texts - n) * (1 - rate))
    )
    odds = F.log((t + 0.5) / (toxic + 1)) - F.log((n - t + 0.5) / (texts - toxic + 1))
    found = counted.where((t > n * rate) & (ratio >= SIGNIFICANT)).select("word", odds.alias("odds"))
    return {bytes(r.word): r.odds for r in found.collect()}  # no more than the sample has


def _log_odds(p: Column) -> Column:
    return F.log(p) - F.log(1 - p)


def _judged_texts(docs: DataFrame, keep: list[str], sample: DataFrame) -> tuple[DataFrame, float]:
    """Adds `evidence`, the log Bayes factor for good quality that the text alone gives, and `toxicity`.

    Also returns the share of good documents.
    """
    good, toxic = _share(sample, "label_0"), _share(sample, "label_1")
    weights, offset = _quality_weights(sample) if good else (None, 0.0)
    odds = _toxic_words(sample, toxic) if toxic else {}
    marked = set(odds)

    def run(texts: list[str | None]) -> list[pa.Array]:
        evidence, insults = [], []
        for text in texts:
            words = _words(text or "")
            distinct = set(words)
            score = offset if weights is None else weights @ text_measures(text or "", words, len(distinct)) + offset
            evidence.append(float(min(20.0, max(-20.0, score))))
            insults.append(sum(odds[w] for w in sorted(_marks(distinct) & marked)) if marked else 0.0)
        return [pa.array(evidence, pa.float64()), pa.array(insults, pa.float64())]

    added = "evidence double, insults double"
    toxicity = F.lit(0.0)
    if marked:
        model = _fitted(map_texts(sample, ["label_1"], "_text_", added, run), "label_1", F.array("insults"))
        toxicity = 1 / (1 + F.exp(-(F.col("insults") * float(model.coefficients[0]) + float(model.intercept))))
    return map_texts(docs, keep, "_text_", added, run).withColumn("toxicity", toxicity).drop("insults"), good or 0.5


def shrinkage(groups: DataFrame, mean: float) -> float:
    """How many documents the prior of a group counts for, by the method of moments.

    `groups` has a row per group with `n` documents and the sum `s` of their quality.
    The less groups differ beyond chance, the larger the result.
    """
    spread = F.sum(F.pow(F.col("s") / F.col("n") - mean, 2) * F.col("n"))
    total, number, found = groups.agg(F.sum("n"), F.count("*"), spread).first()
    chance = mean * (1 - mean)
    between = ((found or 0.0) - (number - 1) * chance) / total if total else 0.0
    return float(min(1e6, max(1.0, chance / between - 1))) if between > 0 else 1e6


def site_quality(
    docs: DataFrame,
    labels: DataFrame,
    host_col: str = "source",
    path_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    least: float = 0.5,
    toxic_col: str = "toxic",
    fit_documents: int = FIT_DOCUMENTS,
) -> DataFrame:
    """One row per document: id, host, path, evidence, host_quality, path_quality, quality, toxicity, kept.

    `quality` is the posterior probability that the document is good, from its own
    evidence and the quality of the other documents under its path; `toxicity` is
    the probability that its words are toxic.  Documents whose quality or whose chance of
    not being toxic is below `least` are not kept.  At most `fit_documents` labelled documents,
    chosen by a hash of their ids, are used for both fits; without labels of both classes, or
    without the column `toxic_col`, the evidence or the toxicity is 0 and speaks against no
    document.  Null hosts and paths are sites of their own, null and empty texts are judged
    like others, repeated rows alike.  An empty table gives no rows.
    """
    judged = _judged(docs, labels, [host_col, path_col], id_col, text_col, label_col, least, toxic_col, fit_documents)
    names = dict(zip(("_id_", "_host_", "_path_"), (id_col, "host", "path"), strict=True))
    return judged.drop(*KEY_NAMES).withColumnsRenamed(names)


def _judged(
    docs: DataFrame,
    labels: DataFrame,
    site: list[str],
    id_col: str,
    text_col: str,
    label_col: str,
    least: float,
    toxic_col: str,
    fit_documents: int,
) -> DataFrame:
    host, path = [F.col(c).cast("string") for c in site]
    plain = docs.select(
        F.col(id_col).alias("_id_"), host.alias("_host_"), path.alias("_path_"), *row_key(id_col, *site, text_col),
        F.col(text_col).cast("string").alias("_text_"),
    )
    sample = _sample(plain, labels, id_col, [label_col, toxic_col], fit_documents)
    scored, good = _judged_texts(plain, ["_id_", "_host_", "_path_", *KEY_NAMES], sample)
    scored = scored.withColumn("_site_", F.xxhash64("_host_", F.lit(0), "_path_"))
    scored = saved(scored.withColumn("_host_key_", F.xxhash64("_host_")), "evidence")

    own = 1 / (1 + F.exp(-(F.col("evidence") + float(np.log(good / (1 - good))))))
    paths = saved(
        scored.groupBy("_site_", "_host_key_").agg(F.count("*").alias("n"), F.sum(own).alias("s")), "path-evidence"
    )
    hosts = paths.groupBy("_host_key_").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    mean = paths.agg(F.sum("s") / F.sum("n")).first()[0]
    mean = min(0.999, max(0.001, good if mean is None else mean))
    host_weight, path_weight = shrinkage(hosts, mean), shrinkage(paths, mean)
    host_quality = (F.col("s") + host_weight * mean) / (F.col("n") + host_weight)
    sites = paths.join(hosts.select("_host_key_", host_quality.alias("host_quality")), "_host_key_").drop("_host_key_")

    shrunk = lambda s, n: (s + path_weight * F.col("host_quality")) / (n + path_weight)
    prior = shrunk(F.greatest(F.col("s") - own, F.lit(0.0)), F.col("n") - 1)
    prior = F.greatest(F.lit(0.001), F.least(F.lit(0.999), prior))
    quality = 1 / (1 + F.exp(-(F.col("evidence") + _log_odds(prior))))
    return (
        scored.drop("_host_key_")
        .join(sites, "_site_")
        .withColumns({"path_quality": shrunk(F.col("s"), F.col("n")), "quality": quality})
        .withColumn("kept", (F.col("quality") >= least) & (1 - F.col("toxicity") >= least))
        .select("_id_", "_host_", "_path_", "evidence", "host_quality", "path_quality", "quality", "toxicity", "kept", *KEY_NAMES)
    )


def good_documents(
    docs: DataFrame,
    labels: DataFrame,
    host_col: str = "source",
    path_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    least: float = 0.5,
    toxic_col: str = "toxic",
    fit_documents: int = FIT_DOCUMENTS,
) -> DataFrame:
    """The documents that `site_quality` keeps, with all their columns."""
    judged = _judged(docs, labels, [host_col, path_col], id_col, text_col, label_col, least, toxic_col, fit_documents)
    return rows_with_keys(docs, judged.where("kept"), [id_col, host_col, path_col, text_col])
