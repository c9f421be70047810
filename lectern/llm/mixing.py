"""Mixing sources to target weights with hash thresholds.

How many words of a source the mix takes is decided by one threshold on a hash of
its documents.  The threshold is found without sorting: word counts are summed by
source and hash bucket, the bucket in which the running sum passes the budget is
split again by the next bits of the hash, and after three levels one bucket holds
about one document.  Thresholds are nested, so a larger budget only adds documents.
All steps are grouped sums and joins with one row per source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.tables import saved

#: Bits of the hash that each level of the histogram tells apart, and the number of levels.
LEVEL_BITS, LEVELS = 12, 3
HASH_BITS = LEVEL_BITS * LEVELS

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text_col: str) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("bigint")


def _source_key(source_col: str) -> Column:
    """A key that is never null and sorts as the source does, with null last."""
    source = F.col(source_col).cast("string")
    return F.when(source.isNull(), "1").otherwise(F.concat(F.lit("0"), source))


def _hash(id_col: str, text_col: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(text_col), F.lit("mix")), 64 - HASH_BITS)


def _ranked(sources: DataFrame) -> DataFrame:
    """Adds `rank` from 0 in the order of `_source_`, however many sources there are."""
    parts = saved(sources.repartitionByRange("_source_").withColumn("_part_", F.spark_partition_id()), "sources")
    before = Window.orderBy("_part_").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.groupBy("_part_").count().select("_part_", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_from_"))
    within = F.row_number().over(Window.partitionBy("_part_").orderBy("_source_"))
    return parts.join(offsets, "_part_").withColumn("rank", F.col("_from_") + within - 1).drop("_part_", "_from_")


def _with_targets(sources: DataFrame, weights: Sequence[float], most_repeats: float) -> DataFrame:
    """Adds each source's target; what exceeds a source's cap goes to the others by weight."""
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    sources = sources.withColumn("_weight_", weight).withColumn("_cap_", most_repeats * F.col("source_size"))
    total, share, before = sources.agg(F.sum("source_size")).first()[0] or 0, 0.0, None
    while share != before:
        open_ = F.col("_cap_") > share * F.col("_weight_")
        capped, left = sources.agg(F.sum(F.when(~open_, F.col("_cap_"))), F.sum(F.when(open_, F.col("_weight_")))).first()
        before, share = share, max(share, (total - (capped or 0.0)) / left) if left else share
    return sources.withColumn("target", F.least("_cap_", share * F.col("_weight_"))).drop("_cap_", "_weight_", "rank")


def source_thresholds(
    counted: DataFrame, weights: Sequence[float] = (1, 2, 3), most_repeats: int = 3
) -> DataFrame:
    """One row per source: source_size, target, `_whole_` copies of all and `_below_`, the threshold of one more.

    `counted` holds `_source_`, `size` and `_hash_` of every document.
    """
    sources = counted.groupBy("_source_").agg(F.sum("size").alias("source_size"))
    sources = _with_targets(_ranked(sources), weights, most_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = saved(sources.withColumn("_whole_", whole.cast("int")), "source-targets").withColumn("_below_", F.lit(0).cast("bigint"))
    plan = plan.withColumn("_budget_", F.col("target") - F.col("_whole_") * F.col("source_size"))
    for level in range(1, LEVELS + 1):
        shift = HASH_BITS - level * LEVEL_BITS
        rows = counted
        if level > 1:
            here = plan.select("_source_", F.shiftright("_below_", shift + LEVEL_BITS).alias("_upper_"))
            rows = counted.join(here, "_source_").where(F.shiftright("_hash_", shift + LEVEL_BITS) == F.col("_upper_"))
        buckets = rows.groupBy("_source_", F.shiftright("_hash_", shift).alias("_bucket_")).agg(F.sum("size").alias("_words_"))
        running = F.sum("_words_").over(Window.partitionBy("_source_").orderBy("_bucket_"))
        passed = buckets.withColumn("_to_", running).join(plan.select("_source_", "_budget_"), "_source_")
        boundary = (
            passed.where(F.col("_to_") > F.col("_budget_"))
            .groupBy("_source_")
            .agg(F.min(F.struct("_bucket_", "_words_", "_to_")).alias("b"))
            .select("_source_", "b.*")
        )
        plan = plan.drop("_below_").join(boundary, "_source_", "left")
        below = F.shiftleft(F.coalesce("_bucket_", F.lit(0)).cast("bigint"), shift)
        left = F.coalesce(F.col("_budget_") - (F.col("_to_") - F.col("_words_")), F.lit(0.0))
        if level == LEVELS:  # the last bucket is taken whole where that comes nearer to the target
            below = below + F.when(2 * left > F.col("_words_"), 1).otherwise(0)
        plan = plan.withColumn("_below_", below).withColumn("_budget_", left).drop("_bucket_", "_words_", "_to_")
        plan = saved(plan, "source-thresholds")
    return plan.drop("_budget_")


def _copies(most_repeats: int) -> Column:
    one_more = F.when(F.col("_hash_") < F.col("_below_"), 1).otherwise(0)
    return F.least(F.col("_whole_") + one_more, F.lit(most_repeats))


def _counted(docs: DataFrame, id_col: str, source_col: str, text_col: str) -> DataFrame:
    return docs.select(
        F.col(id_col).alias("id"),
        _source_key(source_col).alias("_source_"),
        word_count(text_col).alias("size"),
        _hash(id_col, text_col).alias("_hash_"),
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights: Sequence[float] = (1, 2, 3),
    most_repeats: int = 3,
) -> DataFrame:
    """One row per document: id, size, source_size, target, copies and taken.

    Sources in code point order, null last, weigh `weights` in turn and share the
    words of all documents; no target exceeds `most_repeats` times its source.  Every
    document is taken `copies` times, `taken` words in all.  The choice depends on id
    and text alone, so reruns agree and repeated rows are treated alike.  Null and
    blank texts have size 0; an empty table gives no rows.
    """
    counted = saved(_counted(docs, id_col, source_col, text_col), "document-sizes")
    plan = source_thresholds(counted, weights, most_repeats)
    mixed = counted.join(plan, "_source_").withColumn("copies", _copies(most_repeats))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(F.col("id").alias(id_col), "size", "source_size", "target", "copies", taken)


def mixed_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights: Sequence[float] = (1, 2, 3),
    most_repeats: int = 3,
) -> DataFrame:
    """The documents of the mix with all their columns, each as often as it is taken."""
    counted = saved(_counted(docs, id_col, source_col, text_col), "document-sizes")
    plan = source_thresholds(counted, weights, most_repeats).select("_source_", "_whole_", "_below_")
    marked = docs.select("*", _source_key(source_col).alias("_source_"), _hash(id_col, text_col).alias("_hash_"))
    copies = marked.join(plan, "_source_").withColumn("_copies_", _copies(most_repeats)).where("_copies_ > 0")
    repeated = copies.withColumn("_copy_", F.explode(F.sequence(F.lit(1), F.col("_copies_"))))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])
