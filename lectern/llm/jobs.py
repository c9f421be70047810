"""One job per operator over a folder of Parquet tables: (spark, tables_dir) -> DataFrame.

Each applies its operator to a whole table and adds the digests that make results
easy to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm import exact_copies as copies
from lectern.llm import mixing, packing, personal_data, repeats, simhash, site_quality, suffix_tree, top_products, warc
from lectern.llm import secrets as secret_spans
from lectern.llm.tables import table
from lectern.sources.storage import new_work_dir


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint in hex and the group of near duplicates it belongs to."""
    groups = simhash.near_duplicate_groups(table(spark, tables_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest inner products of every 20th vector with all others."""
    vectors = table(spark, tables_dir, "embeddings")
    found = top_products.top_products(vectors.where("vec_id % 20 = 0"), vectors, "vec_id", "embedding")
    return found.withColumnRenamed("id", "vec_id")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from each document because their passage of 35 words repeats, and a digest of the rest."""
    cleaned = repeats.without_repeats(table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality from its text and its site, here its source and language."""
    return site_quality.site_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, which of the documents with the same text stays."""
    return copies.exact_copies(table(spark, tables_dir, "documents"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages written to WARC archives with repeated payloads as revisit records, and read back."""
    path = new_work_dir(spark, "warc")
    archive_id = warc.write_archives(table(spark, tables_dir, "pages"), path)
    return warc.resolve_revisits(warc.read_archives(spark, path, archive_id))


def _span_list(found: Column) -> Column:
    text = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.concat_ws(",", F.transform(found, text))


def _span_report(found: DataFrame, base_kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the base kinds, a digest of their spans, and all spans."""
    number = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"].isin(*base_kinds))
    digest = F.sha2(_span_list(base).cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *[number(k) for k in base_kinds], digest, _span_list(F.col("found")).alias("spans"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    return _span_report(personal_data.personal_data(table(spark, tables_dir, "documents")), personal_data.BASE_KINDS)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document in the training sequences, with a checksum of its tokens."""
    return piece_report(packing.packed(table(spark, tables_dir, "documents")))


def piece_report(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their tokens."""
    return pieces.withColumn("ids_crc32", F.crc32("tokens")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "window", "step_group"
    )


def secret_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets."""
    return _span_report(secret_spans.secrets(table(spark, tables_dir, "documents")), secret_spans.BASE_KINDS)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of each document so that sources meet their target weights."""
    return mixing.mix_sources(table(spark, tables_dir, "documents"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability under a model of the documents, a seventh of which it has not seen."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = suffix_tree.suffix_tree_scores(docs, ~held_out)
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score", "mean_context"]
    return scores.select("doc_id", (~F.col("trained")).alias("held_out"), *columns)
