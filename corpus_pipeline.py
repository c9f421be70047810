"""From raw documents to packed training sequences, one stage after another.

Every stage takes (spark, docs, tables_dir) and works on all documents that the one
before it kept.  `run` writes each stage's result as Parquet and reads it back for
the next, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.llm import jobs
from lectern.llm.exact_copies import without_copies
from lectern.llm.mixing import mixed_documents
from lectern.llm.packing import packed
from lectern.llm.simhash import without_near_copies
from lectern.llm.site_quality import good_documents
from lectern.llm.tables import saved, table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that their text and site speak for."""
    return good_documents(docs, table(spark, tables_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document per distinct text."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return without_near_copies(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return jobs.piece_report(packed(docs))


STAGES = [
    ("quality", keep_good_documents),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mix", mix_to_weights),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
