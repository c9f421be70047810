"""The corpus pipeline on odd documents and from start to end."""

from __future__ import annotations

import corpus_pipeline
from lectern.llm.simhash import near_duplicate_groups


def test_stages_keep_the_columns(spark, odd_docs, no_docs, data_dir):
    for docs in (odd_docs, no_docs):
        columns = docs.columns
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, f"{data_dir}/sf0.001")
            assert docs.columns == columns, name
        assert corpus_pipeline.STAGES[-1][1](spark, docs, f"{data_dir}/sf0.001").count() >= 0


def test_one_document_of_each_near_copy_group(spark, odd_docs):
    kept = corpus_pipeline.drop_near_copies(spark, odd_docs, "").collect()
    groups = {r.component_id for r in near_duplicate_groups(odd_docs).collect()}
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == sorted(groups - {None})
    assert [r.text for r in kept if r.doc_id is None] == ["no id at all"]


def test_whole_run(spark, data_dir):
    packed = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert packed.where("length < 1").count() == 0 and packed.select("sequence_id").distinct().count() > 50
