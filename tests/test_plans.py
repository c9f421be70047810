"""Physical plan checks and independence from input partitioning."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from lectern.operators import chunking, extract, search, versions
from lectern.sources.history import read_history


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_aqe(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_current_view_limits_groups_on_both_sides_of_one_shuffle(no_aqe, data_dir):
    h = read_history(no_aqe, f"{data_dir}/sf0.01/chunk_history.parquet")
    plan = _plan(versions.latest_per_id(h))
    assert plan.count("WindowGroupLimit") == 2
    assert plan.count("Exchange hashpartitioning(id") == 1


def test_history_day_filter_reaches_the_scan(no_aqe, data_dir):
    h = read_history(no_aqe, f"{data_dir}/sf0.01/chunk_history.parquet", "2026-08-01", "2026-10-31")
    plan = _plan(h)
    assert "PushedFilters: [IsNotNull(processed_dt), GreaterThanOrEqual(processed_dt,2026-08-01)" in plan


def test_exact_search_merges_partial_top_k(no_aqe, data_dir):
    c = no_aqe.read.parquet(f"{data_dir}/sf0.01/collection_rows.parquet")
    q = no_aqe.read.parquet(f"{data_dir}/sf0.01/questions.parquet")
    plan = _plan(search.knn_search(c, q))
    assert plan.count("FlatMapCoGroupsInArrow") == 1 and plan.count("WindowGroupLimit") == 2
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_chunking_shuffles_text_once_and_has_no_single_partition_step(no_aqe, data_dir):
    no_aqe.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        items = no_aqe.read.parquet(f"{data_dir}/sf0.01/doc_items.parquet")
        plan = _plan(chunking.chunk_documents(extract.body_text(items)))
    finally:
        no_aqe.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SinglePartition" not in plan
    assert plan.count("FileScan") == 1
    text_shuffles = [ln for ln in plan.split("\n") if "REPARTITION_BY_COL" in ln and "ReusedExchange" not in ln]
    assert len(text_shuffles) == 1
    records = chunking.chunk_records(
        chunking.chunk_documents(extract.body_text(items)), datetime(2027, 1, 1, tzinfo=timezone.utc)
    )
    assert _plan(records).count("ArrowEvalPython") == 1


def test_chunks_do_not_depend_on_input_partitioning(spark, data_dir):
    items = spark.read.parquet(f"{data_dir}/odd/doc_items.parquet")
    base = sorted(map(tuple, chunking.chunk_documents(extract.body_text(items)).collect()))
    shuffled = items.repartition(13).sortWithinPartitions("text")
    again = sorted(map(tuple, chunking.chunk_documents(extract.body_text(shuffled)).collect()))
    assert base == again
