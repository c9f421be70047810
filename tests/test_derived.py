"""Tables kept up to date from new days, and renewed vectors, against plain Python."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest

from lectern import jobs
from lectern.functions.embedders import HashEmbedder
from lectern.operators.versions import latest_per_id
from lectern.plans import derived, model_change
from lectern.schemas import HISTORY
from lectern.sources import versioned

NEVER = datetime.min


def plain(value):
    """A value that compares as Spark compares it: NaN equals NaN."""
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return tuple(plain(v) for v in value) if isinstance(value, (list, tuple)) else value


def newest(rows):
    """For every id, the contents of all rows that tie as its newest, and their time."""
    found = {}
    for r in rows:
        at, content = r.processed_at or NEVER, plain((r.chunk, r.metadata, r.embeddings))
        if r.id not in found or at > found[r.id][0]:
            found[r.id] = (at, {content})
        elif at == found[r.id][0]:
            found[r.id][1].add(content)
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_changes(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    history = spark.read.parquet(f"{tables}/chunk_history.parquet").collect()
    old = newest(r for r in history if r.processed_dt < jobs.EXPORTED_BEFORE_DT)
    new = newest(r for r in history if r.processed_dt >= jobs.EXPORTED_BEFORE_DT and r.id is not None)
    got = {r.id: (r.change, plain((r.chunk, r.metadata, r.embeddings))) for r in jobs.export_changes(spark, tables).collect()}
    for key, (at, contents) in new.items():
        if key not in old:
            assert got[key][0] == "added" and got[key][1] in contents
        elif at <= old[key][0]:
            assert key not in got
        elif key in got:
            assert got[key][0] == "changed" and got[key][1] in contents and {got[key][1]} != old[key][1]
        else:
            assert contents & old[key][1]
    assert set(got) <= set(new) and got


def record(key, day, hour, chunk):
    at = datetime(2026, 8, day, hour, tzinfo=timezone.utc)
    return key, chunk, None, at, f"2026-08-{day:02d}", [float(hour)]


def test_current_view_reads_changed_days_only(spark, tmp_path):
    first = [record("a", 1, 5, "a1"), record("b", 1, 5, "b1"), record(None, 1, 5, "none"), record("a", 2, 5, "a2")]
    late = [record("b", 1, 4, "too late"), record("c", 1, 9, "c1")]
    rows, root = first, f"{tmp_path}/view"
    unread = []
    for more in ([], [], late, [record("a", 3, 1, "a3")] * 2, [record("a", 2, 4, "older")]):
        rows = rows + more
        history = spark.createDataFrame(rows, HISTORY)
        unread.append(sorted(derived.unread_days(history, root)[0]))
        view = derived.update_current_view(history, root)
        assert sorted(view.collect(), key=str) == sorted(latest_per_id(history).collect(), key=str)
    assert unread == [["2026-08-01", "2026-08-02"], [], ["2026-08-01"], ["2026-08-03"], ["2026-08-02"]]
    assert len(versioned.committed(spark, root)) == 4


def test_export_without_news_is_empty(spark, tmp_path):
    history = spark.createDataFrame([record("a", 1, 5, "a1")], HISTORY)
    derived.export_changes(history, f"{tmp_path}/view", f"{tmp_path}/first")
    derived.export_changes(history, f"{tmp_path}/view", f"{tmp_path}/second")
    assert spark.read.schema("id string").json(f"{tmp_path}/first").count() == 1
    assert spark.read.schema("id string").json(f"{tmp_path}/second").count() == 0
    empty = spark.createDataFrame([], HISTORY)
    assert derived.update_current_view(empty, f"{tmp_path}/empty").count() == 0
    assert derived.update_day_summaries(empty, f"{tmp_path}/none").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_chunks_by_period(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    days = defaultdict(list)
    for r in spark.read.parquet(f"{tables}/chunk_history.parquet").select("processed_dt", "id", "metadata.source").collect():
        days[r.processed_dt].append((r.id, r.source))
    got = {(r.last_dt, r.span): r for r in jobs.distinct_chunks_by_period(spark, tables).collect()}
    assert set(got) == {(d, s) for d in days for s in jobs.GROWTH_SPANS}
    for (last, span), r in got.items():
        members = [(date.fromisoformat(last) - timedelta(n)).isoformat() for n in range(span)]
        rows = [x for d in members for x in days.get(d, [])]
        assert r.rows == len(rows)
        for estimate, values in ((r.approx_ids, {i for i, _ in rows}), (r.approx_sources, {s for _, s in rows})):
            exact = len(values - {None})
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_days_that_are_no_dates_are_left_out(spark, tmp_path):
    rows = [record("a", 1, 5, "x")] + [(*record("b", 1, 5, "x")[:4], day, None) for day in ("2026-02-30", "2026-8-1", "")]
    summaries = derived.update_day_summaries(spark.createDataFrame(rows, HISTORY), f"{tmp_path}/days")
    assert summaries.count() == 4
    found = jobs.periods.growth_by_period(summaries, [7]).collect()
    assert [tuple(r) for r in found] == [("2026-08-01", 7, 1, 1, 0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_finish_model_change(spark, data_dir, folder, tmp_path):
    tables = f"{data_dir}/{folder}"
    history, log = f"{tmp_path}/history", f"{tmp_path}/log"
    spark.read.parquet(f"{tables}/chunk_history.parquet").write.partitionBy("processed_dt").parquet(history)
    spark.read.parquet(f"{tables}/vector_log.parquet").write.parquet(log)
    models = {}
    for r in spark.read.parquet(log).collect():
        at, names = models.get(r.id, (NEVER, set()))
        if r.written_at >= at:
            models[r.id] = (r.written_at, {r.model} | (names if r.written_at == at else set()))
    view = latest_per_id(spark.read.schema(HISTORY).parquet(history)).where("id is not null and chunk is not null").collect()
    done, todo = defaultdict(set), {}
    for r in view:
        valid = r.embeddings is not None and len(r.embeddings) == 64 and all(map(math.isfinite, r.embeddings))
        if valid and models.get(r.id, (NEVER, set()))[1] == {jobs.NEW_MODEL}:
            done[r.chunk].add(tuple(r.embeddings))
        else:
            todo[r.id] = r
    got = model_change.finish_model_change(spark, history, log, jobs.NEW_MODEL, jobs.RUN_TS).collect()
    assert sorted(r.id for r in got) == sorted(todo) and got
    model = HashEmbedder()
    for r in got:
        assert (r.chunk, r.metadata, r.processed_dt) == (todo[r.id].chunk, todo[r.id].metadata, "2027-01-04")
        assert r.reused == (r.chunk in done)
        if r.reused:
            assert tuple(r.embeddings) in done[r.chunk]
        else:
            assert np.allclose(r.embeddings, model.embed([r.chunk])[0], atol=1e-6)
    later = jobs.RUN_TS + timedelta(days=1)
    assert model_change.finish_model_change(spark, history, log, jobs.NEW_MODEL, later).count() == 0


class Counted:
    """An embedder that notes every text it is given in a folder."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self):
        return self

    def embed(self, texts):
        with open(f"{self.folder}/calls", "a", encoding="utf-8") as calls:
            calls.writelines(f"{t!r}\n" for t in texts)
        return HashEmbedder().embed(texts)
