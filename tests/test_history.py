"""Compacting the history, moving it, parsers of the caller's own, and joins with one very frequent key."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from lectern.operators.skew import join_per_key
from lectern.operators.versions import latest_per_id, without_superseded
from lectern.plans import history as plan
from lectern.schemas import HISTORY
from lectern.sources.history import copy_history, read_history

DAY = datetime(2026, 9, 1, 12, 0, 0, 123456, tzinfo=timezone.utc)
NAN = float("nan")


def _row(own_id, day, chunk="c", vector=(1.0, 2.0), metadata=("s", 0, "t", 1), dated=True):
    at = DAY + timedelta(days=day)
    return (own_id, chunk, metadata, at if dated else None, at.strftime("%Y-%m-%d"), vector)


ROWS = [
    _row("a", 0), _row("a", 1), _row("a", 1), _row("a", 5), _row("a", 5),
    _row("b", 0, "one"), _row("b", 0, "other"), _row("b", 0, dated=False),
    _row(None, 0), _row(None, 1, None), _row("n", 1, vector=(NAN, None)), _row("n", 1, vector=(NAN, None)),
    _row("m", 2, metadata=None, vector=None), _row("m", 2, metadata=(None,) * 4, vector=()), _row("u", 3, dated=False),
]


def _sorted(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_compacting_keeps_the_newest_of_old_days(spark, tmp_path):
    path, archive = f"{tmp_path}/history", f"{tmp_path}/archive"
    copy_history(spark.createDataFrame(ROWS, HISTORY), path)
    before = read_history(spark, path)
    after = plan.compact_history(spark, path, archive, "2026-09-05", f"{tmp_path}/removed")
    wanted = [ROWS[i] for i in (1, 3, 4, 5, 6, 9, 10, 12, 13, 14)]
    assert _sorted(after) == _sorted(spark.createDataFrame(wanted, HISTORY))
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/removed").collect()} == {
        ("2026-09-01", 3), ("2026-09-02", 2), ("2026-09-03", 0), ("2026-09-04", 0),
    }
    ids = lambda df: {(r.id, r.processed_at) for r in latest_per_id(df).collect()}
    assert ids(after) == ids(before)
    assert _sorted(plan.compact_history(spark, path, archive, "2026-09-05")) == _sorted(after)
    assert _sorted(before) == _sorted(read_history(spark, path))
    assert without_superseded(before.limit(0)).count() == 0


@pytest.mark.parametrize("fmt", ["orc", "parquet"])
def test_moving_keeps_every_value(spark, tmp_path, fmt):
    history = spark.createDataFrame(ROWS, HISTORY)
    moved = plan.move_history(history, f"{tmp_path}/moved", fmt)
    assert _sorted(moved) == _sorted(history)
    digests = {plan.history_digest(spark.createDataFrame([r], HISTORY)) for r in ROWS}
    assert len(digests) == len({repr(r) for r in ROWS})
    with pytest.raises(ValueError, match="differs"):
        plan.move_history(history, f"{tmp_path}/moved", fmt)


def test_frequent_keys_are_spread_and_join_alike(spark):
    rows = spark.range(2000).selectExpr("id", "if(id % 10 = 0, id % 7, 100) AS key")
    few = spark.createDataFrame([(k, f"v{k}") for k in (0, 1, 2, 100)], "key long, value string")
    for how in ("inner", "left"):
        assert sorted(map(repr, join_per_key(rows, few, ["key"], "id", how).collect())) == sorted(
            map(repr, rows.select("key", "id").join(few, "key", how).select("key", "id", "value").collect())
        )
