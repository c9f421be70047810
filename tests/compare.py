"""Order-insensitive comparison of query results, with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def _norm(value, digits: int = 6):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple((k, _norm(v, digits)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, _norm(v, digits)) for k, v in value.asDict().items())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def rows_of_spark(df, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in row) for row in df.collect()), key=repr)


def duckdb_rows(sql: str, tables_dir: str, digits: int = 6):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("raw_files", "doc_items", "chunk_history", "collection_rows", "questions", "documents", "benchmark", "vector_log"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [dict(zip(cols, r)) for r in cur.fetchall()]
    return cols, sorted((tuple(_norm(r[c], digits) for c in cols) for r in rows), key=repr)
