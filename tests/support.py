"""Comparison of Spark results with expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("event_log", "song_records", "event_csv_lines")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def plan(df) -> str:
    """The physical plan before it runs."""
    return df._jdf.queryExecution().executedPlan().toString()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df, root: str, sql: str, ordered: bool = False, approx: float = 1e-6):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_raw = duckdb_rows(root, sql)
    d_rows = [tuple(_norm(v) for v in r) for r in d_raw]
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    if ordered:
        assert s_rows == d_rows, _diff(s_rows, d_rows)
    else:
        sc, dc = Counter(s_rows), Counter(d_rows)
        assert sc == dc, _diff(s_rows, d_rows)


def _diff(a, b):
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return f"spark rows {len(a)}, sql rows {len(b)}; only spark: {only_a}; only sql: {only_b}"
