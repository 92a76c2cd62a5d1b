"""Comparing a Spark result with a DuckDB result of reference SQL."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

TABLES = ["run_records", "call_responses", "probe_captures", "time_marks", "etl_lines", "report_files"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], list):
            v = dict(zip(v["key"], v["value"]))
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, Decimal)) and isinstance(b, (float, Decimal, int)) or isinstance(b, float):
        if isinstance(a, Decimal) and isinstance(b, Decimal):
            return a == b
        fa, fb = float(a), float(b)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    return a == b


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(spark_df, con, sql: str, keys: list[str], rel: float = 1e-9) -> None:
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    rel_ = con.execute(f"SELECT {', '.join(cols)} FROM ({sql}) q").fetchall()
    want = [tuple(_norm(x) for x in r) for r in rel_]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    idx = [cols.index(k) for k in keys]
    g = sorted(got, key=lambda r: _sort_key([r[i] for i in idx]))
    w = sorted(want, key=lambda r: _sort_key([r[i] for i in idx]))
    for a, b in zip(g, w):
        for c, x, y in zip(cols, a, b):
            assert _close(x, y, rel), f"{c}: {x!r} != {y!r} in {a} vs {b}"
