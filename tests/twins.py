"""Helpers comparing a job's rows with its DuckDB twin over the same parquet tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ["citations", "patents", "patent_lines", "customers", "customer_orders", "text_lines", "skip_patterns", "citation_lines"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    return v


def canon(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def assert_same(df, con, sql: str) -> None:
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = canon(res.fetchall())
    assert df.columns == want_cols
    got = canon(df.collect())
    assert len(got) == len(want)
    assert got == want
