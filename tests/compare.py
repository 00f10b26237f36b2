"""Comparing Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("call_meta", "call_text", "extract_replies", "topic_vocabulary", "request_texts")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return round(v, 3)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    return v


def exact(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(exact(x) for x in v)
    if isinstance(v, dict):
        return tuple(exact(x) for x in v.values())
    return v


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [tuple(exact(x) for x in r) for r in df.collect()]


def rows_of_sql(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(source_dir)
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(exact(x) for x in r) for r in rel.fetchall()]


def assert_same(df, source_dir: str, sql: str) -> None:
    cols, expected = rows_of_sql(source_dir, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = rows_of_spark(df)

    def key(r):
        return repr(norm(r))

    g, e = sorted(got, key=key), sorted(expected, key=key)
    missing = sorted(set(map(key, e)) - set(map(key, g)))[:3]
    extra = sorted(set(map(key, g)) - set(map(key, e)))[:3]
    assert len(g) == len(e) and all(close(x, y) for x, y in zip(g, e)), (
        f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}"
    )
