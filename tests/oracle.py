"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("landing_files", "landing_archives", "people_records", "load_extracts", "customer", "events")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def canon(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list:
    return canon(tuple(r) for r in df.collect())


def sql_rows(con, sql: str, columns) -> list:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return canon(tuple(r[i] for i in idx) for r in rel.fetchall())


def assert_same(df, con, sql: str) -> int:
    got = spark_rows(df)
    exp = sql_rows(con, sql, df.columns)
    if got != exp:
        gs, es = set(got), set(exp)
        raise AssertionError(
            f"{len(got)} rows vs {len(exp)} expected; only in result: {list(gs - es)[:3]}; "
            f"only expected: {list(es - gs)[:3]}"
        )
    return len(got)
