"""Compare a Spark DataFrame with a DuckDB query result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

VIEWS = ["transaction_splits", "merchant_orders", "order_lines", "professionals", "merchant_profiles"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for v in VIEWS:
        path = os.path.join(tables_dir, f"{v}.parquet")
        con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, int)) and not isinstance(v, bool):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(round(x, 4)) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str, columns: list[str]):
    rel = con.sql(sql)
    got = rel.columns
    assert sorted(got) == sorted(columns), f"SQL columns {got} != {columns}"
    idx = [got.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same_rows(actual, expected, context: str = ""):
    assert len(actual) == len(expected), f"{context}: {len(actual)} rows, expected {len(expected)}"
    a, e = sorted(actual, key=_key), sorted(expected, key=_key)
    for i, (x, y) in enumerate(zip(a, e)):
        if not all(_close(p, q) for p, q in zip(x, y)):
            raise AssertionError(f"{context}: row {i} differs\n got      {x}\n expected {y}")


def assert_matches_sql(df, tables_dir: str, sql: str, context: str = ""):
    con = duck(tables_dir)
    assert_same_rows(rows_of_spark(df), rows_of_sql(con, sql, df.columns), context)
