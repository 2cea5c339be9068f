"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLE_NAMES = ("sale_order", "sale_detail", "sale_refill_exchange", "product", "stock_movement", "terminal",
               "trip_planning", "staff", "vehicle", "outlet", "dashboard_sale", "sensor_reading")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6e}" if isinstance(v, float) else str(v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= 1e-6 * max(1.0, abs(float(b)))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df, con, sql: str) -> None:
    """Same columns, same multiset of rows (floats to a relative 1e-6)."""
    cur = con.execute(sql)
    duck_cols = [d[0] for d in cur.description]
    assert df.columns == duck_cols, (df.columns, duck_cols)
    expected = sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_sort_key)
    actual = sorted(rows_of_spark(df), key=_sort_key)
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        assert all(_close(x, y) for x, y in zip(a, e)), (a, e)
