"""DuckDB over the same tables, and an order-insensitive row comparison."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("bar_feed", "deliveries", "watchlist", "stock_daily")


def connect(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def _value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        v = v + 0.0
        return int(v) if v.is_integer() and abs(v) < 2**62 else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    return v


def rows(records) -> list[tuple]:
    """Rows as sortable tuples of plain values (NaN and NULL kept apart)."""
    out = [tuple(_value(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck_rows(root: str, sql: str) -> list[tuple]:
    return rows(connect(root).sql(sql).fetchall())


def duck_columns(root: str, sql: str) -> list[str]:
    return list(connect(root).sql(sql).columns)


def spark_rows(df) -> list[tuple]:
    return rows(tuple(r) for r in df.collect())
