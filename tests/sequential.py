"""Brute-force sequential loads in DuckDB: one batch at a time, exactly as a scheduler would run them."""

from __future__ import annotations

import datetime as dt

from marketbars.operators.indicators import enriched_bars_sql
from tests.duck import connect

STORED = "symbol, trade_date, open_price, high_price, low_price, close_price, volume, pct_change, ma5, ma20, vol_ma5, signal"


def sequential_loads(root: str, batches: list[tuple[object, str]], run_ts: dt.datetime):
    """Apply ``(batch_key, landed-rows SQL)`` batches in order; returns (reports, final store rows)."""
    con = connect(root)
    con.sql("CREATE TABLE target AS SELECT * FROM stock_daily")
    reports = []
    for key, batch_sql in batches:
        con.sql(f"CREATE OR REPLACE TEMP VIEW batch AS {batch_sql}")
        extracted = con.sql("SELECT count(*) FROM batch").fetchall()[0][0]
        if extracted == 0:
            reports.append((key, "failed", extracted, 0))
            continue
        enriched = enriched_bars_sql(run_ts).replace("FROM bar_feed", "FROM batch", 1)
        con.sql(f"CREATE OR REPLACE TEMP TABLE enriched AS {enriched}")
        bad = con.sql(
            """SELECT count(*) FILTER (WHERE close_price <= 0) + count(*) FILTER (WHERE volume < 0)
                      + count(*) - (SELECT count(*) FROM (SELECT DISTINCT symbol, trade_date FROM enriched))
               FROM enriched"""
        ).fetchall()[0][0]
        if bad:
            reports.append((key, "failed", extracted, 0))
            continue
        new = """SELECT * FROM enriched b WHERE NOT EXISTS (
                   SELECT 1 FROM target s WHERE s.symbol = b.symbol AND s.trade_date IS NOT DISTINCT FROM b.trade_date)"""
        inserted = con.sql(f"SELECT count(*) FROM ({new})").fetchall()[0][0]
        con.sql(f"INSERT INTO target SELECT {STORED} FROM ({new})")
        reports.append((key, "success", extracted, inserted))
    return reports, con.sql(f"SELECT {STORED} FROM target").fetchall()


def run_batches(root: str) -> list[tuple[object, str]]:
    con = connect(root)
    runs = con.sql("SELECT run_id FROM deliveries GROUP BY run_id ORDER BY min(requested_at), run_id").fetchall()
    return [
        (r[0], f"SELECT f.* FROM bar_feed f JOIN deliveries d USING (delivery_id) WHERE d.run_id = {r[0]}")
        for r in runs
    ]


def landing_day_batches(root: str) -> list[tuple[object, str]]:
    day = "CAST(date_trunc('day', timezone('UTC', landed_at) - INTERVAL 12 HOUR - INTERVAL 1 MICROSECOND) + INTERVAL 1 DAY AS DATE)"
    con = connect(root)
    days = con.sql(f"SELECT DISTINCT {day} AS d FROM bar_feed ORDER BY d").fetchall()
    return [(d[0], f"SELECT * FROM bar_feed WHERE {day} = DATE '{d[0].isoformat()}'") for d in days]
