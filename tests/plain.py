"""The loader's rules in plain Python, one row at a time, to compare jobs with on small tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from fractions import Fraction

import pyarrow.parquet as pq


def table(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def symbol(ticker: str) -> str:
    return ticker.replace(".VN", "")


def listed_symbol(ticker: str) -> str:
    return symbol(ticker.strip(" ").upper())


def price(value: float | None) -> float | None:
    return value if value is not None and math.isfinite(value) else None


def bar(row: dict, named=symbol) -> dict:
    """A landed row with its symbol, trading date and prices, NaN as None."""
    date = row["Date"] and dt.date.fromisoformat(row["Date"][:10])
    prices = {f"{name.lower()}_price": price(row[name]) for name in ("Open", "High", "Low", "Close")}
    return {**row, "symbol": named(row["ticker"]), "trade_date": date, **prices, "volume": row["Volume"]}


def clean(row: dict) -> bool:
    return row["close_price"] is not None and row["volume"] is not None and row["close_price"] > 0


def rounded(value: float, decimals: int) -> float:
    return round(value * 10**decimals) / 10**decimals + 0.0


def mean(values: list, count: int, decimals: int) -> float | None:
    if len(values) < count:
        return None
    return rounded(float(sum(map(Fraction, values[-count:])) / count), decimals)


def with_indicators(bars: list[dict]) -> list[dict]:
    """Bars of all symbols with return, averages and signal."""
    by_symbol, found = defaultdict(list), []
    for row in bars:
        by_symbol[row["symbol"]].append(row)
    for rows in by_symbol.values():
        rows.sort(key=lambda row: (row["trade_date"] is None, row["trade_date"] or dt.date.min))
        for i, row in enumerate(rows):
            closes = [r["close_price"] for r in rows[max(0, i - 19) : i + 1]]
            volumes = [r["volume"] for r in rows[max(0, i - 4) : i + 1]]
            ma5, ma20 = mean(closes, 5, 2), mean(closes, 20, 2)
            signal = "NEUTRAL" if ma20 is None or ma5 == ma20 else "BUY" if ma5 > ma20 else "SELL"
            change = rounded((closes[-1] / closes[-2] - 1) * 100, 2) if i else None
            found.append({**row, "pct_change": change, "ma5": ma5, "ma20": ma20, "vol_ma5": mean(volumes, 5, 0), "signal": signal})
    return found


def first_by(rows: list[dict], key, order) -> dict:
    """For each key the row that comes first in an order."""
    found = {}
    for row in rows:
        own = key(row)
        if own not in found or order(row) < order(found[own]):
            found[own] = row
    return found


def enriched(feed: list[dict]) -> list[dict]:
    rows = [row for row in map(bar, feed) if clean(row)]
    return with_indicators(list(first_by(rows, lambda r: (r["symbol"], r["trade_date"]), lambda r: r["ingest_seq"]).values()))
