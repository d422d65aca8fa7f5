"""Adjusted, renamed and versioned histories, backtest and backfill plan against plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from marketbars import jobs
from marketbars.functions.columns import exchange_date
from marketbars.operators import adjustment, knowledge, landings, renames
from marketbars.sources.tables import read_feed
from tests import plain


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def collected(frame, *key):
    rows = [row.asDict() for row in frame.collect()]
    found = {tuple(row[name] for name in key): row for row in rows}
    assert len(found) == len(rows)
    return found


def assert_same(found, expected):
    assert set(found) == set(expected)
    for key, row in expected.items():
        for name, value in row.items():
            own = found[key][name]
            close = isinstance(value, float) and own is not None and math.isclose(own, value, rel_tol=1e-9)
            assert close or own == value, (key, name, own, value)


def expected_adjusted(root):
    requested = {row["delivery_id"]: row["requested_at"] for row in plain.table(root, "deliveries")}
    rows = [row for row in map(plain.bar, plain.table(root, "bar_feed")) if plain.clean(row) and row["trade_date"]]
    once = plain.first_by(rows, lambda r: (r["delivery_id"], r["symbol"], r["trade_date"]), lambda r: r["ingest_seq"])
    fetches = defaultdict(dict)
    for (delivery, symbol, date), row in once.items():
        fetches[symbol, date][requested[delivery], delivery] = row
    dates, found = defaultdict(list), {}
    for symbol, date in sorted(fetches):
        dates[symbol].append(date)
    for symbol, days in dates.items():
        following = None
        for date in reversed(days):
            own = fetches[symbol, date]
            newest = own[max(own)]
            if following is None:
                adjusted = newest["close_price"]
            else:
                later = fetches[symbol, following]
                both = set(own) & set(later)
                a, b = (own[max(both)], later[max(both)]) if both else (newest, later[max(later)])
                adjusted = adjusted * a["close_price"] / b["close_price"]
            found[symbol, date] = {**newest, "adj_close": adjusted}
            following = date
    return found


def test_adjusted_history(spark, root):
    expected = {key: {name: row[name] for name in ("close_price", "adj_close")} for key, row in expected_adjusted(root).items()}
    assert_same(collected(jobs.adjusted_history(spark, root), "symbol", "trade_date"), expected)


def test_period_bars(spark, root):
    expected = {}
    for (symbol, date), row in sorted(expected_adjusted(root).items()):
        scale = row["adj_close"] / row["close_price"]
        values = {name: row[name] and row[name] * scale for name in ("open_price", "high_price", "low_price")}
        for unit, start in (("week", date - dt.timedelta(date.weekday())), ("month", date.replace(day=1))):
            period = expected.setdefault((symbol, unit, start), dict.fromkeys(values) | {"bars": 0, "volume": 0})
            known = lambda name: [v for v in (period[name], values[name]) if v is not None]
            period["open_price"] = next(iter(known("open_price")), None)
            period["high_price"] = max(known("high_price"), default=None)
            period["low_price"] = min(known("low_price"), default=None)
            period |= {"bars": period["bars"] + 1, "volume": period["volume"] + row["volume"], "close_price": row["adj_close"]}
    assert_same(collected(jobs.period_bars(spark, root), "symbol", "unit", "start"), expected)


def test_signal_backtest(spark, root):
    signals = {(row["symbol"], row["trade_date"]): row["signal"] for row in plain.enriched(plain.table(root, "bar_feed"))}
    series = defaultdict(list)
    for key, row in sorted(expected_adjusted(root).items()):
        series[key[0]].append((row["adj_close"], signals[key]))
    expected = {}
    for symbol, rows in series.items():
        opened, trades, held, growth = None, 0, 0, 1.0
        for i in range(1, len(rows)):
            price, signal = rows[i][0], rows[i - 1][1]
            if opened is None and signal == "BUY":
                opened, trades = i, trades + 1
            elif opened is not None and signal == "SELL":
                growth, held, opened = growth * price / rows[opened][0], held + i - opened, None
        if opened is not None:
            growth, held = growth * rows[-1][0] / rows[opened][0], held + len(rows) - 1 - opened
        expected[(symbol,)] = {
            "bars": len(rows), "trades": trades, "bars_held": held, "strategy_growth": growth, "hold_growth": rows[-1][0] / rows[0][0],
        }
    assert_same(collected(jobs.signal_backtest(spark, root), "symbol"), expected)


def traded_growth(rows):
    """Positions opened, and the growth from them, on ``(adj_close, signal)`` rows in date order."""
    opened, trades, growth = None, 0, 1.0
    for (_, signal), (price, _) in zip(rows, rows[1:]):
        if opened is None and signal == "BUY":
            opened, trades = price, trades + 1
        elif opened is not None and signal == "SELL":
            growth, opened = growth * price / opened, None
    return trades, growth * (rows[-1][0] / opened if opened else 1.0)


def expected_tuning(root, windows):
    adjusted, closes = expected_adjusted(root), defaultdict(list)
    years, found = defaultdict(lambda: defaultdict(list)), {}
    for row in plain.enriched(plain.table(root, "bar_feed")):
        own = closes[row["symbol"]]
        own.append(row["close_price"])
        if row["trade_date"]:
            means = [plain.mean(own[-n:], n, 2) for n in windows]
            years[row["trade_date"].year][row["symbol"]].append((adjusted[row["symbol"], row["trade_date"]]["adj_close"], means))
    geometric = lambda values: math.exp(sum(map(math.log, values)) / len(values))
    for year, symbols in sorted(years.items()):
        for i, fast in enumerate(windows):
            for j, slow in list(enumerate(windows))[i + 1 :]:
                state = lambda m: "NEUTRAL" if m[j] is None or m[i] == m[j] else "BUY" if m[i] > m[j] else "SELL"
                results = [traded_growth([(price, state(means)) for price, means in rows]) for rows in symbols.values()]
                found[year, fast, slow] = {
                    "symbols": len(symbols), "trades": sum(trades for trades, _ in results), "chosen": False,
                    "strategy_growth": geometric([growth for _, growth in results]),
                    "hold_growth": geometric([rows[-1][0] / rows[0][0] for rows in symbols.values()]),
                }
    for year in years:
        before = {key[1:]: row["strategy_growth"] for key, row in found.items() if key[0] == year - 1 and row["trades"]}
        if before:
            best = min(pair for pair, growth in before.items() if growth >= max(before.values()) * (1 - 1e-9))
            found[year, *best]["chosen"] = True
    return found


def test_window_tuning(spark, root):
    expected = expected_tuning(root, (5, 10, 20, 50, 100))
    assert any(row["chosen"] for row in expected.values())
    assert_same(collected(jobs.window_tuning(spark, root), "year", "fast", "slow"), expected)


def test_backtest_of_a_position_opened_on_the_last_bar(spark):
    day = lambda n: dt.date(2025, 1, n)
    rows = [("A", day(1), 10.0, "BUY"), ("A", day(2), 20.0, "BUY"), ("B", day(1), 5.0, "SELL"), ("B", day(2), 6.0, "BUY"), ("C", day(1), 1.0, "BUY")]
    found = adjustment.traded(spark.createDataFrame(rows, "symbol string, trade_date date, adj_close double, signal string"))
    assert sorted(map(tuple, found.collect())) == [("A", 2, 1, 0, 1.0, 2.0), ("B", 2, 0, 0, 1.0, 1.2), ("C", 1, 0, 0, 1.0, 1.0)]


def expected_quotes(root):
    rows = [{**plain.bar(row, plain.listed_symbol), "order": (0, row["ingest_seq"])} for row in plain.table(root, "bar_feed")]
    rows += [{**plain.bar(row, plain.listed_symbol), "order": (1, row["board_seq"])} for row in plain.table(root, "board_feed")]
    rows = [row for row in rows if plain.clean(row) and row["trade_date"]]
    quotes = defaultdict(dict)
    for (symbol, date), row in plain.first_by(rows, lambda r: (r["symbol"], r["trade_date"]), lambda r: r["order"]).items():
        quotes[symbol][date] = (row["close_price"], row["volume"])
    return quotes


def expected_renames(quotes):
    found = {}
    for old, own in quotes.items():
        for new, other in quotes.items():
            if min(other) > min(own) and max(other) > max(own):
                shared = own.keys() & other.keys()
                equal = sum(own[date] == other[date] for date in shared)
                if len(shared) >= 5 and 2 * equal > len(shared):
                    found[old, new] = {"shared_days": len(shared), "matching_days": equal, "old_last": max(own), "new_first": min(other)}
    return found


def test_symbol_renames(spark, root):
    expected = expected_renames(expected_quotes(root))
    assert expected
    assert_same(collected(jobs.symbol_renames(spark, root), "old_symbol", "new_symbol"), expected)


def expected_histories(quotes, pairs):
    following = {}
    for (old, new), row in pairs.items():
        best = (-row["matching_days"], new)
        following[old] = min(best, following.get(old, best))
    bars = {}
    for symbol, own in quotes.items():
        current, steps = symbol, 0
        while current in following:
            current, steps = following[current][1], steps + 1
        for date, (close, volume) in own.items():
            row = (steps, symbol, close, volume)
            bars[current, date] = min(row, bars.get((current, date), row))
    rows = [
        {"symbol": symbol, "trade_date": date, "traded_as": row[1], "close_price": row[2], "volume": row[3]}
        for (symbol, date), row in bars.items()
    ]
    return {(row["symbol"], row["trade_date"]): row for row in plain.with_indicators(rows)}


def test_renamed_history(spark, root):
    quotes = expected_quotes(root)
    expected = expected_histories(quotes, expected_renames(quotes))
    assert any(row["traded_as"] != row["symbol"] for row in expected.values())
    assert_same(collected(jobs.renamed_history(spark, root), "symbol", "trade_date"), expected)


def test_long_chains_of_renames_and_forks(spark):
    pairs = [(f"S{i:02}", f"S{i + 1:02}", 9) for i in range(21)] + [("S05", "X", 8), ("S07", "A", 9), ("Y", "X", 3)]
    found = renames.current_symbols(spark.createDataFrame(pairs, "old_symbol string, new_symbol string, matching_days long"))
    expected = {f"S{i:02}": ("S21", 21 - i) for i in range(8, 21)} | {f"S{i:02}": ("A", 8 - i) for i in range(8)} | {"Y": ("X", 1)}
    assert {row["symbol"]: (row["current"], row["renames"]) for row in found.collect()} == expected


def test_bar_versions(spark, root):
    landed = defaultdict(dict)
    for row in sorted(map(plain.bar, plain.table(root, "bar_feed")), key=lambda r: r["ingest_seq"]):
        if plain.clean(row) and row["trade_date"]:
            landed[row["symbol"], row["trade_date"]][row["landed_at"]] = (row["close_price"], row["volume"])
    expected = {}
    for key, rows in landed.items():
        starts = []
        for moment, values in sorted(rows.items()):
            if not starts or starts[-1][1] != values:
                starts.append((moment, values))
        for number, (moment, (close, volume)) in enumerate(starts, 1):
            known_to = starts[number][0].replace(tzinfo=None) if number < len(starts) else None
            expected[*key, number] = {
                "close_price": close, "volume": volume, "known_from": moment.replace(tzinfo=None), "known_to": known_to,
            }
    assert_same(collected(jobs.bar_versions(spark, root), "symbol", "trade_date", "version"), expected)


def expected_plan(root, as_of=None):
    stored = defaultdict(set)
    for row in plain.table(root, "stock_daily"):
        if row["trade_date"]:
            stored[plain.listed_symbol(row["symbol"])].add(row["trade_date"])
    as_of = as_of or max(max(days) for days in stored.values())
    days = sorted({row["day"] for row in plain.table(root, "trading_calendar") if row["is_open"] and row["day"] <= as_of})
    expected = {}
    for symbol in {plain.listed_symbol(row["ticker"]) for row in plain.table(root, "watchlist") if row["active"]}:
        own = stored.get(symbol, set())
        lacks = [day not in own and (not own or day >= min(own)) for day in days]
        missing = [day for day, lack in zip(days, lacks) if lack]
        if missing:
            gaps = sum(lack and not before for before, lack in zip([False, *lacks], lacks))
            period = "max"
            for name, months in (("1y", 12), ("6mo", 6), ("3mo", 3), ("1mo", 1)):
                year, month = divmod(as_of.year * 12 + as_of.month - 1 - months, 12)
                last = (dt.date(year + month // 11, (month + 1) % 12 + 1, 1) - dt.timedelta(1)).day
                period = name if dt.date(year, month + 1, min(as_of.day, last)) <= missing[0] else period
            expected[(symbol,)] = {
                "missing_days": len(missing), "gaps": gaps, "first_missing": missing[0], "last_missing": missing[-1], "period": period,
            }
    return expected


@pytest.mark.parametrize("as_of", [None, dt.date(2021, 5, 31)])
def test_backfill_plan(spark, root, as_of):
    assert_same(collected(jobs.backfill_plan(spark, root, as_of), "symbol"), expected_plan(root, as_of))


def test_backfill_of_unstored_and_complete_symbols(spark):
    day = lambda n: dt.date(2025, 3, n)
    calendar = spark.createDataFrame([(day(n), n % 7 not in (1, 2)) for n in range(1, 32)] * 2, "day date, is_open boolean")
    watched = spark.createDataFrame([(" new.VN ", True), ("OLD.VN", True), ("old.vn", True), ("OFF.VN", False)], "ticker string, active boolean")
    stored = spark.createDataFrame([("OLD", day(n)) for n in (2, 3, 4, 5, 6, 7, 10)] + [("old", None)], "symbol string, trade_date date")
    found = knowledge.backfill_plan(watched, stored, calendar)
    assert [tuple(row) for row in found.collect()] == [("NEW", 6, 1, day(3), day(10), "1mo")]


@pytest.mark.parametrize("n, factor", [(10, 5), (2, 0)])
def test_price_outliers(spark, root, n, factor):
    series = defaultdict(list)
    for row in plain.enriched(plain.table(root, "bar_feed")):
        if row["trade_date"]:
            series[row["symbol"]].append((row["trade_date"], row["close_price"]))
    expected = {}
    for symbol, rows in series.items():
        for i, (date, close) in enumerate(rows):
            window = [price for _, price in rows[max(0, i - n) : i + n + 1]]
            middle = median(window)
            spread = median([abs(price - middle) for price in window])
            if abs(close - middle) > factor * spread:
                expected[symbol, date] = {"close_price": close, "median_close": middle, "spread": spread}
    assert_same(collected(jobs.price_outliers(spark, root, n, factor), "symbol", "trade_date"), expected)


def test_stored_gap_fill(spark, root):
    columns = ["pct_change", "ma5", "ma20", "vol_ma5"]
    key = lambda row: (row["symbol"], row["trade_date"])
    stored = {key(row): row for row in plain.table(root, "stock_daily")}
    history = [row for row in stored.values() if row["trade_date"] and row["close_price"] > 0]
    history += [row for row in plain.enriched(plain.table(root, "bar_feed")) if row["trade_date"] and key(row) not in stored]
    expected = {}
    for row in plain.with_indicators(history):
        old = stored.get(key(row))
        filled = [name for name in columns if old and plain.price(old[name]) is None and row[name] is not None]
        if filled:
            expected[key(row)] = {"filled": filled, **{name: row[name] for name in [*columns, "signal"]}}
    assert_same(collected(jobs.stored_gap_fill(spark, root), "symbol", "trade_date"), expected)


@pytest.mark.parametrize("days", [30, 1])
def test_landed_distinct(spark, root, days):
    landed = defaultdict(list)
    for row in map(plain.bar, plain.table(root, "bar_feed")):
        day = (row["landed_at"].replace(tzinfo=None) + dt.timedelta(hours=7)).date()
        landed[day].append((row["symbol"], row["trade_date"]))
    found = collected(jobs.landed_distinct(spark, root, days), "landing_day")
    assert {day for (day,) in found} == set(landed)
    for (day,), row in found.items():
        span = [bar for back in range(days) for bar in landed.get(day - dt.timedelta(back), [])]
        assert row["rows"] == len(span)
        assert row["approx_symbols"] == pytest.approx(len({symbol for symbol, _ in span}), rel=0.02)
        assert row["approx_bars"] == pytest.approx(len({bar for bar in span if bar[1]}), rel=0.02)


def test_a_new_landing_day_reads_only_its_own_rows(spark, small, scratch):
    feed = read_feed(spark, small)
    half = feed.agg(F.expr("percentile_approx(landed_at, 0.5)")).first()[0].date()
    landings.add_summaries(feed.where(exchange_date("landed_at") <= F.lit(half)), f"{scratch}/days")
    # Rows of stored days that are not the feed's any more would change the counts if they were read again.
    altered = feed.unionAll(feed.where(exchange_date("landed_at") <= F.lit(half)))
    landings.add_summaries(altered, f"{scratch}/days")
    landings.add_summaries(altered, f"{scratch}/days")
    counts = lambda summaries: sorted(map(tuple, summaries.select("landing_day", "rows").collect()))
    assert counts(landings.read_summaries(spark, f"{scratch}/days")) == counts(landings.landing_summaries(feed))


def expected_moments(root):
    """Every bar's values from the moment they hold, by enriching all that had landed at every moment."""
    feeds = defaultdict(list)
    for row in plain.table(root, "bar_feed"):
        feeds[plain.symbol(row["ticker"])].append(row)
    names = ["close_price", "volume", "pct_change", "ma5", "ma20", "vol_ma5", "signal"]
    found = {}
    for symbol, feed in feeds.items():
        said = {}
        for moment in sorted({row["landed_at"] for row in feed}):
            for row in plain.enriched([row for row in feed if row["landed_at"] <= moment]):
                values = {name: row[name] for name in names}
                if row["trade_date"] and said.get(row["trade_date"]) != values:
                    said[row["trade_date"]] = found[symbol, row["trade_date"], moment.replace(tzinfo=None)] = values
    return found
