"""Small hand-built cases for indicators, rounding, cleaning order, dates, validation and loading."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketbars.functions.columns import round_half_even, symbol_from_ticker, trade_date_from_text
from marketbars.functions.params import DEFAULT_RUN_TS
from marketbars.operators import cleaning, indicators
from marketbars.plans import runs
from marketbars.schemas import ENRICHED_SCHEMA, FEED_SCHEMA, STORED_SCHEMA
from marketbars.sinks.files import StoreTarget, append_rows, read_csv, read_target, write_csv
from marketbars.sources import feed as feed_sources

DAY0 = dt.date(2025, 1, 2)
LANDED = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def _feed(spark, rows):
    """Landed rows ``(ingest_seq, ticker, date_text, open, close, volume)``."""
    full = [(s, 1, t, d, o, o, o, c, v, 0.0, 0.0, LANDED) for s, t, d, o, c, v in rows]
    return spark.createDataFrame(full, FEED_SCHEMA)


def _trend_feed(spark):
    rows, seq = [], 0
    for sym, close in [("UP", lambda i: 100.0 + i), ("DOWN", lambda i: 200.0 - i), ("FLAT", lambda i: 50.0),
                       ("TIE", lambda i: 100.01 if i == 19 else 100.0)]:
        for i in range(20):
            seq += 1
            rows.append((seq, f"{sym}.VN", (DAY0 + dt.timedelta(days=i)).isoformat(), close(i), close(i), 1000 + 10 * i))
    return _feed(spark, rows)


def test_indicators_and_signal(spark):
    out = indicators.enrich(_trend_feed(spark), DEFAULT_RUN_TS)
    got = {(r["symbol"], (r["trade_date"] - DAY0).days): r for r in out.collect()}
    up0, up3, up4, up19 = got[("UP", 0)], got[("UP", 3)], got[("UP", 4)], got[("UP", 19)]
    assert (up0["pct_change"], up0["ma5"], up0["vol_ma5"], up0["signal"]) == (None, None, None, "NEUTRAL")
    assert (up3["pct_change"], up3["ma5"]) == (0.98, None)
    assert (up4["pct_change"], up4["ma5"], up4["ma20"], up4["vol_ma5"]) == (0.97, 102.0, None, 1020.0)
    assert (up19["ma5"], up19["ma20"], up19["vol_ma5"], up19["signal"]) == (117.0, 109.5, 1170.0, "BUY")
    down = got[("DOWN", 19)]
    assert (down["pct_change"], down["ma5"], down["ma20"], down["signal"]) == (-0.55, 183.0, 190.5, "SELL")
    assert got[("FLAT", 19)]["signal"] == "NEUTRAL" and got[("FLAT", 19)]["pct_change"] == 0.0
    tie = got[("TIE", 19)]
    assert (tie["ma5"], tie["ma20"], tie["signal"]) == (100.0, 100.0, "NEUTRAL")
    assert out.select("loaded_at").distinct().collect()[0][0] == DEFAULT_RUN_TS.replace(tzinfo=None)


def test_rounding_halves_to_even_on_the_scaled_double(spark):
    df = spark.createDataFrame([(0.125,), (0.545,), (1.015,), (2.665,), (-0.001,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [0.12, 0.55, 1.01, 2.66, 0.0]
    assert str(got[-1]) == "0.0"


def test_exact_mean_on_a_tie_between_doubles(spark):
    # Back-adjusted closes whose exact mean lies exactly between two doubles.
    closes = [54049.99999999999, 53462.49999999999, 53658.33333333333, 54245.83333333333, 53658.33333333333,
              51602.08333333333, 50524.99999999999, 50133.33333333333, 51993.74999999999, 50818.74999999999,
              49839.58333333333, 49349.99999999999, 50000.0, 49550.0, 50400.0, 47250.0, 47600.0, 49600.0,
              50700.0, 52200.0]
    rows = [(i + 1, "X.VN", (DAY0 + dt.timedelta(days=i)).isoformat(), c, c, 100) for i, c in enumerate(reversed(closes))]
    out = indicators.enrich(_feed(spark, rows), DEFAULT_RUN_TS)
    last = out.orderBy(F.desc("trade_date")).first()
    assert last["ma20"] == 51031.88


def test_dates_and_symbols(spark):
    df = spark.createDataFrame([("2025-01-02 00:00:00+07:00",), ("2025-01-02T00:00:00+07:00",), ("2025-01-02",), (None,)], "d string")
    assert [r[0] for r in df.select(trade_date_from_text("d")).collect()] == [DAY0, DAY0, DAY0, None]
    with pytest.raises(Exception):
        spark.createDataFrame([("nope",)], "d string").select(trade_date_from_text("d")).collect()
    tickers = spark.createDataFrame([("A.VN.VNB",), ("abcd.vn",), ("ABCD.VN ",)], "t string")
    assert [r[0] for r in tickers.select(symbol_from_ticker("t")).collect()] == ["AB", "abcd.vn", "ABCD "]


def _stored(spark, rows):
    full = [(s, d, None, None, None, c, 1, None, None, None, None, "NEUTRAL") for s, d, c in rows]
    return spark.createDataFrame(full, STORED_SCHEMA)


def test_insert_if_absent_never_updates(spark, scratch):
    target = StoreTarget(path=f"{scratch}/target")
    append_rows(_stored(spark, [("A", DAY0, 10.0)]), target, "initial")
    batch = indicators.enrich(
        _feed(spark, [(1, "A.VN", "2025-01-02", 99.0, 99.0, 5), (2, "A.VN", "2025-01-03", 11.0, 11.0, 5),
                      (3, "B.VN", "2025-01-02", 20.0, 20.0, 5)]),
        DEFAULT_RUN_TS,
    )
    first = runs.insert_if_absent(spark, batch, target, f"{scratch}/backup")
    assert (first.rows_in_batch, first.rows_inserted) == (3, 2)
    stored = {(r["symbol"], r["trade_date"]): r["close_price"] for r in read_target(spark, target).collect()}
    assert stored[("A", DAY0)] == 10.0 and len(stored) == 3
    assert read_csv(spark, first.backup_path, ENRICHED_SCHEMA, ("volume",)).count() == 3
    again = runs.insert_if_absent(spark, batch, target, f"{scratch}/backup")
    assert again.rows_inserted == 0 and read_target(spark, target).count() == 3
    fresh = StoreTarget(path=f"{scratch}/absent")
    assert runs.insert_if_absent(spark, batch, fresh, None).rows_inserted == 3


def test_csv_round_trip_keeps_values(spark, scratch):
    # Made-up enriched rows with a trailing-space symbol, NULLs and a whole volume written as 100.0.
    rows = [(DAY0, None, 1.5, None, 2.0, 100, "ABCD ", None, None, None, None, "NEUTRAL", DEFAULT_RUN_TS)]
    df = spark.createDataFrame(rows, ENRICHED_SCHEMA)
    write_csv(df.withColumn("volume", F.col("volume").cast("double")), f"{scratch}/csv")
    back = read_csv(spark, f"{scratch}/csv", ENRICHED_SCHEMA, ("volume",)).collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in df.collect()]


def test_coverage_reports_missing_and_fails_when_none(spark):
    feed = _feed(spark, [(1, "A.VN", "2025-01-02", 1.0, 1.0, 1)])
    lists = spark.createDataFrame(
        [("A.VN", "core", LANDED, True, None), ("Z.VN", "core", LANDED, True, None)],
        "ticker string, list_name string, added_at timestamp, active boolean, note string",
    )
    cov = {r["ticker"]: (r["rows"], r["state"]) for r in feed_sources.feed_coverage(feed, lists).collect()}
    assert cov == {"A.VN": (1, "ok"), "Z.VN": (0, "missing")}
    with pytest.raises(feed_sources.ExtractError):
        feed_sources.require_coverage(feed_sources.feed_coverage(feed, lists.where(F.col("ticker") == "Z.VN")))


def test_raw_stage_round_trip_in_both_formats(spark, data_dir, scratch):
    import os

    from marketbars import jobs
    from marketbars.schemas import RAW_BAR_SCHEMA
    from marketbars.sinks.files import read_stage, write_stage
    from tests.duck import spark_rows

    raw = jobs.extract_bars(spark, os.path.join(data_dir, "odd"))
    for fmt in ("parquet", "csv"):
        path = f"{scratch}/raw-{fmt}"
        write_stage(raw, path, fmt)
        write_stage(raw, path, fmt)  # a second write replaces the first
        back = read_stage(spark, path, RAW_BAR_SCHEMA, fmt, ("Volume",))
        assert spark_rows(back) == spark_rows(raw)


def test_malformed_csv_value_fails_the_read(spark, scratch):
    path = f"{scratch}/bad.csv"
    with open(path, "w") as f:
        # Made-up stage file with a date that is not a date.
        f.write("trade_date,open_price,high_price,low_price,close_price,volume,symbol,pct_change,ma5,ma20,vol_ma5,signal,loaded_at\n")
        f.write("not-a-date,1,1,1,1,100.0,A,,,,,NEUTRAL,2026-01-01T00:00:00.000000Z\n")
    with pytest.raises(Exception):
        read_csv(spark, path, ENRICHED_SCHEMA, ("volume",)).collect()


def test_results_do_not_depend_on_the_session_time_zone(spark, data_dir, scratch):
    import os

    from marketbars import jobs
    from tests.duck import spark_rows

    root = os.path.join(data_dir, "sf0.001")
    utc = {name: spark_rows(getattr(jobs, name)(spark, root)) for name in ("enrich_bars", "trade_date", "approx_symbols_per_day", "late_landings")}
    write_csv(jobs.enrich_bars(spark, root), f"{scratch}/utc-backup")
    try:
        for zone in ("America/Los_Angeles", "Asia/Ho_Chi_Minh"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            for name, expected in utc.items():
                assert spark_rows(getattr(jobs, name)(spark, root)) == expected, (name, zone)
            back = read_csv(spark, f"{scratch}/utc-backup", ENRICHED_SCHEMA, ("volume",))
            assert spark_rows(back) == utc["enrich_bars"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_backup_of_new_rows_only_when_there_are_any(spark, scratch):
    import os

    from marketbars.sinks.files import path_exists

    batch = indicators.enrich(_feed(spark, [(1, "A.VN", "2025-01-02", 10.0, 10.0, 5)]), DEFAULT_RUN_TS)
    keys = batch.select("symbol", "trade_date")
    assert runs.backup_new_rows(batch, keys, f"{scratch}/none") is None
    assert not path_exists(spark, f"{scratch}/none")
    empty_keys = keys.limit(0)
    path = runs.backup_new_rows(batch, empty_keys, f"{scratch}/some")
    assert path and os.path.isdir(path)
    assert read_csv(spark, path, ENRICHED_SCHEMA, ("volume",)).count() == 1


def test_upsert_replaces_batch_keys_and_is_idempotent(spark):
    from marketbars.operators.loading import merge_bars
    from tests.duck import spark_rows

    stored = _stored(spark, [("A", DAY0, 10.0), ("A", None, 7.0), ("B", DAY0, 1.0)])
    batch = indicators.enrich(
        _feed(spark, [(1, "A.VN", "2025-01-02", 99.0, 99.0, 5), (2, "A.VN", None, 8.0, 8.0, 5), (3, "C.VN", "2025-01-02", 3.0, 3.0, 5)]),
        DEFAULT_RUN_TS,
    )
    once = merge_bars(stored, batch)
    closes = {(r["symbol"], r["trade_date"]): r["close_price"] for r in once.collect()}
    assert closes == {("A", DAY0): 99.0, ("A", None): 8.0, ("B", DAY0): 1.0, ("C", DAY0): 3.0}
    assert spark_rows(merge_bars(once, batch)) == spark_rows(once)


def test_absent_target_reads_as_empty(spark, scratch):
    from marketbars.sinks.files import read_target_keys

    keys = read_target_keys(spark, StoreTarget(path=f"{scratch}/missing"))
    assert keys.count() == 0 and keys.columns == ["symbol", "trade_date"]
