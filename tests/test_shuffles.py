"""Jobs over many fetches move landed rows no more often than needed and keep no bar that can't matter."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from marketbars import jobs
from marketbars.functions.params import DEFAULT_RUN_TS
from marketbars.operators import adjustment, loading, monitoring
from marketbars.plans.runs import raw_bars_with, replay_runs
from marketbars.schemas import DELIVERY_SCHEMA, FEED_SCHEMA

NOON = dt.datetime(2025, 1, 10, 5, tzinfo=dt.timezone.utc)


def landed(spark, rows):
    """Feed rows from (ingest_seq, delivery_id, day of January, close, volume), made up for these tests."""
    return spark.createDataFrame(
        [(seq, fetch, "AAA.VN", day and f"2025-01-{day:02d}", close, close, close, close, volume, 0.0, 0.0, NOON) for seq, fetch, day, close, volume in rows],
        FEED_SCHEMA,
    )


def fetches(spark, runs):
    return spark.createDataFrame(
        [(fetch, run, "AAA.VN", "1mo", NOON + dt.timedelta(hours=fetch), 1, "ok", None) for fetch, run in runs.items()], DELIVERY_SCHEMA
    )


def plan(df):
    """The plan before anything has run, in which each step stands once."""
    return df.select("*")._jdf.queryExecution().executedPlan().toString()


def test_replay_keeps_only_bars_that_can_be_inserted_or_fail_a_run(spark):
    feed = landed(spark, [(1, 1, 1, 5.0, 10), (2, 1, 2, 5.0, -1), (3, 1, 3, 5.0, 10), (4, 2, 1, 6.0, 10), (5, 2, 2, 6.0, 10), (6, 2, 3, 6.0, 10), (7, 2, 3, 7.0, 10)])
    stored = spark.createDataFrame([("AAA", dt.date(2025, 1, 1)), ("AAA", dt.date(2025, 1, 2))], "symbol string, trade_date date")
    result = replay_runs(feed, fetches(spark, {1: 1, 2: 2}), stored, DEFAULT_RUN_TS)
    assert [(row["trade_date"].day, row["run_id"], row["close_price"], row["pct_change"]) for row in result.inserted.collect()] == [(3, 2, 6.0, 0.0)]
    assert sorted((row["run_id"], row["status"], row["rows_inserted"]) for row in result.reports.collect()) == [(1, "failed", 0), (2, "success", 1)]
    kept = spark.read.parquet(*(file for file in result.inserted.inputFiles() if "verdicts" not in file))
    assert sorted((row["run_id"], row["trade_date"].day) for row in kept.collect()) == [(1, 2), (1, 3), (2, 3)]


def test_batches_are_cleaned_checked_and_compared_after_one_shuffle(spark):
    rows = landed(spark, [(1, 1, 1, 5.0, 10)])
    enriched = loading.enrich_batches(raw_bars_with(rows, "delivery_id"), DEFAULT_RUN_TS, ["delivery_id"])
    compared = loading.with_broken_rules(enriched, "delivery_id").groupBy("symbol", "trade_date").count()
    assert plan(compared).count("Exchange ") == 1


def test_unseen_bars_and_undated_keys(spark):
    schema = "symbol string, trade_date date"
    first, second = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    bars = spark.createDataFrame([("A", first), ("A", second), ("A", None), ("B", None), ("C", first), ("C", None)], schema)
    stored = spark.createDataFrame([("A", first), ("A", first), ("B", None), ("C", None)], schema)
    found = {tuple(row) for row in loading.unseen_bars(bars, stored).collect()}
    assert found == {("A", second), ("A", None), ("C", first)} == {tuple(row) for row in loading.new_rows(bars, stored).collect()}


def test_repeated_keys_of_a_batch(spark):
    day = dt.date(2025, 1, 1)
    rows = [(1, "A", day, 5.0, 1)] * 3 + [(1, "B", None, 5.0, 1)] * 2 + [(2, "A", day, 5.0, 1), (2, "B", None, 0.0, -1)]
    bars = spark.createDataFrame(rows, "batch int, symbol string, trade_date date, close_price double, volume bigint")
    found = loading.batch_failures(loading.with_broken_rules(bars, "batch"), "batch")
    counts = ("batch", "close_violations", "volume_violations", "unique_violations", "passed")
    assert sorted(tuple(row[name] for name in counts) for row in found.collect()) == [(1, 0, 0, 3, False), (2, 1, 1, 0, False)]


def test_audit_sorts_each_landed_row_once(spark):
    nan = float("nan")
    rows = [(1, 1, 1, 5.0, 10), (1, 1, 1, 5.0, 10), (2, 1, 1, nan, None), (3, 1, 2, 0.0, -1), (4, 1, None, None, 1), (4, 1, None, None, 1), (5, 2, None, 5.0, 0)]
    audit = monitoring.delivery_audit(landed(spark, rows))
    assert sorted(map(tuple, audit.collect())) == [(1, 6, 2, 3, 1, 1, 1, 2), (2, 1, 0, 0, 0, 0, 0, 0)]
    assert "Expand" not in plan(audit) and plan(audit).count("Exchange ") == 1


@pytest.mark.parametrize("values", [["close_price"], ["open_price", "high_price", "low_price", "close_price", "volume"]])
def test_fetched_bars_are_sorted_once(spark, values):
    feed = landed(spark, [(1, 1, 1, 5.0, 10), (2, 1, 1, 6.0, 10), (3, 1, 2, 7.0, 10), (4, 2, 2, 3.5, 10)])
    fetched = adjustment.fetched_bars(feed, fetches(spark, {1: 1, 2: 1}), values)
    found = sorted((row["delivery_id"], row["trade_date"].day, row["close_price"], row["next_close_price"]) for row in fetched.collect())
    assert found == [(1, 1, 5.0, 7.0), (1, 2, 7.0, None), (2, 2, 3.5, None)]
    # One sort of the bars and, for the join, one of the fetches.
    assert plan(fetched).count("Sort [") == 2 and "Aggregate" not in plan(fetched)


def test_adjusted_days_combine_no_rows_before_their_shuffle(spark):
    feed = landed(spark, [(1, 1, 1, 10.0, 10), (2, 1, 2, 12.0, 10), (3, 2, 2, 6.0, 10)])
    days = adjustment.adjusted_days(feed, fetches(spark, {1: 1, 2: 1}))
    assert sorted((row["trade_date"].day, row["close_price"], row["adj_close"]) for row in days.collect()) == [(1, 10.0, 5.0), (2, 6.0, 6.0)]
    below = plan(days).rsplit("Exchange hashpartitioning(symbol#", 1)[1]
    assert "Aggregate" not in below


def test_period_bars_combine_no_fetched_rows_before_their_shuffle(spark, small):
    below = plan(jobs.period_bars(spark, small)).rsplit("Exchange hashpartitioning(symbol#", 1)[1]
    assert "Aggregate" not in below


def test_backtest_carries_no_values_that_it_does_not_trade_on(spark, small):
    read = plan(jobs.signal_backtest(spark, small))
    assert "Close" in read and "High" not in read


def test_pairs_of_averages_share_the_sorted_bars(spark, small):
    below = plan(jobs.window_tuning(spark, small)).rsplit("Generate ", 1)[1]
    # Each year of a symbol is one row before rows multiply by pair.
    assert re.search(r"Aggregate\(keys=\[symbol#\d+, year#\d+\]", below)
