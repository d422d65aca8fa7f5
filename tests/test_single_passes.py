"""Jobs that read the feed once, name what is missing, and take a backlog in bounded parts."""

from __future__ import annotations

import datetime as dt
import logging

import pytest
from pyspark.sql import functions as F
from marketbars.operators.indicators import add_indicators
from marketbars.sources import feed as feed_sources


def test_missing_tickers_are_named_before_the_job_fails(spark, caplog):
    listed = spark.createDataFrame([("GONE.VN", "a", True), ("LOST.VN", "b", True)], "ticker string, list_name string, active boolean")
    coverage = feed_sources.feed_coverage(spark.createDataFrame([("HERE.VN",)], "ticker string"), listed)
    with caplog.at_level(logging.WARNING), pytest.raises(feed_sources.ExtractError):
        feed_sources.require_coverage(coverage)
    assert {record.getMessage() for record in caplog.records} >= {"no bars landed for GONE.VN", "no bars landed for LOST.VN"}


def test_coverage_is_computed_once(spark):
    listed = spark.createDataFrame([("HERE.VN", "a", True)], "ticker string, list_name string, active boolean")
    coverage = feed_sources.require_coverage(feed_sources.feed_coverage(spark.createDataFrame([("HERE.VN",)], "ticker string"), listed))
    assert [tuple(row) for row in coverage.collect()] == [("HERE.VN", 1, "ok")]
    # What is returned reads the stored result, not the feed.
    assert "Join" not in coverage._jdf.queryExecution().executedPlan().toString()


def test_one_corrupt_symbol_stops_no_other(spark):
    day = dt.date(2025, 1, 1)
    rows = [("BAD", day + dt.timedelta(i), 9e18, 2**62) for i in range(25)] + [("GOOD", day + dt.timedelta(i), 10.0 + i, 3) for i in range(25)]
    found = add_indicators(spark.createDataFrame(rows, "symbol string, trade_date date, close_price double, volume bigint"))
    last = {row["symbol"]: row for row in found.where(F.col("trade_date") == F.lit(day + dt.timedelta(24))).collect()}
    assert (last["GOOD"]["ma5"], last["GOOD"]["ma20"], last["GOOD"]["vol_ma5"]) == (32.0, 24.5, 3.0)
    assert last["BAD"]["ma20"] == pytest.approx(9e18) and last["BAD"]["vol_ma5"] == pytest.approx(2.0**62)
