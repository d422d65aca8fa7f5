"""Low prices, failed runs, strict files and landing days that close late. All bars are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from marketbars.functions.params import DEFAULT_RUN_TS
from marketbars.operators.indicators import with_exact_price_mean
from marketbars.plans import runs
from marketbars.schemas import DELIVERY_SCHEMA, FEED_SCHEMA
from marketbars.session import shared_root
from marketbars.sinks.files import StoreTarget, absent_table, path_exists, read_csv

LANDED = dt.datetime(2025, 3, 7, 10, tzinfo=dt.timezone.utc)


def landed(ticker, date, close, volume=5, seq=1):
    return (seq, 1, ticker, date, close, close, close, close, volume, 0.0, 0.0, LANDED)


def test_means_of_low_prices_are_exact(spark):
    rng = random.Random(1)
    series = [[0.045] * 5, [0.005] * 5, [0.189, 0.365, 0.416, 0.153, 0.152], [1e-9, 0.001, 9.5, 0.3, 7.0], [1e6, 0.1, 0.2, 0.3, 1e-5]]
    series += [[rng.choice((0.005, 0.015, 0.1, 1 / 3, 0.995, 12.345)) * rng.choice((1, 0.5, 3)) for _ in range(5)] for _ in range(300)]
    rows = [(str(i), dt.date(2025, 1, day), price) for i, prices in enumerate(series) for day, price in enumerate(prices, 1)]
    frame = with_exact_price_mean(spark.createDataFrame(rows, "symbol string, trade_date date, p double"), "mean", "p", 5)
    means = {int(row["symbol"]): row["mean"] for row in frame.where("mean is not null").collect()}
    for i, prices in enumerate(series):
        exact = float(sum(map(Fraction, prices)) / 5)
        assert round(means[i] * 100) == round(exact * 100), prices


def _run(spark, scratch, rows):
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    deliveries = spark.createDataFrame([(1, 7, "A.VN", "3mo", LANDED, 1, "ok", None)], DELIVERY_SCHEMA)
    target = StoreTarget(path=f"{scratch}/target")
    with pytest.raises(runs.RunFailed) as failed:
        runs.run_with_report(spark, feed, deliveries, 7, DEFAULT_RUN_TS, target, f"{scratch}/backup")
    assert not path_exists(spark, f"{scratch}/target") and not path_exists(spark, f"{scratch}/backup")
    return failed.value.report


@pytest.mark.parametrize("rows", [[], [landed("A.VN", "2025-03-06", 9.0, -4)], [landed("A.VN", "yesterday", 9.0)]])
def test_every_failed_run_is_reported(spark, scratch, rows):
    report = _run(spark, scratch, rows)
    assert report.status == "failed" and report.errors[0]


def test_infinite_prices_count_as_missing(spark):
    from marketbars.operators.indicators import enrich

    rows = [landed("A.VN", "2025-03-05", 9.0), landed("A.VN", "2025-03-06", float("inf"), seq=2)]
    assert enrich(spark.createDataFrame(rows, FEED_SCHEMA), DEFAULT_RUN_TS).count() == 1


def test_csv_header_and_whole_numbers_are_checked(spark, scratch):
    schema = spark.createDataFrame([], "a double, b double, n bigint").schema
    for name, text in {"swapped": "b,a,n\n1,2,3\n", "fraction": "a,b,n\n1,2,100.7\n", "good": "a,b,n\n1,2,100.0\n"}.items():
        spark.createDataFrame([(text.strip(),)], "value string").select(F.explode(F.split("value", "\n"))).coalesce(1).write.text(f"{scratch}/{name}")
    assert read_csv(spark, f"{scratch}/good", schema, ("n",)).first()["n"] == 100
    for name in ("swapped", "fraction"):
        with pytest.raises(Exception):
            read_csv(spark, f"{scratch}/{name}", schema, ("n",)).collect()


def test_only_a_missing_table_reads_as_an_empty_store():
    class Cause:
        def __init__(self, state, cause=None):
            self.getSQLState, self.getCause = (lambda: state), (lambda: cause)

    class Failure(Exception):
        def __init__(self, cause):
            self.java_exception = cause

    assert absent_table(Failure(Cause(None, Cause("42P01"))))
    assert not absent_table(Failure(Cause("3D000")))  # a missing database
    assert not absent_table(Exception('role "x" does not exist'))


def test_the_shared_folder_is_the_one_that_the_session_names(spark):
    assert shared_root(spark) == (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()).rstrip("/")
