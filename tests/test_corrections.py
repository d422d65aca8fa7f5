"""The correcting store against plain Python, however the feed is cut, stopped or read again."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from marketbars import jobs
from marketbars.schemas import FEED_SCHEMA, STORED_COLUMNS, STORED_SCHEMA
from marketbars.sinks.versioned import VersionedBars
from marketbars.sources.tables import read_deliveries, read_feed, read_stored
from marketbars.streaming import corrections
from tests import plain
from tests.duck import rows, spark_rows


def valid(row):
    return plain.clean(row) and row["volume"] >= 0


def expected(root):
    requested = {row["delivery_id"]: row["requested_at"] for row in plain.table(root, "deliveries")}
    landed = [row for row in map(plain.bar, plain.table(root, "bar_feed")) if valid(row)]
    key = lambda row: (row["symbol"], row["trade_date"])
    age = lambda row: (-requested[row["delivery_id"]].timestamp(), -row["delivery_id"], row["ingest_seq"])
    first = plain.first_by(landed, key, age)
    bars = dict(first)
    for row in plain.table(root, "stock_daily"):
        row |= {name: plain.price(row[name]) for name in ("open_price", "high_price", "low_price", "close_price")}
        if valid(row) and key(row) not in first:
            bars[key(row)] = row
    return rows(tuple(row[name] for name in STORED_COLUMNS) for row in plain.with_indicators(list(bars.values())))


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_equals_plain_rules(spark, data_dir, table):
    root = f"{data_dir}/{table}"
    assert spark_rows(jobs.correcting_refresh(spark, root)) == expected(root)


def test_any_cut_a_stop_while_writing_and_a_second_reading(spark, small, scratch):
    feed = read_feed(spark, small)
    # Newest fetches land first, so that older ones must not overwrite them.
    feed.repartitionByRange(5, feed["ingest_seq"].desc()).write.parquet(f"{scratch}/landing")
    store = VersionedBars(spark, f"{scratch}/store", buckets=7)
    corrections.start_store(store, read_stored(spark, small))
    seen, before = [], []

    def stop_on_third():
        before.append(spark_rows(corrections.stored_bars(store)))
        seen.append(store._state()[0]["version"])
        if len(seen) == 3:
            raise RuntimeError("stopped before the third batch is published")

    run = lambda hook=None, progress="progress": corrections.run_corrections(
        spark, f"{scratch}/landing", lambda: read_deliveries(spark, small), store, f"{scratch}/{progress}", 1, hook
    )
    with pytest.raises(StreamingQueryException, match="stopped before the third batch"):
        run(stop_on_third)
    # The third batch was written but readers still see what the second one left.
    assert seen == [1, 2, 3] and spark_rows(corrections.stored_bars(store)) == before[2] != before[1]
    run()
    assert store._state()[0]["version"] == 6
    assert spark_rows(corrections.stored_bars(store)) == expected(small)
    set_aside = spark_rows(store.quarantine(corrections.QUARANTINE_SCHEMA))
    invalid = {row["ingest_seq"] for row in map(plain.bar, plain.table(small, "bar_feed")) if not valid(row)}
    assert {row[-1] for row in set_aside} - {None} == invalid
    run(progress="from-the-start")
    assert spark_rows(corrections.stored_bars(store)) == expected(small)
    assert spark_rows(store.quarantine(corrections.QUARANTINE_SCHEMA)) == set_aside


def test_only_touched_buckets_are_rewritten(spark, scratch):
    day = lambda n: dt.date(2025, 1, n)
    stored = [(f"S{i}", day(2), *[10.0] * 4, 5, *[None] * 4, "NEUTRAL") for i in range(40)]
    store = VersionedBars(spark, f"{scratch}/store", buckets=8)
    corrections.start_store(store, spark.createDataFrame(stored, STORED_SCHEMA))
    moment = dt.datetime(2025, 1, 4)
    landed = [(1, 9, "S3.VN", "2025-01-02", None, None, None, 20.0, 7, 0.0, 0.0, moment), (2, 9, "S3.VN", "2025-01-03", *[30.0] * 4, -1, 0.0, 0.0, moment)]
    fetches = spark.createDataFrame([(9, moment)], "delivery_id long, requested_at timestamp")
    before = {row["bucket"]: row["folder"] for row in store._state() if row["kind"] == "bars"}
    corrections.correct_store(store, spark.createDataFrame(landed, FEED_SCHEMA), fetches)
    after = {row["bucket"]: row["folder"] for row in store._state() if row["kind"] == "bars"}
    assert sum(after[bucket] != before[bucket] for bucket in before) == 1
    found = {row["symbol"]: row for row in corrections.stored_bars(store).collect()}
    assert len(found) == 40 and (found["S3"]["open_price"], found["S3"]["close_price"], found["S3"]["volume"]) == (None, 20.0, 7)
    assert [row["close_price"] for row in store.quarantine(corrections.QUARANTINE_SCHEMA).collect()] == [30.0]
