"""Random loader tables: set-based replays equal one-batch-at-a-time loads."""

from __future__ import annotations

import datetime as dt
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketbars import jobs
from marketbars.functions.params import DEFAULT_RUN_TS
from marketbars.schemas import DELIVERY_SCHEMA, FEED_SCHEMA, STORED_SCHEMA, WATCHLIST_SCHEMA
from tests.duck import rows, spark_rows
from tests.sequential import landing_day_batches, run_batches, sequential_loads

# Made-up tickers, including a lower-case one.
TICKERS = ["AAA.VN", "BBB.VN", "ccc.vn"]
DAY0 = dt.date(2025, 3, 3)
START = dt.datetime(2025, 3, 10, 9, tzinfo=dt.timezone.utc)

bar = st.tuples(
    st.one_of(st.none(), st.integers(min_value=0, max_value=25)),  # day offset of the bar, or no date
    st.one_of(st.none(), st.integers(min_value=-1, max_value=400).map(lambda c: c / 4)),  # close
    st.one_of(st.none(), st.integers(min_value=-2, max_value=50)),  # volume (negatives fail validation)
)
fetch = st.tuples(st.sampled_from(TICKERS), st.lists(bar, min_size=0, max_size=12), st.integers(min_value=0, max_value=40))
run = st.lists(fetch, min_size=1, max_size=3)
stored_key = st.tuples(st.sampled_from(["AAA", "BBB", "ccc"]), st.one_of(st.none(), st.integers(min_value=0, max_value=25)))


@st.composite
def loader_tables(draw):
    runs = draw(st.lists(run, min_size=1, max_size=4))
    deliveries, feed = [], []
    seq = delivery_id = 0
    for run_index, fetches in enumerate(runs):
        for ticker, bars, hours in fetches:
            delivery_id += 1
            requested = START + dt.timedelta(days=run_index, hours=hours % 8)
            status = "ok" if bars else "empty"
            deliveries.append((delivery_id, 100 + run_index, ticker, "3mo", requested, 1, status, None))
            landed = requested + dt.timedelta(hours=hours)
            for day, close, volume in bars:
                seq += 1
                text = None if day is None else (DAY0 + dt.timedelta(days=day)).isoformat()
                feed.append((seq, delivery_id, ticker, text, close, close, close, close, volume, 0.0, 0.0, landed))
    keys = draw(st.lists(stored_key, max_size=6, unique=True))
    stored = [(s, None if d is None else DAY0 + dt.timedelta(days=d), None, None, None, 9.0, 9, None, None, None, None, "NEUTRAL") for s, d in keys]
    return feed, deliveries, stored


def _write_tables(spark, folder, feed, deliveries, stored):
    watch = [(t, "core", START, True, None) for t in TICKERS]
    for name, data, schema in (
        ("bar_feed", feed, FEED_SCHEMA),
        ("deliveries", deliveries, DELIVERY_SCHEMA),
        ("stock_daily", stored, STORED_SCHEMA),
        ("watchlist", watch, WATCHLIST_SCHEMA),
    ):
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(tables=loader_tables())
def test_random_replays_equal_sequential_loads(spark, tmp_path, tables):
    feed, deliveries, stored = tables
    folder = f"{tmp_path}/tables-{uuid.uuid4().hex}"
    _write_tables(spark, folder, feed, deliveries, stored)
    expected_reports, expected_store = sequential_loads(folder, run_batches(folder), DEFAULT_RUN_TS)
    reports = jobs.run_sequence_inserts(spark, folder).orderBy("seq").collect()
    assert [(r["run_id"], r["status"], r["rows_extracted"], r["rows_inserted"]) for r in reports] == expected_reports
    assert spark_rows(jobs.run_sequence_refresh(spark, folder)) == rows(expected_store)
    if feed:
        _, by_day = sequential_loads(folder, landing_day_batches(folder), DEFAULT_RUN_TS)
        assert spark_rows(jobs.incremental_refresh(spark, folder)) == rows(by_day)
