"""Properties over random dirty feeds: equal to the reference SQL, independent of partitioning and of other symbols."""

from __future__ import annotations

import datetime as dt
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketbars.functions.params import DEFAULT_RUN_TS
from marketbars.operators.indicators import enrich, enriched_bars_sql
from marketbars.schemas import FEED_SCHEMA
from tests.duck import rows, spark_rows

import duckdb

LANDED = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
# Made-up tickers: plain, lower case, trailing space, and one with '.VN' inside.
TICKERS = ["AAA.VN", "aaa.vn", "BBB.VN ", "C.VN.VNX"]
DAY0 = dt.date(2025, 1, 1)

prices = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.sampled_from([0.0, -1.5]),
    st.integers(min_value=100, max_value=100_000).map(lambda c: c / 100),
    st.floats(min_value=0.001, max_value=60_000, allow_nan=False, allow_infinity=False),
)
volumes = st.one_of(st.none(), st.just(0), st.just(-3), st.integers(min_value=1, max_value=10**9))
date_texts = st.one_of(
    st.none(),
    st.integers(min_value=0, max_value=40).flatmap(
        lambda d: st.sampled_from(
            [
                (DAY0 + dt.timedelta(days=d)).isoformat(),
                (DAY0 + dt.timedelta(days=d)).isoformat() + " 00:00:00+07:00",
                (DAY0 + dt.timedelta(days=d)).isoformat() + "T00:00:00+07:00",
            ]
        )
    ),
)
landed_row = st.tuples(st.sampled_from(TICKERS), date_texts, prices, prices, volumes)


@st.composite
def feeds(draw):
    base = draw(st.lists(landed_row, min_size=1, max_size=120))
    out = []
    for seq, (ticker, date, open_, close, volume) in enumerate(base, start=1):
        row = (seq, 1, ticker, date, open_, open_, open_, close, volume, 0.0, 0.0, LANDED)
        out.append(row)
        if draw(st.booleans()) and draw(st.booleans()):
            out.append(row)  # a landing replay: identical in every column
    return out


def _reference(spark, df, folder):
    path = f"{folder}/feed-{uuid.uuid4().hex}"
    df.write.parquet(path)
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    con.sql(f"CREATE VIEW bar_feed AS SELECT * FROM '{path}/*.parquet'")
    return rows(con.sql(enriched_bars_sql(DEFAULT_RUN_TS)).fetchall())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feed=feeds())
def test_enrich_equals_reference_sql(spark, tmp_path, feed):
    df = spark.createDataFrame(feed, FEED_SCHEMA)
    assert spark_rows(enrich(df, DEFAULT_RUN_TS)) == _reference(spark, df, str(tmp_path))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feed=feeds(), parts=st.integers(min_value=1, max_value=9))
def test_enrich_does_not_depend_on_partitioning(spark, feed, parts):
    df = spark.createDataFrame(feed, FEED_SCHEMA)
    assert spark_rows(enrich(df.repartition(parts), DEFAULT_RUN_TS)) == spark_rows(enrich(df.coalesce(1), DEFAULT_RUN_TS))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feed=feeds(), ticker=st.sampled_from(TICKERS))
def test_symbols_do_not_affect_each_other(spark, feed, ticker):
    df = spark.createDataFrame(feed, FEED_SCHEMA)
    symbol = ticker.replace(".VN", "")
    alone = enrich(df.where(F.col("ticker") == ticker), DEFAULT_RUN_TS)
    together = enrich(df, DEFAULT_RUN_TS).where(F.col("symbol") == symbol)
    assert spark_rows(alone) == spark_rows(together)
