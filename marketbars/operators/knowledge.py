"""What was known when, what is missing, and what looks wrong."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.columns import differs
from marketbars.functions.params import TICKER_SUFFIX
from marketbars.operators.cleaning import drop_missing, positive_close, prepare_bars
from marketbars.schemas import KEY

#: Fetch periods from short to long, in calendar months; longer gaps need the whole history.
PERIOD_MONTHS = {"1mo": 1, "3mo": 3, "6mo": 6, "1y": 12}


def bar_versions(feed: DataFrame) -> DataFrame:
    """Every value that the feed has given a bar, with the time from which and until which it held.

    Valid, dated rows follow each other by landing time; of rows that landed
    together the last in landing sequence counts.  A version starts where
    close or volume changes, also back to an earlier value.  ``known_to`` is
    null for the latest version.
    """
    valid = positive_close(drop_missing(prepare_bars(feed, keep=["landed_at"]))).where("trade_date IS NOT NULL")
    landed = Window.partitionBy(*KEY).orderBy("landed_at", "ingest_seq")
    by_time = Window.partitionBy(*KEY).orderBy("landed_at")
    last = valid.withColumn("_next", F.lead("landed_at").over(landed)).where("_next IS NULL OR _next != landed_at")
    before = {f"_{name}": F.lag(name).over(by_time) for name in ("close_price", "volume")}
    changed = last.withColumns(before).where(
        F.col("_close_price").isNull() | differs("close_price", "_close_price") | differs("volume", "_volume")
    )
    return changed.select(
        *KEY,
        F.row_number().over(by_time).cast("bigint").alias("version"),
        "close_price",
        "volume",
        F.col("landed_at").alias("known_from"),
        F.lead("landed_at").over(by_time).alias("known_to"),
    )


def backfill_plan(watchlist: DataFrame, stored: DataFrame, calendar: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Watched symbols without stored bars on trading days, and the shortest fetch period that would fill them.

    Trading days are numbered, so that the days missing between two stored
    bars are the difference of their numbers; no symbol is combined with
    every day.  A symbol misses days from its first stored bar on, or all if
    it has none.  ``as_of`` defaults to the last stored date.
    """
    symbol = lambda name: F.replace(F.upper(F.trim(name)), F.lit(TICKER_SUFFIX), F.lit(""))
    if as_of is None:
        as_of = stored.agg(F.max("trade_date")).first()[0]
    watched = watchlist.where("active").select(symbol("ticker").alias("symbol")).distinct()
    # The calendar has one row a day whatever the data's size: one task counts its trading days, and all tasks get it.
    trading = F.coalesce(F.col("is_open") & (F.col("day") <= F.lit(as_of)), F.lit(False))
    counted = calendar.select("day", trading.alias("_trading")).distinct().withColumn(
        "number", F.count_if("_trading").over(Window.orderBy("day"))
    )
    days = F.broadcast(counted.where("_trading").select("day", "number"))
    last = counted.where("_trading").count()

    bars = stored.where("trade_date IS NOT NULL").select(symbol("symbol").alias("symbol"), F.col("trade_date").alias("day"))
    bars = bars.join(watched, "symbol", "left_semi").distinct()
    present = bars.join(days, "day").select("symbol", "number")
    # Nothing is missing before the first stored bar: the count starts at the trading day before it.
    before = F.broadcast(counted.select(F.col("day").alias("first_bar"), (F.col("number") - F.col("_trading").cast("int")).alias("number")))
    first = bars.groupBy("symbol").agg(F.min("day").alias("first_bar")).join(before, "first_bar")
    starts = watched.join(first, "symbol", "left").select("symbol", F.coalesce("number", F.lit(0)).alias("number"))
    ends = watched.select("symbol", F.lit(last + 1).alias("number"))
    by_number = Window.partitionBy("symbol").orderBy("number")
    gaps = (
        present.unionAll(starts).unionAll(ends)
        .withColumn("_next", F.lead("number").over(by_number))
        .where("_next > number + 1")
        .groupBy("symbol")
        .agg(
            F.sum(F.col("_next") - F.col("number") - 1).cast("bigint").alias("missing_days"),
            F.count(F.lit(1)).alias("gaps"),
            (F.min("number") + 1).alias("_first"),
            (F.max("_next") - 1).alias("_last"),
        )
    )
    named = gaps.join(days.select(F.col("number").alias("_first"), F.col("day").alias("first_missing")), "_first").join(
        days.select(F.col("number").alias("_last"), F.col("day").alias("last_missing")), "_last"
    )
    period = F.lit("max")
    for name, months in reversed(PERIOD_MONTHS.items()):
        reaches = F.add_months(F.lit(as_of), -months) <= F.col("first_missing")
        period = F.when(reaches, name).otherwise(period)
    return named.select("symbol", "missing_days", "gaps", "first_missing", "last_missing", period.alias("period"))


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _middle(ordered: Column) -> Column:
    """The median of a sorted array: the mean of its two middle values, or of its middle value with itself."""
    size = F.size(ordered)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def price_outliers(bars: DataFrame, n: int = 10, factor: float = 5) -> DataFrame:
    """Bars whose close differs from the median around them by more than ``factor`` times the usual difference.

    A bar's window is the bar itself with up to ``n`` bars of its symbol on
    either side.  ``spread`` is the median distance of the window's closes from
    their median; where it is 0, any difference counts.  ``bars`` has one
    valid bar per symbol and date; bars without a date are left out.
    """
    around = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(-n, n)
    distances = lambda median: F.transform("_closes", lambda close: F.abs(close - median))
    found = (
        bars.where("trade_date IS NOT NULL")
        .select(*KEY, "close_price", F.collect_list("close_price").over(around).alias("_closes"))
        .withColumn("median_close", _bound(F.array_sort("_closes"), _middle))
        .withColumn("spread", _bound(F.col("median_close"), lambda median: _bound(F.array_sort(distances(median)), _middle)))
    )
    far = F.abs(F.col("close_price") - F.col("median_close")) > factor * F.col("spread")
    return found.where(far).select(*KEY, "close_price", "median_close", "spread")
