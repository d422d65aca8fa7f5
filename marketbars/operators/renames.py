"""Tickers that were renamed, and histories carried across renames.

A renamed company is quoted under both tickers for a while, with the same bars.
Symbols are compared only where they have an equal bar (date, close and
volume), never all with all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.params import TICKER_SUFFIX
from marketbars.operators.cleaning import drop_missing, positive_close, prepare_bars
from marketbars.operators.indicators import add_indicators
from marketbars.schemas import KEY
from marketbars.session import shared_root

#: Dates on which both tickers must have bars.
MIN_SHARED_DAYS = 5


def _listed_symbol(ticker: str = "ticker"):
    """The symbol whatever the ticker's case and spaces around it."""
    return F.replace(F.upper(F.trim(ticker)), F.lit(TICKER_SUFFIX), F.lit(""))


def quoted_bars(feed: DataFrame, board: DataFrame) -> DataFrame:
    """One valid, dated bar per symbol and date from two feeds: the first feed's before the board's, then the first landed."""
    boarded = board.withColumnRenamed("board_seq", "ingest_seq")
    columns = ["ingest_seq", "ticker", "Date", "Open", "High", "Low", "Close", "Volume"]
    both = feed.select(*columns, F.lit(0).alias("feed")).unionByName(boarded.select(*columns, F.lit(1).alias("feed")))
    prepared = prepare_bars(both.withColumn("symbol", _listed_symbol()).drop("ticker"), keep=["feed"])
    valid = positive_close(drop_missing(prepared)).where("trade_date IS NOT NULL")
    first = F.min(F.struct("feed", "ingest_seq", "close_price", "volume")).alias("first")
    return valid.groupBy(*KEY).agg(first).select(*KEY, "first.close_price", "first.volume")


def symbol_renames(bars: DataFrame) -> DataFrame:
    """Pairs of an old and a new symbol of one company, from the result of :func:`quoted_bars`.

    The new symbol starts and ends later than the old one, both have bars on
    at least five common dates, and more than half of these are equal in
    close and volume.
    """
    old, new = bars.alias("old"), bars.alias("new")
    equal = [F.col(f"old.{name}") == F.col(f"new.{name}") for name in ("trade_date", "close_price", "volume")]
    spans = bars.groupBy("symbol").agg(F.min("trade_date").alias("first"), F.max("trade_date").alias("last"))
    matching = (
        old.join(new, [*equal, F.col("old.symbol") != F.col("new.symbol")])
        .groupBy(F.col("old.symbol").alias("old_symbol"), F.col("new.symbol").alias("new_symbol"))
        .agg(F.count(F.lit(1)).alias("matching_days"))
        .where(F.col("matching_days") > MIN_SHARED_DAYS // 2)
        .join(spans.select(F.col("symbol").alias("old_symbol"), F.col("first").alias("old_first"), F.col("last").alias("old_last")), "old_symbol")
        .join(spans.select(F.col("symbol").alias("new_symbol"), F.col("first").alias("new_first"), F.col("last").alias("new_last")), "new_symbol")
        .where("new_first > old_first AND new_last > old_last")
    )
    dates = bars.select("symbol", "trade_date")
    shared = (
        matching.join(dates.withColumnRenamed("symbol", "old_symbol"), "old_symbol")
        .join(dates.withColumnRenamed("symbol", "new_symbol"), ["new_symbol", "trade_date"])
        .groupBy("old_symbol", "new_symbol", "matching_days", "old_last", "new_first")
        .agg(F.count(F.lit(1)).alias("shared_days"))
    )
    return shared.where((F.col("shared_days") >= MIN_SHARED_DAYS) & (2 * F.col("matching_days") > F.col("shared_days"))).select(
        "old_symbol", "new_symbol", "shared_days", "matching_days", "old_last", "new_first"
    )


def current_symbols(renames: DataFrame) -> DataFrame:
    """Where each renamed symbol's chain of renames ends: ``symbol``, ``current`` and ``renames``, the steps to it.

    Of several new symbols, the one with most matching days counts, then the
    first by name.  Every round doubles the steps that each symbol looks
    ahead, so a chain of n renames takes about log2(n) rounds; a new symbol
    always ends later than the old one, so chains never close.
    """
    best = Window.partitionBy("old_symbol").orderBy(F.desc("matching_days"), "new_symbol")
    chosen = renames.withColumn("_rank", F.row_number().over(best)).where("_rank = 1")
    ahead = chosen.select(F.col("old_symbol").alias("symbol"), F.col("new_symbol").alias("current"), F.lit(1).alias("renames"))
    shared_root(renames.sparkSession)
    ahead = ahead.checkpoint()
    while True:
        further = ahead.select(F.col("symbol").alias("current"), F.col("current").alias("_end"), F.col("renames").alias("_more"))
        joined = ahead.join(further, "current", "left").checkpoint()
        if joined.where("_end IS NOT NULL").isEmpty():
            return ahead
        ahead = joined.select(
            "symbol", F.coalesce("_end", "current").alias("current"), (F.col("renames") + F.coalesce("_more", F.lit(0))).alias("renames")
        )


def renamed_history(bars: DataFrame, renames: DataFrame) -> DataFrame:
    """All bars under their company's current symbol, with indicators that run on through every rename.

    Where several of a company's symbols have a bar on one date, the one
    fewest renames away counts, then the first by name; ``traded_as`` tells which.
    """
    placed = bars.join(current_symbols(renames), "symbol", "left").select(
        F.coalesce("current", "symbol").alias("company"),
        "trade_date",
        F.struct(F.coalesce("renames", F.lit(0)).alias("renames"), "symbol", "close_price", "volume").alias("bar"),
    )
    nearest = placed.groupBy("company", "trade_date").agg(F.min("bar").alias("bar"))
    return add_indicators(
        nearest.select(
            F.col("company").alias("symbol"), "trade_date", F.col("bar.symbol").alias("traded_as"), "bar.close_price", "bar.volume"
        )
    )
