"""How many different symbols and bars landed in a span of days, without going back to the feed.

Every landing day leaves one small summary: its number of rows and two
sketches that estimate distinct counts.  Sketches of several days merge into
one for the whole span, in which a symbol or bar counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.functions.columns import exchange_date, symbol_from_ticker, trade_date_from_text
from marketbars.functions.params import EXCHANGE_UTC_OFFSET_HOURS
from marketbars.sinks.files import path_exists

#: 2**16 registers: a standard error of 0.4%, and at most 64 KB a sketch.
_SKETCH_BITS = 16
_SUMMARY_SCHEMA = "landing_day date, rows bigint, symbols binary, bars binary"


def landing_summaries(feed: DataFrame) -> DataFrame:
    """One row per landing day (exchange time): rows landed, and sketches of their symbols and bars."""
    symbol = symbol_from_ticker("ticker")
    date = trade_date_from_text("Date").cast("string")
    rows = feed.select(exchange_date("landed_at").alias("landing_day"), symbol.alias("symbol"), F.concat(date, symbol).alias("bar"))
    return rows.groupBy("landing_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg("symbol", _SKETCH_BITS).alias("symbols"),
        F.hll_sketch_agg("bar", _SKETCH_BITS).alias("bars"),
    )


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """All stored summaries; a missing folder reads as empty."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], _SUMMARY_SCHEMA)
    return spark.read.schema(_SUMMARY_SCHEMA).parquet(folder)


def add_summaries(feed: DataFrame, folder: str) -> None:
    """Store the summaries of all landing days after the last stored one; earlier rows are not read.

    Call it when a landing day is over.
    """
    last = read_summaries(feed.sparkSession, folder).agg(F.max("landing_day")).first()[0]
    if last is not None:
        midnight = F.lit(f"{last} 00:00:00+{EXCHANGE_UTC_OFFSET_HOURS:02}:00").cast("timestamp")
        feed = feed.where(F.col("landed_at") >= midnight + F.expr("INTERVAL 1 DAY"))
    landing_summaries(feed).write.mode("append").parquet(folder)


def landed_in_spans(summaries: DataFrame, days: int = 30) -> DataFrame:
    """For each landing day, what landed in the ``days`` calendar days that end with it.

    ``rows`` is exact; ``approx_symbols`` and ``approx_bars`` estimate distinct
    counts.  Days are dealt into blocks of ``days``, each with the block before
    it, so that no task holds more than two blocks of summaries.
    """
    number = F.unix_date("landing_day")
    block = F.floor(number / days)
    dealt = summaries.select("*", number.alias("_day"), block.alias("_own"), F.explode(F.array(block, block + 1)).alias("_block"))
    span = Window.partitionBy("_block").orderBy("_day").rangeBetween(1 - days, 0)
    merged = lambda name: F.hll_sketch_estimate(F.hll_union_agg(name).over(span)).cast("double")
    return dealt.select(
        "landing_day",
        F.sum("rows").over(span).alias("rows"),
        merged("symbols").alias("approx_symbols"),
        merged("bars").alias("approx_bars"),
        (F.col("_own") == F.col("_block")).alias("_counts"),
    ).where("_counts").drop("_counts")
