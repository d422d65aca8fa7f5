"""Cleaning of landed bars: rename, parse, drop invalid rows, keep the first valid row per key.

The order of the steps is part of the semantics: rows are dropped for a
missing or non-positive close *before* deduplication, so an invalid row that
landed first never hides a later valid one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.columns import nan_to_null, symbol_from_ticker, trade_date_from_text
from marketbars.functions.params import TICKER_SUFFIX
from marketbars.schemas import CANONICAL_NAMES, CLEAN_COLUMNS, KEY

_PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
_VALUE_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "volume")


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Give landed columns their canonical names.

    Names absent from ``df`` are ignored; every other column keeps its name,
    type and position.  Renaming twice changes nothing more.
    """
    mapping = CANONICAL_NAMES if mapping is None else mapping
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def project_ohlcv(feed: DataFrame, suffix: str = TICKER_SUFFIX) -> DataFrame:
    """Landed rows in the raw bar shape, keeping the landing sequence.

    Values are copied unchanged (NaN stays NaN); ``symbol`` is the ticker
    with every literal ``suffix`` removed.
    """
    return feed.select(
        "Date",
        "Open",
        "High",
        "Low",
        "Close",
        "Volume",
        symbol_from_ticker("ticker", suffix).alias("symbol"),
        "ingest_seq",
    )


def prepare_bars(raw: DataFrame, keep: Sequence[str] = (), suffix: str = TICKER_SUFFIX) -> DataFrame:
    """Canonical, typed bars: ``ingest_seq, symbol, trade_date`` and the five values.

    Accepts either the landed feed (with ``ticker``) or raw bars (with
    ``symbol``).  The date text becomes the trading date it names and NaN
    prices become NULL.  Columns named in ``keep`` are carried in front.
    """
    if "symbol" not in raw.columns:
        raw = raw.withColumn("symbol", symbol_from_ticker("ticker", suffix))
    renamed = rename_columns(raw)
    return renamed.select(
        *keep,
        "ingest_seq",
        "symbol",
        trade_date_from_text("trade_date").alias("trade_date"),
        *[nan_to_null(c).alias(c) for c in _PRICE_COLUMNS],
        F.col("volume").cast("bigint").alias("volume"),
    )


def drop_missing(prepared: DataFrame) -> DataFrame:
    """Drop rows whose close or volume is missing (NaN was already turned into NULL)."""
    return prepared.where(F.col("close_price").isNotNull() & F.col("volume").isNotNull())


def positive_close(prepared: DataFrame) -> DataFrame:
    """Keep rows with a close above zero; NULL closes are not kept, volume is not looked at."""
    return prepared.where(F.col("close_price") > F.lit(0.0))


def dedup_keep_first(valid: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """One row per ``(*group, symbol, trade_date)``: the one with the smallest ``ingest_seq``.

    NULL dates of a symbol form one key.  Written as an aggregation rather
    than a window so that Spark combines repeated landings of a bar on the
    map side before the shuffle; the shuffle key includes the date, so one
    heavily fetched ticker spreads over many tasks.  Every ``min_by`` buffer
    is fixed-width, which keeps the aggregation hash-based.  Rows sharing an
    ``ingest_seq`` are copies, so any of them may win a tie.
    """
    keys = [*group, *KEY]
    return valid.groupBy(*keys).agg(
        F.min("ingest_seq").alias("ingest_seq"),
        *[F.min_by(c, "ingest_seq").alias(c) for c in _VALUE_COLUMNS],
    ).select(*group, *CLEAN_COLUMNS)


def clean_bars(prepared: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Drop missing, drop non-positive close, then keep the first valid row per key."""
    return dedup_keep_first(positive_close(drop_missing(prepared)), group)


def first_landed(valid: DataFrame, within: Sequence[str]) -> DataFrame:
    """The first landed row of each date within the columns ``within``, found by one sort that later windows can use."""
    landed = Window.partitionBy(*within).orderBy(F.col("trade_date").asc_nulls_last(), "ingest_seq")
    date = F.struct("trade_date")
    return valid.withColumn("_again", F.lag(date).over(landed).eqNullSafe(date)).where("NOT _again").drop("_again")


def clean_batches(prepared: DataFrame, group: Sequence[str]) -> DataFrame:
    """What :func:`clean_bars` gives, for batches in which bars seldom repeat.

    Combining before the shuffle gains little there, so the rows move once, by
    symbol, and one sort finds the first row of each bar.  Later windows over a
    batch's symbol, and comparisons of a bar between batches, need neither a
    further shuffle nor a further sort.
    """
    valid = positive_close(drop_missing(prepared)).repartition("symbol")
    return first_landed(valid, ["symbol", *group]).select(*group, *CLEAN_COLUMNS)


# Reference SQL (DuckDB dialect) over a view named bar_feed: the prepared,
# typed rows with NaN turned into NULL.
PREPARED_BARS_SQL = """
SELECT ingest_seq,
       replace(ticker, '.VN', '') AS symbol,
       CAST(substr(Date, 1, 10) AS DATE) AS trade_date,
       CASE WHEN isnan(Open) THEN NULL ELSE Open END AS open_price,
       CASE WHEN isnan(High) THEN NULL ELSE High END AS high_price,
       CASE WHEN isnan(Low) THEN NULL ELSE Low END AS low_price,
       CASE WHEN isnan(Close) THEN NULL ELSE Close END AS close_price,
       Volume AS volume
FROM bar_feed
"""

# Reference SQL: rows with a close and a volume.
DROP_MISSING_SQL = f"""
SELECT * FROM ({PREPARED_BARS_SQL}) p
WHERE close_price IS NOT NULL AND volume IS NOT NULL
"""

# Reference SQL: rows with a positive close.
POSITIVE_CLOSE_SQL = f"""
SELECT * FROM ({PREPARED_BARS_SQL}) p WHERE close_price > 0
"""

# Reference SQL: the first valid row per (symbol, trade_date), NULL dates equal.
CLEANED_BARS_SQL = f"""
SELECT * FROM ({PREPARED_BARS_SQL}) p
WHERE close_price IS NOT NULL AND volume IS NOT NULL AND close_price > 0
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingest_seq) = 1
"""

# Reference SQL: one valid row per key (the cleaned bars).
DEDUP_KEEP_FIRST_SQL = CLEANED_BARS_SQL

# Reference SQL: the cleaned bars in symbol then date order (NULL dates last) with their position.
SORTED_BARS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY symbol, trade_date NULLS LAST) AS BIGINT) AS pos, *
FROM ({CLEANED_BARS_SQL}) c
"""

# Reference SQL: landed rows in the raw bar shape.
PROJECT_OHLCV_SQL = """
SELECT Date, Open, High, Low, Close, Volume, replace(ticker, '.VN', '') AS symbol, ingest_seq
FROM bar_feed
"""

# Reference SQL: canonical column names, values untouched.
RENAME_COLUMNS_SQL = """
SELECT ingest_seq, delivery_id, ticker, Date AS trade_date, Open AS open_price,
       High AS high_price, Low AS low_price, Close AS close_price, Volume AS volume,
       Dividends, Stock_Splits, landed_at
FROM bar_feed
"""


def grouped_cleaned_sql(source_sql: str, group: str) -> str:
    """Reference SQL: the first valid row per (group, symbol, trade_date) of landed rows tagged by ``group``."""
    prepared = PREPARED_BARS_SQL.replace("SELECT ingest_seq,", f"SELECT {group}, ingest_seq,", 1).replace(
        "FROM bar_feed", f"FROM ({source_sql}) tagged", 1
    )
    return f"""
SELECT * FROM ({prepared}) p
WHERE close_price IS NOT NULL AND volume IS NOT NULL AND close_price > 0
QUALIFY row_number() OVER (PARTITION BY {group}, symbol, trade_date ORDER BY ingest_seq) = 1
"""
