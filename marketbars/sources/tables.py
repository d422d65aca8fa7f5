"""Readers for the loader's tables, always with a fixed schema.

A folder holds one Parquet table per name (``bar_feed``, ``deliveries``,
``watchlist``, ``stock_daily``).  Readers never infer types and select the
declared columns, so a column-pruned projection reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.schemas import (
    BOARD_FEED_SCHEMA,
    CALENDAR_SCHEMA,
    DELIVERY_SCHEMA,
    FEED_SCHEMA,
    STORED_SCHEMA,
    WATCHLIST_SCHEMA,
)

_SCHEMAS = {
    "bar_feed": FEED_SCHEMA,
    "deliveries": DELIVERY_SCHEMA,
    "watchlist": WATCHLIST_SCHEMA,
    "stock_daily": STORED_SCHEMA,
    "trading_calendar": CALENDAR_SCHEMA,
    "board_feed": BOARD_FEED_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema."""
    schema = _SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name)).select(*schema.fieldNames())


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every landed bar, replays included."""
    return read_table(spark, root, "bar_feed")


def read_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """One row per fetch of one ticker."""
    return read_table(spark, root, "deliveries")


def read_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """Hand-kept ticker lists."""
    return read_table(spark, root, "watchlist")


def read_stored(spark: SparkSession, root: str) -> DataFrame:
    """The stored bars (the load target) as shipped with the other tables."""
    return read_table(spark, root, "stock_daily")


def read_calendar(spark: SparkSession, root: str) -> DataFrame:
    """One row per calendar day: whether the exchange traded."""
    return read_table(spark, root, "trading_calendar")


def read_board_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every bar landed from the second board's daily files."""
    return read_table(spark, root, "board_feed")
