"""Fixed schemas and column lists used at every boundary of the bar loader.

Nothing is inferred: landed feeds, stages, backups and the stored table are
read and written with these StructTypes so that dates, NULLs and whole
volumes survive every hand-off unchanged.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The key of a stored bar.  NULL trade dates of one symbol count as one key.
KEY = ("symbol", "trade_date")

# Landed columns and the canonical names the loader gives them.
CANONICAL_NAMES = {
    "Date": "trade_date",
    "Open": "open_price",
    "High": "high_price",
    "Low": "low_price",
    "Close": "close_price",
    "Volume": "volume",
}

FEED_SCHEMA = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("delivery_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("Date", T.StringType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Volume", T.LongType()),
        T.StructField("Dividends", T.DoubleType()),
        T.StructField("Stock_Splits", T.DoubleType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("error_text", T.StringType()),
    ]
)

WATCHLIST_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("note", T.StringType()),
    ]
)

CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("is_open", T.BooleanType()),
        T.StructField("closed_for", T.StringType()),
    ]
)

BOARD_FEED_SCHEMA = T.StructType(
    [
        T.StructField("board_seq", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("Date", T.StringType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Volume", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# Raw bar shape produced by the extract step: landed values plus the symbol.
RAW_BAR_SCHEMA = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("Date", T.StringType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Volume", T.LongType()),
        T.StructField("symbol", T.StringType()),
    ]
)
RAW_BAR_COLUMNS = [f.name for f in RAW_BAR_SCHEMA.fields]

# Cleaned bar shape: canonical names, parsed date, NaN turned into NULL.
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("open_price", T.DoubleType()),
        T.StructField("high_price", T.DoubleType()),
        T.StructField("low_price", T.DoubleType()),
        T.StructField("close_price", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

ENRICHED_SCHEMA = T.StructType(
    [
        T.StructField("trade_date", T.DateType()),
        T.StructField("open_price", T.DoubleType()),
        T.StructField("high_price", T.DoubleType()),
        T.StructField("low_price", T.DoubleType()),
        T.StructField("close_price", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("pct_change", T.DoubleType()),
        T.StructField("ma5", T.DoubleType()),
        T.StructField("ma20", T.DoubleType()),
        T.StructField("vol_ma5", T.DoubleType()),
        T.StructField("signal", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
ENRICHED_COLUMNS = [f.name for f in ENRICHED_SCHEMA.fields]

STORED_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("open_price", T.DoubleType()),
        T.StructField("high_price", T.DoubleType()),
        T.StructField("low_price", T.DoubleType()),
        T.StructField("close_price", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("pct_change", T.DoubleType()),
        T.StructField("ma5", T.DoubleType()),
        T.StructField("ma20", T.DoubleType()),
        T.StructField("vol_ma5", T.DoubleType()),
        T.StructField("signal", T.StringType()),
    ]
)
STORED_COLUMNS = [f.name for f in STORED_SCHEMA.fields]

STORED_KEY_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("trade_date", T.DateType())]
)

RUN_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_extracted", T.LongType()),
        T.StructField("rows_inserted", T.LongType()),
        T.StructField("duration_sec", T.DoubleType()),
        T.StructField("errors", T.ArrayType(T.StringType())),
    ]
)
