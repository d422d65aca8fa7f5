"""Scans of the landed feed: by watchlist, by trailing lookback, and the extract step.

The loader no longer fetches from a quote provider; the fetches have landed
in a table, and extraction is a scan of that table restricted to the
watched tickers (a semi-join, so a ticker on several lists still yields each
landed row once).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.columns import nan_to_null, symbol_from_ticker, trade_date_from_text
from marketbars.functions.params import DEFAULT_AS_OF, DEFAULT_RUN_TS, LOOKBACK_MONTHS, TICKER_SUFFIX
from marketbars.operators.indicators import enriched_bars_sql
from marketbars.session import shared_root

log = logging.getLogger(__name__)


class ExtractError(Exception):
    """No watched ticker has landed bars."""


def watched_tickers(watchlist: DataFrame, list_name: str | None = None) -> DataFrame:
    """Distinct ticker strings of active entries, of one list or of all lists (exact strings)."""
    active = watchlist.where(F.col("active"))
    if list_name is not None:
        active = active.where(F.col("list_name") == F.lit(list_name))
    return active.select("ticker").distinct()


def scan_watchlist(feed: DataFrame, watchlist: DataFrame, list_name: str | None = None) -> DataFrame:
    """Every landed row whose ticker equals a watched ticker exactly; replays stay."""
    return feed.join(watched_tickers(watchlist, list_name), "ticker", "left_semi").select(*feed.columns)


def lookback_bounds(as_of: dt.date, months: int = LOOKBACK_MONTHS) -> tuple[F.Column, F.Column]:
    """First and last trading date of a lookback ending at ``as_of``; the month is clipped at its end."""
    end = F.lit(as_of).cast("date")
    return F.add_months(end, -months), end


def scan_lookback(feed: DataFrame, as_of: dt.date, months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Landed rows whose trading date lies within ``months`` calendar months up to ``as_of``, inclusive.

    The date text starts with the ISO date, so a plain string range on it is
    pushed to the Parquet scan to skip row groups; the exact test on the
    parsed date then decides.  Rows with no date are dropped.
    """
    start, end = lookback_bounds(as_of, months)
    lower = (as_of.replace(day=1) - dt.timedelta(days=31 * months + 31)).isoformat()
    upper = (as_of + dt.timedelta(days=1)).isoformat()
    pruned = feed.where((F.col("Date") >= F.lit(lower)) & (F.col("Date") < F.lit(upper)))
    day = trade_date_from_text("Date")
    return pruned.where(day.between(start, end))


def raw_bars(feed: DataFrame, suffix: str = TICKER_SUFFIX, keep: tuple[str, ...] = ()) -> DataFrame:
    """Landed rows in the extract step's raw shape: values as landed except NaN becomes NULL.

    Columns named in ``keep`` (such as a batch tag) are carried in front.
    """
    return feed.select(
        *keep,
        "ingest_seq",
        "Date",
        *[nan_to_null(c).alias(c) for c in ("Open", "High", "Low", "Close")],
        "Volume",
        symbol_from_ticker("ticker", suffix).alias("symbol"),
    )


def extract_bars(feed: DataFrame, watchlist: DataFrame, list_name: str | None = None) -> DataFrame:
    """The extract step: raw bars of the active watchlist; fails when no watched ticker has rows.

    The check ends at the first row that it finds.
    """
    raw = raw_bars(scan_watchlist(feed, watchlist, list_name))
    if raw.isEmpty():
        raise ExtractError("no watched ticker has landed bars")
    return raw


def feed_coverage(feed: DataFrame, watchlist: DataFrame, list_name: str | None = None) -> DataFrame:
    """Per watched ticker: landed rows and ``ok`` or ``missing``.

    Landed rows are counted per ticker with map-side combining before they
    meet the (small) list of watched tickers.
    """
    landed = feed.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows"))
    joined = watched_tickers(watchlist, list_name).join(landed, "ticker", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "ticker", rows.alias("rows"), F.when(rows > 0, F.lit("ok")).otherwise(F.lit("missing")).alias("state")
    )


def require_coverage(coverage: DataFrame) -> DataFrame:
    """Name the tickers without bars in the log, then fail if no watched ticker is covered.

    The coverage is computed once and stored; what is returned reads it back.
    """
    shared_root(coverage.sparkSession)
    coverage = coverage.checkpoint()
    for row in coverage.where("state = 'missing'").select("ticker").toLocalIterator():
        log.warning("no bars landed for %s", row["ticker"])
    if coverage.where("state = 'ok'").isEmpty():
        raise ExtractError("no watched ticker has landed bars")
    return coverage


def landing_view(feed: DataFrame) -> DataFrame:
    """Landed rows with their symbol and exchange-local landing day, for landing monitors."""
    from marketbars.functions.columns import exchange_date

    return feed.select(
        symbol_from_ticker("ticker").alias("symbol"),
        exchange_date("landed_at").alias("landing_day"),
    )


_ACTIVE_TICKERS_SQL = "SELECT ticker FROM watchlist WHERE active"
_AS_OF = DEFAULT_AS_OF.isoformat()

# Reference SQL (DuckDB dialect): landed rows of the tickers on any active watchlist entry.
SCAN_WATCHLIST_SQL = f"SELECT * FROM bar_feed WHERE ticker IN ({_ACTIVE_TICKERS_SQL})"

# Reference SQL: the extract step's raw bars of the active watchlist.
EXTRACT_BARS_SQL = f"""
SELECT ingest_seq, Date,
       CASE WHEN isnan(Open) THEN NULL ELSE Open END AS Open,
       CASE WHEN isnan(High) THEN NULL ELSE High END AS High,
       CASE WHEN isnan(Low) THEN NULL ELSE Low END AS Low,
       CASE WHEN isnan(Close) THEN NULL ELSE Close END AS Close,
       Volume, replace(ticker, '.VN', '') AS symbol
FROM bar_feed WHERE ticker IN ({_ACTIVE_TICKERS_SQL})
"""

# Reference SQL: rows and exact distinct symbols of the extract.
EXTRACT_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT symbol) AS BIGINT) AS symbols FROM ({EXTRACT_BARS_SQL}) x
"""

# Reference SQL: landed rows and coverage per watched ticker.
FEED_COVERAGE_SQL = """
WITH t AS (SELECT DISTINCT ticker FROM watchlist WHERE active),
     n AS (SELECT ticker, count(*) AS c FROM bar_feed GROUP BY ticker)
SELECT t.ticker, CAST(coalesce(c, 0) AS BIGINT) AS rows, CASE WHEN coalesce(c, 0) > 0 THEN 'ok' ELSE 'missing' END AS state
FROM t LEFT JOIN n USING (ticker)
"""

# Reference SQL: landed rows dated within three months up to the bundled jobs' as-of date.
SCAN_LOOKBACK_SQL = f"""
SELECT * FROM bar_feed
WHERE Date IS NOT NULL
  AND CAST(substr(Date, 1, 10) AS DATE) BETWEEN CAST(DATE '{_AS_OF}' - INTERVAL 3 MONTH AS DATE) AND DATE '{_AS_OF}'
"""

# Reference SQL: that lookback, cleaned and enriched on its own.
ENRICH_LOOKBACK_SQL = enriched_bars_sql(DEFAULT_RUN_TS).replace("FROM bar_feed", f"FROM ({SCAN_LOOKBACK_SQL}) bar_feed", 1)
