"""Monitoring of the landing process: fetch audits, run coverage, failures, revisions, late landings."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.columns import exchange_date, trade_date_from_text
from marketbars.operators.cleaning import PREPARED_BARS_SQL
from marketbars.operators.ordering import with_position


def _count_if(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def delivery_audit(feed: DataFrame) -> DataFrame:
    """Per fetch: rows landed, replays, and rows carrying each kind of defect.

    Rows are shuffled by fetch as they are and sorted there once, so that both
    distinct counts are counts of changes from the row before.  Copies of a
    landed row share its ``ingest_seq`` and so its date.
    """
    close, volume = F.col("Close"), F.col("Volume")
    defects = {
        "missing_close": close.isNull() | F.isnan(close),
        "nonpositive_close": close <= 0,
        "missing_volume": volume.isNull(),
        "negative_volume": volume < 0,
    }
    # One number for all defects keeps the sorted rows short.
    bits = [F.when(defect, 1 << i).otherwise(0) for i, defect in enumerate(defects.values())]
    rows = feed.select("delivery_id", "ingest_seq", trade_date_from_text("Date").alias("_date"), reduce(add, bits).alias("_defects"))
    landed = Window.partitionBy("delivery_id").orderBy("_date", "ingest_seq")
    same_date = F.lag("_date").over(landed).eqNullSafe(F.col("_date"))
    same_row = same_date & F.lag("ingest_seq").over(landed).eqNullSafe(F.col("ingest_seq"))
    compared = rows.repartition("delivery_id").withColumns({"_same_date": same_date, "_same_row": same_row})
    return compared.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_same_row").alias("replayed"),
        *(F.count_if(F.col("_defects").bitwiseAND(1 << i) != 0).alias(name) for i, name in enumerate(defects)),
        F.count_if(F.col("_date").isNotNull() & ~F.col("_same_date")).alias("dates"),
    )


def run_coverage(deliveries: DataFrame, feed: DataFrame) -> DataFrame:
    """Per run: fetches by outcome, distinct tickers requested, rows landed and the first request time.

    Landed rows are counted per fetch first (combined on the map side), so
    only one small row per fetch joins the deliveries.
    """
    landed = feed.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("_landed"))
    status = F.col("status")
    joined = deliveries.join(landed, "delivery_id", "left")
    return joined.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(status == "ok").alias("ok"),
        F.count_if(status == "empty").alias("empty"),
        F.count_if(status == "error").alias("error"),
        F.count_distinct("ticker").alias("tickers"),
        F.coalesce(F.sum("_landed"), F.lit(0)).cast("bigint").alias("rows_landed"),
        F.min("requested_at").alias("first_request"),
    )


def fetch_failures(deliveries: DataFrame) -> DataFrame:
    """Per requested ticker with any unsuccessful fetch: errors, empties, retries and the latest error."""
    status = F.col("status")
    latest = F.max(
        F.when(status == "error", F.struct("requested_at", "delivery_id", "error_text"))
    )
    agg = deliveries.groupBy("ticker").agg(
        F.count_if(status == "error").alias("errors"),
        F.count_if(status == "empty").alias("empties"),
        F.count_if(F.col("attempts") > 1).alias("retried"),
        F.count_if(status != "ok").alias("_not_ok"),
        latest.alias("_latest"),
    )
    return agg.where(F.col("_not_ok") > 0).select(
        "ticker",
        "errors",
        "empties",
        "retried",
        F.col("_latest.error_text").alias("last_error"),
        F.col("_latest.requested_at").alias("last_error_at"),
    )


def bar_revisions(valid: DataFrame) -> DataFrame:
    """Bars delivered with conflicting values and the close that first-row-wins kept.

    ``valid`` are prepared rows with a close and a volume and a positive
    close, repeats included.
    """
    dated = valid.where(F.col("trade_date").isNotNull())
    agg = dated.groupBy("symbol", "trade_date").agg(
        F.count_distinct(F.struct("close_price", "volume")).alias("versions"),
        F.min("close_price").alias("min_close"),
        F.max("close_price").alias("max_close"),
        F.min("volume").alias("min_volume"),
        F.max("volume").alias("max_volume"),
        F.min_by("close_price", "ingest_seq").alias("kept_close"),
    )
    return agg.where(F.col("versions") >= 2)


def union_positions(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Landed rows with the position of their fetch among all fetches that landed rows.

    Fetches are numbered from 1 in order of request time, ties by fetch id.
    Only the distinct fetch ids of the feed (one small row each) are
    numbered; the numbering is joined back on the fetch id.
    """
    landed_ids = feed.select("delivery_id").distinct()
    fetches = deliveries.select("delivery_id", "requested_at").join(landed_ids, "delivery_id", "left_semi")
    numbered = with_position(fetches, [F.col("requested_at").asc(), F.col("delivery_id").asc()], "feed_pos")
    return feed.join(numbered.select("delivery_id", "feed_pos"), "delivery_id").select(
        "feed_pos", "ingest_seq", "delivery_id", "ticker", "Date", "Open", "High", "Low", "Close", "Volume"
    )


def union_feeds(feeds: list[DataFrame]) -> DataFrame:
    """Combine a few per-fetch frames by column name, tagging each row with its feed's position."""
    tagged = [f.withColumn("feed_pos", F.lit(i + 1).cast("bigint")) for i, f in enumerate(feeds)]
    out = tagged[0]
    for f in tagged[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def landing_lags(feed: DataFrame) -> DataFrame:
    """Landed rows with their trading date and the calendar days until they landed (exchange time)."""
    trade = trade_date_from_text("Date")
    return feed.where(F.col("Date").isNotNull()).select(
        "ingest_seq",
        "delivery_id",
        "ticker",
        trade.alias("trade_date"),
        "landed_at",
        F.datediff(exchange_date("landed_at"), trade).cast("int").alias("lag_days"),
    )


def late_landings(feed: DataFrame, max_lag: int = 3) -> DataFrame:
    """Landed rows (once per landing sequence) that landed more than ``max_lag`` days after their date."""
    lagged = landing_lags(feed).where(F.col("lag_days") > max_lag)
    return lagged.dropDuplicates(["ingest_seq"])


# Reference SQL (DuckDB dialect): rows, replays and defects per fetch.
DELIVERY_AUDIT_SQL = """
SELECT delivery_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(DISTINCT ingest_seq) AS BIGINT) AS replayed,
       CAST(count(*) FILTER (WHERE Close IS NULL OR isnan(Close)) AS BIGINT) AS missing_close,
       CAST(count(*) FILTER (WHERE Close <= 0) AS BIGINT) AS nonpositive_close,
       CAST(count(*) FILTER (WHERE Volume IS NULL) AS BIGINT) AS missing_volume,
       CAST(count(*) FILTER (WHERE Volume < 0) AS BIGINT) AS negative_volume,
       CAST(count(DISTINCT CAST(substr(Date, 1, 10) AS DATE)) AS BIGINT) AS dates
FROM bar_feed GROUP BY delivery_id
"""

# Reference SQL: fetch outcomes, tickers and rows landed per run.
RUN_COVERAGE_SQL = """
WITH landed AS (SELECT delivery_id, count(*) AS n FROM bar_feed GROUP BY delivery_id)
SELECT run_id, CAST(count(*) AS BIGINT) AS fetches,
       CAST(count(*) FILTER (WHERE status = 'ok') AS BIGINT) AS ok,
       CAST(count(*) FILTER (WHERE status = 'empty') AS BIGINT) AS empty,
       CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS error,
       CAST(count(DISTINCT ticker) AS BIGINT) AS tickers,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_landed,
       min(requested_at) AS first_request
FROM deliveries d LEFT JOIN landed l USING (delivery_id) GROUP BY run_id
"""

# Reference SQL: failed and empty fetches, retries and the latest error per requested ticker.
FETCH_FAILURES_SQL = """
WITH e AS (SELECT ticker, error_text, requested_at FROM deliveries WHERE status = 'error'
           QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY requested_at DESC, delivery_id DESC) = 1),
     a AS (SELECT ticker,
                  CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS errors,
                  CAST(count(*) FILTER (WHERE status = 'empty') AS BIGINT) AS empties,
                  CAST(count(*) FILTER (WHERE attempts > 1) AS BIGINT) AS retried,
                  count(*) FILTER (WHERE status <> 'ok') AS not_ok
           FROM deliveries GROUP BY ticker)
SELECT a.ticker, errors, empties, retried, e.error_text AS last_error, e.requested_at AS last_error_at
FROM a LEFT JOIN e USING (ticker) WHERE not_ok > 0
"""

# Reference SQL: bars delivered with conflicting values and the close first-row-wins kept.
BAR_REVISIONS_SQL = f"""
SELECT symbol, trade_date, CAST(count(DISTINCT (close_price, volume)) AS BIGINT) AS versions,
       min(close_price) AS min_close, max(close_price) AS max_close,
       min(volume) AS min_volume, max(volume) AS max_volume,
       arg_min(close_price, ingest_seq) AS kept_close
FROM ({PREPARED_BARS_SQL}) p
WHERE close_price IS NOT NULL AND volume IS NOT NULL AND close_price > 0 AND trade_date IS NOT NULL
GROUP BY symbol, trade_date HAVING count(DISTINCT (close_price, volume)) >= 2
"""

# Reference SQL: landed rows with the position of their fetch in request order.
UNION_FEEDS_SQL = """
WITH pos AS (SELECT delivery_id, row_number() OVER (ORDER BY requested_at, delivery_id) AS feed_pos
             FROM deliveries WHERE delivery_id IN (SELECT delivery_id FROM bar_feed))
SELECT CAST(feed_pos AS BIGINT) AS feed_pos, ingest_seq, delivery_id, ticker, Date, Open, High, Low, Close, Volume
FROM bar_feed JOIN pos USING (delivery_id)
"""
