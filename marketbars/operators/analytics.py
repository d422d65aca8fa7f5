"""Analytics on enriched and stored bars: dashboards, breadth, movers, gaps, drift.

Per-symbol windows are bounded by the calendar (one bar per symbol and
trading day), so they never concentrate a growing share of the data in one
task.  Per-day rankings can grow with the number of symbols, so they are
ranked in two salted stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.columns import differs, trend_signal
from marketbars.operators.indicators import ENRICHED_BARS_SQL
from marketbars.operators.loading import NEW_ROWS_SQL

# Percentile accuracy: rank error at most n / 10000, far inside 1% of n.
_PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
_DISTINCT_RSD = 0.01
# Salt buckets for the first stage of per-day top-k rankings.
_RANK_SALT_BUCKETS = 64


def latest_signal(enriched: DataFrame) -> DataFrame:
    """Each symbol's latest dated bar with close, averages and signal.

    An aggregation with ``max_by`` over fixed-width values keeps it
    hash-based with map-side combining; the signal is recomputed from the
    chosen averages, which is how it was derived.
    """
    dated = enriched.where(F.col("trade_date").isNotNull())
    latest = dated.groupBy("symbol").agg(
        F.max("trade_date").alias("trade_date"),
        F.max_by("close_price", "trade_date").alias("close_price"),
        F.max_by("ma5", "trade_date").alias("ma5"),
        F.max_by("ma20", "trade_date").alias("ma20"),
    )
    return latest.withColumn("signal", trend_signal("ma5", "ma20"))


def signal_changes(enriched: DataFrame) -> DataFrame:
    """Bars whose signal differs from the symbol's previous dated bar."""
    dated = enriched.where(F.col("trade_date").isNotNull())
    w = Window.partitionBy("symbol").orderBy("trade_date")
    with_prev = dated.select("symbol", "trade_date", F.lag("signal").over(w).alias("prev_signal"), "signal")
    return with_prev.where(F.col("prev_signal").isNotNull() & (F.col("prev_signal") != F.col("signal")))


def signal_breadth(enriched: DataFrame) -> DataFrame:
    """Per trading day: symbols in BUY, SELL and NEUTRAL state, and all symbols."""
    dated = enriched.where(F.col("trade_date").isNotNull())
    s = F.col("signal")
    return dated.groupBy("trade_date").agg(
        F.count_if(s == "BUY").alias("buy"),
        F.count_if(s == "SELL").alias("sell"),
        F.count_if(s == "NEUTRAL").alias("neutral"),
        F.count(F.lit(1)).alias("symbols"),
    )


def top_movers(enriched: DataFrame, k: int = 10) -> DataFrame:
    """Per trading day, the ``k`` largest percent gains (ties by symbol), ranked 1..k.

    Stage one keeps the top ``k`` inside (day, salt) groups, salted by a
    hash of the symbol, so a day with very many symbols is split across
    tasks; stage two ranks at most ``k * buckets`` rows per day.
    """
    rows = enriched.where(F.col("trade_date").isNotNull() & F.col("pct_change").isNotNull()).select(
        "trade_date", "symbol", "pct_change"
    )
    order = [F.col("pct_change").desc(), F.col("symbol").asc()]
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64("symbol"), F.lit(_RANK_SALT_BUCKETS)))
    w1 = Window.partitionBy("trade_date", "_salt").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy("trade_date").orderBy(*order)
    ranked = survivors.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)
    return ranked.select("trade_date", F.col("rank").cast("int").alias("rank"), "symbol", "pct_change")


def symbol_summary(enriched: DataFrame) -> DataFrame:
    """Per symbol: first and last date, bar count, last close and mean volume."""
    return enriched.groupBy("symbol").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
        F.max_by("close_price", "trade_date").alias("last_close"),
        F.avg("volume").alias("avg_volume"),
    )


def bar_gaps(enriched: DataFrame) -> DataFrame:
    """Holes in each symbol's history: calendar days seen for other symbols but missing here.

    The calendar (distinct trade dates) is bounded by the covered time span,
    a few thousand rows at most, so numbering it in one window and
    broadcasting it is safe at any data size.
    """
    dated = enriched.where(F.col("trade_date").isNotNull()).select("symbol", "trade_date")
    calendar = dated.select("trade_date").distinct()
    calendar = calendar.withColumn("_day", F.row_number().over(Window.orderBy("trade_date")))
    w = Window.partitionBy("symbol").orderBy("trade_date")
    pairs = dated.select(
        "symbol", F.lag("trade_date").over(w).alias("from_date"), F.col("trade_date").alias("to_date")
    ).where(F.col("from_date").isNotNull())
    cal = F.broadcast(calendar)
    with_from = pairs.join(cal.withColumnsRenamed({"trade_date": "from_date", "_day": "_from"}), "from_date")
    with_both = with_from.join(cal.withColumnsRenamed({"trade_date": "to_date", "_day": "_to"}), "to_date")
    gaps = with_both.select(
        "symbol", "from_date", "to_date", (F.col("_to") - F.col("_from") - 1).cast("bigint").alias("missing_days")
    )
    return gaps.where(F.col("missing_days") > 0)


def approx_symbols_per_day(prepared_feed: DataFrame) -> DataFrame:
    """Per exchange-local landing day: rows and an approximate distinct-symbol count (HLL++)."""
    return prepared_feed.groupBy("landing_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("symbol", rsd=_DISTINCT_RSD).cast("double").alias("approx_symbols"),
    )


def approx_return_quantiles(enriched: DataFrame) -> DataFrame:
    """Per trading day: row count and approximate 5th, 50th and 95th percentile of percent change."""
    rows = enriched.where(F.col("trade_date").isNotNull() & F.col("pct_change").isNotNull())
    q = F.percentile_approx("pct_change", [0.05, 0.5, 0.95], _PERCENTILE_ACCURACY)
    agg = rows.groupBy("trade_date").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("trade_date", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p05", "p50", "p95"))])


def approx_volume_quantiles(enriched: DataFrame) -> DataFrame:
    """Per symbol: row count and approximate median and 90th percentile of daily volume."""
    q = F.percentile_approx("volume", [0.5, 0.9], _PERCENTILE_ACCURACY)
    agg = enriched.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("symbol", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def _pair_with_stored(enriched: DataFrame, stored: DataFrame, feed_cols: list[str], stored_cols: list[str]) -> DataFrame:
    feed = enriched.where(F.col("trade_date").isNotNull()).select(
        "symbol", "trade_date", *[F.col(c).alias(f"feed_{c}") for c in feed_cols]
    )
    store = stored.where(F.col("trade_date").isNotNull()).select(
        "symbol", "trade_date", *[F.col(c).alias(f"stored_{c}") for c in stored_cols]
    )
    return feed.join(store, ["symbol", "trade_date"])


def stored_drift(enriched: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored bars whose close or volume differs from the cleaned feed (NULL against a value differs)."""
    paired = _pair_with_stored(enriched, stored, ["close_price", "volume"], ["close_price", "volume"])
    drift = differs("stored_close_price", "feed_close_price") | differs("stored_volume", "feed_volume")
    return paired.where(drift).select(
        "symbol",
        "trade_date",
        F.col("stored_close_price").alias("stored_close"),
        F.col("feed_close_price").alias("feed_close"),
        F.col("stored_volume").alias("stored_volume"),
        F.col("feed_volume").alias("feed_volume"),
    )


_RESTATED = ("pct_change", "ma5", "ma20", "vol_ma5", "signal")


def indicator_restatement(enriched: DataFrame, stored: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Stored bars whose indicators differ from those over the whole cleaned feed.

    ``changed`` lists the differing columns in a fixed order: numbers differ
    beyond ``tolerance`` or when exactly one side is NULL; signals differ
    when unequal or when exactly one side is NULL.
    """
    paired = _pair_with_stored(enriched, stored, list(_RESTATED), list(_RESTATED))
    flags = [
        F.when(
            differs(f"stored_{c}", f"feed_{c}", None if c == "signal" else tolerance), F.lit(c)
        )
        for c in _RESTATED
    ]
    changed = paired.withColumn("changed", F.array_compact(F.array(*flags)))
    return changed.where(F.size("changed") > 0).select(
        "symbol",
        "trade_date",
        "changed",
        "stored_ma20",
        "feed_ma20",
        "stored_signal",
        "feed_signal",
    )


def late_inserts(new_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """New bars dated before their symbol's latest stored bar, which would leave stored indicators stale."""
    last = stored.where(F.col("trade_date").isNotNull()).groupBy("symbol").agg(
        F.max("trade_date").alias("last_stored")
    )
    rows = new_rows.where(F.col("trade_date").isNotNull()).select("symbol", "trade_date")
    return rows.join(last, "symbol").where(F.col("trade_date") < F.col("last_stored")).select(
        "symbol", "trade_date", "last_stored"
    )


def warmup_gaps(stored: DataFrame, long: int = 20) -> DataFrame:
    """Stored bars without a long average although at least ``long - 1`` earlier bars are stored."""
    dated = stored.where(F.col("trade_date").isNotNull())
    w = Window.partitionBy("symbol").orderBy("trade_date")
    ranked = dated.withColumn("prior_bars", (F.rank().over(w) - 1).cast("bigint"))
    return ranked.where(F.col("ma20").isNull() & (F.col("prior_bars") >= long - 1)).select(
        "symbol", "trade_date", "prior_bars"
    )


def corporate_actions(feed: DataFrame) -> DataFrame:
    """Dividend and split events per symbol and ex-date, as the fetches reported them.

    These events are why later fetches back-adjust earlier prices.  Only the
    few landed rows carrying an event are aggregated.
    """
    from marketbars.functions.columns import symbol_from_ticker, trade_date_from_text

    events = feed.where(
        F.col("Date").isNotNull() & ((F.col("Dividends") > 0) | (F.col("Stock_Splits") > 0))
    ).select(
        symbol_from_ticker("ticker").alias("symbol"),
        trade_date_from_text("Date").alias("ex_date"),
        "Dividends",
        "Stock_Splits",
        "delivery_id",
        "landed_at",
    )
    return events.groupBy("symbol", "ex_date").agg(
        F.max("Dividends").alias("dividend"),
        F.max("Stock_Splits").alias("split"),
        F.count_distinct("delivery_id").alias("fetches"),
        F.min("landed_at").alias("first_landed"),
    )


_ENRICHED = f"({ENRICHED_BARS_SQL})"

# Reference SQL (DuckDB dialect): dividend and split events per symbol and ex-date.
CORPORATE_ACTIONS_SQL = """
SELECT replace(ticker, '.VN', '') AS symbol, CAST(substr(Date, 1, 10) AS DATE) AS ex_date,
       max(Dividends) AS dividend, max(Stock_Splits) AS split,
       CAST(count(DISTINCT delivery_id) AS BIGINT) AS fetches, min(landed_at) AS first_landed
FROM bar_feed WHERE Date IS NOT NULL AND (Dividends > 0 OR Stock_Splits > 0)
GROUP BY 1, 2
"""

# Reference SQL: each symbol's latest dated bar.
LATEST_SIGNAL_SQL = f"""
SELECT symbol, trade_date, close_price, ma5, ma20, signal FROM {_ENRICHED} x
WHERE trade_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) = 1
"""

# Reference SQL: bars whose signal differs from the symbol's previous dated bar.
SIGNAL_CHANGES_SQL = f"""
SELECT symbol, trade_date, prev_signal, signal FROM (
  SELECT symbol, trade_date, signal, lag(signal) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_signal
  FROM {_ENRICHED} x WHERE trade_date IS NOT NULL) t
WHERE prev_signal IS NOT NULL AND prev_signal <> signal
"""

# Reference SQL: symbols per trend state and trading day.
SIGNAL_BREADTH_SQL = f"""
SELECT trade_date,
       CAST(count(*) FILTER (WHERE signal = 'BUY') AS BIGINT) AS buy,
       CAST(count(*) FILTER (WHERE signal = 'SELL') AS BIGINT) AS sell,
       CAST(count(*) FILTER (WHERE signal = 'NEUTRAL') AS BIGINT) AS neutral,
       CAST(count(*) AS BIGINT) AS symbols
FROM {_ENRICHED} x WHERE trade_date IS NOT NULL GROUP BY trade_date
"""

# Reference SQL: the 10 largest percent gains per trading day.
TOP_MOVERS_SQL = f"""
SELECT trade_date, CAST(rank AS INTEGER) AS rank, symbol, pct_change FROM (
  SELECT trade_date, symbol, pct_change,
         row_number() OVER (PARTITION BY trade_date ORDER BY pct_change DESC, symbol) AS rank
  FROM {_ENRICHED} x WHERE trade_date IS NOT NULL AND pct_change IS NOT NULL) t
WHERE rank <= 10
"""

# Reference SQL: span, size, last close and mean volume per symbol.
SYMBOL_SUMMARY_SQL = f"""
SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, CAST(count(*) AS BIGINT) AS bars,
       arg_max(close_price, trade_date) AS last_close, avg(volume) AS avg_volume
FROM {_ENRICHED} x GROUP BY symbol
"""

# Reference SQL: calendar days missing between consecutive bars of a symbol.
BAR_GAPS_SQL = f"""
WITH d AS (SELECT symbol, trade_date FROM {_ENRICHED} x WHERE trade_date IS NOT NULL),
     cal AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS n FROM (SELECT DISTINCT trade_date FROM d)),
     p AS (SELECT symbol, lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS from_date, trade_date AS to_date FROM d)
SELECT symbol, from_date, to_date, CAST(c2.n - c1.n - 1 AS BIGINT) AS missing_days
FROM p JOIN cal c1 ON c1.trade_date = p.from_date JOIN cal c2 ON c2.trade_date = p.to_date
WHERE c2.n - c1.n - 1 > 0
"""

# Reference SQL: stored bars whose close or volume differs from the cleaned feed.
STORED_DRIFT_SQL = f"""
SELECT f.symbol, f.trade_date, s.close_price AS stored_close, f.close_price AS feed_close,
       s.volume AS stored_volume, f.volume AS feed_volume
FROM {_ENRICHED} f JOIN stock_daily s ON f.symbol = s.symbol AND f.trade_date = s.trade_date
WHERE s.close_price IS DISTINCT FROM f.close_price OR s.volume IS DISTINCT FROM f.volume
"""

# Reference SQL: stored bars whose indicators differ from those over the whole cleaned feed.
INDICATOR_RESTATEMENT_SQL = f"""
WITH p AS (
  SELECT f.symbol, f.trade_date,
         list_filter([
           CASE WHEN (s.pct_change IS NULL) <> (f.pct_change IS NULL) OR abs(s.pct_change - f.pct_change) > 0.001 THEN 'pct_change' END,
           CASE WHEN (s.ma5 IS NULL) <> (f.ma5 IS NULL) OR abs(s.ma5 - f.ma5) > 0.001 THEN 'ma5' END,
           CASE WHEN (s.ma20 IS NULL) <> (f.ma20 IS NULL) OR abs(s.ma20 - f.ma20) > 0.001 THEN 'ma20' END,
           CASE WHEN (s.vol_ma5 IS NULL) <> (f.vol_ma5 IS NULL) OR abs(s.vol_ma5 - f.vol_ma5) > 0.001 THEN 'vol_ma5' END,
           CASE WHEN s.signal IS DISTINCT FROM f.signal THEN 'signal' END], lambda x: x IS NOT NULL) AS changed,
         s.ma20 AS stored_ma20, f.ma20 AS feed_ma20, s.signal AS stored_signal, f.signal AS feed_signal
  FROM {_ENRICHED} f JOIN stock_daily s ON f.symbol = s.symbol AND f.trade_date = s.trade_date)
SELECT * FROM p WHERE len(changed) > 0
"""

# Reference SQL: stored bars without a 20-bar average although 19 earlier bars are stored.
WARMUP_GAPS_SQL = """
SELECT symbol, trade_date, prior_bars FROM (
  SELECT symbol, trade_date, ma20,
         CAST(rank() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS BIGINT) AS prior_bars
  FROM stock_daily WHERE trade_date IS NOT NULL) t
WHERE ma20 IS NULL AND prior_bars >= 19
"""

# Reference SQL: new bars dated before their symbol's latest stored bar.
LATE_INSERTS_SQL = f"""
WITH last AS (SELECT symbol, max(trade_date) AS last_stored FROM stock_daily WHERE trade_date IS NOT NULL GROUP BY symbol)
SELECT n.symbol, n.trade_date, last.last_stored FROM ({NEW_ROWS_SQL}) n JOIN last USING (symbol)
WHERE n.trade_date IS NOT NULL AND n.trade_date < last.last_stored
"""
