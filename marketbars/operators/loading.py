"""Load logic: which enriched bars are new, and what a sequence of loads stores.

The store is insert-only: a key, once stored, keeps its values.  Over a
sequence of batches (scheduled runs, or landing days) that makes the final
store a set computation rather than a loop: a key not stored beforehand is
stored with the values of the *first passing batch* that carries it.  Batch
validation depends only on the batch itself, so every batch is enriched
and validated in parallel and one aggregation picks the first passing batch
per key; replaying hundreds of batches costs a fixed number of Spark jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.columns import nan_to_null
from marketbars.functions.params import DEFAULT_RUN_TS
from marketbars.operators.indicators import ENRICHED_BARS_SQL, PROJECT_STORED_SQL, add_indicators, bar_window, enrich, indicator_sql
from marketbars.schemas import ENRICHED_COLUMNS, STORED_COLUMNS


def _key_match(left: DataFrame, right: DataFrame):
    """Same symbol and same trade date, where a NULL date matches a NULL date."""
    return (left["symbol"] == right["symbol"]) & left["trade_date"].eqNullSafe(right["trade_date"])


def new_rows(batch: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Batch rows whose key is not stored; values come from the batch.

    A null-safe left anti-join: repeated stored keys change nothing.  Spark
    (with adaptive execution) broadcasts the key side only when its measured
    size is under the broadcast threshold, and shuffles both sides otherwise.
    """
    keys = stored_keys.select("symbol", "trade_date")
    return batch.join(keys, _key_match(batch, keys), "left_anti")


def keys_in_range(keys: DataFrame, batch: DataFrame, bounds: dict | None = None) -> DataFrame:
    """Stored keys that can match the batch: dated within its date range, or undated.

    A batch covers days or months while the store holds years, so bounding
    the key scan lets Parquet skip row groups by their date statistics.
    Only the two bounds (``lo``, ``hi``) reach the Spark driver; they are
    computed here unless the caller already observed them.
    """
    if bounds is None:
        bounds = batch.agg(F.min("trade_date").alias("lo"), F.max("trade_date").alias("hi")).first().asDict()
    if bounds["lo"] is None:
        return keys.where(F.col("trade_date").isNull())
    in_range = F.col("trade_date").between(F.lit(bounds["lo"]), F.lit(bounds["hi"]))
    return keys.where(in_range | F.col("trade_date").isNull())


def load_delta(batch: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """One row: batch rows and how many of them are new, counted in one job."""
    keys = stored_keys.select("symbol", "trade_date").distinct().withColumn("_stored", F.lit(True))
    flagged = batch.select("symbol", "trade_date").join(keys, _key_match(batch, keys), "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.count_if(F.col("_stored").isNull()).alias("new_rows"),
    )


def merge_bars(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """A true upsert: batch values for every batch key, stored rows for the other keys.

    Keys are unique in the result (NULL dates of a symbol form one key).
    """
    keep = new_rows(stored.select(*STORED_COLUMNS), batch.select("symbol", "trade_date"))
    return keep.unionByName(batch.select(*STORED_COLUMNS))


def restate(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The store with every symbol's indicators recomputed over its whole history.

    The history is the stored bars (prices and volumes as stored, never
    corrected) plus the new bars not stored yet.  Recomputing repairs the
    warm-up holes and stale indicators an insert-only load leaves behind.
    Each symbol's window holds at most one bar per trading day.
    """
    values = ["symbol", "trade_date", "open_price", "high_price", "low_price", "close_price", "volume"]
    history = stored.select(*values).unionByName(new_rows(new, stored).select(*values))
    return add_indicators(history).select(*STORED_COLUMNS)


def gap_fill(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored bars with missing indicators that a restatement could fill, with the values it would write.

    The history is the dated stored bars with a close above zero plus the
    dated bars of ``new`` not stored yet.  ``filled`` names the columns that are
    missing in the store but not in the restatement; a missing signal alone
    doesn't count.
    """
    missing = ["pct_change", "ma5", "ma20", "vol_ma5"]
    values = ["symbol", "trade_date", "close_price", "volume"]
    old = [nan_to_null(name).isNull().alias(f"_no_{name}") for name in missing]
    none = [F.lit(False).alias(f"_no_{name}") for name in missing]
    history = stored.select(*values, *old).unionByName(new_rows(new, stored).select(*values, *none))
    usable = history.where(F.col("trade_date").isNotNull() & (nan_to_null("close_price") > 0))
    restated = add_indicators(usable)
    filled = F.filter(
        F.array(*(F.when(F.col(f"_no_{name}") & F.col(name).isNotNull(), name) for name in missing)), lambda name: name.isNotNull()
    )
    found = restated.select("symbol", "trade_date", filled.alias("filled"), *missing, "signal")
    return found.where(F.size("filled") > 0)


def unseen_bars(bars: DataFrame, stored_keys: DataFrame, keep: Column | None = None) -> DataFrame:
    """The same rows as :func:`new_rows`, for many bars that are already dealt out by symbol.

    The stored dates are gathered per symbol, at most one for each day of the
    calendar, and joined by symbol alone, so that only they are shuffled.
    Rows for which ``keep`` is true stay, stored or not.
    """
    dates = stored_keys.groupBy("symbol").agg(
        F.collect_set("trade_date").alias("_dates"), F.bool_or(F.col("trade_date").isNull()).alias("_undated")
    )
    stored = F.when(F.col("trade_date").isNull(), F.col("_undated")).otherwise(F.array_contains("_dates", F.col("trade_date")))
    unseen = ~F.coalesce(stored, F.lit(False))
    return bars.join(dates, "symbol", "left").where(unseen if keep is None else unseen | keep).select(*bars.columns)


def with_broken_rules(enriched: DataFrame, batch_col: str) -> DataFrame:
    """Add which rules of the validation gate a bar breaks: ``bad_close``, ``bad_volume`` and ``repeated``.

    A bar is ``repeated`` if its batch has the same key in the row before, so
    three copies count two; NULL dates of a symbol form one key.
    """
    date = F.struct("trade_date")
    return enriched.withColumns(
        {
            "bad_close": F.coalesce(F.col("close_price") <= 0, F.lit(False)),
            "bad_volume": F.coalesce(F.col("volume") < 0, F.lit(False)),
            "repeated": F.lag(date).over(bar_window((batch_col,))).eqNullSafe(date),
        }
    )


def batch_failures(checked: DataFrame, batch_col: str) -> DataFrame:
    """Per batch: the validation counts of its bars, its date range, and whether it passes.

    ``checked`` comes from :func:`with_broken_rules`.  The three rules of the
    validation gate (close above zero, no negative volume, unique keys) are
    counted per batch in one aggregation.
    """
    per_batch = checked.groupBy(batch_col).agg(
        F.count_if("bad_close").alias("close_violations"),
        F.count_if("bad_volume").alias("volume_violations"),
        F.count_if("repeated").alias("unique_violations"),
        F.min("trade_date").alias("min_date"),
        F.max("trade_date").alias("max_date"),
    )
    passed = (
        (F.col("close_violations") == 0) & (F.col("volume_violations") == 0) & (F.col("unique_violations") == 0)
    )
    return per_batch.withColumn("passed", passed)


def first_passing_rows(unseen: DataFrame, verdicts: DataFrame, batch_col: str, order_col: str) -> DataFrame:
    """For each key, the row of the earliest passing batch that carries it.

    ``unseen`` holds every batch's rows tagged with ``batch_col``, without
    the keys that are stored already;
    ``verdicts`` has one row per batch with ``passed`` and the batch's
    position ``order_col``.  Pass verdicts that are already computed, so that
    Spark picks the join by their real size.  The result keeps ``batch_col`` so callers
    can count inserts per batch.
    """
    from marketbars.functions.columns import trend_signal

    passing = verdicts.where(F.col("passed")).select(batch_col, order_col)
    candidates = unseen.join(passing, batch_col)
    # min_by over fixed-width columns keeps the aggregation hash-based with
    # map-side combining; the signal is derived again from the chosen averages.
    carried = [c for c in [batch_col, *ENRICHED_COLUMNS] if c not in ("symbol", "trade_date", "signal")]
    first = candidates.groupBy("symbol", "trade_date").agg(*[F.min_by(c, order_col).alias(c) for c in carried])
    first = first.withColumn("signal", trend_signal("ma5", "ma20"))
    return first.select("symbol", "trade_date", batch_col, *[c for c in ENRICHED_COLUMNS if c not in ("symbol", "trade_date")])


def inserted_per_batch(first_rows: DataFrame, batch_col: str) -> DataFrame:
    """How many keys each batch inserted."""
    return first_rows.groupBy(batch_col).agg(F.count(F.lit(1)).alias("rows_inserted"))


def stored_after(stored: DataFrame, first_rows: DataFrame) -> DataFrame:
    """The store after a sequence of loads: the earlier rows plus every inserted row."""
    return stored.select(*STORED_COLUMNS).unionByName(first_rows.select(*STORED_COLUMNS))


def enrich_batches(raw: DataFrame, run_ts, batch_cols: Sequence[str]) -> DataFrame:
    """Enrich each batch alone, as if it were the only data of its load."""
    return enrich(raw, run_ts, group=tuple(batch_cols))


_ENRICHED = f"({ENRICHED_BARS_SQL})"

# Select list of the 12 stored columns, for reference SQL.
STORED_SELECT_SQL = (
    "SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume, "
    "pct_change, ma5, ma20, vol_ma5, signal"
)

# Reference SQL (DuckDB dialect): enriched bars whose key is not stored, NULL dates matching.
NEW_ROWS_SQL = f"""
SELECT * FROM {_ENRICHED} b
WHERE NOT EXISTS (SELECT 1 FROM stock_daily s
                  WHERE s.symbol = b.symbol AND s.trade_date IS NOT DISTINCT FROM b.trade_date)
"""

# Reference SQL: batch rows and how many are new.
LOAD_DELTA_SQL = f"""
SELECT CAST((SELECT count(*) FROM {_ENRICHED} x) AS BIGINT) AS batch_rows,
       CAST((SELECT count(*) FROM ({NEW_ROWS_SQL}) n) AS BIGINT) AS new_rows
"""

# Reference SQL: the store built from the whole enriched feed when none existed.
INITIAL_LOAD_SQL = PROJECT_STORED_SQL

# Reference SQL: the store after one unchecked append of the new rows.
TABLE_APPEND_SQL = f"{STORED_SELECT_SQL} FROM stock_daily UNION ALL {STORED_SELECT_SQL} FROM ({NEW_ROWS_SQL}) n"

# Reference SQL: the store after a true upsert of the enriched feed.
UPSERT_BARS_SQL = f"""
{STORED_SELECT_SQL} FROM stock_daily s
WHERE NOT EXISTS (SELECT 1 FROM {_ENRICHED} b WHERE s.symbol = b.symbol AND s.trade_date IS NOT DISTINCT FROM b.trade_date)
UNION ALL {STORED_SELECT_SQL} FROM {_ENRICHED} b
"""

# Reference SQL: the store with indicators recomputed over stored history plus unseen feed bars.
RESTATED_STORE_SQL = f"""
{STORED_SELECT_SQL}
FROM ({indicator_sql(
    "SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume FROM stock_daily "
    f"UNION ALL SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume FROM ({NEW_ROWS_SQL}) n",
    DEFAULT_RUN_TS,
)}) r
"""


def first_passing_sql(tagged_sql: str, batches_sql: str, group: str, run_ts) -> str:
    """Reference SQL (DuckDB dialect) for a replay of batches against ``stock_daily``.

    ``tagged_sql`` yields landed rows with a ``group`` column naming their
    batch; ``batches_sql`` yields ``group, seq, rows_extracted`` for every
    batch.  Defines ``enriched``, ``verdicts`` and ``firsts`` (the rows each
    key's first passing batch inserts) for a query to follow.
    """
    from marketbars.operators.cleaning import grouped_cleaned_sql

    enriched = indicator_sql(grouped_cleaned_sql(tagged_sql, group), run_ts, group)
    return f"""
WITH enriched AS ({enriched}),
batches AS ({batches_sql}),
checks AS (
  SELECT {group},
         count(*) FILTER (WHERE close_price <= 0) + count(*) FILTER (WHERE volume < 0)
         + count(*) - count(DISTINCT (symbol, trade_date)) AS violations
  FROM enriched GROUP BY {group}),
verdicts AS (
  SELECT b.{group}, b.seq, b.rows_extracted,
         b.rows_extracted > 0 AND coalesce(c.violations, 0) = 0 AS passed
  FROM batches b LEFT JOIN checks c USING ({group})),
firsts AS (
  SELECT e.*, v.seq FROM enriched e JOIN verdicts v USING ({group})
  WHERE v.passed AND NOT EXISTS (
    SELECT 1 FROM stock_daily s WHERE s.symbol = e.symbol AND s.trade_date IS NOT DISTINCT FROM e.trade_date)
  QUALIFY row_number() OVER (PARTITION BY e.symbol, e.trade_date ORDER BY v.seq) = 1)
"""

