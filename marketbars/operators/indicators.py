"""Per-symbol indicators: percent change, moving averages, volume mean and trend signal.

Windows count rows, not days, and run over the cleaned bars of one symbol in
date order with a NULL date last.  After deduplication a symbol has at most
one bar per trading day, so every window partition is bounded by the
calendar, however large the feed grows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.functions.columns import round_half_even, trend_signal
from marketbars.functions.params import DEFAULT_RUN_TS, LONG_WINDOW, SHORT_WINDOW, VOLUME_WINDOW
from marketbars.operators.cleaning import CLEANED_BARS_SQL, clean_bars, clean_batches, prepare_bars
from marketbars.schemas import ENRICHED_COLUMNS, STORED_COLUMNS

# Window means of prices are computed from exact integer sums and rounded to
# the nearest double exactly, ties to even, as exact rational arithmetic
# would.  A price x (positive, below 2**53) is split into floor(x), its first
# 53 binary places and the next 53, which all sum exactly as longs.  Summing doubles depends on the
# order of addition, and decimals cast from doubles go through the shortest
# decimal string; both misplace means that sit on or near a rounding tie,
# which back-adjusted prices (thirds, eighths) produce in practice.
_FRACTION_BITS = 53
_INT = T.DecimalType(38, 0)


def bar_window(group: Sequence[str] = ()) -> Window:
    """Bars of one symbol (within ``group``) in date order, a NULL date last."""
    return Window.partitionBy("symbol", *group).orderBy(F.col("trade_date").asc_nulls_last())


def _frame(group: Sequence[str], n: int) -> Window:
    return bar_window(group).rowsBetween(-(n - 1), Window.currentRow)


def _with_nearest_double(df: DataFrame, out: str, numerator: str, more: str, n: int, approx: str, gate: str) -> DataFrame:
    """Add ``out`` = numerator / (n * unit) rounded to the nearest double, ties to even.

    The unit is 2**53, or 2**106 for means below 1, whose sums are small
    enough for it.  ``numerator`` is a DECIMAL(38,0) column rounded down, and
    ``more`` tells whether anything was cut off; ``approx`` is a double
    column within a few units of the last place of the answer, used to fix
    the binary exponent e.  The 53-bit mantissa is floor(numerator / step)
    with step = n * unit * 2**(e - 52), plus a half-even correction from the
    exact remainder.  The integer arithmetic runs only on rows where ``gate`` is
    true; elsewhere ``approx`` is kept.  Intermediate columns are
    materialised one stage at a time so that every sub-expression is
    evaluated once per row.
    """
    t = f"_{out}"
    a, on = F.col(approx), F.col(gate)
    e0 = F.floor(F.log2(a)).cast("int")
    df = df.withColumn(f"{t}_e0", F.when(on, e0))
    e0c = F.col(f"{t}_e0")
    df = df.withColumn(
        f"{t}_e",
        F.when(F.pow(F.lit(2.0), e0c) > a, e0c - 1).when(F.pow(F.lit(2.0), e0c + 1) <= a, e0c + 1).otherwise(e0c),
    )
    e = F.col(f"{t}_e")
    # Means whose rounding is in doubt are at least 0.005, so that e is at least -8.
    small = (F.lit(n) * F.pow(F.lit(2.0), e + 9)).cast(_INT) * F.lit(2**45).cast(_INT)
    usual = (F.lit(n) * F.pow(F.lit(2.0), e + 1)).cast(_INT)
    df = df.withColumn(f"{t}_step", F.when(on, F.when(a < 1, small).otherwise(usual)).cast(_INT))
    step, num = F.col(f"{t}_step"), F.col(numerator)
    df = df.withColumn(f"{t}_q0", F.floor(num / step).cast(_INT))
    df = df.withColumn(f"{t}_r0", (num - F.col(f"{t}_q0") * step).cast(_INT))
    q0, r0 = F.col(f"{t}_q0"), F.col(f"{t}_r0")
    df = df.withColumn(
        f"{t}_q", F.when(r0 < 0, q0 - 1).when(r0 >= step, q0 + 1).otherwise(q0).cast(_INT)
    )
    q = F.col(f"{t}_q")
    df = df.withColumn(f"{t}_twice", ((num - q * step) * 2).cast(_INT))
    twice = F.col(f"{t}_twice")
    up = (twice > step) | ((twice == step) & (F.col(more) | (F.pmod(q.cast("bigint"), F.lit(2)) == 1)))
    mantissa = (q.cast("bigint") + F.when(up, 1).otherwise(0)).cast("double")
    exact = mantissa * F.pow(F.lit(2.0), e - F.lit(52))
    df = df.withColumn(out, F.when(on, exact).otherwise(a))
    return df.drop(f"{t}_e0", f"{t}_e", f"{t}_step", f"{t}_q0", f"{t}_r0", f"{t}_q", f"{t}_twice")


# The double approximation of a window mean is within a few units of the
# last place of the exact mean.  Its 2-decimal rounding can only differ from
# the exact one when mean * 100 lies this close (relative) to a half.
_NEAR_HALF = 1e-9


def with_exact_price_mean(df: DataFrame, out: str, price: str, n: int, group: Sequence[str] = ()) -> DataFrame:
    """Add ``out`` = mean of ``price`` over this row and the ``n - 1`` before it.

    NULL until ``n`` rows exist.  The window sums are exact longs; the mean
    is the nearest double to their exact quotient wherever that can change
    the mean's 2-decimal rounding, and the double quotient elsewhere.
    """
    frame = _frame(group, n)
    # Prices too large for exact sums are no real ones; they are averaged as doubles, so that they stop no other symbol.
    huge = F.col(price) >= F.lit(2.0**52)
    p = F.when(huge, 0.0).otherwise(F.col(price))
    whole = F.floor(p)
    unit = F.lit(float(2**_FRACTION_BITS))
    scaled_fraction = (p - whole) * unit
    fraction_units = F.floor(scaled_fraction)
    rest_units = (scaled_fraction - fraction_units) * unit
    t = f"_{out}"
    df = df.withColumns(
        {
            f"{t}_count": F.count(F.lit(1)).over(frame),
            f"{t}_whole": F.sum(whole.cast("bigint")).over(frame),
            f"{t}_frac": F.sum(fraction_units.cast("bigint")).over(frame),
            f"{t}_rest": F.sum(rest_units.cast("bigint")).over(frame),
            f"{t}_huge": F.sum(F.when(huge, F.col(price))).over(frame),
        }
    )
    ws, fs, rs = F.col(f"{t}_whole"), F.col(f"{t}_frac"), F.col(f"{t}_rest")
    full = F.col(f"{t}_count") == F.lit(n)
    df = df.withColumn(
        f"{t}_approx",
        F.when(
            full,
            (F.coalesce(f"{t}_huge", F.lit(0.0)) + ws.cast("double") + (fs.cast("double") + rs.cast("double") / unit) / unit)
            / F.lit(float(n)),
        ),
    )
    scaled = F.col(f"{t}_approx") * F.lit(100.0)
    near_half = F.abs(scaled - F.floor(scaled) - F.lit(0.5)) <= F.lit(_NEAR_HALF) * (F.abs(scaled) + F.lit(1.0))
    df = df.withColumn(f"{t}_near", F.coalesce(near_half & F.col(f"{t}_huge").isNull(), F.lit(False)))
    scale = F.lit(2**_FRACTION_BITS).cast(_INT)
    carried = F.shiftright(rs, _FRACTION_BITS)
    usual = (ws.cast(_INT) * scale).cast(_INT) + (fs + carried).cast(_INT)
    small = ((ws.cast(_INT) * scale + fs.cast(_INT)).cast(_INT) * scale).cast(_INT) + rs.cast(_INT)
    below_one = F.col(f"{t}_approx") < 1
    df = df.withColumns(
        {
            # The exact window sum as a whole number of units (only where it is needed).
            f"{t}_num": F.when(F.col(f"{t}_near"), F.when(below_one, small).otherwise(usual)).cast(_INT),
            f"{t}_more": ~below_one & (rs != F.shiftleft(carried, _FRACTION_BITS)),
        }
    )
    df = _with_nearest_double(df, out, f"{t}_num", f"{t}_more", n, f"{t}_approx", f"{t}_near")
    return df.drop(*(f"{t}_{name}" for name in ("count", "whole", "frac", "rest", "huge", "num", "more", "approx", "near")))


def pct_change(group: Sequence[str] = ()) -> Column:
    """Percent change from the previous surviving bar, rounded half-even to 2 decimals."""
    close = F.col("close_price")
    prev = F.lag(close).over(bar_window(group))
    return round_half_even((F.try_divide(close, prev) - F.lit(1.0)) * F.lit(100.0), 2)


def volume_average(n: int, group: Sequence[str] = ()) -> Column:
    """``n``-bar mean volume rounded half-even to a whole number, kept as a double."""
    frame = _frame(group, n)
    full = F.count(F.lit(1)).over(frame) == F.lit(n)
    total = F.coalesce(F.try_sum("volume").over(frame).cast("double"), F.sum(F.col("volume").cast("double")).over(frame))
    mean = total / F.lit(float(n))
    return round_half_even(F.when(full, mean), 0)


def add_indicators(
    bars: DataFrame,
    group: Sequence[str] = (),
    short: int = SHORT_WINDOW,
    long: int = LONG_WINDOW,
    volume_window: int = VOLUME_WINDOW,
) -> DataFrame:
    """Add ``pct_change, ma5, ma20, vol_ma5, signal`` to cleaned bars.

    All windows share one partitioning and order, so Spark evaluates them
    with a single sort.  Averages are rounded half-even to 2 decimals
    (volume: to a whole number) and the signal compares the *rounded*
    averages.
    """
    columns = bars.columns
    df = bars.withColumns({"pct_change": pct_change(group), "vol_ma5": volume_average(volume_window, group)})
    df = with_exact_price_mean(df, "_ma_short", "close_price", short, group)
    df = with_exact_price_mean(df, "_ma_long", "close_price", long, group)
    df = df.withColumns(
        {"ma5": round_half_even("_ma_short", 2), "ma20": round_half_even("_ma_long", 2)}
    ).withColumn("signal", trend_signal("ma5", "ma20"))
    return df.select(*columns, "pct_change", "ma5", "ma20", "vol_ma5", "signal")


def enrich(
    raw: DataFrame,
    run_ts: dt.datetime,
    group: Sequence[str] = (),
) -> DataFrame:
    """Clean landed (or raw) bars and compute the indicators; the loader's transform step.

    ``group`` names extra columns (such as a run or landing batch) inside
    which each batch is cleaned and enriched on its own, as if it were
    loaded alone.  ``loaded_at`` is one stamp fixed for the whole run.
    """
    prepared = prepare_bars(raw, keep=group)
    cleaned = clean_batches(prepared, group) if group else clean_bars(prepared)
    enriched = add_indicators(cleaned, group)
    return enriched.select(
        *group,
        *[c for c in ENRICHED_COLUMNS if c != "loaded_at"],
        F.lit(run_ts).cast("timestamp").alias("loaded_at"),
    )


def project_stored(enriched: DataFrame) -> DataFrame:
    """The 12 stored columns in stored order; the load stamp is not stored."""
    return enriched.select(*STORED_COLUMNS)


def indicator_sql(bars_sql: str, run_ts: dt.datetime, group: str = "") -> str:
    """Reference SQL (DuckDB dialect): indicators over a relation of one bar per (symbol, trade_date).

    With ``group`` (a column name), bars are one per (group, symbol,
    trade_date) and each group is enriched on its own.
    """
    stamp = run_ts.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    part = f"{group}, symbol" if group else "symbol"
    lead = f"{group}, " if group else ""
    return f"""
WITH firsts AS ({bars_sql}),
windowed AS (
  SELECT *,
         lag(close_price) OVER w AS prev_close,
         count(*) OVER w5 AS n5,
         count(*) OVER w20 AS n20,
         sum(CAST(close_price AS DECIMAL(38, 18))) OVER w5 AS s5,
         sum(CAST(close_price AS DECIMAL(38, 18))) OVER w20 AS s20,
         sum(volume) OVER w5 AS v5
  FROM firsts
  WINDOW w AS (PARTITION BY {part} ORDER BY trade_date ASC NULLS LAST),
         w5 AS (PARTITION BY {part} ORDER BY trade_date ASC NULLS LAST
                ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY {part} ORDER BY trade_date ASC NULLS LAST
                 ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
rounded AS (
  SELECT *,
         round_even((close_price / prev_close - 1) * 100 * 100, 0) / 100 + 0.0 AS pct_change,
         CASE WHEN n5 = 5 THEN round_even(CAST(CAST(s5 AS DECIMAL(30, 18)) * 0.2 AS DOUBLE) * 100, 0) / 100 + 0.0 END AS ma5,
         CASE WHEN n20 = 20 THEN round_even(CAST(CAST(s20 AS DECIMAL(30, 18)) * 0.05 AS DOUBLE) * 100, 0) / 100 + 0.0 END AS ma20,
         CASE WHEN n5 = 5 THEN round_even(v5 / 5.0, 0) + 0.0 END AS vol_ma5
  FROM windowed
)
SELECT {lead}trade_date, open_price, high_price, low_price, close_price, volume, symbol,
       pct_change, ma5, ma20, vol_ma5,
       CASE WHEN ma5 > ma20 THEN 'BUY' WHEN ma5 < ma20 THEN 'SELL' ELSE 'NEUTRAL' END AS signal,
       TIMESTAMPTZ '{stamp}+00' AS loaded_at
FROM rounded
"""


def enriched_bars_sql(run_ts: dt.datetime) -> str:
    """Reference SQL (DuckDB dialect) for ``enrich`` over a view named bar_feed."""
    return indicator_sql(CLEANED_BARS_SQL, run_ts)


# Reference SQL (DuckDB dialect) for the enriched feed, with the bundled jobs' fixed load stamp.
ENRICHED_BARS_SQL = enriched_bars_sql(DEFAULT_RUN_TS)

# Reference SQL: enriched bars in the 12 stored columns.
PROJECT_STORED_SQL = f"""
SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume,
       pct_change, ma5, ma20, vol_ma5, signal
FROM ({ENRICHED_BARS_SQL}) e
"""

# Reference SQL: how many enriched rows carry each load stamp.
LOADED_AT_SQL = f"SELECT loaded_at, CAST(count(*) AS BIGINT) AS rows FROM ({ENRICHED_BARS_SQL}) e GROUP BY loaded_at"

# Reference SQL: percent change per bar.
PCT_CHANGE_SQL = f"SELECT symbol, trade_date, close_price, pct_change FROM ({ENRICHED_BARS_SQL}) e"

# Reference SQL: 5-bar moving average of close per bar.
MA5_SQL = f"SELECT symbol, trade_date, close_price, ma5 FROM ({ENRICHED_BARS_SQL}) e"

# Reference SQL: 20-bar moving average of close per bar.
MA20_SQL = f"SELECT symbol, trade_date, close_price, ma20 FROM ({ENRICHED_BARS_SQL}) e"

# Reference SQL: 5-bar mean volume per bar.
VOL_MA5_SQL = f"SELECT symbol, trade_date, volume, vol_ma5 FROM ({ENRICHED_BARS_SQL}) e"

# Reference SQL: trend signal per bar.
TREND_SIGNAL_SQL = f"SELECT symbol, trade_date, ma5, ma20, signal FROM ({ENRICHED_BARS_SQL}) e"
