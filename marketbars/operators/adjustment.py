"""One price scale for each symbol across dividends and splits, and what is computed on it.

All prices of one fetch share a scale, and every later dividend or split
rescales the fetches after it.  Two neighbouring dates are therefore compared
inside the newest fetch that holds both, and the ratios are chained backwards
from the symbol's last close.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.columns import round_half_even, trend_signal
from marketbars.operators.cleaning import drop_missing, first_landed, positive_close, prepare_bars
from marketbars.operators.indicators import bar_window, with_exact_price_mean
from marketbars.schemas import KEY

_DAY_VALUES = ("open_price", "high_price", "low_price", "close_price", "volume")


def fetched_bars(feed: DataFrame, deliveries: DataFrame, values: Sequence[str] = _DAY_VALUES) -> DataFrame:
    """One valid, dated bar per fetch, symbol and date, with the date and close that follow it in its fetch.

    The fetch's age is in ``requested_at``, then ``delivery_id``.  Where
    a fetch repeats a bar, the first landed row counts.  A fetch holds one
    ticker's history, so the shuffle by fetch gives small, even groups, and
    one sort there serves every step.
    """
    valid = positive_close(drop_missing(prepare_bars(feed, keep=["delivery_id"]))).where("trade_date IS NOT NULL")
    rows = valid.select("delivery_id", "ingest_seq", *KEY, *values).repartition("delivery_id")
    fetch = ["delivery_id", "symbol"]
    in_fetch = Window.partitionBy(*fetch).orderBy(F.col("trade_date").asc_nulls_last())
    return (
        first_landed(rows, fetch)
        .withColumns({f"next_{name}": F.lead(name).over(in_fetch) for name in ("trade_date", "close_price")})
        .join(deliveries.select("delivery_id", "requested_at"), "delivery_id", "left")
    )


def adjusted_days(feed: DataFrame, deliveries: DataFrame, values: Sequence[str] = _DAY_VALUES) -> DataFrame:
    """Each symbol's bars from the newest fetch that holds them, with ``adj_close`` on one scale.

    On the last date ``adj_close`` is the close.  Going back, it follows the
    ratio of both closes in the newest fetch with both dates, or of the two
    closes shown where no fetch has both.  ``values`` names the landed values
    to return, ``close_price`` among them.
    """
    # Shuffled by bar at once: combining before would sort every row and merge few, as a fetch holds a bar once.
    fetched = fetched_bars(feed, deliveries, values).repartition(*KEY)
    # By bar and following date: whichever following date turns out to be the symbol's next one, its newest ratio is known.
    pairs = fetched.groupBy(*KEY, "next_trade_date").agg(
        F.max(F.struct("requested_at", "delivery_id", *values, "next_close_price")).alias("newest")
    )
    days = pairs.groupBy(*KEY).agg(
        F.max("newest").alias("day"),
        F.collect_list(F.struct("next_trade_date", "newest.close_price", "newest.next_close_price")).alias("pairs"),
    )
    days = days.select(*KEY, *(F.col(f"day.{name}").alias(name) for name in values), "pairs").withColumns(
        {f"following_{name}": F.lead(name).over(bar_window()) for name in ("trade_date", "close_price")}
    )
    held = F.filter("pairs", lambda pair: pair["next_trade_date"] == F.col("following_trade_date"))
    ratio = F.coalesce(
        F.get(F.transform(held, lambda pair: pair["close_price"] / pair["next_close_price"]), F.lit(0)),
        F.col("close_price") / F.col("following_close_price"),
        F.col("close_price"),
    )
    backwards = Window.partitionBy("symbol").orderBy(F.desc("trade_date")).rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("_ratio", ratio).select(*KEY, *values, F.product("_ratio").over(backwards).alias("adj_close"))


def adjusted_history(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``close_price`` as last fetched and ``adj_close`` on one scale for every symbol and date."""
    return adjusted_days(feed, deliveries, ["close_price"]).select(*KEY, "close_price", "adj_close")


def traded_signals(bars: DataFrame, group: Sequence[str], signals: Sequence[str]) -> DataFrame:
    """What following each signal would have earned in each group against holding.

    ``bars`` has ``trade_date``, ``adj_close`` and the columns ``signals``.  A
    signal acts at the next bar: BUY opens a position if none is open, SELL
    closes it, and the last bar closes what is left.  So a position is open
    after a bar if the last BUY or SELL before that bar is a BUY.

    Each signal column is traded alone and gives a struct of its name with
    ``trades``, ``bars_held`` and ``strategy_growth``.  One sort of the bars
    serves them all.
    """
    by_date = Window.partitionBy(*group).orderBy("trade_date")
    before = by_date.rowsBetween(Window.unboundedPreceding, -1)

    def is_open(signal: str) -> Column:
        acting = F.last(F.when(F.col(signal).isin("BUY", "SELL"), F.col(signal)), ignorenulls=True).over(before)
        return F.coalesce(acting == "BUY", F.lit(False))

    states = bars.withColumns({f"_open_{name}": is_open(name) for name in signals})
    held = {f"_held_{name}": F.coalesce(F.lag(f"_open_{name}").over(by_date), F.lit(False)) for name in signals}
    steps = states.withColumns({**held, "_previous": F.lag("adj_close").over(by_date)})

    def earned(signal: str) -> Column:
        opened, holding = F.col(f"_open_{signal}"), F.col(f"_held_{signal}")
        return F.struct(
            F.count_if(opened & ~holding).alias("trades"),
            F.count_if(holding).alias("bars_held"),
            F.product(F.when(holding, F.col("adj_close") / F.col("_previous")).otherwise(1.0)).alias("strategy_growth"),
        ).alias(signal)

    return steps.groupBy(*group).agg(
        F.count(F.lit(1)).alias("bars"),
        *map(earned, signals),
        (F.max_by("adj_close", "trade_date") / F.min_by("adj_close", "trade_date")).alias("hold_growth"),
    )


def traded(bars: DataFrame) -> DataFrame:
    """Per symbol, what following the column ``signal`` would have earned against holding."""
    return traded_signals(bars, ["symbol"], ["signal"]).select("symbol", "bars", "signal.*", "hold_growth")


def signal_backtest(adjusted: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per symbol, the growth from trading on the trend signal and from holding, on adjusted prices."""
    signals = enriched.select(*KEY, "signal")
    return traded(adjusted.select(*KEY, "adj_close").join(signals, list(KEY), "left"))


def window_means(bars: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Per cleaned bar, its rounded average close over each number of bars, as a map ``means``."""
    for n in windows:
        bars = with_exact_price_mean(bars, f"_mean_{n}", "close_price", n)
    means = [part for n in windows for part in (F.lit(n), round_half_even(f"_mean_{n}", 2))]
    return bars.select(*KEY, F.create_map(*means).alias("means"))


def window_tuning(adjusted: DataFrame, bars: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Per calendar year and pair of windows, what trading on the pair's signals earned.

    Each year of a symbol is traded on its own, while averages run on across
    years.  Growths are geometric means over the year's symbols.  ``chosen``
    marks the pair that had earned most in the year before, among those that
    traded then; near-equal growths (1e-9) go to the shortest windows.
    """
    lengths = sorted(set(windows))
    signals = {f"signal_{fast}_{slow}": (fast, slow) for fast, slow in combinations(lengths, 2)}
    priced = adjusted.select(*KEY, "adj_close").join(window_means(bars, lengths), list(KEY))
    followed = priced.select(
        *KEY, "adj_close", F.year("trade_date").alias("year"),
        *(trend_signal(F.col("means")[fast], F.col("means")[slow]).alias(name) for name, (fast, slow) in signals.items()),
    )
    # Rows multiply by pair only once each year of a symbol is a single row.
    years = traded_signals(followed, ["symbol", "year"], list(signals))
    pairs = F.array(
        *(F.struct(F.lit(fast).alias("fast"), F.lit(slow).alias("slow"), f"{name}.trades", f"{name}.strategy_growth") for name, (fast, slow) in signals.items())
    )
    pair = ("fast", "slow")
    yearly = years.select("year", "hold_growth", F.inline(pairs)).groupBy("year", *pair).agg(
        F.count(F.lit(1)).alias("symbols"),
        F.sum("trades").alias("trades"),
        F.exp(F.avg(F.ln("strategy_growth"))).alias("strategy_growth"),
        F.exp(F.avg(F.ln("hold_growth"))).alias("hold_growth"),
    )
    # From here on there is one row per year and pair.
    in_year = Window.partitionBy("year")
    year_before = Window.partitionBy(*pair).orderBy("year").rangeBetween(-1, -1)
    earned = F.when(F.col("trades") > 0, F.col("strategy_growth"))
    best = yearly.withColumn("_highest", F.max(earned).over(in_year)).withColumn(
        "_best", F.min(F.when(earned >= F.col("_highest") * (1 - 1e-9), F.struct(*pair))).over(in_year)
    )
    chosen = F.coalesce(F.max("_best").over(year_before) == F.struct(*pair), F.lit(False))
    return best.withColumn("chosen", chosen).drop("_highest", "_best")


def period_bars(days: DataFrame) -> DataFrame:
    """Weekly and monthly bars on one price scale, from the result of :func:`adjusted_days`.

    ``start`` is the first calendar day of the week (Monday) or month.
    """
    scale = F.col("adj_close") / F.col("close_price")
    scaled = days.select(
        *KEY, "volume", "adj_close", *((F.col(name) * scale).alias(name) for name in ("open_price", "high_price", "low_price")),
        F.explode(F.array(*(F.struct(F.lit(unit).alias("unit"), F.trunc("trade_date", unit).alias("start")) for unit in ("week", "month")))).alias("period"),
    )
    return scaled.groupBy("symbol", "period.unit", "period.start").agg(
        F.count(F.lit(1)).alias("bars"),
        F.min_by("open_price", F.when(F.col("open_price").isNotNull(), F.col("trade_date"))).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("adj_close", "trade_date").alias("close_price"),
        F.sum("volume").alias("volume"),
    )
