"""Scalar column functions shared by every operator.

All of them are built from native Spark expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketbars.functions.params import EXCHANGE_UTC_OFFSET_HOURS, TICKER_SUFFIX

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def symbol_from_ticker(ticker: Column | str, suffix: str = TICKER_SUFFIX) -> Column:
    """Remove every literal, case-sensitive occurrence of ``suffix``.

    ``replace`` is a plain substring replacement (a regex would let the dot
    match any character), and nothing is trimmed: ``'ABCD.VN '`` stays
    ``'ABCD '`` and ``'A.VN.VNB'`` becomes ``'AB'``.
    """
    return F.replace(_col(ticker), F.lit(suffix), F.lit(""))


def trade_date_from_text(date_text: Column | str) -> Column:
    """The trading date named by the provider's date text.

    The provider writes the local trading date first (``2025-01-02``,
    ``2025-01-02 00:00:00+07:00`` or ``2025-01-02T00:00:00+07:00``), so the
    leading ``YYYY-MM-DD`` is the answer whatever the session time zone; no
    timestamp is ever built.  NULL stays NULL; any other text that names no
    valid date fails the job, independent of the ANSI setting.
    """
    text = _col(date_text)
    parsed = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    failure = F.raise_error(F.concat(F.lit("malformed trade date text: "), text)).cast("date")
    return F.when(text.isNull(), F.lit(None).cast("date")).otherwise(F.coalesce(parsed, failure))


def nan_to_null(value: Column | str) -> Column:
    """Treat NaN as missing, the way the loader's cleaning rules do, and infinity, which is no price either."""
    return F.when(F.abs(_col(value)) < F.lit(float("inf")), _col(value))


def round_half_even(value: Column | str, decimals: int = 2) -> Column:
    """Scale by ``10**decimals`` in double precision, round halves to even, scale back.

    This is NumPy's rounding rule, which neither Spark ``round`` (half up)
    nor ``bround`` (half even on the decimal value) reproduces: 1.015 gives
    1.01 because its scaled double lies below the half.  ``+ 0.0`` turns a
    negative zero into 0.0.
    """
    v = _col(value)
    if decimals == 0:
        return F.rint(v) + F.lit(0.0)
    scale = float(10**decimals)
    return F.rint(v * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def trend_signal(ma_short: Column | str, ma_long: Column | str) -> Column:
    """BUY above, SELL below, NEUTRAL when equal or when either average is NULL."""
    s, lg = _col(ma_short), _col(ma_long)
    return F.when(s > lg, F.lit("BUY")).when(s < lg, F.lit("SELL")).otherwise(F.lit("NEUTRAL"))


def exchange_date(ts: Column | str, offset_hours: int = EXCHANGE_UTC_OFFSET_HOURS) -> Column:
    """Calendar date of an instant in the exchange's fixed-offset local time.

    Computed from epoch microseconds, so it does not depend on the session
    time zone.
    """
    micros = F.unix_micros(_col(ts)) + F.lit(offset_hours * _MICROS_PER_HOUR)
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def exchange_hour(ts: Column | str, offset_hours: int = EXCHANGE_UTC_OFFSET_HOURS) -> Column:
    """Hour of the exchange-local day, 0 to 23, in which an instant falls."""
    hours = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR)) + F.lit(offset_hours)
    return F.pmod(hours, F.lit(24)).cast("int")


def landing_batch_day(ts: Column | str, cut_hour_utc: int = 12) -> Column:
    """Landing batch of an instant: day D holds (D-1 cut, D cut], cut in UTC."""
    micros = F.unix_micros(_col(ts)) - F.lit(cut_hour_utc * _MICROS_PER_HOUR)
    return F.date_from_unix_date(F.ceil(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def differs(a: Column | str, b: Column | str, tolerance: float | None = None) -> Column:
    """True when exactly one side is NULL or the values differ (beyond ``tolerance``)."""
    x, y = _col(a), _col(b)
    if tolerance is None:
        return ~x.eqNullSafe(y)
    one_null = x.isNull() != y.isNull()
    return one_null | (x.isNotNull() & y.isNotNull() & (F.abs(x - y) > F.lit(tolerance)))


# Reference SQL (DuckDB dialect): every distinct ticker of the feed and the watchlists with its symbol.
NORMALIZE_SYMBOL_SQL = """
SELECT ticker, replace(ticker, '.VN', '') AS symbol
FROM (SELECT ticker FROM bar_feed UNION SELECT ticker FROM watchlist) t
"""

# Reference SQL: every distinct date text of the feed with the trading date it names.
TRADE_DATE_SQL = "SELECT DISTINCT Date, CAST(substr(Date, 1, 10) AS DATE) AS trade_date FROM bar_feed"

# Reference SQL: every distinct landed close with its two-decimal and whole-number half-even roundings.
ROUND_HALF_EVEN_SQL = """
SELECT DISTINCT Close AS x, round_even(Close * 100, 0) / 100 + 0.0 AS r2, round_even(Close, 0) + 0.0 AS r0
FROM bar_feed WHERE Close IS NOT NULL AND NOT isnan(Close)
"""
