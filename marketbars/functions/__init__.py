"""Column-level functions: symbols, trade dates, rounding, signals, exchange time."""

from marketbars.functions.columns import (
    differs,
    exchange_date,
    landing_batch_day,
    nan_to_null,
    round_half_even,
    symbol_from_ticker,
    trade_date_from_text,
    trend_signal,
)

__all__ = [
    "differs",
    "exchange_date",
    "landing_batch_day",
    "nan_to_null",
    "round_half_even",
    "symbol_from_ticker",
    "trade_date_from_text",
    "trend_signal",
]
