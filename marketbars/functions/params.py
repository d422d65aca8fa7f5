"""Default parameters of the loader, all overridable by function arguments."""

from __future__ import annotations

import datetime as dt

# Exchange-suffix of the quote provider's tickers; removed to form a symbol.
TICKER_SUFFIX = ".VN"

# The exchange keeps UTC+7 all year (no daylight saving).
EXCHANGE_UTC_OFFSET_HOURS = 7

# Trailing history a scheduled run works on, in calendar months.
LOOKBACK_MONTHS = 3

# Moving-average lengths, in bars: short and long close averages, volume average.
SHORT_WINDOW = 5
LONG_WINDOW = 20
VOLUME_WINDOW = 5

# Database inserts are sent in batches of this many rows.
INSERT_BATCH_ROWS = 500

# Warning threshold for the share of missing closes, in percent.
MISSING_CLOSE_WARN_PCT = 5.0

# Fixed load stamp used by the bundled jobs so that their output is repeatable.
DEFAULT_RUN_TS = dt.datetime(2026, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

# Fixed as-of date used by the bundled lookback jobs: the last day the tables cover.
DEFAULT_AS_OF = dt.date(2025, 12, 31)
