"""Reference SQL (DuckDB dialect) for the bundled jobs, by job name.

Each statement reads the loader's tables registered as views under their
own names (``bar_feed``, ``deliveries``, ``watchlist``, ``stock_daily``) and
states what the job of the same name returns, with the jobs' fixed load
stamp and as-of date.  The statements live beside the code of their jobs;
this module only names them.  A single run's timed report and the
approximate monitors have no entry.
"""

from __future__ import annotations


def oracle_queries() -> dict[str, str]:
    from marketbars.functions import columns
    from marketbars.operators import analytics, cleaning, indicators, loading, monitoring
    from marketbars.plans import runs
    from marketbars.sinks import files
    from marketbars.sources import feed
    from marketbars.streaming import monitors

    return {
        "enrich_bars": indicators.ENRICHED_BARS_SQL,
        "project_stored": indicators.PROJECT_STORED_SQL,
        "loaded_at": indicators.LOADED_AT_SQL,
        "pct_change": indicators.PCT_CHANGE_SQL,
        "ma5": indicators.MA5_SQL,
        "ma20": indicators.MA20_SQL,
        "vol_ma5": indicators.VOL_MA5_SQL,
        "trend_signal": indicators.TREND_SIGNAL_SQL,
        "normalize_symbol": columns.NORMALIZE_SYMBOL_SQL,
        "trade_date": columns.TRADE_DATE_SQL,
        "round_half_even": columns.ROUND_HALF_EVEN_SQL,
        "rename_columns": cleaning.RENAME_COLUMNS_SQL,
        "project_ohlcv": cleaning.PROJECT_OHLCV_SQL,
        "drop_missing": cleaning.DROP_MISSING_SQL,
        "positive_close": cleaning.POSITIVE_CLOSE_SQL,
        "dedup_keep_first": cleaning.DEDUP_KEEP_FIRST_SQL,
        "sorted_bars": cleaning.SORTED_BARS_SQL,
        "corporate_actions": analytics.CORPORATE_ACTIONS_SQL,
        "latest_signal": analytics.LATEST_SIGNAL_SQL,
        "signal_changes": analytics.SIGNAL_CHANGES_SQL,
        "signal_breadth": analytics.SIGNAL_BREADTH_SQL,
        "top_movers": analytics.TOP_MOVERS_SQL,
        "symbol_summary": analytics.SYMBOL_SUMMARY_SQL,
        "bar_gaps": analytics.BAR_GAPS_SQL,
        "stored_drift": analytics.STORED_DRIFT_SQL,
        "indicator_restatement": analytics.INDICATOR_RESTATEMENT_SQL,
        "late_inserts": analytics.LATE_INSERTS_SQL,
        "warmup_gaps": analytics.WARMUP_GAPS_SQL,
        "delivery_audit": monitoring.DELIVERY_AUDIT_SQL,
        "run_coverage": monitoring.RUN_COVERAGE_SQL,
        "fetch_failures": monitoring.FETCH_FAILURES_SQL,
        "bar_revisions": monitoring.BAR_REVISIONS_SQL,
        "union_feeds": monitoring.UNION_FEEDS_SQL,
        "scan_watchlist": feed.SCAN_WATCHLIST_SQL,
        "extract_bars": feed.EXTRACT_BARS_SQL,
        "extract_summary": feed.EXTRACT_SUMMARY_SQL,
        "feed_coverage": feed.FEED_COVERAGE_SQL,
        "scan_lookback": feed.SCAN_LOOKBACK_SQL,
        "enrich_lookback": feed.ENRICH_LOOKBACK_SQL,
        "new_rows": loading.NEW_ROWS_SQL,
        "load_delta": loading.LOAD_DELTA_SQL,
        "initial_load": loading.INITIAL_LOAD_SQL,
        "table_append": loading.TABLE_APPEND_SQL,
        "upsert_bars": loading.UPSERT_BARS_SQL,
        "restated_store": loading.RESTATED_STORE_SQL,
        "csv_backup": files.CSV_BACKUP_SQL,
        "csv_scan": files.CSV_SCAN_SQL,
        "stage_roundtrip": files.STAGE_ROUNDTRIP_SQL,
        "stored_keys": files.STORED_KEYS_SQL,
        "insert_if_absent": runs.INSERT_IF_ABSENT_SQL,
        "backup_new_rows": runs.BACKUP_NEW_ROWS_SQL,
        "staged_run": runs.STAGED_RUN_SQL,
        "watchlist_run": runs.WATCHLIST_RUN_SQL,
        "run_sequence_inserts": runs.RUN_SEQUENCE_INSERTS_SQL,
        "run_sequence_refresh": runs.RUN_SEQUENCE_REFRESH_SQL,
        "stream_landing_dedup": monitors.STREAM_LANDING_DEDUP_SQL,
        "stream_delivery_audit": monitors.STREAM_DELIVERY_AUDIT_SQL,
        "stream_coverage": monitors.STREAM_COVERAGE_SQL,
        "late_landings": monitors.LATE_LANDINGS_SQL,
    }
