"""Ready-to-run jobs over a folder of loader tables.

Every job takes ``(spark, root)``, where ``root`` is the folder holding
``bar_feed``, ``deliveries``, ``watchlist`` and ``stock_daily`` as Parquet
tables, and returns a lazy DataFrame over the whole tables.  Jobs that write
(backups, stages, targets) place their files in a fresh folder below the
session's shared checkpoint folder and never touch the input tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions import columns as fc
from marketbars.functions.params import DEFAULT_AS_OF, DEFAULT_RUN_TS
from marketbars.operators import adjustment, analytics, cleaning, indicators, knowledge, landings, loading, monitoring, quality, renames
from marketbars.operators.ordering import with_position
from marketbars.operators.quality import ValidationError
from marketbars.plans import rollback, runs
from marketbars.schemas import ENRICHED_SCHEMA, RAW_BAR_SCHEMA
from marketbars.session import shared_root, work_folder
from marketbars.sinks.files import (
    StoreTarget,
    append_rows,
    read_backup,
    read_csv,
    read_stage,
    read_target,
    read_target_keys,
    write_backup,
    write_csv,
    write_stage,
)
from marketbars.sources import feed as feed_sources
from marketbars.sinks.versioned import VersionedBars
from marketbars.sources.tables import (
    read_board_feed,
    read_calendar,
    read_deliveries,
    read_feed,
    read_stored,
    read_watchlist,
    table_path,
)
from marketbars.streaming import corrections, live, monitors, refresh

# ---------------------------------------------------------------------------
# Cleaning and enrichment of the whole landed feed
# ---------------------------------------------------------------------------


def enriched_feed(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The whole landed feed, cleaned and enriched: the loader's transform output."""
    return indicators.enrich(read_feed(spark, root), run_ts)


def enrich_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean the landed feed and compute return, moving averages, volume mean and signal."""
    return enriched_feed(spark, root)


def rename_columns(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows under their canonical column names, values untouched."""
    return cleaning.rename_columns(read_feed(spark, root))


def project_ohlcv(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows in the raw bar shape with their symbol and landing sequence."""
    return cleaning.project_ohlcv(read_feed(spark, root))


def prepared_bars(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row typed and renamed: symbol, trading date, prices with NaN as NULL, volume."""
    return cleaning.prepare_bars(read_feed(spark, root))


def drop_missing(spark: SparkSession, root: str) -> DataFrame:
    """Prepared bars that have both a close and a volume (NaN counts as missing)."""
    return cleaning.drop_missing(prepared_bars(spark, root))


def positive_close(spark: SparkSession, root: str) -> DataFrame:
    """Prepared bars with a close above zero; volume is not filtered."""
    return cleaning.positive_close(prepared_bars(spark, root))


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """One valid bar per symbol and date: the earliest-landed valid row."""
    return cleaning.clean_bars(prepared_bars(spark, root))


def sorted_bars(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated bars in symbol then date order (NULL dates last) with their position."""
    order = [F.col("symbol").asc(), F.col("trade_date").asc_nulls_last()]
    return with_position(cleaning.clean_bars(prepared_bars(spark, root)), order)


def _indicator_view(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return enriched_feed(spark, root).select("symbol", "trade_date", *columns)


def pct_change(spark: SparkSession, root: str) -> DataFrame:
    """Percent change of close from the symbol's previous surviving bar."""
    return _indicator_view(spark, root, "close_price", "pct_change")


def ma5(spark: SparkSession, root: str) -> DataFrame:
    """Five-bar moving average of close per symbol."""
    return _indicator_view(spark, root, "close_price", "ma5")


def ma20(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-bar moving average of close per symbol."""
    return _indicator_view(spark, root, "close_price", "ma20")


def vol_ma5(spark: SparkSession, root: str) -> DataFrame:
    """Five-bar mean volume per symbol, rounded to a whole number."""
    return _indicator_view(spark, root, "volume", "vol_ma5")


def trend_signal(spark: SparkSession, root: str) -> DataFrame:
    """Trend state of every bar from the rounded averages."""
    return _indicator_view(spark, root, "ma5", "ma20", "signal")


def loaded_at(spark: SparkSession, root: str) -> DataFrame:
    """How many enriched rows carry each load stamp: exactly one stamp per run."""
    return enriched_feed(spark, root).groupBy("loaded_at").agg(F.count(F.lit(1)).alias("rows"))


def project_stored(spark: SparkSession, root: str) -> DataFrame:
    """Enriched bars in the 12 stored columns, without the load stamp."""
    return indicators.project_stored(enriched_feed(spark, root))


def normalize_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct ticker string of the feed and the watchlists with its stored symbol."""
    tickers = read_feed(spark, root).select("ticker").union(read_watchlist(spark, root).select("ticker"))
    return tickers.distinct().select("ticker", fc.symbol_from_ticker("ticker").alias("symbol"))


def trade_date(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct date text of the feed (NULL included) with the trading date it names."""
    dates = read_feed(spark, root).select("Date").distinct()
    return dates.select("Date", fc.trade_date_from_text("Date").alias("trade_date"))


def round_half_even(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct landed close with its two-decimal and whole-number roundings."""
    closes = read_feed(spark, root).select(F.col("Close").alias("x"))
    closes = closes.where(F.col("x").isNotNull() & ~F.isnan("x")).distinct()
    return closes.select("x", fc.round_half_even("x", 2).alias("r2"), fc.round_half_even("x", 0).alias("r0"))


# ---------------------------------------------------------------------------
# Quality checks and audits
# ---------------------------------------------------------------------------


def _valid_rows(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.positive_close(cleaning.drop_missing(prepared_bars(spark, root)))


def check_close(spark: SparkSession, root: str) -> DataFrame:
    """Price check over the prepared feed rows: closes at or below zero."""
    return quality.check_close(prepared_bars(spark, root))


def check_volume(spark: SparkSession, root: str) -> DataFrame:
    """Volume check over the enriched bars: negative volumes."""
    return quality.check_volume(enriched_feed(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Key check over valid rows before deduplication: surplus rows per key."""
    return quality.check_unique(_valid_rows(spark, root))


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    """The three validation checks on the enriched feed, in gate order."""
    return quality.validation_report(enriched_feed(spark, root))


def stored_validation(spark: SparkSession, root: str) -> DataFrame:
    """The three validation checks on the stored table itself."""
    return quality.validation_report(read_stored(spark, root))


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows before and after cleaning, rows dropped, and whether to warn."""
    return quality.cleaning_audit(read_feed(spark, root), dedup_keep_first(spark, root))


def missing_close_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of raw bars with a missing close, measured before cleaning."""
    return quality.missing_close_rate(read_feed(spark, root))


def symbol_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per-symbol defect profile of the prepared feed."""
    return quality.symbol_quality(prepared_bars(spark, root))


def extract_bars(spark: SparkSession, root: str) -> DataFrame:
    """Raw bars of the active watchlist; fails when no watched ticker has bars."""
    return feed_sources.extract_bars(read_feed(spark, root), read_watchlist(spark, root))


def extract_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row count and exact distinct-symbol count of the extracted bars; fails when there are none."""
    raw = feed_sources.raw_bars(feed_sources.scan_watchlist(read_feed(spark, root), read_watchlist(spark, root)))
    summary = quality.extract_summary(raw)
    counts = summary.first()
    if not counts["rows"]:
        raise feed_sources.ExtractError("no watched ticker has landed bars")
    return spark.createDataFrame([counts], summary.schema)


def date_range(spark: SparkSession, root: str) -> DataFrame:
    """First and last trade date and the row count of the enriched feed."""
    return quality.date_range(enriched_feed(spark, root))


def distinct_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct symbols of the enriched feed with their position."""
    return quality.distinct_symbols(enriched_feed(spark, root))


# ---------------------------------------------------------------------------
# Analytics
# ---------------------------------------------------------------------------


def latest_signal(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's latest bar with its close and trend signal."""
    return analytics.latest_signal(enriched_feed(spark, root))


def signal_changes(spark: SparkSession, root: str) -> DataFrame:
    """Bars where a symbol's trend state changes."""
    return analytics.signal_changes(enriched_feed(spark, root))


def signal_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Per trading day, symbols in each trend state."""
    return analytics.signal_breadth(enriched_feed(spark, root))


def top_movers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per trading day, the ``k`` largest percent gains."""
    return analytics.top_movers(enriched_feed(spark, root), k)


def symbol_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, span and size of its cleaned history, last close and mean volume."""
    return analytics.symbol_summary(enriched_feed(spark, root))


def bar_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Calendar days missing between consecutive bars of each symbol."""
    return analytics.bar_gaps(enriched_feed(spark, root))


def approx_symbols_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct symbols landing per exchange-local day."""
    return analytics.approx_symbols_per_day(feed_sources.landing_view(read_feed(spark, root)))


def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of daily percent change per trading day."""
    return analytics.approx_return_quantiles(enriched_feed(spark, root))


def approx_volume_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th-percentile volume per symbol."""
    return analytics.approx_volume_quantiles(enriched_feed(spark, root))


def stored_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars whose close or volume now differs from the cleaned feed."""
    return analytics.stored_drift(enriched_feed(spark, root), read_stored(spark, root))


def indicator_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars whose indicators differ from those over the whole cleaned feed."""
    return analytics.indicator_restatement(enriched_feed(spark, root), read_stored(spark, root))


def late_inserts(spark: SparkSession, root: str) -> DataFrame:
    """New bars that would land behind their symbol's latest stored bar."""
    return analytics.late_inserts(new_rows(spark, root), read_stored(spark, root))


def warmup_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars missing a 20-bar average although enough earlier bars are stored."""
    return analytics.warmup_gaps(read_stored(spark, root))


# ---------------------------------------------------------------------------
# Landing monitors
# ---------------------------------------------------------------------------


def delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch: rows landed, replays and defects."""
    return monitoring.delivery_audit(read_feed(spark, root))


def corporate_actions(spark: SparkSession, root: str) -> DataFrame:
    """Dividend and split events per symbol and ex-date, with how many fetches reported each."""
    return analytics.corporate_actions(read_feed(spark, root))


def run_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per run: fetch outcomes, tickers requested and rows landed."""
    return monitoring.run_coverage(read_deliveries(spark, root), read_feed(spark, root))


def fetch_failures(spark: SparkSession, root: str) -> DataFrame:
    """Per requested ticker: failed and empty fetches, retries and the latest error."""
    return monitoring.fetch_failures(read_deliveries(spark, root))


def bar_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Bars delivered with conflicting values and the close that was kept."""
    return monitoring.bar_revisions(_valid_rows(spark, root))


def union_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows with the position of their fetch in request order."""
    return monitoring.union_positions(read_feed(spark, root), read_deliveries(spark, root))


def feed_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per watched ticker: rows landed and whether it is covered; fails if none is."""
    coverage = feed_sources.feed_coverage(read_feed(spark, root), read_watchlist(spark, root))
    return feed_sources.require_coverage(coverage)


# ---------------------------------------------------------------------------
# Scans
# ---------------------------------------------------------------------------


def scan_watchlist(spark: SparkSession, root: str, list_name: str | None = None) -> DataFrame:
    """Landed rows of the tickers on one watchlist, or on all lists."""
    return feed_sources.scan_watchlist(read_feed(spark, root), read_watchlist(spark, root), list_name)


def scan_lookback(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Landed rows dated within the trailing three months up to ``as_of``."""
    return feed_sources.scan_lookback(read_feed(spark, root), as_of)


def enrich_lookback(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """A run's view: the trailing three months up to ``as_of``, cleaned and enriched alone."""
    return indicators.enrich(scan_lookback(spark, root, as_of), DEFAULT_RUN_TS)


# ---------------------------------------------------------------------------
# Loading into the store
# ---------------------------------------------------------------------------


def _over_store(spark: SparkSession, root: str, purpose: str) -> StoreTarget:
    """A target that adds its loads to the shipped stored bars without writing to them."""
    return StoreTarget(path=work_folder(spark, purpose), base=(table_path(root, "stock_daily"),))


def stored_keys(spark: SparkSession, root: str) -> DataFrame:
    """Only the key columns of the stored bars; an absent store reads as empty."""
    return read_target_keys(spark, StoreTarget(path=table_path(root, "stock_daily")))


def new_rows(spark: SparkSession, root: str) -> DataFrame:
    """Enriched bars whose symbol and date are not yet stored."""
    return loading.new_rows(enriched_feed(spark, root), read_stored(spark, root))


def load_delta(spark: SparkSession, root: str) -> DataFrame:
    """How many enriched bars would be new out of the batch."""
    return loading.load_delta(enriched_feed(spark, root), read_stored(spark, root))


def insert_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Load the enriched feed on top of the store; report batch rows and rows inserted."""
    target = _over_store(spark, root, "insert-target")
    result = runs.insert_if_absent(spark, enriched_feed(spark, root), target, work_folder(spark, "backup"))
    return spark.createDataFrame([(result.rows_in_batch, result.rows_inserted)], "rows_in_batch bigint, rows_inserted bigint")


def initial_load(spark: SparkSession, root: str) -> DataFrame:
    """First load into an absent store: every enriched bar is inserted."""
    target = StoreTarget(path=work_folder(spark, "initial-target"))
    runs.insert_if_absent(spark, enriched_feed(spark, root), target, None)
    return read_target(spark, target)


def table_append(spark: SparkSession, root: str) -> DataFrame:
    """The store after one unchecked append of the new rows."""
    target = _over_store(spark, root, "append-target")
    append_rows(new_rows(spark, root), target)
    return read_target(spark, target)


def upsert_bars(spark: SparkSession, root: str) -> DataFrame:
    """The store after a true upsert of the enriched feed, written once to a new folder."""
    merged = loading.merge_bars(read_stored(spark, root), enriched_feed(spark, root))
    target = StoreTarget(path=work_folder(spark, "upsert-target"))
    append_rows(merged, target, load_id="merged")
    return read_target(spark, target)


def restated_store(spark: SparkSession, root: str) -> DataFrame:
    """The store with indicators recomputed over each symbol's stored history plus unseen feed bars."""
    return loading.restate(read_stored(spark, root), enriched_feed(spark, root))


def csv_backup(spark: SparkSession, root: str) -> DataFrame:
    """The whole enriched batch backed up as CSV, read back."""
    folder = work_folder(spark, "backup")
    write_backup(enriched_feed(spark, root), folder)
    return read_backup(spark, folder, ENRICHED_SCHEMA, ("volume",))


def backup_new_rows(spark: SparkSession, root: str) -> DataFrame:
    """CSV backup of only the new rows, written only when there are any; read back."""
    folder = runs.backup_new_rows(enriched_feed(spark, root), read_stored(spark, root), work_folder(spark, "backup-new"))
    if folder is None:
        return spark.createDataFrame([], ENRICHED_SCHEMA)
    return read_csv(spark, folder, ENRICHED_SCHEMA, ("volume",))


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Staged enriched bars read from CSV with a header and a fixed schema.

    The stage is written with volumes as decimals (``100.0``), as a CSV
    written by another tool would hold them.
    """
    folder = work_folder(spark, "csv-stage")
    batch = enriched_feed(spark, root)
    write_csv(batch.withColumn("volume", F.col("volume").cast("double")), folder)
    return read_csv(spark, folder, ENRICHED_SCHEMA, ("volume",))


def stage_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The extracted raw bars written to a stage and read back by a separate read."""
    folder = work_folder(spark, "raw-stage")
    write_stage(extract_bars(spark, root), folder)
    return read_stage(spark, folder, RAW_BAR_SCHEMA)


# ---------------------------------------------------------------------------
# Histories across adjustments, renames and corrections
# ---------------------------------------------------------------------------


def adjusted_history(spark: SparkSession, root: str) -> DataFrame:
    """One back-adjusted close series per symbol, joined from fetches on different dividend and split scales."""
    return adjustment.adjusted_history(read_feed(spark, root), read_deliveries(spark, root))


def signal_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, the growth from trading on BUY and SELL against holding, on adjusted prices."""
    return adjustment.signal_backtest(adjusted_history(spark, root), enriched_feed(spark, root))


def window_tuning(spark: SparkSession, root: str, windows: Sequence[int] = (5, 10, 20, 50, 100)) -> DataFrame:
    """Per year and pair of averages, what their signals earned, and which pair the year before would have chosen."""
    return adjustment.window_tuning(adjusted_history(spark, root), dedup_keep_first(spark, root), windows)


def period_bars(spark: SparkSession, root: str) -> DataFrame:
    """Weekly and monthly bars per symbol on one price scale."""
    return adjustment.period_bars(adjustment.adjusted_days(read_feed(spark, root), read_deliveries(spark, root)))


def _quoted_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars of both feeds, stored once for the joins that follow."""
    shared_root(spark)
    return renames.quoted_bars(read_feed(spark, root), read_board_feed(spark, root)).checkpoint()


def symbol_renames(spark: SparkSession, root: str) -> DataFrame:
    """Tickers that stopped landing while a new one had started with the same bars."""
    return renames.symbol_renames(_quoted_bars(spark, root))


def renamed_history(spark: SparkSession, root: str) -> DataFrame:
    """Each company's bars under its current symbol, with indicators that run on through every rename."""
    bars = _quoted_bars(spark, root)
    return renames.renamed_history(bars, renames.symbol_renames(bars))


def bar_versions(spark: SparkSession, root: str) -> DataFrame:
    """What the feed said about each bar, and from when until when."""
    return knowledge.bar_versions(read_feed(spark, root))


def backfill_plan(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Watched symbols that lack bars on trading days, and the shortest fetch period that fills them."""
    return knowledge.backfill_plan(read_watchlist(spark, root), read_stored(spark, root), read_calendar(spark, root), as_of)


def price_outliers(spark: SparkSession, root: str, n: int = 10, factor: float = 5) -> DataFrame:
    """Closes far from those around them, by the median of a window and its median deviation."""
    return knowledge.price_outliers(dedup_keep_first(spark, root), n, factor)


def stored_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars whose missing indicators a restatement could fill, with the values it would write."""
    return loading.gap_fill(read_stored(spark, root), dedup_keep_first(spark, root))


def landed_distinct(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """How many rows, symbols and bars landed in the days up to each landing day, from stored daily summaries."""
    folder = work_folder(spark, "landing-summaries")
    landings.add_summaries(read_feed(spark, root), folder)
    return landings.landed_in_spans(landings.read_summaries(spark, folder), days)


def live_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Every bar's indicators from the moment they hold, kept up by a stream that remembers each symbol's bars."""
    folder = work_folder(spark, "live-indicators")
    return live.run_live_indicators(spark, table_path(root, "bar_feed"), folder, work_folder(spark, "live-checkpoint"))


def correcting_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The store kept correct from the landed feed read as a stream: inserts, corrections and restated indicators."""
    store = VersionedBars(spark, work_folder(spark, "corrected-store"))
    corrections.start_store(store, read_stored(spark, root))
    corrections.run_corrections(
        spark, table_path(root, "bar_feed"), lambda: read_deliveries(spark, root), store, work_folder(spark, "corrections-checkpoint")
    )
    return corrections.stored_bars(store)


# ---------------------------------------------------------------------------
# Runs
# ---------------------------------------------------------------------------


def latest_landed_run(spark: SparkSession, root: str) -> int:
    """The most recent run (by first request) whose fetches landed bars."""
    runs = read_deliveries(spark, root).groupBy("run_id").agg(
        F.min("requested_at").alias("first_request"), F.bool_or(F.col("status") == "ok").alias("landed")
    )
    latest = runs.where("landed").orderBy(F.desc("first_request"), F.desc("run_id"))
    return int(latest.first()["run_id"])


def run_with_report(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """One run end to end on top of the store; returns its report row."""
    run_id = latest_landed_run(spark, root) if run_id is None else run_id
    target = _over_store(spark, root, "run-target")
    report = runs.run_with_report(
        spark,
        read_feed(spark, root),
        read_deliveries(spark, root),
        run_id,
        DEFAULT_RUN_TS,
        target,
        work_folder(spark, "run-backup"),
        raise_on_failure=False,
    )
    return report.to_frame(spark)


def staged_run(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """One run as three jobs (extract, transform, load) linked by stage tables."""
    run_id = latest_landed_run(spark, root) if run_id is None else run_id
    target = _over_store(spark, root, "staged-target")
    raw_stage, enriched_stage = work_folder(spark, "raw-stage"), work_folder(spark, "enriched-stage")
    extracted = runs.staged_extract(read_feed(spark, root), read_deliveries(spark, root), run_id, raw_stage)
    try:
        runs.staged_transform(spark, raw_stage, enriched_stage, DEFAULT_RUN_TS)
        inserted = runs.staged_load(spark, enriched_stage, target, work_folder(spark, "staged-backup"))
        status = "success"
    except ValidationError:
        inserted, status = 0, "failed"
    return spark.createDataFrame(
        [(run_id, status, extracted, inserted)], "run_id bigint, status string, rows_extracted bigint, rows_inserted bigint"
    )


def watchlist_run(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The daily loader's run as of a date: watched tickers, trailing three months, on top of the store."""
    target = _over_store(spark, root, "watchlist-target")
    status, extracted, inserted = runs.watchlist_run(
        spark,
        read_feed(spark, root),
        read_watchlist(spark, root),
        as_of,
        DEFAULT_RUN_TS,
        target,
        work_folder(spark, "watchlist-backup"),
    )
    return spark.createDataFrame(
        [(as_of, status, extracted, inserted)], "as_of date, status string, rows_extracted bigint, rows_inserted bigint"
    )


def run_sequence_inserts(spark: SparkSession, root: str) -> DataFrame:
    """Every run replayed in order against the store: what each run inserted."""
    result = runs.replay_runs(read_feed(spark, root), read_deliveries(spark, root), read_stored(spark, root), DEFAULT_RUN_TS)
    return result.reports


def run_sequence_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The store after replaying every run in order."""
    stored = read_stored(spark, root)
    result = runs.replay_runs(read_feed(spark, root), read_deliveries(spark, root), stored, DEFAULT_RUN_TS)
    return loading.stored_after(stored, result.inserted)


def run_rollback(spark: SparkSession, root: str, run_ids: Sequence[int] | None = None) -> DataFrame:
    """Runs taken back out of the replayed store, by default those made before the market closed, and what replaced their bars."""
    feed, deliveries, stored = read_feed(spark, root), read_deliveries(spark, root), read_stored(spark, root)
    store = rollback.run_store(spark, work_folder(spark, "run-store"))
    rollback.start_store(store, stored, runs.replay_runs(feed, deliveries, stored, DEFAULT_RUN_TS).inserted)
    if run_ids is None:
        undone = rollback.session_runs(deliveries)
    else:
        undone = spark.createDataFrame([(run_id,) for run_id in run_ids], "run_id bigint")
    return rollback.undo_runs(store, feed, deliveries, undone, DEFAULT_RUN_TS)


# ---------------------------------------------------------------------------
# Streams
# ---------------------------------------------------------------------------


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The store kept current from the landed feed read as a stream, one landing day per batch."""
    target = _over_store(spark, root, "refresh-target")
    refresh.run_refresh(
        spark, table_path(root, "bar_feed"), target, work_folder(spark, "refresh-checkpoint"), DEFAULT_RUN_TS
    )
    return read_target(spark, target)


def stream_landing_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows passed on exactly once per landing sequence by a stream."""
    return monitors.run_landing_dedup(
        spark, table_path(root, "bar_feed"), work_folder(spark, "dedup-out"), work_folder(spark, "dedup-checkpoint")
    )


def stream_delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """The per-fetch audit maintained by a stream, once the landed feed is drained."""
    return monitors.run_delivery_audit(
        spark, table_path(root, "bar_feed"), work_folder(spark, "audit-out"), work_folder(spark, "audit-checkpoint")
    )


def stream_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per-ticker landing coverage maintained by a stream."""
    return monitors.run_coverage_monitor(
        spark, table_path(root, "bar_feed"), work_folder(spark, "coverage-out"), work_folder(spark, "coverage-checkpoint")
    )


def late_landings(spark: SparkSession, root: str, max_lag: int = 3) -> DataFrame:
    """Rows that landed more than ``max_lag`` days after their trading date, flagged by a stream."""
    return monitors.run_late_landings(
        spark,
        table_path(root, "bar_feed"),
        work_folder(spark, "late-out"),
        work_folder(spark, "late-checkpoint"),
        max_lag,
    )
