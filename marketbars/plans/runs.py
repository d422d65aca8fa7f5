"""Whole loader runs: extract a run's landed bars, enrich, validate, back up and insert.

``run_with_report`` is one scheduled run; ``staged_run`` is the same work as
three separately rerunnable jobs joined by stage tables; ``replay_runs``
applies every run in order against the store as one set computation.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketbars.operators import loading
from marketbars.functions.params import DEFAULT_AS_OF, DEFAULT_RUN_TS
from marketbars.operators.indicators import ENRICHED_BARS_SQL, enrich
from marketbars.operators.ordering import with_position
from marketbars.operators.quality import ValidationError, validate
from marketbars.schemas import ENRICHED_SCHEMA, RAW_BAR_SCHEMA, RUN_REPORT_SCHEMA
from marketbars.session import work_folder
from marketbars.sinks.files import (
    StoreTarget,
    append_rows,
    read_stage,
    read_target_keys,
    write_backup,
    write_stage,
)
from marketbars.sources.feed import raw_bars

log = logging.getLogger(__name__)


@dataclass
class RunReport:
    run_id: int | None
    status: str = "success"
    rows_extracted: int = 0
    rows_inserted: int = 0
    duration_sec: float = 0.0
    errors: list[str] = field(default_factory=list)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        row = (self.run_id, self.status, self.rows_extracted, self.rows_inserted, self.duration_sec, list(self.errors))
        return spark.createDataFrame([row], RUN_REPORT_SCHEMA)


class RunFailed(Exception):
    """A run failed; ``report`` carries its run report."""

    def __init__(self, report: RunReport):
        super().__init__("; ".join(report.errors) or "run failed")
        self.report = report


@dataclass(frozen=True)
class LoadResult:
    rows_in_batch: int
    rows_inserted: int
    backup_path: str | None


def insert_if_absent(
    spark: SparkSession,
    batch: DataFrame,
    target: StoreTarget,
    backup_folder: str | None,
) -> LoadResult:
    """Back up the whole batch, then append only the rows whose key is not stored.

    The backup is written even when nothing is new, and the append is skipped
    when nothing is.  The batch is compared with the store once: the new rows
    are kept, counted and appended.  A lost executor only recomputes its
    partitions.
    """
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    new = None
    try:
        backup, bounds = None, None
        if backup_folder:
            # The backup write also observes the batch's date range, saving a pass.
            observed = Observation("batch_dates")
            backup = write_backup(
                batch.observe(observed, F.min("trade_date").alias("lo"), F.max("trade_date").alias("hi")), backup_folder
            )
            bounds = observed.get
        keys = loading.keys_in_range(read_target_keys(spark, target), batch, bounds)
        new = loading.new_rows(batch, keys).persist(StorageLevel.MEMORY_AND_DISK)
        n_batch, n_new = batch.count(), new.count()
        log.info("%s/%s rows are new", n_new, n_batch)
        if n_new > 0:
            append_rows(new, target)
        return LoadResult(n_batch, n_new, backup)
    finally:
        if new is not None:
            new.unpersist()
        batch.unpersist()


def backup_new_rows(batch: DataFrame, stored_keys: DataFrame, folder: str) -> str | None:
    """The older loader's backup: a CSV of only the new rows, written only when there are any.

    Returns the backup's path, or None when nothing is new (and nothing is written).
    """
    rows = loading.new_rows(batch, stored_keys).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return write_backup(rows, folder) if rows.count() else None
    finally:
        rows.unpersist()


def run_batch(feed: DataFrame, deliveries: DataFrame, run_id: int) -> DataFrame:
    """Every landed row of one run's fetches, replays included.

    A run's fetch ids lie close together, so their range lets the scan skip most row groups.
    """
    fetches = deliveries.where(F.col("run_id") == F.lit(run_id)).select("delivery_id")
    lowest, highest = fetches.agg(F.min("delivery_id"), F.max("delivery_id")).first()
    near = feed.where(F.col("delivery_id").between(lowest, highest))
    return near.join(fetches, "delivery_id", "left_semi").select(*feed.columns)


def run_with_report(
    spark: SparkSession,
    feed: DataFrame,
    deliveries: DataFrame,
    run_id: int,
    run_ts: dt.datetime,
    target: StoreTarget,
    backup_folder: str,
    raise_on_failure: bool = True,
) -> RunReport:
    """One scheduled run end to end, returning its report.

    Extract the run's landed bars, clean and enrich them alone, validate
    (close, volume, key rules in that order), back up the whole batch and
    insert unseen keys.  A failed run writes nothing, neither backup nor
    target, and raises ``RunFailed`` carrying the report unless
    ``raise_on_failure`` is false.  Any error, such as a malformed date, fails
    the run and is named in its report.
    """
    start = time.time()
    report = RunReport(run_id)
    raw = raw_bars(run_batch(feed, deliveries, run_id)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report.rows_extracted = raw.count()
        if report.rows_extracted == 0:
            raise _EmptyRun(f"run {run_id} landed no bars")
        enriched = enrich(raw, run_ts).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            validate(enriched)
            result = insert_if_absent(spark, enriched, target, backup_folder)
            report.rows_inserted = result.rows_inserted
        finally:
            enriched.unpersist()
    except Exception as exc:  # whatever stops a run belongs in its report
        report.status = "failed"
        report.errors.append(str(exc))
    finally:
        raw.unpersist()
        report.duration_sec = round(time.time() - start, 2)
        log.info("run report: %s", report)
    if report.status == "failed" and raise_on_failure:
        raise RunFailed(report)
    return report


class _EmptyRun(Exception):
    """A run whose fetches landed no bars."""


def watchlist_run(
    spark: SparkSession,
    feed: DataFrame,
    watchlist: DataFrame,
    as_of: dt.date,
    run_ts: dt.datetime,
    target: StoreTarget,
    backup_folder: str,
) -> tuple[str, int, int]:
    """One run the way the daily loader runs it: the active watchlist's trailing three months.

    The landed bars of the watched tickers dated within the lookback up to
    ``as_of`` are cleaned, enriched, validated, backed up and inserted where
    unseen.  Returns ``(status, rows_extracted, rows_inserted)``; a failed
    run writes nothing.
    """
    from marketbars.sources.feed import scan_lookback, scan_watchlist

    raw = raw_bars(scan_lookback(scan_watchlist(feed, watchlist), as_of)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        extracted = raw.count()
        if extracted == 0:
            return "failed", 0, 0
        enriched = enrich(raw, run_ts).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            validate(enriched)
            return "success", extracted, insert_if_absent(spark, enriched, target, backup_folder).rows_inserted
        except ValidationError as exc:
            log.warning("run as of %s failed: %s", as_of, exc)
            return "failed", extracted, 0
        finally:
            enriched.unpersist()
    finally:
        raw.unpersist()


def staged_extract(feed: DataFrame, deliveries: DataFrame, run_id: int, raw_stage: str, fmt: str = "parquet") -> int:
    """Extract job: write the run's raw bars to the raw stage; returns the extracted row count."""
    raw = raw_bars(run_batch(feed, deliveries, run_id))
    write_stage(raw, raw_stage, fmt)
    return read_stage(raw.sparkSession, raw_stage, RAW_BAR_SCHEMA, fmt, ("Volume",)).count()


def staged_transform(spark: SparkSession, raw_stage: str, enriched_stage: str, run_ts: dt.datetime, fmt: str = "parquet") -> None:
    """Transform job: read only the raw stage, enrich, validate, and write the enriched stage.

    An empty stage or a broken rule raises ``ValidationError``, so that no load
    follows; use a new enriched stage for each run.
    """
    raw = read_stage(spark, raw_stage, RAW_BAR_SCHEMA, fmt, ("Volume",))
    if raw.isEmpty():
        raise ValidationError("the raw stage holds no bars")
    enriched = enrich(raw, run_ts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        validate(enriched)
        write_stage(enriched, enriched_stage, fmt)
    finally:
        enriched.unpersist()


def staged_load(spark: SparkSession, enriched_stage: str, target: StoreTarget, backup_folder: str | None, fmt: str = "parquet") -> int:
    """Load job: read only the enriched stage, which must exist, and insert the rows whose key is not stored."""
    enriched = read_stage(spark, enriched_stage, ENRICHED_SCHEMA, fmt, ("volume",))
    return insert_if_absent(spark, enriched, target, backup_folder).rows_inserted


@dataclass(frozen=True)
class ReplayResult:
    reports: DataFrame
    inserted: DataFrame


def replay_runs(
    feed: DataFrame,
    deliveries: DataFrame,
    stored_keys: DataFrame,
    run_ts: dt.datetime,
) -> ReplayResult:
    """Every run applied in order against the store, as one set computation.

    Runs are ordered by their earliest request, ties by run id.  Each run's
    batch is enriched alone and validated; a run fails when it landed
    nothing or breaks a rule, and then writes nothing.  A key not stored
    beforehand is inserted by the first passing run carrying it.  Returns
    one report row per run (``seq, run_id, status, rows_extracted,
    rows_inserted``) and the inserted rows tagged with their run.
    """
    spark = feed.sparkSession

    def written(table: DataFrame, purpose: str) -> DataFrame:
        """``table`` computed once; what reads it knows its real size."""
        path = work_folder(spark, purpose)
        table.write.parquet(path)
        return spark.read.schema(table.schema).parquet(path)

    runs = deliveries.groupBy("run_id").agg(F.min("requested_at").alias("_first_request"))
    runs = with_position(runs, [F.col("_first_request").asc(), F.col("run_id").asc()], "seq")
    fetches = deliveries.select("delivery_id", "run_id")
    landed = feed.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("_landed"))
    extracted = landed.join(fetches, "delivery_id").groupBy("run_id").agg(F.sum("_landed").alias("rows_extracted"))
    tagged = raw_bars_with(feed.join(fetches, "delivery_id"), "run_id")
    checked = loading.with_broken_rules(loading.enrich_batches(tagged, run_ts, ["run_id"]), "run_id")
    # Only unseen bars can be inserted, and only broken rules can fail a run: nothing else is kept.
    # A stored bar kept for a broken rule is never inserted, since its run fails.
    broken = F.col("bad_close") | F.col("bad_volume") | F.col("repeated")
    unseen = written(loading.unseen_bars(checked, stored_keys, broken), "replay-unseen")
    checks = loading.batch_failures(unseen, "run_id")
    verdicts = (
        runs.join(extracted, "run_id", "left")
        .join(checks, "run_id", "left")
        .select(
            "run_id",
            "seq",
            F.coalesce(F.col("rows_extracted"), F.lit(0)).cast("bigint").alias("rows_extracted"),
            (F.coalesce(F.col("passed"), F.lit(True)) & F.col("rows_extracted").isNotNull()).alias("passed"),
        )
    )
    verdicts = written(verdicts, "replay-verdicts")
    first = loading.first_passing_rows(unseen, verdicts, "run_id", "seq")
    counts = loading.inserted_per_batch(first, "run_id")
    reports = verdicts.join(counts, "run_id", "left").select(
        "seq",
        "run_id",
        F.when(F.col("passed"), F.lit("success")).otherwise(F.lit("failed")).alias("status"),
        "rows_extracted",
        F.coalesce(F.col("rows_inserted"), F.lit(0)).cast("bigint").alias("rows_inserted"),
    )
    return ReplayResult(reports, first)


def raw_bars_with(feed: DataFrame, *extra: str) -> DataFrame:
    """Raw bars of landed rows, carrying the batch columns ``extra`` in front."""
    return raw_bars(feed, keep=extra)


_RUN_ROWS_SQL = "SELECT f.*, d.run_id FROM bar_feed f JOIN deliveries d USING (delivery_id)"
_RUN_ORDER_SQL = """
SELECT r.run_id, row_number() OVER (ORDER BY r.first_request, r.run_id) AS seq, coalesce(x.n, 0) AS rows_extracted
FROM (SELECT run_id, min(requested_at) AS first_request FROM deliveries GROUP BY run_id) r
LEFT JOIN (SELECT d.run_id, count(*) AS n FROM bar_feed f JOIN deliveries d USING (delivery_id) GROUP BY d.run_id) x
  USING (run_id)
"""
_ALL_RUNS_SQL = loading.first_passing_sql(_RUN_ROWS_SQL, _RUN_ORDER_SQL, "run_id", DEFAULT_RUN_TS)

# Reference SQL (DuckDB dialect): what each run inserts when every run is applied in order.
RUN_SEQUENCE_INSERTS_SQL = (
    _ALL_RUNS_SQL
    + """
SELECT CAST(v.seq AS BIGINT) AS seq, v.run_id, CASE WHEN v.passed THEN 'success' ELSE 'failed' END AS status,
       CAST(v.rows_extracted AS BIGINT) AS rows_extracted,
       CAST(coalesce(i.n, 0) AS BIGINT) AS rows_inserted
FROM verdicts v LEFT JOIN (SELECT run_id, count(*) AS n FROM firsts GROUP BY run_id) i USING (run_id)
"""
)

# Reference SQL: the store after every run is applied in order.
RUN_SEQUENCE_REFRESH_SQL = (
    _ALL_RUNS_SQL + f"{loading.STORED_SELECT_SQL} FROM stock_daily UNION ALL {loading.STORED_SELECT_SQL} FROM firsts"
)

_LATEST_LANDED_RUN_SQL = """
SELECT run_id FROM deliveries GROUP BY run_id
HAVING bool_or(delivery_id IN (SELECT delivery_id FROM bar_feed))
ORDER BY min(requested_at) DESC, run_id DESC LIMIT 1
"""
_LATEST_RUN_ROWS_SQL = f"{_RUN_ROWS_SQL} WHERE d.run_id = ({_LATEST_LANDED_RUN_SQL})"

# Reference SQL: the three-stage run of the latest run that landed bars.
STAGED_RUN_SQL = (
    loading.first_passing_sql(
        _LATEST_RUN_ROWS_SQL,
        f"SELECT run_id, 1 AS seq, count(*) AS rows_extracted FROM ({_LATEST_RUN_ROWS_SQL}) t GROUP BY run_id",
        "run_id",
        DEFAULT_RUN_TS,
    )
    + """
SELECT v.run_id, CASE WHEN v.passed THEN 'success' ELSE 'failed' END AS status,
       CAST(v.rows_extracted AS BIGINT) AS rows_extracted, CAST((SELECT count(*) FROM firsts) AS BIGINT) AS rows_inserted
FROM verdicts v
"""
)

_WATCHED_LOOKBACK_SQL = f"""
SELECT f.*, 1 AS run FROM bar_feed f
WHERE ticker IN (SELECT ticker FROM watchlist WHERE active) AND Date IS NOT NULL
  AND CAST(substr(Date, 1, 10) AS DATE) BETWEEN CAST(DATE '{DEFAULT_AS_OF.isoformat()}' - INTERVAL 3 MONTH AS DATE)
                                            AND DATE '{DEFAULT_AS_OF.isoformat()}'
"""

# Reference SQL: the daily loader's run as of the bundled jobs' as-of date.
WATCHLIST_RUN_SQL = (
    loading.first_passing_sql(
        _WATCHED_LOOKBACK_SQL,
        f"SELECT 1 AS run, 1 AS seq, count(*) AS rows_extracted FROM ({_WATCHED_LOOKBACK_SQL}) w",
        "run",
        DEFAULT_RUN_TS,
    )
    + f"""
SELECT DATE '{DEFAULT_AS_OF.isoformat()}' AS as_of, CASE WHEN v.passed THEN 'success' ELSE 'failed' END AS status,
       CAST(v.rows_extracted AS BIGINT) AS rows_extracted,
       CAST(CASE WHEN v.passed THEN (SELECT count(*) FROM firsts) ELSE 0 END AS BIGINT) AS rows_inserted
FROM verdicts v
"""
)

# Reference SQL: batch rows and rows inserted when the whole enriched feed is loaded into the store.
INSERT_IF_ABSENT_SQL = f"""
SELECT CAST((SELECT count(*) FROM ({ENRICHED_BARS_SQL}) x) AS BIGINT) AS rows_in_batch,
       CAST((SELECT count(*) FROM ({loading.NEW_ROWS_SQL}) n) AS BIGINT) AS rows_inserted
"""

# Reference SQL: what the backup of only the new rows reads back as.
BACKUP_NEW_ROWS_SQL = loading.NEW_ROWS_SQL
