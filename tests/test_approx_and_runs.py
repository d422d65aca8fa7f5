"""Approximate monitors stay within their stated error; a staged run stores what a single run stores."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from marketbars import jobs
from marketbars.functions.params import DEFAULT_RUN_TS
from marketbars.plans import runs
from marketbars.sinks.files import StoreTarget, append_rows, read_target
from marketbars.sources.tables import read_deliveries, read_feed, read_stored
from tests.duck import spark_rows


def _within_rank(values, value, q, n):
    """Whether ``value`` is a sample value whose ascending rank is within max(1, n/100) of ceil(q*n)."""
    values = sorted(values)
    target = math.ceil(q * n)
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(r - target) <= slack for r in ranks)


def test_approx_symbols_per_day_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r["landing_day"]: (r["rows"], r["approx_symbols"]) for r in jobs.approx_symbols_per_day(spark, root).collect()}
    feed = read_feed(spark, root).select(
        F.replace("ticker", F.lit(".VN"), F.lit("")).alias("symbol"),
        F.to_date(F.from_utc_timestamp("landed_at", "+07:00")).alias("day"),
    )
    exact = {r["day"]: (r["rows"], r["n"]) for r in feed.groupBy("day").agg(F.count("*").alias("rows"), F.countDistinct("symbol").alias("n")).collect()}
    assert set(got) == set(exact)
    for day, (rows, n) in exact.items():
        assert got[day][0] == rows
        assert abs(got[day][1] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_tolerance(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    enriched = jobs.enrich_bars(spark, root)
    by_symbol = {}
    for r in enriched.select("symbol", "volume").collect():
        by_symbol.setdefault(r["symbol"], []).append(r["volume"])
    for r in jobs.approx_volume_quantiles(spark, root).collect():
        values = by_symbol[r["symbol"]]
        assert r["n"] == len(values)
        assert _within_rank(values, r["p50"], 0.5, len(values))
        assert _within_rank(values, r["p90"], 0.9, len(values))
    by_day = {}
    for r in enriched.where(F.col("pct_change").isNotNull() & F.col("trade_date").isNotNull()).select("trade_date", "pct_change").collect():
        by_day.setdefault(r["trade_date"], []).append(r["pct_change"])
    for r in jobs.approx_return_quantiles(spark, root).collect():
        values = by_day[r["trade_date"]]
        assert r["n"] == len(values) and r["p05"] <= r["p50"] <= r["p95"]
        for q, name in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            assert _within_rank(values, r[name], q, len(values))


def test_staged_run_stores_what_a_single_run_stores(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    run_id = jobs.latest_landed_run(spark, root)
    feed, deliveries = read_feed(spark, root), read_deliveries(spark, root)

    single = StoreTarget(path=f"{scratch}/single")
    append_rows(read_stored(spark, root), single, "initial")
    report = runs.run_with_report(spark, feed, deliveries, run_id, DEFAULT_RUN_TS, single, f"{scratch}/b1", raise_on_failure=False)

    staged = StoreTarget(path=f"{scratch}/staged")
    append_rows(read_stored(spark, root), staged, "initial")
    extracted = runs.staged_extract(feed, deliveries, run_id, f"{scratch}/raw")
    runs.staged_transform(spark, f"{scratch}/raw", f"{scratch}/enriched", DEFAULT_RUN_TS)
    inserted = runs.staged_load(spark, f"{scratch}/enriched", staged, f"{scratch}/b2")

    assert (extracted, inserted) == (report.rows_extracted, report.rows_inserted)
    assert spark_rows(read_target(spark, staged)) == spark_rows(read_target(spark, single))
    assert runs.staged_load(spark, f"{scratch}/enriched", staged, f"{scratch}/b2") == 0
