"""Stream monitors resume from their checkpoints: landing more data later never double counts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from marketbars.operators.monitoring import delivery_audit
from marketbars.sources.tables import read_feed
from marketbars.streaming import monitors
from tests.duck import spark_rows

CUT = dt.datetime(2022, 1, 1, 12, tzinfo=dt.timezone.utc)


def _land(feed, landing, part):
    cond = F.col("landed_at") <= F.lit(CUT) if part == 0 else F.col("landed_at") > F.lit(CUT)
    feed.where(cond).repartition(2).write.parquet(f"{landing}/range={part}")


def test_delivery_audit_resumes_without_double_counting(spark, data_dir, scratch):
    feed = read_feed(spark, os.path.join(data_dir, "odd"))
    landing, out, ck = f"{scratch}/landing", f"{scratch}/audit", f"{scratch}/ck"
    _land(feed, landing, 0)
    monitors.run_delivery_audit(spark, landing, out, ck)
    _land(feed, landing, 1)
    resumed = monitors.run_delivery_audit(spark, landing, out, ck)
    assert spark_rows(resumed) == spark_rows(delivery_audit(feed))


def test_landing_dedup_keeps_seen_sequences_across_restarts(spark, data_dir, scratch):
    feed = read_feed(spark, os.path.join(data_dir, "odd"))
    landing, out, ck = f"{scratch}/landing", f"{scratch}/dedup", f"{scratch}/ck"
    _land(feed, landing, 0)
    monitors.run_landing_dedup(spark, landing, out, ck)
    # Replay some already-landed rows in a later file: they must not pass again.
    feed.where(F.col("landed_at") <= F.lit(CUT)).limit(50).write.parquet(f"{landing}/range=9")
    _land(feed, landing, 1)
    passed = monitors.run_landing_dedup(spark, landing, out, ck)
    assert passed.count() == passed.select("ingest_seq").distinct().count()
    assert spark_rows(passed) == spark_rows(feed.dropDuplicates(["ingest_seq"]))


def test_coverage_monitor_resumes(spark, data_dir, scratch):
    feed = read_feed(spark, os.path.join(data_dir, "odd"))
    landing, out, ck = f"{scratch}/landing", f"{scratch}/cov", f"{scratch}/ck"
    _land(feed, landing, 0)
    monitors.run_coverage_monitor(spark, landing, out, ck)
    _land(feed, landing, 1)
    got = monitors.run_coverage_monitor(spark, landing, out, ck)
    expected = spark_rows(monitors.coverage_stream(feed))
    assert spark_rows(got) == expected


def test_batch_and_stream_late_landings_agree(spark, data_dir, scratch):
    from marketbars.operators.monitoring import late_landings

    root = os.path.join(data_dir, "odd")
    feed = read_feed(spark, root)
    streamed = monitors.run_late_landings(spark, os.path.join(root, "bar_feed.parquet"), f"{scratch}/late", f"{scratch}/ck")
    assert spark_rows(streamed) == spark_rows(late_landings(feed))


def test_union_of_a_few_feeds_keeps_rows_and_positions(spark, data_dir):
    from marketbars.operators.monitoring import union_feeds

    feed = read_feed(spark, os.path.join(data_dir, "sf0.001"))
    first = feed.where(F.col("ticker") < "M")
    second = feed.where(F.col("ticker") >= "M").select(*reversed(feed.columns))
    combined = union_feeds([first, second])
    assert combined.count() == feed.count()
    assert {r[0] for r in combined.select("feed_pos").distinct().collect()} == {1, 2}
    assert spark_rows(combined.drop("feed_pos")) == spark_rows(feed)
