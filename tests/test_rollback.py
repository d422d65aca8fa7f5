"""Runs taken back out of the store against plain Python that never made them."""

from __future__ import annotations

from collections import defaultdict

import pytest

from marketbars import jobs
from marketbars.functions.params import DEFAULT_RUN_TS
from marketbars.plans import rollback, runs
from marketbars.schemas import STORED_COLUMNS
from marketbars.sources.tables import read_deliveries, read_feed, read_stored
from tests import plain
from tests.duck import rows, spark_rows


def key(row):
    return row["symbol"], row["trade_date"]


def starts(root):
    found = {}
    for row in plain.table(root, "deliveries"):
        found[row["run_id"]] = min(found.get(row["run_id"], row["requested_at"]), row["requested_at"])
    return found


def replayed(root, without=()):
    """The store after every run in order, each bar with its run."""
    run_of = {row["delivery_id"]: row["run_id"] for row in plain.table(root, "deliveries")}
    landed, started = defaultdict(list), starts(root)
    for row in plain.table(root, "bar_feed"):
        landed[run_of[row["delivery_id"]]].append(row)
    store = {key(row): {**row, "run_id": None} for row in plain.table(root, "stock_daily")}
    for run in sorted(set(landed) - set(without), key=lambda run: (started[run], run)):
        batch = plain.enriched(landed[run])
        if all(row["volume"] >= 0 for row in batch):
            for row in batch:
                store.setdefault(key(row), {**row, "run_id": run})
    return store


def expected_changes(before, after, undone):
    return rows(
        (*bar, old["run_id"], new.get("run_id"), old["close_price"], new.get("close_price"), old["volume"], new.get("volume"))
        for bar, old in before.items()
        if old["run_id"] in undone
        for new in [after.get(bar, {})]
    )


def stored(store):
    return rows(tuple(row[name] for name in (*STORED_COLUMNS, "run_id")) for row in store.values())


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_session_runs_by_default(spark, data_dir, table):
    root = f"{data_dir}/{table}"
    undone = {run for run, start in starts(root).items() if (start.hour + 7) % 24 < 15}
    expected = expected_changes(replayed(root), replayed(root, undone), undone)
    assert expected
    assert spark_rows(jobs.run_rollback(spark, root)) == expected


def test_store_after_a_stop_while_writing_and_undoing_twice(spark, small, scratch):
    feed, deliveries, earlier = read_feed(spark, small), read_deliveries(spark, small), read_stored(spark, small)
    before = replayed(small)
    inserting = sorted({row["run_id"] for row in before.values()} - {None})
    undone = inserting[len(inserting) // 2 :: 3]
    store = rollback.run_store(spark, f"{scratch}/store", buckets=5)
    rollback.start_store(store, earlier, runs.replay_runs(feed, deliveries, earlier, DEFAULT_RUN_TS).inserted)
    assert spark_rows(store.bars()) == stored(before)
    run_ids = spark.createDataFrame([(run,) for run in undone], "run_id bigint")

    def stop():
        raise RuntimeError("stopped before the new bars are published")

    with pytest.raises(RuntimeError, match="stopped before"):
        rollback.undo_runs(store, feed, deliveries, run_ids, DEFAULT_RUN_TS, stop)
    assert spark_rows(store.bars()) == stored(before)
    after = replayed(small, undone)
    changes = rollback.undo_runs(store, feed, deliveries, run_ids, DEFAULT_RUN_TS)
    assert spark_rows(changes) == expected_changes(before, after, undone)
    assert spark_rows(store.bars()) == stored(after)
    assert rollback.undo_runs(store, feed, deliveries, run_ids, DEFAULT_RUN_TS).isEmpty()
    assert spark_rows(store.bars()) == stored(after)


def test_a_bucket_left_without_bars(spark, small, scratch):
    feed, deliveries = read_feed(spark, small), read_deliveries(spark, small)
    store = rollback.run_store(spark, f"{scratch}/store", buckets=64)
    inserted = runs.replay_runs(feed, deliveries, read_stored(spark, small).limit(0), DEFAULT_RUN_TS).inserted
    rollback.start_store(store, read_stored(spark, small).limit(0), inserted)
    every_run = deliveries.select("run_id").distinct()
    changes = rollback.undo_runs(store, feed, deliveries, every_run, DEFAULT_RUN_TS)
    assert changes.count() > 0 and changes.where("replaced_by IS NOT NULL").isEmpty()
    assert store.bars().isEmpty()
