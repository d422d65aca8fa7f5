"""Distributed positions equal a global row number; the flagship plan stays on the JVM and pre-aggregates."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketbars import jobs
from marketbars.operators.ordering import with_position


def test_position_equals_global_row_number(spark):
    df = spark.range(0, 50000, 1, 7).select(
        ((F.col("id") * 7919) % 50021).alias("k"), F.col("id"), F.sha2(F.col("id").cast("string"), 256).alias("pad")
    )
    got = with_position(df, [F.col("k").asc()]).collect()
    expected = df.withColumn("pos", F.row_number().over(Window.orderBy("k"))).collect()
    assert len(got) == len(expected)
    assert [(r["pos"], r["k"], r["pad"]) for r in got] == [(r["pos"], r["k"], r["pad"]) for r in expected]


def test_position_of_sorted_bars_counts_every_row(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    positions = [r["pos"] for r in jobs.sorted_bars(spark, root).collect()]
    assert positions == list(range(1, jobs.dedup_keep_first(spark, root).count() + 1))


def test_flagship_plan(spark, data_dir):
    plan = jobs.enrich_bars(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PythonEval" not in plan and "ArrowEval" not in plan
    assert "partial_min_by" in plan
    assert plan.count("Exchange") >= 1


def table_path(root):
    return os.path.join(root, "bar_feed.parquet")


def test_dedup_shuffles_on_symbol_and_date_after_partial_aggregation(spark, data_dir):
    import re

    plan = jobs.enrich_bars(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    # A hot ticker must not be hashed alone: the raw rows are shuffled on (symbol, trade_date),
    # after a partial aggregate has combined repeated landings on the map side.
    assert any(re.match(r"symbol#\d+, trade_date#\d+, \d+", e) for e in exchanges)
    assert plan.index("partial_min_by") > plan.rindex("Exchange hashpartitioning(symbol#")


def test_replay_does_not_shuffle_enriched_rows_by_run(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = jobs.run_sequence_refresh(spark, os.path.join(data_dir, "sf0.001"))
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SortMergeJoin [run_id" not in plan
