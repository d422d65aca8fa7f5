"""Set-based replays equal a brute-force, one-batch-at-a-time sequence of loads."""

from __future__ import annotations

import os

import pytest

from marketbars import jobs
from marketbars.functions.params import DEFAULT_RUN_TS
from tests.duck import rows, spark_rows
from tests.sequential import landing_day_batches, run_batches, sequential_loads


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_run_replay_matches_sequential_runs(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    expected_reports, expected_store = sequential_loads(root, run_batches(root), DEFAULT_RUN_TS)
    reports = jobs.run_sequence_inserts(spark, root).orderBy("seq").collect()
    assert [(r["run_id"], r["status"], r["rows_extracted"], r["rows_inserted"]) for r in reports] == expected_reports
    assert [r["seq"] for r in reports] == list(range(1, len(reports) + 1))
    assert spark_rows(jobs.run_sequence_refresh(spark, root)) == rows(expected_store)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_refresh_matches_sequential_landing_days(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    _, expected_store = sequential_loads(root, landing_day_batches(root), DEFAULT_RUN_TS)
    assert spark_rows(jobs.incremental_refresh(spark, root)) == rows(expected_store)
