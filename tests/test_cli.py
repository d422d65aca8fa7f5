"""The command-line runner lists the jobs and writes a job's result where asked."""

from __future__ import annotations

import os

from marketbars.__main__ import available_jobs, main


def test_lists_dataframe_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "enrich_bars" in listed and "latest_landed_run" not in listed
    assert "enrich_bars" in available_jobs()


def test_runs_a_job_into_a_folder(spark, small, scratch):
    out = os.path.join(scratch, "latest")
    assert main(["latest_signal", small, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["symbol", "trade_date", "close_price", "ma5", "ma20", "signal"]
    assert written.count() > 0
