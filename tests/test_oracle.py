"""Every job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import os

import pytest

from marketbars import jobs
from marketbars.oracle import oracle_queries
from tests.duck import duck_columns, duck_rows, spark_rows

QUERIES = {name: sql for name, sql in oracle_queries().items() if hasattr(jobs, name)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    df = getattr(jobs, name)(spark, root)
    assert df.columns == duck_columns(root, QUERIES[name])
    assert spark_rows(df) == duck_rows(root, QUERIES[name])


def test_ordered_outputs_come_back_in_order(spark, small):
    positions = [r["pos"] for r in jobs.sorted_bars(spark, small).collect()]
    assert positions == list(range(1, len(positions) + 1))
    symbols = [r["symbol"] for r in jobs.distinct_symbols(spark, small).collect()]
    assert symbols == sorted(symbols)
