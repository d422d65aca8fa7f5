"""Targets by resharing step by step, and totals of the balanced draw."""

from __future__ import annotations

import random

import pytest

from marketbars.llm.mixing import mixed_documents

SCHEMA = "doc_id long, text string, source string, size string, target double"


def reshared(sizes):
    """Targets as defined: the excess over twice a source's size goes to the others by weight."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    total, full = 1.5 * sum(sizes.values()), {}
    while True:
        open_ = [s for s in order if s not in full]
        level = (total - sum(full.values())) / (sum(weights[s] for s in open_) or 1)
        over = [s for s in open_ if weights[s] * level > 2 * sizes[s]]
        if not over:
            return {s: full.get(s, weights[s] * level) for s in order}
        full |= {s: 2.0 * sizes[s] for s in over}


def test_targets_and_totals(spark):
    rng = random.Random(8)
    sources = ["a"] * 40 + ["b", "Z", "é", "😀", "￿", None]
    rows = [(i, " ".join(["w"] * int(rng.paretovariate(2) * 20)), rng.choice(sources), "clash", None) for i in range(9000)]
    rows += [(10_000, None, "a", None, 1.0), (10_001, "", "nothing", None, 1.0), (10_002, " x ", "b", None, 1.0)]
    documents = spark.createDataFrame(rows, SCHEMA)
    result = mixed_documents(documents).collect()
    sizes, taken, largest = {}, {}, {}
    for row in result:
        s = row["source"]
        sizes[s] = sizes.get(s, 0) + row["size"]
        taken[s] = taken.get(s, 0) + row["size"] * row["copies"]
        largest[s] = max(largest.get(s, 0), row["size"])
        assert 0 <= row["copies"] <= 2
    assert len(result) == len(rows)
    wanted = reshared(sizes)
    for row in result:
        assert row["target"] == pytest.approx(wanted[row["source"]])
        assert row["source_size"] == sizes[row["source"]]
    for s in sizes:
        assert abs(taken[s] - wanted[s]) <= max(10, 0.005 * wanted[s]), s
    again = mixed_documents(documents.repartition(7)).collect()
    assert sorted((r["doc_id"], r["copies"]) for r in again) == sorted((r["doc_id"], r["copies"]) for r in result)


def test_empty_table_and_texts_without_words(spark):
    assert mixed_documents(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(1, None, "a", None, None), (2, " ", None, None, None)]
    assert all(row["target"] == 0 for row in mixed_documents(spark.createDataFrame(rows, SCHEMA)).collect())
