"""Exact top k against all inner products."""

from __future__ import annotations

import math
import random

import pytest

from marketbars.llm import topk


def expected(rows, queries, k):
    vectors = {
        i: [math.floor(1024 * x) for x in v]
        for i, v in rows
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    result = []
    for q in queries:
        if q in vectors:
            scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
            result += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(result)


@pytest.mark.parametrize("block", [8192, 60])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(topk, "BLOCK", block)
    monkeypatch.setattr(topk, "QUERIES", 9)
    rng = random.Random(6)
    rows = [(i, [rng.gauss(0, 1) * rng.choice((1, 3)) / (j + 1) for j in range(20)]) for i in range(400)]
    rows += [(500, None), (510, [float("nan")] * 20), (520, [None] * 20), (530, [float("inf")] * 20), (540, [0.0] * 20), (550, []), (560, [1.0, 2.0])]
    rows += [(600 + i, rows[7][1]) for i in range(15)]
    vectors = topk.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    result = topk.top_inner_products(vectors, vectors.where("id % 10 = 0"))
    assert sorted(map(tuple, result.collect())) == expected(rows, [i for i, _ in rows if i % 10 == 0], 10)


def test_few_and_no_vectors(spark):
    rows = [(0, [1.0, -1.0]), (1, [0.5, 0.25])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = topk.whole_vectors(frame)
    assert [tuple(row) for row in topk.top_inner_products(vectors, vectors.where("id = 0")).collect()] == [(0, 1, 1, 262144)]
    empty = topk.whole_vectors(frame.limit(0))
    assert topk.top_inner_products(empty, empty).collect() == []


def test_repeated_queries_and_very_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 1)
    rows = [(i, [float(i), 1.0]) for i in range(2600)]
    vectors = topk.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    queries = vectors.where("id in (7, 2599)")
    result = topk.top_inner_products(vectors, queries.unionAll(queries), k=3)
    assert sorted(map(tuple, result.collect())) == expected(rows, [7, 2599], 3)
