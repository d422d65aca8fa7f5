"""Components of the Jaccard join against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from marketbars.llm import jaccard
from marketbars.llm.components import connected_components
from marketbars.llm.jaccard import _signatures, similar_documents

SCHEMA = "doc_id long, text string, source string, node string"


def brute_force(rows, words=4, percent=85):
    sets = {}
    for doc_id, text, *_ in rows:
        found = (text or "").encode().lower().split()
        runs = [tuple(found[i : i + words]) for i in range(len(found) - words + 1)]
        sets[doc_id] = set(runs) if runs else ({tuple(found)} if found else set())
    parent = {doc_id: doc_id for doc_id in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return sorted((doc_id, len(shingles), root(doc_id)) for doc_id, shingles in sets.items())


def edited(words, changes, rng):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def test_components_equal_brute_force(spark):
    rng = random.Random(5)
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (5, "One  TWO"), (6, "one two three"), (7, "É a b c d"), (8, "é a b c d")]
    passage = [f"p{i}" for i in range(40)]
    for size in (6, 7, 12, 13, 30, 60, 200, 400):
        for _ in range(3):
            base = [f"w{rng.randrange(3000)}" for _ in range(size)]
            for copy in range(7):
                rows.append((len(rows) + 1, edited(base, copy * size // 60, rng)))
            rows.append((len(rows) + 1, " ".join(base[: int(size * 0.9)])))
            rows.append((len(rows) + 1, " ".join(base + passage)))
    rng.shuffle(rows)
    rows = [(*row, "s", None) for row in rows]
    result = similar_documents(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, result.collect())) == brute_force(rows)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_a_path_a_loop_and_repeats(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(50, 50), (60, 61), (61, 60), (60, None)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{i: 1 for i in range(1, 31)}, 60: 60, 61: 60}


def test_long_texts_at_the_settings_of_the_pipeline(spark):
    rng = random.Random(8)
    rows = []
    for size in (1500, 2000, 4000):
        for _ in range(6):
            base = [f"w{rng.randrange(30_000)}" for _ in range(size)]
            # Each changed word changes five shingles, so that copies lie on both sides of the limit.
            for share in (0, 0.01, 0.02, 0.024, 0.03):
                rows.append((len(rows) + 1, edited(base, int(share * size), rng), "s", None))
    result = similar_documents(spark.createDataFrame(rows, SCHEMA), words=5, percent=80)
    assert sorted(map(tuple, result.collect())) == brute_force(rows, 5, 80)


def random_set(size, rng):
    return np.unique(rng.integers(0, 2**64, size, np.uint64))


def test_unrelated_sets_share_no_hash():
    rng = np.random.default_rng(2)
    for size in (12, 40, 300, 1500):
        hashes = np.concatenate([np.unique(_signatures(random_set(size, rng), 80)) for _ in range(400)])
        assert len(np.unique(hashes)) == len(hashes)


@pytest.mark.parametrize("cuts", [4, 0])
@pytest.mark.parametrize("percent", [80, 85])
def test_linked_sets_share_a_hash(monkeypatch, percent, cuts):
    monkeypatch.setattr(jaccard, "_CUTS", cuts)
    rng = np.random.default_rng(3)
    for _ in range(6000):
        both = random_set(int(rng.choice([5, 6, 9, 14, 30, 60, 300])) + int(rng.integers(0, 4)), rng)
        differing = len(both) * (100 - percent) // 100
        rng.shuffle(both)
        split = int(rng.integers(0, differing + 1))
        a, b = np.sort(both[split:]), np.sort(np.concatenate([both[:split], both[differing:]]))
        assert np.array_equal(a, b) or np.intersect1d(_signatures(a, percent), _signatures(b, percent)).size
