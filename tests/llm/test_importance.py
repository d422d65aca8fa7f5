"""Importance resampling against counts and sums in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np

from marketbars.llm import importance

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def buckets_of(text):
    words = words_of(text)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return Counter(crc32(run.encode()) % 10_000 for run in runs)


def expected(rows, target, percent, least_words):
    source, wanted = Counter(), Counter()
    for _, text in rows:
        source.update(buckets_of(text))
    for text in target:
        wanted.update(buckets_of(text))
    total, aim = sum(source.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * total / ((source[b] + 1) * aim)))
    found = []
    for doc_id, text in rows:
        own = buckets_of(text)
        weight = sum(n * gain(b) for b, n in own.items())
        h = int(sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        found.append([doc_id, sum(own.values()), weight, score, None, len(words_of(text))])
    able = sorted((row for row in found if row[5] >= least_words), key=lambda row: (-row[3], row[0] is not None, row[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return sorted((tuple(row[:5]) for row in found), key=str)


def test_equals_plain_sums(spark):
    rng = random.Random(13)
    vocabulary = ["Ärger", "the", "THE", "of", "x9", "naïve", "日本", "a_b", "co-op", "1.5", "\x7f", "I", " "]
    text = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", "", str(rng.randrange(50))]) for _ in range(n))
    rows = [(i, text(rng.choice((0, 1, 2, 3, 19, 20, 60, 300)))) for i in range(400)]
    rows += [(500, None), (501, ""), (502, "the " * 70_000), (503, "..."), rows[5], (None, text(50))]
    target = [text(30) for _ in range(20)] + [None, ""]
    documents = spark.createDataFrame([(*row, 7) for row in rows], "doc_id long, text string, weight long").repartition(5)
    found = importance.resampled_documents(documents, spark.createDataFrame([(t,) for t in target], "text string"), 10)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, target, 10, 20)


def test_bit_planes_give_exact_sums():
    rng = np.random.default_rng(1)
    counts = np.zeros((50, importance._WIDTH), np.int64)
    counts[:, : importance.BUCKETS] = rng.integers(0, 2, (50, importance.BUCKETS)) * rng.integers(0, 10**6, (50, 1))
    for gains in (rng.integers(-(2**13), 2**13, importance.BUCKETS), np.full(importance.BUCKETS, -8), np.zeros(importance.BUCKETS, np.int64)):
        wanted = counts[:, : importance.BUCKETS] @ gains
        assert (importance.sliced_sums(counts, importance.gain_planes(gains)) == wanted).all()


def test_nothing_to_draw_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    assert importance.resampled_documents(none, some).collect() == []
    assert [row["rank"] for row in importance.resampled_documents(some, none).collect()] == [None]
