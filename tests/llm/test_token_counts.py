"""Token counts against trying every segmentation."""

from __future__ import annotations

import os
import random

from marketbars.llm import token_counts as module
from marketbars.llm.token_counts import UnigramCounts, token_counts, unigram_counts


def every_segmentation(word, scores, unknown):
    if not word:
        return [(0.0, 0)]
    found = []
    for end in range(1, len(word) + 1):
        if word[:end] in scores:
            found += [(scores[word[:end]] + s, n - 1) for s, n in every_segmentation(word[end:], scores, unknown)]
    size = len(word[0].encode())
    return found + [(size * unknown + s, n - size) for s, n in every_segmentation(word[1:], scores, unknown)]


def test_equals_every_segmentation(monkeypatch):
    monkeypatch.setattr(module, "REMEMBERED", 50)
    rng = random.Random(9)
    scores = {"".join(rng.choices("abé", k=rng.randrange(1, 4))): -rng.randrange(1, 64) / 4 for _ in range(14)}
    counts = UnigramCounts(scores, -30.0)
    for _ in range(8):
        words = ["".join(rng.choices("abcé", k=rng.randrange(1, 9))) for _ in range(40)]
        expected = [-max(every_segmentation(word, scores, -30.0))[1] for word in words]
        assert counts.count([[word] for word in words]) == expected
        assert counts.count([words, []]) == [sum(expected), 0]


def test_documents(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [None, "", " \t\n", "the house the", "😀 \x0b x" * 3, "a" * 20_000, "the house", "same", "same"]
    frame = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    rows = {row["doc_id"]: tuple(row)[1:] for row in token_counts(frame, model).collect()}
    counts = unigram_counts(model)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        assert rows[i] == (len(words), sum(counts.count([["▁" + word.decode()] for word in words])))
    assert rows[3] == (3, 3)
    assert token_counts(frame.limit(0), model).collect() == []
