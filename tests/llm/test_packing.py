"""Token pieces against the tokenizer itself; packing against its own rules."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from marketbars.llm.packing import best_fit, emptied_by_swaps, packed_sequences

SCHEMA = "doc_id long, text string, length string, shard string"


def test_pieces_and_sequences(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(4)
    odd = [None, "", " ", "Straße ΑΣ é ́x\ny\tz", "<|endoftext|> it's x<|startoftext|>", "a b\x1cc\x85d", "word " * 5000, "ab" * 3000, "x\r\n\r\ny", "same", "same", "IT'S ''s 'tis we'll <x> a1b22.5 “É” Àß…", "K x", "ªº² ×÷ ¼"]
    texts = odd + [" ".join(rng.choice(("one", "two,", "three!!", "İx", "42")) for _ in range(rng.randrange(1, 900))) for _ in range(300)]
    rows = [(i, text, "clash", None) for i, text in enumerate(texts)]
    result = packed_sequences(spark.createDataFrame(rows, SCHEMA), path).collect()
    expected = set()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start : start + 4096]
            expected.add((i, piece, start, len(part), zlib.crc32(part.tobytes())))
    assert {tuple(row)[:5] for row in result} == expected and len(result) == len(expected)
    sequences = {}
    for row in result:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(sequences) <= -(-sum(row["length"] for row in result) // 4096) + 1


def test_swaps_keep_pieces_and_save_a_bin():
    # Best fit leaves 6+3 and 5+4 with room 1 each, and a 2; one for one, 6+4 and 5+3+2 fit in two bins.
    lengths = np.array([6, 5, 4, 3, 2])
    bins = [[0, 3], [1, 2], [4]]
    better = emptied_by_swaps([list(own) for own in bins], lengths, 10)
    assert len(better) == 2
    assert sorted(i for own in better for i in own) == [0, 1, 2, 3, 4]


def test_local_search_on_random_lengths():
    rng = np.random.default_rng(0)
    for size in (0, 1, 50, 400):
        lengths = np.sort(rng.integers(1, 60, size))[::-1]
        before = best_fit(lengths, 100)
        after = emptied_by_swaps([list(own) for own in before], lengths, 100)
        assert len(after) <= len(before)
        assert sorted(i for own in after for i in own) == list(range(size))
        assert all(lengths[own].sum() <= 100 for own in after)


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert packed_sequences(spark.createDataFrame([], SCHEMA), path).collect() == []
