"""Shared lines against a count of all lines."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from marketbars.llm import line_dedup

SPACE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def expected(rows, least, keep_first=False):
    documents, origin = Counter(), {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        documents.update({key(line) for line in lines})
        for number, line in enumerate(lines):
            place = (doc_id is not None, doc_id or 0, number)
            origin[key(line)] = min(place, origin.get(key(line), place))
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        stays = [
            not key(line)
            or documents[key(line)] < least
            or (keep_first and origin[key(line)] == (doc_id is not None, doc_id or 0, number))
            for number, line in enumerate(lines)
        ]
        kept = "\n".join(line for line, stay in zip(lines, stays) if stay)
        result.append((doc_id, kept, len(lines), stays.count(False)))
    return sorted(result, key=str)


def some_rows():
    rng = random.Random(12)
    shared = ["Cookie notice", "  cookie NOTICE\r", "ÉCOLE", "école", " ", "", "\x0b ", "Menu", "menu\x1f", "x" * 5000]
    rows = [
        (i, "\n".join(rng.choice(shared) if rng.random() < 0.4 else f"line {rng.randrange(900)}" for _ in range(rng.randrange(12))))
        for i in range(300)
    ]
    rows += [(400, None), (401, ""), (402, "\n"), (402, "\n"), (403, "\n".join(["Menu"] * 20_000))]
    return rows + [(None, "Menu\nown"), (5, "Menu\nother text"), rows[7], rows[7]]


@pytest.mark.parametrize("bits", [2**27, 2**12, 2**6])
def test_equals_count_of_all_lines(spark, bits):
    rows = some_rows()
    frame = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, n_lines long").repartition(5)
    found = line_dedup.without_shared_lines(frame, 10, filter_bits=bits)
    assert found.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, 10)


def test_first_occurrence_stays(spark):
    rows = [row for row in some_rows() if row[0] != 402][:300]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = line_dedup.without_shared_lines(frame, 2, keep_first=True)
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, 2, keep_first=True)


def test_filter_holds_all_repeated_lines_and_few_others(spark):
    rows = [(f"only {i}\nboth {i % 500}".encode(),) for i in range(1000)]
    bits = line_dedup.repeated_filter(spark.createDataFrame(rows, "text binary").repartition(7), 2**24)
    held = lambda keys: [all(bits[place >> 3] >> (7 - (place & 7)) & 1 for place in places) for places in line_dedup.filter_places(keys, 2**24).tolist()]
    assert all(held([b"both %d" % i for i in range(500)]))
    assert sum(held([b"only %d" % i for i in range(1000)])) < 10


def test_no_documents(spark):
    assert line_dedup.without_shared_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
