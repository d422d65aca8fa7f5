"""The audit finds exactly the damage done to a copy of made-up records."""

from __future__ import annotations

from marketbars.llm.fixity import damaged_records

SCHEMA = "archive string, offset long, content binary, hash string, node string"


def frame(spark, rows):
    return spark.createDataFrame([(*row, "clash", None) for row in rows], SCHEMA)


def test_finds_the_damage(spark):
    rows = [(f"a{i % 3}" if i % 3 else None, i * 70_000, f"record {i}".encode()) for i in range(900)]
    rows += [("odd", None, b"x"), ("odd", 5, None), ("odd", 9, b""), ("gone", 1, b"y")]
    replica = [row for row in rows if row[1] not in (70_000, 62_930_000) and row[0] != "gone"]
    replica = [(a, o, b"other" if o in (0, 140_000, 5) else c) for a, o, c in replica] + [("odd", 77, b"z"), rows[50]]
    result = {(r["archive"], r["offset"], r["damage"]) for r in damaged_records(frame(spark, rows), frame(spark, replica)).collect()}
    assert result == {
        (None, 0, "altered"), ("a2", 140_000, "altered"), ("odd", 5, "altered"), ("a1", 70_000, "missing"),
        ("a2", 62_930_000, "missing"), ("gone", 1, "missing"), ("odd", 77, "added"),
    }


def test_equal_and_empty_replicas(spark):
    rows = [("a", i, b"x") for i in range(9)]
    assert damaged_records(frame(spark, rows), frame(spark, rows + rows)).collect() == []
    assert damaged_records(frame(spark, []), frame(spark, [])).collect() == []
