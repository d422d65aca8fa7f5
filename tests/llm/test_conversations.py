"""Repair of conversations, against a search over all states and hand-made cases."""

from __future__ import annotations

import random
import time
from hashlib import sha256

from marketbars.llm.conversations import (
    audited_conversations,
    cheapest_edits,
    conversation_digests,
    repaired_turns,
)

FOLLOWING = {"": "u", "s": "u", "u": "a", "a": "u"}


def expected(turns):
    """Cheapest edits by going through all states from the last turn back; the first letter decides between equals."""
    after, steps = {}, []
    for place in range(len(turns), -1, -1):
        ways = {last: (0 if place == len(turns) and last in ("", "a") else 10**9, "", last, 0) for last in FOLLOWING}
        for _ in range(3):  # an insertion leads to another state of the same place
            for last, following in FOLLOWING.items():
                found = [ways[last], (ways[following][0] + 3, "I", following, 0)]
                if place < len(turns):
                    role, fault = turns[place]
                    found.append((after[last][0] + 4, "D", last, 1))
                    if fault not in ("blank", "duplicate"):
                        extra = 3 if fault else 0
                        found.append((after[following][0] + 3 + extra, "R", following, 1))
                        if role == following or (role, last) == ("s", ""):
                            found.append((after[role][0] + extra, "K", role, 1))
                ways[last] = min(found)
        steps.append(ways)
        after = ways
    place, last, letters = 0, "", []
    while True:
        _, letter, last, step = steps[len(turns) - place][last]
        if not letter:
            return after[""][0], "".join(letters)
        letters.append(letter)
        place += step


def test_cheapest_edits_equal_all_states():
    rng = random.Random(11)
    for size in [*range(9), 40, 75, 400] * 40:
        turns = [
            (rng.choice("suauaua x") if rng.random() < 0.4 else "ua"[i % 2], rng.choice(["", "", "", "blank", "duplicate", "truncated"]))
            for i in range(size)
        ]
        assert cheapest_edits(turns) == expected(turns)


def test_time_grows_with_the_number_of_turns():
    rng = random.Random(5)
    turns = [(rng.choice("ua"), rng.choice(["", "", "blank", "truncated"])) for _ in range(100_000)]
    started = time.monotonic()
    found = cheapest_edits(turns)
    assert time.monotonic() - started < 60
    assert found == expected(turns)


def repaired(spark, rows):
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    audits = audited_conversations(frame).cache()
    digests = {row[0]: row[1] for row in conversation_digests(repaired_turns(frame, audits)).collect()}
    turns = {}
    for conv_id, place, role, text in repaired_turns(frame, audits).collect():
        turns.setdefault(conv_id, {})[place] = (role, text)
    return {row["conv_id"]: tuple(row)[1:] for row in audits.collect()}, turns, digests


def test_repairs(spark):
    # All turns are made up for the test.
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Good day."),
        (2, 0, "system", "Be brief."), (2, 1, "user", "One?"), (2, 1, "user", "One?"), (2, 4, "assistant", "Two"),
        (3, 0, "user", "  \n"), (3, 1, "assistant", None),
        (4, None, "user", "First!"), (4, 7, None, "Second."), (4, 9, "user", "Third. \t"),
    ]
    audits, turns, digests = repaired(spark, rows)
    #           gaps, blank, duplicate, truncated, illegal, cost, audit
    assert audits[1] == (0, 0, 0, 0, 0, 0, "KK")
    assert audits[2] == (2, 0, 1, 1, 1, 7, "KKDK")
    assert audits[3] == (0, 2, 0, 0, 0, 8, "DD")
    assert audits[4] == (1, 0, 0, 0, 2, 6, "KRKI")
    assert turns[4] == {0: ("user", "First!"), 1: ("assistant", "Second."), 2: ("user", "Third. \t"), 3: ("assistant", "")}
    assert 3 not in turns and 3 not in digests
    for conv_id, own in turns.items():
        written = "\n".join(f"{role}:{text}" for _, (role, text) in sorted(own.items()))
        assert digests[conv_id] == sha256(written.encode()).hexdigest()


def test_many_conversations_and_no_turns(spark):
    rows = [(conv, turn, ("user", "assistant")[turn % 2], f"{conv}.") for conv in range(3000) for turn in range(2)]
    audits, turns, digests = repaired(spark, rows)
    assert len(audits) == len(turns) == len(digests) == 3000 and {audit[-1] for audit in audits.values()} == {"KK"}
    assert repaired(spark, [])[0] == {}
