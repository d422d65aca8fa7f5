"""Known forms against Python's regular expressions, and random strings among made-up texts.

All keys and passwords here are invented for the test.
"""

from __future__ import annotations

import base64
import random
import re
import string
import time

from marketbars.llm.secrets import find_secrets, masked

SCHEMA = "doc_id long, text string, secrets string, _known string"
ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def expected(text):
    text = text or ""
    spans = [(m.start(), 0, "assign", m.end()) for m in re.finditer(ASSIGNED, text, re.A) if len(m[2]) >= 6]
    spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans)


def test_known_forms(spark):
    hexadecimal = "0f3a9b" * 5
    texts = [
        None, "", "nothing here", f"token = \"{hexadecimal}\" and PassWord:'hunter22'", "password=token = abcdefgh", "api_key=abc apikey: abcdef.",
        "AKIA" + "Q7" * 8, "xAKIAAKIA" + "Q7" * 7 + "y", "AKIASHORT", f"😀é {hexadecimal}\n{hexadecimal}g{hexadecimal[:23]}", "secret=" + "a" * 60_000,
        "token=secret=abcdef", "tokentoken: abcdefg", "ſecret=abcdefg toKen=abcdefg", "token=abcdef " * 300, f"{hexadecimal}",
    ]
    rows = [(i, text, "clash", None) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, SCHEMA).drop("secrets", "_known")
    for row in find_secrets(documents).collect():
        known = [(s["start"], s["rank"], s["kind"], s["end"]) for s in row["secrets"] if s["kind"] != "random"]
        assert known == expected(row["text"]), repr(row["text"])[:100]


def test_random_strings_are_found_and_masked_and_words_are_not(spark):
    rng = random.Random(2)
    keys = [base64.urlsafe_b64encode(rng.randbytes(rng.randrange(24, 60))).decode().strip("=") for _ in range(40)]
    names = ["SomeLongVariableNameForThisTest", "docs/2024/annual-report-final-version", "zzzzzzzzzzzzzzzzzzzzzzzzzzzzz1", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "Donaudampfschifffahrtsgesellschaft"]
    texts = [f"it says {key} here" for key in keys] + [f"see {name} there" for name in names * 8]
    found = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = found.select("doc_id", "secrets", masked(found.text, found.secrets).alias("clean")).collect()
    caught = [row["doc_id"] for row in rows if row["secrets"]]
    assert all(i < len(keys) for i in caught)
    assert len(caught) >= 0.9 * len(keys)
    assert all(row["clean"] == "it says <secret> here" for row in rows if row["secrets"])


def test_random_keys_with_letters_of_one_case_are_found(spark):
    rng = random.Random(3)
    lower = ["".join(rng.choices(string.ascii_lowercase + string.digits, k=k)) for k in (32, 40, 64) for _ in range(20)]
    keys = lower + [key.upper() for key in lower]
    names = ["thelongnameofavariable2024forthistest", "annualreport2023finalversion2", "DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT1829"]
    texts = [f"it says {key} here" for key in keys] + [f"see {name} there" for name in names * 8]
    found = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    caught = [row["doc_id"] for row in found.collect() if row["secrets"]]
    assert all(i < len(keys) for i in caught)
    assert len(caught) >= 0.9 * len(keys)


def test_empty_table(spark):
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_very_many_matches_in_one_text(spark):
    # Made-up assignments; every match must be found at its place in a time that grows with their number.
    text = "".join(f"token={i:06} " for i in range(100_000))
    started = time.monotonic()
    found = find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["secrets"]
    assert time.monotonic() - started < 60
    assert [(span["start"], span["end"]) for span in found] == [(13 * i, 13 * i + 12) for i in range(100_000)]
