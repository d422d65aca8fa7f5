"""Secrets in texts: known forms, and strings that a battery of tests finds random.

The known forms are found by patterns.  Any other run of letters, digits and
the signs of base64 is a candidate.  Its encoding (hexadecimal, base32, digits
with letters of one case, or base64) gives the alphabet over which a secret
would be uniform, and three tests look at it: chi-squared uniformity of its characters, the number of runs
of upper case, lower case, digits and signs, and serial correlation.  A
candidate that passes for random is still only reported when ordinary text
would hardly look like that: the test for this controls the false discoveries
among all candidates of the table, and gives long strings, which carry more
evidence, more weight.  Everything is computed with DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.llm.storage import stored

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")
#: Matches of one text that are placed one after the other.
_BLOCK = 300

#: Order of characters for serial correlation: base64's alphabet, which base32 and hexadecimal digits keep in order.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"
#: In ordinary text two letters agree this often, and a character begins a new word or number at most this often.
TEXT_REPEATS, TEXT_STARTS = 0.066, 0.25
#: The sum of three squared normal scores exceeds this once in a thousand random strings.
RANDOM_LIMIT = 16.27


def _bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _found(text: Column, pattern: str, kind: str, values: bool = False) -> Column:
    """Every match of ``pattern``, in order, as (start, rank, kind, end, value); ``values``: value is group 2."""
    parts = F.arrays_zip(
        F.split(text, pattern).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(2 if values else 0)).alias("value"),
    )
    item = "struct<start:int,rank:int,kind:string,end:int,value:string>"
    rank = F.lit(KINDS.index(kind))
    none = F.array().cast(f"array<{item}>")

    def following(state: Column, part: Column) -> Column:
        start = state["place"] + F.length(part["before"])
        end = start + F.length(part["match"])
        span = F.struct(
            start.alias("start"), rank.alias("rank"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value")
        )
        return F.struct(end.alias("place"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def placed(block: Column, place: Column) -> Column:
        return F.aggregate(block, F.struct(place.alias("place"), none.alias("spans")), following, lambda state: state["spans"])

    def in_blocks(matches: Column) -> Column:
        # An array that grows is copied at every step, so matches are placed in blocks, each from where the last one ends.
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(matches) - 1) / _BLOCK).cast("int")), lambda i: F.slice(matches, i * _BLOCK + 1, _BLOCK))
        length = lambda block: F.aggregate(
            block, F.lit(0), lambda total, part: total + F.length(part["before"]) + F.length(part["match"])
        )
        ends = lambda own: F.aggregate(
            own, F.array(F.lit(0)), lambda places, block: F.concat(places, F.array(F.element_at(places, -1) + length(block)))
        )
        return _bound(blocks, lambda own: F.flatten(F.zip_with(own, F.slice(ends(own), 1, F.size(own)), placed)))

    matches = F.filter(parts, lambda part: part["match"].isNotNull())
    return F.when(text.rlike(pattern), _bound(matches, in_blocks)).otherwise(none)


def _share_of_kinds(size: Column) -> tuple[Column, Column]:
    """For a uniform string over the alphabet, the sums of squared and of cubed shares of its kinds of characters."""
    shares = {16: (10, 6), 32: (26, 6), 36: (26, 10), 64: (26, 26, 10, 2)}
    sums = [{k: sum((x / k) ** power for x in kinds) for k, kinds in shares.items()} for power in (2, 3)]
    return tuple(F.when(size == 16, s[16]).when(size == 32, s[32]).when(size == 36, s[36]).otherwise(s[64]) for s in sums)


def _squared_counts(token: Column) -> Column:
    """The sum of squares of how often each character occurs."""
    n = F.length(token)
    counts = F.transform(F.array_distinct(F.split(token, "")), lambda c: n - F.length(F.replace(token, c, F.lit(""))))
    return F.aggregate(counts, F.lit(0.0), lambda total, count: total + count.cast("double") * count)


def _evidence(token: Column) -> Column:
    """How unlike ordinary text a random-looking string is (-ln of a p-value), or null where it isn't random."""
    n = F.length(token)
    size = (
        F.when(token.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16)
        .when(token.rlike("^[A-Z2-7]+$"), 32)
        .when(token.rlike("^([0-9a-z]+|[0-9A-Z]+)$"), 36)
        .otherwise(64)
    )
    characters = F.split(token, "")
    squares = _squared_counts(token)
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(token, "[A-Z]+", "A"), "[a-z]+", "a"), "[0-9]+", "0")
    changes = F.length(F.regexp_replace(kinds, "[+/_-]+", "-")) - 1
    codes = F.transform(
        characters,
        lambda c: F.when(size == 16, F.instr(F.lit("0123456789abcdef"), F.lower(c)))
        .when(size == 32, F.instr(F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"), c))
        .when(size == 36, F.instr(F.lit("0123456789abcdefghijklmnopqrstuvwxyz"), F.lower(c)))
        .otherwise(F.least(F.instr(F.lit(ALPHABET), c), F.lit(64)))
        - (size + 1) / 2,
    )
    products = F.zip_with(codes, F.slice(codes, 2, n), lambda a, b: F.coalesce(a * b, F.lit(0.0)))
    correlation = F.aggregate(products, F.lit(0.0), lambda total, product: total + product) / ((size * size - 1) / 12)

    chi_squared = squares * size / n - n
    uniformity = (chi_squared - (size - 1)) / F.sqrt(2.0 * (size - 1) * (n - 1) / n)
    second, third = _share_of_kinds(size)
    spread = (n - 1) * second * (1 - second) + 2 * (n - 2) * (third - second * second)
    runs = (changes - (n - 1) * (1 - second)) / F.sqrt(spread)
    serial = correlation / F.sqrt(n - 1.0)
    random = uniformity * uniformity + runs * runs + serial * serial <= RANDOM_LIMIT

    pairs = n * (n - 1) / 2.0
    fewer_repeats = (pairs * TEXT_REPEATS - (_squared_counts(F.lower(token)) - n) / 2) / F.sqrt(
        pairs * TEXT_REPEATS * (1 - TEXT_REPEATS)
    )
    starts = F.regexp_count(token, F.lit("[A-Z]?[a-z]+|[A-Z]+|[0-9]+|[+/_-]+"))
    more_starts = (starts - n * TEXT_STARTS) / F.sqrt(n * TEXT_STARTS * (1 - TEXT_STARTS))
    upper = [F.greatest(score, F.lit(0.0)) for score in (fewer_repeats, more_starts)]
    # The chance that two normal scores lie this far out is exp(-evidence).
    return F.when(random, (upper[0] * upper[0] + upper[1] * upper[1]) / 2)


def _discovery_limit(candidates: DataFrame, rate: float) -> float:
    """The least evidence at which at most a share ``rate`` of the candidates above it are ordinary text.

    ``candidates`` has ``evidence``, the natural logarithm of a weighted
    p-value with its sign changed.  They are counted by tenths, so the step
    that compares ranks with the limit reads a table of bounded size.
    """
    counts = candidates.groupBy(F.least(F.floor(F.col("evidence") * 10), F.lit(10_000)).alias("tenths")).agg(
        F.count("*").alias("n")
    )
    above = F.sum("n").over(Window.orderBy(F.desc("tenths")))
    ranked = counts.select("tenths", above.alias("above"), F.sum("n").over(Window.partitionBy()).alias("all"))
    accepted = ranked.where(F.col("all") * F.exp(-F.col("tenths") / 10) <= rate * F.col("above"))
    lowest = accepted.agg(F.min("tenths")).first()[0]
    return float("inf") if lowest is None else lowest / 10


def find_secrets(documents: DataFrame, rate: float = 0.01) -> DataFrame:
    """``documents`` with ``secrets``: the spans found in each text, by start and then by kind.

    A span has ``kind`` (assign, access, hex or random), ``start`` and ``end``
    (code points, end exclusive) and ``value``.  A random string that overlaps
    a known form isn't reported again.  ``rate`` bounds the expected share of
    ordinary text among the random strings.  A null text has no secrets; an
    empty table gives an empty result; repeated rows get equal results.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    assigned = F.filter(_found(text, ASSIGNED, "assign", True), lambda span: F.length(span["value"]) >= 6)
    known = F.array_sort(F.concat(assigned, _found(text, ACCESS_KEY, "access"), _found(text, HEXADECIMAL, "hex")))
    mixed = r"[0-9][^0-9]*[A-Za-z]|[A-Za-z][^A-Za-z]*[0-9]|[a-z][^a-z]*[A-Z]|[A-Z][^A-Z]*[a-z]"
    others = F.filter(_found(text, CANDIDATE, "random"), lambda span: span["value"].rlike(mixed))
    spans = documents.select("*", known.alias("_known"), others.alias("_others"))
    apart = F.filter(
        "_others",
        lambda x: ~F.exists("_known", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"])),
    )
    scored = F.filter(
        F.transform(apart, lambda x: F.struct(x.alias("span"), _bound(x["value"], _evidence).alias("score"))),
        lambda x: x["score"] > 0,
    )
    spans = spans.select(*documents.columns, "_known", scored.alias("_scored"))

    each = stored(
        spans.select(F.explode("_scored").alias("x")).select("x.score", F.length("x.span.value").alias("length")),
        "secret-candidates",
    )
    usual = each.agg(F.avg("length")).first()[0] or 1.0

    def evidence(score: Column, length: Column) -> Column:
        return score + F.log(length / usual)

    limit = _discovery_limit(each.select(evidence(F.col("score"), F.col("length")).alias("evidence")), rate)
    discovered = F.filter("_scored", lambda x: evidence(x["score"], F.length(x["span"]["value"])) >= limit)
    secrets = F.array_sort(F.concat("_known", F.transform(discovered, lambda x: x["span"])))
    return spans.select(*documents.columns, secrets.alias("secrets"))


def masked(text: Column, secrets: Column, mask: str = "<secret>") -> Column:
    """``text`` with each stretch that its ``secrets`` cover replaced by ``mask``."""
    start = F.struct(F.lit(0).alias("place"), F.lit("").alias("text"))

    def following(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["place"] + 1, span["start"] - state["place"])
        longer = F.when(span["start"] >= state["place"], F.concat(state["text"], kept, F.lit(mask))).otherwise(state["text"])
        return F.struct(F.greatest(state["place"], span["end"]).alias("place"), longer.alias("text"))

    rest = lambda state: F.concat(state["text"], F.substring(text, state["place"] + 1, F.length(text)))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, following, rest)).otherwise(text)
