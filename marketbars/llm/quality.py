"""Quality rules combined by weak supervision instead of all having to pass.

Each rule looks at one property of a text and votes for keeping it, against
it, or abstains.  Expectation-maximisation over the vote patterns of all
documents estimates how often each rule is right and how many documents are
good; a document's posterior probability follows from its votes.  Everything
is computed with DataFrame expressions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\f\r"
WINDOW = 5
#: How often a rule that votes is taken to be right about good and about bad documents before any are seen, and the
#: number of votes that this belief counts for.
ON_GOOD, ON_BAD, BELIEF = 0.998, 0.3, 20

#: For each rule the property it reads and the bounds of its votes: good from / to, bad below / above (None: no such vote).
#: Most defects are seen by two or three rules: only from their agreement can the estimate tell a defect from a whim.
RULES: dict[str, tuple[str, float | None, float | None, float | None, float | None]] = {
    "few_symbols": ("symbols_per_word", None, 0.03, None, 0.15),
    "few_other_signs": ("other_share", None, 0.07, None, 0.1),
    "plain_words": ("plain_share", 0.8, None, 0.6, None),
    "mostly_lower_case": ("upper_share", None, 0.12, None, 0.45),
    "calm_punctuation": ("exclamations_per_word", None, 0.05, None, 0.3),
    "few_repeated_passages": ("repeated_share", None, 0.05, None, 0.2),
    "few_repeated_lines": ("duplicate_line_share", None, 0.1, None, 0.5),
    "varied_words": ("variety", 3.0, None, 1.8, None),
    "closed_sentences": ("closed_line_share", 0.7, None, 0.2, None),
    "usual_word_length": ("word_length", 3.0, 10.0, 2.0, 14.0),
}


def _repeated_words(windows: Column) -> Column:
    """Words covered by the windows (given as hashes in text order) that occur twice or more."""

    def covered(ordered: Column) -> Column:
        again = F.filter(
            ordered,
            lambda item, i: (item["hash"] == F.get(ordered, i - 1)["hash"])
            | (item["hash"] == F.get(ordered, i + 1)["hash"]),
        )
        starts = F.array_sort(F.transform(again, lambda item: item["place"]))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words"))
        return F.aggregate(
            starts,
            start,
            lambda state, place: F.struct(
                place.alias("last"), (state["words"] + F.least(F.lit(WINDOW), place - state["last"])).alias("words")
            ),
            lambda state: state["words"],
        )

    placed = F.array_sort(F.transform(windows, lambda hash, i: F.struct(hash.alias("hash"), i.alias("place"))))
    return F.transform(F.array(placed), covered)[0]


def text_properties(documents: DataFrame) -> DataFrame:
    """Counts over the whole text of each document, beside its ``doc_id``.

    A null text counts as one without words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = documents.select("doc_id", text.alias("text")).select(
        "doc_id", "text", F.split(F.btrim("text", F.lit(BLANKS)), SPACE).alias("words")
    )
    n_words = F.when(F.col("words")[0] == "", 0).otherwise(F.size("words"))
    windows = F.when(
        F.size("words") >= WINDOW,
        F.transform(F.sequence(F.lit(1), F.size("words") - WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW))),
    ).otherwise(F.array().cast("array<long>"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    counted = words.select(
        "doc_id",
        n_words.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_upper"),
        F.regexp_count("text", F.lit("!")).alias("n_exclamations"),
        F.regexp_count("text", F.lit(r"[^\p{L}\p{N}\x20\x09-\x0D]")).alias("n_others"),
        F.regexp_count("text", F.lit(r"(?<![^\x20\x09-\x0D])[\p{L}\p{N}]++[.,;:!?]?(?![^\x20\x09-\x0D])")).alias("n_plain_words"),
        F.regexp_count("text", F.lit(r"""[.!?…:;"'”»)][\x20\x09\x0B-\x0D]*(?:\n|\z)""")).alias("n_closed_lines"),
        F.size(F.array_distinct("words")).alias("n_distinct_words"),
        lines.alias("lines"),
        windows.alias("windows"),
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    return counted.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(repeats, _repeated_words(F.col("windows"))).otherwise(0).cast("long").alias("n_repeat_words"),
        "n_upper",
        "n_exclamations",
        "n_others",
        "n_plain_words",
        "n_closed_lines",
        F.size("lines").alias("n_lines"),
        "n_distinct_words",
    )


def _votes() -> dict[str, Column]:
    """1, -1 or 0 for each rule, from the counts of ``text_properties``."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    properties = {
        "symbols_per_word": F.col("n_symbols") / words,
        "upper_share": F.col("n_upper") / F.greatest("word_chars", F.lit(1)),
        "other_share": F.col("n_others") / F.greatest("word_chars", F.lit(1)),
        "plain_share": F.col("n_plain_words") / words,
        "exclamations_per_word": F.col("n_exclamations") / words,
        "repeated_share": F.col("n_repeat_words") / words,
        "duplicate_line_share": F.col("n_dup_lines") / lines,
        "variety": F.col("n_distinct_words") / F.sqrt(words),
        "closed_line_share": F.col("n_closed_lines") / lines,
        "word_length": F.col("word_chars") / words,
    }
    votes = {}
    for rule, (name, good_from, good_to, bad_below, bad_above) in RULES.items():
        value = properties[name]
        good, bad = F.lit(True), F.lit(False)
        good = good & (value >= good_from) if good_from is not None else good
        good = good & (value <= good_to) if good_to is not None else good
        bad = bad | (value < bad_below) if bad_below is not None else bad
        bad = bad | (value > bad_above) if bad_above is not None else bad
        votes[rule] = F.when(bad, -1).when(good, 1).otherwise(0)
    return votes


def _posterior(share: float, accuracies: dict[str, tuple[float, float]]) -> Column:
    odds = F.lit(log(share / (1 - share)))
    for rule, (on_good, on_bad) in accuracies.items():
        vote = F.col(rule)
        odds = odds + F.when(vote == 1, log(on_good / (1 - on_bad))).when(vote == -1, log((1 - on_good) / on_bad)).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def rule_accuracies(votes: DataFrame, rounds: int = 20) -> tuple[float, dict[str, tuple[float, float]]]:
    """The share of good documents and each rule's two accuracies, estimated from all votes.

    The documents are first counted by vote pattern, at most 3 to the power of
    the number of rules, so that a round reads a table of bounded size.  The
    start is worth a few votes, so that rules that hardly ever vote keep it.
    """
    patterns = stored(votes.groupBy(*RULES).agg(F.count("*").alias("n")).coalesce(1), "vote-patterns")
    share, accuracies = 0.8, dict.fromkeys(RULES, (ON_GOOD, ON_BAD))
    for _ in range(rounds):
        good = F.col("n") * F.col("good")
        bad = F.col("n") - good
        weighed = patterns.withColumn("good", _posterior(share, accuracies))
        sums = weighed.agg(
            F.sum("n").alias("n"),
            F.sum(good).alias("good"),
            *(F.sum(F.when(F.col(rule) == vote, side)).alias(f"{rule}{vote}{name}")
              for rule in RULES for vote in (1, -1) for name, side in (("good", good), ("bad", bad))),
        ).first()
        before = share
        share = ((sums["good"] or 0) + 1) / ((sums["n"] or 0) + 2)
        for rule in RULES:
            estimates = []
            for start, right, side in ((ON_GOOD, 1, "good"), (ON_BAD, -1, "bad")):
                hits, misses = (sums[f"{rule}{vote}{side}"] or 0 for vote in (right, -right))
                estimates.append((hits + start * BELIEF) / (hits + misses + BELIEF))
            accuracies[rule] = tuple(estimates)
        if abs(share - before) < 1e-6:
            break
    return share, accuracies


def judged_documents(documents: DataFrame, least: float = 0.5) -> DataFrame:
    """Each document's counts, votes, ``probability`` of being good, and whether it is ``kept``.

    ``base_failed`` marks texts of fewer than 10 words and texts in which
    repeated 5-word passages cover over a fifth of the words; these are never
    kept.  The others are kept from a probability of ``least``.  Null and empty
    texts fail; an empty table gives an empty result; other columns of
    ``documents`` are ignored, and repeated rows are judged alike.
    """
    counted = text_properties(documents)
    voted = stored(counted.select("*", *(vote.alias(rule) for rule, vote in _votes().items())), "votes")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    share, accuracies = rule_accuracies(voted.where(~failed))
    probability = _posterior(share, accuracies)
    return voted.withColumns(
        {"base_failed": failed, "probability": probability, "kept": ~failed & (probability >= least)}
    )
