"""Mixing sources to target weights by balanced sampling with the cube method.

A source that should give r times its words takes each document floor(r) times
and once more with probability r - floor(r).  The cube method draws these extra
documents so that their number of words and of documents both keep their
expected values: it moves the probabilities along directions that change
neither total until they are 0 or 1.  Three documents always leave such a
direction, so at most two per block stay undecided.  They and a small reserve of
each block meet in new, fewer blocks.  Only in the last block of a source are
documents rounded; single changes there bring its words closest to the target.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 2000
RESERVE = 30
WEIGHTS = (3.0, 1.0, 2.0)
_EPSILON = 1e-9


def source_targets(sizes: DataFrame, total_share: float = 1.5, most: float = 2.0, weights: tuple = WEIGHTS) -> DataFrame:
    """How many words each source should give: ``source``, ``source_size``, ``n``, ``target`` and ``ratio``.

    ``sizes`` has one row per document with ``source`` and ``size``.  The
    sources, in code point order with null last, take the weights in turn and
    share ``total_share`` of all words by them.  No source gives more than
    ``most`` times its words; what it leaves goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*(F.lit(weight) for weight in weights))
    sources = stored(sources.withColumn("weight", cycle[(place % len(weights)).cast("int")]), "sources")
    limit = F.col("source_size") * most
    level = 0.0
    while True:
        # Words per unit of weight, once the sources at their limit are set aside.
        open_ = F.col("weight") * level < limit
        sums = sources.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(~open_, limit)).alias("full"),
            F.sum(F.when(open_, F.col("weight"))).alias("weight"),
        ).first()
        if not sums["weight"]:
            break
        higher = ((sums["all"] or 0) * total_share - (sums["full"] or 0)) / sums["weight"]
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    target = F.least(F.col("weight") * level, limit)
    ratio = F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0)
    return sources.select("source", "source_size", "n", target.alias("target"), ratio.alias("ratio"))


def _moved(chance: np.ndarray, sizes: np.ndarray, random: np.random.Generator) -> None:
    """Bring ``chance`` to 0 or 1, except for two documents at most, without changing either total."""
    active: list[int] = []
    draws = random.random(len(chance) + 3)
    for following in range(len(chance)):
        if _EPSILON < chance[following] < 1 - _EPSILON:
            active.append(following)
        if len(active) < 3:
            continue
        a, b, c = (sizes[i] for i in active)
        direction = (b - c, c - a, a - b) if not a == b == c else (1.0, -1.0, 0.0)
        up = down = np.inf
        for i, step in zip(active, direction):
            if step:
                to_one, to_zero = (1 - chance[i]) / abs(step), chance[i] / abs(step)
                up, down = min(up, to_one if step > 0 else to_zero), min(down, to_zero if step > 0 else to_one)
        move = up if draws[following] * (up + down) < down else -down
        for i, step in zip(active, direction):
            chance[i] = min(max(chance[i] + move * step, 0.0), 1.0)
        active = [i for i in active if _EPSILON < chance[i] < 1 - _EPSILON]


def _landed(chance: np.ndarray, sizes: np.ndarray, expected: float) -> np.ndarray:
    """The chances rounded, then changed one by one as long as that brings the words closer to ``expected``."""
    taken = chance.round()
    error = float(taken @ sizes) - expected
    while len(taken):
        changed = np.abs(error + np.where(taken > 0, -sizes, sizes))
        best = int(changed.argmin())
        if changed[best] >= abs(error):
            break
        taken[best] = 1 - taken[best]
        error = float(taken @ sizes) - expected
    return taken


def _balanced(block: pd.DataFrame) -> pd.DataFrame:
    """One block's documents with their chances moved; in a source's last block all are decided."""
    # Large documents are decided first, so that small ones are left for the end.
    block = block.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable", ignore_index=True)
    chance, sizes = block["chance"].to_numpy(copy=True), block["size"].to_numpy(np.float64)
    last = block["blocks"].iat[0] == 1
    moving = np.ones(len(block), bool)
    if not last:
        moving[np.linspace(0, len(block) - 1, RESERVE).astype(int)] = False
    seed = int(block["doc_id"].sum()) % 2**32
    moved = chance[moving]
    _moved(moved, sizes[moving], np.random.default_rng([seed, len(block)]))
    decided = (moved <= _EPSILON) | (moved >= 1 - _EPSILON)
    after = chance.copy()
    after[moving] = np.where(decided, moved.round(), moved)
    return block.assign(chance=_landed(after, sizes, float(chance @ sizes)) if last else after)


def mixed_documents(documents: DataFrame, total_share: float = 1.5, most: float = 2.0, weights: tuple = WEIGHTS) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``.

    ``size`` is the number of words, 0 for a null text.  ``copies`` is at most
    ``most``, rounded up.  A null source is a source of its own.  The same
    documents always give the same mix, however they are partitioned.  An empty
    table gives an empty result; other columns are ignored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(documents.select("doc_id", "source", size.alias("size")), "sizes")
    targets = stored(source_targets(sizes, total_share, most, weights), "targets")
    same = F.col("s.source").eqNullSafe(F.col("t.source"))
    whole = F.floor(F.col("ratio") + _EPSILON)
    open_ = sizes.alias("s").join(targets.alias("t"), same).select(
        "doc_id", "s.source", "size", whole.cast("int").alias("whole"),
        F.greatest(F.col("ratio") - whole, F.lit(0.0)).alias("chance"),
        F.ceil(F.col("n") / BLOCK).cast("long").alias("blocks"),
    )
    decided = None
    while True:
        blocks = open_.withColumn("block", F.pmod(F.xxhash64("doc_id", "blocks"), "blocks"))
        moved = stored(blocks.groupBy("source", "blocks", "block").applyInPandas(_balanced, blocks.schema), "mixing")
        undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
        done = moved.where(~undecided)
        decided = done if decided is None else decided.unionAll(done)
        left = moved.where(undecided)
        if left.isEmpty():
            break
        fewer = F.ceil(F.col("blocks") * (RESERVE + 2) / BLOCK).cast("long")
        open_ = left.drop("block").withColumn("blocks", fewer)
    copies = (F.col("whole") + F.col("chance")).cast("int")
    return decided.alias("s").join(targets.alias("t"), same).select(
        "doc_id", "s.source", "size", "source_size", "target", copies.alias("copies")
    )
