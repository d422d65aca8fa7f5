"""Fixity audit of archived web records: Merkle trees over offset ranges, compared from the roots down.

Each replica of an archive file gets a tree.  A leaf covers the records that
start in one range of offsets, a node the ranges of its children, the root the
file.  Only the children of nodes that differ between the replicas are looked
at, and in the end only the records of ranges that differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.storage import stored

RANGE, CHILDREN = 2**18, 16


def record_hashes(records: DataFrame) -> DataFrame:
    """``archive``, ``offset``, ``hash`` and the leaf ``node`` of each record (``archive``, ``offset``, ``content``).

    Repeated rows count once.  A null archive or offset is a place of its own; a null content has its own hash.
    """
    content = F.coalesce(F.sha2(F.col("content"), 256), F.lit("none"))
    node = F.floor(F.coalesce("offset", F.lit(-1)) / RANGE).cast("long")
    return records.select("archive", "offset", content.alias("hash"), node.alias("node")).distinct()


def tree(hashes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes of every level, leaves first: ``archive``, ``node``, ``hash``.

    A leaf holds at most the records that fit into its range, an inner node ``CHILDREN`` hashes.
    """
    place = F.concat_ws(":", F.coalesce(F.col("offset").cast("string"), F.lit("-")), "hash")
    level = hashes.groupBy("archive", "node").agg(F.sha2(F.array_join(F.array_sort(F.collect_list(place)), ","), 256).alias("hash"))
    found = [stored(level, "tree-leaves")]
    for _ in range(levels):
        child = F.concat_ws(":", F.col("node").cast("string"), "hash")
        parent = found[-1].select("archive", F.floor(F.col("node") / CHILDREN).cast("long").alias("node"), child.alias("child"))
        level = parent.groupBy("archive", "node").agg(
            F.sha2(F.array_join(F.array_sort(F.collect_list("child")), ","), 256).alias("hash")
        )
        found.append(stored(level, "tree-level"))
    return found


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """The keys whose hashes differ, with the hash on either side, null where there is none."""
    same = F.lit(True)
    for key in keys:
        same = same & F.col(f"l.{key}").eqNullSafe(F.col(f"r.{key}"))
    joined = left.alias("l").join(right.alias("r"), same, "full_outer")
    # A null key is a key, so a side is missing where its hash is.
    chosen = [F.when(F.col("l.hash").isNotNull(), F.col(f"l.{key}")).otherwise(F.col(f"r.{key}")).alias(key) for key in keys]
    return joined.where(~F.col("l.hash").eqNullSafe(F.col("r.hash"))).select(
        *chosen, F.col("l.hash").alias("hash"), F.col("r.hash").alias("replica_hash")
    )


def damaged_records(records: DataFrame, replica: DataFrame) -> DataFrame:
    """The places where a replica departs from the records.

    Gives ``archive``, ``offset``, both hashes and ``damage``: "missing" where
    only ``records`` has a record, "added" where only the replica has one,
    "altered" where the contents differ.  If a place holds several records in
    either table, each one is compared with each.  Two empty tables, like any
    two equal ones, give an empty result.
    """
    hashes = [stored(record_hashes(table), "record-hashes") for table in (records, replica)]
    largest = max(table.agg(F.max("node")).first()[0] or 0 for table in hashes)
    levels = 0
    while largest >= CHILDREN**levels:
        levels += 1
    trees = [tree(table, levels) for table in hashes]

    suspects = None
    for left, right in zip(*(reversed(levels_) for levels_ in trees)):
        if suspects is not None:
            parent = F.floor(F.col("c.node") / CHILDREN) == F.col("p.node")
            under = parent & F.col("c.archive").eqNullSafe(F.col("p.archive"))
            left, right = (side.alias("c").join(suspects.alias("p"), under, "left_semi") for side in (left, right))
        suspects = stored(_differing(left, right, ["archive", "node"]).select("archive", "node"), "suspects")

    within = F.col("h.archive").eqNullSafe(F.col("p.archive")) & (F.col("h.node") == F.col("p.node"))
    left, right = (side.alias("h").join(suspects.alias("p"), within, "left_semi") for side in hashes)
    damage = F.when(F.col("replica_hash").isNull(), "missing").when(F.col("hash").isNull(), "added").otherwise("altered")
    return _differing(left, right, ["archive", "offset"]).withColumn("damage", damage)
