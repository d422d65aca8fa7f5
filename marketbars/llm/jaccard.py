"""Exact Jaccard similarity join of documents on their word shingles.

Jaccard distance is a metric, so a document's distance to a pivot bounds its
distance to everything else near that pivot.  In running text, though, almost
every document lies at distance 1 from any pivot, where the triangle
inequality says nothing.  The join therefore first forms regions of documents
that can be close at all, and uses pivots inside them:

1. Equal shingle sets become one node.
2. The hash space is cut into more parts than two linked sets can differ in
   elements, so linked sets agree in at least one part that is not empty.
   Sets with an equal part form a region; its smallest node is the pivot.
3. Every node is compared with its pivot.  Links found there already join most
   of a large family of near copies.
4. Only nodes of one region that are still in different components are compared
   with each other, and only inside the window that the triangle inequality
   leaves around their distance to a shared pivot.  A parity sketch, whose
   Hamming distance never exceeds the number of differing shingles, discards
   most other pairs before any set is read.

The components are exact.  The links are not all found: two sets that are
already in one component are never compared, so the join can't say how many
links a document has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.llm.components import connected_components
from marketbars.llm.storage import stored
from marketbars.llm.words import scrambled, shingle_set, slices

_NARROW, _WIDE = 512, 4096
#: How often a set with too many empty parts is cut.
_CUTS = 4
#: Size of the bit map that tells which texts to read again: 4 MB.
_FILTER_BITS = 2**25


def _reach(size: int, percent: int) -> int:
    """The largest size of a set that can be linked with a set of ``size``."""
    return size * 100 // percent


@lru_cache(maxsize=None)
def _levels(percent: int) -> list[tuple[int, int, int]]:
    """For each range of set sizes: its first size, the most elements a link may differ in, and the parts to cut.

    A set's partners lie in its own range and the two beside it.
    """
    levels, start = [], 1
    while start < 2**40:
        following = _reach(start, percent) + 1
        both = following - 1 + _reach(following - 1, percent)
        differing = both * (100 - percent) // (100 + percent)
        levels.append((start, differing, differing + 2 + differing // 10 if differing else 0))
        start = following
    return levels


@lru_cache(maxsize=None)
def _edges(parts: int) -> np.ndarray:
    return np.array([place * 2**64 // parts for place in range(1, parts)], np.uint64)


def _part_hashes(shingles: np.ndarray, level: int, differing: int, parts: int, percent: int) -> np.ndarray:
    """Hashes of parts of the set, of which two linked sets that differ in up to ``differing`` shingles share one.

    At least ``parts - differing`` parts are equal in both sets.  If one of the
    sets has fewer empty parts, an equal part is not empty.  Otherwise both are
    cut again in another way, and at last both give the first shingles of
    their order, more than can be missing in the other set.  So no hash ever
    stands for an empty part, which unrelated sets would share.
    """
    found = []
    for attempt in range(_CUTS):
        cut = np.sort(scrambled(shingles + np.uint64(attempt))) if attempt else shingles
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scrambled(cut), dtype=np.uint64)])
        ends = np.concatenate([[0], np.searchsorted(cut, _edges(parts)), [len(cut)]])
        filled = ends[1:] > ends[:-1]
        place = np.arange(parts, dtype=np.uint64) + np.uint64(level << 40 | attempt << 56)
        found.append(scrambled(sums[ends[1:]] - sums[ends[:-1]] + scrambled(place))[filled])
        if parts - filled.sum() < parts - differing:
            return np.concatenate(found)
    missing = len(shingles) * (100 - percent) // 100
    return np.concatenate([*found, scrambled(shingles[: missing + 1] + np.uint64(_CUTS))])


def _signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the set's parts at its own level and the one below."""
    levels = _levels(percent)
    own = int(np.searchsorted([level[0] for level in levels], len(shingles), "right")) - 1
    found = [np.zeros(0, np.uint64)]
    for level in (own, own - 1):
        if level >= 0 and levels[level][2]:
            found.append(_part_hashes(shingles, level, *levels[level][1:], percent))
    return np.concatenate(found)


def _parities(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """4096 bits, each telling whether an odd number of shingles fell into its cell, and the same folded to 512."""
    cells = np.bincount((shingles % np.uint64(_WIDE)).astype(np.int64), minlength=_WIDE) & 1
    folded = cells.reshape(-1, _NARROW).sum(0) & 1
    return tuple(np.packbits(bits.astype(np.uint8)).view(np.int64) for bits in (folded, cells))


def _digests(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that tell sets apart."""
    return tuple(int(np.sum(scrambled(shingles ^ np.uint64(salt)), dtype=np.uint64).view(np.int64)) for salt in (1, 2))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(array) for array in arrays])]).astype(np.int32)
    values = np.concatenate([np.zeros(0, np.int64), *(array.view(np.int64) for array in arrays)])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _fingerprints(texts: DataFrame, words: int) -> DataFrame:
    """Size, digest and parity sketches of each document's shingle set."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_set(text.as_py(), words) for text in batch.column(1)]
            digests = [_digests(own) for own in sets]
            sketches = [_parities(own) for own in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(own) for own in sets], pa.int64()),
                    *(pa.array([digest[i] for digest in digests], pa.int64()) for i in (0, 1)),
                    *(_lists([sketch[i] for sketch in sketches]) for i in (0, 1)),
                ],
                ["doc_id", "n_shingles", "digest", "digest2", "narrow", "wide"],
            )

    return texts.mapInArrow(
        compute, "doc_id long, n_shingles long, digest long, digest2 long, narrow array<long>, wide array<long>"
    )


def _parts(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``digest`` and ``parts`` of each shingle set, once for all its copies that a task reads."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches):
            found = {}
            for text in batch.column(1):
                own = shingle_set(text.as_py(), words)
                digest = _digests(own)[0]
                if len(own) and digest not in seen:
                    seen.add(digest)
                    found[digest] = _signatures(own, percent)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), _lists(list(found.values()))], ["digest", "parts"])

    return texts.mapInArrow(compute, "digest long, parts array<long>")


def _sets_of(texts: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``node`` and ``shingles`` of the documents whose ids are in ``wanted``.

    A bit map of the wanted ids' hashes, of fixed size, goes to all tasks and
    spares most other texts; the join then leaves exactly the wanted ones.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(_FILTER_BITS))
    places = wanted.select(place.alias("place"))
    rows = (
        places.groupBy(F.bitmap_bucket_number("place").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
        .collect()
    )
    # Place p is in bucket (p - 1) // 32768 + 1 at bit (p - 1) % 32768; place 0 is in bucket 0 at bit 0.
    bits = {row["bucket"]: bytes(row["bits"]) for row in rows}

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, sets = [], []
            for doc_id, text, bucket, bit in zip(*batch.columns):
                map_ = bits.get(bucket.as_py())
                if map_ and map_[bit.as_py() >> 3] >> (bit.as_py() & 7) & 1:
                    ids.append(doc_id.as_py())
                    sets.append(shingle_set(text.as_py(), words))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), _lists(sets)], ["node", "shingles"])

    placed = texts.select("doc_id", "text", F.bitmap_bucket_number(place), F.bitmap_bit_position(place))
    sets = placed.mapInArrow(compute, "node long, shingles array<long>")
    return sets.join(wanted.withColumnRenamed("doc_id", "node"), "node", "left_semi").dropDuplicates(["node"])


def _apart(sketch: str, percent: int) -> Column:
    """True for pairs ``a``, ``b`` whose parity sketches differ in more cells than linked sets can differ in shingles."""
    size = (_WIDE if sketch == "wide" else _NARROW) // 64
    cells = sum((F.bit_count(F.col(f"a.{sketch}")[i].bitwiseXOR(F.col(f"b.{sketch}")[i])) for i in range(size)), F.lit(0))
    return cells * (100 + percent) > (F.col("a.n_shingles") + F.col("b.n_shingles")) * (100 - percent)


def _compared(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``a``, ``b``, the sizes of the intersection and the union, for the pairs that sketches can't tell apart."""
    sketched = nodes.select("node", "n_shingles", "wide")
    close = (
        pairs.join(sketched.alias("a"), F.col("a") == F.col("a.node"))
        .join(sketched.alias("b"), F.col("b") == F.col("b.node"))
        .where(~_apart("wide", percent))
        .select("a", "b")
    )
    close = stored(close, "close-pairs")
    wanted = close.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(_sets_of(texts, wanted, words), "sets")
    shared = F.size(F.array_intersect("_a", "_b"))
    compared = (
        close.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("_a")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("_b")), "b")
        .select("a", "b", shared.alias("shared"), (F.size("_a") + F.size("_b") - shared).alias("total"))
    )
    return stored(compared, "compared")


def similar_documents(documents: DataFrame, id_column: str = "doc_id", words: int = 4, percent: int = 85) -> DataFrame:
    """Groups of documents whose shingle sets are linked by a Jaccard similarity of ``percent`` or more.

    Returns for each document its id (``doc_id``), ``n_shingles`` and
    ``component_id``: the smallest id that it reaches over links, its own
    included.  Texts that are null or without words have no shingles and link
    with nothing.  Repeated rows get equal results; other columns are ignored.
    An empty table gives an empty result.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col("text").cast("string"))
    prints = stored(_fingerprints(texts, words), "fingerprints")
    alike = ["digest", "digest2", "n_shingles"]
    nodes = prints.where("n_shingles > 0").groupBy(*alike).agg(
        F.min("doc_id").alias("node"), F.first("narrow").alias("narrow"), F.first("wide").alias("wide")
    )
    nodes = stored(nodes, "nodes")

    same_part = Window.partitionBy("part")
    regions = (
        _parts(texts, words, percent)
        .select("digest", F.explode("parts").alias("part"))
        .withColumns({"first": F.min("digest").over(same_part), "last": F.max("digest").over(same_part)})
        .where("first < last")
        .join(nodes.select("digest", "node"), "digest")
        .select("part", "node")
        .distinct()
    )
    regions = stored(regions, "regions")

    pivots = regions.groupBy("part").agg(F.min("node").alias("pivot"))
    nearest = stored(regions.join(pivots, "part").groupBy("node").agg(F.min("pivot").alias("pivot")), "pivots")
    linked = F.col("shared") * 100 >= F.col("total") * percent
    stars = nearest.where("pivot < node").select(F.col("node").alias("a"), F.col("pivot").alias("b"))
    to_pivot = _compared(stars, nodes, texts, words, percent)
    found = to_pivot.where(linked).select("a", "b")
    distance = to_pivot.select(F.col("a").alias("node"), (1 - F.col("shared") / F.col("total")).alias("distance"))
    placed = (
        nearest.join(connected_components(found), "node", "left")
        .join(distance, "node", "left")
        .join(nodes.select("node", "n_shingles", "narrow"), "node")
        .withColumn("component", F.coalesce("component", "node"))
        .withColumn("distance", F.when(F.col("node") == F.col("pivot"), 0.0).otherwise(F.col("distance")))
    )
    placed = stored(placed, "placed")

    components = regions.join(placed.select("node", "component"), "node").groupBy("part")
    mixed = components.agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_regions = regions.join(mixed, "part", "left_semi").join(placed, "node")
    open_regions = stored(open_regions, "open-regions")
    # Where a distance isn't known, the sketches have already shown that it is too large to link.
    within = (F.col("a.pivot") != F.col("b.pivot")) | F.coalesce(
        F.abs(F.col("a.distance") - F.col("b.distance")) <= 1 - percent / 100 + 1e-9, F.lit(True)
    )
    small, large = F.least("a.n_shingles", "b.n_shingles"), F.greatest("a.n_shingles", "b.n_shingles")
    rest = (
        open_regions.alias("a")
        .join(
            open_regions.alias("b"),
            (F.col("a.part") == F.col("b.part"))
            & (F.col("a.node") > F.col("b.node"))
            & (F.col("a.component") != F.col("b.component"))
            & within
            & (small * 100 >= large * percent)
            & ~_apart("narrow", percent),
        )
        .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
        .distinct()
    )
    links = found.unionAll(_compared(rest, nodes, texts, words, percent).where(linked).select("a", "b"))
    of_node = nodes.join(connected_components(links), "node", "left").select(
        *alike, F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(of_node, alike, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
