"""Exact top-k inner products: vectors by falling length, in rotated coordinates, pruned by Cauchy-Schwarz bounds.

The vectors are rotated onto the singular directions of the whole table, so
that a few leading coordinates carry most of every inner product.  The lengths
of what is left bound the rest.  The longest vectors go first and give each
query a score that its top k must reach; blocks and vectors whose bound stays
below it are skipped.  Scores are computed from the whole-number coordinates,
so that the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.llm.storage import stored

SCALE = 1024
#: Vectors a block, and queries a block.
BLOCK, QUERIES = 1024, 1024
LEADING = 16


def whole_vectors(embeddings: DataFrame, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``id`` and ``v``, the coordinates times 1024 rounded down, of the vectors with only finite coordinates."""
    values = F.transform(F.col(column), lambda x: x.cast("double"))
    finite = F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("x", lambda x: F.floor(x * SCALE).cast("double"))
    rows = embeddings.select(F.col(id_column).cast("long").alias("id"), values.alias("x"))
    return rows.where(F.col("x").isNotNull() & finite).select("id", whole.alias("v"))


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """The singular directions of all vectors, from their sums of products: a table of ``width`` squared numbers."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            matrix = _matrix(batch["v"], width)
            total += matrix.T @ matrix
        yield pd.DataFrame({"i": np.arange(width), "sums": list(total)})

    rows = vectors.select("v").mapInPandas(products, "i int, sums array<double>")
    sums = rows.select("i", F.posexplode("sums").alias("j", "x")).groupBy("i", "j").agg(F.sum("x").alias("x")).collect()
    total = np.zeros((width, width))
    for i, j, x in sums:
        total[i, j] = x
    total = (total + total.T) / 2
    return np.linalg.eigh(total / max(1.0, np.abs(total).max()))[1][:, ::-1].copy()


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with zeros."""
    if len(vectors) and vectors.map(len).eq(width).all():
        return np.stack(vectors.to_numpy())
    matrix = np.zeros((len(vectors), width))
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector
    return matrix


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def _exact(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers; exact in doubles below 2**53, in 64-bit whole numbers beyond."""
    if len(queries) and len(vectors) and np.abs(queries).max() * np.abs(vectors).max() * queries.shape[1] >= 2**53:
        return queries.astype(np.int64) @ vectors.astype(np.int64).T
    return np.rint(queries @ vectors.T).astype(np.int64)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each query the ``k`` vectors with the highest inner product: ``query_id``, ``rank``, ``id``, ``score``.

    Both tables have ``id`` and ``v`` (see ``whole_vectors``).  A query isn't
    compared with the row that has its own id.  Rows of ``queries`` that repeat
    an id are one query; in ``vectors`` every row counts.  Ties go to the smaller id;
    vectors of different lengths are compared as if filled up with zeros; with
    fewer than ``k`` vectors all are returned.  An empty table gives an empty result.
    """
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    vectors = stored(vectors.select("id", "v", length.alias("length")), "vectors")
    size = vectors.agg(F.count("*"), F.max(F.size("v"))).first()
    width = max(1, size[1] or 1)
    rotation = _rotation(vectors, width)
    lead = min(LEADING, width)

    # Blocks of falling length, cut at quantiles: the first holds the longest vectors.
    count = max(1, -(-size[0] // BLOCK))
    cuts = vectors.stat.approxQuantile("length", [1 - i / count for i in range(1, count)], 1 / (4 * count)) if count > 1 else []
    cuts = sorted(set(cuts)) or [0.0]
    # The number of cuts up to a length, found by binary search.
    up_to = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="length", outputCol="_cuts")

    def with_range(rows: DataFrame) -> DataFrame:
        """The range that a vector of this ``length`` belongs to; longer ones are in the same range or before it."""
        return up_to.transform(rows).withColumn("range", (len(cuts) - F.col("_cuts")).cast("int")).drop("_cuts")

    ranged = stored(with_range(vectors), "vector-ranges")
    # Many vectors can have one length: each range is dealt out over as many blocks as it needs.
    sizes = ranged.groupBy("range").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    before = F.sum("parts").over(Window.orderBy("range")) - F.col("parts")
    sizes = stored(sizes.select("range", "parts", before.alias("before")), "range-sizes")
    count = sizes.agg(F.sum("parts")).first()[0] or 1
    number = F.col("before") + F.pmod(F.xxhash64("id"), "parts")
    blocks = stored(ranged.join(sizes, "range").select("id", "v", "length", number.alias("block")), "vector-blocks")
    queries = stored(queries.select("id", "v", length.alias("own_length")).dropDuplicates(["id"]), "queries")
    groups = max(1, -(-queries.count() // QUERIES))
    dealt = F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")

    def search(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if own.empty or others.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        others = others.sort_values(["length", "id"], ascending=[False, True], ignore_index=True)
        matrix, wanted = _matrix(others["v"], width), _matrix(own["v"], width)
        ids, own_ids, lengths = others["id"].to_numpy(), own["id"].to_numpy(), others["length"].to_numpy()
        floor = own["least"].to_numpy(np.float64, copy=True)
        turned, asked_turned = matrix @ rotation, wanted @ rotation
        rest = np.sqrt((turned[:, lead:] ** 2).sum(1))
        asked_rest, asked_length = np.sqrt((asked_turned[:, lead:] ** 2).sum(1)), np.sqrt((wanted**2).sum(1))
        found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for start in range(0, len(ids), 1024):
            part = slice(start, start + 1024)
            slack = 1e-9 * asked_length * lengths[start] + 0.5
            open_ = np.flatnonzero(asked_length * lengths[start] + slack >= floor)
            if not len(open_):
                break
            bound = asked_turned[open_, :lead] @ turned[part, :lead].T + np.outer(asked_rest[open_], rest[part])
            near = bound + slack[open_, None] >= floor[open_, None]
            columns = np.flatnonzero(near.any(0))
            scores = _exact(wanted[open_], matrix[part][columns])
            for i, (query, row) in enumerate(zip(open_, scores)):
                taken = columns[near[i, columns]]
                chosen = near[i, columns] & (ids[part][columns] != own_ids[query])
                taken = columns[chosen] + start
                old_ids, old_scores = found.get(query, (np.zeros(0, np.int64), np.zeros(0, np.int64)))
                all_ids, all_scores = np.append(old_ids, ids[taken]), np.append(old_scores, row[chosen])
                best = _best(all_ids, all_scores, k)
                found[query] = all_ids[best], all_scores[best]
                if len(best) == k:
                    floor[query] = max(floor[query], float(all_scores[best[-1]]))
        parts = [pd.DataFrame({"query_id": own_ids[query], "id": i, "score": s}) for query, (i, s) in found.items()]
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "id": [], "score": []})

    def searched(questions: DataFrame) -> DataFrame:
        """Every query against the blocks of vectors from its ``low`` to its ``high``."""
        spread = questions.withColumn("block", F.explode(F.sequence("low", "high")))
        # A block of vectors goes once to every group of queries that needs it; both are counted, never single pairs.
        needed = spread.select(F.col("queries").alias("asking"), F.col("block").alias("wanted")).distinct()
        copies = blocks.join(needed, F.col("block") == F.col("wanted")).select("*", F.col("asking").alias("queries"))
        return (
            spread.groupBy("queries", "block")
            .cogroup(copies.groupBy("queries", "block"))
            .applyInPandas(search, "query_id long, id long, score long")
        )

    none = F.lit(float("-inf"))
    bounds = lambda low, high: {"low": F.lit(low).cast("long"), "high": F.lit(high).cast("long")}
    first = stored(searched(queries.withColumns({"queries": dealt, "least": none, **bounds(0, 0)})), "top-first")
    if count > 1:
        least = first.groupBy(F.col("query_id").alias("id")).agg(
            F.when(F.count("*") >= k, F.min("score").cast("double")).otherwise(none).alias("least")
        )
        # Vectors shorter than this can't reach a query's score; their ranges are left out before anything is copied.
        shortest = F.when(F.col("least") > 0, (F.col("least") - 1) / F.col("own_length") * (1 - 1e-9)).otherwise(0.0)
        bounded = queries.join(least, "id", "left").fillna(float("-inf"), ["least"]).withColumn("length", shortest)
        ranges = vectors.sparkSession.range(len(cuts) + 1).select(F.col("id").cast("int").alias("range"))
        ends = F.max(F.col("before") + F.col("parts") - 1).over(Window.orderBy("range"))  # a range may be empty
        last = ranges.join(sizes, "range", "left").select("range", ends.cast("long").alias("high"))
        reach = with_range(bounded).join(last, "range").where("high > 0").withColumn("low", F.lit(1).cast("long"))
        # Queries that need about as many blocks share a group, so that a group is sent little that only one of them needs.
        reach = reach.withColumn("queries", F.floor(F.log2("high")).cast("int") * groups + dealt)
        first = first.unionAll(searched(reach))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return first.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
