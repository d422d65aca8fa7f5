"""Importance resampling: drawing the documents that look most like a target collection.

A text's features are its runs of one to three words, hashed into 10,000
buckets.  A bucket's gain is the logarithm of how much more often it occurs in
the target than in the documents, as a whole number of thousandths; a
document's weight is the sum of the gains of its features.  Adding Gumbel
noise to the weights and taking the highest sums draws documents without
replacement in proportion to their importance.

Weights are summed bit by bit.  A document's bucket counts are written as
planes of 10,000 bits, one for each power of two, and so are the gains, whose
highest plane is negative (two's complement).  The number of places where a
plane of counts and a plane of gains both have a bit, times both planes'
powers, adds up to the exact weight, in whole numbers throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.storage import stored
from marketbars.llm.words import slices
from marketbars.operators.ordering import with_position

BUCKETS = 10_000
#: Buckets in a plane, filled up to whole 64-bit words.
_WIDTH = -(-BUCKETS // 64) * 64
#: Digits, letters and all bytes beyond ASCII belong to words; A-Z become a-z, all else becomes a space.
_WORD_BYTES = bytes(
    byte + 32 if 0x41 <= byte <= 0x5A else byte if 0x30 <= byte <= 0x39 or 0x61 <= byte <= 0x7A or byte >= 0x80 else 0x20
    for byte in range(256)
)


def _features(text: bytes | None) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of one to three words."""
    words = (text or b"").translate(_WORD_BYTES).split()
    spaced = [b" " + word for word in words]
    # A checksum can be carried on from where a shorter run has ended.
    single = list(map(crc32, words))
    double = list(map(crc32, spaced[1:], single))
    triple = list(map(crc32, spaced[2:], double))
    return len(words), np.array(single + double + triple, np.int64) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket; ``texts`` has one column of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(_features(text.as_py())[1], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    (text,) = texts.columns
    counted = texts.select(F.col(text).cast("string").cast("binary")).mapInArrow(count, "bucket long, n long")
    total = np.zeros(BUCKETS, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more likely each bucket is in the target, one added to every count."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array(
        [math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target))) for s, t in zip(source, target)],
        np.int64,
    )


def _planes(values: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    return np.packbits(values.astype(np.uint8), axis=-1).view(np.uint64)


def gain_planes(gains: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The power that each plane of gains stands for, the last one negative, and its bits."""
    wide = np.zeros(_WIDTH, np.int64)
    wide[:BUCKETS] = gains
    top = int(np.abs(gains).max()).bit_length()
    return [(-(1 << bit) if bit == top else 1 << bit, _planes(wide >> bit & 1)) for bit in range(top + 1)]


def sliced_sums(counts: np.ndarray, planes: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """For each row of bucket counts, the sum of counts times gains."""
    sums, rows, power = np.zeros(len(counts), np.int64), np.arange(len(counts)), 1
    while len(rows):
        bits = _planes(counts & 1)
        for gain, plane in planes:
            sums[rows] += power * gain * np.bitwise_count(bits & plane).sum(axis=1, dtype=np.int64)
        counts, power = counts >> 1, power * 2
        more = counts.any(axis=1)
        rows, counts = rows[more], counts[more]
    return sums


def document_weights(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every document."""
    planes = gain_planes(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            found = [_features(text.as_py()) for text in batch.column(1)]
            places = np.concatenate([row * _WIDTH + buckets for row, (_, buckets) in enumerate(found)])
            counts = np.bincount(places, minlength=len(found) * _WIDTH).reshape(-1, _WIDTH)
            columns = [[words for words, _ in found], [len(buckets) for _, buckets in found], sliced_sums(counts, planes)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(column, pa.int64()) for column in columns)],
                ["doc_id", "n_words", "n_features", "weight"],
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    return texts.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def resampled_documents(
    documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42
) -> DataFrame:
    """Every document's weight and noisy score, and its rank if it is drawn.

    ``target`` has a column ``text``.  Of the documents with ``least_words``
    words or more, ``percent`` in a hundred are drawn: those with the highest
    scores, ties to the smaller id.  The noise depends on ``seed`` and the id
    alone, so that reruns agree.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``
    (null if not drawn).  Null and empty texts have no features and weigh 0.
    Rows that repeat an id count each; rows without an id share one noise.
    Other columns are ignored, and an empty table gives an empty result.
    """
    gains = bucket_gains(bucket_counts(documents.select("text")), bucket_counts(target.select("text")))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / F.lit(2.0**32)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    weights = document_weights(documents, gains).withColumn("score", F.col("weight") + noise)
    weights = stored(weights, "weights")
    long_enough = F.col("n_words") >= least_words
    drawn = percent * weights.where(long_enough).count() // 100
    ranked = with_position(weights.where(long_enough), [F.desc("score"), F.asc("doc_id")], "rank")
    result = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*result, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).unionAll(
        weights.where(~long_enough).select(*result, F.lit(None).cast("long"))
    )
