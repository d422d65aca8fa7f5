"""Dropping lines that many documents share, such as notices, menus and footers.

Nearly all lines of a corpus occur once, and counting them exactly would move
them all.  So every line's hash first enters two Bloom filters of a fixed
size: the first holds what was seen once, the second what was seen again.  A
line that the second filter doesn't hold is certainly unique.  Only the
others, a small part, are shuffled by their key, to count the documents that
really hold them and to find where each occurs first.

Of the first filter, tasks send only the places that they touch, and each
block of the filter is put together by itself.  With very many different lines
the filters fill up: more lines than needed are then counted exactly, and the
result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.storage import stored
from marketbars.llm.words import slices

#: Bits of each filter: 16 MB go to every task, enough for about 50 million different lines.
FILTER_BITS = 2**27
#: Bits that one group puts together.
_BLOCK_BITS = 2**20


def line_keys(text: bytes | None) -> list[bytes]:
    """What makes lines equal: the line without white space at its ends, A-Z in lower case."""
    return [line.strip() for line in (text or b"").lower().split(b"\n")]


def filter_places(keys: list[bytes], filter_bits: int) -> np.ndarray:
    """Two places in a filter for each key, as two columns."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
    return np.stack([hashes % np.uint64(filter_bits), (hashes >> np.uint64(32)) % np.uint64(filter_bits)], 1).astype(np.int64)


def _touched(batches: Iterator[pa.RecordBatch], filter_bits: int) -> Iterator[pa.RecordBatch]:
    """By block of the filter, the places that lines of a batch touch: twice where two documents touch them."""
    for batch in slices(batches):
        keys = [key for text in batch.column(0) for key in set(line_keys(text.as_py())) if key]
        places, times = np.unique(filter_places(keys, filter_bits), return_counts=True)
        places = np.repeat(places, np.minimum(times, 2))
        blocks, starts = np.unique(places // _BLOCK_BITS, return_index=True)
        offsets = pa.array(np.append(starts, len(places)), pa.int32())
        inside = pa.array(places % _BLOCK_BITS, pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(blocks), pa.ListArray.from_arrays(offsets, inside)], ["block", "places"])


def _seen_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One block of the second filter, from all places touched in the block."""
    block, once, again = None, np.zeros(_BLOCK_BITS, bool), np.zeros(_BLOCK_BITS, bool)
    for batch in batches:
        block = batch.column(0)[0]
        for places in batch.column(1):
            own = places.values.to_numpy()
            again[own[once[own]]] = True
            again[own[1:][own[1:] == own[:-1]]] = True
            once[own] = True
    yield pa.RecordBatch.from_arrays([pa.array([block.as_py()]), pa.array([np.packbits(again).tobytes()])], ["block", "bits"])


def repeated_filter(texts: DataFrame, filter_bits: int = FILTER_BITS) -> np.ndarray:
    """The second Bloom filter: bits for all lines found in two documents or more; ``texts`` has one binary column."""
    touched = texts.mapInArrow(lambda batches: _touched(batches, filter_bits), "block long, places array<int>")
    bits = np.zeros(max(filter_bits, _BLOCK_BITS) // 8, np.uint8)
    for row in touched.groupBy("block").applyInArrow(_seen_again, "block long, bits binary").toLocalIterator():
        start = row["block"] * _BLOCK_BITS // 8
        bits[start : start + _BLOCK_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _suspects(texts: DataFrame, repeated: np.ndarray, filter_bits: int) -> DataFrame:
    """Lines that the second filter holds: their document, number and key, and whether the document has it for the first time."""
    repeated = texts.sparkSession.sparkContext.broadcast(repeated)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = repeated.value
        for batch in slices(batches):
            rows = []
            for doc_id, own, text in zip(*(column.to_pylist() for column in batch.columns)):
                keys, seen = line_keys(text), set()
                places = filter_places(keys, filter_bits)
                held = (bits[places >> 3] >> (7 - (places & 7)).astype(np.uint8) & 1).all(axis=1)
                for line in np.flatnonzero(held).tolist():
                    if keys[line]:
                        rows.append((doc_id, own, line, xxhash.xxh3_128_digest(keys[line]), keys[line] not in seen))
                        seen.add(keys[line])
            kinds = [pa.int64(), pa.binary(), pa.int64(), pa.binary(), pa.bool_()]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, kinds)], ["doc_id", "own", "line", "key", "first"]
            )

    return texts.mapInArrow(compute, "doc_id long, own binary, line long, key binary, first boolean")


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        kept, sizes, drops = [], [], []
        for text, dropped in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            lines, dropped = (text or b"").split(b"\n"), set(dropped or ())
            kept.append(b"\n".join(line for number, line in enumerate(lines) if number not in dropped))
            sizes.append(len(lines))
            drops.append(len(dropped))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(drops, pa.int64())],
            ["doc_id", "text", "n_lines", "n_dropped"],
        )


def without_shared_lines(
    documents: DataFrame, least_documents: int = 10, keep_first: bool = False, filter_bits: int = FILTER_BITS
) -> DataFrame:
    """All documents without the lines that ``least_documents`` or more of them hold.

    Lines are equal if they differ only in white space at their ends and in
    the case of A-Z; lines without anything else always stay.  With
    ``keep_first``, a shared line stays where it occurs first: in the smallest
    document id, in its first line.  ``filter_bits`` sets the size of each filter.

    Returns ``doc_id``, ``text`` (the other lines), ``n_lines`` (before) and
    ``n_dropped``.  A null text counts as one empty line.  Every row counts as
    a document, also if it repeats an id or a text.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    own = F.unhex(F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), text)))
    texts = documents.select(F.col("doc_id").cast("long"), own.alias("own"), text.cast("binary").alias("text"))
    repeated = repeated_filter(texts.select("text"), filter_bits)
    suspects = stored(_suspects(texts, repeated, filter_bits), "repeated-lines")
    shared = (
        suspects.groupBy("key")
        .agg(F.count_if("first").alias("documents"), F.min(F.struct("doc_id", "line")).alias("origin"))
        .where(F.col("documents") >= least_documents)
    )
    leaving = suspects.join(shared, "key")
    if keep_first:
        leaving = leaving.where(~F.struct("doc_id", "line").eqNullSafe(F.col("origin")))
    # Rows that repeat an id and its text lose the same lines.
    dropped = leaving.groupBy("own").agg(F.collect_set("line").alias("dropped"))
    result = texts.join(dropped, "own", "left").select("doc_id", "text", "dropped")
    result = result.mapInArrow(_without_lines, "doc_id long, text binary, n_lines long, n_dropped long")
    return result.withColumn("text", F.col("text").cast("string"))
