"""Words of a text as byte strings, and 64-bit hashes of runs of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

_FACTORS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64
)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in parts, so that what is computed for one part fits in memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def scrambled(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value sent to another one, all bits depending on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``length`` words (at most 5) of a text.

    Words are separated by ASCII white space; only A-Z are lower-cased.  A text
    with fewer words is one shingle, a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if len(words) < length:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), len(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    last = len(words) - length + 1
    total = np.zeros(last, np.uint64)
    for place in range(length):
        total += hashes[place : place + last] * _FACTORS[place]
    return np.unique(scrambled(total))
