"""Packing documents into training sequences: best fit, then swaps between underfull sequences.

Texts become token ids; only documents longer than a sequence are cut.  The
pieces are dealt out evenly over shards of bounded size, and each shard packs
its own.  Best fit puts the pieces, longest first, into the sequence with the
least room that still takes them.  Local search then moves pieces between
underfull sequences, or exchanges them one for one or two for one; each step
raises the sum of squared fills, until sequences are empty or no step is left.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.storage import stored

CAPACITY = 4096
END_OF_DOCUMENT = 1
SHARD = 20_000
REMEMBERED = 800_000


#: Letters and signs that normalisation leaves alone, and how the tokenizer splits a text of them into runs.
_LETTERS, _SIGNS = "a-zß-öø-ÿ", r"!-/:-@\[-`{-~¡¿«»©®°€£§‘’“”„–—…•·"
_RUN = re.compile(f"'(?:s|t|re|ve|m|ll|d)|[{_LETTERS}]+|[0-9]|[{_SIGNS}]+")
_OTHER = re.compile(rf"[^{_LETTERS}{_SIGNS}0-9 \t-\r]|<\|")


class _RunIds:
    """Token ids by run, for a lower-casing tokenizer that marks the ends of runs and drops white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer, self._ids = Tokenizer.from_file(path), {}
        self._ends = np.zeros(self._tokenizer.get_vocab_size(), bool)
        for token, number in self._tokenizer.get_vocab().items():
            self._ends[number] = token.endswith("</w>")

    def _encoded(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _learn(self, runs: list[str]) -> None:
        """Store the ids of each run, from one call for all of them."""
        ids = self._encoded(" ".join(runs))
        ends = ((np.flatnonzero(self._ends[ids]) + 1) * ids.itemsize).tolist()
        data = ids.tobytes()
        self._ids.update((run, data[start:end]) for run, start, end in zip(runs, [0, *ends], ends))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        lower = [text.lower() for text in texts]
        split = [None if _OTHER.search(text) else _RUN.findall(text) for text in lower]
        if len(self._ids) > REMEMBERED:
            self._ids.clear()
        new = {run for runs in split if runs for run in runs}.difference(self._ids)
        if new:
            self._learn(list(new))
        known = self._ids.__getitem__
        return [
            self._encoded(text) if runs is None else np.frombuffer(b"".join(map(known, runs)), "<u4")
            for text, runs in zip(texts, split)
        ]


@lru_cache(maxsize=2)
def _run_ids(path: str) -> _RunIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return _RunIds(path)


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Each document's token ids, closed by an end mark, in pieces of at most ``capacity``.

    Gives ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``, the
    checksum of the piece's ids.  A null text counts as empty and gives one
    piece with only the end mark.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = _run_ids(tokenizer)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                rows = []
                for doc_id, ids in zip(part.column(0).to_pylist(), runs.encode(part.column(1).to_pylist())):
                    ids = np.append(ids, np.array([END_OF_DOCUMENT], "<u4"))
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        own = ids[start : start + capacity]
                        rows.append((doc_id, piece, start, len(own), zlib.crc32(own.tobytes())))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    source = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return source.mapInArrow(compute, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of indexes into ``lengths`` (in falling order), each piece in the fullest bin that takes it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms: list[int] = []
    for i, length in enumerate(lengths.tolist()):
        at = bisect_left(rooms, length)
        if at < len(rooms):
            room = rooms[at]
            number = by_room[room].pop()
            if not by_room[room]:
                del rooms[at]
        else:
            room, number = capacity, len(bins)
            bins.append([])
        bins[number].append(i)
        room -= length
        if room:
            if not by_room[room]:
                insort(rooms, room)
            by_room[room].append(number)
    return bins


def _exchange(giver: list[int], taker: list[int], room: int, size: list[int]) -> tuple[int, list[int]] | None:
    """A piece of ``giver``, and none, one or two of ``taker`` in return, that fill most of the taker's ``room``."""
    best, gained = None, 0
    theirs = sorted(taker, key=size.__getitem__)
    returns = [[], *([j] for j in theirs), *([j, k] for at, j in enumerate(theirs) for k in theirs[at + 1 :])]
    back = sorted((sum(size[j] for j in own), at) for at, own in enumerate(returns))
    for i in giver:
        at = bisect_left(back, (size[i] - room, 0))
        if at < len(back) and size[i] - back[at][0] > gained:
            best, gained = (i, returns[back[at][1]]), size[i] - back[at][0]
            if gained == room:
                break
    return best


def emptied_by_swaps(bins: list[list[int]], lengths: np.ndarray, capacity: int, partners: int = 64) -> list[list[int]]:
    """The same pieces in as many bins or fewer.

    While the free room could still save a bin, two of the ``partners``
    emptiest bins trade: the fuller one takes a piece, and gives back none, one
    or two that are shorter together.  Every step raises the sum of squared
    fills, so the search ends.
    """
    size = lengths.tolist()
    fill = [sum(size[i] for i in own) for own in bins]
    free = len(bins) * capacity - sum(fill)

    def step() -> bool:
        emptiest = sorted((b for b in range(len(bins)) if 0 < fill[b] < capacity), key=lambda b: (fill[b], b))[:partners]
        for at, low in enumerate(emptiest):
            for high in emptiest[at + 1 :]:
                found = _exchange(bins[low], bins[high], capacity - fill[high], size)
                if found:
                    piece, back = found
                    gain = size[piece] - sum(size[j] for j in back)
                    bins[low] = [x for x in bins[low] if x != piece] + back
                    bins[high] = [x for x in bins[high] if x not in back] + [piece]
                    fill[low] -= gain
                    fill[high] += gain
                    return True
        return False

    while free >= capacity and step():
        free = sum(capacity - own for own in fill if own)
    return [own for own in bins if own]


def _packed(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """One shard's pieces with ``bin`` and ``offset``."""
    pieces = pieces.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
    lengths = pieces["length"].to_numpy()
    bins = emptied_by_swaps(best_fit(lengths, capacity), lengths, capacity)
    number, offset = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
    for b, own in enumerate(bins):
        own = np.array(own)
        number[own] = b
        offset[own] = np.cumsum(lengths[own]) - lengths[own]
    return pieces.assign(bin=number, offset=offset)


def packed_sequences(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and its ``offset`` there.

    Pieces of a sequence follow each other without gaps from 0.  Repeated rows
    are packed as often as they occur; an empty table gives an empty result;
    other columns are ignored.
    """
    pieces = stored(token_pieces(documents, tokenizer, capacity), "pieces")
    shards = max(1, -(-pieces.count() // SHARD))
    # Dealt out in turn, not by a key, so that no id or length can fill one shard.
    dealt = pieces.repartition(shards).withColumn("shard", F.spark_partition_id())

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = [batch for batch in batches if len(batch)]
        if own:
            yield _packed(pd.concat(own), capacity)

    columns = ", ".join(f"{name} {kind}" for name, kind in dealt.dtypes)
    packed = dealt.mapInPandas(pack, f"{columns}, bin long, offset long")
    sequence = F.shiftleft(F.col("shard").cast("long"), 32) + F.col("bin")
    return packed.select(*pieces.columns, sequence.alias("sequence_id"), "offset")
