"""Token counts under a unigram model, computed once per shared prefix of the words.

A word's best segmentation is built from left to right: the best score of a
prefix depends only on shorter prefixes.  The distinct words of a batch form a
trie, and walking them in sorted order visits it depth first, so that the scores
of a shared prefix are computed once and only the branch from the word before is
kept.  The count at a word's end is stored for later batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import inf, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REMEMBERED = 1_000_000
WORD_START = "▁"


class UnigramCounts:
    """Number of tokens in the most probable segmentation of a word.

    ``scores`` gives the log-probability of each piece.  A character that no
    piece covers costs its UTF-8 bytes, each with the score ``unknown``.  Of
    equally probable segmentations the one with fewer tokens counts.
    """

    def __init__(self, scores: dict[str, float], unknown: float):
        # Every ending of a piece, so that the search for pieces that end at a place stops early.
        self._endings = {piece[start:]: -inf for piece in scores for start in range(len(piece))} | scores
        self._unknown = unknown
        self._counts: dict[str, int] = {}

    def _learn(self, words: set[str]) -> None:
        piece_score, unknown = self._endings.get, self._unknown
        # The best score of each prefix of the current word, and its number of tokens.
        scores, tokens, before = [0.0], [0], ""
        for word in sorted(words):
            shared = 1
            for one, other in zip(before, word):
                if one != other:
                    break
                shared += 1
            del scores[shared:], tokens[shared:]
            for end in range(shared, len(word) + 1):
                last = word[end - 1]
                size = 1 if last < "\x80" else len(last.encode("utf-8", "surrogatepass"))
                best, fewest = scores[-1] + size * unknown, tokens[-1] + size
                for start in range(end - 1, -1, -1):
                    score = piece_score(word[start:end])
                    if score is None:
                        break
                    score += scores[start]
                    if score > best or score == best and tokens[start] + 1 < fewest:
                        best, fewest = score, tokens[start] + 1
                scores.append(best)
                tokens.append(fewest)
            before = word
            self._counts[word] = tokens[-1]

    def count(self, texts: list[list[str]]) -> list[int]:
        """The number of tokens of each list of words."""
        words = set().union(*texts)
        if len(self._counts) + len(words) > REMEMBERED:
            self._counts.clear()
        self._learn(words.difference(self._counts))
        return [sum(map(self._counts.__getitem__, own)) for own in texts]


@lru_cache(maxsize=2)
def unigram_counts(model: str) -> UnigramCounts:
    """Counts with the pieces of a SentencePiece model file.

    A piece's probability is taken from its rank by Zipf's law, for these files
    list the more frequent pieces first but give no probabilities.
    """
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=model)
    usual = [i for i in range(pieces.get_piece_size()) if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]
    total = sum(1 / rank for rank in range(1, len(usual) + 1))
    scores = {pieces.id_to_piece(i): -log(rank * total) for rank, i in enumerate(usual, 1)}
    return UnigramCounts(scores, -log(10 * len(usual) * total))


def token_counts(documents: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of each document's whole text.

    Words are separated by ASCII white space and each starts with a word mark.
    A null text has none.  Repeated rows get equal results; an empty table gives
    an empty result; other columns are ignored.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = unigram_counts(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                words = [list(map(WORD_START.__add__, filter(None, text.split(" ")))) for text in part.column(1).to_pylist()]
                columns = [part.column(0), pa.array(map(len, words), pa.int64()), pa.array(counts.count(words), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_tokens"])

    text = F.translate(F.coalesce("text", F.lit("")), "\t\n\x0b\f\r", " " * 5)
    return documents.select(F.col("doc_id").cast("long"), text).mapInArrow(compute, "doc_id long, n_words long, n_tokens long")
