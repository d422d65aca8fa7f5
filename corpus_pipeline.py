"""From raw documents to packed training sequences.

Each stage is a function of (spark, documents, folder) that returns a table.
The stages run in order, and each reads what the one before has written:

1. quality rules reject poor documents;
2. one document of each group of near copies stays;
3. secrets in the texts are masked;
4. the sources are mixed to their target weights, repeating documents or leaving them out;
5. the documents are packed into sequences of tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.jaccard import similar_documents
from marketbars.llm.mixing import mixed_documents
from marketbars.llm.packing import packed_sequences
from marketbars.llm.quality import judged_documents
from marketbars.llm.secrets import find_secrets, masked
from marketbars.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality rules keep.

    Each row is judged by its own text, also where ids are missing or repeated.
    """
    own = F.struct(docs["doc_id"], F.xxhash64(docs["text"]))
    kept = judged_documents(docs.select(own.alias("doc_id"), "text")).where("kept").select("doc_id").distinct()
    return docs.join(kept, own == kept["doc_id"], "left_semi")


def _told_apart(docs: DataFrame) -> DataFrame:
    """``own``, an id for each text under each id, and the whole row as ``document``.

    It is the row's id, but for further texts under one id and for rows
    without an id, which get a hash.
    """
    digest = F.xxhash64(docs["text"])
    prints = docs.groupBy(docs["doc_id"].alias("shared")).agg(F.min(digest).alias("low"), F.max(digest).alias("high"))
    shared = stored(prints.where("shared is not null and low < high").select("shared", "low"), "shared-ids")
    further = F.shiftrightunsigned(F.xxhash64(docs["doc_id"], docs["text"], F.lit("further text")), 1)
    own = F.when(shared["low"] != digest, further).otherwise(F.coalesce(docs["doc_id"], F.xxhash64(docs["text"], F.lit("no id"))))
    document = F.struct(*(docs[name] for name in docs.columns))
    return docs.join(shared, docs["doc_id"] == shared["shared"], "left").select(own.alias("own"), document.alias("document"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies (5-word shingles, 0.8 or more).

    Documents without words are copies of nothing and stay.  Rows that repeat
    an id and its text are one document and stay once; different texts under
    one id are different documents.
    """
    rows = _told_apart(docs)
    groups = similar_documents(rows.select(F.col("own").alias("doc_id"), "document.text"), words=5, percent=80)
    first = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("rows"))
    first = stored(first, "first-of-group")
    single, repeated = (first.where(count).select("doc_id") for count in ("rows = 1", "rows > 1"))
    # Only rows that repeat an id need to meet.
    again = rows.join(repeated, rows["own"] == repeated["doc_id"], "left_semi")
    once = again.groupBy("own").agg(F.first("document").alias("document")).select("document.*")
    return rows.join(single, rows["own"] == single["doc_id"], "left_semi").select("document.*").unionAll(once)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    found = find_secrets(docs.select("text", F.struct("*").alias("document")))
    found = found.select("document", F.size("secrets").alias("found"), masked(F.col("text"), F.col("secrets")).alias("masked"))
    length = F.when(F.col("found") > 0, F.length("masked")).otherwise(F.col("document.n_chars")).cast("long")
    changed = {"text": F.col("masked"), "n_chars": length}
    return found.select(*(changed.get(name, F.col("document")[name]).alias(name) for name in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it.

    Rows of one source that share an id, or have none, share what the mix takes of them.
    """
    taken = mixed_documents(docs).groupBy("doc_id", "source").agg(F.avg("copies").alias("copies")).where("copies > 0")
    same = docs["doc_id"].eqNullSafe(taken["doc_id"]) & docs["source"].eqNullSafe(taken["source"])
    # A whole number stays as it is; a mean between two numbers becomes either, as often as it should.
    times = F.floor(taken["copies"] + F.rand(0)).cast("int")
    document = F.struct(*(docs[name] for name in docs.columns)).alias("document")
    return docs.join(taken, same).select(document, F.explode(F.array_repeat(F.lit(0), times))).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' pieces with their sequence and their place in it."""
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
