"""Jobs over the tables of a folder, one for each operator: functions of (spark, folder) that return a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm import extraction, importance, jaccard, line_dedup, mixing, packing, quality, secrets, token_counts, topk


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by known form, a digest of the known spans, and all spans."""
    found = secrets.find_secrets(_read(spark, folder, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda span: span["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long")
    written = lambda spans: F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ","
    )
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(written(known), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packed_sequences(_read(spark, folder, "documents"), tokenizer)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text counts and whether the quality rules keep it."""
    return quality.judged_documents(_read(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix of sources takes from every document."""
    return mixing.mixed_documents(_read(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies: 4-word shingles, Jaccard similarity of 0.85 or more."""
    return jaccard.similar_documents(_read(spark, folder, "documents"))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.token_counts(_read(spark, folder, "documents"), model)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector the ten others with the highest inner product."""
    vectors = topk.whole_vectors(_read(spark, folder, "embeddings"))
    found = topk.top_inner_products(vectors, vectors.where("id % 100 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extraction.extracted_pages(_read(spark, folder, "pages"))


def lines_kept(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten documents or more share: counts and a digest of what is left."""
    kept = line_dedup.without_shared_lines(_read(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the twentieth that is drawn by it."""
    return importance.resampled_documents(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
