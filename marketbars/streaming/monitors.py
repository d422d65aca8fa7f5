"""Continuous monitors over the landing folder with Structured Streaming.

No watermark is used: the monitors must count late rows, so their state
keeps one entry per group (fetch, ticker or landing sequence).  Use the
RocksDB state store provider for large feeds.  Aggregating monitors run in
update mode: each trigger writes only the groups it changed, as a new
partition ``trigger=<id>`` of the result folder (replaced if the trigger is
replayed), and readers keep the newest version of each group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.functions.columns import trade_date_from_text
from marketbars.operators.monitoring import DELIVERY_AUDIT_SQL, landing_lags
from marketbars.schemas import FEED_SCHEMA
from marketbars.sinks.files import stream_parquet


def landed_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder (or one landed file) as a stream of landed rows with the fixed feed schema."""
    return stream_parquet(spark, landing_path, FEED_SCHEMA, max_files_per_trigger)


def _run_to_folder(stream: DataFrame, out: str, checkpoint: str, mode: str):
    if mode == "append":
        writer = stream.writeStream.format("parquet").option("path", out)
    else:

        def write(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(f"{out}/trigger={batch_id:012d}")

        writer = stream.writeStream.foreachBatch(write)
    query = writer.outputMode(mode).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def latest_versions(spark: SparkSession, out: str, key: str) -> DataFrame:
    """Read an update-mode result folder, keeping each group's newest version."""
    df = spark.read.parquet(out)
    w = Window.partitionBy(key).orderBy(F.col("trigger").desc())
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "trigger")


def dedup_landings(landed: DataFrame) -> DataFrame:
    """Each landing sequence once; later copies are dropped (copies are identical)."""
    return landed.dropDuplicates(["ingest_seq"])


def run_landing_dedup(spark: SparkSession, landing_path: str, out: str, checkpoint: str) -> DataFrame:
    """Drain the landing folder through the replay filter into ``out``; return the deduplicated table."""
    _run_to_folder(dedup_landings(landed_stream(spark, landing_path)), out, checkpoint, "append")
    return spark.read.schema(FEED_SCHEMA).parquet(out)


def delivery_audit_stream(landed: DataFrame) -> DataFrame:
    """Running per-fetch audit; distinct landing sequences and dates are kept as per-fetch sets.

    A fetch holds at most its ticker's covered history, so each set is bounded.
    """
    close, volume = F.col("Close"), F.col("Volume")

    def count_if(cond):
        return F.sum(F.when(F.coalesce(cond, F.lit(False)), 1).otherwise(0)).cast("bigint")

    agg = landed.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.collect_set("ingest_seq").alias("_seqs"),
        count_if(close.isNull() | F.isnan(close)).alias("missing_close"),
        count_if(close <= 0).alias("nonpositive_close"),
        count_if(volume.isNull()).alias("missing_volume"),
        count_if(volume < 0).alias("negative_volume"),
        F.collect_set(trade_date_from_text("Date")).alias("_dates"),
    )
    return agg.select(
        "delivery_id",
        "rows",
        (F.col("rows") - F.size("_seqs")).cast("bigint").alias("replayed"),
        "missing_close",
        "nonpositive_close",
        "missing_volume",
        "negative_volume",
        F.size("_dates").cast("bigint").alias("dates"),
    )


def run_delivery_audit(spark: SparkSession, landing_path: str, out: str, checkpoint: str) -> DataFrame:
    """Keep the per-fetch audit current as rows land; return the audit once drained."""
    _run_to_folder(delivery_audit_stream(landed_stream(spark, landing_path)), out, checkpoint, "update")
    return latest_versions(spark, out, "delivery_id")


def coverage_stream(landed: DataFrame) -> DataFrame:
    """Running per-ticker coverage: rows, first and last landing time, latest bar date."""
    return landed.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.max(trade_date_from_text("Date")).alias("last_bar_date"),
    )


def run_coverage_monitor(spark: SparkSession, landing_path: str, out: str, checkpoint: str) -> DataFrame:
    """Keep per-ticker coverage current as rows land; return it once drained."""
    _run_to_folder(coverage_stream(landed_stream(spark, landing_path)), out, checkpoint, "update")
    return latest_versions(spark, out, "ticker")


def late_landing_stream(landed: DataFrame, max_lag: int = 3) -> DataFrame:
    """Rows landing more than ``max_lag`` days after their trading date, once per landing sequence."""
    return landing_lags(landed).where(F.col("lag_days") > max_lag).dropDuplicates(["ingest_seq"])


def run_late_landings(spark: SparkSession, landing_path: str, out: str, checkpoint: str, max_lag: int = 3) -> DataFrame:
    """Flag late landings as rows land; return every flagged row once drained."""
    _run_to_folder(late_landing_stream(landed_stream(spark, landing_path), max_lag), out, checkpoint, "append")
    return spark.read.parquet(out)


# Reference SQL (DuckDB dialect): each landing sequence once, all columns as landed.
STREAM_LANDING_DEDUP_SQL = "SELECT * FROM bar_feed QUALIFY row_number() OVER (PARTITION BY ingest_seq) = 1"

# Reference SQL: the per-fetch audit once the landed feed is drained.
STREAM_DELIVERY_AUDIT_SQL = DELIVERY_AUDIT_SQL

# Reference SQL: per-ticker landing coverage once the landed feed is drained.
STREAM_COVERAGE_SQL = """
SELECT ticker, CAST(count(*) AS BIGINT) AS rows, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       max(CAST(substr(Date, 1, 10) AS DATE)) AS last_bar_date
FROM bar_feed GROUP BY ticker
"""

# Reference SQL: rows (once per landing sequence) that landed more than 3 days after their trading date.
LATE_LANDINGS_SQL = """
SELECT ingest_seq, delivery_id, ticker, trade_date, landed_at, lag_days FROM (
  SELECT ingest_seq, delivery_id, ticker, CAST(substr(Date, 1, 10) AS DATE) AS trade_date, landed_at,
         CAST(CAST(timezone('UTC', landed_at) + INTERVAL 7 HOUR AS DATE) - CAST(substr(Date, 1, 10) AS DATE) AS INTEGER) AS lag_days
  FROM bar_feed WHERE Date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ingest_seq) = 1) t
WHERE lag_days > 3
"""
