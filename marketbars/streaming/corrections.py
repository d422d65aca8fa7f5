"""A store that follows the feed: new bars are inserted, corrected ones overwritten, indicators restated.

Of all valid rows that landed for a bar, the one from the latest fetch counts,
whatever the order in which they land.  Every stored bar keeps the fetch that it
came from, so a batch only has to be compared with the store: reading any part
of the feed again changes nothing, and it doesn't matter how the stream is cut
into batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.functions.columns import nan_to_null
from marketbars.operators.cleaning import prepare_bars
from marketbars.operators.indicators import add_indicators
from marketbars.schemas import FEED_SCHEMA, KEY, STORED_COLUMNS
from marketbars.sinks.files import stream_parquet
from marketbars.sinks.versioned import BAR_SCHEMA, VersionedBars
from marketbars.streaming.refresh import FILES_PER_BATCH

_VALUES = ("open_price", "high_price", "low_price", "close_price", "volume")
_ORIGIN = ("requested_at", "delivery_id", "ingest_seq")
#: Rows set aside: landed rows under their canonical names, stored rows without an origin.
QUARANTINE_SCHEMA = T.StructType([field for field in BAR_SCHEMA.fields if field.name in (*KEY, *_VALUES, *_ORIGIN)])
_QUARANTINED = QUARANTINE_SCHEMA.fieldNames()


def _valid() -> Column:
    return F.coalesce((F.col("close_price") > 0) & (F.col("volume") >= 0), F.lit(False))


def _latest(bars: DataFrame, *group: str) -> DataFrame:
    """One row per bar: from the latest request, then the largest fetch id, then the first landed."""
    age = F.struct("requested_at", "delivery_id", (-F.col("ingest_seq")).alias("_landed"))
    newest = F.max(F.struct(age.alias("age"), *_VALUES, "ingest_seq")).alias("newest")
    return bars.groupBy(*group, *KEY).agg(newest).select(
        *group, *KEY, *(f"newest.{name}" for name in _VALUES), "newest.age.requested_at", "newest.age.delivery_id", "newest.ingest_seq"
    )


def _restated(bars: DataFrame) -> DataFrame:
    """Whole histories with the latest row per bar and fresh indicators; each bucket is shuffled once."""
    return add_indicators(_latest(bars.repartition("bucket"), "bucket"), ["bucket"]).select("bucket", *BAR_SCHEMA.fieldNames())


def start_store(store: VersionedBars, stored: DataFrame) -> None:
    """Fill an empty store with bars stored earlier; invalid ones go to quarantine."""
    origin = [F.lit(None).cast(BAR_SCHEMA[name].dataType).alias(name) for name in _ORIGIN]
    prices = [nan_to_null(name).alias(name) for name in _VALUES[:-1]]
    bars = stored.select(*KEY, *prices, "volume", *origin)
    store.replace(_restated(bars.where(_valid()).withColumn("bucket", store.bucket_of())), bars.where(~_valid()).select(_QUARANTINED))


def correct_store(
    store: VersionedBars, landed: DataFrame, deliveries: DataFrame, before_publish: Callable[[], None] | None = None
) -> None:
    """Apply landed rows to the store in one step; only buckets with a landed symbol are read and written."""
    requests = deliveries.select("delivery_id", "requested_at")
    rows = prepare_bars(landed, keep=["delivery_id"]).join(requests, "delivery_id", "left")
    newest = _latest(rows.where(_valid())).withColumn("bucket", store.bucket_of()).persist()
    try:
        touched = [row["bucket"] for row in newest.select("bucket").distinct().collect()]
        current = store.bars(touched).select(*KEY, *_VALUES, *_ORIGIN).withColumn("bucket", store.bucket_of())
        store.replace(_restated(current.unionByName(newest)), rows.where(~_valid()).select(_QUARANTINED), before_publish)
    finally:
        newest.unpersist()


def run_corrections(
    spark: SparkSession,
    landing_path: str,
    deliveries: Callable[[], DataFrame],
    store: VersionedBars,
    checkpoint: str,
    max_files_per_trigger: int = FILES_PER_BATCH,
    before_publish: Callable[[], None] | None = None,
) -> None:
    """Apply all that has landed since the checkpoint, in batches of a bounded number of files.

    ``deliveries`` is called for every batch, so that fetches made meanwhile are
    known.  ``before_publish`` is called when a batch has been written but can't
    be seen yet.
    """
    landed = stream_parquet(spark, landing_path, FEED_SCHEMA, max_files_per_trigger)

    def apply(micro: DataFrame, batch_id: int) -> None:
        correct_store(store, micro, deliveries(), before_publish)

    writer = landed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def stored_bars(store: VersionedBars) -> DataFrame:
    """The store's current bars in the stored columns."""
    return store.bars().select(*STORED_COLUMNS)
