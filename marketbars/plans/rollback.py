"""Bad runs taken back out of the store, as if they had never been made.

The store keeps, with every bar, the run that inserted it.  A bar goes to the
first passing run that carries it, so undoing runs only frees their own bars:
each then goes to the next passing run that carries it, or leaves the store.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.functions.columns import exchange_hour
from marketbars.plans.runs import replay_runs
from marketbars.schemas import KEY, STORED_COLUMNS, STORED_SCHEMA
from marketbars.session import shared_root
from marketbars.sinks.versioned import VersionedBars

#: Stored bars with the run that inserted them; null for bars from before the first run.
RUN_BAR_SCHEMA = T.StructType([*STORED_SCHEMA.fields, T.StructField("run_id", T.LongType())])


def run_store(spark: SparkSession, path: str, buckets: int = 32) -> VersionedBars:
    """The store below ``path`` whose bars name their run."""
    return VersionedBars(spark, path, buckets, RUN_BAR_SCHEMA)


def start_store(store: VersionedBars, stored: DataFrame, inserted: DataFrame) -> None:
    """Fill an empty store with earlier bars and with the bars that runs inserted (with their ``run_id``)."""
    earlier = stored.select(*STORED_COLUMNS, F.lit(None).cast("bigint").alias("run_id"))
    _replace(store, earlier.unionByName(inserted.select(*STORED_COLUMNS, "run_id")))


def _replace(store: VersionedBars, bars: DataFrame, **options) -> None:
    store.replace(bars.withColumn("bucket", store.bucket_of()).repartition("bucket"), **options)


def _starts(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy("run_id").agg(F.min("requested_at").alias("started"))


def session_runs(deliveries: DataFrame, closing_hour: int = 15) -> DataFrame:
    """Runs whose first request came before the market closed that day, so that their last bars were unfinished."""
    return _starts(deliveries).where(exchange_hour("started") < closing_hour).select("run_id")


def undo_runs(
    store: VersionedBars,
    feed: DataFrame,
    deliveries: DataFrame,
    run_ids: DataFrame,
    run_ts: dt.datetime,
    before_publish: Callable[[], None] | None = None,
) -> DataFrame:
    """Undo the runs in ``run_ids`` in one atomic step; returns one row per bar that they had inserted.

    Only runs since the first undone one are replayed, since an earlier run that
    carried such a bar would have inserted it itself, and only buckets
    with an undone bar are rewritten.  Runs without a stored bar change nothing, so
    undoing runs again is harmless.  ``replaced_by`` is null where no other run
    carries the bar.  ``before_publish`` is called when the new bars have been
    written but can't be seen yet.
    """
    shared_root(feed.sparkSession)
    undone = store.bars().join(run_ids, "run_id", "left_semi")
    starts = _starts(deliveries)
    first = undone.select("run_id").distinct().join(starts, "run_id").agg(F.min("started")).first()[0]
    others = deliveries.join(starts.where(F.col("started") >= F.lit(first)), "run_id", "left_semi").join(run_ids, "run_id", "left_anti")
    lowest, highest = others.agg(F.min("delivery_id"), F.max("delivery_id")).first()
    landed = feed.where(F.col("delivery_id").between(F.lit(lowest), F.lit(highest)))
    kept = store.bars().join(run_ids, "run_id", "left_anti")
    replayed = replay_runs(landed, others, kept, run_ts).inserted
    new = replayed.select(*(F.col(name).alias(f"_{name}") for name in KEY), F.struct(*RUN_BAR_SCHEMA.fieldNames()).alias("new"))
    same_bar = (F.col("symbol") == F.col("_symbol")) & F.col("trade_date").eqNullSafe(F.col("_trade_date"))
    changes = undone.join(new, same_bar, "left").checkpoint()
    buckets = [row[0] for row in changes.select(store.bucket_of()).distinct().collect()]
    if buckets:
        staying = store.bars(buckets).join(run_ids, "run_id", "left_anti").select(*RUN_BAR_SCHEMA.fieldNames())
        replacing = changes.where(F.col("new").isNotNull()).select("new.*")
        _replace(store, staying.unionByName(replacing), before_publish=before_publish, buckets=buckets)
    return changes.select(
        *KEY,
        "run_id",
        F.col("new.run_id").alias("replaced_by"),
        F.col("close_price").alias("old_close"),
        F.col("new.close_price").alias("new_close"),
        F.col("volume").alias("old_volume"),
        F.col("new.volume").alias("new_volume"),
    )
