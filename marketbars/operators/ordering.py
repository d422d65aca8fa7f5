"""Ordered output with a 1-based position, computed without a single-task sort.

A global ``row_number()`` with no partition pulls every row into one task.
Instead the rows are range-partitioned and sorted in parallel, tagged with
their partition and row number, and checkpointed once, so that the two
passes that follow see identical partitions (re-planning the range exchange
separately for each pass, or coalescing it differently, would not).  Each
partition's row count is gathered (one row per partition) and its running
offset is broadcast back; that table is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def with_position(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``.

    Rows come back in order.  Ties in ``order`` get distinct, adjacent
    positions in an unspecified order.
    """
    from marketbars.session import shared_root

    shared_root(df.sparkSession)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ranged.withColumns(
        {"_part": F.spark_partition_id(), "_row_id": F.monotonically_increasing_id()}
    ).checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.col("_row_id") - F.shiftleft(F.col("_part").cast("bigint"), _ROW_BITS)
    positioned = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, F.col("_offset") + local + F.lit(1)
    )
    return positioned.select(name, *df.columns)
