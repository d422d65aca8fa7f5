"""A stored bar table that is corrected in place while others read it.

Bars lie in buckets of symbols, since a corrected bar restates the later bars
of its symbol and of no other.  A write puts the buckets that it changes into a
new folder and then adds one small file that names the current folder of every
bucket.  That file appears whole or not at all: readers see the state before
the write or after it, and a write that stopped half-way leaves only files that
nobody reads.  One writer at a time may change a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.schemas import STORED_SCHEMA
from marketbars.sinks.files import path_exists

#: Which fetch a stored bar comes from; all null for bars from before the table.
ORIGIN_FIELDS = [
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("delivery_id", T.LongType()),
    T.StructField("ingest_seq", T.LongType()),
]
BAR_SCHEMA = T.StructType([*STORED_SCHEMA.fields, *ORIGIN_FIELDS])
_STATE_SCHEMA = "version long, kind string, bucket int, folder string"


class VersionedBars:
    """The table below ``path``; ``buckets`` and ``schema`` are fixed when it is first written.

    Take enough buckets that one fits in a task's memory: about the table's
    bytes divided by 128 MiB.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 32, schema: T.StructType = BAR_SCHEMA):
        self.spark, self.path, self.buckets, self.schema = spark, path.rstrip("/"), buckets, schema

    def bucket_of(self, symbol: str = "symbol") -> F.Column:
        return F.pmod(F.xxhash64(symbol), F.lit(self.buckets)).cast("int")

    def _state(self) -> list:
        """The newest version: the current folder of each bucket, and all quarantine folders."""
        states = f"{self.path}/states"
        if not path_exists(self.spark, states):
            return []
        rows = self.spark.read.schema(_STATE_SCHEMA).parquet(states)
        newest = rows.agg(F.max("version")).first()[0]
        return rows.where(F.col("version") == newest).collect() if newest else []

    def _read(self, folders: list[str], schema: T.StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def bars(self, buckets: list[int] | None = None) -> DataFrame:
        """The current bars with their origin, of all buckets or of some."""
        filled = [row for row in self._state() if row["kind"] == "bars" and row["folder"]]
        wanted = [row for row in filled if buckets is None or row["bucket"] in buckets]
        return self._read([f"{self.path}/bars/{row['folder']}/bucket={row['bucket']}" for row in wanted], self.schema)

    def quarantine(self, schema: T.StructType) -> DataFrame:
        """All rows set aside so far, each once, however often it landed."""
        folders = [f"{self.path}/quarantine/{row['folder']}" for row in self._state() if row["kind"] == "quarantine"]
        return self._read(folders, schema).distinct()

    def replace(
        self,
        bars: DataFrame,
        quarantined: DataFrame | None = None,
        before_publish: Callable[[], None] | None = None,
        buckets: Collection[int] = (),
    ) -> None:
        """Let ``bars`` (with a column ``bucket``) take the place of their buckets, and add the quarantined rows.

        Buckets named in ``buckets`` are replaced too if no bar is left for them.
        """
        state = self._state()
        folder = uuid.uuid4().hex
        bars.write.partitionBy("bucket").parquet(f"{self.path}/bars/{folder}")
        if quarantined is not None:
            quarantined.write.parquet(f"{self.path}/quarantine/{folder}")
        if before_publish is not None:
            before_publish()
        written = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("bucket", T.IntegerType())]))
        filled = {row["bucket"] for row in written.parquet(f"{self.path}/bars/{folder}").select("bucket").distinct().collect()}
        version = max((row["version"] for row in state), default=0) + 1
        rows = [(version, row["kind"], row["bucket"], row["folder"]) for row in state if row["bucket"] not in filled.union(buckets)]
        # An emptied bucket stays listed, without a folder, so that a version is never without rows.
        rows += [(version, "bars", bucket, folder if bucket in filled else None) for bucket in sorted(filled.union(buckets))]
        if quarantined is not None:
            rows.append((version, "quarantine", None, folder))
        self.spark.createDataFrame(rows, _STATE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/states")
