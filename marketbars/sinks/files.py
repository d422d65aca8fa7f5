"""File sinks and their readers: CSV backups, stage tables and the stored target.

Every write has a matching reader with a fixed schema, so a round trip
keeps dates, NULLs, text (case and spaces) and whole volumes unchanged.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.functions.params import INSERT_BATCH_ROWS
from marketbars.operators.indicators import ENRICHED_BARS_SQL
from marketbars.sources.feed import EXTRACT_BARS_SQL
from marketbars.schemas import STORED_COLUMNS, STORED_SCHEMA

# CSV options shared by writer and reader.  Text is never trimmed, NULL is an
# empty field, timestamps keep microseconds and their offset.
_CSV_OPTIONS = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def _error_condition(exc: AnalysisException) -> str | None:
    getter = getattr(exc, "getCondition", None) or getattr(exc, "getErrorClass", None)
    return getter() if getter else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can read.

    A file-source read checks its paths when it is defined, so an absent
    path raises ``PATH_NOT_FOUND``; nothing is read.
    """
    try:
        spark.read.format("text").load(path)
    except AnalysisException as exc:
        if _error_condition(exc) == "PATH_NOT_FOUND":
            return False
        raise
    return True


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new directory of CSV parts with a header; an existing path is an error."""
    df.write.mode("errorifexists").options(**_CSV_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType, whole_columns: tuple[str, ...] = ()) -> DataFrame:
    """Read CSV with a header and a fixed schema; malformed values fail the read.

    The header must name the schema's columns in order.  Columns in
    ``whole_columns`` are read as doubles and cast to BIGINT, so that ``100.0``
    reads as 100 instead of turning into NULL; ``100.7`` fails the read.
    """
    read_schema = T.StructType(
        [
            T.StructField(f.name, T.DoubleType() if f.name in whole_columns else f.dataType, True)
            for f in schema.fields
        ]
    )
    reader = spark.read.schema(read_schema).options(**_CSV_OPTIONS).option("mode", "FAILFAST")
    df = reader.option("enforceSchema", "false").csv(path)

    def value(field: T.StructField) -> F.Column:
        column = F.col(field.name)
        if field.name in whole_columns:
            error = F.raise_error(F.concat(F.lit(f"{field.name} is not a whole number: "), column.cast("string")))
            column = F.when(column.isNull() | (column == F.floor(column)), column).otherwise(error.cast("double"))
        return column.cast(field.dataType).alias(field.name)

    return df.select(*map(value, schema.fields))


# Backups and stages are versioned instead of overwritten: every write goes to a
# new subfolder, and once it is complete a one-line marker naming it is added
# under ``versions``.  Readers of the folder take the newest marked version, so
# a second write replaces the first for every reader, a half-written version is
# never read, and nothing is deleted.
_VERSIONS = "versions"


def _new_version() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _publish(spark: SparkSession, folder: str, version: str) -> str:
    marker = spark.createDataFrame([(version,)], "value string").coalesce(1)
    marker.write.mode("errorifexists").text(f"{folder.rstrip('/')}/{_VERSIONS}/{version}")
    return f"{folder.rstrip('/')}/{version}"


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest complete version written to ``folder``, or None if there is none."""
    markers = f"{folder.rstrip('/')}/{_VERSIONS}"
    if not path_exists(spark, markers):
        return None
    newest = spark.read.option("recursiveFileLookup", "true").text(markers).agg(F.max("value")).first()[0]
    return f"{folder.rstrip('/')}/{newest}" if newest else None


def write_backup(enriched: DataFrame, folder: str) -> str:
    """Write a CSV backup of a whole batch as the new current version in ``folder``; return its path."""
    version = _new_version()
    write_csv(enriched, f"{folder.rstrip('/')}/{version}")
    return _publish(enriched.sparkSession, folder, version)


def read_backup(spark: SparkSession, folder: str, schema: T.StructType, whole_columns: tuple[str, ...] = ()) -> DataFrame:
    """The current (newest) backup in ``folder``, read with a fixed schema."""
    path = latest_version(spark, folder)
    if path is None:
        return spark.createDataFrame([], schema)
    return read_csv(spark, path, schema, whole_columns)


def write_stage(df: DataFrame, folder: str, fmt: str = "parquet") -> str:
    """Persist a stage between separately rerunnable jobs as the new current version; return its path."""
    version = _new_version()
    path = f"{folder.rstrip('/')}/{version}"
    if fmt == "csv":
        write_csv(df, path)
    else:
        df.write.mode("errorifexists").format(fmt).save(path)
    return _publish(df.sparkSession, folder, version)


def read_stage(spark: SparkSession, folder: str, schema: T.StructType, fmt: str = "parquet", whole_columns: tuple[str, ...] = ()) -> DataFrame:
    """The current (newest) stage in ``folder``, read back with its fixed schema; a missing stage is an error."""
    path = latest_version(spark, folder)
    if path is None:
        raise FileNotFoundError(f"no stage has been written to {folder}")
    if fmt == "csv":
        return read_csv(spark, path, schema, whole_columns)
    return spark.read.schema(schema).format(fmt).load(path).select(*schema.fieldNames())


@dataclass(frozen=True)
class StoreTarget:
    """Where stored bars live: a Parquet folder, or a database table reached over JDBC.

    A folder target is partitioned by ``load``: every load appends one new
    partition, so a rerun of a load replaces exactly its own files.  ``base``
    names folders of stored bars that are read together with it and never
    written.
    """

    path: str | None = None
    base: tuple[str, ...] = ()
    jdbc_url: str | None = None
    jdbc_table: str = "stock_daily"
    jdbc_properties: dict = field(default_factory=dict)
    # At most this many concurrent database connections during an append.
    jdbc_max_connections: int = 8

    @property
    def is_jdbc(self) -> bool:
        return self.jdbc_url is not None


#: SQLSTATE codes for a missing table: PostgreSQL, the ODBC standard (also MySQL and H2), SQL Server.
_MISSING_TABLE = frozenset({"42P01", "42S02", "S0002"})


def absent_table(error: Exception) -> bool:
    """Whether a read failed because its table doesn't exist: a cause has the SQLSTATE for that."""
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        state = getattr(cause, "getSQLState", None)
        try:
            if state is not None and state() in _MISSING_TABLE:
                return True
        except Py4JError:  # this cause is no SQL error
            pass
        cause = cause.getCause()
    return False


def read_target(spark: SparkSession, target: StoreTarget, exclude_load: str | None = None) -> DataFrame:
    """Stored bars of a target in the 12 stored columns; an absent target reads as empty.

    Any other read failure propagates.  ``exclude_load`` leaves out one
    load partition of a folder target (used when a load is being redone).
    """
    if target.is_jdbc:
        try:
            df = spark.read.jdbc(target.jdbc_url, target.jdbc_table, properties=target.jdbc_properties)
            df.schema  # resolves the table now
        except Exception as exc:
            if absent_table(exc):
                return spark.createDataFrame([], STORED_SCHEMA)
            raise
        return df.select(*[F.col(f.name).cast(f.dataType) for f in STORED_SCHEMA.fields])
    bases = [spark.read.schema(STORED_SCHEMA).parquet(folder).select(*STORED_COLUMNS) for folder in target.base]
    if not path_exists(spark, target.path):
        return reduce(DataFrame.unionAll, bases) if bases else spark.createDataFrame([], STORED_SCHEMA)
    schema = T.StructType([*STORED_SCHEMA.fields, T.StructField("load", T.StringType())])
    df = spark.read.schema(schema).parquet(target.path)
    if exclude_load is not None:
        df = df.where(~F.col("load").eqNullSafe(F.lit(exclude_load)))
    return reduce(DataFrame.unionAll, [*bases, df.select(*STORED_COLUMNS)])


def read_target_keys(spark: SparkSession, target: StoreTarget, exclude_load: str | None = None) -> DataFrame:
    """Only the key columns of the stored bars, with the date as a date; absent target reads empty."""
    stored = read_target(spark, target, exclude_load)
    return stored.select("symbol", F.col("trade_date").cast("date").alias("trade_date"))


def append_rows(rows: DataFrame, target: StoreTarget, load_id: str | None = None) -> str:
    """Append rows to the target in its 12 stored columns, without any duplicate check.

    A folder target gets a new ``load`` partition (overwritten if the same
    load is redone).  A database target is appended over JDBC in batches of
    500 rows per round trip, over at most ``jdbc_max_connections``
    connections.  Returns the load id.
    """
    load_id = load_id or uuid.uuid4().hex
    stored = rows.select(*STORED_COLUMNS)
    if target.is_jdbc:
        props = {
            "batchsize": str(INSERT_BATCH_ROWS),
            "numPartitions": str(target.jdbc_max_connections),
            **target.jdbc_properties,
        }
        stored.write.jdbc(target.jdbc_url, target.jdbc_table, mode="append", properties=props)
    else:
        stored.write.mode("overwrite").parquet(f"{target.path.rstrip('/')}/load={load_id}")
    return load_id


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file rather than a folder."""
    if not path_exists(spark, path):
        return False
    files = spark.read.format("text").load(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/"))


def stream_parquet(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a landing folder, or over one landed file.

    A file source needs a folder; a single file is streamed as its folder
    filtered to that file name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


# Reference SQL (DuckDB dialect): what the CSV backup of the whole enriched feed reads back as.
CSV_BACKUP_SQL = ENRICHED_BARS_SQL

# Reference SQL: what the CSV stage of the enriched feed reads back as.
CSV_SCAN_SQL = ENRICHED_BARS_SQL

# Reference SQL: what the raw stage of the extract reads back as.
STAGE_ROUNDTRIP_SQL = EXTRACT_BARS_SQL

# Reference SQL: the key columns of the stored bars.
STORED_KEYS_SQL = "SELECT symbol, trade_date FROM stock_daily"
