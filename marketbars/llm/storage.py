"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketbars.session import work_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder once and read back.

    Later steps read the stored rows instead of computing them again, also
    after an executor is lost.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
