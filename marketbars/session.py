"""Spark session settings and the shared working folder.

Jobs that write (backups, stages, targets, stream checkpoints) put their
files below the folder the cluster names in ``spark.checkpoint.dir``, which
on a cluster is shared storage visible to every executor.  Only when that
setting is absent may the caller name a folder, before the session starts;
the library never picks a machine-local one by itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "marketbars",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A session with the settings the loader relies on.

    UTC session time, ANSI on (bad dates and overflows raise), adaptive
    execution with partition coalescing and skew-join splitting, and no web
    UI.  ``shuffle_partitions`` should be sized so one partition fits an
    executor core's memory at the target scale.  ``checkpoint_dir`` is the
    shared folder for intermediate tables; leave it out where the cluster's own
    settings name one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config(_CHECKPOINT_KEY, checkpoint_dir)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; fails where neither settings nor caller named one."""
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            f"this job stores intermediate tables: set {_CHECKPOINT_KEY} to a folder that all executors share, "
            "or pass checkpoint_dir to build_session, before the session starts"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path below the shared root for one job's files."""
    return f"{shared_root(spark)}/marketbars/{purpose}-{uuid.uuid4().hex}"
