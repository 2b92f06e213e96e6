"""Session helpers: local sessions for development and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

import tributary


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tributary")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> None:
    """Make the package available to Python workers and pin the session time zone.

    Python code that runs inside tasks (the log splitter, the row decoder, the
    sink) is shipped by value, so executors need no installed copy.
    """
    from pyspark import cloudpickle

    try:
        cloudpickle.register_pickle_by_value(tributary)
    except ValueError:
        pass
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir``, else the SparkContext's checkpoint folder.

    Jobs that write intermediate tables, sink ledgers or streaming checkpoints
    put them under this folder, which on a cluster must be shared storage.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared work folder")
    return path


def ensure_work_dir(spark: SparkSession, fallback: str) -> str:
    """Use ``fallback`` as the work folder only when the session names none."""
    try:
        return checkpoint_dir(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(fallback)
        return checkpoint_dir(spark)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared work folder for one run of a job."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
