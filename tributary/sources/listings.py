"""Log listings (snapshots of a server's log files) and consumers' saved positions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.binary import file_seq


def latest_listed_position(listings: DataFrame, at: datetime) -> DataFrame:
    """Per server, the last file of its newest snapshot taken at or before ``at``.

    The file's listed size is the end of its last event then, which is where a
    forwarder started at that time begins.  Repeated rows count once.
    """
    snap = listings.where(F.col("listed_at") <= F.lit(at)).distinct()
    newest = snap.groupBy("source").agg(F.max("listed_at").alias("listed_at"))
    rows = snap.join(newest, ["source", "listed_at"]).withColumn("file_seq", file_seq(F.col("log_name")))
    last = F.max(F.struct("file_seq", "log_name", "file_size")).alias("_m")
    return rows.groupBy("source", "listed_at").agg(last).select(
        "source",
        F.col("_m.log_name").alias("log_name"),
        F.col("_m.file_seq").alias("file_seq"),
        F.col("_m.file_size").alias("file_size"),
        "listed_at",
    )


def latest_saves(resume_points: DataFrame) -> DataFrame:
    """Per consumer, its latest saved position (greatest saved_at)."""
    last = F.max(F.struct("saved_at", "source", "log_file", "log_pos")).alias("_m")
    return resume_points.groupBy("consumer").agg(last).select(
        "consumer",
        F.col("_m.source").alias("source"),
        F.col("_m.log_file").alias("log_file"),
        F.col("_m.log_pos").alias("log_pos"),
        F.col("_m.saved_at").alias("saved_at"),
    )


def newest_snapshots(listings: DataFrame) -> DataFrame:
    """Every file of each server's newest snapshot (repeats once)."""
    snap = listings.distinct()
    newest = snap.groupBy("source").agg(F.max("listed_at").alias("listed_at"))
    return snap.join(newest, ["source", "listed_at"]).withColumn("file_seq", file_seq(F.col("log_name")))


def purgeable_logs(resume_points: DataFrame, listings: DataFrame) -> DataFrame:
    """Per file of each server's newest snapshot: how many consumers still need it, and whether it can be deleted.

    A consumer needs what lies after its latest saved position; one that never saved a position starts at the end of
    the log and needs nothing. A server's last file is still being written and stays.
    """
    files = newest_snapshots(listings).select("source", F.col("log_name").alias("log_file"), "file_seq", "file_size")
    saves = latest_saves(resume_points).where(F.col("log_file").isNotNull() & F.col("log_pos").isNotNull())
    # Consumers with the same position count together, so a server's consumers meet its files in few rows.
    saves = saves.groupBy("source", file_seq(F.col("log_file")).alias("saved_seq"), F.col("log_pos").alias("saved_pos")).count()
    unread = (F.col("saved_seq") < F.col("file_seq")) | (
        (F.col("saved_seq") == F.col("file_seq")) & (F.col("saved_pos") < F.col("file_size"))
    )
    needed = files.join(saves, "source", "left").groupBy("source", "log_file", "file_seq", "file_size").agg(
        F.coalesce(F.sum(F.when(unread, F.col("count"))), F.lit(0)).alias("needed_by")
    )
    last = F.max("file_seq").over(Window.partitionBy("source"))
    free = (F.col("needed_by") == 0) & (F.col("file_seq") < last)
    return needed.select("source", "log_file", "file_size", "needed_by", free.alias("purgeable"))


def consumer_lag(resume_points: DataFrame, listings: DataFrame) -> DataFrame:
    """How far each consumer's latest save trails its server's newest snapshot.

    files_behind is the head file's suffix minus the saved file's; bytes_behind
    adds the rest of the saved file to the sizes of all later listed files, and
    is NULL when the saved file is no longer listed.
    """
    saves = latest_saves(resume_points).withColumn("saved_seq", file_seq(F.col("log_file")))
    snap = newest_snapshots(listings)
    joined = saves.join(snap.select("source", "log_name", "file_seq", "file_size"), "source", "left")
    agg = joined.groupBy("consumer", "source", "log_file", "log_pos", "saved_seq").agg(
        F.max(F.struct("file_seq", "log_name", "file_size")).alias("_head"),
        F.max(F.when(F.col("log_name") == F.col("log_file"), F.col("file_size"))).alias("_saved_size"),
        F.sum(F.when(F.col("file_seq") > F.col("saved_seq"), F.col("file_size")).otherwise(0)).alias("_later"),
    )
    has_pos = F.col("log_file").isNotNull() & F.col("log_pos").isNotNull()
    has_head = F.col("_head.log_name").isNotNull()
    return agg.select(
        "consumer",
        "source",
        F.col("log_file").alias("saved_file"),
        F.col("log_pos").alias("saved_pos"),
        F.col("_head.log_name").alias("head_file"),
        F.col("_head.file_size").alias("head_size"),
        F.when(has_pos & has_head, F.col("_head.file_seq") - F.col("saved_seq")).alias("files_behind"),
        F.when(has_pos & has_head, F.col("_saved_size") - F.col("log_pos") + F.col("_later")).alias("bytes_behind"),
    )
