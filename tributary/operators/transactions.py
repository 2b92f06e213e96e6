"""Transactions: which events of a log file were committed together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.binary import le_uint
from tributary.operators.headers import QUERY_EVENT, ROWS_EVENT_TYPES, XID_EVENT, event_type_of, statement_text

TRANSACTION = ["source", "log_file", "file_seq", "begin_pos", "end_pos"]


def rows_events_by_transaction(events: DataFrame) -> DataFrame:
    """Every rows event with the transaction it belongs to: ``TRANSACTION``, ``log_pos``, ``committed_at``, ``unbroken``.

    A transaction runs from a ``BEGIN`` statement to the next XID event of its file, with no other ``BEGIN`` between;
    its columns are NULL for an event outside of any. It is ``unbroken`` if each of its events starts where the one
    before it ends, so that none is missing. Windows span one log file at most.
    """
    e = F.col("event")
    kind = event_type_of(e)
    heads = events.select(
        "source",
        "log_file",
        "file_seq",
        "log_pos",
        kind.alias("kind"),
        (F.col("log_pos") - le_uint(e, 9, 4)).alias("starts"),
        F.timestamp_seconds(le_uint(e, 0, 4)).alias("time"),
        ((kind == QUERY_EVENT) & (F.when(kind == QUERY_EVENT, statement_text(e)) == "BEGIN")).alias("begins"),
    )
    in_order = Window.partitionBy("source", "log_file").orderBy("log_pos")
    heads = heads.withColumns(
        {
            "begin_pos": F.last(F.when(F.col("begins"), F.col("log_pos")), ignorenulls=True).over(in_order),
            "follows": F.col("starts") == F.lag("log_pos").over(in_order),
        }
    )
    opened = Window.partitionBy("source", "log_file", "begin_pos")
    ends = F.struct(F.col("log_pos").alias("end_pos"), F.col("time").alias("committed_at"))
    heads = heads.withColumn("end", F.min(F.when(F.col("kind") == XID_EVENT, ends)).over(opened))
    inside = F.coalesce((F.col("log_pos") > F.col("begin_pos")) & (F.col("log_pos") <= F.col("end.end_pos")), F.lit(False))
    heads = heads.withColumn("unbroken", F.min(F.when(inside, F.col("follows"))).over(opened))
    member = lambda column: F.when(inside, F.col(column))
    return heads.where(F.col("kind").isin(*ROWS_EVENT_TYPES)).select(
        "source",
        "log_file",
        "file_seq",
        "log_pos",
        member("begin_pos").alias("begin_pos"),
        member("end.end_pos").alias("end_pos"),
        member("end.committed_at").alias("committed_at"),
        F.coalesce(member("unbroken"), F.lit(False)).alias("unbroken"),
    )
