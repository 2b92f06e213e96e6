"""Relayed log events: one row per event as a relay delivered it.

Relays deliver some events twice, out of log order, late, cut short or NULL.
``relayed_events`` turns them into one valid event per log position in a
single aggregation; positions with no valid row become rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.binary import file_seq, le_uint

REJECT_COLUMNS = ["source", "log_file", "log_pos", "stage", "error", "data"]
#: Why a relayed position is rejected.
NO_VALID_EVENT = "no valid event at this position: missing, cut short or inconsistent header"


def is_valid_event(event, log_pos):
    """Not NULL, a whole header, a size field equal to the length and an end
    position field equal to the row's position."""
    return (
        event.isNotNull()
        & (F.length(event) >= 19)
        & (le_uint(event, 9, 4) == F.length(event))
        & (le_uint(event, 13, 4) == log_pos)
    )


def _resolved(log_events: DataFrame, cluster_by_file: bool) -> DataFrame:
    df = log_events.select("source", "log_file", "log_pos", "landed_at", "event")
    if cluster_by_file:
        # One shuffle by file serves deduplication and every later step that
        # works within a file (schema binding, gap detection).
        df = df.repartition("source", "log_file")
    valid = is_valid_event(F.col("event"), F.col("log_pos"))
    return df.groupBy("source", "log_file", "log_pos").agg(
        # Valid copies sort before all others, so one copy of the event bytes is shuffled.
        F.min(F.struct((~F.coalesce(valid, F.lit(False))).alias("broken"), "landed_at", "event")).alias("_best"),
    )


def relayed_events_and_rejects(log_events: DataFrame, cluster_by_file: bool = False) -> DataFrame:
    """Every relayed position once, with its chosen event or why it has none.

    Columns: source, log_file, file_seq, log_pos, landed_at, event, error.  A
    position keeps the bytes of its earliest-landed valid row; a position
    whose rows are all invalid keeps its earliest-landed row's bytes and an
    error.  Landing order and repeats do not change the result.
    """
    r = _resolved(log_events, cluster_by_file)
    has_valid = ~F.col("_best.broken")
    return r.select(
        "source",
        "log_file",
        file_seq(F.col("log_file")).alias("file_seq"),
        "log_pos",
        F.col("_best.landed_at").alias("landed_at"),
        F.col("_best.event").alias("event"),
        F.when(has_valid, F.lit(None).cast("string"))
        .otherwise(F.lit(NO_VALID_EVENT))
        .alias("error"),
    )


def dedupe_relayed_events(log_events: DataFrame, cluster_by_file: bool = False) -> DataFrame:
    """One valid event per position: source, log_file, file_seq, log_pos, landed_at, event."""
    return (
        relayed_events_and_rejects(log_events, cluster_by_file)
        .where(F.col("error").isNull())
        .drop("error")
    )


def relay_rejects(resolved: DataFrame) -> DataFrame:
    """Rejects (stage ``event``) from ``relayed_events_and_rejects`` output."""
    return resolved.where(F.col("error").isNotNull()).select(
        "source", "log_file", "log_pos", F.lit("event").alias("stage"), "error", F.col("event").alias("data")
    )


def relay_gaps(events: DataFrame) -> DataFrame:
    """Byte ranges of each file that no valid relayed event covers.

    An event starts at its position minus its size; a gap lies before an event
    whose start differs from the previous event's end (4 for a file's first
    event, just past the magic bytes).  The end of a file is never a gap.
    """
    w = Window.partitionBy("source", "log_file").orderBy("log_pos")
    start = F.col("log_pos") - le_uint(F.col("event"), 9, 4)
    prev_end = F.coalesce(F.lag("log_pos").over(w), F.lit(4).cast("bigint"))
    return (
        events.select("source", "log_file", "log_pos", "event")
        .select("source", "log_file", prev_end.alias("gap_start"), start.alias("gap_end"))
        .where(F.col("gap_start") != F.col("gap_end"))
    )
