"""Forwarding landed log files in runs, each of which goes on where the one before it stopped.

A run has a partition of its own in every table under the work folder: ``payloads``, ``positions`` (how far each log
file has been sent, files of earlier runs included), ``rejects`` and ``ledger``. The ledger is written by the delivery
itself and makes the run final: later runs start from the positions of the last run that has one. So a run that stops
early is as if it had not begun, except that payloads it had sent by then are sent again, and repeating a finished run
sends nothing.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import rules as R
from tributary.plans.forward_jobs import EVENT_COLUMNS, PAYLOAD_COLUMNS, payloads_of_events
from tributary.session import scratch_path
from tributary.sinks.http import deliver, delivery_rejects
from tributary.sources import segments
from tributary.sources.tables import read_table
from tributary.streaming.relay_stream import written

POSITIONS = "source string, log_file string, log_pos long, run timestamp"
PAYLOADS = "source string, log_file string, file_seq long, log_pos long, payload string, run timestamp"


def _partition(work: str, table: str, run_at: datetime) -> str:
    return os.path.join(work, table, f"run={run_at:%Y-%m-%d %H%%3A%M%%3A%S}")


def _last_run(spark: SparkSession, work: str, before: datetime) -> tuple[datetime | None, DataFrame]:
    """When the last finished run before ``before`` took place, and the positions it saved."""
    nothing = spark.createDataFrame([], POSITIONS)
    if not written(spark, os.path.join(work, "positions")):
        return None, nothing
    saved = spark.read.schema(POSITIONS).parquet(os.path.join(work, "positions"))
    runs = [r.run.replace(tzinfo=timezone.utc) for r in saved.select("run").distinct().collect()]
    for run_at in sorted((r for r in runs if r < before), reverse=True):
        if written(spark, os.path.join(_partition(work, "ledger", run_at), "_SUCCESS")):
            return run_at, saved.where(F.col("run") == F.lit(run_at))
    return None, nothing


def forward_run(spark: SparkSession, landed: DataFrame, rules: R.RuleSet, work: str, run_at: datetime, endpoint: str) -> None:
    """Send what has landed before ``run_at`` and was not sent by an earlier run; nothing if this run is finished.

    ``landed`` is a table like ``log_segments``. Only copies that landed since the last finished run are read. A copy
    cut off within an event is sent up to there; a later, longer copy is continued from that position.
    """
    if written(spark, os.path.join(_partition(work, "ledger", run_at), "_SUCCESS")):
        return
    last, positions = _last_run(spark, work, run_at)
    new = landed.where(F.col("modified_at") < F.lit(run_at))
    if last is not None:
        new = new.where(F.col("modified_at") >= F.lit(last))
    if new.select("path").isEmpty():
        return

    def put(table: DataFrame, name: str) -> DataFrame:
        path = _partition(work, name, run_at)
        table.write.mode("overwrite").parquet(path)
        return spark.read.schema(table.schema).parquet(path)

    split = put(segments.split_segments(segments.longest_copies(new)), "split")
    events = split.where("kind = 'event'").select(*EVENT_COLUMNS)
    payloads, rejects = payloads_of_events(events, rules, done=positions)
    payloads = put(payloads.select(*PAYLOAD_COLUMNS), "payloads")
    reached = split.where("kind = 'summary'").select("source", "log_file", "log_pos")
    reached = reached.unionByName(positions.drop("run")).groupBy("source", "log_file").agg(F.max("log_pos").alias("log_pos"))
    put(reached, "positions")
    unreadable = segments.scan_rejects(split.where("kind <> 'tail'"))
    put(unreadable.unionByName(rejects), "rejects")
    ledger = deliver(payloads, endpoint, ledger_path=_partition(work, "ledger", run_at))
    put(delivery_rejects(ledger), "undelivered")


def forward_daily(
    spark: SparkSession, tables_dir: str, rule_set: str = "orders-shipped", endpoint: str | None = None, work: str | None = None
) -> DataFrame:
    """A run at every midnight (UTC) from the first to the last landed file; the payloads of all runs and when they were sent."""
    rules = R.load_rule_set(read_table(spark, tables_dir, "rule_sets"), rule_set).rules
    work = work or scratch_path(spark, "daily")
    endpoint = endpoint or "file://" + scratch_path(spark, "endpoint")
    landed = read_table(spark, tables_dir, "log_segments")
    days = landed.agg(F.min(F.to_date("modified_at")), F.max(F.to_date("modified_at"))).first()
    if days[0] is not None:
        for day in range((days[1] - days[0]).days + 1):
            run_at = datetime(*days[0].timetuple()[:3], tzinfo=timezone.utc) + timedelta(days=day + 1)
            forward_run(spark, landed, rules, work, run_at, endpoint)
    return sent_payloads(spark, work)


def sent_payloads(spark: SparkSession, work: str) -> DataFrame:
    """The payloads of all runs, each with the time of its run as ``run_at``."""
    path = os.path.join(work, "payloads")
    sent = spark.read.schema(PAYLOADS).parquet(path) if written(spark, path) else spark.createDataFrame([], PAYLOADS)
    return sent.select("source", "log_file", "log_pos", F.col("run").alias("run_at"), "payload")
