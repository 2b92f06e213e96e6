"""How long a stream of relayed events keeps the rows of closed log files.

A log file is closed once its rotate or stop event has landed. Its staged rows are needed for a while longer,
because rows land late; after that they are dropped, and what still arrives for the file is rejected as late.

Two small tables outlive the dropped bytes: ``seen`` has the position, landing time and type of every valid event,
and ``late`` the rejected ones. Both are written by batch, so a batch that runs again writes the same again. A batch
drops only the files that earlier batches had already let expire: running it again never misses rows it needs.
"""

from __future__ import annotations

import os
import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.headers import event_type_of
from tributary.sources.relay import is_valid_event
from tributary.streaming.relay_stream import FILE_KEYS, STAGED_FOLDERS, RelayFollower, replace_folders, written

ROTATE, STOP = 4, 3
SEEN_SCHEMA = "source string, log_file string, log_pos bigint, landed_at timestamp, event_type int, batch_id bigint"
LATE_SCHEMA = "source string, log_file string, log_pos bigint, stage string, error string, data binary, batch_id bigint"


def file_times(seen: DataFrame, keep: timedelta) -> DataFrame:
    """When each log file of ``seen`` was closed, until when its rows are kept, and whether that time has passed.

    Returns ``source``, ``log_file``, ``closed_at``, ``keep_until`` and ``expired``: a row of the same source has
    landed after ``keep_until``. Rows of ``seen`` without an ``event_type`` only tell how far a source has landed.
    """
    closing = F.when(F.col("event_type").isin(ROTATE, STOP), F.col("landed_at"))
    files = seen.groupBy(*FILE_KEYS).agg(F.min(closing).alias("closed_at"), F.max("landed_at").alias("newest"))
    clocks = files.groupBy("source").agg(F.max("newest").alias("newest"))
    keep_until = F.col("closed_at") + F.lit(keep)
    expired = F.coalesce(F.col("newest") > keep_until, F.lit(False))
    return (
        files.drop("newest")
        .join(clocks, "source")
        .select(*FILE_KEYS, "closed_at", keep_until.alias("keep_until"), expired.alias("expired"))
    )


class RetainingFollower(RelayFollower):
    """A ``RelayFollower`` that drops the staged rows of a log file ``keep`` after the file was closed.

    Outputs of dropped files stay as they were. Rows have to be read in the order in which they landed.
    """

    def __init__(self, work: str, outputs: dict, keep: timedelta, on_batch=None):
        super().__init__(work, outputs, on_batch)
        self.keep = keep

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self._note(batch, batch_id)
        self.drop_expired(spark, before=batch_id)
        times = file_times(self.seen(spark).where(F.col("batch_id") <= batch_id), self.keep).select(*FILE_KEYS, "keep_until")
        timed = batch.join(F.broadcast(times), FILE_KEYS, "left")  # one row for each log file
        is_late = F.coalesce(F.col("landed_at") > F.col("keep_until"), F.lit(False))
        self._reject(timed.where(is_late), batch_id)
        super().__call__(timed.where(~is_late).drop("keep_until"), batch_id)

    def seen(self, spark: SparkSession) -> DataFrame:
        """Position, first landing time in each batch and type of every valid event so far, dropped or not."""
        return self._read(spark, "seen", SEEN_SCHEMA)

    def late(self, spark: SparkSession) -> DataFrame:
        """Rejects of the stage ``late``: valid events that first landed after their file's rows were to be dropped."""
        return self._read(spark, "late", LATE_SCHEMA).drop("batch_id")

    def _read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        path = self.output(name)
        return spark.read.schema(schema).parquet(path) if written(spark, path) else spark.createDataFrame([], schema)

    def _write(self, rows: DataFrame, name: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(os.path.join(self.output(name), f"batch_id={batch_id}"))

    def _note(self, batch: DataFrame, batch_id: int) -> None:
        valid = F.coalesce(is_valid_event(F.col("event"), F.col("log_pos")), F.lit(False))
        rows = batch.select(
            *FILE_KEYS,
            F.when(valid, F.col("log_pos")).alias("log_pos"),
            "landed_at",
            F.when(valid, event_type_of(F.col("event"))).cast("int").alias("event_type"),
        )
        first = F.when(F.col("event_type").isNull(), F.max("landed_at")).otherwise(F.min("landed_at")).alias("landed_at")
        events = rows.groupBy(*FILE_KEYS, "log_pos", "event_type").agg(first)
        # A repeat can be the newest row of its file, so the file's newest landing time is noted as well.
        newest = rows.groupBy(*FILE_KEYS).agg(F.max("landed_at").alias("landed_at"))
        self._write(events.unionByName(newest, allowMissingColumns=True), "seen", batch_id)

    def _reject(self, rows: DataFrame, batch_id: int) -> None:
        valid = rows.where(is_valid_event(F.col("event"), F.col("log_pos")))
        events = valid.groupBy(*FILE_KEYS, "log_pos").agg(F.min(F.struct("landed_at", "event", "keep_until")).alias("first"))
        # An event that has landed before, in time or late, is a repeat.
        known = self.seen(rows.sparkSession).where(F.col("event_type").isNotNull())
        known = known.join(events.select(*FILE_KEYS, "log_pos", "first"), [*FILE_KEYS, "log_pos"])
        known = known.where((F.col("batch_id") < batch_id) | ((F.col("batch_id") == batch_id) & (F.col("landed_at") <= F.col("first.keep_until"))))
        new = events.join(known.select(*FILE_KEYS, "log_pos"), [*FILE_KEYS, "log_pos"], "left_anti")
        error = F.concat(F.lit("landed after the rows of its file were kept, until "), F.col("first.keep_until").cast("string"))
        late = new.select(*FILE_KEYS, "log_pos", F.lit("late").alias("stage"), error.alias("error"), F.col("first.event").alias("data"))
        self._write(late, "late", batch_id)

    def drop_expired(self, spark: SparkSession, before: int | None = None) -> None:
        """Drop the staged rows of files that have expired, by what the batches earlier than ``before`` have seen."""
        if not written(spark, self.staged):
            return
        seen = self.seen(spark)
        seen = seen if before is None else seen.where(F.col("batch_id") < before)
        expired = file_times(seen, self.keep).where("expired").select(*FILE_KEYS)
        staged = self.staged_rows(spark)
        held = staged.join(expired, FILE_KEYS, "left_semi").select(*STAGED_FOLDERS).distinct().collect()  # folders
        if not held:
            return
        folders = spark.createDataFrame(held, "source string, files bigint, batch_id bigint")
        # Rows of other files in these folders are first copied to a new one: cut short, this only repeats rows.
        copied = F.lit(-(uuid.uuid4().int >> 66)).cast("bigint")
        others = staged.join(folders, STAGED_FOLDERS, "left_semi").join(expired, FILE_KEYS, "left_anti")
        self.stage(others.withColumn("batch_id", copied))
        nothing = {name: F.lit(None).cast(kind) for name, kind in (("log_file", "string"), ("log_pos", "bigint"), ("event", "binary"))}
        replace_folders(folders.withColumns(nothing), STAGED_FOLDERS, self.staged)

    def held_events(self, spark: SparkSession) -> DataFrame:
        """Each log file with a valid event: ``closed_at``, ``keep_until`` and how many of its valid events are held."""
        seen = self.seen(spark)
        events = seen.where("event_type IS NOT NULL").groupBy(*FILE_KEYS).agg(F.count_distinct("log_pos").alias("events"))
        held = F.when(F.col("expired"), F.lit(0)).otherwise(F.col("events")).cast("bigint")
        times = file_times(seen, self.keep)
        return times.join(events, FILE_KEYS).select(*FILE_KEYS, "closed_at", "keep_until", held.alias("held_events"))
