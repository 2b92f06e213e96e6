"""Following a folder in which binary log files appear and grow.

Spark's file stream reads each file once, but a server appends to its newest log file for hours. So the follower
looks at the folder itself, again and again. Each look lists the files, reads those that have grown since the last
one, and goes on in each where it left off: at the end of the last whole event. Everything it keeps lies under a work
folder, in tables with a partition for each look:

* ``changes`` and ``rejects``: what the events new to this look gave;
* ``maps``: table maps, which later events of the same file may need;
* ``offsets``: how far each file was read. It is written last, as one file, which makes the look final.

A look that was cut short is repeated under the same number and replaces whatever it had written, so every change is
in the table once, however often the follower stops.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.binary import file_seq
from tributary.operators.binding import bind_rejects, bind_schema
from tributary.operators.decode import changes_of, decode_bound, decode_rejects
from tributary.operators.headers import TABLE_MAP_EVENT, event_type_of
from tributary.sources.segments import MAGIC, scan_rejects, split_segments
from tributary.streaming.relay_stream import EVENT_COLUMNS, of_files, written

#: ``<source>/<base>.<digits>`` at the end of a path.
LOG_PATH = r"([^/]+)/([^/]+\.[0-9]+)$"
OFFSETS = "path string, source string, log_file string, size long, offset long, unreadable boolean, look long"
MAPS = "source string, log_file string, file_seq long, log_pos long, event binary, look long"


def _read(spark: SparkSession, work: str, name: str, schema: str) -> DataFrame:
    path = os.path.join(work, name)
    return spark.read.schema(schema).parquet(path) if written(spark, path) else spark.createDataFrame([], schema)


def look(spark: SparkSession, folder: str, work: str) -> bool:
    """Take over what is new in the log files of ``folder``; False if nothing has changed since the last look.

    Source and name of a log file come from its path; files not named ``<base>.<digits>`` are ignored. An event
    cut off at a file's end waits for the rest. Files that are no readable logs become rejects once.
    """
    known = _read(spark, work, "offsets", OFFSETS)
    number = (known.agg(F.max("look")).first()[0] or 0) + 1
    last = known.groupBy("path").agg(F.max_by(F.struct("size", "offset", "unreadable"), "look").alias("last")).select("path", "last.*")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    listed = files.load(folder).select("path", "length")  # reads no contents
    grown = listed.where(F.col("path").rlike(LOG_PATH) & (F.col("length") >= len(MAGIC))).join(last, "path", "left")
    grown = grown.where(F.col("size").isNull() | ((F.col("length") > F.col("size")) & ~F.col("unreadable")))
    todo = grown.select("path", F.coalesce("offset", F.lit(len(MAGIC))).alias("start")).collect()  # names and numbers only
    if not todo:
        return False

    def put(table: DataFrame, name: str) -> DataFrame:
        path = os.path.join(work, name, f"look={number}")
        table.write.mode("overwrite").parquet(path)
        return spark.read.schema(table.schema).parquet(path)

    starts = spark.createDataFrame([tuple(r) for r in todo], "path string, start long")
    contents = files.load([r.path for r in todo]).join(F.broadcast(starts), "path").withColumns(
        {"source": F.regexp_extract("path", LOG_PATH, 1), "log_file": F.regexp_extract("path", LOG_PATH, 2)}
    )
    split = put(split_segments(contents.withColumn("file_seq", file_seq(F.col("log_file")))), "split")
    new = split.where("kind = 'event'").select(*EVENT_COLUMNS)
    names = [tuple(r) for r in split.select("source", "log_file").distinct().collect()]
    earlier = of_files(_read(spark, work, "maps", MAPS).where(F.col("look") < number), names).select(*EVENT_COLUMNS)
    bound = bind_schema(earlier.unionByName(new))
    decoded = put(decode_bound(bound).drop("layout"), "decoded")
    put(changes_of(decoded), "changes")
    unreadable = split.where(F.col("kind").isin("magic", "checksum"))
    put(scan_rejects(unreadable).unionByName(bind_rejects(bound)).unionByName(decode_rejects(decoded)), "rejects")
    put(new.where(event_type_of(F.col("event")) == TABLE_MAP_EVENT), "maps")
    reached = split.groupBy("source", "log_file").agg(
        F.max(F.when(F.col("kind") == "summary", F.col("log_pos"))).alias("offset"),
        F.max(F.col("kind").isin("magic", "checksum")).alias("unreadable"),
    )
    sizes = contents.select("path", "source", "log_file", F.col("length").alias("size"))
    put(sizes.join(reached, ["source", "log_file"]).select("path", "source", "log_file", "size", "offset", "unreadable").coalesce(1), "offsets")
    return True


def changes(spark: SparkSession, work: str) -> DataFrame:
    """The change table that all finished looks have built."""
    nothing = changes_of(decode_bound(bind_schema(spark.createDataFrame([], MAPS))))
    return _finished(spark, work, "changes", nothing)


def rejects(spark: SparkSession, work: str) -> DataFrame:
    """What could not be used, with stage and reason."""
    return _finished(spark, work, "rejects", bind_rejects(bind_schema(spark.createDataFrame([], MAPS))))


def _finished(spark: SparkSession, work: str, name: str, nothing: DataFrame) -> DataFrame:
    last = _read(spark, work, "offsets", OFFSETS).agg(F.max("look")).first()[0]
    if last is None:
        return nothing
    schema = nothing.withColumn("look", F.lit(0).cast("long")).schema
    return spark.read.schema(schema).parquet(os.path.join(work, name)).where(F.col("look") <= last).drop("look")
