"""Landed binary log files: pick one copy per file and split it into events.

``log_segments`` is a Parquet table of whole log files (``path``,
``modified_at``, ``length``, ``content``).  A file may have landed several
times; shorter copies are prefixes of the longest, so the longest copy is the
one to read.  ``tributary.streaming.log_folder`` follows log files in a folder.

Choosing the copy looks only at file metadata.  The choice (one row per file)
is joined back to the content without moving the content: by broadcast when
its row count is within a checked bound, by a shuffle join beyond it.

Splitting a file into events is inherently sequential (each event's size is in
its header), so it runs in Python over Arrow batches, one file per row; the
events come out in file order, each with its end offset as ``log_pos``.
"""

from __future__ import annotations

import struct

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.binary import byte_at, file_seq
from tributary.session import scratch_path

MAGIC = b"\xfebin"
HEADER_LEN = 19
FORMAT_DESCRIPTION_EVENT = 15
ROTATE_EVENT = 4
STOP_EVENT = 3

_PATH = r"^(?:.*/)?binlogs/([^/]+)/([^/]+\.[0-9]+)$"

SPLIT_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("log_file", T.StringType()),
        T.StructField("file_seq", T.LongType()),
        T.StructField("log_pos", T.LongType()),
        T.StructField("event", T.BinaryType()),
        T.StructField("error", T.StringType()),
        T.StructField("kind", T.StringType()),
    ]
)


def _named(segments: DataFrame) -> DataFrame:
    """Copies of log files only (``binlogs/<source>/<base>.<digits>``), with names."""
    return segments.where(F.col("path").rlike(_PATH)).withColumns(
        {
            "source": F.regexp_extract("path", _PATH, 1),
            "log_file": F.regexp_extract("path", _PATH, 2),
        }
    )


def _chosen_copies(segments: DataFrame) -> DataFrame:
    """One row per log file: the longest copy (latest among equally long ones),
    identified by its Parquet file and row index, plus the number of copies."""
    slim = _named(
        segments.select(
            "path",
            "modified_at",
            "length",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.row_index").alias("_row"),
        )
    )
    best = F.max(F.struct("length", "modified_at", (-F.col("_row")).alias("_neg_row"), "_file")).alias("_best")
    return slim.groupBy("path", "source", "log_file").agg(best, F.count(F.lit(1)).alias("copies")).select(
        "path",
        "source",
        "log_file",
        F.col("_best.length").alias("length"),
        F.col("_best.modified_at").alias("modified_at"),
        F.col("_best._file").alias("_file"),
        (-F.col("_best._neg_row")).alias("_row"),
        "copies",
    )


def longest_copies(segments: DataFrame) -> DataFrame:
    """The content of the longest copy of every log file.

    Columns: path, source, log_file, file_seq, modified_at, length, copies, content.
    """
    content = segments.select(
        "content", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    return content.join(_chosen_copies(segments), ["_file", "_row"]).select(
        "path",
        "source",
        "log_file",
        file_seq(F.col("log_file")).alias("file_seq"),
        "modified_at",
        "length",
        "copies",
        "content",
    )


def _checksummed(data: bytes) -> bool:
    """Whether the format description at the start of a log file declares checksums."""
    if len(data) < len(MAGIC) + HEADER_LEN or data[len(MAGIC) + 4] != FORMAT_DESCRIPTION_EVENT:
        return False
    end = len(MAGIC) + struct.unpack_from("<I", data, len(MAGIC) + 9)[0]
    return len(data) >= end and data[end - 5] != 0


#: Bytes of events that a task gathers before it passes them on.
_HELD_BYTES = 8_000_000


def _split_batches(batches):
    """Split each file of a batch into whole events, or reject it.

    Every file also gets one ``summary`` row: its last whole event, the offset
    just past it, and an error if anything follows there, which tells whether
    the file is complete and closed.
    """
    out_cols = {n: [] for n in SPLIT_SCHEMA.names}
    held = 0

    def emit(src, name, seq, pos, event, error, kind):
        nonlocal held
        held += len(event or b"")
        for col, val in zip(SPLIT_SCHEMA.names, (src, name, seq, pos, event, error, kind)):
            out_cols[col].append(val)

    def flush():
        nonlocal held
        held = 0
        batch = pa.RecordBatch.from_arrays(
            [pa.array(out_cols[n], type=t) for n, t in zip(SPLIT_SCHEMA.names, _ARROW_TYPES)], names=SPLIT_SCHEMA.names
        )
        for v in out_cols.values():
            v.clear()
        return batch

    for batch in batches:
        srcs = batch.column("source").to_pylist()
        names = batch.column("log_file").to_pylist()
        seqs = batch.column("file_seq").to_pylist()
        contents = batch.column("content")
        starts = batch.column("start").to_pylist()
        for k in range(batch.num_rows):
            data = contents[k].as_py()
            src, name, seq = srcs[k], names[k], seqs[k]
            if data is None or data[:4] != MAGIC:
                emit(src, name, seq, None, data, "file does not start with the binary log magic bytes", "magic")
                continue
            n = len(data)
            checksummed = _checksummed(data)
            if checksummed:
                emit(src, name, seq, None, data, "file declares event checksums, which are not supported", "checksum")
            off, last = starts[k], None
            while off + HEADER_LEN <= n:
                size = struct.unpack_from("<I", data, off + 9)[0]
                if size < HEADER_LEN or off + size > n:
                    break
                last = data[off : off + size]
                off += size
                if not checksummed:
                    emit(src, name, seq, off, last, None, "event")
                    if len(out_cols["source"]) >= 8192 or held >= _HELD_BYTES:
                        yield flush()
            left = "incomplete event at the end of the file" if off < n else None
            if left and not checksummed:
                emit(src, name, seq, off, data[off:], left, "tail")
            emit(src, name, seq, off, last, left, "summary")
            if held >= _HELD_BYTES:
                yield flush()
        if out_cols["source"]:
            yield flush()


_ARROW_TYPES = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string(), pa.string()]


def split_segments(copies: DataFrame) -> DataFrame:
    """Events and scan rejects of chosen file copies (see ``SPLIT_SCHEMA``).

    ``kind`` is ``event`` for an event, ``summary`` for the per-file summary,
    or the reason of a reject: ``magic`` or ``checksum`` for a file that cannot
    be read (log_pos NULL, the whole file as ``event``) and ``tail`` for an
    incomplete trailing event (log_pos its start offset).  A column ``start``
    of ``copies`` tells where to begin in each file; by default with the first event.
    """
    start = F.col("start") if "start" in copies.columns else F.lit(len(MAGIC))
    columns = copies.select("source", "log_file", "file_seq", "content", start.cast("long").alias("start"))
    return columns.mapInArrow(_split_batches, SPLIT_SCHEMA)


def split_once(segments: DataFrame) -> DataFrame:
    """``split_segments`` of the longest copy of each landed log file, written as a table for jobs that read it more than once."""
    path = scratch_path(segments.sparkSession, "split-events")
    split_segments(longest_copies(segments)).write.parquet(path)
    return segments.sparkSession.read.parquet(path)


def scan_log(segments: DataFrame) -> DataFrame:
    """One row per complete event of the longest copy of each landed log file.

    Columns: source, log_file, file_seq, log_pos, event.
    """
    return split_segments(longest_copies(segments)).where(F.col("kind") == "event").drop("error", "kind")


def scan_rejects(split: DataFrame) -> DataFrame:
    """Rejects (stage ``scan``) from ``split_segments`` output."""
    return split.where(F.col("kind").isin("magic", "checksum", "tail")).select(
        "source", "log_file", "log_pos", F.lit("scan").alias("stage"), "error", F.col("event").alias("data")
    )


def latest_segment_copies(segments: DataFrame) -> DataFrame:
    """One row per landed log file: the chosen copy and whether it is whole.

    ``complete``: starts with the magic bytes and splits into whole events
    with nothing left over.  ``closed``: complete and its last event is a
    rotate or stop event.  Computed from the chosen copy's content with native
    expressions over the split events.
    """
    copies = longest_copies(segments)
    split = split_segments(copies).where(F.col("kind") != "event")
    per_file = split.groupBy("source", "log_file").agg(
        F.max((F.col("kind") == "magic") | ((F.col("kind") == "summary") & F.col("error").isNotNull())).alias("_broken"),
        F.max(F.when(F.col("kind") == "summary", byte_at(F.col("event"), 4))).alias("_last_type"),
    )
    complete = ~F.coalesce(F.col("_broken"), F.lit(True))
    return copies.drop("content").join(per_file, ["source", "log_file"], "left").select(
        "path",
        "source",
        "log_file",
        "file_seq",
        "modified_at",
        "length",
        "copies",
        complete.alias("complete"),
        (complete & F.coalesce(F.col("_last_type").isin(ROTATE_EVENT, STOP_EVENT), F.lit(False))).alias("closed"),
    )


__all__ = [
    "longest_copies",
    "split_segments",
    "split_once",
    "scan_log",
    "scan_rejects",
    "latest_segment_copies",
]
