"""Schema binding: attach to every rows event the table map that defines it.

A rows event names its table by a numeric id, which a table-map event earlier
in the same log file binds to a database, table and column layout.  Ids are
reused (after a server restart the same id can name another table), so the
binding is an *as-of* join: the latest table map with the same id and a lower
position in the same file.

In Spark this is one window over the events of a file and id, ordered by
position, taking the last table map seen so far.  Table maps and rows events
are read from the same pass over the events, so the input is scanned once,
and the window partitions by (source, log_file, table_id), which bounds every
window group by one log file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.binary import le_uint
from tributary.operators.catalog import with_table_map
from tributary.operators.headers import HEADER_LEN, ROWS_EVENT_TYPES, TABLE_MAP_EVENT, event_type_of
from tributary.functions.binary import tail

EVENT_KEYS = ["source", "log_file", "file_seq", "log_pos"]
#: Why a rows event without a table map is rejected.
UNBOUND = "no table map with this table id earlier in the file"
BOUND_COLUMNS = [
    "source",
    "log_file",
    "file_seq",
    "log_pos",
    "table_id",
    "map_log_pos",
    "database",
    "table",
    "layout",
    "event",
]


def bind_schema(events: DataFrame) -> DataFrame:
    """Every rows event with the table map that applies to it.

    ``events`` has source, log_file, file_seq, log_pos and event.  Returns
    one row per rows event with ``BOUND_COLUMNS``; map_log_pos, database,
    table and layout are NULL when no table map applies.  If ``events`` has a
    column ``error``, it is returned as well, and events with an error are
    passed on without being read.
    """
    e = F.col("event")
    errors = ["error"] if "error" in events.columns else []
    usable = F.col("error").isNull() if errors else F.lit(True)
    both = events.select(
        *EVENT_KEYS, "event", *errors, F.when(usable, event_type_of(e)).alias("_type"), F.when(usable, le_uint(e, HEADER_LEN, 6)).alias("_id")
    ).where(~usable | F.col("_type").isin(TABLE_MAP_EVENT, *ROWS_EVENT_TYPES))
    is_map = F.coalesce(F.col("_type") == TABLE_MAP_EVENT, F.lit(False))
    by_table = Window.partitionBy("source", "log_file", "_id").orderBy("log_pos")
    so_far = by_table.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Servers repeat the table map in every transaction; only one that differs from the last is parsed.
    body = F.when(is_map, tail(e, HEADER_LEN))
    last_body = F.last(body, ignorenulls=True).over(by_table.rowsBetween(Window.unboundedPreceding, -1))
    both = both.select(
        *EVENT_KEYS,
        *errors,
        "_id",
        is_map.alias("_is_map"),
        F.when(~is_map, e).alias("event"),
        F.last(F.when(is_map, F.col("log_pos")), ignorenulls=True).over(so_far).alias("map_log_pos"),
        body.alias("_body"),
        last_body.alias("_last_body"),
    )
    parsed = with_table_map(both, F.when(~F.col("_body").eqNullSafe(F.col("_last_body")), F.col("_body")))
    is_new = F.col("_is_map") & ~F.col("_body").eqNullSafe(F.col("_last_body"))
    mapping = F.when(is_new, F.struct("database", "table", F.col("columns").alias("layout")))
    bound = parsed.withColumn("_bound", F.last(mapping, ignorenulls=True).over(so_far)).where(~F.col("_is_map"))
    return bound.select(
        *EVENT_KEYS,
        F.col("_id").alias("table_id"),
        "map_log_pos",
        F.col("_bound.database").alias("database"),
        F.col("_bound.table").alias("table"),
        F.col("_bound.layout").alias("layout"),
        "event",
        *errors,
    )


def bind_rejects(bound: DataFrame) -> DataFrame:
    """Rows events without a table map, as rejects (stage ``bind``)."""
    return bound.where(F.col("map_log_pos").isNull()).select(
        "source",
        "log_file",
        "log_pos",
        F.lit("bind").alias("stage"),
        F.lit(UNBOUND).alias("error"),
        F.col("event").alias("data"),
    )
