"""Table-map events: the history of table layouts, parsed natively.

A table-map body holds the table id (6 bytes), flags (2), the database and
table names (each a length byte, the name and a NUL), a length-encoded column
count, one type byte per column, a length-encoded metadata block and a
nullability bitmap.  Metadata is 1 byte for FLOAT, DOUBLE, BLOB, JSON,
GEOMETRY, TIMESTAMP2, DATETIME2 and TIME2, 2 bytes for VARCHAR, VAR_STRING,
NEWDECIMAL, BIT, STRING, ENUM and SET, and absent otherwise.

The per-column arrays are built with higher-order functions over the hex of
the type, metadata and bitmap blocks, so no Python runs for table maps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from tributary.functions.binary import byte_at, bytes_at, le_uint, packed_uint, tail
from tributary.operators.headers import HEADER_LEN, POSITION, TABLE_MAP_EVENT, event_type_of

# Metadata bytes per column type code (types not listed have none).
ONE_BYTE_META = (4, 5, 252, 245, 255, 17, 18, 19)
TWO_BYTE_META = (15, 253, 246, 16, 254, 247, 248)

LAYOUT_TYPE = "array<struct<type_code:int,meta:binary,nullable:boolean>>"


def _meta_size(t):
    return F.when(t.isin(*ONE_BYTE_META), 1).when(t.isin(*TWO_BYTE_META), 2).otherwise(0)


def with_table_map(df: DataFrame, body: Column) -> DataFrame:
    """``df`` plus the table-map fields of ``body``: table_id, database, table, columns.

    The fields sit at offsets that depend on earlier fields, so they are
    computed in stages; each stage is its own projection and references the
    previous one by name, which keeps every expression small (one offset is
    evaluated once per row, not once per use).  Rows where ``body`` is NULL get
    NULL fields.
    """
    keep = df.columns
    b = F.col("_tm_body")
    s1 = df.withColumn("_tm_body", body).select(
        *keep,
        "_tm_body",
        byte_at(b, 8).alias("_tm_db_len"),
    )
    s2 = s1.select(
        *keep,
        "_tm_body",
        "_tm_db_len",
        byte_at(b, F.col("_tm_db_len") + 10).alias("_tm_tbl_len"),
    )
    count_off = F.col("_tm_db_len") + F.col("_tm_tbl_len") + 12
    ncols, count_w = packed_uint(b, count_off)
    s3 = s2.select(
        *keep,
        "_tm_body",
        "_tm_db_len",
        "_tm_tbl_len",
        ncols.cast("int").alias("_tm_ncols"),
        (count_off + count_w).alias("_tm_types_off"),
    )
    n = F.col("_tm_ncols")
    meta_len, meta_w = packed_uint(b, F.col("_tm_types_off") + n)
    s4 = s3.select(
        *keep,
        "_tm_body",
        "_tm_db_len",
        "_tm_tbl_len",
        "_tm_ncols",
        "_tm_types_off",
        meta_len.cast("int").alias("_tm_meta_len"),
        (F.col("_tm_types_off") + n + meta_w).alias("_tm_meta_off"),
    )
    s5 = s4.select(
        *keep,
        le_uint(b, 0, 6).alias("table_id"),
        bytes_at(b, 9, F.col("_tm_db_len")).cast("string").alias("database"),
        bytes_at(b, F.col("_tm_db_len") + 11, F.col("_tm_tbl_len")).cast("string").alias("table"),
        "_tm_ncols",
        F.hex(bytes_at(b, F.col("_tm_types_off"), n)).alias("_tm_types_hex"),
        F.hex(bytes_at(b, F.col("_tm_meta_off"), F.col("_tm_meta_len"))).alias("_tm_meta_hex"),
        F.hex(bytes_at(b, F.col("_tm_meta_off") + F.col("_tm_meta_len"), F.floor((n + 7) / 8).cast("int"))).alias(
            "_tm_null_hex"
        ),
    )
    types_hex, meta_hex, null_hex = F.col("_tm_types_hex"), F.col("_tm_meta_hex"), F.col("_tm_null_hex")
    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    s6 = s5.select(
        *keep,
        "table_id",
        "database",
        "table",
        "_tm_meta_hex",
        "_tm_null_hex",
        F.transform(idx, lambda i: F.conv(types_hex.substr(i * 2 + 1, F.lit(2)), 16, 10).cast("int")).alias("_tm_codes"),
    )
    codes = F.col("_tm_codes")
    # Running metadata offsets: offsets[k] = sum of metadata sizes of columns 0..k-1.
    offsets = F.aggregate(
        codes,
        F.struct(F.lit(0).alias("off"), F.array().cast("array<int>").alias("offs")),
        lambda acc, t: F.struct(
            (acc["off"] + _meta_size(t)).alias("off"), F.concat(acc["offs"], F.array(acc["off"])).alias("offs")
        ),
        lambda acc: acc["offs"],
    )
    s7 = s6.select(*keep, "table_id", "database", "table", "_tm_meta_hex", "_tm_null_hex", "_tm_codes", offsets.alias("_tm_offs"))
    metas = F.zip_with(codes, F.col("_tm_offs"), lambda t, off: F.unhex(meta_hex.substr(off * 2 + 1, _meta_size(t) * 2)))
    nullable = F.transform(
        codes,
        lambda _t, i: F.floor(
            F.conv(null_hex.substr(F.floor(i / 8).cast("int") * 2 + 1, F.lit(2)), 16, 10).cast("int")
            / F.pow(F.lit(2.0), i % 8)
        )
        % 2
        == 1,
    )
    columns = F.arrays_zip(codes, metas, nullable).cast(LAYOUT_TYPE)
    return s7.select(*keep, "table_id", "database", "table", F.when(F.col("_tm_codes").isNotNull(), columns).alias("columns"))


def table_catalog(events: DataFrame) -> DataFrame:
    """One row per table-map event: position, table id, names and column layout."""
    e = F.col("event")
    maps = events.where(event_type_of(e) == TABLE_MAP_EVENT).select(*POSITION, tail(e, HEADER_LEN).alias("_body"))
    return with_table_map(maps.select(*POSITION, "_body"), F.col("_body")).drop("_body")


def layout_history(catalog: DataFrame) -> DataFrame:
    """Runs of identical consecutive table maps per (source, log_file, table_id).

    A new run starts when database, table or column types change from the
    previous map of the same id; each run reports its first and last position
    and how many maps it spans.  Table ids restart in every file, so runs never
    cross files.
    """
    w = Window.partitionBy("source", "log_file", "table_id").orderBy("log_pos")
    keyed = catalog.select(
        "source",
        "log_file",
        "table_id",
        "log_pos",
        "database",
        "table",
        F.transform("columns", lambda c: c["type_code"]).alias("type_codes"),
    )
    sig = F.struct("database", "table", "type_codes")
    marked = keyed.withColumn(
        "_new", F.when(F.lag(sig).over(w).eqNullSafe(sig), 0).otherwise(1)
    ).withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return marked.groupBy("source", "log_file", "table_id", "_run").agg(
        F.min("log_pos").alias("first_pos"),
        F.max("log_pos").alias("last_pos"),
        F.first("database").alias("database"),
        F.first("table").alias("table"),
        F.first("type_codes").alias("type_codes"),
        F.count(F.lit(1)).alias("maps"),
    ).select("source", "log_file", "table_id", "first_pos", "last_pos", "database", "table", "type_codes", "maps")
