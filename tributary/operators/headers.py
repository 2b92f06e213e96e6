"""Event headers and the small fixed-layout event bodies, parsed natively.

Every binary log event starts with a 19-byte header: timestamp (uint32
seconds), type (1 byte), server id (uint32), event size (uint32), end position
(uint32) and flags (uint16), all little-endian.  This module reads the header
and the format-description and query bodies with built-in Spark expressions,
so the work stays in the JVM and filters on the event type run before any
Python code sees an event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.binary import byte_at, bytes_at, le_uint, tail, utf8_text

HEADER_LEN = 19

# Event type codes of MySQL's binary log format (version 4).
QUERY_EVENT = 2
STOP_EVENT = 3
ROTATE_EVENT = 4
XID_EVENT = 16
FORMAT_DESCRIPTION_EVENT = 15
TABLE_MAP_EVENT = 19
WRITE_ROWS_V1, UPDATE_ROWS_V1, DELETE_ROWS_V1 = 23, 24, 25
WRITE_ROWS_V2, UPDATE_ROWS_V2, DELETE_ROWS_V2 = 30, 31, 32

ROWS_EVENT_TYPES = (WRITE_ROWS_V1, UPDATE_ROWS_V1, DELETE_ROWS_V1, WRITE_ROWS_V2, UPDATE_ROWS_V2, DELETE_ROWS_V2)

POSITION = ["source", "log_file", "file_seq", "log_pos"]


def event_type_of(event: Column) -> Column:
    return byte_at(event, 4)


def event_kind(event_type: Column) -> Column:
    return (
        F.when(event_type == QUERY_EVENT, "query")
        .when(event_type == FORMAT_DESCRIPTION_EVENT, "format")
        .when(event_type == TABLE_MAP_EVENT, "table_map")
        .when(event_type.isin(WRITE_ROWS_V1, WRITE_ROWS_V2), "insert")
        .when(event_type.isin(UPDATE_ROWS_V1, UPDATE_ROWS_V2), "update")
        .when(event_type.isin(DELETE_ROWS_V1, DELETE_ROWS_V2), "delete")
        .otherwise("other")
    )


def header_columns(event: Column) -> list[Column]:
    etype = event_type_of(event)
    return [
        F.timestamp_seconds(le_uint(event, 0, 4)).alias("event_ts"),
        etype.alias("event_type"),
        event_kind(etype).alias("event_kind"),
        le_uint(event, 5, 4).alias("server_id"),
        le_uint(event, 9, 4).alias("event_size"),
        le_uint(event, 17, 2).cast("int").alias("flags"),
        tail(event, HEADER_LEN).alias("body"),
    ]


def event_headers(events: DataFrame) -> DataFrame:
    """One row per event: position, header fields, kind and body.

    ``events`` has the position columns and ``event`` (the whole event).
    """
    return events.select(*POSITION, *header_columns(F.col("event")))


def row_events_only(events: DataFrame) -> DataFrame:
    """Keep only rows events (v1 and v2 insert, update and delete)."""
    etype = event_type_of(F.col("event"))
    return events.where(etype.isin(*ROWS_EVENT_TYPES)).select(*POSITION, etype.alias("event_type"), "event")


def log_formats(events: DataFrame) -> DataFrame:
    """Format-description events: log version, server version, creation time,
    header length and the checksum algorithm (0 none, 1 CRC32)."""
    e = F.col("event")
    body = tail(e, HEADER_LEN)
    server = F.regexp_extract(bytes_at(body, 2, 50).cast("string"), "^([^\\x00]*)", 1)
    return events.where(event_type_of(e) == FORMAT_DESCRIPTION_EVENT).select(
        *POSITION,
        le_uint(body, 0, 2).cast("int").alias("binlog_version"),
        server.alias("server_version"),
        F.timestamp_seconds(le_uint(body, 52, 4)).alias("created_at"),
        byte_at(body, 56).alias("header_length"),
        byte_at(e, F.length(e) - 5).alias("checksum_alg"),
    )


def checksum_declared(event: Column) -> Column:
    """True for a format description that declares event checksums."""
    return (event_type_of(event) == FORMAT_DESCRIPTION_EVENT) & (byte_at(event, F.length(event) - 5) != 0)


def statement_text(event: Column) -> Column:
    """The SQL text of a query event."""
    body = tail(event, HEADER_LEN)
    return utf8_text(tail(body, le_uint(body, 11, 2) + byte_at(body, 8) + 14))


def statement_log(events: DataFrame) -> DataFrame:
    """Query events (BEGIN, DDL and other statements) with schema and SQL text."""
    e = F.col("event")
    body = tail(e, HEADER_LEN)
    schema_len = byte_at(body, 8)
    status_len = le_uint(body, 11, 2)
    schema_off = status_len + 13
    return events.where(event_type_of(e) == QUERY_EVENT).select(
        *POSITION,
        F.timestamp_seconds(le_uint(e, 0, 4)).alias("event_ts"),
        le_uint(body, 0, 4).alias("thread_id"),
        le_uint(body, 4, 4).alias("exec_time"),
        le_uint(body, 9, 2).cast("int").alias("error_code"),
        utf8_text(bytes_at(body, schema_off, schema_len)).alias("schema"),
        statement_text(e).alias("sql"),
    )
