"""Byte-level access to binary columns, as native Spark expressions.

Binary log fields are little-endian unsigned integers at fixed or computed
offsets.  Spark has no function that reads an integer out of a binary value,
so these helpers go through ``hex``: the bytes become hex digits, the digit
pairs are put in big-endian order and ``conv`` turns them into a number.  All
of it runs in the JVM inside whole-stage code generation.

Offsets are 0-based, like the binary log format; lengths are in bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def bytes_at(b: Column, offset, length) -> Column:
    """``length`` bytes of ``b`` starting at 0-based ``offset``."""
    return b.substr(_c(offset) + 1, _c(length))


def tail(b: Column, offset) -> Column:
    """The bytes of ``b`` from 0-based ``offset`` to the end."""
    return b.substr(_c(offset) + 1, F.length(b))


def _le_hex(h: Column, n: int) -> Column:
    """Reorder the hex digits of ``n`` little-endian bytes into big-endian order."""
    return F.concat(*[h.substr(2 * k + 1, 2) for k in reversed(range(n))])


def le_uint(b: Column, offset, n: int) -> Column:
    """Unsigned little-endian integer of ``n`` (1..7) bytes at ``offset``, as bigint.

    NULL when the bytes are not all there.
    """
    chunk = bytes_at(b, offset, n)
    value = F.conv(_le_hex(F.hex(chunk), n), 16, 10).cast("bigint")
    return F.when(F.length(chunk) == n, value)


def le_int64(b: Column, offset) -> Column:
    """Signed (two's complement) little-endian 64-bit integer at ``offset``."""
    chunk = bytes_at(b, offset, 8)
    value = F.conv(_le_hex(F.hex(chunk), 8), 16, -10).cast("bigint")
    return F.when(F.length(chunk) == 8, value)


def byte_at(b: Column, offset) -> Column:
    """The unsigned byte at ``offset`` as int, NULL past the end."""
    chunk = bytes_at(b, offset, 1)
    return F.when(F.length(chunk) == 1, F.conv(F.hex(chunk), 16, 10).cast("int"))


def packed_uint(b: Column, offset) -> tuple[Column, Column]:
    """A length-encoded integer at ``offset``: (value, width in bytes).

    First byte below 251 is the value; 252, 253 and 254 announce a 2-, 3- or
    8-byte little-endian value that follows.
    """
    first = byte_at(b, offset)
    value = (
        F.when(first < 251, first.cast("bigint"))
        .when(first == 252, le_uint(b, _c(offset) + 1, 2))
        .when(first == 253, le_uint(b, _c(offset) + 1, 3))
        .when(first == 254, le_int64(b, _c(offset) + 1))
    )
    width = F.when(first < 251, 1).when(first == 252, 3).when(first == 253, 4).when(first == 254, 9)
    return value, width


def be_hex_to_signed(h: Column) -> Column:
    """Hex digits (big-endian, at most 16) read as a two's complement 64-bit integer."""
    return F.conv(h, 16, -10).cast("bigint")


def le_bytes_to_signed(b: Column, max_bytes: int = 8) -> Column:
    """The first ``max_bytes`` bytes of ``b`` read little-endian, two's complement at 8 bytes.

    Shorter values are zero-extended; empty values give 0.
    """
    h = F.hex(b.substr(1, max_bytes))
    reordered = F.concat(*[h.substr(2 * k + 1, 2) for k in reversed(range(max_bytes))])
    return F.coalesce(F.conv(F.when(reordered != "", reordered), 16, -10).cast("bigint"), F.lit(0).cast("bigint"))


def file_seq(log_file: Column) -> Column:
    """The number after the last dot of a log file name (``mysql-bin.000042`` gives 42)."""
    digits = F.regexp_extract(log_file, r"\.([0-9]+)$", 1)
    return F.when(digits != "", digits.cast("decimal(38,0)").cast("bigint"))


def utf8_text(b: Column) -> Column:
    """Bytes read as UTF-8, each invalid sequence replaced by U+FFFD."""
    return F.call_function("make_valid_utf8", b.cast("string"))
