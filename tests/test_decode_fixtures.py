"""Row decoding against captured MySQL 5.7 cell bytes.

Each case wraps the captured cells of one table in a one-row v2 insert event
(built here) and decodes it with the table's layout.
"""

import struct
from datetime import datetime

import pytest

from tributary.operators.decode import DecodeError, decode_rows_event

HEADER = 19


def rows_event(event_type, table_id, width, images, present=None):
    body = table_id.to_bytes(6, "little") + b"\x00\x00"
    if event_type >= 30:
        body += struct.pack("<H", 2)
    body += bytes([width])
    nbm = (width + 7) // 8
    present = present if present is not None else (1 << width) - 1
    body += present.to_bytes(nbm, "little")
    if event_type in (24, 31):
        body += present.to_bytes(nbm, "little")
    for img in images:
        body += img
    size = HEADER + len(body)
    header = struct.pack("<IBIIIH", 0, event_type, 1, size, 1000 + size, 0)
    return header + body


def image(cells, nulls=0, width=None):
    width = width if width is not None else len(cells)
    return nulls.to_bytes((width + 7) // 8, "little") + b"".join(bytes.fromhex(c) for c in cells)


def values(layout, cells):
    ev = rows_event(30, 7, len(layout), [image(cells)])
    op, rows = decode_rows_event(ev, [(code, bytes.fromhex(meta)) for code, meta in layout])
    assert op == "insert" and len(rows) == 1
    before, after = rows[0]
    assert before is None
    return [c[4] for c in after]


def test_decimal():
    assert values([(0xF6, "0802")], ["800bd831"]) == ["3032.49"]


def test_varchar_one_and_two_byte_lengths():
    got = values([(0x0F, "7800"), (0x0F, "0006")], ["087374722074657374", "0a00736c6f6e67206c6f6e67"])
    assert got == [b"str test", b"slong long"]


def test_bigint_char_float_datetime():
    got = values(
        [(0x08, ""), (0xFE, "fe3c"), (0x04, "04"), (0x12, "00")],
        ["f2e1f2bb1c000000", "096368617220686f6765", "2c9f3645", "998a977b16"],
    )
    assert got[0] == 123412341234
    assert got[1] == b"char hoge"
    assert f"{got[2]:f}" == "2921.948242"
    assert got[3] == int((datetime(2011, 11, 11, 23, 44, 22) - datetime(1970, 1, 1)).total_seconds() * 1_000_000)


def test_year_time_date_timestamp():
    got = values([(0x0D, ""), (0x13, "00"), (0x0A, ""), (0x11, "00")], ["70", "80c8b8", "1ebf0f", "546ff369"])
    assert got[0] == 2012
    assert got[1] == (12 * 3600 + 34 * 60 + 56) * 1_000_000
    assert got[2] == int((datetime(2015, 8, 30) - datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    assert got[3] == int((datetime(2014, 11, 22, 2, 22, 33) - datetime(1970, 1, 1)).total_seconds() * 1_000_000)


def test_blobs_of_every_length_prefix():
    got = values(
        [(0xFC, "02"), (0xFC, "01"), (0xFC, "03"), (0xFC, "04")],
        ["02002233", "0701839292729203", "060000092200983902", "050000008281181992"],
    )
    assert got == [bytes.fromhex(h) for h in ("2233", "01839292729203", "092200983902", "8281181992")]


def test_bit_enum_set():
    got = values([(0x10, "0304"), (0xFE, "f701"), (0xFE, "f801")], ["0000000023", "02", "05"])
    assert got == [bytes.fromhex("0000000023"), 2, 5]


@pytest.mark.parametrize(
    "cells,expected",
    [
        (["64000000", "b0040000", "2c01", "37", "bcdb0f", "a274393502000000"], [100, 1200, 300, 55, 1039292, 9482892450]),
        (["9cffffff", "50fbffff", "d4fe", "c9", "4424f0", "5e8bc6cafdffffff"], [-100, -1200, -300, -55, -1039292, -9482892450]),
    ],
)
def test_signed_integers(cells, expected):
    layout = [(0x03, ""), (0x03, ""), (0x02, ""), (0x01, ""), (0x09, ""), (0x08, "")]
    assert values(layout, cells) == expected


def test_update_pairs_images_and_marks_nulls():
    layout = [(0x03, b""), (0x0F, bytes.fromhex("7800"))]
    before = image(["01000000", "0161"])
    after = image(["01000000"], nulls=0b10, width=2)
    op, rows = decode_rows_event(rows_event(31, 7, 2, [before, after]), layout)
    assert op == "update"
    (b, a), = rows
    assert [c[4] for c in b] == [1, b"a"]
    assert a[1][2] is True and a[1][4] is None


def test_partial_image_absent_cells():
    layout = [(0x03, b""), (0x03, b""), (0x03, b"")]
    ev = rows_event(32, 7, 3, [image(["05000000"], width=1)], present=0b001)
    op, rows = decode_rows_event(ev, layout)
    assert op == "delete"
    cells = rows[0][0]
    assert cells[0][4] == 5
    assert cells[1][1] is False and cells[2][1] is False


def test_v1_event_has_no_extra_block():
    op, rows = decode_rows_event(rows_event(23, 7, 1, [image(["2a000000"])]), [(0x03, b"")])
    assert op == "insert" and rows[0][1][0][4] == 42


def test_width_mismatch_is_rejected():
    with pytest.raises(DecodeError):
        decode_rows_event(rows_event(30, 7, 2, [image(["01000000", "02000000"])]), [(0x03, b"")])


def test_cut_short_event_is_rejected():
    ev = rows_event(30, 7, 1, [image(["01000000"])])
    with pytest.raises(DecodeError):
        decode_rows_event(ev[:-2], [(0x03, b"")])
