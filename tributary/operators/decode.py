"""Decode rows events into one change per row, with before and after images.

A rows event (insert, update or delete; format v1 or v2) carries the table id,
flags, (v2) an extra-data block, the column count, a bitmap of the columns
present in the row images (two bitmaps for updates), then the images back to
back.  Each image is a NULL bitmap over the present columns followed by the
non-NULL values, whose widths depend on the column type and the metadata from
the table map.  Offsets are sequential and data-dependent, so this step runs
in Python over Arrow batches after the schema has been bound natively; no
event needs another, so the work spreads across tasks by event.  Events of one
layout in a batch are decoded together (``alike_rows``), all others one by one.

Values land in one field of a cell (see ``values.CELL_TYPE``): ``i`` for
integers, YEAR, ENUM, SET and TIME (microseconds); ``d`` for FLOAT and DOUBLE;
``s`` for exact DECIMAL text and VARCHAR/CHAR text (invalid UTF-8 replaced);
``b`` for BLOB, BIT and the raw bytes of VARCHAR/CHAR; ``t`` for DATE,
DATETIME and TIMESTAMP (UTC wall time, microseconds).  Events that do not parse
under their layout become rejects instead of failing the job.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions import values as V
from tributary.functions.decimals import DecodeError, decimal_text
from tributary.operators.alike_rows import PADDING, AlikeRows

CHANGE_COLUMNS = [
    "source",
    "log_file",
    "file_seq",
    "log_pos",
    "row_idx",
    "event_ts",
    "server_id",
    "database",
    "table",
    "op",
    "before",
    "after",
]

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("log_file", T.StringType()),
        T.StructField("file_seq", T.LongType()),
        T.StructField("log_pos", T.LongType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("server_id", T.LongType()),
        T.StructField("database", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("before", V.IMAGE_TYPE),
        T.StructField("after", V.IMAGE_TYPE),
        T.StructField("error", T.StringType()),
        T.StructField("data", T.BinaryType()),
        T.StructField("layout", T.ArrayType(T.StructType([
            T.StructField("type_code", T.IntegerType()),
            T.StructField("meta", T.BinaryType()),
            T.StructField("nullable", T.BooleanType()),
        ]))),
    ]
)

_OPS = {23: "insert", 30: "insert", 24: "update", 31: "update", 25: "delete", 32: "delete"}
_EPOCH_DAYS_SHIFT = 719468


def _days_from_civil(y: int, m: int, d: int) -> int:
    y -= m <= 2
    era = (y if y >= 0 else y - 399) // 400
    yoe = y - era * 400
    doy = (153 * (m + (-3 if m > 2 else 9)) + 2) // 5 + d - 1
    doe = yoe * 365 + yoe // 4 - yoe // 100 + doy
    return era * 146097 + doe - _EPOCH_DAYS_SHIFT


def _wall_micros(y, mo, d, h=0, mi=0, s=0, frac=0):
    if mo == 0 or d == 0 or mo > 12 or d > 31:
        return None  # zero or invalid dates have no timestamp
    return ((_days_from_civil(y, mo, d) * 24 + h) * 60 + mi) * 60 * 1_000_000 + s * 1_000_000 + frac


def _packed(buf, off):
    first = buf[off]
    if first < 251:
        return first, off + 1
    if first == 252:
        return int.from_bytes(buf[off + 1 : off + 3], "little"), off + 3
    if first == 253:
        return int.from_bytes(buf[off + 1 : off + 4], "little"), off + 4
    if first == 254:
        return int.from_bytes(buf[off + 1 : off + 9], "little"), off + 9
    raise DecodeError("bad length-encoded integer")


def _fraction(buf, off, fsp):
    """Fractional seconds of TIMESTAMP2/DATETIME2 in microseconds."""
    n = (fsp + 1) // 2
    if n == 0:
        return 0, off
    v = int.from_bytes(buf[off : off + n], "big")
    return v * (10000, 100, 1)[n - 1], off + n


def _time2_micros(buf, off, fsp):
    """Signed microseconds of a TIME value: 24 bits of hours, minutes and seconds, then its fraction.

    Both parts are one number, stored with half its range added so that negative times sort first. The
    fraction takes a byte for every two digits.
    """
    width = (fsp + 1) // 2
    end = off + 3 + width
    value = int.from_bytes(buf[off:end], "big") - (1 << (23 + 8 * width))
    clock, fraction = divmod(abs(value), 1 << (8 * width))
    seconds = (clock >> 12 & 0x3FF) * 3600 + (clock >> 6 & 0x3F) * 60 + (clock & 0x3F)
    micros = seconds * 1_000_000 + fraction * 100 ** (3 - width if width else 0)
    return (-micros if value < 0 else micros), end


def _column_spec(code: int, meta: bytes):
    """(real type code, parameter) for a column of the layout."""
    if code == V.STRING and len(meta) == 2:
        b0, b1 = meta[0], meta[1]
        if (b0 & 0x30) != 0x30:
            return V.STRING, b1 | (((b0 & 0x30) ^ 0x30) << 4)
        if b0 in (V.ENUM, V.SET):
            return b0, b1 or 1
        return V.STRING, b1
    if code in (V.VARCHAR, V.VAR_STRING):
        return code, int.from_bytes(meta, "little") if meta else 0
    if code in (V.FLOAT, V.DOUBLE, V.BLOB, V.JSON, V.GEOMETRY, V.TIMESTAMP2, V.DATETIME2, V.TIME2):
        return code, meta[0] if meta else 0
    if code in (V.ENUM, V.SET):
        return code, (meta[1] if len(meta) == 2 else 1) or 1
    if code in (V.NEWDECIMAL, V.BIT):
        return code, (meta[0], meta[1]) if len(meta) == 2 else (0, 0)
    return code, None


_BLOB_PREFIX = {V.TINY_BLOB: 1, V.MEDIUM_BLOB: 3, V.LONG_BLOB: 4}


def _read_value(buf, off, code, param):
    """Read one non-NULL value; returns (field, value, new offset)."""
    if code == V.LONGLONG:
        return "i", struct.unpack_from("<q", buf, off)[0], off + 8
    if code == V.LONG:
        return "i", struct.unpack_from("<i", buf, off)[0], off + 4
    if code == V.SHORT:
        return "i", struct.unpack_from("<h", buf, off)[0], off + 2
    if code == V.TINY:
        return "i", struct.unpack_from("<b", buf, off)[0], off + 1
    if code == V.INT24:
        if len(buf) < off + 3:
            raise DecodeError("value cut short")
        v = int.from_bytes(buf[off : off + 3], "little")
        return "i", v - (1 << 24) if v & 0x800000 else v, off + 3
    if code == V.YEAR:
        b = buf[off]
        return "i", (1900 + b) if b else 0, off + 1
    if code == V.FLOAT:
        return "d", struct.unpack_from("<f", buf, off)[0], off + 4
    if code == V.DOUBLE:
        return "d", struct.unpack_from("<d", buf, off)[0], off + 8
    if code == V.NEWDECIMAL:
        text, end = decimal_text(buf, off, param[0], param[1])
        return "s", text, end
    if code in (V.VARCHAR, V.VAR_STRING, V.STRING):
        if param < 256:
            n, off = buf[off], off + 1
        else:
            n, off = struct.unpack_from("<H", buf, off)[0], off + 2
        raw = bytes(buf[off : off + n])
        if len(raw) != n:
            raise DecodeError("string value cut short")
        return "sb", raw, off + n
    if code in (V.ENUM, V.SET):
        width = param
        raw = buf[off : off + width]
        if len(raw) != width:
            raise DecodeError("enum value cut short")
        return "i", int.from_bytes(raw, "little"), off + width
    if code == V.BIT:
        nbytes = param[1] + (1 if param[0] else 0)
        raw = bytes(buf[off : off + nbytes])
        if len(raw) != nbytes:
            raise DecodeError("bit value cut short")
        return "b", raw, off + nbytes
    if code in (V.BLOB, V.JSON, V.GEOMETRY) or code in _BLOB_PREFIX:
        width = _BLOB_PREFIX.get(code) or param
        if not 1 <= width <= 4:
            raise DecodeError(f"bad blob length width {width}")
        n = int.from_bytes(buf[off : off + width], "little")
        off += width
        raw = bytes(buf[off : off + n])
        if len(raw) != n:
            raise DecodeError("blob value cut short")
        return "b", raw, off + n
    if code in (V.DATE, V.NEWDATE):
        v = int.from_bytes(buf[off : off + 3], "little")
        return "t", _wall_micros(v >> 9, (v >> 5) & 15, v & 31), off + 3
    if code == V.DATETIME2:
        v = int.from_bytes(buf[off : off + 5], "big") - 0x8000000000
        frac, end = _fraction(buf, off + 5, param)
        ymd, hms = v >> 17, v & 0x1FFFF
        ym = ymd >> 5
        return "t", _wall_micros(ym // 13, ym % 13, ymd & 31, hms >> 12, (hms >> 6) & 63, hms & 63, frac), end
    if code == V.TIMESTAMP2:
        secs = int.from_bytes(buf[off : off + 4], "big")
        frac, end = _fraction(buf, off + 4, param)
        return "t", (secs * 1_000_000 + frac) if (secs or frac) else None, end
    if code == V.TIME2:
        micros, end = _time2_micros(buf, off, param)
        return "i", micros, end
    if code == V.TIMESTAMP:
        return "i", struct.unpack_from("<I", buf, off)[0], off + 4
    if code == V.DATETIME:
        return "i", struct.unpack_from("<q", buf, off)[0], off + 8
    if code == V.TIME:
        return "i", int.from_bytes(buf[off : off + 3], "little"), off + 3
    raise DecodeError(f"unsupported column type {code}")


def _read_image(buf, off, end, specs, present):
    """One row image: a list of cells (type, present, is_null, field, value)."""
    npresent = sum(present)
    nbm = (npresent + 7) // 8
    if off + nbm > end:
        raise DecodeError("row image cut short")
    nulls = buf[off : off + nbm]
    off += nbm
    cells = []
    k = 0
    for j, (code, param) in enumerate(specs):
        if not present[j]:
            cells.append((code, False, False, None, None))
            continue
        if (nulls[k >> 3] >> (k & 7)) & 1 or code == V.NULL_TYPE:
            cells.append((code, True, True, None, None))
        else:
            try:
                fld, val, off = _read_value(buf, off, code, param)
            except (IndexError, struct.error) as exc:
                raise DecodeError(f"value of column {j} cut short") from exc
            if off > end:
                raise DecodeError(f"value of column {j} runs past the event")
            cells.append((code, True, False, fld, val))
        k += 1
    return cells, off


def _bits(buf, off, n):
    raw = buf[off : off + (n + 7) // 8]
    return [bool((raw[j >> 3] >> (j & 7)) & 1) for j in range(n)], off + (n + 7) // 8


def decode_rows_event(event: bytes, layout: list[tuple[int, bytes]]):
    """Decode one whole rows event under a layout of (type_code, meta) pairs.

    Returns (op, [(before, after), ...]) with images as lists of cells.
    """
    buf = memoryview(event)
    end = len(event)
    etype = event[4]
    op = _OPS.get(etype)
    if op is None:
        raise DecodeError(f"event type {etype} is not a rows event")
    off = 19 + 8
    if etype >= 30:
        extra = struct.unpack_from("<H", buf, off)[0]
        if extra < 2:
            raise DecodeError("bad extra-data length")
        off += extra
    width, off = _packed(buf, off)
    if width != len(layout):
        raise DecodeError(f"event has {width} columns, its table map {len(layout)}")
    specs = [_column_spec(code, bytes(meta or b"")) for code, meta in layout]
    present, off = _bits(buf, off, width)
    present2 = present
    if op == "update":
        present2, off = _bits(buf, off, width)
    if off > end:
        raise DecodeError("rows event header cut short")
    rows = []
    while off < end:
        start = off
        if op == "update":
            before, off = _read_image(buf, off, end, specs, present)
            after, off = _read_image(buf, off, end, specs, present2)
        elif op == "insert":
            before, (after, off) = None, _read_image(buf, off, end, specs, present)
        else:
            (before, off), after = _read_image(buf, off, end, specs, present), None
        if off == start:
            raise DecodeError("row image without columns")
        rows.append((before, after))
    if off != end:
        raise DecodeError("row images overrun the event")
    if not rows:
        raise DecodeError("rows event without rows")
    return op, rows


_CELL_FIELDS = ("i", "d", "s", "b", "t")


class _ImageBuilder:
    """Accumulates images as flat Arrow-ready columns (list<struct<cell>>)."""

    def __init__(self):
        self.offsets = [0]
        self.valid = []
        self.code, self.present, self.is_null = [], [], []
        self.cols = {f: [] for f in _CELL_FIELDS}

    def add(self, cells, real_codes):
        if cells is None:
            self.offsets.append(self.offsets[-1])
            self.valid.append(False)
            return
        for (code, present, is_null, fld, val), real in zip(cells, real_codes):
            self.code.append(real)
            self.present.append(present)
            self.is_null.append(is_null)
            i = d = s = b = t = None
            if fld == "i":
                i = val
            elif fld == "d":
                d = val
            elif fld == "s":
                s = val
            elif fld == "sb":
                b = val
                s = val.decode("utf-8", "replace")
            elif fld == "b":
                b = val
            elif fld == "t":
                t = val
            self.cols["i"].append(i)
            self.cols["d"].append(d)
            self.cols["s"].append(s)
            self.cols["b"].append(b)
            self.cols["t"].append(t)
        self.offsets.append(self.offsets[-1] + len(cells))
        self.valid.append(True)

    def build(self):
        values = pa.StructArray.from_arrays(
            [
                pa.array(self.code, pa.int32()),
                pa.array(self.present, pa.bool_()),
                pa.array(self.is_null, pa.bool_()),
                pa.array(self.cols["i"], pa.int64()),
                pa.array(self.cols["d"], pa.float64()),
                pa.array(self.cols["s"], pa.string()),
                pa.array(self.cols["b"], pa.binary()),
                pa.array(self.cols["t"], pa.timestamp("us")),
            ],
            names=["type_code", "present", "is_null", "i", "d", "s", "b", "t"],
        )
        offsets = pa.array(self.offsets, pa.int32())
        mask = pa.array([not v for v in self.valid], pa.bool_())
        return pa.ListArray.from_arrays(offsets, values, mask=mask)


#: Bytes of events taken from a batch, and cells given back, at once. They bound the memory of a task, as a cell takes
#: far more room than in its event.
_BYTES, _CELLS = 4_000_000, 100_000
#: Fewer events of one layout than this are decoded one by one.
_ALIKE = 4
_KEPT = ("source", "log_file", "file_seq", "log_pos", "database", "table")


class _DecodedRows:
    """Accumulates decoded rows of the events of ``batch``."""

    def __init__(self, batch):
        self.batch = batch
        self.take = []
        self.out = {n: [] for n in ("row_idx", "event_ts", "server_id", "op", "error", "data")}
        self.before, self.after = _ImageBuilder(), _ImageBuilder()

    def cells(self):
        return len(self.before.code) + len(self.after.code)

    def build(self):
        out = self.out
        built = {
            "row_idx": pa.array(out["row_idx"], pa.int32()),
            "event_ts": pa.array(out["event_ts"], pa.timestamp("us", tz="UTC")),
            "server_id": pa.array(out["server_id"], pa.int64()),
            "op": pa.array(out["op"], pa.string()),
            "before": self.before.build(),
            "after": self.after.build(),
            "error": pa.array(out["error"], pa.string()),
            "data": pa.array(out["data"], pa.binary()),
        }
        return _with_kept(self.batch, pa.array(self.take, pa.int64()), built)


def _with_kept(batch: pa.RecordBatch, take: pa.Array, built: dict[str, pa.Array]) -> pa.RecordBatch:
    """Decoded rows with the columns that the events ``take`` of ``batch`` pass on to them."""
    columns = {name: batch.column(name).take(take) for name in (*_KEPT, "layout")} | built
    return pa.RecordBatch.from_arrays([columns[n] for n in DECODED_SCHEMA.names], names=DECODED_SCHEMA.names)


def _lengths(batch: pa.RecordBatch) -> np.ndarray:
    return pc.binary_length(batch.column("event")).to_numpy().astype(np.int64)


def _layout_keys(batch: pa.RecordBatch) -> list[bytes]:
    """A key for the layout of each event of ``batch``; equal keys mean equal column types and metadata."""
    layouts = batch.column("layout")
    columns = layouts.flatten()
    metas = columns.field("meta").dictionary_encode().indices.fill_null(-1).to_numpy()
    both = np.stack([columns.field("type_code").to_numpy(), metas], axis=1).astype(np.int32)
    ends = np.cumsum(layouts.value_lengths().fill_null(0).to_numpy()).tolist()
    return [both[a:b].tobytes() for a, b in zip([0, *ends], ends)]


def _column_specs(layout: list[dict] | None) -> list:
    return [_column_spec(c["type_code"], bytes(c["meta"] or b"")) for c in layout or []]


def _alike(batch: pa.RecordBatch, data: np.ndarray, ends: np.ndarray) -> tuple[dict, list[int]]:
    """Events of ``batch`` with the same type, layout and present columns, each with where its images begin; and the others.

    Event k ends at ``ends[k + 1]`` in ``data``.
    """
    groups: dict = {}
    others = []
    raw, ends = data.tobytes(), ends.tolist()
    for k, layout in enumerate(_layout_keys(batch)):
        at, end = ends[k], ends[k + 1]
        kind, off = raw[at + 4], at + 27
        if kind >= 30:
            off += int.from_bytes(raw[off : off + 2], "little")
        width = len(layout) // 8
        bitmaps = off + (1 if width < 251 else 3)
        images = bitmaps + (width + 7) // 8 * (2 if _OPS.get(kind) == "update" else 1)
        counted = bytes([width]) if width < 251 else b"\xfc" + width.to_bytes(2, "little")
        if kind not in _OPS or off < at + 27 + 2 * (kind >= 30) or images > end or raw[off:bitmaps] != counted:
            others.append(k)
        else:
            groups.setdefault((kind, layout, raw[bitmaps:images]), []).append((k, images))
    for key in [key for key, events in groups.items() if len(events) < _ALIKE]:
        others += [k for k, _ in groups.pop(key)]
    return groups, others


def _decode_alike(batch, kind: int, bitmaps: bytes, events: list[tuple[int, int]], data, ends, others: list[int]) -> Iterator[pa.RecordBatch]:
    """Decoded rows of events that ``_alike`` put together; those to decode by themselves are added to ``others``."""
    ks, at = np.array(events, np.int64).T
    specs = _column_specs(batch.column("layout")[events[0][0]].as_py())
    size = (len(specs) + 7) // 8
    presents = [_bits(bitmaps, n, len(specs))[0] for n in range(0, len(bitmaps), size)]
    rows = AlikeRows(data, at.copy(), ends[ks + 1], specs, presents)
    others += ks[rows.unusual].tolist()
    for part, images in rows.parts(_CELLS):
        take = ks[rows.event[part]]
        header = data[ends[take][:, None] + np.arange(9)]
        built = {
            "row_idx": pa.array(rows.row_idx[part].astype(np.int32)),
            "event_ts": pa.array(header[:, :4].copy().view("<u4")[:, 0].astype(np.int64) * 1_000_000).cast(pa.timestamp("us", tz="UTC")),
            "server_id": pa.array(header[:, 5:].copy().view("<u4")[:, 0].astype(np.int64)),
            "op": pa.repeat(_OPS[kind], len(take)),
            "before": pa.nulls(len(take), images[0].type) if _OPS[kind] == "insert" else images[0],
            "after": pa.nulls(len(take), images[0].type) if _OPS[kind] == "delete" else images[-1],
            "error": pa.nulls(len(take), pa.string()),
            "data": pa.nulls(len(take), pa.binary()),
        }
        yield _with_kept(batch, pa.array(take), built)


def _decode_each(batch: pa.RecordBatch, which: list[int]) -> Iterator[pa.RecordBatch]:
    """Decoded rows of the events ``which`` of ``batch``, read one by one."""
    events, layouts = batch.column("event"), batch.column("layout")
    decoded = _DecodedRows(batch)
    for k in which:
        event = events[k].as_py()
        pairs = [(c["type_code"], c["meta"]) for c in layouts[k].as_py() or []]
        real_codes = [_column_spec(code, bytes(meta or b""))[0] for code, meta in pairs]
        try:
            op, rows = decode_rows_event(event, pairs)
            error = None
        except (DecodeError, IndexError, struct.error, ValueError) as exc:
            op, rows, error = None, [(None, None)], f"undecodable rows event: {exc}"
        ts, server_id = struct.unpack_from("<II", event, 0)[0], struct.unpack_from("<I", event, 5)[0]
        for idx, (before, after) in enumerate(rows):
            row = (None if error else idx, ts * 1_000_000, server_id, op, error, event if error else None)
            for values, value in zip(decoded.out.values(), row, strict=True):
                values.append(value)
            decoded.take.append(k)
            decoded.before.add(before, real_codes)
            decoded.after.add(after, real_codes)
            if decoded.cells() >= _CELLS:
                yield decoded.build()
                decoded = _DecodedRows(batch)
    if decoded.take:
        yield decoded.build()


def _passed_on(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Events that had an error before they were decoded, as rows with this error."""
    columns = _DecodedRows(batch).build().schema
    built = {c.name: pa.nulls(len(batch), c.type) for c in columns if c.name not in (*_KEPT, "layout")}
    return _with_kept(batch, pa.array(np.arange(len(batch))), built | {"error": batch.column("error"), "data": batch.column("event")})


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Small batches put together, as more events of one layout are faster to decode."""
    some, size = [], 0
    for batch in batches:
        some.append(batch)
        size += pc.sum(pc.binary_length(batch.column("event"))).as_py() or 0
        if size >= _BYTES:
            yield from pa.Table.from_batches(some).combine_chunks().to_batches()
            some, size = [], 0
    if some:
        yield from pa.Table.from_batches(some).combine_chunks().to_batches()


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in _together(batches):
        if "error" in whole.schema.names:
            failed = whole.filter(whole.column("error").is_valid())
            if failed.num_rows:
                yield _passed_on(failed)
            whole = whole.filter(whole.column("error").is_null())
        sizes = np.cumsum(_lengths(whole))
        at = 0
        while at < whole.num_rows:
            reach = (sizes[at - 1] if at else 0) + _BYTES
            until = max(at + 1, int(np.searchsorted(sizes, reach, side="right")))
            batch = whole.slice(at, until - at)
            at = until
            data = np.frombuffer(b"".join(batch.column("event").to_pylist()) + bytes(PADDING), np.uint8)
            ends = np.append(0, np.cumsum(_lengths(batch)))
            groups, others = _alike(batch, data, ends)
            for (kind, _, bitmaps), events in groups.items():
                yield from _decode_alike(batch, kind, bitmaps, events, data, ends, others)
            yield from _decode_each(batch, sorted(others))


def decode_bound(bound: DataFrame) -> DataFrame:
    """Decode bound rows events (output of ``bind_schema`` with a map).

    Returns ``DECODED_SCHEMA``: changes have ``error`` NULL; an event that
    does not decode gives one row with ``error`` and the event as ``data``, and
    so does one that has an ``error`` already, if ``bound`` has this column.
    """
    errors = ["error"] if "error" in bound.columns else []
    taken = F.col("map_log_pos").isNotNull()
    return bound.where(taken | F.col("error").isNotNull() if errors else taken).select(
        "source", "log_file", "file_seq", "log_pos", "database", "table", "layout", "event", *errors
    ).mapInArrow(_decode_batches, DECODED_SCHEMA)


def changes_of(decoded: DataFrame) -> DataFrame:
    """The changes of ``decode_bound`` output (``CHANGE_COLUMNS``)."""
    return decoded.where(F.col("error").isNull()).select(*CHANGE_COLUMNS)


def decode_rejects(decoded: DataFrame) -> DataFrame:
    """Undecodable events of ``decode_bound`` output, as rejects (stage ``decode``)."""
    return decoded.where(F.col("error").isNotNull()).select(
        "source", "log_file", "log_pos", F.lit("decode").alias("stage"), "error", "data"
    )
