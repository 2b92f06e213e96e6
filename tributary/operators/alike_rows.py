"""Rows events of the same layout decoded together, column by column.

Where a value begins depends on the values before it, so the events are walked in step: the first rows of all of them,
then the second rows, and so on. That only finds where each value lies. Values are then read a column at a time. An
event with anything unusual is left out and named, for ``decode`` to read by itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tributary.functions import values as V
from tributary.functions.decimals import DIGIT_BYTES, decimal_text

#: Bytes after the events, so that a number can be read at the very end.
PADDING = 16
_SIGNED = {V.TINY: 1, V.SHORT: 2, V.INT24: 3, V.LONG: 4, V.LONGLONG: 8, V.DATETIME: 8}
_UNSIGNED = {V.YEAR: 1, V.TIME: 3, V.TIMESTAMP: 4}
_DATES = (V.DATE, V.NEWDATE)
_WITH_FRACTION = {V.TIMESTAMP2: 4, V.DATETIME2: 5, V.TIME2: 3}
_TEXTS = (V.VARCHAR, V.VAR_STRING, V.STRING)
_BLOBS = {V.TINY_BLOB: 1, V.MEDIUM_BLOB: 3, V.LONG_BLOB: 4}
#: Events that go on alone for longer than so many rows are faster by themselves.
_FEW, _LONG = 8, 64


def _size(code: int, param) -> tuple[int, int] | None:
    """Bytes of the length before a value (0: none) and of the value without one; None if it is not read here."""
    if code in _SIGNED or code in _UNSIGNED:
        return 0, _SIGNED.get(code) or _UNSIGNED[code]
    if code in (V.FLOAT, V.DOUBLE):
        return 0, 4 if code == V.FLOAT else 8
    if code in _DATES:
        return 0, 3
    if code in _WITH_FRACTION and param <= 6:
        return 0, _WITH_FRACTION[code] + (param + 1) // 2
    if code in (V.ENUM, V.SET) and param < 8:
        return 0, param
    if code == V.BIT:
        return 0, param[1] + (1 if param[0] else 0)
    if code == V.NEWDECIMAL and 0 <= param[1] <= param[0] and param[0] > 0:
        return 0, sum(n // 9 * 4 + DIGIT_BYTES[n % 9] for n in (param[0] - param[1], param[1]))
    if code in _TEXTS:
        return (1 if param < 256 else 2), 0
    if code in (V.BLOB, V.JSON, V.GEOMETRY) or code in _BLOBS:
        width = _BLOBS.get(code) or param
        return (width, 0) if 1 <= width <= 4 else None
    return (0, 0) if code == V.NULL_TYPE else None


def _number(data: np.ndarray, start: np.ndarray, width: int, big: bool = False) -> np.ndarray:
    """Unsigned integers of ``width`` bytes; those of 8 bytes come out signed."""
    value = np.zeros(len(start), np.int64)
    for k in range(width):
        value |= data[start + k].astype(np.int64) << (8 * (width - 1 - k if big else k))
    return value


def _wall_micros(y, mo, d, seconds=0, fraction=0) -> tuple[np.ndarray, np.ndarray]:
    """Microseconds since 1970 of a date and a time of day, and which dates exist."""
    known = (mo > 0) & (d > 0) & (mo <= 12) & (d <= 31)
    y = y - (mo <= 2)
    era = np.where(y >= 0, y, y - 399) // 400
    yoe = y - era * 400
    doy = (153 * (mo + np.where(mo > 2, -3, 9)) + 2) // 5 + d - 1
    days = era * 146097 + yoe * 365 + yoe // 4 - yoe // 100 + doy - 719468
    return (days * 86400 + seconds) * 1_000_000 + fraction, known


def _clock(hms):
    return (hms >> 12) * 3600 + (hms >> 6 & 63) * 60 + (hms & 63)


def _integers(data: np.ndarray, start: np.ndarray, code: int, param) -> np.ndarray:
    if code in _SIGNED:
        unused = 64 - 8 * _SIGNED[code]
        return _number(data, start, _SIGNED[code]) << unused >> unused
    if code == V.YEAR:
        year = _number(data, start, 1)
        return np.where(year > 0, year + 1900, 0)
    if code == V.TIME2:
        width = (param + 1) // 2
        value = _number(data, start, 3 + width, big=True) - (1 << (23 + 8 * width))
        size = np.abs(value)
        clock, fraction = size >> (8 * width), size & ((1 << (8 * width)) - 1)
        seconds = (clock >> 12 & 0x3FF) * 3600 + (clock >> 6 & 0x3F) * 60 + (clock & 0x3F)
        micros = seconds * 1_000_000 + fraction * 100 ** (3 - width if width else 0)
        return np.where(value < 0, -micros, micros)
    return _number(data, start, _UNSIGNED.get(code) or param)


def _times(data: np.ndarray, start: np.ndarray, code: int, param) -> tuple[np.ndarray, np.ndarray]:
    if code in _DATES:
        v = _number(data, start, 3)
        return _wall_micros(v >> 9, v >> 5 & 15, v & 31)
    width = (param + 1) // 2
    fraction = _number(data, start + _WITH_FRACTION[code], width, big=True) * 100 ** (3 - width)
    if code == V.TIMESTAMP2:
        micros = _number(data, start, 4, big=True) * 1_000_000 + fraction
        return micros, micros != 0
    v = _number(data, start, 5, big=True) - 0x8000000000
    ymd, hms = v >> 17, v & 0x1FFFF
    return _wall_micros((ymd >> 5) // 13, (ymd >> 5) % 13, ymd & 31, _clock(hms), fraction)


def _decimals(data: np.ndarray, start: np.ndarray, param) -> list[bytes]:
    """Exact texts of decimals."""
    precision, scale = param
    if max(precision - scale, scale) > 18:  # beyond 64 bits
        raw = data.tobytes()
        return [decimal_text(raw, at, precision, scale)[0].encode() for at in start.tolist()]
    negative = data[start] < 128
    odd = np.zeros(len(start), bool)
    flip = np.where(negative, 255, 0).astype(np.uint8)
    parts, at = [], start
    for digits, first in ((precision - scale, True), (scale, False)):
        value = np.zeros(len(start), np.int64)
        groups = [9] * (digits // 9)
        groups = [digits % 9, *groups] if first else [*groups, digits % 9]
        for size in groups:
            group = np.zeros(len(start), np.int64)
            for _ in range(DIGIT_BYTES[size]):
                byte = data[at] ^ flip ^ np.where(at == start, 128, 0).astype(np.uint8)
                group, at = group << 8 | byte, at + 1
            odd |= group >= 10**size
            value = value * 10**size + group
        parts.append(value)
    signs = np.where(negative & ((parts[0] != 0) | (parts[1] != 0)), "-", "").tolist()
    if scale:
        texts = [f"{s}{i}.{f:0{scale}d}".encode() for s, i, f in zip(signs, *(p.tolist() for p in parts), strict=True)]
    else:
        texts = [f"{s}{i}".encode() for s, i in zip(signs, parts[0].tolist(), strict=True)]
    for k in np.flatnonzero(odd):  # more than nine digits where only nine belong
        texts[k] = decimal_text(data, start[k], precision, scale)[0].encode()
    return texts


def _bitmap(valid: np.ndarray) -> pa.Buffer:
    return pa.py_buffer(np.packbits(valid, bitorder="little"))


def _fixed(kind: pa.DataType, values: np.ndarray, valid: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(kind, values.size, [_bitmap(valid.ravel()), pa.py_buffer(values.ravel())])


def _bytes(data: np.ndarray, start: np.ndarray, size: np.ndarray, valid: np.ndarray, text: bool = False) -> pa.Array:
    """``size`` bytes from each ``start``, as text with each invalid sequence replaced if ``text``."""
    start, size = start.ravel(), np.where(valid, size, 0).ravel()
    ends = np.append(0, np.cumsum(size))
    shown = data[np.repeat(start - ends[:-1], size) + np.arange(ends[-1])]
    buffers = [_bitmap(valid.ravel()), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(shown)]
    found = pa.Array.from_buffers(pa.binary(), len(size), buffers)
    if not text:
        return found
    firsts = shown[ends[:-1][size > 0]]
    try:
        if ((firsts & 0xC0) == 0x80).any():
            raise ValueError("a value begins within a character")
        shown.tobytes().decode("utf-8")
    except ValueError:
        return pa.array([v if v is None else v.decode("utf-8", "replace") for v in found.to_pylist()], pa.string())
    return pa.Array.from_buffers(pa.string(), len(size), buffers)


class _Images:
    """Where the values of one image of each row lie: a row for each row of the table, a column for each column."""

    def __init__(self, specs: list, present: list[bool]):
        self.specs, self.present = specs, np.array(present, bool)
        self.sizes = [_size(*spec) if here else (0, 0) for spec, here in zip(specs, present, strict=True)]
        self.start, self.length, self.null = [], [], []
        self.columns = np.flatnonzero(self.present)
        self.always_null = np.array([specs[j][0] == V.NULL_TYPE for j in self.columns], bool)
        self.bitmap = np.arange((len(self.columns) + 7) // 8)
        # Values up to the next one with a length of its own are found at once.
        prefixes = [(self.sizes[j] or (0, 0))[0] for j in self.columns]
        stops = [k for k, prefix in enumerate(prefixes) if prefix]
        self.runs = [(a, b, prefixes[b]) for a, b in zip([0, *(k + 1 for k in stops)], stops)]
        self.rest = stops[-1] + 1 if stops else 0
        self.widths = np.array([(self.sizes[j] or (0, 0))[1] for j in self.columns], np.int64)

    def step(self, data: np.ndarray, at: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find the values of the next image of each event, from ``at``; gives where it ends and whether it fits."""
        bits = data[np.minimum(at[:, None] + self.bitmap, end[:, None])]
        null = np.unpackbits(bits, axis=1, count=len(self.columns), bitorder="little").astype(bool) | self.always_null
        length = np.where(null, 0, self.widths)
        start = np.cumsum(length, axis=1) - length
        at = at + len(self.bitmap)
        fits = at <= end
        done = 0  # bytes of ``start`` that ``at`` has passed
        for first, k, prefix in self.runs:
            here = np.minimum(at + start[:, k] - done, end)
            fits &= at + start[:, k] - done <= end
            start[:, first:k] += (at - done)[:, None]
            done = start[:, k].copy()
            size = _number(data, here, prefix)
            size[null[:, k]] = 0
            start[:, k], length[:, k] = here + prefix, size
            at = np.where(null[:, k], here, here + prefix + size)
            fits &= at <= end
            at = np.minimum(at, end)
        if self.rest < len(self.columns):
            start[:, self.rest :] += (at - done)[:, None]
            at = start[:, -1] + length[:, -1]
            fits &= at <= end
            at = np.minimum(at, end)
        self.start.append(start)
        self.length.append(length)
        self.null.append(null)
        return at, fits

    def put_in_order(self, order: np.ndarray) -> None:
        self.start, self.length, self.null = (np.concatenate(a)[order] for a in (self.start, self.length, self.null))

    def _of_all_columns(self, found: np.ndarray) -> np.ndarray:
        every = np.zeros((len(found), len(self.specs)), found.dtype)
        every[:, self.columns] = found
        return every

    def build(self, data: np.ndarray, rows: slice) -> pa.Array:
        """The images of some rows as lists of cells."""
        start, length, null = (self._of_all_columns(a[rows]) for a in (self.start, self.length, self.null))
        count, width = start.shape
        filled = self.present & ~null
        i, d, t = np.zeros(start.shape, np.int64), np.zeros(start.shape), np.zeros(start.shape, np.int64)
        valid = {field: np.zeros(start.shape, bool) for field in "idsbt"}
        text_start, text_length, extra = start.copy(), length.copy(), []
        extra_at = len(data)
        for j in self.columns:
            (code, param), some = self.specs[j], np.flatnonzero(filled[:, j])
            at = start[some, j]
            if not len(some):
                continue
            if code in (V.FLOAT, V.DOUBLE):
                size = 4 if code == V.FLOAT else 8
                d[some, j] = data[at[:, None] + np.arange(size)].view(f"<f{size}")[:, 0]
                valid["d"][some, j] = True
            elif code == V.NEWDECIMAL:
                texts = _decimals(data, at, param)
                size = np.fromiter(map(len, texts), np.int64, len(texts))
                text_start[some, j], text_length[some, j] = extra_at + np.cumsum(size) - size, size
                extra += texts
                extra_at += int(size.sum())
                valid["s"][some, j] = True
            elif code in _DATES or code in (V.TIMESTAMP2, V.DATETIME2):
                t[some, j], valid["t"][some, j] = _times(data, at, code, param)
            elif code == V.BIT or self.sizes[j][0]:
                valid["b"][some, j] = True
                valid["s"][some, j] = code in _TEXTS
            else:
                i[some, j] = _integers(data, at, code, param)
                valid["i"][some, j] = True
        texts = np.concatenate([data, np.frombuffer(b"".join(extra), np.uint8)]) if extra else data
        cells = {
            "type_code": pa.array(np.tile(np.array([code for code, _ in self.specs], np.int32), count)),
            "present": pa.array(np.tile(self.present, count)),
            "is_null": pa.array(null.ravel()),
            "i": _fixed(pa.int64(), i, valid["i"]),
            "d": _fixed(pa.float64(), d, valid["d"]),
            "s": _bytes(texts, text_start, text_length, valid["s"], text=True),
            "b": _bytes(data, start, length, valid["b"]),
            "t": _fixed(pa.timestamp("us"), t, valid["t"]),
        }
        offsets = pa.array(np.arange(count + 1, dtype=np.int32) * width)
        return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(list(cells.values()), names=list(cells)))


class AlikeRows:
    """The rows of events with the column ``specs``, whose row images lie between ``at`` and ``end`` in ``data``.

    ``presents`` tells for each image of a row which columns it has. ``event`` and ``row_idx`` say where each row comes
    from; ``unusual`` are the events that were left out.
    """

    def __init__(self, data: np.ndarray, at: np.ndarray, end: np.ndarray, specs: list, presents: list[list[bool]]):
        self.data = data
        self.images = [_Images(specs, present) for present in presents]
        self.event = self.row_idx = np.zeros(0, np.int64)
        self.unusual = np.arange(len(at))
        if any(size is None for image in self.images for size in image.sizes):
            return
        good, active, events, numbers = at < end, np.flatnonzero(at < end), [], []
        while len(active):
            if len(active) < _FEW and len(events) >= _LONG:
                good[active] = False
                break
            place, limit, fits = at[active], end[active], np.ones(len(active), bool)
            for image in self.images:
                place, fitted = image.step(data, place, limit)
                fits &= fitted
            # A row without any bytes would never end.
            fits &= place > at[active]
            events.append(active)
            numbers.append(np.full(len(active), len(numbers)))
            at[active] = place
            good[active[~fits]] = False
            active = active[fits & (place < limit)]
        self.unusual = np.flatnonzero(~good)
        if events:
            event, number = np.concatenate(events), np.concatenate(numbers)
            order = np.lexsort((number, event))
            order = order[good[event[order]]]
            self.event, self.row_idx = event[order], number[order]
            for image in self.images:
                image.put_in_order(order)

    def parts(self, cells: int):
        """Slices of the rows with about so many ``cells`` each, and their images."""
        size = max(1, cells // max(1, len(self.images) * len(self.images[0].specs)))
        for first in range(0, len(self.event), size):
            rows = slice(first, first + size)
            yield rows, [image.build(self.data, rows) for image in self.images]
