"""DECIMAL values as they are stored in row images: nine digits in four bytes, sorted as bytes."""

from __future__ import annotations

#: Bytes that so many leading or trailing digits take.
DIGIT_BYTES = (0, 1, 1, 2, 2, 3, 3, 4, 4, 4)


class DecodeError(ValueError):
    """A rows event that does not parse under its layout."""


def decimal_text(buf, off, prec, scale):
    """Exact text of the decimal at ``off``, and where it ends."""
    intg = prec - scale
    intg0, intg0x = divmod(intg, 9)
    frac0, frac0x = divmod(scale, 9)
    size = intg0 * 4 + DIGIT_BYTES[intg0x] + frac0 * 4 + DIGIT_BYTES[frac0x]
    raw = bytearray(buf[off : off + size])
    if len(raw) != size or size == 0:
        raise DecodeError("decimal value cut short")
    positive = bool(raw[0] & 0x80)
    raw[0] ^= 0x80
    if not positive:
        raw = bytearray(b ^ 0xFF for b in raw)
    p = 0
    head = DIGIT_BYTES[intg0x]
    ip = str(int.from_bytes(raw[p : p + head], "big")) if head else ""
    p += head
    for _ in range(intg0):
        ip += "%09d" % int.from_bytes(raw[p : p + 4], "big")
        p += 4
    ip = ip.lstrip("0") or "0"
    fp = ""
    for _ in range(frac0):
        fp += "%09d" % int.from_bytes(raw[p : p + 4], "big")
        p += 4
    tailn = DIGIT_BYTES[frac0x]
    if tailn:
        fp += str(int.from_bytes(raw[p : p + tailn], "big")).zfill(frac0x)
    text = ip + ("." + fp if scale else "")
    if not positive and any(ch not in "0." for ch in text):
        text = "-" + text
    return text, off + size
