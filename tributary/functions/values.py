"""Value conversions that rules compare and payloads carry.

A logged value is either a *cell* of a decoded row image (a struct that holds
the MySQL type code, presence and NULL flags and one value field) or a column
of an ordinary DataFrame.  Both are wrapped in :class:`Value`, so one set of
conversion rules serves both forms:

* ``as_text``  - the text that payloads carry and text comparisons use
* ``as_int``   - the 64-bit integer that integer comparisons use
* ``as_double`` - the double that floating-point comparisons use
* ``as_timestamp`` - the instant that time comparisons use
* ``as_bytes`` - the raw bytes behind a value

For an ordinary column the type is known when the plan is built, so a single
branch is emitted.  For a cell the type code is data, so the conversion is a
``CASE`` over the type families.  Everything is a built-in Spark expression.

NULL and absent values never become SQL NULL here: they render as ``''`` and
convert to ``0``, the way the rules language defines them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.binary import le_bytes_to_signed, utf8_text

# MySQL column type codes, as written in table-map events.
DECIMAL_OLD = 0
TINY = 1
SHORT = 2
LONG = 3
FLOAT = 4
DOUBLE = 5
NULL_TYPE = 6
TIMESTAMP = 7
LONGLONG = 8
INT24 = 9
DATE = 10
TIME = 11
DATETIME = 12
YEAR = 13
NEWDATE = 14
VARCHAR = 15
BIT = 16
TIMESTAMP2 = 17
DATETIME2 = 18
TIME2 = 19
JSON = 245
NEWDECIMAL = 246
ENUM = 247
SET = 248
TINY_BLOB = 249
MEDIUM_BLOB = 250
LONG_BLOB = 251
BLOB = 252
VAR_STRING = 253
STRING = 254
GEOMETRY = 255

# Type families: every family converts the same way.
FAMILIES: dict[str, tuple[int, ...]] = {
    "int": (TINY, SHORT, LONG, LONGLONG, INT24, YEAR, TIMESTAMP, TIME, DATETIME),
    "enum": (ENUM, SET),
    "float": (FLOAT, DOUBLE),
    "decimal": (NEWDECIMAL,),
    "varchar": (VARCHAR, VAR_STRING),
    "char": (STRING,),
    "blob": (TINY_BLOB, MEDIUM_BLOB, LONG_BLOB, BLOB),
    "opaque": (JSON, GEOMETRY),
    "bit": (BIT,),
    "date": (DATE, NEWDATE),
    "datetime": (DATETIME2, TIMESTAMP2),
    "time": (TIME2,),
}
FAMILY_OF = {code: fam for fam, codes in FAMILIES.items() for code in codes}

CELL_TYPE = T.StructType(
    [
        T.StructField("type_code", T.IntegerType()),
        T.StructField("present", T.BooleanType()),
        T.StructField("is_null", T.BooleanType()),
        T.StructField("i", T.LongType()),
        T.StructField("d", T.DoubleType()),
        T.StructField("s", T.StringType()),
        T.StructField("b", T.BinaryType()),
        T.StructField("t", T.TimestampNTZType()),
    ]
)
IMAGE_TYPE = T.ArrayType(CELL_TYPE)

LONG_MAX = 9223372036854775807
LONG_MIN = -9223372036854775808
_TWO_53 = float(2**53)
_TWO_63 = float(2**63)
_MAX_SECONDS = 9223372036854  # largest whole second a microsecond timestamp holds

STRICT_INT = r"\A[+-]?[0-9]+\z"
PLAIN_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


@dataclass(frozen=True)
class Value:
    """One logged value: its type code, a NULL-or-absent flag and its fields.

    ``code`` is a Python int when the type is known while building the plan,
    or a Column when it comes from a cell.  Only the fields that the type uses
    need to be set.
    """

    code: int | Column
    missing: Column
    i: Column | None = None
    d: Column | None = None
    s: Column | None = None
    b: Column | None = None
    t: Column | None = None

    @property
    def dynamic(self) -> bool:
        return isinstance(self.code, Column)


def cell_value(cell: Column) -> Value:
    """View a decoded cell struct (see ``CELL_TYPE``) as a value.

    A missing cell (position past the image) counts as absent.
    """
    missing = F.coalesce(~cell["present"] | cell["is_null"], F.lit(True))
    return Value(
        code=cell["type_code"],
        missing=missing,
        i=cell["i"],
        d=cell["d"],
        s=cell["s"],
        b=cell["b"],
        t=cell["t"],
    )


def column_code(field: T.StructField) -> int:
    """The MySQL type code an ordinary column stands for.

    A ``type_code`` entry in the field metadata wins; otherwise the Spark type
    decides.
    """
    meta = field.metadata or {}
    if "type_code" in meta:
        return int(meta["type_code"])
    dt = field.dataType
    if isinstance(dt, (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.BooleanType)):
        return LONGLONG
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return DOUBLE
    if isinstance(dt, T.DecimalType):
        return NEWDECIMAL
    if isinstance(dt, T.StringType):
        return VARCHAR
    if isinstance(dt, T.BinaryType):
        return BLOB
    if isinstance(dt, T.TimestampNTZType):
        return DATETIME2
    if isinstance(dt, T.TimestampType):
        return TIMESTAMP2
    if isinstance(dt, T.DateType):
        return DATE
    if isinstance(dt, T.DayTimeIntervalType):
        return TIME2
    raise TypeError(f"column {field.name} of type {dt.simpleString()} has no rule conversion")


def _interval_micros(c: Column) -> Column:
    base = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.unix_micros((base + c).cast("timestamp"))


def column_value(c: Column, field: T.StructField) -> Value:
    """View a column of an ordinary DataFrame as a value."""
    code = column_code(field)
    dt = field.dataType
    fam = FAMILY_OF.get(code)
    v = dict(code=code, missing=c.isNull())
    if fam in ("int", "enum"):
        v["i"] = c.cast("bigint")
    elif fam == "time":
        v["i"] = _interval_micros(c) if isinstance(dt, T.DayTimeIntervalType) else c.cast("bigint")
    elif fam == "float":
        v["d"] = c.cast("double")
    elif fam == "decimal":
        v["s"] = c.cast("string")
    elif fam in ("varchar", "char"):
        v["s"] = c if isinstance(dt, T.StringType) else utf8_text(c)
        v["b"] = c.cast("binary") if isinstance(dt, T.StringType) else c
    elif fam in ("blob", "opaque", "bit"):
        v["b"] = c if isinstance(dt, T.BinaryType) else c.cast("binary")
    elif fam in ("date", "datetime"):
        v["t"] = c.cast("timestamp_ntz")
    return Value(**v)


def _by_family(v: Value, branch, default: Column) -> Column:
    """Pick the conversion branch for ``v``'s type family.

    ``branch(family)`` returns the expression for one family, or None when the
    family uses the default.
    """
    if not v.dynamic:
        expr = branch(FAMILY_OF.get(v.code))
        return default if expr is None else expr
    out = None
    for fam, codes in FAMILIES.items():
        expr = branch(fam)
        if expr is None:
            continue
        cond = v.code.isin(*codes)
        out = F.when(cond, expr) if out is None else out.when(cond, expr)
    return default if out is None else out.otherwise(default)


# ---------------------------------------------------------------- rendering


def _large_double_digits(a: Column) -> Column:
    """The digits of a double from 2**63 up, exactly.

    Its leading bits, an exact long, are held as groups of nine digits, lowest first, and doubled up to size.
    """
    group = 1_000_000_000
    doublings = F.floor(F.log2(a)).cast("int") - 55
    head = (a / F.pow(F.lit(2.0), doublings)).cast("bigint")
    groups = F.array(head % group, _int_div(head, group))
    steps = F.concat(F.array_repeat(F.lit(25), F.floor(doublings / 25).cast("int")), F.array(doublings % 25))

    def grown(number, doublings):
        factor = F.pow(F.lit(2.0), doublings).cast("bigint")

        def carry_on(done, digits):
            total = digits * factor + done["carry"]
            groups = F.array_append(done["groups"], total % group)
            return F.struct(groups.alias("groups"), _int_div(total, group).alias("carry"))

        start = F.struct(F.array().cast("array<bigint>").alias("groups"), F.lit(0).cast("bigint").alias("carry"))
        return F.aggregate(number, start, carry_on, lambda done: F.array_append(done["groups"], done["carry"]))

    written = F.transform(F.reverse(F.aggregate(steps, groups, grown)), lambda g: F.lpad(g.cast("string"), 9, "0"))
    return F.regexp_replace(F.array_join(written, ""), "^0+", "")


def render_double(d: Column) -> Column:
    """A double with exactly six decimals, correctly rounded from its binary value, like C's ``%f``.

    The fraction is scaled to millionths in two parts of 26 bits, which keeps every product exact.
    """
    a = F.abs(d)
    whole = F.floor(a)
    bits = (a - whole) * float(2**26)
    high = F.floor(bits)
    scaled = high * 1_000_000
    below = scaled.bitwiseAND(F.lit(2**26 - 1).cast("bigint"))
    over_half = (below - 2**25).cast("double") + (bits - high) * 1e6
    cut = F.shiftright(scaled, 26)
    millionths = cut + F.when(over_half > 0, 1).when(over_half == 0, cut % 2).otherwise(0)
    carried = whole + F.when(millionths == 1_000_000, 1).otherwise(0)
    negative = (d < 0) | ((d == 0) & (d.cast("string") == "-0.0"))
    digits = (
        F.when(a < _TWO_53, F.concat(carried.cast("string"), F.lit("."), F.lpad((millionths % 1_000_000).cast("string"), 6, "0")))
        .when(a < _TWO_63, F.concat(a.cast("bigint").cast("string"), F.lit(".000000")))
        .otherwise(F.concat(_large_double_digits(a), F.lit(".000000")))
    )
    return (
        F.when(F.isnan(d), F.lit("nan"))
        .when(d == float("inf"), F.lit("inf"))
        .when(d == float("-inf"), F.lit("-inf"))
        .otherwise(F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), digits))
    )


def _int_div(x: Column, n: int) -> Column:
    """``x`` (non-negative) divided by ``n``, rounded down, exactly."""
    return F.call_function("div", x, F.lit(n))


def _two_digits(x: Column) -> Column:
    return F.lpad(x.cast("string"), 2, "0")


def render_time(micros: Column) -> Column:
    """A TIME value in microseconds as ``[-]HH:mm:ss``; hours are unbounded."""
    secs = _int_div(F.abs(micros), 1000000)
    hours = _int_div(secs, 3600)
    mins = _int_div(secs, 60) % 60
    rest = secs % 60
    hh = F.when(hours < 10, _two_digits(hours)).otherwise(hours.cast("string"))
    return F.concat(F.when(micros < 0, F.lit("-")).otherwise(F.lit("")), hh, F.lit(":"), _two_digits(mins), F.lit(":"), _two_digits(rest))


def as_text(v: Value) -> Column:
    """The text of a value; NULL and absent give ``''``."""

    def branch(fam):
        if fam in ("int", "enum"):
            return v.i.cast("string")
        if fam == "time":
            return render_time(v.i)
        if fam == "float":
            return render_double(v.d)
        if fam in ("decimal", "varchar", "char"):
            return v.s
        if fam == "blob":
            return utf8_text(v.b)
        if fam in ("bit", "opaque"):
            return F.lower(F.hex(v.b))
        if fam == "date":
            return F.date_format(v.t, "yyyy-MM-dd")
        if fam == "datetime":
            return F.date_format(v.t, "yyyy-MM-dd HH:mm:ss")
        return None

    rendered = _by_family(v, branch, F.lit(""))
    return F.when(v.missing, F.lit("")).otherwise(F.coalesce(rendered, F.lit("")))


# -------------------------------------------------------------- conversions


def _double_to_long(d: Column) -> Column:
    """Truncate toward zero, clamping to the 64-bit range; NaN gives 0."""
    return (
        F.when(F.isnan(d), F.lit(0).cast("bigint"))
        .when(d >= _TWO_63, F.lit(LONG_MAX).cast("bigint"))
        .when(d <= -_TWO_63, F.lit(LONG_MIN).cast("bigint"))
        .otherwise(d.cast("bigint"))
    )


def _digits_to_long(digits: Column) -> Column:
    """Signed decimal digits as bigint, clamping values that do not fit."""
    clamped = F.when(digits.startswith("-"), F.lit(LONG_MIN)).otherwise(F.lit(LONG_MAX)).cast("bigint")
    return F.coalesce(digits.try_cast("bigint"), clamped)


def _trunc_div(x: Column, n: int) -> Column:
    """Integer division truncating toward zero."""
    return F.when(x < 0, -_int_div(F.abs(x), n)).otherwise(_int_div(x, n))


def _time_seconds(t: Column) -> Column:
    return F.unix_seconds(t.cast("timestamp"))


def as_int(v: Value) -> Column:
    """The 64-bit integer of a value; NULL, absent and unparsable text give 0."""

    def branch(fam):
        if fam in ("int", "enum"):
            return v.i
        if fam == "time":
            return _trunc_div(v.i, 1000000)
        if fam == "float":
            return _double_to_long(v.d)
        if fam == "decimal":
            return _digits_to_long(F.regexp_extract(v.s, r"^(-?[0-9]+)", 1))
        if fam in ("varchar", "char"):
            return F.when(v.s.rlike(STRICT_INT), _digits_to_long(F.regexp_replace(v.s, r"^\+", ""))).otherwise(
                F.lit(0).cast("bigint")
            )
        if fam in ("blob", "opaque"):
            return le_bytes_to_signed(v.b)
        if fam == "bit":
            h = F.hex(v.b)
            return _digits_to_long(F.conv(F.when(h != "", h), 16, 10))
        if fam in ("date", "datetime"):
            return _time_seconds(v.t)
        return None

    zero = F.lit(0).cast("bigint")
    return F.when(v.missing, zero).otherwise(F.coalesce(_by_family(v, branch, zero), zero))


def as_double(v: Value) -> Column:
    """The double of a value; NULL, absent and non-numeric text give 0.0."""

    def branch(fam):
        if fam in ("int", "enum"):
            return v.i.cast("double")
        if fam == "float":
            return v.d
        if fam == "decimal":
            return v.s.cast("double")
        if fam in ("varchar", "char"):
            return F.when(v.s.rlike(PLAIN_NUMBER), v.s.try_cast("double")).otherwise(F.lit(0.0))
        return None

    zero = F.lit(0.0).cast("double")
    return F.when(v.missing, zero).otherwise(F.coalesce(_by_family(v, branch, as_int(v).cast("double")), zero))


def as_timestamp(v: Value) -> Column:
    """The instant of a value.

    Dates and date-times keep their microseconds; every other value is its
    integer read as seconds since the epoch (so NULL gives the epoch).  Values
    a timestamp cannot hold give NULL.
    """
    secs = as_int(v)
    from_secs = F.when(secs.between(-_MAX_SECONDS, _MAX_SECONDS), F.timestamp_seconds(secs))

    def branch(fam):
        if fam in ("date", "datetime"):
            return v.t.cast("timestamp")
        return None

    if not v.dynamic:
        native = branch(FAMILY_OF.get(v.code))
        if native is None:
            return from_secs
        return F.when(v.missing, F.timestamp_seconds(F.lit(0))).otherwise(native)
    native_codes = FAMILIES["date"] + FAMILIES["datetime"]
    return F.when(v.code.isin(*native_codes) & ~v.missing, v.t.cast("timestamp")).otherwise(from_secs)


def _hex_le(h16: Column, nbytes: int) -> Column:
    """Big-endian hex digits (2*nbytes long) reordered into little-endian bytes."""
    return F.unhex(F.concat(*[h16.substr(2 * k + 1, 2) for k in reversed(range(nbytes))]))


def double_le_bytes(d: Column) -> Column:
    """The eight little-endian bytes of an IEEE 754 double, computed natively.

    Scaling by powers of two is exact in binary floating point, which gives the
    exponent and mantissa without leaving the JVM.
    """
    a = F.abs(d)
    e0 = F.floor(F.log2(a))
    e = F.when(a / F.pow(F.lit(2.0), e0) >= 2.0, e0 + 1).when(a / F.pow(F.lit(2.0), e0) < 1.0, e0 - 1).otherwise(e0)
    normal_mant = ((a / F.pow(F.lit(2.0), e) - 1.0) * float(2**52)).cast("bigint")
    normal = F.shiftleft((e + 1023).cast("bigint"), 52).bitwiseOR(normal_mant)
    subnormal = (a * float(2**1022) * float(2**52)).cast("bigint")
    magnitude = F.when(a == 0.0, F.lit(0).cast("bigint")).when(e < -1022, subnormal).otherwise(normal)
    negative = (d < 0) | ((d == 0.0) & (F.atan2(d, F.lit(-1.0)) < 0))
    bits = F.when(negative, magnitude.bitwiseOR(F.lit(LONG_MIN).cast("bigint"))).otherwise(magnitude)
    return _hex_le(F.lpad(F.hex(bits), 16, "0"), 8)


def _int_le_bytes(i: Column, width: Column) -> Column:
    """The low ``width`` bytes of ``i``, little-endian (width 1..8, a column)."""
    h = F.lpad(F.hex(i), 16, "0")
    full = F.concat(*[h.substr(2 * k + 1, 2) for k in reversed(range(8))])
    return F.unhex(full.substr(F.lit(1), width * 2))


def _enum_width(v: Value) -> Column:
    """Byte width of an ENUM (1 or 2) or SET (1, 2, 3, 4 or 8) value.

    For values without a layout: the narrowest width that holds the value.
    """
    set_width = F.when(v.i < 256, 1).when(v.i < 65536, 2).when(v.i < 16777216, 3).when(v.i < 4294967296, 4).otherwise(8)
    enum_width = F.when(v.i < 256, 1).otherwise(2)
    if v.dynamic:
        return F.when(v.code == SET, set_width).otherwise(enum_width)
    return set_width if v.code == SET else enum_width


def as_bytes(v: Value, width: Column | None = None) -> Column:
    """Raw bytes of BLOB, BIT, VARCHAR, ENUM and SET values; eight
    little-endian bytes for FLOAT and DOUBLE; empty for everything else.

    ``width`` is the declared byte width of an ENUM or SET, where a layout tells it.
    """
    empty = F.lit(bytearray()).cast("binary")

    def branch(fam):
        if fam in ("blob", "opaque", "bit", "varchar"):
            return v.b
        if fam == "enum":
            return _int_le_bytes(v.i, _enum_width(v) if width is None else width)
        if fam == "float":
            return double_le_bytes(v.d)
        return None

    return F.when(v.missing, empty).otherwise(F.coalesce(_by_family(v, branch, empty), empty))
