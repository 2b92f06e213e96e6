"""Declarative JSON rules: parse, validate, compile to Spark expressions, apply.

A rule document is ``{"filters": [filter, ...]}``.  A filter picks changes of
one database and table (exact, case-sensitive; empty or missing means any),
keeps rows where its ``where`` tree holds, and emits the listed column
positions (empty means all).  Several filters combine as ``UNION ALL``: a row
that matches k filters is emitted k times, once per filter.

``where`` is a binary tree of ``{"left", "op", "right"}`` nodes.  ``and`` and
``or`` join nodes; ``=``, ``!=``, ``<``, ``<=``, ``>`` and ``>=`` compare two
operands.  A string ``"$$n"`` is column n counted from 0, other strings are
text literals, JSON integers are integer literals and other JSON numbers are
floating-point literals.  The operand kinds decide how a comparison converts:

* column against an integer: the column's integer value (``as_int``)
* column against a string: the column's text, compared byte by byte
* column against a column: the left column's type decides the conversion,
  and NULL compares two-valued (``=`` is true for two NULLs, ``<`` is the
  negation of ``>=``, and so on)
* integer literal against a string literal: the string must be an integer

Rules are validated on the driver before any data is read, and compile into
ordinary Column expressions, so Catalyst optimizes them like any predicate:
comparisons on plain columns are emitted in a form Parquet can push down.
"""

from __future__ import annotations

import json
import operator
import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions import values as V

COMPARISONS = ("=", "!=", "<", "<=", ">", ">=")
LOGIC = ("and", "or")
_REF = re.compile(r"\$\$([0-9]+)\Z")
_INT_TEXT = re.compile(r"[+-]?[0-9]+\Z")
_FLIP = {"=": "=", "!=": "!=", "<": ">", "<=": ">=", ">": "<", ">=": "<="}
_PY_OPS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


class RuleError(ValueError):
    """A rule document that cannot be used."""


# --------------------------------------------------------------------- model


@dataclass(frozen=True)
class Lit:
    kind: str  # "int", "float" or "str"
    value: object


@dataclass(frozen=True)
class Ref:
    pos: int


@dataclass(frozen=True)
class Compare:
    left: Lit | Ref
    op: str
    right: Lit | Ref


@dataclass(frozen=True)
class Logic:
    op: str
    left: "Compare | Logic"
    right: "Compare | Logic"


@dataclass(frozen=True)
class Filter:
    database: str = ""
    table: str = ""
    columns: tuple[int, ...] = ()
    where: Compare | Logic | None = None

    def applies_to(self, database: str, table: str) -> bool:
        return self.database in ("", database) and self.table in ("", table)


@dataclass(frozen=True)
class RuleSet:
    filters: tuple[Filter, ...] = ()


@dataclass(frozen=True)
class Check:
    """One step of validating a document, in document order.

    ``kind`` is ``"error"`` for a problem found in the document itself, or
    ``"position"`` for a column position that is valid only if the named
    table is at least ``pos + 1`` columns wide.
    """

    kind: str
    message: str
    database: str = ""
    table: str = ""
    pos: int = -1


# ------------------------------------------------------------------- parsing


class _Reader:
    def __init__(self):
        self.checks: list[Check] = []

    def fail(self, message: str):
        self.checks.append(Check("error", message))
        raise RuleError(message)

    def position(self, f_db: str, f_tbl: str, pos: int, what: str):
        if f_db and f_tbl:
            self.checks.append(Check("position", f"{what} {pos} is outside table {f_db}.{f_tbl}", f_db, f_tbl, pos))

    def operand(self, x, db: str, tbl: str):
        if isinstance(x, bool) or x is None:
            self.fail(f"operand {json.dumps(x)} is not a number, string or column")
        if isinstance(x, int):
            return Lit("int", x)
        if isinstance(x, float):
            return Lit("float", x)
        if isinstance(x, str):
            if x.startswith("$$"):
                m = _REF.match(x)
                if not m:
                    self.fail(f"bad column reference {x!r}")
                pos = int(m.group(1))
                self.position(db, tbl, pos, "column reference")
                return Ref(pos)
            return Lit("str", x)
        self.fail("a comparison joins an object")

    def node(self, x, db: str, tbl: str):
        if not isinstance(x, dict):
            self.fail("and/or joins a non-object")
        op = x.get("op")
        if op is None:
            return None
        if not isinstance(op, str) or op not in COMPARISONS + LOGIC:
            self.fail(f"unknown op {json.dumps(op)}")
        if op in LOGIC:
            left = self.node(x.get("left"), db, tbl)
            right = self.node(x.get("right"), db, tbl)
            return Logic(op, left or _ALWAYS, right or _ALWAYS)
        if "left" not in x or "right" not in x:
            self.fail(f"comparison {op!r} needs a left and a right operand")
        left = self.operand(x["left"], db, tbl)
        right = self.operand(x["right"], db, tbl)
        for a, b in ((left, right), (right, left)):
            if isinstance(a, Lit) and a.kind == "int" and isinstance(b, Lit) and b.kind == "str":
                if not _INT_TEXT.match(b.value):
                    self.fail(f"integer {a.value} compared with non-integer string {b.value!r}")
        return Compare(left, op, right)

    def filter(self, x) -> Filter:
        if not isinstance(x, dict):
            self.fail("a filter is not an object")
        db = x.get("database", "")
        tbl = x.get("table", "")
        if db is None:
            db = ""
        if tbl is None:
            tbl = ""
        if not isinstance(db, str) or not isinstance(tbl, str):
            self.fail("database and table must be strings")
        cols = x.get("columns", [])
        if cols is None:
            cols = []
        if not isinstance(cols, list):
            self.fail("columns is not a list")
        for c in cols:
            if isinstance(c, bool) or not isinstance(c, int) or c < 0:
                self.fail(f"column position {json.dumps(c)} is not a non-negative integer")
            self.position(db, tbl, c, "column position")
        where = x.get("where")
        node = None if where is None else self.node(where, db, tbl)
        return Filter(db, tbl, tuple(cols), node)

    def document(self, body) -> RuleSet:
        try:
            return self.rule_set(body)
        except RecursionError:
            self.fail("the document is nested too deeply")

    def rule_set(self, body) -> RuleSet:
        if isinstance(body, (bytes, bytearray)):
            body = body.decode("utf-8", "replace")
        if isinstance(body, str):
            try:
                body = json.loads(body)
            except ValueError as exc:
                self.fail(f"body is not valid JSON: {exc.msg}")
        if not isinstance(body, dict):
            self.fail("body is not a JSON object")
        filters = body.get("filters")
        if not isinstance(filters, list):
            self.fail("filters is not a list")
        return RuleSet(tuple(self.filter(f) for f in filters))


class _Always:
    """A ``where`` node without an op: matches every row."""


_ALWAYS = _Always()


def document_checks(body) -> list[Check]:
    """Validation steps of a document in order, ending at the first error."""
    reader = _Reader()
    try:
        reader.document(body)
    except RuleError:
        pass
    return reader.checks


def parse_rules(body) -> RuleSet:
    """Parse and validate a rule document (JSON text or a parsed object).

    Raises RuleError on the first problem.  Column positions are checked
    against table widths later, when the input is known.
    """
    return _Reader().document(body)


# ------------------------------------------------------------------ compiling


class RowAccess:
    """How compiled rules reach column n of a row."""

    width: int | None = None

    def value(self, n: int) -> V.Value:
        raise NotImplementedError

    def plain(self, n: int) -> tuple[Column, T.StructField] | None:
        """The column itself, when rules may compare it directly (pushdown)."""
        return None

    def texts(self, positions: tuple[int, ...]) -> Column:
        raise NotImplementedError


class TableRow(RowAccess):
    """Column n of an ordinary DataFrame; conversions follow its type."""

    def __init__(self, df: DataFrame):
        self.fields = list(df.schema.fields)
        self.cols = [df[f.name] for f in self.fields]
        self.width = len(self.fields)

    def _check(self, n: int):
        if n >= self.width:
            raise RuleError(f"position {n} is outside a table of {self.width} columns")

    def value(self, n: int) -> V.Value:
        self._check(n)
        return V.column_value(self.cols[n], self.fields[n])

    def plain(self, n: int):
        self._check(n)
        return self.cols[n], self.fields[n]

    def texts(self, positions: tuple[int, ...]) -> Column:
        positions = positions or tuple(range(self.width))
        return F.array(*[V.as_text(self.value(n)) for n in positions])


class CellRow(RowAccess):
    """Cell n of a decoded row image; conversions follow each cell's type."""

    def __init__(self, image: Column):
        self.image = image

    def value(self, n: int) -> V.Value:
        return V.cell_value(F.get(self.image, n))

    def texts(self, positions: tuple[int, ...]) -> Column:
        if not positions:
            return F.transform(self.image, lambda c: V.as_text(V.cell_value(c)))
        return F.array(*[V.as_text(self.value(n)) for n in positions])


def _cmp(a: Column, op: str, b) -> Column:
    if op == "=":
        return a == b
    if op == "!=":
        return a != b
    if op == "<":
        return a < b
    if op == "<=":
        return a <= b
    if op == ">":
        return a > b
    return a >= b


def _literal_compare(left: Lit, op: str, right: Lit) -> bool:
    kinds = {left.kind, right.kind}
    if "float" in kinds:
        return _PY_OPS[op](_lit_double(left), _lit_double(right))
    if left.kind == "int" and right.kind == "int":
        return _PY_OPS[op](left.value, right.value)
    if left.kind == "int":  # right is an integer string, checked when parsing
        return _PY_OPS[op](left.value, int(right.value))
    a = left.value if left.kind == "str" else str(left.value)
    b = right.value if right.kind == "str" else str(right.value)
    return _PY_OPS[op](a.encode("utf-8"), b.encode("utf-8"))


def _lit_double(x: Lit) -> float:
    if x.kind in ("int", "float"):
        return float(x.value)
    return float(x.value) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", x.value) else 0.0


def latest_two_versions(rule_sets: DataFrame, validity: DataFrame) -> list[tuple[str, int, RuleSet, int, RuleSet]]:
    """For each name with two valid versions or more: name, the last but one and its rules, the last and its rules."""
    valid = rule_sets.join(validity.where("valid").select("rule_set_id"), "rule_set_id")
    versions: dict[str, list] = {}
    for r in valid.select("name", "version", "body").orderBy("name", "version").collect():
        versions.setdefault(r.name, []).append((r.version, parse_rules(r.body)))
    return [(name, *found[-2], *found[-1]) for name, found in versions.items() if len(found) > 1]


def _trunc_range(op: str, n: int) -> tuple[float | None, bool, float | None, bool] | None:
    """Bounds on d equivalent to ``trunc(d) op n`` as (low, low_inclusive, high, high_inclusive)."""

    def at_least(k):  # trunc(d) >= k
        return (float(k), True) if k >= 1 else (float(k - 1), False)

    def at_most(k):  # trunc(d) <= k
        return (float(k + 1), False) if k >= 0 else (float(k), True)

    if op == ">=":
        return (*at_least(n), None, False)
    if op == ">":
        return (*at_least(n + 1), None, False)
    if op == "<=":
        return (None, False, *at_most(n))
    if op == "<":
        return (None, False, *at_most(n - 1))
    if op == "=":
        return (*at_least(n), *at_most(n))
    return None


def _column_vs_literal(row: RowAccess, pos: int, op: str, lit: Lit) -> Column:
    """``$$pos op literal``, in a Parquet-pushable form for plain columns."""
    v = row.value(pos)
    if lit.kind == "int" and not V.LONG_MIN <= lit.value <= V.LONG_MAX:
        return F.lit(_PY_OPS[op](0, lit.value))  # all values of a column lie on the same side of it
    plain = row.plain(pos)
    fam = V.FAMILY_OF.get(v.code) if not v.dynamic else None
    if plain is not None and "type_code" not in (plain[1].metadata or {}):
        c, fld = plain
        dt = fld.dataType
        if lit.kind == "str" and isinstance(dt, T.StringType):
            cond = _cmp(c, op, F.lit(lit.value))
            return (cond | c.isNull()) if _PY_OPS[op](b"", lit.value.encode("utf-8")) else cond
        if lit.kind == "int" and fam == "int" and isinstance(dt, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            cond = _cmp(c, op, F.lit(lit.value))
            return (cond | c.isNull()) if _PY_OPS[op](0, lit.value) else cond
        if lit.kind == "int" and isinstance(dt, (T.DoubleType, T.FloatType)) and abs(lit.value) < 2**52:
            rng = _trunc_range(op, lit.value)
            if rng is not None:
                lo, lo_inc, hi, hi_inc = rng
                cond = F.lit(True)
                if lo is not None:
                    cond = cond & ((c >= lo) if lo_inc else (c > lo))
                if hi is not None:
                    cond = cond & ((c <= hi) if hi_inc else (c < hi))
                return (cond | c.isNull()) if _PY_OPS[op](0, lit.value) else cond
    if lit.kind == "int":
        return _cmp(V.as_int(v), op, F.lit(lit.value).cast("bigint"))
    if lit.kind == "float":
        return _cmp(V.as_double(v), op, F.lit(float(lit.value)))
    return _cmp(V.as_text(v), op, F.lit(lit.value))


_INT_LIKE = V.FAMILIES["int"] + V.FAMILIES["enum"] + V.FAMILIES["bit"] + V.FAMILIES["time"]
_INSTANTS = V.FAMILIES["date"] + V.FAMILIES["datetime"]
_DOUBLE_LIKE = V.FAMILIES["float"] + V.FAMILIES["decimal"]


def _column_vs_column(row: RowAccess, a: int, op: str, b: int) -> Column:
    """``$$a op $$b``: the left column's type decides, NULL logic is two-valued."""
    lv, rv = row.value(a), row.value(b)
    base = {"!=": "=", "<": ">=", "<=": ">"}.get(op, op)

    def raw(conv):
        return _cmp(conv(lv), base, conv(rv))

    if lv.dynamic:
        compared = (
            F.when(lv.code.isin(*_INT_LIKE), raw(V.as_int))
            .when(lv.code.isin(*_DOUBLE_LIKE), raw(V.as_double))
            .when(lv.code.isin(*_INSTANTS), F.coalesce(raw(V.as_timestamp), F.lit(False)))
            .when(lv.code.isin(*V.FAMILIES["blob"]), raw(V.as_bytes))
            .otherwise(raw(V.as_text))
        )
    elif lv.code in _INT_LIKE:
        compared = raw(V.as_int)
    elif lv.code in _DOUBLE_LIKE:
        compared = raw(V.as_double)
    elif lv.code in _INSTANTS:  # a number beyond all timestamps is none of them
        compared = F.coalesce(raw(V.as_timestamp), F.lit(False))
    elif lv.code in V.FAMILIES["blob"]:
        compared = raw(V.as_bytes)
    else:
        compared = raw(V.as_text)
    if base == "=":
        result = F.when(lv.missing & rv.missing, True).when(lv.missing | rv.missing, False).otherwise(compared)
    else:
        result = F.when(lv.missing | rv.missing, False).otherwise(compared)
    return ~result if op in ("!=", "<", "<=") else result


def _literal_vs_column(row: RowAccess, lit: Lit, op: str, pos: int) -> Column:
    v = row.value(pos)
    if lit.kind == "int" and not V.LONG_MIN <= lit.value <= V.LONG_MAX:
        return F.lit(_PY_OPS[op](lit.value, 0))
    if lit.kind == "int":
        return _cmp(F.lit(lit.value).cast("bigint"), op, V.as_int(v))
    if lit.kind == "float":
        return _cmp(F.lit(float(lit.value)), op, V.as_double(v))
    if not v.dynamic and row.plain(pos) is not None:
        return _column_vs_literal(row, pos, _FLIP[op], lit)
    return _cmp(F.lit(lit.value), op, V.as_text(v))


def compile_where(node, row: RowAccess) -> Column:
    """A boolean Column for a ``where`` tree (None matches every row)."""
    if node is None or isinstance(node, _Always):
        return F.lit(True)
    if isinstance(node, Logic):
        left = compile_where(node.left, row)
        right = compile_where(node.right, row)
        return (left & right) if node.op == "and" else (left | right)
    left, op, right = node.left, node.op, node.right
    if isinstance(left, Lit) and isinstance(right, Lit):
        return F.lit(_literal_compare(left, op, right))
    if isinstance(left, Ref) and isinstance(right, Ref):
        return _column_vs_column(row, left.pos, op, right.pos)
    if isinstance(left, Ref):
        return _column_vs_literal(row, left.pos, op, right)
    return _literal_vs_column(row, left, op, right.pos)


def predicate_value(node, row: RowAccess) -> Column:
    """The predicate as a two-valued boolean (never NULL)."""
    return F.coalesce(compile_where(node, row), F.lit(False))


# ------------------------------------------------------------------ applying

RECORD_FIELDS = ["rule_idx", "database", "table", "columns"]


def _records(df: DataFrame, keep: list, matches: list[tuple[int, Column, Column]], db: Column, tbl: Column) -> DataFrame:
    """Rows of ``df`` once per matching filter: (keep..., rule_idx, database, table, columns).

    One scan for all filters: rows are first kept when any filter matches (so
    the combined condition can reach the scan), then expanded per filter.
    """
    if not matches:
        return df.where(F.lit(False)).select(
            *keep,
            F.lit(0).alias("rule_idx"),
            db.alias("database"),
            tbl.alias("table"),
            F.array().cast("array<string>").alias("columns"),
        )
    if len(matches) == 1:
        idx, cond, cols = matches[0]
        return df.where(cond).select(
            *keep, F.lit(idx).alias("rule_idx"), db.alias("database"), tbl.alias("table"), cols.alias("columns")
        )
    any_match = matches[0][1]
    for _, cond, _ in matches[1:]:
        any_match = any_match | cond
    hits = F.array_compact(
        F.array(
            *[
                F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(idx).alias("rule_idx"), cols.alias("columns")))
                for idx, cond, cols in matches
            ]
        )
    )
    return (
        df.where(any_match)
        .select(*keep, db.alias("database"), tbl.alias("table"), F.explode(hits).alias("_hit"))
        .select(*keep, F.col("_hit.rule_idx").alias("rule_idx"), "database", "table", F.col("_hit.columns").alias("columns"))
    )


def rules_on_table(
    df: DataFrame,
    database: str,
    table: str,
    rules: RuleSet,
    keep: list | None = None,
    row_columns: list[str] | None = None,
) -> DataFrame:
    """Apply a rule set to an ordinary DataFrame labelled ``database.table``.

    ``$$n`` is the n-th of ``row_columns`` (default: all columns of ``df``).
    Returns ``keep`` columns followed by rule_idx, database, table and columns
    (the projected values as text).  An empty filter list passes every row
    once with rule_idx -1.
    """
    keep = list(keep or [])
    row = TableRow(df.select(*(row_columns or df.columns)))
    db, tbl = F.lit(database), F.lit(table)
    if not rules.filters:
        return df.select(*keep, F.lit(-1).alias("rule_idx"), db.alias("database"), tbl.alias("table"), row.texts(()).alias("columns"))
    matches = [
        (i, compile_where(f.where, row), row.texts(f.columns))
        for i, f in enumerate(rules.filters)
        if f.applies_to(database, table)
    ]
    return _records(df, keep, matches, db, tbl)


def rules_on_cells(changes: DataFrame, rules: RuleSet, keep: list, image: str = "image") -> DataFrame:
    """Apply a rule set to decoded changes of many tables at once.

    ``changes`` has ``database``, ``table`` and an image column of cells;
    ``$$n`` is cell n of the image, converted by that cell's logged type.
    """
    row = CellRow(F.col(image))
    db, tbl = F.col("database"), F.col("table")
    if not rules.filters:
        return changes.select(*keep, F.lit(-1).alias("rule_idx"), db.alias("database"), tbl.alias("table"), row.texts(()).alias("columns"))
    matches = []
    for i, f in enumerate(rules.filters):
        cond = F.lit(True)
        if f.database:
            cond = cond & (db == f.database)
        if f.table:
            cond = cond & (tbl == f.table)
        matches.append((i, cond & compile_where(f.where, row), row.texts(f.columns)))
    return _records(changes, keep, matches, db, tbl)


def with_texts(changes: DataFrame) -> DataFrame:
    """``changes`` with the texts of all cells of ``image``, converted once for all rules that emit them."""
    return changes.withColumn("texts", CellRow(F.col("image")).texts(()))


def records_by_filter(rules: RuleSet) -> Column:
    """The record that a change (of ``with_texts``) gives under each filter of a rule set, in order; NULL where none."""
    texts = F.col("texts")
    if not rules.filters:
        return F.array(texts)
    records = []
    for f in rules.filters:
        cond = compile_where(f.where, CellRow(F.col("image")))
        if f.database:
            cond = (F.col("database") == f.database) & cond
        if f.table:
            cond = (F.col("table") == f.table) & cond
        emitted = F.array(*[F.coalesce(F.get(texts, F.lit(n)), F.lit("")) for n in f.columns]) if f.columns else texts
        records.append(F.when(cond, emitted))
    return F.array(*records)


def changed_records(changes: DataFrame, versions: list[tuple[str, int, RuleSet, int, RuleSet]], keep: list) -> DataFrame:
    """Changes that two versions of a rule set treat differently, for each (name, old version, rules, new version, rules).

    Returns name, ``keep``, old_version, new_version, effect (``added``, ``removed`` or ``altered``), old_records and
    new_records. All rule sets share one pass over ``changes``.
    """
    pairs = [
        F.struct(
            F.lit(name).alias("name"),
            F.lit(old).alias("old_version"),
            F.lit(new).alias("new_version"),
            F.array_compact(records_by_filter(old_rules)).alias("old_records"),
            F.array_compact(records_by_filter(new_rules)).alias("new_records"),
        )
        for name, old, old_rules, new, new_rules in versions
    ]
    none = "array<struct<name:string,old_version:int,new_version:int,old_records:array<array<string>>,new_records:array<array<string>>>>"
    every = F.explode(F.array(*pairs).cast(none)).alias("_v")
    effect = F.when(F.size("_v.old_records") == 0, "added").when(F.size("_v.new_records") == 0, "removed").otherwise("altered")
    differ = with_texts(changes).select(*keep, every).where(F.col("_v.old_records") != F.col("_v.new_records"))
    return differ.select(
        "_v.name", *keep, "_v.old_version", "_v.new_version", effect.alias("effect"), "_v.old_records", "_v.new_records"
    )


def table_selector(rules: RuleSet) -> Column | None:
    """A condition on (database, table) that every matching change meets.

    None when some filter accepts any table (or there are no filters).  Used
    to skip decoding rows events that no rule can match.
    """
    if not rules.filters:
        return None
    out = None
    for f in rules.filters:
        if not f.database and not f.table:
            return None
        cond = F.lit(True)
        if f.database:
            cond = cond & (F.col("database") == f.database)
        if f.table:
            cond = cond & (F.col("table") == f.table)
        out = cond if out is None else out | cond
    return out


def project_positions(df: DataFrame, positions: list[int], names: list[str] | None = None) -> DataFrame:
    """Pick columns by position, in the order given, repeats allowed.

    An empty list keeps all columns in table order.  Values are unchanged.
    """
    if not positions:
        return df
    cols = df.columns
    for p in positions:
        if p < 0 or p >= len(cols):
            raise RuleError(f"position {p} is outside a table of {len(cols)} columns")
    names = names or [f"p{i}" for i in range(len(positions))]
    return df.select(*[F.col(cols[p]).alias(n) for p, n in zip(positions, names)])


def match_source(df: DataFrame, database: str = "", table: str = "") -> DataFrame:
    """Keep changes of one database and/or table, by exact case-sensitive name."""
    cond = F.lit(True)
    if database:
        cond = cond & (F.col("database") == database)
    if table:
        cond = cond & (F.col("table") == table)
    return df.where(cond)


@dataclass
class LoadedRuleSet:
    name: str
    version: int
    rules: RuleSet = field(default_factory=RuleSet)


def load_rule_set(rule_sets: DataFrame, name: str) -> LoadedRuleSet:
    """The highest version of a named rule set, validated.

    Rule sets are configuration: a handful of small documents, so the chosen
    one is read on the driver and compiled there.  Raises RuleError when the
    name is unknown or the document is invalid.
    """
    rows = (
        rule_sets.where(F.col("name") == name)
        .orderBy(F.col("version").desc())
        .select("version", "body")
        .limit(1)
        .collect()
    )
    if not rows:
        raise RuleError(f"no rule set named {name!r}")
    return LoadedRuleSet(name, rows[0]["version"], parse_rules(rows[0]["body"] or ""))


# ----------------------------------------------------------------- validation

CHECKS_TYPE = "array<struct<kind:string,message:string,database:string,table:string,pos:int>>"


def _checks_of_bodies(frames):
    import pandas as pd

    for pdf in frames:
        out = pdf[["rule_set_id", "name", "version"]].copy()
        out["checks"] = [
            [
                {"kind": c.kind, "message": c.message, "database": c.database, "table": c.table, "pos": c.pos}
                for c in document_checks(body if body is not None else "")
            ]
            for body in pdf["body"]
        ]
        yield pd.DataFrame(out)


def validate_documents(rule_sets: DataFrame, widths: DataFrame) -> DataFrame:
    """Check every rule document: one row per rule_set_id with valid and error.

    ``widths`` has database, table and width (the widest layout seen).  Each
    document is read once, in a Pandas function, into its validation steps in
    document order; position steps are then resolved against the widths with a
    join, and the first failing step names the error.  A position in a filter
    that names no table, or a table with no known layout, is not checked.
    """
    schema = f"rule_set_id bigint, name string, version int, checks {CHECKS_TYPE}"
    steps = rule_sets.select("rule_set_id", "name", "version", "body").mapInPandas(_checks_of_bodies, schema)
    flat = steps.select("rule_set_id", "name", "version", F.posexplode_outer("checks").alias("step", "c"))
    joined = flat.join(
        widths.select(F.col("database").alias("_db"), F.col("table").alias("_tbl"), "width"),
        (F.col("c.database") == F.col("_db")) & (F.col("c.table") == F.col("_tbl")) & (F.col("c.kind") == "position"),
        "left",
    )
    fails = (F.col("c.kind") == "error") | ((F.col("c.kind") == "position") & (F.col("c.pos") >= F.col("width")))
    first = F.min(F.when(fails, F.struct("step", F.col("c.message").alias("message")))).alias("_first")
    return (
        joined.groupBy("rule_set_id", "name", "version")
        .agg(first)
        .select(
            "rule_set_id",
            "name",
            "version",
            F.col("_first").isNull().alias("valid"),
            F.col("_first.message").alias("error"),
        )
    )


def rule_hits(changes: DataFrame, rule_sets: list[tuple[str, int, RuleSet]], image: str = "image") -> DataFrame:
    """(name, rule_idx) once per record that each filter of each rule set emits.

    All rule sets share one pass over ``changes``: every row carries the list
    of filters it matches, which is exploded.  An empty filter list is one
    filter with rule_idx -1 that matches every change.
    """
    row = CellRow(F.col(image))
    db, tbl = F.col("database"), F.col("table")
    tags = []
    for name, _version, rules in rule_sets:
        if not rules.filters:
            tags.append(F.struct(F.lit(name).alias("name"), F.lit(-1).alias("rule_idx")))
            continue
        for i, f in enumerate(rules.filters):
            cond = F.lit(True)
            if f.database:
                cond = cond & (db == f.database)
            if f.table:
                cond = cond & (tbl == f.table)
            cond = F.coalesce(cond & compile_where(f.where, row), F.lit(False))
            tags.append(F.when(cond, F.struct(F.lit(name).alias("name"), F.lit(i).alias("rule_idx"))))
    if not tags:
        return changes.where(F.lit(False)).select(F.lit("").alias("name"), F.lit(0).alias("rule_idx"))
    return changes.select(F.explode(F.array_compact(F.array(*tags))).alias("_h")).select("_h.name", "_h.rule_idx")


def newest_valid_rule_sets(rule_sets: DataFrame, validity: DataFrame) -> list[tuple[str, int, RuleSet]]:
    """The highest version of every rule set name, where that version is valid.

    Rule sets are configuration (a few documents that do not grow with the
    data), so the chosen documents are read on the driver and compiled there.
    """
    newest = rule_sets.groupBy("name").agg(F.max("version").alias("version"))
    chosen = (
        rule_sets.join(newest, ["name", "version"])
        .join(validity.where("valid").select("rule_set_id"), "rule_set_id")
        .select("name", "version", "body")
        .orderBy("name")
        .collect()
    )
    return [(r["name"], r["version"], parse_rules(r["body"])) for r in chosen]
