"""Row images: which image rules see, typed tables and changed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions import values as V

IMAGE_COLUMNS = ["source", "log_file", "file_seq", "log_pos", "row_idx", "op", "database", "table", "image"]


def select_image(changes: DataFrame, update_image: str = "after", extra: tuple[str, ...] = ()) -> DataFrame:
    """The image rules and payloads see: the new row of an insert, the old row
    of a delete, and for an update its ``update_image`` side ("after" by
    default; "before" exposes the old row instead)."""
    if update_image not in ("after", "before"):
        raise ValueError("update_image must be 'after' or 'before'")
    image = (
        F.when(F.col("op") == "insert", F.col("after"))
        .when(F.col("op") == "delete", F.col("before"))
        .otherwise(F.col(update_image))
    )
    return changes.select(*IMAGE_COLUMNS[:-1], image.alias("image"), *extra)


def _typed(cell: Column, code: int, meta: bytes | None = None) -> tuple[Column, str]:
    """A cell as a native column of its logged type, and the type's name."""
    fam = V.FAMILY_OF.get(code)
    if code == V.TINY:
        return cell["i"].cast("tinyint"), "tinyint"
    if code in (V.SHORT, V.YEAR):
        return cell["i"].cast("smallint"), "smallint"
    if code in (V.LONG, V.INT24, V.ENUM):
        return cell["i"].cast("int"), "int"
    if fam in ("int", "enum"):
        return cell["i"], "bigint"
    if code == V.FLOAT:
        return cell["d"].cast("float"), "float"
    if code == V.DOUBLE:
        return cell["d"], "double"
    if code == V.NEWDECIMAL:
        prec, scale = (meta[0], meta[1]) if meta and len(meta) == 2 else (38, 10)
        if prec <= 38:
            return cell["s"].cast(f"decimal({prec},{scale})"), f"decimal({prec},{scale})"
        return cell["s"], "string"
    if fam in ("varchar", "char"):
        return cell["s"], "string"
    if fam in ("blob", "opaque", "bit"):
        return cell["b"], "binary"
    if fam == "date":
        return F.to_date(cell["t"]), "date"
    if fam == "datetime":
        return cell["t"], "timestamp_ntz"
    if fam == "time":
        return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), cell["i"] / F.lit(1000000)), "interval day to second"
    return F.lit(None).cast("string"), "string"


def typed_columns(image: Column, layout: list[tuple[int, bytes | None]], whole_seconds: tuple[int, ...] = ()) -> list[Column]:
    """Columns c0..cN of an image, natively typed by a table layout.

    Each column keeps its logged type code in the field metadata, so rules on
    the typed table convert values exactly as they do on generic cells.
    """
    cols = []
    for n, (code, meta) in enumerate(layout):
        col, _ = _typed(F.get(image, n), code, meta)
        if n in whole_seconds:
            col = F.to_timestamp_ntz(F.date_format(col, "yyyy-MM-dd HH:mm:ss"))
        cols.append(col.alias(f"c{n}", metadata={"type_code": code}))
    return cols


# The logged layout of shop.orders: LONGLONG, LONG, ENUM, DECIMAL(12,2),
# DATETIME2, VARCHAR, TINY.
ORDERS_LAYOUT = [(V.LONGLONG, None), (V.LONG, None), (V.ENUM, None), (V.NEWDECIMAL, bytes([12, 2])), (V.DATETIME2, None), (V.VARCHAR, None), (V.TINY, None)]


def typed_orders(images: DataFrame) -> DataFrame:
    """Changes of shop.orders with typed columns c0..c6 (DATETIME in whole seconds)."""
    only = images.where((F.col("database") == "shop") & (F.col("table") == "orders"))
    return only.select(
        "source", "log_file", "file_seq", "log_pos", "row_idx", "op", *typed_columns(F.col("image"), ORDERS_LAYOUT, whole_seconds=(4,))
    )


def _cell_differs(a: Column, b: Column) -> Column:
    """Two present cells differ: exactly one NULL, or different values."""
    va = F.struct(a["i"], a["d"], F.coalesce(a["b"], a["s"].cast("binary")), a["t"])
    vb = F.struct(b["i"], b["d"], F.coalesce(b["b"], b["s"].cast("binary")), b["t"])
    return (a["is_null"] != b["is_null"]) | (~a["is_null"] & ~b["is_null"] & ~va.eqNullSafe(vb))


def update_changes(changes: DataFrame) -> DataFrame:
    """Per update, the ascending positions whose value changed.

    A position is compared only when present in both images.
    """
    updates = changes.where(F.col("op") == "update")
    n = F.least(F.size("before"), F.size("after"))
    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))

    def changed(j):
        a, b = F.get(F.col("before"), j), F.get(F.col("after"), j)
        return a["present"] & b["present"] & _cell_differs(a, b)

    return updates.select(
        "source", "log_file", "file_seq", "log_pos", "row_idx", "database", "table", F.filter(idx, changed).alias("changed")
    )
