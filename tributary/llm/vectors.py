"""Tables of vectors in blocks that numpy can work on, and the best scores of a block."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, columns: dict[str, Column], vector: str = "embedding") -> DataFrame:
    """``columns``, ``vector`` as doubles and a number ``row`` of every row where all of them are known; checkpointed.

    Vectors that are empty or hold a NULL or a non-finite component are left out. Shorter ones are filled up with
    zeros to the length of the longest, which changes no inner product.
    """
    known = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    staged = (
        rows.select(*[c.alias(name) for name, c in columns.items()], F.col(vector).cast("array<double>").alias("vector"))
        .dropna()
        .where((F.size("vector") > 0) & known)
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    longest = staged.agg(F.max(F.size("vector"))).first()[0] or 0
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("vector")))
    return staged.withColumn("vector", filled)


def in_blocks(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` of equal ``keys`` gathered: ``keys`` and an array ``items`` of all other columns. Keys must bound a block's size."""
    items = F.struct(*[c for c in rows.columns if c not in keys])
    return rows.groupBy(*keys).agg(F.collect_list(items).alias("items"))


def block_arrays(items: pa.StructArray) -> dict[str, np.ndarray]:
    """The columns of ``items`` as arrays, lists of equal length as a matrix."""
    arrays = {}
    for name, column in zip((f.name for f in items.type), items.flatten(), strict=True):
        if pa.types.is_list(column.type):
            arrays[name] = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
        else:
            arrays[name] = column.to_numpy(zero_copy_only=False)
    return arrays


def highest(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``count`` highest ``allowed`` scores of each row, in order; ties go to the left."""
    if scores.shape[1] > count and np.count_nonzero(allowed) > allowed.size // 16:  # fewer are sorted faster than searched
        lowest = np.iinfo(np.int64).min if scores.dtype == np.int64 else -np.inf
        known = np.where(allowed, scores, lowest)
        allowed = allowed & (known >= np.partition(known, -count, axis=1)[:, -count, None])
    rows, columns = np.nonzero(allowed)
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < count
    return rows[kept], columns[kept]


def first_rows(rows: DataFrame, group: list[str], order: list[Column], count: int) -> DataFrame:
    """The first ``count`` rows of each group with their ``rank`` from 1; tasks drop all others before the shuffle."""
    place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("rank", place).where(F.col("rank") <= count)
