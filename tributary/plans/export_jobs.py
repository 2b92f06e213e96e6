"""Exporting decoded changes as one natively typed table per logged layout.

A logged table can change layout (an ``ALTER TABLE`` adds a column), so a
typed table exists per (database, table, layout).  Changes are decoded once
into a staged table that keeps each change's layout; the distinct layouts - a
handful per table, however large the logs - are read on the driver to build
each table's typed projection, and each typed table is written from the
staged changes, selected by its layout key.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions import values as V
from tributary.operators.binding import bind_schema
from tributary.operators.decode import _column_spec, decode_bound
from tributary.operators.images import select_image, typed_columns
from tributary.plans.log_jobs import all_events
from tributary.session import checkpoint_dir, scratch_path

POSITION = ["source", "log_file", "file_seq", "log_pos", "row_idx", "op"]


def _staged_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = decode_bound(bind_schema(all_events(spark, tables_dir)))
    changes = decoded.where(F.col("error").isNull())
    images = select_image(changes, extra=("layout",)).withColumn(
        "layout_key", F.array_join(F.transform("layout", lambda c: c["type_code"].cast("string")), ",")
    )
    images = images.withColumn("digest", F.substring(F.sha1("layout_key"), 1, 12))
    path = scratch_path(spark, "typed-export-images")
    # Writing sorts the rows of a task by folder; parts of limited size keep that in bounds.
    images = images.hint("rebalance", F.col("database"), F.col("table"), F.col("digest"))
    images.write.mode("overwrite").partitionBy("database", "table", "digest").parquet(path)  # each export reads its part
    return spark.read.schema(images.schema).parquet(path)


def _real_layout(layout) -> list[tuple[int, bytes]]:
    """(type code, metadata) per column, with ENUM and SET told apart from CHAR."""
    out = []
    for col in layout:
        meta = bytes(col["meta"] or b"")
        real, _ = _column_spec(col["type_code"], meta)
        out.append((real, meta))
    return out


def widest_layout(layouts: list) -> list[tuple[int, bytes]]:
    """One layout that holds the values of all ``layouts``, which have the same type codes: DECIMALs get room for every digit."""
    widest = []
    for same in zip(*map(_real_layout, layouts), strict=True):
        code, meta = same[0]
        if code == V.NEWDECIMAL:
            scale = max(m[1] for _, m in same)
            meta = bytes([max(m[0] - m[1] for _, m in same) + scale, scale])
        widest.append((code, meta))
    return widest


def typed_table_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one typed table per (database, table, layout); one row per table written.

    Tables go to ``out_dir`` (default ``typed`` in the shared work folder) as
    ``<database>.<table>.<layout digest>``; a rerun replaces them.
    """
    out = out_dir or os.path.join(checkpoint_dir(spark), "typed")
    images = _staged_images(spark, tables_dir)
    layouts = images.groupBy("database", "table", "layout_key").agg(F.collect_set("layout").alias("layouts")).collect()
    for row in layouts:
        digest = hashlib.sha1(row["layout_key"].encode()).hexdigest()[:12]
        only = images.where(
            (F.col("database") == row["database"]) & (F.col("table") == row["table"]) & (F.col("digest") == digest)
        )
        typed = only.select(*POSITION, *typed_columns(F.col("image"), widest_layout(row["layouts"])))
        typed.write.mode("overwrite").parquet(os.path.join(out, f"{row['database']}.{row['table']}.{digest}"))
    return images.groupBy("database", "table", F.col("layout_key").alias("layout")).agg(F.count(F.lit(1)).alias("changes"))
