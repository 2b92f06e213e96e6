"""JSON records and payloads.

A record is ``{"database", "table", "columns"}`` (optionally with ``"op"``).
A payload gathers the records of one event into one JSON array, ordered by
rule and then by row; an event without records has no payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def record_json(database: Column, table: Column, columns: Column, op: Column | None = None) -> Column:
    """The JSON object of one record."""
    fields = [database.alias("database"), table.alias("table")]
    if op is not None:
        fields.append(op.alias("op"))
    fields.append(columns.alias("columns"))
    return F.to_json(F.struct(*fields))


def batch_payloads(records: DataFrame, group_cols: list[str], order_cols: list[str]) -> DataFrame:
    """One row per group of records: ``group_cols`` and ``payload``.

    Records carry ``rule_idx``, the ``order_cols`` that give row order inside
    the group, and ``database``, ``table`` and ``columns``.  Aggregation is
    partial: each task combines its records per group before the shuffle, and
    a group is one event, so no group grows with the data.
    """
    entry = F.struct(
        F.col("rule_idx").alias("_rule"),
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)],
        record_json(F.col("database"), F.col("table"), F.col("columns")).alias("_json"),
    )
    gathered = records.groupBy(*group_cols).agg(F.sort_array(F.collect_list(entry)).alias("_recs"))
    payload = F.concat(F.lit("["), F.array_join(F.transform("_recs", lambda r: r["_json"]), ","), F.lit("]"))
    return gathered.select(*group_cols, payload.alias("payload"))
