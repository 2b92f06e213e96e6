"""Assigning records to shards by weighted rendezvous hashing.

Every shard draws a number for every record from the record's key, and the highest draw wins. A new shard
changes only the records it wins itself, so growing from n to n + 1 shards moves about one record in n + 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.ranks import rank_within
from tributary.sources.tables import read_table

SHARDS = 24


def shard_of(key: Column, weights: list[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of each key; a shard's expected part is its weight's part of the sum.

    Depends on nothing but the key's text and the shards' weights. NULL keys share one shard. A shard of
    weight 0 takes nothing.
    """
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            # 52 bits of the hash as a number between 0 and 1, never 0 or 1 itself.
            drawn = F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(shard)), 12)
            score = F.log((drawn + F.lit(0.5)) / F.lit(2.0**52)) / F.lit(float(weight))
            draws.append(F.struct(score.alias("score"), F.lit(shard).alias("shard")))
    return F.greatest(*draws)["shard"] if len(draws) > 1 else draws[0]["shard"]


def sharded(records: DataFrame, key: str, weights: list[float]) -> DataFrame:
    """``records`` with their ``shard`` and a gapless ``slot`` in it, in the order of their keys.

    All columns stay, but for an earlier ``shard`` and ``slot``, which the new ones replace.
    """
    rows = records.select(F.struct("*").alias("record"), F.col(key).alias("key"), shard_of(F.col(key), weights).alias("shard"))
    kept = [F.col("record")[c].alias(c) for c in records.columns if c not in ("shard", "slot")]
    return rank_within(rows, ["shard"], ["key"], "slot").select(*kept, "shard", "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, with its size and checksum, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    records = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return sharded(records, "doc_id", [1.0] * SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
