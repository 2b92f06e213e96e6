"""Gapless ranks within groups, without putting a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(rows: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """``rows`` with column ``name``: each row's place (from 0, no gaps) in its group by ``order``.

    Rows are sorted over the cluster by group and order, so a group that holds a third of the table
    spreads over as many partitions as its size asks for. A row's rank is its place in its partition plus
    the rows of its group in earlier partitions; that table has at most one row per group and partition
    boundary, which makes it safe to broadcast when the number of groups is bounded, as callers ensure.
    Ties are settled by the rows' places in the input. NULL groups count as one group. Both checkpoints fix
    the partitions, so that a lost executor cannot change ranks already handed out.
    """
    staged = rows.withColumn("_tie", F.monotonically_increasing_id()).checkpoint()
    keys = [*group, *order, "_tie"]
    placed = (
        staged.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .drop("_tie")
        .checkpoint()
        .withColumns({"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()})
    )
    runs = placed.groupBy("_part", *group).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.struct("_part", *group).alias("_run"),
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
    )
    same_run = F.struct(placed["_part"], *[placed[g] for g in group]).eqNullSafe(runs["_run"])
    return (
        placed.join(F.broadcast(runs), same_run)
        .withColumn(name, F.col("_at") + F.col("_shift"))
        .drop("_part", "_at", "_run", "_shift")
    )
