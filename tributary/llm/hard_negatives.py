"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Scores are exact integer inner products. Anchors meet all rows in blocks: each pair of blocks is one matrix
product by Strassen's recursion, of which a task keeps only the few best scores of each anchor. These short lists
merge into the best over all blocks. A first pass finds each anchor's positives, a second the negatives in the
window below each positive's score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.vectors import block_arrays, first_rows, highest, in_blocks, usable_vectors
from tributary.sources.tables import read_table

POSITIVES = 5
NEGATIVES = 5
#: A negative scores at least this percentage of its positive.
WINDOW_PERCENT = 80
SCALE = 256
#: Rows and anchors in a block.
_ROWS, _ANCHORS = 4096, 1024
#: Anchors are copied to at most this many places, however many blocks there are.
_STRIPES = 256
#: Matrices with a side up to this length are multiplied directly.
_LEAF = 32


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b``, in doubles where they are exact, which is many times faster."""
    largest = [max(-int(x.min(initial=0)), int(x.max(initial=0))) for x in (a, b)]
    if largest[0] * largest[1] * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray, leaf: int = _LEAF) -> np.ndarray:
    """The product of two int64 matrices, by seven half-sized products instead of eight.

    Odd sides are padded with a row or column of zeros. Arithmetic is modulo 2 ** 64, so sums on the way may
    overflow: the result is exact wherever it fits 64 bits.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= leaf:
        return _product(a, b)
    a = np.pad(a, ((0, m % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, n % 2)))
    i, j, l = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    p1 = strassen(a11 + a22, b11 + b22, leaf)
    p2 = strassen(a21 + a22, b11, leaf)
    p3 = strassen(a11, b12 - b22, leaf)
    p4 = strassen(a22, b21 - b11, leaf)
    p5 = strassen(a11 + a12, b22, leaf)
    p6 = strassen(a21 - a11, b11 + b12, leaf)
    p7 = strassen(a12 - a22, b21 + b22, leaf)
    product = np.empty((2 * i, 2 * l), np.int64)
    product[:i, :l] = p1 + p4 - p5 + p7
    product[:i, l:] = p3 + p5
    product[i:, :l] = p2 + p4
    product[i:, l:] = p1 - p2 + p3 + p6
    return product[:m, :n]


Choice = Callable[[dict, dict, np.ndarray], Iterator[tuple]]


def _compared(anchors: DataFrame, rows: DataFrame, choose: Choice, schema: str) -> DataFrame:
    """What ``choose`` picks from every block of ``anchors`` against every block of ``rows``.

    It gets the columns of both blocks, rows in the order of ``vec_id``, and their scores; it yields columns of ``schema``.
    """
    blocks = max(1, -(-rows.count() // _ROWS))
    groups = max(1, -(-anchors.count() // _ANCHORS))
    stripes = min(blocks, _STRIPES)
    placed = in_blocks(rows.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks))), ["block"])
    placed = placed.withColumn("stripe", F.col("block") % stripes)
    asked = in_blocks(anchors.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups))), ["group"])
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(stripes - 1).cast("long"))).alias("stripe")
    copies = asked.select(F.col("items").alias("anchors"), every)
    # Spark knows the size of the anchors but not of their copies, which are too many to broadcast.
    pairs = placed.join(copies.hint("merge"), "stripe").select("anchors", "items")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in schema.split(", ")]
        for batch in batches:
            for asked, items in zip(batch.column("anchors"), batch.column("items"), strict=True):
                left, right = block_arrays(asked.values), block_arrays(items.values)
                order = np.lexsort((right["row"], right["vec_id"]))
                right = {name: values[order] for name, values in right.items()}
                for columns in choose(left, right, strassen(left["vector"], right["vector"].T)):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return pairs.mapInArrow(compare, schema)


def hard_negatives(
    rows: DataFrame, label: Column, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, percent: int = WINDOW_PERCENT
) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the ``negatives`` best of other labels
    that score from ``percent`` percent of the positive's score up to that score.

    ``rows`` has ``vec_id`` and ``embedding``; components count as ``floor(256 * x)`` and scores are their inner
    products, which must fit 56 bits. Higher scores come first, then smaller ``vec_id``. Rows where ``vec_id``,
    ``label``, the vector or a component is NULL, or a component is not finite, take no part. Repeated rows count as
    different rows, also as each other's positives. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``; a positive without such negatives has no row.
    """
    columns = {"vec_id": F.col("vec_id").cast("long"), "label": label.cast("long"), "anchor": F.coalesce(is_anchor, F.lit(False))}
    usable = usable_vectors(rows, columns)
    usable = usable.withColumn("vector", F.transform("vector", lambda x: F.floor(x * SCALE)))
    anchors, usable = usable.where("anchor").drop("anchor"), usable.drop("anchor")

    def same_label(left: dict, right: dict, scores: np.ndarray) -> Iterator[tuple]:
        allowed = (left["label"][:, None] == right["label"]) & (left["row"][:, None] != right["row"])
        a, b = highest(scores, allowed, positives)
        yield left["row"][a], right["row"][b], right["vec_id"][b], scores[a, b]

    def other_label(left: dict, right: dict, scores: np.ndarray) -> Iterator[tuple]:
        other = left["label"][:, None] != right["label"]
        for place in range(positives):
            most = left["most"][:, place, None]
            a, b = highest(scores, other & (scores <= most) & (scores >= -(-percent * most // 100)), negatives)
            ids = left["vec_id"][a], left["positives"][a, place]
            yield left["row"][a], np.full(len(a), place), *ids, left["most"][a, place], right["row"][b], right["vec_id"][b], scores[a, b]

    best = _compared(anchors, usable, same_label, "anchor long, row long, vec_id long, score long")
    best = first_rows(best, ["anchor"], [F.desc("score"), F.col("vec_id"), F.col("row")], positives)
    lists = best.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("best"))
    # A score of -1 stands for a positive that an anchor lacks: no negative lies in its window.
    filled = [F.concat(f"best.{c}", F.array_repeat(F.lit(-1).cast("long"), positives - F.size("best"))) for c in ("vec_id", "score")]
    asked = anchors.join(lists, F.col("row") == F.col("anchor")).select(
        "row", "vec_id", "label", "vector", filled[0].alias("positives"), filled[1].alias("most")
    )
    schema = "anchor long, place long, anchor_id long, positive_id long, positive_score long, row long, negative_id long, negative_score long"
    found = _compared(asked.checkpoint(), usable, other_label, schema)
    order = [F.desc("negative_score"), F.col("negative_id"), F.col("row")]
    return first_rows(found, ["anchor", "place"], order, negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh one counts under the label after its own."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read_table(spark, tables_dir, "embeddings"), label, F.col("vec_id") % 100 == 0)
