"""Near-duplicate documents by SimHash: fingerprints within a few bits of each other belong together.

Every pair of different fingerprints within the radius is found. Two fingerprints that differ in at most r
bits agree in one of r + 1 bands of bits, so they meet in the group of that band's value. Groups are sorted
by bit count and cut into tiles; tiles are compared whole with numpy, and tile pairs whose bit counts differ
by more than the radius are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.components import connected_components
from tributary.llm.ranks import rank_within
from tributary.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
TILE = 1024
#: Shingles whose bits are counted at once, which bounds the memory of a very long text.
_BLOCK = 65_536


def _fingerprint(text: str, width: int) -> int:
    import xxhash

    words = text.encode("utf-8", "surrogatepass").lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[width - 1 :] if len(words) >= width else ends[-1:]
    starts = [0, *(ends[: len(last) - 1] + 1).tolist()]
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for i in range(0, len(last), _BLOCK):
        pairs = zip(starts[i : i + _BLOCK], last[i : i + _BLOCK].tolist())
        hashes = np.array([digest(joined[s:e], SEED) for s, e in pairs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(last), bitorder="little").view("<i8")[0])


def fingerprints(width: int = SHINGLE_WORDS):
    """A column function from texts to 64-bit SimHash fingerprints over shingles of ``width`` words.

    Words are split at ASCII white space, with A-Z lower-cased. Each shingle counts as often as it occurs; a
    bit is set if over half the shingles' XXH64 values have it. A text of fewer words is one shingle; a NULL
    text or one without words has fingerprint 0.
    """

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t or "", width) for t in texts], dtype="int64")

    return simhash


def _close_links(left: np.ndarray, right: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join all of ``left`` and ``right`` that lie within ``radius`` of each other, without cycles.

    Compares the tiles with each other, or ``left`` with itself if ``right`` is empty.
    """
    left, right = left.view(np.uint64), right.view(np.uint64)
    close = np.bitwise_count(left[:, None] ^ (right if right.size else left)) <= radius
    if close.sum() == (0 if right.size else left.size):
        return []
    if right.size:
        both = np.concatenate([left, right])
        linked = np.zeros((both.size, both.size), bool)
        linked[: left.size, left.size :] = close
        linked[left.size :, : left.size] = close.T
    else:
        both, linked = left, close
    links, waiting, both = [], np.ones(both.size, bool), both.view(np.int64)
    for start in np.flatnonzero(linked.sum(0) > (0 if right.size else 1)):
        if not waiting[start]:
            continue
        waiting[start], front = False, np.array([start])
        while front.size:
            found = waiting & linked[front].any(0)
            waiting[found], front = False, np.flatnonzero(found)
            links += [(int(both[start]), int(x)) for x in both[front]]
    return links


def fingerprint_links(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints ``fp`` within ``radius`` bits of each other.

    ``prints`` holds distinct fingerprints. Of each pair of tiles, links that close a cycle are left out: a
    group of n near copies yields about n links, not n squared, and loses no connection.
    """
    width = -(-64 // (radius + 1))
    bands = F.posexplode(
        F.array(*[F.shiftrightunsigned("fp", i * width).bitwiseAND((1 << width) - 1) for i in range(radius + 1)])
    ).alias("band", "value")
    banded = prints.select("fp", F.bit_count("fp").alias("bits"), bands)
    # At most (radius + 1) * 2 ** width groups, 40,960 for 4 bits, however many fingerprints there are.
    tiles = (
        rank_within(banded, ["band", "value"], ["bits"], "rank")
        .groupBy("band", "value", F.floor(F.col("rank") / TILE).alias("tile"))
        .agg(F.collect_list("fp").alias("fps"), F.min("bits").alias("least"), F.max("bits").alias("most"))
        .checkpoint()
    )
    left, right = tiles.alias("l"), tiles.where("tile > 0").alias("r")
    reach = F.expr(f"l.band = r.band AND l.value = r.value AND l.tile < r.tile AND r.least - l.most <= {radius}")
    pairs = left.join(right, reach).select(F.col("l.fps").alias("fps"), F.col("r.fps").alias("others"))
    alone = tiles.where(F.size("fps") > 1).select("fps", F.array().cast("array<long>").alias("others"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = []
            for fps, others in zip(batch["fps"], batch["others"], strict=True):
                links += _close_links(np.asarray(fps, np.int64), np.asarray(others, np.int64), radius)
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return alone.unionByName(pairs).mapInPandas(compare, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` (the smallest ``doc_id`` reachable over close fingerprints) of each row.

    Only ``doc_id`` and ``text`` are read. A repeated ``doc_id`` yields as many rows, and a NULL one is a
    member like any other, though never the smallest unless its group has no other. Exact copies share a
    fingerprint and cost one row each: only distinct fingerprints are compared.
    """
    prints = docs.select("doc_id", fingerprints(width)("text").alias("fp")).checkpoint()
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("least"))
    linked = connected_components(fingerprint_links(first.select("fp"), radius))
    labels = first.join(linked, F.col("fp") == F.col("node"), "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("component")
    )
    # Read from checkpoints, the sides of these joins are plain shuffles, and Spark splits a very large group.
    labels = labels.checkpoint()
    components = labels.groupBy("component").agg(F.min("least").alias("component_id")).checkpoint()
    labels = labels.join(components, "component").select("fp", "component_id").checkpoint()
    return prints.join(labels, "fp").select("doc_id", "fp", "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """``docs`` without near duplicates: of each group, the row with the smallest ``doc_id`` stays.

    Rows keep all their columns. A NULL text counts as a text without words; rows without words are one
    group. Of rows that repeat the kept ``doc_id``, the first in the input stays.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    order = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("id"), "row")
    prints = rows.select("row", order.alias("place"), fingerprints(width)("doc.text").alias("fp")).checkpoint()
    first = prints.groupBy("fp").agg(F.min("place").alias("place"))
    linked = connected_components(fingerprint_links(first.select("fp"), radius))
    component = F.coalesce("component", "fp")
    kept = (
        first.join(linked, F.col("fp") == F.col("node"), "left")
        .groupBy(component.alias("component"))
        .agg(F.min("place").alias("place"))
        .select(F.col("place.row").alias("row"))
    )
    return rows.join(kept, "row", "left_semi").select("doc.*")
