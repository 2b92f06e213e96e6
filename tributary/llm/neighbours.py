"""Approximate nearest neighbours by inner product, with cross-polytope hashing.

Each table of the index turns vectors by a pseudo-random rotation (three rounds of random signs and a fast Hadamard
transform) and files them under the signed axis nearest to the result. A query looks into the buckets of the axes
nearest to it, table by table, and candidates are ranked by their exact inner product. How many buckets it takes is
not a fixed number: it is fitted on a bounded sample of rows, whose true neighbours a scan of the whole table finds,
so small tables and vectors without any close neighbours are searched as widely as they need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.vectors import block_arrays, first_rows, highest, in_blocks, usable_vectors
from tributary.sources.tables import read_table

NEIGHBOURS = 20
TABLES = 4
#: Rows that the number of buckets is fitted on, and the share of their neighbours that these buckets must hold.
SAMPLE_ROWS = 200
FITTED_RECALL = 0.95
SEED = 17
#: Rows and queries in a block.
_ROWS, _QUERIES = 4096, 1024


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each row; their length must be a power of two."""
    width, half = x.shape[1], 1
    while half < width:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), width)
        half *= 2
    return x / np.sqrt(width)


class CrossPolytopes:
    """``tables`` hash functions from vectors of ``size`` numbers, none longer than ``norm``, to signed axes.

    Largest inner product means smallest angle only among vectors of one length. An extra component, which
    queries leave at zero, therefore brings all filed vectors to the length ``norm``.
    """

    def __init__(self, size: int, norm: float, tables: int, seed: int = SEED):
        self.norm = norm
        self.width = 1 << size.bit_length()  # leaves room for the extra component
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 3, self.width))

    def nearness(self, vectors: np.ndarray, filed: bool) -> Iterator[np.ndarray]:
        """For each table, how near each vector is to each axis and then to each opposite axis."""
        x = np.zeros((len(vectors), self.width))
        x[:, : vectors.shape[1]] = vectors
        if filed:
            x[:, -1] = np.sqrt(np.maximum(self.norm**2 - (vectors**2).sum(1), 0))
        for signs in self.signs:
            turned = x
            for round_signs in signs:
                turned = hadamard(turned * round_signs)
            yield np.concatenate([turned, -turned], 1)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each filed vector in each table."""
        return np.stack([near.argmax(1) for near in self.nearness(vectors, filed=True)], 1)

    def probes(self, queries: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest buckets of each query in each table."""
        return np.stack([np.argsort(-near, 1)[:, :count] for near in self.nearness(queries, filed=False)], 1)


def _nearest(left: dict, right: dict, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Queries, rows and exact scores of each query's ``count`` best rows in a block, its own row excepted.

    A matrix product finds all rows that may be among the best. Its last digits depend on a row's place in the block,
    so their scores are then computed alike for all, which keeps equal vectors equal.
    """
    order = np.lexsort((right["row"], right["vec_id"]))
    vectors, rows = right["vector"][order], right["row"][order]
    rough = left["vector"] @ vectors.T
    allowed = left["row"][:, None] != rows
    if len(rows) > count:
        known = np.where(allowed, rough, -np.inf)
        margin = 1e-12 * np.linalg.norm(left["vector"], axis=1) * np.linalg.norm(vectors, axis=1).max()
        allowed &= known >= (np.partition(known, -count, axis=1)[:, -count] - margin)[:, None]
    a, b = np.nonzero(allowed)
    for i in range(0, len(a), 100_000):
        some = slice(i, i + 100_000)
        rough[a[some], b[some]] = (left["vector"][a[some]] * vectors[b[some]]).sum(1)
    a, b = highest(rough, allowed, count)
    return a, order[b], rough[a, b]


def _fitted_probes(vectors: DataFrame, hashes: CrossPolytopes, neighbours: int, recall: float) -> int:
    """How many buckets a query must look into in each table to find the share ``recall`` of its neighbours.

    Fitted on ``SAMPLE_ROWS`` rows, drawn by a hash of their numbers, and their true neighbours among all rows.
    """
    chosen = vectors.orderBy(F.xxhash64("row", F.lit(SEED))).limit(SAMPLE_ROWS).select("row", "vector").toArrow()
    sample = {"row": chosen["row"].to_numpy(), "vector": np.array(chosen["vector"].to_pylist())}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                items = block_arrays(batch.slice(at, _ROWS).to_struct_array())
                a, b, scores = _nearest(sample, items, neighbours)
                found = [pa.array(a), pa.array(scores), pa.array(items["vec_id"][b]), pa.array(list(items["vector"][b]))]
                yield pa.RecordBatch.from_arrays(found, ["query", "score", "vec_id", "vector"])

    best = vectors.select("row", "vec_id", "vector").mapInArrow(scan, "query long, score double, vec_id long, vector array<double>")
    true = first_rows(best, ["query"], [F.desc("score"), F.col("vec_id")], neighbours).select("query", "vector").toArrow()
    if not true.num_rows:
        return 1
    queries, buckets = true["query"].to_numpy(), hashes.buckets(np.array(true["vector"].to_pylist()))
    looked = np.full(len(queries), 2 * hashes.width)
    for table, near in enumerate(hashes.nearness(sample["vector"][queries], filed=False)):
        reached = np.take_along_axis(near, buckets[:, table, None], 1)
        looked = np.minimum(looked, (near > reached).sum(1))
    return int(np.quantile(looked, recall, method="higher")) + 1


def nearest_neighbours(
    rows: DataFrame, is_query: Column, neighbours: int = NEIGHBOURS, tables: int = TABLES, recall: float = FITTED_RECALL
) -> DataFrame:
    """For each query, the ``neighbours`` rows found with the largest inner product, itself excepted.

    ``rows`` has ``vec_id`` and ``embedding``. Vectors that are NULL, empty, zero, or hold a NULL or non-finite
    component take no part, nor do rows without ``vec_id``. Repeated rows are different rows and find each other.
    Nearest come first, ties go to the smaller ``vec_id``. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, in double precision. ``recall`` is the share of true neighbours to find, on average over all queries.
    """
    columns = {"vec_id": F.col("vec_id").cast("long"), "is_query": F.coalesce(is_query, F.lit(False))}
    vectors = usable_vectors(rows, columns).where(F.exists("vector", lambda x: x != 0))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    size, norm = vectors.agg(F.max(F.size("vector")), F.max(length)).first()
    hashes = CrossPolytopes(size or 1, norm or 1.0, tables)
    probes = _fitted_probes(vectors, hashes, neighbours, recall)

    def placed(queries: bool) -> DataFrame:
        """A row for each bucket that a vector is filed under, or that a query looks into."""

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, _ROWS):
                    part = batch.slice(at, _ROWS)
                    found = block_arrays(part.to_struct_array())["vector"]
                    places = hashes.probes(found, probes) if queries else hashes.buckets(found)[:, :, None]
                    places = places + 2 * hashes.width * np.arange(tables)[:, None]
                    yield part.append_column("buckets", pa.array(list(places.reshape(len(found), -1))))

        own = vectors.where("is_query") if queries else vectors
        own = own.select("row", "vec_id", "vector")
        found = own.mapInArrow(place, "row long, vec_id long, vector array<double>, buckets array<long>")
        return found.select("row", "vec_id", "vector", F.explode("buckets").alias("bucket"))

    def split(found: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
        """The rows of each bucket in ``parts`` blocks of about ``size``, and that number for each bucket."""
        # At most one row for each axis of each table, whatever the number of vectors.
        parts = F.broadcast(found.groupBy("bucket").agg(F.ceil(F.count("*") / size).alias("parts")))
        part = F.pmod(F.xxhash64("row"), "parts").alias("part")
        return in_blocks(found.join(parts, "bucket").select("bucket", part, "row", "vec_id", "vector"), ["bucket", "part"]), parts

    filed, parts = split(placed(queries=False), _ROWS)
    asked, _ = split(placed(queries=True), _QUERIES)
    asked = asked.join(parts, "bucket").select(
        "bucket", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col("items").alias("queries")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, items in zip(batch.column("queries"), batch.column("items"), strict=True):
                left, right = block_arrays(queries.values), block_arrays(items.values)
                a, b, scores = _nearest(left, right, neighbours)
                found = left["row"][a], left["vec_id"][a], right["row"][b], right["vec_id"][b], scores
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query", "query_id", "row", "vec_id", "score"])

    schema = "query long, query_id long, row long, vec_id long, score double"
    found = asked.join(filed, ["bucket", "part"]).select("queries", "items").mapInArrow(compare, schema)
    found = found.dropDuplicates(["query", "row"])  # several tables may find the same row
    order = [F.desc("score"), F.col("vec_id"), F.col("row")]
    return first_rows(found, ["query"], order, neighbours).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding among all embeddings."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
