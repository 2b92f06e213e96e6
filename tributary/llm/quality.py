"""Keeping documents that read like trusted ones.

Word n-grams are hashed into a fixed number of buckets. The log ratio of a bucket's share in trusted text to
its share in the whole corpus, averaged over a document's n-grams, says which of the two the document is more
likely drawn from, whatever its length. Documents below a fixed threshold go, as do those that break simple
rules on length and repetition. All steps are native expressions; documents are scored where they are read.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.sources.tables import read_table

BUCKETS = 10_000
#: Mean log ratio by n-gram, in nats, below which a document is not like trusted text.
MIN_RATIO = -0.1
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5

_SPACE = r" \t\n\x0B\f\r"


#: Trusted documents learned from at most, chosen by a hash of their id. Counts of the corpus cover every document.
TRUSTED_DOCUMENTS = 20_000


def with_words(docs: DataFrame) -> DataFrame:
    """``docs`` with ``words``, what stands between ASCII white space in ``text``; none for a NULL text."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("words", F.array_remove(F.split(text, f"[{_SPACE}]+"), ""))


def _buckets(words: str) -> Column:
    """SQL for the bucket of each word and of each pair of neighbours."""
    single = f"transform({words}, w -> cast(pmod(xxhash64(w), {BUCKETS}) AS int))"
    double = f"transform({words}, (w, i) -> cast(pmod(xxhash64(if(i = 0, '', {words}[i - 1]), w), {BUCKETS}) AS int))"
    return F.expr(f"concat({single}, {double})")


def log_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """By bucket, the log of its share in ``trusted`` documents (``doc_id``) over its share in all of ``docs``.

    Both shares are smoothed by one count a bucket. ``trusted`` is small enough to broadcast; what reaches
    the driver is one row a bucket.
    """
    known = F.broadcast(trusted.select("doc_id").distinct().withColumn("trusted", F.lit(1)))
    counted = (
        with_words(docs.select("doc_id", "text").join(known, "doc_id", "left"))
        .select("trusted", F.explode(_buckets("words")).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("all"), F.count("trusted").alias("trusted"))
        .toPandas()
        .set_index("bucket")
        .reindex(range(BUCKETS), fill_value=0)
        + 1.0
    )
    shares = counted / counted.sum()
    return np.log(shares["trusted"] / shares["all"]).tolist()


def trusted_ratio(words: str, ratios: list[float]) -> Column:
    """Mean log ratio over the n-grams of the array column ``words``; NULL without words."""
    by_bucket = F.split(F.lit(",".join(f"{r:.5f}" for r in ratios)), ",").cast("array<double>")
    total = F.aggregate(_buckets(words), F.lit(0.0), lambda total, bucket: total + F.get(by_bucket, bucket))
    return total / F.nullif(2 * F.size(words), F.lit(0))


def with_repeated_words(docs: DataFrame) -> DataFrame:
    """``docs`` (with ``words``) and how many words lie in a window of words that the text has more than once."""
    last = WINDOW_WORDS - 1
    window = ", ".join(f"hashes[i + {k}]" for k in range(WINDOW_WORDS))
    windows = f"if(size(hashes) > {last}, transform(sequence(0, size(hashes) - {last + 1}), i -> xxhash64({window})), array())"
    same = "(j > 0 AND sorted[j - 1].h = s.h) OR (j < size(sorted) - 1 AND sorted[j + 1].h = s.h)"
    return (
        docs.withColumn("hashes", F.expr("transform(words, w -> xxhash64(w))"))
        .withColumn("windows", F.expr(windows))
        # Sorting is only for texts that have a repeated window at all.
        .withColumn(
            "sorted",
            F.expr(
                "if(size(array_distinct(windows)) < size(windows),"
                " sort_array(transform(windows, (h, i) -> struct(h AS h, i AS i))), NULL)"
            ),
        )
        .withColumn("places", F.expr(f"sort_array(transform(filter(sorted, (s, j) -> {same}), s -> s.i))"))
        .withColumn(
            "n_repeat_words",
            F.expr(
                f"""coalesce(aggregate(
                    transform(places, (p, k) -> least({WINDOW_WORDS}, coalesce(get(places, k + 1), p + {WINDOW_WORDS}) - p)),
                    0L, (a, n) -> a + n), 0L)"""
            ),
        )
        .drop("hashes", "windows", "sorted", "places")
    )


def rated(docs: DataFrame, ratios: list[float], min_ratio: float = MIN_RATIO) -> DataFrame:
    """``doc_id`` of every row of ``docs`` with its counts, its ``ratio`` and whether it is ``kept``.

    A NULL or empty text has no words and fails. Only ``doc_id`` and ``text`` are read.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    counted = (
        with_repeated_words(with_words(docs.select("doc_id", "text")))
        .withColumn("lines", lines)
        # As generated columns, these stay where they are: a filter on one of them would otherwise be pushed below,
        # where each array is computed anew for every element of the next.
        .select("doc_id", F.inline(F.array(F.struct(
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.coalesce(F.regexp_count("text", F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"),
            F.coalesce(F.size("lines") - F.size(F.array_distinct("lines")), F.lit(0)).cast("long").alias("n_dup_lines"),
            "n_repeat_words",
            trusted_ratio("words", ratios).alias("ratio"),
        ))))
    )
    repeats = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    return counted.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repeats).withColumn(
        "kept", ~F.col("base_failed") & (F.col("ratio") >= min_ratio)
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and verdict for every document, with well-rated harmless ones as trusted text."""
    docs = read_table(spark, tables_dir, "documents")
    good = read_table(spark, tables_dir, "labels").where("quality = 1 AND toxic = 0").select("doc_id").distinct()
    trusted = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCUMENTS)
    return rated(docs, log_ratios(docs, trusted))
