"""From raw documents to packed training sequences, one operator of ``tributary.llm`` at a time.

Each stage takes what the one before kept. ``run`` writes every stage's result as a table in the shared work
folder and reads it again, so a lost executor or a rerun never reaches back over more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.llm import contamination, language, line_dedup, packing, simhash
from tributary.session import scratch_path
from tributary.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep texts that one of the corpus's languages explains."""
    return language.keep_known_languages(docs, language.fit(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take lines out of texts that an earlier document has already."""
    return line_dedup.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, copied or edited."""
    return contamination.keep_uncontaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, placed in sequences of equal length."""
    return packing.pack(packing.tokenized_pieces(docs))


STAGES = [
    ("language ID", identify_languages),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``: pieces of token ids with their sequence and offset."""
    docs = read_table(spark, tables_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
