"""Language identification by prediction by partial matching over bytes.

Each language has a context tree of the bytes that followed every context of up to two bytes. The code
length of a text under a tree is exact: a byte new to its context costs the escape to the next shorter one.
The language that needs the fewest bits wins. Statistics cover all training documents and are then frozen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.sources.tables import read_table

UNDETERMINED = "und"
MIN_SCORE = 0.5
#: Byte classes: 0 for all that is no letter, 1 to 26 for a to z, then one for each byte above 127.
CLASSES = 1 + 26 + 128
_CLASS_OF = np.zeros(256, np.int32)
_CLASS_OF[ord("a") : ord("z") + 1] = np.arange(1, 27)
_CLASS_OF[128:] = np.arange(27, CLASSES)
#: Characters of texts counted at once, and bytes of a text scored at once.
_COUNT_CHARS, _SCORE_BYTES = 2_000_000, 1_000_000


def _classes(text: str) -> np.ndarray:
    """Byte classes of the lower-cased text with runs of non-letters as one, after two of them as first context."""
    found = _CLASS_OF[np.frombuffer(text.lower().encode("utf-8", "surrogatepass") + b" ", np.uint8)]
    inside = found.astype(bool)
    inside[1:] |= inside[:-1].copy()
    return np.concatenate([np.zeros(2, np.int32), found[inside]])


@dataclass
class LanguageModel:
    """Code lengths in bits by language, for each byte class after each two others."""

    languages: list[str]
    symbols: np.ndarray  # of each byte class; those never seen share the last one
    bits: np.ndarray  # (symbols ** 3, languages)

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that ``text`` takes in each language."""
        seen, size = self.symbols[_classes(text)], int(self.symbols.max()) + 1
        total = np.zeros(len(self.languages))
        for i in range(0, len(seen) - 2, _SCORE_BYTES):
            part = seen[i : i + _SCORE_BYTES + 2]
            total += self.bits[(part[:-2] * size + part[1:-1]) * size + part[2:]].sum(0, np.float64)
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability among those learned."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        lengths = self.code_lengths(text)
        best = int(lengths.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(lengths[best] - lengths, -1000)).sum())


def _code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits of each symbol after each two others, from how often each three occurred in a row."""
    size, bits = len(counts), np.log2(len(counts))  # a symbol never seen: all are as likely
    for seen in (counts.sum((0, 1)), counts.sum(0), counts):
        total, kinds = seen.sum(-1, keepdims=True), (seen > 0).sum(-1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(kinds > 0, np.log2((total + kinds) / kinds), 0)
            bits = np.where(seen > 0, np.log2((total + kinds) / seen), escape + bits)
    return bits.reshape(size**3)


def fit(docs: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of all rows that have both.

    Tasks count byte triples, Spark adds them up, and what reaches the driver is at most one row for each
    triple of classes and language, however large the corpus. Without such rows no language is ever predicted.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                part = texts.str.len().cumsum() // _COUNT_CHARS
                for _, some in texts.groupby(part):
                    seen = np.concatenate([_classes(t) for t in some])
                    found = np.bincount((seen[:-2] * CLASSES + seen[1:-1]) * CLASSES + seen[2:])
                    triples = np.flatnonzero(found)
                    yield pd.DataFrame({"lang": lang, "triple": triples, "n": found[triples]})

    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    counted = labelled.mapInPandas(count, "lang string, triple long, n long").groupBy("lang", "triple")
    rows = counted.agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    triples = np.stack(np.unravel_index(rows["triple"].to_numpy(np.int64), (CLASSES,) * 3))
    known = np.unique(triples)
    symbols = np.full(CLASSES, len(known), np.int64)
    symbols[known] = np.arange(len(known))
    bits = []
    for lang in languages:
        own = (rows["lang"] == lang).to_numpy()
        counts = np.zeros((len(known) + 1,) * 3)
        counts[tuple(symbols[triples[:, own]])] = rows["n"][own]
        bits.append(_code_lengths(counts))
    return LanguageModel(languages, symbols, np.stack(bits, 1).astype(np.float32) if bits else np.zeros((0, 0)))


def language_of(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """``lang`` and ``score`` (0 to 1) of each whole text; ``und`` and 0 where it is NULL or has no letter."""
    # At most 15 MB a language; a few hundred KB for Latin script. Plain arrays, which need no import to read.
    shared = spark.sparkContext.broadcast((model.languages, model.symbols, model.bits))

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        frozen = LanguageModel(*shared.value)
        return pd.DataFrame([frozen.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)


def keep_known_languages(docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` without texts that have no letter or that no language explains at ``min_score``; columns stay."""
    rows = docs.select(F.struct("*").alias("doc"), language_of(docs.sparkSession, model, F.col("text")).alias("of"))
    return rows.where((F.col("of.lang") != UNDETERMINED) & (F.col("of.score") >= min_score)).select("doc.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them; ``held_out`` marks the rest."""
    docs = read_table(spark, tables_dir, "documents")
    remainder = F.crc32(F.col("doc_id").cast("string")) % 5
    model = fit(docs.where(remainder != 0))
    return docs.select(
        "doc_id",
        F.coalesce(remainder == 0, F.lit(False)).alias("held_out"),
        language_of(spark, model, F.col("text")).alias("of"),
    ).select("doc_id", "held_out", F.col("of.lang").alias("lang_pred"), F.col("of.score").alias("score"))
