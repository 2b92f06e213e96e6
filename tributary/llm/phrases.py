"""Phrase collocations: runs of words that occur together far more often than their parts occur apart.

Every run of words gets a Rabin-Karp fingerprint from prefix polynomials over the bytes of a block of texts, so
its cost does not depend on its length. Spark adds up counts by fingerprint. Each task then counts the frequent ones
with a pointer to one occurrence; only the text behind these pointers becomes strings, and it decides what is counted
together: colliding fingerprints are told apart, and all counts are exact.

A run is no more frequent than the shorter runs in it. So runs are counted by length, and only those whose parts are
frequent; frequent ones are marked in a bit set of fixed size. In a corpus with so many that the set fills up, more
runs are counted and none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.sources.tables import read_table

MAX_WORDS = 4
LEAST_COUNT = 30
REPORTED = 2000
#: A longer phrase with this percentage of a phrase's occurrences makes it superfluous.
ABSORBING = 80
#: A bit set of frequent fingerprints has two to the power of this many places: 8 MB.
MARK_BITS = 26
#: Bytes of text handled at once, which bounds the memory of a task.
_BLOCK = 1_000_000
#: A task that writes phrases out takes up to so many parts of the input, as long as all cores have work.
PARTS_TOGETHER = 16
#: It holds about so many different phrases before it hands them on, which bounds its memory.
_GATHERED = 1_000_000

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A") : ord("Z") + 1] += 32
_PLAIN[ord("\t")] = ord(" ")
_STOP = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_BASE = 0x9E3779B97F4A7C15


class _Block:
    """The words of a block of texts, and fingerprints of runs of them.

    ``first`` tells where texts begin in ``data``. Spaces are reduced to one between two words, so the bytes from
    the ``begin`` of a run's first word to the ``end`` of its last in ``text`` are the phrase itself. Words of one
    ``piece`` have no stop and no end of a text between them.
    """

    def __init__(self, data: np.ndarray, first: np.ndarray, powers: np.ndarray, inverses: np.ndarray):
        text = _PLAIN[data]
        stop = _STOP[text]
        word = ~stop & (text != ord(" "))
        kept = word | stop
        kept[1:] |= word[:-1]
        stop[first] = True
        piece = np.cumsum(stop, dtype=np.int32)[kept]
        self.text, word = text[kept], word[kept]
        apart = np.ones(len(word) + 1, bool)
        apart[1:-1] = ~word[1:] | ~word[:-1] | (piece[1:] != piece[:-1])
        self.begin = np.flatnonzero(word & apart[:-1])
        self.end = np.flatnonzero(word & apart[1:]) + 1
        self.piece = piece[self.begin]
        self._inverses = inverses
        self._prefix = np.zeros(len(word) + 1, np.uint64)
        np.cumsum(self.text * powers[: len(word)], out=self._prefix[1:])

    def prints(self, runs: np.ndarray, words: int, salt: int, bits: int) -> np.ndarray:
        """Fingerprints of the runs of ``words`` words that begin at the words ``runs``, drawn anew for each ``salt``."""
        begin, end = self.begin[runs], self.end[runs + words - 1]
        value = (self._prefix[end] - self._prefix[begin]) * self._inverses[begin] + np.uint64(salt)
        for _ in range(2):  # spreads the value over all bits
            value ^= value >> np.uint64(32)
            value *= np.uint64(_BASE)
        return value >> np.uint64(64 - bits)

    def likely_runs(self, marks: np.ndarray, max_words: int, salt: int, bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each number of words, the first words of runs whose parts are all marked, their prints, and which are marked."""
        runs = np.arange(len(self.begin))
        for words in range(1, max_words + 1):
            prints = self.prints(runs, words, salt, bits)
            place = prints >> np.uint64(max(0, bits - MARK_BITS))
            marked = (marks[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            yield words, runs, prints, marked
            runs = runs[marked]
            longer = runs[:-1][runs[1:] == runs[:-1] + 1]
            runs = longer[self.piece[longer] == self.piece[longer + words]] if len(longer) else longer


def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _counted(text: np.ndarray, prints: np.ndarray, counts: np.ndarray, begin: np.ndarray, length: np.ndarray) -> list[np.ndarray]:
    """Runs added up by fingerprint: prints, counts, and begin and length of one run of each.

    Only runs with the same bytes in ``text`` are added up: colliding fingerprints stay apart.
    """
    order = np.argsort(prints, kind="stable")
    prints, counts, begin, length = prints[order], counts[order], begin[order], length[order]
    same = (prints[1:] == prints[:-1]) & (length[1:] == length[:-1])
    pairs = np.flatnonzero(same)
    for i in range(0, len(pairs), 100_000):
        some = pairs[i : i + 100_000]
        size = length[some]
        ends = np.cumsum(size)
        step = np.arange(ends[-1]) - np.repeat(ends - size, size)
        equal = text[np.repeat(begin[some], size) + step] == text[np.repeat(begin[some + 1], size) + step]
        same[some] = np.logical_and.reduceat(equal, ends - size)
    groups = np.flatnonzero(np.append(True, ~same)) if len(prints) else order
    return [prints[groups], np.add.reduceat(counts, groups) if len(groups) else counts, begin[groups], length[groups]]


def _languages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, np.ndarray, np.ndarray]]:
    """The texts of each language in each batch: language, its salt, all bytes, and where texts begin in them."""
    import xxhash

    for batch in batches:
        for lang in batch.column("lang").unique():
            texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang))
            first = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
            if first[0] < first[-1]:
                data = np.frombuffer(texts.buffers()[2], np.uint8)[first[0] : first[-1]]
                salt = xxhash.xxh64_intdigest(lang.as_py().encode("utf-8", "surrogatepass"))
                yield lang.as_py(), salt, data, first.astype(np.int64) - first[0]


def _blocks(data: np.ndarray, first: np.ndarray) -> Iterator[_Block]:
    """``data`` in blocks that end where no phrase can go on."""
    cuts = [0]
    while cuts[-1] < len(data):
        end = min(cuts[-1] + _BLOCK, len(data))
        next_text = first[np.searchsorted(first, end)]
        stops = _STOP[data[end - 1 : next_text]]
        cuts.append(end + int(stops.argmax()) if stops.any() else int(next_text))
    size = int(np.diff(cuts).max())
    tables = _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)
    for at, end in zip(cuts, cuts[1:]):
        yield _Block(data[at:end], first[np.searchsorted(first, at) : np.searchsorted(first, end)] - at, *tables)


def _frequent_runs(texts: DataFrame, max_words: int, least: int, bits: int) -> np.ndarray:
    """Bytes of a bit set with a mark for each run of up to ``max_words`` words that occurs ``least`` times in a language."""
    marks = np.zeros(2 ** (MARK_BITS - 6), "<i8")
    for length in range(1, max_words + 1):
        known = texts.sparkSession.sparkContext.broadcast(marks.view(np.uint8))

        def count(batches: Iterator[pa.RecordBatch], length: int = length, known=known) -> Iterator[pa.RecordBatch]:
            for _, salt, data, first in _languages(batches):
                for block in _blocks(data, first):
                    *_, (_, _, prints, _) = block.likely_runs(known.value, length, salt, bits)
                    prints, counts = np.unique(prints, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)), pa.array(counts)], ["print", "count"])

        counts = texts.mapInArrow(count, "print long, count long").groupBy("print").agg(F.sum("count").alias("count"))
        found = (
            counts.where(F.col("count") >= least)
            .select(F.shiftrightunsigned("print", max(0, bits - MARK_BITS)).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("group"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 AS int)))").alias("marks"))
            .toArrow()  # at most 2 ** (MARK_BITS - 6) rows, whatever the corpus
        )
        marks = marks.copy()
        marks[found["group"].to_numpy()] |= found["marks"].to_numpy()
    return marks.view(np.uint8)


def _joined(text: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The bytes of runs of ``text``, one run after another."""
    parts = [text[:0]]
    for i in range(0, len(begin), 100_000):
        size = length[i : i + 100_000]
        ends = np.append(0, np.cumsum(size))
        parts.append(text[np.repeat(begin[i : i + 100_000] - ends[:-1], size) + np.arange(ends[-1])])
    return np.concatenate(parts)


def _occurrences(texts: DataFrame, frequent: np.ndarray, max_words: int, bits: int) -> DataFrame:
    """How often some of the texts have each ``frequent`` run, as ``phrase``; a row without one counts all words.

    Most parts of a corpus have the same frequent runs. So a task takes several parts and adds up what they have in
    common before it hands it on.
    """
    spark = texts.sparkSession.sparkContext
    marks = spark.broadcast(frequent)
    tasks = max(spark.defaultParallelism, texts.rdd.getNumPartitions() // PARTS_TOGETHER)

    def rows(lang: str, text: np.ndarray, counts: np.ndarray, begin: np.ndarray, length: np.ndarray) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(counts), 100_000):
            size = length[i : i + 100_000]
            ends = np.append(0, np.cumsum(size))
            shown = text[begin[i] : begin[i] + ends[-1]]
            phrases = pa.StringArray.from_buffers(len(size), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(shown))
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(size)), phrases, pa.array(counts[i : i + 100_000])], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = {}
        for lang, salt, data, first in _languages(batches):
            before, *runs_before = gathered.pop(lang, [np.empty(0, np.uint8)])
            found, plain, at, total = [runs_before] if runs_before else [], [before], len(before), 0
            for block in _blocks(data, first):
                for words, runs, prints, marked in block.likely_runs(marks.value, max_words, salt, bits):
                    runs = runs[marked]
                    begin, ones = block.begin[runs], np.ones(len(runs), np.int64)
                    length = block.end[runs + words - 1] - begin
                    prints, counts, begin, length = _counted(block.text, prints[marked], ones, begin, length)
                    found.append((prints, counts, begin + at, length))
                plain.append(block.text)
                at, total = at + len(block.text), total + len(block.begin)
            text = np.concatenate(plain)
            prints, counts, begin, length = _counted(text, *map(np.concatenate, zip(*found, strict=True)))
            gathered[lang] = [_joined(text, begin, length), prints, counts, np.cumsum(length) - length, length]
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([None], pa.string()), pa.array([total])], names)
            if sum(len(counts) for _, _, counts, *_ in gathered.values()) > _GATHERED:
                for of_lang, (shown, _, *runs) in gathered.items():
                    yield from rows(of_lang, shown, *runs)
                gathered = {}
        for of_lang, (shown, _, *runs) in gathered.items():
            yield from rows(of_lang, shown, *runs)

    names = ["lang", "phrase", "count"]
    return texts.coalesce(tasks).mapInArrow(count, "lang string, phrase string, count long")


def phrase_counts(docs: DataFrame, max_words: int = MAX_WORDS, least: int = LEAST_COUNT, bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``max_words`` words that occur ``least`` times in a language, and the words of each language.

    The first table has ``lang``, ``phrase`` (words joined by one space) and ``a``, its exact number of
    occurrences, overlapping ones included; the second has ``lang`` and ``n``. Words end at spaces and tabs, phrases
    also at ``.,;:!?`` and line breaks; A-Z are lower-cased. Only ``text`` and ``lang`` are read. A NULL language is
    ``und``, a NULL text has no words. Fingerprints of fewer ``bits`` collide more often, which changes no result.
    """
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    found = _occurrences(texts, _frequent_runs(texts, max_words, least, bits), max_words, bits)
    counts = found.groupBy("lang", "phrase").agg(F.sum("count").alias("a")).where((F.col("a") >= least) | F.col("phrase").isNull())
    counts = counts.checkpoint()
    totals = counts.where("phrase IS NULL AND a > 0").select("lang", F.col("a").alias("n"))
    return counts.where("phrase IS NOT NULL"), totals


def collocations(
    docs: DataFrame, max_words: int = MAX_WORDS, least: int = LEAST_COUNT, absorbing: int = ABSORBING, reported: int = REPORTED
) -> DataFrame:
    """The ``reported`` strongest phrases of two or more words of each language, best first by ``rank``.

    A phrase with ``a`` occurrences, cut into parts with ``l`` and ``r``, scores ``2000000 * a div (l + r)``; its
    weakest cut counts (of equal ones the earliest). A phrase goes if a longer one that holds it has ``absorbing``
    percent of its occurrences or more. Ties go to the more frequent, then to the smaller phrase in byte order.
    ``n`` is the number of words in the language. See ``phrase_counts`` for what counts as a phrase.
    """
    counts, totals = phrase_counts(docs, max_words, least)
    counts = counts.withColumn("words", F.split("phrase", " "))
    candidates = counts.where(F.size("words") > 1)
    parts = candidates.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).select(
        "lang",
        "phrase",
        "a",
        "k",
        F.expr("array_join(slice(words, 1, k), ' ')").alias("left"),
        F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("right"),
    )
    cuts = parts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"]).join(
        counts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"]
    )
    score = F.expr("cast(a AS decimal(20, 0)) * 2000000 div (l + r)").alias("score")  # beyond 64 bits in between
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    inner = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), n ->"
        " transform(sequence(1, size(words) - n + 1), i -> array_join(slice(words, i, n), ' '))))"
    )
    longer = counts.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    absorbed = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    free = F.expr(f"longer IS NULL OR cast(longer AS decimal(20, 0)) * 100 < cast(a AS decimal(20, 0)) * {absorbing}")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (
        weakest.join(absorbed, ["lang", "phrase"], "left")
        .where(free)
        .withColumn("rank", F.row_number().over(best).cast("long"))
        .where(F.col("rank") <= reported)
        .join(F.broadcast(totals), "lang")  # one row for each language
        .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
