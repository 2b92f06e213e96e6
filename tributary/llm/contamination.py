"""Finding test items that leaked into training documents, copied or edited.

An item's word n-grams are its seeds. A copy that scores high enough always leaves a certain number k of them
untouched, so of an item's m seeds the rarest m - k + 1 in the corpus include one that every copy holds: only
these join documents to items. The passage around them is then compared with the item by a Smith-Waterman
alignment, which says how much of the item is there, in order. Short items are searched by shorter n-grams.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.sources.tables import read_table

SEED_WORDS = 3
#: Least alignment score by word of the item: 1 for each equal word, -1 for each edit. 0.6 is one word in five changed.
MIN_SCORE = 0.6
#: Bits of the filter that most n-grams of the corpus stop at. Its size does not grow with the benchmark.
FILTER_BITS = 1 << 22
#: Passage words aligned at once.
_ALIGNED_WORDS = 125_000

#: Thai and Lao, Burmese, Khmer, Japanese and Chinese characters, which are written without spaces.
_UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)]
_BY_PLACE = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15, np.uint64))
_BY_WORD = np.cumprod(np.full(64, 0xD6E8FEB86659FD93, np.uint64))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


@cache
def _character_kinds() -> np.ndarray:
    """For each code point: 0 if it separates words, 1 if it is part of one, 2 if it is a word by itself."""
    # Letters, marks and digits; no code point from 0x40000 on is one.
    kinds = np.array([unicodedata.category(chr(c))[0] in "LMN" for c in range(0x40001)], np.int8)
    for first, last in _UNSPACED:
        kinds[first : last + 1] *= 2
    return kinds


def _word_hashes(text: str | None) -> np.ndarray:
    """A number for each lower-cased word; each character of a script written without spaces is one."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _character_kinds()[np.minimum(codes, 0x40000)]
    before = np.concatenate([np.zeros(1, np.int8), kinds[:-1]]) if kinds.size else kinds
    inside = kinds > 0
    first = np.flatnonzero(((before != 1) | (kinds == 2))[inside])
    if not first.size:
        return np.zeros(0, np.uint64)
    letters = codes[inside]
    place = np.arange(letters.size) - np.repeat(first, np.diff(first, append=letters.size))
    return _mixed(np.add.reduceat((letters + np.uint64(1)) * _BY_PLACE[place % len(_BY_PLACE)], first))


def _ngrams(words: np.ndarray, width: int) -> np.ndarray:
    """A number for each run of ``width`` words."""
    count = max(0, len(words) - width + 1)
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total += words[i : i + count] * _BY_WORD[i % len(_BY_WORD)]
    return _mixed(total)


def _filter_slots(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (ngrams % np.uint64(FILTER_BITS)).astype(np.int64), (ngrams >> np.uint64(40)).astype(
        np.int64
    ) % FILTER_BITS


def _filter_of(seeds: DataFrame) -> np.ndarray:
    """For each filter slot, the largest ``reach`` of the ``seed`` values in it, as a power of two (0: none).

    At most FILTER_BITS numbers reach the driver.
    """

    def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            taken = np.concatenate(_filter_slots(batch["seed"].to_numpy(np.int64).view(np.uint64)))
            power = np.ceil(np.log2(np.tile(batch["reach"], 2))).astype(np.int32) + 1
            yield pd.DataFrame({"slot": taken, "power": power}).groupby("slot", as_index=False).max()

    taken = np.zeros(FILTER_BITS, np.int8)
    found = seeds.select("seed", "reach").mapInPandas(slots, "slot long, power int")
    found = found.groupBy("slot").agg(F.max("power").alias("power")).toPandas()
    taken[found["slot"].to_numpy(np.int64)] = found["power"]
    return taken


def _hits(words: np.ndarray, widths: list[int], taken: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, in order, numbers and reach of the n-grams of ``widths`` words that the filter lets through."""
    places, found, powers = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int8)]
    for width in widths:
        ngrams = _ngrams(words, width)
        one, two = _filter_slots(ngrams)
        power = np.minimum(taken[one], taken[two])
        places.append(np.flatnonzero(power))
        found.append(ngrams[places[-1]])
        powers.append(power[places[-1]])
    at = np.concatenate(places)
    order = np.argsort(at, kind="stable")
    return at[order], np.concatenate(found)[order], 1 << (np.concatenate(powers)[order].astype(np.int64) - 1)


def _around(at: np.ndarray, reach: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Start and end of the stretches that ``reach`` to either side of ``at`` covers, with the hits in each."""
    order = np.argsort(at - reach, kind="stable")
    starts, ends = (at - reach)[order], np.maximum.accumulate((at + reach)[order])
    cuts = np.flatnonzero(starts[1:] > ends[:-1]) + 1
    for run in np.split(np.arange(at.size), cuts) if at.size else ():
        yield max(0, int(starts[run[0]])), int(ends[run[-1]]), np.sort(order[run])


def seed_width(words: int, width: int, min_score: float) -> tuple[int, int]:
    """Width of the seeds of an item of ``words`` words, at most ``width``, and how many any copy leaves untouched.

    A copy may lose ``words * (1 - min_score)`` points. An added word costs one and breaks ``width - 1`` n-grams;
    a changed or lost one costs two and breaks ``width``; one missing at an end costs one and breaks one.
    """
    lost = words - int(np.ceil(round(words * min_score, 9)))
    while width > 1 and words - width + 1 <= (width - 1) * lost:
        width -= 1
    return width, max(1, words - width + 1 - max(1, width - 1) * lost)


def _reach(words: int, min_score: float) -> int:
    """Most words that a copy of an item of ``words`` words can take up, words added in between included."""
    return words + int(words * (1 - min_score) + 1)


def _items(benchmark: DataFrame, width: int, min_score: float) -> DataFrame:
    """Each item's words and seeds, as numbers, with how often it has each seed and how many a copy must have."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for item_id, text in zip(batch["item_id"], batch["text"], strict=True):
                words = _word_hashes(text)
                if len(words) >= width:
                    own, least = seed_width(len(words), width, min_score)
                    seeds, times = np.unique(_ngrams(words, own), return_counts=True)
                    reach = _reach(len(words), min_score)
                    found.append((item_id, words.view(np.int64), seeds.view(np.int64), times, own, least, reach))
            yield pd.DataFrame(found, columns=["item_id", "item", "item_seeds", "times", "width", "least", "reach"])

    kinds = "item_id long, item array<long>, item_seeds array<long>, times array<long>, width int, least int, reach long"
    named = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("long"), "text").distinct()
    return named.mapInPandas(parse, kinds).withColumn("key", F.monotonically_increasing_id())


def _passages(rows: DataFrame, seeds: DataFrame) -> DataFrame:
    """The words around each run of seeds in a document, as far as their items reach; runs that meet are one."""
    shared = rows.sparkSession.sparkContext.broadcast(_filter_of(seeds))
    widths = [r.width for r in seeds.select("width").distinct().collect()]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row, text in zip(batch["row"], batch["text"], strict=True):
                words = _word_hashes(text)
                at, ngrams, reach = _hits(words, widths, shared.value)
                for first, last, run in _around(at, reach):
                    passage = words[first : last + max(widths)].view(np.int64)
                    found.append((row, first, passage, ngrams[run].view(np.int64), at[run]))
            yield pd.DataFrame(found, columns=["row", "first", "passage", "seeds", "places"])

    kinds = "row long, first long, passage array<long>, seeds array<long>, places array<long>"
    return rows.mapInPandas(cut, kinds)


def _rarest(seeds: DataFrame, hits: DataFrame) -> DataFrame:
    """``key`` and ``seed`` of each item's rarest seeds: so many that the others are too few for a copy."""
    common = hits.groupBy("seed").agg(F.count("*").alias("hits"))
    by_item = Window.partitionBy("key")
    rarer = by_item.orderBy(F.coalesce("hits", F.lit(0)), "seed").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = seeds.join(common, "seed", "left").withColumns(
        {"so_far": F.sum("times").over(rarer), "all": F.sum("times").over(by_item)}
    )
    return ranked.where("so_far - times <= all - least AND hits IS NOT NULL").select("key", "seed")


def alignment_scores(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Smith-Waterman score of each item with its passage: 1 for an equal word, -1 for a changed, added or lost one."""
    scores = np.zeros(len(items), np.int32)
    order = np.argsort([len(p) for p in passages], kind="stable")
    start = 0
    while start < len(order):
        end = start + 1
        while end < len(order) and (end + 1 - start) * len(passages[order[end]]) <= _ALIGNED_WORDS:
            end += 1
        some, start = order[start:end], end
        height, width = max(len(items[i]) for i in some), max(len(passages[i]) for i in some)
        item, passage = np.zeros((len(some), height), np.int64), np.ones((len(some), width), np.int64)
        for k, i in enumerate(some):
            item[k, : len(items[i])], passage[k, : len(passages[i])] = items[i], passages[i]
        steps = np.arange(width + 1, dtype=np.int32)
        above, best = np.zeros((len(some), width + 1), np.int32), np.zeros(len(some), np.int32)
        for word in item.T:
            here = above - 1
            np.maximum(here[:, 1:], above[:, :-1] + np.where(passage == word[:, None], 1, -1), out=here[:, 1:])
            np.maximum(here, 0, out=here)
            above = np.maximum.accumulate(here + steps, axis=1) - steps  # words of the passage left out
            np.maximum(best, above.max(1), out=best)
        scores[some] = best
    return scores


def leaked_items(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = SEED_WORDS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Which items (``item_id``, ``text``) which rows of ``docs`` (``row``, ``text``) hold, copied or edited.

    Returns ``row``, ``item_id``, ``score`` (1 for a whole copy) and the places ``first_word`` and
    ``last_word`` of the outermost seeds, one row for each passage. Items without an id or of fewer than
    ``width`` words, and NULL or empty texts on either side, match nothing. Texts that share an ``item_id`` are
    searched one by one.
    """
    items = _items(benchmark, width, min_score).checkpoint()
    seeds = items.select("key", "width", "least", "reach", F.inline(F.arrays_zip("item_seeds", "times")).alias("seed", "times"))
    passages = _passages(docs.select("row", "text"), seeds).checkpoint()
    hits = passages.select("row", "first", F.inline(F.arrays_zip("seeds", "places")).alias("seed", "place"))
    # Read from a checkpoint, both sides of the join are plain shuffles, and Spark splits a very common seed.
    pairs = (
        hits.join(_rarest(seeds, hits).checkpoint(), "seed")
        .groupBy("row", "first", "key")
        .agg(F.min("place").alias("from"), F.max("place").alias("to"))
    )
    candidates = pairs.join(passages, ["row", "first"]).join(items, "key")

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, whole, near = [], [], []
            for r in batch.to_dict("records"):
                start, end = r["from"] - r["reach"], r["to"] + r["reach"] + r["width"]
                inside = (r["places"] >= start) & (r["places"] < end)
                held = np.isin(r["item_seeds"], r["seeds"][inside])
                if r["times"][held].sum() >= r["least"]:
                    places = r["places"][inside & np.isin(r["seeds"], r["item_seeds"])]
                    found.append((r["row"], r["item_id"], places.min(), places.max() + r["width"] - 1))
                    whole.append(r["item"])
                    near.append(r["passage"][max(0, start - r["first"]) : end - r["first"]])
            scored = pd.DataFrame(found, columns=["row", "item_id", "first_word", "last_word"])
            scored["score"] = alignment_scores(whole, near) / np.array([len(w) for w in whole], np.float64)
            yield scored[scored["score"] >= min_score]

    return candidates.mapInPandas(align, "row long, item_id long, score double, first_word long, last_word long")


def documents_with_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the score and place of its best passage."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    leaks = leaked_items(docs, read_table(spark, tables_dir, "benchmark"))
    best = leaks.groupBy("row", "item_id").agg(F.max(F.struct("score", "first_word", "last_word")).alias("best"))
    return best.join(docs.select("row", "doc_id"), "row").select("doc_id", "item_id", "best.*")


def keep_uncontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item; all columns stay as they are."""
    rows = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    leaks = leaked_items(rows.select("row", F.col("doc.text").alias("text")), benchmark)
    return rows.join(leaks.select("row").distinct(), "row", "left_anti").select("doc.*")
