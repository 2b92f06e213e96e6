import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tributary.llm import phrases
from tributary.llm.phrases import collocations, phrase_counts

SCHEMA = "text string, lang string, row long, words string, a string"


def _expected_counts(rows):
    """Occurrences of every run of one to four words, by language."""
    counts = {}
    for text, lang, *_ in rows:
        plain = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", plain):
            words = re.findall("[^ \t]+", piece)
            for n in range(1, 5):
                counts.setdefault(lang or "und", Counter()).update(" ".join(words[i : i + n]) for i in range(len(words) - n + 1))
    return counts


def _expected(rows, least, reported):
    result = []
    for lang, counts in _expected_counts(rows).items():
        n = sum(c for p, c in counts.items() if " " not in p)
        candidates = {p: c for p, c in counts.items() if " " in p and c >= least}
        found = []
        for phrase, a in candidates.items():
            if any(f" {phrase} " in f" {p} " and p != phrase and 100 * c >= 80 * a for p, c in candidates.items()):
                continue
            words = phrase.split(" ")
            cuts = []
            for k in range(1, len(words)):
                l, r = counts[" ".join(words[:k])], counts[" ".join(words[k:])]
                cuts.append((2_000_000 * a // (l + r), k, l, r))
            score, _, l, r = min(cuts)
            found.append((-score, -a, phrase.encode(), phrase, l, r))
        for rank, (score, a, _, phrase, l, r) in enumerate(sorted(found)[:reported], 1):
            result.append((lang, rank, phrase, -a, l, r, n, -score))
    return sorted(result)


def _rows():
    random.seed(5)
    words = ["New", "york", "CITY", "is", "été", "big", "a", "a", "中文", "x y"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", " \t ", "\r\n"]
    texts = ["".join(random.choice(words) + random.choice(gaps) for _ in range(random.randint(0, 60))) for _ in range(150)]
    rows = [(t, random.choice(["en", "en", "fr", None, "und"])) for t in texts]
    rows += [("new york city is big", "en")] * 40 + [(None, "en"), ("", "de"), (" \t.", None), ("word", "en"), ("a " * 5000, "fr")]
    return [(*r, 7, None, "z") for r in rows]


def test_equals_counting_every_phrase(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for least, reported in ((5, 40), (30, 2000)):
        got = sorted(map(tuple, collocations(docs.checkpoint(), least=least, reported=reported).collect()))
        assert got == _expected(rows, least, reported)


def test_colliding_fingerprints_and_small_blocks_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(phrases, "_BLOCK", 100)
    rows = _rows()
    counts, totals = phrase_counts(spark.createDataFrame(rows, SCHEMA), least=5, bits=6)
    want = {(lang, p, c) for lang, found in _expected_counts(rows).items() for p, c in found.items() if c >= 5}
    assert set(map(tuple, counts.collect())) == want
    assert {r.lang for r in totals.collect()} == {"en", "fr", "und"}


def test_phrases_that_parts_have_in_common_are_handed_on_once(spark, monkeypatch):
    docs = spark.createDataFrame([("new york city", "en")] * 640, "text string, lang string").repartition(64).checkpoint()
    everything = np.full(2 ** (phrases.MARK_BITS - 3), 255, np.uint8)
    tasks = max(spark.sparkContext.defaultParallelism, 64 // phrases.PARTS_TOGETHER)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        for gathered, most in ((1_000_000, 6 * tasks), (0, 6 * 640)):
            monkeypatch.setattr(phrases, "_GATHERED", gathered)
            found = phrases._occurrences(docs, everything, 4, 64).where("phrase IS NOT NULL").checkpoint()
            assert found.count() <= most
            assert {(r.phrase, r.a) for r in found.groupBy("phrase").agg(F.sum("count").alias("a")).collect()} == {
                (p, 640) for p in ("new", "york", "city", "new york", "york city", "new york city")
            }
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([(None, None, 1, "", "")], SCHEMA)).count() == 0
