import random
from collections import Counter

from pyspark.sql import functions as F

from tributary.llm.quality import BUCKETS, document_quality, rated
from tributary.llm.sharding import shard_of, sharded


def test_counts_by_definition(spark):
    random.seed(9)
    texts = [" ".join(random.choices("a b# c\n d| e".split(" "), k=random.randint(0, 60))) for _ in range(300)]
    texts += [None, "", " \n \n", "x", "same line\nsame line\n \n ", "é ü " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in rated(docs, [0.0] * BUCKETS).collect():
        text = texts[r.doc_id] or ""
        words = [w for w in text.replace("\n", " ").split(" ") if w]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if line.strip(" ")]
        want = (len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words)) and r.kept == (not r.base_failed)


def test_only_white_space_makes_a_line_blank(spark):
    texts = ["0\n0\n0", "xBf\nxBf", "\x0b\n\x0b\n\f\n\f\n\t\n\t\r\n\t\r"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.n_dup_lines for r in rated(docs, [0.0] * BUCKETS).collect()} == {0: 2, 1: 1, 2: 0}


def test_verdicts_agree_with_labels(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    judged = document_quality(spark, f"{data_root}/sf0.01").where("NOT base_failed").join(labels, "doc_id")
    kept = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.5


def test_a_new_shard_only_takes_rows_for_itself(spark):
    keys = spark.range(20_000).select("id", shard_of(F.col("id"), [1, 2, 1]).alias("old"), shard_of(F.col("id"), [1, 2, 1, 1]).alias("new"))
    assert keys.where("new <> old AND new <> 3").count() == 0
    share = {r.old: r["count"] / 20_000 for r in keys.groupBy("old").count().collect()}
    assert abs(share[1] - 0.5) < 0.02 and abs(share[0] - 0.25) < 0.02


def test_slots_are_gapless_with_repeated_and_missing_keys(spark):
    records = spark.createDataFrame([(i % 40 or None, "x") for i in range(500)], "key long, _rank string")
    shards = {}
    for r in sharded(records, "key", [1.0] * 5).collect():
        shards.setdefault(r.shard, []).append(r.slot)
    assert sum(map(len, shards.values())) == 500
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert sharded(records.where("false"), "key", [1.0] * 5).count() == 0


def test_other_columns_stay_whatever_their_names(spark):
    records = spark.createDataFrame([(i, f"t{i}", f"p{i}", f"a{i}", 99) for i in range(50)], "id long, _tie string, _part string, _at string, shard int")
    got = sharded(records, "id", [1.0] * 3)
    assert got.columns == ["id", "_tie", "_part", "_at", "shard", "slot"]
    assert all(r[1:4] == (f"t{r.id}", f"p{r.id}", f"a{r.id}") and r.shard < 3 for r in got.collect())
