import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tributary.llm.components import connected_components
from tributary.llm.simhash import fingerprint_links, fingerprints, keep_one_of_each_group, near_duplicate_groups

SCHEMA = "doc_id long, text string, fp string, row string"


def _expected_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_fingerprint_by_definition(spark):
    texts = [None, "", " \n", "One", "a b c", "a b c d", "A B c D e É é x", "x y " * 50_000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", fingerprints()("text").alias("fp"))
    for r in rows.collect():
        assert r.fp % 2**64 == _expected_fingerprint(r.text)


def test_links_connect_exactly_what_brute_force_connects(spark):
    random.seed(3)
    prints = {random.getrandbits(64) for _ in range(300)}
    for base in list(prints)[:20]:
        prints |= {base ^ sum(1 << random.randrange(64) for _ in range(random.randint(1, 6))) for _ in range(8)}
    # One band value shared by more fingerprints than a tile holds.
    prints |= {random.getrandbits(51) << 13 | 77 for _ in range(2500)}
    values = np.array([p % 2**64 for p in prints], np.uint64).view(np.int64)
    table = spark.createDataFrame([(int(v),) for v in values], "fp long")
    got = {r.node: r.component for r in connected_components(fingerprint_links(table)).collect()}
    labels = values.copy()
    close = np.bitwise_count(values.view(np.uint64)[:, None] ^ values.view(np.uint64)) <= 4
    while True:
        new = np.array([labels[c].min() for c in close])
        if (new == labels).all():
            break
        labels = new
    assert [got.get(int(v), int(v)) for v in values] == labels.tolist()


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 700)]
    found = connected_components(spark.createDataFrame(path + star + [(9, 9)], "a long, b long")).collect()
    assert {(r.node, r.component) for r in found} == {(i, 100) for i in range(100, 161)} | {(i, 500) for i in range(500, 700)}


def test_groups_and_survivors(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text, "p", "q"), (2, text, "r", None), (2, text, None, None), (7, text + " more", "s", "t"), (None, text, "", "")]
    rows += [(9, None, "u", "v"), (8, "", "w", "x"), (11, "something else altogether", "y", "z")]
    docs = spark.createDataFrame(rows, SCHEMA)
    groups = {(r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert groups == {(5, 2), (2, 2), (7, 2), (None, 2), (9, 8), (8, 8), (11, 11)}
    kept = keep_one_of_each_group(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == [2, 8, 11]
    assert keep_one_of_each_group(docs.where("false")).count() == 0
