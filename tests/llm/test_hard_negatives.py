import math

import numpy as np
from pyspark.sql import functions as F

from tributary.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<double>, label int, row string, vector string, anchor string, items string"


def _rows():
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 0.3, (400, 7)).round(1)
    rows = [(i, v.tolist(), int(rng.integers(0, 3))) for i, v in enumerate(vectors)]
    rows += rows[:30]  # repeated rows and many equal scores
    rows += [(500 + i, rows[5][1], i % 3) for i in range(60)]
    rows += [(700, None, 1), (701, [1.0, None], 1), (710, [float("nan")] * 7, 0), (720, [math.inf] * 7, 0)]
    rows += [(730, rows[3][1], None), (None, rows[3][1], 1), (740, [], 1), (750, [0.5, 0.2], 2), (760, [0.0] * 7, 1)]
    return [(*r, "a", None, "b", "") for r in rows]


def _expected(rows, positives, negatives):
    usable = []
    for row, (i, v, label, *_) in enumerate(rows):
        if i is not None and v and label is not None and all(x is not None and math.isfinite(x) for x in v):
            usable.append((i, [math.floor(256 * x) for x in v] + [0] * (7 - len(v)), label, row))
    result = []
    for i, v, label, row in usable:
        if i % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other, r) for j, w, other, r in usable)
        for p, j, _, _ in [s for s in scored if s[2] == label and s[3] != row][:positives]:
            fit = [(k, -n) for n, k, other, _ in scored if other != label and 80 * -p <= 100 * -n <= 100 * -p]
            result += [(i, j, rank, k, -p, n) for rank, (k, n) in enumerate(fit[:negatives], 1)]
    return sorted(result)


def test_equals_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(H, "_ROWS", 64)
    monkeypatch.setattr(H, "_ANCHORS", 16)
    rows = _rows()
    table = spark.createDataFrame(rows, SCHEMA)
    for positives, negatives in ((5, 5), (2, 40)):
        found = H.hard_negatives(table, F.col("label"), F.col("vec_id") % 10 == 0, positives, negatives)
        assert sorted(map(tuple, found.collect())) == _expected(rows, positives, negatives)
    assert H.hard_negatives(table.where("false"), F.col("label"), F.lit(True)).count() == 0


def test_strassen_equals_the_plain_product():
    rng = np.random.default_rng(1)
    for m, k, n in ((1, 1, 1), (5, 7, 9), (33, 64, 65), (100, 17, 3)):
        a, b = rng.integers(-(2**20), 2**20, (m, k)), rng.integers(-(2**20), 2**20, (k, n))
        assert (H.strassen(a, b, leaf=2) == a @ b).all()
    # Sums on the way exceed 64 bits, the result does not.
    a, b = np.diag([2**62, 2**62, 2**62, 2**62]), np.eye(4, dtype=np.int64)
    assert (H.strassen(a, b, leaf=1) == a).all()


def test_copies_of_anchors_are_not_broadcast(spark, monkeypatch):
    """The anchors are small, their copies for all blocks are not: a broadcast would gather them on the driver."""
    monkeypatch.setattr(H, "_ROWS", 4)
    monkeypatch.setattr(H, "_STRIPES", 8)
    rows = _rows()
    found = H.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("label"), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == _expected(rows, 5, 5)
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()
