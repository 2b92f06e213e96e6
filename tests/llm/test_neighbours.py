import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tributary.llm import neighbours as N

SCHEMA = "vec_id long, embedding array<double>, label int, row string, bucket string, items string"


def _expected(rows, count):
    """The true neighbours of every tenth row, by scoring every pair."""
    usable = [
        (i, v + [0.0] * (24 - len(v)), row)
        for row, (i, v, *_) in enumerate(rows)
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)
    ]
    ids = np.array([u[0] for u in usable])
    vectors = np.array([u[1] for u in usable])
    result = []
    for at in np.flatnonzero(ids % 10 == 0):
        scores = (vectors[at] * vectors).sum(1)
        others = np.flatnonzero(np.arange(len(ids)) != at)
        best = others[np.lexsort((ids[others], -scores[others]))][:count]
        result += [(int(ids[at]), rank, int(ids[b]), float(scores[b])) for rank, b in enumerate(best, 1)]
    return sorted(result)


def _rows(lengths):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(30, 24))
    vectors = centres[rng.integers(0, 30, 3000)] + rng.normal(size=(3000, 24)) * 0.4
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    if lengths:
        vectors *= rng.uniform(0.2, 3, 3000)[:, None]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += rows[:20] + [(5000 + i, rows[7][1], 1) for i in range(70)]  # repeated rows and many equal vectors
    rows += [(8000, None, 1), (8010, [], 1), (8020, [None] * 24, 1), (8030, [0.0] * 24, 1), (8040, [math.nan] * 24, 1)]
    rows += [(None, rows[3][1], 1), (8050, [0.5, 0.5], None)]
    return [(*r, "a", None, "b") for r in rows]


@pytest.mark.parametrize("lengths", [False, True])
def test_finds_nearly_all_true_neighbours(spark, monkeypatch, lengths):
    monkeypatch.setattr(N, "_ROWS", 100)
    monkeypatch.setattr(N, "_QUERIES", 30)
    rows = _rows(lengths)
    table = spark.createDataFrame(rows, SCHEMA)
    want = _expected(rows, 20)
    got = sorted(map(tuple, N.nearest_neighbours(table, F.col("vec_id") % 10 == 0).collect()))
    assert len(got) == len(want)
    found, true = {(q, v) for q, _, v, _ in got}, {(q, v) for q, _, v, _ in want}
    assert len(found & true) / len(true) >= 0.9
    # With all buckets the search is exact, ties and repeated rows included.
    monkeypatch.setattr(N, "_fitted_probes", lambda *_: 64)
    everything = N.nearest_neighbours(table, F.col("vec_id") % 10 == 0, tables=1)
    for a, b in zip(sorted(map(tuple, everything.collect())), want, strict=True):
        assert a[:3] == b[:3] and a[3] == pytest.approx(b[3], abs=1e-12)


def test_few_or_no_vectors(spark):
    assert N.nearest_neighbours(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, [1.0, 0.0], 1, "", "", "")], SCHEMA)
    assert N.nearest_neighbours(one, F.lit(True)).count() == 0
    assert N.nearest_neighbours(one.union(one), F.lit(True)).count() == 2


def test_hadamard_equals_its_definition():
    signs = [[(-1) ** (i & j).bit_count() for j in range(8)] for i in range(8)]
    x = np.random.default_rng(2).normal(size=(3, 8))
    assert np.allclose(N.hadamard(x), x @ np.array(signs) / np.sqrt(8))
