"""Conversions and comparisons at the edges: exact decimals, declared widths, instants and raw bytes."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from tributary.functions import values as V
from tributary.operators import rules as R


def test_doubles_have_six_exact_decimals(spark):
    random.seed(3)
    values = [0.0, -0.0, 1e300, -1e300, 1.7976931348623157e308, 5e-324, 2.0**53, 2.0**63, -(2.0**63), 2.0**64 + 4096]
    values += [1234567890123.4567, 0.9999995, 0.99999951, 1.0000005, 0.0078125, 0.0234375, 3.5e-6, 5e-7, -0.0000004]
    values += [random.uniform(-1, 1) * 10.0 ** random.randint(-8, 308) for _ in range(400)]
    values += [random.uniform(-1, 1) * 10.0 ** random.randint(-8, 16) for _ in range(400)]
    values += [float("inf"), float("-inf"), float("nan")]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, d double")
    got = {r.i: r.text for r in df.select("i", V.render_double(F.col("d")).alias("text")).collect()}
    assert [(v, got[i]) for i, v in enumerate(values) if got[i] != "%f" % v] == []


def test_set_bytes_have_the_declared_width(spark):
    v = V.Value(code=V.SET, missing=F.lit(False), i=F.lit(5).cast("bigint"))
    assert bytes(spark.range(1).select(V.as_bytes(v, F.lit(2))).first()[0]) == b"\x05\x00"


def equal(spark, rows, schema):
    where = {"left": "$$0", "op": "=", "right": "$$1"}
    rules = R.parse_rules(json.dumps({"filters": [{"database": "d", "table": "t", "columns": [], "where": where}]}))
    return R.rules_on_table(spark.createDataFrame(rows, schema), "d", "t", rules).count()


def test_times_and_blobs_compare_exactly(spark):
    noon = dt.datetime(2026, 2, 3, 12)
    later = noon + dt.timedelta(microseconds=1)
    assert equal(spark, [(noon, later), (noon, noon), (None, noon), (None, None)], "a timestamp_ntz, b timestamp_ntz") == 2
    assert equal(spark, [(b"\xff", b"\xfe"), (b"\xff", b"\xff")], "a binary, b binary") == 1
