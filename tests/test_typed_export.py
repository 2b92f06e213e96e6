"""Typed tables written for each logged layout."""

import os

from pyspark.sql import functions as F

from tributary.functions import values as V
from tributary.plans import log_jobs
from tributary.plans.export_jobs import typed_table_export, widest_layout


def test_decimals_of_several_precisions_share_a_table():
    layout = lambda *decimal: [{"type_code": 8, "meta": None}, {"type_code": V.NEWDECIMAL, "meta": bytes(decimal)}]
    assert widest_layout([layout(10, 2), layout(8, 5), layout(12, 0)]) == [(8, b""), (V.NEWDECIMAL, bytes([17, 5]))]


def test_every_change_is_in_its_table(spark, data_root, tmp_path):
    odd = os.path.join(data_root, "odd")
    written = typed_table_export(spark, odd, str(tmp_path)).groupBy("database", "table").agg(F.sum("changes").alias("n")).collect()
    logged = log_jobs.decode_changes(spark, odd).groupBy("database", "table").count().collect()
    assert sorted(map(tuple, written)) == sorted(map(tuple, logged))
    for database, table, n in written:
        assert sum(spark.read.parquet(str(path)).count() for path in tmp_path.glob(f"{database}.{table}.*")) == n
