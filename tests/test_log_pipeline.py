"""Laws of the log pipeline, checked on the small and the odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from tributary.operators import rules as R
from tributary.plans import log_jobs as L
from tributary.sources.tables import read_table

LOG_JOBS = [
    L.scan_log, L.dedupe_relayed_events, L.event_headers, L.log_formats, L.statement_log, L.table_catalog,
    L.layout_history, L.bind_schema, L.row_events_only, L.decode_changes, L.select_image, L.select_image_before,
    L.typed_table, L.update_changed_columns, L.match_source, L.to_envelope_with_op, L.as_text, L.as_int,
    L.as_double, L.as_timestamp, L.as_bytes, L.rules_on_changes, L.rules_on_typed_changes, L.isolate_errors,
    L.reject_summary, L.latest_position, L.latest_segment_copies, L.validate_rule_sets,
]


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job", LOG_JOBS, ids=[j.__name__ for j in LOG_JOBS])
def test_runs_on_odd_rows(spark, odd, job):
    df = job(spark, odd)
    df.write.format("noop").mode("overwrite").save()


def test_typed_and_generic_rules_agree(spark, small):
    typed = L.rules_on_typed_changes(spark, small, "orders-shipped")
    generic = L.rules_on_changes(spark, small, "orders-shipped").where(
        (F.col("database") == "shop") & (F.col("table") == "orders")
    )
    cols = ["source", "log_file", "log_pos", "row_idx", "rule_idx", "columns"]
    assert sorted(map(tuple, typed.select(cols).collect())) == sorted(map(tuple, generic.select(cols).collect()))


def test_every_rows_event_is_decoded_or_rejected(spark, odd):
    rows_events = L.bind_schema(spark, odd).select("source", "log_file", "log_pos").distinct()
    decoded = L.decode_changes(spark, odd).select("source", "log_file", "log_pos").distinct()
    rejected = L.isolate_errors(spark, odd).where(F.col("stage").isin("bind", "decode")).select("source", "log_file", "log_pos")
    assert decoded.join(rejected, ["source", "log_file", "log_pos"]).count() == 0
    assert rows_events.count() == decoded.count() + rejected.count()


def test_images_follow_the_operation(spark, small):
    changes = L.decode_changes(spark, small)
    after = L.select_image(spark, small)
    before = L.select_image_before(spark, small)
    assert changes.count() == after.count() == before.count()
    ins = changes.where("op = 'insert'")
    assert ins.where("before IS NOT NULL OR after IS NULL").count() == 0
    dels = changes.where("op = 'delete'")
    assert dels.where("after IS NOT NULL OR before IS NULL").count() == 0


def test_reject_summary_counts_every_reject(spark, odd):
    total = L.isolate_errors(spark, odd).count()
    summed = L.reject_summary(spark, odd).agg(F.sum("rejects")).first()[0] or 0
    assert summed == total


def test_latest_position_is_the_greatest_event(spark, small):
    latest = {r["source"]: (r["file_seq"], r["log_pos"]) for r in L.latest_position(spark, small).collect()}
    events = L.all_events(spark, small).groupBy("source").agg(F.max(F.struct("file_seq", "log_pos")).alias("m"))
    assert latest == {r["source"]: (r["m"]["file_seq"], r["m"]["log_pos"]) for r in events.collect()}


def test_rule_counts_match_records(spark, small):
    counts = {r["rule_idx"]: r["records"] for r in L.rule_match_counts(spark, small).where("name = 'big-items'").collect()}
    records = L.rules_on_changes(spark, small, "big-items").groupBy("rule_idx").count().collect()
    for r in records:
        assert counts[r["rule_idx"]] == r["count"]


def test_stored_rule_sets_compile(spark, small):
    valid = L.validate_rule_sets(spark, small).where("valid")
    chosen = R.newest_valid_rule_sets(read_table(spark, small, "rule_sets"), valid)
    assert chosen
