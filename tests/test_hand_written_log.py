"""Every reading of a small made-up log, against rows written by hand."""

from datetime import datetime

import pytest
from log_builder import DELETE, INSERT, ROTATE, STOP, UPDATE, Log, events, relayed
from pyspark.sql import functions as F

from tributary.functions import values as V
from tributary.operators import headers, rules
from tributary.operators.binding import bind_rejects, bind_schema
from tributary.operators.catalog import table_catalog
from tributary.operators.decode import changes_of, decode_bound
from tributary.operators.images import select_image
from tributary.sources import segments


@pytest.fixture(scope="module")
def log():
    log = Log()
    log.at = {}
    log.at["begin"] = log.query("BEGIN", seconds=10, schema=b"shop")
    log.at["unbound"] = log.rows(INSERT, 8, (1, "lost"))
    log.at["people"] = log.table(7, "shop", "people", columns=3)
    log.at["insert"] = log.rows(INSERT, 7, (1, "Åsa", None), (-2, "", "x"), seconds=11)
    log.at["orders"] = log.table(7, "Shop", "orders")
    log.at["update"] = log.rows(UPDATE, 7, (5, "12abc"), (5, "+42"), seconds=12)
    log.at["delete"] = log.rows(DELETE, 7, (6, "gone"), seconds=9)
    log.at["xid"] = log.xid(seconds=13)
    return log


@pytest.fixture(scope="module")
def images(spark, log):
    return select_image(changes_of(decode_bound(bind_schema(events(spark, log))))).checkpoint()


def test_headers(spark, log):
    found = headers.event_headers(events(spark, log)).orderBy("log_pos").collect()
    kinds = ["format", "query", "insert", "table_map", "insert", "table_map", "update", "delete", "other"]
    assert [r.event_kind for r in found] == kinds
    assert [r.event_type for r in found] == [15, 2, 30, 19, 30, 19, 31, 32, 16]
    assert {r.server_id for r in found} == {7} and {r.flags for r in found} == {0}
    assert found[1].event_ts == datetime(2026, 2, 1, 0, 0, 10)
    assert [r.event_size for r in found] == [len(e) for *_, e in log.events]
    assert bytes(found[-1].body) == b"\x63" + b"\x00" * 7
    only = headers.row_events_only(events(spark, log)).collect()
    assert {r.log_pos for r in only} == {log.at[k] for k in ("unbound", "insert", "update", "delete")}


def test_formats_and_statements(spark, log):
    (found,) = headers.log_formats(events(spark, log)).collect()
    assert (found.binlog_version, found.server_version, found.header_length, found.checksum_alg) == (4, "5.7.14-log", 19, 0)
    assert found.created_at == datetime(2026, 2, 1)
    (found,) = headers.statement_log(events(spark, log)).collect()
    assert (found.log_pos, found.schema, found.sql, found.thread_id, found.exec_time) == (log.at["begin"], "shop", "BEGIN", 5, 1)


def test_table_maps_and_binding(spark, log):
    found = {r.log_pos: r for r in table_catalog(events(spark, log)).collect()}
    people = found[log.at["people"]]
    assert (people.table_id, people.database, people.table) == (7, "shop", "people")
    assert [(c.type_code, bytes(c.meta or b""), c.nullable) for c in people.columns] == [(8, b"", True)] + [(15, b"\x64\x00", True)] * 2
    bound = bind_schema(events(spark, log))
    assert {(r.log_pos, r.table_id, r.map_log_pos, r.database, r.table) for r in bound.collect()} == {
        (log.at["unbound"], 8, None, None, None),
        (log.at["insert"], 7, log.at["people"], "shop", "people"),
        (log.at["update"], 7, log.at["orders"], "Shop", "orders"),
        (log.at["delete"], 7, log.at["orders"], "Shop", "orders"),
    }
    assert [(r.log_pos, r.stage) for r in bind_rejects(bound).collect()] == [(log.at["unbound"], "bind")]


def _column(images, convert):
    cells = images.select("log_pos", "row_idx", F.posexplode("image").alias("n", "cell"))
    found = cells.select("log_pos", "row_idx", "n", convert(V.cell_value(F.col("cell"))).alias("value")).collect()
    return [r.value for r in sorted(found, key=lambda r: r[:3])]


def test_values(images):
    assert _column(images, V.as_text) == ["1", "Åsa", "", "-2", "", "x", "5", "+42", "6", "gone"]
    assert _column(images, V.as_int) == [1, 0, 0, -2, 0, 0, 5, 42, 6, 0]
    assert _column(images, V.as_double) == [1.0, 0.0, 0.0, -2.0, 0.0, 0.0, 5.0, 42.0, 6.0, 0.0]
    assert _column(images, V.as_timestamp)[7] == datetime(1970, 1, 1, 0, 0, 42)
    raw = [bytes(v) if v is not None else None for v in _column(images, V.as_bytes)]
    assert raw[1] == "Åsa".encode() and raw[5] == b"x" and raw[9] == b"gone"


def test_names_match_exactly(images, log):
    found = lambda *names: {r.log_pos for r in rules.match_source(images, *names).collect()}
    assert found("shop", "") == {log.at["insert"]}
    assert found("", "orders") == {log.at["update"], log.at["delete"]}
    assert found("shop", "orders") == set() and len(found("", "")) == 3


def test_relayed_rows_give_the_same_events(spark, log):
    assert relayed(spark, log).count() == events(spark, log).count() == 9


def test_only_whole_copies_are_complete(spark, log, tmp_path):
    stopped, summed = Log(name="bin.000002"), Log(name="bin.000003", checksums=True)
    stopped.add(STOP)
    summed.add(ROTATE, b"\x04" + b"\x00" * 7 + b"bin.000004" + b"\x00" * 4)
    summed_and_cut = Log(name="bin.000004", checksums=True)
    summed_and_cut.xid()
    files = [(x.name, x.content) for x in (log, stopped, summed)] + [(summed_and_cut.name, summed_and_cut.content[:-3]), ("bin.000005", b"??")]
    files.append((log.name, log.content[:-1]))
    rows = [(f"binlogs/web/{name}", datetime(2026, 2, 2), len(content), content) for name, content in files]
    spark.createDataFrame(rows, "path string, modified_at timestamp, length long, content binary").write.parquet(str(tmp_path / "t"))
    found = segments.latest_segment_copies(spark.read.parquet(str(tmp_path / "t"))).orderBy("log_file").collect()
    assert [(r.log_file[-1], r.copies, r.complete, r.closed) for r in found] == [
        ("1", 2, True, False), ("2", 1, True, True), ("3", 1, True, True), ("4", 1, False, False), ("5", 1, False, False)
    ]
    scanned = segments.scan_log(spark.read.parquet(str(tmp_path / "t"))).collect()
    assert {(r.log_file, r.log_pos, bytes(r.event)) for r in scanned} == {e[1:] for x in (log, stopped) for e in x.events}
