"""Following made-up log files that grow in a folder."""

import shutil

import pytest
from log_builder import INSERT, UPDATE, Log, events

from tributary.operators.binding import bind_schema
from tributary.operators.decode import changes_of, decode_bound
from tributary.streaming import log_folder


@pytest.fixture
def place(tmp_path):
    (tmp_path / "logs" / "web").mkdir(parents=True)
    return tmp_path / "logs", tmp_path / "work"


def _found(spark, work):
    return sorted((r.log_file, r.log_pos, r.row_idx, r.op) for r in log_folder.changes(spark, str(work)).collect())


def test_files_that_appear_and_grow(spark, place):
    folder, work = place
    look = lambda: log_folder.look(spark, str(folder), str(work))
    assert not look() and _found(spark, work) == []

    log = Log()
    log.table(4, "shop", "people")
    first = log.rows(INSERT, 4, (1, "ann"), (2, "bob"))
    second = log.rows(INSERT, 4, (3, "cat"))
    growing = folder / "web" / log.name
    growing.write_bytes(log.content[: second - 5])  # cut within an event
    (folder / "web" / "bin.index").write_bytes(b"bin.000001\n")
    (folder / "web" / "bin.000007").write_bytes(b"no log at all")
    assert look()
    assert _found(spark, work) == [(log.name, first, 0, "insert"), (log.name, first, 1, "insert")]
    assert not look()

    # The table map of the new events was read by an earlier look.
    third = log.rows(UPDATE, 4, (1, "ann"), (1, "anna"))
    lost = log.rows(INSERT, 5, (1, "no table map"))
    growing.write_bytes(log.content)
    other = Log(name="bin.000002")
    other.table(4, "shop", "orders")
    fourth = other.rows(INSERT, 4, (9, None))
    (folder / "web" / other.name).write_bytes(other.content)
    (folder / "web" / "bin.000007").write_bytes(b"no log at all, still")
    offsets = work / "offsets" / "look=2"
    assert look()
    want = [(log.name, first, 0, "insert"), (log.name, first, 1, "insert"), (log.name, second, 0, "insert")]
    want += [(log.name, third, 0, "update"), (other.name, fourth, 0, "insert")]
    assert _found(spark, work) == want
    found = {(r.log_file, r.log_pos, r.stage) for r in log_folder.rejects(spark, str(work)).collect()}
    assert found == {("bin.000007", None, "scan"), (log.name, lost, "bind")}
    assert log_folder.rejects(spark, str(work)).count() == 2

    # A look that was stopped before its end is repeated and counts once.
    shutil.rmtree(offsets)
    assert len(_found(spark, work)) == 2
    assert look() and not look()
    assert _found(spark, work) == want
    batch = changes_of(decode_bound(bind_schema(events(spark, log, other))))
    assert sorted(map(repr, log_folder.changes(spark, str(work)).collect())) == sorted(map(repr, batch.collect()))
