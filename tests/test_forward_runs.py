"""Forwarding from made-up logs, against payloads written by hand."""

import json
import shutil
from datetime import datetime, timezone

import pytest
from log_builder import DELETE, INSERT, Log, events

from tributary.operators import rules as R
from tributary.plans import daily_jobs, forward_jobs

RULES = R.parse_rules(json.dumps({"filters": [{"table": "people", "columns": [1]}, {"columns": [0], "where": {"left": "$$0", "op": ">=", "right": 5}}]}))


def _record(table, *columns):
    return {"database": "shop", "table": table, "columns": list(columns)}


@pytest.fixture(scope="module")
def log():
    log = Log()
    log.at = {}

    def transaction(name, *steps, seconds=0, commit=True):
        log.at[f"{name} begins"] = log.query("BEGIN")
        for i, step in enumerate(steps):
            log.at[f"{name} {i}"] = step()
        if commit:
            log.at[name] = log.xid(seconds=seconds)

    people = lambda: log.table(1, "shop", "people")
    insert = lambda *rows, table=1: lambda: log.rows(INSERT, table, *rows)
    transaction("two events", people, insert((5, "ann"), (1, "bob")), insert((6, "cat")), seconds=7)
    transaction("no record", lambda: log.table(2, "shop", "orders"), insert((1, "small"), table=2))
    transaction("gap", people, insert((7, "lost with the next")), insert((8, "missing")))
    transaction("unbound", people, insert((7, "fine")), insert((8, "no table map"), table=77))
    log.query("begin")
    log.at["outside"] = log.rows(DELETE, 1, (9, "outside"))
    transaction("not committed", people, insert((7, "open")), commit=False)
    transaction("last", people, insert((2, "dan")), seconds=9)
    log.at["after"] = log.rows(INSERT, 1, (9, "after the commit"))
    return log


def test_only_whole_transactions_are_sent(spark, log):
    arrived = events(spark, log).where(f"log_pos <> {log.at['gap 2']}")
    payloads, rejects = forward_jobs.transaction_payloads(arrived, RULES)
    found = {(r.log_pos, r.begin_pos, r.committed_at.second): json.loads(r.payload) for r in payloads.collect()}
    assert found == {
        (log.at["two events"], log.at["two events begins"], 7): [
            _record("people", "ann"), _record("people", "bob"), _record("people", "5"), _record("people", "cat"), _record("people", "6")
        ],
        (log.at["last"], log.at["last begins"], 9): [_record("people", "dan")],
    }
    held = {(r.log_pos, r.stage) for r in rejects.collect()}
    names = {"gap 1": "transaction", "unbound 1": "transaction", "unbound 2": "bind", "outside": "transaction"}
    names |= {"not committed 1": "transaction", "after": "transaction"}
    assert held == {(log.at[name], stage) for name, stage in names.items()} and rejects.count() == len(held)


def test_runs_go_on_where_the_last_one_stopped(spark, tmp_path):
    log, other = Log(), Log(name="bin.000002")
    log.table(1, "shop", "people")
    at = [log.rows(INSERT, 1, (i, f"name {i}")) for i in range(4)]
    other.table(1, "shop", "people")
    at.append(other.rows(INSERT, 1, (4, "name 4")))
    landed = [(log, at[1] - 3, 1, 10), (log, at[1] - 3, 1, 10), (log, at[2], 2, 10), (log, at[0], 3, 10), (log, at[3], 4, 0), (other, at[4], 4, 1)]
    rows = [(f"binlogs/web/{x.name}", datetime(2026, 2, day, hour), size, x.content[:size]) for x, size, day, hour in landed]
    table = spark.createDataFrame(rows, "path string, modified_at timestamp, length long, content binary")
    table.write.parquet(str(tmp_path / "landed"))
    landed, work, endpoint = spark.read.parquet(str(tmp_path / "landed")), str(tmp_path / "work"), f"file://{tmp_path}/sent"
    day = lambda d: datetime(2026, 2, d, tzinfo=timezone.utc)
    run = lambda d: daily_jobs.forward_run(spark, landed, RULES, work, day(d), endpoint)
    requests = lambda: sorted(json.loads(x)["headers"]["X-Log-Position"] for f in (tmp_path / "sent").glob("*") for x in f.open())

    run(2)
    assert requests() == [f"web/{log.name}/{at[0]}"]
    run(3)
    shutil.rmtree(tmp_path / "work" / "ledger" / "run=2026-02-03 00%3A00%3A00")  # as if the run had stopped before it was final
    for d in (3, 3, 4, 5, 5):
        run(d)
    names = [f"web/{log.name}/{p}" for p in at[:4]] + [f"web/{other.name}/{at[4]}"]
    assert requests() == sorted(names + [names[1], names[2]])  # those of the stopped run twice
    found = sorted((r.log_file, r.log_pos, r.run_at.day, json.loads(r.payload)) for r in daily_jobs.sent_payloads(spark, work).collect())
    assert found == [
        (log.name if i < 4 else other.name, at[i], d, [_record("people", f"name {i}")]) for i, d in enumerate((2, 3, 3, 5, 5))
    ]
