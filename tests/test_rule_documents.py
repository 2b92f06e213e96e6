"""Validation of rule documents, and what their versions forward."""

import json

import pytest
from log_builder import DELETE, INSERT, Log, events

from tributary.operators import rules as R
from tributary.operators.binding import bind_schema
from tributary.operators.decode import changes_of, decode_bound
from tributary.operators.images import select_image


@pytest.mark.parametrize(
    "body",
    [
        "",
        '{"filters": [',
        "[]",
        '{"filters": {}}',
        '{"filters": [1]}',
        '{"filters": [{"columns": [-1]}]}',
        '{"filters": [{"columns": ["a"]}]}',
        '{"filters": [{"where": {"left": "$$0", "op": "like", "right": "x"}}]}',
        '{"filters": [{"where": {"left": "$$x", "op": "=", "right": 1}}]}',
        '{"filters": [{"where": {"left": 9, "op": "=", "right": "abc"}}]}',
        '{"filters": [{"where": {"left": 1, "op": "and", "right": {"op": "="}}}]}',
        '{"filters": [{"where": {"left": {"left": 1, "op": "=", "right": 1}, "op": "=", "right": 1}}]}',
        '{"filters": [{"where": ' + '{"op": "and", "left": ' * 5000 + "{}" + "}" * 5000 + "}]}",
    ],
)
def test_invalid_documents(body):
    with pytest.raises(R.RuleError):
        R.parse_rules(body)


@pytest.mark.parametrize(
    "body",
    [
        '{"filters": []}',
        '{"filters": [{}]}',
        '{"filters": [{"database": "shop", "where": {"left": "$$0"}}]}',
        '{\n  "filters": [\n    {"database": "", "table": "", "columns": [0, 0]}\n  ]\n}',
        '{"filters": [{"where": {"left": 9, "op": "=", "right": "9"}}]}',
    ],
)
def test_valid_documents(body):
    R.parse_rules(body)


def test_positions_are_checked_against_known_widths(spark):
    docs = spark.createDataFrame(
        [
            (1, "ok", 1, '{"filters": [{"database": "d", "table": "t", "columns": [1]}]}'),
            (2, "wide", 1, '{"filters": [{"database": "d", "table": "t", "columns": [2]}]}'),
            (3, "ref", 1, '{"filters": [{"database": "d", "table": "t", "where": {"left": "$$5", "op": "=", "right": 1}}]}'),
            (4, "any-table", 1, '{"filters": [{"database": "d", "columns": [99]}]}'),
            (5, "unknown", 1, '{"filters": [{"database": "x", "table": "y", "columns": [99]}]}'),
            (6, "broken", 1, "{"),
        ],
        "rule_set_id bigint, name string, version int, body string",
    )
    widths = spark.createDataFrame([("d", "t", 2)], "database string, table string, width int")
    got = {r["rule_set_id"]: r["valid"] for r in R.validate_documents(docs, widths).collect()}
    assert got == {1: True, 2: False, 3: False, 4: True, 5: True, 6: False}


def _rules(*filters):
    return R.parse_rules(json.dumps({"filters": list(filters)}))


@pytest.fixture(scope="module")
def images(spark):
    log = Log()
    log.table(1, "shop", "people")
    log.rows(INSERT, 1, (1, "ann"), (-2, "bob"))
    log.rows(DELETE, 1, (None, "cat"))
    return select_image(changes_of(decode_bound(bind_schema(events(spark, log))))).checkpoint()


@pytest.mark.parametrize("huge", [2**63, 10**30, -(2**63) - 1])
def test_integers_beyond_all_column_values(spark, images, huge):
    for op, holds in (("<", huge > 0), (">=", huge < 0), ("=", False), ("!=", True)):
        for where in ({"left": "$$0", "op": op, "right": huge}, {"left": huge, "op": {"<": ">", ">=": "<="}.get(op, op), "right": "$$0"}):
            assert R.rules_on_cells(images, _rules({"where": where}), ["log_pos"]).count() == (3 if holds else 0)
            plain = spark.createDataFrame([(1,), (None,)], "n long")
            assert R.rules_on_table(plain, "d", "t", _rules({"where": where})).count() == (2 if holds else 0)


def test_what_a_new_version_changes(images):
    positive = {"left": "$$0", "op": ">", "right": 0}
    old = _rules({"table": "people", "columns": [1], "where": positive}, {"table": "orders"})
    new = _rules({"columns": [0], "where": {"left": "$$1", "op": "!=", "right": "cat"}}, {"database": "shop", "columns": [1], "where": positive})
    pairs = [("a", 1, old, 3, new), ("b", 2, new, 4, _rules()), ("same", 1, old, 2, old)]
    found = R.changed_records(images, pairs, ["row_idx", "op"]).collect()
    assert sorted(tuple(r) for r in found) == [
        ("a", 0, "insert", 1, 3, "altered", [["ann"]], [["1"], ["ann"]]),
        ("a", 1, "insert", 1, 3, "added", [], [["-2"]]),
        ("b", 0, "delete", 2, 4, "added", [], [["", "cat"]]),
        ("b", 0, "insert", 2, 4, "altered", [["1"], ["ann"]], [["1", "ann"]]),
        ("b", 1, "insert", 2, 4, "altered", [["-2"]], [["-2", "bob"]]),
    ]
    removed = R.changed_records(images, [("c", 1, _rules(), 2, old)], ["row_idx", "op"]).where("effect = 'removed'").collect()
    assert {(r.row_idx, r.op) for r in removed} == {(1, "insert"), (0, "delete")}
    assert R.changed_records(images, [], ["op"]).count() == 0
