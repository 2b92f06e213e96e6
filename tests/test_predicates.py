"""Predicate semantics of rules on ordinary tables."""

import json

import pytest

from tributary.operators import rules as R


def matches(spark, where, rows=((10, "10"),), schema="c0 int, c1 string"):
    df = spark.createDataFrame(list(rows), schema)
    doc = {"filters": [{"database": "d", "table": "t", "columns": [], "where": where}]}
    out = R.rules_on_table(df, "d", "t", R.parse_rules(json.dumps(doc)), keep=df.columns)
    return [tuple(r[: len(df.columns)]) for r in out.collect()]


def cmp(left, op, right):
    return {"left": left, "op": op, "right": right}


OPERATORS = {"=": "==", "!=": "!=", "<": "<", "<=": "<=", ">": ">", ">=": ">="}


@pytest.mark.parametrize("op", OPERATORS)
def test_integers_compare_by_value_and_text_by_bytes(spark, op):
    """Each operator agrees with Python's over values around a column's own, as numbers and as text."""
    holds = lambda a, b: eval(f"a {OPERATORS[op]} b", {"a": a, "b": b})
    row = (250, "250")
    for other in (-3, 99, 250, 1000):
        assert matches(spark, cmp("$$0", op, other), [row]) == [row] * holds(250, other)
        assert matches(spark, cmp("$$1", op, str(other)), [row]) == [row] * holds("250", str(other))


def test_and_or_nest(spark):
    rows = [(n, "x" if n % 2 else "y") for n in range(6)]
    low, high, odd = cmp("$$0", "<", 2), cmp("$$0", ">", 3), cmp("$$1", "=", "x")
    either = {"left": low, "op": "or", "right": high}
    assert matches(spark, {"left": either, "op": "and", "right": odd}, rows) == [(1, "x"), (5, "x")]


def test_text_comparison_is_bytewise(spark):
    rows = [(10, "a"), (9, "b")]
    assert matches(spark, cmp("$$0", ">", "9"), rows) == []
    assert matches(spark, cmp("$$0", ">", 9), rows) == [(10, "a")]


def test_null_is_empty_text_and_zero_against_literals(spark):
    rows = [(None, None)]
    assert matches(spark, cmp("$$1", "=", ""), rows) == [(None, None)]
    assert matches(spark, cmp("$$0", "<", 1), rows) == [(None, None)]


def test_two_valued_logic_between_columns(spark):
    rows = [(1, None, None), (2, 5, None)]
    schema = "k int, a int, b int"

    def df_rows(op):
        return sorted(r[0] for r in matches(spark, cmp("$$1", op, "$$2"), rows, schema))

    assert df_rows("=") == [1]
    assert df_rows("!=") == [2]
    assert df_rows(">") == []
    assert df_rows(">=") == []
    assert df_rows("<") == [1, 2]
    assert df_rows("<=") == [1, 2]


def test_left_column_type_decides(spark):
    rows = [(10, 10.5)]
    schema = "a int, b double"
    assert len(matches(spark, cmp("$$0", "=", "$$1"), rows, schema)) == 1
    assert len(matches(spark, cmp("$$1", "=", "$$0"), rows, schema)) == 0


def test_missing_op_matches_everything(spark):
    assert matches(spark, {"left": "$$0"}) == [(10, "10")]


def test_union_all_duplicates_across_filters(spark):
    df = spark.createDataFrame([(1, "x"), (2, "y")], "a int, b string")
    doc = {
        "filters": [
            {"database": "d", "table": "t", "columns": [1, 0, 1], "where": cmp("$$0", ">=", 1)},
            {"database": "d", "table": "t", "columns": [0], "where": cmp("$$1", "=", "x")},
            {"database": "other", "table": "t", "columns": [0]},
        ]
    }
    out = R.rules_on_table(df, "d", "t", R.parse_rules(json.dumps(doc)), keep=["a"])
    got = sorted((r["a"], r["rule_idx"], tuple(r["columns"])) for r in out.collect())
    assert got == [(1, 0, ("x", "1", "x")), (1, 1, ("1",)), (2, 0, ("y", "2", "y"))]


def test_empty_filter_list_passes_every_row(spark):
    df = spark.createDataFrame([(1, "x")], "a int, b string")
    out = R.rules_on_table(df, "d", "t", R.parse_rules('{"filters": []}'))
    assert [tuple(r["columns"]) for r in out.collect()] == [("1", "x")]
