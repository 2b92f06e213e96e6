"""Rule jobs over ordinary tables: no log decoding, only rules on typed columns.

These are the fast path of the engine.  A table is labelled with a database
and table name, ``$$n`` is its n-th column, and the rules compile into plain
predicates that Parquet can push down.  Each job takes the folder of input
tables; the ``*_SQL`` constants state the same results in plain SQL over
tables registered under their names, for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import rules as R
from tributary.operators.payloads import batch_payloads as gather_payloads
from tributary.operators.payloads import record_json
from tributary.sources.tables import read_table

# The flagship rule: shipped orders of high priority, three columns as text.
FLAGSHIP_RULE = """{"filters": [{"database": "shop", "table": "orders", "columns": [0, 3, 4],
  "where": {"left": {"left": "$$2", "op": "=", "right": "F"}, "op": "and",
            "right": {"left": "$$5", "op": "<=", "right": "2-HIGH"}}}]}"""

FLAGSHIP_RECORDS_SQL = """
SELECT 'shop' AS database, 'orders' AS "table",
       [CAST(o_orderkey AS VARCHAR), coalesce(printf('%f', o_totalprice), ''),
        coalesce(strftime(o_orderdate, '%Y-%m-%d %H:%M:%S'), '')] AS columns
FROM orders
WHERE coalesce(o_orderstatus, '') = 'F' AND coalesce(o_orderpriority, '') <= '2-HIGH'
"""


def rules_on_table(spark: SparkSession, tables_dir: str, rule: str = FLAGSHIP_RULE) -> DataFrame:
    """Apply one rule to ``orders`` labelled shop.orders; text records out."""
    orders = read_table(spark, tables_dir, "orders")
    return R.rules_on_table(orders, "shop", "orders", R.parse_rules(rule)).drop("rule_idx")


def _where(spark: SparkSession, tables_dir: str, where: dict, keep: list[str]) -> DataFrame:
    orders = read_table(spark, tables_dir, "orders")
    rules = R.parse_rules({"filters": [{"database": "shop", "table": "orders", "where": where}]})
    pred = R.compile_where(rules.filters[0].where, R.TableRow(orders))
    return orders.where(pred).select(*keep)


CUSTKEY_TEXT_ABOVE_9_SQL = """
SELECT o_orderkey, o_custkey FROM orders WHERE coalesce(CAST(o_custkey AS VARCHAR), '') > '9'
"""


def where_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose customer key, as text, sorts after ``"9"`` byte by byte."""
    return _where(spark, tables_dir, {"left": "$$1", "op": ">", "right": "9"}, ["o_orderkey", "o_custkey"])


CUSTKEY_ABOVE_9_SQL = """
SELECT o_orderkey, o_custkey FROM orders WHERE coalesce(o_custkey, 0) > 9
"""


def where_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose customer key, as an integer, is above 9."""
    return _where(spark, tables_dir, {"left": "$$1", "op": ">", "right": 9}, ["o_orderkey", "o_custkey"])


NESTED_LOGIC_SQL = """
SELECT o_orderkey FROM orders
WHERE (coalesce(o_orderstatus, '') = 'F' AND coalesce(o_orderpriority, '') <= '2-HIGH')
   OR (coalesce(trunc(o_totalprice), 0) > 400000)
"""


def where_logic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A nested and/or tree with a literal-only leaf (``10 >= "9"`` is true)."""
    where = {
        "left": {
            "left": {"left": "$$2", "op": "=", "right": "F"},
            "op": "and",
            "right": {"left": "$$5", "op": "<=", "right": "2-HIGH"},
        },
        "op": "or",
        "right": {
            "left": {"left": "$$3", "op": ">", "right": 400000},
            "op": "and",
            "right": {"left": 10, "op": ">=", "right": "9"},
        },
    }
    return _where(spark, tables_dir, where, ["o_orderkey"])


COLUMN_COMPARISONS_SQL = """
SELECT c_custkey,
       CASE WHEN c_acctbal IS NULL OR c_custkey IS NULL THEN false
            ELSE c_acctbal >= CAST(c_custkey AS DOUBLE) END AS acct_ge_key,
       NOT (CASE WHEN c_custkey IS NULL OR c_acctbal IS NULL THEN false
                 ELSE c_custkey > CAST(trunc(c_acctbal) AS BIGINT) END) AS key_le_acct,
       NOT (CASE WHEN c_name IS NULL OR c_mktsegment IS NULL THEN false
                 ELSE c_name >= c_mktsegment END) AS name_lt_segment
FROM customer
"""


def where_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three column-against-column comparisons per customer, two-valued."""
    customer = read_table(spark, tables_dir, "customer")
    row = R.TableRow(customer)

    def leaf(a, op, b):
        return R.predicate_value(R.Compare(R.Ref(a), op, R.Ref(b)), row)

    return customer.select(
        "c_custkey",
        leaf(3, ">=", 0).alias("acct_ge_key"),
        leaf(0, "<=", 3).alias("key_le_acct"),
        leaf(1, "<", 4).alias("name_lt_segment"),
    )


REORDERED_POSITIONS_SQL = """
SELECT o_custkey AS p0, o_orderkey AS p1, o_custkey AS p2 FROM orders
"""


def project_positions(spark: SparkSession, tables_dir: str, positions: tuple[int, ...] = (1, 0, 1)) -> DataFrame:
    """Columns of ``orders`` picked by position, reordered with a repeat."""
    return R.project_positions(read_table(spark, tables_dir, "orders"), list(positions))


# Three filters over two labelled tables; filter 1 applies to every shop table.
UNION_RULES = {
    "filters": [
        {"database": "shop", "table": "orders", "columns": [0, 2], "where": {"left": "$$2", "op": "=", "right": "F"}},
        {"database": "shop", "table": "", "columns": [0], "where": {"left": "$$0", "op": "<", "right": 100}},
        {"database": "shop", "table": "customer", "columns": []},
    ]
}

UNION_RECORDS_SQL = """
SELECT 0 AS rule_idx, 'shop' AS database, 'orders' AS "table",
       [CAST(o_orderkey AS VARCHAR), coalesce(o_orderstatus, '')] AS columns
FROM orders WHERE coalesce(o_orderstatus, '') = 'F'
UNION ALL
SELECT 1, 'shop', 'orders', [CAST(o_orderkey AS VARCHAR)] FROM orders WHERE coalesce(o_orderkey, 0) < 100
UNION ALL
SELECT 1, 'shop', 'customer', [CAST(c_custkey AS VARCHAR)] FROM customer WHERE coalesce(c_custkey, 0) < 100
UNION ALL
SELECT 2, 'shop', 'customer',
       [CAST(c_custkey AS VARCHAR), coalesce(c_name, ''), coalesce(CAST(c_nationkey AS VARCHAR), ''),
        coalesce(printf('%f', c_acctbal), ''), coalesce(c_mktsegment, '')]
FROM customer
"""


def apply_rules(spark: SparkSession, tables_dir: str, rules: dict = UNION_RULES) -> DataFrame:
    """A rule list over shop.orders and shop.customer as UNION ALL.

    Each input table is scanned once for all filters that apply to it.
    """
    parsed = R.parse_rules(rules)
    orders = read_table(spark, tables_dir, "orders")
    customer = read_table(spark, tables_dir, "customer")
    return R.rules_on_table(orders, "shop", "orders", parsed).unionByName(
        R.rules_on_table(customer, "shop", "customer", parsed)
    )


PAYLOAD_RULES = {
    "filters": [
        {"database": "shop", "table": "orders", "columns": [0, 3], "where": {"left": "$$2", "op": "=", "right": "F"}},
        {"database": "shop", "table": "orders", "columns": [0], "where": {"left": "$$0", "op": "<", "right": 1000}},
    ]
}

EVENT_PAYLOADS_SQL = """
WITH recs AS (
  SELECT o_orderkey // 50 AS event_no, 0 AS rule_idx, o_orderkey AS k,
         json_object('database', 'shop', 'table', 'orders',
                     'columns', [CAST(o_orderkey AS VARCHAR), coalesce(printf('%f', o_totalprice), '')]) AS rec
  FROM orders WHERE coalesce(o_orderstatus, '') = 'F'
  UNION ALL
  SELECT o_orderkey // 50, 1, o_orderkey,
         json_object('database', 'shop', 'table', 'orders', 'columns', [CAST(o_orderkey AS VARCHAR)])
  FROM orders WHERE o_orderkey < 1000
)
SELECT event_no, '[' || string_agg(CAST(rec AS VARCHAR), ',' ORDER BY rule_idx, k) || ']' AS payload
FROM recs GROUP BY event_no
"""


def batch_payloads(spark: SparkSession, tables_dir: str, rules: dict = PAYLOAD_RULES, keys_per_event: int = 50) -> DataFrame:
    """Orders grouped into events of ``keys_per_event`` keys; one JSON array per event."""
    orders = read_table(spark, tables_dir, "orders")
    event_no = F.call_function("div", F.col("o_orderkey"), F.lit(keys_per_event)).cast("bigint").alias("event_no")
    records = R.rules_on_table(orders, "shop", "orders", R.parse_rules(rules), keep=[event_no, F.col("o_orderkey")])
    return gather_payloads(records, ["event_no"], ["o_orderkey"])


ORDER_ENVELOPES_SQL = """
SELECT o_orderkey,
       CAST(json_object('database', 'shop', 'table', 'orders', 'columns',
            [CAST(o_orderkey AS VARCHAR), coalesce(CAST(o_custkey AS VARCHAR), ''), coalesce(o_orderstatus, ''),
             coalesce(printf('%f', o_totalprice), ''), coalesce(strftime(o_orderdate, '%Y-%m-%d %H:%M:%S'), ''),
             coalesce(o_orderpriority, '')]) AS VARCHAR) AS envelope
FROM orders
"""


def to_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON record of every order: database, table and all values as text."""
    orders = read_table(spark, tables_dir, "orders")
    row = R.TableRow(orders)
    return orders.select(
        "o_orderkey", record_json(F.lit("shop"), F.lit("orders"), row.texts(())).alias("envelope")
    )


__all__ = [
    "rules_on_table",
    "where_text",
    "where_int",
    "where_logic",
    "where_columns",
    "project_positions",
    "apply_rules",
    "batch_payloads",
    "to_envelope",
]
