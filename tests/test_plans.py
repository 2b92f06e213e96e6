"""Plan shape: rules on typed tables reach the Parquet scan and stay in the JVM."""

import json
import os

from tributary.operators import rules as R


def test_flagship_rule_is_pushed_into_the_scan(spark, data_root):
    orders = spark.read.parquet(os.path.join(data_root, "sf0.001", "orders.parquet"))
    doc = {
        "filters": [
            {
                "database": "shop",
                "table": "orders",
                "columns": [0, 3, 4],
                "where": {
                    "left": {"left": "$$2", "op": "=", "right": "F"},
                    "op": "and",
                    "right": {"left": "$$5", "op": "<=", "right": "2-HIGH"},
                },
            }
        ]
    }
    out = R.rules_on_table(orders, "shop", "orders", R.parse_rules(json.dumps(doc)))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "o_orderstatus" in plan.split("PushedFilters")[1]
    assert "Python" not in plan and "ArrowEval" not in plan
