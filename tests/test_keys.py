"""Joins on keys that are often null."""

from __future__ import annotations

from churnscope.functions.keys import exact_key, spread_key


def test_customers_are_joined_in_the_tasks(spark):
    left = spread_key(spark.createDataFrame([("a", "1"), (None, "2"), ("c", "3")], "key string, id string"), "key", "id")
    right = exact_key(spark.createDataFrame([("a", 10), (None, 20)], "key string, value int"), "key").drop("key")
    joined = left.join(right, ["_jk", "_jk_miss"], "left")
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    assert {r.id: r.value for r in joined.collect()} == {"1": 10, "2": None, "3": None}
