"""Reports read each large table once."""

import pytest

from tillsight.operators import joins
from tillsight.plans import orders

# A column that only this table has.
TRANSACTIONS, ORDERS, LINES = "seller_principal", "value_pending", "responsible_id"


def test_null_keys_are_spread_and_change_no_row(spark):
    left = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "d"), (None, "e")], "k int, v string"
    )
    right = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "k int, w string")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = joins.left_join_spreading_null_keys(left, right, ["k"])
        assert "hashpartitioning(k#" in (plan := joined._jdf.queryExecution().executedPlan().toString())
        assert "_spread#" in plan.split("hashpartitioning(k#")[1].split(")")[0]
        assert sorted(map(str, joined.collect())) == sorted(map(str, left.join(right, "k", "left").collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
