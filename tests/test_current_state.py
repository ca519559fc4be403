"""Collapsing re-sent orders: brute force on the odd-rows snapshot, and the upsert round trip."""

from collections import defaultdict
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import duck
from tillsight.operators.orders import ORDER_STATUS_PROGRESSION, orders_current_state
from tillsight.plans import orders
from tillsight.sources import load_tables


def _rank(status):
    code = (status or "").strip().upper()
    return ORDER_STATUS_PROGRESSION.index(code) + 1 if code in ORDER_STATUS_PROGRESSION else 0


def test_current_state_matches_brute_force(spark, odd):
    rows = duck(odd).sql(
        """SELECT people_id_conciliation, document_id, created_at_gmt_minus_3, status, total_amount, value,
                  value_paid, value_pending, total_split FROM merchant_orders
           WHERE document_id IS NOT NULL AND people_id_conciliation IS NOT NULL"""
    ).fetchall()
    groups = defaultdict(list)
    for r in rows:
        groups[(r[0], r[1])].append(r)
    zero = Decimal("0.00")
    expected = {}
    for key, rs in groups.items():
        best = max(
            rs,
            key=lambda r: (_rank(r[3]), r[6] or zero, r[8] or zero, r[2] is not None, r[2] or 0, r[5] or zero, r[3] or ""),
        )
        expected[key] = (best[3], best[6], best[8], len(rs))
    got = {
        (r.merchant_id, r.order_id): (r.status, r.value_paid, r.total_split, r.versions)
        for r in orders.orders_current_state(spark, odd).collect()
    }
    assert got.keys() == expected.keys()
    mismatched = [k for k in expected if got[k][0] != expected[k][0] or got[k][3] != expected[k][3]]
    assert not mismatched, mismatched[:5]


def test_merging_new_rows_into_the_current_table_equals_collapsing_everything(spark, odd):
    all_orders = load_tables(spark, odd).orders
    first, later = all_orders.randomSplit([0.6, 0.4], seed=3)
    current = orders_current_state(first)
    merged = orders_current_state(current.unionByName(later.withColumn("versions", later["order_id"] * 0 + 1)))
    whole = orders_current_state(all_orders)
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0


def test_rows_that_differ_in_one_amount_alone_collapse_alike_in_any_order(spark, odd):
    # Made-up copies of one order, told apart by its gross or pending value.
    some = load_tables(spark, odd).orders.where("order_id IS NOT NULL AND merchant_id IS NOT NULL").limit(1)
    rows = [
        some.withColumn(c, F.lit(v).cast("decimal(18,2)")) for c in ("total_amount", "value_pending") for v in (None, 1, 2)
    ]
    found = {
        tuple(orders_current_state(reduce(DataFrame.unionByName, order).coalesce(1)).first())
        for order in (rows, rows[::-1], rows[3:] + rows[:3])
    }
    assert len(found) == 1
