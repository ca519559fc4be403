"""Invariants that hold between reports, and the shape of every report's physical plan."""

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillsight.operators import sales as sales_ops
from tillsight.plans import customers, orders, sales, targets
from tillsight.plans.calendar import CLOSE_2024
from tillsight.sources import load_tables


def test_platform_plus_other_is_approved(spark, sf001):
    bad = sales.sales_summary_report(spark, sf001).where(
        F.col("platform_amount") + F.col("other_amount") != F.col("approved_amount")
    )
    assert bad.count() == 0


def test_daily_series_sums_to_the_period_amount(spark, sf001):
    daily = sales.daily_sales_series(spark, sf001).groupBy("merchant_id").agg(F.sum("amount").alias("d"))
    summary = sales.sales_summary_report(spark, sf001).select("merchant_id", "approved_amount")
    joined = summary.join(daily, "merchant_id", "full")
    assert joined.where(~F.col("d").eqNullSafe(F.col("approved_amount"))).count() == 0
    assert sales.daily_sales_series(spark, sf001).groupBy("merchant_id").count().where("count != 31").count() == 0


def test_year_to_date_equals_the_sum_of_its_months(spark, sf001):
    monthly = {(r.merchant_id, r.month): r for r in targets.monthly_actuals_vs_targets(spark, sf001).collect()}
    ytd = targets.monthly_ytd_actuals(spark, sf001).collect()
    for r in ytd:
        months = [m for (mid, m), _ in monthly.items() if mid == r.merchant_id and m.year == r.month.year and m <= r.month]
        assert r.gmv_ytd_orders == sum(monthly[(r.merchant_id, m)].gmv_orders for m in months)
        assert r.tpv_ytd_actual == sum((monthly[(r.merchant_id, m)].tpv_actual for m in months), Decimal(0))


def test_pages_cover_each_row_once(spark, sf001):
    rows = sales.transaction_list_all_pages(spark, sf001).collect()
    per_merchant = defaultdict(list)
    for r in rows:
        per_merchant[r.merchant_id].append(r.position)
    for positions in per_merchant.values():
        assert sorted(positions) == list(range(1, len(positions) + 1))
    scanned = sales.scan_main_seller_transactions(spark, sf001).count()
    assert len(rows) == scanned


def test_one_merchant_run_equals_the_all_merchant_run_filtered(spark, sf001):
    t = load_tables(spark, sf001)
    biggest = (
        t.transactions.where("merchant_id IS NOT NULL").groupBy("merchant_id").count().orderBy(F.desc("count")).first()[0]
    )
    one = sales_ops.sales_summary(
        t.transactions.where(F.col("merchant_id") == biggest),
        t.orders.where(F.col("merchant_id") == biggest),
        CLOSE_2024.sales_period,
    ).collect()
    everyone = sales.sales_summary_report(spark, sf001).where(F.col("merchant_id") == biggest).collect()
    assert one == everyone


def test_repartitioning_changes_nothing(spark, sf001):
    t = load_tables(spark, sf001)
    base = sales_ops.sales_mix_breakdown(t.transactions, CLOSE_2024.sales_period)
    shuffled = sales_ops.sales_mix_breakdown(
        t.transactions.repartition(7, "customer_name"), CLOSE_2024.sales_period
    )
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0


# Plans that may hold a window without a partition: it runs after a top-k limit, over at most
# that many rows.
BOUNDED_GLOBAL_WINDOWS = {"merchant_sales_leaderboard", "professional_revenue_ranking_period"}


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _unpartitioned_windows(plan: str) -> list[str]:
    """Window specs whose first element is an ordering or the frame, i.e. with no partition."""
    found = []
    for spec in plan.split("windowspecdefinition(")[1:]:
        first = spec.split(",", 1)[0]
        if first.startswith("specifiedwindowframe") or " ASC" in first or " DESC" in first:
            found.append(first)
    return found


def test_scans_read_only_the_columns_they_need(spark, tiny):
    plan = _plan_text(sales.sales_summary_report(spark, tiny))
    assert "product_name" not in plan and "customer_document" not in plan
    assert "PushedFilters: [IsNotNull(created_at_gmt_minus_3)" in plan or "GreaterThanOrEqual(created_at_gmt_minus_3" in plan
