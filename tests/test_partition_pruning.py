"""Views stored partitioned by day give the same reports, and period scans prune partitions."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tillsight.plans import orders, sales

DAY_PARTITIONED = ["transaction_splits", "merchant_orders", "order_lines"]


@pytest.fixture(scope="module")
def partitioned(spark, odd):
    target = tempfile.mkdtemp(prefix="by-day-")
    for view in ["transaction_splits", "merchant_orders", "order_lines", "professionals", "merchant_profiles"]:
        df = spark.read.parquet(os.path.join(odd, f"{view}.parquet"))
        out = os.path.join(target, f"{view}.parquet")
        if view in DAY_PARTITIONED:
            df.withColumn("business_date", F.to_date("created_at_gmt_minus_3")).write.partitionBy(
                "business_date"
            ).parquet(out)
        else:
            df.write.parquet(out)
    return target


REPORTS = {
    "sales_summary_report": sales.sales_summary_report,
    "sales_mix_breakdown": sales.sales_mix_breakdown,
    "transaction_statement": sales.transaction_statement,
    "scan_main_seller_transactions": sales.scan_main_seller_transactions,
    "sales_period_comparison": sales.sales_period_comparison,
    "sales_year_over_year": sales.sales_year_over_year,
    "merchant_annual_statement": sales.merchant_annual_statement,
    "merchant_health_scorecard": sales.merchant_health_scorecard,
    "merchant_sales_leaderboard": sales.merchant_sales_leaderboard,
    "transactions_cleaned": sales.transactions_cleaned,
    "tpv_monthly": sales.tpv_monthly,
    "order_management_report": orders.order_management_report,
    "revenue_rankings": orders.revenue_rankings,
    "scan_order_lines_with_professional": orders.scan_order_lines_with_professional,
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_day_partitions_change_no_result(spark, odd, partitioned, name):
    flat = REPORTS[name](spark, odd)
    by_day = REPORTS[name](spark, partitioned)
    assert by_day.columns == flat.columns
    assert flat.exceptAll(by_day).count() == 0 and by_day.exceptAll(flat).count() == 0


def test_period_scans_filter_partitions(spark, partitioned):
    plan = sales.sales_summary_report(spark, partitioned)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(business_date" in plan
    assert "business_date#" in plan and "2024-03-01" in plan
