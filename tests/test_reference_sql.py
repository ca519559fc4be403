"""Every report with a reference SQL statement returns exactly the rows DuckDB computes from it."""

import pytest

from tests.compare import assert_matches_sql
from tillsight.plans import customers, extracts, jobs, orders, sales, targets

CASES = {
    "sales_summary_report": (sales.sales_summary_report, sales.SALES_SUMMARY_REPORT_SQL),
    "sales_summary_text": (sales.sales_summary_text, sales.SALES_SUMMARY_TEXT_SQL),
    "sales_mix_breakdown": (sales.sales_mix_breakdown, sales.SALES_MIX_BREAKDOWN_SQL),
    "daily_sales_series": (sales.daily_sales_series, sales.DAILY_SALES_SERIES_SQL),
    "daily_approved_sales": (sales.daily_approved_sales, sales.DAILY_APPROVED_SALES_SQL),
    "monthly_sales_series_filled": (
        sales.monthly_sales_series_filled,
        sales.MONTHLY_SALES_SERIES_FILLED_SQL,
    ),
    "channel_mix_monthly": (sales.channel_mix_monthly, sales.CHANNEL_MIX_MONTHLY_SQL),
    "payment_method_share_monthly": (
        sales.payment_method_share_monthly,
        sales.PAYMENT_METHOD_SHARE_MONTHLY_SQL,
    ),
    "payment_method_classes": (sales.payment_method_classes, sales.PAYMENT_METHOD_CLASSES_SQL),
    "merchant_monthly_sales_history": (
        sales.merchant_monthly_sales_history,
        sales.MERCHANT_MONTHLY_SALES_HISTORY_SQL,
    ),
    "sales_period_comparison": (sales.sales_period_comparison, sales.SALES_PERIOD_COMPARISON_SQL),
    "sales_year_over_year": (sales.sales_year_over_year, sales.SALES_YEAR_OVER_YEAR_SQL),
    "ticket_size_histogram": (sales.ticket_size_histogram, sales.TICKET_SIZE_HISTOGRAM_SQL),
    "hourly_weekday_sales_profile": (
        sales.hourly_weekday_sales_profile,
        sales.HOURLY_WEEKDAY_SALES_PROFILE_SQL,
    ),
    "installment_mix_monthly": (sales.installment_mix_monthly, sales.INSTALLMENT_MIX_MONTHLY_SQL),
    "refund_chargeback_rates": (sales.refund_chargeback_rates, sales.REFUND_CHARGEBACK_RATES_SQL),
    "tpv_monthly": (sales.tpv_monthly, sales.TPV_MONTHLY_SQL),
    "tpv_monthly_approved": (sales.tpv_monthly_approved, sales.TPV_MONTHLY_APPROVED_SQL),
    "merchant_activity_status": (sales.merchant_activity_status, sales.MERCHANT_ACTIVITY_STATUS_SQL),
    "merchant_sales_leaderboard": (
        sales.merchant_sales_leaderboard,
        sales.MERCHANT_SALES_LEADERBOARD_SQL,
    ),
    "order_payment_reconciliation_daily": (
        sales.order_payment_reconciliation_daily,
        sales.ORDER_PAYMENT_RECONCILIATION_DAILY_SQL,
    ),
    "merchant_annual_statement": (
        sales.merchant_annual_statement,
        sales.MERCHANT_ANNUAL_STATEMENT_SQL,
    ),
    "scan_main_seller_transactions": (
        sales.scan_main_seller_transactions,
        sales.SCAN_MAIN_SELLER_TRANSACTIONS_SQL,
    ),
    "approved_transactions": (sales.approved_transactions, sales.APPROVED_TRANSACTIONS_SQL),
    "customer_search": (sales.customer_search, sales.CUSTOMER_SEARCH_SQL),
    "transactions_cleaned": (sales.transactions_cleaned, sales.TRANSACTIONS_CLEANED_SQL),
    "transaction_statement": (sales.transaction_statement, sales.TRANSACTION_STATEMENT_SQL),
    "transaction_list_all_pages": (
        sales.transaction_list_all_pages,
        sales.TRANSACTION_LIST_ALL_PAGES_SQL,
    ),
    "transaction_list_page": (sales.transaction_list_page, sales.TRANSACTION_LIST_PAGE_SQL),
    "order_management_report": (orders.order_management_report, orders.ORDER_MANAGEMENT_REPORT_SQL),
    "order_summary_monthly": (orders.order_summary_monthly, orders.ORDER_SUMMARY_MONTHLY_SQL),
    "payout_gap_monthly": (orders.payout_gap_monthly, orders.PAYOUT_GAP_MONTHLY_SQL),
    "order_status_mix_monthly": (orders.order_status_mix_monthly, orders.ORDER_STATUS_MIX_MONTHLY_SQL),
    "gmv_monthly": (orders.gmv_monthly, orders.GMV_MONTHLY_SQL),
    "gmv_monthly_completed": (orders.gmv_monthly_completed, orders.GMV_MONTHLY_COMPLETED_SQL),
    "revenue_rankings": (orders.revenue_rankings, orders.REVENUE_RANKINGS_SQL),
    "revenue_ranking_text": (orders.revenue_ranking_text, orders.REVENUE_RANKING_TEXT_SQL),
    "professional_monthly_revenue": (
        orders.professional_monthly_revenue,
        orders.PROFESSIONAL_MONTHLY_REVENUE_SQL,
    ),
    "product_monthly_revenue": (orders.product_monthly_revenue, orders.PRODUCT_MONTHLY_REVENUE_SQL),
    "professional_revenue_ranking_period": (
        orders.professional_revenue_ranking_period,
        orders.PROFESSIONAL_REVENUE_RANKING_PERIOD_SQL,
    ),
    "professional_namesakes": (orders.professional_namesakes, orders.PROFESSIONAL_NAMESAKES_SQL),
    "order_line_integrity": (orders.order_line_integrity, orders.ORDER_LINE_INTEGRITY_SQL),
    "scan_orders_period": (orders.scan_orders_period, orders.SCAN_ORDERS_PERIOD_SQL),
    "scan_completed_orders": (orders.scan_completed_orders, orders.SCAN_COMPLETED_ORDERS_SQL),
    "scan_order_lines_with_professional": (
        orders.scan_order_lines_with_professional,
        orders.SCAN_ORDER_LINES_WITH_PROFESSIONAL_SQL,
    ),
    "paid_out_orders": (orders.paid_out_orders, orders.PAID_OUT_ORDERS_SQL),
    "lines_with_order_status": (orders.lines_with_order_status, orders.LINES_WITH_ORDER_STATUS_SQL),
    "completed_order_lines": (orders.completed_order_lines, orders.COMPLETED_ORDER_LINES_SQL),
    "merchant_targets_table": (targets.merchant_targets_table, targets.MERCHANT_TARGETS_TABLE_SQL),
    "target_entry_audit": (targets.target_entry_audit, targets.TARGET_ENTRY_AUDIT_SQL),
    "cumulative_targets_yearly_reset": (
        targets.cumulative_targets_yearly_reset,
        targets.CUMULATIVE_TARGETS_YEARLY_RESET_SQL,
    ),
    "target_month_menu": (targets.target_month_menu, targets.TARGET_MONTH_MENU_SQL),
    "monthly_actuals_vs_targets": (
        targets.monthly_actuals_vs_targets,
        targets.MONTHLY_ACTUALS_VS_TARGETS_SQL,
    ),
    "monthly_ytd_actuals": (targets.monthly_ytd_actuals, targets.MONTHLY_YTD_ACTUALS_SQL),
    "kpi_scorecard_report": (targets.kpi_scorecard_report, targets.KPI_SCORECARD_REPORT_SQL),
    "kpi_scorecard_completed_basis": (
        targets.kpi_scorecard_completed_basis,
        targets.KPI_SCORECARD_COMPLETED_BASIS_SQL,
    ),
    "kpi_scorecard_yearly_targets": (
        targets.kpi_scorecard_yearly_targets,
        targets.KPI_SCORECARD_YEARLY_TARGETS_SQL,
    ),
    "kpi_attainment_alerts": (targets.kpi_attainment_alerts, targets.KPI_ATTAINMENT_ALERTS_SQL),
    "customer_retention_monthly": (
        customers.customer_retention_monthly,
        customers.CUSTOMER_RETENTION_MONTHLY_SQL,
    ),
    "top_customers_per_merchant": (
        customers.top_customers_per_merchant,
        customers.TOP_CUSTOMERS_PER_MERCHANT_SQL,
    ),
    "raw_view_validation": (customers.raw_view_validation, customers.RAW_VIEW_VALIDATION_SQL),
    "duplicate_rows_report": (customers.duplicate_rows_report, customers.DUPLICATE_ROWS_REPORT_SQL),
    "merchant_health_scorecard": (sales.merchant_health_scorecard, sales.MERCHANT_HEALTH_SCORECARD_SQL),
    "merchant_health_scorecard_targets": (
        targets.merchant_health_scorecard_targets,
        targets.MERCHANT_HEALTH_SCORECARD_TARGETS_SQL,
    ),
    "transaction_search_literal": (
        extracts.transaction_search_literal,
        extracts.TRANSACTION_SEARCH_LITERAL_SQL,
    ),
    "customer_cohorts_monthly": (customers.customer_cohorts_monthly, customers.CUSTOMER_COHORTS_MONTHLY_SQL),
    "product_name_catalogue": (orders.product_name_catalogue, orders.PRODUCT_NAME_CATALOGUE_SQL),
    "cancelled_sales_recovery": (sales.cancelled_sales_recovery, sales.CANCELLED_SALES_RECOVERY_SQL),
    "repeat_chargeback_alerts": (sales.repeat_chargeback_alerts, sales.REPEAT_CHARGEBACK_ALERTS_SQL),
    "instalment_receivables_schedule": (sales.instalment_receivables_schedule, sales.INSTALMENT_RECEIVABLES_SCHEDULE_SQL),
    "customer_rfm_scores": (customers.customer_rfm_scores, customers.CUSTOMER_RFM_SCORES_SQL),
    "daily_sales_anomalies": (sales.daily_sales_anomalies, sales.DAILY_SALES_ANOMALIES_SQL),
    "platform_growth_monthly": (sales.platform_growth_monthly, sales.PLATFORM_GROWTH_MONTHLY_SQL),
    "split_settlement_monthly": (sales.split_settlement_monthly, sales.SPLIT_SETTLEMENT_MONTHLY_SQL),
    "receivables_aging": (orders.receivables_aging, orders.RECEIVABLES_AGING_SQL),
    "products_bought_together": (orders.products_bought_together, orders.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "transaction_statement_archive": (
        jobs.publish_statement_archive,
        sales.TRANSACTION_STATEMENT_ARCHIVE_SQL,
    ),
    "published sales_summary_report": (jobs.publish_sales_summary, sales.SALES_SUMMARY_REPORT_SQL),
    "published order_management_report": (
        jobs.publish_order_management,
        orders.ORDER_MANAGEMENT_REPORT_SQL,
    ),
    "published kpi_scorecard_report": (jobs.publish_kpi_scorecard, targets.KPI_SCORECARD_REPORT_SQL),
    "published merchant_targets_table": (
        jobs.publish_merchant_targets,
        targets.MERCHANT_TARGETS_TABLE_SQL,
    ),
    "published raw_view_validation": (jobs.publish_view_validation, customers.RAW_VIEW_VALIDATION_SQL),
    "payment_method_trend_monthly": (
        sales.payment_method_trend_monthly,
        sales.PAYMENT_METHOD_TREND_MONTHLY_SQL,
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("snapshot", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, snapshot, name):
    tables_dir = request.getfixturevalue(snapshot)
    plan, sql = CASES[name]
    assert_matches_sql(plan(spark, tables_dir), tables_dir, sql, f"{name}@{snapshot}")
