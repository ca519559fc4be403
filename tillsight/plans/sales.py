"""Sales reports over a warehouse snapshot: each function reads the views it needs and returns a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.formatting import brl_currency, count_text
from tillsight.operators import reconciliation as recon
from tillsight.operators import sales as ops
from tillsight.operators import recovery, scans, settlement, trends
from tillsight.operators.statements import (
    transaction_list_all_pages as list_all_pages,
    transaction_list_page as list_page,
    transaction_statement as statement,
)
from tillsight.plans.calendar import CLOSE_2024, ReportCalendar
from tillsight.sources import load_tables, to_view_columns


def sales_summary_report(
    spark: SparkSession, tables_dir: str, calendar: ReportCalendar = CLOSE_2024
) -> DataFrame:
    """Headline sales figures per merchant for the sales period."""
    t = load_tables(spark, tables_dir)
    return ops.sales_summary(t.transactions, t.orders, calendar.checked_sales_period())


def sales_summary_text(
    spark: SparkSession, tables_dir: str, calendar: ReportCalendar = CLOSE_2024
) -> DataFrame:
    """The sales summary as display text: counts with thousands points, amounts in reais."""
    s = sales_summary_report(spark, tables_dir, calendar)
    # The ticket is formatted from the exact decimal quotient, so a tie at the third decimal
    # rounds half to even instead of following the binary double.
    exact_ticket = F.coalesce(
        F.try_divide(F.col("approved_amount"), F.col("transaction_count").cast("decimal(20,0)")),
        F.lit(0).cast("decimal(28,2)"),
    )
    return s.select(
        "merchant_id",
        count_text("order_count").alias("order_count_text"),
        count_text("transaction_count").alias("transaction_count_text"),
        brl_currency("approved_amount").alias("approved_text"),
        brl_currency("platform_amount").alias("platform_text"),
        brl_currency("other_amount").alias("other_text"),
        brl_currency(exact_ticket).alias("average_ticket_text"),
    )


def sales_mix_breakdown(spark, tables_dir, calendar: ReportCalendar = CLOSE_2024) -> DataFrame:
    """Approved amount by payment method and main-seller amount by status, with shares."""
    t = load_tables(spark, tables_dir)
    return ops.sales_mix_breakdown(t.transactions, calendar.checked_sales_period())


def daily_sales_series(spark, tables_dir, calendar: ReportCalendar = CLOSE_2024) -> DataFrame:
    """Approved sales for every day of the sales period, zero-filled."""
    t = load_tables(spark, tables_dir)
    return ops.daily_sales_series(t.transactions, calendar.checked_sales_period())


def daily_approved_sales(spark, tables_dir) -> DataFrame:
    """Approved sales per merchant and day over the whole history."""
    return ops.daily_approved_sales(load_tables(spark, tables_dir).transactions)


def monthly_sales_series_filled(spark, tables_dir) -> DataFrame:
    """Approved sales per merchant for every month between its first and last sale."""
    return ops.monthly_sales_series_filled(load_tables(spark, tables_dir).transactions)


def channel_mix_monthly(spark, tables_dir) -> DataFrame:
    """On-platform against outside approved value per merchant and month."""
    return ops.channel_mix_monthly(load_tables(spark, tables_dir).transactions)


def payment_method_share_monthly(spark, tables_dir) -> DataFrame:
    """Approved value per simplified payment method and month, with its share."""
    return ops.payment_method_share_monthly(load_tables(spark, tables_dir).transactions)


def payment_method_classes(spark, tables_dir) -> DataFrame:
    """Every payment method value seen with its simplified class."""
    return ops.payment_method_classes(load_tables(spark, tables_dir).transactions)


def merchant_monthly_sales_history(spark, tables_dir) -> DataFrame:
    """Headline sales figures of every merchant for every month of its history."""
    t = load_tables(spark, tables_dir)
    return ops.merchant_monthly_sales_history(t.transactions, t.orders)


def sales_period_comparison(spark, tables_dir, calendar: ReportCalendar = CLOSE_2024) -> DataFrame:
    """Approved sales of the sales period against the period before."""
    t = load_tables(spark, tables_dir)
    return ops.sales_period_comparison(
        t.transactions, calendar.sales_period, calendar.previous_sales_period
    )


def daily_sales_anomalies(spark, tables_dir, calendar: ReportCalendar = CLOSE_2024) -> DataFrame:
    """Days on which a merchant's approved sales were far from those of the four weeks before."""
    return trends.daily_sales_anomalies(load_tables(spark, tables_dir).transactions, calendar.closing_day)


def platform_growth_monthly(spark, tables_dir) -> DataFrame:
    """New, returning, growing, shrinking and lost merchants of each month, with their amounts."""
    return trends.platform_growth_monthly(load_tables(spark, tables_dir).transactions)


def split_settlement_monthly(spark, tables_dir) -> DataFrame:
    """Approved payments of each merchant and month, divided between main seller and partners."""
    return settlement.split_settlement_monthly(load_tables(spark, tables_dir).transactions)


def cancelled_sales_recovery(spark, tables_dir) -> DataFrame:
    """Cancelled payments of each merchant and month that the customer made good, and those lost."""
    return recovery.cancelled_sales_recovery(load_tables(spark, tables_dir).transactions)


def repeat_chargeback_alerts(spark, tables_dir) -> DataFrame:
    """Approved payments by customers with a recent charged-back payment at another merchant."""
    return recovery.repeat_chargeback_alerts(load_tables(spark, tables_dir).transactions)


def instalment_receivables_schedule(spark, tables_dir) -> DataFrame:
    """Credit sold, instalments due and still to come, per merchant and month."""
    return recovery.instalment_receivables_schedule(load_tables(spark, tables_dir).transactions)


def sales_year_over_year(spark, tables_dir, calendar: ReportCalendar = CLOSE_2024) -> DataFrame:
    """Approved sales per month of the statement year beside the year before."""
    t = load_tables(spark, tables_dir)
    return ops.sales_year_over_year(t.transactions, calendar.statement_year)


def ticket_size_histogram(spark, tables_dir) -> DataFrame:
    """Approved payments per merchant and amount band."""
    return ops.ticket_size_histogram(load_tables(spark, tables_dir).transactions)


def hourly_weekday_sales_profile(spark, tables_dir) -> DataFrame:
    """Approved sales per merchant, weekday and hour."""
    return ops.hourly_weekday_sales_profile(load_tables(spark, tables_dir).transactions)


def installment_mix_monthly(spark, tables_dir) -> DataFrame:
    """Approved credit sales per merchant, month and number of instalments."""
    return ops.installment_mix_monthly(load_tables(spark, tables_dir).transactions)


def refund_chargeback_rates(spark, tables_dir) -> DataFrame:
    """Refunded and charged-back value and rates per merchant and month."""
    return ops.refund_chargeback_rates(load_tables(spark, tables_dir).transactions)


def tpv_monthly(spark, tables_dir) -> DataFrame:
    """Main-seller payment count and value per merchant and month, all statuses."""
    return ops.tpv_monthly(load_tables(spark, tables_dir).transactions)


def tpv_monthly_approved(spark, tables_dir) -> DataFrame:
    """Approved main-seller payment count and value per merchant and month."""
    return ops.tpv_monthly(load_tables(spark, tables_dir).transactions, approved_only=True)


def merchant_activity_status(spark, tables_dir, calendar: ReportCalendar = CLOSE_2024) -> DataFrame:
    """First and last approved sale per merchant and whether it is still selling."""
    t = load_tables(spark, tables_dir)
    return ops.merchant_activity_status(t.transactions, t.profiles, calendar.active_since)


def merchant_sales_leaderboard(spark, tables_dir, calendar: ReportCalendar = CLOSE_2024) -> DataFrame:
    """The merchants with the most approved sales in the sales period."""
    t = load_tables(spark, tables_dir)
    return ops.merchant_sales_leaderboard(
        t.transactions, calendar.sales_period, calendar.leaderboard_size
    )


def order_payment_reconciliation_daily(spark, tables_dir) -> DataFrame:
    """Order value beside approved payment value per merchant and day, with the gap."""
    t = load_tables(spark, tables_dir)
    return recon.order_payment_reconciliation_daily(t.orders, t.transactions)


def merchant_annual_statement(spark, tables_dir, calendar: ReportCalendar = CLOSE_2024) -> DataFrame:
    """One year-end line per merchant with sales, refund, order and payout totals."""
    t = load_tables(spark, tables_dir)
    return recon.merchant_annual_statement(t.transactions, t.orders, calendar.statement_year)


def merchant_health_scorecard(spark, tables_dir, calendar: ReportCalendar = CLOSE_2024) -> DataFrame:
    """Each merchant's sales, losses and order completion over the days before today."""
    t = load_tables(spark, tables_dir)
    return recon.merchant_health_scorecard(t.transactions, t.orders, calendar.health_window())


def payment_method_trend_monthly(spark, tables_dir) -> DataFrame:
    """Approved value per simplified payment method and month beside the month before."""
    return ops.payment_method_trend_monthly(load_tables(spark, tables_dir).transactions)


# Row-level extracts, in the warehouse's own column names.


def scan_main_seller_transactions(spark, tables_dir, calendar: ReportCalendar = CLOSE_2024) -> DataFrame:
    """Main-seller transaction rows of every merchant in the sales period."""
    t = load_tables(spark, tables_dir)
    return to_view_columns(scans.scan_main_seller(t.transactions, calendar.sales_period), "transaction_splits")


def approved_transactions(spark, tables_dir) -> DataFrame:
    """All approved main-seller rows over the whole table."""
    t = load_tables(spark, tables_dir)
    return to_view_columns(scans.approved_transactions(t.transactions), "transaction_splits")


def customer_search(spark, tables_dir, calendar: ReportCalendar = CLOSE_2024) -> DataFrame:
    """Main-seller rows whose customer name matches the search pattern, any merchant or time."""
    t = load_tables(spark, tables_dir)
    return to_view_columns(
        scans.search_customers(t.transactions, calendar.search_pattern, calendar.search_literal),
        "transaction_splits",
    )


def transactions_cleaned(spark, tables_dir) -> DataFrame:
    """Every transaction row under standard names, null amounts as 0.00."""
    return scans.clean_transactions(load_tables(spark, tables_dir).transactions)


def transaction_statement(spark, tables_dir, calendar: ReportCalendar = CLOSE_2024) -> DataFrame:
    """Export-ready statement lines for the sales period."""
    t = load_tables(spark, tables_dir)
    return statement(t.transactions, calendar.sales_period)


def transaction_list_all_pages(spark, tables_dir, calendar: ReportCalendar = CLOSE_2024) -> DataFrame:
    """Every main-seller row of the sales period numbered in list order and paged."""
    t = load_tables(spark, tables_dir)
    return list_all_pages(t.transactions, calendar.sales_period, calendar.page_size)


def transaction_list_page(spark, tables_dir, calendar: ReportCalendar = CLOSE_2024) -> DataFrame:
    """One page of each merchant's searched transaction list."""
    t = load_tables(spark, tables_dir)
    return list_page(
        t.transactions,
        calendar.sales_period,
        calendar.search_pattern,
        calendar.page,
        calendar.page_size,
        calendar.search_literal,
    )


# Reference SQL (DuckDB dialect, over the raw views under their warehouse names) stating
# what each report returns for the 2024 close calendar; the tests compare the plans with it.

_P = (
    "created_at_gmt_minus_3 >= TIMESTAMP '2024-03-01 00:00:00' "
    "AND created_at_gmt_minus_3 < TIMESTAMP '2024-04-01 00:00:00'"
)
_APPROVED = (
    "seller_principal = 'S' AND status = 'Aprovada' "
    "AND people_id_conciliation IS NOT NULL AND created_at_gmt_minus_3 IS NOT NULL"
)
_MAIN = (
    "seller_principal = 'S' AND people_id_conciliation IS NOT NULL "
    "AND created_at_gmt_minus_3 IS NOT NULL"
)
_MONTH = "CAST(date_trunc('month', created_at_gmt_minus_3) AS DATE)"
_METHOD = (
    "CASE WHEN product_capture = 'Crédito 1x' THEN 'Crédito à Vista' "
    "WHEN starts_with(product_capture, 'Crédito') THEN 'Crédito Parcelado' "
    "ELSE product_capture END"
)

SALES_SUMMARY_REPORT_SQL = f"""
WITH tx AS (
  SELECT people_id_conciliation AS merchant_id, coalesce(amount, 0) AS amount,
         coalesce(status = 'Aprovada', false) AS approved, entry_mode
  FROM transaction_splits
  WHERE people_id_conciliation IS NOT NULL AND seller_principal = 'S' AND {_P}
), s AS (
  SELECT merchant_id,
         count(*) FILTER (WHERE approved) AS transaction_count,
         coalesce(sum(amount) FILTER (WHERE approved), 0) AS approved_amount,
         coalesce(sum(amount) FILTER (WHERE approved AND entry_mode IS DISTINCT FROM 'outros'), 0)
           AS platform_amount
  FROM tx GROUP BY merchant_id
), o AS (
  SELECT people_id_conciliation AS merchant_id, count(*) AS order_count
  FROM merchant_orders WHERE people_id_conciliation IS NOT NULL AND {_P} GROUP BY 1
)
SELECT s.merchant_id, coalesce(o.order_count, 0) AS order_count, transaction_count,
       approved_amount, platform_amount, approved_amount - platform_amount AS other_amount,
       CASE WHEN transaction_count = 0 THEN 0.0
            ELSE CAST(approved_amount AS DOUBLE) / transaction_count END AS average_ticket
FROM s LEFT JOIN o USING (merchant_id)
"""

SALES_MIX_BREAKDOWN_SQL = f"""
WITH tx AS (
  SELECT people_id_conciliation AS merchant_id, coalesce(amount, 0) AS amount, status,
         CASE WHEN status = 'Aprovada' THEN {_METHOD} END AS method
  FROM transaction_splits
  WHERE people_id_conciliation IS NOT NULL AND seller_principal = 'S' AND {_P}
), parts AS (
  SELECT merchant_id, 'method' AS breakdown, method AS label, sum(amount) AS amount
  FROM tx WHERE method IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT merchant_id, 'status', status, sum(amount) FROM tx WHERE status IS NOT NULL GROUP BY ALL
)
SELECT merchant_id, breakdown, label, amount,
       CASE WHEN sum(amount) OVER w = 0 THEN NULL
            ELSE 100.0 * CAST(amount AS DOUBLE) / CAST(sum(amount) OVER w AS DOUBLE) END AS share_pct
FROM parts WINDOW w AS (PARTITION BY merchant_id, breakdown)
"""

DAILY_SALES_SERIES_SQL = f"""
WITH m AS (
  SELECT DISTINCT people_id_conciliation AS merchant_id FROM transaction_splits
  WHERE people_id_conciliation IS NOT NULL AND seller_principal = 'S' AND {_P}
), d AS (
  SELECT people_id_conciliation AS merchant_id, CAST(created_at_gmt_minus_3 AS DATE) AS day,
         sum(coalesce(amount, 0)) AS amount
  FROM transaction_splits WHERE {_APPROVED} AND {_P} GROUP BY ALL
), cal AS (
  SELECT CAST(g AS DATE) AS day
  FROM generate_series(TIMESTAMP '2024-03-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY) t(g)
)
SELECT m.merchant_id, cal.day, coalesce(d.amount, 0) AS amount
FROM m CROSS JOIN cal LEFT JOIN d ON d.merchant_id = m.merchant_id AND d.day = cal.day
"""

DAILY_APPROVED_SALES_SQL = f"""
SELECT people_id_conciliation AS merchant_id, CAST(created_at_gmt_minus_3 AS DATE) AS day,
       count(*) AS transactions, sum(coalesce(amount, 0)) AS amount
FROM transaction_splits WHERE {_APPROVED} GROUP BY ALL
"""

MONTHLY_SALES_SERIES_FILLED_SQL = f"""
WITH mo AS (
  SELECT people_id_conciliation AS merchant_id, {_MONTH} AS month,
         count(*) AS transactions, sum(coalesce(amount, 0)) AS amount
  FROM transaction_splits WHERE {_APPROVED} GROUP BY ALL
), span AS (SELECT merchant_id, min(month) AS lo, max(month) AS hi FROM mo GROUP BY 1),
cal AS (
  SELECT merchant_id, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP),
         INTERVAL 1 MONTH)) AS DATE) AS month FROM span
)
SELECT cal.merchant_id, cal.month, coalesce(mo.transactions, 0) AS transactions,
       coalesce(mo.amount, 0) AS amount
FROM cal LEFT JOIN mo USING (merchant_id, month)
"""

CHANNEL_MIX_MONTHLY_SQL = f"""
WITH a AS (
  SELECT people_id_conciliation AS merchant_id, {_MONTH} AS month,
         sum(coalesce(amount, 0)) AS approved_amount,
         coalesce(sum(coalesce(amount, 0)) FILTER (WHERE entry_mode IS DISTINCT FROM 'outros'), 0)
           AS platform_amount
  FROM transaction_splits WHERE {_APPROVED} GROUP BY ALL
)
SELECT merchant_id, month, approved_amount, platform_amount,
       approved_amount - platform_amount AS other_amount,
       CASE WHEN approved_amount = 0 THEN NULL
            ELSE 100.0 * CAST(platform_amount AS DOUBLE) / CAST(approved_amount AS DOUBLE) END
         AS platform_pct
FROM a
"""

PAYMENT_METHOD_SHARE_MONTHLY_SQL = f"""
WITH a AS (
  SELECT people_id_conciliation AS merchant_id, {_MONTH} AS month, {_METHOD} AS method,
         sum(coalesce(amount, 0)) AS amount
  FROM transaction_splits WHERE {_APPROVED} AND product_capture IS NOT NULL GROUP BY ALL
)
SELECT merchant_id, month, method, amount,
       CASE WHEN sum(amount) OVER w = 0 THEN NULL
            ELSE 100.0 * CAST(amount AS DOUBLE) / CAST(sum(amount) OVER w AS DOUBLE) END AS share_pct
FROM a WINDOW w AS (PARTITION BY merchant_id, month)
"""

PAYMENT_METHOD_CLASSES_SQL = f"""
SELECT product_capture, {_METHOD} AS method_class, count(*) AS rows
FROM transaction_splits GROUP BY ALL
"""

MERCHANT_MONTHLY_SALES_HISTORY_SQL = f"""
WITH s AS (
  SELECT people_id_conciliation AS merchant_id, {_MONTH} AS month,
         count(*) FILTER (WHERE status = 'Aprovada') AS transaction_count,
         coalesce(sum(coalesce(amount, 0)) FILTER (WHERE status = 'Aprovada'), 0) AS approved_amount,
         coalesce(sum(coalesce(amount, 0)) FILTER (
           WHERE status = 'Aprovada' AND entry_mode IS DISTINCT FROM 'outros'), 0) AS platform_amount
  FROM transaction_splits WHERE {_MAIN} GROUP BY ALL
), o AS (
  SELECT people_id_conciliation AS merchant_id, {_MONTH} AS month, count(*) AS order_count
  FROM merchant_orders
  WHERE people_id_conciliation IS NOT NULL AND created_at_gmt_minus_3 IS NOT NULL GROUP BY ALL
)
SELECT s.merchant_id, s.month, coalesce(o.order_count, 0) AS order_count, transaction_count,
       approved_amount, platform_amount, approved_amount - platform_amount AS other_amount,
       CASE WHEN transaction_count = 0 THEN 0.0
            ELSE CAST(approved_amount AS DOUBLE) / transaction_count END AS average_ticket
FROM s LEFT JOIN o USING (merchant_id, month)
"""

SALES_PERIOD_COMPARISON_SQL = f"""
WITH a AS (
  SELECT people_id_conciliation AS merchant_id, coalesce(amount, 0) AS amount,
         {_P} AS cur,
         created_at_gmt_minus_3 >= TIMESTAMP '2024-02-01' AND created_at_gmt_minus_3 < TIMESTAMP '2024-03-01' AS prev
  FROM transaction_splits WHERE {_APPROVED}
), g AS (
  SELECT merchant_id,
         count(*) FILTER (WHERE cur) AS transactions,
         coalesce(sum(amount) FILTER (WHERE cur), 0) AS amount,
         count(*) FILTER (WHERE prev) AS prior_transactions,
         coalesce(sum(amount) FILTER (WHERE prev), 0) AS prior_amount
  FROM a WHERE cur OR prev GROUP BY 1
)
SELECT *, CASE WHEN prior_amount = 0 THEN NULL
               ELSE 100.0 * CAST(amount - prior_amount AS DOUBLE) / CAST(prior_amount AS DOUBLE) END
          AS change_pct
FROM g
"""

SALES_YEAR_OVER_YEAR_SQL = f"""
WITH a AS (
  SELECT people_id_conciliation AS merchant_id, month(created_at_gmt_minus_3) AS moy,
         year(created_at_gmt_minus_3) AS y, coalesce(amount, 0) AS amount
  FROM transaction_splits WHERE {_APPROVED} AND year(created_at_gmt_minus_3) IN (2023, 2024)
), g AS (
  SELECT merchant_id, make_date(2024, moy, 1) AS month,
         coalesce(sum(amount) FILTER (WHERE y = 2024), 0) AS amount,
         coalesce(sum(amount) FILTER (WHERE y = 2023), 0) AS prior_amount
  FROM a GROUP BY ALL
)
SELECT *, CASE WHEN prior_amount = 0 THEN NULL
               ELSE 100.0 * CAST(amount - prior_amount AS DOUBLE) / CAST(prior_amount AS DOUBLE) END
          AS growth_pct
FROM g
"""

TICKET_SIZE_HISTOGRAM_SQL = f"""
WITH a AS (
  SELECT people_id_conciliation AS merchant_id, coalesce(amount, 0) AS amount
  FROM transaction_splits WHERE {_APPROVED}
)
SELECT merchant_id,
       CASE WHEN amount < 0 THEN 'lt_0' WHEN amount < 50 THEN '0_50' WHEN amount < 100 THEN '50_100'
            WHEN amount < 250 THEN '100_250' WHEN amount < 500 THEN '250_500'
            WHEN amount < 1000 THEN '500_1000' ELSE 'ge_1000' END AS band,
       count(*) AS transactions, sum(amount) AS amount
FROM a GROUP BY ALL
"""

HOURLY_WEEKDAY_SALES_PROFILE_SQL = f"""
SELECT people_id_conciliation AS merchant_id, CAST(isodow(created_at_gmt_minus_3) AS INTEGER) AS weekday,
       CAST(hour(created_at_gmt_minus_3) AS INTEGER) AS hour,
       count(*) AS transactions, sum(coalesce(amount, 0)) AS amount
FROM transaction_splits WHERE {_APPROVED} GROUP BY ALL
"""

INSTALLMENT_MIX_MONTHLY_SQL = f"""
SELECT people_id_conciliation AS merchant_id, {_MONTH} AS month,
       CAST(regexp_extract(product_capture, '^Crédito ([0-9]+)x$', 1) AS INTEGER) AS instalments,
       count(*) AS transactions, sum(coalesce(amount, 0)) AS amount
FROM transaction_splits
WHERE {_APPROVED} AND regexp_full_match(product_capture, 'Crédito [0-9]+x')
GROUP BY ALL
"""

REFUND_CHARGEBACK_RATES_SQL = f"""
WITH g AS (
  SELECT people_id_conciliation AS merchant_id, {_MONTH} AS month,
         coalesce(sum(coalesce(amount, 0)) FILTER (WHERE status = 'Aprovada'), 0) AS approved_amount,
         coalesce(sum(coalesce(amount, 0)) FILTER (WHERE status = 'Estornada'), 0) AS refunded_amount,
         coalesce(sum(coalesce(amount, 0)) FILTER (WHERE status = 'Chargeback'), 0) AS chargeback_amount,
         count(*) FILTER (WHERE status = 'Chargeback') AS chargeback_count
  FROM transaction_splits WHERE {_MAIN} GROUP BY ALL
)
SELECT *,
  CASE WHEN approved_amount = 0 THEN NULL
       ELSE CAST(refunded_amount AS DOUBLE) / CAST(approved_amount AS DOUBLE) END AS refund_rate,
  CASE WHEN approved_amount = 0 THEN NULL
       ELSE CAST(chargeback_amount AS DOUBLE) / CAST(approved_amount AS DOUBLE) END AS chargeback_rate
FROM g
"""

TPV_MONTHLY_SQL = f"""
SELECT people_id_conciliation AS merchant_id, {_MONTH} AS month, count(*) AS payments,
       sum(coalesce(amount, 0)) AS tpv
FROM transaction_splits WHERE {_MAIN} GROUP BY ALL
"""

TPV_MONTHLY_APPROVED_SQL = f"""
SELECT people_id_conciliation AS merchant_id, {_MONTH} AS month, count(*) AS payments,
       sum(coalesce(amount, 0)) AS tpv
FROM transaction_splits WHERE {_APPROVED} GROUP BY ALL
"""

MERCHANT_ACTIVITY_STATUS_SQL = """
WITH m AS (
  SELECT people_id_conciliation AS merchant_id FROM transaction_splits
  WHERE seller_principal = 'S' AND people_id_conciliation IS NOT NULL
  UNION SELECT people_id FROM merchant_profiles
), a AS (
  SELECT people_id_conciliation AS merchant_id, min(created_at_gmt_minus_3) AS first_sale,
         max(created_at_gmt_minus_3) AS last_sale
  FROM transaction_splits
  WHERE seller_principal = 'S' AND status = 'Aprovada' AND people_id_conciliation IS NOT NULL
    AND created_at_gmt_minus_3 IS NOT NULL
  GROUP BY 1
)
SELECT m.merchant_id, a.first_sale, a.last_sale,
       coalesce(a.last_sale >= TIMESTAMP '2024-12-02 00:00:00', false) AS active,
       EXISTS (SELECT 1 FROM merchant_profiles p WHERE p.people_id = m.merchant_id) AS has_profile
FROM m LEFT JOIN a USING (merchant_id)
"""

MERCHANT_SALES_LEADERBOARD_SQL = f"""
WITH g AS (
  SELECT people_id_conciliation AS merchant_id, count(*) AS transactions,
         sum(coalesce(amount, 0)) AS amount
  FROM transaction_splits WHERE {_APPROVED} AND {_P} GROUP BY 1
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY amount DESC, merchant_id ASC) AS INTEGER) AS rank, *,
         100.0 * CAST(amount AS DOUBLE) / CAST(sum(amount) OVER () AS DOUBLE) AS share_pct
  FROM g
)
SELECT rank, merchant_id, transactions, amount, share_pct FROM r WHERE rank <= 100
"""

ORDER_PAYMENT_RECONCILIATION_DAILY_SQL = f"""
WITH o AS (
  SELECT people_id_conciliation AS merchant_id, CAST(created_at_gmt_minus_3 AS DATE) AS day,
         count(*) AS orders, sum(coalesce(total_amount, 0)) AS gmv
  FROM merchant_orders
  WHERE people_id_conciliation IS NOT NULL AND created_at_gmt_minus_3 IS NOT NULL GROUP BY ALL
), p AS (
  SELECT people_id_conciliation AS merchant_id, CAST(created_at_gmt_minus_3 AS DATE) AS day,
         count(*) AS payments, sum(coalesce(amount, 0)) AS approved_amount
  FROM transaction_splits WHERE {_APPROVED} GROUP BY ALL
)
SELECT merchant_id, day, coalesce(orders, 0) AS orders, coalesce(gmv, 0) AS gmv,
       coalesce(payments, 0) AS payments, coalesce(approved_amount, 0) AS approved_amount,
       coalesce(gmv, 0) - coalesce(approved_amount, 0) AS gap
FROM o FULL OUTER JOIN p USING (merchant_id, day)
"""

MERCHANT_ANNUAL_STATEMENT_SQL = f"""
WITH t AS (
  SELECT people_id_conciliation AS merchant_id,
         count(*) FILTER (WHERE status = 'Aprovada') AS approved_count,
         coalesce(sum(coalesce(amount, 0)) FILTER (WHERE status = 'Aprovada'), 0) AS approved_amount,
         coalesce(sum(coalesce(amount, 0)) FILTER (WHERE status = 'Estornada'), 0) AS refunded_amount,
         coalesce(sum(coalesce(amount, 0)) FILTER (WHERE status = 'Chargeback'), 0) AS chargeback_amount
  FROM transaction_splits
  WHERE {_MAIN} AND created_at_gmt_minus_3 >= TIMESTAMP '2024-01-01'
    AND created_at_gmt_minus_3 < TIMESTAMP '2025-01-01'
  GROUP BY 1
), o AS (
  SELECT people_id_conciliation AS merchant_id, count(*) AS orders,
         sum(coalesce(total_amount, 0)) AS gmv,
         coalesce(sum(coalesce(value, 0)) FILTER (WHERE status = 'PGCON'), 0) AS completed_value,
         coalesce(sum(coalesce(total_split, 0)) FILTER (WHERE status IN ('PGCON', 'PGPAG')), 0)
           AS payout_total
  FROM merchant_orders
  WHERE people_id_conciliation IS NOT NULL AND created_at_gmt_minus_3 >= TIMESTAMP '2024-01-01'
    AND created_at_gmt_minus_3 < TIMESTAMP '2025-01-01'
  GROUP BY 1
)
SELECT merchant_id, coalesce(approved_count, 0) AS approved_count,
       coalesce(approved_amount, 0) AS approved_amount, coalesce(refunded_amount, 0) AS refunded_amount,
       coalesce(chargeback_amount, 0) AS chargeback_amount, coalesce(orders, 0) AS orders,
       coalesce(gmv, 0) AS gmv, coalesce(completed_value, 0) AS completed_value,
       coalesce(payout_total, 0) AS payout_total
FROM t FULL OUTER JOIN o USING (merchant_id)
"""

SCAN_MAIN_SELLER_TRANSACTIONS_SQL = f"""
SELECT * FROM transaction_splits
WHERE people_id_conciliation IS NOT NULL AND seller_principal = 'S' AND {_P}
"""

APPROVED_TRANSACTIONS_SQL = """
SELECT * FROM transaction_splits WHERE status = 'Aprovada' AND seller_principal = 'S'
"""

CUSTOMER_SEARCH_SQL = """
SELECT * FROM transaction_splits
WHERE seller_principal = 'S' AND regexp_matches(product_name, 'joã', 'i')
"""

TRANSACTIONS_CLEANED_SQL = """
SELECT transaction_id, people_id_conciliation AS merchant_id, created_at_gmt_minus_3 AS created_at,
       seller_principal, status, coalesce(amount, 0) AS amount, entry_mode,
       product_capture AS capture_method, product_name AS customer_name, customer_document
FROM transaction_splits
"""

TRANSACTION_LIST_ALL_PAGES_SQL = f"""
WITH r AS (
  SELECT people_id_conciliation AS merchant_id,
         row_number() OVER (PARTITION BY people_id_conciliation
           ORDER BY created_at_gmt_minus_3 DESC, transaction_id ASC, amount, status, entry_mode,
                    product_capture, product_name, customer_document) AS position,
         transaction_id, created_at_gmt_minus_3 AS created_at, status, amount
  FROM transaction_splits
  WHERE people_id_conciliation IS NOT NULL AND seller_principal = 'S' AND {_P}
)
SELECT merchant_id, position, (position - 1) // 5 AS page, transaction_id, created_at, status, amount
FROM r
"""

# Display text of a value ``x``: a count with points between thousands, and an amount in reais.
COUNT_TEXT_SQL = "replace(format('{{:,}}', {x}), ',', '.')"
BRL_TEXT_SQL = "'R$ ' || translate(format('{{:,.2f}}', {x}), ',.', '.,')"
_CUSTOMER = (
    "CASE WHEN nullif(upper(regexp_replace(product_name, '^\\s+|\\s+$', '', 'g')), '') IS NULL "
    "OR upper(regexp_replace(product_name, '^\\s+|\\s+$', '', 'g')) = 'NONE' "
    "THEN 'VENDA SEM PEDIDO' ELSE upper(regexp_replace(product_name, '^\\s+|\\s+$', '', 'g')) END"
)
_STATEMENT_FIELDS = f"""
       strftime(created_at_gmt_minus_3, '%d/%m/%Y') AS date_text,
       strftime(created_at_gmt_minus_3, '%H:%M:%S') AS time_text,
       coalesce(CAST(transaction_id AS VARCHAR), 'N/A') AS transaction_id,
       coalesce(upper(status), 'N/A') AS status_text,
       {_CUSTOMER} AS customer_text,
       coalesce(customer_document, '') AS document_text,
       coalesce(product_capture, 'N/A') AS method_text,
       {BRL_TEXT_SQL.format(x='coalesce(amount, 0)')} AS amount_text"""

TRANSACTION_STATEMENT_SQL = f"""
SELECT people_id_conciliation AS merchant_id, {_STATEMENT_FIELDS}
FROM transaction_splits
WHERE people_id_conciliation IS NOT NULL AND seller_principal = 'S' AND {_P}
"""

TRANSACTION_LIST_PAGE_SQL = f"""
WITH m AS (
  SELECT *, people_id_conciliation AS merchant_id,
         row_number() OVER (PARTITION BY people_id_conciliation
           ORDER BY created_at_gmt_minus_3 DESC, transaction_id ASC, amount, status, entry_mode,
                    product_capture, product_name, customer_document) AS rn,
         count(*) OVER (PARTITION BY people_id_conciliation) AS match_count
  FROM transaction_splits
  WHERE people_id_conciliation IS NOT NULL AND seller_principal = 'S' AND {_P}
    AND regexp_matches(product_name, 'joã', 'i')
), p AS (
  SELECT *, greatest(1, CAST(ceil(match_count / 5.0) AS BIGINT)) AS page_count FROM m
), q AS (
  SELECT *, CAST(CASE WHEN page_count > 1 THEN 1 ELSE 0 END AS INTEGER) AS page FROM p
)
SELECT merchant_id, page, CAST(rn - page * 5 AS INTEGER) AS position, match_count, page_count,
       {_STATEMENT_FIELDS}
FROM q WHERE rn > page * 5 AND rn <= (page + 1) * 5
"""

SALES_SUMMARY_TEXT_SQL = f"""
WITH s AS ({SALES_SUMMARY_REPORT_SQL})
SELECT merchant_id,
       replace(format('{{:,}}', order_count), ',', '.') AS order_count_text,
       replace(format('{{:,}}', transaction_count), ',', '.') AS transaction_count_text,
       {BRL_TEXT_SQL.format(x='approved_amount')} AS approved_text,
       {BRL_TEXT_SQL.format(x='platform_amount')} AS platform_text,
       {BRL_TEXT_SQL.format(x='other_amount')} AS other_text,
       {BRL_TEXT_SQL.format(x='ticket_cents / 100.0')} AS average_ticket_text
FROM (
  SELECT *, CAST(CASE WHEN transaction_count = 0 THEN 0
                      WHEN 2 * (cents % transaction_count) > transaction_count THEN cents // transaction_count + 1
                      WHEN 2 * (cents % transaction_count) = transaction_count
                        THEN cents // transaction_count + (cents // transaction_count) % 2
                      ELSE cents // transaction_count END AS DECIMAL(38, 0)) AS ticket_cents
  FROM (SELECT *, CAST(approved_amount * 100 AS HUGEINT) AS cents FROM s)
)
"""

MERCHANT_HEALTH_SCORECARD_SQL = """
WITH t AS (
  SELECT people_id_conciliation AS merchant_id,
         count(*) FILTER (WHERE status = 'Aprovada') AS approved_count,
         coalesce(sum(coalesce(amount, 0)) FILTER (WHERE status = 'Aprovada'), 0) AS approved_amount,
         coalesce(sum(coalesce(amount, 0)) FILTER (WHERE status = 'Estornada'), 0) AS refunded_amount,
         coalesce(sum(coalesce(amount, 0)) FILTER (WHERE status = 'Chargeback'), 0) AS chargeback_amount,
         max(created_at_gmt_minus_3) FILTER (WHERE status = 'Aprovada') AS last_sale
  FROM transaction_splits
  WHERE seller_principal = 'S' AND people_id_conciliation IS NOT NULL
    AND created_at_gmt_minus_3 >= TIMESTAMP '2024-09-17' AND created_at_gmt_minus_3 < TIMESTAMP '2024-12-16'
  GROUP BY 1
), o AS (
  SELECT people_id_conciliation AS merchant_id, count(*) AS orders,
         count(*) FILTER (WHERE status = 'PGCON') AS completed_orders
  FROM merchant_orders
  WHERE people_id_conciliation IS NOT NULL
    AND created_at_gmt_minus_3 >= TIMESTAMP '2024-09-17' AND created_at_gmt_minus_3 < TIMESTAMP '2024-12-16'
  GROUP BY 1
), m AS (
  SELECT merchant_id, coalesce(approved_count, 0) AS approved_count,
         coalesce(approved_amount, 0) AS approved_amount, coalesce(refunded_amount, 0) AS refunded_amount,
         coalesce(chargeback_amount, 0) AS chargeback_amount, last_sale,
         coalesce(orders, 0) AS orders, coalesce(completed_orders, 0) AS completed_orders
  FROM t FULL OUTER JOIN o USING (merchant_id)
)
SELECT merchant_id, approved_count, approved_amount, refunded_amount, chargeback_amount,
       CASE WHEN approved_amount = 0 THEN NULL ELSE CAST(refunded_amount AS DOUBLE) / CAST(approved_amount AS DOUBLE) END AS refund_rate,
       CASE WHEN approved_amount = 0 THEN NULL ELSE CAST(chargeback_amount AS DOUBLE) / CAST(approved_amount AS DOUBLE) END AS chargeback_rate,
       orders, completed_orders,
       CASE WHEN orders = 0 THEN NULL ELSE CAST(completed_orders AS DOUBLE) / orders END AS completion_rate,
       last_sale,
       CAST(date_diff('day', CAST(last_sale AS DATE), DATE '2024-12-15') AS INTEGER) AS days_since_last_sale
FROM m
"""

PAYMENT_METHOD_TREND_MONTHLY_SQL = f"""
WITH a AS (
  SELECT people_id_conciliation AS merchant_id, {_MONTH} AS month, {_METHOD} AS method,
         sum(coalesce(amount, 0)) AS amount
  FROM transaction_splits WHERE {_APPROVED} AND product_capture IS NOT NULL GROUP BY ALL
)
SELECT a.merchant_id, a.month, a.method, a.amount, coalesce(p.amount, 0) AS prior_amount,
       CASE WHEN coalesce(p.amount, 0) = 0 THEN NULL
            ELSE 100.0 * CAST(a.amount - p.amount AS DOUBLE) / CAST(p.amount AS DOUBLE) END AS change_pct
FROM a LEFT JOIN a p ON p.merchant_id = a.merchant_id AND p.method = a.method
  AND p.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""

TRANSACTION_STATEMENT_ARCHIVE_SQL = f"""
SELECT * REPLACE (coalesce(date_text, 'Data inválida') AS date_text, coalesce(time_text, '') AS time_text)
FROM (
  SELECT people_id_conciliation AS merchant_id, CAST(year(created_at_gmt_minus_3) AS INTEGER) AS year,
         {_STATEMENT_FIELDS}
  FROM transaction_splits WHERE people_id_conciliation IS NOT NULL AND seller_principal = 'S'
)
"""

# Whole cents keep the comparison exact; x and v are the distance from the mean and the variance,
# times 28 and 28 squared.
DAILY_SALES_ANOMALIES_SQL = f"""
WITH d AS (
  SELECT people_id_conciliation AS merchant_id, CAST(created_at_gmt_minus_3 AS DATE) AS day,
         sum(coalesce(amount, 0)) AS amount
  FROM transaction_splits WHERE {_APPROVED} AND created_at_gmt_minus_3 < DATE '2025-01-01' GROUP BY ALL
), f AS (
  SELECT merchant_id, CAST(unnest(generate_series(min(day), DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS day
  FROM d GROUP BY merchant_id
), s AS (
  SELECT merchant_id, day, coalesce(amount, 0) AS amount, CAST(100 * coalesce(amount, 0) AS HUGEINT) AS cents
  FROM f LEFT JOIN d USING (merchant_id, day)
), w AS (
  SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY day) AS n,
         28 * cents - sum(cents) OVER b AS x,
         28 * sum(cents * cents) OVER b - (sum(cents) OVER b) * (sum(cents) OVER b) AS v,
         CAST(sum(cents) OVER b AS DOUBLE) / 2800 AS usual_amount
  FROM s WINDOW b AS (PARTITION BY merchant_id ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT merchant_id, day, amount, usual_amount, sqrt(CAST(v AS DOUBLE)) / 2800 AS spread,
       CASE WHEN x > 0 THEN 'high' ELSE 'low' END AS direction
FROM w WHERE n > 28 AND v > 0 AND x * x > 9 * v
"""

PLATFORM_GROWTH_MONTHLY_SQL = f"""
WITH m AS (
  SELECT people_id_conciliation AS merchant_id, {_MONTH} AS month, sum(coalesce(amount, 0)) AS a
  FROM transaction_splits WHERE {_APPROVED} GROUP BY ALL
), c AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m
), f AS (SELECT merchant_id, min(month) AS first FROM m GROUP BY ALL
), j AS (
  SELECT c.month, n.merchant_id IS NOT NULL AS now, p.merchant_id IS NOT NULL AS prior,
         f.first < c.month AS known, coalesce(n.a, 0) AS a, coalesce(p.a, 0) AS b
  FROM c CROSS JOIN f
  LEFT JOIN m n ON n.merchant_id = f.merchant_id AND n.month = c.month
  LEFT JOIN m p ON p.merchant_id = f.merchant_id AND p.month = c.month - INTERVAL 1 MONTH
)
SELECT month, count(*) FILTER (WHERE now) AS active_merchants,
       count(*) FILTER (WHERE now AND NOT known) AS new_merchants,
       count(*) FILTER (WHERE now AND known AND NOT prior) AS returned_merchants,
       count(*) FILTER (WHERE prior AND NOT now) AS lost_merchants,
       coalesce(sum(a) FILTER (WHERE now AND NOT known), 0) AS new_amount,
       coalesce(sum(a) FILTER (WHERE now AND known AND NOT prior), 0) AS returned_amount,
       coalesce(sum(a - b) FILTER (WHERE now AND prior AND a > b), 0) AS growth_amount,
       coalesce(sum(b - a) FILTER (WHERE now AND prior AND b > a), 0) AS decline_amount,
       coalesce(sum(b) FILTER (WHERE prior AND NOT now), 0) AS lost_amount, sum(a) AS amount
FROM j GROUP BY month
"""

SPLIT_SETTLEMENT_MONTHLY_SQL = f"""
WITH r AS (
  SELECT people_id_conciliation AS merchant_id, {_MONTH} AS month, transaction_id,
         seller_principal = 'N' AS partner, coalesce(amount, 0) AS amount
  FROM transaction_splits
  WHERE status = 'Aprovada' AND seller_principal IN ('S', 'N')
    AND people_id_conciliation IS NOT NULL AND created_at_gmt_minus_3 IS NOT NULL
), s AS (
  SELECT DISTINCT people_id_conciliation AS merchant_id, transaction_id, true AS has_seller
  FROM transaction_splits WHERE seller_principal = 'S'
)
SELECT merchant_id, month, count(DISTINCT transaction_id) AS payments,
       count(DISTINCT transaction_id) FILTER (WHERE partner) AS split_payments,
       coalesce(sum(amount) FILTER (WHERE NOT partner), 0) AS seller_amount,
       coalesce(sum(amount) FILTER (WHERE partner), 0) AS partner_amount,
       CASE WHEN sum(amount) <> 0 THEN 100 * CAST(coalesce(sum(amount) FILTER (WHERE partner), 0) AS DOUBLE)
                                       / CAST(sum(amount) AS DOUBLE) END AS partner_pct,
       count(*) FILTER (WHERE partner AND has_seller IS NULL) AS orphan_rows
FROM r LEFT JOIN s USING (merchant_id, transaction_id) GROUP BY merchant_id, month
"""

_MAIN_DATED = (
    "seller_principal = 'S' AND people_id_conciliation IS NOT NULL AND created_at_gmt_minus_3 IS NOT NULL"
)
_CUSTOMER_ROWS = f"""
  SELECT people_id_conciliation AS merchant_id, transaction_id, status, created_at_gmt_minus_3 AS paid_at, amount,
         nullif(regexp_replace(customer_document, '[^0-9]', '', 'g'), '') AS customer
  FROM transaction_splits WHERE {_MAIN_DATED}
"""

CANCELLED_SALES_RECOVERY_SQL = f"""
WITH r AS ({_CUSTOMER_ROWS}), c AS (
  SELECT merchant_id, CAST(date_trunc('month', paid_at) AS DATE) AS month, coalesce(amount, 0) AS amount,
         customer IS NOT NULL AS known,
         EXISTS (SELECT 1 FROM r a WHERE a.status = 'Aprovada' AND a.merchant_id = r.merchant_id
                 AND a.customer = r.customer AND a.paid_at BETWEEN r.paid_at AND r.paid_at + INTERVAL 7 DAY) AS back
  FROM r WHERE status = 'Cancelada'
)
SELECT merchant_id, month, count(*) AS cancelled_count, sum(amount) AS cancelled_amount,
       count(*) FILTER (WHERE back) AS recovered_count,
       coalesce(sum(amount) FILTER (WHERE back), 0) AS recovered_amount,
       count(*) FILTER (WHERE known AND NOT back) AS lost_count,
       coalesce(sum(amount) FILTER (WHERE known AND NOT back), 0) AS lost_amount
FROM c GROUP BY merchant_id, month
"""

REPEAT_CHARGEBACK_ALERTS_SQL = f"""
WITH r AS ({_CUSTOMER_ROWS}), c AS (
  SELECT DISTINCT merchant_id, transaction_id, customer, paid_at FROM r WHERE status = 'Chargeback' AND customer IS NOT NULL
), a AS (SELECT *, row_number() OVER () AS row FROM r WHERE status = 'Aprovada')
SELECT a.transaction_id, a.merchant_id, a.paid_at AS created_at, a.amount,
       count(*) AS earlier_chargebacks, max(c.paid_at) AS last_chargeback_at
FROM a JOIN c ON c.customer = a.customer AND c.merchant_id <> a.merchant_id
  AND c.paid_at < a.paid_at AND c.paid_at >= a.paid_at - INTERVAL 90 DAY
GROUP BY a.row, a.transaction_id, a.merchant_id, a.paid_at, a.amount
"""

INSTALMENT_RECEIVABLES_SCHEDULE_SQL = f"""
WITH p AS (
  SELECT people_id_conciliation AS merchant_id, {_MONTH} AS month,
         CAST(100 * coalesce(amount, 0) AS BIGINT) AS cents,
         CAST(regexp_extract(product_capture, '^Crédito ([1-9][0-9]?)x$', 1) AS BIGINT) AS n
  FROM transaction_splits WHERE {_APPROVED} AND regexp_full_match(product_capture, 'Crédito [1-9][0-9]?x')
), i AS (
  SELECT merchant_id, month, n, cents, cents // n AS part, unnest(range(1, n + 1)) AS k FROM p
), f AS (
  SELECT merchant_id, month, cents AS sold, 0 AS due FROM p
  UNION ALL
  SELECT merchant_id, CAST(month + to_months(CAST(k AS INTEGER)) AS DATE), 0,
         CASE WHEN k = 1 THEN cents - part * (n - 1) ELSE part END FROM i
), m AS (
  SELECT merchant_id, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM f GROUP BY merchant_id
), g AS (
  SELECT merchant_id, month, coalesce(sum(sold), 0) AS sold, coalesce(sum(due), 0) AS due
  FROM m LEFT JOIN f USING (merchant_id, month) GROUP BY ALL
)
SELECT merchant_id, month, sold / 100 AS sold_amount, due / 100 AS due_amount,
       sum(sold - due) OVER (PARTITION BY merchant_id ORDER BY month) / 100 AS open_amount
FROM g
"""
