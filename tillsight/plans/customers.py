"""Customer and data-quality reports over a warehouse snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import customers as ops
from tillsight.operators import quality
from tillsight.operators.identity import customer_identity_groups as identity_groups
from tillsight.plans.calendar import CLOSE_2024, ReportCalendar
from tillsight.sources import load_tables


def customer_retention_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct paying customers per merchant and month, returning and new."""
    return ops.customer_retention_monthly(load_tables(spark, tables_dir).transactions)


def customer_cohorts_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per merchant by first-purchase month and months since it."""
    return ops.customer_cohorts_monthly(load_tables(spark, tables_dir).transactions)


def top_customers_per_merchant(
    spark, tables_dir, calendar: ReportCalendar = CLOSE_2024
) -> DataFrame:
    """The customers with the highest approved spend at each merchant."""
    return ops.top_customers(load_tables(spark, tables_dir).transactions, calendar.top_customers)


def customer_rfm_scores(spark, tables_dir) -> DataFrame:
    """Every customer of each merchant scored on how recently, how often and how much it paid."""
    return ops.customer_rfm_scores(load_tables(spark, tables_dir).transactions)


def approx_distinct_customers_monthly(spark, tables_dir) -> DataFrame:
    """Approximate distinct paying customers per merchant and month."""
    return ops.approx_distinct_customers_monthly(load_tables(spark, tables_dir).transactions)


def approx_ticket_quantiles(spark, tables_dir) -> DataFrame:
    """Approximate median and 90th percentile approved amount per merchant."""
    return ops.approx_ticket_quantiles(load_tables(spark, tables_dir).transactions)


def approx_daily_active_merchants(spark, tables_dir) -> DataFrame:
    """Approximate number of merchants with approved sales per day."""
    return ops.approx_daily_active_merchants(load_tables(spark, tables_dir).transactions)


def customer_identity_groups(spark, tables_dir) -> DataFrame:
    """Customer identities per merchant linked by shared document or name."""
    return identity_groups(load_tables(spark, tables_dir).transactions)


def _raw_views(spark, tables_dir) -> dict[str, DataFrame]:
    t = load_tables(spark, tables_dir)
    return {
        "transaction_splits": t.transactions,
        "merchant_orders": t.orders,
        "order_lines": t.order_lines,
    }


def raw_view_validation(spark, tables_dir) -> DataFrame:
    """Per view and quarantine reason, the number of rows on arrival."""
    return quality.validation_report(_raw_views(spark, tables_dir))


def duplicate_rows_report(spark, tables_dir) -> DataFrame:
    """Rows, distinct rows and exact repeats per raw view."""
    return quality.duplicate_rows_report(_raw_views(spark, tables_dir))


# Reference SQL (DuckDB dialect, over the raw views under their warehouse names) for the
# reports whose result SQL states exactly; the tests compare the plans with it.

_APPROVED = (
    "seller_principal = 'S' AND status = 'Aprovada' "
    "AND people_id_conciliation IS NOT NULL AND created_at_gmt_minus_3 IS NOT NULL"
)

CUSTOMER_RETENTION_MONTHLY_SQL = f"""
WITH m AS (
  SELECT DISTINCT people_id_conciliation AS merchant_id, customer_document,
         CAST(date_trunc('month', created_at_gmt_minus_3) AS DATE) AS month
  FROM transaction_splits WHERE {_APPROVED} AND customer_document IS NOT NULL
)
SELECT merchant_id, month, count(*) AS customers,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM m p WHERE p.merchant_id = m.merchant_id
         AND p.customer_document = m.customer_document AND p.month = m.month - INTERVAL 1 MONTH))
         AS returning,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM m p WHERE p.merchant_id = m.merchant_id
         AND p.customer_document = m.customer_document AND p.month < m.month)) AS new_customers
FROM m GROUP BY ALL
"""

CUSTOMER_COHORTS_MONTHLY_SQL = f"""
WITH m AS (
  SELECT DISTINCT people_id_conciliation AS merchant_id, customer_document,
         CAST(date_trunc('month', created_at_gmt_minus_3) AS DATE) AS month
  FROM transaction_splits WHERE {_APPROVED} AND customer_document IS NOT NULL
), f AS (
  SELECT merchant_id, customer_document, min(month) AS cohort_month FROM m GROUP BY ALL
), c AS (
  SELECT m.merchant_id, f.cohort_month,
         CAST(date_diff('month', f.cohort_month, m.month) AS INTEGER) AS months_since, count(*) AS customers
  FROM m JOIN f USING (merchant_id, customer_document) GROUP BY ALL
)
SELECT c.*, s.customers AS cohort_size, 100.0 * c.customers / s.customers AS retention_pct
FROM c JOIN c s ON s.merchant_id = c.merchant_id AND s.cohort_month = c.cohort_month AND s.months_since = 0
"""

TOP_CUSTOMERS_PER_MERCHANT_SQL = f"""
WITH g AS (
  SELECT people_id_conciliation AS merchant_id, customer_document, count(*) AS transactions,
         sum(coalesce(amount, 0)) AS amount
  FROM transaction_splits WHERE {_APPROVED} AND customer_document IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY merchant_id
                 ORDER BY amount DESC, customer_document COLLATE C) AS INTEGER) AS rank
  FROM g
)
SELECT merchant_id, rank, customer_document, transactions, amount FROM r WHERE rank <= 10
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH g AS (
  SELECT people_id_conciliation AS merchant_id, customer_document,
         CAST(max(created_at_gmt_minus_3) AS DATE) AS last_day, count(*) AS transactions,
         sum(coalesce(amount, 0)) AS amount
  FROM transaction_splits WHERE {_APPROVED} AND customer_document IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, count(*) OVER (PARTITION BY merchant_id) AS n,
         rank() OVER (PARTITION BY merchant_id ORDER BY last_day) - 1 AS recency,
         rank() OVER (PARTITION BY merchant_id ORDER BY transactions) - 1 AS frequency,
         rank() OVER (PARTITION BY merchant_id ORDER BY amount) - 1 AS spend
  FROM g
)
SELECT merchant_id, customer_document, last_day, transactions, amount,
       1 + 5 * recency // n AS recency_score, 1 + 5 * frequency // n AS frequency_score,
       1 + 5 * spend // n AS amount_score
FROM r
"""

RAW_VIEW_VALIDATION_SQL = """
SELECT 'transaction_splits' AS table_name,
       CASE WHEN people_id_conciliation IS NULL THEN 'no_merchant'
            WHEN created_at_gmt_minus_3 IS NULL THEN 'no_time'
            WHEN amount IS NULL THEN 'no_amount' ELSE 'ok' END AS reason, count(*) AS rows
FROM transaction_splits GROUP BY ALL
UNION ALL
SELECT 'merchant_orders',
       CASE WHEN people_id_conciliation IS NULL THEN 'no_merchant'
            WHEN created_at_gmt_minus_3 IS NULL THEN 'no_time'
            WHEN total_amount IS NULL THEN 'no_amount' ELSE 'ok' END, count(*)
FROM merchant_orders GROUP BY ALL
UNION ALL
SELECT 'order_lines',
       CASE WHEN responsible_id IS NULL THEN 'no_merchant'
            WHEN created_at_gmt_minus_3 IS NULL THEN 'no_time'
            WHEN value_discount IS NULL THEN 'no_amount' ELSE 'ok' END, count(*)
FROM order_lines GROUP BY ALL
"""

DUPLICATE_ROWS_REPORT_SQL = """
WITH c AS (
  SELECT 'transaction_splits' AS table_name, (SELECT count(*) FROM transaction_splits) AS rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM transaction_splits)) AS distinct_rows
  UNION ALL
  SELECT 'merchant_orders', (SELECT count(*) FROM merchant_orders),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM merchant_orders))
  UNION ALL
  SELECT 'order_lines', (SELECT count(*) FROM order_lines),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines))
)
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS repeated_rows FROM c
"""
