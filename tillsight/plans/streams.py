"""Streaming reports: each function brings its streaming job up to date with the snapshot's
view files and returns the job's current output table.

A second call resumes from the job's checkpoint and finds nothing new, so it returns the same
table without reprocessing any row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.streaming import jobs

# Files of a view that one batch takes, so that the first run over a long history works through it
# in steps whose state and output are committed one by one.
BATCH_FILES = 1_000


def streaming_daily_approved_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved sales per merchant and day, kept current as transaction rows land."""
    return jobs.run_daily_approved_sales(spark, tables_dir, BATCH_FILES)


def streaming_merchant_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time sales totals per merchant, kept current as transaction rows land."""
    return jobs.run_merchant_running_totals(spark, tables_dir, BATCH_FILES)


def streaming_monthly_gmv_tpv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly order and payment value per merchant from the order and transaction streams."""
    return jobs.run_monthly_gmv_tpv(spark, tables_dir, BATCH_FILES)


def streaming_chargeback_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every charged-back main-seller payment, delivered once to the alert sink."""
    return jobs.run_chargeback_feed(spark, tables_dir, BATCH_FILES)


def streaming_transaction_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction rows with exact repeats dropped."""
    return jobs.run_transaction_dedup(spark, tables_dir, BATCH_FILES)


def streaming_completed_line_revenue_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily completed-order line revenue per merchant from the line and order streams."""
    return jobs.run_completed_line_revenue_daily(spark, tables_dir, BATCH_FILES)


def streaming_hourly_tpv_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly payment value per merchant, each hour closed two hours after it ends."""
    return jobs.run_hourly_tpv_watermarked(spark, tables_dir, BATCH_FILES)


# Reference SQL (DuckDB dialect, over the raw views) for the final state of the streams whose
# result is fixed once every row has arrived.

_APPROVED = (
    "seller_principal = 'S' AND status = 'Aprovada' "
    "AND people_id_conciliation IS NOT NULL AND created_at_gmt_minus_3 IS NOT NULL"
)

STREAMING_DAILY_APPROVED_SALES_SQL = f"""
SELECT people_id_conciliation AS merchant_id, CAST(created_at_gmt_minus_3 AS DATE) AS day,
       count(*) AS transactions, sum(coalesce(amount, 0)) AS amount
FROM transaction_splits WHERE {_APPROVED} GROUP BY ALL
"""

STREAMING_MERCHANT_RUNNING_TOTALS_SQL = """
SELECT people_id_conciliation AS merchant_id, count(*) AS rows,
       count(*) FILTER (WHERE seller_principal = 'S') AS main_seller_rows,
       count(*) FILTER (WHERE seller_principal = 'S' AND status = 'Aprovada') AS approved_rows,
       coalesce(sum(coalesce(amount, 0)) FILTER (WHERE seller_principal = 'S' AND status = 'Aprovada'), 0)
         AS approved_amount
FROM transaction_splits WHERE people_id_conciliation IS NOT NULL GROUP BY 1
"""

STREAMING_MONTHLY_GMV_TPV_SQL = """
WITH o AS (
  SELECT people_id_conciliation AS merchant_id, CAST(date_trunc('month', created_at_gmt_minus_3) AS DATE) AS month,
         count(*) AS orders, sum(coalesce(total_amount, 0)) AS gmv
  FROM merchant_orders
  WHERE people_id_conciliation IS NOT NULL AND created_at_gmt_minus_3 IS NOT NULL GROUP BY ALL
), t AS (
  SELECT people_id_conciliation AS merchant_id, CAST(date_trunc('month', created_at_gmt_minus_3) AS DATE) AS month,
         count(*) AS payments, sum(coalesce(amount, 0)) AS tpv
  FROM transaction_splits
  WHERE seller_principal = 'S' AND people_id_conciliation IS NOT NULL AND created_at_gmt_minus_3 IS NOT NULL
  GROUP BY ALL
)
SELECT merchant_id, month, coalesce(orders, 0) AS orders, coalesce(gmv, 0) AS gmv,
       coalesce(payments, 0) AS payments, coalesce(tpv, 0) AS tpv
FROM o FULL OUTER JOIN t USING (merchant_id, month)
"""

STREAMING_CHARGEBACK_FEED_SQL = """
SELECT transaction_id, people_id_conciliation AS merchant_id, created_at_gmt_minus_3 AS created_at, amount
FROM transaction_splits WHERE seller_principal = 'S' AND status = 'Chargeback'
"""

STREAMING_TRANSACTION_DEDUP_SQL = """
SELECT DISTINCT * FROM transaction_splits
"""

STREAMING_COMPLETED_LINE_REVENUE_DAILY_SQL = """
SELECT l.responsible_id AS merchant_id, CAST(l.created_at_gmt_minus_3 AS DATE) AS day,
       count(*) AS lines, sum(coalesce(l.value_discount, 0)) AS revenue
FROM order_lines l JOIN merchant_orders o
  ON o.document_id = l.document_id AND o.people_id_conciliation = l.responsible_id
WHERE o.status = 'PGCON' AND l.created_at_gmt_minus_3 IS NOT NULL
GROUP BY ALL
"""
