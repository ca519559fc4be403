"""Order management reports over a warehouse snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.formatting import abbreviated_brl, brl_currency, count_text
from tillsight.operators import baskets, scans
from tillsight.operators import orders as ops
from tillsight.operators import settlement
from tillsight.plans.calendar import CLOSE_2024, ReportCalendar
from tillsight.plans.sales import BRL_TEXT_SQL, COUNT_TEXT_SQL
from tillsight.sources import load_tables, to_view_columns


def order_management_report(
    spark: SparkSession, tables_dir: str, calendar: ReportCalendar = CLOSE_2024
) -> DataFrame:
    """Completed and partly paid orders and payouts of order-enabled merchants in the order period."""
    t = load_tables(spark, tables_dir)
    return ops.order_summary(
        t.orders, calendar.checked_order_period(), ops.order_enabled_merchants(t.profiles)
    )


def order_management_text(
    spark: SparkSession, tables_dir: str, calendar: ReportCalendar = CLOSE_2024
) -> DataFrame:
    """The order management figures as display text: counts with thousands points, amounts in reais."""
    figures = order_management_report(spark, tables_dir, calendar)
    return figures.select(
        "merchant_id",
        count_text("completed_count").alias("completed_count_text"),
        brl_currency("completed_value").alias("completed_value_text"),
        count_text("partial_count").alias("partial_count_text"),
        brl_currency("partial_paid").alias("partial_paid_text"),
        brl_currency("partial_pending").alias("partial_pending_text"),
        brl_currency("payout_total").alias("payout_total_text"),
    )


def receivables_aging(spark, tables_dir, calendar: ReportCalendar = CLOSE_2024) -> DataFrame:
    """Money still owed on partly paid orders at the close of the statement year, by age."""
    return settlement.receivables_aging(load_tables(spark, tables_dir).orders, calendar.closing_day)


def products_bought_together(spark, tables_dir) -> DataFrame:
    """Pairs of products that share a completed order, with how much more often than by chance."""
    t = load_tables(spark, tables_dir)
    return baskets.products_bought_together(t.order_lines, t.orders)


def product_name_catalogue(spark, tables_dir) -> DataFrame:
    """Every spelling of a product on a merchant's order lines, with the product's one name."""
    return baskets.product_name_catalogue(load_tables(spark, tables_dir).order_lines)


def order_summary_monthly(spark, tables_dir) -> DataFrame:
    """The order report's figures per merchant and month, every merchant, whole history."""
    return ops.order_summary_monthly(load_tables(spark, tables_dir).orders)


def payout_gap_monthly(spark, tables_dir) -> DataFrame:
    """Money received against money paid out per merchant and month."""
    return ops.payout_gap_monthly(load_tables(spark, tables_dir).orders)


def order_status_mix_monthly(spark, tables_dir) -> DataFrame:
    """Order count and value per merchant, month and status as stored."""
    return ops.order_status_mix_monthly(load_tables(spark, tables_dir).orders)


def gmv_monthly(spark, tables_dir) -> DataFrame:
    """Order count and gross order value per merchant and month, all statuses."""
    return ops.gmv_monthly(load_tables(spark, tables_dir).orders)


def gmv_monthly_completed(spark, tables_dir) -> DataFrame:
    """Order count and gross order value per merchant and month, completed orders only."""
    return ops.gmv_monthly(load_tables(spark, tables_dir).orders, statuses=["PGCON"])


def revenue_rankings(spark, tables_dir, calendar: ReportCalendar = CLOSE_2024) -> DataFrame:
    """Completed-order line revenue by professional name and by product, ranked, per enabled merchant."""
    t = load_tables(spark, tables_dir)
    return ops.revenue_rankings(
        t.order_lines,
        t.orders,
        t.professionals,
        calendar.checked_order_period(),
        ops.order_enabled_merchants(t.profiles),
    )


def revenue_ranking_text(spark, tables_dir, calendar: ReportCalendar = CLOSE_2024) -> DataFrame:
    """Revenue rankings with short chart labels such as ``R$ 12 Mil``."""
    ranked = revenue_rankings(spark, tables_dir, calendar)
    return ranked.withColumn("value_text", abbreviated_brl(F.col("revenue")))


def professional_monthly_revenue(spark, tables_dir) -> DataFrame:
    """Completed-order line revenue per merchant, professional name and month."""
    t = load_tables(spark, tables_dir)
    return ops.professional_monthly_revenue(t.order_lines, t.orders, t.professionals)


def product_monthly_revenue(spark, tables_dir) -> DataFrame:
    """Completed-order line revenue per merchant, product and month."""
    t = load_tables(spark, tables_dir)
    return ops.product_monthly_revenue(t.order_lines, t.orders)


def professional_revenue_ranking_period(
    spark, tables_dir, calendar: ReportCalendar = CLOSE_2024
) -> DataFrame:
    """Professionals across all merchants ranked by completed-order revenue in the order period."""
    t = load_tables(spark, tables_dir)
    return ops.professional_revenue_ranking(
        t.order_lines, t.orders, t.professionals, calendar.order_period, calendar.leaderboard_size
    )


def professional_namesakes(spark, tables_dir) -> DataFrame:
    """Display names shared by several professionals."""
    return ops.professional_namesakes(load_tables(spark, tables_dir).professionals)


def order_line_integrity(spark, tables_dir) -> DataFrame:
    """Per merchant, order lines pointing to no order or no known professional."""
    t = load_tables(spark, tables_dir)
    return ops.order_line_integrity(t.order_lines, t.orders, t.professionals)


def order_fulfilment_lag(spark, tables_dir) -> DataFrame:
    """Hours from a completed order to its lines' delivery, per merchant and order month."""
    t = load_tables(spark, tables_dir)
    return ops.order_fulfilment_lag(t.order_lines, t.orders)


def orders_current_state(spark, tables_dir) -> DataFrame:
    """One current row per order after collapsing re-sent rows."""
    return ops.orders_current_state(load_tables(spark, tables_dir).orders)


# Row-level extracts, in the warehouse's own column names.


def scan_orders_period(spark, tables_dir, calendar: ReportCalendar = CLOSE_2024) -> DataFrame:
    """Orders of every merchant in the sales period, any status."""
    t = load_tables(spark, tables_dir)
    return to_view_columns(scans.scan_orders(t.orders, calendar.sales_period), "merchant_orders")


def scan_completed_orders(spark, tables_dir, calendar: ReportCalendar = CLOSE_2024) -> DataFrame:
    """Completed orders of every merchant in the order period."""
    t = load_tables(spark, tables_dir)
    return to_view_columns(
        scans.scan_completed_orders(t.orders, calendar.order_period), "merchant_orders"
    )


def scan_order_lines_with_professional(
    spark, tables_dir, calendar: ReportCalendar = CLOSE_2024
) -> DataFrame:
    """Order lines of the order period with their professional's display name."""
    t = load_tables(spark, tables_dir)
    lines = ops.lines_with_professional(
        scans.scan_order_lines(t.order_lines, calendar.order_period), t.professionals
    )
    return to_view_columns(lines, "order_lines", extra=["alias_name"])


def paid_out_orders(spark, tables_dir) -> DataFrame:
    """Completed or partly paid order rows over the whole table."""
    t = load_tables(spark, tables_dir)
    return to_view_columns(scans.paid_out_orders(t.orders), "merchant_orders")


def lines_with_order_status(spark, tables_dir) -> DataFrame:
    """Every order line with its order's status."""
    t = load_tables(spark, tables_dir)
    return to_view_columns(
        ops.lines_with_order_status(t.order_lines, t.orders), "order_lines", extra=["order_status"]
    )


def completed_order_lines(spark, tables_dir) -> DataFrame:
    """Order lines whose order, in the same merchant, is completed."""
    t = load_tables(spark, tables_dir)
    return to_view_columns(ops.completed_order_lines(t.order_lines, t.orders), "order_lines")


# Reference SQL (DuckDB dialect, over the raw views under their warehouse names) stating
# what each report returns for the 2024 close calendar; the tests compare the plans with it.

_O = (
    "created_at_gmt_minus_3 >= TIMESTAMP '2024-01-01 00:00:00' "
    "AND created_at_gmt_minus_3 < TIMESTAMP '2024-06-30 00:00:00'"
)
_P = (
    "created_at_gmt_minus_3 >= TIMESTAMP '2024-03-01 00:00:00' "
    "AND created_at_gmt_minus_3 < TIMESTAMP '2024-04-01 00:00:00'"
)
_MONTH = "CAST(date_trunc('month', created_at_gmt_minus_3) AS DATE)"
_KEYED = "people_id_conciliation IS NOT NULL AND created_at_gmt_minus_3 IS NOT NULL"
_STATE_FIGURES = """
       count(*) FILTER (WHERE status = 'PGCON') AS completed_count,
       coalesce(sum(coalesce(value, 0)) FILTER (WHERE status = 'PGCON'), 0) AS completed_value,
       count(*) FILTER (WHERE status = 'PGPAG') AS partial_count,
       coalesce(sum(coalesce(value_paid, 0)) FILTER (WHERE status = 'PGPAG'), 0) AS partial_paid,
       coalesce(sum(coalesce(value_pending, 0)) FILTER (WHERE status = 'PGPAG'), 0) AS partial_pending,
       coalesce(sum(coalesce(total_split, 0)) FILTER (WHERE status IN ('PGCON', 'PGPAG')), 0)
         AS payout_total"""

ORDER_MANAGEMENT_REPORT_SQL = f"""
SELECT people_id_conciliation AS merchant_id, {_STATE_FIGURES}
FROM merchant_orders
WHERE people_id_conciliation IS NOT NULL AND {_O}
  AND people_id_conciliation IN (
    SELECT people_id FROM merchant_profiles WHERE dashboard_order_control = 'S')
GROUP BY 1
"""

ORDER_MANAGEMENT_TEXT_SQL = f"""
WITH s AS ({ORDER_MANAGEMENT_REPORT_SQL})
SELECT merchant_id,
       {COUNT_TEXT_SQL.format(x='completed_count')} AS completed_count_text,
       {BRL_TEXT_SQL.format(x='completed_value')} AS completed_value_text,
       {COUNT_TEXT_SQL.format(x='partial_count')} AS partial_count_text,
       {BRL_TEXT_SQL.format(x='partial_paid')} AS partial_paid_text,
       {BRL_TEXT_SQL.format(x='partial_pending')} AS partial_pending_text,
       {BRL_TEXT_SQL.format(x='payout_total')} AS payout_total_text
FROM s
"""

ORDER_SUMMARY_MONTHLY_SQL = f"""
SELECT people_id_conciliation AS merchant_id, {_MONTH} AS month, {_STATE_FIGURES}
FROM merchant_orders WHERE {_KEYED} GROUP BY ALL
"""

PAYOUT_GAP_MONTHLY_SQL = f"""
WITH g AS (
  SELECT people_id_conciliation AS merchant_id, {_MONTH} AS month, count(*) AS orders,
         sum(coalesce(value_paid, 0)) AS paid, sum(coalesce(total_split, 0)) AS payout
  FROM merchant_orders WHERE {_KEYED} AND status IN ('PGCON', 'PGPAG') GROUP BY ALL
)
SELECT *, paid - payout AS retained,
       CASE WHEN paid = 0 THEN NULL ELSE CAST(payout AS DOUBLE) / CAST(paid AS DOUBLE) END AS payout_rate
FROM g
"""

ORDER_STATUS_MIX_MONTHLY_SQL = f"""
SELECT people_id_conciliation AS merchant_id, {_MONTH} AS month, status, count(*) AS orders,
       sum(coalesce(total_amount, 0)) AS gmv, sum(coalesce(value, 0)) AS value
FROM merchant_orders WHERE {_KEYED} GROUP BY ALL
"""

GMV_MONTHLY_SQL = f"""
SELECT people_id_conciliation AS merchant_id, {_MONTH} AS month, count(*) AS orders,
       sum(coalesce(total_amount, 0)) AS gmv
FROM merchant_orders WHERE {_KEYED} GROUP BY ALL
"""

GMV_MONTHLY_COMPLETED_SQL = f"""
SELECT people_id_conciliation AS merchant_id, {_MONTH} AS month, count(*) AS orders,
       sum(coalesce(total_amount, 0)) AS gmv
FROM merchant_orders WHERE {_KEYED} AND status = 'PGCON' GROUP BY ALL
"""

REVENUE_RANKINGS_SQL = f"""
WITH l AS (
  SELECT l.responsible_id AS merchant_id, l.description, p.alias_name,
         coalesce(l.value_discount, 0) AS net_value
  FROM (SELECT * FROM order_lines WHERE responsible_id IS NOT NULL AND {_O}) l
  LEFT JOIN professionals p ON p.people_id = l.people_id
  JOIN (SELECT * FROM merchant_orders WHERE people_id_conciliation IS NOT NULL AND {_O}) o
    ON o.document_id = l.document_id AND o.people_id_conciliation = l.responsible_id
  WHERE o.status = 'PGCON'
    AND l.responsible_id IN (SELECT people_id FROM merchant_profiles WHERE dashboard_order_control = 'S')
), g AS (
  SELECT merchant_id, 'professional' AS dimension, alias_name AS label, sum(net_value) AS revenue
  FROM l WHERE alias_name IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT merchant_id, 'product', description, sum(net_value) FROM l
  WHERE description IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY merchant_id, dimension
                 ORDER BY revenue DESC, label COLLATE C ASC) AS INTEGER) AS rank
FROM g
"""

PROFESSIONAL_MONTHLY_REVENUE_SQL = f"""
SELECT l.responsible_id AS merchant_id, p.alias_name,
       CAST(date_trunc('month', l.created_at_gmt_minus_3) AS DATE) AS month,
       count(*) AS lines, sum(coalesce(l.value_discount, 0)) AS revenue
FROM order_lines l
JOIN merchant_orders o ON o.document_id = l.document_id AND o.people_id_conciliation = l.responsible_id
JOIN professionals p ON p.people_id = l.people_id
WHERE o.status = 'PGCON' AND p.alias_name IS NOT NULL AND l.created_at_gmt_minus_3 IS NOT NULL
GROUP BY ALL
"""

PRODUCT_MONTHLY_REVENUE_SQL = f"""
SELECT l.responsible_id AS merchant_id, l.description,
       CAST(date_trunc('month', l.created_at_gmt_minus_3) AS DATE) AS month,
       count(*) AS lines, sum(coalesce(l.value_discount, 0)) AS revenue
FROM order_lines l
JOIN merchant_orders o ON o.document_id = l.document_id AND o.people_id_conciliation = l.responsible_id
WHERE o.status = 'PGCON' AND l.description IS NOT NULL AND l.created_at_gmt_minus_3 IS NOT NULL
GROUP BY ALL
"""

PROFESSIONAL_REVENUE_RANKING_PERIOD_SQL = f"""
WITH g AS (
  SELECT l.people_id, count(*) AS lines, sum(coalesce(l.value_discount, 0)) AS revenue
  FROM (SELECT * FROM order_lines WHERE {_O}) l
  JOIN (SELECT * FROM merchant_orders WHERE {_O}) o
    ON o.document_id = l.document_id AND o.people_id_conciliation = l.responsible_id
  WHERE o.status = 'PGCON' AND l.people_id IS NOT NULL
  GROUP BY 1
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC, people_id COLLATE C ASC) AS INTEGER) AS rank, *
  FROM g
)
SELECT rank, r.people_id, (SELECT min(alias_name) FROM professionals p WHERE p.people_id = r.people_id)
         AS alias_name, lines, revenue
FROM r WHERE rank <= 100
"""

PROFESSIONAL_NAMESAKES_SQL = """
SELECT alias_name, count(DISTINCT people_id) AS people, count(*) AS rows
FROM professionals WHERE alias_name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT people_id) >= 2
"""

ORDER_LINE_INTEGRITY_SQL = """
WITH l AS (
  SELECT l.*,
    NOT EXISTS (SELECT 1 FROM merchant_orders o WHERE o.document_id = l.document_id
                AND o.people_id_conciliation = l.responsible_id) AS orphan,
    l.people_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM professionals p WHERE p.people_id = l.people_id)
      AS unknown
  FROM order_lines l WHERE l.responsible_id IS NOT NULL
)
SELECT responsible_id AS merchant_id, count(*) AS lines, count(*) FILTER (WHERE orphan) AS orphan_lines,
       count(*) FILTER (WHERE people_id IS NULL) AS no_professional_lines,
       count(*) FILTER (WHERE unknown) AS unknown_professional_lines,
       coalesce(sum(coalesce(value_discount, 0)) FILTER (WHERE orphan), 0) AS orphan_value
FROM l GROUP BY 1
"""

SCAN_ORDERS_PERIOD_SQL = f"""
SELECT * FROM merchant_orders WHERE people_id_conciliation IS NOT NULL AND {_P}
"""

SCAN_COMPLETED_ORDERS_SQL = f"""
SELECT * FROM merchant_orders
WHERE people_id_conciliation IS NOT NULL AND {_O} AND status = 'PGCON'
"""

SCAN_ORDER_LINES_WITH_PROFESSIONAL_SQL = f"""
SELECT l.*, p.alias_name
FROM (SELECT * FROM order_lines WHERE responsible_id IS NOT NULL AND {_O}) l
LEFT JOIN professionals p ON p.people_id = l.people_id
"""

PAID_OUT_ORDERS_SQL = """
SELECT * FROM merchant_orders WHERE status IN ('PGCON', 'PGPAG')
"""

LINES_WITH_ORDER_STATUS_SQL = """
SELECT l.*, o.status AS order_status
FROM order_lines l LEFT JOIN merchant_orders o
  ON o.document_id = l.document_id AND o.people_id_conciliation = l.responsible_id
"""

COMPLETED_ORDER_LINES_SQL = """
SELECT l.* FROM order_lines l JOIN merchant_orders o
  ON o.document_id = l.document_id AND o.people_id_conciliation = l.responsible_id
WHERE o.status = 'PGCON'
"""

REVENUE_RANKING_TEXT_SQL = f"""
WITH r AS ({REVENUE_RANKINGS_SQL})
SELECT *,
  CASE WHEN revenue >= 1000000
         THEN 'R$ ' || replace(format('{{:,.2f}}', round_even(revenue / 1000000, 2)), ',', '.') || ' Mi'
       WHEN revenue >= 1000
         THEN 'R$ ' || replace(format('{{:,}}', CAST(round_even(revenue / 1000, 0) AS BIGINT)), ',', '.') || ' Mil'
       ELSE 'R$ ' || replace(format('{{:,}}', CAST(round_even(revenue, 0) AS BIGINT)), ',', '.') END
    AS value_text
FROM r
"""

RECEIVABLES_AGING_SQL = """
WITH o AS (
  SELECT people_id_conciliation AS merchant_id,
         CAST(min(created_at_gmt_minus_3) FILTER (WHERE status = 'PGPAG') AS DATE) AS day,
         coalesce(min(value_pending) FILTER (WHERE status = 'PGPAG'), 0) AS pending
  FROM (SELECT *, row_number() OVER () AS row FROM merchant_orders)
  WHERE people_id_conciliation IS NOT NULL
  GROUP BY people_id_conciliation, document_id, CASE WHEN document_id IS NULL THEN row END
  HAVING bool_or(status = 'PGPAG') AND NOT coalesce(bool_or(status = 'PGCON'), false)
), a AS (SELECT *, DATE '2024-12-31' - day AS age FROM o WHERE day <= DATE '2024-12-31')
SELECT merchant_id, count(*) AS open_orders,
       coalesce(sum(pending) FILTER (WHERE age <= 30), 0) AS pending_0_30,
       coalesce(sum(pending) FILTER (WHERE age BETWEEN 31 AND 60), 0) AS pending_31_60,
       coalesce(sum(pending) FILTER (WHERE age BETWEEN 61 AND 90), 0) AS pending_61_90,
       coalesce(sum(pending) FILTER (WHERE age > 90), 0) AS pending_over_90,
       sum(pending) AS pending_total
FROM a GROUP BY merchant_id
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH i AS (
  SELECT DISTINCT l.responsible_id AS merchant_id, l.document_id, l.description AS product
  FROM order_lines l JOIN merchant_orders o
    ON o.people_id_conciliation = l.responsible_id AND o.document_id = l.document_id
  WHERE o.status = 'PGCON' AND l.description IS NOT NULL
), n AS (SELECT merchant_id, count(DISTINCT document_id) AS n FROM i GROUP BY ALL
), c AS (SELECT merchant_id, product, count(*) AS orders FROM i GROUP BY ALL
), p AS (
  SELECT a.merchant_id, a.product AS product_a, b.product AS product_b, count(*) AS orders_both
  FROM i a JOIN i b ON a.merchant_id = b.merchant_id AND a.document_id = b.document_id
    AND a.product < b.product
  GROUP BY ALL
)
SELECT p.*, a.orders AS orders_a, b.orders AS orders_b,
       CAST(orders_both * n AS DOUBLE) / (a.orders * b.orders) AS lift
FROM p JOIN n USING (merchant_id)
JOIN c a ON a.merchant_id = p.merchant_id AND a.product = product_a
JOIN c b ON b.merchant_id = p.merchant_id AND b.product = product_b
"""

PRODUCT_NAME_CATALOGUE_SQL = """
WITH s AS (
  SELECT responsible_id AS merchant_id, description, count(*) AS lines,
         upper(trim(regexp_replace(nfc_normalize(description), '\\s+', ' ', 'g'))) AS key
  FROM order_lines WHERE responsible_id IS NOT NULL AND description IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, sum(lines) OVER p AS product_lines,
         first_value(description) OVER (p ORDER BY lines DESC, description) AS product
  FROM s WHERE key <> '' WINDOW p AS (PARTITION BY merchant_id, key)
)
SELECT merchant_id, description, product, lines, product_lines FROM r
"""
