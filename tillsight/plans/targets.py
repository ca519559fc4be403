"""Target and KPI reports over a warehouse snapshot."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.expressions import APPROVED, ORDER_COMPLETED, flag_enabled
from tillsight.functions.formatting import attainment_text, brl_currency, count_text
from tillsight.functions.periods import within, year_period
from tillsight.operators import kpi, reconciliation
from tillsight.operators import targets as tg
from tillsight.plans.calendar import CLOSE_2024, ReportCalendar
from tillsight.plans.sales import BRL_TEXT_SQL, COUNT_TEXT_SQL
from tillsight.sources import Tables, load_tables


def merchant_targets_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly targets of KPI-enabled merchants, one row per merchant, metric and month."""
    return tg.flatten_targets(load_tables(spark, tables_dir).profiles)


def target_entry_audit(spark, tables_dir) -> DataFrame:
    """Per profile, target entries used, malformed, empty or overridden."""
    return tg.target_entry_audit(load_tables(spark, tables_dir).profiles)


def cumulative_targets_yearly_reset(spark, tables_dir) -> DataFrame:
    """Targets accumulated within each calendar year, per merchant and metric."""
    targets = tg.flatten_targets(load_tables(spark, tables_dir).profiles)
    return tg.cumulative_targets(targets, reset_yearly=True)


def target_month_menu(spark, tables_dir, calendar: ReportCalendar = CLOSE_2024) -> DataFrame:
    """GMV target months per KPI merchant, newest first, with the default month marked."""
    targets = tg.flatten_targets(load_tables(spark, tables_dir).profiles)
    return tg.target_month_menu(targets, calendar.today)


def _monthly(t: Tables, completed_basis: bool = False) -> DataFrame:
    targets = tg.flatten_targets(t.profiles)
    if completed_basis:
        return kpi.monthly_actuals(
            t.orders,
            t.transactions,
            targets,
            order_basis=F.col("status") == ORDER_COMPLETED,
            payment_basis=F.col("status") == APPROVED,
        )
    return kpi.monthly_actuals(t.orders, t.transactions, targets)


def _kpi_merchants(t: Tables) -> DataFrame:
    return t.profiles.where(flag_enabled("kpi_control")).select("merchant_id")


def monthly_actuals_vs_targets(spark, tables_dir) -> DataFrame:
    """Order and payment counts and values per merchant and month beside both monthly targets."""
    return kpi.actuals_vs_targets(_monthly(load_tables(spark, tables_dir)))


def monthly_ytd_actuals(spark, tables_dir) -> DataFrame:
    """Year-to-date order and payment figures with cumulative targets, per merchant and month."""
    ytd = kpi.with_year_to_date(_monthly(load_tables(spark, tables_dir)))
    return ytd.select(
        "merchant_id",
        "month",
        "gmv_ytd_orders",
        "gmv_ytd_actual",
        F.col("gmv_cum_target"),
        "tpv_ytd_count",
        "tpv_ytd_actual",
        F.col("tpv_cum_target"),
    )


def kpi_scorecard_report(spark, tables_dir) -> DataFrame:
    """GMV and TPV against targets per KPI merchant and GMV-target month, month and year to date."""
    t = load_tables(spark, tables_dir)
    return kpi.kpi_scorecard(_monthly(t), _kpi_merchants(t))


def kpi_scorecard_text(spark, tables_dir) -> DataFrame:
    """The KPI scorecard as merchants see it: counts, amounts in reais and percentages as text."""
    texts = []
    for name, count in (
        ("gmv_month", "orders"), ("gmv_ytd", "orders"), ("tpv_month", "count"), ("tpv_ytd", "count")
    ):
        actual, target = f"{name}_actual", f"{name}_target"
        texts += [
            count_text(f"{name}_{count}").alias(f"{name}_{count}_text"),
            brl_currency(target).alias(f"{target}_text"),
            brl_currency(actual).alias(f"{actual}_text"),
            attainment_text(actual, target).alias(f"{name}_attainment_text"),
        ]
    return kpi_scorecard_report(spark, tables_dir).select("merchant_id", "month", *texts)


def kpi_scorecard_completed_basis(spark, tables_dir) -> DataFrame:
    """The scorecard with GMV from completed orders and TPV from approved payments only."""
    t = load_tables(spark, tables_dir)
    return kpi.kpi_scorecard(_monthly(t, completed_basis=True), _kpi_merchants(t))


def kpi_scorecard_yearly_targets(spark, tables_dir) -> DataFrame:
    """The scorecard with year-to-date targets restarting each January."""
    t = load_tables(spark, tables_dir)
    return kpi.kpi_scorecard(_monthly(t), _kpi_merchants(t), reset_targets_yearly=True)


def kpi_attainment_alerts(spark, tables_dir, calendar: ReportCalendar = CLOSE_2024) -> DataFrame:
    """KPI merchants that missed 80% of a monthly GMV or TPV target in the alert month.

    Whether a month counts depends on its own year only, so no other year is read.
    """
    t = load_tables(spark, tables_dir)
    year = year_period(calendar.alert_month.year)
    monthly = kpi.monthly_actuals(
        within(t.orders, year), within(t.transactions, year), tg.flatten_targets(t.profiles)
    )
    scorecard = kpi.kpi_scorecard(monthly, _kpi_merchants(t))
    return kpi.attainment_alerts(scorecard, calendar.alert_month)


def _scorecard_of(t: Tables, month: date) -> DataFrame:
    """The KPI scorecard's rows of one month.

    Whether a month counts depends on its own year only, so no other year is read.
    """
    year = year_period(month.year)
    monthly = kpi.monthly_actuals(
        within(t.orders, year), within(t.transactions, year), tg.flatten_targets(t.profiles)
    )
    return kpi.kpi_scorecard(monthly, _kpi_merchants(t)).where(F.col("month") == F.lit(month))


def merchant_health_scorecard_targets(
    spark, tables_dir, calendar: ReportCalendar = CLOSE_2024
) -> DataFrame:
    """Every merchant's health over the 90 days up to the year's end, with its last month's targets.

    For account managers: who sells less, refunds more, went silent or misses its targets.
    """
    t = load_tables(spark, tables_dir)
    closing = replace(calendar, today=calendar.closing_day)
    return reconciliation.merchant_health_with_targets(
        t.transactions, t.orders, _scorecard_of(t, closing.today.replace(day=1)), closing.health_window()
    )


# Reference SQL (DuckDB dialect, over the raw views under their warehouse names) stating
# what each report returns for the 2024 close calendar; the tests compare the plans with it.

_TARGET_ENTRIES = """
k AS (SELECT people_id, kpi_control, kpis[1] AS k1 FROM merchant_profiles),
lists AS (
  SELECT people_id, kpi_control, 'GMV' AS metric, k1.GMV AS maps FROM k
  UNION ALL SELECT people_id, kpi_control, 'TPV', k1.TPV FROM k
),
maps AS (
  SELECT people_id, kpi_control, metric, maps, unnest(generate_series(1, len(maps))) AS li
  FROM lists WHERE maps IS NOT NULL
),
ent AS (
  SELECT people_id, kpi_control, metric, li, map_entries(maps[li]) AS es,
         unnest(generate_series(1, len(map_entries(maps[li])))) AS kj
  FROM maps WHERE maps[li] IS NOT NULL
),
e AS (
  SELECT people_id AS merchant_id, kpi_control, metric, li, kj, es[kj].key AS k, es[kj].value AS v,
         CASE WHEN regexp_full_match(es[kj].key, '(0?[1-9]|1[0-2])/[0-9]{4}')
              THEN make_date(CAST(split_part(es[kj].key, '/', 2) AS INTEGER),
                             CAST(split_part(es[kj].key, '/', 1) AS INTEGER), 1) END AS month
  FROM ent
),
targets AS (
  SELECT merchant_id, metric, month, arg_max(v, li * 1000000 + kj) AS target
  FROM e WHERE kpi_control = 'S' AND month IS NOT NULL AND v IS NOT NULL GROUP BY ALL
)"""

MERCHANT_TARGETS_TABLE_SQL = f"""
WITH {_TARGET_ENTRIES}
SELECT * FROM targets
"""

TARGET_ENTRY_AUDIT_SQL = f"""
WITH {_TARGET_ENTRIES},
f AS (
  SELECT merchant_id, month IS NULL AS bad, month IS NOT NULL AND v IS NULL AS nul,
         month IS NOT NULL AND v IS NOT NULL AND EXISTS (
           SELECT 1 FROM e e2 WHERE e2.merchant_id = e.merchant_id AND e2.metric = e.metric
             AND e2.month = e.month AND e2.v IS NOT NULL
             AND (e2.li > e.li OR (e2.li = e.li AND e2.kj > e.kj))) AS over
  FROM e
), c AS (
  SELECT merchant_id, count(*) AS entries, count(*) FILTER (WHERE bad) AS bad_key,
         count(*) FILTER (WHERE nul) AS null_target, count(*) FILTER (WHERE over) AS overridden
  FROM f GROUP BY 1
)
SELECT p.people_id AS merchant_id, coalesce(p.kpi_control = 'S', false) AS kpi_enabled,
       coalesce(entries, 0) AS entries, coalesce(bad_key, 0) AS bad_key,
       coalesce(null_target, 0) AS null_target, coalesce(overridden, 0) AS overridden,
       coalesce(entries, 0) - coalesce(bad_key, 0) - coalesce(null_target, 0) - coalesce(overridden, 0)
         AS used
FROM merchant_profiles p LEFT JOIN c ON c.merchant_id = p.people_id
"""

CUMULATIVE_TARGETS_YEARLY_RESET_SQL = f"""
WITH {_TARGET_ENTRIES}
SELECT *, sum(target) OVER (PARTITION BY merchant_id, metric, year(month) ORDER BY month
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_target
FROM targets
"""

TARGET_MONTH_MENU_SQL = f"""
WITH {_TARGET_ENTRIES},
g AS (
  SELECT merchant_id, month,
         CAST(row_number() OVER (PARTITION BY merchant_id ORDER BY month DESC) AS INTEGER) AS position,
         bool_or(month = DATE '2024-12-01') OVER (PARTITION BY merchant_id) AS has_current
  FROM targets WHERE metric = 'GMV'
)
SELECT merchant_id, month, position,
       CASE WHEN has_current THEN month = DATE '2024-12-01' ELSE position = 1 END AS is_default
FROM g
"""

_MONTHLY = """
o AS (
  SELECT people_id_conciliation AS merchant_id, CAST(date_trunc('month', created_at_gmt_minus_3) AS DATE) AS month,
         count(*) FILTER (WHERE {ob}) AS gmv_orders,
         coalesce(sum(coalesce(total_amount, 0)) FILTER (WHERE {ob}), 0) AS gmv_actual,
         count(*) AS gate_orders
  FROM merchant_orders
  WHERE people_id_conciliation IS NOT NULL AND created_at_gmt_minus_3 IS NOT NULL GROUP BY ALL
),
t AS (
  SELECT people_id_conciliation AS merchant_id, CAST(date_trunc('month', created_at_gmt_minus_3) AS DATE) AS month,
         count(*) FILTER (WHERE {pb}) AS tpv_count,
         coalesce(sum(coalesce(amount, 0)) FILTER (WHERE {pb}), 0) AS tpv_actual,
         count(*) AS gate_payments
  FROM transaction_splits
  WHERE seller_principal = 'S' AND people_id_conciliation IS NOT NULL AND created_at_gmt_minus_3 IS NOT NULL
  GROUP BY ALL
),
g AS (
  SELECT merchant_id, month, max(target) FILTER (WHERE metric = 'GMV') AS gmv_target,
         max(target) FILTER (WHERE metric = 'TPV') AS tpv_target
  FROM targets GROUP BY ALL
),
keys AS (SELECT merchant_id, month FROM o UNION SELECT merchant_id, month FROM t
         UNION SELECT merchant_id, month FROM g),
monthly AS (
  SELECT keys.merchant_id, keys.month,
         coalesce(o.gmv_orders, 0) AS gmv_orders, coalesce(o.gmv_actual, 0) AS gmv_actual,
         g.gmv_target, coalesce(t.tpv_count, 0) AS tpv_count, coalesce(t.tpv_actual, 0) AS tpv_actual,
         g.tpv_target, coalesce(o.gate_orders, 0) AS gate_orders, coalesce(t.gate_payments, 0) AS gate_payments
  FROM keys LEFT JOIN o USING (merchant_id, month) LEFT JOIN t USING (merchant_id, month)
  LEFT JOIN g USING (merchant_id, month)
)"""

_ALL = _MONTHLY.format(ob="true", pb="true")

MONTHLY_ACTUALS_VS_TARGETS_SQL = f"""
WITH {_TARGET_ENTRIES}, {_ALL}
SELECT merchant_id, month, gmv_orders, gmv_actual, coalesce(gmv_target, 0) AS gmv_target,
       tpv_count, tpv_actual, coalesce(tpv_target, 0) AS tpv_target
FROM monthly
"""

_YTD_WINDOWS = """
  WINDOW ytd AS (PARTITION BY merchant_id, year(month) ORDER BY month
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         cum AS (PARTITION BY merchant_id{cum_year} ORDER BY month
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         yr AS (PARTITION BY merchant_id, year(month))"""

MONTHLY_YTD_ACTUALS_SQL = f"""
WITH {_TARGET_ENTRIES}, {_ALL}
SELECT merchant_id, month, sum(gmv_orders) OVER ytd AS gmv_ytd_orders,
       sum(gmv_actual) OVER ytd AS gmv_ytd_actual,
       sum(coalesce(gmv_target, 0)) OVER cum AS gmv_cum_target,
       sum(tpv_count) OVER ytd AS tpv_ytd_count, sum(tpv_actual) OVER ytd AS tpv_ytd_actual,
       sum(coalesce(tpv_target, 0)) OVER cum AS tpv_cum_target
FROM monthly
{_YTD_WINDOWS.format(cum_year="")}
"""


def _scorecard_sql(ob: str = "true", pb: str = "true", cum_year: str = "") -> str:
    return f"""
WITH {_TARGET_ENTRIES}, {_MONTHLY.format(ob=ob, pb=pb)},
w AS (
  SELECT *, sum(gmv_orders) OVER ytd AS gmv_ytd_orders, sum(gmv_actual) OVER ytd AS gmv_ytd_actual,
         sum(coalesce(gmv_target, 0)) OVER cum AS gmv_ytd_target,
         sum(tpv_count) OVER ytd AS tpv_ytd_count, sum(tpv_actual) OVER ytd AS tpv_ytd_actual,
         sum(coalesce(tpv_target, 0)) OVER cum AS tpv_ytd_target,
         sum(gate_orders) OVER yr > 0 AND sum(gate_payments) OVER yr > 0 AS active_year
  FROM monthly
  WHERE merchant_id IN (SELECT people_id FROM merchant_profiles WHERE kpi_control = 'S')
  {_YTD_WINDOWS.format(cum_year=cum_year)}
)
SELECT merchant_id, month,
  gmv_orders AS gmv_month_orders, coalesce(gmv_target, 0) AS gmv_month_target,
  gmv_actual AS gmv_month_actual,
  CASE WHEN coalesce(gmv_target, 0) > 0 THEN 100.0 * CAST(gmv_actual AS DOUBLE) / gmv_target ELSE 0.0 END
    AS gmv_month_attainment,
  gmv_ytd_orders, gmv_ytd_target, gmv_ytd_actual,
  CASE WHEN gmv_ytd_target > 0 THEN 100.0 * CAST(gmv_ytd_actual AS DOUBLE) / gmv_ytd_target ELSE 0.0 END
    AS gmv_ytd_attainment,
  tpv_count AS tpv_month_count, coalesce(tpv_target, 0) AS tpv_month_target,
  tpv_actual AS tpv_month_actual,
  CASE WHEN coalesce(tpv_target, 0) > 0 THEN 100.0 * CAST(tpv_actual AS DOUBLE) / tpv_target ELSE 0.0 END
    AS tpv_month_attainment,
  tpv_ytd_count, tpv_ytd_target, tpv_ytd_actual,
  CASE WHEN tpv_ytd_target > 0 THEN 100.0 * CAST(tpv_ytd_actual AS DOUBLE) / tpv_ytd_target ELSE 0.0 END
    AS tpv_ytd_attainment
FROM w WHERE gmv_target IS NOT NULL AND active_year
"""


KPI_SCORECARD_REPORT_SQL = _scorecard_sql()
KPI_SCORECARD_COMPLETED_BASIS_SQL = _scorecard_sql(ob="status = 'PGCON'", pb="status = 'Aprovada'")
KPI_SCORECARD_YEARLY_TARGETS_SQL = _scorecard_sql(cum_year=", year(month)")


def _attainment_text_sql(name: str) -> str:
    """Percent text from whole numbers: hundredths of a percent, the remainder rounded half to even."""
    part = f"(abs(CAST({name}_actual * 100 AS HUGEINT)) * 100000000)"
    goal = f"CAST(round({name}_target * 1000000) AS HUGEINT)"
    whole, rest = f"({part} // {goal})", f"({part} % {goal})"
    up = f"2 * {rest} > {goal} OR (2 * {rest} = {goal} AND {whole} % 2 = 1)"
    rounded = f"({whole} + CASE WHEN {up} THEN 1 ELSE 0 END)"
    return f"""CASE WHEN {name}_target > 0
      THEN CASE WHEN {name}_actual < 0 THEN '-' ELSE '' END || CAST({rounded} // 100 AS VARCHAR)
           || '.' || lpad(CAST({rounded} % 100 AS VARCHAR), 2, '0') || '%'
      ELSE '0.00%' END AS {name}_attainment_text"""


def _scorecard_text_sql() -> str:
    texts = []
    for name, count in (
        ("gmv_month", "orders"), ("gmv_ytd", "orders"), ("tpv_month", "count"), ("tpv_ytd", "count")
    ):
        texts += [
            f"{COUNT_TEXT_SQL.format(x=f'{name}_{count}')} AS {name}_{count}_text",
            f"{BRL_TEXT_SQL.format(x=f'{name}_target')} AS {name}_target_text",
            f"{BRL_TEXT_SQL.format(x=f'{name}_actual')} AS {name}_actual_text",
            _attainment_text_sql(name),
        ]
    return f"WITH s AS ({KPI_SCORECARD_REPORT_SQL}) SELECT merchant_id, month, {', '.join(texts)} FROM s"


KPI_SCORECARD_TEXT_SQL = _scorecard_text_sql()

KPI_ATTAINMENT_ALERTS_SQL = f"""
WITH s AS ({KPI_SCORECARD_REPORT_SQL})
SELECT merchant_id, gmv_month_attainment, tpv_month_attainment,
       gmv_month_target > 0 AND gmv_month_attainment < 80 AS gmv_missed,
       tpv_month_target > 0 AND tpv_month_attainment < 80 AS tpv_missed
FROM s
WHERE month = DATE '2024-11-01'
  AND ((gmv_month_target > 0 AND gmv_month_attainment < 80)
    OR (tpv_month_target > 0 AND tpv_month_attainment < 80))
"""


MERCHANT_HEALTH_SCORECARD_TARGETS_SQL = f"""
WITH k AS ({KPI_SCORECARD_REPORT_SQL}),
p AS (
  SELECT people_id_conciliation AS merchant_id, status, coalesce(amount, 0) AS amount,
         created_at_gmt_minus_3 AS created, created_at_gmt_minus_3 >= TIMESTAMP '2024-10-03' AS recent
  FROM transaction_splits
  WHERE seller_principal = 'S' AND people_id_conciliation IS NOT NULL
    AND created_at_gmt_minus_3 < TIMESTAMP '2025-01-01'
), o AS (
  SELECT people_id_conciliation AS merchant_id, status, created_at_gmt_minus_3 >= TIMESTAMP '2024-10-03' AS recent
  FROM merchant_orders
  WHERE people_id_conciliation IS NOT NULL AND created_at_gmt_minus_3 < TIMESTAMP '2025-01-01'
), m AS (SELECT merchant_id FROM p UNION SELECT merchant_id FROM o),
ps AS (
  SELECT merchant_id, count(*) FILTER (WHERE recent AND status = 'Aprovada') AS n,
         sum(amount) FILTER (WHERE recent AND status = 'Aprovada') AS approved,
         sum(amount) FILTER (WHERE recent AND status = 'Estornada') AS refunded,
         sum(amount) FILTER (WHERE recent AND status = 'Chargeback') AS charged_back,
         max(CAST(created AS DATE)) FILTER (WHERE status = 'Aprovada') AS last_day
  FROM p GROUP BY 1
), os AS (
  SELECT merchant_id, avg(CASE WHEN status = 'PGCON' THEN 1.0 ELSE 0.0 END) AS completion_rate
  FROM o WHERE recent GROUP BY 1
)
SELECT m.merchant_id, coalesce(n, 0) AS approved_count, coalesce(approved, 0) AS approved_amount,
       coalesce(refunded, 0) AS refunded_amount, coalesce(charged_back, 0) AS chargeback_amount,
       coalesce(refunded, 0)::DOUBLE / nullif(approved, 0)::DOUBLE AS refund_rate,
       coalesce(charged_back, 0)::DOUBLE / nullif(approved, 0)::DOUBLE AS chargeback_rate,
       completion_rate, DATE '2024-12-31' - last_day AS days_since_last_sale,
       k.gmv_month_attainment AS gmv_attainment, k.tpv_month_attainment AS tpv_attainment
FROM m LEFT JOIN ps USING (merchant_id) LEFT JOIN os USING (merchant_id)
LEFT JOIN k ON k.merchant_id = m.merchant_id AND k.month = DATE '2024-12-01'
"""
