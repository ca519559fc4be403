"""One merchant's dashboard for dates chosen when it runs, as a list of figures."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.expressions import flag_enabled, is_main_seller
from tillsight.functions.periods import (
    MAX_ORDER_PERIOD_DAYS,
    MAX_SALES_PERIOD_DAYS,
    calendar_period,
    resolve_period,
    within,
)
from tillsight.operators import kpi, orders, sales
from tillsight.operators.targets import flatten_targets, target_month_menu
from tillsight.plans.calendar import CLOSE_2024
from tillsight.sources import Tables, load_tables

Dates = tuple[date | None, date | None]


def _as_figures(report: DataFrame, name: str) -> DataFrame:
    """One row for each figure of a report: its column's name and its value as a double."""
    figures = [c for c in report.columns if c not in ("merchant_id", "month")]
    rows = [F.struct(F.lit(c).alias("figure"), F.col(c).cast("double").alias("value")) for c in figures]
    return report.select("merchant_id", F.lit(name).alias("report"), F.inline(F.array(*rows)))


def busiest_merchant(t: Tables) -> str | None:
    """Of the merchants with all reports enabled, the one with the most main-seller payments."""
    enabled = t.profiles.where(flag_enabled("kpi_control") & flag_enabled("order_control"))
    payments = t.transactions.where(is_main_seller()).groupBy("merchant_id").agg(F.count("*").alias("n"))
    first = (
        enabled.select("merchant_id")
        .join(payments, "merchant_id", "left")
        .orderBy(F.coalesce("n", F.lit(0)).desc(), "merchant_id")
        .first()
    )
    return first.merchant_id if first else None


def merchant_dashboard(
    t: Tables,
    merchant: str,
    today: date,
    sales_dates: Dates = (None, None),
    order_dates: Dates = (None, None),
) -> DataFrame:
    """Every figure of the reports that ``merchant`` has enabled: report, figure and value.

    Without both of its dates a report covers the month to date. Periods that end before they
    start or after ``today``, or that are too long for their report, are rejected. KPIs are those
    of the month that the merchant's target menu shows by default. Merchant and dates reach every
    scan; the figures are those of the same reports run for all merchants.
    """
    sales_period = resolve_period(*sales_dates, today, MAX_SALES_PERIOD_DAYS)
    order_period = resolve_period(*order_dates, today, MAX_ORDER_PERIOD_DAYS)
    own = t.for_merchants([merchant])
    figures = _as_figures(sales.sales_summary(own.transactions, own.orders, sales_period), "sales")
    summary = orders.order_summary(own.orders, order_period, orders.order_enabled_merchants(own.profiles))
    figures = figures.unionByName(_as_figures(summary, "orders"))
    targets = flatten_targets(own.profiles)
    shown = target_month_menu(targets, today).where("is_default").first()
    if shown is None:
        return figures
    # Year-to-date figures restart each January, so one year of rows is enough.
    year = calendar_period(shown.month, "year")
    monthly = kpi.monthly_actuals(within(own.orders, year), within(own.transactions, year), targets)
    # Targets only exist for merchants with KPIs enabled.
    scorecard = kpi.kpi_scorecard(monthly, targets.select("merchant_id"))
    month = scorecard.where(F.col("month") == F.lit(shown.month))
    return figures.unionByName(_as_figures(month, "kpi"))


def single_merchant_dashboard(
    spark: SparkSession,
    tables_dir: str,
    merchant: str | None = None,
    start: date | None = None,
    end: date | None = None,
    today: date = CLOSE_2024.today,
) -> DataFrame:
    """A merchant's dashboard as it opens; by default that of the busiest merchant with all reports."""
    t = load_tables(spark, tables_dir)
    chosen = merchant if merchant is not None else busiest_merchant(t)
    return merchant_dashboard(t, chosen or "", today, (start, end), (start, end))
