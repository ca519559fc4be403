"""Order value (GMV) and payment value (TPV) against monthly targets, month and year to date.

Every merchant and month comes out of one plan:

1. ``monthly_actuals`` reduces orders, main-seller transactions and targets to one row per
   (merchant, month) each, and merges them with a union and a second aggregate instead of
   full outer joins. A month with only a target, or only a TPV target, still gets a row.
2. ``with_year_to_date`` runs running-sum windows over those monthly rows (a few dozen per
   merchant), so nothing row-level is ever windowed.
3. ``kpi_scorecard`` keeps the months holding a GMV target whose year has both an order and
   a main-seller transaction, and derives the attainments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.expressions import (
    MONEY_SUM,
    attainment,
    count_where,
    has_merchant_and_time,
    is_main_seller,
    month_of,
    sum_money,
)


def _zero_count():
    return F.lit(0).cast(T.LongType())


def _zero_sum():
    return F.lit(0).cast(MONEY_SUM)


def _no_target():
    return F.lit(None).cast(T.DoubleType())


def monthly_actuals(
    orders: DataFrame,
    transactions: DataFrame,
    targets: DataFrame,
    order_basis: Column | None = None,
    payment_basis: Column | None = None,
) -> DataFrame:
    """One row per merchant and month with an order, a main-seller transaction or a target.

    ``gmv_*`` count and sum order rows (``total_amount``), ``tpv_*`` main-seller rows
    (``amount``), all statuses unless ``order_basis`` / ``payment_basis`` narrow them. The
    ``gate_*`` columns always count rows of any status. Targets stay null where a month has
    none, so callers can tell "no target" from a target of 0.
    """
    ob = order_basis if order_basis is not None else F.lit(True)
    pb = payment_basis if payment_basis is not None else F.lit(True)
    order_side = (
        orders.where(has_merchant_and_time())
        .groupBy("merchant_id", month_of().alias("month"))
        .agg(
            count_where(ob).alias("gmv_orders"),
            sum_money("total_amount", ob).alias("gmv_actual"),
            _no_target().alias("gmv_target"),
            _zero_count().alias("tpv_count"),
            _zero_sum().alias("tpv_actual"),
            _no_target().alias("tpv_target"),
            F.count("*").alias("gate_orders"),
            _zero_count().alias("gate_payments"),
        )
    )
    payment_side = (
        transactions.where(has_merchant_and_time() & is_main_seller())
        .groupBy("merchant_id", month_of().alias("month"))
        .agg(
            _zero_count().alias("gmv_orders"),
            _zero_sum().alias("gmv_actual"),
            _no_target().alias("gmv_target"),
            count_where(pb).alias("tpv_count"),
            sum_money("amount", pb).alias("tpv_actual"),
            _no_target().alias("tpv_target"),
            _zero_count().alias("gate_orders"),
            F.count("*").alias("gate_payments"),
        )
    )
    target_side = targets.groupBy("merchant_id", "month").agg(
        _zero_count().alias("gmv_orders"),
        _zero_sum().alias("gmv_actual"),
        F.max(F.when(F.col("metric") == "GMV", F.col("target"))).alias("gmv_target"),
        _zero_count().alias("tpv_count"),
        _zero_sum().alias("tpv_actual"),
        F.max(F.when(F.col("metric") == "TPV", F.col("target"))).alias("tpv_target"),
        _zero_count().alias("gate_orders"),
        _zero_count().alias("gate_payments"),
    )
    merged = order_side.unionByName(payment_side).unionByName(target_side)
    return merged.groupBy("merchant_id", "month").agg(
        F.sum("gmv_orders").cast(T.LongType()).alias("gmv_orders"),
        F.sum("gmv_actual").cast(MONEY_SUM).alias("gmv_actual"),
        F.max("gmv_target").alias("gmv_target"),
        F.sum("tpv_count").cast(T.LongType()).alias("tpv_count"),
        F.sum("tpv_actual").cast(MONEY_SUM).alias("tpv_actual"),
        F.max("tpv_target").alias("tpv_target"),
        F.sum("gate_orders").cast(T.LongType()).alias("gate_orders"),
        F.sum("gate_payments").cast(T.LongType()).alias("gate_payments"),
    )


def actuals_vs_targets(monthly: DataFrame) -> DataFrame:
    """Monthly counts and values beside both monthly targets, 0 where anything is missing."""
    return monthly.select(
        "merchant_id",
        "month",
        "gmv_orders",
        "gmv_actual",
        F.coalesce("gmv_target", F.lit(0.0)).alias("gmv_target"),
        "tpv_count",
        "tpv_actual",
        F.coalesce("tpv_target", F.lit(0.0)).alias("tpv_target"),
    )


def with_year_to_date(monthly: DataFrame, reset_targets_yearly: bool = False) -> DataFrame:
    """Adds year-to-date actuals (restarting each January) and cumulative targets.

    Cumulative targets never restart unless ``reset_targets_yearly``; a month without sales
    still carries every sum forward.
    """
    ytd = (
        Window.partitionBy("merchant_id", F.year("month"))
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    target_keys = ["merchant_id"] + ([F.year("month")] if reset_targets_yearly else [])
    cum = Window.partitionBy(*target_keys).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    year_all = Window.partitionBy("merchant_id", F.year("month"))
    return monthly.select(
        "*",
        F.sum("gmv_orders").over(ytd).cast(T.LongType()).alias("gmv_ytd_orders"),
        F.sum("gmv_actual").over(ytd).cast(MONEY_SUM).alias("gmv_ytd_actual"),
        F.sum(F.coalesce("gmv_target", F.lit(0.0))).over(cum).alias("gmv_cum_target"),
        F.sum("tpv_count").over(ytd).cast(T.LongType()).alias("tpv_ytd_count"),
        F.sum("tpv_actual").over(ytd).cast(MONEY_SUM).alias("tpv_ytd_actual"),
        F.sum(F.coalesce("tpv_target", F.lit(0.0))).over(cum).alias("tpv_cum_target"),
        (
            (F.sum("gate_orders").over(year_all) > 0) & (F.sum("gate_payments").over(year_all) > 0)
        ).alias("year_has_activity"),
    )


def kpi_scorecard(
    monthly: DataFrame, kpi_merchants: DataFrame, reset_targets_yearly: bool = False
) -> DataFrame:
    """The 16 KPI figures per KPI-enabled merchant and GMV-target month.

    Windows run over every month with an actual or a target, and only then are the rows cut
    to GMV-target months whose year had orders and main-seller transactions.
    """
    scoped = monthly.join(kpi_merchants, "merchant_id", "left_semi")
    ytd = with_year_to_date(scoped, reset_targets_yearly)
    rows = ytd.where(F.col("gmv_target").isNotNull() & F.col("year_has_activity"))
    gmv_t = F.coalesce("gmv_target", F.lit(0.0))
    tpv_t = F.coalesce("tpv_target", F.lit(0.0))
    return rows.select(
        "merchant_id",
        "month",
        F.col("gmv_orders").alias("gmv_month_orders"),
        gmv_t.alias("gmv_month_target"),
        F.col("gmv_actual").alias("gmv_month_actual"),
        attainment(F.col("gmv_actual"), gmv_t).alias("gmv_month_attainment"),
        F.col("gmv_ytd_orders"),
        F.col("gmv_cum_target").alias("gmv_ytd_target"),
        F.col("gmv_ytd_actual"),
        attainment(F.col("gmv_ytd_actual"), F.col("gmv_cum_target")).alias("gmv_ytd_attainment"),
        F.col("tpv_count").alias("tpv_month_count"),
        tpv_t.alias("tpv_month_target"),
        F.col("tpv_actual").alias("tpv_month_actual"),
        attainment(F.col("tpv_actual"), tpv_t).alias("tpv_month_attainment"),
        F.col("tpv_ytd_count"),
        F.col("tpv_cum_target").alias("tpv_ytd_target"),
        F.col("tpv_ytd_actual"),
        attainment(F.col("tpv_ytd_actual"), F.col("tpv_cum_target")).alias("tpv_ytd_attainment"),
    )


def attainment_alerts(scorecard: DataFrame, month, threshold: float = 80.0) -> DataFrame:
    """Scorecard rows of ``month`` that missed ``threshold`` percent of a GMV or TPV target."""
    gmv_missed = (F.col("gmv_month_target") > 0) & (F.col("gmv_month_attainment") < threshold)
    tpv_missed = (F.col("tpv_month_target") > 0) & (F.col("tpv_month_attainment") < threshold)
    return (
        scorecard.where((F.col("month") == F.lit(month)) & (gmv_missed | tpv_missed))
        .select(
            "merchant_id",
            "gmv_month_attainment",
            "tpv_month_attainment",
            gmv_missed.alias("gmv_missed"),
            tpv_missed.alias("tpv_missed"),
        )
    )
