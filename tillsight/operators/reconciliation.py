"""Reports that put order figures beside payment figures.

Each side is reduced to one row per key with its own partial aggregate, then the sides are
stacked with ``unionByName`` and summed once more. That replaces a full outer join: no side's
rows are ever shuffled whole, and a key present on one side only still gets a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.expressions import (
    CHARGEBACK,
    MONEY_SUM,
    ORDER_COMPLETED,
    ORDER_PARTLY_PAID,
    REFUNDED,
    count_where,
    day_of,
    has_merchant_and_time,
    is_approved,
    is_main_seller,
    ratio,
    sum_money,
)
from tillsight.functions.periods import Period, in_period, ntz, within, year_period



def _zc():
    return F.lit(0).cast(T.LongType())


def _zs():
    return F.lit(0).cast(MONEY_SUM)


def order_payment_reconciliation_daily(orders: DataFrame, transactions: DataFrame) -> DataFrame:
    """Order value beside approved payment value per merchant and day, with the gap."""
    order_side = (
        orders.where(has_merchant_and_time())
        .groupBy("merchant_id", day_of().alias("day"))
        .agg(
            F.count("*").alias("orders"),
            sum_money("total_amount").alias("gmv"),
            _zc().alias("payments"),
            _zs().alias("approved_amount"),
        )
    )
    payment_side = (
        transactions.where(has_merchant_and_time() & is_approved())
        .groupBy("merchant_id", day_of().alias("day"))
        .agg(
            _zc().alias("orders"),
            _zs().alias("gmv"),
            F.count("*").alias("payments"),
            sum_money("amount").alias("approved_amount"),
        )
    )
    return (
        order_side.unionByName(payment_side)
        .groupBy("merchant_id", "day")
        .agg(
            F.sum("orders").cast(T.LongType()).alias("orders"),
            F.sum("gmv").cast(MONEY_SUM).alias("gmv"),
            F.sum("payments").cast(T.LongType()).alias("payments"),
            F.sum("approved_amount").cast(MONEY_SUM).alias("approved_amount"),
        )
        .withColumn("gap", F.col("gmv") - F.col("approved_amount"))
    )


def merchant_annual_statement(transactions: DataFrame, orders: DataFrame, year: int) -> DataFrame:
    """One line per merchant active in ``year``: sales, refunds, chargebacks, orders and payouts."""
    year_span = year_period(year)
    status = F.col("status")
    payment_side = (
        within(transactions, year_span)
        .where(has_merchant_and_time() & is_main_seller())
        .groupBy("merchant_id")
        .agg(
            count_where(is_approved()).alias("approved_count"),
            sum_money("amount", is_approved()).alias("approved_amount"),
            sum_money("amount", status == REFUNDED).alias("refunded_amount"),
            sum_money("amount", status == CHARGEBACK).alias("chargeback_amount"),
            _zc().alias("orders"),
            _zs().alias("gmv"),
            _zs().alias("completed_value"),
            _zs().alias("payout_total"),
        )
    )
    order_side = (
        within(orders, year_span)
        .where(has_merchant_and_time())
        .groupBy("merchant_id")
        .agg(
            _zc().alias("approved_count"),
            _zs().alias("approved_amount"),
            _zs().alias("refunded_amount"),
            _zs().alias("chargeback_amount"),
            F.count("*").alias("orders"),
            sum_money("total_amount").alias("gmv"),
            sum_money("value", status == ORDER_COMPLETED).alias("completed_value"),
            sum_money("total_split", status.isin(ORDER_COMPLETED, ORDER_PARTLY_PAID)).alias(
                "payout_total"
            ),
        )
    )
    counts = {"approved_count", "orders"}
    cols = [
        "approved_count",
        "approved_amount",
        "refunded_amount",
        "chargeback_amount",
        "orders",
        "gmv",
        "completed_value",
        "payout_total",
    ]
    return (
        payment_side.unionByName(order_side)
        .groupBy("merchant_id")
        .agg(
            *[
                F.sum(c).cast(T.LongType() if c in counts else MONEY_SUM).alias(c)
                for c in cols
            ]
        )
    )


def merchant_health_scorecard(transactions: DataFrame, orders: DataFrame, window: Period) -> DataFrame:
    """Account-manager view of each merchant over ``window``: sales, losses, order completion.

    Merchants with a main-seller payment or an order in the window get a row. Rates are null
    when their base is 0; ``days_since_last_sale`` counts from the window's last day and is
    null without an approved sale in the window.
    """
    status = F.col("status")
    payment_side = (
        within(transactions, window)
        .where(has_merchant_and_time() & is_main_seller())
        .groupBy("merchant_id")
        .agg(
            count_where(is_approved()).alias("approved_count"),
            sum_money("amount", is_approved()).alias("approved_amount"),
            sum_money("amount", status == REFUNDED).alias("refunded_amount"),
            sum_money("amount", status == CHARGEBACK).alias("chargeback_amount"),
            F.max(F.when(is_approved(), F.col("created_at"))).alias("last_sale"),
            _zc().alias("orders"),
            _zc().alias("completed_orders"),
        )
    )
    order_side = (
        within(orders, window)
        .where(has_merchant_and_time())
        .groupBy("merchant_id")
        .agg(
            _zc().alias("approved_count"),
            _zs().alias("approved_amount"),
            _zs().alias("refunded_amount"),
            _zs().alias("chargeback_amount"),
            F.lit(None).cast(T.TimestampNTZType()).alias("last_sale"),
            F.count("*").alias("orders"),
            count_where(status == ORDER_COMPLETED).alias("completed_orders"),
        )
    )
    merged = payment_side.unionByName(order_side).groupBy("merchant_id").agg(
        F.sum("approved_count").cast(T.LongType()).alias("approved_count"),
        F.sum("approved_amount").cast(MONEY_SUM).alias("approved_amount"),
        F.sum("refunded_amount").cast(MONEY_SUM).alias("refunded_amount"),
        F.sum("chargeback_amount").cast(MONEY_SUM).alias("chargeback_amount"),
        F.max("last_sale").alias("last_sale"),
        F.sum("orders").cast(T.LongType()).alias("orders"),
        F.sum("completed_orders").cast(T.LongType()).alias("completed_orders"),
    )
    return merged.select(
        "merchant_id",
        "approved_count",
        "approved_amount",
        "refunded_amount",
        "chargeback_amount",
        ratio(F.col("refunded_amount"), F.col("approved_amount")).alias("refund_rate"),
        ratio(F.col("chargeback_amount"), F.col("approved_amount")).alias("chargeback_rate"),
        "orders",
        "completed_orders",
        ratio(F.col("completed_orders"), F.col("orders")).alias("completion_rate"),
        "last_sale",
        F.datediff(F.lit(window.end), F.to_date("last_sale")).alias("days_since_last_sale"),
    )


def merchant_health_with_targets(
    transactions: DataFrame, orders: DataFrame, scorecard: DataFrame, window: Period
) -> DataFrame:
    """Each merchant's sales, losses, order completion and silence, with its target attainment.

    Every merchant with a main-seller payment or an order up to the window's last day has a row,
    however long ago that was; the amounts cover ``window``. ``scorecard`` holds at most one KPI row
    per merchant (:func:`tillsight.operators.kpi.kpi_scorecard`); merchants without one have null
    attainments. ``days_since_last_sale`` is null for merchants that never sold.
    """
    inside, status = in_period(window), F.col("status")
    known = has_merchant_and_time() & (F.col("created_at") < ntz(window.end_exclusive))
    payment_side = (
        transactions.where(known & is_main_seller())
        .groupBy("merchant_id")
        .agg(
            count_where(inside & is_approved()).alias("approved_count"),
            sum_money("amount", inside & is_approved()).alias("approved_amount"),
            sum_money("amount", inside & (status == REFUNDED)).alias("refunded_amount"),
            sum_money("amount", inside & (status == CHARGEBACK)).alias("chargeback_amount"),
            F.max(F.when(is_approved(), F.col("created_at"))).alias("last_sale"),
        )
    )
    order_side = (
        orders.where(known)
        .groupBy("merchant_id")
        .agg(
            count_where(inside).alias("orders"),
            count_where(inside & (status == ORDER_COMPLETED)).alias("completed_orders"),
        )
    )
    attained = scorecard.select(
        "merchant_id",
        F.col("gmv_month_attainment").alias("gmv_attainment"),
        F.col("tpv_month_attainment").alias("tpv_attainment"),
    )
    # Both sides have one row per merchant by now, so joining them moves little.
    merged = payment_side.join(order_side, "merchant_id", "full").join(attained, "merchant_id", "left")
    money = lambda name: F.coalesce(name, _zs()).alias(name)
    return merged.select(
        "merchant_id",
        F.coalesce("approved_count", _zc()).alias("approved_count"),
        money("approved_amount"),
        money("refunded_amount"),
        money("chargeback_amount"),
        ratio(F.col("refunded_amount"), F.col("approved_amount")).alias("refund_rate"),
        ratio(F.col("chargeback_amount"), F.col("approved_amount")).alias("chargeback_rate"),
        ratio(F.col("completed_orders"), F.col("orders")).alias("completion_rate"),
        F.datediff(F.lit(window.end), F.to_date("last_sale")).alias("days_since_last_sale"),
        "gmv_attainment",
        "tpv_attainment",
    )
