"""Where the money of payments and orders stands: split between parties, and still owed.

Both reports need facts about a whole payment or order that lie in several rows. They fold the rows
of one payment or order together first, with a partial aggregate before each shuffle, so repeated
rows of one id never gather in a task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.expressions import (
    APPROVED,
    MAIN_SELLER,
    MONEY_SUM,
    ORDER_COMPLETED,
    ORDER_PARTLY_PAID,
    SPLIT_PARTNER,
    count_where,
    month_of,
    percent,
    sum_money,
)


def split_settlement_monthly(transactions: DataFrame) -> DataFrame:
    """How approved payments divide between main seller and split partners, per merchant and month.

    ``payments`` and ``split_payments`` count payment ids, the amounts sum rows. ``orphan_rows``
    are approved partner rows whose payment has no main-seller row of that merchant anywhere in
    the table, whatever its status, month or time. Rows without a merchant are left out. A null
    payment id isn't counted as a payment and never has a main seller.

    The table is read once: rows become one per payment and month (those without a time keep a
    null month), and a payment's few months then tell whether it has a main-seller row at all.
    """
    seller = F.col("seller_principal") == MAIN_SELLER
    partner = F.col("seller_principal") == SPLIT_PARTNER
    approved = (F.col("status") == APPROVED) & F.col("created_at").isNotNull()
    by_month = (
        transactions.where(F.col("merchant_id").isNotNull() & (seller | partner))
        .groupBy("merchant_id", "transaction_id", month_of().alias("month"))
        .agg(
            F.max(seller).alias("has_seller"),
            count_where(approved & seller).alias("seller_rows"),
            count_where(approved & partner).alias("partner_rows"),
            sum_money("amount", approved & seller).alias("seller_amount"),
            sum_money("amount", approved & partner).alias("partner_amount"),
        )
    )
    figures = ["month", "seller_rows", "partner_rows", "seller_amount", "partner_amount"]
    payments = by_month.groupBy("merchant_id", "transaction_id").agg(
        (F.max("has_seller") & F.col("transaction_id").isNotNull()).alias("has_seller"),
        F.collect_list(F.struct(*figures)).alias("months"),
    )
    known = F.col("transaction_id").isNotNull()
    return (
        payments.select("merchant_id", "transaction_id", "has_seller", F.inline("months"))
        .where(F.col("seller_rows") + F.col("partner_rows") > 0)
        .groupBy("merchant_id", "month")
        .agg(
            count_where(known).alias("payments"),
            count_where(known & (F.col("partner_rows") > 0)).alias("split_payments"),
            F.sum("seller_amount").cast(MONEY_SUM).alias("seller_amount"),
            F.sum("partner_amount").cast(MONEY_SUM).alias("partner_amount"),
            F.sum(F.when(F.col("has_seller"), 0).otherwise(F.col("partner_rows"))).alias("orphan_rows"),
        )
        .select(
            "merchant_id",
            "month",
            "payments",
            "split_payments",
            "seller_amount",
            "partner_amount",
            percent(
                F.col("partner_amount"), F.col("seller_amount") + F.col("partner_amount")
            ).alias("partner_pct"),
            "orphan_rows",
        )
    )


# Age bands of money still owed: column and the days from and to which it reaches.
AGE_BANDS = [
    ("pending_0_30", 0, 30),
    ("pending_31_60", 31, 60),
    ("pending_61_90", 61, 90),
    ("pending_over_90", 91, None),
]


def receivables_aging(orders: DataFrame, report_day: date) -> DataFrame:
    """Money still owed on partly paid orders on ``report_day``, per merchant and age of the order.

    An order's rows are folded into one state: it is open when it was sent as partly paid and
    never as completed. Its time is the earliest of its partly paid rows and its pending value the
    lowest, since payments only lower it. Open orders without a time or from after the report day
    are left out. A row without an order id is an order of its own.
    """
    status = F.col("status")
    partly = status == ORDER_PARTLY_PAID
    # Rows without an id get a number each, which also keeps them from meeting in one task.
    own = F.when(F.col("order_id").isNull(), F.monotonically_increasing_id())
    open_orders = (
        orders.where(F.col("merchant_id").isNotNull() & status.isin(ORDER_PARTLY_PAID, ORDER_COMPLETED))
        .withColumn("own", own)
        .groupBy("merchant_id", "order_id", "own")
        .agg(
            F.max(status == ORDER_COMPLETED).alias("completed"),
            F.to_date(F.min(F.when(partly, F.col("created_at")))).alias("day"),
            F.min(F.when(partly, F.col("value_pending"))).alias("pending"),
        )
        .where(~F.col("completed") & (F.col("day") <= F.lit(report_day)))
    )
    age = F.datediff(F.lit(report_day), F.col("day"))

    def band(low: int, high: int | None):
        return age >= low if high is None else age.between(low, high)

    return open_orders.groupBy("merchant_id").agg(
        F.count("*").alias("open_orders"),
        *[sum_money("pending", band(low, high)).alias(name) for name, low, high in AGE_BANDS],
        sum_money("pending").alias("pending_total"),
    )
