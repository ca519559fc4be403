"""Sales reports over main-seller payment rows, for every merchant in one pass.

Every figure is a conditional aggregate inside a single ``groupBy(merchant_id, ...)``, so
Spark computes it with a partial (map-side) aggregate before the shuffle: a merchant that
holds a third of all rows still sends one partial row per task, not its rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.expressions import (
    CHARGEBACK,
    CREDIT_PREFIX,
    MONEY_SUM,
    REFUNDED,
    count_where,
    day_of,
    has_merchant_and_time,
    is_approved,
    is_main_seller,
    method_class,
    money0,
    month_of,
    on_platform,
    percent,
    ratio,
    sum_money,
)
from tillsight.functions.periods import Period, in_period, ntz, prune_to, within, year_period
from tillsight.operators.scans import scan_main_seller, scan_orders


def approved_rows(transactions: DataFrame) -> DataFrame:
    """Approved main-seller rows with a merchant and a time: the base of every sales figure."""
    return transactions.where(is_approved() & has_merchant_and_time())


def main_seller_rows(transactions: DataFrame) -> DataFrame:
    """Main-seller rows of any status with a merchant and a time."""
    return transactions.where(is_main_seller() & has_merchant_and_time())


def _approved_figures(prefix: str = "") -> list:
    """Count, amount and platform amount of approved rows, as aggregate columns."""
    approved = is_approved()
    return [
        count_where(approved).alias(f"{prefix}transaction_count"),
        sum_money("amount", approved).alias(f"{prefix}approved_amount"),
        sum_money("amount", approved & on_platform()).alias(f"{prefix}platform_amount"),
    ]


def _with_other_and_ticket(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "other_amount", (F.col("approved_amount") - F.col("platform_amount")).cast(MONEY_SUM)
    ).withColumn(
        "average_ticket",
        F.coalesce(ratio(F.col("approved_amount"), F.col("transaction_count")), F.lit(0.0)),
    )


def sales_summary(transactions: DataFrame, orders: DataFrame, period: Period) -> DataFrame:
    """Headline sales figures per merchant for ``period``.

    A merchant gets a row when it has a main-seller row of any status in the period. Its
    order count covers orders of any status in the period; the remaining figures cover
    approved rows. Null amounts count as 0.00 and the row stays.
    """
    sales = scan_main_seller(transactions, period).groupBy("merchant_id").agg(*_approved_figures())
    order_counts = (
        scan_orders(orders, period).groupBy("merchant_id").agg(F.count("*").alias("order_count"))
    )
    return _with_other_and_ticket(
        sales.join(order_counts, "merchant_id", "left").withColumn(
            "order_count", F.coalesce("order_count", F.lit(0)).cast(T.LongType())
        )
    ).select(
        "merchant_id",
        "order_count",
        "transaction_count",
        "approved_amount",
        "platform_amount",
        "other_amount",
        "average_ticket",
    )


def sales_mix_breakdown(transactions: DataFrame, period: Period) -> DataFrame:
    """Approved amount by payment method class and main-seller amount by status, with shares.

    Both breakdowns come out of one aggregation: each row contributes to its method label
    (when approved) and to its status label. Null labels are left out, also from the total
    their share is taken of; a share is null when that total is 0.
    """
    rows = scan_main_seller(transactions, period).select(
        "merchant_id",
        money0("amount").alias("amount"),
        F.explode(
            F.array(
                F.struct(
                    F.lit("method").alias("breakdown"),
                    F.when(is_approved(), method_class()).alias("label"),
                ),
                F.struct(F.lit("status").alias("breakdown"), F.col("status").alias("label")),
            )
        ).alias("part"),
    )
    grouped = (
        rows.where(F.col("part.label").isNotNull())
        .groupBy(
            "merchant_id",
            F.col("part.breakdown").alias("breakdown"),
            F.col("part.label").alias("label"),
        )
        .agg(F.sum("amount").cast(MONEY_SUM).alias("amount"))
    )
    total = F.sum("amount").over(Window.partitionBy("merchant_id", "breakdown"))
    return grouped.withColumn("share_pct", percent(F.col("amount"), total))


def daily_approved_sales(transactions: DataFrame, period: Period | None = None) -> DataFrame:
    """Approved row count and amount per merchant and calendar day (days without sales have no row)."""
    rows = approved_rows(transactions)
    if period is not None:
        rows = within(rows, period)
    return rows.groupBy("merchant_id", day_of().alias("day")).agg(
        F.count("*").alias("transactions"), sum_money("amount").alias("amount")
    )


def daily_sales_series(transactions: DataFrame, period: Period) -> DataFrame:
    """Approved amount for every day of ``period``, 0.00 on days without approved sales.

    Merchants are those with a main-seller row of any status in the period. The payments are read
    once: a merchant's daily sums become a map, no larger than the period, and ``sequence``
    generates the days to look up in it.
    """
    daily = (
        scan_main_seller(transactions, period)
        .groupBy("merchant_id", day_of().alias("day"))
        .agg(sum_money("amount", is_approved()).alias("amount"))
    )
    days = F.explode(F.sequence(F.lit(period.start), F.lit(period.end)))
    return (
        daily.groupBy("merchant_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("day", "amount"))).alias("by_day"))
        .select("merchant_id", "by_day", days.alias("day"))
        .select(
            "merchant_id",
            "day",
            F.coalesce(F.col("by_day")[F.col("day")], F.lit(0)).cast(MONEY_SUM).alias("amount"),
        )
    )


def monthly_approved_sales(transactions: DataFrame) -> DataFrame:
    """Approved row count and amount per merchant and month."""
    return approved_rows(transactions).groupBy("merchant_id", month_of().alias("month")).agg(
        F.count("*").alias("transactions"), sum_money("amount").alias("amount")
    )


def monthly_sales_series_filled(transactions: DataFrame) -> DataFrame:
    """Approved sales for every month from a merchant's first to its last approved month.

    Each merchant's months become a map, one entry a month, in which the gaps are looked up.
    """
    figures = F.struct("transactions", "amount")
    by_merchant = monthly_approved_sales(transactions).groupBy("merchant_id").agg(
        F.min("month").alias("first"),
        F.max("month").alias("last"),
        F.map_from_entries(F.collect_list(F.struct("month", figures))).alias("by_month"),
    )
    months = F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH")))
    found = F.col("by_month")[F.col("month")]
    return by_merchant.select("merchant_id", "by_month", months.alias("month")).select(
        "merchant_id",
        "month",
        F.coalesce(found["transactions"], F.lit(0)).cast(T.LongType()).alias("transactions"),
        F.coalesce(found["amount"], F.lit(0)).cast(MONEY_SUM).alias("amount"),
    )


def channel_mix_monthly(transactions: DataFrame) -> DataFrame:
    """Approved amount on the platform against amount from outside it, per merchant and month."""
    return (
        approved_rows(transactions)
        .groupBy("merchant_id", month_of().alias("month"))
        .agg(
            sum_money("amount").alias("approved_amount"),
            sum_money("amount", on_platform()).alias("platform_amount"),
        )
        .withColumn(
            "other_amount", (F.col("approved_amount") - F.col("platform_amount")).cast(MONEY_SUM)
        )
        .withColumn("platform_pct", percent(F.col("platform_amount"), F.col("approved_amount")))
    )


def payment_method_share_monthly(transactions: DataFrame) -> DataFrame:
    """Approved amount per simplified payment method and its share of the merchant's month."""
    grouped = (
        approved_rows(transactions)
        .withColumn("method", method_class())
        .where(F.col("method").isNotNull())
        .groupBy("merchant_id", month_of().alias("month"), "method")
        .agg(sum_money("amount").alias("amount"))
    )
    total = F.sum("amount").over(Window.partitionBy("merchant_id", "month"))
    return grouped.withColumn("share_pct", percent(F.col("amount"), total))


def payment_method_trend_monthly(transactions: DataFrame) -> DataFrame:
    """Approved amount per merchant, month and simplified method beside the month before.

    Each month's sums are also offered to the next month as its prior amount; one union and
    aggregate lines them up without a self-join. Rows exist for months with an approved row
    of that method; the prior amount is 0 when the month before had none.
    """
    monthly = (
        approved_rows(transactions)
        .withColumn("method", method_class())
        .where(F.col("method").isNotNull())
        .groupBy("merchant_id", month_of().alias("month"), "method")
        .agg(sum_money("amount").alias("amount"))
    )
    zero = F.lit(0).cast(MONEY_SUM)
    current = monthly.select(
        "merchant_id", "month", "method", "amount", zero.alias("prior"), F.lit(1).alias("here")
    )
    shifted = monthly.select(
        "merchant_id",
        F.add_months("month", 1).alias("month"),
        "method",
        zero.alias("amount"),
        F.col("amount").alias("prior"),
        F.lit(0).alias("here"),
    )
    lined_up = (
        current.unionByName(shifted)
        .groupBy("merchant_id", "month", "method")
        .agg(
            F.sum("amount").cast(MONEY_SUM).alias("amount"),
            F.sum("prior").cast(MONEY_SUM).alias("prior_amount"),
            F.max("here").alias("here"),
        )
        .where(F.col("here") == 1)
    )
    return lined_up.select(
        "merchant_id",
        "month",
        "method",
        "amount",
        "prior_amount",
        percent(F.col("amount") - F.col("prior_amount"), F.col("prior_amount")).alias("change_pct"),
    )


def payment_method_classes(transactions: DataFrame) -> DataFrame:
    """Every payment method value seen (null included), its simplified class and row count."""
    return (
        transactions.groupBy("capture_method")
        .agg(F.count("*").alias("rows"))
        .select(
            F.col("capture_method").alias("product_capture"),
            method_class("capture_method").alias("method_class"),
            "rows",
        )
    )


def merchant_monthly_sales_history(transactions: DataFrame, orders: DataFrame) -> DataFrame:
    """The headline sales figures of every merchant for every month with a main-seller row."""
    sales = (
        main_seller_rows(transactions)
        .groupBy("merchant_id", month_of().alias("month"))
        .agg(*_approved_figures())
    )
    order_counts = (
        orders.where(has_merchant_and_time())
        .groupBy("merchant_id", month_of().alias("month"))
        .agg(F.count("*").alias("order_count"))
    )
    return _with_other_and_ticket(
        sales.join(order_counts, ["merchant_id", "month"], "left").withColumn(
            "order_count", F.coalesce("order_count", F.lit(0)).cast(T.LongType())
        )
    ).select(
        "merchant_id",
        "month",
        "order_count",
        "transaction_count",
        "approved_amount",
        "platform_amount",
        "other_amount",
        "average_ticket",
    )


def sales_period_comparison(transactions: DataFrame, current: Period, previous: Period) -> DataFrame:
    """Approved sales of ``current`` against ``previous`` per merchant, with the change in percent."""
    in_cur, in_prev = in_period(current), in_period(previous)
    span = Period(min(current.start, previous.start), max(current.end, previous.end))
    return (
        approved_rows(prune_to(transactions, span))
        .where(in_cur | in_prev)
        .groupBy("merchant_id")
        .agg(
            count_where(in_cur).alias("transactions"),
            sum_money("amount", in_cur).alias("amount"),
            count_where(in_prev).alias("prior_transactions"),
            sum_money("amount", in_prev).alias("prior_amount"),
        )
        .withColumn(
            "change_pct",
            percent(F.col("amount") - F.col("prior_amount"), F.col("prior_amount")),
        )
    )


def sales_year_over_year(transactions: DataFrame, year: int) -> DataFrame:
    """Approved sales per merchant and month of ``year`` beside the same month a year earlier."""
    cur, prev = year_period(year), year_period(year - 1)
    in_cur, in_prev = in_period(cur), in_period(prev)
    return (
        approved_rows(prune_to(transactions, Period(prev.start, cur.end)))
        .where(in_cur | in_prev)
        .groupBy("merchant_id", F.month("created_at").alias("moy"))
        .agg(
            sum_money("amount", in_cur).alias("amount"),
            sum_money("amount", in_prev).alias("prior_amount"),
        )
        .select(
            "merchant_id",
            F.make_date(F.lit(year), "moy", F.lit(1)).alias("month"),
            "amount",
            "prior_amount",
            percent(F.col("amount") - F.col("prior_amount"), F.col("prior_amount")).alias(
                "growth_pct"
            ),
        )
    )


# Ticket size bands: label and inclusive lower bound, in ascending order; below the first
# bound is 'lt_0'.
TICKET_BANDS = [
    ("0_50", 0),
    ("50_100", 50),
    ("100_250", 100),
    ("250_500", 250),
    ("500_1000", 500),
    ("ge_1000", 1000),
]


def _ticket_band(amount):
    expr = F.when(amount < 0, F.lit("lt_0"))
    for (label, low), nxt in zip(TICKET_BANDS, TICKET_BANDS[1:] + [(None, None)]):
        upper = nxt[1]
        cond = amount >= low if upper is None else (amount >= low) & (amount < upper)
        expr = expr.when(cond, F.lit(label))
    return expr


def ticket_size_histogram(transactions: DataFrame) -> DataFrame:
    """Approved payments per merchant and fixed amount band (null amounts as 0)."""
    return (
        approved_rows(transactions)
        .withColumn("band", _ticket_band(money0("amount")))
        .groupBy("merchant_id", "band")
        .agg(F.count("*").alias("transactions"), sum_money("amount").alias("amount"))
    )


def hourly_weekday_sales_profile(transactions: DataFrame) -> DataFrame:
    """Approved sales per merchant, weekday (1 Monday to 7 Sunday) and hour of day."""
    return (
        approved_rows(transactions)
        .groupBy(
            "merchant_id",
            (F.weekday("created_at") + 1).cast(T.IntegerType()).alias("weekday"),
            F.hour("created_at").cast(T.IntegerType()).alias("hour"),
        )
        .agg(F.count("*").alias("transactions"), sum_money("amount").alias("amount"))
    )


# A credit payment in instalments is stored as the credit prefix, a blank, the number of
# instalments and a lower-case 'x'.
INSTALMENT_PATTERN = "^" + CREDIT_PREFIX + r" ([0-9]+)x\z"


def installment_mix_monthly(transactions: DataFrame) -> DataFrame:
    """Approved credit sales per merchant, month and number of instalments."""
    instalments = F.regexp_extract("capture_method", INSTALMENT_PATTERN, 1)
    return (
        approved_rows(transactions)
        .where(F.col("capture_method").rlike(INSTALMENT_PATTERN))
        .groupBy(
            "merchant_id",
            month_of().alias("month"),
            instalments.try_cast(T.IntegerType()).alias("instalments"),
        )
        .agg(F.count("*").alias("transactions"), sum_money("amount").alias("amount"))
    )


def refund_chargeback_rates(transactions: DataFrame) -> DataFrame:
    """Refunded and charged-back main-seller value per merchant and month, against approved value."""
    status = F.col("status")
    return (
        main_seller_rows(transactions)
        .groupBy("merchant_id", month_of().alias("month"))
        .agg(
            sum_money("amount", is_approved()).alias("approved_amount"),
            sum_money("amount", status == REFUNDED).alias("refunded_amount"),
            sum_money("amount", status == CHARGEBACK).alias("chargeback_amount"),
            count_where(status == CHARGEBACK).alias("chargeback_count"),
        )
        .withColumn("refund_rate", ratio(F.col("refunded_amount"), F.col("approved_amount")))
        .withColumn(
            "chargeback_rate", ratio(F.col("chargeback_amount"), F.col("approved_amount"))
        )
    )


def tpv_monthly(
    transactions: DataFrame, approved_only: bool = False, statuses: list[str] | None = None
) -> DataFrame:
    """Main-seller payment count and value per merchant and month (all statuses by default)."""
    rows = approved_rows(transactions) if approved_only else main_seller_rows(transactions)
    if statuses is not None:
        rows = rows.where(F.col("status").isin(*statuses))
    return rows.groupBy("merchant_id", month_of().alias("month")).agg(
        F.count("*").alias("payments"), sum_money("amount").alias("tpv")
    )


def merchant_activity_status(
    transactions: DataFrame, profiles: DataFrame, active_since: date
) -> DataFrame:
    """First and last approved sale per merchant and whether it sold on or after ``active_since``.

    Merchants are those with a main-seller row or a profile; both sides are reduced to one row
    per merchant before they meet, so the union and final aggregate stay small.
    """
    approved_ts = F.when(is_approved(), F.col("created_at"))
    sellers = (
        transactions.where(is_main_seller() & F.col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(
            F.min(approved_ts).alias("first_sale"),
            F.max(approved_ts).alias("last_sale"),
            F.lit(False).alias("has_profile"),
        )
    )
    profiled = profiles.select(
        "merchant_id",
        F.lit(None).cast(T.TimestampNTZType()).alias("first_sale"),
        F.lit(None).cast(T.TimestampNTZType()).alias("last_sale"),
        F.lit(True).alias("has_profile"),
    )
    return (
        sellers.unionByName(profiled)
        .groupBy("merchant_id")
        .agg(
            F.min("first_sale").alias("first_sale"),
            F.max("last_sale").alias("last_sale"),
            F.max("has_profile").alias("has_profile"),
        )
        .select(
            "merchant_id",
            "first_sale",
            "last_sale",
            F.coalesce(F.col("last_sale") >= ntz(active_since), F.lit(False)).alias("active"),
            "has_profile",
        )
    )


def merchant_sales_leaderboard(transactions: DataFrame, period: Period, top: int = 100) -> DataFrame:
    """The ``top`` merchants by approved amount in ``period``, with their share of the platform total.

    One aggregate gives the merchants and, as a further row, the platform. That row sorts first,
    so the top-k that keeps ``top`` rows a task keeps it too and the payments are read once.
    """
    platform = F.grouping("merchant_id")
    per_merchant = (
        within(approved_rows(transactions), period)
        .rollup("merchant_id")
        .agg(F.count("*").alias("transactions"), sum_money("amount").alias("amount"), platform.alias("platform"))
    )
    order = [F.col("platform").desc(), F.col("amount").desc(), F.col("merchant_id").asc()]
    leaders = per_merchant.orderBy(*order).limit(top + 1)
    # Over the few rows that are left.
    total = F.max(F.when(F.col("platform") == 1, F.col("amount"))).over(Window.partitionBy())
    return leaders.select(
        (F.row_number().over(Window.orderBy(*order)) - 1).cast(T.IntegerType()).alias("rank"),
        "merchant_id",
        "transactions",
        "amount",
        percent(F.col("amount"), total).alias("share_pct"),
    ).where(F.col("rank") > 0)
