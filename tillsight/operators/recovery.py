"""What becomes of a customer's payments later: won back, charged back elsewhere, still to come.

Customers are known by the digits of their tax document, however it was typed. Payments of one customer
are compared within spans of time, never all with each other, so a customer with very many payments
is spread over as many groups as its history has spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.expressions import (
    APPROVED,
    CANCELLED,
    CHARGEBACK,
    CREDIT_PREFIX,
    MONEY_SUM,
    money0,
    month_of,
    sum_money,
)
from tillsight.operators.sales import approved_rows, main_seller_rows

DAY_MICROS = 86_400_000_000
RECOVERY_DAYS = 7
RISK_DAYS = 90


def customer_digits() -> Column:
    """The digits of the customer's document; null without any."""
    return F.nullif(F.regexp_replace("customer_document", "[^0-9]", ""), F.lit(""))


def _micros(time: str = "created_at") -> Column:
    # Wall-clock times read in the UTC session map to instants one to one.
    return F.unix_micros(F.col(time).cast("timestamp"))


def cancelled_sales_recovery(transactions: DataFrame) -> DataFrame:
    """Cancelled payments that the same customer made good within a week, and those lost, by month.

    A cancelled payment is recovered by an approved one of that customer and merchant at the same
    time or up to seven days later, whatever its amount. Those of unknown customers count among all
    cancelled ones only.
    """
    span = RECOVERY_DAYS * DAY_MICROS
    approved, cancelled = F.col("status") == APPROVED, F.col("status") == CANCELLED
    known = F.col("customer").isNotNull()
    week = F.floor(_micros() / F.lit(span))
    # The few cancelled payments also stand in the week after, where they may be made good. Those of
    # unknown customers are never compared, so each stands alone.
    weeks = (
        F.when(cancelled & known, F.array(week, week + 1))
        .when(cancelled, F.array(_micros()))
        .when(known, F.array(week))
    )
    payments = (
        main_seller_rows(transactions)
        .where(approved | cancelled)
        .withColumn("customer", customer_digits())
        .select(
            "merchant_id", "customer", F.explode(weeks).alias("week"), F.when(cancelled, F.col("amount")).alias("amount"),
            "created_at", F.when(approved, F.col("created_at")).alias("sold_at"),
        )
    )
    # From the latest back, so that the last sale met is the next one.
    later = Window.partitionBy("merchant_id", "customer", "week").orderBy(F.col("created_at").desc())
    in_time = known & F.coalesce(_micros("next_sale") - _micros() <= span, F.lit(False))
    own = ~known | (F.col("week") == week)
    moments = (
        payments.withColumn("next_sale", F.min("sold_at").over(later))
        .where(F.col("sold_at").isNull())
        .groupBy("merchant_id", "customer", "created_at")
        .agg(F.count_if(own).alias("n"), sum_money("amount", own).alias("amount"), F.max(in_time).alias("recovered"))
    )
    recovered = F.col("recovered")
    lost = known & ~recovered
    count = lambda rows: F.sum(F.when(rows, F.col("n")).otherwise(0))
    return moments.groupBy("merchant_id", month_of().alias("month")).agg(
        F.sum("n").alias("cancelled_count"),
        sum_money("amount").alias("cancelled_amount"),
        count(recovered).alias("recovered_count"),
        sum_money("amount", recovered).alias("recovered_amount"),
        count(lost).alias("lost_count"),
        sum_money("amount", lost).alias("lost_amount"),
    )


def repeat_chargeback_alerts(transactions: DataFrame) -> DataFrame:
    """Approved payments by customers with a payment charged back at another merchant shortly before.

    Counts the distinct charged-back payments that lie before the approved one, by 90 days at most,
    and gives the time of the last. One row for each approved row.
    """
    span = RISK_DAYS * DAY_MICROS
    rows = main_seller_rows(transactions).select(
        "transaction_id", "merchant_id", "created_at", "amount", "status",
        customer_digits().alias("customer"), _micros().alias("at"),
    ).where(F.col("customer").isNotNull())
    period = F.floor(F.col("at") / F.lit(span))
    # A charged-back payment counts in its own period and in the next.
    earlier = (
        rows.where(F.col("status") == CHARGEBACK)
        .select(
            "customer", F.col("merchant_id").alias("other"), F.col("transaction_id").alias("other_id"),
            F.col("at").alias("before"), F.col("created_at").alias("charged_back_at"),
            F.explode(F.array(period, period + 1)).alias("period"),
        )
        .distinct()
    )
    approved = rows.where(F.col("status") == APPROVED).select(
        F.monotonically_increasing_id().alias("row"), "transaction_id", "merchant_id", "created_at", "amount",
        "customer", "at", period.alias("period"),
    )
    age = F.col("at") - F.col("before")
    return (
        approved.join(earlier, ["customer", "period"])
        .where((F.col("merchant_id") != F.col("other")) & (age > 0) & (age <= span))
        .groupBy("row", "transaction_id", "merchant_id", "created_at", "amount")
        .agg(F.count("*").alias("earlier_chargebacks"), F.max("charged_back_at").alias("last_chargeback_at"))
        .drop("row")
    )


# Credit in 1 to 99 instalments, as stored.
_INSTALMENTS = "^" + CREDIT_PREFIX + r" ([1-9][0-9]?)x\z"


def instalment_receivables_schedule(transactions: DataFrame) -> DataFrame:
    """Credit sold, instalments due and what is still to come, per merchant and month.

    A payment in n instalments is due in the n months after its own. Each is the amount's n-th part
    cut to whole cents; the first takes the cents left over. Payments are summed by month and number
    of instalments before they are dealt to months.
    """
    n = F.regexp_extract("capture_method", _INSTALMENTS, 1).cast("int")
    cents = (money0("amount") * 100).cast("decimal(20,0)")
    part = (F.call_function("div", cents, F.col("n").cast("decimal(3,0)")).cast("decimal(20,0)") / 100).cast(MONEY_SUM)
    sold = (
        approved_rows(transactions)
        .where(F.col("capture_method").rlike(_INSTALMENTS))
        .withColumn("n", n)
        .groupBy("merchant_id", month_of().alias("month"), "n")
        .agg(sum_money("amount").alias("sold"), F.sum(part).cast(MONEY_SUM).alias("part"))
    )
    zero = F.lit(0).cast(MONEY_SUM)
    first = (F.col("sold") - F.col("part") * (F.col("n") - 1)).cast(MONEY_SUM)
    due = F.transform(
        F.sequence(F.lit(1), F.col("n")),
        lambda i: F.struct(
            F.add_months("month", i).alias("month"), zero.alias("sold"), F.when(i == 1, first).otherwise(F.col("part")).alias("due")
        ),
    )
    flows = F.concat(F.array(F.struct("month", "sold", zero.alias("due"))), due)
    monthly = sold.select("merchant_id", F.inline(flows)).groupBy("merchant_id", "month").agg(
        F.sum("sold").cast(MONEY_SUM).alias("sold"), F.sum("due").cast(MONEY_SUM).alias("due")
    )
    # A merchant has no more months than the calendar.
    by_merchant = monthly.groupBy("merchant_id").agg(
        F.min("month").alias("start"), F.max("month").alias("end"),
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("sold", "due")))).alias("by_month"),
    )
    months = F.explode(F.sequence("start", "end", F.expr("INTERVAL 1 MONTH"))).alias("month")
    found = F.col("by_month")[F.col("month")]
    amount = lambda name: F.coalesce(found[name], zero).alias(f"{name}_amount")
    so_far = Window.partitionBy("merchant_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    still = F.sum(F.col("sold_amount") - F.col("due_amount")).over(so_far).cast(MONEY_SUM)
    return (
        by_merchant.select("merchant_id", "by_month", months)
        .select("merchant_id", "month", amount("sold"), amount("due"))
        .withColumn("open_amount", still)
    )
