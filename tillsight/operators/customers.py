"""Customer analytics per merchant: retention, top spenders and approximate counts.

A customer is the tax document stored on an approved main-seller payment. Rows are first
reduced to one row per (merchant, customer[, month]) with partial aggregation, so a merchant
with a third of all payments never lands whole in a task; the windows that follow run over
one customer's months at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.expressions import (
    MONEY_SUM,
    count_where,
    day_of,
    money0,
    month_of,
    sum_money,
)
from tillsight.operators.materialize import materialize, remove_written, work_folder
from tillsight.operators.ranking import sums_before, top_rows_per_group
from tillsight.operators.sales import approved_rows

# log2 of the HLL sketch size. DataSketches HLL keeps an exact coupon list while a group is
# small and switches to a sketch with relative standard error about 1.04 / sqrt(2^lgK) once it
# grows: 1.6% at 12 and 0.8% at 14, far inside the 10% and 5% the reports allow.
CUSTOMER_SKETCH_LG_K = 12
MERCHANT_SKETCH_LG_K = 14
# Accuracy of percentile sketches: rank error at most n / accuracy, a tenth of the 1% of n the
# report allows; the sketch buffer per merchant grows with it, so it is kept no larger.
PERCENTILE_ACCURACY = 1_000


def customer_retention_monthly(transactions: DataFrame) -> DataFrame:
    """Distinct paying customers per merchant and month, returning from the month before, and new."""
    months = (
        approved_rows(transactions)
        .where(F.col("customer_document").isNotNull())
        .select("merchant_id", "customer_document", month_of().alias("month"))
        .distinct()
    )
    history = Window.partitionBy("merchant_id", "customer_document").orderBy("month")
    flagged = months.select(
        "merchant_id",
        "month",
        (F.lag("month").over(history) == F.add_months("month", -1)).alias("returning"),
        (F.row_number().over(history) == 1).alias("new"),
    )
    return flagged.groupBy("merchant_id", "month").agg(
        F.count("*").alias("customers"),
        count_where(F.col("returning")).alias("returning"),
        count_where(F.col("new")).alias("new_customers"),
    )


def customer_cohorts_monthly(transactions: DataFrame) -> DataFrame:
    """Customers per merchant by first-purchase month (cohort) and months since it.

    ``customers`` counts the cohort's customers with an approved payment in that later month;
    ``cohort_size`` is the count in the cohort month itself, and ``retention_pct`` their ratio.
    Rows are reduced to distinct (merchant, customer, month) before any window, and the
    cohort-size window runs over the aggregated cohort rows.
    """
    months = (
        approved_rows(transactions)
        .where(F.col("customer_document").isNotNull())
        .select("merchant_id", "customer_document", month_of().alias("month"))
        .distinct()
    )
    first = F.min("month").over(Window.partitionBy("merchant_id", "customer_document"))
    aged = months.withColumn("cohort_month", first).withColumn(
        "months_since", F.months_between("month", "cohort_month").cast(T.IntegerType())
    )
    counts = aged.groupBy("merchant_id", "cohort_month", "months_since").agg(
        F.count("*").alias("customers")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(
        Window.partitionBy("merchant_id", "cohort_month")
    )
    return counts.withColumn("cohort_size", size).withColumn(
        "retention_pct", F.col("customers") * 100.0 / F.col("cohort_size")
    )


def top_customers(transactions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest approved spend per merchant, over the whole history."""
    spend = (
        approved_rows(transactions)
        .where(F.col("customer_document").isNotNull())
        .groupBy("merchant_id", "customer_document")
        .agg(F.count("*").alias("transactions"), sum_money("amount").alias("amount"))
    )
    top = top_rows_per_group(
        spend,
        ["merchant_id"],
        [F.col("amount").desc(), F.col("customer_document").asc()],
        k,
        "rank",
    )
    return top.select(
        "merchant_id",
        F.col("rank").cast(T.IntegerType()).alias("rank"),
        "customer_document",
        "transactions",
        "amount",
    )


def _sketched(col: str) -> Column:
    """A value as the sketches take it: they ignore empty text, which is a value here."""
    return F.concat(F.lit("="), F.col(col))


def approx_distinct_customers_monthly(transactions: DataFrame) -> DataFrame:
    """Approximate distinct customer documents per merchant and month (mergeable HLL sketches)."""
    return (
        approved_rows(transactions)
        .where(F.col("customer_document").isNotNull())
        .groupBy("merchant_id", month_of().alias("month"))
        .agg(
            F.hll_sketch_estimate(
                F.hll_sketch_agg(_sketched("customer_document"), CUSTOMER_SKETCH_LG_K)
            ).alias("customers")
        )
    )


def approx_ticket_quantiles(transactions: DataFrame) -> DataFrame:
    """Exact approved count with approximate median and 90th percentile amount per merchant."""
    q = F.percentile_approx(money0("amount"), [0.5, 0.9], PERCENTILE_ACCURACY)
    return (
        approved_rows(transactions)
        .groupBy("merchant_id")
        .agg(F.count("*").alias("n"), q.alias("q"))
        .select("merchant_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def approx_daily_active_merchants(transactions: DataFrame) -> DataFrame:
    """Approximate number of merchants with an approved sale, per day."""
    return (
        approved_rows(transactions)
        .groupBy(day_of().alias("day"))
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg(_sketched("merchant_id"), MERCHANT_SKETCH_LG_K)).alias(
                "merchants"
            )
        )
    )


# Scores run from 1 to this; 5 is best.
TOP_SCORE = 5


def customer_rfm_scores(transactions: DataFrame) -> DataFrame:
    """Every customer of each merchant scored from 1 to 5 on recency, frequency and amount.

    A score compares the customer with the merchant's ``n`` customers: ``1 + floor(5 * w / n)``,
    where ``w`` of them have a strictly lower value; equal values get equal scores.

    A score only depends on the value, and rises with it. So customers are counted by value, the
    counts summed up in the order of the values over many tasks, and what remains for a merchant is
    the lowest value of each score, which its customers are then compared with.
    """
    spark = transactions.sparkSession
    customers = materialize(
        approved_rows(transactions)
        .where(F.col("customer_document").isNotNull())
        .groupBy("merchant_id", "customer_document")
        .agg(
            F.max(day_of()).alias("last_day"),
            F.count("*").alias("transactions"),
            sum_money("amount").alias("amount"),
        ),
        work_folder(spark, "customer_rfm_scores"),
    )
    measures = {
        "recency": F.unix_date("last_day").cast(MONEY_SUM),
        "frequency": F.col("transactions").cast(MONEY_SUM),
        "amount": F.col("amount"),
    }
    values = [F.struct(F.lit(m).alias("measure"), v.alias("value")) for m, v in measures.items()]
    by_value = (
        customers.select("merchant_id", F.inline(F.array(*values)))
        .groupBy("merchant_id", "measure", "value")
        .agg(F.count("*").alias("holders"))
    )
    sorted_folder = work_folder(spark, "customer_rfm_scores_sorted")
    lower = sums_before(by_value, ["merchant_id", "measure"], "value", "holders", "lower", sorted_folder)
    sizes = customers.groupBy("merchant_id").agg(F.count("*").alias("n"))
    score = F.floor(TOP_SCORE * F.col("lower") / F.col("n")) + 1
    lowest = {
        (m, s): F.min(F.when((F.col("measure") == m) & (F.col("score") >= s), F.col("value")))
        for m in measures
        for s in range(2, TOP_SCORE + 1)
    }
    bounds = materialize(
        lower.join(sizes, "merchant_id")
        .withColumn("score", score)
        .groupBy("merchant_id")
        .agg(*[low.alias(f"{m}_{s}") for (m, s), low in lowest.items()]),
        work_folder(spark, "customer_rfm_scores_bounds"),
    )
    remove_written(spark, sorted_folder)

    def scored(measure: str) -> Column:
        reached = [
            F.coalesce(measures[measure] >= F.col(f"{measure}_{s}"), F.lit(False)).cast("int")
            for s in range(2, TOP_SCORE + 1)
        ]
        return sum(reached, F.lit(1)).alias(f"{measure}_score")

    return customers.join(bounds, "merchant_id").select(*customers.columns, *map(scored, measures))
