"""Arrival checks on raw view rows: quarantine reasons and exact-duplicate counts.

A row is checked for a merchant, then a time, then an amount, and gets the first failing
reason. Rows without a merchant or a time cannot be attributed to any report and go to a
quarantine table with their reason; the others pass on with null amounts read as 0.00.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.expressions import MONEY, money0

# The amount column whose absence is reported, per view (standard names).
AMOUNT_COLUMN = {
    "transaction_splits": "amount",
    "merchant_orders": "total_amount",
    "order_lines": "net_value",
}

QUARANTINE_REASONS = ("no_merchant", "no_time")


def with_reason(df: DataFrame, view: str) -> DataFrame:
    """Adds ``reason``: ``no_merchant``, ``no_time``, ``no_amount`` or ``ok`` (first failing)."""
    amount = AMOUNT_COLUMN[view]
    reason = (
        F.when(F.col("merchant_id").isNull(), F.lit("no_merchant"))
        .when(F.col("created_at").isNull(), F.lit("no_time"))
        .when(F.col(amount).isNull(), F.lit("no_amount"))
        .otherwise(F.lit("ok"))
    )
    return df.withColumn("reason", reason)


def marked_quarantine(checked: DataFrame) -> DataFrame:
    """Adds ``quarantined``, and reads null money as 0.00 in the rows that pass."""
    aside = F.col("reason").isin(*QUARANTINE_REASONS)
    money_cols = [f.name for f in checked.schema.fields if f.dataType == MONEY]
    return checked.withColumns(
        {c: F.when(aside, F.col(c)).otherwise(money0(c)) for c in money_cols} | {"quarantined": aside}
    )


def reason_counts(checked: DataFrame, view: str) -> DataFrame:
    """Row count per reason for one view."""
    return checked.groupBy("reason").agg(F.count("*").alias("rows")).select(
        F.lit(view).alias("table_name"), "reason", "rows"
    )


def validation_report(views: dict[str, DataFrame]) -> DataFrame:
    """Per view and reason with rows, the row count; a view's counts sum to its row count."""
    parts = [reason_counts(with_reason(df, name), name) for name, df in views.items()]
    return reduce(DataFrame.unionByName, parts)


def duplicate_counts(df: DataFrame, view: str) -> DataFrame:
    """Rows, distinct rows (all columns, nulls equal) and repeated rows of one view.

    Rows are told apart by 128 bits of hash over their values and which of them are null, so the
    shuffle carries two numbers a row and not the row; at a trillion rows the chance of one wrong
    count is about one in 10**14. A row repeated many times costs one partial row per task.
    """
    whole = [*df.columns, *[F.col(c).isNull() for c in df.columns]]
    hashes = [F.xxhash64(F.lit(seed), *whole).alias(f"hash_{seed}") for seed in (1, 2)]
    groups = df.groupBy(*hashes).agg(F.count("*").alias("n"))
    return groups.agg(
        F.sum("n").cast(T.LongType()).alias("rows"), F.count("*").alias("distinct_rows")
    ).select(
        F.lit(view).alias("table_name"),
        F.coalesce("rows", F.lit(0)).cast(T.LongType()).alias("rows"),
        "distinct_rows",
        (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast(T.LongType()).alias("repeated_rows"),
    )


def duplicate_rows_report(views: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [duplicate_counts(df, n) for n, df in views.items()])
