"""Row-level scans: the period, status and seller cuts every report starts from.

Each scan is a filter over a conformed view, so Catalyst pushes the predicates into the
Parquet scan. Rows are never deduplicated: a repeated row is a repeated payment as far as
the warehouse is concerned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.expressions import (
    ORDER_COMPLETED,
    ORDER_PARTLY_PAID,
    is_approved,
    is_main_seller,
    money0,
)
from tillsight.functions.periods import Period, within
from tillsight.sources.views import SPECS


def _for(df: DataFrame, merchants: list[str] | None) -> DataFrame:
    """Rows of the given merchants only, when a list is given (the one-merchant dashboard view)."""
    return df if merchants is None else df.where(F.col("merchant_id").isin(*merchants))


def scan_orders(orders: DataFrame, period: Period, merchants: list[str] | None = None) -> DataFrame:
    """Orders of any status (null included) with a merchant and a time in ``period``."""
    return _for(within(orders, period).where(F.col("merchant_id").isNotNull()), merchants)


def scan_completed_orders(
    orders: DataFrame, period: Period, merchants: list[str] | None = None
) -> DataFrame:
    """Completed (``PGCON``) orders with a merchant and a time in ``period``."""
    return scan_orders(orders, period, merchants).where(F.col("status") == ORDER_COMPLETED)


def scan_order_lines(lines: DataFrame, period: Period, merchants: list[str] | None = None) -> DataFrame:
    """Order lines with a merchant and a line time in ``period``."""
    return _for(within(lines, period).where(F.col("merchant_id").isNotNull()), merchants)


def scan_main_seller(
    transactions: DataFrame, period: Period, merchants: list[str] | None = None
) -> DataFrame:
    """Main-seller transaction rows of any status with a merchant and a time in ``period``."""
    rows = within(transactions, period).where(F.col("merchant_id").isNotNull() & is_main_seller())
    return _for(rows, merchants)


def approved_transactions(transactions: DataFrame) -> DataFrame:
    """Approved main-seller rows, over the whole table, unchanged."""
    return transactions.where(is_approved())


def paid_out_orders(orders: DataFrame) -> DataFrame:
    """Orders that paid money out: completed or partly paid, over the whole table."""
    return orders_by_payment_state(orders, "paid_out")


# Order statuses of each payment state the order report shows.
PAYMENT_STATES = {
    "completed": (ORDER_COMPLETED,),
    "partly_paid": (ORDER_PARTLY_PAID,),
    "paid_out": (ORDER_COMPLETED, ORDER_PARTLY_PAID),
}


def orders_by_payment_state(orders: DataFrame, state: str) -> DataFrame:
    """Orders in one payment state: ``completed``, ``partly_paid`` or ``paid_out`` (either)."""
    return orders.where(F.col("status").isin(*PAYMENT_STATES[state]))


def clean_transactions(transactions: DataFrame) -> DataFrame:
    """Every transaction row under standard names with a null amount read as 0.00."""
    names = SPECS["transaction_splits"].standard_names
    return transactions.withColumn("amount", money0("amount")).select(*names)


def literal_pattern(text: str) -> str:
    """A regular expression matching ``text`` literally (Java ``\\Q...\\E`` quoting)."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def search_customers(transactions: DataFrame, pattern: str, literal: bool = False) -> DataFrame:
    """Main-seller rows whose customer name contains a match of the regular expression ``pattern``.

    Matching ignores case with Unicode case folding (``JOÃ`` matches ``joã``) on code points
    as stored, so a decomposed accent does not match a composed one. Null names never match;
    an empty pattern keeps every main-seller row. With ``literal`` the pattern is plain text
    (``a.b`` matches only ``a.b``).
    """
    rows = transactions.where(is_main_seller())
    if pattern == "":
        return rows
    regex = literal_pattern(pattern) if literal else pattern
    return rows.where(F.col("customer_name").rlike("(?iu)" + regex))


def search_customer_texts(transactions: DataFrame, texts: list[str], literal: bool = False) -> DataFrame:
    """One row per search text and main-seller row whose customer name contains it, in one scan.

    ``search_text`` comes before the row's own columns. Matching is that of :func:`search_customers`:
    the texts are regular expressions, or plain text with ``literal``, where no character is
    special. Null names never match, and a text given twice counts once.
    """
    name = F.col("customer_name")
    found = [
        F.when(name.rlike("(?iu)" + (literal_pattern(text) if literal else text)), F.lit(text))
        for text in dict.fromkeys(texts)
    ]
    if not found:
        return transactions.select(F.lit("").alias("search_text"), "*").limit(0)
    rows = transactions.where(is_main_seller() & F.coalesce(*found).isNotNull())
    return rows.select(F.explode(F.array_compact(F.array(*found))).alias("search_text"), "*")
