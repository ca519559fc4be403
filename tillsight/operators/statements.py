"""Transaction statements: export-ready lines, the paged list and the customer search.

List order is newest first, then transaction id; the remaining columns break any further tie
so the numbering is deterministic. Exact repeated rows are interchangeable and both listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.expressions import is_main_seller
from tillsight.functions.formatting import statement_fields
from tillsight.functions.periods import Period
from tillsight.operators.ranking import number_rows, top_rows_per_group
from tillsight.operators.scans import scan_main_seller, search_customers

PAGE_SIZE = 5
# Spark trims ranked rows before the shuffle (WindowGroupLimit) only up to this rank; deeper
# pages number every row with the skew-safe global sort instead.
GROUP_LIMIT_THRESHOLD = 1000


def list_order() -> list:
    return [
        F.col("created_at").desc_nulls_last(),
        F.col("transaction_id").asc_nulls_last(),
        F.col("amount").asc_nulls_last(),
        F.col("status").asc_nulls_last(),
        F.col("entry_mode").asc_nulls_last(),
        F.col("capture_method").asc_nulls_last(),
        F.col("customer_name").asc_nulls_last(),
        F.col("customer_document").asc_nulls_last(),
    ]


def transaction_statement(transactions: DataFrame, period: Period) -> DataFrame:
    """One export line per main-seller row of ``period``: date, time, id, status, customer, ..."""
    return scan_main_seller(transactions, period).select(
        *statement_fields([F.col("merchant_id")])
    )


def statement_archive(transactions: DataFrame) -> DataFrame:
    """The statement line of every main-seller row with a merchant, and the ``year`` it belongs to.

    A row without a time keeps its line, with a null year.
    """
    rows = transactions.where(F.col("merchant_id").isNotNull() & is_main_seller())
    return rows.select(*statement_fields([F.col("merchant_id"), F.year("created_at").alias("year")]))


def transaction_list_all_pages(
    transactions: DataFrame, period: Period, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Every main-seller row of ``period`` numbered in list order per merchant and cut into pages."""
    rows = scan_main_seller(transactions, period)
    numbered = number_rows(rows, ["merchant_id"], list_order())
    return numbered.select(
        "merchant_id",
        "position",
        F.floor((F.col("position") - 1) / F.lit(page_size)).cast(T.LongType()).alias("page"),
        "transaction_id",
        "created_at",
        "status",
        "amount",
    )


def transaction_list_page(
    transactions: DataFrame,
    period: Period,
    pattern: str,
    page: int,
    page_size: int = PAGE_SIZE,
    literal: bool = False,
) -> DataFrame:
    """One zero-based page of each merchant's searched list, as statement lines with counts.

    A page past the end returns page 0. Only the first ``(page + 1) * page_size`` rows per
    merchant are kept: up to rank 1000 the rank filter becomes a ``WindowGroupLimit`` ahead
    of the shuffle; deeper pages use the skew-safe numbering. Counts come from a separate
    aggregate.
    """
    matches = search_customers(scan_main_seller(transactions, period), pattern, literal)
    counts = matches.groupBy("merchant_id").agg(F.count("*").alias("match_count")).withColumn(
        "page_count",
        F.greatest(F.lit(1), F.ceil(F.col("match_count") / F.lit(page_size))).cast(T.LongType()),
    ).withColumn(
        "page", F.when(F.col("page_count") > page, F.lit(page)).otherwise(F.lit(0)).cast(T.IntegerType())
    )
    depth = (page + 1) * page_size
    if depth <= GROUP_LIMIT_THRESHOLD:
        head = top_rows_per_group(matches, ["merchant_id"], list_order(), depth, "rn")
    else:
        numbered = number_rows(matches, ["merchant_id"], list_order(), "rn")
        head = numbered.where(F.col("rn") <= depth)
    joined = head.join(counts, "merchant_id", "inner").where(
        (F.col("rn") > F.col("page") * page_size) & (F.col("rn") <= (F.col("page") + 1) * page_size)
    )
    return joined.select(
        "merchant_id",
        "page",
        (F.col("rn") - F.col("page") * page_size).cast(T.IntegerType()).alias("position"),
        "match_count",
        "page_count",
        *statement_fields(),
    )
