"""Row-level extracts for analysts and support: pseudonymised payments and searches for several texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import privacy, scans
from tillsight.sources import SPECS, load_tables, to_view_columns

SEARCH_TEXTS = ("joã", "jo.", "jo_", "(")


def payments_pseudonymised(spark: SparkSession, tables_dir: str, secret: bytes | None = None) -> DataFrame:
    """The whole payment history with a key per customer instead of names and tax documents.

    Keep the ``secret`` to link later extracts to this one; without it a new one is drawn each time.
    """
    payments = privacy.pseudonymised_payments(load_tables(spark, tables_dir).transactions, secret)
    kept = {c.name: c.source for c in SPECS["transaction_splits"].columns if c.name in payments.columns}
    return payments.select(*[payments[name].alias(source) for name, source in kept.items()], "customer_key")


def transaction_search_literal(
    spark: SparkSession, tables_dir: str, texts: tuple[str, ...] = SEARCH_TEXTS, search_literal: bool = True
) -> DataFrame:
    """Main-seller payments whose customer name contains a typed text, as it stands, for each text."""
    found = scans.search_customer_texts(load_tables(spark, tables_dir).transactions, list(texts), search_literal)
    return to_view_columns(found, "transaction_splits", ["search_text"]).select(
        "search_text", *[c.source for c in SPECS["transaction_splits"].columns]
    )


# Reference SQL (DuckDB dialect, over the raw views) for the tests.
TRANSACTION_SEARCH_LITERAL_SQL = """
SELECT search_text, t.*
FROM transaction_splits t
JOIN (VALUES ('joã'), ('jo.'), ('jo_'), ('(')) s(search_text) ON contains(lower(product_name), search_text)
WHERE seller_principal = 'S'
"""
