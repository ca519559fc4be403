"""Payments without names and tax documents that still link one customer's payments."""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def customer_key(document: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of a document's digits under ``secret``, in hex; null without any digit.

    Keys follow from the document and the secret alone. Tax documents are few enough to try them
    all, so a plain hash would give them away; without the secret these keys don't.

    The secret travels inside the function that the tasks run, never as a literal of the plan,
    which Spark writes to its logs and shows in ``explain()``.
    """
    if not secret:
        raise ValueError("the secret is empty")

    def key(digits: str | None) -> str | None:
        return hmac.digest(secret, digits.encode(), hashlib.sha256).hex() if digits else None

    @F.pandas_udf("string")
    def keys(digits: pd.Series) -> pd.Series:
        return digits.map(key)

    return keys(F.regexp_replace(document, "[^0-9]", ""))


def pseudonymised_payments(transactions: DataFrame, secret: bytes | None = None) -> DataFrame:
    """Every payment row without customer name and document, with a ``customer_key`` instead.

    Without a ``secret`` a new one is drawn and forgotten: the keys then link payments within this
    result, but not with any other.
    """
    secret = secrets.token_bytes(32) if secret is None else secret
    keyed = transactions.withColumn("customer_key", customer_key(F.col("customer_document"), secret))
    return keyed.drop("customer_name", "customer_document")
