"""Display text for reports and statements, built from Spark's own formatting functions.

``format_number`` rounds half to even and groups thousands with ``','`` and decimals with
``'.'``; Brazilian text swaps the two marks with ``translate``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.expressions import NO_CUSTOMER_LABEL, money0

CURRENCY_PREFIX = "R$ "


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def brl_currency(col: Column | str) -> Column:
    """``R$ 1.234,56``; negative values keep the sign after the prefix: ``R$ -1.234,56``."""
    return F.concat(F.lit(CURRENCY_PREFIX), F.translate(F.format_number(_c(col), 2), ",.", ".,"))


def count_text(col: Column | str) -> Column:
    """A count with ``'.'`` between thousands: ``1.234``."""
    return F.translate(F.format_number(_c(col), 0), ",", ".")


def abbreviated_brl(col: Column | str) -> Column:
    """Short chart label: ``R$ 1.25 Mi`` from a million, ``R$ 12 Mil`` from a thousand, else ``R$ 950``.

    The unit is chosen before rounding, so 999,999 gives ``R$ 1.000 Mil``; every grouping
    and decimal mark is a point, as the dashboard prints them.
    """
    v = _c(col)
    millions = F.translate(F.format_number(v / F.lit(1_000_000), 2), ",", ".")
    thousands = F.translate(F.format_number(v / F.lit(1_000), 0), ",", ".")
    units = F.translate(F.format_number(v, 0), ",", ".")
    return (
        F.when(v >= 1_000_000, F.concat(F.lit(CURRENCY_PREFIX), millions, F.lit(" Mi")))
        .when(v >= 1_000, F.concat(F.lit(CURRENCY_PREFIX), thousands, F.lit(" Mil")))
        .otherwise(F.concat(F.lit(CURRENCY_PREFIX), units))
    )


def percent_text(col: Column | str) -> Column:
    """``1234.50%``: two decimals, a point and no grouping."""
    return F.concat(F.call_function("format_number", _c(col), F.lit("0.00")), F.lit("%"))


def attainment_text(actual: Column | str, target: Column | str) -> Column:
    """``100 * actual / target`` as percent text; ``0.00%`` without a positive target.

    Rounded once, half to even, from the exact quotient: decimals give the whole hundredths and
    the remainder, since a double of the quotient may lie on the other side of a half.
    """
    goal = _c(target).cast("decimal(28,6)")
    goal = F.when(goal > 0, goal)
    part = F.abs(_c(actual)) * F.lit(Decimal(10_000))
    whole, rest = F.call_function("div", part, goal), part % goal
    up = (rest * 2 > goal) | ((rest * 2 == goal) & (whole % 2 == 1))
    hundredths = whole + up.cast("int")
    signed = F.when(_c(actual) < 0, -hundredths).otherwise(hundredths).cast("decimal(20,0)")
    return F.coalesce(percent_text(signed * F.lit(Decimal("0.01"))), F.lit("0.00%"))


def format_report(
    df: DataFrame,
    money: list[str] = (),
    counts: list[str] = (),
    percents: list[str] = (),
    abbreviated: list[str] = (),
) -> DataFrame:
    """Add ``<column>_text`` display columns to a report or ranking table for export."""
    formats = (
        (money, brl_currency),
        (counts, count_text),
        (percents, percent_text),
        (abbreviated, abbreviated_brl),
    )
    texts = {f"{name}_text": fmt(name) for names, fmt in formats for name in names}
    return df.withColumns(texts)


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks, Unicode blanks)."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


def customer_label(col: Column | str = "customer_name") -> Column:
    """Customer name as a statement prints it: stripped, upper-cased, or the no-customer label."""
    cleaned = F.upper(strip_whitespace(col))
    return F.when(
        cleaned.isNull() | (cleaned == "") | (cleaned == "NONE"), F.lit(NO_CUSTOMER_LABEL)
    ).otherwise(cleaned)


# What a statement line shows for a payment without a time.
INVALID_DATE = "Data inválida"


def statement_fields(prefix_cols: list[Column] | None = None) -> list[Column]:
    """The export fields of one transaction statement line, from standard transaction columns."""
    return [
        *(prefix_cols or []),
        F.coalesce(F.date_format("created_at", "dd/MM/yyyy"), F.lit(INVALID_DATE)).alias("date_text"),
        F.coalesce(F.date_format("created_at", "HH:mm:ss"), F.lit("")).alias("time_text"),
        F.coalesce(F.col("transaction_id").cast("string"), F.lit("N/A")).alias("transaction_id"),
        F.coalesce(F.upper("status"), F.lit("N/A")).alias("status_text"),
        customer_label().alias("customer_text"),
        F.coalesce(F.col("customer_document"), F.lit("")).alias("document_text"),
        F.coalesce(F.col("capture_method"), F.lit("N/A")).alias("method_text"),
        brl_currency(money0("amount")).alias("amount_text"),
    ]
