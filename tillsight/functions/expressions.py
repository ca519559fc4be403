"""Column expressions shared by every report: business predicates, money, calendar, labels.

Everything here is a built-in Spark expression, so it stays inside whole-stage code
generation. Status codes and labels are compared exactly as stored: ``'aprovada'`` and
``'Aprovada '`` are not approved, and a padded ``seller_principal`` is not the main seller.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

# Status and flag codes of the payments platform, as stored in the warehouse.
APPROVED = "Aprovada"
CANCELLED = "Cancelada"
REFUNDED = "Estornada"
CHARGEBACK = "Chargeback"
MAIN_SELLER = "S"
SPLIT_PARTNER = "N"
OUTSIDE_PLATFORM = "outros"
ORDER_COMPLETED = "PGCON"
ORDER_PARTLY_PAID = "PGPAG"
FLAG_ENABLED = "S"

# Payment method classes: the exact single-payment credit code, the credit prefix and
# the two labels the sales report shows for them (composed Unicode).
CREDIT_SINGLE = "Crédito 1x"
CREDIT_PREFIX = "Crédito"
CREDIT_SINGLE_LABEL = "Crédito à Vista"
CREDIT_INSTALMENTS_LABEL = "Crédito Parcelado"

# Customer label printed when a statement line carries no usable customer name.
NO_CUSTOMER_LABEL = "VENDA SEM PEDIDO"


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def money0(col: Column | str) -> Column:
    """A money value with null read as 0.00; the row itself is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, zero_money())


def sum_money(col: Column | str, when: Column | None = None) -> Column:
    """Sum of a money column (null as 0), optionally only over rows where ``when`` holds.

    Always ``decimal(28,2)``, and 0.00 rather than null for a group without matching rows.
    """
    value = money0(col)
    if when is not None:
        value = F.when(when, value).otherwise(zero_money())
    return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY_SUM)


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true (null counts as false), as ``bigint``."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast(T.LongType())


def is_main_seller() -> Column:
    return F.col("seller_principal") == MAIN_SELLER


def is_approved() -> Column:
    """Approved main-seller payment row."""
    return is_main_seller() & (F.col("status") == APPROVED)


def has_merchant_and_time() -> Column:
    return F.col("merchant_id").isNotNull() & F.col("created_at").isNotNull()


def on_platform() -> Column:
    """Sale made on the platform: entry mode not exactly ``'outros'`` (null counts as on)."""
    return ~F.col("entry_mode").eqNullSafe(OUTSIDE_PLATFORM)


def month_of(col: str = "created_at") -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(F.col(col)), "month")


def day_of(col: str = "created_at") -> Column:
    return F.to_date(F.col(col))


def method_class(col: Column | str = "capture_method") -> Column:
    """Simplified payment method: single credit, credit in instalments, or the value as stored."""
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.when(c == CREDIT_SINGLE, F.lit(CREDIT_SINGLE_LABEL))
        .when(c.startswith(CREDIT_PREFIX), F.lit(CREDIT_INSTALMENTS_LABEL))
        .otherwise(c)
    )


def percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as a double; null when ``whole`` is 0 or null."""
    return F.when(whole != 0, part.cast("double") * 100.0 / whole.cast("double"))


def ratio(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double; null when ``whole`` is 0 or null."""
    return F.when(whole != 0, part.cast("double") / whole.cast("double"))


def attainment(actual: Column, target: Column) -> Column:
    """Target attainment in percent: ``100 * actual / target`` if the target is above 0, else 0."""
    return F.when(target > 0, actual.cast("double") * 100.0 / target).otherwise(F.lit(0.0))


def flag_enabled(col: str) -> Column:
    """A profile flag switches a report on only when it is exactly ``'S'``."""
    return F.col(col).eqNullSafe(FLAG_ENABLED)
