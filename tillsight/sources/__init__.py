"""Readers for the payments warehouse views and the merchant profile store."""

from tillsight.sources.views import (
    ORDER_LINES,
    ORDERS,
    PROFESSIONALS,
    PROFILES,
    SPECS,
    TRANSACTIONS,
    Tables,
    conform,
    load_tables,
    read_view,
    to_view_columns,
    view_path,
)

__all__ = [
    "ORDER_LINES",
    "ORDERS",
    "PROFESSIONALS",
    "PROFILES",
    "SPECS",
    "TRANSACTIONS",
    "Tables",
    "conform",
    "load_tables",
    "read_view",
    "to_view_columns",
    "view_path",
]
