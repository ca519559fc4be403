"""Declared schemas of the warehouse views and readers that conform raw extracts to them.

The payments warehouse exposes four flat views and one document collection of merchant
profiles. Their column names differ between views (the merchant is ``people_id_conciliation``
in one and ``responsible_id`` in another), so every reader renames to one standard vocabulary:
``merchant_id``, ``created_at``, ``order_id`` and so on. Operators only ever see standard names;
:func:`to_view_columns` maps a result back to the warehouse names for row-level exports.

Reading conforms a raw extract in one projection: column names are trimmed and lower-cased,
each declared column is taken as is when its type already matches (so the Parquet scan keeps
its pushed filters and pruned columns), ``try_cast`` otherwise (unparsable values become null
and the row stays), and a declared column that is absent becomes a typed null.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
# Day-partition column of views stored partitioned by the calendar day of their event time.
PARTITION_DATE = "business_date"

TARGET_MAPS = T.ArrayType(T.MapType(T.StringType(), T.DoubleType()))
KPIS_TYPE = T.ArrayType(
    T.StructType([T.StructField("GMV", TARGET_MAPS), T.StructField("TPV", TARGET_MAPS)])
)


@dataclass(frozen=True)
class ViewColumn:
    source: str
    name: str
    dtype: T.DataType


@dataclass(frozen=True)
class ViewSpec:
    view: str
    columns: tuple[ViewColumn, ...]

    @property
    def schema(self) -> T.StructType:
        """The declared schema under the warehouse's own column names."""
        return T.StructType([T.StructField(c.source, c.dtype) for c in self.columns])

    @property
    def standard_names(self) -> list[str]:
        return [c.name for c in self.columns]


def _spec(view: str, *cols: tuple[str, str, T.DataType]) -> ViewSpec:
    return ViewSpec(view, tuple(ViewColumn(s, n, t) for s, n, t in cols))


S, L, TS = T.StringType(), T.LongType(), T.TimestampNTZType()

TRANSACTIONS = _spec(
    "transaction_splits",
    ("transaction_id", "transaction_id", L),
    ("people_id_conciliation", "merchant_id", S),
    ("created_at_gmt_minus_3", "created_at", TS),
    ("seller_principal", "seller_principal", S),
    ("status", "status", S),
    ("amount", "amount", MONEY),
    ("entry_mode", "entry_mode", S),
    ("product_capture", "capture_method", S),
    ("product_name", "customer_name", S),
    ("customer_document", "customer_document", S),
)

ORDERS = _spec(
    "merchant_orders",
    ("document_id", "order_id", L),
    ("people_id_conciliation", "merchant_id", S),
    ("created_at_gmt_minus_3", "created_at", TS),
    ("status", "status", S),
    ("total_amount", "total_amount", MONEY),
    ("value", "value", MONEY),
    ("value_paid", "value_paid", MONEY),
    ("value_pending", "value_pending", MONEY),
    ("total_split", "total_split", MONEY),
)

ORDER_LINES = _spec(
    "order_lines",
    ("document_id", "order_id", L),
    ("responsible_id", "merchant_id", S),
    ("people_id", "person_id", S),
    ("created_at_gmt_minus_3", "created_at", TS),
    ("description", "description", S),
    ("value", "gross_value", MONEY),
    ("value_discount", "net_value", MONEY),
    ("status", "line_status", S),
)

PROFESSIONALS = _spec(
    "professionals",
    ("people_id", "person_id", S),
    ("alias_name", "alias_name", S),
)

PROFILES = _spec(
    "merchant_profiles",
    ("people_id", "merchant_id", S),
    ("kpi_control", "kpi_control", S),
    ("dashboard_order_control", "order_control", S),
    ("kpis", "kpis", KPIS_TYPE),
)

SPECS: dict[str, ViewSpec] = {
    s.view: s for s in (TRANSACTIONS, ORDERS, ORDER_LINES, PROFESSIONALS, PROFILES)
}


def _conformed(df: DataFrame, column: ViewColumn) -> Column:
    if column.source not in df.columns:
        return F.lit(None).cast(column.dtype).alias(column.name)
    current = df.schema[column.source].dataType
    col = F.col(column.source)
    if current != column.dtype:
        col = col.try_cast(column.dtype)
    return col.alias(column.name)


def conform(df: DataFrame, view: str) -> DataFrame:
    """Project a raw extract onto the declared schema of ``view``, under standard names.

    Extra columns are dropped, except a ``business_date`` day-partition column, which period
    filters use to prune partitions. The projection is a single ``select``, so Catalyst still
    prunes columns and pushes filters into the scan below it.
    """
    spec = SPECS[view]
    normalized = df.toDF(*[c.strip().lower() for c in df.columns])
    columns = [_conformed(normalized, c) for c in spec.columns]
    if PARTITION_DATE in normalized.columns:
        columns.append(F.col(PARTITION_DATE).try_cast(T.DateType()).alias(PARTITION_DATE))
    return normalized.select(*columns)


def read_view(spark: SparkSession, path: str, view: str) -> DataFrame:
    """Read one warehouse view stored as Parquet at ``path`` and conform it."""
    return conform(spark.read.parquet(path), view)


def to_view_columns(df: DataFrame, view: str, extra: list[str] | None = None) -> DataFrame:
    """Rename standard columns back to the warehouse names of ``view``, in declared order."""
    spec = SPECS[view]
    cols = [F.col(c.name).alias(c.source) for c in spec.columns]
    return df.select(*cols, *[F.col(e) for e in (extra or [])])


class Tables:
    """Views of one warehouse snapshot under standard column names, read on first use.

    A report that needs two views only resolves those two, so no other view's files are
    listed or their footers read. Views come from Parquet datasets under ``tables_dir``, or,
    with ``database``, from catalog tables of that database (which may be bucketed). With
    ``merchants``, every view that has a merchant holds only their rows, so any report runs for
    them alone and the filter reaches each scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str | None = None,
        database: str | None = None,
        merchants: list[str] | None = None,
    ):
        if (tables_dir is None) == (database is None):
            raise ValueError("give exactly one of tables_dir and database")
        self._spark = spark
        self._dir = tables_dir
        self._database = database
        self._merchants = merchants

    def for_merchants(self, merchants: list[str]) -> "Tables":
        """The same snapshot, cut to the rows of ``merchants``."""
        return Tables(self._spark, self._dir, self._database, merchants)

    def _read(self, spec: ViewSpec) -> DataFrame:
        if self._database is not None:
            view = conform(self._spark.table(f"{self._database}.{spec.view}"), spec.view)
        else:
            view = read_view(self._spark, view_path(self._dir, spec.view), spec.view)
        if self._merchants is None or "merchant_id" not in view.columns:
            return view
        return view.where(F.col("merchant_id").isin(self._merchants))

    @cached_property
    def transactions(self) -> DataFrame:
        return self._read(TRANSACTIONS)

    @cached_property
    def orders(self) -> DataFrame:
        return self._read(ORDERS)

    @cached_property
    def order_lines(self) -> DataFrame:
        return self._read(ORDER_LINES)

    @cached_property
    def professionals(self) -> DataFrame:
        return self._read(PROFESSIONALS)

    @cached_property
    def profiles(self) -> DataFrame:
        return self._read(PROFILES)


def view_path(tables_dir: str, view: str) -> str:
    return os.path.join(tables_dir, f"{view}.parquet")


def load_tables(spark: SparkSession, tables_dir: str) -> Tables:
    """The snapshot stored under ``tables_dir`` (one Parquet dataset per view)."""
    return Tables(spark, tables_dir)
