"""Views stored by day, so that a report on a period reads only that period's days.

Period filters prune the day partitions (see :func:`tillsight.functions.periods.prune_to`). The
views written here have the names and columns of the raw extracts, so every report reads them alike.
"""

from __future__ import annotations

import os
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.sources.views import PARTITION_DATE, SPECS, read_view, view_path

# The views with an event time, and the amount that their daily totals add up.
DAILY_VIEWS = {"transaction_splits": "amount", "merchant_orders": "total_amount", "order_lines": "net_value"}


def _with_day(raw: DataFrame, view: str) -> DataFrame:
    """``raw`` unchanged but for the day of its event time, which is null without a readable time."""
    source = next(c.source for c in SPECS[view].columns if c.name == "created_at")
    time = next((F.col(f"`{c}`") for c in raw.columns if c.strip().lower() == source), F.lit(None))
    return raw.withColumn(PARTITION_DATE, time.try_cast(T.TimestampNTZType()).cast(T.DateType()))


def _is_one_of(days: list[date | None]) -> Column:
    day = F.col(PARTITION_DATE)
    dated = day.isin([d for d in days if d is not None])
    return F.coalesce(dated, F.lit(False)) | (day.isNull() if None in days else F.lit(False))


def store_by_day(
    spark: SparkSession, tables_dir: str, output_dir: str, view: str, days: list[date | None] | None = None
) -> None:
    """Write one view of ``tables_dir`` to ``output_dir``, divided by day.

    Every row is stored once with all its columns; rows without a time have a part of their own.
    With ``days`` (None stands for the undated rows) only their parts are replaced, also by nothing
    where a day has no rows any more. Adaptive execution deals the rows to tasks by day, splitting
    large days and joining small ones, so a day that holds much of the table spans many files.
    """
    rows = _with_day(spark.read.parquet(view_path(tables_dir, view)), view)
    target = view_path(output_dir, view)
    if days is None:
        rows.hint("rebalance", PARTITION_DATE).write.mode("overwrite").partitionBy(PARTITION_DATE).parquet(target)
        return
    chosen = rows.where(_is_one_of(days))
    (
        chosen.hint("rebalance", PARTITION_DATE)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_DATE)
        .parquet(target)
    )
    # The write above leaves days alone that have no rows now. There are at most as many as were asked for.
    stored = read_view(spark, target, view).where(_is_one_of(days)).select(PARTITION_DATE).distinct()
    for row in stored.exceptAll(chosen.select(PARTITION_DATE).distinct()).collect():
        day = row[0] or "__HIVE_DEFAULT_PARTITION__"
        chosen.drop(PARTITION_DATE).limit(0).write.mode("overwrite").parquet(f"{target}/{PARTITION_DATE}={day}")


def daily_totals(spark: SparkSession, stored_dir: str) -> DataFrame:
    """Rows and amount of every stored view and day; null amounts count as 0."""

    def totals(view: str, amount: str) -> DataFrame:
        return (
            read_view(spark, view_path(stored_dir, view), view)
            .groupBy(F.lit(view).alias("table_name"), PARTITION_DATE)
            .agg(
                F.count("*").alias("rows"),
                F.coalesce(F.sum(amount), F.lit(0)).cast(T.DecimalType(28, 2)).alias("amount"),
            )
        )

    return reduce(DataFrame.unionByName, [totals(*view) for view in DAILY_VIEWS.items()])


def store_views_by_day(
    spark: SparkSession, tables_dir: str, output_dir: str, days: list[date | None] | None = None
) -> DataFrame:
    """Store payments, orders and order lines by day; returns what ``output_dir`` then holds, by day."""
    if os.path.abspath(tables_dir) == os.path.abspath(output_dir):
        raise ValueError("the views can't be stored over the extracts they are read from")
    for view in DAILY_VIEWS:
        store_by_day(spark, tables_dir, output_dir, view, days)
    return daily_totals(spark, output_dir)
