"""Row numbering within groups that does not put a whole group into one task.

``row_number().over(Window.partitionBy(group))`` sorts each group inside a single task. When
one merchant holds a third of all rows that task holds a third of the data. Two shapes avoid
it here:

* :func:`top_rows_per_group` keeps the first ``k`` rows of each group. The filter on the rank
  lets Spark plan a ``WindowGroupLimit`` before the shuffle, so each task sends at most ``k``
  rows per group.
* :func:`number_rows` numbers *every* row. It sorts globally (range partitioning splits a
  large group over many tasks), counts each group's rows per sorted partition, turns those
  counts into per-partition offsets with a window over the small count table, and adds the
  offset to each row's index inside its partition. The sorted, indexed rows are written once
  to the shared checkpoint folder first, so both branches read the same numbering and a lost
  executor cannot make them disagree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.operators.materialize import materialize, work_folder

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def top_rows_per_group(
    df: DataFrame, group_cols: list[str], order_cols: list[Column], k: int, name: str = "position"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order_cols`` order, numbered 1..k in ``name``."""
    rn = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn(name, rn).where(F.col(name) <= F.lit(k))


def number_rows(
    df: DataFrame, group_cols: list[str], order_cols: list[Column], name: str = "position"
) -> DataFrame:
    """``row_number()`` within ``group_cols`` in ``order_cols`` order, as ``bigint``, skew-safe.

    ``order_cols`` should make the order total (add tie-breakers); rows that tie on every
    column are interchangeable, so their numbers may come in either order.
    """
    ordered = df.orderBy(*[F.col(g).asc_nulls_first() for g in group_cols], *order_cols)
    indexed = materialize(
        ordered.withColumn("_row_id", F.monotonically_increasing_id()),
        work_folder(df.sparkSession, "number_rows"),
    )
    indexed = indexed.withColumn("_part", F.shiftright("_row_id", _INDEX_BITS)).withColumn(
        "_index", F.col("_row_id").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    )
    keys = {g: f"_key_{i}" for i, g in enumerate(group_cols)}
    blocks = (
        indexed.groupBy("_part", *group_cols)
        .agg(F.min("_index").alias("_first"), F.count("*").alias("_rows"))
        .withColumnsRenamed({"_part": "_block_part", **keys})
    )
    before = Window.partitionBy(*keys.values()).orderBy("_block_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    cond = [F.col("_part") == F.col("_block_part")] + [
        F.col(g).eqNullSafe(F.col(k)) for g, k in keys.items()
    ]
    position = F.col("_index") - F.col("_first") + F.col("_offset") + F.lit(1)
    return indexed.join(blocks, cond, "inner").select(
        *df.columns, position.cast(T.LongType()).alias(name)
    )


def sums_before(
    df: DataFrame, group_cols: list[str], order_col: str, value: str, name: str, folder: str
) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows of the group with a smaller ``order_col``.

    ``df`` has one row for each group and ``order_col``, neither null. The sorted rows are written
    to ``folder``, which the result reads; the caller may delete it when nothing needs the result.
    """
    ordered = df.orderBy(*group_cols, order_col).withColumn("_part", F.spark_partition_id())
    placed = materialize(ordered, folder)
    keys = ["_part", *group_cols]
    earlier_parts = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier_rows = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        placed.groupBy(*keys)
        .agg(F.sum(value).alias("_sum"))
        .select(*keys, F.coalesce(F.sum("_sum").over(earlier_parts), F.lit(0)).alias("_offset"))
    )
    inside = F.coalesce(F.sum(value).over(earlier_rows), F.lit(0))
    return (
        placed.withColumn("_inside", inside)
        .join(offsets, keys)
        .select(*df.columns, (F.col("_inside") + F.col("_offset")).alias(name))
    )
