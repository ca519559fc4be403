"""Join helpers that keep null join keys from piling up in one task.

Rows whose key is null can never match an equi-join, yet a hash shuffle sends all of them to
one reducer. For outer joins they still have to come back unmatched, so on a large table a small
fraction of null ids turns into one oversized task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _any_null(keys: list[str]):
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def left_join_spreading_null_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """``left.join(right, keys, 'left')`` with the left rows of null keys spread over all tasks.

    Both sides are read once. A further key holds a hash of the row where a key is null and 0
    elsewhere; null keys never match, so it changes where those rows go but not the result.
    """
    row_hash = F.xxhash64(*left.columns)
    spread = left.withColumn("_spread", F.when(_any_null(keys), row_hash).otherwise(F.lit(0)))
    # Written as a condition too, since the optimizer would fold a plain 0 out of the join keys.
    other = right.withColumn(
        "_spread", F.when(_any_null(keys), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    )
    return spread.join(other, [*keys, "_spread"], "left").drop("_spread")
