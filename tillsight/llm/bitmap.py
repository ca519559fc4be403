"""A bitmap of fixed size that tells which of many hashes can't be in a table.

It lets a scan drop nearly all rows that a join would drop, before they are shuffled. Its size
doesn't grow with the table: a larger table only lets more rows through to the join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_bitmap(df: DataFrame, column: str, bits: int) -> np.ndarray:
    """A bitmap of ``2**bits`` bits, as 64-bit words, that has a bit set for each hash."""
    words = 1 << (bits - 6)
    place = F.col(column).bitwiseAND(F.lit(63)).cast("int")
    cells = df.groupBy(
        F.shiftright(column, 6).bitwiseAND(F.lit(words - 1)).alias("cell")
    ).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), place)).alias("bits"))
    found = cells.toArrow()
    bitmap = np.zeros(words, np.uint64)
    bitmap[found["cell"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bitmap


def in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for every key that was not in the table; true for the others and a few more."""
    cell = bitmap[(keys >> np.uint64(6)) & np.uint64(len(bitmap) - 1)]
    return (cell >> (keys & np.uint64(63))) & np.uint64(1) == 1
