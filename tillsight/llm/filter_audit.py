"""What each quality filter removes, in every order that a chain of five could run in.

A document is described by the set of filters that it fails, its mask. All documents are counted by
part and mask; the 120 orders are then worked out from the counts alone.

Number the orders lexicographically. A mask is removed at the step where its first filter stands, and
the orders that begin with a given run of passed filters and then that filter are consecutive. So each
(mask, step) covers a few intervals of numbers. Its count is added where an interval starts and
subtracted where it ends, and a running sum over the 120 numbers gives what every order removes at
that step.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.words import text_key
from tillsight.operators.materialize import materialize, work_folder

FILTERS = "ABCDE"
ORDERS = ["".join(p) for p in permutations(FILTERS)]
# The filter that compares a text with those of other documents; the rest look at one text.
REPEATED_TEXT = "E"

_WORDS = r"[^\x20\x09-\x0D]+"
_COUNTS = ("n", "good", "toxic")


def text_filters(text: Column) -> dict[str, Column]:
    """Whether a text fails each filter that needs nothing but the text."""
    words = F.regexp_extract_all(text, F.lit(_WORDS), F.lit(0))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals > 10 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def removal_intervals() -> Iterator[tuple[int, int, int, int]]:
    """(mask, step, first order, order after the last) for every run of orders that remove a mask.

    Bit ``i`` of a mask stands for filter ``i``.
    """

    def extend(mask: int, left: list[int], step: int, first: int) -> Iterator[tuple[int, int, int, int]]:
        size = factorial(len(left) - 1)
        for digit, candidate in enumerate(left):
            start = first + digit * size
            if mask >> candidate & 1:
                yield mask, step, start, start + size
            else:
                yield from extend(mask, left[:digit] + left[digit + 1 :], step + 1, start)

    for mask in range(1, 1 << len(FILTERS)):
        yield from extend(mask, list(range(len(FILTERS))), 1, 0)


def count_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by ``part`` and ``mask``: all (``n``), the good and the toxic ones.

    Equal texts share their mask but for the filter on repeated texts, which only the smallest id
    passes. So texts are counted by their hash, and no copy is compared with another.
    """
    bit = {name: 1 << i for i, name in enumerate(FILTERS)}
    failed = [F.when(f, bit[name]).otherwise(0) for name, f in text_filters(F.col("text")).items()]
    known = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    kind = ["key", "mask", "part", "good", "toxic"]
    texts = (
        docs.select("doc_id", *[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "text")])
        .select("doc_id", text_key().alias("key"), sum(failed, F.lit(0)).alias("mask"), F.col("lang").alias("part"))
        .join(known, "doc_id", "left")
        .fillna(False, ["good", "toxic"])
        .groupBy(*kind)
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    )
    first_of_all = F.min("first").over(Window.partitionBy("key"))
    passes = F.col("first").eqNullSafe(first_of_all).cast("bigint")
    repeated = F.struct(
        (F.col("mask") + bit[REPEATED_TEXT]).alias("mask"), (F.col("n") - F.col("passes")).alias("n")
    )
    split = texts.withColumn("passes", passes).select(
        "part", "good", "toxic", F.inline(F.array(repeated, F.struct("mask", F.col("passes").alias("n"))))
    )
    return split.where("n > 0").groupBy("part", "mask").agg(
        F.sum("n").alias("n"),
        *[F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic")],
    )


def audit_orders(counts: DataFrame) -> DataFrame:
    """What each step of each filter order keeps and removes, from ``counts`` by part and mask.

    ``counts`` is read several times and should be a written table. One row for each part, order and
    step; the figures are those of :func:`audit_filters`.
    """
    spark = counts.sparkSession

    def having(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    bits = [1 << i for i in range(len(FILTERS))]
    parts = counts.groupBy("part").agg(
        F.sum("n").alias("total"),
        F.array(*[having(F.col("mask").bitwiseAND(b) != 0) for b in bits]).alias("fails"),
        F.array(*[having(F.col("mask") == b) for b in bits]).alias("only_fails"),
    )
    intervals = spark.createDataFrame(list(removal_intervals()), "mask int, step int, first int, after int")
    ends = F.array(
        F.struct(F.col("first").alias("number"), *_COUNTS),
        F.struct(F.col("after").alias("number"), *[(-F.col(c)).alias(c) for c in _COUNTS]),
    )
    changes = counts.join(intervals, "mask").select("part", "step", F.inline(ends))
    numbers = F.explode(F.sequence(F.lit(0), F.lit(len(ORDERS) - 1))).alias("number")
    every = (
        parts.select("part", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
        .select("part", "step", numbers, *[F.lit(0).cast("bigint").alias(c) for c in _COUNTS])
    )
    by_number = Window.partitionBy("part", "step").orderBy("number")
    removed = (
        every.unionByName(changes)
        .groupBy("part", "step", "number")
        .agg(*[F.sum(c).alias(c) for c in _COUNTS])
        .select("part", "step", "number", *[F.sum(c).over(by_number).alias(c) for c in _COUNTS])
        .where(F.col("number") < len(ORDERS))
        .withColumn("filter_order", F.get(F.lit(ORDERS), F.col("number")))
        .withColumn("filter", F.substring("filter_order", F.col("step"), 1))
    )
    place = F.instr(F.lit(FILTERS), F.col("filter")) - 1
    so_far = Window.partitionBy("part", "number").orderBy("step")
    return removed.join(parts, "part").select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - F.sum("n").over(so_far)).alias("kept"),
        F.col("n").alias("removed"),
        (F.get("fails", place) - F.col("n")).alias("redundant"),
        F.get("only_fails", place).alias("unique_fails"),
        F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"),
        F.sum("n").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every order of the five filters does to ``docs`` (doc_id, text, lang), by language.

    Filters: A under 100 words; B under 80% distinct words; C over 10% capitals; D one of
    ``#$%&*|``; E the text of a smaller doc_id. One row for each ``part`` (language, null as empty
    string), ``filter_order`` and ``step``, with the documents ``kept`` after the step, ``removed``
    by it, ``redundant`` (they fail its filter but went earlier), ``unique_fails`` (they fail no
    other), ``good_lost`` and ``toxic_lost`` (removed, by ``labels``), and ``shapley``: what the
    step's filter removes in all orders together.

    A null text counts as empty. A row repeated with its id counts as a copy. Without documents
    there are no rows.
    """
    folder = work_folder(docs.sparkSession, "filter_masks")
    return audit_orders(materialize(count_masks(docs, labels), folder))
