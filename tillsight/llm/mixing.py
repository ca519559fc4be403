"""Mixing documents of several sources to target weights by weighted fair queueing.

Each source sends its documents in a shuffled order, and starts again when it has sent them all,
up to a limit of repeats. A document's virtual finish time is what its source has sent by then,
in words, divided by the source's weight. Sorting all documents by that time interleaves the
sources in proportion to their weights, and cutting the order at the total budget ends the mix.
A source that has nothing left to send leaves its share to the others by weight.

The time of the cut follows from the sizes and weights of the sources alone. The document that a
source is sending at the cut counts with the words it has sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.materialize import materialize, work_folder

REPEATS = 2
SHARE = 1.5
WEIGHTS = (3, 1, 2)
# Every source is cut into this many parts by the shuffled order, so that none is one task's work.
PARTS = 4096
SEED = 11

_WORD = r"[^\x20\x09-\x0D]+"


def text_size() -> Column:
    """Words of the column ``text``, between white space of ASCII; 0 for null."""
    return F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("bigint")


def rotating_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``sources`` (source, ...) with ``weight``: the given ones in turn, by name, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turns = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(turns, (place % len(weights)).cast("int")))


def source_targets(sources: DataFrame, share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``: the words the mix takes of each.

    Together they are ``share`` of all words, dealt by weight; none is above ``repeats`` times its
    source, and what is cut off there goes to the others by weight. One row per source.
    """
    every = Window.partitionBy()
    limit = F.col("source_size") * F.lit(float(repeats))
    # Sources run dry in this order. Up to the first that doesn't, time is what is left by weight.
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) * F.lit(share) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    timed = sources.withColumn("_time", left / weight).withColumn("_dry", limit / F.col("weight"))
    end = F.min_by("_time", F.when(F.col("_time") <= F.col("_dry"), F.col("_dry"))).over(every)
    target = F.least(limit, F.coalesce(end * F.col("weight"), limit))
    return timed.withColumn("target", target).drop("_time", "_dry")


def _sent(size: Column, before: Column, budget: Column) -> Column:
    """Words of a document sent within a budget of its source, after ``before`` others."""
    return F.greatest(F.lit(0), F.least(size, budget - before)).cast("bigint")


def _queued(docs: DataFrame, weights: tuple[float, ...], share: float) -> DataFrame:
    """Rows (source, size, _turn, ...) with their source's figures and the words sent before them."""
    # A key without nulls lets the window and the join below share one shuffle.
    queue = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    keyed = docs.withColumn("_queue", queue).withColumn("_part", F.pmod("_turn", F.lit(PARTS)))
    parts = materialize(
        keyed.groupBy("source", "_queue", "_part").agg(F.sum("size").alias("_sum")),
        work_folder(docs.sparkSession, "mixing_parts"),
    )
    sources = parts.groupBy("source").agg(F.sum("_sum").alias("source_size"))
    targets = source_targets(rotating_weights(sources, weights), share).withColumnRenamed("source", "_of")
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    figures = (
        parts.withColumn("_earlier", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
        .join(targets, F.col("source").eqNullSafe(F.col("_of")))
        .select("_queue", "_part", "_earlier", "source_size", "weight", "target")
    )
    within = Window.partitionBy("_queue", "_part").orderBy("_turn", "size").rowsBetween(Window.unboundedPreceding, -1)
    return (
        keyed.withColumn("_within", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(figures, ["_queue", "_part"])
        .withColumn("_before", F.col("_earlier") + F.col("_within"))
        .drop("_queue", "_part", "_earlier", "_within")
    )


def _turn() -> Column:
    """A document's place in the shuffled order; the same in every run."""
    return F.xxhash64("doc_id", F.lit(SEED))


def mix_shares(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """How much the mix takes of each row of ``docs`` (doc_id, source, text), in the mix's order.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words, repeats counted) and
    ``finish`` (virtual time when it is first sent). Null is a source of its own; null and empty
    texts have no words and nothing is taken of them.
    """
    sizes = docs.select("doc_id", "source", text_size().alias("size"), _turn().alias("_turn"))
    queued = _queued(materialize(sizes, work_folder(docs.sparkSession, "mixing_sizes")), weights, share)
    budget = F.round("target")
    taken = sum(
        (_sent(F.col("size"), F.col("_before") + F.col("source_size") * i, budget) for i in range(REPEATS)),
        F.lit(0),
    )
    finish = (F.col("_before") + F.col("size")) / F.col("weight")
    return queued.select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), finish.alias("finish")
    ).orderBy("finish", "doc_id")


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """The mix itself: a row of ``docs`` for each time it is sent, in order, with all its columns.

    Adds ``mix_finish``, the time by which the rows are sorted, and ``mix_words``, the words that
    count; they are fewer than the text's only for the last document of a source.
    """
    rows = docs.select(F.struct("*").alias("_row"), "source", text_size().alias("size"), _turn().alias("_turn"))
    queued = _queued(rows, weights, share)
    repeated = queued.withColumn("_lap", F.explode(F.sequence(F.lit(0), F.lit(REPEATS - 1))))
    before = F.col("_before") + F.col("source_size") * F.col("_lap")
    return (
        repeated.withColumn("mix_words", _sent(F.col("size"), before, F.round("target")))
        .where("mix_words > 0")
        .withColumn("mix_finish", (before + F.col("size")) / F.col("weight"))
        .select(*[F.col("_row")[c].alias(c) for c in docs.columns if c not in ("mix_words", "mix_finish")], "mix_words", "mix_finish")
        .orderBy("mix_finish", "doc_id")
    )
