"""Fingerprints of texts by consistent weighted sampling, with built-in functions only.

A text is a weighted set: its words, each weighing as often as it occurs. For each place of the
fingerprint every word draws, by its hash, two gamma-distributed numbers and a shift; from them and its
weight follow a level and a rank, and the word with the lowest rank is the sample. Draws depend on word
and weight alone, so two texts have the same sample with a probability equal to their generalised
Jaccard similarity: the sum of the smaller weights over the sum of the larger. The share of equal
samples estimates it with a standard error of at most 0.089 (``0.5 / sqrt(SAMPLES)``).

Texts are dealt to ranges of ids once. Neighbours, edits, word counts and samples are then worked out
inside each range without any further shuffle.
"""

from __future__ import annotations

from math import ceil, isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLES = 32
RANGE_ROWS = 2000
# More ranges than this would make the table of their bounds large; ranges then grow instead.
MAX_RANGES = 250_000

_WORD_ENDS = r"[^\p{L}\p{M}\p{N}]+"
_SAMPLE_BITS = (1 << 32) - 1
_NO_SAMPLE = (1 << 63) - 1


def likeness(left: Column, right: Column) -> Column:
    """The estimated similarity of two fingerprints (arrays); 1 for two texts without words."""
    equal = F.size(F.filter(F.zip_with(left, right, lambda a, b: a == b), lambda same: same))
    return (
        F.when(left.isNull() & right.isNull(), 1.0)
        .when(left.isNull() | right.isNull(), 0.0)
        .otherwise(equal / F.size(left))
    )


def ranked_sample(word: Column, log_weight: Column, place: int) -> Column:
    """What a word puts up for one place of the fingerprint: its rank, then 32 bits for the sample.

    The lowest number of a text wins. Ranks are logarithms in steps of 2**-24.
    """
    first, second = F.xxhash64(word, F.lit(2 * place)), F.xxhash64(word, F.lit(2 * place + 1))

    def uniform(number: Column, shift: int) -> Column:
        return (F.shiftrightunsigned(number, shift).bitwiseAND(F.lit((1 << 21) - 1)) + F.lit(0.5)) * F.lit(2.0**-21)

    scale = -F.log(uniform(first, 0) * uniform(first, 21))
    chance = -F.log(uniform(second, 0) * uniform(second, 21))
    shift = uniform(first, 42)
    level = F.floor(log_weight / scale + shift)
    rank = F.log(chance) - scale * (level - shift + F.lit(1.0))
    # Ranks lie between -64 and 4, also for the rarest draws and the heaviest words.
    steps = F.greatest(F.lit(0).cast("bigint"), F.floor((rank + F.lit(64.0)) * F.lit(2.0**24)))
    return F.shiftleft(steps, 32).bitwiseOR(F.xxhash64(first, level).bitwiseAND(F.lit(_SAMPLE_BITS)))


def id_ranges(docs: DataFrame, rows: int) -> Column:
    """The number of the id range that ``doc_id`` is in; ranges have about ``rows`` rows each."""
    count = docs.count()
    parts = min(MAX_RANGES, ceil(count / rows))
    if parts < 2:
        return F.lit(0)
    shares = [i / parts for i in range(1, parts)]
    found = docs.agg(F.percentile_approx("doc_id", shares, max(10_000, 10 * parts))).first()[0]
    bounds = sorted(set(found or []))
    if not bounds:
        return F.lit(0)
    # Two short searches instead of one long one.
    group = isqrt(len(bounds)) + 1
    groups = [bounds[i : i + group] for i in range(0, len(bounds), group)]
    heads = F.array(*[F.lit(g[0]) for g in groups])
    tails = F.array(*[F.array(*[F.lit(b) for b in g]) for g in groups])
    below = lambda array: F.size(F.filter(array, lambda bound: bound <= F.col("doc_id")))
    at = below(heads)
    return F.when(F.col("doc_id").isNull(), F.lit(len(bounds) + 1)).when(at == 0, F.lit(0)).otherwise(
        (at - 1) * group + below(F.element_at(tails, F.greatest(at, F.lit(1))))
    )


def with_next_text(docs: DataFrame, rows: int = RANGE_ROWS) -> DataFrame:
    """Each document with its range, its place there and the ``next`` document's text by id.

    The last document's next is the first. Equal ids follow by text, null ids come last. Every
    range also ends with a ``guest``: a copy of the first document after it.
    """
    ranged = docs.withColumn("range", id_ranges(docs.select("doc_id"), rows))
    # One row per range: the first text of the range after it.
    lowest = ranged.groupBy("range").agg(F.min("doc_id").alias("_lowest"))
    firsts = (
        ranged.join(F.broadcast(lowest.withColumnRenamed("range", "_range")),
                    (F.col("range") == F.col("_range")) & F.col("doc_id").eqNullSafe(F.col("_lowest")))
        .groupBy("range").agg(F.min("text").alias("text"))
    )
    order = Window.orderBy("range")
    last = F.max("range").over(Window.partitionBy())
    guests = firsts.select(
        F.coalesce(F.lag("range").over(order), last).alias("range"), "text",
        F.lit(None).cast("bigint").alias("doc_id"), F.lit(True).alias("guest"),
    )
    both = ranged.withColumn("guest", F.lit(False)).unionByName(guests)
    by_id = Window.partitionBy("range").orderBy("guest", F.col("doc_id").asc_nulls_last(), "text")
    return both.select(
        "range", "doc_id", "guest", "text",
        F.row_number().over(by_id).alias("place"), F.lead("text").over(by_id).alias("next"),
    )


def _words(text: Column) -> Column:
    """Hashes of the words of a text."""
    words = F.filter(F.split(F.lower(text), _WORD_ENDS), lambda word: word != "")
    return F.transform(words, lambda word: F.xxhash64(word))


def with_word_counts(texts: DataFrame) -> DataFrame:
    """One row per distinct word of each text: its hash ``word`` and its ``count`` there; ``text`` goes.

    Words are counted inside the row of their text, so that a task holds those of one text at a time
    and not of all its texts. A text without words keeps one row, with a null ``word``.
    """
    kept = [name for name in texts.columns if name != "text"]
    words = texts.select(*kept, F.sort_array(_words(F.col("text"))).alias("words"))
    # Equal words stand together: each ends where another follows, and began where the last one ended.
    end = lambda word, i: F.when(~word.eqNullSafe(F.get("words", i + 1)), i + 1)
    ends = words.withColumn("ends", F.array_compact(F.transform("words", end)))
    counted = F.transform("ends", lambda end, i: F.struct(
        F.get("words", end - 1).alias("word"), (end - F.coalesce(F.get("ends", i - 1), F.lit(0))).alias("count")
    ))
    return ends.select(*kept, F.inline_outer(counted))


def fingerprint_neighbours(docs: DataFrame, samples: int = SAMPLES, rows: int = RANGE_ROWS) -> DataFrame:
    """Fingerprints of each text and of its edit, and how alike it is to that and the next text.

    In the edit, the last half of the text (rounded down) gives way to as many characters from the
    start of the next document. Returns one row per row of ``docs`` (doc_id, text): ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``. A null text is an empty one; texts without words have an empty fingerprint.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.length("text") - half), F.substring("next", F.lit(1), half)
    )
    versions = F.when(F.col("guest"), F.array("text")).otherwise(F.array(F.col("text"), edited))
    each = with_next_text(texts, rows).select("range", "place", "doc_id", "guest", F.posexplode(versions).alias("version", "text"))
    whole = ["range", "place", "version", "guest", "doc_id", "n_chars", "sha"]
    sized = each.withColumns({"n_chars": F.length("text").cast("bigint"), "sha": F.sha2("text", 256)})
    counted = with_word_counts(sized).select(
        *whole, "word", F.log("count").alias("log_weight"),
        # The missing word of a text without any puts up nothing lower than this.
        F.when(F.col("word").isNull(), F.lit(_NO_SAMPLE)).otherwise(F.lit(0)).alias("least"),
    )
    samples_of = [F.min(ranked_sample(F.col("word"), F.col("log_weight"), i).bitwiseOR(F.col("least"))) for i in range(samples)]
    signed = counted.groupBy(*whole).agg(F.array(*samples_of).alias("samples"))
    low_bits = F.transform("samples", lambda s: s.bitwiseAND(F.lit(_SAMPLE_BITS)))
    found = F.when(F.get("samples", F.lit(0)) < _NO_SAMPLE, low_bits)
    rows_of = signed.select(*whole, found.alias("samples"))
    following = Window.partitionBy("range").orderBy("place", "version")
    lined = rows_of.select(
        "*", F.lead("sha").over(following).alias("edited_sha256"),
        F.lead("samples").over(following).alias("edited"), F.lead("samples", 2).over(following).alias("next"),
    ).where((F.col("version") == 0) & ~F.col("guest"))
    as_text = lambda array: F.coalesce(
        F.array_join(F.transform(array, lambda s: F.lpad(F.lower(F.hex(s)), 8, "0")), ""), F.lit("")
    )
    return lined.select(
        "doc_id", "n_chars", "edited_sha256",
        as_text(F.col("samples")).alias("fingerprint"), as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("samples"), F.col("edited")).alias("near_edited"),
        likeness(F.col("samples"), F.col("next")).alias("near_next"),
    )
