"""Documents that contain benchmark items, also with other names, numbers or units in them.

Texts are compared as templates: every word that starts with a digit becomes the placeholder
for a number, a capitalised word the one for a name, and a unit of measure after a number the one
for a unit. Windows of consecutive template words are hashed on both sides and joined. Where a
window agrees, the words behind its placeholders are its slots. Along one alignment of an item
with a document each slot value of the item should stand for one value in the document. Windows
that differ from what most others say don't count, unless their words are the item's own.

Windows with few ordinary words say too little as templates. They are hashed with their own words,
so only exact copies of them are found.

Only windows that the benchmark may contain leave the scan of the documents: their hashes are
looked up in a bitmap of fixed size that is made from all benchmark windows. A larger benchmark
lets more windows through to the join, which is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.bitmap import hash_bitmap, in_bitmap
from tillsight.llm.words import code_points, cut, groups, mix, shingles, text_key, words_of
from tillsight.operators.materialize import materialize, work_folder

WINDOW = 8
# A window with fewer ordinary words than this says too little as a template.
LITERALS = 4
# Part of an item's windows that a document must hold.
SHARE = 0.5
BITMAP_BITS = 24

UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles metre metres meter meters "
    "mg g kg t oz lb lbs gram grams kilogram kilograms pound pounds ton tons tonnes "
    "ml l litre litres liter liters gallon gallons "
    "s min h second seconds minute minutes hour hours day days week weeks month months year years "
    "percent dollar dollars euro euros cent cents degrees kmh mph"
)
_NUMBER, _NAME, _UNIT = np.array([11, 12, 13], np.uint64)


def _template(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a piece, and the same with placeholders for names and numbers."""
    hashes, starts = words_of(text)
    if not len(hashes):
        return hashes, hashes
    points = code_points(text)
    first, second = points[starts], points[np.minimum(starts + 1, len(points) - 1)]
    # str methods run once per distinct character, not per word.
    used = np.unique(np.concatenate((first, second)))
    letters = [chr(c) for c in used]
    digit, upper, lower = (
        np.array([test(c) for c in letters], bool) for test in (str.isdigit, str.isupper, str.islower)
    )
    at, then = np.searchsorted(used, first), np.searchsorted(used, second)
    return hashes, np.where(digit[at], _NUMBER, np.where(upper[at] & lower[then], _NAME, hashes))


def _whole_template(text: str, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a text, and the same with all placeholders; a unit follows a number."""
    hashes, codes = map(np.concatenate, zip(*map(_template, cut(text)), strict=True))
    after = np.flatnonzero(codes[:-1] == _NUMBER) + 1
    codes[after[np.isin(hashes[after], units) & (codes[after] != _NUMBER)]] = _UNIT
    return hashes, codes


def template_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of the texts, the same with placeholders, and the number of words of each."""
    units = words_of(UNITS)[0]
    found = [_whole_template(text, units) for text in texts]
    hashes, codes = map(np.concatenate, zip(*found, strict=True))
    return hashes, codes, np.array([len(h) for h, _ in found])


def windows(
    texts: list[str], lengths: list[int], wanted: np.ndarray | None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]]:
    """For each length: hash, text, place and slot values of each window, and whether it is exact.

    Exact windows have no slots. Without the bitmap ``wanted``, each window is either a template or
    exact; with it, all that it holds of both are returned.
    """
    hashes, codes, counts = template_words(texts)
    starts = np.cumsum(counts) - counts
    literal = np.concatenate(([0], np.cumsum(codes > _UNIT)))
    for length in lengths:
        found = []
        for exact, words in enumerate((codes, hashes)):
            keys, doc = shingles(words, counts, length)
            # Texts shorter than the window are no window of this length.
            full = counts[doc] >= length
            keys, doc = keys[full], doc[full]
            place = np.arange(len(keys)) - np.searchsorted(doc, doc)
            keys = mix(keys + np.uint64(length + (exact << 32)))
            at = starts[doc] + place
            telling = literal[at + length] - literal[at] >= min(LITERALS, length)
            if wanted is None:
                kept = np.flatnonzero(telling != bool(exact))
            else:
                kept = np.flatnonzero(in_bitmap(wanted, keys) & (telling | bool(exact)))
            slots = []
            for i in at[kept]:
                span = slice(i, i + length)
                slots.append(hashes[span][(codes[span] <= _UNIT) & (not exact)].view(np.int64))
            found.append((keys[kept].view(np.int64), doc[kept], place[kept], slots, np.full(len(kept), bool(exact))))
        keys, doc, place, slots, exact = zip(*found, strict=True)
        yield (*map(np.concatenate, (keys, doc, place)), slots[0] + slots[1], np.concatenate(exact))


def _window_rows(
    df: DataFrame, key: str, kind: str, lengths: list[int] | None, wanted: np.ndarray | None
) -> DataFrame:
    """One row per window: ``key``, window, place, slots, and the number of windows of the text.

    Without ``lengths``, every text has windows of the usual length or, if shorter, is one itself.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for start, end in groups(texts) if lengths else zip(range(len(texts)), range(1, len(texts) + 1)):
                some = texts[start:end]
                sizes = lengths or [min(WINDOW, max(1, int(template_words(some)[2][0])))]
                ids = batch.column(key).slice(start, end - start)
                for length, (keys, doc, place, slots, exact) in zip(sizes, windows(some, sizes, wanted), strict=True):
                    yield pa.RecordBatch.from_pydict(
                        {
                            key: ids.take(pa.array(doc)),
                            "window": keys,
                            "place": pa.array(place, pa.int32()),
                            "slots": pa.array(slots, pa.list_(pa.int64())),
                            "length": pa.array([length] * len(keys), pa.int32()),
                            "exact": pa.array(exact),
                        }
                    )

    schema = f"{key} {kind}, window bigint, place int, slots array<bigint>, length int, exact boolean"
    return df.select(key, "text").mapInArrow(run, schema)


def contaminated_texts(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """Distinct texts of ``docs`` that hold items: ``copy`` (see :func:`~tillsight.llm.words.text_key`), item_id, windows, share."""
    folder = work_folder(docs.sparkSession, "decontamination")
    items = materialize(
        _window_rows(benchmark.where("text is not null"), "item_id", "bigint", None, None)
        .withColumnsRenamed({"slots": "item_slots", "place": "item_place"}),
        f"{folder}/items",
    )
    lengths = [r[0] for r in items.select("length").distinct().orderBy("length").collect()]
    if not lengths:
        lengths = [WINDOW]
    found = (
        _window_rows(docs.select(text_key().alias("copy"), "text"), "copy", "binary", lengths, hash_bitmap(items, "window", BITMAP_BITS))
        .dropDuplicates(["copy", "window", "place"])
    )
    window = F.struct("item_place", "exact", F.arrays_zip("item_slots", "slots").alias("pairs"))
    aligned = (
        found.drop("length", "exact").join(items.drop("length"), "window")
        .groupBy("copy", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(F.collect_set(window).alias("held"))
        .select("copy", "item_id", agreeing(F.col("held")).alias("held"))
        .select("copy", "item_id", F.transform("held", lambda w: F.struct(w["item_place"], w["exact"])).alias("places"))
    )
    templates = lambda places: F.size(F.filter(places, lambda place: ~place["exact"]))
    totals = items.groupBy("item_id").agg(
        F.count_distinct("item_place").alias("total"),
        F.count_distinct(F.when(~F.col("exact"), F.col("item_place"))).alias("templates"),
    )
    # An item asked again with new values only has its templates.
    part = F.greatest(
        F.col("windows") / F.col("total"),
        F.when(F.col("templates") > 0, templates(F.col("places")) / F.col("templates")),
    )
    return (
        aligned.groupBy("copy", "item_id")
        .agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))
        .withColumn("windows", F.size("places"))
        .join(totals, "item_id")
        .select("copy", "item_id", "windows", part.alias("share"))
        .where(F.col("share") >= share)
    )


def agreeing(held: Column) -> Column:
    """The windows of an alignment (with ``pairs`` of slots) that have the item's own words or agree.

    They agree if each slot value of the item stands for what it stands for most often.
    """
    pairs = F.flatten(F.transform(held, lambda w: w["pairs"]))
    kinds = F.array_distinct(pairs)
    clear = F.size(kinds) == F.size(F.array_distinct(F.transform(kinds, lambda k: k["item_slots"])))
    counted = F.transform(kinds, lambda kind: F.struct(
        F.size(F.filter(pairs, lambda pair: pair == kind)).alias("n"),
        (kind["item_slots"] == kind["slots"]).alias("own"), kind["slots"].alias("slots"), kind["item_slots"].alias("item_slots"),
    ))
    rank = lambda kind: F.struct(kind["n"], kind["own"], kind["slots"])
    beaten = lambda kind: F.exists(counted, lambda other: (other["item_slots"] == kind["item_slots"]) & (rank(other) > rank(kind)))
    usual = F.transform(
        F.filter(counted, lambda kind: ~beaten(kind)), lambda kind: F.struct(kind["item_slots"], kind["slots"])
    )
    own = lambda w: F.forall(w["pairs"], lambda pair: pair["item_slots"] == pair["slots"])
    agrees = lambda w: F.forall(w["pairs"], lambda pair: F.array_contains(usual, pair))
    return F.when(clear, held).otherwise(F.filter(held, lambda w: own(w) | agrees(w)))


def contamination(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text) and benchmark item (item_id, text) it holds.

    Returns ``doc_id``, ``item_id``, ``windows`` (the item's windows found) and ``share`` (their
    part of all, or of those with enough ordinary words if that is more). An item shorter than a window
    is one window itself. Null or empty texts are never reported. Repeated documents are all
    reported; a repeated item once.
    """
    hits = materialize(
        contaminated_texts(docs, benchmark, share),
        work_folder(docs.sparkSession, "contaminated_texts"),
    )
    return docs.select("doc_id", text_key().alias("copy")).join(hits, "copy").drop("copy")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    hits = materialize(
        contaminated_texts(docs, benchmark, share).select("copy").distinct(),
        work_folder(docs.sparkSession, "contaminated_texts"),
    )
    return docs.join(hits, text_key() == hits["copy"], "left_anti")
