"""Removing passages that occur more than once in a corpus, by spans of sentences.

A sentence is taken with its clauses: a new one starts after any punctuation mark or line break
and at a capitalised word, so that a passage pasted into the middle of a sentence starts its own.
Where none of these comes for a dozen words, one starts at the word whose hash is the smallest of
them, so copies of a text without punctuation are cut alike and every passage of over 50 words holds a span.
From every such sentence a span runs over at least two of them and 25 words. Where it ends depends on its
own words only, so each copy of a longer passage has the same spans wherever it stands. Spans are
hashed and counted over all documents; the first place of a span keeps it, and the sentences of
every later place are removed.

Only spans that may repeat leave the second scan: their hashes are looked up in a bitmap of
fixed size, and a join with the counted spans then decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.bitmap import hash_bitmap, in_bitmap
from tillsight.llm.words import code_points, cut, mix, run_hashes, text_key, words_of
from tillsight.operators.joins import left_join_spreading_null_keys
from tillsight.operators.materialize import materialize, work_folder

SPAN_WORDS = 25
SPAN_SENTENCES = 2
BITMAP_BITS = 27
# Spans that hold more than one in so many of all places are joined apart.
COMMON_SPANS = 1000
# In any so many words in a row a sentence starts.
SENTENCE_WORDS = 12

# Runs of words looked at together, which bounds the memory for a long text.
_AT_ONCE = 1 << 16

_STOPS = np.array([ord(c) for c in ",;:.!?\n\r… 。！？"], np.uint32)


def with_cuts(words: np.ndarray, fresh: np.ndarray) -> np.ndarray:
    """``fresh`` (whether a word starts a sentence) with starts added in long runs without any."""
    width = SENTENCE_WORDS
    if len(words) <= width:
        return fresh
    # The next word counts too, so that a frequent word doesn't start a sentence everywhere.
    ranks = mix(words[:-1] + mix(words[1:]))
    before = np.concatenate(([0], np.cumsum(fresh)))
    bare = np.flatnonzero(before[width:-1] == before[: -width - 1])
    runs = np.lib.stride_tricks.sliding_window_view(ranks, width)
    fresh = fresh.copy()
    for some in np.array_split(bare, len(bare) // _AT_ONCE + 1):
        fresh[some + runs[some].argmin(axis=1)] = True
    return fresh


def sentences(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of a text, the first word of each sentence, and where in the text that starts."""
    hashes, marks, places = [np.zeros(0, np.uint64)], [np.zeros(0, bool)], [np.zeros(0, np.int64)]
    chars, passed, last = 0, 0, -1
    for piece in cut(text):
        found, starts = words_of(piece)
        points = code_points(piece)
        # Stops before each word, those of earlier pieces included.
        stops = passed + np.cumsum(np.isin(points, _STOPS))
        if len(found):
            first, second = points[starts], points[np.minimum(starts + 1, len(points) - 1)]
            used = np.unique(np.concatenate((first, second)))
            upper = np.array([chr(c).isupper() for c in used], bool)
            capital = upper[np.searchsorted(used, first)] & ~upper[np.searchsorted(used, second)]
            marks.append((np.diff(stops[starts], prepend=last) > 0) | capital)
            hashes.append(found)
            places.append(starts + chars)
            last = stops[starts[-1]]
        if len(points):
            passed = stops[-1]
        chars += len(piece)
    words = np.concatenate(hashes)
    firsts = np.flatnonzero(with_cuts(words, np.concatenate(marks)))
    return words, firsts, np.concatenate(places)[firsts]


def spans(text: str, words: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first sentence and end sentence (exclusive) of every span of a text."""
    hashes, firsts, _ = sentences(text)
    starts = np.arange(len(firsts))
    bounds = np.append(firsts, len(hashes))
    ends = np.maximum(np.searchsorted(bounds, firsts + words), starts + least)
    full = ends < len(bounds)
    starts, ends = starts[full], ends[full]
    return mix(run_hashes(hashes, bounds[starts], bounds[ends])), starts, ends


def without_sentences(text: str, cover: list[tuple[int, int]]) -> str:
    """The text without the sentences of the ranges, each with what follows up to the next one."""
    _, _, places = sentences(text)
    edges = np.append(places, len(text))
    kept, at = [], 0
    for start, end in sorted(cover):
        if edges[end] > at:
            kept.append(text[at : max(at, edges[start])])
            at = edges[end]
    return "".join([*kept, text[at:]])


def _span_rows(words: int, least: int, wanted: np.ndarray | None) -> Callable:
    """For ``mapInArrow``: the spans of each row's text; with a bitmap, only those in it, located."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, held = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                found = spans(text or "", words, least)
                if wanted is not None:
                    kept = in_bitmap(wanted, found[0])
                    found = tuple(x[kept] for x in found)
                row.append(np.full(len(found[0]), i))
                held.append(found)
            if not held:
                continue
            keys, starts, ends = (np.concatenate(x) for x in zip(*held, strict=True))
            columns = {"span": keys.view(np.int64)}
            if wanted is not None:
                at = pa.array(np.concatenate(row))
                columns = {
                    "doc_id": batch.column("doc_id").take(at),
                    "copy": batch.column("copy").take(at),
                    **columns,
                    "start": pa.array(starts, pa.int32()),
                    "end": pa.array(ends, pa.int32()),
                }
            yield pa.RecordBatch.from_pydict(columns)

    return run


def repeated_spans(
    docs: DataFrame, words: int = SPAN_WORDS, least: int = SPAN_SENTENCES
) -> DataFrame:
    """For each document (doc_id, copy) that holds repeated spans: how many, and what to remove.

    ``spans`` counts them and ``cover`` has the sentence ranges of those that are not the first.
    The first place of a span is the one with the smallest id, then the smallest position. Rows
    that repeat both id and text are one document.
    """
    folder = work_folder(docs.sparkSession, "repeated_passages")
    counted = materialize(
        docs.select("text")
        .mapInArrow(_span_rows(words, least, None), "span bigint")
        .groupBy("span")
        .agg(F.count("*").alias("n"))
        .where("n > 1")
        .select("span"),
        f"{folder}/counted",
    )
    located = docs.select(F.col("doc_id").cast("bigint"), text_key().alias("copy"), "text").mapInArrow(
        _span_rows(words, least, hash_bitmap(counted, "span", BITMAP_BITS)),
        "doc_id bigint, copy binary, span bigint, start int, end int",
    )
    # A few spans that occur once slip by the bitmap; they have no further place and go below.
    places = materialize(
        located.dropDuplicates(["span", "doc_id", "copy", "start"]), f"{folder}/places"
    )
    # Null ids come after all others.
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "copy", "start")
    firsts = materialize(
        places.groupBy("span")
        .agg(F.min(place).alias("first"), F.count("*").alias("n"))
        .where("n > 1"),
        f"{folder}/firsts",
    )
    again = F.when(~place.eqNullSafe(F.col("first")), F.struct("start", "end"))
    return (
        with_first_places(places, firsts)
        .groupBy("doc_id", "copy")
        .agg(F.count("*").alias("spans"), F.collect_list(again).alias("cover"))
    )


def with_first_places(places: DataFrame, firsts: DataFrame) -> DataFrame:
    """``places`` with the ``first`` place of their span; spans without one are left out.

    A span that holds a good part of all places would send them to one task. There are fewer than
    ``COMMON_SPANS`` of those, so they are broadcast, and their places stay where they are.
    """
    total = firsts.agg(F.sum("n")).first()[0] or 0
    common = F.col("n") * COMMON_SPANS > total
    few = firsts.where(common).select("span", F.col("first").alias("known"))
    rest = firsts.where(~common).select(F.col("span").alias("key"), "first")
    marked = places.join(F.broadcast(few), "span", "left").withColumn(
        "key", F.when(F.col("known").isNull(), F.col("span"))
    )
    return (
        left_join_spreading_null_keys(marked, rest, ["key"])
        .withColumn("first", F.coalesce("known", "first"))
        .where(F.col("first").isNotNull())
    )


def remove_repeated_passages(docs: DataFrame, all_rows: bool = True, **settings: int) -> DataFrame:
    """``docs`` (doc_id, text, ...) with later copies of repeated passages cut from the texts.

    Adds ``repeated_spans`` and ``removed_chars`` (0 where a document has only first places). With
    ``all_rows`` off, only documents that hold a repeated span are returned. Null texts stay null.
    """
    found = materialize(
        repeated_spans(docs, **settings), work_folder(docs.sparkSession, "repeated_documents")
    )
    rows = docs.select(F.struct("*").alias("row"), text_key().alias("key"))
    same = F.col("row.doc_id").eqNullSafe(found["doc_id"]) & (F.col("key") == found["copy"])
    joined = rows.join(found, same, "left" if all_rows else "inner")

    @F.pandas_udf("string")
    def cleaned(text, cover):
        # Spark also evaluates this for rows that don't use it, which may hold nulls.
        ranges = [[(r["start"], r["end"]) for r in rows] if rows is not None else [] for rows in cover]
        pairs = zip(text, ranges, strict=True)
        return type(text)([without_sentences(t, r) if r else t for t, r in pairs], dtype=object)

    before = F.col("row.text")
    after = F.when(F.size("cover") > 0, cleaned(before, "cover")).otherwise(before)
    added = {
        "repeated_spans": F.coalesce("spans", F.lit(0)),
        "removed_chars": F.length(before) - F.length("after"),
    }
    return joined.withColumn("after", after).select(
        *[
            (F.col("after") if c == "text" else F.col("row")[c]).alias(c)
            for c in docs.columns if c not in added
        ],
        *[value.alias(name) for name, value in added.items()],
    )
