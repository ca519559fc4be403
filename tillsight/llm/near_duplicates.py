"""Near-duplicate documents by weighted MinHash over hashed darts, and exact checks.

A document is a weighted set: its runs of five words, each weighing as often as it occurs. Each
unit of weight of a run is a region onto which darts fall as a Poisson process over rank, seeded
by the run's hash, so every document sees the same darts on the regions it shares with others.
A dart also names one of the signature's coordinates, and each coordinate keeps its earliest
dart. Two documents agree in a coordinate with a probability equal to their weighted Jaccard
similarity. Only the first few hundred darts of a document are ever thrown, however many runs
it has, which is what makes the signature fast on long texts.

Bands of coordinates then propose pairs. In every band each distinct text is compared with the
first text that shares the band, so a group of any size yields as many pairs as it has members
instead of all pairs. Each proposed pair is checked on the whole texts, and groups are the
connected components of the pairs that pass. Exact copies take part once.

Texts that met the same first text but ended in different groups may still be similar to each
other, so all of these are compared with each other too. They are dealt into blocks of bounded size
such that any two of different groups share one, and a block counts the shared runs of all its texts
at once. So every two texts that share a band are either compared or already in one group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.bitmap import hash_bitmap, in_bitmap
from tillsight.llm.words import add_columns, groups, mix, shingles, text_key, word_hashes
from tillsight.operators.identity import connected_components
from tillsight.operators.materialize import materialize, work_folder

WORDS = 5
SIMILARITY = 0.8
BANDS = 20
BAND_ROWS = 5
# 2 MB; every task that compares texts holds one.
BITMAP_BITS = 24
# Texts that a task compares with each other come in parts of about this many characters. A short
# text counts as a longer one, which bounds the number of texts too.
PART_CHARS = 1 << 21
LEAST_CHARS = 1 << 12

_STEP = np.uint64(0x9E3779B97F4A7C15)
_UNIT = 2.0**-53


def weight_units(runs: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """A hash for every unit of weight: of the run, and of how often it came before in its text."""
    key = mix(runs + mix(doc.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key)
    ranked = key[order]
    fresh = np.concatenate(([True], ranked[1:] != ranked[:-1]))[: len(ranked)]
    place = np.arange(len(ranked))
    before = place - np.maximum.accumulate(np.where(fresh, place, 0))
    units = np.empty(len(runs), np.uint64)
    units[order] = mix(runs[order] + before.astype(np.uint64) * _STEP)
    return units


def dart_signatures(units: np.ndarray, doc: np.ndarray, docs: int, size: int) -> np.ndarray:
    """The rank of the earliest dart for each document (row) and coordinate (column).

    Ranks are continuous, so an equal rank means the same dart. Rows of documents without any
    weight stay infinite.
    """
    earliest = np.full((docs, size), np.inf)
    weight = np.bincount(doc, minlength=docs)
    limit = size * (log(size) + 3) / np.maximum(weight, 1)
    state, rank, owner = units, np.zeros(len(units)), doc
    # Rounds widen the limit for documents that have no dart yet in some coordinate.
    while len(state):
        late_state, late_rank, late_owner = [], [], []
        while len(state):
            state = mix(state + _STEP)
            rank = rank - np.log1p(-(state >> np.uint64(11)).astype(np.float64) * _UNIT)
            due = rank <= limit[owner]
            late = ~due
            late_state.append(state[late])
            late_rank.append(rank[late])
            late_owner.append(owner[late])
            state, rank, owner = state[due], rank[due], owner[due]
            place = owner * size + (mix(state ^ _STEP) % np.uint64(size)).astype(np.int64)
            np.minimum.at(earliest.reshape(-1), place, rank)
        state, rank, owner = map(np.concatenate, (late_state, late_rank, late_owner))
        missing = (earliest > limit[:, None]).any(axis=1)[owner]
        state, rank, owner = state[missing], rank[missing], owner[missing]
        place = owner * size + (mix(state ^ _STEP) % np.uint64(size)).astype(np.int64)
        np.minimum.at(earliest.reshape(-1), place, rank)
        limit = limit * 2
    return earliest


def band_keys(texts: list[str], words: int, bands: int, rows: int) -> list[np.ndarray | None]:
    """One hash per band for each text; None for a text without words."""
    hashes, counts = word_hashes(texts)
    runs, doc = shingles(hashes, counts, words)
    ranks = dart_signatures(weight_units(runs, doc), doc, len(texts), bands * rows)
    cells = ranks.view(np.uint64).reshape(len(texts), bands, rows)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), cells.shape[:2])
    for row in range(rows):
        keys = mix(keys * _STEP + cells[:, :, row])
    return [k if n else None for k, n in zip(keys.view(np.int64), counts, strict=True)]


def similarity(left: str, right: str, words: int) -> float:
    """Weighted Jaccard similarity of two texts' runs of ``words`` words; 0 if one has no word."""
    hashes, counts = word_hashes([left, right])
    runs, doc = shingles(hashes, counts, words)
    units = weight_units(runs, doc)
    a, b = units[doc == 0], units[doc == 1]
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / max(1, len(a) + len(b) - shared)


@dataclass(frozen=True)
class Grouped:
    """``rows``: each input row by number, with its text and other columns; ``groups``: by row."""

    rows: DataFrame
    groups: DataFrame


def near_duplicate_groups(docs: DataFrame, **settings: float) -> DataFrame:
    """The group that each row of ``docs`` (doc_id, text) belongs to.

    Returns one row per input row: ``doc_id``, ``copy_id`` (smallest id with exactly this text),
    ``group_id`` (smallest id in the group), ``links`` (checked links of this text to others) and
    ``keep`` (true for exactly one row of each group). Texts that differ only in case or
    punctuation are similar; texts without words match only exact copies. A null text is like
    no other: each such row is a group of its own. Ids may repeat or be null. ``settings`` are
    those of :func:`group_texts`.
    """
    return group_texts(docs.select("doc_id", "text"), **settings).groups.drop("row")


def drop_near_duplicates(docs: DataFrame, **settings: float) -> DataFrame:
    """One row of each group, with all columns of ``docs``; see :func:`near_duplicate_groups`."""
    found = group_texts(docs, **settings)
    dropped = found.groups.where(~F.col("keep")).select("row")
    kept = found.rows.join(dropped, "row", "left_anti")
    return kept.select(*[kept["rest"][c].alias(c) if c != "text" else kept["text"] for c in docs.columns])


def group_texts(
    docs: DataFrame,
    *,
    words: int = WORDS,
    threshold: float = SIMILARITY,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
) -> Grouped:
    """Group texts whose runs of ``words`` words are at least ``threshold`` similar.

    With 20 bands of 5 rows, a pair at similarity 0.8 shares a band with probability 0.9996.
    """
    folder = work_folder(docs.sparkSession, "near_duplicates")
    # The row number is fixed by writing the table; the text goes with it for the later check.
    numbered = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "text",
        text_key().alias("copy"),
        F.length("text").alias("chars"),
        F.struct(*[c for c in docs.columns if c != "text"]).alias("rest"),
    )
    rows = materialize(
        add_columns(
            numbered,
            lambda texts: {"keys": band_keys(texts, words, bands, band_rows)},
            {"keys": "array<bigint>"},
            keep_text=True,
        ),
        f"{folder}/rows",
    )
    texts = materialize(
        rows.where("text is not null")
        .groupBy("copy")
        .agg(F.min("row").alias("node"), F.min("rest.doc_id").alias("copy_id")),
        f"{folder}/texts",
    )
    members = (
        rows.where("keys is not null")
        .select(F.col("row").alias("node"), "keys")
        .join(texts.select("node"), "node", "left_semi")
        .select("node", F.posexplode("keys").alias("band", "key"))
    )
    first = (
        members.groupBy("band", "key")
        .agg(F.min("node").alias("hub"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    pairs = materialize(
        members.join(first, ["band", "key"]).where("node <> hub").select("node", "hub").distinct(),
        f"{folder}/pairs",
    )
    links = materialize(
        checked_pairs(pairs, rows.select("row", "text"), words, threshold), f"{folder}/links"
    )
    known = materialize(_components(texts, links), f"{folder}/groups")
    blocks = materialize(blocks_apart(pairs, known, rows), f"{folder}/blocks")
    more = materialize(links_apart(blocks, rows, words, threshold), f"{folder}/links_apart")
    if not more.isEmpty():
        known = materialize(_components(texts, links.unionByName(more)), f"{folder}/groups_joined")
    ids = rows.select("row", F.col("rest.doc_id").alias("doc_id"), "copy")
    found = ids.join(known, "copy", "left").select(
        "row",
        "doc_id",
        F.coalesce("copy_id", "doc_id").alias("copy_id"),
        F.coalesce("group_id", "doc_id").alias("group_id"),
        F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce(F.col("head") == F.col("row"), F.lit(True)).alias("keep"),
    )
    return Grouped(rows, found)


def blocks_apart(pairs: DataFrame, known: DataFrame, rows: DataFrame) -> DataFrame:
    """Texts (node, head) that met the same hub, in blocks (hub, left, right).

    Any two of them that are in different groups share a block. At least one of the two is outside
    the hub's group, so the texts of that group, which may be many, only meet those outside.
    """
    heads = known.select("node", "head")
    met = (
        pairs.join(heads, "node")
        .join(heads.select(F.col("node").alias("hub"), F.col("head").alias("hub_head")), "hub")
        .join(rows.select(F.col("row").alias("node"), "chars"), "node")
        .select("hub", "node", "head", (F.col("head") != F.col("hub_head")).alias("outside"),
                (F.greatest("chars", F.lit(LEAST_CHARS)) / PART_CHARS).alias("parts"))
    )
    parts = lambda some: F.coalesce(F.sum(F.when(some, F.col("parts"))), F.lit(0.0))
    hubs = (
        met.groupBy("hub")
        .agg(F.min("head").alias("low"), F.max("head").alias("high"),
             parts(~F.col("outside")).alias("inner"), parts(F.col("outside")).alias("outer"))
        .where("low <> high")
        .select("hub", (F.col("inner") + F.col("outer") <= 1).alias("small"),
                F.ceil("inner").cast("int").alias("inner"), F.ceil("outer").cast("int").alias("outer"))
    )
    # Blocks pair a part from outside (left) with one of the hub's group or from outside (right).
    placed = met.drop("parts").join(hubs, "hub").withColumn(
        "part", F.pmod(F.xxhash64("node"), F.when(F.col("outside"), F.col("outer")).otherwise(F.col("inner"))).cast("int")
    )
    block = lambda left, right: F.struct(left.cast("int").alias("left"), right.cast("int").alias("right"))
    part, inner = F.col("part"), F.col("inner")
    lefts = F.sequence(F.lit(0), F.col("outer") - 1)
    rights = F.sequence(F.lit(0), inner + F.col("outer") - 1)
    blocks = (
        F.when(F.col("small"), F.array(block(F.lit(0), F.lit(0))))
        .when(~F.col("outside"), F.transform(lefts, lambda left: block(left, part)))
        .otherwise(F.concat(
            F.transform(F.filter(rights, lambda r: (r < inner) | (r >= inner + part)), lambda r: block(part, r)),
            F.transform(F.filter(lefts, lambda left: left < part), lambda left: block(left, inner + part)),
        ))
    )
    return placed.select("hub", "node", "head", F.inline(blocks))


def joining_pairs(texts: list[str], heads: np.ndarray, words: int, threshold: float) -> list[tuple[int, int]]:
    """Places of similar texts of different groups (``heads``), enough to join all such groups."""
    found, owner, sizes = [], [], []
    for start, end in groups(texts):
        runs, doc = shingles(*word_hashes(texts[start:end]), words)
        found.append(weight_units(runs, doc))
        owner.append(doc + start)
        sizes.append(np.bincount(doc, minlength=end - start))
    size = np.concatenate(sizes)
    _, unit, often = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
    shared = often > 1
    column = (np.cumsum(shared) - 1)[unit]
    kept = np.flatnonzero(shared[unit])
    kept = kept[np.argsort(column[kept])]
    column, owner = column[kept], np.concatenate(owner)[kept]
    # One of two texts of different groups is always outside the largest group.
    _, group, members = np.unique(heads, return_inverse=True, return_counts=True)
    left = np.flatnonzero(group != members.argmax())
    common = np.zeros((len(left), len(texts)), np.float32)
    width = 4096
    for low in range(0, int(shared.sum()), width):
        start, end = np.searchsorted(column, (low, low + width))
        holds = np.zeros((len(texts), min(width, int(column[end - 1]) + 1 - low)), np.float32)
        holds[owner[start:end], column[start:end] - low] = 1
        common += holds[left] @ holds.T
    total = size[left][:, None] + size[None, :] - common.astype(np.float64)
    alike = (common / np.maximum(total, 1) >= threshold) & (group[left][:, None] != group[None, :])
    a, b = np.nonzero(alike)
    a = left[a]
    once = np.unique(group[a] * len(members) + group[b], return_index=True)[1]
    joined = list(range(len(members)))

    def root(i: int) -> int:
        while joined[i] != i:
            joined[i] = i = joined[joined[i]]
        return i

    pairs = []
    for i, j in zip(a[once].tolist(), b[once].tolist(), strict=True):
        one, other = root(int(group[i])), root(int(group[j]))
        if one != other:
            joined[one] = other
            pairs.append((i, j))
    return pairs


def links_apart(blocks: DataFrame, rows: DataFrame, words: int, threshold: float) -> DataFrame:
    """Pairs (node, hub) of similar texts that join the groups within each of ``blocks``."""

    def compared(block: pa.Table) -> pa.Table:
        nodes, heads = (block.column(c).to_numpy() for c in ("node", "head"))
        pairs = []
        if (heads != heads[0]).any():
            pairs = joining_pairs(block.column("text").to_pylist(), heads, words, threshold)
        ends = np.sort(nodes[np.array(pairs, np.int64).reshape(-1, 2)], axis=1)
        return pa.table({"node": ends[:, 1], "hub": ends[:, 0]})

    texts = texts_of(blocks.select("node"), rows).withColumnRenamed("row", "node")
    return (
        blocks.join(texts, "node")
        .groupBy("hub", "left", "right")
        .applyInArrow(compared, "node bigint, hub bigint")
        .distinct()
    )


def texts_of(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows (row, text) that ``nodes`` (node) names, and a few others.

    Other texts are dropped before any shuffle; a join drops the few that slip by.
    """
    bitmap = hash_bitmap(nodes.select(F.xxhash64("node").alias("key")), "key", BITMAP_BITS)

    def named(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy().view(np.uint64)
            yield batch.select(["row", "text"]).filter(pa.array(in_bitmap(bitmap, keys)))

    return texts.select("row", "text", F.xxhash64("row").alias("key")).mapInArrow(
        named, "row bigint, text string"
    )


def checked_pairs(pairs: DataFrame, texts: DataFrame, words: int, threshold: float) -> DataFrame:
    """The pairs (node, hub) whose texts are at least ``threshold`` similar."""
    known = texts_of(pairs.select(F.explode(F.array("node", "hub")).alias("node")), texts)
    rights = known.select(F.col("row").alias("hub"), F.col("text").alias("right"))
    lefts = known.select(F.col("row").alias("node"), F.col("text").alias("left"))

    def similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("left"), batch.column("right"), strict=True)
            keep = [similarity(a.as_py(), b.as_py(), words) >= threshold for a, b in both]
            yield batch.select(["node", "hub"]).filter(pa.array(keep, pa.bool_()))

    return (
        pairs.join(rights, "hub")
        .join(lefts, "node")
        .select("node", "hub", "left", "right")
        .mapInArrow(similar, "node bigint, hub bigint")
    )


def _components(texts: DataFrame, links: DataFrame) -> DataFrame:
    """For each distinct text: its group's smallest id, the row that stands for it, its links."""
    degree = (
        links.select(F.explode(F.array("node", "hub")).alias("node"))
        .groupBy("node")
        .agg(F.count("*").alias("links"))
    )
    edges = links.select(F.col("node").alias("src"), F.col("hub").alias("dst"))
    labels = connected_components(degree.select("node"), edges)
    linked = texts.join(labels, "node").join(degree, "node")
    heads = linked.groupBy("label").agg(
        F.min("copy_id").alias("group_id"), F.min("node").alias("head")
    )
    alone = texts.join(labels, "node", "left_anti").select(
        "copy", "node", "copy_id", F.col("copy_id").alias("group_id"), F.col("node").alias("head"),
        F.lit(0).cast("bigint").alias("links"),
    )
    return linked.join(heads, "label").select(alone.columns).unionByName(alone)
