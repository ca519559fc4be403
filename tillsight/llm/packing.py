"""Packing documents into training sequences: concatenate all tokens and cut every so many.

All documents form one line of tokens, each followed by an end token. Cutting that line into windows
of the sequence length leaves no padding but in the last window. No task needs to see the line:

1. Each task turns its documents into ids and writes them with the number of the task's tokens
   before each document.
2. Running sums over the tasks' totals, one row a task, give each task's place in the line, and
   so each document's. A document that crosses a window's border is cut there; its pieces carry the
   sequence, the offset in it and the place in the document, so that either can be put together.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.token_counts import byte_letters
from tillsight.llm.words import groups
from tillsight.operators.materialize import work_folder

# How byte-level vocabularies of this family cut texts before merging; part of the format.
_PRETOKENS = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)
_ID_BYTES = 4
_GROUP_CHARS = 1 << 20


@lru_cache(maxsize=2)
def encoder(definition: str) -> tiktoken.Encoding:
    """An encoder with the vocabulary of a byte-level BPE tokenizer file.

    It merges by id, so ids must rise in the order of the merge rules; other files are rejected.
    """
    parts = json.loads(definition)
    vocabulary = parts["model"]["vocab"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in parts["model"]["merges"]]
    order = [vocabulary[left + right] for left, right in merges]
    cut = parts["pre_tokenizer"] or {}
    if parts["normalizer"] or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or order != sorted(order):
        raise ValueError("not a plain byte-level BPE vocabulary with ids in merge order")
    byte_of = {c: b for b, c in byte_letters().items()}
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in vocabulary.items() if t not in special}
    return tiktoken.Encoding("file", pat_str=_PRETOKENS, mergeable_ranks=ranks, special_tokens=special)


def _encoded(docs: DataFrame, vocabulary: str | Path, end_id: int) -> DataFrame:
    """Per document its ids, and the tokens before it in the task that wrote it."""
    # Bounded by the vocabulary, not by the documents.
    definition = docs.sparkSession.sparkContext.broadcast(Path(vocabulary).read_text("utf-8"))
    end = np.array([end_id], np.uint32)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value).encode_to_numpy
        task, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for first, last in groups(texts, _GROUP_CHARS):
                ids = [np.concatenate((encode(t, allowed_special="all"), end)) for t in texts[first:last]]
                ends = before + np.cumsum([len(i) for i in ids])
                rows = batch.slice(first, last - first)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id"),
                    "task": pa.array([task] * len(ids), pa.int32()),
                    "before": pa.array(np.concatenate(([before], ends[:-1])), pa.int64()),
                    "ids": pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
                })
                before = int(ends[-1])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, task int, before bigint, ids binary"
    )


def pack_documents(
    docs: DataFrame, vocabulary: str | Path, sequence_tokens: int = 1024, end_id: int = 0
) -> DataFrame:
    """Cut all ``docs`` (doc_id, text) into sequences of ``sequence_tokens``; one row for each piece.

    ``sequence_id`` and ``offset`` say where a piece lies, ``start`` where it begins in its
    document of ``doc_tokens`` tokens, end token included. ``ids`` are its tokens as 32-bit
    little-endian numbers. All sequences but the last are full. A null or empty text is an end token
    alone; repeated rows are packed each. ``vocabulary`` is a tokenizer file of the driver; its
    special strings in texts become their tokens, and none are added.
    """
    encoded = _encoded(docs, vocabulary, end_id)
    folder = work_folder(docs.sparkSession, "packing")
    encoded.write.option("compression", "zstd").parquet(folder)
    tokens = docs.sparkSession.read.parquet(folder).withColumn(
        "doc_tokens", (F.octet_length("ids") / _ID_BYTES).cast("bigint")
    )
    # One row a task, however many documents there are.
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    places = (
        tokens.groupBy("task")
        .agg(F.max(F.col("before") + F.col("doc_tokens")).alias("total"))
        .select("task", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("task_place"))
    )
    size = F.lit(sequence_tokens).cast("bigint")
    place, end = F.col("place"), F.col("place") + F.col("doc_tokens")

    def piece(sequence):
        start = F.greatest(sequence * size, place)
        length = F.least((sequence + 1) * size, end) - start
        first_byte = ((start - place) * _ID_BYTES + 1).cast("int")
        return F.struct(
            (start - place).alias("start"),
            length.alias("length"),
            sequence.alias("sequence_id"),
            (start - sequence * size).alias("offset"),
            F.substring("ids", first_byte, (length * _ID_BYTES).cast("int")).alias("ids"),
        )

    sequences = F.sequence(F.call_function("div", place, size), F.call_function("div", end - 1, size))
    return (
        tokens.join(F.broadcast(places), "task")
        .withColumn("place", F.col("task_place") + F.col("before"))
        .select("doc_id", "doc_tokens", F.inline(F.transform(sequences, piece)))
    )
