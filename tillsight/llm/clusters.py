"""K-means in exact whole numbers, with a dictionary of subvectors for every group of vectors.

Vectors are read in groups of some thousand. The dimensions of a group are cut into blocks, and each
block is replaced without loss by codes into the list of its distinct subvectors. Blocks start as
single dimensions and neighbours are joined while their joint dictionary stays small against the
group, so data with repeated parts gets wide blocks. The encoded groups are written once.

A round works on the dictionaries: the squared distance from each distinct subvector to each
centroid's part is computed once, a vector's distance is the sum of those of its codes, and a
centroid's new sum comes from how often each code occurs in its cluster. Dictionaries and memory are
bounded by the group; between tasks and the driver only sums for each centroid and dimension pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.materialize import materialize, remove_written, work_folder

_GROUP = 8192
# Neighbouring blocks are joined while a group has this many vectors for each joint subvector.
_REPEATS = 8
# Components beyond this size are set to it, so that distances of 64 of them fit 64 bits.
_LARGEST = 1 << 27

Block = tuple[np.ndarray, np.ndarray]


def to_blocks(vectors: np.ndarray) -> list[Block]:
    """Each block's distinct subvectors and the code of every vector; loses nothing."""
    blocks = []
    for column in vectors.T:
        values, codes = np.unique(column, return_inverse=True)
        blocks.append((values[:, None], codes))
    joined = True
    while joined and len(blocks) > 1:
        joined, wider = False, []
        for (a, a_codes), (b, b_codes) in zip(blocks[::2], blocks[1::2], strict=False):
            pairs, codes = np.unique(a_codes * len(b) + b_codes, return_inverse=True)
            if len(pairs) * _REPEATS <= len(vectors):
                wider.append((np.hstack((a[pairs // len(b)], b[pairs % len(b)])), codes))
                joined = True
            else:
                wider += [(a, a_codes), (b, b_codes)]
        blocks = wider + blocks[len(blocks) // 2 * 2 :]
    return blocks


def nearest(blocks: list[Block], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equals, and its squared distance."""
    total, at = np.zeros((len(blocks[0][1]), len(centroids)), np.int64), 0
    for subvectors, codes in blocks:
        part = centroids[:, at : at + subvectors.shape[1]]
        total += ((subvectors[:, None, :] - part) ** 2).sum(axis=2)[codes]
        at += subvectors.shape[1]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


def cluster_sums(blocks: list[Block], cluster: np.ndarray, k: int) -> np.ndarray:
    """Sum of the vectors of each cluster, from how often it holds each subvector."""
    sums = []
    for subvectors, codes in blocks:
        size = len(subvectors)
        counts = np.bincount(cluster * size + codes, minlength=k * size).reshape(k, size)
        sums.append(counts @ subvectors)
    return np.hstack(sums)


def _whole_numbers(column: pa.ListArray, dims: int, scale: int) -> np.ndarray:
    values = np.asarray(column.flatten(), np.float64).reshape(-1, dims)
    return np.clip(np.floor(values * scale), -_LARGEST, _LARGEST).astype(np.int64)


def _encode(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """One row for each group of vectors: their ids, and the blocks' subvectors and codes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _GROUP):
                rows = batch.slice(start, _GROUP)
                blocks = to_blocks(_whole_numbers(rows.column("embedding"), dims, scale))
                yield pa.RecordBatch.from_pydict({
                    "ids": pa.array([rows.column("vec_id").to_pylist()], pa.list_(pa.int64())),
                    "widths": pa.array([[s.shape[1] for s, _ in blocks]], pa.list_(pa.int32())),
                    "subvectors": pa.array([[s.astype("<i4").tobytes() for s, _ in blocks]], pa.list_(pa.binary())),
                    "codes": pa.array([[c.astype("<u2").tobytes() for _, c in blocks]], pa.list_(pa.binary())),
                })

    return vectors.mapInArrow(
        run, "ids array<bigint>, widths array<int>, subvectors array<binary>, codes array<binary>"
    )


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[Block]]]:
    for batch in batches:
        for i in range(batch.num_rows):
            widths, subvectors, codes = (batch.column(n)[i].as_py() for n in ("widths", "subvectors", "codes"))
            yield batch.column("ids")[i].values, [
                (np.frombuffer(s, "<i4").reshape(-1, w).astype(np.int64), np.frombuffer(c, "<u2").astype(np.int64))
                for w, s, c in zip(widths, subvectors, codes, strict=True)
            ]


def _summing(centroids: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    k, dims = centroids.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((k, dims), np.int64), np.zeros(k, np.int64)
        for _, blocks in _groups(batches):
            cluster, _ = nearest(blocks, centroids)
            sums += cluster_sums(blocks, cluster, k)
            sizes += np.bincount(cluster, minlength=k)
        held = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_pydict({
            "cluster": pa.array(np.repeat(held, dims), pa.int32()),
            "dim": pa.array(np.tile(np.arange(dims), len(held)), pa.int32()),
            "total": pa.array(sums[held].ravel(), pa.int64()),
            "size": pa.array(np.repeat(sizes[held], dims), pa.int64()),
        })

    return run


def _assigning(centroids: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, blocks in _groups(batches):
            cluster, distance = nearest(blocks, centroids)
            yield pa.RecordBatch.from_pydict({
                "vec_id": ids, "cluster": pa.array(cluster, pa.int32()), "distance": pa.array(distance, pa.int64())
            })

    return run


def cluster_vectors(
    vectors: DataFrame, k: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256, seed: int = 2
) -> DataFrame:
    """Assign every vector of ``vectors`` (vec_id, embedding) to the nearest of ``k`` centroids.

    Vectors with another length than ``dims``, or with a null or non-finite component, are left out.
    A component ``x`` counts as the whole number ``floor(scale * x)``, at most 2**27 in size. The
    centroids start as the vectors with the smallest SHA-256 of ``seed:vec_id`` and move ``rounds``
    times to the rounded-down mean of their vectors; one without vectors stays. Ties go to the
    smaller number. With fewer than ``k`` vectors each is a centroid; without any, no rows return.
    Repeated rows each count. ``distance`` is squared, ``cluster_inertia`` and ``inertia`` are its
    sums over the cluster and over all, and ``centroid`` holds the final centroid's components.
    """
    spark = vectors.sparkSession
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    kept = vectors.select("vec_id", "embedding").where((F.size("embedding") == dims) & usable)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "embedding").limit(k).toArrow().column("embedding")
    centroids = _whole_numbers(first.combine_chunks(), dims, scale)
    if not len(centroids):
        centroids = np.zeros((1, dims), np.int64)

    folder = work_folder(spark, "clusters_encoded")
    encoded = materialize(_encode(kept, dims, scale), folder)
    for _ in range(rounds):
        sums = encoded.mapInArrow(_summing(centroids), "cluster int, dim int, total bigint, size bigint")
        # One row for each centroid and dimension, however many vectors there are.
        moved = sums.groupBy("cluster", "dim").agg(F.sum("total").alias("total"), F.sum("size").alias("size"))
        for row in moved.collect():
            centroids[row.cluster, row.dim] = row.total // row.size
    assigned = materialize(
        encoded.mapInArrow(_assigning(centroids), "vec_id bigint, cluster int, distance bigint"),
        work_folder(spark, "clusters_assigned"),
    )
    remove_written(spark, folder)
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = spark.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), c.tolist()) for i, c in enumerate(centroids)],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>",
    )
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", *about.columns[:1], "distance", *about.columns[1:])
