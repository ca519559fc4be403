"""Cutting lineage with tables written to the cluster's shared checkpoint folder.

Iterative jobs and numbering jobs must read one fixed copy of an intermediate result: a
recomputed copy could differ (row order after a shuffle is not stable), and a long lineage
makes every lost executor replay the whole chain. Writing the intermediate result as Parquet
under ``spark.checkpoint.dir`` and reading it back computes it exactly once, keeps it on
storage every executor can reach, and starts a fresh, short plan.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a machine-local fallback would not survive the loss
    of an executor on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root


# The work folders handed out inside :func:`passing_work`, if any.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def work_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    folder = os.path.join(shared_root(spark), "tillsight-work", job, uuid.uuid4().hex)
    made = _passing.get()
    if made is not None:
        made.append(folder)
    return folder


@contextmanager
def passing_work(spark: SparkSession) -> Iterator[None]:
    """Delete the work folders that were made inside, once the result that read them is written."""
    made: list[str] = []
    token = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(token)
    for folder in made:
        remove_written(spark, folder)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and return a DataFrame reading that copy."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_written(spark: SparkSession, path: str) -> None:
    """Delete a folder this run wrote with :func:`materialize` once nothing reads it any more.

    Only ever called on folders under :func:`work_folder` created by the same job.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)
