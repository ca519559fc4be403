"""Stream sources over view folders, state locations, and the upsert log sink.

Streams read a view's Parquet files as they land, with the declared schema (a stream cannot
infer one), and conform them to the standard column names like the batch readers do.

Checkpoints and sink tables live under the folder the cluster names in
``spark.checkpoint.dir``, in a subfolder per job and per source, so a rerun of the same job
over the same source resumes from its last committed batch instead of starting over.

:class:`UpsertLog` is the sink for aggregates that change: each micro-batch writes the rows it
updated to its own ``batch_id=N`` folder, overwriting that folder if the batch is replayed
after a failure, so delivery is idempotent. The current table is the newest version of each
key, read back with one ``max_by`` aggregate.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillsight.operators.materialize import shared_root
from tillsight.sources.views import SPECS, conform


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, asked of the path's own Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_view(
    spark: SparkSession, path: str, view: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """An unbounded stream of the rows of ``view`` landing at ``path`` (a file or a folder).

    A single file is watched through its folder with a file-name filter, so files of other
    views in the same folder are ignored.
    """
    reader = spark.readStream.schema(SPECS[view].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return conform(reader.parquet(path), view)


@dataclass(frozen=True)
class StreamLocation:
    """Where one job keeps its checkpoint and its output table."""

    root: str

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    @property
    def output(self) -> str:
        return os.path.join(self.root, "output")


# Version of the checkpoint and sink layout; a job never resumes from state of another layout.
STATE_LAYOUT = "layout-3"


def stream_location(spark: SparkSession, job: str, *sources: str) -> StreamLocation:
    """The state location of ``job`` reading ``sources``, stable across sessions."""
    names = [s if "://" in s else os.path.abspath(s) for s in sources]
    digest = hashlib.sha256("\n".join(names).encode()).hexdigest()[:16]
    return StreamLocation(
        os.path.join(shared_root(spark), "tillsight-streams", STATE_LAYOUT, job, digest)
    )


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def has_committed(spark: SparkSession, location: StreamLocation) -> bool:
    """Whether the job at ``location`` ever finished a batch."""
    _, hpath, fs = _fs(spark, os.path.join(location.checkpoint, "commits"))
    return fs.exists(hpath) and any(s.getPath().getName().isdigit() for s in fs.listStatus(hpath))


def _numbered_folders(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers N of complete ``<prefix>=N`` folders (with a ``_SUCCESS`` marker) under ``path``."""
    jvm, hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name.split("=", 1)[1]))
    return sorted(found)


class BatchLog:
    """foreachBatch sink of a changing table: each batch's rows in a folder of their own.

    Batches land in ``<path>/batches/batch_id=N``. :meth:`compact` writes the current table to
    ``<path>/snapshots/upto=N``; readers then start from the newest complete snapshot and only
    read the batches after it, so reading stays proportional to the table, not to its history.
    Nothing is deleted: older folders stay until an operator removes them.
    """

    def __init__(self, path: str, keys: list[str]):
        self.path = path
        self.keys = keys
        self.batches = os.path.join(path, "batches")
        self.snapshots = os.path.join(path, "snapshots")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        target = os.path.join(self.batches, f"batch_id={batch_id}")
        batch.write.mode("overwrite").parquet(target)

    def _merged(self, log: DataFrame) -> DataFrame:
        """One row per key from rows of several batches, told apart by ``batch_id``."""
        raise NotImplementedError

    def _since_snapshot(self, spark: SparkSession) -> tuple[int, list[int]]:
        """The newest snapshot's batch (-1 without any) and the committed batches after it."""
        upto = max(_numbered_folders(spark, self.snapshots, "upto"), default=-1)
        return upto, [b for b in _numbered_folders(spark, self.batches, "batch_id") if b > upto]

    def current(self, spark: SparkSession) -> DataFrame:
        """The table as of the last committed batch, one row per key."""
        upto, newer = self._since_snapshot(spark)
        parts = []
        if upto >= 0:
            base = spark.read.parquet(os.path.join(self.snapshots, f"upto={upto}"))
            parts.append(base.withColumn("batch_id", F.lit(upto)))
        if newer:
            folders = [os.path.join(self.batches, f"batch_id={b}") for b in newer]
            parts.append(spark.read.option("basePath", self.batches).parquet(*folders))
        if not parts:
            raise FileNotFoundError(f"no committed batch under {self.path}")
        return self._merged(reduce(DataFrame.unionByName, parts))

    def compact(self, spark: SparkSession, least: int = 1) -> int | None:
        """Write the current table as a snapshot if ``least`` batches came since the last one.

        Returns the batch that the newest snapshot reaches to, or None without any.
        """
        upto, newer = self._since_snapshot(spark)
        if len(newer) >= max(1, least):
            upto = newer[-1]
            self.current(spark).write.mode("overwrite").parquet(os.path.join(self.snapshots, f"upto={upto}"))
        return upto if upto >= 0 else None


class UpsertLog(BatchLog):
    """A log whose batches hold new versions of rows; the newest version of each key counts."""

    def _merged(self, log: DataFrame) -> DataFrame:
        values = [c for c in log.columns if c not in self.keys and c != "batch_id"]
        latest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
        )
        return latest.select(*self.keys, *[F.col(f"v.{c}").alias(c) for c in values])


class DeltaLog(BatchLog):
    """A log whose batches hold partial sums; the table is their total per key.

    ``sums`` maps each summed column to its type.
    """

    def __init__(self, path: str, keys: list[str], sums: dict[str, DataType]):
        super().__init__(path, keys)
        self.sums = sums

    def _merged(self, log: DataFrame) -> DataFrame:
        return log.groupBy(*self.keys).agg(
            *[F.sum(c).cast(t).alias(c) for c, t in self.sums.items()]
        )
