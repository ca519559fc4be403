"""A Spark session configured for the reports on a large cluster.

The reports rely on adaptive query execution: it coalesces the many small shuffle partitions
that per-merchant aggregates leave, splits skewed join partitions (a merchant with a third of
all rows), and turns a sort-merge join into a broadcast only after measuring the smaller side.
"""

from __future__ import annotations

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Settings the reports assume; sizes are per task and suit executors with a few GB per core.
REPORT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown": "true",
    # Streams keep state that outgrows an executor's memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def report_session(
    app_name: str, checkpoint_dir: str | None = None, shuffle_partitions: int | None = None
) -> SparkSession:
    """Build (or reuse) a session with :data:`REPORT_SETTINGS`.

    ``checkpoint_dir`` must be a folder every executor can reach; it is only set when the
    cluster configuration does not already name one. ``shuffle_partitions`` is the upper
    bound adaptive execution coalesces from: size it so the largest shuffle gives about
    256 MB per partition (for example 4000 for a 1 TB shuffle).
    """
    builder = SparkSession.builder.appName(app_name)
    for key, value in REPORT_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    # This setting can't change once the session runs, so the cluster's own is looked up first.
    if checkpoint_dir and not SparkConf().get("spark.checkpoint.dir"):
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()
