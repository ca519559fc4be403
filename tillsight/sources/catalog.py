"""Catalog tables of the views, with orders and order lines bucketed on their join key.

Order lines meet their orders on (merchant, order id) in the order report, the revenue
rankings, the line integrity check and the completed-line revenue. When both views are stored
in the same number of buckets on those columns (and sorted within buckets), Spark joins them
bucket by bucket: neither side is shuffled, which on a large cluster removes the largest
exchange of those reports. Other views are stored as plain catalog tables.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from tillsight.sources.views import SPECS, Tables, view_path

# Warehouse columns each bucketed view is bucketed and sorted on, in join-key order.
BUCKET_COLUMNS = {
    "merchant_orders": ("people_id_conciliation", "document_id"),
    "order_lines": ("responsible_id", "document_id"),
}


def write_catalog_views(
    spark: SparkSession, tables_dir: str, database: str, location: str, buckets: int
) -> None:
    """Store every view of the snapshot under ``tables_dir`` as a table of ``database``.

    Table files go to ``location/<view>``. Orders and order lines get ``buckets`` buckets on
    their join key; use the same count for both, sized so a bucket holds a few hundred MB.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for view in SPECS:
        raw = spark.read.parquet(view_path(tables_dir, view))
        writer = raw.write.mode("overwrite").option("path", os.path.join(location, view))
        if view in BUCKET_COLUMNS:
            cols = BUCKET_COLUMNS[view]
            writer = writer.bucketBy(buckets, *cols).sortBy(*cols)
        writer.saveAsTable(f"{database}.{view}")


def load_catalog_tables(spark: SparkSession, database: str) -> Tables:
    """The views stored in ``database``, under standard column names."""
    return Tables(spark, database=database)
