"""Streaming jobs that keep payment and order reports current as view rows land.

Every job is a Structured Streaming query with a checkpoint, so a stopped job resumes from its
last committed micro-batch without losing or double counting rows:

* aggregates with no lateness cut-off (daily approved sales, running totals, monthly GMV and
  TPV) keep their groups in the state store, emit changed groups in ``update`` mode and
  upsert them through :class:`~tillsight.streaming.io.UpsertLog`; a row however late still
  updates its group;
* the chargeback feed and the de-duplicated transaction table append to the file sink, whose
  commit log makes every row land exactly once across restarts;
* completed-line revenue joins two streams whose rows arrive in any order; the join emits each
  (line, completed order) pair once, and each micro-batch's pairs are summed into a
  :class:`~tillsight.streaming.io.DeltaLog`;
* hourly TPV closes each hour once the watermark passes it and drops rows later than that.

Event times are wall-clock ``timestamp_ntz`` values; the session runs in UTC, so casting them
to ``timestamp`` for watermarks keeps the wall clock unchanged.

``run_*`` functions run a job until the available input is processed (``availableNow``) and
return the current result table as a batch DataFrame. With a ``trigger`` they start the job and
return its running query instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillsight.functions.expressions import (
    CHARGEBACK,
    MONEY,
    MONEY_SUM,
    ORDER_COMPLETED,
    day_of,
    has_merchant_and_time,
    is_approved,
    is_main_seller,
    money0,
    month_of,
)
from tillsight.sources.views import to_view_columns, view_path
from tillsight.streaming.io import (
    BatchLog,
    DeltaLog,
    StreamLocation,
    UpsertLog,
    has_committed,
    stream_location,
    stream_view,
)

_COUNT = T.LongType()


# Batches after which a job writes its log's current table as a snapshot.
COMPACT_AFTER = 50


def _run(
    df: DataFrame, location: StreamLocation, mode: str, trigger: dict | None, table: BatchLog | None, sink=None
) -> DataFrame | StreamingQuery:
    """Start a job; with a ``trigger`` return its query, else process all input and return its table.

    The table is a log that ``sink`` (by default the log itself) writes, or without one the files
    that Spark appends.
    """
    spark = df.sparkSession
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", location.checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if table is None:
        query = writer.format("parquet").option("path", location.output).start()
    else:
        query = writer.foreachBatch(sink or table).start()
    if trigger is not None:
        return query
    query.awaitTermination()
    if table is None:
        if not has_committed(spark, location):
            return spark.createDataFrame([], df.schema)
        return spark.read.schema(df.schema).parquet(location.output)
    if not has_committed(spark, location):
        columns = [f for f in df.schema if f.name in table.keys]
        sums = [T.StructField(c, t) for c, t in table.sums.items()] if isinstance(table, DeltaLog) else None
        return spark.createDataFrame([], T.StructType(columns + sums) if sums else df.schema)
    table.compact(spark, COMPACT_AFTER)
    return table.current(spark)


# Stream definitions -------------------------------------------------------------------------


def daily_approved_sales_stream(transactions: DataFrame) -> DataFrame:
    """Approved count and amount per merchant and day, as a streaming aggregate."""
    return (
        transactions.where(is_approved() & has_merchant_and_time())
        .groupBy("merchant_id", day_of().alias("day"))
        .agg(
            F.count("*").alias("transactions"),
            F.sum(money0("amount")).cast(MONEY_SUM).alias("amount"),
        )
    )


def merchant_running_totals_stream(transactions: DataFrame) -> DataFrame:
    """All-time rows, main-seller rows and approved rows and amount per merchant."""
    approved = is_approved()
    return (
        transactions.where(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.coalesce(is_main_seller(), F.lit(False))).alias("main_seller_rows"),
            F.count_if(F.coalesce(approved, F.lit(False))).alias("approved_rows"),
            F.sum(F.when(approved, money0("amount")).otherwise(F.lit(0).cast(MONEY)))
            .cast(MONEY_SUM)
            .alias("approved_amount"),
        )
    )


def monthly_gmv_tpv_stream(orders: DataFrame, transactions: DataFrame) -> DataFrame:
    """Order and main-seller payment counts and values per merchant and month from two streams."""
    zero = F.lit(0).cast(MONEY)
    order_side = orders.where(has_merchant_and_time()).select(
        "merchant_id",
        month_of().alias("month"),
        F.lit(1).alias("orders"),
        money0("total_amount").alias("gmv"),
        F.lit(0).alias("payments"),
        zero.alias("tpv"),
    )
    payment_side = transactions.where(has_merchant_and_time() & is_main_seller()).select(
        "merchant_id",
        month_of().alias("month"),
        F.lit(0).alias("orders"),
        zero.alias("gmv"),
        F.lit(1).alias("payments"),
        money0("amount").alias("tpv"),
    )
    return (
        order_side.unionByName(payment_side)
        .groupBy("merchant_id", "month")
        .agg(
            F.sum("orders").cast(_COUNT).alias("orders"),
            F.sum("gmv").cast(MONEY_SUM).alias("gmv"),
            F.sum("payments").cast(_COUNT).alias("payments"),
            F.sum("tpv").cast(MONEY_SUM).alias("tpv"),
        )
    )


def chargeback_feed_stream(transactions: DataFrame) -> DataFrame:
    """Each charged-back main-seller row, whatever its time or merchant."""
    return transactions.where(is_main_seller() & (F.col("status") == CHARGEBACK)).select(
        "transaction_id", "merchant_id", "created_at", "amount"
    )


def transaction_dedup_stream(transactions: DataFrame) -> DataFrame:
    """Each distinct transaction row once: a repeat of an earlier row in every column is dropped."""
    return transactions.dropDuplicates()


def completed_line_pairs_stream(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """(line, completed order row) pairs of the same merchant and id, from two streams.

    Only the join keys of completed orders are kept in state, and only the keys, day and
    revenue of lines.
    """
    completed = orders.where(F.col("status") == ORDER_COMPLETED).select(
        F.col("merchant_id").alias("o_merchant"), F.col("order_id").alias("o_order")
    )
    kept = lines.where(has_merchant_and_time() & F.col("order_id").isNotNull()).select(
        "merchant_id", "order_id", day_of().alias("day"), money0("net_value").alias("net_value")
    )
    return kept.join(
        completed,
        (kept["merchant_id"] == completed["o_merchant"]) & (kept["order_id"] == completed["o_order"]),
        "inner",
    ).select("merchant_id", "day", "net_value")


def hourly_tpv_stream(transactions: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Main-seller payment value per merchant and hour, closed ``lateness`` after the hour ends."""
    rows = transactions.where(has_merchant_and_time() & is_main_seller()).withColumn(
        "event_time", F.col("created_at").cast(T.TimestampType())
    )
    hourly = (
        rows.withWatermark("event_time", lateness)
        .groupBy("merchant_id", F.window("event_time", "1 hour").alias("hour"))
        .agg(
            F.count("*").alias("payments"),
            F.sum(money0("amount")).cast(MONEY_SUM).alias("tpv"),
        )
    )
    return hourly.select(
        "merchant_id",
        F.col("hour.start").cast(T.TimestampNTZType()).alias("hour_start"),
        F.col("hour.end").cast(T.TimestampNTZType()).alias("hour_end"),
        "payments",
        "tpv",
    )


# Runners ------------------------------------------------------------------------------------


def _tx(spark: SparkSession, tables_dir: str, max_files: int | None) -> tuple[DataFrame, str]:
    path = view_path(tables_dir, "transaction_splits")
    return stream_view(spark, path, "transaction_splits", max_files), path


def _upsert_job(spark, job, stream, keys, sources, trigger):
    location = stream_location(spark, job, *sources)
    return _run(stream, location, "update", trigger, UpsertLog(location.output, keys))


def _append_job(spark, job, stream, sources, trigger):
    return _run(stream, stream_location(spark, job, *sources), "append", trigger, None)


def run_daily_approved_sales(
    spark: SparkSession, tables_dir: str, max_files: int | None = None, trigger: dict | None = None
) -> DataFrame | StreamingQuery:
    """Keep approved sales per merchant and day current; returns the upserted table."""
    tx, path = _tx(spark, tables_dir, max_files)
    stream = daily_approved_sales_stream(tx)
    return _upsert_job(spark, "daily_approved_sales", stream, ["merchant_id", "day"], [path], trigger)


def run_merchant_running_totals(
    spark: SparkSession, tables_dir: str, max_files: int | None = None, trigger: dict | None = None
) -> DataFrame | StreamingQuery:
    """Keep all-time row and approved totals per merchant current; returns the upserted table."""
    tx, path = _tx(spark, tables_dir, max_files)
    stream = merchant_running_totals_stream(tx)
    return _upsert_job(spark, "merchant_running_totals", stream, ["merchant_id"], [path], trigger)


def run_monthly_gmv_tpv(
    spark: SparkSession, tables_dir: str, max_files: int | None = None, trigger: dict | None = None
) -> DataFrame | StreamingQuery:
    """Keep monthly GMV and TPV per merchant current from the order and payment streams."""
    tx, tx_path = _tx(spark, tables_dir, max_files)
    orders_path = view_path(tables_dir, "merchant_orders")
    orders = stream_view(spark, orders_path, "merchant_orders", max_files)
    return _upsert_job(
        spark,
        "monthly_gmv_tpv",
        monthly_gmv_tpv_stream(orders, tx),
        ["merchant_id", "month"],
        [orders_path, tx_path],
        trigger,
    )


def run_chargeback_feed(
    spark: SparkSession, tables_dir: str, max_files: int | None = None, trigger: dict | None = None
) -> DataFrame | StreamingQuery:
    """Append each charged-back main-seller row once to the alert table; returns the table."""
    tx, path = _tx(spark, tables_dir, max_files)
    return _append_job(spark, "chargeback_feed", chargeback_feed_stream(tx), [path], trigger)


def run_transaction_dedup(
    spark: SparkSession, tables_dir: str, max_files: int | None = None, trigger: dict | None = None
) -> DataFrame | StreamingQuery:
    """Append each distinct transaction row once, under the warehouse column names."""
    tx, path = _tx(spark, tables_dir, max_files)
    stream = transaction_dedup_stream(tx)
    stream = to_view_columns(stream, "transaction_splits")
    return _append_job(spark, "transaction_dedup", stream, [path], trigger)


def run_completed_line_revenue_daily(
    spark: SparkSession, tables_dir: str, max_files: int | None = None, trigger: dict | None = None
) -> DataFrame | StreamingQuery:
    """Daily completed-line revenue per merchant from the line and order streams."""
    lines_path = view_path(tables_dir, "order_lines")
    orders_path = view_path(tables_dir, "merchant_orders")
    lines = stream_view(spark, lines_path, "order_lines", max_files)
    orders = stream_view(spark, orders_path, "merchant_orders", max_files)
    pairs = completed_line_pairs_stream(lines, orders)
    location = stream_location(spark, "completed_line_revenue_daily", lines_path, orders_path)
    keys = ["merchant_id", "day"]
    log = DeltaLog(location.output, keys, {"lines": _COUNT, "revenue": MONEY_SUM})

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy(*keys).agg(
            F.count("*").alias("lines"), F.sum("net_value").cast(MONEY_SUM).alias("revenue")
        )
        log(partial, batch_id)

    return _run(pairs, location, "append", trigger, log, per_batch)


def run_hourly_tpv_watermarked(
    spark: SparkSession,
    tables_dir: str,
    max_files: int | None = None,
    trigger: dict | None = None,
    lateness: str = "2 hours",
) -> DataFrame | StreamingQuery:
    """Hourly main-seller TPV per merchant, each hour emitted once ``lateness`` has passed."""
    tx, path = _tx(spark, tables_dir, max_files)
    return _append_job(spark, "hourly_tpv_watermarked", hourly_tpv_stream(tx, lateness), [path], trigger)
