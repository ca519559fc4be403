"""Batch jobs that write report tables: the dashboard refresh, period summaries, targets, quarantine.

Every write replaces exactly what it computed: a whole table, or the one period of a report for
which it ran. So a job stopped half-way is repaired by running it again, and a rerun writes the
same output. Nothing is ever collected to the driver.
"""

from __future__ import annotations

import hashlib
import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.expressions import flag_enabled
from tillsight.functions.periods import MAX_SALES_PERIOD_DAYS, Period
from tillsight.operators import kpi, orders, quality, sales, statements
from tillsight.operators.materialize import materialize, remove_written, shared_root, work_folder
from tillsight.operators.scans import scan_main_seller
from tillsight.operators.targets import flatten_targets, merge_targets
from tillsight.plans import orders as order_plans
from tillsight.plans import sales as sales_plans
from tillsight.plans import targets as target_plans
from tillsight.plans.calendar import CLOSE_2024, ReportCalendar
from tillsight.sources import Tables, load_tables
from tillsight.sources.by_day import store_views_by_day


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what is there."""
    df.write.mode("overwrite").parquet(path)


# Reports over a period that the caller chooses. Their tables keep one result for each period.
SALES_PERIOD_REPORTS = (
    "sales_summary_report",
    "sales_mix_breakdown",
    "daily_sales_series",
    "transaction_list_page",
)
ORDER_PERIOD_REPORTS = ("order_management_report", "revenue_rankings")


def report_path(output_dir: str, name: str, calendar: ReportCalendar) -> str:
    """Where a report's rows for ``calendar`` lie: its table, or the partition of their period.

    The path names the partition, so that a write replaces it even with an empty result, and
    leaves the other periods alone.
    """
    table = os.path.join(output_dir, name)
    if name in SALES_PERIOD_REPORTS:
        period = calendar.checked_sales_period()
    elif name in ORDER_PERIOD_REPORTS:
        period = calendar.checked_order_period()
    else:
        return table
    return _period_path(table, period)


def _period_path(table: str, period: Period) -> str:
    return os.path.join(table, f"period_start={period.start}", f"period_end={period.end}")


def read_report(
    spark: SparkSession, output_dir: str, name: str, calendar: ReportCalendar = CLOSE_2024
) -> DataFrame:
    """The written rows of one report for ``calendar``."""
    return spark.read.parquet(report_path(output_dir, name, calendar))


def published(
    spark: SparkSession, report: DataFrame, output_dir: str, name: str, calendar: ReportCalendar
) -> DataFrame:
    """Write one report, replacing its earlier result for the same period, and return what it wrote."""
    write_table(report, report_path(output_dir, name, calendar))
    return read_report(spark, output_dir, name, calendar)


def report_features(t: Tables) -> DataFrame:
    """Which reports each merchant gets: sales always; orders and KPIs when its flag is exactly 'S'.

    Merchants are every non-null merchant of orders or transactions plus every profile; each
    side is reduced to distinct merchants before the union.
    """
    seen = (
        t.orders.select("merchant_id")
        .unionByName(t.transactions.select("merchant_id"))
        .where(F.col("merchant_id").isNotNull())
        .distinct()
    )
    flags = t.profiles.select(
        "merchant_id",
        F.lit(True).alias("has_profile"),
        flag_enabled("order_control").alias("orders"),
        flag_enabled("kpi_control").alias("kpi"),
    )
    merchants = seen.unionByName(t.profiles.select("merchant_id")).distinct()
    return merchants.join(flags, "merchant_id", "left").select(
        "merchant_id",
        F.coalesce("has_profile", F.lit(False)).alias("has_profile"),
        F.lit(True).alias("sales"),
        F.coalesce("orders", F.lit(False)).alias("orders"),
        F.coalesce("kpi", F.lit(False)).alias("kpi"),
    )


def dashboard_reports(
    t: Tables, calendar: ReportCalendar, period_payments: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Every report of the dashboard for every merchant that has it enabled.

    ``period_payments``, when given, holds the main-seller rows of the sales period already
    cut from the payment table; the four sales reports read it instead of the whole table.
    """
    sales_period = calendar.checked_sales_period()
    order_period = calendar.checked_order_period()
    order_merchants = orders.order_enabled_merchants(t.profiles)
    kpi_merchants = t.profiles.where(flag_enabled("kpi_control")).select("merchant_id")
    monthly = kpi.monthly_actuals(t.orders, t.transactions, flatten_targets(t.profiles))
    payments = period_payments if period_payments is not None else t.transactions
    return {
        "sales_summary_report": sales.sales_summary(payments, t.orders, sales_period),
        "sales_mix_breakdown": sales.sales_mix_breakdown(payments, sales_period),
        "daily_sales_series": sales.daily_sales_series(payments, sales_period),
        "transaction_list_page": statements.transaction_list_page(
            payments,
            sales_period,
            calendar.search_pattern,
            calendar.page,
            calendar.page_size,
            calendar.search_literal,
        ),
        "order_management_report": orders.order_summary(t.orders, order_period, order_merchants),
        "revenue_rankings": orders.revenue_rankings(
            t.order_lines, t.orders, t.professionals, order_period, order_merchants
        ),
        "kpi_scorecard_report": kpi.kpi_scorecard(monthly, kpi_merchants),
    }


def refresh_dashboard(
    spark: SparkSession,
    tables_dir: str | None,
    output_dir: str,
    calendar: ReportCalendar = CLOSE_2024,
    parallel_writes: int = 4,
    tables: Tables | None = None,
) -> DataFrame:
    """Write every enabled report for every merchant under ``output_dir``; returns the features.

    Each report is its own table (``output_dir/<report>``). Of a report over a period only that
    period is replaced, so a rerun after a stop rewrites the same outputs and earlier months
    stay. Bad values in one merchant's rows become nulls or zeros
    under the declared schemas and never fail the job for the others. The report writes are
    independent Spark jobs and are submitted together (``parallel_writes`` at a time), so
    small stages of one report overlap with those of another instead of leaving executors idle.
    Pass ``tables`` (for example bucketed catalog views) instead of ``tables_dir`` to read the
    views from elsewhere.
    """
    t = tables if tables is not None else load_tables(spark, tables_dir)
    features = report_features(t)
    write_table(features, os.path.join(output_dir, "merchant_features"))
    # The payment table is the largest view; cut the sales period from it once, so the four
    # sales reports scan a small written table instead of the whole history four times.
    period_folder = work_folder(spark, "dashboard_period_payments")
    period_payments = materialize(
        scan_main_seller(t.transactions, calendar.checked_sales_period()), period_folder
    )
    reports = dashboard_reports(t, calendar, period_payments)
    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        pending = [
            pool.submit(write_table, report, report_path(output_dir, name, calendar))
            for name, report in reports.items()
        ]
        for done in pending:
            done.result()
    remove_written(spark, period_folder)
    return spark.read.parquet(os.path.join(output_dir, "merchant_features"))


def reports_folder(spark: SparkSession, tables_dir: str) -> str:
    """The folder for the written reports of one snapshot, under the shared checkpoint folder.

    It follows from the snapshot's path, so a later run of a report replaces its earlier result.
    """
    digest = hashlib.sha256(os.path.abspath(tables_dir).encode()).hexdigest()[:16]
    return os.path.join(shared_root(spark), "tillsight-reports", digest)


def merchant_dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the dashboard refresh into the snapshot's reports folder; returns each merchant's reports."""
    return refresh_dashboard(spark, tables_dir, reports_folder(spark, tables_dir))


def publish_sales_summary(
    spark: SparkSession, tables_dir: str, calendar: ReportCalendar = CLOSE_2024
) -> DataFrame:
    """Write the sales summary of the sales period to the reports folder and return it."""
    report = sales_plans.sales_summary_report(spark, tables_dir, calendar)
    folder = reports_folder(spark, tables_dir)
    return published(spark, report, folder, "sales_summary_report", calendar)


def publish_order_management(
    spark: SparkSession, tables_dir: str, calendar: ReportCalendar = CLOSE_2024
) -> DataFrame:
    """Write the order report of the order period to the reports folder and return it."""
    report = order_plans.order_management_report(spark, tables_dir, calendar)
    folder = reports_folder(spark, tables_dir)
    return published(spark, report, folder, "order_management_report", calendar)


def publish_kpi_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the KPI scorecard of all months to the reports folder and return it."""
    report = target_plans.kpi_scorecard_report(spark, tables_dir)
    folder = reports_folder(spark, tables_dir)
    return published(spark, report, folder, "kpi_scorecard_report", CLOSE_2024)


def write_sales_summary(
    spark: SparkSession, tables_dir: str, output_path: str, period: Period
) -> None:
    """Write the period's sales summary, replacing only that period's earlier result."""
    t = load_tables(spark, tables_dir)
    checked = period.checked(MAX_SALES_PERIOD_DAYS)
    summary = sales.sales_summary(t.transactions, t.orders, checked)
    write_table(summary, _period_path(output_path, checked))


def archive_statements(spark: SparkSession, tables_dir: str, output_path: str) -> DataFrame:
    """Write every merchant's statement lines by year and return what was written.

    Lines without a time go to a part of their own. Payments arrive mostly in time order, so each
    task writes few years and the rows need no shuffle.
    """
    lines = statements.statement_archive(load_tables(spark, tables_dir).transactions)
    lines.write.mode("overwrite").partitionBy("year").parquet(output_path)
    return spark.read.schema(lines.schema).parquet(output_path).select(*lines.columns)


def publish_statement_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the statement lines of the whole history in the reports folder and return them."""
    folder = reports_folder(spark, tables_dir)
    return archive_statements(spark, tables_dir, os.path.join(folder, "transaction_statement_archive"))


def _latest_version(spark: SparkSession, table_path: str) -> int | None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    versions = [
        int(s.getPath().getName().split("=", 1)[1])
        for s in fs.listStatus(hpath)
        if s.isDirectory() and s.getPath().getName().startswith("version=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))
    ]
    return max(versions) if versions else None


def read_targets_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The newest complete version of a targets table, or None before the first write."""
    version = _latest_version(spark, table_path)
    if version is None:
        return None
    return spark.read.parquet(os.path.join(table_path, f"version={version}"))


def upsert_targets_table(spark: SparkSession, table_path: str, changed_profiles: DataFrame) -> int:
    """Replace the target rows of every merchant in ``changed_profiles``; returns the new version.

    Each upsert writes a new complete version next to the previous one, so readers never see
    a half-written table and a failed upsert leaves the last version current.
    """
    current = read_targets_table(spark, table_path)
    if current is None:
        merged = flatten_targets(changed_profiles)
    else:
        merged = merge_targets(current, changed_profiles)
    version = (_latest_version(spark, table_path) or 0) + 1
    write_table(merged, os.path.join(table_path, f"version={version}"))
    return version


def refresh_targets_table(spark: SparkSession, table_path: str, profiles: DataFrame) -> DataFrame:
    """Bring a targets table in line with the whole profile store, and return it.

    The table keeps a hash of the profile that each merchant's rows came from. Only merchants whose
    profile changed are flattened again; rows of the others are carried over as they are, and those
    of merchants that left the store go. Without any change no new version is written.
    """
    keys = ["merchant_id", "profile"]
    now = profiles.withColumn("profile", F.md5(F.to_json(F.struct("kpi_control", "kpis"))))
    flat = flatten_targets(now).join(now.select(*keys), "merchant_id")
    current = read_targets_table(spark, table_path)
    if current is None:
        merged = flat
    else:
        known = current.select(*keys).distinct()
        fresh = flat.join(known, keys, "left_anti")
        outdated = known.join(now, keys, "left_anti")
        if fresh.isEmpty() and outdated.isEmpty():
            return current.drop("profile")
        merged = current.join(now, keys, "left_semi").select(*flat.columns).unionByName(fresh)
    version = (_latest_version(spark, table_path) or 0) + 1
    write_table(merged, os.path.join(table_path, f"version={version}"))
    return read_targets_table(spark, table_path).drop("profile")


def publish_merchant_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the snapshot's profiles into the targets table of the reports folder and return it."""
    table = os.path.join(reports_folder(spark, tables_dir), "merchant_targets_table")
    return refresh_targets_table(spark, table, load_tables(spark, tables_dir).profiles)


def write_validated_views(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Check each raw view on arrival: quarantine rows without merchant or time, pass the rest on.

    Each view is read once and written to ``output_dir/<view>`` in two parts: ``quarantined=true``
    holds the rows set aside, as they came, and ``quarantined=false`` the others, with null money
    as 0.00. Both keep the ``reason``. Returns the row counts by reason.
    """
    t = load_tables(spark, tables_dir)
    views = {
        "transaction_splits": t.transactions,
        "merchant_orders": t.orders,
        "order_lines": t.order_lines,
    }
    for name, df in views.items():
        checked = quality.marked_quarantine(quality.with_reason(df, name))
        checked.write.mode("overwrite").partitionBy("quarantined").parquet(os.path.join(output_dir, name))
    counts = [quality.reason_counts(read_validated(spark, output_dir, name), name) for name in views]
    return reduce(DataFrame.unionByName, counts)


def read_validated(spark: SparkSession, output_dir: str, view: str) -> DataFrame:
    """A checked view with its ``reason`` and ``quarantined`` columns; filter on the latter."""
    written = spark.read.parquet(os.path.join(output_dir, view))
    return written.withColumn("quarantined", F.col("quarantined").cast("boolean"))


def publish_view_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the snapshot's raw views into the reports folder; returns the row counts by reason."""
    folder = os.path.join(reports_folder(spark, tables_dir), "validated_views")
    return write_validated_views(spark, tables_dir, folder)


def publish_views_by_day(
    spark: SparkSession, tables_dir: str, days: list[date | None] | None = None
) -> DataFrame:
    """Store the snapshot's views by day in the reports folder; returns each stored day's totals.

    With ``days`` only those are stored anew, None being the rows without a time.
    """
    folder = os.path.join(reports_folder(spark, tables_dir), "views_by_day")
    return store_views_by_day(spark, tables_dir, folder, days)
