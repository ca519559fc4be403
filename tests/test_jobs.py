"""Report-writing jobs: refresh, period replacement, target upserts, quarantine."""

import os
import tempfile
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, duck
from tillsight.functions.periods import Period
from tillsight.plans import dashboard, jobs, orders, sales, targets
from tillsight.plans.calendar import CLOSE_2024
from tillsight.sources import load_tables


def test_refresh_writes_every_enabled_report_and_reruns_the_same(spark, tiny):
    out = tempfile.mkdtemp(prefix="refresh-")
    features = jobs.refresh_dashboard(spark, tiny, out)
    expected_features = duck(tiny).sql(
        """WITH m AS (SELECT people_id_conciliation AS merchant_id FROM merchant_orders
                      UNION SELECT people_id_conciliation FROM transaction_splits
                      UNION SELECT people_id FROM merchant_profiles)
           SELECT m.merchant_id, p.people_id IS NOT NULL AS has_profile, true AS sales,
                  coalesce(p.dashboard_order_control = 'S', false) AS orders,
                  coalesce(p.kpi_control = 'S', false) AS kpi
           FROM m LEFT JOIN merchant_profiles p ON p.people_id = m.merchant_id
           WHERE m.merchant_id IS NOT NULL"""
    ).fetchall()
    assert sorted(tuple(r) for r in features.collect()) == sorted(expected_features)
    first = {}
    for name, sql in [
        ("sales_summary_report", sales.SALES_SUMMARY_REPORT_SQL),
        ("order_management_report", orders.ORDER_MANAGEMENT_REPORT_SQL),
        ("revenue_rankings", orders.REVENUE_RANKINGS_SQL),
        ("kpi_scorecard_report", targets.KPI_SCORECARD_REPORT_SQL),
        ("daily_sales_series", sales.DAILY_SALES_SERIES_SQL),
        ("sales_mix_breakdown", sales.SALES_MIX_BREAKDOWN_SQL),
    ]:
        table = jobs.read_report(spark, out, name)
        assert_matches_sql(table, tiny, sql, name)
        first[name] = table.count()
    # Refreshing another month leaves this one as it is.
    april = replace(CLOSE_2024, sales_period=Period(date(2024, 4, 1), date(2024, 4, 30)))
    jobs.refresh_dashboard(spark, tiny, out, april)
    for name, n in first.items():
        assert jobs.read_report(spark, out, name).count() == n
    assert_matches_sql(jobs.read_report(spark, out, "sales_summary_report"), tiny, sales.SALES_SUMMARY_REPORT_SQL)
    both = spark.read.parquet(os.path.join(out, "sales_summary_report"))
    assert {str(r.period_start) for r in both.select("period_start").distinct().collect()} == {"2024-03-01", "2024-04-01"}
    jobs.refresh_dashboard(spark, tiny, out)
    for name, n in first.items():
        assert jobs.read_report(spark, out, name).count() == n


def test_sales_summary_write_replaces_only_its_period(spark, tiny):
    out = os.path.join(tempfile.mkdtemp(prefix="summary-"), "sales_summary")
    march = Period(date(2024, 3, 1), date(2024, 3, 31))
    april = Period(date(2024, 4, 1), date(2024, 4, 30))
    jobs.write_sales_summary(spark, tiny, out, march)
    jobs.write_sales_summary(spark, tiny, out, april)
    jobs.write_sales_summary(spark, tiny, out, march)
    table = spark.read.parquet(out)
    periods = {str(r.period_start): r.n for r in table.groupBy("period_start").count().withColumnRenamed("count", "n").collect()}
    assert set(periods) == {"2024-03-01", "2024-04-01"}
    assert_matches_sql(
        table.where("period_start = DATE'2024-03-01'").drop("period_start", "period_end"),
        tiny,
        sales.SALES_SUMMARY_REPORT_SQL,
    )


@pytest.mark.parametrize(
    "period,max_days",
    [
        (Period(date(2024, 3, 2), date(2024, 3, 1)), 31),
        (Period(date(2024, 3, 1), date(2024, 4, 2)), 31),
        (Period(date(2024, 1, 1), date(2024, 6, 30)), 180),
    ],
)
def test_periods_out_of_bounds_are_rejected(period, max_days):
    with pytest.raises(ValueError):
        period.checked(max_days)


def test_periods_at_the_limit_are_accepted():
    assert Period(date(2024, 3, 1), date(2024, 4, 1)).checked(31).days == 32
    assert Period(date(2024, 1, 1), date(2024, 6, 29)).checked(180).days == 181


def test_targets_upsert_replaces_and_removes_by_merchant(spark, tiny):
    path = os.path.join(tempfile.mkdtemp(prefix="targets-"), "merchant_targets")
    profiles = load_tables(spark, tiny).profiles
    assert jobs.upsert_targets_table(spark, path, profiles) == 1
    before = jobs.read_targets_table(spark, path)
    assert_matches_sql(before, tiny, targets.MERCHANT_TARGETS_TABLE_SQL)
    enabled = [r.merchant_id for r in before.select("merchant_id").distinct().orderBy("merchant_id").limit(2).collect()]
    lost, changed = enabled
    # A made-up profile update: one merchant switches KPIs off, another gets a single new target.
    update = spark.createDataFrame(
        [(lost, "N", "S", None), (changed, "S", "S", [{"GMV": [{"01/2025": 123.0}], "TPV": None}])],
        profiles.schema,
    )
    assert jobs.upsert_targets_table(spark, path, update) == 2
    after = jobs.read_targets_table(spark, path)
    assert after.where(f"merchant_id = '{lost}'").count() == 0
    assert [tuple(r) for r in after.where(f"merchant_id = '{changed}'").select("metric", "target").collect()] == [("GMV", 123.0)]
    others = before.where(f"merchant_id NOT IN ('{lost}', '{changed}')")
    assert after.where(f"merchant_id NOT IN ('{lost}', '{changed}')").exceptAll(others).count() == 0
    assert others.exceptAll(after).count() == 0


def test_targets_follow_the_profile_store(spark, tiny):
    path = os.path.join(tempfile.mkdtemp(prefix="targets-"), "merchant_targets")
    profiles = load_tables(spark, tiny).profiles
    before = jobs.refresh_targets_table(spark, path, profiles)
    assert_matches_sql(before, tiny, targets.MERCHANT_TARGETS_TABLE_SQL)
    merchants = [r.merchant_id for r in before.select("merchant_id").distinct().orderBy("merchant_id").limit(3).collect()]
    lost, changed, gone = merchants
    # A made-up store: one merchant switched KPIs off, one has a single new target, one left.
    update = spark.createDataFrame(
        [(lost, "N", "S", None), (changed, "S", "S", [{"GMV": [{"01/2025": 123.0}], "TPV": None}])],
        profiles.schema,
    )
    store = profiles.where(~F.col("merchant_id").isin(merchants)).unionByName(update)
    expected = before.where(~F.col("merchant_id").isin(merchants)).collect()
    after = jobs.refresh_targets_table(spark, path, store)
    rows = {tuple(r) for r in after.collect()}
    assert rows == {tuple(r) for r in expected} | {(changed, "GMV", date(2025, 1, 1), 123.0)}
    assert len(os.listdir(path)) == 2
    jobs.refresh_targets_table(spark, path, store)
    assert len(os.listdir(path)) == 2, "an unchanged store writes nothing"


def test_quarantine_keeps_every_row_once(spark, odd):
    out = tempfile.mkdtemp(prefix="quarantine-")
    counts = jobs.write_validated_views(spark, odd, out)
    by_table = {}
    for r in counts.collect():
        by_table.setdefault(r.table_name, {})[r.reason] = r.rows
    for view, reasons in by_table.items():
        written = jobs.read_validated(spark, out, view)
        clean, quarantined = written.where("NOT quarantined"), written.where("quarantined")
        amounts = [c for c in ("amount", "total_amount", "net_value") if c in clean.columns]
        assert clean.where(F.col(amounts[0]).isNull()).count() == 0
        assert quarantined.count() == reasons.get("no_merchant", 0) + reasons.get("no_time", 0)
        assert clean.count() == reasons.get("ok", 0) + reasons.get("no_amount", 0)
        assert set(r.reason for r in quarantined.select("reason").distinct().collect()) <= {"no_merchant", "no_time"}


def test_report_session_applies_the_report_settings(spark):
    from tillsight.plans.session import REPORT_SETTINGS, report_session

    session = report_session("reports-under-test")
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled"):
        assert session.conf.get(key) == REPORT_SETTINGS[key]
    assert session.conf.get("spark.checkpoint.dir")


def test_command_line_writes_one_report(spark, tiny):
    from tillsight.__main__ import main, report_functions

    assert "sales_summary_report" in report_functions() and "kpi_scorecard_report" in report_functions()
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "summary")
    assert main(["report", "sales_summary_report", "--tables", tiny, "--output", out]) == 0
    assert_matches_sql(spark.read.parquet(out), tiny, sales.SALES_SUMMARY_REPORT_SQL)


def test_command_line_takes_merchant_and_dates(spark, tiny):
    from tillsight.__main__ import main

    folder = tempfile.mkdtemp(prefix="cli-")
    out = [os.path.join(folder, name) for name in ("all", "one", "figures", "refresh")]
    merchant = dashboard.busiest_merchant(load_tables(spark, tiny))
    may = ["--start", "2024-05-01", "--end", "2024-05-20", "--today", "2024-06-10"]
    common = ["--tables", tiny, "--output"]
    assert main(["report", "sales_summary_report", *common, out[0], *may]) == 0
    assert main(["report", "sales_summary_report", *common, out[1], *may, "--merchant", merchant]) == 0
    assert main(["merchant", merchant, *common, out[2], *may]) == 0
    assert main(["refresh", *common, out[3], *may, "--merchant", merchant]) == 0
    row = spark.read.parquet(out[0]).where(F.col("merchant_id") == merchant).first()
    assert [tuple(r) for r in spark.read.parquet(out[1]).collect()] == [tuple(row)]
    figures = spark.read.parquet(out[2]).where("report = 'sales'").collect()
    assert {r.figure: r.value for r in figures} == {k: float(v) for k, v in row.asDict().items() if k != "merchant_id"}
    summary = spark.read.parquet(os.path.join(out[3], "sales_summary_report"))
    assert [tuple(r)[: len(row)] for r in summary.collect()] == [tuple(row)]
    with pytest.raises(SystemExit):
        main(["report", "gmv_monthly", *common, out[1], *may])
    with pytest.raises(ValueError, match="after today"):
        main(["merchant", merchant, *common, out[2], "--start", "2024-05-01", "--end", "2024-05-02", "--today", "2024-05-01"])
