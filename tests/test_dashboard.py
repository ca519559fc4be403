"""One merchant's dashboard: the same figures as in a run over all merchants, dates checked."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from tillsight.functions.periods import Period
from tillsight.plans import dashboard, orders, sales, targets
from tillsight.plans.calendar import CLOSE_2024
from tillsight.sources import load_tables


@pytest.mark.parametrize("snapshot", ["sf001", "odd"])
def test_figures_equal_the_merchants_row_among_all_merchants(spark, request, snapshot):
    tables_dir = request.getfixturevalue(snapshot)
    rows = dashboard.single_merchant_dashboard(spark, tables_dir).collect()
    merchant = rows[0].merchant_id
    to_date = Period(date(2024, 12, 1), date(2024, 12, 15))
    calendar = replace(CLOSE_2024, sales_period=to_date, order_period=to_date)
    menu = targets.target_month_menu(spark, tables_dir).where("is_default")
    scorecard = targets.kpi_scorecard_report(spark, tables_dir).join(menu, ["merchant_id", "month"])
    reports = {
        "sales": sales.sales_summary_report(spark, tables_dir, calendar),
        "orders": orders.order_management_report(spark, tables_dir, calendar),
        "kpi": scorecard.drop("month", "position", "is_default"),
    }
    expected = {}
    for name, report in reports.items():
        for row in report.where(F.col("merchant_id") == merchant).drop("merchant_id").collect():
            expected |= {(name, figure): float(value) for figure, value in row.asDict().items()}
    assert {(r.report, r.figure): r.value for r in rows} == pytest.approx(expected)
    assert {r.merchant_id for r in rows} == {merchant}
    assert len(rows) == len(expected) > 0


def test_dates_out_of_bounds_are_rejected(spark, tiny):
    t, today = load_tables(spark, tiny), date(2024, 12, 15)
    none = (None, None)
    for sales_dates, order_dates in [
        ((date(2024, 12, 2), date(2024, 12, 1)), none),
        ((date(2024, 12, 1), date(2024, 12, 16)), none),
        ((date(2024, 11, 1), date(2024, 12, 3)), none),
        (none, (date(2024, 6, 1), date(2024, 12, 1))),
    ]:
        with pytest.raises(ValueError):
            dashboard.merchant_dashboard(t, "any", today, sales_dates, order_dates)


def test_an_unknown_merchant_has_no_figures(spark, tiny):
    assert dashboard.single_merchant_dashboard(spark, tiny, merchant="nobody").collect() == []


def test_merchant_and_dates_reach_every_scan(spark, tiny):
    figures = dashboard.single_merchant_dashboard(spark, tiny, merchant="m1")
    plan = figures._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "created_at_gmt" in line]
    assert scans
    for scan in scans:
        pushed = scan[scan.index("PushedFilters"):]
        assert "people_id_conciliation" in pushed and "created_at_gmt_minus_3" in pushed
