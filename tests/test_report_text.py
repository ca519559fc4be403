"""KPI and order figures as display text."""

from decimal import Decimal

import pytest

from tests.compare import assert_matches_sql
from tillsight.functions.formatting import attainment_text, brl_currency, count_text
from tillsight.plans import orders, targets

CASES = {
    "kpi_scorecard_text": (targets.kpi_scorecard_text, targets.KPI_SCORECARD_TEXT_SQL),
    "order_management_text": (orders.order_management_text, orders.ORDER_MANAGEMENT_TEXT_SQL),
}


@pytest.mark.parametrize("snapshot", ["tiny", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_text_reports_match_reference_sql(spark, request, name, snapshot):
    plan, sql = CASES[name]
    tables = request.getfixturevalue(snapshot)
    assert_matches_sql(plan(spark, tables), tables, sql)


@pytest.mark.parametrize(
    ("actual", "target", "text"),
    [
        ("1234.50", 100.0, "1234.50%"),
        ("0.00", 100.0, "0.00%"),
        ("50.00", 0.0, "0.00%"),
        # 0.125% and 0.375% lie on a half and go to the even digit.
        ("1.00", 800.0, "0.12%"),
        ("3.00", 800.0, "0.38%"),
        # Just above a half, by less than a double of the quotient can tell.
        ("100000000000000.01", 80000000000000000.0, "0.13%"),
        ("2.00", 3.0, "66.67%"),
        ("-1.00", 3.0, "-33.33%"),
    ],
)
def test_attainment_is_rounded_once_from_the_exact_quotient(spark, actual, target, text):
    row = spark.createDataFrame([(Decimal(actual), target)], "actual decimal(28,2), target double")
    assert row.select(attainment_text("actual", "target")).first()[0] == text


def test_counts_and_amounts(spark):
    row = spark.createDataFrame([(1234, Decimal("-1234.56"))], "n bigint, v decimal(28,2)")
    assert tuple(row.select(count_text("n"), brl_currency("v")).first()) == ("1.234", "R$ -1.234,56")
