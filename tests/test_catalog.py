"""Bucketed catalog views give the same results and join orders to lines without a shuffle."""

import os
import tempfile

import pytest

from tillsight.operators import orders as ops
from tillsight.sources import load_tables
from tillsight.sources.catalog import load_catalog_tables, write_catalog_views


@pytest.fixture(scope="module")
def catalog(spark, odd):
    write_catalog_views(spark, odd, "tillsight_test", tempfile.mkdtemp(prefix="catalog-"), buckets=8)
    return load_catalog_tables(spark, "tillsight_test")


def test_catalog_views_match_the_files(spark, odd, catalog):
    files = load_tables(spark, odd)
    for view in ("transactions", "orders", "order_lines", "professionals", "profiles"):
        a, b = getattr(files, view), getattr(catalog, view)
        assert a.columns == b.columns
        if view != "profiles":
            assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
        else:
            assert a.count() == b.count()


def test_bucketed_views_join_without_exchanging_either_side(spark, odd, catalog):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = ops.completed_order_lines(catalog.order_lines, catalog.orders)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan
        assert "Exchange hashpartitioning" not in plan
        files = load_tables(spark, odd)
        expected = ops.completed_order_lines(files.order_lines, files.orders)
        assert joined.exceptAll(expected).count() == 0 and expected.exceptAll(joined).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_refresh_reads_catalog_views(spark, odd, catalog):
    from tests.compare import assert_matches_sql
    from tillsight.plans import jobs, orders
    from tillsight.plans.calendar import CLOSE_2024

    out = tempfile.mkdtemp(prefix="refresh-catalog-")
    jobs.refresh_dashboard(spark, None, out, tables=catalog)
    period = CLOSE_2024.order_period
    sql = f"""SELECT r.*, DATE '{period.start}' AS period_start, DATE '{period.end}' AS period_end
              FROM ({orders.REVENUE_RANKINGS_SQL}) r"""
    assert_matches_sql(spark.read.parquet(os.path.join(out, "revenue_rankings")), odd, sql)
