"""Pseudonymised payments, literal searches and views stored by day."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tillsight.__main__ import main
from tillsight.operators.privacy import customer_key, pseudonymised_payments
from tillsight.operators.scans import search_customer_texts
from tillsight.plans import extracts, sales
from tillsight.sources.by_day import DAILY_VIEWS, store_views_by_day

# A secret made up for the tests.
SECRET = b"made up for the tests"


def test_keys_follow_the_digits_and_the_secret(spark):
    # Documents made up for the test.
    typed = [("111.222.333-44",), ("11122233344",), ("111 222 333 45",), ("none",), ("",), (None,)]
    keys = lambda secret: [
        r[0] for r in spark.createDataFrame(typed, "document string").coalesce(1)
        .select(customer_key(F.col("document"), secret)).collect()
    ]
    first = keys(SECRET)
    assert first[0] == first[1] != first[2] and first[3:] == [None, None, None]
    assert keys(SECRET) == first
    assert not set(keys(b"another")[:3]) & set(first[:3])
    with pytest.raises(ValueError):
        keys(b"")


def test_payments_keep_their_rows_and_hide_the_secret(spark, odd):
    raw = spark.read.parquet(os.path.join(odd, "transaction_splits.parquet"))
    out = extracts.payments_pseudonymised(spark, odd, SECRET)
    kept = [c for c in raw.columns if c not in ("product_name", "customer_document")]
    assert out.columns == [*kept, "customer_key"]
    assert raw.select(kept).exceptAll(out.select(kept)).isEmpty()
    assert out.count() == raw.count()
    digits = F.regexp_replace("customer_document", "[^0-9]", "")
    documents = raw.select(F.when(digits != "", digits).alias("d")).distinct().where("d is not null").count()
    assert out.select("customer_key").distinct().where("customer_key is not null").count() == documents
    plan = out._jdf.queryExecution().toString()
    assert SECRET.decode() not in plan and SECRET.hex() not in plan.lower()


def test_without_a_secret_each_result_has_its_own_keys(spark):
    rows = spark.createDataFrame([("a", "12345678901")], "customer_name string, customer_document string")
    keys = {pseudonymised_payments(rows).first().customer_key for _ in range(2)}
    assert len(keys) == 2


def test_literal_search_takes_no_character_as_special(spark, odd):
    names = ["JOÃO (loja)", "jo.ana", "JO_E", "joana", r"a\Eb", None]
    rows = spark.createDataFrame([("S", n) for n in names], "seller_principal string, customer_name string")
    texts = ["joã", "jo.", "jo_", "(", r"\e", "nobody", "jo."]
    found = search_customer_texts(rows, texts, literal=True)
    assert {(r.search_text, r.customer_name) for r in found.collect()} == {
        ("joã", names[0]), ("(", names[0]), ("jo.", names[1]), ("jo_", names[2]), (r"\e", names[4]),
    }
    assert found.count() == 5
    assert search_customer_texts(rows, ["jo."]).count() == 4
    assert search_customer_texts(rows, []).isEmpty()
    one = extracts.transaction_search_literal(spark, odd).where("search_text = 'joã'").drop("search_text")
    every = sales.customer_search(spark, odd)
    assert one.exceptAll(every).isEmpty() and every.exceptAll(one).isEmpty()


def test_views_stored_by_day_keep_every_row_and_replace_only_their_days(spark, odd):
    out, few = tempfile.mkdtemp(prefix="stored-days-"), tempfile.mkdtemp(prefix="few-days-")
    at = F.col("created_at_gmt_minus_3")
    for view in DAILY_VIEWS:
        rows = spark.read.parquet(os.path.join(odd, f"{view}.parquet"))
        some = rows.where(at.isNull() | at.between("2024-03-01", "2024-03-09"))
        some.coalesce(1).write.parquet(os.path.join(few, f"{view}.parquet"))
    totals = sorted(store_views_by_day(spark, few, out).collect(), key=str)
    assert len({(r.table_name, r.business_date) for r in totals}) == len(totals)
    read = lambda folder, view: spark.read.parquet(os.path.join(folder, f"{view}.parquet"))
    for view in DAILY_VIEWS:
        raw, stored = read(few, view), read(out, view)
        same = stored.drop("business_date").select(raw.columns)
        assert raw.exceptAll(same).isEmpty() and same.exceptAll(raw).isEmpty()
        assert stored.where("not business_date <=> to_date(created_at_gmt_minus_3)").isEmpty()
    assert sorted(store_views_by_day(spark, few, out).collect(), key=str) == totals

    # A later extract without one day, with other amounts everywhere: only two days are stored anew.
    days = [r.business_date for r in totals if r.table_name == "transaction_splits" and r.business_date]
    gone, undated = days[0], None
    later = tempfile.mkdtemp(prefix="later-extract-")
    for view, amount in {"transaction_splits": "amount", "merchant_orders": "total_amount", "order_lines": "value_discount"}.items():
        changed = read(few, view).withColumn(amount, F.lit(1).cast("decimal(18,2)"))
        changed.where(at.isNull() | (F.to_date(at) != F.lit(gone))).write.parquet(os.path.join(later, f"{view}.parquet"))
    again = sorted(store_views_by_day(spark, later, out, [gone, undated]).collect(), key=str)
    others = lambda rows: [r for r in rows if r.business_date not in (gone, undated)]
    assert others(again) == others(totals)
    assert not [r for r in again if r.business_date == gone]
    assert all(r.amount == r.rows for r in again if r.business_date is None)
    with pytest.raises(ValueError):
        store_views_by_day(spark, odd, odd)


def test_command_line_stores_the_chosen_days(spark, tiny):
    out = tempfile.mkdtemp(prefix="chosen-days-")
    args = ["store-days", "--tables", tiny, "--output", out, "--day", "2024-03-01", "--day", "undated"]
    assert main(args) == 0
    stored = spark.read.parquet(os.path.join(out, "merchant_orders.parquet"))
    raw = spark.read.parquet(os.path.join(tiny, "merchant_orders.parquet"))
    day = F.to_date("created_at_gmt_minus_3")
    expected = raw.where(day.isNull() | (day == "2024-03-01"))
    assert stored.count() == expected.count() > 0
