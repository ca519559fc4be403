"""Made-up rows for unusual days, month-to-month growth, customer scores, baskets and open orders."""

import itertools
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from tillsight.operators import baskets, recovery, settlement, trends
from tillsight.operators.customers import customer_rfm_scores
from tillsight.operators.materialize import work_folder
from tillsight.operators.ranking import sums_before
from tillsight.sources import ORDER_LINES, ORDERS, SPECS, TRANSACTIONS


def frame(spark, view, rows):
    """A conformed view from dictionaries; columns not given are null."""
    columns = SPECS[view.view].columns
    schema = ", ".join(f"{c.name} {c.dtype.simpleString()}" for c in columns)
    return spark.createDataFrame([tuple(r.get(c.name) for c in columns) for r in rows], schema)


def payment(merchant, day, amount, **more):
    row = {"transaction_id": 1, "merchant_id": merchant, "seller_principal": "S", "status": "Aprovada"}
    return row | {"created_at": datetime.combine(day, datetime.min.time()), "amount": Decimal(amount)} | more


def test_a_day_on_the_limit_is_usual_whatever_the_size(spark):
    # 14 days of nothing and 14 of x: mean and spread are x / 2, so 2x is exactly three spreads off.
    first = date(2024, 1, 1)
    rows = []
    for merchant, x in [("small", Decimal("0.07")), ("large", Decimal("7000000000000.07"))]:
        rows += [payment(merchant, first + timedelta(days=i), x) for i in range(0, 28, 2)]
        rows += [payment(merchant, first + timedelta(days=28), 2 * x)]
        rows += [payment(f"{merchant} over", r["created_at"].date(), r["amount"]) for r in rows if r["merchant_id"] == merchant]
        rows.append(payment(f"{merchant} over", first + timedelta(days=28), "0.01"))
    found = trends.daily_sales_anomalies(frame(spark, TRANSACTIONS, rows), first + timedelta(days=28)).collect()
    assert sorted((r.merchant_id, r.day, r.direction) for r in found) == [
        ("large over", first + timedelta(days=28), "high"), ("small over", first + timedelta(days=28), "high")
    ]


def test_a_silent_day_is_unusual_and_days_after_the_last_are_ignored(spark):
    first = date(2024, 1, 1)
    rows = [payment("m", first + timedelta(days=i), "100.00" if i % 2 else "101.00") for i in range(28)]
    rows.append(payment("m", first + timedelta(days=40), "5.00"))
    found = trends.daily_sales_anomalies(frame(spark, TRANSACTIONS, rows), first + timedelta(days=28)).collect()
    assert [(r.day, r.amount, r.direction) for r in found] == [(first + timedelta(days=28), Decimal(0), "low")]
    assert found[0].usual_amount == 100.5 and abs(found[0].spread - 0.5) < 1e-12


def test_only_silent_days_after_steady_sales_are_looked_at(spark):
    first = date(2024, 1, 1)
    sold = {"steady": [*range(28), 40], "gaps": [i for i in range(30) if i not in (5, 12, 29)], "rare": [0, 200]}
    rows = [(m, first + timedelta(days=i), Decimal(i)) for m, days in sold.items() for i in days]
    daily = spark.createDataFrame(rows, "merchant_id string, day date, amount decimal(28,2)")
    found = trends.with_telling_silence(daily, first + timedelta(days=300)).collect()
    days = {m: sorted((r.day - first).days for r in found if r.merchant_id == m) for m in sold}
    assert days == {"steady": [*range(31), 40], "gaps": [*sold["gaps"], 29, 30, 31], "rare": [0, 200]}
    assert all(r.amount == ((r.day - first).days if (r.day - first).days in sold[r.merchant_id] else 0) for r in found)


def test_unusual_days_are_those_of_the_whole_series(spark):
    # Made-up merchants that sell on nearly all to few days; some amounts are 0, negative or very large.
    rng, first, length = random.Random(5), date(2024, 1, 1), 150
    series = {}
    for i in range(40):
        size = Decimal(8 * 10**13 if i % 5 == 4 else 1)
        sells = lambda: rng.random() < (0.98, 0.95, 0.9, 0.5)[i % 4]
        amount = lambda: rng.choices([rng.randint(95, 105), 0, -100, 120], [90, 2, 2, 6])[0] * size
        series[f"m{i}"] = [amount() if day == 0 or sells() else None for day in range(length)]
    rows = [payment(m, first + timedelta(days=i), a) for m, days in series.items() for i, a in enumerate(days) if a is not None]
    expected = set()
    for m, days in series.items():
        for i in range(28, length):
            past = [int(a or 0) for a in days[i - 28 : i]]
            variance, off = 28 * sum(a * a for a in past) - sum(past) ** 2, 28 * int(days[i] or 0) - sum(past)
            if variance > 0 and off * off > 9 * variance:
                expected.add((m, first + timedelta(days=i), days[i] or 0, "high" if off > 0 else "low"))
    found = trends.daily_sales_anomalies(frame(spark, TRANSACTIONS, rows), first + timedelta(days=length - 1)).collect()
    assert {(r.merchant_id, r.day, r.amount, r.direction) for r in found} == expected and len(found) == len(expected)
    assert {"high", "low"} == {e[3] for e in expected} and any(series[m][(day - first).days] is None for m, day, *_ in expected)


def test_growth_explains_every_change_also_across_empty_months(spark):
    rows = [
        payment("a", date(2024, 1, 5), "10"), payment("b", date(2024, 1, 6), "7"),
        payment("a", date(2024, 2, 5), "15"),
        payment("a", date(2024, 5, 5), "4"), payment("c", date(2024, 5, 5), "1"),
        payment("a", date(2024, 6, 5), "3"),
    ]
    found = {r.month.month: r for r in trends.platform_growth_monthly(frame(spark, TRANSACTIONS, rows)).collect()}
    assert sorted(found) == [1, 2, 3, 4, 5, 6]
    assert (found[2].growth_amount, found[2].lost_amount, found[2].lost_merchants) == (5, 7, 1)
    assert (found[3].active_merchants, found[3].lost_merchants, found[4].lost_merchants) == (0, 1, 0)
    assert (found[5].returned_merchants, found[5].new_merchants, found[6].decline_amount) == (1, 1, 1)
    before = Decimal(0)
    for m in sorted(found):
        r = found[m]
        change = r.new_amount + r.returned_amount + r.growth_amount - r.decline_amount - r.lost_amount
        assert r.amount - before == change
        before = r.amount


def test_sums_before_cross_the_borders_of_sorted_parts(spark):
    rng = random.Random(5)
    rows = [("hot" if i % 3 else f"g{i % 7}", i * 7919 % 10_007, rng.randrange(9)) for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, v int, n bigint").repartition(16)
    folder = work_folder(spark, "test_sums_before")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {(r.g, r.v): r.before for r in sums_before(df, ["g"], "v", "n", "before", folder).collect()}
        assert spark.read.parquet(folder).select("_part").distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for g, group in itertools.groupby(sorted(rows), key=lambda r: r[0]):
        total = 0
        for _, v, n in group:
            assert found[g, v] == total
            total += n
    assert len(found) == len(rows)


def test_equal_customers_get_equal_scores_apart_from_other_merchants(spark):
    day = date(2024, 1, 1)
    rows = [payment("m", day, amount, customer_document=f"c{i}") for i, amount in enumerate([5, 5, 5, 9, 20])]
    own = customer_rfm_scores(frame(spark, TRANSACTIONS, rows))
    scores = {r.customer_document: (r.recency_score, r.frequency_score, r.amount_score) for r in own.collect()}
    assert scores == {"c0": (1, 1, 1), "c1": (1, 1, 1), "c2": (1, 1, 1), "c3": (1, 1, 4), "c4": (1, 1, 5)}
    others = [payment("other", day + timedelta(days=i), i, customer_document=f"c{i}") for i in range(50)]
    both = customer_rfm_scores(frame(spark, TRANSACTIONS, rows + others)).where("merchant_id = 'm'")
    assert both.exceptAll(own).isEmpty() and both.count() == 5


def test_pairs_of_large_orders_are_the_same_in_blocks_of_any_size(spark):
    rng = random.Random(3)
    orders = {o: rng.sample(range(40), size) for o, size in enumerate([1, 2, 5, 40, 33, 12])}
    lines = [
        {"merchant_id": "m", "order_id": o, "description": f"p{p:02}"}
        for o, products in orders.items() for p in products for _ in range(1 + p % 2)
    ] + [{"merchant_id": "m", "order_id": 1, "description": None}, {"merchant_id": None, "order_id": 1, "description": "x"}]
    sent = [{"merchant_id": "m", "order_id": o, "status": "PGCON"} for o in [*orders, 3]]
    args = frame(spark, ORDER_LINES, lines), frame(spark, ORDERS, sent)
    whole = baskets.products_bought_together(*args)
    count = {}
    for products in orders.values():
        for pair in itertools.combinations(sorted(products), 2):
            count[pair] = count.get(pair, 0) + 1
    holds = {p: sum(p in products for products in orders.values()) for p in range(40)}
    found = {(int(r.product_a[1:]), int(r.product_b[1:])): r for r in whole.collect()}
    assert {pair: r.orders_both for pair, r in found.items()} == count
    for (a, b), r in found.items():
        assert (r.orders_a, r.orders_b) == (holds[a], holds[b])
        assert abs(r.lift - r.orders_both * 6 / (holds[a] * holds[b])) < 1e-12
    assert baskets.products_bought_together(*args, block=7).exceptAll(whole).isEmpty()


def test_orders_without_an_id_are_orders_of_their_own(spark):
    at = datetime(2024, 12, 1)
    partly = {"merchant_id": "m", "status": "PGPAG", "created_at": at, "value_pending": Decimal("2.00")}
    rows = [
        partly, partly,
        partly | {"order_id": 1}, partly | {"order_id": 1, "value_pending": Decimal("1.50")},
        partly | {"order_id": 2}, {"merchant_id": "m", "order_id": 2, "status": "PGCON"},
        partly | {"order_id": 3, "created_at": None}, partly | {"order_id": 4, "value_pending": None},
    ]
    found = settlement.receivables_aging(frame(spark, ORDERS, rows), date(2024, 12, 31)).collect()
    assert [(r.open_orders, r.pending_0_30, r.pending_total) for r in found] == [(4, Decimal("5.50"), Decimal("5.50"))]


def test_a_partner_row_finds_its_seller_in_any_month_and_status(spark):
    jan, feb = date(2024, 1, 31), date(2024, 2, 1)
    partner = {"seller_principal": "N"}
    rows = [
        payment("m", jan, 6, transaction_id=1, status="Cancelada"), payment("m", feb, 4, transaction_id=1, **partner),
        payment("m", feb, 3, transaction_id=2, **partner), payment("x", feb, 3, transaction_id=2),
        payment("m", feb, 3, transaction_id=3), payment("m", feb, 0, transaction_id=3, **partner),
    ]
    found = settlement.split_settlement_monthly(frame(spark, TRANSACTIONS, rows)).where("merchant_id = 'm'")
    r = found.collect()
    assert len(r) == 1 and r[0].month == feb
    assert (r[0].payments, r[0].split_payments, r[0].orphan_rows, r[0].partner_pct) == (3, 3, 1, 70.0)


def test_no_rows_give_no_rows(spark):
    none = frame(spark, TRANSACTIONS, [])
    for report in (
        trends.daily_sales_anomalies(none, date(2024, 12, 31)),
        trends.platform_growth_monthly(none),
        customer_rfm_scores(none),
        settlement.split_settlement_monthly(none),
        settlement.receivables_aging(frame(spark, ORDERS, []), date(2024, 12, 31)),
        baskets.products_bought_together(frame(spark, ORDER_LINES, []), frame(spark, ORDERS, [])),
    ):
        assert report.where(F.lit(True)).collect() == []


def test_cancelled_payments_are_made_good_within_a_week_by_their_own_customer(spark):
    day, known = date(2024, 3, 1), {"customer_document": "1.2-3"}
    gone = known | {"status": "Cancelada"}
    rows = [
        payment("m", day, 1, **gone), payment("m", day + timedelta(days=7), 2, customer_document="123"),
        payment("m", day + timedelta(days=8), 4, **gone), payment("m", day + timedelta(days=7), 8, **gone),
        payment("m", day - timedelta(days=1), 16, **gone), payment("x", day, 32, **known),
        payment("m", day, 64, status="Cancelada"), payment("m", day, 128, status="Cancelada", customer_document="-"),
    ]
    found = {r.month.month: r for r in recovery.cancelled_sales_recovery(frame(spark, TRANSACTIONS, rows)).collect()}
    assert (found[3].cancelled_amount, found[3].recovered_amount, found[3].lost_amount) == (205, 9, 4)
    assert (found[2].recovered_count, found[2].lost_amount) == (0, 16)


def test_recoveries_are_those_found_by_comparing_all_payments(spark):
    # Made-up payments of few customers, close together, so that many lie exactly a week apart or at one time.
    rng = random.Random(3)
    rows = [
        payment(rng.choice("mn"), date(2024, 1, 20) + timedelta(days=rng.randrange(60)), rng.randint(1, 9),
                customer_document=rng.choice(["1", "2-", "3", "4.", None, "-"]), status=rng.choice(["Aprovada", "Cancelada", "Pendente"]))
        for _ in range(300)
    ]
    rows = [r | {"created_at": r["created_at"] + timedelta(hours=rng.choice([0, 12]))} for r in rows]
    rows += [r | {"amount": None} for r in rows[:20]] + rows[20:40]
    expected = {}
    for r in (r for r in rows if r["status"] == "Cancelada"):
        digits = (r["customer_document"] or "").strip("-.")
        won = any(
            s["status"] == "Aprovada" and s["merchant_id"] == r["merchant_id"]
            and (s["customer_document"] or "").strip("-.") == digits
            and timedelta(0) <= s["created_at"] - r["created_at"] <= timedelta(days=7)
            for s in rows
        )
        sums = expected.setdefault((r["merchant_id"], r["created_at"].month), [0] * 6)
        for i in (0, 2 if won else 4) if digits else (0,):
            sums[i] += 1
            sums[i + 1] += r["amount"] or 0
    report = recovery.cancelled_sales_recovery(frame(spark, TRANSACTIONS, rows))
    assert {(r.merchant_id, r.month.month): list(r)[2:] for r in report.collect()} == expected
    # Payments go to their weeks at once, without being moved for anything before.
    below = report._jdf.queryExecution().optimizedPlan().toString().split("Window [")[1]
    assert "Aggregate [" not in below


def test_chargebacks_count_at_other_merchants_within_ninety_days(spark):
    day = date(2024, 6, 1)
    back = {"status": "Chargeback", "customer_document": "123"}
    rows = [payment("a", day - timedelta(days=d), 5, transaction_id=d, **back) for d in (0, 1, 1, 90, 91)]
    rows += [payment("b", day - timedelta(days=2), 5, transaction_id=2, **back)]
    rows += [payment("b", day, 7, customer_document="1-23")] * 2 + [payment("c", day, 7, customer_document="9")]
    found = recovery.repeat_chargeback_alerts(frame(spark, TRANSACTIONS, rows)).collect()
    assert [(r.merchant_id, r.earlier_chargebacks, r.last_chargeback_at.date()) for r in found] == [
        ("b", 2, day - timedelta(days=1))
    ] * 2


def test_the_first_instalment_takes_the_cents_left_over_and_all_end_at_zero(spark):
    rows = [
        payment("m", date(2024, 1, 31), "10.00", capture_method="Crédito 3x"),
        payment("m", date(2024, 6, 1), "-0.05", capture_method="Crédito 2x"),
        payment("m", date(2024, 6, 1), "9.00", capture_method="Crédito 100x"),
    ]
    found = recovery.instalment_receivables_schedule(frame(spark, TRANSACTIONS, rows)).orderBy("month").collect()
    assert [str(r.due_amount) for r in found] == ["0.00", "3.34", "3.33", "3.33", "0.00", "0.00", "-0.03", "-0.02"]
    assert [str(r.open_amount) for r in found] == ["10.00", "6.66", "3.33", "0.00", "0.00", "-0.05", "-0.02", "0.00"]


def test_spellings_of_a_product_share_the_most_frequent_name(spark):
    said = ["Café", "Café ", " CAFÉ", " CAFÉ", "Cafe", " ", "cafÉ com  leite", "Café com leite"]
    lines = [{"merchant_id": "m", "description": d} for d in said] + [{"merchant_id": "x", "description": "Café"}] * 5
    found = baskets.product_name_catalogue(frame(spark, ORDER_LINES, lines)).where("merchant_id = 'm'").collect()
    names = {r.description: (r.product, r.product_lines) for r in found}
    assert names["Café"] == names["Café "] == names[" CAFÉ"] == (" CAFÉ", 4) and names["Cafe"] == ("Cafe", 1)
    assert names["cafÉ com  leite"] == ("Café com leite", 2) and len(names) == 6
