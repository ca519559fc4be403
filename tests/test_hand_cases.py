"""Hand-worked cases on small rows built here, including unparsable, null and repeated values.

Payments, orders and names below are made up for the tests.
"""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillsight.functions.formatting import abbreviated_brl, brl_currency, count_text, customer_label
from tillsight.functions.periods import Period, in_period
from tillsight.operators import kpi, orders, sales, statements, targets
from tillsight.sources import conform

PERIOD = Period(date(2024, 3, 1), date(2024, 3, 4))

TX_COLUMNS = (
    "transaction_id string, people_id_conciliation string, created_at_gmt_minus_3 string, "
    "status string, seller_principal string, entry_mode string, product_capture string, "
    "product_name string, customer_document string, amount string"
)
TX_ROWS = [
    ("1", "A", "2024-03-01 00:00:00", "Aprovada", "S", "chip", "Crédito 1x", "João Silva", "111", "100.00"),
    ("2", "A", "2024-03-01 12:30:00", "Aprovada", "S", "outros", "Crédito 10x", "JOÃO LIMA", None, "1200.50"),
    ("3", "A", "2024-03-03 09:00:00", "Aprovada", "S", None, "Pix", None, "333", "50.00"),
    ("4", "A", "2024-03-04 23:59:59.5", "Aprovada", "S", "chip", None, "none", "444", "25.00"),
    ("5", "A", "2024-03-03 10:00:00", "Aprovada", "S", "chip", "Débito", "Ana", "555", "abc"),
    ("6", "A", "2024-03-02 10:00:00", "Cancelada", "S", "chip", "Pix", "Ana", "555", "300.00"),
    ("7", "A", "2024-03-02 11:00:00", "Aprovada", "N", "chip", "Pix", "Ana", "555", "999.00"),
    ("8", "A", "2024-01-15 08:00:00", "Aprovada", "S", "chip", "Pix", "Ana", "555", "400.00"),
    ("9", "B", "2024-03-02 08:00:00", "Cancelada", "S", "chip", "Pix", "Bia", "999", "70.00"),
    ("10", "A", "not a time", "Aprovada", "S", "chip", "Pix", "Ana", "555", "10.00"),
]

ORDER_COLUMNS = (
    "document_id string, people_id_conciliation string, created_at_gmt_minus_3 string, status string, "
    "total_amount string, value string, value_paid string, value_pending string, total_split string"
)
ORDER_ROWS = [
    ("1", "A", "2024-03-01 10:00:00", "PGCON", "510", "500", "500", "0", "50"),
    ("2", "A", "2024-03-02 10:00:00", "PGPAG", "300", "300", "120", "180", "12"),
    ("3", "A", "2024-03-03 10:00:00", "OPEN", "190", "190", None, None, "99"),
    ("4", "A", "2024-02-29 23:00:00", "PGCON", "1000", "1000", "1000", "0", "100"),
    ("2", "B", "2024-03-02 10:00:00", "PGCON", "80", "80", "80", "0", "8"),
    (None, "A", "2024-03-02 10:00:00", "PGCON", "5", "5", "5", "0", "1"),
]

LINE_COLUMNS = (
    "document_id string, responsible_id string, people_id string, created_at_gmt_minus_3 string, "
    "description string, value string, value_discount string, status string"
)
LINE_ROWS = [
    ("1", "A", "p1", "2024-03-01 10:00:00", "Corte", "300", "300", "ATIVO"),
    ("1", "A", "p9", "2024-03-01 10:00:00", "Escova", "200", "200", "ATIVO"),
    ("2", "A", "p1", "2024-03-02 10:00:00", "Corte", "300", "300", "ATIVO"),
    ("4", "A", "p2", "2024-03-01 00:10:00", "Corte", "1000", "1000", "ATIVO"),
    ("2", "B", "p1", "2024-03-02 10:00:00", "Corte", "80", "80", "ATIVO"),
    (None, "A", "p1", "2024-03-02 10:00:00", "Corte", "7", "7", "ATIVO"),
]

PEOPLE_ROWS = [("p1", "Alex"), ("p2", "Sam")]


@pytest.fixture(scope="module")
def views(spark):
    tx = conform(spark.createDataFrame(TX_ROWS, TX_COLUMNS), "transaction_splits")
    od = conform(spark.createDataFrame(ORDER_ROWS, ORDER_COLUMNS), "merchant_orders")
    ln = conform(spark.createDataFrame(LINE_ROWS, LINE_COLUMNS), "order_lines")
    pp = conform(spark.createDataFrame(PEOPLE_ROWS, "people_id string, alias_name string"), "professionals")
    profile_schema = (
        "people_id string, kpi_control string, dashboard_order_control string, "
        "kpis array<struct<GMV: array<map<string,double>>, TPV: array<map<string,double>>>>"
    )
    profiles = conform(
        spark.createDataFrame(
            [
                (
                    "A",
                    "S",
                    "S",
                    [
                        {
                            "GMV": [{"12/2023": 700.0}, {"01/2024": 500.0, "03/2024": 1.0}, {"03/2024": 800.0}, {"04/2024": 500.0}],
                            "TPV": [{"01/2024": 1000.0}],
                        },
                        {"GMV": [{"03/2024": 9.0}], "TPV": None},
                    ],
                )
            ],
            profile_schema,
        ),
        "merchant_profiles",
    )
    return tx, od, ln, pp, profiles


def _by(rows, key):
    return {getattr(r, key): r for r in rows}


def test_sales_summary_counts_unparsable_amounts_as_zero_and_null_entry_mode_as_platform(views):
    tx, od, *_ = views
    got = _by(sales.sales_summary(tx, od, PERIOD).collect(), "merchant_id")
    a, b = got["A"], got["B"]
    # The order without an id is still an order row of merchant A in the period.
    assert (a.order_count, a.transaction_count) == (4, 5)
    assert (a.approved_amount, a.platform_amount, a.other_amount) == (
        Decimal("1375.50"),
        Decimal("175.00"),
        Decimal("1200.50"),
    )
    assert a.average_ticket == pytest.approx(275.10)
    assert (b.order_count, b.transaction_count, b.approved_amount, b.average_ticket) == (1, 0, Decimal("0.00"), 0.0)


def test_breakdowns_leave_out_null_labels(views):
    tx, *_ = views
    rows = sales.sales_mix_breakdown(tx, PERIOD).where("merchant_id = 'A'").collect()
    method = {r.label: r.amount for r in rows if r.breakdown == "method"}
    status = {r.label: r.amount for r in rows if r.breakdown == "status"}
    assert method == {
        "Crédito Parcelado": Decimal("1200.50"),
        "Crédito à Vista": Decimal("100.00"),
        "Pix": Decimal("50.00"),
        "Débito": Decimal("0.00"),
    }
    assert status == {"Aprovada": Decimal("1375.50"), "Cancelada": Decimal("300.00")}


def test_daily_series_fills_gaps_and_keeps_the_last_fraction_of_a_second(views):
    tx, *_ = views
    rows = sales.daily_sales_series(tx, PERIOD).where("merchant_id = 'A'").orderBy("day").collect()
    assert [r.amount for r in rows] == [Decimal("1300.50"), Decimal("0.00"), Decimal("50.00"), Decimal("25.00")]


def test_search_folds_accented_case(views):
    tx, *_ = views
    from tillsight.operators.scans import search_customers

    ids = sorted(r.transaction_id for r in search_customers(tx, "joão").collect())
    assert ids == [1, 2]


def test_pages_follow_newest_first_and_past_the_end_return_page_zero(spark, views):
    tx, *_ = views
    everyone = statements.transaction_list_page(tx, PERIOD, "", 0).where("merchant_id = 'A'")
    assert [r.transaction_id for r in everyone.orderBy("position").collect()] == ["4", "5", "3", "6", "2"]
    second = statements.transaction_list_page(tx, PERIOD, "", 1).where("merchant_id = 'A'").collect()
    assert [(r.page, r.position, r.transaction_id, r.match_count, r.page_count) for r in second] == [(1, 1, "1", 6, 2)]
    beyond = statements.transaction_list_page(tx, PERIOD, "", 2).where("merchant_id = 'A'").collect()
    assert {r.page for r in beyond} == {0} and len(beyond) == 5
    numbered = statements.transaction_list_all_pages(tx, PERIOD).where("merchant_id = 'A'").orderBy("position")
    assert [(r.position, r.page, r.transaction_id) for r in numbered.collect()] == [
        (1, 0, 4), (2, 0, 5), (3, 0, 3), (4, 0, 6), (5, 0, 2), (6, 1, 1)
    ]


def test_order_report_uses_value_and_matches_within_the_merchant(views):
    _, od, ln, pp, profiles = views
    enabled = orders.order_enabled_merchants(profiles)
    got = _by(orders.order_summary(od, PERIOD, enabled).collect(), "merchant_id")
    assert set(got) == {"A"}
    a = got["A"]
    assert (a.completed_count, a.completed_value, a.partial_count) == (2, Decimal("505.00"), 1)
    assert (a.partial_paid, a.partial_pending, a.payout_total) == (Decimal("120.00"), Decimal("180.00"), Decimal("63.00"))
    ranked = orders.revenue_rankings(ln, od, pp, PERIOD, enabled).collect()
    assert {(r.dimension, r.label, r.revenue, r.rank) for r in ranked} == {
        ("professional", "Alex", Decimal("300.00"), 1),
        ("product", "Corte", Decimal("300.00"), 1),
        ("product", "Escova", Decimal("200.00"), 2),
    }


def test_null_order_ids_never_match_and_repeats_multiply(spark, views):
    _, od, ln, *_ = views
    pairs = orders.lines_with_order_status(ln, od).collect()
    null_line = [r for r in pairs if r.order_id is None]
    assert len(null_line) == 1 and null_line[0].order_status is None
    repeated = od.unionByName(od.where("order_id = 1"))
    completed = orders.completed_order_lines(ln, repeated).where("order_id = 1").count()
    assert completed == 4


def test_targets_last_valid_entry_wins_and_bad_keys_are_skipped(spark):
    schema = (
        "people_id string, kpi_control string, dashboard_order_control string, "
        "kpis array<struct<GMV: array<map<string,double>>, TPV: array<map<string,double>>>>"
    )
    profiles = conform(
        spark.createDataFrame(
            [
                ("X", "S", "S", [{"GMV": [{"3/2024": 1.0, "13/2024": 2.0}, {"03/2024": 3.0, "2024-03": 4.0},
                                          {"": 5.0, "04/2024 ": 6.0, "05/2024": None}], "TPV": None}]),
                ("Y", "S", "S", []),
                ("Z", "S ", "S", [{"GMV": [{"01/2024": 1.0}], "TPV": None}]),
                ("W", "S", "S", None),
            ],
            schema,
        ),
        "merchant_profiles",
    )
    flat = targets.flatten_targets(profiles).collect()
    assert [(r.merchant_id, r.metric, r.month, r.target) for r in flat] == [("X", "GMV", date(2024, 3, 1), 3.0)]
    audit = _by(targets.target_entry_audit(profiles).collect(), "merchant_id")
    x = audit["X"]
    assert (x.entries, x.bad_key, x.null_target, x.overridden, x.used) == (7, 4, 1, 1, 1)
    assert (audit["Y"].entries, audit["W"].entries, audit["Z"].kpi_enabled) == (0, 0, False)


def test_kpi_scorecard_hand_worked(views):
    tx, od, _, _, profiles = views
    monthly = kpi.monthly_actuals(od, tx, targets.flatten_targets(profiles))
    card = _by(kpi.kpi_scorecard(monthly, profiles.select("merchant_id")).collect(), "month")
    assert sorted(card) == [date(2024, 1, 1), date(2024, 3, 1), date(2024, 4, 1)]
    march, april = card[date(2024, 3, 1)], card[date(2024, 4, 1)]
    assert (march.gmv_month_orders, march.gmv_month_actual, march.gmv_month_target) == (4, Decimal("1005.00"), 800.0)
    assert march.gmv_month_attainment == pytest.approx(125.625)
    assert (march.gmv_ytd_orders, march.gmv_ytd_actual, march.gmv_ytd_target) == (5, Decimal("2005.00"), 2000.0)
    assert (march.tpv_month_count, march.tpv_month_actual, march.tpv_month_target, march.tpv_month_attainment) == (
        6,
        Decimal("1675.50"),
        0.0,
        0.0,
    )
    assert (march.tpv_ytd_count, march.tpv_ytd_actual, march.tpv_ytd_target) == (7, Decimal("2075.50"), 1000.0)
    assert march.tpv_ytd_attainment == pytest.approx(207.55)
    assert (april.gmv_month_orders, april.gmv_ytd_actual, april.gmv_ytd_target) == (0, Decimal("2005.00"), 2500.0)
    assert april.tpv_ytd_actual == Decimal("2075.50")


@pytest.mark.parametrize(
    "value,text",
    [
        (950, "R$ 950"),
        (2500, "R$ 2 Mil"),
        (3500, "R$ 4 Mil"),
        (12345, "R$ 12 Mil"),
        (999999, "R$ 1.000 Mil"),
        (1250000, "R$ 1.25 Mi"),
        (1234567890, "R$ 1.234.57 Mi"),
        (-5000, "R$ -5.000"),
    ],
)
def test_abbreviated_labels(spark, value, text):
    df = spark.createDataFrame([(Decimal(value),)], "v decimal(28,2)")
    assert df.select(abbreviated_brl("v")).first()[0] == text


@pytest.mark.parametrize(
    "value,text",
    [("-1234.56", "R$ -1.234,56"), ("0", "R$ 0,00"), ("1234567.89", "R$ 1.234.567,89"), ("0.5", "R$ 0,50")],
)
def test_currency_text(spark, value, text):
    df = spark.createDataFrame([(Decimal(value),)], "v decimal(28,2)")
    assert df.select(brl_currency("v")).first()[0] == text


def test_count_text(spark):
    df = spark.createDataFrame([(0,), (1234,), (1234567,)], "n long")
    assert [r[0] for r in df.select(count_text("n")).collect()] == ["0", "1.234", "1.234.567"]


@pytest.mark.parametrize(
    "name,label",
    [
        ("  joão ", "JOÃO"),
        ("none", "VENDA SEM PEDIDO"),
        ("\tNONE\n", "VENDA SEM PEDIDO"),
        ("", "VENDA SEM PEDIDO"),
        (None, "VENDA SEM PEDIDO"),
        ("straße", "STRASSE"),
        ("ana  maria", "ANA  MARIA"),
    ],
)
def test_customer_label(spark, name, label):
    df = spark.createDataFrame([(name,)], "customer_name string")
    assert df.select(customer_label()).first()[0] == label


def test_statement_fields_for_missing_values(spark):
    from tillsight.functions.formatting import statement_fields

    df = spark.createDataFrame(
        [(None, None, None, None, None, None)],
        "transaction_id long, status string, customer_name string, customer_document string, "
        "capture_method string, amount decimal(18,2)",
    ).selectExpr("*", "TIMESTAMP_NTZ'2024-03-04 23:59:59.5' AS created_at")
    row = df.select(*statement_fields()).first()
    assert tuple(row) == ("04/03/2024", "23:59:59", "N/A", "N/A", "VENDA SEM PEDIDO", "", "N/A", "R$ 0,00")


def test_period_includes_the_last_fraction_of_a_second(spark):
    df = spark.createDataFrame([("2024-03-04 23:59:59.999999",), ("2024-03-05 00:00:00",)], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("created_at")
    )
    assert df.where(in_period(PERIOD)).count() == 1


def test_calendar_periods_and_month_to_date():
    from tillsight.functions.periods import calendar_period, month_to_date, resolve_period

    assert calendar_period(date(2024, 2, 10), "month") == Period(date(2024, 2, 1), date(2024, 2, 29))
    assert calendar_period(date(2024, 3, 10), "ytd") == Period(date(2024, 1, 1), date(2024, 3, 31))
    assert calendar_period(date(2024, 3, 10), "year") == Period(date(2024, 1, 1), date(2024, 12, 31))
    assert month_to_date(date(2024, 3, 15)) == Period(date(2024, 3, 1), date(2024, 3, 15))
    assert resolve_period(None, date(2024, 3, 2), date(2024, 3, 15)) == month_to_date(date(2024, 3, 15))
    with pytest.raises(ValueError):
        resolve_period(date(2024, 3, 1), date(2024, 3, 20), date(2024, 3, 15))


def test_merchant_filter_is_the_one_merchant_view(views):
    tx, od, *_ = views
    from tillsight.operators.scans import scan_main_seller

    one = sales.sales_summary(scan_main_seller(tx, PERIOD, ["A"]), od, PERIOD).collect()
    everyone = sales.sales_summary(tx, od, PERIOD).where("merchant_id = 'A'").collect()
    assert one == everyone


def test_format_report_adds_text_columns(spark):
    from tillsight.functions.formatting import format_report

    df = spark.createDataFrame([(Decimal("1234.5"), 1234, 12.345, Decimal("2500"))], "v decimal(28,2), n long, p double, r decimal(28,2)")
    row = format_report(df, money=["v"], counts=["n"], percents=["p"], abbreviated=["r"]).first()
    assert (row.v_text, row.n_text, row.p_text, row.r_text) == ("R$ 1.234,50", "1.234", "12.35%", "R$ 2 Mil")


def test_average_ticket_text_rounds_the_exact_quotient_half_to_even(spark):
    from tillsight.functions.formatting import brl_currency

    df = spark.createDataFrame(
        [(Decimal("2.03"), 2), (Decimal("2.05"), 2), (Decimal("10.00"), 3)],
        "approved_amount decimal(28,2), transaction_count long",
    )
    ticket = F.try_divide(F.col("approved_amount"), F.col("transaction_count").cast("decimal(20,0)"))
    assert [r[0] for r in df.select(brl_currency(ticket)).collect()] == ["R$ 1,02", "R$ 1,02", "R$ 3,33"]


def test_month_keys_with_trailing_line_breaks_are_invalid(spark):
    schema = (
        "people_id string, kpi_control string, dashboard_order_control string, "
        "kpis array<struct<GMV: array<map<string,double>>, TPV: array<map<string,double>>>>"
    )
    profiles = conform(
        spark.createDataFrame([("X", "S", "S", [{"GMV": [{"03/2024\n": 1.0, "12/2024": 2.0}], "TPV": None}])], schema),
        "merchant_profiles",
    )
    assert [(r.month, r.target) for r in targets.flatten_targets(profiles).collect()] == [(date(2024, 12, 1), 2.0)]


def test_text_times_keep_their_wall_clock_and_junk_becomes_null(spark):
    df = spark.createDataFrame(
        [("2024-03-01T10:00:00-03:00",), ("2024-03-01 10:00:00",), ("garbage",)], "created_at_gmt_minus_3 string"
    )
    got = [r.created_at for r in conform(df, "merchant_orders").select("created_at").collect()]
    assert [str(t) if t else None for t in got] == ["2024-03-01 10:00:00", "2024-03-01 10:00:00", None]


def test_completed_basis_counts_only_completed_orders_and_approved_payments(views):
    tx, od, _, _, profiles = views
    basis = kpi.monthly_actuals(
        od,
        tx,
        targets.flatten_targets(profiles),
        order_basis=F.col("status") == "PGCON",
        payment_basis=F.col("status") == "Aprovada",
    )
    card = _by(kpi.kpi_scorecard(basis, profiles.select("merchant_id")).collect(), "month")
    march = card[date(2024, 3, 1)]
    # March: orders 1 and the id-less one are completed; payments 1 to 5 are approved.
    assert (march.gmv_month_orders, march.gmv_month_actual) == (2, Decimal("515.00"))
    assert (march.tpv_month_count, march.tpv_month_actual) == (5, Decimal("1375.50"))
    # The year still qualifies on orders and payments of any status.
    assert sorted(card) == [date(2024, 1, 1), date(2024, 3, 1), date(2024, 4, 1)]


def test_deep_pages_use_the_global_numbering_with_the_same_rows(spark, views, monkeypatch):
    tx, *_ = views
    shallow = statements.transaction_list_page(tx, PERIOD, "", 1).collect()
    monkeypatch.setattr(statements, "GROUP_LIMIT_THRESHOLD", 0)
    deep = statements.transaction_list_page(tx, PERIOD, "", 1).collect()
    assert sorted(map(tuple, deep)) == sorted(map(tuple, shallow))


def test_readers_conform_padded_upper_case_names_and_text_values(spark):
    # Made-up extract: names padded and upper-cased, money and time as text, one column missing.
    raw = spark.createDataFrame(
        [("7", " m1", "2024-03-01 10:00:00", "S", "Aprovada", "12.5", "chip", "Pix", "Ana")],
        "` TRANSACTION_ID ` string, `People_Id_Conciliation ` string, `CREATED_AT_GMT_MINUS_3` string, "
        "`seller_principal` string, `STATUS` string, ` amount` string, `Entry_Mode` string, "
        "`PRODUCT_CAPTURE` string, `product_name ` string",
    ).union(
        spark.createDataFrame(
            [("x8", "m1", "yesterday", "S", "Aprovada", "12,50", "chip", "Pix", None)],
            "a string, b string, c string, d string, e string, f string, g string, h string, i string",
        )
    )
    got = conform(raw, "transaction_splits").collect()
    assert [f for f in conform(raw, "transaction_splits").columns] == [
        "transaction_id", "merchant_id", "created_at", "seller_principal", "status", "amount",
        "entry_mode", "capture_method", "customer_name", "customer_document",
    ]
    first, second = got
    assert (first.transaction_id, first.merchant_id, first.amount, first.customer_document) == (7, " m1", Decimal("12.50"), None)
    assert str(first.created_at) == "2024-03-01 10:00:00"
    assert (second.transaction_id, second.created_at, second.amount) == (None, None, None)


def test_literal_search_matches_text_not_patterns(spark):
    # Made-up customer names.
    from tillsight.operators.scans import search_customers

    rows = [(1, "S", "ANA.B"), (2, "S", "anaXb"), (3, "S", "x\\Ey ANA.B"), (4, "N", "ana.b")]
    df = spark.createDataFrame(rows, "transaction_id long, seller_principal string, customer_name string")
    assert sorted(r.transaction_id for r in search_customers(df, "ana.b").collect()) == [1, 2, 3]
    assert sorted(r.transaction_id for r in search_customers(df, "ana.b", literal=True).collect()) == [1, 3]
    assert [r.transaction_id for r in search_customers(df, "\\Ey", literal=True).collect()] == [3]


def _approved(spark, rows):
    """Approved main-seller payments from (merchant, document, method, time)."""
    raw = [
        (str(i), merchant, time, "Aprovada", "S", "chip", method, "Ana", document, "10.00")
        for i, (merchant, document, method, time) in enumerate(rows)
    ]
    return conform(spark.createDataFrame(raw, TX_COLUMNS), "transaction_splits")


def test_sketches_count_empty_text_as_a_value(spark):
    from tillsight.operators import customers

    tx = _approved(spark, [("", "", "Pix", "2024-03-01 10:00:00"), ("", None, "Pix", "2024-03-01 11:00:00")])
    assert [r.customers for r in customers.approx_distinct_customers_monthly(tx).collect()] == [1]
    assert [r.merchants for r in customers.approx_daily_active_merchants(tx).collect()] == [1]


def test_an_instalment_method_ends_at_its_x(spark):
    methods = ["Crédito 3x", "Crédito 3x\n", "Crédito x"]
    tx = _approved(spark, [("A", "1", m, "2024-03-01 10:00:00") for m in methods])
    assert [r.transactions for r in sales.installment_mix_monthly(tx).collect()] == [1]


def test_a_statement_line_without_a_time_says_so(spark):
    from tillsight.functions.formatting import statement_fields

    row = _approved(spark, [("A", "1", "Pix", "not a time")]).select(*statement_fields()).first()
    assert (row.date_text, row.time_text) == ("Data inválida", "")
