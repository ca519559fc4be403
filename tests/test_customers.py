"""Approximate customer counts stay within their error bounds; identity groups match union-find."""

import unicodedata
from collections import defaultdict

import pytest

from tests.compare import duck
from tillsight.plans import customers

APPROVED = (
    "seller_principal = 'S' AND status = 'Aprovada' "
    "AND people_id_conciliation IS NOT NULL AND created_at_gmt_minus_3 IS NOT NULL"
)


@pytest.mark.parametrize("snapshot", ["sf001", "odd"])
def test_approx_distinct_customers_within_ten_percent(spark, request, snapshot):
    tables = request.getfixturevalue(snapshot)
    got = {
        (r.merchant_id, r.month): r.customers
        for r in customers.approx_distinct_customers_monthly(spark, tables).collect()
    }
    exact = duck(tables).sql(
        f"""SELECT people_id_conciliation, CAST(date_trunc('month', created_at_gmt_minus_3) AS DATE),
                   count(DISTINCT customer_document)
            FROM transaction_splits WHERE {APPROVED} AND customer_document IS NOT NULL GROUP BY ALL"""
    ).fetchall()
    assert set(got) == {(m, d) for m, d, _ in exact}
    for m, d, n in exact:
        assert abs(got[(m, d)] - n) <= 0.10 * n


@pytest.mark.parametrize("snapshot", ["sf001", "odd"])
def test_approx_daily_active_merchants_within_five_percent(spark, request, snapshot):
    tables = request.getfixturevalue(snapshot)
    got = {r.day: r.merchants for r in customers.approx_daily_active_merchants(spark, tables).collect()}
    exact = duck(tables).sql(
        f"""SELECT CAST(created_at_gmt_minus_3 AS DATE), count(DISTINCT people_id_conciliation)
            FROM transaction_splits WHERE {APPROVED} GROUP BY 1"""
    ).fetchall()
    assert set(got) == {d for d, _ in exact}
    for d, n in exact:
        assert abs(got[d] - n) <= 0.05 * n


@pytest.mark.parametrize("snapshot", ["sf001", "odd"])
def test_approx_ticket_quantiles_rank_error(spark, request, snapshot):
    tables = request.getfixturevalue(snapshot)
    amounts = defaultdict(list)
    for m, a in duck(tables).sql(
        f"SELECT people_id_conciliation, coalesce(amount, 0) FROM transaction_splits WHERE {APPROVED}"
    ).fetchall():
        amounts[m].append(float(a))
    rows = customers.approx_ticket_quantiles(spark, tables).collect()
    assert {r.merchant_id for r in rows} == set(amounts)
    for r in rows:
        values = amounts[r.merchant_id]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, float(r.p50)), (0.9, float(r.p90))):
            below = sum(x < v for x in values)
            upto = sum(x <= v for x in values)
            target, slack = q * n, 0.01 * n
            assert below - slack <= target <= upto + slack, (r.merchant_id, q, v)


def _identity_groups_by_union_find(tables):
    rows = duck(tables).sql(
        f"SELECT people_id_conciliation, customer_document, product_name FROM transaction_splits WHERE {APPROVED}"
    ).fetchall()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb

    anchors = []
    for merchant, doc, name in rows:
        doc_key = "".join(ch for ch in (doc or "") if "0" <= ch <= "9") or None
        name_key = None
        if name is not None:
            name_key = " ".join(unicodedata.normalize("NFC", name).split()).upper()
            if name_key in ("", "NONE", "VENDA SEM PEDIDO"):
                name_key = None
        keys = [k for k in ((merchant, "D", doc_key), (merchant, "N", name_key)) if k[2] is not None]
        if not keys:
            continue
        for k in keys:
            parent.setdefault(k, k)
        if len(keys) == 2:
            union(*keys)
        anchors.append((merchant, keys[0]))
    sizes = defaultdict(lambda: defaultdict(int))
    for merchant, key in anchors:
        sizes[merchant][find(key)] += 1
    return {
        m: (sum(c.values()), len(c), max(c.values())) for m, c in sizes.items()
    }


@pytest.mark.parametrize("snapshot", ["tiny", "odd"])
def test_identity_groups_match_union_find(spark, request, snapshot):
    tables = request.getfixturevalue(snapshot)
    expected = _identity_groups_by_union_find(tables)
    got = {
        r.merchant_id: (r.keyed_rows, r.identities, r.largest_identity_rows)
        for r in customers.customer_identity_groups(spark, tables).collect()
    }
    assert got == expected


def test_identity_groups_link_transitively(spark):
    # Made-up payments: a and b share a document, b and c share a name; d stands alone.
    from tillsight.operators.identity import customer_identity_groups

    rows = [
        (1, "m1", "S", "Aprovada", "123.456.789-00", "Ana"),
        (2, "m1", "S", "Aprovada", "12345678900", "Bia"),
        (3, "m1", "S", "Aprovada", None, "  bia "),
        (4, "m1", "S", "Aprovada", "999", None),
        (5, "m1", "S", "Aprovada", None, "none"),
        (6, "m1", "S", "Cancelada", "999", "Ana"),
        (7, "m2", "S", "Aprovada", "123.456.789-00", "Ana"),
    ]
    df = spark.createDataFrame(
        rows,
        "transaction_id long, merchant_id string, seller_principal string, status string, "
        "customer_document string, customer_name string",
    ).selectExpr("*", "TIMESTAMP_NTZ'2024-03-01 10:00:00' AS created_at")
    got = {r.merchant_id: tuple(r)[1:] for r in customer_identity_groups(df).collect()}
    assert got == {"m1": (4, 2, 3), "m2": (1, 1, 1)}


def test_only_names_shared_by_documents_need_rounds(spark, monkeypatch):
    # Made-up payments: 200 customers with a name each; Ana's name goes with three documents,
    # and Bia and Lia pay without one.
    from tillsight.operators import identity

    linked = []
    components = identity.connected_components
    monkeypatch.setattr(
        identity, "connected_components",
        lambda vertices, edges: linked.append(vertices.distinct().count()) or components(vertices, edges),
    )
    rows = [("m1", str(1000 + i), f"Customer {i}") for i in range(200)]
    rows += [("m1", "1", "Ana"), ("m1", "2", "ana"), ("m1", "3", "Ana "), ("m1", "3", "Eva"), ("m1", None, "Eva")]
    rows += [("m1", None, "Bia"), ("m1", None, "Bia"), ("m1", None, "Lia"), ("m2", "1", "Ana"), ("m2", "2", None)]
    df = spark.createDataFrame(rows, "merchant_id string, customer_document string, customer_name string").selectExpr(
        "*", "'S' AS seller_principal", "'Aprovada' AS status", "TIMESTAMP_NTZ'2024-03-01 10:00:00' AS created_at"
    )
    got = {r.merchant_id: tuple(r)[1:] for r in identity.customer_identity_groups(df).collect()}
    assert got == {"m1": (208, 203, 5), "m2": (2, 2, 1)}
    assert linked == [3]


def test_components_fall_back_to_assigned_ids_on_hash_collisions(spark, monkeypatch):
    # Force every vertex onto one hash value: the ids must then come from the assigned path.
    from pyspark.sql import functions as F

    from tillsight.operators import identity

    monkeypatch.setattr(identity.F, "xxhash64", lambda *cols: F.lit(7).cast("long"))
    vertices = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "node string")
    edges = spark.createDataFrame([("a", "b"), ("c", "b")], "src string, dst string")
    labels = {r.node: r.label for r in identity.connected_components(vertices, edges).collect()}
    assert labels["a"] == labels["b"] == labels["c"] != labels["d"]
