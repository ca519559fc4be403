"""Model reports: scored rows, calibration and held-out ranking; forecast against a brute force."""

import math
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import duck
from tillsight.plans import orders

ROWS = (
    "seller_principal = 'S' AND people_id_conciliation IS NOT NULL "
    "AND created_at_gmt_minus_3 IS NOT NULL AND status IN ('Aprovada', 'Chargeback')"
)


def _forecast_brute_force(tables, month=date(2025, 1, 1)):
    rows = duck(tables).sql(
        """SELECT people_id_conciliation, CAST(date_trunc('month', created_at_gmt_minus_3) AS DATE),
                  sum(coalesce(total_amount, 0)) FROM merchant_orders
           WHERE people_id_conciliation IS NOT NULL AND created_at_gmt_minus_3 IS NOT NULL
             AND created_at_gmt_minus_3 < TIMESTAMP '2025-01-01' GROUP BY ALL"""
    ).fetchall()
    series = defaultdict(dict)
    for m, d, v in rows:
        series[m][(d.year - month.year) * 12 + d.month - month.month] = float(v)
    out = {}
    for m, s in series.items():
        xs = range(min(s), 0)
        full = {x: s.get(x, 0.0) for x in xs}
        recent = [(x, y) for x, y in full.items() if x >= -12]
        n = len(recent)
        sx = sum(x for x, _ in recent)
        sy = sum(y for _, y in recent)
        sxy = sum(x * y for x, y in recent)
        sxx = sum(x * x for x, _ in recent)
        den = n * sxx - sx * sx
        slope = (n * sxy - sx * sy) / den if den else 0.0
        trend = max(0.0, (sy - slope * sx) / n)
        last3 = sum(y for x, y in full.items() if x >= -3)
        prior3 = sum(y for x, y in full.items() if -15 <= x < -12)
        if prior3 > 0 and min(s) <= -16:
            forecast = (trend + full[-12] * last3 / prior3) / 2
        else:
            forecast = trend
        out[m] = forecast
    return out


@pytest.mark.parametrize("snapshot", ["sf001", "odd"])
def test_fulfilment_lag_matches_brute_force(spark, request, snapshot):
    tables = request.getfixturevalue(snapshot)
    pairs = duck(tables).sql(
        """SELECT l.responsible_id, CAST(date_trunc('month', o.created_at_gmt_minus_3) AS DATE),
                  epoch_us(l.created_at_gmt_minus_3) - epoch_us(o.created_at_gmt_minus_3)
           FROM order_lines l JOIN merchant_orders o
             ON o.document_id = l.document_id AND o.people_id_conciliation = l.responsible_id
           WHERE o.status = 'PGCON' AND l.created_at_gmt_minus_3 IS NOT NULL AND o.created_at_gmt_minus_3 IS NOT NULL"""
    ).fetchall()
    lags = defaultdict(list)
    for m, month, us in pairs:
        lags[(m, month)].append(us / 3_600_000_000.0)
    rows = orders.order_fulfilment_lag(spark, tables).collect()
    assert {(r.merchant_id, r.month) for r in rows} == set(lags)
    for r in rows:
        values = sorted(lags[(r.merchant_id, r.month)])
        n = len(values)
        assert r.lines == n
        assert math.isclose(r.mean_lag_hours, sum(values) / n, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.within_24h_share, sum(v < 24 for v in values) / n, rel_tol=1e-12)
        assert r.lines_before_order == sum(v < 0 for v in values)
        for q, v in ((0.5, r.p50_lag_hours), (0.9, r.p90_lag_hours)):
            below, upto = sum(x < v for x in values), sum(x <= v for x in values)
            assert below - 0.01 * n <= q * n <= upto + 0.01 * n
