"""Sketch-based queries stay within their stated error bounds."""

import math

from hemline.plans import approx
from tests.compare import duck

LINES = """(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
            ORDER BY loaded_at DESC) AS rn FROM order_lines) WHERE rn = 1)"""


def test_distinct_customers_within_five_percent(spark, sf001):
    exact = dict(duck(sf001).sql(f"""
        SELECT strftime(sold_at, '%Y-%m'), count(DISTINCT customer_id) FROM {LINES} GROUP BY 1
    """).fetchall())
    got = {r.year_month: r.customers for r in approx.approx_distinct_customers_by_month(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_heavy_hitters(spark, sf001):
    rows = duck(sf001).sql(f"SELECT sku, sum(quantity) FROM {LINES} GROUP BY 1").fetchall()
    total = sum(u for _, u in rows)
    got = {r.sku: r.units for r in approx.approx_top_skus(spark, sf001).collect()}
    exact = dict(rows)
    for sku, units in exact.items():
        if units >= 0.01 * total:
            assert sku in got
    for sku, units in got.items():
        assert exact[sku] >= 0.009 * total
        assert abs(units - exact[sku]) <= 0.001 * total
