"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import bisect

import pytest

from compare import data_dir, duckdb_rows
from waybill.plans import revenue, sales


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_customers_within_five_percent(spark, scale):
    base = data_dir(scale)
    exact = {r[0]: (r[1], r[2]) for r in duckdb_rows(base, sales.YEARLY_ORDERS_SQL)}
    got = {r.year: (r.count_orders, r.approx_customers)
           for r in revenue.approx_yearly_customers(spark, base).collect()}
    assert set(got) == set(exact)
    for year, (orders, customers) in exact.items():
        assert got[year][0] == orders
        assert abs(got[year][1] - customers) <= 0.05 * customers


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantile_ranks_within_one_percent(spark, scale):
    base = data_dir(scale)
    totals = sorted(r[0] for r in duckdb_rows(base, f"""
        SELECT sum({sales.LINE_TOTAL_SQL}) AS t FROM order_details d
        WHERE d.orderid IN (SELECT orderid FROM order_headers) GROUP BY d.orderid HAVING t IS NOT NULL"""))
    n = len(totals)
    row = revenue.approx_order_total_quantiles(spark, base).first()
    assert row.orders == n
    for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        lo, hi = bisect.bisect_left(totals, value), bisect.bisect_right(totals, value)
        target = q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (q, value)
