"""Revenue reports on hand-built orders: NULL totals, ties, customers and products without sales."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tables import write_tables
from waybill.plans import revenue

D1, D2, D3 = dt.date(2007, 3, 4), dt.date(2007, 3, 28), dt.date(2008, 1, 2)


def _order(i, cust, emp, day, country="X"):
    return dict(orderid=i, custid=cust, empid=emp, orderdate=day, requireddate=day, shipperid=1,
                freight=Decimal("1.00"), shipname="s", shipaddress="a", shipcity="c", shipcountry=country)


def _line(order, product, price, disc="0.000"):
    return dict(orderid=order, productid=product, unitprice=Decimal(price), qty=1,
                discount=None if disc is None else Decimal(disc))


def _base(spark, scratch):
    return write_tables(
        spark, scratch,
        customers=[dict(custid=1), dict(custid=2), dict(custid=3)],
        employees=[dict(empid=1), dict(empid=2), dict(empid=3), dict(empid=4)],
        products=[dict(productid=p, categoryid=c) for p, c in [(1, 1), (2, 1), (3, 1), (4, 1), (5, None), (6, 2)]],
        order_headers=[_order(1, 1, 1, D1), _order(2, 1, 2, D2), _order(3, 2, 3, D2, "Y"), _order(4, 2, 4, D3),
                       _order(5, None, 1, D3)],
        order_details=[_line(1, 1, "10.00"), _line(1, 2, "5.00"), _line(2, 2, "10.00"), _line(2, 2, "5.00"),
                       _line(3, 3, "8.00", None), _line(4, 4, "1.00"), _line(5, 5, "100.00"), _line(9, 1, "50.00")])


def test_customer_summary_includes_customers_without_orders(spark, scratch):
    got = {r.custid: (r.order_count, r.first_order_date, r.last_order_date, r.total_spent)
           for r in revenue.customer_order_summary(spark, _base(spark, scratch)).collect()}
    assert got == {1: (2, D1, D2, Decimal("30.00")), 2: (2, D2, D3, Decimal("1.00")), 3: (0, None, None, None)}


def test_monthly_sales_count_orders_whose_totals_are_null(spark, scratch):
    got = {(r.shipcountry, r.month): (r.orders, r.revenue)
           for r in revenue.monthly_sales_by_country(spark, _base(spark, scratch)).collect()}
    assert got == {("X", dt.date(2007, 3, 1)): (2, Decimal("30.00")), ("Y", dt.date(2007, 3, 1)): (1, None),
                   ("X", dt.date(2008, 1, 1)): (2, Decimal("101.00"))}


def test_yearly_ranking_shares_ranks_and_puts_null_last(spark, scratch):
    got = {(r.year, r.empid): (r.revenue, r.sales_rank)
           for r in revenue.employee_yearly_ranking(spark, _base(spark, scratch)).collect()}
    assert got == {(2007, 1): (Decimal("15.00"), 1), (2007, 2): (Decimal("15.00"), 1), (2007, 3): (None, 3),
                   (2008, 4): (Decimal("1.00"), 2), (2008, 1): (Decimal("100.00"), 1)}


def test_top_products_skip_unsold_and_null_categories(spark, scratch):
    got = [(r.categoryid, r.position, r.productid, r.revenue)
           for r in revenue.top_products_per_category(spark, _base(spark, scratch)).orderBy("categoryid", "position")
           .collect()]
    assert got == [(1, 1, 1, Decimal("60.00")), (1, 2, 2, Decimal("20.00")), (1, 3, 4, Decimal("1.00"))]
