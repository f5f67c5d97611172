"""Name filters and splits on hand-built customers, including awkward contact names.

All names are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tables import write_tables
from waybill.plans import sales

D, D2 = dt.date(2008, 5, 1), dt.date(2008, 5, 6)

NAMES = {
    1: "Baker, Ann", 2: "Baker, Anna", 3: "Reed, linda", 4: "Nash,Robert", 5: "Stone Linda", 6: "",
    7: None, 8: " Baker, Tom", 9: "Smith-Lee, Paul", 10: "King , Maria , extra", 11: "Kühn, Pia",
    12: "Reed,  Robert  ", 13: "S, Pat",
}


def _base(spark, scratch):
    rows = [dict(custid=k, contactname=v, city="Paris" if k % 2 else "Rome", companyname="c", contacttitle="t",
                 address="a", country="X", phone="p") for k, v in NAMES.items()]
    return write_tables(spark, scratch, customers=rows)


def test_excluding_names_matches_whole_first_name(spark, scratch):
    got = sorted(r.custid for r in sales.customers_excluding_names(spark, _base(spark, scratch)).collect())
    assert got == [2, 3, 5, 6, 8, 9, 10, 11, 13]


def test_initial_is_the_very_first_character(spark, scratch):
    got = sorted(r.custid for r in sales.customers_by_initial(spark, _base(spark, scratch)).collect())
    assert got == [1, 2, 3, 4, 12]


def test_name_parts_split_on_first_and_second_comma(spark, scratch):
    got = {r.custid: (r.last_name, r.first_name)
           for r in sales.customer_name_parts(spark, _base(spark, scratch)).collect()}
    assert got == {9: ("Smith-Lee", "Paul"), 10: ("King", "Maria"), 11: ("Kühn", "Pia")}


def _order(i, cust, emp, day):
    return dict(orderid=i, custid=cust, empid=emp, orderdate=day, requireddate=day, shipperid=1,
                freight=Decimal("1.00"), shipname="s", shipaddress="a", shipcity="c", shipcountry="X")


def _line(order, price, qty=1, disc="0.000"):
    return dict(orderid=order, productid=1, unitprice=Decimal(price), qty=qty,
                discount=None if disc is None else Decimal(disc))


def test_orders_per_employee_counts_joined_rows(spark, scratch):
    base = write_tables(
        spark, scratch,
        employees=[dict(empid=1, firstname="Ann", lastname="Lee"), dict(empid=2, firstname="Idle", lastname="One"),
                   dict(empid=3, firstname="Idle", lastname="One"), dict(empid=4, firstname=None, lastname=None)],
        order_headers=[_order(10, 1, 1, D), _order(11, 1, 1, D), _order(12, 1, None, D), _order(13, 1, 99, D),
                       _order(14, 1, 98, D)])
    got = sorted((r.employee_name, r.orders) for r in sales.orders_per_employee(spark, base).collect())
    assert got == [("", 1), ("", 1), ("", 2), ("Ann Lee", 2), ("Idle One", 2)]


def test_top_orders_rank_null_totals_first_and_break_ties_by_id(spark, scratch):
    base = write_tables(
        spark, scratch,
        customers=[dict(custid=1, contactname=" Lee, Ann "), dict(custid=2, contactname="Ray,Bo")],
        order_headers=[_order(i, 1 if i % 2 else 2, 1, D) for i in range(1, 8)],
        order_details=[_line(1, "5.00"), _line(2, "9.00"), _line(3, "9.00"), _line(4, "1.00", disc=None),
                       _line(5, "7.00"), _line(5, "2.00"), _line(6, "0.10"), _line(7, "3.00"), _line(99, "500.00")])
    got = [(r.order_id, r.customer, r.total_order_price) for r in sales.top_orders(spark, base, k=4).collect()]
    assert got == [(4, "Ray Bo", None), (2, "Ray Bo", Decimal("9.00")), (3, "Lee  Ann", Decimal("9.00")),
                   (5, "Lee  Ann", Decimal("9.00"))]


def test_last_day_join_repeats_a_customer_semi_does_not(spark, scratch):
    base = write_tables(
        spark, scratch,
        customers=[dict(custid=1, companyname="a"), dict(custid=2, companyname="b")],
        order_headers=[_order(1, 1, 1, D2), _order(2, 1, 1, D2), _order(3, 2, 1, D), _order(4, None, 1, D2),
                       _order(5, 77, 1, D2)])
    joined = sorted(r.custid for r in sales.last_day_customers_join(spark, base).collect())
    semi = sorted(r.custid for r in sales.last_day_customers_semi(spark, base).collect())
    assert joined == [1, 1] and semi == [1]
