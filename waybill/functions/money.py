"""Cent-exact money expressions.

Money is ``decimal(19,2)``. Spark multiplies decimals exactly, so a line total
is computed at full precision and rounded once, half to even, to cents.
Percentage raises work on integer cents and truncate toward zero, so the order
of operations decides the result: 230.00 raised 13% and then 30% is 336.70,
not the 337.87 of plain decimal arithmetic.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.sources.schemas import MONEY


def as_money(c: Column) -> Column:
    return c.cast(MONEY)


def line_total(unitprice: Column | str, qty: Column | str, discount: Column | str) -> Column:
    """``unitprice * qty * (1 - discount)`` rounded half to even to cents.

    NULL when any input is NULL, in particular a missing discount.
    """
    price, q, d = (F.col(x) if isinstance(x, str) else x for x in (unitprice, qty, discount))
    exact = price * q.cast("decimal(10,0)") * (F.lit(Decimal(1)) - d)
    return as_money(F.bround(exact, 2))


def order_line_total(details_alias: str | None = None) -> Column:
    """:func:`line_total` over the standard ``order_details`` columns."""
    p = f"{details_alias}." if details_alias else ""
    return line_total(F.col(f"{p}unitprice"), F.col(f"{p}qty"), F.col(f"{p}discount"))


def money_sum(c: Column | str) -> Column:
    """Sum of money values, skipping NULLs; NULL when there is none."""
    return as_money(F.sum(c))


def to_cents(c: Column) -> Column:
    return (c * 100).cast("long")


def from_cents(cents: Column) -> Column:
    return as_money(cents.cast("decimal(21,0)") * F.lit(Decimal("0.01")))


def raise_percent(price: Column, percent: int | Column) -> Column:
    """Raise ``price`` by ``percent``: divide by 100 truncating to cents, then
    multiply by ``100 + percent``.

    Works on integer cents; ``%`` keeps the sign of the dividend, so removing
    the remainder truncates toward zero.
    """
    pct = percent if isinstance(percent, Column) else F.lit(percent)
    cents = to_cents(price)
    whole_hundreds = cents - cents % 100
    scaled = whole_hundreds.cast("decimal(21,0)") * (F.lit(100) + pct).cast("decimal(10,4)")
    return as_money(scaled * F.lit(Decimal("0.0001")))
