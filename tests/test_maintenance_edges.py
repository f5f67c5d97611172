"""Maintenance jobs on hand-built rows: exact text, NULLs and copies.

Towns, people and documents are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tables import write_tables
from waybill.operators.changes import ColumnExists
from waybill.plans import maintenance

B = dt.date(1990, 1, 1)


def test_activate_and_retire_compare_text_exactly(spark, scratch):
    base = write_tables(
        spark, scratch,
        routes=[dict(route_id=1, depart="Ильменск", active=False), dict(route_id=2, depart="Ильменск ", active=None),
                dict(route_id=3, depart="ильменск", active=None), dict(route_id=4, depart="Бор", active=None)],
        vehicles=[dict(vin="V1", type="trolleybus"), dict(vin="V2", type="Trolleybus "), dict(vin="V3"),
                  dict(vin="V4", type="bus")])
    active = {r.route_id: r.active for r in maintenance.activate_routes(spark, base).collect()}
    assert active == {1: True, 2: None, 3: None, 4: None}
    types = {r.vin: r.type for r in maintenance.retire_vehicle_type_set_default(spark, base).collect()}
    assert types == {"V1": "not set", "V2": "Trolleybus ", "V3": None, "V4": "bus"}
    filled = {r.vin: (r.type, r.decommissioned) for r in maintenance.vehicle_defaults(spark, base).collect()}
    assert filled["V3"] == ("not set", False) and filled["V2"] == ("Trolleybus ", False)


def test_merge_passengers_needs_all_four_identity_parts(spark, scratch):
    def pax(i, last, passport="11 22 333444"):
        return dict(pass_id=i, lastname=last, firstname="Ия", passport=passport, birthday=B)

    base = write_tables(
        spark, scratch,
        passengers=[pax(5, "Лось"), pax(3, "Лось"), pax(8, "Лось"), pax(6, None), pax(7, None), pax(9, "Лось ")],
        tickets=[dict(ticket_id=1, schedule_id=1, pass_id=5, cost=Decimal("1.00")),
                 dict(ticket_id=1, schedule_id=1, pass_id=5, cost=Decimal("1.00")),
                 dict(ticket_id=2, schedule_id=1, pass_id=7, cost=Decimal("1.00")),
                 dict(ticket_id=3, schedule_id=1, pass_id=9, cost=Decimal("1.00")),
                 dict(ticket_id=4, schedule_id=1, pass_id=8, cost=Decimal("1.00")),
                 dict(ticket_id=5, schedule_id=1, pass_id=42, cost=Decimal("1.00"))])
    got = sorted((r.ticket_id, r.pass_id) for r in maintenance.merge_duplicate_passengers(spark, base).collect())
    assert got == [(1, 3), (1, 3), (2, 7), (3, 9), (4, 3), (5, 42)]


def test_capacity_and_ticket_deletes(spark, scratch):
    base = write_tables(
        spark, scratch,
        vehicles=[dict(vin="V1", number_of_seats=62)],
        trips=[dict(schedule_id=1, vin="V1", tickets_available=5), dict(schedule_id=2, vin="V9", tickets_available=7)],
        tickets=[dict(ticket_id=1, schedule_id=1, pass_id=1, cost=Decimal("1.00"), place_number=63),
                 dict(ticket_id=2, schedule_id=1, pass_id=1, cost=Decimal("1.00"), place_number=62),
                 dict(ticket_id=3, schedule_id=1, pass_id=1, cost=Decimal("1.00")),
                 dict(ticket_id=3, schedule_id=1, pass_id=1, cost=Decimal("1.00"))])
    cap = {r.schedule_id: r.tickets_available for r in maintenance.refresh_trip_capacity(spark, base).collect()}
    assert cap == {1: 62, 2: 7}
    kept = sorted(r.ticket_id for r in maintenance.delete_tickets_where(spark, base).collect())
    assert kept == [2, 3, 3]


def test_rename_refuses_an_existing_name(spark, scratch):
    base = write_tables(spark, scratch, trips=[dict(schedule_id=1)])
    renamed = maintenance.rename_trip_key_column(spark, base)
    assert renamed.columns[0] == "trip_id" and renamed.count() == 1
    with pytest.raises(ColumnExists):
        maintenance.rename_trip_key_column(spark, base, new="vin")
