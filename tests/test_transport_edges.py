"""Transport reports on hand-built rows: copies, placeholders, missing parents and odd text.

Towns, people and documents are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tables import write_tables
from waybill.plans import hierarchy, transport

D1, D2 = dt.date(2026, 5, 3), dt.date(2026, 7, 9)


def _trip(i, capacity, day=D1, driver=1, vin="V1", route=1):
    return dict(schedule_id=i, route_id=route, vin=vin, date_depart=day, time_depart="08:00:00", driver_id=driver,
                tickets_available=capacity)


def _ticket(i, trip, passenger=1, cost="10.00"):
    return dict(ticket_id=i, schedule_id=trip, pass_id=passenger, cost=Decimal(cost), place_number=i)


def test_occupancy_counts_copies_once_and_guards_capacity(spark, scratch):
    base = write_tables(spark, scratch,
                        trips=[_trip(1, 4), _trip(2, 0), _trip(3, None), _trip(4, 10)],
                        tickets=[_ticket(1, 1), _ticket(1, 1), _ticket(2, 1), _ticket(3, 2), _ticket(4, 3),
                                 _ticket(5, 99)])
    got = {r.schedule_id: (r.tickets_sold, r.tickets_available, r.load_factor)
           for r in transport.trip_occupancy(spark, base).collect()}
    assert got == {1: (2, 4, 0.5), 2: (1, 0, None), 3: (1, None, None), 4: (0, 10, 0.0)}


def test_travel_history_keeps_costs_of_unmatched_trips(spark, scratch):
    base = write_tables(
        spark, scratch,
        passengers=[dict(pass_id=0, lastname="no_name"), dict(pass_id=1, lastname="A"), dict(pass_id=2, lastname="B")],
        trips=[_trip(1, 10, D1), _trip(2, 10, D2)],
        tickets=[_ticket(1, 1, 0, "5.00"), _ticket(1, 1, 0, "5.00"), _ticket(2, 2, 0, "7.50"), _ticket(3, 77, 0, "1.00"),
                 _ticket(4, 1, 9, "3.00")])
    got = {r.pass_id: (r.trips_taken, r.total_cost, r.first_departure, r.last_departure)
           for r in transport.passenger_travel_history(spark, base).collect()}
    assert got == {0: (2, Decimal("13.50"), D1, D2)}


def test_workload_and_manifest_need_known_drivers(spark, scratch):
    base = write_tables(
        spark, scratch,
        drivers=[dict(driver_id=1, lastname="Орлов", firstname="Ян", patronymic="")],
        routes=[dict(route_id=1, depart="Бор", arrive="Ключи")],
        vehicles=[dict(vin="V1", model="M", number_plate="КМ32177RUS"), dict(vin="V2", model="N", number_plate="x")],
        passengers=[dict(pass_id=1, lastname="Лось", firstname="Ия", patronymic=None)],
        trips=[_trip(1, 10, D2), _trip(2, 10, D2, driver=None), _trip(3, 10, D2, driver=5), _trip(4, 10, D2, vin="V2")],
        tickets=[_ticket(1, 1), _ticket(2, 2), _ticket(3, 3), _ticket(4, 4)])
    load = {(r.driver_id, r.month): (r.trips, r.vehicles) for r in transport.driver_monthly_workload(spark, base).collect()}
    assert load == {(1, dt.date(2026, 7, 1)): (2, 2)}
    rows = sorted((r.ticket_id, r.driver_name, r.passenger_name)
                  for r in transport.upcoming_manifest(spark, base, as_of="2026-07-09 00:00:00").collect())
    assert rows == [(1, "Орлов Ян ", "Лось Ия"), (4, "Орлов Ян ", "Лось Ия")]
    assert transport.upcoming_manifest(spark, base, as_of="2026-07-09 00:00:01").count() == 0


def test_reach_over_active_links_with_exact_town_names(spark, scratch):
    def route(i, a, b, active=True):
        return dict(route_id=i, depart=a, arrive=b, distance=10, trip_time="1:00", active=active)

    base = write_tables(spark, scratch, routes=[
        route(1, "Ильменск", "Бор"), route(2, "Бор", "Ключи"), route(3, "Ключи", "Ильменск"),
        route(4, "Ильменск", "Село", active=None), route(5, "Бор ", "Даль"), route(6, "Бор", "Ключи"),
        route(7, "Ключи", "Даль", active=False)])
    got = {r.town: r.hops for r in hierarchy.route_network_reach(spark, base).collect()}
    assert got == {"Бор": 1, "Ключи": 2}
