"""Clashing trips, earliest arrivals, seat repair and misspelt names on hand-built rows.

Towns, people and documents are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tables import frame, write_tables
from waybill.operators.graph import hierarchy_roots
from waybill.plans import maintenance, requests, timetable

DAY = dt.date(2026, 5, 3)


def _trip(i, time, route=1, vin="V1", driver=None, day=DAY, seats=3):
    return dict(schedule_id=i, route_id=route, vin=vin, date_depart=day, time_depart=time, driver_id=driver,
                tickets_available=seats)


def _route(i, length, depart="Бор", arrive="Ключи"):
    return dict(route_id=i, depart=depart, arrive=arrive, distance=10, trip_time=length)


def test_overlaps_cross_midnight_and_exclude_touching_trips(spark, scratch):
    next_day = DAY + dt.timedelta(days=1)
    base = write_tables(
        spark, scratch,
        routes=[_route(1, "2:00"), _route(2, "3 days"), _route(3, "approx 1:00"), _route(4, "999999999999 days")],
        trips=[_trip(1, "22:30"), _trip(2, "0:30", day=next_day), _trip(3, "0:29:59", day=next_day, driver=7),
               _trip(4, "08:00", route=2, vin="V2", driver=7), _trip(5, "24:00"), _trip(6, "23:00", route=3),
               _trip(7, "23:00", route=99), _trip(8, "07:00", route=4, vin="V3"), _trip(9, "08:00", vin="V3")])
    got = {tuple(r) for r in timetable.overlapping_trips(spark, base).collect()}
    assert got == {("vehicle", "V1", 1, 3, 1), ("vehicle", "V1", 2, 3, 7199), ("driver", "7", 3, 4, 7200),
                   ("vehicle", "V3", 8, 9, 7200)}


def test_arrivals_change_only_to_trips_not_yet_gone(spark, scratch):
    base = write_tables(
        spark, scratch,
        routes=[_route(1, "2:00", "А", "Б"), _route(2, "1:00", "Б", "В"), _route(3, "9:00", "А", "В"),
                _route(4, "1:00", "В", "А"), _route(5, "1:00", "Б ", "Г"), _route(6, "999999999999 days", "А", "Д")],
        trips=[_trip(1, "08:00"), _trip(2, "09:59", 2), _trip(3, "10:00", 2), _trip(4, "07:00", 3), _trip(5, "12:00", 4),
               _trip(6, "12:00", 5), _trip(7, "08:00", 6)])
    got = {r.town: r.arrival for r in timetable.earliest_arrivals(spark, base, "А", "2026-05-03 07:00:01").collect()}
    assert got == {"Б": dt.datetime(2026, 5, 3, 10), "В": dt.datetime(2026, 5, 3, 11)}
    assert timetable.earliest_arrivals(spark, base, "Нигде").count() == 0


def test_seats_are_repaired_once_and_for_all(spark, scratch):
    def ticket(i, trip, place):
        return dict(ticket_id=i, schedule_id=trip, pass_id=1, cost=Decimal("1.00"), place_number=place)

    trips = frame(spark, "trips", [_trip(1, "08:00", seats=3), _trip(2, "08:00", seats=-1)])
    tickets = frame(spark, "tickets", [
        ticket(1, 1, 2), ticket(1, 1, 2), ticket(2, 1, 2), ticket(3, 1, 0), ticket(4, 1, 101), ticket(5, 1, None),
        ticket(6, 2, 5), ticket(7, 2, 5), ticket(8, 9, 1), ticket(9, 9, 1)])
    moves = {r.ticket_id: (r.old_place, r.new_place)
             for r in maintenance.reseat(tickets, trips, f"{scratch}/first").collect()}
    assert moves == {2: (2, 1), 3: (0, 3), 4: (101, None), 7: (5, None), 9: (1, None)}
    repaired = spark.read.parquet(f"{scratch}/first/tickets")
    assert {r.ticket_id: r.place_number for r in repaired.collect()} == {
        1: 2, 2: 1, 3: 3, 4: None, 5: None, 6: 5, 7: None, 8: 1, 9: None}
    assert repaired.count() == 9
    assert maintenance.reseat(repaired, trips, f"{scratch}/second").count() == 0


def test_people_are_found_despite_case_spaces_and_yo(spark, scratch):
    def ask(i, kind, last, passport, category=None):
        return dict(request_id=i, kind=kind, lastname=last, firstname="Ян", passport=passport,
                    drivers_license_category=category)

    person = dict(firstname="Ян", passport="11 11 111111")
    base = write_tables(
        spark, scratch,
        passengers=[dict(pass_id=1, lastname="Орлёв", **person), dict(pass_id=2, lastname="Лось", **person),
                    dict(pass_id=3, lastname="лось ", **person)],
        drivers=[dict(driver_id=5, lastname="Орлёв", drivers_license_category="B, C", **person)],
        office_requests=[
            ask(1, "sell_ticket", " орлев", "1111111111"), ask(2, "sell_ticket", "Орлёв", "11 11 111111"),
            ask(3, "sell_ticket", "ЛОСЬ", "11 11 111111"), ask(4, "sell_ticket", "Opлёв", "11 11 111111"),
            ask(5, "sell_ticket", None, "11 11 111111"), ask(6, "set_driver", "Орлев", "11 11 111111", "b,c"),
            ask(7, "save_trip", "Орлев", "11 11 111111"), ask(8, "cancel_ticket", "Орлев", "11 11 111111")])
    got = {r.request_id: (r.candidates, r.person_id) for r in requests.match_misspelt_people(spark, base).collect()}
    assert got == {1: (1, 1), 3: (2, None), 4: (0, None), 6: (1, 5)}


def test_one_manager_of_nearly_everybody(spark):
    """A chain of 20 below one top, 2000 others directly below it, and a cycle with a follower."""
    rows = ([(0, None)] + [(i, i - 1) for i in range(1, 21)] + [(i, 0) for i in range(100, 2100)]
            + [(3000, 3001), (3001, 3000), (3002, 3000)])
    got = {r.id: (r.top, r.depth)
           for r in hierarchy_roots(spark.createDataFrame(rows, "id long, boss long"), "id", "boss").collect()}
    expected = ({i: (0, i) for i in range(21)} | {i: (0, 1) for i in range(100, 2100)}
                | {i: (None, None) for i in (3000, 3001, 3002)})
    assert got == expected
