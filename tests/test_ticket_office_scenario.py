"""A ticket office's sequence of changes, end to end, with operators and reports.

All people, documents, plates and towns are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tables import frame, write_tables
from waybill.operators.changes import (
    delete_where, fill_defaults, insert_rows, lookup_unique, update_where, upsert,
)
from waybill.operators.integrity import blocked_deletes, unique_violations
from waybill.operators.referential import purge_with_children
from waybill.plans import transport
from waybill.plans.loading import TRIP_ID_ORDER, append_with_new_ids, assign_drivers_by_name, resolve_ticket_requests
from waybill.plans.maintenance import VEHICLE_DEFAULTS

DAY = dt.date(2030, 3, 1)
B = dt.date(1985, 1, 2)


def _driver(i, last, first):
    return dict(driver_id=i, lastname=last, firstname=first, passport=f"4{i} 0{i} 12345{i}", birthday=B,
                date_of_employment=B, drivers_license=f"7{i} 1{i} 65432{i}", drivers_license_category="B, D",
                date_of_issue_license=B)


def _passenger(i, last, first):
    return dict(pass_id=i, lastname=last, firstname=first, passport=f"1{i % 10} 2{i % 10} 3000{i:02d}",
                birthday=B)


def test_ticket_office_scenario(spark, scratch):
    routes = [
        dict(route_id=1, depart="Заречье", arrive="Бор", distance=480, trip_time="8:20", active=True),
        dict(route_id=2, depart="Бор", arrive="Заречье", distance=500, trip_time="8:40", active=True),
        dict(route_id=3, depart="Заречье", arrive="Озёрск", distance=2100, trip_time="1 day 12:58", active=True),
        dict(route_id=4, depart="Ключи", arrive="Бор", distance=1500, trip_time="1 day 3:35", active=False),
    ]
    vehicles = fill_defaults(frame(spark, "vehicles", [
        dict(vin="XTA00000000000001", model="ЛиАЗ", number_plate="АВ12377RUS", year_of_manufacture=2018,
             number_of_seats=62, type="bus", resource=10, mileage=1000),
        dict(vin="XTA00000000000002", model="ГАЗель", number_plate="КМ32177RUS", year_of_manufacture=2020,
             number_of_seats=20, type="minibus", resource=8, mileage=500),
        dict(vin="XTA00000000000003", model="УАЗ", number_plate="Е123ОР77RUS", year_of_manufacture=2021,
             number_of_seats=8, resource=5, mileage=10),
    ]), VEHICLE_DEFAULTS)
    assert [r.type for r in vehicles.orderBy("vin").collect()] == ["bus", "minibus", "not set"]
    drivers = frame(spark, "drivers", [_driver(1, "Фёдоров", "Глеб"), _driver(2, "Лосев", "Марк"),
                                       _driver(3, "Осин", "Ян")])
    passengers = frame(spark, "passengers", [dict(pass_id=0, lastname="no_name", firstname="no_name",
                                                  passport="00 00 000000", birthday=dt.date(1234, 12, 21))]
                       + [_passenger(i, f"Пассажиров{i}", "Тест") for i in range(1, 11)])
    base = write_tables(spark, scratch, routes=routes)

    minutes = {r.route_id: r.trip_minutes for r in transport.route_durations(spark, base).collect()}
    assert minutes == {1: 500, 2: 520, 3: 2218, 4: 1655}
    assert [r.route_id for r in transport.long_routes(spark, base).collect()] == [3]

    # Three trips named by route endpoints, plate and driver name; two spell the driver with 'е'.
    spec = spark.createDataFrame([
        ("Заречье", "Бор", "АВ12377RUS", "Фёдоров", "Глеб", "08:00:00"),
        ("Бор", "Заречье", "КМ32177RUS", "Федоров", "Глеб", "09:00:00"),
        ("Заречье", "Озёрск", "АВ12377RUS", "Федоров", "Глеб", "10:00:00"),
    ], "depart string, arrive string, number_plate string, lastname string, firstname string, time_depart string")
    r_df = frame(spark, "routes", routes)
    spec = lookup_unique(spec, r_df, ["depart", "arrive"], "route_id", "route_id")
    spec = lookup_unique(spec, vehicles, ["number_plate"], "vin", "vin")
    spec = lookup_unique(spec, drivers, ["lastname", "firstname"], "driver_id", "driver_id")
    new_trips = spec.select("route_id", "vin", F.lit(DAY).alias("date_depart"), "time_depart", "driver_id",
                            F.lit(62).alias("tickets_available"))
    empty_trips = frame(spark, "trips", [])
    trips = insert_rows(empty_trips, append_with_new_ids(empty_trips, new_trips, "schedule_id", TRIP_ID_ORDER))
    assert sorted((r.schedule_id, r.driver_id) for r in trips.collect()) == [(1, 1), (2, None), (3, None)]

    requests = spark.createDataFrame([(2, "Фёдоров", "Глеб", "B, D"), (3, "Фёдоров", "Глеб", "B, D")],
                                     "schedule_id bigint, lastname string, firstname string, "
                                     "drivers_license_category string")
    trips = assign_drivers_by_name(trips, drivers, requests)
    assert sorted(r.driver_id for r in trips.collect()) == [1, 1, 1]

    def sell(tickets, trips, rows):
        req = spark.createDataFrame(rows, "request_id int, lastname string, firstname string, passport string, "
                                          "depart string, arrive string, distance int, date_depart date, "
                                          "time_depart string, cost decimal(19,2), place_number int")
        resolved = resolve_ticket_requests(req, passengers, trips, r_df).where("status = 'ok'")
        return insert_rows(tickets, append_with_new_ids(tickets, resolved, "ticket_id", ["request_id"]))

    def ask(i, p, route, time, seat):
        pas = _passenger(p, f"Пассажиров{p}", "Тест")
        rt = routes[route - 1]
        return (i, pas["lastname"], pas["firstname"], pas["passport"], rt["depart"], rt["arrive"], rt["distance"],
                DAY, time, Decimal("700.00"), seat)

    tickets = sell(frame(spark, "tickets", []), trips,
                   [ask(1, 1, 2, "09:00:00", 1), ask(2, 2, 3, "10:00:00", 1), ask(3, 3, 3, "10:00:00", 2),
                    ask(4, 4, 3, "10:00:00", 3)])
    assert sorted(r.schedule_id for r in tickets.collect()) == [2, 3, 3, 3]

    passengers = update_where(passengers, F.col("pass_id") == 4, {"lastname": F.lit("Новикова")})
    found = lookup_unique(spark.createDataFrame([("Новикова", "Тест")], "lastname string, firstname string"),
                          passengers, ["lastname", "firstname"], "pass_id", "pass_id")
    assert found.first().pass_id == 4

    r_df = update_where(r_df, F.col("depart") == "Ключи", {"active": True})
    base2 = write_tables(spark, scratch + "/after", routes=[r.asDict() for r in r_df.collect()])
    assert sorted(r.route_id for r in transport.long_routes(spark, base2).collect()) == [3, 4]

    trip4 = spark.createDataFrame([(4, "XTA00000000000002", DAY, "11:00:00", 2, 20)],
                                  "route_id bigint, vin string, date_depart date, time_depart string, "
                                  "driver_id bigint, tickets_available int")
    trips = insert_rows(trips, append_with_new_ids(trips, trip4, "schedule_id", TRIP_ID_ORDER))
    tickets = sell(tickets, trips, [ask(5, 5, 4, "11:00:00", 1), ask(6, 6, 4, "11:00:00", 2),
                                    ask(7, 5, 4, "11:00:00", 3)])
    assert trips.count() == 4 and tickets.count() == 7
    again = unique_violations(tickets, "tickets", "passenger_per_trip", ["schedule_id", "pass_id"]).collect()
    assert [(r.key_text, r.row_count) for r in again] == [("4|5", 2)]

    assert delete_where(tickets, F.col("ticket_id") == 9).count() == 7

    replacement = spark.createDataFrame([(4, 4, "XTA00000000000001", DAY, "11:00:00", 3, 62)],
                                        "schedule_id bigint, route_id bigint, vin string, date_depart date, "
                                        "time_depart string, driver_id bigint, tickets_available int")
    trips = upsert(trips, replacement, ["schedule_id"])
    t4 = trips.where("schedule_id = 4").first()
    assert (t4.vin, t4.driver_id, t4.tickets_available) == ("XTA00000000000001", 3, 62)

    doomed = spark.createDataFrame([(1,), (2,)], "schedule_id bigint")
    blocked = [r.schedule_id for r in blocked_deletes(doomed, "schedule_id", tickets, "schedule_id").collect()]
    assert blocked == [2]
    trips, tickets = purge_with_children(trips, "schedule_id", F.col("schedule_id").isin(1, 2), tickets,
                                         "schedule_id")
    assert sorted(r.schedule_id for r in trips.collect()) == [3, 4] and tickets.count() == 6
