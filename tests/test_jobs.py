"""Loading, maintenance and normalisation jobs on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from waybill.__main__ import find_job, main, parameters
from tables import frame
from waybill.operators.changes import DuplicateKeys, insert_keeping_ids
from waybill.operators.referential import MissingPlaceholder, delete_set_default
from waybill.plans.loading import append_with_new_ids, assign_drivers_by_name, sell_tickets
from waybill.plans.maintenance import rekey_routes, retire_drivers, route_delete_blockers
from waybill.plans.modeling import LossyDecomposition, normalize_records
from waybill.plans.transport import register_transport_views
from waybill.sources.tables import register_views

D1, D2 = dt.date(2026, 6, 1), dt.date(2026, 6, 2)


def _trip(i, route, day=D1, time="08:00:00", driver=None, vin="V1"):
    return dict(schedule_id=i, route_id=route, vin=vin, date_depart=day, time_depart=time, driver_id=driver,
                tickets_available=62)


def test_new_ids_follow_the_largest_id_in_use(spark):
    existing = frame(spark, "trips", [_trip(5, 1), _trip(9, 1)])
    incoming = frame(spark, "trips", [_trip(None, 2, D2), _trip(None, 1, D2, "07:00:00")]).drop("schedule_id")
    got = sorted((r.schedule_id, r.route_id) for r in append_with_new_ids(
        existing, incoming, "schedule_id", ["date_depart", "time_depart"]).collect())
    assert got == [(10, 1), (11, 2)]
    referenced = spark.createDataFrame([(40,)], "schedule_id bigint")
    got = sorted(r.schedule_id for r in append_with_new_ids(
        existing, incoming, "schedule_id", ["date_depart"], also_taken=referenced).collect())
    assert got == [41, 42]


def test_sell_tickets_by_natural_keys(spark, scratch):
    # Passengers and documents made up for the test; two share one identity.
    passengers = frame(spark, "passengers", [
        dict(pass_id=1, lastname="Иванов", firstname="Пётр", passport="11 22 333444"),
        dict(pass_id=2, lastname="Смирнова", firstname="Анна", passport="22 33 444555"),
        dict(pass_id=3, lastname="Смирнова", firstname="Анна", passport="22 33 444555"),
    ])
    routes = frame(spark, "routes", [dict(route_id=1, depart="A", arrive="B", distance=100)])
    trips = frame(spark, "trips", [_trip(7, 1)])
    tickets = frame(spark, "tickets", [dict(ticket_id=100, schedule_id=7, pass_id=1, cost=Decimal("5.00"))])
    req = spark.createDataFrame([
        (1, "Иванов", "Пётр", "11 22 333444", "A", "B", 100, D1, "08:00:00", Decimal("9.00"), 3),
        (2, "Смирнова", "Анна", "22 33 444555", "A", "B", 100, D1, "08:00:00", Decimal("9.00"), 4),
        (3, "Иванов", "Петр", "11 22 333444", "A", "B", 100, D1, "08:00:00", Decimal("9.00"), 5),
        (4, "Иванов", "Пётр", "11 22 333444", "A", "B", 100, D2, "08:00:00", Decimal("9.00"), 6),
        (5, None, "Пётр", "11 22 333444", "A", "B", 100, D1, "08:00:00", Decimal("9.00"), 7),
    ], "request_id int, lastname string, firstname string, passport string, depart string, arrive string, "
       "distance int, date_depart date, time_depart string, cost decimal(19,2), place_number int")
    got = {r.request_id: (r.pass_id, r.schedule_id, r.status)
           for r in sell_tickets(req, passengers, trips, routes, tickets, scratch).collect()}
    assert got == {1: (1, 7, "ok"), 2: (None, 7, "ambiguous_passenger"), 3: (None, 7, "no_passenger"),
                   4: (1, None, "no_trip"), 5: (None, 7, "no_passenger")}
    stored = spark.read.parquet(os.path.join(scratch, "tickets"))
    assert sorted((r.ticket_id, r.place_number) for r in stored.collect()) == [(100, None), (101, 3)]
    assert spark.read.parquet(os.path.join(scratch, "rejected")).count() == 4
    resolved = spark.read.parquet(os.path.join(scratch, "resolved")).collect()
    assert {r.request_id for r in resolved if r.firstname is None and r.depart is None} == {1}
    with pytest.raises(DuplicateKeys):
        sell_tickets(req.union(req), passengers, trips, routes, tickets, scratch + "/again")


def test_driver_requests_compare_names_exactly(spark, scratch):
    # Driver names made up for the test; the two spellings differ only in е/ё.
    drivers = frame(spark, "drivers", [
        dict(driver_id=1, lastname="Толмачёв", firstname="Иван", drivers_license_category="D"),
        dict(driver_id=2, lastname="Толмачев", firstname="Иван", drivers_license_category="D"),
        dict(driver_id=3, lastname="Орлов", firstname="Олег", drivers_license_category="D"),
        dict(driver_id=4, lastname="Орлов", firstname="Олег", drivers_license_category="D"),
    ])
    trips = frame(spark, "trips", [_trip(1, 1), _trip(2, 1), _trip(3, 1), _trip(4, 1, driver=9)])
    req = spark.createDataFrame([(1, "Толмачев", "Иван", "D"), (2, "Орлов", "Олег", "D"), (3, "Нет", "Имени", "D"),
                                 (4, "Толмачёв", "Иван", "D")],
                                "schedule_id bigint, lastname string, firstname string, drivers_license_category string")
    out = os.path.join(scratch, "unresolved")
    got = {r.schedule_id: r.driver_id for r in assign_drivers_by_name(trips, drivers, req, out).collect()}
    assert got == {1: 2, 2: None, 3: None, 4: 9}
    unresolved = {r.schedule_id: r.matches for r in spark.read.parquet(out).collect()}
    assert unresolved == {2: 2, 3: 0}


def test_rekey_retire_and_blocked_deletes(spark, scratch):
    routes = frame(spark, "routes", [dict(route_id=10), dict(route_id=20), dict(route_id=30)])
    trips = frame(spark, "trips", [_trip(1, 10, driver=5), _trip(2, 20, driver=6), _trip(3, 99, driver=None),
                                   _trip(4, 10, driver=5)])
    key_map = spark.createDataFrame([(10, 1010), (30, 1030)], "old_key bigint, new_key bigint")
    out = rekey_routes(routes, trips, key_map, os.path.join(scratch, "rekey"))
    assert sorted((r.schedule_id, r.route_id) for r in out.collect()) == [(1, 1010), (2, 20), (3, 99), (4, 1010)]
    new_routes = spark.read.parquet(os.path.join(scratch, "rekey", "routes"))
    assert sorted(r.route_id for r in new_routes.collect()) == [20, 1010, 1030]
    requested = spark.createDataFrame([(10,), (30,), (99,)], "route_id bigint")
    assert sorted(tuple(r) for r in route_delete_blockers(requested, trips).collect()) == [(10, 2), (99, 1)]
    drivers = frame(spark, "drivers", [dict(driver_id=5), dict(driver_id=6)])
    removed = spark.createDataFrame([(5,)], "driver_id bigint")
    kept = retire_drivers(drivers, trips, removed, os.path.join(scratch, "retire"))
    assert sorted((r.schedule_id, r.driver_id or 0) for r in kept.collect()) == [(1, 0), (2, 6), (3, 0), (4, 0)]
    assert [r.driver_id for r in spark.read.parquet(os.path.join(scratch, "retire", "drivers")).collect()] == [6]


def test_normalize_records_refuses_a_lossy_split(spark, scratch):
    flat = spark.createDataFrame([(1, "A", "x"), (2, "A", "y")], "id bigint, city string, region string")
    ents = {"a": ["id", "city"], "b": ["city", "region"]}
    with pytest.raises(LossyDecomposition):
        normalize_records(flat, ents, [("a", []), ("b", ["city"])], scratch)
    good = flat.withColumn("region", F.lit("x"))
    paths = normalize_records(good, ents, [("a", []), ("b", ["city"])], scratch + "/ok")
    assert spark.read.parquet(paths["b"]).count() == 1


def test_views_answer_sql(spark):
    base = data_dir("sf0.001")
    assert "order_details" in register_views(spark, base)
    n = spark.sql("SELECT count(*) AS n FROM order_details d JOIN order_headers h USING (orderid)").first().n
    assert n > 0
    register_transport_views(spark, base)
    assert spark.sql("SELECT count(*) AS n FROM long_routes").first().n >= 0


def test_insert_keeping_ids_and_placeholder_check(spark):
    target = spark.createDataFrame([(3, "c")], "id bigint, name string")
    rows = spark.createDataFrame([(0, "no_name"), (None, "b"), (None, "a"), (7, "g")], "id bigint, name string")
    got = sorted(tuple(r) for r in insert_keeping_ids(target, rows, "id", [F.col("name")]).collect())
    assert got == [(0, "no_name"), (3, "c"), (7, "g"), (8, "a"), (9, "b")]
    vehicles = spark.createDataFrame([("v1", "trolleybus")], "vin string, type string")
    gone = spark.createDataFrame([("trolleybus",)], "type string")
    types = spark.createDataFrame([("bus",)], "type string")
    with pytest.raises(MissingPlaceholder):
        delete_set_default(vehicles, gone, "type", "not set", parent_keys=types)


def test_command_line_runs_a_report(spark, scratch):
    assert parameters(find_job("top_orders"), ["k=3"]) == {"k": 3}
    assert parameters(find_job("customers_in_cities"), ["cities=Paris,Rome"]) == {"cities": ("Paris", "Rome")}
    out = os.path.join(scratch, "top")
    main(["top_orders", data_dir("sf0.001"), out, "--param", "k=2"])
    assert spark.read.parquet(out).count() == 2
