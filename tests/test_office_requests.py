"""A day's requests of the ticket office. Small tables and their people are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir
from tables import frame
from waybill.operators.claims import first_come
from waybill.operators.versioning import diff_snapshots, diff_tables, differing_ranges
from waybill.plans.audits import all_findings
from waybill.plans.office_requests import carry_out, save_trips
from waybill.sources.published import publish_tables
from waybill.sources.tables import Tables

DAY = dt.date(2030, 3, 1)


@pytest.mark.parametrize("places", [4, 40])
def test_first_come_equals_one_claim_after_another(spark, places):
    draw = random.Random(places)
    claims = [(k, draw.choice([None, *range(places)]), draw.choice([None, *range(places)])) for k in draw.sample(range(900), 120)]
    met, seats, people = set(), set(), set()
    for k, seat, person in sorted(claims):
        if seat not in seats and person not in people:
            met.add(k)
            seats |= {seat} - {None}
            people |= {person} - {None}
    found = first_come(spark.createDataFrame(claims, "k int, seat int, person int"), "k", [["seat"], ["person"]])
    assert sorted(r.k for r in found.collect()) == sorted(met)


def _ask(request_id, plate, time, schedule_id=None):
    return dict(request_id=request_id, kind="save_trip", schedule_id=schedule_id, depart="Бор", arrive="Ключи", distance=5,
                number_plate=plate, date_depart=DAY, time_depart=time)


def test_moved_trips_free_their_departure_unless_the_move_is_refused(spark):
    routes = frame(spark, "routes", [dict(route_id=1, depart="Бор", arrive="Ключи", distance=5, trip_time="8:00")])
    vehicles = frame(spark, "vehicles", [dict(vin=v, number_plate=v, number_of_seats=n) for v, n in
                                         (("A", 20), ("B", 30), ("C", 40), ("D", 400))])
    trips = frame(spark, "trips", [dict(schedule_id=k, route_id=1, vin=v, date_depart=DAY, time_depart="08:00:00",
                                        tickets_available=9) for k, v in ((1, "A"), (2, "B"), (3, "C"))])
    asked = frame(spark, "office_requests", [
        _ask(1, "A", "08:00:00"),              # free, as trip 1 moves away
        _ask(2, "A", "09:00:00", 1),
        _ask(3, "C", "08:00:00", 2),           # trip 3 stays, so trip 2 can't move ...
        _ask(4, "B", "08:00:00"),              # ... and this departure isn't free
        _ask(5, "C", "08:00:00", 3),           # keeps its departure
        _ask(6, "D", "08:00:00"), _ask(7, "A", "10:00:00", 77), _ask(8, "A", None), _ask(9, "X", "08:00:00"),
        _ask(10, "A", "11:00:00")])
    found = {r.request_id: (r.status, r.schedule_id) for r in save_trips(
        asked, routes, vehicles, frame(spark, "drivers", []), trips, 100).collect()}
    assert found == {1: ("ok", 101), 2: ("ok", 1), 3: ("vehicle_taken", 2), 4: ("vehicle_taken", None), 5: ("ok", 3),
                     6: ("bad_capacity", None), 7: ("no_trip", 77), 8: ("no_departure", None), 9: ("no_vehicle", None),
                     10: ("ok", 102)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_a_day_breaks_no_rule_and_adds_up(spark, scratch, scale):
    t = Tables(spark, data_dir(scale))
    folder = publish_tables(spark, data_dir(scale), scratch + "/tables", ["trips", "tickets"])
    old_parts = folder.parts()
    done = carry_out(folder, t, t.office_requests, scratch + "/outcomes")
    assert done.count() == t.office_requests.count() and done.select("request_id").distinct().count() == done.count()
    assert folder.version() == 2  # trips and tickets appeared together

    def findings(version):
        now = Tables.of(spark, routes=t.routes, vehicles=t.vehicles, drivers=t.drivers, passengers=t.passengers,
                        trips=folder.read("trips", version), tickets=folder.read("tickets", version))
        return all_findings(now, 2027, ("trips", "tickets"))

    assert findings(2).subtract(findings(1)).collect() == []
    for name, key in (("trips", "schedule_id"), ("tickets", "ticket_id")):
        whole = diff_tables(folder.read(name, 1), folder.read(name, 2), [key])
        assert_same_rows(folder.changed_rows(name, [key], 1).distinct().collect(), whole.distinct().collect())
    ok = done.where("status = 'ok'")
    before, after = folder.read("tickets", 1), folder.read("tickets", 2)
    sold, gone = (ok.where(F.col("kind") == kind).select("ticket_id") for kind in ("sell_ticket", "cancel_ticket"))
    assert sold.count() > 100 and after.join(sold, "ticket_id", "left_semi").count() == sold.count()
    assert after.join(gone, "ticket_id", "left_semi").count() == 0
    assert after.count() == before.count() - before.join(gone, "ticket_id", "left_semi").count() + sold.count()
    saved = ok.where("kind = 'save_trip'").join(folder.read("trips", 1), "schedule_id", "left_anti")
    assert folder.read("trips", 2).count() == folder.read("trips", 1).count() + saved.count()
    assert any(folders == old_parts["trips"].get(part) for part, folders in folder.parts()["trips"].items())


def test_snapshots_are_joined_only_where_they_differ(spark):
    before = spark.range(20_000).select("id", F.when(F.col("id") % 7 > 0, F.col("id") % 50).alias("a"), F.lit("x").alias("b"))
    after = (before.where("id <> 5").withColumn("a", F.when(F.col("id") == 14, 1).otherwise(F.col("a")))
             .unionByName(spark.createDataFrame([(-1, None, None)], "id bigint, a bigint, b string")).select("b", "id", "a"))
    assert {(r.id, r.change) for r in diff_snapshots(before, after, ["id"]).collect()} == {
        (5, "removed"), (14, "changed"), (-1, "added")}
    assert sum(rows.count() for rows in differing_ranges(before, after.select("id", "a", "b"), ["id"], 1000)) < 200
    assert diff_snapshots(before, before, ["id"]).count() == 0
    assert diff_snapshots(before.limit(0), before, ["id"]).count() == 20_000
