"""Requests of the ticket office that name routes, vehicles and people by natural keys.

Staff write plates, towns and documents, not ids. Each job resolves them by
joins against grouped dimensions: a request that names nothing, or several
rows, changes nothing and is kept with the reason.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.changes import assign_ids, lookup_unique, upsert
from waybill.session import output_dir
from waybill.sources.tables import Tables
from waybill.sources.writes import write_output

DRIVER = ["lastname", "firstname", "passport", "drivers_license_category"]
PASSENGER = ["lastname", "firstname", "passport"]
ROUTE = ["depart", "arrive", "distance"]
DEPARTURE = ["vin", "date_depart", "time_depart"]


def set_drivers(requests: DataFrame, vehicles: DataFrame, drivers: DataFrame, trips: DataFrame,
                out_dir: str) -> DataFrame:
    """Trips with the drivers that ``requests`` name for a number plate and departure.

    Of several requests for one trip the one with the largest ``request_id``
    wins. Writes ``out_dir/trips`` and ``out_dir/unchanged``: the requests that
    changed no trip, with ``reason`` no_driver, ambiguous_driver, no_trip or
    overruled. Returns the trips, read back.
    """
    spark = trips.sparkSession
    named = lookup_unique(requests.select("request_id", "number_plate", "date_depart", "time_depart", *DRIVER),
                          drivers, DRIVER, "driver_id", "new_driver", "drivers_found")
    plates = vehicles.select("vin", "number_plate").distinct()
    departures = named.join(plates, "number_plate").select("request_id", "new_driver", *DEPARTURE)
    changes = (departures.where("new_driver IS NOT NULL").groupBy(*DEPARTURE)
               .agg(F.max_by("new_driver", "request_id").alias("new_driver"), F.max("request_id").alias("request_id")))
    changed = trips.join(changes.drop("request_id"), DEPARTURE, "left").select(
        *[F.coalesce("new_driver", c).alias(c) if c == "driver_id" else c for c in trips.columns])
    path = write_output(changed, os.path.join(out_dir, "trips"))

    existing = trips.select(*DEPARTURE).distinct()
    applied = changes.join(existing, DEPARTURE, "left_semi").select("request_id").distinct()
    with_trip = (departures.join(existing, DEPARTURE, "left_semi").select("request_id").distinct()
                 .withColumn("has_trip", F.lit(True)))
    reason = (F.when(F.col("drivers_found") == 0, "no_driver").when(F.col("drivers_found") > 1, "ambiguous_driver")
              .when(F.col("has_trip"), "overruled").otherwise("no_trip"))
    write_output(named.join(applied, "request_id", "left_anti").join(with_trip, "request_id", "left")
                 .withColumn("reason", reason).drop("new_driver", "drivers_found", "has_trip"),
                 os.path.join(out_dir, "unchanged"))
    return spark.read.parquet(path)


def set_drivers_by_plate(spark: SparkSession, base_dir: str) -> DataFrame:
    """All trips after the day's requests to set a driver."""
    t = Tables(spark, base_dir)
    return set_drivers(t.office_requests.where("kind = 'set_driver'"), t.vehicles, t.drivers, t.trips,
                       output_dir(spark, "set-drivers"))


SET_DRIVERS_BY_PLATE_SQL = """
WITH d AS (
  SELECT lastname, firstname, passport, drivers_license_category, min(driver_id) AS new_driver
  FROM drivers GROUP BY ALL HAVING count(*) = 1),
c AS (
  SELECT v.vin, q.date_depart, q.time_depart, max_by(d.new_driver, q.request_id) AS new_driver
  FROM office_requests q JOIN d USING (lastname, firstname, passport, drivers_license_category)
  JOIN vehicles v USING (number_plate)
  WHERE q.kind = 'set_driver' GROUP BY ALL)
SELECT s.schedule_id, s.route_id, s.vin, s.date_depart, s.time_depart, coalesce(c.new_driver, s.driver_id) AS driver_id,
       s.tickets_available
FROM trips s LEFT JOIN c ON c.vin = s.vin AND c.date_depart = s.date_depart AND c.time_depart = s.time_depart
"""


def resolve_trips(requests: DataFrame, routes: DataFrame, vehicles: DataFrame, drivers: DataFrame) -> DataFrame:
    """The ids that requested trips name, with ``status`` ok or the first thing that names nothing or several rows.

    The capacity is the seat count of the vehicle; a trip may lack a driver.
    """
    cars = vehicles.select("number_plate", F.struct("vin", "number_of_seats").alias("vehicle"))
    r = lookup_unique(requests.select("request_id", "schedule_id", *ROUTE, "number_plate", "date_depart",
                                      "time_depart", *DRIVER), routes, ROUTE, "route_id", "route_id", "_routes")
    r = lookup_unique(r, cars, ["number_plate"], "vehicle", "_vehicle", "_vehicles")
    r = lookup_unique(r, drivers, DRIVER, "driver_id", "driver_id", "_drivers")
    status = (F.when(F.col("_routes") == 0, "no_route").when(F.col("_routes") > 1, "ambiguous_route")
              .when(F.col("_vehicles") == 0, "no_vehicle").when(F.col("_vehicles") > 1, "ambiguous_vehicle")
              .when(F.col("_drivers") > 1, "ambiguous_driver").otherwise("ok"))
    return r.select("request_id", "schedule_id", "route_id", F.col("_vehicle.vin").alias("vin"), "driver_id",
                    F.col("_vehicle.number_of_seats").alias("tickets_available"), status.alias("status"),
                    "date_depart", "time_depart")


def schedule_trips(requests: DataFrame, routes: DataFrame, vehicles: DataFrame, drivers: DataFrame, trips: DataFrame,
                   taken_ids: DataFrame, out_dir: str) -> DataFrame:
    """Resolve requested trips and save them in the trips table.

    Requests that bring a ``schedule_id`` replace that trip (of several, the one
    with the largest ``request_id``); the others get consecutive ids after the
    largest in ``taken_ids``. Writes ``out_dir/resolved``, ``out_dir/rejected``
    and ``out_dir/trips``; returns one row per request with its status.
    """
    spark = trips.sparkSession
    r = resolve_trips(requests, routes, vehicles, drivers)
    found = spark.read.parquet(write_output(r, os.path.join(out_dir, "found")))
    ok = F.col("status") == "ok"
    new = assign_ids(found.where(ok & F.col("schedule_id").isNull()).drop("schedule_id"), [F.col("request_id")],
                     "schedule_id", taken_ids.agg(F.max(taken_ids.columns[0])))
    rejected = found.where(~ok).withColumn("schedule_id", F.lit(None).cast("bigint"))
    every = found.where(ok & F.col("schedule_id").isNotNull()).unionByName(new).unionByName(rejected)
    resolved = spark.read.parquet(write_output(every, os.path.join(out_dir, "resolved")))
    write_output(resolved.where(~ok), os.path.join(out_dir, "rejected"))
    saved = (resolved.where(ok).groupBy("schedule_id")
             .agg(F.max_by(F.struct(*[c for c in trips.columns if c != "schedule_id"]), "request_id").alias("trip"))
             .select("schedule_id", "trip.*"))
    write_output(upsert(trips, saved, ["schedule_id"], check_unique=False), os.path.join(out_dir, "trips"))
    return resolved.select("request_id", "schedule_id", "route_id", "vin", "driver_id", "tickets_available", "status")


def schedule_trips_by_natural_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """What became of each of the day's requests to save a trip."""
    t = Tables(spark, base_dir)
    taken = t.trips.select("schedule_id").union(t.tickets.select("schedule_id")).union(
        t.office_requests.select("schedule_id"))
    return schedule_trips(t.office_requests.where("kind = 'save_trip'"), t.routes, t.vehicles, t.drivers, t.trips,
                          taken, output_dir(spark, "schedule-trips"))


SCHEDULE_TRIPS_BY_NATURAL_KEYS_SQL = """
WITH r AS (SELECT depart, arrive, distance, count(*) AS n, min(route_id) AS id FROM routes GROUP BY ALL),
v AS (SELECT number_plate, count(*) AS n, min(vin) AS vin, min(number_of_seats) AS seats FROM vehicles GROUP BY ALL),
d AS (SELECT lastname, firstname, passport, drivers_license_category, count(*) AS n, min(driver_id) AS id
      FROM drivers GROUP BY ALL),
f AS (
  SELECT q.request_id, q.schedule_id, CASE WHEN r.n = 1 THEN r.id END AS route_id, CASE WHEN v.n = 1 THEN v.vin END AS vin,
         CASE WHEN d.n = 1 THEN d.id END AS driver_id, CASE WHEN v.n = 1 THEN v.seats END AS tickets_available,
         CASE WHEN r.n IS NULL THEN 'no_route' WHEN r.n > 1 THEN 'ambiguous_route' WHEN v.n IS NULL THEN 'no_vehicle'
              WHEN v.n > 1 THEN 'ambiguous_vehicle' WHEN d.n > 1 THEN 'ambiguous_driver' ELSE 'ok' END AS status
  FROM office_requests q LEFT JOIN r USING (depart, arrive, distance) LEFT JOIN v USING (number_plate)
  LEFT JOIN d USING (lastname, firstname, passport, drivers_license_category)
  WHERE q.kind = 'save_trip'),
top AS (SELECT max(schedule_id) AS id FROM (SELECT schedule_id FROM trips UNION ALL SELECT schedule_id FROM tickets
                                            UNION ALL SELECT schedule_id FROM office_requests))
SELECT request_id,
       CASE WHEN status = 'ok' THEN coalesce(schedule_id, (SELECT id FROM top) + row_number() OVER (
         PARTITION BY status = 'ok' AND schedule_id IS NULL ORDER BY request_id)) END AS schedule_id,
       route_id, vin, driver_id, tickets_available, status
FROM f
"""


def _plain(column: str) -> Column:
    """A name or document as it reads without spaces, in lower case and with ё as е."""
    return F.translate(F.lower(column), "ё ", "е")


def _spelt_like(requests: DataFrame, people: DataFrame, key: list[str], person_id: str) -> DataFrame:
    """Requests whose ``key`` no person has exactly, with the people who have it once spelling is evened out."""
    named = requests.select("request_id", "kind", *key).dropna(subset=key)
    unknown = named.join(people.select(*key).distinct(), key, "left_anti")
    plain = [_plain(c).alias(c) for c in key]
    alike = people.select(person_id, *plain).groupBy(*key).agg(
        F.count(F.lit(1)).alias("candidates"), F.min(person_id).alias("person_id"))
    return unknown.select("request_id", "kind", *plain).join(alike, key, "left").select(
        "request_id", "kind", F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("person_id")).alias("person_id"))


def match_misspelt_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """The passenger or driver meant by each request whose spelling matches nobody, if there is exactly one."""
    t = Tables(spark, base_dir)
    sales, trips = F.col("kind") == "sell_ticket", F.col("kind").isin("save_trip", "set_driver")
    return (_spelt_like(t.office_requests.where(sales), t.passengers, PASSENGER, "pass_id")
            .union(_spelt_like(t.office_requests.where(trips), t.drivers, DRIVER, "driver_id")))


MATCH_MISSPELT_PEOPLE_SQL = """
WITH people AS (
  SELECT 'passenger' AS role, pass_id AS id, lastname, firstname, passport, '' AS category FROM passengers
  UNION ALL SELECT 'driver', driver_id, lastname, firstname, passport, drivers_license_category FROM drivers),
asked AS (
  SELECT request_id, kind, CASE kind WHEN 'sell_ticket' THEN 'passenger' ELSE 'driver' END AS role, lastname, firstname,
         passport, CASE kind WHEN 'sell_ticket' THEN '' ELSE drivers_license_category END AS category
  FROM office_requests WHERE kind IN ('sell_ticket', 'save_trip', 'set_driver')),
unknown AS (
  SELECT * FROM asked a ANTI JOIN people p USING (role, lastname, firstname, passport, category)
  WHERE lastname IS NOT NULL AND firstname IS NOT NULL AND passport IS NOT NULL AND category IS NOT NULL)
SELECT u.request_id, u.kind, count(p.id) AS candidates, CASE WHEN count(p.id) = 1 THEN min(p.id) END AS person_id
FROM unknown u LEFT JOIN people p ON p.role = u.role
  AND replace(replace(lower(p.lastname), ' ', ''), 'ё', 'е') = replace(replace(lower(u.lastname), ' ', ''), 'ё', 'е')
  AND replace(replace(lower(p.firstname), ' ', ''), 'ё', 'е') = replace(replace(lower(u.firstname), ' ', ''), 'ё', 'е')
  AND replace(p.passport, ' ', '') = replace(u.passport, ' ', '')
  AND replace(lower(p.category), ' ', '') = replace(lower(u.category), ' ', '')
GROUP BY u.request_id, u.kind
"""
