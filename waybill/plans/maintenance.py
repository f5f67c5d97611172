"""Table maintenance jobs on the transport tables.

Each job returns the changed table. Jobs whose change touches more than one
table write every changed table to a new folder (never over their input), in
the order that keeps references valid, and return the main result read back
from storage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.operators.changes import delete_where, fill_defaults, rename_column, update_where
from waybill.operators.integrity import blocked_deletes
from waybill.plans.audits import VEHICLE_TYPES
from waybill.operators.referential import (
    cascade_key_update, delete_set_default, delete_set_null, purge_with_children, rekey,
)
from waybill.session import output_dir
from waybill.sources.tables import Tables
from waybill.sources.writes import write_output

# Column defaults of the vehicles table, filled where a raw row omitted them.
VEHICLE_DEFAULTS = {"type": "not set", "decommissioned": False}

PLACEHOLDER_VEHICLE_TYPE = "not set"


def activate_routes(spark: SparkSession, base_dir: str, town: str = "Ильменск") -> DataFrame:
    """All routes, with routes departing from ``town`` (exact text) set active."""
    r = Tables(spark, base_dir).routes
    return update_where(r, F.col("depart") == F.lit(town), {"active": True})


ACTIVATE_ROUTES_SQL = """
SELECT route_id, depart, arrive, distance, trip_time,
       CASE WHEN depart = 'Ильменск' THEN true ELSE active END AS active
FROM routes
"""


def vehicle_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles with omitted type and decommissioned flag filled by their defaults."""
    return fill_defaults(Tables(spark, base_dir).vehicles, VEHICLE_DEFAULTS)


VEHICLE_DEFAULTS_SQL = """
SELECT vin, model, number_plate, year_of_manufacture, number_of_seats, coalesce(type, 'not set') AS type,
       fuel_type, resource, mileage, coalesce(decommissioned, false) AS decommissioned
FROM vehicles
"""


def refresh_trip_capacity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips with available tickets reset to the seat count of their vehicle (unmatched trips unchanged)."""
    t = Tables(spark, base_dir)
    seats = t.vehicles.select(F.col("vin").alias("_vin"), F.col("number_of_seats").alias("_seats"))
    trips = t.trips
    j = trips.join(seats, trips["vin"] == seats["_vin"], "left")
    return j.select(*[F.when(F.col("_vin").isNotNull(), F.col("_seats")).otherwise(F.col(c)).alias(c)
                      if c == "tickets_available" else F.col(c) for c in trips.columns])


REFRESH_TRIP_CAPACITY_SQL = """
SELECT s.schedule_id, s.route_id, s.vin, s.date_depart, s.time_depart, s.driver_id,
       CASE WHEN v.vin IS NOT NULL THEN v.number_of_seats ELSE s.tickets_available END AS tickets_available
FROM trips s LEFT JOIN vehicles v ON s.vin = v.vin
"""


def retire_vehicle_type_set_default(spark: SparkSession, base_dir: str, retired: str = "trolleybus") -> DataFrame:
    """Vehicles of the retired type pointed at the placeholder type."""
    t = Tables(spark, base_dir)
    removed = spark.createDataFrame([(retired,)], "type string")
    types = spark.createDataFrame([(v,) for v in VEHICLE_TYPES], "type string")
    return delete_set_default(t.vehicles, F.broadcast(removed), "type", PLACEHOLDER_VEHICLE_TYPE,
                              parent_keys=types)


RETIRE_VEHICLE_TYPE_SET_DEFAULT_SQL = """
SELECT vin, model, number_plate, year_of_manufacture, number_of_seats,
       CASE WHEN type = 'trolleybus' THEN 'not set' ELSE type END AS type,
       fuel_type, resource, mileage, decommissioned
FROM vehicles
"""


def delete_tickets_where(spark: SparkSession, base_dir: str, seat_limit: int = 62) -> DataFrame:
    """Tickets without those seated beyond ``seat_limit``; unknown seats stay."""
    k = Tables(spark, base_dir).tickets
    return delete_where(k, F.col("place_number") > F.lit(seat_limit))


DELETE_TICKETS_WHERE_SQL = "SELECT * FROM tickets WHERE NOT coalesce(place_number > 62, false)"


def purge_trips_before(trips: DataFrame, tickets: DataFrame, cutoff: str, out_dir: str) -> tuple[str, str]:
    """Write tickets, then trips, without trips departed before ``cutoff`` and their tickets.

    Returns the paths of the written ``(trips, tickets)``.
    """
    expired = F.col("date_depart") < F.lit(cutoff).cast("date")
    kept_trips, kept_tickets = purge_with_children(trips, "schedule_id", expired, tickets, "schedule_id")
    trips_path, tickets_path = os.path.join(out_dir, "trips"), os.path.join(out_dir, "tickets")
    write_output(kept_tickets, tickets_path)
    write_output(kept_trips, trips_path)
    return trips_path, tickets_path


def purge_departed_trips(spark: SparkSession, base_dir: str, cutoff: str = "2024-07-01") -> DataFrame:
    """Retention: the tickets that remain after removing trips departed before ``cutoff``."""
    t = Tables(spark, base_dir)
    _, tickets_path = purge_trips_before(t.trips, t.tickets, cutoff, output_dir(spark, "purge-departed-trips"))
    return spark.read.parquet(tickets_path)


PURGE_DEPARTED_TRIPS_SQL = """
SELECT * FROM tickets
WHERE schedule_id NOT IN (SELECT schedule_id FROM trips WHERE date_depart < DATE '2024-07-01')
"""


def _delete_unused(parents: DataFrame, retired: str, key: str, trips: DataFrame, name: str, out_dir: str) -> DataFrame:
    """Write ``parents`` without the ``retired`` rows that no trip names; one report row per retired row."""
    uses = trips.groupBy(key).agg(F.count(F.lit(1)).alias("_uses"))
    counted = parents.join(uses, key, "left").withColumn("_uses", F.coalesce("_uses", F.lit(0)))
    write_output(delete_where(counted, F.expr(retired) & (F.col("_uses") == 0)).select(*parents.columns),
                 os.path.join(out_dir, name))
    return counted.where(retired).select(
        F.lit(name).alias("table_name"), F.col(key).cast("string").alias("row_key"),
        F.col("_uses").alias("remaining_trips"), (F.col("_uses") == 0).alias("deleted"))


def clear_out_retired_fleet(spark: SparkSession, base_dir: str, cutoff: str = "2027-07-01") -> DataFrame:
    """Remove trips before ``cutoff`` with their tickets, then inactive routes and decommissioned vehicles.

    Routes and vehicles that a remaining trip names stay. Writes the four
    changed tables; returns each route and vehicle to be deleted, the trips that
    still use it and whether it went.
    """
    t = Tables(spark, base_dir)
    out = output_dir(spark, "clear-out-fleet")
    trips = spark.read.parquet(purge_trips_before(t.trips, t.tickets, cutoff, out)[0])
    return _delete_unused(t.routes, "active = false", "route_id", trips, "routes", out).union(
        _delete_unused(t.vehicles, "decommissioned", "vin", trips, "vehicles", out))


CLEAR_OUT_RETIRED_FLEET_SQL = """
WITH s AS (SELECT * FROM trips WHERE date_depart >= DATE '2027-07-01' OR date_depart IS NULL),
gone AS (
  SELECT 'routes' AS table_name, CAST(route_id AS VARCHAR) AS row_key,
         (SELECT count(*) FROM s WHERE s.route_id = r.route_id) AS remaining_trips
  FROM routes r WHERE NOT active
  UNION ALL
  SELECT 'vehicles', vin, (SELECT count(*) FROM s WHERE s.vin = v.vin) FROM vehicles v WHERE decommissioned)
SELECT *, remaining_trips = 0 AS deleted FROM gone
"""


def rekey_fleet(vehicles: DataFrame, drivers: DataFrame, trips: DataFrame, new_vins: DataFrame,
                new_driver_ids: DataFrame, out_dir: str) -> DataFrame:
    """Carry changed VINs and driver ids (``old_key``, ``new_key``) into the trips.

    Writes ``vehicles``, ``drivers`` and ``trips`` with the new keys below
    ``out_dir``; returns the trips, read back.
    """
    write_output(rekey(vehicles, new_vins, "vin"), os.path.join(out_dir, "vehicles"))
    write_output(rekey(drivers, new_driver_ids, "driver_id"), os.path.join(out_dir, "drivers"))
    changed = cascade_key_update(cascade_key_update(trips, new_vins, "vin"), new_driver_ids, "driver_id")
    return trips.sparkSession.read.parquet(write_output(changed, os.path.join(out_dir, "trips")))


PASSENGER_IDENTITY = ["lastname", "firstname", "passport", "birthday"]


def passenger_survivors(passengers: DataFrame) -> DataFrame:
    """``(pass_id, survivor)`` for every passenger registered more than once under one identity.

    Identity is (lastname, firstname, passport, birthday), all present, text
    compared exactly; the survivor is the group's smallest id. Groups are
    found by aggregation and joined back, so a large group is split across
    tasks rather than gathered in one.
    """
    complete = passengers.dropna(subset=PASSENGER_IDENTITY)
    groups = (complete.groupBy(*PASSENGER_IDENTITY)
              .agg(F.min("pass_id").alias("survivor"), F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1).drop("_n"))
    return complete.join(groups, PASSENGER_IDENTITY).select("pass_id", "survivor")


def merge_passengers(passengers: DataFrame, tickets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(passengers without merged-away rows, tickets repointed to survivors)``."""
    mapping = passenger_survivors(passengers)
    merged_away = mapping.where(F.col("pass_id") != F.col("survivor")).select("pass_id")
    kept = passengers.join(merged_away, "pass_id", "left_anti").select(*passengers.columns)
    j = tickets.join(mapping.withColumnRenamed("pass_id", "_pid"), tickets["pass_id"] == F.col("_pid"), "left")
    repointed = j.select(*[F.coalesce(F.col("survivor"), F.col(c)).alias(c) if c == "pass_id" else F.col(c)
                           for c in tickets.columns])
    return kept, repointed


def merge_duplicate_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets repointed to the surviving id of passengers registered twice; passengers are rewritten."""
    t = Tables(spark, base_dir)
    kept, repointed = merge_passengers(t.passengers, t.tickets)
    out = output_dir(spark, "merge-duplicate-passengers")
    write_output(repointed, os.path.join(out, "tickets"))
    write_output(kept, os.path.join(out, "passengers"))
    return spark.read.parquet(os.path.join(out, "tickets"))


MERGE_DUPLICATE_PASSENGERS_SQL = """
WITH g AS (
  SELECT lastname, firstname, passport, birthday, min(pass_id) AS survivor FROM passengers
  WHERE lastname IS NOT NULL AND firstname IS NOT NULL AND passport IS NOT NULL AND birthday IS NOT NULL
  GROUP BY 1, 2, 3, 4),
m AS (SELECT p.pass_id, g.survivor FROM passengers p JOIN g USING (lastname, firstname, passport, birthday))
SELECT k.ticket_id, k.schedule_id, coalesce(m.survivor, k.pass_id) AS pass_id, k.cost, k.place_number
FROM tickets k LEFT JOIN m ON k.pass_id = m.pass_id
"""


def rename_trip_key_column(spark: SparkSession, base_dir: str, old: str = "schedule_id",
                           new: str = "trip_id") -> DataFrame:
    """The trips table rewritten to a new folder with column ``old`` renamed ``new``."""
    renamed = rename_column(Tables(spark, base_dir).trips, old, new)
    path = os.path.join(output_dir(spark, "rename-trip-key"), "trips")
    write_output(renamed, path)
    return spark.read.parquet(path)


RENAME_TRIP_KEY_COLUMN_SQL = """
SELECT schedule_id AS trip_id, route_id, vin, date_depart, time_depart, driver_id, tickets_available FROM trips
"""


# ------------------------------------------------- parent deletes and re-keys

def route_delete_blockers(requested_routes: DataFrame, trips: DataFrame) -> DataFrame:
    """Requested routes that trips still reference: ``(route_id, referencing_trips)``.

    Deleting them is refused; requested routes without trips may go.
    """
    return blocked_deletes(requested_routes, "route_id", trips, "route_id").withColumnRenamed(
        "referencing", "referencing_trips")


class DanglingReference(RuntimeError):
    """A written child table still references a key that no longer exists."""


def rekey_routes(routes: DataFrame, trips: DataFrame, key_map: DataFrame, out_dir: str) -> DataFrame:
    """Give routes new ids and carry them into the trips (cascade on update).

    ``key_map`` holds ``(old_key, new_key)``, one row per changed route.
    Writes ``out_dir/routes`` and ``out_dir/trips``, checks that no written
    trip names an old id, and returns the written trips.
    """
    spark = routes.sparkSession
    write_output(rekey(routes, key_map, "route_id"), os.path.join(out_dir, "routes"))
    write_output(cascade_key_update(trips, key_map, "route_id"), os.path.join(out_dir, "trips"))
    written = spark.read.parquet(os.path.join(out_dir, "trips"))
    old = key_map.select(F.col("old_key").alias("route_id"))
    if written.join(old, "route_id", "left_semi").limit(1).count():
        raise DanglingReference("a trip still references a re-keyed route id")
    return written


def retire_drivers(drivers: DataFrame, trips: DataFrame, removed: DataFrame, out_dir: str) -> DataFrame:
    """Remove drivers and clear their assignments on trips (on delete set null).

    ``removed`` has one column of driver ids. Writes ``out_dir/trips`` first,
    then ``out_dir/drivers`` without the removed rows; returns the trips.
    """
    spark = drivers.sparkSession
    write_output(delete_set_null(trips, removed, "driver_id"), os.path.join(out_dir, "trips"))
    gone = removed.select(F.col(removed.columns[0]).alias("driver_id"))
    write_output(drivers.join(gone, "driver_id", "left_anti").select(*drivers.columns),
                 os.path.join(out_dir, "drivers"))
    return spark.read.parquet(os.path.join(out_dir, "trips"))


#: Seats are numbered from 1 to this.
MOST_SEATS = 100


def reseat(tickets: DataFrame, trips: DataFrame, out_dir: str) -> DataFrame:
    """Move tickets off seats that are sold twice or don't exist.

    A seat belongs to the smallest ticket id that holds it. The other tickets
    take the trip's free seats in order of their ids, lowest seat first, and lose
    their seat when none is left or the trip doesn't exist. Only as many tickets
    of a trip are ranked as it can have seats, so a trip with very many
    misplaced tickets isn't gathered whole.

    Writes ``out_dir/moves`` and ``out_dir/tickets``, the repaired table with one
    row per ticket. Returns the moves (ticket_id, schedule_id, old_place, new_place).
    """
    spark = tickets.sparkSession
    single = tickets.dropDuplicates(["ticket_id"])
    held = (tickets.where(F.col("place_number").between(1, MOST_SEATS)).groupBy("schedule_id", "place_number")
            .agg(F.min("ticket_id").alias("ticket_id")))
    misplaced = (single.where("place_number IS NOT NULL").join(held.select("ticket_id"), "ticket_id", "left_anti")
                 .select("ticket_id", "schedule_id", F.col("place_number").alias("old_place")))
    misplaced = spark.read.parquet(write_output(misplaced, os.path.join(out_dir, "misplaced")))

    capacity = F.least("tickets_available", F.lit(MOST_SEATS))
    taken = held.groupBy("schedule_id").agg(F.collect_set("place_number").alias("taken"))
    affected = misplaced.select("schedule_id").distinct()
    free = (trips.where("tickets_available > 0").join(affected, "schedule_id", "left_semi")
            .join(taken, "schedule_id", "left")
            .select("schedule_id", F.posexplode(F.array_except(
                F.sequence(F.lit(1), capacity), F.coalesce("taken", F.array().cast("array<int>"))))
                .alias("place", "new_place"))
            .select("schedule_id", (F.col("place") + 1).alias("turn"), "new_place"))
    turn = F.row_number().over(Window.partitionBy("schedule_id").orderBy("ticket_id"))
    seated = (misplaced.withColumn("turn", turn).where(F.col("turn") <= MOST_SEATS)
              .join(free, ["schedule_id", "turn"]).select("ticket_id", "new_place"))
    moves = spark.read.parquet(write_output(
        misplaced.join(seated, "ticket_id", "left").select("ticket_id", "schedule_id", "old_place", "new_place"),
        os.path.join(out_dir, "moves")))

    place = F.when(F.col("old_place").isNull(), F.col("place_number")).otherwise(F.col("new_place"))
    write_output(single.join(moves.drop("schedule_id"), "ticket_id", "left").withColumn("place_number", place)
                 .select(*tickets.columns), os.path.join(out_dir, "tickets"))
    return moves


def repair_double_bookings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The tickets that had to move to another seat, with the old and the new one."""
    t = Tables(spark, base_dir)
    return reseat(t.tickets, t.trips, out_dir or output_dir(spark, "repair-double-bookings"))


REPAIR_DOUBLE_BOOKINGS_SQL = """
WITH k AS (SELECT DISTINCT * FROM tickets),
held AS (SELECT schedule_id, place_number, min(ticket_id) AS ticket_id FROM k WHERE place_number BETWEEN 1 AND 100
         GROUP BY ALL),
movers AS (SELECT *, row_number() OVER (PARTITION BY schedule_id ORDER BY ticket_id) AS turn FROM k
           WHERE place_number IS NOT NULL AND ticket_id NOT IN (SELECT ticket_id FROM held)),
free AS (
  SELECT schedule_id, seat, row_number() OVER (PARTITION BY schedule_id ORDER BY seat) AS turn
  FROM trips JOIN range(1, 101) AS seats(seat) ON seat <= tickets_available
  WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.schedule_id = trips.schedule_id AND h.place_number = seat))
SELECT m.ticket_id, m.schedule_id, m.place_number AS old_place, CAST(f.seat AS INTEGER) AS new_place
FROM movers m LEFT JOIN free f USING (schedule_id, turn)
"""
