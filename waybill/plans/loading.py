"""Loading new facts into the transport tables.

New trips receive consecutive surrogate ids after the current largest id;
ticket sales and driver assignments arrive named by natural keys (documents,
names, route endpoints and departure time) and are resolved to ids by joins
against grouped dimensions, so a name held by several rows is reported as
ambiguous instead of silently picking one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.changes import assign_ids, insert_rows, lookup_unique, require_unique
from waybill.sources.writes import write_output

TRIP_ID_ORDER = ["date_depart", "time_depart", "vin", "route_id", "driver_id", "tickets_available"]

PASSENGER_NATURAL_KEY = ["lastname", "firstname", "passport"]
TRIP_NATURAL_KEY = ["depart", "arrive", "distance", "date_depart", "time_depart"]
DRIVER_NATURAL_KEY = ["lastname", "firstname", "drivers_license_category"]


def append_with_new_ids(existing: DataFrame, incoming: DataFrame, id_column: str, order_by: list[str],
                        out_path: str | None = None, also_taken: DataFrame | None = None) -> DataFrame:
    """Give ``incoming`` rows ids after the largest existing id, in ``order_by`` order (NULLs first).

    ``also_taken`` (one column) lists further ids already in use, such as
    references held by other tables, so a new row never adopts them.
    Returns the new rows in the existing table's column order. With
    ``out_path``, the existing rows and the new rows are written there
    together as the appended table.
    """
    taken = existing.select(id_column)
    if also_taken is not None:
        taken = taken.union(also_taken.select(F.col(also_taken.columns[0]).alias(id_column)))
    start = taken.agg(F.max(id_column))
    numbered = assign_ids(incoming.drop(id_column) if id_column in incoming.columns else incoming,
                          [F.col(c).asc_nulls_first() for c in order_by], id_column, start)
    new_rows = numbered.select(*existing.columns)
    if out_path:
        write_output(insert_rows(existing, new_rows), out_path)
    return new_rows


def assign_drivers_by_name(trips: DataFrame, drivers: DataFrame, requests: DataFrame,
                           unresolved_path: str | None = None) -> DataFrame:
    """Fill missing trip drivers from requests naming the driver.

    ``requests`` has ``schedule_id`` and the driver's (lastname, firstname,
    drivers_license_category). A request resolves when exactly one driver
    matches all three exactly; only trips without a driver are changed.
    Unresolved requests are written with their match count.
    """
    require_unique(requests.where(F.col("schedule_id").isNotNull()), ["schedule_id"], "driver requests")
    resolved = lookup_unique(requests, drivers, DRIVER_NATURAL_KEY, "driver_id", "new_driver", "matches")
    if unresolved_path:
        write_output(resolved.where(F.col("new_driver").isNull()), unresolved_path)
    fills = resolved.where(F.col("new_driver").isNotNull()).select(
        F.col("schedule_id").alias("_sid"), "new_driver")
    j = trips.join(fills, trips["schedule_id"] == fills["_sid"], "left")
    return j.select(*[F.when(F.col(c).isNull() & F.col("new_driver").isNotNull(), F.col("new_driver"))
                      .otherwise(F.col(c)).alias(c) if c == "driver_id" else F.col(c) for c in trips.columns])


def resolve_ticket_requests(requests: DataFrame, passengers: DataFrame, trips: DataFrame,
                            routes: DataFrame) -> DataFrame:
    """Resolve ticket requests named by natural keys to passenger and trip ids.

    ``requests``: ``request_id`` plus the passenger's (lastname, firstname,
    passport) and the trip's (depart, arrive, distance, date_depart,
    time_depart). Adds ``pass_id``, ``schedule_id`` (the id when exactly
    one row matches, else NULL) and ``status``: the first of no_passenger,
    ambiguous_passenger, no_trip, ambiguous_trip that applies, else ok.
    """
    trip_keys = trips.select("schedule_id", "route_id", "date_depart", "time_depart").join(
        routes.select("route_id", "depart", "arrive", "distance"), "route_id")
    r = lookup_unique(requests, passengers, PASSENGER_NATURAL_KEY, "pass_id", "pass_id", "_pass_matches")
    r = lookup_unique(r, trip_keys, TRIP_NATURAL_KEY, "schedule_id", "schedule_id", "_trip_matches")
    status = (F.when(F.col("_pass_matches") == 0, F.lit("no_passenger"))
              .when(F.col("_pass_matches") > 1, F.lit("ambiguous_passenger"))
              .when(F.col("_trip_matches") == 0, F.lit("no_trip"))
              .when(F.col("_trip_matches") > 1, F.lit("ambiguous_trip"))
              .otherwise(F.lit("ok")))
    return r.withColumn("status", status).drop("_pass_matches", "_trip_matches")


def sell_tickets(requests: DataFrame, passengers: DataFrame, trips: DataFrame, routes: DataFrame,
                 tickets: DataFrame, out_dir: str) -> DataFrame:
    """Resolve ticket requests, append the resolved ones as tickets with new ids, keep the rest.

    Requests also carry ``cost`` and ``place_number``. Writes
    ``out_dir/tickets`` (existing tickets plus the sales) and
    ``out_dir/rejected`` (unresolved requests with their status). Returns
    ``(request_id, pass_id, schedule_id, status)``, read back from storage.

    Requests are resolved once and stored in ``out_dir/resolved``, where those
    that are ok no longer need their natural keys. If ids repeat there, the
    sales are refused before tickets or rejected requests are written.
    """
    resolved_path = os.path.join(out_dir, "resolved")
    found = resolve_ticket_requests(requests, passengers, trips, routes)
    names = PASSENGER_NATURAL_KEY + TRIP_NATURAL_KEY
    write_output(found.withColumns({c: F.when(F.col("status") != "ok", F.col(c)) for c in names}), resolved_path)
    resolved = requests.sparkSession.read.parquet(resolved_path)
    require_unique(resolved.select("request_id"), ["request_id"], "ticket requests")
    write_output(resolved.where(F.col("status") != "ok"), os.path.join(out_dir, "rejected"))
    sales = resolved.where(F.col("status") == "ok").select("request_id", "schedule_id", "pass_id", "cost",
                                                          "place_number")
    append_with_new_ids(tickets, sales, "ticket_id", ["request_id"], os.path.join(out_dir, "tickets"))
    return resolved.select("request_id", "pass_id", "schedule_id", "status")
