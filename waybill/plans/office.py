"""A ticket office's day of changes, applied together under the schema's rules.

The day adds trips (new ids), fills missing drivers from requests naming them,
upserts corrected trips, sells tickets named by natural keys and deletes
tickets. The changed tables are then audited with every rule of the schema
and compared with the audit of the tables before the day: the day is
written only when it introduces no new violation, so a bad change leaves
the stored tables as they were. Findings that existed before the day (raw
data is not clean) do not block it.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.changes import insert_rows, upsert
from waybill.plans.audits import CURRENT_YEAR, PRIMARY_KEYS, scoped_findings
from waybill.plans.loading import TRIP_ID_ORDER, append_with_new_ids, assign_drivers_by_name, resolve_ticket_requests
from waybill.session import cut_lineage
from waybill.sources.tables import Tables
from waybill.sources.writes import write_output


@dataclass
class OfficeDay:
    """The day's changes.

    ``new_trips``: trips rows without ``schedule_id``; ``driver_requests``:
    ``schedule_id`` plus the driver's (lastname, firstname,
    drivers_license_category); ``trip_updates``: full trips rows to upsert;
    ``ticket_requests``: ``request_id``, the passenger's (lastname,
    firstname, passport), the trip's (depart, arrive, distance, date_depart,
    time_depart), ``cost`` and ``place_number``; ``ticket_deletions``: one
    column of ticket ids.
    """

    new_trips: DataFrame
    driver_requests: DataFrame
    trip_updates: DataFrame
    ticket_requests: DataFrame
    ticket_deletions: DataFrame


def _same_keys(t: Tables, scope: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows of the earlier tables that share a primary key with the scoped rows."""
    return {name: t[name].join(rows.select(PRIMARY_KEYS[name]).distinct(), PRIMARY_KEYS[name], "left_semi")
            for name, rows in scope.items()}


def run_office_day(t: Tables, day: OfficeDay, out_dir: str, current_year: int = CURRENT_YEAR) -> DataFrame:
    """Apply ``day`` to the tables in ``t``; write trips and tickets to ``out_dir`` if no rule breaks anew.

    New trip ids start after every trip id in use, including those that
    tickets reference without a trip, so no orphan ticket joins a new trip.

    Returns one row per changed table: ``table_name, rows_before, rows_after,
    new_findings, status`` (``applied`` or ``rejected``). Resolved and
    rejected ticket requests and any new findings are written beside.
    """
    spark = t.spark
    trips0, tickets0 = t.trips, t.tickets
    added = append_with_new_ids(trips0, day.new_trips, "schedule_id", TRIP_ID_ORDER,
                                also_taken=tickets0.select("schedule_id"))
    trips = insert_rows(trips0, added)
    # Drivers come last: an update carries the driver its trip had before.
    trips = upsert(trips, day.trip_updates, ["schedule_id"])
    trips = cut_lineage(assign_drivers_by_name(trips, t.drivers, day.driver_requests))

    resolved = cut_lineage(resolve_ticket_requests(day.ticket_requests, t.passengers, trips, t.routes))
    sales = resolved.where(F.col("status") == "ok").select("request_id", "schedule_id", "pass_id", "cost",
                                                          "place_number")
    sold = append_with_new_ids(tickets0, sales, "ticket_id", ["request_id"])
    gone = day.ticket_deletions.select(F.col(day.ticket_deletions.columns[0]).alias("ticket_id")).distinct()
    tickets = cut_lineage(insert_rows(tickets0, sold).join(gone, "ticket_id", "left_anti").select(*tickets0.columns))

    after = Tables.of(spark, routes=t.routes, vehicles=t.vehicles, drivers=t.drivers, passengers=t.passengers,
                      trips=trips, tickets=tickets)
    touched_trips = (added.select("schedule_id").union(day.driver_requests.select("schedule_id"))
                     .union(day.trip_updates.select("schedule_id")).distinct())
    scope = {"trips": cut_lineage(trips.join(touched_trips, "schedule_id", "left_semi")),
             "tickets": cut_lineage(tickets.join(sold.select("ticket_id"), "ticket_id", "left_semi"))}
    new_findings = cut_lineage(scoped_findings(after, scope, current_year)
                               .subtract(scoped_findings(t, _same_keys(t, scope), current_year)))
    counts = {r.table_name: r["count"] for r in new_findings.groupBy("table_name").count().collect()}
    applied = not counts

    write_output(resolved.where(F.col("status") != "ok"), os.path.join(out_dir, "rejected_requests"))
    write_output(new_findings, os.path.join(out_dir, "new_findings"))
    if applied:
        write_output(trips, os.path.join(out_dir, "trips"))
        write_output(tickets, os.path.join(out_dir, "tickets"))
    status = "applied" if applied else "rejected"
    rows = [("trips", trips0.count(), trips.count(), counts.get("trips", 0), status),
            ("tickets", tickets0.count(), tickets.count(), counts.get("tickets", 0), status)]
    return spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_after bigint, new_findings bigint, status string")
