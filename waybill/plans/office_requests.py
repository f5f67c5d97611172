"""A day of the ticket office: what its staff asked for, carried out together.

Requests name towns, plates and documents, not ids. Cancellations come first,
so that their seats are free; then trips are saved, drivers set and tickets
sold. A request that names nothing, or would break a rule of the schema, changes
nothing and is returned with the reason; of those that compete, the one with the
smaller ``request_id`` is carried out. All tables change at the same moment, and
only months with changed trips are rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.changes import assign_ids, lookup_unique
from waybill.operators.claims import first_come
from waybill.plans.loading import resolve_ticket_requests
from waybill.plans.requests import DEPARTURE, DRIVER, PASSENGER, ROUTE, resolve_trips
from waybill.session import cut_lineage, output_dir
from waybill.sources.published import TableFolder, publish_tables
from waybill.sources.tables import Tables
from waybill.sources.writes import write_output

OK = "status = 'ok'"


def _refuse(requests: DataFrame, losers: DataFrame, key: list[str], reason: str) -> DataFrame:
    """Give ``reason`` to requests that were ok until now and have a ``key`` among the ``losers``."""
    marked = requests.join(losers.select(*key).distinct().withColumn("_out", F.lit(True)), key, "left")
    return marked.withColumn("status", F.when(F.expr(OK) & F.col("_out"), reason).otherwise(F.col("status"))).drop("_out")


def _require(requests: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Give ``reason`` to requests that were ok until now and don't meet the condition; NULL doesn't meet it."""
    return requests.withColumn("status", F.when(F.expr(OK) & ~F.coalesce(condition, F.lit(False)), reason).otherwise(F.col("status")))


def cancel_tickets(requests: DataFrame, tickets: DataFrame) -> DataFrame:
    """Each request with ``status`` ok if its ticket exists, else no_ticket."""
    known = tickets.select("ticket_id").join(requests.select("ticket_id"), "ticket_id", "left_semi").distinct()
    return requests.select("request_id", "ticket_id").join(known.withColumn("_known", F.lit(True)), "ticket_id", "left").select(
        "request_id", "ticket_id", F.when(F.col("_known"), "ok").otherwise("no_ticket").alias("status"))


def save_trips(requests: DataFrame, routes: DataFrame, vehicles: DataFrame, drivers: DataFrame, trips: DataFrame,
               last_id: int) -> DataFrame:
    """Each requested trip with its ids and status; new trips are numbered after ``last_id``.

    A vehicle leaves once at a time. A trip moved to another departure frees its
    old one, unless the move is itself refused, which is followed up until
    nothing changes. Reasons beside those of :func:`resolve_trips`: no_trip (to
    replace), no_departure, bad_capacity, overruled (by a later request for the
    same trip) and vehicle_taken.
    """
    r = resolve_trips(requests, routes, vehicles, drivers)
    known = trips.select("schedule_id", F.struct(*DEPARTURE).alias("_old")).join(
        r.select("schedule_id"), "schedule_id", "left_semi")
    r = r.join(known.groupBy("schedule_id").agg(F.min("_old").alias("_old")), "schedule_id", "left")
    r = _require(r, F.col("schedule_id").isNull() | F.col("_old").isNotNull(), "no_trip")
    r = _require(r, F.col("date_depart").isNotNull() & F.col("time_depart").isNotNull(), "no_departure")
    r = cut_lineage(_require(r, F.col("tickets_available").between(0, 100), "bad_capacity"))
    last = r.where(OK).dropna(subset=["schedule_id"]).groupBy("schedule_id").agg(F.max("request_id").alias("request_id"))
    r = _refuse(r, r.where(OK).dropna(subset=["schedule_id"]).join(last, "request_id", "left_anti"), ["request_id"], "overruled")
    # A trip that keeps its departure comes before those that would like to have it.
    r = cut_lineage(r.withColumn("_turn", F.struct(~F.coalesce(F.col("_old") == F.struct(*DEPARTURE), F.lit(False)),
                                                   F.col("request_id"))))
    first = r.where(OK).groupBy(*DEPARTURE).agg(F.min("_turn").alias("_turn")).select("_turn.request_id")
    r = cut_lineage(_refuse(r, r.where(OK).join(first, "request_id", "left_anti"), ["request_id"], "vehicle_taken"))
    standing = cut_lineage(trips.select("schedule_id", *DEPARTURE).join(r.where(OK).select(*DEPARTURE), DEPARTURE, "left_semi"))
    while True:
        kept = standing.join(r.where(OK).select("schedule_id"), "schedule_id", "left_anti")
        if not r.where(OK).join(kept, DEPARTURE, "left_semi").limit(1).count():
            break
        r = cut_lineage(_refuse(r, kept, DEPARTURE, "vehicle_taken"))
    r = r.drop("_old", "_turn")
    new = F.expr(OK) & F.col("schedule_id").isNull()
    numbered = assign_ids(r.where(new).drop("schedule_id"), [F.col("request_id")], "schedule_id", last_id)
    return r.where(~new).unionByName(numbered)


def name_drivers(requests: DataFrame, vehicles: DataFrame, drivers: DataFrame, trips: DataFrame) -> DataFrame:
    """One row per request and trip of ``trips`` (schedule_id and departure) that gets its driver.

    Reasons for refusal: no_vehicle, ambiguous_vehicle, no_driver,
    ambiguous_driver, no_trip and overruled (by a later request).
    """
    r = lookup_unique(requests.select("request_id", "number_plate", "date_depart", "time_depart", *DRIVER),
                      vehicles, ["number_plate"], "vin", "vin", "_vehicles")
    r = lookup_unique(r, drivers, DRIVER, "driver_id", "driver_id", "_drivers")
    status = (F.when(F.col("_vehicles") == 0, "no_vehicle").when(F.col("_vehicles") > 1, "ambiguous_vehicle")
              .when(F.col("_drivers") == 0, "no_driver").when(F.col("_drivers") > 1, "ambiguous_driver").otherwise("ok"))
    r = r.select("request_id", "driver_id", *DEPARTURE, status.alias("status")).join(trips, DEPARTURE, "left")
    r = cut_lineage(_require(r, F.col("schedule_id").isNotNull(), "no_trip"))
    last = r.where(OK).groupBy(*DEPARTURE).agg(F.max("request_id").alias("request_id"))
    return cut_lineage(_refuse(r, r.where(OK).join(last, "request_id", "left_anti"), ["request_id"], "overruled"))


def sell(requests: DataFrame, passengers: DataFrame, trips: DataFrame, routes: DataFrame, tickets: DataFrame,
         last_id: int) -> DataFrame:
    """Each ticket request with its ids and status; new tickets are numbered after ``last_id``.

    Reasons beside those of :func:`resolve_ticket_requests`: bad_cost, bad_seat,
    and taken, if the seat is sold or the passenger has a ticket for the trip.
    """
    r = resolve_ticket_requests(requests.select("request_id", *PASSENGER, *ROUTE, "date_depart", "time_depart", "cost",
                                                "place_number"), passengers, trips, routes)
    r = _require(r, F.col("cost") >= 0, "bad_cost")
    r = _require(r, F.col("place_number").isNull() | F.col("place_number").between(1, 100), "bad_seat")
    r = cut_lineage(r.select("request_id", "schedule_id", "pass_id", "cost", "place_number", "status"))
    seat, person = ["schedule_id", "place_number"], ["schedule_id", "pass_id"]
    sold = tickets.select("schedule_id", "pass_id", "place_number").join(r.where(OK).select("schedule_id"), "schedule_id", "left_semi")
    sold = cut_lineage(sold)
    r = cut_lineage(_refuse(_refuse(r, sold, seat, "taken"), sold, person, "taken"))
    met = first_come(r.where(OK).select("request_id", "schedule_id", "pass_id", "place_number"), "request_id", [seat, person])
    r = cut_lineage(_refuse(r, r.where(OK).join(met, "request_id", "left_anti"), ["request_id"], "taken"))
    numbered = assign_ids(r.where(OK), [F.col("request_id")], "ticket_id", last_id)
    return r.where(~F.expr(OK)).withColumn("ticket_id", F.lit(None).cast("bigint")).unionByName(numbered)


def carry_out(folder: TableFolder, t: Tables, requests: DataFrame, out_dir: str) -> DataFrame:
    """Carry out a day's ``requests`` on the trips and tickets published in ``folder``.

    ``t`` gives the routes, vehicles, drivers and passengers. Returns one row per
    request: ``request_id, kind, status, schedule_id, ticket_id``, with the trip
    and ticket that it changed; an unknown kind has the status unknown_kind. The
    same rows are written to ``out_dir``.
    """
    of_kind = {kind: requests.where(F.col("kind") == kind)
               for kind in ("cancel_ticket", "save_trip", "set_driver", "sell_ticket")}
    with folder.change() as change:
        trips, tickets = change.read("trips"), change.read("tickets")
        used = tickets.agg(F.max("ticket_id").alias("ticket"), F.max("schedule_id").alias("trip")).first()
        last_trip = trips.select("schedule_id").union(requests.select("schedule_id")).agg(F.max("schedule_id")).first()[0]

        cancelled = cut_lineage(cancel_tickets(of_kind["cancel_ticket"], tickets))
        left = tickets.join(cancelled.where(OK), "ticket_id", "left_anti")

        saved = cut_lineage(save_trips(of_kind["save_trip"], t.routes, t.vehicles, t.drivers, trips,
                                       max(used.trip or 0, last_trip or 0)))
        rows = saved.where(OK).select(*trips.columns)
        after = trips.join(rows.select("schedule_id"), "schedule_id", "left_anti").unionByName(rows)

        driven = name_drivers(of_kind["set_driver"], t.vehicles, t.drivers, after.select("schedule_id", *DEPARTURE))
        named = driven.where(OK).select("schedule_id", F.col("driver_id").alias("_driver"))
        with_driver = after.join(named, "schedule_id").select(
            *[F.col("_driver").alias(c) if c == "driver_id" else c for c in trips.columns])
        changed = cut_lineage(rows.join(named, "schedule_id", "left_anti").unionByName(with_driver))

        asked = sell(of_kind["sell_ticket"], t.passengers, after, t.routes, left, used.ticket or 0)
        asked = cut_lineage(asked)
        sold = asked.where(OK).select(*tickets.columns)

        change.merge("trips", changed, "schedule_id")
        if cancelled.where(OK).limit(1).count():
            change.replace("tickets", left.unionByName(sold))
        else:
            change.add("tickets", sold)

    none = F.lit(None).cast("bigint")
    known = [cancelled.select("request_id", "status", none.alias("schedule_id"), "ticket_id"),
             saved.select("request_id", "status", "schedule_id", none.alias("ticket_id")),
             driven.groupBy("request_id").agg(F.min("status").alias("status"), F.min("schedule_id").alias("schedule_id"),
                                              F.min(none).alias("ticket_id")),
             asked.select("request_id", "status", "schedule_id", "ticket_id")]
    outcomes = known[0].unionByName(known[1]).unionByName(known[2]).unionByName(known[3])
    done = F.col("status") == "ok"
    every = requests.select("request_id", "kind").join(outcomes, "request_id", "left").select(
        "request_id", "kind", F.coalesce("status", F.lit("unknown_kind")).alias("status"),
        F.when(done, F.col("schedule_id")).alias("schedule_id"), F.when(done, F.col("ticket_id")).alias("ticket_id"))
    return requests.sparkSession.read.parquet(write_output(every, out_dir))


def ticket_office_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """What became of each of the day's requests, once all of them are carried out."""
    t = Tables(spark, base_dir)
    out = output_dir(spark, "ticket-office-day")
    folder = publish_tables(spark, base_dir, f"{out}/tables", ["trips", "tickets"])
    return carry_out(folder, t, t.office_requests, f"{out}/outcomes")


def office_day_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trips and tickets that the day added, removed or changed: ``table_name, row_id, change``."""
    t = Tables(spark, base_dir)
    out = output_dir(spark, "office-day-changes")
    folder = publish_tables(spark, base_dir, f"{out}/tables", ["trips", "tickets"])
    before = folder.version()
    carry_out(folder, t, t.office_requests, f"{out}/outcomes")
    trips, tickets = (folder.changed_rows(name, [key], before).select(F.lit(name).alias("table_name"), F.col(key).alias("row_id"), "change")
                      for name, key in (("trips", "schedule_id"), ("tickets", "ticket_id")))
    return trips.unionByName(tickets.distinct())
