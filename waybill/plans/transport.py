"""Bus-transport reports: routes, manifests, occupancy and workloads.

Tickets are the fact table; trips, passengers and the route, vehicle and
driver dimensions join to it. Re-sent ticket copies are identical rows with the
same ``ticket_id``; reports that count tickets reduce to distinct ids first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.durations import MINUTES_PER_DAY, duration_minutes
from waybill.functions.text import full_name
from waybill.sources.tables import Tables


def route_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every route's duration text read as minutes (NULL when unreadable)."""
    r = Tables(spark, base_dir).routes
    return r.select("route_id", "trip_time", duration_minutes("trip_time").alias("trip_minutes"))


DURATION_SQL = r"""
CASE
  WHEN regexp_full_match(trip_time, '([0-9]+) days?') THEN
    CAST(regexp_extract(trip_time, '^([0-9]+)', 1) AS BIGINT) * 1440
  WHEN regexp_full_match(trip_time, '([0-9]+) days? ([0-9]{1,2}):([0-5][0-9])') THEN
    CAST(regexp_extract(trip_time, '^([0-9]+) days? ([0-9]{1,2}):([0-5][0-9])$', 1) AS BIGINT) * 1440
    + CAST(regexp_extract(trip_time, '^([0-9]+) days? ([0-9]{1,2}):([0-5][0-9])$', 2) AS BIGINT) * 60
    + CAST(regexp_extract(trip_time, '^([0-9]+) days? ([0-9]{1,2}):([0-5][0-9])$', 3) AS BIGINT)
  WHEN regexp_full_match(trip_time, '([0-9]{1,2}):([0-5][0-9])') THEN
    CAST(regexp_extract(trip_time, '^([0-9]{1,2}):', 1) AS BIGINT) * 60
    + CAST(regexp_extract(trip_time, ':([0-5][0-9])$', 1) AS BIGINT)
END
"""

ROUTE_DURATIONS_SQL = f"SELECT route_id, trip_time, {DURATION_SQL} AS trip_minutes FROM routes"


def long_routes(spark: SparkSession, base_dir: str, min_minutes: int = MINUTES_PER_DAY) -> DataFrame:
    """Active routes whose readable duration is at least a day."""
    r = Tables(spark, base_dir).routes
    return (r.where(F.col("active").eqNullSafe(True) & (duration_minutes("trip_time") >= min_minutes))
            .select("route_id", "depart", "arrive", "trip_time"))


LONG_ROUTES_SQL = f"""
SELECT route_id, depart, arrive, trip_time FROM routes
WHERE active IS TRUE AND ({DURATION_SQL}) >= 1440
"""


def first_day_not_before(instant: str) -> dt.date:
    """The first calendar day whose midnight is not before ``instant`` (``yyyy-mm-dd[ hh:mm:ss]``)."""
    moment = dt.datetime.fromisoformat(instant)
    day = moment.date()
    return day if moment == dt.datetime.combine(day, dt.time()) else day + dt.timedelta(days=1)


def upcoming_manifest(spark: SparkSession, base_dir: str, as_of: str = "2026-06-01 00:00:00") -> DataFrame:
    """Passenger manifest of trips departing from ``as_of`` on.

    A departure day counts from its midnight, so the filter is a plain date
    comparison that reaches the Parquet scan. The trips left get their route,
    vehicle and driver before tickets are joined, so the many tickets are
    shuffled for trips and passengers only.
    """
    t = Tables(spark, base_dir)
    trips = (t.trips.where(F.col("date_depart") >= F.lit(first_day_not_before(as_of)))
             .select("schedule_id", "route_id", "vin", "driver_id"))
    pax = t.passengers.select("pass_id", full_name("lastname", "firstname", "patronymic").alias("passenger_name"))
    routes = t.routes.select("route_id", "depart", "arrive")
    vehicles = t.vehicles.select("vin", "model", "number_plate")
    drivers = t.drivers.select("driver_id", full_name("lastname", "firstname", "patronymic").alias("driver_name"))
    described = trips.join(routes, "route_id").join(vehicles, "vin").join(drivers, "driver_id")
    return (t.tickets.select("ticket_id", "schedule_id", "pass_id", "place_number")
            .join(described, "schedule_id").join(pax, "pass_id")
            .select("ticket_id", "depart", "arrive", "model", "number_plate", "driver_name", "passenger_name",
                    "place_number"))


UPCOMING_MANIFEST_SQL = """
SELECT k.ticket_id, r.depart, r.arrive, v.model, v.number_plate,
       concat_ws(' ', d.lastname, d.firstname, d.patronymic) AS driver_name,
       concat_ws(' ', p.lastname, p.firstname, p.patronymic) AS passenger_name, k.place_number
FROM tickets k
JOIN trips s ON k.schedule_id = s.schedule_id
JOIN passengers p ON k.pass_id = p.pass_id
JOIN routes r ON s.route_id = r.route_id
JOIN vehicles v ON s.vin = v.vin
JOIN drivers d ON s.driver_id = d.driver_id
WHERE CAST(s.date_depart AS TIMESTAMP) >= TIMESTAMP '2026-06-01 00:00:00'
"""


def routes_without_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routes that no trip uses (inactive ones included)."""
    t = Tables(spark, base_dir)
    used = t.trips.select("route_id").distinct()
    return t.routes.join(used, "route_id", "left_anti").select("route_id", "depart", "arrive", "active")


ROUTES_WITHOUT_TRIPS_SQL = """
SELECT route_id, depart, arrive, active FROM routes r
WHERE NOT EXISTS (SELECT 1 FROM trips s WHERE s.route_id = r.route_id)
"""


def distinct_tickets(tickets: DataFrame) -> DataFrame:
    """One row per ``ticket_id``; re-sent copies are identical, so any copy stands for all."""
    return tickets.dropDuplicates(["ticket_id"])


def trip_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct tickets sold per trip against its available tickets."""
    t = Tables(spark, base_dir)
    sold = (t.tickets.select("schedule_id", "ticket_id").distinct()
            .groupBy("schedule_id").agg(F.count(F.lit(1)).alias("tickets_sold")))
    avail = F.col("tickets_available")
    n = F.coalesce("tickets_sold", F.lit(0)).cast("bigint")
    return (t.trips.select("schedule_id", "tickets_available").join(sold, "schedule_id", "left")
            .select("schedule_id", n.alias("tickets_sold"), "tickets_available",
                    F.when(avail > 0, n.cast("double") / avail).alias("load_factor")))


TRIP_OCCUPANCY_SQL = """
WITH sold AS (SELECT schedule_id, count(DISTINCT ticket_id) AS n FROM tickets GROUP BY schedule_id)
SELECT s.schedule_id, coalesce(n, 0) AS tickets_sold, s.tickets_available,
       CASE WHEN s.tickets_available > 0 THEN coalesce(n, 0) / s.tickets_available END AS load_factor
FROM trips s LEFT JOIN sold USING (schedule_id)
"""


def passenger_travel_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per passenger with tickets: trips taken, money spent, first and last departure."""
    t = Tables(spark, base_dir)
    tickets = distinct_tickets(t.tickets.select("ticket_id", "schedule_id", "pass_id", "cost"))
    trips = t.trips.select("schedule_id", "date_depart", F.lit(True).alias("matched"))
    per_pass = (tickets.join(trips, "schedule_id", "left")
                .groupBy("pass_id")
                .agg(F.count_distinct(F.when(F.col("matched"), F.col("schedule_id"))).alias("trips_taken"),
                     F.sum("cost").cast("decimal(19,2)").alias("total_cost"),
                     F.min("date_depart").alias("first_departure"),
                     F.max("date_depart").alias("last_departure")))
    return per_pass.join(t.passengers.select("pass_id"), "pass_id", "left_semi").select(
        "pass_id", "trips_taken", "total_cost", "first_departure", "last_departure")


PASSENGER_TRAVEL_HISTORY_SQL = """
WITH k AS (SELECT DISTINCT ON (ticket_id) ticket_id, schedule_id, pass_id, cost FROM tickets)
SELECT k.pass_id, count(DISTINCT s.schedule_id) AS trips_taken, CAST(sum(k.cost) AS DECIMAL(19,2)) AS total_cost,
       min(s.date_depart) AS first_departure, max(s.date_depart) AS last_departure
FROM k LEFT JOIN trips s ON k.schedule_id = s.schedule_id
WHERE k.pass_id IN (SELECT pass_id FROM passengers)
GROUP BY k.pass_id
"""


def driver_monthly_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips and distinct vehicles per known driver and calendar month."""
    t = Tables(spark, base_dir)
    return (t.trips.join(t.drivers.select("driver_id"), "driver_id", "left_semi")
            .groupBy("driver_id", F.trunc("date_depart", "month").cast("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"), F.count_distinct("vin").alias("vehicles")))


DRIVER_MONTHLY_WORKLOAD_SQL = """
SELECT driver_id, CAST(date_trunc('month', date_depart) AS DATE) AS month, count(*) AS trips,
       count(DISTINCT vin) AS vehicles
FROM trips WHERE driver_id IN (SELECT driver_id FROM drivers)
GROUP BY 1, 2
"""


def route_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct tickets and revenue per route and departure month, for tickets on existing trips.

    Tickets are reduced to one row per id and summed per trip before the
    join, so the join and the final grouping see one row per trip.
    """
    t = Tables(spark, base_dir)
    per_trip = (distinct_tickets(t.tickets.select("ticket_id", "schedule_id", "cost"))
                .groupBy("schedule_id").agg(F.count(F.lit(1)).alias("n"), F.sum("cost").alias("c")))
    trips = t.trips.select("schedule_id", "route_id", F.trunc("date_depart", "month").cast("date").alias("month"))
    return (per_trip.join(trips, "schedule_id").groupBy("route_id", "month")
            .agg(F.sum("n").cast("bigint").alias("tickets"), F.sum("c").cast("decimal(19,2)").alias("revenue")))


ROUTE_REVENUE_SQL = """
WITH k AS (SELECT DISTINCT ON (ticket_id) ticket_id, schedule_id, cost FROM tickets)
SELECT s.route_id, CAST(date_trunc('month', s.date_depart) AS DATE) AS month, count(*) AS tickets,
       CAST(sum(k.cost) AS DECIMAL(19,2)) AS revenue
FROM k JOIN trips s ON s.schedule_id = k.schedule_id
GROUP BY 1, 2
"""


def register_transport_views(spark: SparkSession, base_dir: str, as_of: str = "2026-06-01 00:00:00") -> None:
    """Register ``long_routes`` and ``upcoming_manifest`` as temporary views over the tables of ``base_dir``."""
    long_routes(spark, base_dir).createOrReplaceTempView("long_routes")
    upcoming_manifest(spark, base_dir, as_of).createOrReplaceTempView("upcoming_manifest")


def vehicle_utilisation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vehicle and departure month: trips, seats offered (its seat count per trip) and distinct tickets sold."""
    t = Tables(spark, base_dir)
    sold = (t.tickets.select("schedule_id", "ticket_id").distinct()
            .groupBy("schedule_id").agg(F.count(F.lit(1)).alias("sold")))
    trips = t.trips.select("schedule_id", "vin", F.trunc("date_depart", "month").cast("date").alias("month"))
    seats = t.vehicles.select("vin", "number_of_seats")
    return (trips.join(sold, "schedule_id", "left").join(seats, "vin")
            .groupBy("vin", "month")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("number_of_seats").cast("bigint").alias("seats_offered"),
                 F.coalesce(F.sum("sold"), F.lit(0)).cast("bigint").alias("tickets_sold")))


VEHICLE_UTILISATION_SQL = """
WITH sold AS (SELECT schedule_id, count(DISTINCT ticket_id) AS sold FROM tickets GROUP BY schedule_id)
SELECT s.vin, CAST(date_trunc('month', s.date_depart) AS DATE) AS month, count(*) AS trips,
       CAST(sum(v.number_of_seats) AS BIGINT) AS seats_offered, CAST(coalesce(sum(sold.sold), 0) AS BIGINT) AS tickets_sold
FROM trips s JOIN vehicles v ON v.vin = s.vin LEFT JOIN sold ON sold.schedule_id = s.schedule_id
GROUP BY 1, 2
"""


def seat_double_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seats sold more than once on a trip: distinct tickets and passengers per (trip, seat).

    Re-sent copies of one ticket are one sale; tickets without a seat number
    are left out. A working list for the ticket office.
    """
    k = Tables(spark, base_dir).tickets
    sales = k.where(F.col("place_number").isNotNull()).select("schedule_id", "place_number", "ticket_id",
                                                              "pass_id").distinct()
    return (sales.groupBy("schedule_id", "place_number")
            .agg(F.count(F.lit(1)).alias("tickets"), F.count_distinct("pass_id").alias("passengers"),
                 F.min("ticket_id").alias("first_ticket_id"), F.max("ticket_id").alias("last_ticket_id"))
            .where(F.col("tickets") > 1))


SEAT_DOUBLE_BOOKINGS_SQL = """
WITH s AS (SELECT DISTINCT schedule_id, place_number, ticket_id, pass_id FROM tickets WHERE place_number IS NOT NULL)
SELECT schedule_id, place_number, count(*) AS tickets, count(DISTINCT pass_id) AS passengers,
       min(ticket_id) AS first_ticket_id, max(ticket_id) AS last_ticket_id
FROM s GROUP BY schedule_id, place_number HAVING count(*) > 1
"""


def passport_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Document numbers held by more than one identity across passengers and drivers.

    An identity is (lastname, firstname, birthday), NULL parts compared as
    values; the same person registered as passenger and driver is one
    identity. ``holders`` counts the rows carrying the number.
    """
    t = Tables(spark, base_dir)
    cols = ["passport", "lastname", "firstname", "birthday"]
    people = t.passengers.select(*cols).unionByName(t.drivers.select(*cols)).where(F.col("passport").isNotNull())
    return (people.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
            .groupBy("passport").agg(F.sum("rows").alias("holders"), F.count(F.lit(1)).alias("identities"))
            .where(F.col("identities") > 1))


PASSPORT_CONFLICTS_SQL = """
WITH people AS (
  SELECT passport, lastname, firstname, birthday FROM passengers WHERE passport IS NOT NULL
  UNION ALL SELECT passport, lastname, firstname, birthday FROM drivers WHERE passport IS NOT NULL),
ids AS (SELECT passport, count(*) AS identities FROM (SELECT DISTINCT * FROM people) GROUP BY passport)
SELECT i.passport, h.holders, i.identities
FROM ids i JOIN (SELECT passport, count(*) AS holders FROM people GROUP BY passport) h USING (passport)
WHERE i.identities > 1
"""


def implausible_route_speeds(spark: SparkSession, base_dir: str, min_kmh: float = 5.0,
                             max_kmh: float = 120.0) -> DataFrame:
    """Routes whose distance and readable duration imply an average speed outside ``[min_kmh, max_kmh]``.

    Only routes with a positive distance and a positive readable duration are judged.
    """
    r = Tables(spark, base_dir).routes
    minutes = duration_minutes("trip_time")
    judged = r.select("route_id", "depart", "arrive", "distance", "trip_time", minutes.alias("trip_minutes")).where(
        (F.col("distance") > 0) & (F.col("trip_minutes") > 0))
    speed = F.col("distance").cast("double") * 60 / F.col("trip_minutes")
    return (judged.withColumn("speed_kmh", speed)
            .where((F.col("speed_kmh") < min_kmh) | (F.col("speed_kmh") > max_kmh)))


IMPLAUSIBLE_ROUTE_SPEEDS_SQL = f"""
WITH j AS (SELECT route_id, depart, arrive, distance, trip_time, ({DURATION_SQL}) AS trip_minutes FROM routes)
SELECT *, CAST(distance AS DOUBLE) * 60 / trip_minutes AS speed_kmh FROM j
WHERE distance > 0 AND trip_minutes > 0
  AND (CAST(distance AS DOUBLE) * 60 / trip_minutes < 5.0 OR CAST(distance AS DOUBLE) * 60 / trip_minutes > 120.0)
"""
