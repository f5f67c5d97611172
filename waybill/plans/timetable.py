"""Trips in time: clashing bookings, earliest arrivals, how many are under way at once, and repeated timetables.

A trip is under way from its departure until its route's duration has passed.
Trips whose departure time or duration is unreadable, or whose route does not
exist, are left out. Times are kept as seconds since 1970-01-01.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.durations import duration_minutes
from waybill.operators.changes import assign_ids
from waybill.plans.transport import DURATION_SQL
from waybill.session import cut_lineage, output_dir
from waybill.sources.published import TableFolder, publish_tables
from waybill.sources.tables import Tables

DAY = 86_400
#: Last second of the year 9999; a trip that ends later arrives at no date that can be stored.
LAST_SECOND = 253_402_300_799

TIME_PATTERN = r"\A(\d|[01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d))?\z"


def departure_seconds(date: str, time: str) -> Column:
    """The second at which a trip departs, NULL if ``time`` is not H:MM or HH:MM with optional seconds."""
    hours, minutes, seconds = (F.regexp_extract(time, TIME_PATTERN, n).try_cast("bigint") for n in (1, 2, 3))
    clock = hours * 3600 + minutes * 60 + F.coalesce(seconds, F.lit(0))
    return F.unix_date(date).cast("bigint") * DAY + clock


def under_way(trips: DataFrame, routes: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of trips and routes with the seconds at which each trip ``starts`` and ``ends``."""
    length = F.try_multiply(duration_minutes("trip_time"), F.lit(60).cast("bigint"))
    timed = trips.withColumn("starts", departure_seconds("date_depart", "time_depart")).where("starts IS NOT NULL")
    return (timed.join(routes.withColumn("length", length).where("length IS NOT NULL"), "route_id")
            .select(*columns, "starts", F.try_add("starts", "length").alias("ends")).where("ends IS NOT NULL"))


def overlapping_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of trips that need the same vehicle or driver at the same time, with the seconds they overlap.

    Trips meet by resource and day: one through the day it starts, the other
    through every day it is under way, up to the last day on which any trip
    starts. So a resource with very many trips is spread over its days, and
    only trips near each other in time are compared.
    """
    t = Tables(spark, base_dir)
    vehicle = F.struct(F.lit("vehicle").alias("resource"), F.col("vin").alias("resource_key"))
    driver = F.struct(F.lit("driver").alias("resource"), F.col("driver_id").cast("string").alias("resource_key"))
    uses = (under_way(t.trips, t.routes, "schedule_id", "vin", "driver_id")
            .select(F.explode(F.array(vehicle, driver)).alias("use"), "schedule_id", "starts", "ends")
            .select("use.*", "schedule_id", "starts", "ends").where("resource_key IS NOT NULL"))
    last_day = F.unix_date(t.trips.agg(F.max("date_depart")).scalar()).cast("bigint")
    first = uses.withColumn("day", F.explode(F.sequence(
        F.floor(F.col("starts") / DAY), F.least(F.floor(F.col("ends") / DAY), last_day)))).alias("a")
    second = uses.withColumn("day", F.floor(F.col("starts") / DAY)).alias("b")
    in_order = F.struct("a.starts", "a.schedule_id") < F.struct("b.starts", "b.schedule_id")
    together = (F.col("b.starts") < F.col("a.ends")) & (F.col("a.starts") < F.col("b.ends"))
    return first.join(second, ["resource", "resource_key", "day"]).where(in_order & together).select(
        "resource", "resource_key", F.least("a.schedule_id", "b.schedule_id").alias("first_trip"),
        F.greatest("a.schedule_id", "b.schedule_id").alias("second_trip"),
        (F.least("a.ends", "b.ends") - F.col("b.starts")).alias("overlap_seconds"))


_UNDER_WAY_SQL = rf"""
under_way AS (
  SELECT *, starts + length AS ends FROM (
    SELECT s.schedule_id, s.vin, s.driver_id, r.depart, r.arrive, ({DURATION_SQL}) * 60 AS length,
           CAST(date_diff('day', DATE '1970-01-01', date_depart) AS BIGINT) * 86400
           + CAST(split_part(time_depart, ':', 1) AS BIGINT) * 3600 + CAST(split_part(time_depart, ':', 2) AS BIGINT) * 60
           + CAST(coalesce(nullif(split_part(time_depart, ':', 3), ''), '0') AS BIGINT) AS starts
    FROM (SELECT * FROM trips
          WHERE regexp_full_match(time_depart, '([0-9]|[01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')) s
    JOIN routes r USING (route_id))
  WHERE starts + length IS NOT NULL)
"""

OVERLAPPING_TRIPS_SQL = f"""
WITH {_UNDER_WAY_SQL},
uses AS (
  SELECT 'vehicle' AS resource, vin AS resource_key, schedule_id, starts, ends FROM under_way
  UNION ALL SELECT 'driver', CAST(driver_id AS VARCHAR), schedule_id, starts, ends FROM under_way)
SELECT resource, resource_key, a.schedule_id AS first_trip, b.schedule_id AS second_trip,
       least(a.ends, b.ends) - greatest(a.starts, b.starts) AS overlap_seconds
FROM uses a JOIN uses b USING (resource, resource_key)
WHERE a.schedule_id < b.schedule_id AND a.starts < b.ends AND b.starts < a.ends
"""


def earliest_arrivals(spark: SparkSession, base_dir: str, origin: str = "Верхнедольск",
                      start: str = "2024-01-01 00:00:00") -> DataFrame:
    """The earliest time a traveller who leaves ``origin`` at ``start`` or later reaches each other town.

    Each round boards the trips that leave the towns whose arrival the last
    round improved, and keeps the earliest arrival per town; rounds end when
    none improves. Their number is at most the number of trips of the longest
    best journey.
    """
    t = Tables(spark, base_dir)
    begin = int(dt.datetime.fromisoformat(start).replace(tzinfo=dt.timezone.utc).timestamp())
    legs = cut_lineage(under_way(t.trips, t.routes, "depart", "arrive")
                       .where((F.col("starts") >= begin) & (F.col("ends") <= LAST_SECOND)
                              & (F.col("depart") != F.col("arrive")) & (F.col("arrive") != origin))
                       .groupBy("depart", "arrive", "starts").agg(F.min("ends").alias("ends")))
    reached = improved = spark.createDataFrame([(origin, begin)], "town string, arrival bigint")
    while not improved.isEmpty():
        found = (legs.join(improved, (legs.depart == improved.town) & (legs.starts >= improved.arrival))
                 .groupBy(F.col("arrive").alias("town")).agg(F.min("ends").alias("new_arrival")))
        improved = cut_lineage(found.join(reached, "town", "left")
                               .where("arrival IS NULL OR new_arrival < arrival")
                               .select("town", F.col("new_arrival").alias("arrival")))
        reached = cut_lineage(reached.union(improved).groupBy("town").agg(F.min("arrival").alias("arrival")))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return reached.where(F.col("town") != origin).select(
        "town", F.timestamp_add("SECOND", F.col("arrival"), epoch).alias("arrival"))


EARLIEST_ARRIVALS_SQL = f"""
WITH RECURSIVE {_UNDER_WAY_SQL},
journeys(town, arrival) AS (
  SELECT 'Верхнедольск', CAST(epoch(TIMESTAMP '2024-01-01 00:00:00') AS BIGINT)
  UNION
  SELECT u.arrive, u.ends FROM journeys j JOIN under_way u ON u.depart = j.town AND u.starts >= j.arrival)
SELECT town, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(min(arrival)) AS arrival
FROM journeys WHERE town <> 'Верхнедольск' GROUP BY town
"""


def repeat_trips(folder: TableFolder, month: str = "2027-12", shift: int = 28) -> DataFrame:
    """Schedule the trips of a month again ``shift`` days later and add them to the trips table.

    Trips are left out if their route is not active, their vehicle is retired, or
    the vehicle has a trip at that time already; of several for one vehicle and
    time the one with the smallest id is repeated. The capacity is the vehicle's
    seat count, and new ids follow the largest one in use. Only new files are
    written. Returns the new trips.
    """
    slot = ["vin", "date_depart", "time_depart"]
    with folder.change() as change:
        routes, vehicles, trips = (change.read(name) for name in ("routes", "vehicles", "trips"))
        first = F.to_date(F.lit(f"{month}-01"))
        running = vehicles.where(~F.coalesce("decommissioned", F.lit(False))).groupBy("vin").agg(
            F.max("number_of_seats").alias("tickets_available"))
        again = (trips.where((F.col("date_depart") >= first) & (F.col("date_depart") < F.add_months(first, 1)))
                 .drop("tickets_available").withColumn("date_depart", F.date_add("date_depart", shift))
                 .join(routes.where("active").select("route_id"), "route_id", "left_semi").join(running, "vin")
                 .join(trips.select(*slot), slot, "left_anti")
                 .groupBy(*slot).agg(F.min_by(F.struct("schedule_id", "route_id", "driver_id", "tickets_available"),
                                              "schedule_id").alias("trip")).select(*slot, "trip.*"))
        taken = trips.select("schedule_id").union(change.read("tickets").select("schedule_id"))
        new = assign_ids(again.withColumnRenamed("schedule_id", "old_id"), [F.col("old_id")], "schedule_id",
                         taken.agg(F.max("schedule_id"))).select(*trips.columns)
        change.add("trips", new)
    return new


def repeat_timetable(spark: SparkSession, base_dir: str, month: str = "2027-12", shift: int = 28) -> DataFrame:
    """The trips that repeating a month's timetable adds to the trips table."""
    names = ["trips", "routes", "vehicles", "tickets"]
    return repeat_trips(publish_tables(spark, base_dir, output_dir(spark, "repeat-timetable"), names), month, shift)


REPEAT_TIMETABLE_SQL = """
WITH again AS (
  SELECT s.schedule_id AS old_id, s.route_id, s.vin, s.date_depart + 28 AS date_depart, s.time_depart, s.driver_id,
         v.number_of_seats AS tickets_available
  FROM trips s JOIN vehicles v ON v.vin = s.vin AND NOT coalesce(v.decommissioned, false)
  WHERE s.date_depart BETWEEN DATE '2027-12-01' AND DATE '2027-12-31'
    AND s.route_id IN (SELECT route_id FROM routes WHERE active)),
kept AS (
  SELECT * FROM again a
  WHERE NOT EXISTS (SELECT 1 FROM trips t WHERE t.vin = a.vin AND t.date_depart = a.date_depart
                    AND t.time_depart = a.time_depart)
  QUALIFY row_number() OVER (PARTITION BY vin, date_depart, time_depart ORDER BY old_id) = 1)
SELECT (SELECT max(schedule_id) FROM (SELECT schedule_id FROM trips UNION ALL SELECT schedule_id FROM tickets))
       + row_number() OVER (ORDER BY old_id) AS schedule_id,
       route_id, vin, CAST(date_depart AS DATE) AS date_depart, time_depart, driver_id, tickets_available
FROM kept
"""


def peak_fleet_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most trips under way at one time on each day on which trips start, and when that is first so.

    Each trip counts from its start on every day it touches: departures and
    arrivals are summed per moment, so a day is a running sum over its moments,
    whatever the number of trips.
    """
    t = Tables(spark, base_dir)
    trips = under_way(t.trips, t.routes).where("ends > starts")
    steps = trips.select(F.explode(F.array(
        F.struct(F.col("starts").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("ends").alias("at"), F.lit(-1).alias("step")))).alias("s")).select("s.*")
    moments = steps.groupBy("at").agg(F.sum("step").alias("step")).withColumn("day", F.floor(F.col("at") / DAY))
    # What each day begins with: the sum of all days before it, over one row per day.
    days = moments.groupBy("day").agg(F.sum("step").alias("change"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("day", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    starting = trips.select(F.floor(F.col("starts") / DAY).alias("day")).distinct()
    midnight = days.join(starting, "day").select("day", (F.col("day") * DAY).alias("at"), F.col("carried").alias("step"))
    within = Window.partitionBy("day").orderBy("at")
    running = (moments.join(starting, "day", "left_semi").select("day", "at", "step").union(midnight)
               .groupBy("day", "at").agg(F.sum("step").alias("step")).withColumn("trips", F.sum("step").over(within)))
    peak = running.groupBy("day").agg(F.max(F.struct("trips", (-F.col("at")).alias("early"))).alias("top"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return peak.select(F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")).alias("day"),
                       F.col("top.trips").alias("peak_trips"),
                       F.timestamp_add("SECOND", -F.col("top.early"), epoch).alias("peak_start"))


PEAK_FLEET_DEMAND_SQL = f"""
WITH {_UNDER_WAY_SQL},
run AS (SELECT starts, ends FROM under_way WHERE ends > starts),
days AS (SELECT DISTINCT starts // 86400 AS day FROM run),
moments AS (SELECT day, day * 86400 AS moment FROM days UNION SELECT starts // 86400, starts FROM run),
counted AS (SELECT m.day, m.moment, count(*) AS n FROM moments m JOIN run r ON r.starts <= m.moment AND r.ends > m.moment GROUP BY ALL)
SELECT DATE '1970-01-01' + CAST(day AS INTEGER) AS day, max(n) AS peak_trips,
       TIMESTAMP '1970-01-01 00:00:00' + to_seconds(min(moment) FILTER (WHERE n = top)) AS peak_start
FROM (SELECT *, max(n) OVER (PARTITION BY day) AS top FROM counted) GROUP BY day
"""
