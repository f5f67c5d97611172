"""Deletions that reach over all transport tables and are published together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.referential import ForeignKey, delete_across
from waybill.session import output_dir
from waybill.sources.published import TableFolder, publish_tables
from waybill.sources.schemas import TRANSPORT_TABLES

TRANSPORT_KEYS = [
    ForeignKey("tickets", "schedule_id", "trips", "schedule_id"),
    ForeignKey("tickets", "pass_id", "passengers", "pass_id"),
    ForeignKey("trips", "route_id", "routes", "route_id"),
    ForeignKey("trips", "vin", "vehicles", "vin"),
    ForeignKey("trips", "driver_id", "drivers", "driver_id", "set null"),
]


def clear_out(folder: TableFolder, cutoff: str = "2027-07-01", id_step: int = 10) -> DataFrame:
    """Remove trips before ``cutoff`` with their tickets, inactive routes, retired vehicles and a share of all people.

    People go if their id is divisible by ``id_step``. Tickets with a negative
    cost are disputed and stay, and with them all that they need. Publishes the
    six tables together; returns the rows that had to stay.
    """
    with folder.change() as change:
        tables = {name: change.read(name) for name in TRANSPORT_TABLES}
        past = F.col("date_depart") < F.lit(cutoff).cast("date")
        old = tables["trips"].where(past).select("schedule_id").distinct().withColumn("trip_goes", F.lit(True))
        tables["tickets"] = tables["tickets"].join(old, "schedule_id", "left")
        left, blocked = delete_across(tables, {
            "trips": past,
            "tickets": F.col("trip_goes") & ~F.coalesce(F.col("cost") < 0, F.lit(False)),
            "routes": ~F.col("active"),
            "vehicles": F.col("decommissioned"),
            "drivers": F.col("driver_id") % id_step == 0,
            "passengers": F.col("pass_id") % id_step == 0,
        }, TRANSPORT_KEYS)
        for name, rows in left.items():
            change.replace(name, rows)
    return blocked


def delete_across_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clear out the transport tables; one row per row that must stay because a remaining row names it."""
    return clear_out(publish_tables(spark, base_dir, output_dir(spark, "clear-out"), list(TRANSPORT_TABLES)))


DELETE_ACROSS_TABLES_SQL = """
WITH old AS (SELECT DISTINCT schedule_id FROM trips WHERE date_depart < DATE '2027-07-01'),
sold AS (
  SELECT t.* FROM tickets t LEFT JOIN old USING (schedule_id)
  WHERE old.schedule_id IS NULL OR coalesce(t.cost < 0, false)),
named AS (SELECT schedule_id, count(*) AS n FROM sold GROUP BY schedule_id),
run AS (
  SELECT s.* FROM trips s LEFT JOIN named USING (schedule_id)
  WHERE NOT coalesce(date_depart < DATE '2027-07-01', false) OR n IS NOT NULL)
SELECT DISTINCT 'trips' AS table_name, CAST(schedule_id AS VARCHAR) AS row_key, n AS remaining_rows
FROM trips JOIN named USING (schedule_id) WHERE date_depart < DATE '2027-07-01'
UNION ALL
SELECT 'passengers', CAST(pass_id AS VARCHAR), count(*)
FROM sold WHERE pass_id IN (SELECT pass_id FROM passengers WHERE pass_id % 10 = 0) GROUP BY pass_id
UNION ALL
SELECT 'routes', CAST(route_id AS VARCHAR), count(*)
FROM run WHERE route_id IN (SELECT route_id FROM routes WHERE NOT active) GROUP BY route_id
UNION ALL
SELECT 'vehicles', vin, count(*)
FROM run WHERE vin IN (SELECT vin FROM vehicles WHERE decommissioned) GROUP BY vin
"""
