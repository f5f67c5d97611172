"""Hierarchies and networks: management chains and route reachability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.money import as_money, order_line_total
from waybill.operators.graph import hierarchy_roots, reachable, team_sums
from waybill.plans.sales import LINE_TOTAL_SQL
from waybill.session import cut_lineage
from waybill.sources.tables import Tables


def employee_reporting_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each employee's top manager and depth below it; NULL for chains caught in a cycle."""
    e = Tables(spark, base_dir).employees
    r = hierarchy_roots(e, "empid", "mgrid")
    return r.select("empid", F.col("top").alias("top_empid"), "depth")


EMPLOYEE_REPORTING_CHAIN_SQL = """
WITH RECURSIVE walk(empid, cur, depth) AS (
  SELECT empid, empid, 0 FROM employees
  UNION ALL
  SELECT w.empid, e.mgrid, w.depth + 1
  FROM walk w JOIN employees e ON e.empid = w.cur
  WHERE e.mgrid IN (SELECT empid FROM employees) AND w.depth <= (SELECT count(*) FROM employees)
),
tops AS (
  SELECT w.empid, w.cur AS top_empid, w.depth FROM walk w JOIN employees e ON e.empid = w.cur
  WHERE e.mgrid IS NULL OR e.mgrid NOT IN (SELECT empid FROM employees)
)
SELECT e.empid, t.top_empid, CAST(t.depth AS INTEGER) AS depth FROM employees e LEFT JOIN tops t USING (empid)
"""


def route_network_reach(spark: SparkSession, base_dir: str, origin: str = "Ильменск") -> DataFrame:
    """Towns reachable from ``origin`` over active routes, with the fewest route changes."""
    r = Tables(spark, base_dir).routes.where(F.col("active").eqNullSafe(True))
    return reachable(r, "depart", "arrive", origin).select(F.col("node").alias("town"), "hops")


ROUTE_NETWORK_REACH_SQL = """
WITH RECURSIVE edges AS (SELECT DISTINCT depart, arrive FROM routes WHERE active IS TRUE),
bfs(town, hops) AS (
  SELECT 'Ильменск', 0
  UNION
  SELECT e.arrive, b.hops + 1 FROM bfs b JOIN edges e ON e.depart = b.town
  WHERE b.hops < (SELECT count(*) FROM edges)
)
SELECT town, CAST(min(hops) AS INTEGER) AS hops FROM bfs WHERE town <> 'Ильменск' GROUP BY town
"""


def team_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue of each employee and of their whole team, everybody below them included."""
    t = Tables(spark, base_dir)
    orders = t.order_details.groupBy("orderid").agg(F.sum(order_line_total()).alias("total"))
    own = (orders.join(t.order_headers.select("orderid", "empid"), "orderid").groupBy("empid")
           .agg(F.sum("total").alias("own_revenue")))
    staff = t.employees.select("empid", "mgrid").join(own, "empid", "left").select(
        "empid", "mgrid", F.lit(1).cast("bigint").alias("team_size"),
        as_money(F.coalesce("own_revenue", F.lit(0))).alias("own_revenue"))
    staff = cut_lineage(staff.withColumn("team_revenue", F.col("own_revenue")))
    teams = team_sums(staff, "empid", "mgrid", ["team_size", "team_revenue"])
    return teams.join(staff.select("empid", "own_revenue"), "empid").select(
        "empid", "team_size", "own_revenue", "team_revenue")


TEAM_REVENUE_SQL = f"""
WITH RECURSIVE team(boss, member) AS (
  SELECT empid, empid FROM employees
  UNION
  SELECT t.boss, e.empid FROM team t JOIN employees e ON e.mgrid = t.member),
own AS (
  SELECT empid, sum({LINE_TOTAL_SQL}) AS revenue
  FROM order_details d JOIN order_headers USING (orderid) GROUP BY empid)
SELECT t.boss AS empid, count(*) AS team_size,
       CAST(coalesce(sum(o.revenue) FILTER (WHERE t.member = t.boss), 0) AS DECIMAL(19,2)) AS own_revenue,
       CAST(coalesce(sum(o.revenue), 0) AS DECIMAL(19,2)) AS team_revenue
FROM team t LEFT JOIN own o ON o.empid = t.member GROUP BY t.boss
"""
