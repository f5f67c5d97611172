"""Revenue analytics over orders: summaries per customer, country and month,
rankings, and approximate sketches for very large order tables.

All of them start from per-order line totals (:func:`waybill.plans.sales.order_totals`)
or per-product totals, so the join and ranking steps see one row per order or
product, never raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.money import money_sum, order_line_total
from waybill.operators.ranking import rank_desc, running_max_before
from waybill.plans.sales import LINE_TOTAL_SQL, order_totals
from waybill.session import cut_lineage
from waybill.sources.tables import Tables


def orders_without_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order headers that no order line names."""
    t = Tables(spark, base_dir)
    with_lines = t.order_details.select("orderid").distinct()
    return t.order_headers.join(with_lines, "orderid", "left_anti").select("orderid", "custid", "orderdate")


ORDERS_WITHOUT_LINES_SQL = """
SELECT orderid, custid, orderdate FROM order_headers o
WHERE NOT EXISTS (SELECT 1 FROM order_details d WHERE d.orderid = o.orderid)
"""


def customer_order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: orders, first and last order date and total spent (customers without orders included)."""
    t = Tables(spark, base_dir)
    per_order = t.order_headers.select("orderid", "custid", "orderdate").join(
        order_totals(t.order_details), "orderid", "left")
    per_customer = per_order.groupBy("custid").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.min("orderdate").alias("first_order_date"),
        F.max("orderdate").alias("last_order_date"),
        money_sum("total").alias("total_spent"),
    )
    return (t.customers.select("custid").join(per_customer, "custid", "left")
            .select("custid", F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
                    "first_order_date", "last_order_date", "total_spent"))


CUSTOMER_ORDER_SUMMARY_SQL = f"""
WITH lines AS (SELECT d.orderid, {LINE_TOTAL_SQL} AS lt FROM order_details d),
per_order AS (SELECT orderid, sum(lt) AS total FROM lines GROUP BY orderid)
SELECT c.custid, count(o.orderid) AS order_count, min(o.orderdate) AS first_order_date,
       max(o.orderdate) AS last_order_date, CAST(sum(p.total) AS DECIMAL(19,2)) AS total_spent
FROM customers c LEFT JOIN order_headers o ON o.custid = c.custid LEFT JOIN per_order p ON p.orderid = o.orderid
GROUP BY c.custid
"""


def monthly_sales_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and distinct orders per ship-to country and calendar month.

    Lines are summed per order first; each joined order then counts once, so
    no distinct count over lines is needed.
    """
    t = Tables(spark, base_dir)
    oh = t.order_headers.select("orderid", "shipcountry", F.trunc("orderdate", "month").cast("date").alias("month"))
    return (order_totals(t.order_details).join(oh, "orderid")
            .groupBy("shipcountry", "month")
            .agg(F.count(F.lit(1)).alias("orders"), money_sum("total").alias("revenue")))


MONTHLY_SALES_BY_COUNTRY_SQL = f"""
SELECT o.shipcountry, CAST(date_trunc('month', o.orderdate) AS DATE) AS month,
       count(DISTINCT d.orderid) AS orders, CAST(sum({LINE_TOTAL_SQL}) AS DECIMAL(19,2)) AS revenue
FROM order_details d JOIN order_headers o ON d.orderid = o.orderid
GROUP BY 1, 2
"""


def employee_yearly_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees ranked within each year by revenue of their orders (rank with gaps, NULL last).

    Revenue is aggregated to one stored row per (year, employee) first; the rank is
    then computed by :func:`waybill.operators.ranking.rank_desc`, which never
    gathers a whole year in one task.
    """
    t = Tables(spark, base_dir)
    oh = t.order_headers.select("orderid", "empid", F.year("orderdate").alias("year")).join(
        t.employees.select("empid"), "empid")
    revenue = (order_totals(t.order_details).join(oh, "orderid")
               .groupBy("year", "empid").agg(money_sum("total").alias("revenue")))
    return rank_desc(cut_lineage(revenue), ["year"], "revenue", "sales_rank").select(
        "year", "empid", "revenue", "sales_rank")


EMPLOYEE_YEARLY_RANKING_SQL = f"""
WITH r AS (
  SELECT CAST(year(o.orderdate) AS INTEGER) AS year, e.empid,
         CAST(sum({LINE_TOTAL_SQL}) AS DECIMAL(19,2)) AS revenue
  FROM order_details d JOIN order_headers o ON d.orderid = o.orderid JOIN employees e ON o.empid = e.empid
  GROUP BY 1, 2)
SELECT year, empid, revenue,
       CAST(rank() OVER (PARTITION BY year ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS sales_rank
FROM r
"""


def top_products_per_category(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` best-selling products by revenue in each category.

    Revenue is summed per product first (a map-side aggregation, so a best
    seller's lines never gather in one task); the ``row_number() <= k`` filter
    lets Spark keep only ``k`` rows per category in each partition before the
    final ranking shuffle.
    """
    t = Tables(spark, base_dir)
    revenue = t.order_details.groupBy("productid").agg(money_sum(order_line_total()).alias("revenue"))
    products = t.products.where(F.col("categoryid").isNotNull()).select("productid", "categoryid")
    w = Window.partitionBy("categoryid").orderBy(F.col("revenue").desc_nulls_last(), F.col("productid").asc())
    return (revenue.join(products, "productid")
            .withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= k)
            .select("categoryid", "productid", "revenue", F.col("position").cast("int")))


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH r AS (
  SELECT p.categoryid, d.productid, CAST(sum({LINE_TOTAL_SQL}) AS DECIMAL(19,2)) AS revenue
  FROM order_details d JOIN products p ON d.productid = p.productid
  WHERE p.categoryid IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY categoryid ORDER BY revenue DESC NULLS LAST, productid) AS position
  FROM r)
SELECT categoryid, productid, revenue, CAST(position AS INTEGER) AS position FROM ranked WHERE position <= 3
"""


def approx_yearly_customers(spark: SparkSession, base_dir: str, log2_buckets: int = 14) -> DataFrame:
    """Exact orders and approximate distinct customers per year.

    HyperLogLog sketches of ``2 ** log2_buckets`` buckets (an error of about 1%
    with 14) are merged across partitions, so the cost is one
    pass and a few kilobytes of state per year however many customers exist.
    """
    oh = Tables(spark, base_dir).order_headers
    return oh.groupBy(F.year("orderdate").alias("year")).agg(
        F.count(F.lit(1)).alias("count_orders"),
        F.hll_sketch_estimate(F.hll_sketch_agg("custid", log2_buckets)).cast("double").alias("approx_customers"))


def approx_order_total_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals, with the number of totals.

    Greenwald-Khanna summaries are built per partition and merged; rank error
    is at most ``1 / accuracy`` of the number of totals.
    """
    t = Tables(spark, base_dir)
    totals = (order_totals(t.order_details).join(t.order_headers.select("orderid"), "orderid", "left_semi")
              .where(F.col("total").isNotNull()))
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return totals.agg(q.alias("q"), F.count(F.lit(1)).alias("orders")).select(
        F.col("q")[0].cast("decimal(19,2)").alias("p50"),
        F.col("q")[1].cast("decimal(19,2)").alias("p90"),
        F.col("q")[2].cast("decimal(19,2)").alias("p99"),
        "orders")


def shipper_yearly_freight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and freight per shipper and calendar year; shippers unknown to the shipper table keep a NULL name."""
    t = Tables(spark, base_dir)
    per = t.order_headers.groupBy("shipperid", F.year("orderdate").alias("year")).agg(
        F.count(F.lit(1)).alias("orders"), money_sum("freight").alias("freight"))
    names = t.shippers.select("shipperid", F.col("companyname").alias("shipper_name"))
    return per.join(names, "shipperid", "left").select("shipperid", "shipper_name", "year", "orders", "freight")


SHIPPER_YEARLY_FREIGHT_SQL = """
SELECT o.shipperid, s.companyname AS shipper_name, CAST(year(o.orderdate) AS INTEGER) AS year, count(*) AS orders,
       CAST(sum(o.freight) AS DECIMAL(19,2)) AS freight
FROM order_headers o LEFT JOIN shippers s ON s.shipperid = o.shipperid
GROUP BY o.shipperid, s.companyname, 3
"""


def late_booked_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders dated earlier than some order with a smaller id: bookings entered late.

    ``latest_earlier_date`` is the latest order date among smaller order ids;
    ``days_behind`` how many days the order's date lies before it.
    """
    oh = Tables(spark, base_dir).order_headers.select("orderid", "custid", "orderdate")
    marked = running_max_before(oh, "orderid", "orderdate", "latest_earlier_date")
    return (marked.where(F.col("orderdate") < F.col("latest_earlier_date"))
            .select("orderid", "custid", "orderdate", "latest_earlier_date",
                    F.datediff("latest_earlier_date", "orderdate").alias("days_behind")))


LATE_BOOKED_ORDERS_SQL = """
WITH m AS (
  SELECT orderid, custid, orderdate,
         max(orderdate) OVER (ORDER BY orderid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_earlier_date
  FROM order_headers)
SELECT orderid, custid, orderdate, latest_earlier_date,
       CAST(datediff('day', orderdate, latest_earlier_date) AS INTEGER) AS days_behind
FROM m WHERE orderdate < latest_earlier_date
"""


def customer_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many customers of each first-order month order again in the months after it."""
    months = Tables(spark, base_dir).order_headers.where("custid IS NOT NULL AND orderdate IS NOT NULL").groupBy(
        "custid").agg(F.collect_set(F.trunc("orderdate", "month")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    later = F.months_between("month", "cohort_month").cast("int")
    counts = active.groupBy("cohort_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("share", F.col("customers") / size)


CUSTOMER_COHORTS_SQL = """
WITH active AS (SELECT DISTINCT custid, CAST(date_trunc('month', orderdate) AS DATE) AS month FROM order_headers
                WHERE custid IS NOT NULL AND orderdate IS NOT NULL),
cohorts AS (SELECT custid, min(month) AS cohort_month FROM active GROUP BY custid),
sizes AS (SELECT cohort_month, count(*) AS size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later, count(*) AS customers,
       count(*) / any_value(size) AS share
FROM active JOIN cohorts USING (custid) JOIN sizes USING (cohort_month) GROUP BY ALL
"""
