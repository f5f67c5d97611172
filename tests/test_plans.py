"""Physical plans: no Python in the hot path, no Cartesian products, filters and
column pruning reach the Parquet scan, top-k and per-group limits stay partial."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from waybill.operators.changes import assign_ids
from waybill.plans import audits, hierarchy, maintenance, modeling, revenue, sales, transport

REPORTS = [
    sales.employee_emails, sales.orders_after_date, sales.customers_excluding_names, sales.customer_name_parts,
    sales.order_line_totals, sales.same_city_orders, sales.all_locations, sales.orders_per_employee,
    sales.top_orders, sales.large_orders, sales.newest_customer_orders, sales.last_day_customers_semi,
    sales.customers_without_orders, sales.priciest_per_category, revenue.customer_order_summary,
    revenue.monthly_sales_by_country, revenue.employee_yearly_ranking, revenue.top_products_per_category,
    revenue.approx_yearly_customers, revenue.approx_order_total_quantiles, transport.route_durations,
    transport.upcoming_manifest, transport.trip_occupancy, transport.passenger_travel_history,
    audits.audit_formats, audits.audit_references, audits.audit_unique_keys, maintenance.refresh_trip_capacity,
    modeling.check_functional_dependencies, modeling.check_lossless_split,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_no_python_and_no_cartesian_product(spark, report):
    plan = _plan(report(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_filter_and_projection_reach_the_scan(spark):
    plan = _plan(sales.products_in_price_range(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(unitprice), GreaterThanOrEqual(unitprice" in plan
    assert "ReadSchema: struct<productid:bigint,productname:string,unitprice:decimal(19,2)>" in plan
    plan = _plan(sales.orders_after_date(spark, data_dir("sf0.001")))
    assert "GreaterThan(orderdate" in plan


def test_top_k_is_taken_per_partition(spark):
    plan = _plan(sales.top_orders(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_per_category_limit_is_applied_before_the_shuffle(spark):
    df = revenue.top_products_per_category(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_lines_are_aggregated_before_joining(spark):
    plan = _plan(sales.top_orders(spark, data_dir("sf0.001")))
    assert plan.count("HashAggregate") >= 2 and "partial_sum" in plan


def test_graph_jobs_stay_shallow(spark):
    df = hierarchy.employee_reporting_chain(spark, data_dir("sf0.001"))
    assert "Scan parquet" not in _plan(df)


def test_departure_filter_reaches_the_scan(spark):
    plan = _plan(transport.upcoming_manifest(spark, data_dir("sf0.001"), as_of="2026-06-01 08:30:00"))
    assert "GreaterThanOrEqual(date_depart,2026-06-02)" in plan
    assert transport.first_day_not_before("2026-06-01 00:00:00").isoformat() == "2026-06-01"


def _windows(df):
    """(unpartitioned?, order spec) of every window operator in the physical plan."""
    found, stack = [], [df._jdf.queryExecution().sparkPlan()]
    while stack:
        node = stack.pop()
        if node.getClass().getSimpleName() == "WindowExec":
            found.append((node.partitionSpec().isEmpty(), node.orderSpec().toString()))
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return found


def test_no_window_gathers_a_whole_table(spark):
    base = data_dir("sf0.001")
    rows = spark.createDataFrame([(i % 7, i) for i in range(50)], "a int, b int")
    frames = [revenue.employee_yearly_ranking(spark, base), revenue.late_booked_orders(spark, base),
              revenue.top_products_per_category(spark, base),
              assign_ids(rows, [F.col("a"), F.col("b")], "id", 0)]
    seen = 0
    for df in frames:
        for unpartitioned, order in _windows(df):
            seen += 1
            assert not unpartitioned or "_part" in order, order
    assert seen >= 4
