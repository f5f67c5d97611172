"""Every report whose result plain SQL can state is compared with that SQL run on DuckDB.

Runs on the sf0.01 tables and on the small tables with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows, data_dir, duckdb_rows
from waybill.plans import (audits, deletions, hierarchy, ingest, maintenance, modeling, requests, revenue, sales,
                           spelling, timetable, transport)
from waybill.streaming import jobs as streams


def _pairs(module, names):
    return [(f"{module.__name__.rsplit('.', 1)[-1]}.{n}", getattr(module, n), getattr(module, n.upper() + "_SQL"))
            for n in names]


CASES = (
    _pairs(sales, [
        "employee_emails", "customer_by_id", "orders_after_date", "products_in_price_range", "customers_in_cities",
        "employees_without_region", "customers_excluding_names", "customers_by_initial", "customer_name_parts",
        "employee_orders", "order_line_totals", "same_city_orders", "all_locations", "employee_only_locations",
        "shared_locations", "product_price_stats", "products_per_category", "orders_per_employee", "top_orders",
        "top_customers", "products_bought_together",
        "yearly_orders", "large_orders", "newest_customer_orders", "last_day_customers_join",
        "last_day_customers_semi", "customers_without_orders", "orders_by_customer_country",
        "priciest_per_category"])
    + _pairs(revenue, ["orders_without_lines", "customer_order_summary", "monthly_sales_by_country",
                       "employee_yearly_ranking", "top_products_per_category", "shipper_yearly_freight",
                       "late_booked_orders", "customer_cohorts"])
    + _pairs(transport, ["route_durations", "long_routes", "upcoming_manifest", "routes_without_trips",
                         "trip_occupancy", "passenger_travel_history", "driver_monthly_workload",
                         "route_revenue", "vehicle_utilisation", "seat_double_bookings", "passport_conflicts",
                         "implausible_route_speeds"])
    + _pairs(audits, ["audit_required_values", "audit_value_checks", "audit_formats", "audit_text_lengths",
                      "audit_primary_keys", "audit_unique_keys", "audit_references",
                      "audit_transport_tables"])
    + _pairs(maintenance, ["activate_routes", "vehicle_defaults", "refresh_trip_capacity",
                           "retire_vehicle_type_set_default", "delete_tickets_where", "purge_departed_trips",
                           "merge_duplicate_passengers", "rename_trip_key_column", "clear_out_retired_fleet",
                           "repair_double_bookings"])
    + _pairs(requests, ["set_drivers_by_plate", "schedule_trips_by_natural_keys", "match_misspelt_people"])
    + _pairs(timetable, ["overlapping_trips", "earliest_arrivals", "repeat_timetable", "peak_fleet_demand"])
    + _pairs(modeling, ["check_functional_dependencies", "check_lossless_split"])
    + _pairs(hierarchy, ["employee_reporting_chain", "route_network_reach", "team_revenue"])
    + _pairs(deletions, ["delete_across_tables"])
    + _pairs(spelling, ["similar_spellings"])
    + _pairs(ingest, ["load_sales_tables", "load_transport_tables"])
    + _pairs(streams, ["ticket_sales_stream", "order_revenue_stream"])
)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, query, sql):
    base = data_dir(scale)
    got = query(spark, base).collect()
    assert_same_rows(got, duckdb_rows(base, sql))


def test_sorted_reports_keep_their_order(spark):
    base = data_dir("sf0.01")
    rows = sales.products_per_category(spark, base).collect()
    keys = [r["categoryid"] for r in rows]
    assert keys == sorted([k for k in keys if k is not None]) + [k for k in keys if k is None]
    dates = [r["orderdate"] for r in sales.employee_orders(spark, base).collect()]
    assert dates == sorted(dates)
    totals = [r["total_order_price"] for r in sales.large_orders(spark, base).collect()]
    assert totals == sorted(totals, reverse=True)
    top = sales.top_orders(spark, base).collect()
    assert [tuple(r) for r in top] == [tuple(r) for r in duckdb_rows(base, sales.TOP_ORDERS_SQL)]
