"""Integrity rules find planted violations and nothing in clean rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from tables import frame, write_tables
from waybill.operators.integrity import (
    all_orphans, blocked_deletes, check, key_findings, key_violations, max_length, orphans, required, row_violations,
    text_format, unique_violations,
)
from waybill.plans import audits
from waybill.sources.tables import Tables

D = dt.date(1990, 5, 17)


def _route(i, **kw):
    base = dict(route_id=i, depart="Город", arrive="Село", distance=100, trip_time="07:45", active=True)
    base.update(kw)
    return base


def test_row_rules_null_semantics(spark):
    df = spark.createDataFrame([(1, None, 5), (2, "", -1), (3, "ok", None), (4, "x" * 31, 7)],
                               "id bigint, s string, n int")
    rules = [required("s"), check("s", F.col("s") != ""), check("n", F.col("n") >= 0), max_length("s", 30),
             text_format("s", r"\A[a-z]+\z")]
    got = sorted(tuple(r) for r in row_violations(df, "t", rules).collect())
    assert got == [("t", "check:n", "2"), ("t", "check:s", "2"), ("t", "format:s", "2"),
                   ("t", "max_length:s", "4"), ("t", "not_null:s", "1")]


def test_keys_and_unique_keys(spark):
    df = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (2, "b", None), (3, "b", None), (None, "c", 2),
                                (4, "d", 9), (5, "d", 9)], "id bigint, x string, y int")
    keys = sorted((tuple(r) for r in key_violations(df, "t", "id").collect()), key=str)
    assert keys == [("t", "1", 2), ("t", None, 1)]
    uniq = sorted(tuple(r) for r in unique_violations(df, "t", "xy", ["x", "y"]).collect())
    assert uniq == [("t", "xy", "a|1", 2), ("t", "xy", "d|9", 2)]


def test_orphans_and_blocked_deletes(spark):
    parent = spark.createDataFrame([(1,), (2,)], "pk bigint")
    child = spark.createDataFrame([(10, 1), (11, 3), (12, None), (13, 3), (13, 3)], "cid bigint, fk bigint")
    got = sorted(tuple(r) for r in orphans(child, "c", "fk", parent).collect())
    assert got == [("c", "fk", "11", "3"), ("c", "fk", "13", "3")]
    req = spark.createDataFrame([(1,), (2,), (3,)], "fk bigint")
    assert sorted(tuple(r) for r in blocked_deletes(req, "fk", child, "fk").collect()) == [(1, 1), (3, 3)]


@pytest.mark.parametrize("few", [0, 100])
def test_references_of_many_tables_equal_one_join_each(spark, monkeypatch, few):
    monkeypatch.setattr("waybill.operators.integrity.FEW_VALUES", few)
    rows = spark.createDataFrame([(k, k % 5 or None, f"v{k % 3}") for k in range(40)] + [(None, 77, None), (3, 3, "v0")],
                                 "id int, number bigint, name string")
    held = [(rows, "rows", "number", spark.range(3)), (rows, "rows", "name", spark.createDataFrame([("v1",), (None,)], "v string")),
            (rows, "same", "id", rows.select("id")), (rows.limit(0), "none", "id", spark.range(0))]
    one_by_one = [tuple(r) for reference in held for r in orphans(*reference).collect()]
    assert len(one_by_one) > 30
    assert sorted(map(str, one_by_one)) == sorted(str(tuple(r)) for r in all_orphans(held).collect())


def test_clean_transport_rows_give_no_findings(spark, scratch):
    base = write_tables(
        spark, scratch,
        routes=[_route(1), _route(2, depart="Село", arrive="Город", trip_time="1 day 2:05")],
        vehicles=[dict(vin="VIN00000000000001", model="ЛиАЗ", number_plate="КМ32177RUS", year_of_manufacture=2015,
                       number_of_seats=62, type="bus", resource=10, mileage=0)],
        drivers=[dict(driver_id=1, lastname="Толмачёв", firstname="Иван", passport="11 22 333444", birthday=D,
                      date_of_employment=D, drivers_license="12 34 567890", drivers_license_category="B, C1E",
                      date_of_issue_license=D)],
        passengers=[dict(pass_id=0, lastname="no_name", firstname="no_name", passport="00 00 000000",
                         birthday=dt.date(1234, 12, 21))],
        trips=[dict(schedule_id=1, route_id=1, vin="VIN00000000000001", date_depart=D, time_depart="08:00:00",
                    driver_id=1, tickets_available=62)],
        tickets=[dict(ticket_id=1, schedule_id=1, pass_id=0, cost=Decimal("0.00"), place_number=1)] * 2,
    )
    for audit in (audits.audit_required_values, audits.audit_value_checks, audits.audit_formats,
                  audits.audit_text_lengths):
        assert audit(spark, base).count() == 0, audit.__name__
    copies = sorted(r.constraint_name for r in audits.audit_unique_keys(spark, base).collect())
    assert copies == ["passenger_per_trip", "seat_per_trip"]
    assert audits.audit_references(spark, base, audits.TRANSPORT_TABLES).count() == 0
    pk = audits.audit_primary_keys(spark, base, audits.TRANSPORT_TABLES).collect()
    assert [tuple(r) for r in pk] == [("tickets", "1", 2)]


def test_planted_transport_violations(spark, scratch):
    base = write_tables(
        spark, scratch,
        routes=[_route(1, depart="", distance=0, trip_time="approx 7:60"), _route(2, active=None),
                _route(3, depart="Город" * 7)],
        vehicles=[dict(vin="V1", model="M", number_plate="K321MH77RUS", year_of_manufacture=2031,
                       number_of_seats=101, type="Bus ", resource=20, mileage=-1)],
        trips=[dict(schedule_id=1, route_id=9, vin="V1", date_depart=D, time_depart="8:00", driver_id=5,
                    tickets_available=-1)],
        tickets=[dict(ticket_id=1, schedule_id=1, pass_id=7, cost=Decimal("-1.00"), place_number=0),
                 dict(ticket_id=2, schedule_id=1, pass_id=7, cost=Decimal("5.00"), place_number=0)],
    )
    req = {tuple(r) for r in audits.audit_required_values(spark, base).collect()}
    assert ("routes", "not_null:active", "2") in req
    checks = {tuple(r) for r in audits.audit_value_checks(spark, base).collect()}
    assert {("routes", "check:depart", "1"), ("routes", "check:distance", "1"),
            ("vehicles", "check:year_of_manufacture", "V1"), ("vehicles", "check:number_of_seats", "V1"),
            ("vehicles", "check:resource", "V1"), ("vehicles", "check:mileage", "V1"),
            ("trips", "check:tickets_available", "1"), ("tickets", "check:cost", "1"),
            ("tickets", "check:place_number", "1"), ("tickets", "check:place_number", "2")} <= checks
    formats = {tuple(r) for r in audits.audit_formats(spark, base).collect()}
    assert {("routes", "format:trip_time", "1"), ("vehicles", "format:number_plate", "V1")} <= formats
    lengths = {tuple(r) for r in audits.audit_text_lengths(spark, base).collect()}
    assert ("routes", "max_length:depart", "3") in lengths
    uniq = {tuple(r) for r in audits.audit_unique_keys(spark, base).collect()}
    assert ("tickets", "passenger_per_trip", "1|7", 2) in uniq and ("tickets", "seat_per_trip", "1|0", 2) in uniq
    refs = {tuple(r) for r in audits.audit_references(spark, base).collect()}
    assert {("trips", "route_id", "1", "9"), ("trips", "driver_id", "1", "5"), ("tickets", "pass_id", "1", "7"),
            ("vehicles", "type", "V1", "Bus ")} <= refs


def test_audit_summary_adds_up(spark, scratch):
    base = write_tables(spark, scratch, routes=[_route(1, depart=""), _route(2, depart="")],
                        tickets=[dict(ticket_id=1, schedule_id=1, pass_id=1, cost=Decimal("1.00"))] * 3)
    out = scratch + "/audit"
    report = audits.run_transport_audit(spark, base, out)
    summary = {(r.table_name, r.rule): r.violations for r in report.summary.collect()}
    assert summary[("routes", "check:depart")] == 2
    assert summary[("tickets", "primary_key")] == 1
    assert summary[("tickets", "references:schedule_id")] == 1
    assert not report.clean
    assert spark.read.parquet(out + "/status").first().success is False
    details = spark.read.parquet(report.details_path)
    assert details.count() == sum(summary.values())


def test_frame_helper_types(spark):
    assert frame(spark, "routes", [_route(1)]).schema["distance"].dataType.simpleString() == "int"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_one_pass_key_findings_equal_separate_audits(spark, scale):
    t = Tables(spark, data_dir(scale))
    for name in audits.TRANSPORT_TABLES:
        uniques = [(c, cols) for tb, c, cols in audits.UNIQUE_KEYS if tb == name]
        got = sorted((r.rule, r.item or "", r.row_count)
                     for r in key_findings(t[name], name, audits.PRIMARY_KEYS[name], uniques).collect())
        want = [("primary_key", r.key_value or "", r.row_count)
                for r in key_violations(t[name], name, audits.PRIMARY_KEYS[name]).collect()]
        for c, cols in uniques:
            want += [(c, r.key_text, r.row_count) for r in unique_violations(t[name], name, c, cols).collect()]
        assert got == sorted(want), name


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_summary_counts_equal_detailed_audits(spark, scale, tmp_path):
    base = data_dir(scale)
    report = audits.run_transport_audit(spark, base, str(tmp_path / "audit"))
    summary = {(r.table_name, r.rule): r.violations for r in report.summary.collect()}
    want = {}
    for audit in (audits.audit_required_values, audits.audit_value_checks, audits.audit_formats,
                  audits.audit_text_lengths):
        for r in audit(spark, base).groupBy("table_name", "rule").count().collect():
            want[(r.table_name, r.rule)] = r["count"]
    for r in audits.audit_primary_keys(spark, base, audits.TRANSPORT_TABLES).groupBy("table_name").count().collect():
        want[(r.table_name, "primary_key")] = r["count"]
    for r in audits.audit_unique_keys(spark, base).groupBy("table_name", "constraint_name").count().collect():
        want[(r.table_name, r.constraint_name)] = r["count"]
    refs = audits.audit_references(spark, base, audits.TRANSPORT_TABLES)
    for r in refs.groupBy("child_table", "child_column").count().collect():
        want[(r.child_table, f"references:{r.child_column}")] = r["count"]
    assert summary == want
    assert report.clean is (not want)


def test_widths_count_code_points(spark):
    # Names made up for the test: one precomposed, one decomposed spelling, and Cyrillic letters.
    df = spark.createDataFrame([(1, "Kühn"), (2, "Ku\u0308hn"), (3, "Толмачёв")], "id bigint, s string")
    got = sorted(r.row_key for r in row_violations(df, "t", [max_length("s", 4)]).collect())
    assert got == ["2", "3"]
    assert row_violations(df, "t", [max_length("s", 8)]).count() == 0


def test_sales_references_and_null_references(spark, scratch):
    base = write_tables(
        spark, scratch,
        employees=[dict(empid=1, mgrid=None), dict(empid=2, mgrid=1), dict(empid=3, mgrid=9)],
        customers=[dict(custid=1)], shippers=[dict(shipperid=1)], products=[dict(productid=7)],
        order_headers=[dict(orderid=10, custid=1, empid=2, shipperid=1), dict(orderid=11, custid=None, empid=None,
                                                                          shipperid=99)],
        order_details=[dict(orderid=10, productid=7), dict(orderid=12, productid=8), dict(orderid=12, productid=8)])
    got = sorted(tuple(r) for r in audits.audit_references(spark, base).where(
        F.col("child_table").isin("employees", "order_headers", "order_details")).collect())
    assert got == [("employees", "mgrid", "3", "9"), ("order_details", "orderid", "12", "12"),
                   ("order_details", "productid", "12", "8"), ("order_headers", "shipperid", "11", "99")]
