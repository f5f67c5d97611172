"""Writes survive failures, and changes that are ambiguous or don't fit are refused or left unread."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tables import frame, write_tables
from waybill.functions.durations import duration_minutes
from waybill.functions.money import raise_percent
from waybill.operators.changes import DuplicateKeys, fill_defaults
from waybill.operators.referential import cascade_key_update
from waybill.operators.versioning import resolve_concurrent
from waybill.plans.audits import run_transport_audit
from waybill.plans.loading import assign_drivers_by_name
from waybill.sources.tables import SchemaMismatch, read_table
from waybill.sources.writes import ForeignOutput, write_output


def test_a_failed_write_keeps_the_old_output_and_a_rerun_works(spark, scratch):
    path = os.path.join(scratch, "out")
    write_output(spark.range(3), path)
    failing = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("made to fail"))).otherwise("x").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        write_output(failing, path)
    assert spark.read.parquet(path).count() == 3
    write_output(spark.range(5), path)
    assert spark.read.parquet(path).count() == 5


def test_foreign_folders_are_still_refused(spark, scratch):
    path = os.path.join(scratch, "foreign")
    spark.range(1).write.parquet(path)
    with pytest.raises(ForeignOutput):
        write_output(spark.range(2), path)


def test_repeated_keys_are_refused(spark):
    twice = spark.createDataFrame([(1, 5), (1, 6)], "old_key bigint, new_key bigint")
    child = spark.createDataFrame([(1,)], "route_id bigint")
    with pytest.raises(DuplicateKeys):
        cascade_key_update(child, twice, "route_id")
    with pytest.raises(DuplicateKeys):
        resolve_concurrent(twice, twice.limit(0), twice, ["old_key"])
    requests = spark.createDataFrame([(1, "A", "B", "C")] * 2, "schedule_id bigint, lastname string, firstname string, "
                                                               "drivers_license_category string")
    with pytest.raises(DuplicateKeys):
        assign_drivers_by_name(frame(spark, "trips", [dict(schedule_id=1)]), frame(spark, "drivers", []), requests)


def test_fractions_of_a_percent_count(spark):
    rows = spark.createDataFrame([(Decimal("200.00"), Decimal("12.5")), (Decimal("230.00"), Decimal("13"))],
                                 "price decimal(19,2), percent decimal(19,2)")
    assert [r[0] for r in rows.select(raise_percent(F.col("price"), F.col("percent"))).collect()] == [
        Decimal("225.00"), Decimal("259.90")]


def test_numbers_too_large_make_a_duration_unreadable(spark):
    rows = spark.createDataFrame([("99999999999999999999 days 1:00",), ("2 days",), ("1 day 0:30",)], "t string")
    assert [r[0] for r in rows.select(duration_minutes("t")).collect()] == [None, 2880, 1470]


def test_an_audit_of_clean_tables_succeeds(spark, scratch):
    report = run_transport_audit(spark, write_tables(spark, scratch), os.path.join(scratch, "audit"))
    assert report.clean and report.summary.count() == 0
    assert spark.read.parquet(os.path.join(scratch, "audit", "status")).first().success


def test_every_file_of_a_table_has_the_declared_types(spark, scratch):
    path = os.path.join(scratch, "shippers.parquet")
    good = frame(spark, "shippers", [dict(shipperid=1)])
    good.write.parquet(path)
    good.withColumn("shipperid", F.col("shipperid").cast("int")).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "shippers", strict=True)


def test_a_given_null_is_no_omitted_value(spark):
    rows = spark.createDataFrame([(1, None, ["type"]), (2, None, []), (3, None, None), (4, "bus", ["type"])],
                                 "id int, type string, given array<string>")
    found = fill_defaults(rows, {"type": "not set", "seats": 0}, given="given")
    assert [tuple(r) for r in found.orderBy("id").collect()] == [
        (1, None, 0), (2, "not set", 0), (3, "not set", 0), (4, "bus", 0)]


def test_a_file_with_narrower_decimals_is_refused(spark, scratch):
    path = f"{scratch}/order_details.parquet"
    for money in ("decimal(19,2)", "decimal(9,2)"):
        spark.range(3).selectExpr("id AS orderid", "id AS productid", f"cast(1 AS {money}) AS unitprice", "1 AS qty",
                                  "cast(0 AS decimal(4,3)) AS discount").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match=r"decimal\(9,2\)"):
        read_table(spark, scratch, "order_details", strict=True)
