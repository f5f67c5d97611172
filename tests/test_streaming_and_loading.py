"""Streaming jobs equal the batch computation; loaders account for every row."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tables import frame, write_tables
from waybill.sources.loaders import load_tables, load_with_quarantine, read_clean, read_quarantined
from waybill.sources.tables import SchemaMismatch, read_table
from waybill.sources.writes import ForeignOutput, write_output
from waybill.plans.audits import row_rules
from waybill.streaming import jobs
from waybill.streaming.jobs import load_tickets_incrementally, read_stream, run_order_revenue, run_ticket_sales


def _ticket(i, trip, cost="10.00", seat=1):
    return dict(ticket_id=i, schedule_id=trip, pass_id=1, cost=Decimal(cost), place_number=seat)


def test_ticket_stream_counts_copies_once_across_files(spark, scratch):
    src = os.path.join(scratch, "incoming")
    trips = frame(spark, "trips", [dict(schedule_id=1), dict(schedule_id=2)])
    batches = [[_ticket(1, 1), _ticket(2, 1, "5.50")], [_ticket(1, 1), _ticket(3, 2)], [_ticket(4, 9), _ticket(2, 1, "5.50")]]
    for i, rows in enumerate(batches):
        frame(spark, "tickets", rows).coalesce(1).write.mode("append").parquet(src)
    stream = read_stream(spark, src, "tickets", max_files_per_trigger=1)
    sales, unknown = run_ticket_sales(stream, trips, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    got = sorted(tuple(r) for r in sales.collect())
    assert got == [(1, 2, Decimal("15.50")), (2, 1, Decimal("10.00"))]
    assert [r.ticket_id for r in unknown.collect()] == [4]


def test_incremental_load_resumes_without_loss_or_repeats(spark, scratch):
    src, table, ckpt = (os.path.join(scratch, x) for x in ("in", "table", "ckpt"))
    first = [_ticket(1, 1), _ticket(2, 1), _ticket(2, 1)]
    second = [_ticket(2, 1), _ticket(3, 2), _ticket(4, 2)]
    frame(spark, "tickets", first).repartition(2).write.mode("overwrite").parquet(src)
    load_tickets_incrementally(spark, src, table, ckpt)
    load_tickets_incrementally(spark, src, table, ckpt)
    assert sorted(r.ticket_id for r in spark.read.parquet(table).collect()) == [1, 2]
    frame(spark, "tickets", second).repartition(3).write.mode("append").parquet(src)
    load_tickets_incrementally(spark, src, table, ckpt)
    assert sorted(r.ticket_id for r in spark.read.parquet(table).collect()) == [1, 2, 3, 4]


def test_strict_read_refuses_changed_types(spark, scratch):
    path = os.path.join(scratch, "products.parquet")
    spark.createDataFrame([(1, "x", 1, 1, 1.5, True)],
                          "productid bigint, productname string, supplierid bigint, categoryid int, "
                          "unitprice double, discontinued boolean").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "products", strict=True)


def test_loaders_account_for_every_row(spark, scratch):
    base = write_tables(
        spark, os.path.join(scratch, "raw"),
        routes=[dict(route_id=1, depart="A", arrive="B", distance=5, trip_time="07:45", active=True),
                dict(route_id=2, depart="", arrive="B", distance=5, trip_time="7:60", active=None)],
        order_details=[dict(orderid=1, productid=1, unitprice=Decimal("1.00"), qty=1)] * 2)
    out = os.path.join(scratch, "out")
    sales = {r.table_name: (r.rows_read, r.rows_written) for r in load_tables(spark, base, out).collect()}
    assert sales["order_details"] == (2, 2)
    summary = {r.table_name: (r.rows_read, r.rows_written, r.rows_quarantined)
               for r in load_with_quarantine(spark, base, out, row_rules).collect()}
    assert summary["routes"] == (2, 1, 1)
    assert [r.route_id for r in read_clean(spark, out, "routes").collect()] == [1]
    broken = read_quarantined(spark, out, "routes").select(F.explode("broken_rules")).collect()
    assert sorted(r[0] for r in broken) == ["check:depart", "format:trip_time", "not_null:active"]


def test_ticket_stream_restart_neither_loses_nor_double_counts(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, x) for x in ("incoming", "out", "ckpt"))
    trips = frame(spark, "trips", [dict(schedule_id=1), dict(schedule_id=2)])
    arrivals = [[_ticket(1, 1), _ticket(2, 2, "3.00")], [_ticket(2, 2, "3.00"), _ticket(3, 1, "1.25")],
                [_ticket(4, 7), _ticket(1, 1)]]
    for rows in arrivals:
        frame(spark, "tickets", rows).coalesce(1).write.mode("append").parquet(src)
        stream = read_stream(spark, src, "tickets", max_files_per_trigger=1)
        sales, unknown = run_ticket_sales(stream, trips, out, ckpt)
    got = sorted(tuple(r) for r in sales.collect())
    assert got == [(1, 2, Decimal("11.25")), (2, 1, Decimal("3.00"))]
    assert [r.ticket_id for r in unknown.collect()] == [4]


def test_ticket_stream_continues_after_a_batch_that_failed_halfway(spark, scratch, monkeypatch):
    base, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    frame(spark, "trips", [dict(schedule_id=1)]).write.parquet(os.path.join(base, "trips.parquet"))
    tickets = os.path.join(base, "tickets.parquet")
    frame(spark, "tickets", [_ticket(1, 1), _ticket(2, 5)]).coalesce(1).write.parquet(tickets)
    store = jobs._store

    def fail_on_unknown(rows, folder, batch):
        if folder.endswith("unknown_trips"):
            raise OSError("storage is gone")
        store(rows, folder, batch)

    monkeypatch.setattr(jobs, "_store", fail_on_unknown)
    with pytest.raises(Exception, match="storage is gone"):
        jobs.ticket_sales_stream(spark, base, out)
    monkeypatch.undo()
    frame(spark, "tickets", [_ticket(1, 1), _ticket(3, 1)]).coalesce(1).write.mode("append").parquet(tickets)
    for _ in range(2):
        assert [tuple(r) for r in jobs.ticket_sales_stream(spark, base, out).collect()] == [(1, 2, Decimal("20.00"))]


def test_outputs_replace_only_what_the_library_wrote(spark, scratch):
    mine = os.path.join(scratch, "mine")
    df = spark.createDataFrame([(1,)], "x int")
    write_output(df, mine)
    write_output(df.union(df), mine)
    assert spark.read.parquet(mine).count() == 2
    theirs = os.path.join(scratch, "theirs")
    df.write.parquet(theirs)
    with pytest.raises(ForeignOutput):
        write_output(df, theirs)
    assert spark.read.parquet(theirs).count() == 1


def test_order_revenue_stream_over_two_arrivals(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, x) for x in ("lines", "out", "ckpt"))
    d1, d2 = dt.date(2008, 1, 5), dt.date(2008, 1, 6)
    headers = frame(spark, "order_headers", [dict(orderid=1, orderdate=d1), dict(orderid=2, orderdate=d2)])

    def line(order, price, qty, disc):
        return dict(orderid=order, productid=7, unitprice=Decimal(price), qty=qty,
                    discount=None if disc is None else Decimal(disc))

    arrivals = [[line(1, "10.00", 3, "0.125"), line(2, "0.35", 1, "0.500")],
                [line(1, "10.00", 3, "0.125"), line(9, "5.00", 1, "0.000"), line(2, "1.00", 1, None)]]
    for rows in arrivals:
        frame(spark, "order_details", rows).coalesce(1).write.mode("append").parquet(src)
        stream = read_stream(spark, src, "order_details", max_files_per_trigger=1)
        daily, orphans = run_order_revenue(stream, headers, out, ckpt)
    got = sorted(tuple(r) for r in daily.collect())
    assert got == [(d1, 2, Decimal("52.50")), (d2, 2, Decimal("0.18"))]
    assert [r.orderid for r in orphans.collect()] == [9]
