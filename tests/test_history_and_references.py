"""Referential actions, price batches, snapshots and concurrent changes on small tables."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from waybill.functions.money import raise_percent
from waybill.operators.integrity import check, orphans
from waybill.operators.referential import (
    cascade_key_update, delete_set_default, delete_set_null, purge_with_children, rekey,
)
from waybill.operators.versioning import (
    RAISE, SET, ChangeBatch, apply_change_batches, diff_tables, resolve_concurrent,
)
from waybill.plans.pricing import apply_price_batches, price_state_as_of

GOODS = "productid bigint, productname string, unitprice decimal(19,2)"
CHANGES = "batch_id int, productid bigint, kind string, amount decimal(19,2)"


def _goods(spark):
    # Small goods table: a tractor, a broom and a bucket.
    return spark.createDataFrame([(1, "tractor", Decimal("7550.00")), (2, "broom", Decimal("230.00")),
                                  (3, "bucket", Decimal("150.00"))], GOODS)


def test_batches_reproduce_recorded_prices(spark, scratch):
    changes = spark.createDataFrame([
        (1, 1, RAISE, Decimal(30)), (1, 2, RAISE, Decimal(13)),
        (2, 2, RAISE, Decimal(30)), (2, 3, SET, Decimal("250.00")),
        (3, 1, SET, Decimal("-1.00")), (3, 3, SET, Decimal("5.00")),
    ], CHANGES)
    got = {r.productid: (r.unitprice, r.last_batch)
           for r in apply_price_batches(_goods(spark), changes, scratch).collect()}
    assert got == {1: (Decimal("9815.00"), 1), 2: (Decimal("336.70"), 2), 3: (Decimal("250.00"), 2)}
    rejected = spark.read.parquet(scratch + "/rejected_batches").collect()
    assert [(r.batch_id, r.reason) for r in rejected] == [(3, "negative price")]
    after_one = {r.productid: (r.unitprice, r.batch_id)
                 for r in price_state_as_of(_goods(spark), changes, 1).collect()}
    assert after_one == {1: (Decimal("9815.00"), 1), 2: (Decimal("259.90"), 1), 3: (Decimal("150.00"), 0)}


def test_rejected_batch_changes_nothing(spark, scratch):
    changes = spark.createDataFrame([(1, 1, SET, Decimal("-5.00")), (1, 2, SET, Decimal("1.00"))], CHANGES)
    got = {r.productid: (r.unitprice, r.last_batch)
           for r in apply_price_batches(_goods(spark), changes, scratch).collect()}
    assert got == {1: (Decimal("7550.00"), 0), 2: (Decimal("230.00"), 0), 3: (Decimal("150.00"), 0)}


def test_concurrent_changes_earlier_wins(spark):
    goods = _goods(spark).withColumn("unitprice", F.when(F.col("productid") == 3, F.lit(Decimal("250.00")))
                                     .otherwise(F.col("unitprice")).cast("decimal(19,2)"))
    earlier = goods.where("productid = 3").select("productid", (F.col("unitprice") * 3).cast("decimal(19,2)")
                                                  .alias("unitprice"))
    later = goods.where("productid in (2, 3)").select("productid", F.concat("productname", F.lit(" (new)"))
                                                      .alias("productname"))
    table, conflicts = resolve_concurrent(goods, earlier, later, ["productid"])
    rows = {r.productid: (r.productname, r.unitprice) for r in table.collect()}
    assert rows[3] == ("bucket", Decimal("750.00"))
    assert rows[2] == ("broom (new)", Decimal("230.00"))
    assert [r.productid for r in conflicts.collect()] == [3]


def test_diff_tables(spark):
    before = spark.createDataFrame([(1, "a", None), (2, "b", 1), (3, "c", 1)], "k int, x string, y int")
    after = spark.createDataFrame([(1, "a", None), (2, "b", None), (4, "d", 1)], "k int, x string, y int")
    got = sorted(tuple(r) for r in diff_tables(before, after, ["k"]).collect())
    assert got == [(2, "changed"), (3, "removed"), (4, "added")]


TRIPS = "schedule_id bigint, route_id bigint, driver_id bigint, day int"


def test_referential_actions(spark):
    trips = spark.createDataFrame([(1, 10, 5, 1), (2, 20, 6, 2), (3, 99, None, 3)], TRIPS)
    key_map = spark.createDataFrame([(10, 1010)], "old_key bigint, new_key bigint")
    assert sorted(r.route_id for r in cascade_key_update(trips, key_map, "route_id").collect()) == [20, 99, 1010]
    removed = spark.createDataFrame([(5,), (7,)], "driver_id bigint")
    assert sorted((r.schedule_id, r.driver_id) for r in delete_set_null(trips, removed, "driver_id").collect()) \
        == [(1, None), (2, 6), (3, None)]
    vehicles = spark.createDataFrame([("v1", "trolleybus"), ("v2", "bus"), ("v3", None)], "vin string, type string")
    gone = spark.createDataFrame([("trolleybus",)], "type string")
    assert sorted((r.vin, r.type or "") for r in delete_set_default(vehicles, gone, "type", "not set").collect()) \
        == [("v1", "not set"), ("v2", "bus"), ("v3", "")]


def test_purge_removes_children_first(spark):
    trips = spark.createDataFrame([(1, 10, 5, 1), (2, 20, 6, 9), (3, 30, 6, None)], TRIPS)
    tickets = spark.createDataFrame([(100, 1), (101, 2), (102, 77), (102, 77)], "ticket_id bigint, schedule_id bigint")
    kept_trips, kept_tickets = purge_with_children(trips, "schedule_id", F.col("day") < 5, tickets, "schedule_id")
    assert sorted(r.schedule_id for r in kept_trips.collect()) == [2, 3]
    assert sorted(tuple(r) for r in kept_tickets.collect()) == [(101, 2), (102, 77), (102, 77)]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parents=st.lists(st.integers(1, 30), unique=True, min_size=1, max_size=15),
       refs=st.lists(st.one_of(st.none(), st.integers(1, 35)), max_size=30), shift=st.integers(100, 200))
def test_cascade_leaves_no_new_orphans(spark, parents, refs, shift):
    parent = spark.createDataFrame([(p,) for p in parents], "route_id bigint")
    child = spark.createDataFrame([(i, r) for i, r in enumerate(refs)], "schedule_id bigint, route_id bigint")
    changed = [p for p in parents if p % 2 == 0]
    key_map = spark.createDataFrame([(p, p + shift) for p in changed], "old_key bigint, new_key bigint")
    new_parent = rekey(parent, key_map, "route_id")
    new_child = cascade_key_update(child, key_map, "route_id")
    before = sorted(r.row_key for r in orphans(child, "trips", "route_id", parent).collect())
    after = sorted(r.row_key for r in orphans(new_child, "trips", "route_id", new_parent).collect())
    assert before == after
    assert new_child.join(key_map.select(F.col("old_key").alias("route_id")), "route_id", "left_semi").count() == 0


def test_goods_history_batches_and_collision(spark):
    goods = _goods(spark)
    positive = [check("unitprice", F.col("unitprice") >= 0)]

    def reprice(changes):
        def run(df):
            new = F.col("unitprice")
            for pid, pct in changes:
                new = F.when(F.col("productid") == pid, raise_percent(F.col("unitprice"), pct)).otherwise(new)
            return df.withColumn("unitprice", new)
        return run

    def set_price(pid, price):
        return lambda df: df.withColumn("unitprice", F.when(F.col("productid") == pid, F.lit(Decimal(price)))
                                        .otherwise(F.col("unitprice")).cast("decimal(19,2)"))

    def add(pid, name, price):
        return lambda df: df.unionByName(spark.createDataFrame([(pid, name, Decimal(price))], GOODS))

    batches = [
        ChangeBatch(1, reprice([(1, 30), (2, 13)])),
        ChangeBatch(2, lambda df: set_price(3, "250.00")(reprice([(2, 30)])(df))),
        ChangeBatch(3, add(6, "rake", "100.00")),
        ChangeBatch(4, add(7, "spade", "185.00")),
        ChangeBatch(5, set_price(7, "-1.00")),
    ]
    table, decision = apply_change_batches(goods, batches, ["productid"], positive, stamp="batch_id")
    rows = {r.productid: (r.unitprice, r.batch_id) for r in table.collect()}
    assert rows == {1: (Decimal("9815.00"), 1), 2: (Decimal("336.70"), 2), 3: (Decimal("250.00"), 2),
                    6: (Decimal("100.00"), 3), 7: (Decimal("185.00"), 4)}
    assert decision.accepted == [1, 2, 3, 4] and decision.rejected == [(5, "rule broken")]

    current = table.drop("batch_id")
    earlier = current.where("productid = 3").select("productid", (F.col("unitprice") * 3).cast("decimal(19,2)")
                                                    .alias("unitprice"))
    later = current.where("productid = 3").select("productid", F.concat("productname", F.lit(" (new)"))
                                                  .alias("productname"))
    resolved, _ = resolve_concurrent(current, earlier, later, ["productid"])
    assert resolved.where("productid = 3").select("productname", "unitprice").first() == ("bucket", Decimal("750.00"))
