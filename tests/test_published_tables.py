"""Tables published together: what a change writes, and what readers see. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from waybill.operators import dependencies
from waybill.operators.changes import delete_where, update_where
from waybill.operators.dependencies import minimal_dependencies
from waybill.operators.graph import team_sums
from waybill.operators.referential import ForeignKey, delete_across
from waybill.plans.deletions import TRANSPORT_KEYS, clear_out
from waybill.plans.spelling import one_edit_apart
from waybill.plans.timetable import repeat_trips
from waybill.sources.published import ConcurrentChange, TableFolder, publish_tables
from waybill.sources.schemas import TRANSPORT_TABLES

TRIP = "schedule_id bigint, route_id bigint, vin string, date_depart date, time_depart string"


def trips(spark, *days):
    return spark.createDataFrame([(i, 1, "v", d and dt.date.fromisoformat(d), "8:00") for i, d in enumerate(days)],
                                 TRIP).selectExpr("*", "cast(null as bigint) driver_id", "1 tickets_available")


def files(folder, name):
    return {part: {os.path.join(f, x) for f in folders for x in os.listdir(f"{folder.root}/{f}") if x.endswith(".parquet")}
            for part, folders in folder.parts()[name].items()}


@pytest.fixture()
def folder(spark, scratch):
    folder = TableFolder(spark, scratch + "/tables")
    with folder.change() as change:
        change.replace("trips", trips(spark, "2024-01-05", "2024-01-31", "2024-02-01", None))
        change.replace("tickets", spark.createDataFrame([(1, 1, 1, None, 1)], "ticket_id int, schedule_id int, pass_id int, "
                                                        "cost decimal(19,2), place_number int"))
    return folder


def test_adding_rows_keeps_all_files(spark, folder):
    before = files(folder, "trips")
    with folder.change() as change:
        change.add("trips", trips(spark, "2024-02-07", "2024-03-01"))
        assert change.read("trips").count() == 6 and folder.read("trips").count() == 4
    after = files(folder, "trips")
    assert set(before) == {"2024-01", "2024-02", "none"} and set(after) == {*before, "2024-03"}
    assert all(before[part] <= after[part] for part in before)
    assert after["2024-01"] == before["2024-01"] and after["2024-02"] > before["2024-02"]
    assert folder.read("trips", version=1).count() == 4


def test_edits_rewrite_the_months_they_touch(folder):
    before, january = files(folder, "trips"), F.col("date_depart") < "2024-02-01"
    with folder.change() as change:
        touched = change.read("trips").where(january)
        assert change.edit("trips", touched, lambda t: update_where(t, january, {"tickets_available": 9})) == ["2024-01"]
    after = files(folder, "trips")
    assert after["2024-01"].isdisjoint(before["2024-01"])
    assert after["2024-02"] == before["2024-02"] and after["none"] == before["none"]
    assert sorted(r.tickets_available for r in folder.read("trips").collect()) == [1, 1, 9, 9]
    with folder.change() as change:
        change.edit("trips", change.read("trips").where(january), lambda t: delete_where(t, january))
    assert set(files(folder, "trips")) == {"2024-02", "none"} and folder.read("trips").count() == 2


def test_tables_change_together_or_not_at_all(folder):
    with pytest.raises(ZeroDivisionError), folder.change() as change:
        change.replace("trips", folder.read("trips").limit(0))
        raise ZeroDivisionError
    assert folder.version() == 1 and folder.read("trips").count() == 4
    late = folder.change()
    with folder.change() as change:
        change.replace("trips", folder.read("trips").limit(1))
        change.replace("tickets", folder.read("tickets").limit(0))
    assert (folder.read("trips").count(), folder.read("tickets").count()) == (1, 0)
    with pytest.raises(ConcurrentChange), late:
        pass
    assert folder.version() == 2


def test_tables_are_created_once(folder):
    with folder.change() as change:
        change.create("trips")
        change.create("order_headers")
    assert folder.read("trips").count() == 4
    assert folder.read("order_headers").count() == 0 and folder.read("order_headers").columns[0] == "orderid"


def test_rows_may_not_move_into_other_months(spark, folder):
    with pytest.raises(ValueError, match="2024-02"), folder.change() as change:
        change.replace("trips", trips(spark, "2024-02-09"), ["2024-01"])


def test_repeated_trips_leave_other_months_untouched(spark, scratch):
    folder = publish_tables(spark, data_dir("sf0.01"), scratch + "/tables", ["trips", "routes", "vehicles", "tickets"])
    before = files(folder, "trips")
    new = {r[0] for r in repeat_trips(folder, "2027-11").select(F.date_format("date_depart", "yyyy-MM")).collect()}
    after = files(folder, "trips")
    assert new and {part for part in after if after[part] != before.get(part)} == new


def test_no_row_names_a_deleted_one(spark, scratch):
    folder = publish_tables(spark, data_dir("sf0.01"), scratch + "/tables", list(TRANSPORT_TABLES))
    clear_out(folder)
    before, after = ({n: folder.read(n, version) for n in TRANSPORT_TABLES} for version in (1, 2))
    assert all(after[n].count() < before[n].count() for n in ("trips", "tickets", "drivers", "passengers"))
    for k in TRANSPORT_KEYS:
        gone = before[k.parent].select(k.key).subtract(after[k.parent].select(k.key))
        assert after[k.child].join(gone, after[k.child][k.column] == gone[k.key]).count() == 0


def test_deletes_follow_each_key(spark):
    a = spark.createDataFrame([(1,), (2,), (9,)], "a int")
    b = spark.createDataFrame([(1, 1, 1), (2, 2, 2), (3, None, 1)], "b int, a int, c int")
    c = spark.createDataFrame([(0,), (1,), (2,)], "c int")
    keys = [ForeignKey("b", "a", "a", "a"), ForeignKey("b", "c", "c", "c", 0)]
    left, stay = delete_across({"a": a, "b": b, "c": c}, {"a": F.col("a") < 9, "b": F.col("b") == 1, "c": F.col("c") == 1}, keys)
    assert [tuple(r) for r in stay.collect()] == [("a", "2", 1)]
    assert {n: sorted(map(tuple, t.collect()), key=str) for n, t in left.items()} == {
        "a": [(2,), (9,)], "b": [(2, 2, 2), (3, None, 0)], "c": [(0,), (2,)]}
    with pytest.raises(ValueError, match="cycle"):
        delete_across({"a": a, "b": b}, {}, [ForeignKey("a", "a", "b", "b"), ForeignKey("b", "a", "a", "a")])


def test_dependencies_equal_trying_all_sets(spark):
    from itertools import combinations
    from random import Random

    draw = Random(7)
    rows = [(i % 40, draw.choice([None, 1, 2]), i % 5, i % 40 // 8, draw.randrange(3)) for i in range(120)]
    names = "abcde"
    expected = []
    for column in range(5):
        holding = []
        for n in range(1, 5):
            for s in combinations([c for c in range(5) if c != column], n):
                seen = {}
                if not any(h <= set(s) for h in holding) and all(
                        seen.setdefault(tuple(r[c] for c in s), r[column]) == r[column] for r in rows):
                    holding.append(set(s))
                    expected.append((tuple(names[c] for c in s), names[column]))
    table = spark.createDataFrame(rows, "a int, b int, c int, d int, e int")
    for sample in (5, 50_000):  # with few samples, nearly all candidates are tested on the table
        assert minimal_dependencies(table, sample) == sorted(expected)


def test_columns_that_determine_each_other_are_tested_once(spark, monkeypatch):
    tested, plain = [], dependencies._agreements

    def recorded(table, sets, *args):
        tested.extend(sets.values())
        return plain(table, sets, *args)

    monkeypatch.setattr(dependencies, "_agreements", recorded)
    rows = [(f"plate {i % 6}", i % 6, i // 6, None if i % 6 == i // 6 else i) for i in range(36)]
    found = minimal_dependencies(spark.createDataFrame(rows, "plate string, vin int, day int, trip int"))
    assert found == [
        (("day", "plate"), "trip"), (("day", "trip"), "plate"), (("day", "trip"), "vin"), (("day", "vin"), "trip"),
        (("plate",), "vin"), (("plate", "trip"), "day"), (("trip", "vin"), "day"), (("vin",), "plate")]
    assert len([s for s in tested if s in ({"day", "plate"}, {"day", "vin"})]) == 1


def test_teams_with_cycles(spark):
    boss = {1: None, 2: 1, 3: 2, 4: 3, 5: 99, 6: 7, 7: 8, 8: 6, 9: 8, 10: 9, 11: 11, 12: 11}
    found = team_sums(spark.createDataFrame([(k, v, k) for k, v in boss.items()], "id int, up int, v bigint"), "id", "up", ["v"])
    expected = {}
    for top in boss:
        team, size = {top}, 0
        while len(team) > size:
            size = len(team)
            team |= {k for k, v in boss.items() if v in team}
        expected[top] = sum(team)
    assert {r.id: r.v for r in found.collect()} == expected


def test_index_of_names_is_not_broadcast(spark):
    names = spark.createDataFrame([("k", "ab", 1), ("k", "ac", 2), ("k", "abc", 3)], "kind string, name string, uses int")
    found = one_edit_apart(names)
    assert sorted(map(tuple, found.collect())) == [("k", "ab", "ac", 1, 2), ("k", "abc", "ab", 3, 1), ("k", "abc", "ac", 3, 2)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_pairs_one_edit_apart(spark):
    names = ["", "a", "b", "ab", "aab", "aabb", "aaabb", "ёж", "еж", "ежи", "aabbc", "abab", "x" * 400, "x" * 401, "x" * 399 + "y"]
    found = one_edit_apart(spark.createDataFrame([("k", n) for n in names] + [("other", "a")], "kind string, name string"))

    def apart(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    expected = sorted(tuple(sorted((a, b))) for i, a in enumerate(names) for b in names[:i] if apart(a, b))
    assert sorted(tuple(sorted((r.a, r.b))) for r in found.collect()) == expected
