"""Data-change operators on small hand-built tables, with properties checked by hypothesis."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from waybill.operators.changes import (
    ColumnExists, DuplicateKeys, assign_ids, delete_where, fill_defaults, insert_rows, lookup_unique,
    rename_column, update_where, upsert,
)

ROWS = "k bigint, a string, b int"


def _set(df):
    return sorted(tuple(r) for r in df.collect())


def test_insert_matches_columns_by_name(spark):
    t = spark.createDataFrame([(1, "x", 5)], ROWS)
    new = spark.createDataFrame([(7, 2)], "b int, k bigint")
    assert _set(insert_rows(t, new)) == [(1, "x", 5), (2, None, 7)]


def test_fill_defaults_only_fills_nulls(spark):
    df = spark.createDataFrame([(1, None, None), (2, "", 0)], ROWS)
    assert _set(fill_defaults(df, {"a": "not set", "b": 70})) == [(1, "not set", 70), (2, "", 0)]


def test_update_where_leaves_unknown_conditions(spark):
    df = spark.createDataFrame([(1, "x", 5), (2, None, 6), (3, "y", 7)], ROWS)
    out = update_where(df, F.col("a") == "x", {"b": F.col("b") * 10})
    assert _set(out) == [(1, "x", 50), (2, None, 6), (3, "y", 7)]


def test_delete_where_keeps_null_condition(spark):
    df = spark.createDataFrame([(1, "x", 70), (2, "y", None), (3, "z", 10), (3, "z", 10)], ROWS)
    assert _set(delete_where(df, F.col("b") > 62)) == [(2, "y", None), (3, "z", 10), (3, "z", 10)]


def test_rename_refuses_existing_name_and_round_trips(spark):
    df = spark.createDataFrame([(1, "x", 5)], ROWS)
    with pytest.raises(ColumnExists):
        rename_column(df, "k", "a")
    back = rename_column(rename_column(df, "k", "key"), "key", "k")
    assert back.columns == df.columns and _set(back) == _set(df)


def test_upsert_overwrites_with_nulls_and_refuses_repeats(spark):
    target = spark.createDataFrame([(1, "x", 5), (2, "y", 6)], ROWS)
    incoming = spark.createDataFrame([(2, None, 9), (3, "z", None)], ROWS)
    assert _set(upsert(target, incoming, ["k"])) == [(1, "x", 5), (2, None, 9), (3, "z", None)]
    twice = spark.createDataFrame([(2, "a", 1), (2, "b", 2)], ROWS)
    with pytest.raises(DuplicateKeys):
        upsert(target, twice, ["k"])


keys = st.lists(st.integers(min_value=0, max_value=30), unique=True, max_size=12)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(t_keys=keys, i_keys=keys, seed=st.integers(0, 100))
def test_upsert_is_idempotent(spark, t_keys, i_keys, seed):
    target = spark.createDataFrame([(k, f"t{k}", k) for k in t_keys], ROWS)
    incoming = spark.createDataFrame([(k, None if (k + seed) % 3 == 0 else f"i{k}", seed) for k in i_keys], ROWS)
    once = upsert(target, incoming, ["k"])
    assert _set(upsert(once, incoming, ["k"])) == _set(once)
    assert sorted(r.k for r in once.collect()) == sorted(set(t_keys) | set(i_keys))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.tuples(st.integers(0, 5), st.one_of(st.none(), st.integers(0, 3))), min_size=1,
                       max_size=40),
       parts=st.integers(1, 7), start=st.integers(0, 1000))
def test_assigned_ids_ignore_partitioning(spark, values, parts, start):
    df = spark.createDataFrame(values, "a int, b int").repartition(parts)
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()]
    got = assign_ids(df, order, "id", start, partitions=parts).collect()
    ids = sorted(r.id for r in got)
    assert ids == list(range(start + 1, start + len(values) + 1))
    ordered = sorted(got, key=lambda r: r.id)
    as_keys = [(r.a, -1 if r.b is None else r.b) for r in ordered]
    assert as_keys == sorted(as_keys)


def test_assign_ids_starts_after_a_largest_id(spark):
    existing = spark.createDataFrame([(40,), (7,)], "id bigint")
    rows = spark.createDataFrame([("b",), ("a",)], "name string")
    got = assign_ids(rows, [F.col("name")], "id", existing.agg(F.max("id")))
    assert _set(got) == [("a", 41), ("b", 42)]


def test_lookup_unique_reports_missing_and_ambiguous(spark):
    # Names made up for the test; two drivers share one name.
    dim = spark.createDataFrame([(1, "Ivanov", "B"), (2, "Ivanov", "B"), (3, "Petrov", "C"), (4, None, "C")],
                                "id bigint, name string, cat string")
    req = spark.createDataFrame([(10, "Ivanov", "B"), (11, "Petrov", "C"), (12, "Sidorov", "B"), (13, None, "C")],
                                "rid int, name string, cat string")
    got = {r.rid: (r.found, r.n) for r in lookup_unique(req, dim, ["name", "cat"], "id", "found", "n").collect()}
    assert got == {10: (None, 2), 11: (3, 1), 12: (None, 0), 13: (None, 0)}


def test_fill_defaults_adds_absent_columns(spark):
    df = spark.createDataFrame([(1, None)], "k bigint, a string")
    out = fill_defaults(df, {"a": "x", "speed": 70}, types={"speed": "int"})
    assert out.columns == ["k", "a", "speed"] and tuple(out.first()) == (1, "x", 70)
    assert out.schema["speed"].dataType.simpleString() == "int"


def test_lookup_can_fail_on_ambiguity(spark):
    dim = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "id bigint, name string")
    req = spark.createDataFrame([("b",)], "name string")
    assert lookup_unique(req, dim, ["name"], "id", "found", ambiguous="error").first().found == 3
    bad = spark.createDataFrame([("a",)], "name string")
    with pytest.raises(Exception, match="several rows match"):
        lookup_unique(bad, dim, ["name"], "id", "found", ambiguous="error").collect()
