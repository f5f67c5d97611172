"""Hierarchies, reachability and model checks, against brute-force answers."""

from __future__ import annotations

import random
from collections import deque

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from waybill.operators.graph import hierarchy_roots, reachable
from waybill.operators.modeling import childless_parents, dependency_breaks, lossless_check, normalize, rejoin
from waybill.operators.ranking import rank_desc, running_max_before


def _brute_roots(parent: dict):
    out = {}
    for n in parent:
        seen, cur, depth = set(), n, 0
        while True:
            up = parent.get(cur)
            if up is None or up not in parent:
                out[n] = (cur, depth)
                break
            if cur in seen:
                out[n] = (None, None)
                break
            seen.add(cur)
            cur, depth = up, depth + 1
    return out


def test_hierarchy_with_cycle_and_dangling_manager(spark):
    parent = {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5, 7: 6, 8: 7, 9: 8, 10: 99, 11: 10, 20: 21, 21: 22, 22: 20,
              23: 22}
    df = spark.createDataFrame(list(parent.items()), "id bigint, up bigint")
    got = {r.id: (r.top, r.depth) for r in hierarchy_roots(df, "id", "up").collect()}
    assert got == _brute_roots(parent)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(0, 10_000))
def test_hierarchy_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    n = rnd.randint(1, 40)
    parent = {i: (rnd.choice([None, n + 5] + list(range(n))) if rnd.random() < 0.9 else None) for i in range(n)}
    df = spark.createDataFrame([(k, v) for k, v in parent.items()], "id bigint, up bigint")
    got = {r.id: (r.top, r.depth) for r in hierarchy_roots(df, "id", "up").collect()}
    assert got == _brute_roots(parent)


def _brute_reach(edges, origin):
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
    dist, q = {origin: 0}, deque([origin])
    while q:
        u = q.popleft()
        for v in adj.get(u, ()):
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    return {k: v for k, v in dist.items() if k != origin}


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(0, 10_000))
def test_reach_matches_breadth_first_search(spark, seed):
    rnd = random.Random(seed)
    towns = [f"T{i}" for i in range(12)] + ["T1 "]
    edges = [(rnd.choice(towns), rnd.choice(towns)) for _ in range(rnd.randint(0, 30))]
    df = spark.createDataFrame(edges or [("x", "y")], "depart string, arrive string")
    if not edges:
        df = df.limit(0)
    got = {r.node: r.hops for r in reachable(df, "depart", "arrive", "T0").collect()}
    assert got == _brute_reach(edges, "T0")


def test_dependencies_count_null_as_a_value(spark):
    df = spark.createDataFrame([("Paris", "FR"), ("Paris", None), ("Paris", "FR"), ("Rome", "IT")],
                               "city string, country string")
    got = [tuple(r) for r in dependency_breaks(df, "city_country", ["city"], ["country"]).collect()]
    assert got == [("city_country", "Paris", 2)]


def test_lossless_split_reports_lost_and_spurious(spark):
    flat = spark.createDataFrame([(1, "A", "r1"), (2, "A", "r2"), (3, None, "r3"), (4, "B", None)],
                                 "custid bigint, city string, region string")
    got = sorted(tuple(r) for r in lossless_check(flat, ["custid", "city"], ["city", "region"], ["city"]).collect())
    assert got == [(1, "A", "r2", "spurious"), (2, "A", "r1", "spurious"), (3, None, "r3", "lost")]
    good = flat.where("city is not null and custid <> 2")
    assert lossless_check(good, ["custid", "city"], ["city", "region"], ["city"]).count() == 0


def test_normalize_and_rejoin_round_trip(spark):
    flat = spark.createDataFrame([(1, 10, "A", "v1", "M"), (2, 10, "A", "v2", "N"), (3, 11, "B", "v1", "M")],
                                 "trip bigint, route bigint, town string, vin string, model string")
    ents = normalize(flat, {"trip": ["trip", "route", "vin"], "route": ["route", "town"], "vehicle": ["vin", "model"]})
    back = rejoin([(ents["trip"], []), (ents["route"], ["route"]), (ents["vehicle"], ["vin"])])
    assert sorted(tuple(r) for r in back.select(*flat.columns).collect()) == sorted(tuple(r) for r in flat.collect())
    parents = spark.createDataFrame([(10,), (11,), (12,)], "route bigint")
    assert [r.route for r in childless_parents(parents, "route", flat, "route").collect()] == [12]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 6))), min_size=1, max_size=50),
       parts=st.integers(1, 6))
def test_rank_matches_brute_force(spark, rows, parts):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id int, g int, v int")
    got = {r.id: r.rk for r in rank_desc(df, ["g"], "v", "rk", partitions=parts).collect()}
    for i, (g, v) in enumerate(rows):
        same = [w for h, w in rows if h == g]
        if v is None:
            want = 1 + sum(1 for w in same if w is not None)
        else:
            want = 1 + sum(1 for w in same if w is not None and w > v)
        assert got[i] == want


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.integers(-5, 20)), min_size=1, max_size=60), parts=st.integers(1, 7),
       seed=st.integers(0, 1000))
def test_running_max_matches_brute_force(spark, values, parts, seed):
    ids = list(range(len(values)))
    random.Random(seed).shuffle(ids)
    df = spark.createDataFrame(list(zip(ids, values)), "k int, v int").repartition(3)
    got = {r.k: r.m for r in running_max_before(df, "k", "v", "m", partitions=parts).collect()}
    by_key = dict(zip(ids, values))
    for k in ids:
        earlier = [by_key[j] for j in range(k) if by_key[j] is not None]
        assert got[k] == (max(earlier) if earlier else None)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.integers(0, 6), st.one_of(st.none(), st.sampled_from("ABC")),
                               st.one_of(st.none(), st.sampled_from("xyz"))), max_size=30))
def test_lossless_check_matches_full_rejoin(spark, rows):
    flat = spark.createDataFrame(rows, "custid int, city string, region string")
    got = sorted((tuple(r) for r in lossless_check(flat, ["custid", "city"], ["city", "region"], ["city"]).collect()),
                 key=str)
    distinct = set(rows)
    a = {(c, t) for c, t, _ in distinct}
    b = {(t, g) for _, t, g in distinct}
    rejoined = {(c, t, g) for c, t in a for t2, g in b if t is not None and t == t2}
    want = sorted([r + ("lost",) for r in distinct - rejoined] + [r + ("spurious",) for r in rejoined - distinct],
                  key=str)
    assert got == want


def test_dependency_with_two_column_left_side(spark):
    df = spark.createDataFrame([("A", None, 5), ("A", None, 6), ("A", "B", 5), ("A", "B", 5), ("C", "D", None),
                                ("C", "D", 1)], "depart string, arrive string, distance int")
    got = sorted(tuple(r) for r in dependency_breaks(df, "route_distance", ["depart", "arrive"], ["distance"]).collect())
    assert got == [("route_distance", "A|", 2), ("route_distance", "C|D", 2)]
