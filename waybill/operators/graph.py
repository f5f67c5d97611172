"""Iterative graph jobs on tables: hierarchy roots, sums over whole teams, and shortest reach.

All run as a loop of joins over whole tables. Each round is stored in the
shared checkpoint folder, so the plan stays one round deep and a lost
executor recomputes at most one round. The number of rounds grows with the
logarithm of the hierarchy depth (pointer jumping) or with the graph's
distance from the origin (breadth-first search); only row counts return to
the driver between rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.session import cut_lineage


def hierarchy_roots(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """``(node, top, depth)``: the root of each node's parent chain and the steps to it.

    A node whose parent is NULL or names no node is a root (depth 0). Pointer
    jumping: every waiting node points at an ancestor and a distance; each
    round replaces the pointer by the pointer's own pointer and adds the
    distances, so a chain of length ``d`` resolves in about ``log2(d)``
    rounds. A node that has reached its root is put aside and only looked up
    by its own id, so nodes that share a root never gather on it. Nodes on a
    cycle, or below one, never reach a root and get NULL top and depth. Rounds
    stop when one resolves nothing.
    """
    n = nodes.select(F.col(node).alias("id"), F.col(parent).alias("up"))
    known = n.select(F.col("id").alias("up")).distinct().withColumn("_exists", F.lit(True))
    is_root = F.col("_exists").isNull()
    state = cut_lineage(n.join(known, "up", "left").select(
        "id", F.when(is_root, F.col("id")).otherwise(F.col("up")).alias("ptr"),
        F.when(is_root, F.lit(0)).otherwise(F.lit(1)).alias("dist"), is_root.alias("done")))
    resolved, waiting = state.where("done"), state.where("NOT done")
    left = waiting.count()
    while left:
        hop = resolved.union(waiting).select(F.col("id").alias("ptr"), F.col("ptr").alias("next_ptr"),
                                             F.col("dist").alias("next_dist"), F.col("done").alias("next_done"))
        state = cut_lineage(waiting.join(hop, "ptr").select(
            "id", F.col("next_ptr").alias("ptr"), (F.col("dist") + F.col("next_dist")).alias("dist"),
            F.col("next_done").alias("done")))
        resolved, waiting = resolved.union(state.where("done")), state.where("NOT done")
        still = waiting.count()
        if still == left:
            break
        left = still
    return resolved.union(waiting).select(
        F.col("id").alias(node),
        F.when(F.col("done"), F.col("ptr")).alias("top"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"))


def team_sums(nodes: DataFrame, node: str, parent: str, values: list[str]) -> DataFrame:
    """``(node, *values)``, each value summed over the node and everybody below it, each counted once.

    In round ``k`` every node hands its sums to its ancestor ``2^k`` steps up,
    which then covers twice as many levels, so a chain of length ``d`` takes
    about ``log2(d)`` rounds and no list of all pairs is made. Members of a
    cycle are all below each other: they share the sum of the whole cycle.
    """
    n = nodes.select(F.col(node).alias("id"), F.col(parent).alias("up"), *values)
    edges = n.join(n.select(F.col("id").alias("up")).distinct(), "up", "left_semi").select("id", "up")
    rings = _rings(hierarchy_roots(nodes, node, parent).where("top IS NULL").select(F.col(node).alias("id")).join(edges, "id"))
    ups = cut_lineage(edges.join(rings.select("id"), "id", "left_anti"))
    sums = cut_lineage(n.select("id", *values))
    while not ups.isEmpty():
        handed = ups.join(sums, "id").groupBy("up").agg(*[F.sum(v).alias(f"_{v}") for v in values])
        sums = cut_lineage(sums.join(handed.withColumnRenamed("up", "id"), "id", "left").select(
            "id", *[(F.col(v) + F.coalesce(F.col(f"_{v}"), F.lit(0))).cast(n.schema[v].dataType).alias(v) for v in values]))
        ups = cut_lineage(ups.join(ups.select(F.col("id").alias("up"), F.col("up").alias("next")), "up")
                          .select("id", F.col("next").alias("up")))
    whole = rings.join(sums, "id").groupBy("ring").agg(*[F.sum(v).alias(f"_{v}") for v in values])
    shared = rings.join(whole, "ring").drop("ring")
    return sums.join(shared, "id", "left").select(
        F.col("id").alias(node), *[F.coalesce(F.col(f"_{v}").cast(n.schema[v].dataType), F.col(v)).alias(v) for v in values])


def _rings(edges: DataFrame) -> DataFrame:
    """``(id, ring)``: the members of cycles with the smallest id of their cycle.

    Every node of ``edges`` (id, up) leads into a cycle. After as many steps as
    there are nodes, each stands on its cycle, and together they cover it.
    """
    state = cut_lineage(edges.select("id", "up", F.least("id", "up").alias("ring")))
    steps, count = 1, state.count()
    while steps < count:
        ahead = state.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("ring").alias("least"))
        state = cut_lineage(state.join(ahead, "up").select(
            "id", F.col("next").alias("up"), F.least("ring", "least").alias("ring")))
        steps *= 2
    return state.join(state.select(F.col("up").alias("id")).distinct(), "id", "left_semi").select("id", "ring")


def reachable(edges: DataFrame, src: str, dst: str, origin: str) -> DataFrame:
    """``(node, hops)``: nodes reachable from ``origin`` over directed edges, with the fewest hops.

    Breadth-first search as joins: the frontier (nodes first reached in the
    last round) joins the distinct edges, and nodes already reached are
    removed with an anti join. The origin is reached with zero hops and is
    not returned. Only whether a round found new nodes reaches the driver.
    """
    e = edges.select(F.col(src).alias("from"), F.col(dst).alias("to")).where(
        F.col("from").isNotNull() & F.col("to").isNotNull()).distinct()
    e = cut_lineage(e)
    spark = edges.sparkSession
    visited = cut_lineage(spark.createDataFrame([(origin, 0)], "node string, hops int"))
    frontier = visited
    hops = 0
    while True:
        hops += 1
        nxt = (frontier.select(F.col("node").alias("from")).join(e, "from")
               .select(F.col("to").alias("node")).distinct()
               .join(visited.select("node"), "node", "left_anti")
               .withColumn("hops", F.lit(hops)))
        nxt = cut_lineage(nxt)
        if nxt.limit(1).count() == 0:
            break
        visited = cut_lineage(visited.unionByName(nxt))
        frontier = nxt
    return visited.where(F.col("hops") > 0)
