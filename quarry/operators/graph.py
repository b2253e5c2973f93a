"""Walks over parent links and longest paths in small per-group DAGs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_roots(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """For every node, the node where following ``parent`` links stops, and the steps taken.

    A walk stops at a node whose parent is null or names no node. Nodes whose walk enters a
    cycle get null root and null depth. Returns (node, root, depth).

    Pointer doubling: every round replaces each node's pointer by its pointer's pointer and
    adds the distances, so after ceil(log2(n)) + 1 rounds every terminating walk has reached
    its end. Each round is one join of n rows; the result is checkpointed to the shared
    checkpoint folder so the plan does not double in size with every round.
    """
    base = nodes.select(F.col(node).alias("n"), F.col(parent).alias("p")).dropDuplicates(["n"])
    known = base.select(F.col("n").alias("k"))
    # A parent that names no node ends the walk like a null parent.
    step = (
        base.join(known, F.col("p") == F.col("k"), "left")
        .select(
            "n",
            F.when(F.col("k").isNotNull(), F.col("k")).otherwise(F.col("n")).alias("ptr"),
            F.when(F.col("k").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("dist"),
        )
    )
    terminal = step.where(F.col("dist") == 0).select(F.col("n").alias("root_n"))
    n = step.count()
    rounds = int(math.ceil(math.log2(max(n, 2)))) + 1
    cur = step.checkpoint(eager=True)
    for _ in range(rounds):
        nxt = cur.alias("a").join(cur.alias("b"), F.col("a.ptr") == F.col("b.n"), "left").select(
            F.col("a.n").alias("n"),
            F.coalesce(F.col("b.ptr"), F.col("a.ptr")).alias("ptr"),
            (F.col("a.dist") + F.coalesce(F.col("b.dist"), F.lit(0))).alias("dist"),
        )
        cur = nxt.checkpoint(eager=True)
    out = cur.join(terminal, F.col("ptr") == F.col("root_n"), "left")
    ok = F.col("root_n").isNotNull()
    return out.select(
        F.col("n").alias(node),
        F.when(ok, F.col("ptr")).alias("root"),
        F.when(ok, F.col("dist")).cast("int").alias("depth"),
    )


def longest_paths(dag: DataFrame, group: list[str]) -> DataFrame:
    """Longest weighted path in the DAG of every group.

    Input rows: ``group`` columns, ``node`` (int), ``weight`` (long), ``parents`` (array of
    node ids; parents outside the group are ignored). A path runs from a node through
    parents; its length is the sum of its nodes' weights. Returns the group columns,
    ``length`` (greatest path length) and ``nodes`` (fewest nodes among longest paths).

    Nodes are settled in topological order. Every round settles those whose parents all are, and
    each of these tells its children the best path so far; so every edge is used once, and the rows
    that a round carries on become fewer. There are as many rounds as the longest chain has nodes.
    Nodes on a cycle, or behind one, have no longest path and are left out; a group of only such nodes
    gets no row. A row without a node, of weight 0, keeps a group that has none. Each round is checkpointed to the shared folder so the plan stays one round deep.
    """
    keys = [*group, "node"]
    nodes = dag.select(*group, "node", "weight", "parents").dropDuplicates(keys).checkpoint(eager=True)
    links = nodes.select(*group, F.col("node").alias("child"), F.explode(F.array_distinct("parents")).alias("node"))
    links = links.join(nodes.select(*keys), keys, "left_semi")
    missing = links.groupBy(*group, F.col("child").alias("node")).agg(F.count("*").alias("missing"))
    children = links.groupBy(*keys).agg(F.collect_list("child").alias("children"))
    # best: the longest path that ends at a settled parent, as (length, -nodes), compared in this order; a
    # path may start at any node, so one without length is left off
    none = F.struct(F.lit(0).cast("long").alias("l"), F.lit(0).alias("c"))
    waiting = nodes.join(missing, keys, "left").join(children, keys, "left").select(
        *keys, F.col("weight").cast("long").alias("weight"), F.coalesce("missing", F.lit(0)).alias("missing"), "children", F.lit(None).cast("struct<l: bigint, c: int>").alias("best")
    )
    top = None
    while True:
        waiting = waiting.checkpoint(eager=True)
        ready = waiting.where("missing = 0")
        before = F.greatest("best", none)
        own = F.struct((before["l"] + F.col("weight")).alias("l"), (before["c"] - F.when(F.col("node").isNull(), 0).otherwise(1)).alias("c"))
        ready = ready.select(*group, "children", own.alias("b"))
        ends = ready.groupBy(*group).agg(F.max("b").alias("b"))
        top = ends if top is None else top.union(ends)
        told = ready.select(*group, F.explode("children").alias("node"), "b").groupBy(*keys).agg(F.max("b").alias("b"), F.count("*").alias("n"))
        if not told.limit(1).count():
            break
        waiting = waiting.where("missing > 0").join(told, keys, "left").select(
            *keys, "weight", (F.col("missing") - F.coalesce("n", F.lit(0))).alias("missing"), "children", F.greatest("best", "b").alias("best")
        )
    top = top.groupBy(*group).agg(F.max("b").alias("b"))
    return top.select(*group, F.col("b.l").alias("length"), (-F.col("b.c")).cast("int").alias("nodes"))
