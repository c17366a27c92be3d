"""Iterative graph operators: chains of parent links and connected components.

Both run as a short loop of joins and aggregations on the executors. The
driver only counts rows still changing to decide when to stop, and lineage
is cut every round with a reliable checkpoint in the folder the session
names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_ready(spark: SparkSession) -> None:
    """Make sure reliable checkpoints have a folder, taken from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster before running this job")
    sc.setCheckpointDir(folder)


def _cut(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def resolve_chains(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Follow parent links to the root of every node by pointer jumping.

    A parent that names no node ends the chain. Returns ``id_col``, ``root``
    and ``depth`` (links followed); nodes on or leading into a cycle get NULL
    for both. Rounds are logarithmic in the longest chain.
    """
    spark = nodes.sparkSession
    checkpoint_ready(spark)
    ids = nodes.select(F.col(id_col).alias("_id"), F.col(parent_col).alias("_p"))
    known = ids.select(F.col("_id").alias("_k"))
    linked = ids.join(known, ids["_p"] == known["_k"], "left")
    has_parent = F.col("_k").isNotNull()
    state = _cut(
        linked.select(
            "_id",
            F.when(has_parent, F.col("_p")).alias("nxt"),
            F.when(has_parent, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("d"),
            F.when(~has_parent, F.col("_id")).alias("root"),
        )
    )
    total = state.count()
    while True:
        open_rows = state.filter(F.col("root").isNull() & (F.col("d") <= F.lit(total)))
        if open_rows.limit(1).count() == 0:
            break
        t = state.select(F.col("_id").alias("_t"), F.col("nxt").alias("t_nxt"), F.col("d").alias("t_d"), F.col("root").alias("t_root"))
        u = state.filter(F.col("root").isNull()).join(t, F.col("nxt") == F.col("_t"), "left")
        stepped = u.select(
            "_id",
            F.when(F.col("t_root").isNull(), F.col("t_nxt")).alias("nxt"),
            (F.col("d") + F.col("t_d")).alias("d"),
            F.col("t_root").alias("root"),
        )
        state = _cut(state.filter(F.col("root").isNotNull()).unionByName(stepped))
    resolved = F.col("root").isNotNull()
    return state.select(
        F.col("_id").alias(id_col),
        F.when(resolved, F.col("root")).alias("root"),
        F.when(resolved, F.col("d")).alias("depth"),
    )


def chain_members(heads: DataFrame, links: DataFrame, node: str, parent: str, limit: str) -> DataFrame:
    """Every node of the parent chain of each head: ``head``, ``node`` and ``limit``.

    ``limit`` is the least ``limit`` of the links followed from the head to the node, NULL for the head
    itself. Each round doubles the distance covered, so rounds are logarithmic in the longest chain. Heads must not lead into a
    cycle (see :func:`resolve_chains`).
    """
    checkpoint_ready(heads.sparkSession)
    found = _cut(heads.select(F.col(node).alias("head"), F.col(node).alias("at"), F.lit(None).cast(links.schema[limit].dataType).alias("low")))
    jumps = _cut(links.filter(F.col(parent).isNotNull()).select(F.col(node).alias("at"), F.col(parent).alias("to"), F.col(limit).alias("next")))
    while True:
        further = _cut(found.join(jumps, "at").select("head", F.col("to").alias("at"), F.least("low", "next").alias("low")))
        if further.isEmpty():
            return found.select("head", F.col("at").alias(node), F.col("low").alias(limit))
        found = _cut(found.unionByName(further))
        second = jumps.select(F.col("at").alias("to"), F.col("to").alias("end"), F.col("next").alias("then"))
        jumps = _cut(jumps.join(second, "to").select("at", F.col("end").alias("to"), F.least("next", "then").alias("next")))


def connected_components(members: DataFrame, node: str, key: str) -> DataFrame:
    """Group nodes that share any key, transitively; the group id is the smallest node.

    ``members`` holds (node, key) pairs; rows with a NULL key only register
    the node. All nodes of a key are linked to the least of them (an aggregation that tasks
    combine, so a very common key costs no more than a rare one), and :func:`link_components`
    does the rest. Returns ``node`` and ``group_id``.
    """
    checkpoint_ready(members.sparkSession)
    pairs = _cut(members.select(F.col(node).alias("n"), F.col(key).alias("k")).distinct())
    shared = pairs.filter("k is not null")
    least = shared.groupBy("k").agg(F.min("n").alias("m"), F.count("*").alias("nodes")).filter("nodes > 1")
    groups = link_components(shared.join(least, "k").select("n", "m"), "n", "m")
    return pairs.select("n").distinct().join(groups, F.col("n") == F.col("node"), "left").select(
        F.col("n").alias(node), F.coalesce("component", "n").alias("group_id")
    )


def link_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of an undirected graph given by its links.

    Returns ``node`` and ``component`` (its smallest node) for every node that
    has a link. Each round links every node's larger neighbours to its smallest one, then
    every node's smaller neighbours to the smallest of them. Distances shrink by
    a constant factor each round, so long chains take few rounds, and links never become more.
    """
    checkpoint_ready(links.sparkSession)
    edges = _cut(links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).filter("u > v").distinct())
    digest = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    before = digest(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u > v")
        edges = _cut(moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        after = digest(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
