"""Following next-page links through fetched pages, for every start at once.

Each fetched URL has at most one successor (the next-page link of its first
fetched page, when that target was fetched too), so the pages form chains
that may end in a loop.  Walking them one step per Spark job would take as
many jobs as the longest chain; pointer doubling takes log2 of it: in round k
every node learns the node 2^k steps ahead, by joining the state with itself.
Each round's state is checkpointed to the shared folder, so lineage stays
short and a lost executor costs one round at most.

A walk stops at a node without successor (depth = steps + 1) or when it would
revisit a node.  Nodes that never reach an end lead into a loop: the loop's
length is counted over the loop nodes, the distance to the loop comes from a
second doubling pass in which loop nodes are ends, and the walk's last node
is the loop node just before the entry.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.sources.workspace import ensure_checkpoint_dir


def _double(state: DataFrame, rounds: int) -> DataFrame:
    """Apply ``rounds`` doubling rounds to (node, J, d, M); stop early once every walk has ended."""
    for _ in range(rounds):
        ahead = state.select(
            F.col("node").alias("__n"), F.col("J").alias("__J"), F.col("d").alias("__d"), F.col("M").alias("__M")
        )
        state = state.join(ahead, F.col("J") == F.col("__n")).select(
            "node",
            F.col("__J").alias("J"),
            (F.col("d") + F.col("__d")).alias("d"),
            F.least("M", "__M").alias("M"),
            F.col("__d").alias("__moved"),
        ).checkpoint()
        moving = state.filter(F.col("__moved") > 0).limit(1).count()
        state = state.drop("__moved")
        if moving == 0:
            break
    return state


def _start(edges: DataFrame) -> DataFrame:
    """Initial state: one step along the edge, or none at an end."""
    return edges.select(
        "node",
        F.coalesce("nxt", "node").alias("J"),
        F.when(F.col("nxt").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("d"),
        F.least(F.col("node"), F.coalesce("nxt", "node")).alias("M"),
    )


def walk(edges: DataFrame) -> DataFrame:
    """(node, nxt) with nxt null or a node -> (node, depth, last) of the walk starting at node."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.select("node", "nxt").checkpoint()
    n = edges.count()
    # 2 ** rounds > n: enough steps for any walk to reach its end or go round its loop.
    rounds = max(1, math.ceil(math.log2(n + 1))) + 1
    first = _double(_start(edges), rounds)
    ends = edges.filter(F.col("nxt").isNull()).select(F.col("node").alias("__end"))
    done = first.join(ends, F.col("J") == F.col("__end"), "left")
    ended = done.filter(F.col("__end").isNotNull()).select(
        "node", (F.col("d") + 1).alias("depth"), F.col("J").alias("last")
    )
    looping = done.filter(F.col("__end").isNull()).select("node", "J", "M")
    if looping.limit(1).count() == 0:
        return ended
    # Loop nodes: a walk that never ends stands on one after 2 ** rounds > n steps.
    loop_nodes = looping.select(F.col("J").alias("c")).distinct()
    loop_id = first.join(loop_nodes, F.col("node") == F.col("c")).select("c", F.col("M").alias("loop"))
    loop_len = loop_id.groupBy("loop").agg(F.count(F.lit(1)).alias("lam"))
    # Distance to the loop: loop nodes become ends.
    cut = edges.join(loop_nodes, F.col("node") == F.col("c"), "left").select(
        "node", F.when(F.col("c").isNotNull(), F.lit(None)).otherwise(F.col("nxt")).alias("nxt")
    )
    tail_nodes = looping.select("node")
    second = _double(_start(cut.join(tail_nodes, "node")), rounds)
    entry = second.select("node", F.col("J").alias("e"), F.col("d").alias("mu"))
    pred = edges.join(loop_nodes, F.col("node") == F.col("c")).select(
        F.col("nxt").alias("__e"), F.col("node").alias("last")
    )
    looped = (
        entry.join(loop_id, F.col("e") == F.col("c"))
        .join(loop_len, "loop")
        .join(pred, F.col("e") == F.col("__e"))
        .select("node", (F.col("mu") + F.col("lam")).alias("depth"), "last")
    )
    return ended.unionByName(looped)
