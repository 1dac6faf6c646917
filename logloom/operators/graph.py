"""Connected clusters of users and host names linked by session starts.

Nodes are ``u:<user>`` and ``h:<host>``; each session-start line with a
user and a non-localhost host joins its two nodes.  Components are found by
min-label propagation over the edge table: every round, each node takes the
smallest label among itself and its neighbours, as a join of edges with
labels followed by a ``min`` aggregation (partially aggregated per task, so
a user such as ``root`` with edges to every host is no hot spot), and then
jumps to its label's own label.  Rounds stop when no label changes; each round's labels are checkpointed to the
shared folder, so lineage stays short and a lost executor recomputes one
round, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions import parsing as P
from logloom.operators.sessions import start_lines


def access_edges(lines: DataFrame) -> DataFrame:
    """Distinct ``src, dst`` node pairs, in both directions."""
    pairs = (start_lines(lines, "host")
             .where(F.col("host").isNotNull() & ~P.is_localhost("host"))
             .select(F.concat(F.lit("u:"), "user_name").alias("a"),
                     F.concat(F.lit("h:"), "host").alias("b"))
             .distinct())
    return (pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"))
            .unionByName(pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"))))


def connected_components(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``node, component``: the smallest node label reachable from each node.

    Each round takes the smallest label among a node and its neighbours,
    then jumps every label to its own label (pointer jumping), which
    shortens long chains geometrically.  Rounds run until no label changes;
    ``max_rounds`` only guards against runaway jobs and raises instead of
    returning unfinished labels.
    """
    edges = edges.checkpoint(eager=True)
    labels = edges.select(F.col("src").alias("node")).distinct() \
        .withColumn("component", F.col("node")).checkpoint(eager=True)
    rounds = 0
    while True:
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError(f"components did not settle within {max_rounds} rounds")
        offers = (edges.join(labels.withColumnRenamed("node", "dst"), "dst")
                  .select(F.col("src").alias("node"), "component"))
        lowest = (labels.unionByName(offers).groupBy("node")
                  .agg(F.min("component").alias("component")))
        jumped = (lowest.join(lowest.select(F.col("node").alias("component"),
                                            F.col("component").alias("via")), "component")
                  .select("node", F.least("component", "via").alias("component"))
                  .checkpoint(eager=True))
        changed = (jumped.join(labels.withColumnRenamed("component", "old"), "node")
                   .where(F.col("component") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels


def user_host_components(lines: DataFrame) -> DataFrame:
    """One row per user or host node with its component and the component's size."""
    labels = connected_components(access_edges(lines))
    sizes = labels.groupBy("component").agg(F.count("*").alias("n_nodes"))
    return (labels.join(sizes, "component")
            .select(F.when(F.col("node").startswith("u:"), F.lit("user"))
                    .otherwise(F.lit("host")).alias("node_kind"),
                    F.substring("node", 3, 1 << 30).alias("name"),
                    "component", "n_nodes"))
