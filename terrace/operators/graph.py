"""Connected components of a large undirected graph, as iterated DataFrame joins.

Every round points edges at smaller nodes in two steps. First each node passes the smallest
node it knows to all its larger neighbours, then to all its smaller ones. Components shrink
to stars around their smallest node, and the number of rounds grows with the logarithm of a
component's diameter, so long chains need a few dozen rounds at most. The loop ends when a
round changes nothing; there is no limit on rounds that valid input could exceed.

Edges are checkpointed every round into the session's shared checkpoint folder, so the
plan does not grow with the number of rounds and a lost executor only costs one round.

Groups that link many nodes (one person with very many customer ids) are modelled as a
hub node with one edge per member, never as all pairs of members. The join of edges to
minima is skewed at a hub. Adaptive execution splits it, because the minima are dealt out
anew before the join: it can only split what comes straight from a shuffle on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.session import shared_dir


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``edges`` (src, dst) and optional extra ``nodes`` (node) -> (node, component).

    ``component`` is the smallest node id in the node's component.
    """
    shared_dir(edges.sparkSession)
    given = edges.select("src", "dst")
    links = (given.where("src <> dst")
             .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
             .distinct().checkpoint())
    before = None
    while before != (now := _fingerprint(links)):
        before = now
        links = _to_smaller(_to_larger(links)).checkpoint()
    members = given.select(F.col("src").alias("node")).union(given.select(F.col("dst").alias("node")))
    if nodes is not None:
        members = members.union(nodes.select("node"))
    found = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("component"))
    return (members.where("node is not null").distinct().join(found, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of edges: their number and the sum of their hashes."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def _to_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbours and itself."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        links.select(F.col("low").alias("node"), F.col("high").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("least")).hint("rebalance")
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())


def _to_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least")).hint("rebalance")
    moved = links.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.where("high <> low").union(least.select("high", F.col("least").alias("low"))).distinct()
