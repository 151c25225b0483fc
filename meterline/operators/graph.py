"""Graph algorithms over edge DataFrames: stationary rank and connected components.

Both iterate joins between an edge table and a per-node table. The edge
table is aggregated once (one row per node pair, however many trips), then
every iteration joins it with the node table. Joins are left to adaptive
execution, which broadcasts the node table when its materialised size is
small and shuffles both sides otherwise. The lineage is cut with reliable
checkpoints into the session's checkpoint folder, so neither the plan nor a
lost executor's recomputation grows with the number of iterations.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weighted_edges(pairs: DataFrame, src: str, dst: str) -> DataFrame:
    """``(src, dst, weight)`` with one row per pair of non-null ends."""
    return (pairs.filter(F.col(src).isNotNull() & F.col(dst).isNotNull())
                 .groupBy(F.col(src).alias("src"), F.col(dst).alias("dst"))
                 .agg(F.count(F.lit(1)).cast("double").alias("weight")))


def graph_nodes(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("src").alias("node"))
                 .union(edges.select(F.col("dst").alias("node"))).distinct())


def stationary_rank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-11,
                    check_every: int = 10) -> DataFrame:
    """Rank of each node: the stationary distribution of a damped random walk.

    ``edges`` holds ``(src, dst, weight)``. Ranks sum to 1 and satisfy
    ``r(v) = (1-d)/N + d * (sum_u r(u) w(u,v)/out(u) + sum_{u dangling} r(u)/N)``:
    a node without outgoing weight spreads its rank evenly.

    Because dangling rank is spread exactly like the teleport term, the
    solution is proportional to the fixed point of
    ``x(v) = (1-d)/N + d * sum_u x(u) w(u,v)/out(u)``, in which dangling
    mass is simply dropped; ``r = x / sum(x)``. Each step of that iteration
    reads the previous vector once and needs no global sum, so steps chain
    lazily; every ``check_every`` steps the vector is checkpointed and the
    L1 change of the last step is compared with ``tol``. Each step shrinks the
    change at least by the factor ``damping``, which bounds the steps needed;
    an error is raised if rounding keeps the change above ``tol`` beyond them.
    """
    if not 0 <= damping < 1 or tol <= 0:
        raise ValueError("damping must be in [0, 1) and tol positive")
    edges = edges.checkpoint()
    nodes = graph_nodes(edges).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node"), F.lit(None).cast("double").alias("rank"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    transitions = (edges.join(out_weight, "src")
                        .select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
                        .checkpoint())
    teleport = (1.0 - damping) / n
    x = nodes.select("node", F.lit(1.0 / n).alias("x"))

    def step(prev: DataFrame) -> DataFrame:
        flow = (transitions.join(prev.withColumnRenamed("node", "src"), "src")
                           .groupBy("dst").agg(F.sum(F.col("p") * F.col("x")).alias("_in")))
        return (nodes.join(flow.withColumnRenamed("dst", "node"), "node", "left")
                     .select("node", (F.lit(teleport)
                                      + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0)))
                             .alias("x")))

    steps = math.log(tol / 2) / math.log(damping) if damping else 1
    done = 0
    while True:
        for _ in range(check_every - 1):
            x = step(x)
        previous = x.checkpoint()
        x = step(previous).checkpoint()
        done += check_every
        change = (x.join(previous.withColumnRenamed("x", "_prev"), "node")
                   .agg(F.sum(F.abs(F.col("x") - F.col("_prev")))).first()[0])
        if change < tol:
            break
        if done > steps + check_every:
            raise ArithmeticError(f"ranks still change by {change} after {done} steps; choose a larger tol")
    total = x.agg(F.sum("x")).first()[0]
    return x.select("node", (F.col("x") / F.lit(total)).alias("rank"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id reachable through edges either way.

    Alternating star contraction: each node first hands its larger neighbours,
    then its smaller ones, to the smallest node it knows. The rounds grow with
    the logarithm of the longest chain, a node of many edges is only ever
    aggregated and joined, and the loop ends when a round changes no edge.
    """
    nodes = graph_nodes(edges.select("src", "dst").dropna()).checkpoint()
    stars = (edges.filter(F.col("src") != F.col("dst"))
                  .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
                  .distinct().checkpoint())
    seen = _edge_summary(stars)
    while True:
        stars = _to_smallest_below(_to_smallest_above(stars)).checkpoint()
        now = _edge_summary(stars)
        if now == seen:
            break
        seen = now
    return (nodes.join(stars.withColumnRenamed("u", "node"), "node", "left")
                 .select("node", F.coalesce("v", "node").alias("component")))


def _edge_summary(stars: DataFrame) -> tuple:
    """Number of edges and an order-free checksum: equal for equal edge sets."""
    return tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def _to_smallest_above(stars: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    return (both.filter(F.col("v") > F.col("u")).join(lowest, "u")
                .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())


def _to_smallest_below(stars: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = stars.groupBy("u").agg(F.min("v").alias("low"))
    moved = (stars.join(lowest, "u").filter(F.col("v") != F.col("low"))
                  .select(F.col("v").alias("u"), F.col("low").alias("v")))
    return moved.union(lowest.select("u", F.col("low").alias("v"))).distinct()
