"""Iterative graph jobs on the theme co-occurrence graph: components and PageRank.

Both iterate joins and aggregations over DataFrames of nodes and edges; nothing is
gathered on the driver except convergence scalars. Lineage is cut with a reliable
``checkpoint()`` every few iterations (into the session's checkpoint folder), so a lost
executor recomputes at most a few iterations.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ondine.session import checkpoint_root


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)  # fails early, with a clear message, when unset
    return df.checkpoint(eager=True)


def _to_least_neighbour(edges: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours of each node at the least node among them and the node itself.

    ``larger`` moves the neighbours above the node; otherwise the node itself and those
    below it move. Both keep every component connected.
    """
    both = edges if not larger else edges.unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("_least"))
    joined = both.join(least, "src").withColumn("_least", F.least("src", "_least"))
    moved = joined.where("dst > src") if larger else joined
    moved = moved.select(F.col("dst").alias("src"), F.col("_least").alias("dst"))
    if not larger:
        moved = moved.unionByName(least.select("src", F.col("_least").alias("dst")))
    return moved.where("src > dst").distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the least node id of its connected component.

    ``nodes`` has one column ``node``; ``edges`` has ``src, dst`` (undirected). Edges are
    rewired towards the least node in sight, alternately from above and from below, until
    each component is a star around its least node. The number of rounds grows with the
    logarithm of the component's size, also for long chains; it has no limit. Edges with a
    null end or from a node to itself are ignored.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)"))).first())

    stars = _cut(edges.where("src <> dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    before, now = None, state(stars)
    while now != before:
        stars = _cut(_to_least_neighbour(_to_least_neighbour(stars, larger=True), larger=False))
        before, now = now, state(stars)
    return (nodes.select("node").distinct().join(stars.withColumnRenamed("src", "node"), "node", "left")
            .select("node", F.coalesce("dst", "node").alias("label")))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, accuracy: float = 1e-10,
             max_iter: int | None = None, check_every: int = 10) -> DataFrame:
    """Weighted PageRank on an undirected graph; returns ``node, rank``.

    ``edges`` holds ``src, dst, weight`` once per unordered pair. A node spreads its rank
    over its neighbours in proportion to the weights; a node without edges spreads it
    evenly over all nodes. Ranks sum to 1. Each differs from its fixed point by at most
    ``accuracy`` times itself, or all of them by 1e-15 together where doubles allow no better: a
    step shrinks the sum of all errors by ``damping``, so the last change bounds what is left, and
    no rank is below ``(1 - damping) / n``. Iterates as long as that takes; with ``max_iter``,
    raises an error if so many iterations don't suffice.

    Nodes without edges all receive the same rank at every step (only the uniform
    share reaches them); their common value has a closed-form fixed point, computed on
    the driver, so only nodes with edges are iterated in the DataFrame. Every such node has a
    neighbour, so each step is one join of the arcs with the ranks and one aggregation.
    """
    spark = nodes.sparkSession
    arcs = edges.select("src", "dst", "weight").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    out_w = arcs.groupBy("src").agg(F.sum("weight").alias("_W"))
    arcs = _cut(arcs.join(out_w, "src").select(
        "src", "dst", (F.col("weight") / F.col("_W")).alias("_p")))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    linked = _cut(arcs.select(F.col("src").alias("node")).distinct())
    n_isolated = n - linked.count()
    base = (1.0 - damping) / n
    # Common rank of the nodes without edges: its recurrence iso = base + d * n_iso * iso / n
    # does not involve the other nodes, so it starts at its fixed point.
    iso = base / (1.0 - damping * n_isolated / n)
    dangling = n_isolated * iso
    n_linked = n - n_isolated
    if n_linked == 0:
        return nodes.select("node").withColumn("rank", F.lit(1.0 / n))
    ranks = _cut(linked.withColumn("rank", F.lit((1.0 - dangling) / n_linked)))
    prev = ranks
    shrunk = damping ** check_every
    allowed = max(accuracy * base, 1e-15) * (1 - shrunk) / shrunk if shrunk else float("inf")
    for i in itertools.count(1):
        ranks = (arcs.join(ranks.withColumnRenamed("node", "src"), "src")
                 .groupBy(F.col("dst").alias("node"))
                 .agg((F.lit(base) + F.lit(damping) * (F.sum(F.col("rank") * F.col("_p"))
                                                       + F.lit(dangling / n))).alias("rank")))
        if i % check_every == 0:
            ranks = _cut(ranks)
            change = (ranks.join(prev.withColumnRenamed("rank", "_old"), "node")
                      .agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0] or 0.0)
            prev = ranks
            if change <= allowed:
                break
            if max_iter is not None and i >= max_iter:
                raise RuntimeError(f"ranks still change by {change} in all after {i} iterations; allow more")
    isolated = nodes.join(linked, "node", "left_anti").withColumn("rank", F.lit(iso))
    return ranks.unionByName(isolated)
