"""Iterative graph algorithms using joins and aggregates over a ``source``, ``target`` edge list.

No step collects a node's neighbours, so a hub is only a hot join key. Iterations are checkpointed
to shared storage, which truncates lineage and lets a loop survive executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from lotledger.operators.joins import join_aggregate
from lotledger.sources.scratch import (
    LoopCheckpointer,
    checkpoint,
    checkpoint_with_metrics,
)

# Iterations in one plan reuse the same edge shuffle, but a long plan is slow to optimise.
_ITERATIONS_PER_CHECKPOINT = 10


def shortest_hops(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each node to every other reachable node. Cycles are allowed.

    Each iteration doubles the maximum path length searched.
    """
    is_not_self_loop = col("source") != col("target")
    paths = edges.filter(is_not_self_loop).select(
        "source", "target", lit(1).alias("hops")
    )
    checkpointer = LoopCheckpointer()
    search_depth = 1
    max_hops = 1
    while max_hops == search_depth:
        prefixes = paths.filter(col("hops") == search_depth).select("source", "target")
        extended = prefixes.toDF("source", "via").join(
            paths.toDF("via", "target", "hops"), "via"
        )
        candidates = paths.union(
            extended.select("source", "target", col("hops") + search_depth)
        )
        shortest = (
            candidates.filter(is_not_self_loop).groupBy("source", "target").min("hops")
        )
        paths, metrics = checkpointer.advance(
            shortest.toDF(*paths.columns), hops=F.max("hops")
        )
        search_depth = 2 * search_depth
        max_hops = metrics["hops"]
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with the smallest node in its component.

    The graph must have no self-loops. Alternates the large-star and small-star steps of Kiveris et
    al. (2014), so iterations grow with the logarithm of component size rather than with diameter.
    """
    links = edges.select(
        greatest("source", "target").alias("high"),
        least("source", "target").alias("low"),
    )
    checkpointer, changed = LoopCheckpointer(), True
    while changed:
        links, metrics = checkpointer.advance(_star_step(links), moved=bool_or("moved"))
        changed = metrics["moved"]
    roots = links.select("low", "low").distinct()
    return links.select("high", "low").union(roots).toDF("node", "component")


def _star_step(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours, then its smaller ones, to its minimum neighbour."""
    min_by_low = links.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    large_star = join_aggregate(links, min_by_low, ["low"], "left").select(
        "high",
        coalesce("least", "low").alias("low"),
        col("least").isNotNull().alias("moved"),
    )
    min_by_high = large_star.groupBy("high").agg(F.min("low").alias("least"))
    is_min_neighbour = col("low") == col("least")
    return (
        join_aggregate(large_star, min_by_high, ["high"])
        .select(
            when(is_min_neighbour, col("high")).otherwise(col("low")).alias("high"),
            col("least").alias("low"),
            (col("moved") | ~is_min_neighbour).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )


def earliest_arrivals(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return when each ``node`` is first ``reached`` via edges with strictly increasing ``time``.

    ``seeds`` holds the starting nodes and their arrival times. Each iteration expands only nodes
    improved by the previous one, and the loop ends when there are none. Every iteration reads
    ``edges``, so checkpoint them first.
    """
    arrivals = seeds.groupBy("node").agg(F.min("reached").alias("reached"))
    arrivals = arrivals.withColumn("improved", lit(True))
    min_frontier_time = F.min(when(col("improved"), col("reached")))
    checkpointer = LoopCheckpointer()
    while True:
        arrivals, metrics = checkpointer.advance(arrivals, since=min_frontier_time)
        if metrics["since"] is None:
            return arrivals.drop("improved")
        active_edges = edges.filter(col("time") > metrics["since"])
        frontier = arrivals.filter("improved").select(
            col("node").alias("source"), "reached"
        )
        out_edges = join_aggregate(active_edges, frontier, ["source"]).filter(
            col("time") > col("reached")
        )
        candidates = out_edges.select(col("target").alias("node"), "time")
        current_time = F.min("reached")
        candidate_time = F.min("time")
        arrivals = (
            arrivals.unionByName(candidates, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                least(current_time, candidate_time).alias("reached"),
                (current_time.isNull() | (candidate_time < current_time)).alias(
                    "improved"
                ),
            )
        )


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return the PageRank ``score`` per ``node`` after ``iterations`` steps from uniform scores.

    A node distributes its score in proportion to the positive ``weight`` of its outgoing edges, or
    uniformly if it has none. One extra row, a virtual teleport node, holds the uniform part, so an
    iteration is a single join and sum with no global total to collect in between.
    """
    transitions = checkpoint(_transitions(checkpoint(edges), damping))
    scores = transitions.filter(col("source").isNull()).select("target", "share")
    scores = scores.toDF("source", "score")
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
        contributions = join_aggregate(transitions, scores, ["source"]).groupBy(
            "target"
        )
        scores = contributions.agg(F.sum(col("score") * col("share"))).toDF(
            *scores.columns
        )
    return scores.toDF("node", "score").filter(col("node").isNotNull())


def _transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Return the ``share`` of each source's score that each target receives per iteration.

    The null node is the teleport node. It distributes its score uniformly, and receives in advance
    the part of every contribution that the target won't propagate along edges.
    """
    endpoints = edges.select("source", "weight").union(
        edges.select("target", lit(None))
    )
    nodes, metrics = checkpoint_with_metrics(
        endpoints.groupBy("source").agg(F.sum("weight").alias("out_weight")),
        count=count("*"),
    )
    share = damping * col("weight").cast("double") / col("out_weight").cast("double")
    edge_shares = join_aggregate(edges, nodes, ["source"]).select(
        "source", "target", share.alias("share")
    )
    from_teleport = nodes.select(lit(None), "source", lit(1 / max(metrics["count"], 1)))
    transitions = edge_shares.union(from_teleport)

    teleport_prob = when(col("out_weight").isNull(), 1).otherwise(1 - damping)
    targets = nodes.select(
        col("source").alias("target"), teleport_prob.alias("unspent")
    )
    to_teleport = (
        join_aggregate(transitions, targets, ["target"])
        .groupBy("source")
        .agg(F.sum(col("share") * col("unspent")).alias("share"))
    )
    return transitions.unionByName(to_teleport, allowMissingColumns=True)
