"""Community detection using a parallel variant of the Louvain method (Blondel et al., 2008).

Nodes move to the neighbouring community with the highest modularity gain, then each community is
contracted to one node and the process repeats. Weights are integers and all choices are hash-based,
so the result is independent of partitioning and row order.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from lotledger.operators.joins import join_aggregate
from lotledger.sources.scratch import (
    LoopCheckpointer,
    checkpoint,
    checkpoint_with_metrics,
)

# Convergence threshold for the modularity gain of a sweep or a whole level.
TOLERANCE = 0.005

# Minimum and maximum links per task. The minimum applies even if it leaves cores idle.
_LINKS_PER_TASK = (20_000, 500_000)


@dataclass(frozen=True)
class _PartitionLayout:
    """Partitioning of a level's rows by node, with hub nodes salted to avoid skew."""

    partitions: int
    hubs: list[int]

    def dealt(self, rows: DataFrame, node_col: str, salt_by: str) -> DataFrame:
        """Repartition by node and ``share``, a salt derived from the ``salt_by`` column."""
        salt = when(
            self._is_hub(node_col), pmod(salt_by, lit(self.partitions))
        ).otherwise(0)
        salted = rows.withColumn("share", salt.cast("int"))
        return salted.repartition(self.partitions, node_col, "share")

    def joined(
        self, salted: DataFrame, per_node: DataFrame, node_col: str
    ) -> DataFrame:
        """Join per-node data to the salted rows without reshuffling the salted side."""
        max_salt = when(self._is_hub(node_col), self.partitions - 1).otherwise(0)
        replicated = per_node.withColumn("share", explode(sequence(lit(0), max_salt)))
        return salted.join(replicated.hint("shuffle_hash"), [node_col, "share"])

    def _is_hub(self, node_col: str) -> Column:
        return col(node_col).isin(self.hubs)


def find_communities(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``degree`` and ``community``, labelled by its smallest member.

    ``edges`` is undirected, with ``source``, ``target`` and ``weight``. Duplicate edges are summed.
    The search uses 64-bit node hashes; a collision would only put both nodes in one community.
    """
    symmetric_edges = _sum_link_weights(
        edges.union(edges.select("target", "source", "weight"))
    )
    graph, metrics = checkpoint_with_metrics(symmetric_edges, total=F.sum("weight"))
    members = _init_singleton_communities(graph).withColumn(
        "community", xxhash64("node")
    )
    links = graph.withColumns(
        {column: xxhash64(column) for column in ("source", "target")}
    )
    checkpointer = LoopCheckpointer()
    total = metrics["total"] or 1
    for level in count():
        nodes = checkpoint(_init_singleton_communities(links))
        layout = _plan_partitions(links, nodes, total)
        with _partition_by_target(links, layout) as cached_links:
            assignments, modularity_gain = _move_nodes(
                cached_links, nodes, layout, total, level
            )
        members = _map_to_communities(members, "community", assignments)
        if modularity_gain < TOLERANCE:
            break
        contracted = _map_to_communities(
            _map_to_communities(links, "source", assignments), "target", assignments
        )
        links, _ = checkpointer.advance(_sum_link_weights(contracted))

    members = checkpoint(members)
    labels = members.groupBy("community").agg(F.min("node")).toDF("node", "community")
    return _map_to_communities(members, "community", labels)


def _plan_partitions(
    links: DataFrame, nodes: DataFrame, total: int
) -> _PartitionLayout:
    """Plan bounded partitions. Hubs exceed the mean partition weight, which bounds their count."""
    link_count, (min_links, max_links) = links.count(), _LINKS_PER_TASK
    cores = links.sparkSession.sparkContext.defaultParallelism
    # Use at least two partitions: Spark would reshuffle a single partition for every join.
    partitions = max(
        min(link_count // min_links, cores), link_count // max_links + 1, 2
    )
    top_nodes = nodes.orderBy(desc("degree"), "node").take(partitions)
    # Always salt the top node: a constant salt would be optimised out of the partitioning.
    hubs = [row for row in top_nodes if row.degree * partitions > total] or top_nodes[
        :1
    ]
    return _PartitionLayout(partitions, [hub.node for hub in hubs])


@contextmanager
def _partition_by_target(
    links: DataFrame, layout: _PartitionLayout
) -> Iterator[DataFrame]:
    """Yield the links without self-loops, partitioned and cached for all sweeps of a level."""
    non_loop_links = links.filter(col("source") != col("target"))
    cached_links = layout.dealt(non_loop_links, "target", "source").persist()
    try:
        # Spark only uses a cache's partitioning once the cache is materialised.
        cached_links.count()
        yield cached_links
    finally:
        cached_links.unpersist()


def _move_nodes(
    links: DataFrame, nodes: DataFrame, layout: _PartitionLayout, total: int, level: int
) -> tuple[DataFrame, float]:
    """Move one level's nodes until convergence. Return the assignments and the modularity gain.

    Finding the next moves also scores the current assignments, by summing each node's ``worth``.
    """
    checkpointer = LoopCheckpointer(kept=2)
    sums = {name: F.sum(col(name).cast("decimal(28,3)")) for name in ("worth", "gain")}
    recent_results = []
    for sweep in count():
        moves, metrics = checkpointer.advance(
            _best_moves(links, nodes, layout, total), **sums
        )
        gain, potential_gain = (float(metrics[name] or 0) / total for name in sums)
        recent_results = [*recent_results[-1:], (moves.select(*nodes.columns), gain)]
        if 2 * potential_gain < TOLERANCE or (
            sweep and gain - recent_results[0][1] < TOLERANCE
        ):
            return max(recent_results, key=lambda result: result[1])
        # Freeze a third of the nodes per sweep so neighbours don't swap communities indefinitely.
        can_move = pmod(xxhash64("node", lit(level), lit(sweep)), lit(3)) > 0
        label = when(can_move & (col("gain") > 0), col("best")).otherwise(
            col("community")
        )
        nodes = moves.withColumn("community", label).select(*nodes.columns)


def _best_moves(
    links: DataFrame, nodes: DataFrame, layout: _PartitionLayout, total: int
) -> DataFrame:
    """Return each node's current score (``worth``), ``best`` community and ``gain`` from moving.

    The links are shuffled once, to propagate each target's community to the source.
    """
    volumes = nodes.groupBy("community").agg(F.sum("degree").alias("volume"))
    assignments = join_aggregate(nodes, volumes, ["community"]).select(
        "node", "community", "volume"
    )
    # A zero-weight self-loop ensures that a node's current community is a candidate.
    self_loops = assignments.withColumn("weight", lit(0))
    neighbours = layout.joined(
        links, assignments.withColumnRenamed("node", "target"), "target"
    )
    messages = neighbours.select("source", "community", "volume", "weight").union(
        self_loops
    )
    candidates = (
        layout.dealt(
            messages.toDF("node", "option", "volume", "weight"), "node", "option"
        )
        .groupBy("node", "share", "option", "volume")
        .agg(F.sum("weight").alias("weight"))
    )
    is_current = col("option") == col("community")
    volume_without_node = col("volume") - when(is_current, col("degree")).otherwise(0)
    score = col("weight") - col("degree") * (volume_without_node / total)
    return (
        layout.joined(candidates, nodes, "node")
        .groupBy(*nodes.columns)
        .agg(
            max_by("option", struct(score, "option")).alias("best"),
            F.max(when(is_current, score)).alias("worth"),
            (F.max(score) - F.max(when(is_current, score))).alias("gain"),
        )
    )


def _sum_link_weights(links: DataFrame) -> DataFrame:
    return links.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _init_singleton_communities(links: DataFrame) -> DataFrame:
    degrees = links.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    return degrees.withColumn("community", col("node"))


def _map_to_communities(
    rows: DataFrame, column: str, assignments: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its assigned community."""
    mapping = assignments.select(
        col("node").alias(column), col("community").alias("_moved_to")
    )
    return (
        join_aggregate(rows, mapping, [column])
        .withColumn(column, col("_moved_to"))
        .drop("_moved_to")
    )
