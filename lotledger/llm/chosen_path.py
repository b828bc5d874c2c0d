"""Chosen Path candidate generation for set similarity joins (Christiani, Pagh and Sivertsen, 2018).

All sets start at the root of a tree. Each node selects its own MinHash coordinates and partitions
its members by their values at those coordinates, so similar sets tend to share a child node. Once
a node is small enough, all its pairs are compared. Multiple independent trees improve recall.
"""

from functools import reduce
from itertools import accumulate, count
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, struct

from lotledger.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)
from lotledger.llm.shingles import SIGNATURE_SIZE
from lotledger.llm.workers import Columns, map_batches
from lotledger.operators.joins import join_aggregate
from lotledger.sources.scratch import checkpoint_with_metrics

LEVELS = 3
TOKENS_PER_LEVEL = 2

LINKS_SCHEMA = "source bigint, target bigint"

# Fraction of the false-negative budget allocated to sketch comparison; the trees get the rest.
_SKETCH_SHARE = 0.01

_PAIRS_PER_STEP = 1 << 14


def required_tree_count(similarity: float, recall: float) -> int:
    """Return the number of trees needed to reach ``recall`` at maximum depth for ``similarity``.

    Recall is higher for more similar pairs and for pairs that reach a leaf earlier.
    """
    agreement_probs = _agreement_probabilities(similarity)
    split_probs = 1 - np.linspace(0, 1, SIGNATURE_SIZE + 1) ** (
        LEVELS * TOKENS_PER_LEVEL
    )
    max_miss_rate = (1 - recall) * (1 - _SKETCH_SHARE)
    return next(
        n for n in count(1) if np.dot(agreement_probs, split_probs**n) <= max_miss_rate
    )


def min_sketch_agreement(similarity: float, recall: float) -> int:
    """Return how many matching sketch coordinates to require within the false-negative budget."""
    cdf = accumulate(_agreement_probabilities(similarity))
    return sum(prob <= (1 - recall) * _SKETCH_SHARE for prob in cdf)


def compute_tree_paths(signatures: np.ndarray, num_trees: int) -> pa.Array:
    """Return the path of node ids down to the maximum depth for each signature and tree."""
    nodes = np.tile(
        splitmix64(np.arange(num_trees, dtype=np.uint64)), (len(signatures), 1)
    )
    levels = []
    for _ in range(LEVELS):
        for _ in range(TOKENS_PER_LEVEL):
            coordinates = (nodes % np.uint64(SIGNATURE_SIZE)).view(np.int64)
            nodes = splitmix64(
                nodes ^ np.take_along_axis(signatures, coordinates, axis=1)
            )
        levels.append(nodes.view(np.int64))
    flat = np.stack(levels, axis=2).ravel()
    paths = RaggedArray(flat, np.arange(0, len(flat) + 1, LEVELS)).to_lists()
    return pa.ListArray.from_arrays(
        pa.array(range(0, len(paths) + 1, num_trees)), paths
    )


def assign_leaf_nodes(sets: DataFrame, split_threshold: int) -> DataFrame:
    """Assign each ``vertex`` a leaf ``node`` per tree, with its ``size`` and ``first`` member.

    ``sets`` must have ``vertex`` and ``paths`` columns. A node is a leaf if it has at most
    ``split_threshold`` members or is at the maximum depth. Singleton nodes are dropped.
    """
    active = sets.select("vertex", explode("paths").alias("path"))
    leaves = []
    for level in range(LEVELS):
        members = active.select("vertex", "path", col("path")[level].alias("node"))
        nodes = members.groupBy("node").agg(
            F.count("*").alias("size"), F.min("vertex").alias("first")
        )
        members, metrics = checkpoint_with_metrics(
            join_aggregate(members, nodes.filter(col("size") > 1), ["node"]),
            largest=F.max("size"),
        )
        if level == LEVELS - 1 or (metrics["largest"] or 0) <= split_threshold:
            break
        leaves.append(members.filter(col("size") <= split_threshold))
        active = members.filter(col("size") > split_threshold)
    return reduce(DataFrame.union, leaves, members).drop("path")


def find_candidate_links(
    nodes: DataFrame, sets: DataFrame, split_threshold: int, min_agreement: int
) -> DataFrame:
    """Return ``source``/``target`` edges connecting all candidate pairs without listing each pair.

    In a small node, a pair is a candidate if its ``sketch`` values match on at least
    ``min_agreement`` coordinates. A node that still exceeds ``split_threshold`` at the maximum
    depth is treated as dense, and all its pairs are candidates.
    """

    def compare_sketches(batch: pa.RecordBatch) -> Columns:
        members = batch["members"].flatten()
        sketches = RaggedArray.of_bytes(members.field("sketch")).values.reshape(
            -1, SIGNATURE_SIZE
        )
        groups = RaggedArray(
            np.arange(len(members)), lengths_to_offsets(batch["size"].to_numpy())
        )
        group_starts = groups.starts[groups.owners]
        ranks = groups.values - group_starts
        pairs = np.stack(
            [concat_ranges(group_starts, ranks), np.repeat(groups.values, ranks)]
        )
        chunks = np.array_split(pairs, pairs.shape[1] // _PAIRS_PER_STEP + 1, axis=1)
        match_counts = [
            (sketches[left] == sketches[right]).sum(axis=1) for left, right in chunks
        ]
        candidate_pairs = pairs[:, np.concatenate(match_counts) >= min_agreement]
        return build_spanning_links(
            *members.field("vertex").to_numpy()[candidate_pairs]
        )

    small_nodes = (
        nodes.filter(col("size") <= split_threshold)
        .join(sets.select("vertex", "sketch"), "vertex")
        .groupBy("node", "size")
        .agg(collect_list(struct("vertex", "sketch")).alias("members"))
    )
    dense_members = nodes.filter(
        (col("size") > split_threshold) & (col("vertex") != col("first"))
    )
    edges = map_batches(small_nodes, compare_sketches, LINKS_SCHEMA).union(
        dense_members.select("vertex", "first")
    )
    return edges.distinct()


def build_spanning_links(sources: np.ndarray, targets: np.ndarray) -> Columns:
    """Build a spanning forest linking each vertex to the smallest one in its connected component."""
    vertices, edges = np.unique(np.concatenate([sources, targets]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(vertices))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
    non_roots = np.flatnonzero(roots != np.arange(len(vertices)))
    return {"source": vertices[non_roots], "target": vertices[roots[non_roots]]}


def _agreement_probabilities(similarity: float) -> list[float]:
    """Return the binomial probabilities that two signatures match on 0, 1, 2, ... coordinates."""
    return [
        comb(SIGNATURE_SIZE, k)
        * similarity**k
        * (1 - similarity) ** (SIGNATURE_SIZE - k)
        for k in range(SIGNATURE_SIZE + 1)
    ]
