"""Exact verification of near-duplicate candidates using their full shingle sets.

A neighbourhood is an arbitrarily large group of candidate texts. Each member is first compared with
the neighbourhood's centre, which resolves most duplicate groups in linear time. Only members that
don't match the centre are compared with the other members. Those comparisons use each member's
symmetric difference from the centre, since ``A ^ B == (A ^ C) ^ (B ^ C)``.
"""

from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from lotledger.llm.chosen_path import LINKS_SCHEMA, build_spanning_links
from lotledger.llm.ragged import RaggedArray, lengths_to_offsets
from lotledger.llm.shingles import shingle_set
from lotledger.llm.workers import Columns, map_batches, map_groups
from lotledger.operators.joins import join_aggregate
from lotledger.session import get_shuffle_partitions
from lotledger.sources.scratch import checkpoint, checkpoint_with_metrics

# When sizing tiles, this many shared differences count as one additional member.
_DIFFERENCES_PER_MEMBER = 1024

_COLUMNS_PER_PRODUCT = 2048


def verify_candidate_links(
    members: DataFrame, width: int, threshold: Fraction, tile_members: int
) -> DataFrame:
    """Return ``source``/``target`` links with the same connected components as all similar pairs.

    ``members`` needs ``neighbourhood``, ``vertex``, ``text`` and ``centre`` columns, and each centre
    must itself be a member. A pair is similar if its Jaccard similarity is at least ``threshold``.
    """
    differences = _diff_against_centre(members, width)
    is_linked = _is_similar(
        col("size") + col("centre_size"), col("distance"), threshold
    )
    differences, metrics = checkpoint_with_metrics(
        differences.withColumn("linked", is_linked), unlinked=count_if(~col("linked"))
    )
    centre_links = (
        differences.filter("linked").select("vertex", "centre").toDF("source", "target")
    )
    if not metrics["unlinked"]:
        return centre_links
    tiles = _build_tiles(
        checkpoint(_prune_candidates(differences, threshold)), tile_members
    )
    tile_keys = ["neighbourhood", "low_block", "high_block"]
    # Tile cost is quadratic in its size, so fix the partition count to prevent coalescing by bytes.
    tiles = tiles.repartition(get_shuffle_partitions(members.sparkSession), *tile_keys)
    return centre_links.union(
        map_groups(
            tiles, tile_keys, lambda tile: _compare_tile(tile, threshold), LINKS_SCHEMA
        )
    )


def _is_similar(size_sum, distance, threshold: Fraction):
    """Check the Jaccard threshold from two sets' summed sizes and symmetric difference size."""
    numerator, denominator = threshold.as_integer_ratio()
    return (denominator - numerator) * size_sum >= (denominator + numerator) * distance


def _diff_against_centre(members: DataFrame, width: int) -> DataFrame:
    """Compute each non-centre member's symmetric difference from its centre, as shingle hashes."""

    def diff_batch(batch: pa.RecordBatch) -> Columns:
        cached_shingle_set = lru_cache(maxsize=4)(lambda text: shingle_set(text, width))
        sizes, centre_sizes, differences = [], [], []
        for text_pair, split in zip(
            batch["texts"].to_pylist(), batch["split"].to_pylist()
        ):
            member_set, centre_set = shingle_set(
                text_pair[:split], width
            ), cached_shingle_set(text_pair[split:])
            hashes = (
                xxh3_64_intdigest(b" ".join(shingle))
                for shingle in member_set ^ centre_set
            )
            differences.append(np.fromiter(hashes, np.uint64).view(np.int64))
            sizes.append(len(member_set))
            centre_sizes.append(len(centre_set))
        distances = np.fromiter(map(len, differences), np.int64)
        return {
            **{name: batch[name] for name in ("neighbourhood", "vertex", "centre")},
            "size": sizes,
            "centre_size": centre_sizes,
            "distance": distances,
            "difference": RaggedArray(
                np.concatenate(differences), lengths_to_offsets(distances)
            ).to_lists(),
        }

    is_centre = col("vertex") == col("centre")
    centres = members.filter(is_centre).select(
        "centre", col("text").alias("centre_text")
    )
    # Concatenate the two texts into one column so that both count towards the batch size.
    pairs = join_aggregate(members.filter(~is_centre), centres, ["centre"]).select(
        "neighbourhood",
        "vertex",
        "centre",
        concat("text", "centre_text").cast("binary").alias("texts"),
        octet_length("text").alias("split"),
    )
    schema = (
        "neighbourhood bigint, vertex bigint, centre bigint, size bigint, centre_size bigint,"
        " distance bigint, difference array<bigint>"
    )
    return map_batches(pairs, diff_batch, schema, sized_by="texts")


def _prune_candidates(differences: DataFrame, threshold: Fraction) -> DataFrame:
    """Return members that could match a non-centre member, with their ``shared`` differences.

    A difference unique to one member adds to its distance from every other member, so members with
    too many cannot match any. This filters out texts that only have a long passage in common.
    """
    unresolved = differences.filter(~col("linked")).select("neighbourhood").distinct()
    member_columns = ["neighbourhood", "vertex", "size", "distance", "linked"]
    shingles = join_aggregate(
        differences, unresolved, ["neighbourhood"], "left_semi"
    ).select(*member_columns, explode("difference").alias("shingle"))
    join_keys = ["neighbourhood", "shingle"]
    repeated = shingles.groupBy(*join_keys).count().filter(col("count") > 1)
    shared = collect_list(when(col("count").isNotNull(), col("shingle")))
    candidates = (
        join_aggregate(shingles, repeated, join_keys, "left")
        .groupBy(*member_columns)
        .agg(shared.alias("shared"))
    )
    numerator, denominator = threshold.as_integer_ratio()
    unshared_count = col("distance") - F.size("shared")
    return candidates.filter(
        unshared_count * numerator <= col("size") * (denominator - numerator)
    )


def _build_tiles(candidates: DataFrame, tile_members: int) -> DataFrame:
    """Hash-partition each neighbourhood into blocks and pair each unlinked block with every block."""
    linked = col("linked")
    load = (1 + F.size("shared") / _DIFFERENCES_PER_MEMBER) / tile_members
    block_counts = candidates.groupBy("neighbourhood").agg(
        ceil(F.sum(when(~linked, load).otherwise(0))).alias("outer"),
        ceil(F.sum(when(linked, load).otherwise(0))).alias("inner"),
    )
    unlinked_blocks = col("outer")
    linked_blocks = col("inner")
    vertex_hash = xxhash64("vertex")
    block = when(linked, unlinked_blocks + pmod(vertex_hash, linked_blocks)).otherwise(
        pmod(vertex_hash, unlinked_blocks)
    )
    partner_blocks = sequence(
        lit(0),
        when(linked, unlinked_blocks).otherwise(unlinked_blocks + linked_blocks) - 1,
    )
    return (
        join_aggregate(
            candidates, block_counts.filter(unlinked_blocks > 0), ["neighbourhood"]
        )
        .select(
            *candidates.columns,
            block.alias("block"),
            explode(partner_blocks).alias("partner")
        )
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
    )


def _compare_tile(tile: pa.RecordBatch, threshold: Fraction) -> Columns:
    """Compare a tile's two blocks pairwise and return spanning links for the similar pairs."""
    block, vertex, size, distance = (
        tile[name].to_numpy() for name in ("block", "vertex", "size", "distance")
    )
    low = np.flatnonzero(block == tile["low_block"].to_numpy())
    high = np.flatnonzero(block == tile["high_block"].to_numpy())
    shared = RaggedArray.of_lists(tile["shared"])
    overlaps = _count_overlaps(shared.take(low), shared.take(high))
    pair_distances = distance[low, None] + distance[high] - 2 * overlaps
    rows, columns = np.nonzero(
        _is_similar(size[low, None] + size[high], pair_distances, threshold)
    )
    return build_spanning_links(vertex[low[rows]], vertex[high[columns]])


def _count_overlaps(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Compute the intersection size of every left/right row pair using binary matrix products."""
    common = np.intersect1d(left.values, right.values)
    sparse_matrices = []
    for side in (left, right):
        order = np.argsort(side.values)
        order = order[np.isin(side.values[order], common)]
        sparse_matrices.append(
            (len(side), side.owners[order], np.searchsorted(common, side.values[order]))
        )
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _COLUMNS_PER_PRODUCT):
        num_columns = min(_COLUMNS_PER_PRODUCT, len(common) - start)
        matrices = []
        for num_rows, rows, columns in sparse_matrices:
            chunk = slice(*np.searchsorted(columns, [start, start + num_columns]))
            matrices.append(np.zeros((num_rows, num_columns), np.float32))
            matrices[-1][rows[chunk], columns[chunk] - start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps
