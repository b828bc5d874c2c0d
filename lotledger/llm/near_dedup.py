"""Near-duplicate detection: chosen-path join, exact Jaccard verification, connected components."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from lotledger.llm import chosen_path
from lotledger.llm.corpus import (
    ROW_KEY,
    filter_kept_documents,
    text_hash,
    text_or_empty,
)
from lotledger.llm.neighbourhoods import verify_candidate_links
from lotledger.llm.shingles import distinct, hash_shingles, minhash_signature
from lotledger.llm.workers import Columns, map_batches
from lotledger.operators.graphs import connected_components
from lotledger.operators.joins import join_aggregate, broadcast_if_small
from lotledger.sources.scratch import checkpoint


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    recall: float = 0.999,
    *,
    small_node: int = 24,
    tile_members: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` per document.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``similarity``. Each component is labelled with its smallest id, and that document is kept.
    There are no false positive links. A true link is found with probability at least ``recall``,
    and close to 1 unless it is right at the threshold. ``small_node`` and ``tile_members`` limit
    how many documents a task compares at once; larger groups are split, never truncated.

    Null texts and texts without words have no shingles and are never linked. Null ids sort last.
    Duplicate input rows are each returned, and exactly one row per component is kept.
    """
    if shingle_words < 1 or not 0.5 <= similarity <= 1 or not 0 < recall < 1:
        raise ValueError(
            "needs shingle_words >= 1, 0.5 <= similarity <= 1 and 0 < recall < 1"
        )
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty(), text_hash())
    sketches = checkpoint(
        _compute_sketches(
            texts, shingle_words, chosen_path.required_tree_count(similarity, recall)
        )
    )
    duplicate_sets = broadcast_if_small(_find_duplicate_sets(sketches))
    representatives = sketches.join(
        duplicate_sets, col("vertex") == col("source"), "left_anti"
    )

    leaf_nodes = chosen_path.assign_leaf_nodes(representatives, small_node)
    min_agreement = chosen_path.min_sketch_agreement(similarity, recall)
    candidates = checkpoint(
        chosen_path.find_candidate_links(
            leaf_nodes, sketches, small_node, min_agreement
        )
    )
    members = checkpoint(
        _join_texts(_build_neighbourhoods(candidates, leaf_nodes), sketches, texts)
    )
    links = verify_candidate_links(
        members, shingle_words, Fraction(str(similarity)), tile_members
    )
    return _label_components(
        sketches, duplicate_sets, connected_components(checkpoint(links))
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates``, with all their columns."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words, similarity)
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, tree_count: int
) -> DataFrame:
    """Compute each row's ``vertex`` id and its shingle set's size, digest, sketch and tree paths.

    The sketch is the lowest byte of each MinHash value.
    """

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = [
            distinct(hashes) for hashes in hash_shingles(batch["text"], shingle_words)
        ]
        signatures = np.stack([minhash_signature(hashes) for hashes in shingle_sets])
        return {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "n_shingles": [len(hashes) for hashes in shingle_sets],
            "digest": [xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets],
            "sketch": [row.tobytes() for row in signatures.astype(np.uint8)],
            "paths": chosen_path.compute_tree_paths(signatures, tree_count),
        }

    schema = (
        "doc_id bigint, text_hash bigint, n_shingles bigint, digest binary, sketch binary,"
        " paths array<array<bigint>>"
    )
    return map_batches(texts, sketch_batch, schema, sized_by="text").withColumns(
        {
            "vertex": monotonically_increasing_id(),
            "paths": when(col("n_shingles") > 0, col("paths")),
        }
    )


def _find_duplicate_sets(sketches: DataFrame) -> DataFrame:
    """Map each duplicate ``source`` to ``target``, the lowest vertex with the same shingle set."""
    non_empty = sketches.filter(col("n_shingles") > 0).select(
        "digest", col("vertex").alias("source")
    )
    representatives = non_empty.groupBy("digest").agg(
        F.min("source").alias("target"), count("*").alias("n")
    )
    links = join_aggregate(non_empty, representatives.filter(col("n") > 1), ["digest"])
    return links.filter(col("source") != col("target")).select("source", "target")


def _build_neighbourhoods(candidates: DataFrame, leaf_nodes: DataFrame) -> DataFrame:
    """Label each candidate ``vertex`` with its component (``neighbourhood``) and its ``centre``.

    The centre is the member with the largest total leaf node size, as it is the likeliest original.
    """
    total_leaf_sizes = leaf_nodes.groupBy("vertex").agg(F.sum("size").alias("company"))
    members = connected_components(candidates).toDF("vertex", "neighbourhood")
    centres = (
        members.join(total_leaf_sizes, "vertex")
        .groupBy("neighbourhood")
        .agg(max_by("vertex", struct("company", "vertex")).alias("centre"))
    )
    return join_aggregate(members, centres, ["neighbourhood"])


def _join_texts(members: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Join members to their texts, broadcasting a small member set to avoid shuffling the texts."""
    keyed_members = members.join(sketches.select("vertex", *ROW_KEY), "vertex")
    member_texts = join_aggregate(texts, broadcast_if_small(keyed_members), ROW_KEY)
    return member_texts.select(*members.columns, "text").dropDuplicates(["vertex"])


def _label_components(
    sketches: DataFrame, duplicate_sets: DataFrame, components: DataFrame
) -> DataFrame:
    members = (
        sketches.join(duplicate_sets, col("vertex") == col("source"), "left")
        .select(
            *ROW_KEY, "n_shingles", "vertex", coalesce("target", "vertex").alias("node")
        )
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    sort_key = struct(col("doc_id").isNull(), "doc_id", "vertex")
    representatives = members.groupBy("component").agg(F.min(sort_key).alias("keeper"))
    return join_aggregate(members, representatives, ["component"]).select(
        "doc_id",
        "n_shingles",
        col("keeper.doc_id").alias("component_id"),
        (col("keeper.vertex") == col("vertex")).alias("kept"),
        "text_hash",
    )
