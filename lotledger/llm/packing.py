"""Best-fit packing of documents into training sequences, splitting only oversized documents.

Sequential best fit places one piece at a time. Here each pass matches all pending pieces against
all gaps (remaining sequence capacity) in size order, and passes repeat until every piece is placed.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    greatest,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lotledger.llm.corpus import text_or_empty
from lotledger.llm.prefix_sums import PrefixSums
from lotledger.llm.ragged import RaggedArray, concat_ranges
from lotledger.llm.tokenizer import make_text_encoder
from lotledger.llm.workers import Columns, map_batches
from lotledger.sources.scratch import checkpoint

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of up to ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset
    in the document, ``length``, and ``ids`` as little-endian uint32. A null or empty text yields one
    piece containing ``end_id``. Rows are processed independently, even with null or duplicate ids.
    """
    encode = make_text_encoder(tokenizer_path, end_id)

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        ids = encode(batch["text"])
        piece_counts = -(-ids.lengths // capacity)
        doc_indices = np.repeat(np.arange(len(ids)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        offsets = np.append(
            ids.starts[doc_indices] + piece_indices * capacity, len(ids.values)
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(offsets),
            "ids": RaggedArray(ids.values, offsets).to_binaries(),
        }

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty())
    return map_batches(texts, tokenize_batch, _PIECES_SCHEMA, sized_by="text")


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, aiming for the fewest sequences.

    ``pieces`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length
    raises ``ValueError``. Input columns are preserved unless they clash with an added column.
    Duplicate rows are placed separately. Length ties are broken by a hash of ``doc_id`` and ``piece``,
    so the result is independent of input partitioning. Packing passes shuffle only lengths and ids.
    """
    items = checkpoint(
        pieces.select(
            monotonically_increasing_id().alias("item"),
            xxhash64("doc_id", "piece").alias("rank"),
            col("length").cast("bigint").alias("size"),
            struct("*").alias("piece"),
        )
    )
    largest_first = Window.partitionBy("sequence_id").orderBy(
        desc("size"), "rank", "item"
    )
    layout = _pack_best_fit(items.drop("piece"), capacity).select(
        "item",
        "sequence_id",
        (F.sum("size").over(largest_first) - col("size")).alias("offset"),
    )
    passthrough_columns = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    return items.join(layout, "item").select(
        *(col("piece")[name].alias(name) for name in passthrough_columns),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``ids`` and collect its pieces' ``doc_ids`` and ``lengths``."""
    piece = struct("offset", "doc_id", "length", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("all")
    )
    return sequences.select(
        "sequence_id",
        aggregate("all.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias("ids"),
        col("all.doc_id").alias("doc_ids"),
        col("all.length").alias("lengths"),
    )


def _pack_best_fit(items: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` to each item by iterative best-fit bin packing.

    Between passes, one state table holds pending items (null ``sequence_id``), gaps (null ``item``)
    and the items assigned in the last pass. Every pass assigns at least the largest pending item.
    """
    is_item = col("item").isNotNull()
    has_sequence = col("sequence_id").isNotNull()
    state = items.withColumn("sequence_id", lit(None).cast("bigint"))
    assignments, num_sequences = [], 0
    while True:
        assignments.append(state.filter(is_item & has_sequence))
        items_and_gaps = state.filter(~(is_item & has_sequence))
        item_counts, gap_counts = _compute_size_histograms(items_and_gaps, capacity)
        if not item_counts.any():
            return reduce(DataFrame.unionByName, assignments)
        # Items over half the capacity each need a sequence. Open those first so others fill the gaps.
        num_new = int(
            item_counts[capacity // 2 + 1 :].sum()
        ) or _min_additional_sequences(item_counts, gap_counts)
        new_sequences = items.sparkSession.range(
            num_sequences, num_sequences + num_new
        ).select(
            col("id").alias("sequence_id"), lit(capacity).cast("bigint").alias("size")
        )
        num_sequences += num_new
        min_size, max_size = np.flatnonzero(item_counts)[[0, -1]].tolist()
        usable = items_and_gaps.filter(col("size") >= min_size)
        slot_counts = gap_counts * np.maximum(np.arange(capacity + 1) // max_size, 1)
        row_count = int(item_counts.sum() + slot_counts[min_size:].sum()) + num_new * (
            capacity // max_size
        )
        matched = _match_items_to_gaps(
            usable.unionByName(new_sequences, allowMissingColumns=True),
            max_size,
            row_count,
        )
        state = checkpoint(_update_gaps(matched))


def _compute_size_histograms(
    items_and_gaps: DataFrame, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count pending items and gaps by size."""
    item_counts, gap_counts = np.zeros((2, capacity + 1), np.int64)
    valid_size = when(col("size").between(1, capacity), col("size"))
    counts = items_and_gaps.groupBy(col("item").isNull(), valid_size).count().collect()
    for is_gap, size, count in counts:
        if size is None:
            raise ValueError(f"every length must lie between 1 and {capacity}")
        (gap_counts if is_gap else item_counts)[size] = count
    return item_counts, gap_counts


def _min_additional_sequences(item_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed to pack the pending items.

    Items of at least a given size fit only in gaps of at least that size. Those gaps must cover
    both the total size and the number of such items.
    """
    capacity = len(item_counts) - 1
    sizes = np.arange(capacity + 1)
    item_suffix_sums, gap_suffix_sums, excess_suffix_sums = (
        np.cumsum(counts[::-1])[::-1]
        for counts in (item_counts, gap_counts, sizes * (item_counts - gap_counts))
    )
    lower_bound = 0
    for size in np.flatnonzero(item_counts):
        overflow_count = item_suffix_sums[size] - gap_suffix_sums[size::size].sum()
        size_bound = -(-excess_suffix_sums[size] // capacity)
        count_bound = -(-overflow_count // (capacity // size))
        lower_bound = max(lower_bound, size_bound, count_bound)
    return int(lower_bound)


def _match_items_to_gaps(
    items_and_gaps: DataFrame, max_item_size: int, row_count: int
) -> DataFrame:
    """Assign each item the tightest slot not taken by a larger or higher-priority item, if any.

    A gap provides one slot, or several if it is guaranteed to fit several items. With slots and
    items sorted by descending size, each item takes the nearest preceding free slot, as in bracket
    matching. Matched pairs therefore share a nesting depth, computed as a prefix sum. Each depth
    occurs at most twice per size, so the capacity bounds the size of its window partition.
    """
    is_item = col("item").isNotNull()
    num_slots = greatest(floor(col("size") / max_item_size), lit(1))
    entries = items_and_gaps.withColumn(
        "place", explode(sequence(lit(0), num_slots - 1))
    )
    entries = entries.withColumns(
        {
            "falling": col("place") * max_item_size - col("size"),
            "is_item": is_item,
            "rank": coalesce("rank", "sequence_id"),
            "step": when(is_item, -1).otherwise(1),
        }
    )
    sort_keys = ["falling", "is_item", "rank", "item"]
    with_prefix_sums = PrefixSums(entries, sort_keys, ["step"], row_count).add_to(
        entries
    )
    depth = col("step_before") + when(is_item, 0).otherwise(1)
    matched_id = lag("sequence_id").over(Window.partitionBy(depth).orderBy(*sort_keys))
    sequence_id = (
        when(is_item, matched_id).otherwise(col("sequence_id")).alias("sequence_id")
    )
    return with_prefix_sums.select("item", "rank", "size", "place", sequence_id).filter(
        col("place") == 0
    )


def _update_gaps(matched: DataFrame) -> DataFrame:
    """Return the items unchanged, plus the remaining capacity of each unfilled gap."""
    is_item = col("item").isNotNull()
    capacity_delta = when(is_item, -col("size")).otherwise(col("size"))
    gaps = (
        matched.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(F.sum(capacity_delta).alias("size"))
        .filter(col("size") > 0)
    )
    return (
        matched.filter(is_item)
        .drop("place")
        .unionByName(gaps, allowMissingColumns=True)
    )
