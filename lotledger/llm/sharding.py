"""Partition documents into contiguous shards of approximately equal byte size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
)

from lotledger.llm.corpus import text_or_empty
from lotledger.llm.expressions import constant_array
from lotledger.llm.prefix_sums import PrefixSums
from lotledger.sources.scratch import checkpoint

# Per-record overhead in bytes, for the document id.
RECORD_OVERHEAD = 8

_ROW_ORDER = ["doc_id", "size", "text_hash"]
_ADDED_COLUMNS = ["size", "start_byte", "shard", "slot"]


def assign_shards(
    docs: DataFrame, shards: int, *, skew_threshold: int = 4096
) -> DataFrame:
    """Add each document's ``size``, ``start_byte``, ``shard`` and zero-based ``slot`` in the shard.

    Documents are ordered by id, and their cumulative byte range is split into equal intervals. Each
    document goes to the shard containing its midpoint, so a shard deviates from the target size by
    less than the largest document. A document larger than the target can leave a shard empty.

    ``size`` is the text's UTF-8 byte length (0 if null) plus ``RECORD_OVERHEAD``. Null ids sort
    first, and each duplicate row gets its own slot. Input columns are preserved unless they clash
    with an added column. The texts are shuffled once. If any row occurs more than
    ``skew_threshold`` times, all rows are first given unique ids and checkpointed, so that the
    duplicates can be spread across tasks.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    sized_docs = docs.select(
        struct("*").alias("document"),
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD).alias("size"),
        xxhash64("text").alias("text_hash"),
        lit(1).alias("rows"),
    )
    sizes = checkpoint(sized_docs.drop("document"))
    sort_keys = _ROW_ORDER
    if (
        not sizes.groupBy(*sort_keys)
        .count()
        .filter(col("count") > skew_threshold)
        .isEmpty()
    ):
        sized_docs = checkpoint(
            sized_docs.withColumn("copy", monotonically_increasing_id())
        )
        sizes = sized_docs.drop("document")
        sort_keys = [*sort_keys, "copy"]
    prefix_sums = PrefixSums(sizes, sort_keys, ["size", "rows"])
    twice_midpoint = (2 * col("size_before") + col("size")).cast("decimal(20,0)")
    twice_total = lit(max(2 * prefix_sums.total("size"), 1))
    shard = call_function("div", twice_midpoint * shards, twice_total).cast("int")

    first_row_by_shard = dict(
        prefix_sums.add_to(sizes).groupBy(shard).agg(F.min("rows_before")).collect()
    )
    row_offsets = constant_array(
        (first_row_by_shard.get(shard_id, 0) for shard_id in range(shards)), "bigint"
    )
    passthrough_columns = [
        name for name in docs.columns if name.lower() not in _ADDED_COLUMNS
    ]
    return prefix_sums.add_to(sized_docs).select(
        *(col("document")[name].alias(name) for name in passthrough_columns),
        "size",
        col("size_before").alias("start_byte"),
        shard.alias("shard"),
        (col("rows_before") - row_offsets[shard]).alias("slot"),
    )


def write_shards(docs: DataFrame, path: str, shards: int) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with each file sorted by ``slot``."""
    sharded_docs = assign_shards(docs, shards).sortWithinPartitions("shard", "slot")
    sharded_docs.write.partitionBy("shard").parquet(path)
