"""Range-partition rows by sort key into blocks of roughly equal size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    collect_list,
    from_json,
    get,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from lotledger.session import get_shuffle_partitions

# Blocks are hash-partitioned across tasks, which is balanced only if each task gets several.
_BLOCKS_PER_PARTITION = 6
_SAMPLES_PER_BLOCK = 20

# Limits the number of range boundaries, which are embedded in the query plan.
MAX_BLOCKS = 1 << 17


def range_block_id(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> Column:
    """Return each row's 0-based block ID. IDs increase with the keys, and equal keys share a block.

    The range boundaries are sampled and embedded as literals. Unlike the partitions of
    ``repartitionByRange`` they are stable across jobs and retries, and a window over the
    block needs only one shuffle. Pass ``row_count`` if it is known, to avoid a count.
    """
    num_blocks = min(
        _BLOCKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession), MAX_BLOCKS
    )
    row_count = df.count() if row_count is None else row_count
    key = struct(*keys)
    fraction = min(1.0, num_blocks * _SAMPLES_PER_BLOCK / max(row_count, 1))
    sample = df.select(key.alias("key")).sample(fraction, seed=0)
    stride = ceil(size("keys") / num_blocks)
    splits = (
        sample.agg(sort_array(collect_list("key")).alias("keys"))
        .select(
            F.filter("keys", lambda _, index: (index + 1) % stride == 0).alias("cuts")
        )
        .select(to_json("cuts").alias("json"), size("cuts").alias("number"))
        .first()
    )
    bounds = sort_array(
        from_json(lit(splits.json), ArrayType(sample.schema["key"].dataType))
    )

    def binary_search_step(offset: Column, step: Column) -> Column:
        return when(get(bounds, offset + step - 1) < key, offset + step).otherwise(
            offset
        )

    step_sizes = [
        1 << bit for bit in reversed(range(max(splits.number.bit_length(), 1)))
    ]
    return aggregate(lit(step_sizes), lit(0), binary_search_step)
