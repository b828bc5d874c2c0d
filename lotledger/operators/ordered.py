"""Running totals, row numbers and lag/lead for keys too large for one window partition.

A window puts all rows of a key into one task. Here the rows are range-partitioned into blocks of
roughly equal size, the window runs within each block, and cross-block values are derived from each
block's first and last row. The number of blocks is bounded regardless of the data, so those rows
can be broadcast. Key and order columns must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from lotledger.operators.ranges import range_block_id
from lotledger.sources.scratch import checkpoint


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a per-key running total for each named amount, including the current row and its ties.

    Amounts must not be null.
    """
    block_window = Window.partitionBy("_block", *keys).orderBy(*order)
    local_totals = {
        name: F.sum(amount).over(block_window) for name, amount in amounts.items()
    }
    blocks = checkpoint(_assign_blocks(df, keys, order).withColumns(local_totals))

    boundaries = _get_block_boundaries(blocks, [*keys, *order, *amounts]).withColumn(
        "_carried",
        struct(*(_prior_blocks_total(name, keys).alias(name) for name in amounts)),
    )
    totals = {
        name: col(name) + coalesce(f"_carried.{name}", lit(0)) for name in amounts
    }
    offsets = boundaries.filter(~col("_is_last")).select("_block", *keys, "_carried")
    # Tied rows that span a block boundary all take their total from the last block containing one.
    totals_row = struct(*(total.alias(name) for name, total in totals.items()))
    tie_totals = boundaries.groupBy(*keys, *order).agg(
        max_by(totals_row, "_block").alias("_tied")
    )

    return (
        blocks.join(broadcast(offsets), ["_block", *keys], "left")
        .join(broadcast(tie_totals), [*keys, *order], "left")
        .withColumns(
            {name: coalesce(f"_tied.{name}", total) for name, total in totals.items()}
        )
        .select(*df.columns, *amounts)
    )


def add_lag_and_lead(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str] = (),
) -> DataFrame:
    """Add each row's 1-based ``position`` within its key, and its ``previous`` and ``next`` row.

    Both are structs of the order columns and ``value_cols``, or null if there is no such row.
    The ordering must be unique within each key.
    """
    payload = struct(*order, *value_cols)
    block_window = Window.partitionBy("_block", *keys).orderBy(*order)
    local_cols = {
        "position": row_number().over(block_window).cast("bigint"),
        "previous": lag(payload).over(block_window),
        "next": lead(payload).over(block_window),
    }
    blocks = checkpoint(_assign_blocks(df, keys, order).withColumns(local_cols))

    boundary_window = Window.partitionBy(*keys).orderBy("_block", "_is_last")
    cross_block_cols = {
        "_carried": _prior_blocks_total("position", keys),
        "_previous": when(~col("_is_last"), lag(payload).over(boundary_window)),
        "_next": when(col("_is_last"), lead(payload).over(boundary_window)),
    }
    boundary_values = (
        _get_block_boundaries(blocks, [*keys, *order, *value_cols, "position"])
        .withColumns(cross_block_cols)
        .groupBy("_block", *keys)
        .agg(*(F.max(name).alias(name) for name in cross_block_cols))
    )
    return blocks.join(broadcast(boundary_values), ["_block", *keys], "left").select(
        *df.columns,
        (col("position") + coalesce("_carried", lit(0))).alias("position"),
        coalesce("previous", "_previous").alias("previous"),
        coalesce("next", "_next").alias("next"),
    )


def _assign_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Assign each row a range block ID without shuffling. Checkpoint the result before reuse.

    The input partition ID breaks ties, so even many identical rows can be split across blocks.
    """
    with_partition_id = df.withColumn("_source", spark_partition_id())
    block_id = range_block_id(with_partition_id, [*keys, *order, "_source"])
    return with_partition_id.select(*df.columns, block_id.alias("_block"))


def _get_block_boundaries(blocks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the first and last row of each block, ordered by the leading columns."""
    row = struct(*columns)
    bounds = array(
        F.min(row).withField("_is_last", lit(False)),
        F.max(row).withField("_is_last", lit(True)),
    )
    return (
        blocks.groupBy("_block")
        .agg(bounds.alias("_ends"))
        .select("_block", inline("_ends"))
    )


def _prior_blocks_total(column: str, keys: Sequence[str]) -> Column:
    """Sum the key's final ``column`` value in each preceding block. Applies to boundary rows."""
    window = Window.partitionBy(*keys).orderBy("_block")
    prior_blocks = window.rangeBetween(Window.unboundedPreceding, -1)
    return F.sum(when(col("_is_last"), col(column))).over(prior_blocks)
