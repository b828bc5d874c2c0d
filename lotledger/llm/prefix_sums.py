"""Distributed prefix sums that avoid moving the whole table into a single window partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lotledger.llm.expressions import constant_array
from lotledger.operators.ranges import range_block_id


class PrefixSums:
    """Exclusive prefix sums of integer columns, ordered by ``keys``.

    Rows are range-partitioned by key, and only per-partition totals are collected to the driver. A
    row's prefix sum is the total of the preceding partitions plus a window sum within its own. The
    order of rows with equal keys is nondeterministic, so they should be interchangeable.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        value_columns: Sequence[str],
        row_count: int | None = None,
    ):
        self._keys = keys
        self._block = range_block_id(rows, keys, row_count)
        sums = (F.sum(column).alias(column) for column in value_columns)
        block_totals = rows.groupBy(self._block.alias("block")).agg(*sums).collect()
        totals_by_block = {row.block: row for row in block_totals}
        blocks = [
            totals_by_block.get(block)
            for block in range(max(totals_by_block, default=0) + 1)
        ]
        self._offsets = {
            column: list(
                accumulate((row[column] if row else 0 for row in blocks), initial=0)
            )
            for column in value_columns
        }

    def total(self, column: str) -> int:
        return self._offsets[column][-1]

    def add_to(self, rows: DataFrame) -> DataFrame:
        """Add ``<column>_before`` sums. Pass the constructor's rows; extra columns are allowed."""
        block_window = Window.partitionBy("block").orderBy(*self._keys)
        running_window = block_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sums = {}
        for column, offsets in self._offsets.items():
            block_offset = constant_array(offsets, "bigint")[col("block")]
            sums[f"{column}_before"] = (
                block_offset + F.sum(column).over(running_window) - col(column)
            )
        return rows.withColumn("block", self._block).withColumns(sums).drop("block")
