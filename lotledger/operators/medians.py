"""Exact medians computed without collecting the rows of a group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def compute_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the ``median`` of a non-null decimal column for each key."""
    return compute_medians_from_counts(
        df.groupBy(*keys, value_col).count(), keys, value_col
    )


def compute_medians_from_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str, *others: Column
) -> DataFrame:
    """Compute the ``median`` and any additional aggregates per key from each value's ``count``.

    A window holds one row per distinct value, so the value's data type bounds its size however many
    rows the key has. For an even number of rows the median is the mean of the middle two.
    """
    window = Window.partitionBy(*keys)
    cumulative_count = F.sum("count").over(window.orderBy(value_col))
    midpoint_offset = 2 * cumulative_count - F.sum("count").over(window)
    lower = F.min(when(col("_past_middle") >= 0, col(value_col)))
    upper = F.min(when(col("_past_middle") > 0, col(value_col)))
    return (
        counts.withColumn("_past_middle", midpoint_offset)
        .groupBy(*keys)
        .agg(((lower + upper) / 2).alias("median"), *others)
    )
