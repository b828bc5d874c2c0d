"""Hash partitioning by key that scales the task count with the row count to limit task size."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from lotledger.operators.changes import first_per_key

# Target number of rows for each task to sort.
_ROWS_PER_TASK = 250_000

# Number of hash buckets used both to detect hot keys and to salt them.
_BUCKETS = 4096


class KeyPartitioner:
    """Partitions rows by key, choosing the number of partitions from the row count.

    A task sorts its whole partition to group or join rows. Spark would size partitions by
    compressed bytes, which can put millions of rows in one task.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str]):
        bucket_counts = rows.groupBy(_hash_bucket(key)).count()
        total, max_bucket_size = (
            bucket_counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
        )
        cores = rows.sparkSession.sparkContext.defaultParallelism
        self.has_hot_key = max_bucket_size > _ROWS_PER_TASK
        self._tasks = max(ceil(total / _ROWS_PER_TASK), cores)
        self._key = key

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition by key. Co-partitioned tables can be joined without another shuffle."""
        return rows.repartition(self._tasks, *self._key)

    def firsts(self, rows: DataFrame, order: Sequence[str]) -> DataFrame:
        """Return the first row per key, partitioned by key. Salt and pre-aggregate if skewed."""
        if self.has_hot_key:
            salted_key = [*self._key, "_share"]
            salted = rows.withColumn("_share", _hash_bucket(order)).repartition(
                self._tasks, *salted_key
            )
            rows = first_per_key(salted, salted_key, order).drop("_share")
        return first_per_key(self.deal(rows), self._key, order)


def _hash_bucket(columns: Sequence[str]) -> Column:
    return pmod(xxhash64(*columns), lit(_BUCKETS))
