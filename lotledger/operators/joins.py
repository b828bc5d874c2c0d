"""Many-to-one join operators."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, eq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    last,
    lit,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from lotledger.sources.scratch import checkpoint, checkpoint_with_metrics

MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# Session config key and default for the maximum number of keys a merge or load may broadcast.
BROADCAST_KEYS_CONF = "spark.lotledger.broadcastKeys"
_DEFAULT_BROADCAST_KEYS = 100_000

# Row index bits and 64-bit words per row. These bound the Bloom filter's size for any key count.
_SIEVE_ROW_BITS = 19
_BLOOM_FILTER_WORDS = 4


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a per-key aggregate using null-safe equality, consistent with ``groupBy``.

    A plain join would reuse the aggregate's partitioning, and adaptive execution splits a hot key
    only when both sides come directly from a shuffle. Null-safe keys force a separate shuffle.
    """
    aliases = {key: f"_attached_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(aggregated.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def semi_join(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys appear in ``others``. Tolerates skew on either side.

    If ``others`` is small, Spark broadcasts its keys and ``rows`` is not shuffled.
    """
    return join_aggregate(rows, others.select(*keys).distinct(), keys, "left_semi")


def max_broadcast_keys(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_KEYS_CONF, None) or _DEFAULT_BROADCAST_KEYS)


def exceeds_broadcast_limit(rows: DataFrame) -> bool:
    """Check whether there are too many rows to broadcast their keys.

    Spark's own estimate uses file size, but keys take far less space on disk than in memory.
    """
    return rows.count() > max_broadcast_keys(rows.sparkSession)


def split_by_bloom_filter(
    rows: DataFrame, key: Sequence[Column], keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches against ``keys``.

    The rows probe a broadcast Bloom filter of bounded size, so they are not shuffled. The false
    positive rate rises as the filter fills, so an exact join must follow.
    """
    slot = shiftrightunsigned("_digest", 64 - _SIEVE_ROW_BITS)
    one = lit(1).cast("bigint")
    offsets = (
        shiftright("_digest", 6 * i).bitwiseAND(63) for i in range(_BLOOM_FILTER_WORDS)
    )
    masks = {
        f"_word{i}": call_function("shiftleft", one, offset.cast("int"))
        for i, offset in enumerate(offsets)
    }
    bloom_filter = (
        keys.select(xxhash64(*keys.columns).alias("_digest"))
        .groupBy(slot.alias("_slot"))
        .agg(*(bit_or(mask).alias(word) for word, mask in masks.items()))
    )
    digest = xxhash64(
        *(col.try_cast(field.dataType) for col, field in zip(key, keys.schema))
    )
    hashed = rows.withColumn("_digest", digest)
    probed = hashed.join(broadcast(bloom_filter), slot == F.col("_slot"), "left")
    all_bits_set = reduce(
        and_, (F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    )
    may_match = coalesce(all_bits_set, lit(False))
    return tuple(
        probed.filter(cond).select(*rows.columns) for cond in (may_match, ~may_match)
    )


def anti_join(
    rows: DataFrame,
    key: Sequence[Column],
    keys: DataFrame,
    *,
    many: bool,
    equal: Callable[[Column, Column], Column] = eq,
) -> DataFrame:
    """Return the rows whose key is not in ``keys``.

    If ``many`` is set, the keys are not broadcast, and only rows that may match are shuffled.
    """
    keys = keys.toDF(*(f"_unwanted{i}" for i in range(len(key))))
    condition = [equal(col, F.col(name)) for col, name in zip(key, keys.columns)]
    if not many:
        return rows.join(keys, condition, "left_anti")
    candidates, unmatched = split_by_bloom_filter(rows, key, keys)
    return unmatched.union(candidates.join(keys.hint("merge"), condition, "left_anti"))


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint the rows and add a broadcast hint if their measured size is within ``max_bytes``.

    Otherwise, Spark learns the size of a derived table only after shuffling the other side.
    """
    row_bytes = octet_length(to_json(struct("*")))
    checkpointed, metrics = checkpoint_with_metrics(rows, size=F.sum(row_bytes))
    return (
        broadcast(checkpointed) if (metrics["size"] or 0) <= max_bytes else checkpointed
    )


def join_latest_before(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    row_date: str,
    history_date: str,
) -> DataFrame:
    """As-of join each row to the latest history row with the same keys and a strictly earlier date.

    ``history`` must have one row per key and date. Unmatched rows are dropped. The lookup runs over
    distinct dates, so window size is bounded by the date range however many rows a key has.
    """
    rows = checkpoint(rows)
    payload = struct(*(column for column in history.columns if column not in keys))
    lookup_keys = rows.select(*keys, row_date).distinct()
    versions = history.select(
        *keys, F.col(history_date).alias(row_date), payload.alias("_found")
    )
    is_history = F.col("_found").isNotNull()
    window = Window.partitionBy(*keys).orderBy(row_date, is_history)
    matches = (
        lookup_keys.unionByName(versions, allowMissingColumns=True)
        .withColumn("_latest", last("_found", ignorenulls=True).over(window))
        .filter(~is_history & F.col("_latest").isNotNull())
        .select(*keys, row_date, "_latest.*")
    )
    return join_aggregate(rows, matches, [*keys, row_date])
