"""Update, delete and merge transformations that return a new version of a table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from lotledger.operators.joins import exceeds_broadcast_limit, semi_join, anti_join

CHANGE_ORDER = ["changed_at", "change_id"]


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast the schema's columns in order, filling missing columns with null."""
    existing_columns = set(df.columns)
    values = {
        name: col(name) if name in existing_columns else lit(None) for name in schema
    }
    return df.select(
        [value.cast(schema[name]).alias(name) for name, value in values.items()]
    )


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Assign the values to rows matching the condition, leaving other rows unchanged."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows matching the condition. Rows where it evaluates to null are kept."""
    return df.filter(~is_true(condition))


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row per key. Partial aggregation reduces hot keys before the shuffle."""
    first = min_by(_non_key_struct(df, key), struct(*order))
    return df.groupBy(*key).agg(first.alias("_row")).select(*key, "_row.*")


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, aggregating as in ``first_per_key``. Supports streaming."""
    latest = max_by(_non_key_struct(df, key), struct(*order))
    return df.groupBy(*key).agg(latest.alias("_row")).select(*key, "_row.*")


def last_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest change per key, regardless of arrival order."""
    return get_latest_per_key(changes, key, CHANGE_ORDER)


def filter_unapplied_changes(
    changes: DataFrame, applied: DataFrame, key: Sequence[str], *, many: bool = False
) -> DataFrame:
    """Keep changes newer than the last one applied to their key. Expects one change per key.

    Unless ``many`` is set, ``applied`` is filtered to the incoming keys before any shuffle.
    """
    order = struct(*CHANGE_ORDER)
    relevant_applied = (
        applied.hint("merge") if many else semi_join(applied, changes, key)
    )
    applied_versions = relevant_applied.select(*key, order.alias("_applied"))
    joined = changes.join(applied_versions, list(key), "left")
    return delete_where(joined, order <= col("_applied")).drop("_applied")


def merge(target: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Apply one upsert or delete per key, replacing or removing all of that key's existing rows."""
    key_cols = [col(name) for name in key]
    changed_keys = changes.select(*key)
    unchanged = anti_join(
        target,
        key_cols,
        changed_keys,
        many=exceeds_broadcast_limit(changed_keys),
        equal=equal_null,
    )
    return unchanged.union(
        changes.filter(col("op") != "delete").select(*target.columns)
    )


def _non_key_struct(df: DataFrame, key: Sequence[str]) -> Column:
    return struct(*(column for column in df.columns if column not in key))
