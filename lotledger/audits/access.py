"""Audit account activity against granted privileges."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    greatest,
    inline,
    lag,
    lit,
    upper,
)

from lotledger.functions.dates import time_bucket_start
from lotledger.operators.ordered import add_running_totals
from lotledger.plans.policy import (
    GRANT_KEY,
    build_covering_grants,
    resolve_effective_grants,
    clean_access_events,
    resolve_privileges,
    with_access_decision,
)
from lotledger.schemas import LOT_KEY
from lotledger.sources.books import LedgerTables
from lotledger.sources.scratch import checkpoint


def effective_privileges(
    spark: SparkSession, data_dir: str, *, principal: str | None = None
) -> DataFrame:
    """Return direct and inherited privileges for all accounts and roles, or for one principal."""
    privileges = resolve_privileges(LedgerTables(spark, data_dir)["access_grants"])
    return (
        privileges
        if principal is None
        else privileges.filter(col("principal") == principal)
    )


def access_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each logged action was allowed, and whether directly or through a role."""
    tables = LedgerTables(spark, data_dir)
    decisions = with_access_decision(
        clean_access_events(tables["access_log"]), tables["access_grants"]
    )
    return decisions.drop("logged_at")


def change_permission_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lot changes made by accounts lacking the required privilege for that species."""
    tables = LedgerTables(spark, data_dir)
    output_columns = ["change_id", "entered_by", "op", *LOT_KEY, "changed_at"]
    actions = tables["lot_changes"].select(
        *output_columns,
        col("entered_by").alias("principal"),
        upper("op").alias("action_name"),
        concat("species", lit("_lots")).alias("object_name"),
    )
    decisions = with_access_decision(actions, tables["access_grants"])
    return decisions.filter(~col("allowed")).select(*output_columns).distinct()


def grant_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grant's usage count, account count and last use time. Unused grants show 0."""
    tables = LedgerTables(spark, data_dir)
    covering_grants = array_distinct(array(*build_covering_grants()))
    join_keys = ["principal", "privilege", "object_name"]
    usage = (
        clean_access_events(tables["access_log"])
        .select("principal", "logged_at", inline(covering_grants))
        .groupBy(*join_keys)
        .agg(count("*").alias("events"), F.max("logged_at").alias("latest"))
    )
    return (
        resolve_effective_grants(tables["access_grants"])
        .join(usage, join_keys, "left")
        .groupBy(*GRANT_KEY)
        .agg(
            coalesce(F.sum("events"), lit(0)).alias("uses"),
            count("events").alias("principals"),
            F.max("latest").alias("last_used"),
        )
    )


def denied_bursts(
    spark: SparkSession, data_dir: str, *, minutes: int = 5, min_denials: int = 5
) -> DataFrame:
    """Return denied events whose account has at least ``min_denials`` in the trailing window.

    Each denial, and each denied object, increments a count when it enters the window and
    decrements it when it leaves. Running sums of these deltas scale linearly even for large bursts,
    whereas a sliding window would compare every denial with all the others.
    """
    tables = LedgerTables(spark, data_dir)
    events = clean_access_events(tables["access_log"]).filter(
        col("principal").isNotNull()
    )
    denied = checkpoint(
        with_access_decision(events, tables["access_grants"]).filter(~col("allowed"))
    )
    window_duration = timedelta(minutes=minutes, microseconds=1)

    logged_at = col("logged_at")
    increment = lit(1)
    decrement = lit(-1)
    no_change = lit(0)
    intervals = _denied_access_intervals(denied, minutes, window_duration)
    deltas = (
        denied.select("event_id", "principal", logged_at, increment, no_change)
        .union(
            denied.select(
                lit(None),
                "principal",
                logged_at + window_duration,
                decrement,
                no_change,
            )
        )
        .union(intervals.select(lit(None), "principal", "enters", no_change, increment))
        .union(intervals.select(lit(None), "principal", "leaves", no_change, decrement))
        .toDF("event_id", "principal", "logged_at", "denial_step", "object_step")
    )
    counts = {"denials": col("denial_step"), "objects": col("object_step")}
    return (
        add_running_totals(deltas, ["principal"], ["logged_at"], counts)
        .filter(col("event_id").isNotNull() & (col("denials") >= min_denials))
        .drop("denial_step", "object_step")
    )


def _denied_access_intervals(
    denied: DataFrame, minutes: int, window_duration: timedelta
) -> DataFrame:
    """Return disjoint intervals in which an object has a denial in an account's trailing window.

    Denials in a time bucket no longer than the trailing window merge into one interval, so each
    (account, object) window partition has at most one row per bucket.
    """
    by_bucket = (
        denied.filter(col("object_name").isNotNull())
        .groupBy("principal", "object_name", time_bucket_start("logged_at", minutes))
        .agg(
            F.min("logged_at").alias("enters"),
            (F.max("logged_at") + window_duration).alias("leaves"),
        )
    )
    window_spec = Window.partitionBy("principal", "object_name").orderBy("leaves")
    return by_bucket.withColumn(
        "enters", greatest("enters", lag("leaves").over(window_spec))
    )
