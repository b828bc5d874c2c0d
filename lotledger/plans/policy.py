"""Resolve each account's privileges and check actions against the access policy.

Account and role names must match exactly. Privileges, actions and objects are case-insensitive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, least, lit, lower, struct, upper, when

from lotledger.operators.graphs import shortest_hops
from lotledger.operators.joins import broadcast_if_small

GRANT_KEY = ["grantee", "privilege", "object_name"]

ANY_ACTION = "ALL"
ANY_OBJECT = "*"


def get_direct_grants(access_grants: DataFrame) -> DataFrame:
    """Return normalised, deduplicated grants, excluding role memberships."""
    normalised = {"privilege": upper("privilege"), "object_name": lower("object_name")}
    return (
        access_grants.withColumns(normalised)
        .filter(col("privilege") != "ROLE")
        .groupBy(*GRANT_KEY)
        .agg(bool_or("grantable").alias("grantable"))
    )


def resolve_effective_grants(access_grants: DataFrame) -> DataFrame:
    """Return direct and inherited grants per ``principal``, with inheritance depth as ``hops``."""
    memberships = access_grants.filter(upper("privilege") == "ROLE")
    roles = shortest_hops(
        memberships.select("grantee", "object_name").toDF("source", "target")
    )
    grants = get_direct_grants(access_grants)
    direct = grants.withColumns({"principal": col("grantee"), "hops": lit(0)})
    return direct.unionByName(
        roles.toDF("principal", "grantee", "hops").join(grants, "grantee")
    )


def resolve_privileges(access_grants: DataFrame) -> DataFrame:
    """Return one row per principal, privilege and object, with the minimum inheritance depth."""
    grouped = resolve_effective_grants(access_grants).groupBy(
        "principal", "privilege", "object_name"
    )
    return grouped.agg(
        F.min("hops").alias("hops"), bool_or("grantable").alias("grantable")
    )


def build_covering_grants() -> list[Column]:
    """Build the exact and wildcard (privilege, object) structs that would allow a row's action."""
    any_object = when(col("object_name").isNotNull(), ANY_OBJECT)
    return [
        struct(privilege.alias("privilege"), target.alias("object_name"))
        for privilege in (col("action_name"), lit(ANY_ACTION))
        for target in (col("object_name"), any_object)
    ]


def clean_access_events(access_log: DataFrame) -> DataFrame:
    """Normalise action and object names and deduplicate events. Supports batch and streaming."""
    events = access_log.select(
        "event_id",
        "logged_at",
        "principal",
        upper("action_name").alias("action_name"),
        lower("object_name").alias("object_name"),
    )
    # Duplicates are identical. Streaming state only needs the id; in batch, distinct() is faster.
    return (
        events.dropDuplicates(["event_id"]) if events.isStreaming else events.distinct()
    )


def with_access_decision(actions: DataFrame, access_grants: DataFrame) -> DataFrame:
    """Add ``allowed`` and ``via`` to rows with a principal, an action_name and an object_name.

    Each of the four exact/wildcard combinations is one equi-join, so overlapping grants can't
    duplicate rows. A typical policy is small enough to broadcast, so actions are not shuffled.
    """
    privileges = broadcast_if_small(
        resolve_privileges(access_grants).select(
            col("principal").alias("_holder"),
            struct("privilege", "object_name").alias("_right"),
            "hops",
        )
    )
    result = actions.withColumn("_nearest", lit(None).cast("int"))
    for grant in build_covering_grants():
        join_condition = [col("_holder") == col("principal"), col("_right") == grant]
        result = result.join(privileges, join_condition, "left").select(
            *actions.columns, least("_nearest", "hops").alias("_nearest")
        )
    via = when(col("_nearest") == 0, "direct").when(col("_nearest") > 0, "role")
    return result.select(
        *actions.columns, via.isNotNull().alias("allowed"), via.alias("via")
    )
