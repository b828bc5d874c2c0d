"""Anomaly detection on daily account activity in the access log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    hour,
    log,
    max_by,
    sqrt,
    struct,
)

from lotledger.operators.joins import join_aggregate
from lotledger.plans.policy import clean_access_events, with_access_decision
from lotledger.sources.books import LedgerTables
from lotledger.sources.scratch import checkpoint_with_metrics

_ACCOUNT_DAY_KEY = ["principal", "log_date"]

# Weight of the global prior (activity across all accounts), as a pseudo-count of events.
_PRIOR_EVENTS = 5


def access_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account-day by how far its actions and hours deviate from the account's other days.

    An event's surprisal is its negative log probability given the account's activity on other days.
    ``action_surprise`` and ``hour_surprise`` are the daily means minus the account's overall means.
    ``score`` is their sum times the square root of the event count: near 0 on a typical day and high
    on a day with many unusual events. Denials are counted in ``denied`` but don't affect the score.
    """
    tables = LedgerTables(spark, data_dir)
    events = clean_access_events(tables["access_log"]).filter(
        col("principal").isNotNull()
    )
    activity, metrics = checkpoint_with_metrics(
        with_access_decision(events, tables["access_grants"])
        .groupBy(
            "principal",
            col("logged_at").cast("date").alias("log_date"),
            concat_ws(" ", "action_name", "object_name").alias("action"),
            hour("logged_at").alias("hour"),
        )
        .agg(count("*").alias("events"), count_if(~col("allowed")).alias("denied")),
        events=F.sum("events"),
    )
    daily = activity.groupBy(*_ACCOUNT_DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in ("events", "denied"))
    )
    for feature in ("action", "hour"):
        daily = daily.join(
            _compute_surprisal_scores(activity, feature, metrics["events"]),
            _ACCOUNT_DAY_KEY,
        )
    surprisal = col("action_surprise") + col("hour_surprise")
    return daily.withColumn("score", surprisal * sqrt("events"))


def _compute_surprisal_scores(
    activity: DataFrame, feature: str, total_events: int
) -> DataFrame:
    """Return a feature's excess surprisal and most anomalous value for each account-day."""
    grouping_keys = {
        "usual": ["principal", feature],
        "that_day": _ACCOUNT_DAY_KEY,
        "of_account": ["principal"],
        "of_everyone": [feature],
    }
    counts = activity.groupBy(*_ACCOUNT_DAY_KEY, feature).agg(
        F.sum("events").alias("events")
    )
    for name, keys in grouping_keys.items():
        counts = join_aggregate(
            counts, activity.groupBy(*keys).agg(F.sum("events").alias(name)), keys
        )

    # Exclude each day from its own baseline, or a sustained anomaly would make itself look normal.
    smoothed_count = (
        col("usual") - col("events") + _PRIOR_EVENTS * col("of_everyone") / total_events
    )
    surprisal = -log(
        smoothed_count / (col("of_account") - col("that_day") + _PRIOR_EVENTS)
    )
    daily = counts.groupBy(*_ACCOUNT_DAY_KEY).agg(
        F.sum("events").alias("events"),
        F.sum(col("events") * surprisal).alias("surprise"),
        max_by(feature, struct(surprisal, feature)).alias(f"strangest_{feature}"),
    )
    account_window = Window.partitionBy("principal")
    baseline = F.sum("surprise").over(account_window) / F.sum("events").over(
        account_window
    )
    excess = col("surprise") / col("events") - baseline
    return daily.select(
        *_ACCOUNT_DAY_KEY, f"strangest_{feature}", excess.alias(f"{feature}_surprise")
    )
