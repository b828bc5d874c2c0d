"""Streaming jobs over the access log. Each event is counted once, even if late or duplicated."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from lotledger.functions.dates import time_bucket_start
from lotledger.plans.policy import clean_access_events, with_access_decision
from lotledger.sources.scratch import LoopCheckpointer
from lotledger.sources.tables import TOMBSTONE_COLUMN
from lotledger.streaming.runner import StreamJob

_WRITE_ACTIONS = ("INSERT", "UPDATE", "DELETE")
_VISIT_SCHEMA = "principal string, started_at timestamp_ntz, ended_at timestamp_ntz, events long, writes long"


def stream_access_denials(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain ``live_access_denials``: hourly event counts per account for hours with a denial."""
    job = StreamJob("access_denials", spark, data_dir, out_dir, follow)
    key = ["principal", "hour_start"]
    is_denied = ~col("allowed")
    counts = (
        with_access_decision(_read_account_events(job), job.books["access_grants"])
        .withColumn("hour_start", time_bucket_start("logged_at", 60))
        .groupBy(*key)
        .agg(
            count("*").alias("events"),
            count_if(is_denied).alias("denied"),
            F.min(when(is_denied, col("logged_at"))).alias("first_denied"),
        )
        .filter(col("denied") > 0)
    )
    return job.maintain(job.books.output("live_access_denials"), counts, key)


def stream_account_visits(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    follow: bool = False,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionise each account's events into ``live_visits``, splitting on an inactivity gap.

    Each batch is merged only with stored visits within one gap of its time range, so a late event
    can merge two visits. Events are pre-aggregated into tumbling windows as long as the gap. A
    window's events all belong to one visit, so the work is bounded by the time range rather than
    the event count, even for the busiest account.
    """
    job = StreamJob("account_visits", spark, data_dir, out_dir, follow)
    visits = job.books.output("live_visits")
    gap = timedelta(minutes=gap_minutes)
    checkpointer = LoopCheckpointer()

    def update_visits(events: DataFrame, label: str) -> None:
        buckets, _ = checkpointer.advance(_slots(events, gap_minutes))
        time_bounds = buckets.groupBy("principal").agg(
            (F.min("started_at") - gap).alias("earliest"),
            (F.max("ended_at") + gap).alias("latest"),
        )
        candidates = (
            visits.read_or_empty(_VISIT_SCHEMA, near=buckets)
            .join(time_bounds, "principal")
            .filter("ended_at >= earliest AND started_at <= latest")
            .select(*buckets.columns)
        )
        visits.upsert(
            _merge_visits(candidates, buckets, gap), ["principal", "started_at"], label
        )

    job.for_each_batch(_read_account_events(job), update_visits)
    return visits.read_or_empty(_VISIT_SCHEMA)


def _read_account_events(job: StreamJob) -> DataFrame:
    return clean_access_events(
        job.feed("access_log").filter(col("principal").isNotNull())
    )


def _slots(events: DataFrame, minutes: int) -> DataFrame:
    return (
        events.groupBy(
            "principal", time_bucket_start("logged_at", minutes).alias("slot")
        )
        .agg(
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("ended_at"),
            count("*").alias("events"),
            count_if(col("action_name").isin(*_WRITE_ACTIONS)).alias("writes"),
        )
        .drop("slot")
    )


def _merge_visits(stored: DataFrame, buckets: DataFrame, gap: timedelta) -> DataFrame:
    """Return stored visits merged with new time buckets, plus tombstones for the stored visits."""
    window = Window.partitionBy("principal").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        stored.union(buckets)
        .withColumn("is_new_visit", col("started_at") - previous_end > gap)
        .withColumn("visit", count_if("is_new_visit").over(window))
        .groupBy("principal", "visit")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("events").alias("events"),
            F.sum("writes").alias("writes"),
        )
        .drop("visit")
    )
    return merged.withColumn(TOMBSTONE_COLUMN, lit(False)).union(
        stored.withColumn(TOMBSTONE_COLUMN, lit(True))
    )
