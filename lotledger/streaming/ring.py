"""Streaming jobs over results entered at the sale ring, handling redeliveries and corrections."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from lotledger.functions.dates import time_bucket_start
from lotledger.functions.ids import normalise_key, normalise_key_columns
from lotledger.functions.money import coalesce_zero
from lotledger.operators.changes import CHANGE_ORDER, last_changes
from lotledger.operators.joins import semi_join
from lotledger.plans.feeds import price_lot_changes
from lotledger.schemas import LOT_KEY
from lotledger.streaming.runner import StreamJob, get_state_partitions


def stream_sale_board(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain per-session totals in ``live_sale_board``, handling out-of-order corrections.

    The latest change determines a lot's state. Each batch recomputes only the affected sessions.
    """
    job = StreamJob("sale_board", spark, data_dir, out_dir, follow)
    state_table = job.books.output("live_lot_states")
    board = job.books.output("live_sale_board")

    def update_board(batch: DataFrame, label: str) -> None:
        session_lots = semi_join(state_table.read(near=batch), batch, ["session_id"])
        board.upsert(_aggregate_by_session(session_lots), ["session_id"], label)

    changes = price_lot_changes(job.feed("lot_changes"))
    lots = last_changes(
        changes.select(*LOT_KEY, *CHANGE_ORDER, "op", "lot_price"), LOT_KEY
    )
    all_lots = job.maintain(state_table, lots, LOT_KEY, then=update_board)
    return board.read_or_empty(_aggregate_by_session(all_lots).schema)


def stream_entry_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    follow: bool = False,
    minutes: int = 15,
) -> DataFrame:
    """Count changes per session and tumbling window of ``minutes`` in ``live_entry_rate``.

    A change is ``late`` if its arrival delay exceeds the window length. It is still counted.
    """
    job = StreamJob("entry_rate", spark, data_dir, out_dir, follow)
    is_late = col("received_at") > col("changed_at") + timedelta(minutes=minutes)
    op_counts = (
        count_if(col("op") == op).alias(f"{op}s")
        for op in ("insert", "update", "delete")
    )
    key = ["session_id", "window_start"]
    counts = (
        normalise_key_columns(job.feed("lot_changes"), "session_id")
        .select("change_id", "session_id", "op", "changed_at", is_late.alias("is_late"))
        .dropDuplicates(["change_id"])
        .withColumn("window_start", time_bucket_start("changed_at", minutes))
        .groupBy(*key)
        .agg(*op_counts, count_if("is_late").alias("late"))
    )
    return job.maintain(job.books.output("live_entry_rate"), counts, key)


def stream_walk_in_purchases(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    follow: bool = False,
    hours: int = 12,
    max_salts: int = 4,
) -> DataFrame:
    """Join purchases to walk-in registrations on the buyer's number, in either arrival order.

    The two must be entered within ``hours`` of each other. Each pair is appended once to
    ``live_walk_in_purchases``. Adaptive query execution does not apply to streaming joins, so buyer
    skew is handled by salting with up to ``max_salts`` salts, fixed at the stream's first start.
    The join state holds each walk-in once per salt, so the salt count must not grow with the
    cluster size or input volume.
    """
    if max_salts < 1:
        raise ValueError("max_salts must be at least 1")
    job = StreamJob("walk_in_purchases", spark, data_dir, out_dir, follow)
    tolerance = timedelta(hours=hours)
    num_salts = int(
        job.setting("salts", str(min(get_state_partitions(spark), max_salts)))
    )
    purchases = _get_salted_purchases(job.feed("lot_changes"), num_salts)
    walk_ins = _get_salted_registrations(
        job.feed("registration_changes"), tolerance, num_salts
    )
    delay = col("registered_at") - col("bought_at")
    pairs = (
        purchases.join(walk_ins, ["day_id", "client_no", "bought_on", "salt"])
        .filter(F.abs(delay) <= tolerance)
        .select(
            "lot_change_id",
            "registration_change_id",
            *LOT_KEY,
            "client_id",
            (delay > timedelta(0)).alias("registered_after"),
        )
    )
    return job.maintain(job.books.output("live_walk_in_purchases"), pairs)


def _get_salted_purchases(lot_changes: DataFrame, num_salts: int) -> DataFrame:
    """Deduplicate non-delete changes that have a buyer, and add the purchase date and a salt."""
    return (
        lot_changes.filter((col("op") != "delete") & col("buyer_no").isNotNull())
        .select(
            col("change_id").alias("lot_change_id"),
            col("changed_at").alias("bought_at"),
            normalise_key("session_id").alias("session_id"),
            "lot_no",
            "day_id",
            col("buyer_no").alias("client_no"),
        )
        .dropDuplicates(["lot_change_id"])
        .withColumn("bought_on", col("bought_at").cast("date"))
        .withColumn("salt", pmod(xxhash64("lot_change_id"), lit(num_salts)))
    )


def _get_salted_registrations(
    registration_changes: DataFrame, tolerance: timedelta, num_salts: int
) -> DataFrame:
    """Replicate each new registration for every salt and every purchase date it could match."""
    start_date, end_date = (
        (col("registered_at") + offset).cast("date")
        for offset in (-tolerance, tolerance)
    )
    return (
        registration_changes.filter(col("op") == "insert")
        .select(
            col("change_id").alias("registration_change_id"),
            col("changed_at").alias("registered_at"),
            normalise_key("client_id").alias("client_id"),
            "day_id",
            "client_no",
        )
        .dropDuplicates(["registration_change_id"])
        .withColumn("bought_on", explode(sequence(start_date, end_date)))
        .withColumn("salt", explode(sequence(lit(0), lit(num_salts - 1))))
    )


def _aggregate_by_session(lots: DataFrame) -> DataFrame:
    is_deleted = col("op") == "delete"
    return lots.groupBy("session_id").agg(
        count("lot_price").alias("lots_sold"),
        count_if(~is_deleted & col("lot_price").isNull()).alias("lots_unsold"),
        count_if(is_deleted).alias("lots_deleted"),
        coalesce_zero(F.sum("lot_price")).alias("turnover"),
        F.max("changed_at").alias("last_change"),
    )
