"""Apply changes to the stored lots and registrations. Each job writes a new table version."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, when

from lotledger.functions.ids import normalise_key_columns
from lotledger.functions.money import computed_price
from lotledger.jobs.journal import InsertJournal
from lotledger.operators.changes import (
    conform_to_schema,
    delete_where,
    is_true,
    filter_unapplied_changes,
    update_where,
)
from lotledger.operators.joins import exceeds_broadcast_limit
from lotledger.plans.feeds import (
    last_lot_changes,
    last_registration_changes,
    merged_lots,
    merged_registrations,
)
from lotledger.schemas import (
    LOT_KEY,
    LOTS,
    REGISTRATION_KEY,
    STORED_LOT_KEY,
    REGISTRATION_OUTPUT_SCHEMA,
)
from lotledger.session import run_concurrently
from lotledger.sources.books import LedgerTables, CountMismatch, WritableLedgerTables
from lotledger.sources.scratch import checkpoint, releasing_checkpoints
from lotledger.sources.tables import COMPACTION_LABEL, TOMBSTONE_COLUMN, VersionedTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class _ChangeFeed:
    """Configuration for merging a change feed into its target table."""

    name: str
    table: str
    columns: Mapping[str, str]
    key: list[str]
    stored_key: list[str]
    last_changes: Callable[[DataFrame], DataFrame]
    merged: Callable[[LedgerTables, DataFrame], DataFrame]


_LOT_FEED = _ChangeFeed(
    "lot_changes", "lots", LOTS, LOT_KEY, STORED_LOT_KEY, last_lot_changes, merged_lots
)
_REGISTRATION_FEED = _ChangeFeed(
    "registration_changes",
    "registrations",
    REGISTRATION_OUTPUT_SCHEMA,
    REGISTRATION_KEY,
    REGISTRATION_KEY,
    last_registration_changes,
    merged_registrations,
)


def record_sale_results(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Merge the sale ring's inserts, updates and deletes into ``lots``, and price the sold lots.

    Only the latest change per lot takes effect, even if changes arrive out of order across runs.
    """
    books = WritableLedgerTables(spark, data_dir, out_dir)
    book_lot_changes(books, books.run_label("results", ["lot_changes"]))
    return normalise_key_columns(books["lots"], "session_id")


def apply_registration_changes(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Merge walk-ins, corrections and cancellations into ``registrations``.

    Only the latest change per registration takes effect, and ``change_id`` identifies it.
    """
    books = WritableLedgerTables(spark, data_dir, out_dir)
    book_registration_changes(
        books, books.run_label("changes", ["registration_changes"])
    )
    merged = conform_to_schema(
        books.output("registrations").read(), REGISTRATION_OUTPUT_SCHEMA
    )
    return normalise_key_columns(merged, "client_id").drop("upload_id")


def derive_lot_prices(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Backfill null prices in ``lots``, and report how stored and computed prices compare per lot.

    A stored price is never overwritten, even if it differs from the computed price.
    """
    books = WritableLedgerTables(spark, data_dir, out_dir)
    lots = books["lots"]
    stored = col("lot_price")
    computed = col("computed_price")
    backfilled_lots = update_where(
        lots, stored.isNull(), {"lot_price": computed_price()}
    )
    books.output("lots").replace(backfilled_lots)

    status = (
        when(stored.isNull() & computed.isNull(), "unpriced")
        .when(stored.isNull(), "derived")
        .when(computed.isNull(), "unchecked")
        .when(stored == computed, "agrees")
        .otherwise("differs")
    )
    return lots.withColumn("computed_price", computed_price()).select(
        *LOT_KEY,
        computed,
        coalesce(stored, computed).alias("lot_price"),
        status.alias("status"),
    )


def delete_passed_in_lots(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    condition: str = "passed_in AND lot_price IS NULL",
) -> DataFrame:
    """Delete the lots matching a SQL condition, by default those passed in and unsold.

    Returns the remaining lots, including those for which the condition evaluates to null.
    """
    return delete_lots(WritableLedgerTables(spark, data_dir, out_dir), expr(condition))


def withdraw_lot(
    spark: SparkSession,
    data_dir: str,
    *,
    session_id: str,
    lot_no: int,
    out_dir: str | None = None,
) -> DataFrame:
    """Delete all rows for one lot, matching on normalised session ID, and return the other lots.

    If ``out_dir`` already has the lots, only a tombstone is written. Balances are not reversed.
    """
    books = WritableLedgerTables(spark, data_dir, out_dir)
    withdraw(books, session_id, lot_no)
    return books["lots"]


def withdraw(
    books: WritableLedgerTables, session_id: str, lot_no: int, label: str = ""
) -> None:
    """Delete one key from ``lots`` by upserting a tombstone. Idempotent if a label is given."""
    key = {"session_id": lit(session_id), "lot_no": lit(lot_no)}
    lot = conform_to_schema(
        books.spark.range(1, numPartitions=1).withColumns(key), LOTS
    )
    books.own_copy("lots").upsert(
        lot.withColumn(TOMBSTONE_COLUMN, lit(True)), STORED_LOT_KEY, label
    )


def book_lot_changes(books: WritableLedgerTables, label: str) -> None:
    """Merge the feed's new changes into ``lots``, and record its inserts in the journal."""
    journal = InsertJournal(books)
    journal.store_lots()
    run_concurrently(
        books.spark,
        partial(_process_change_feed, books, _LOT_FEED, label),
        partial(journal.record_feed, label, merged=True),
    )


def book_registration_changes(books: WritableLedgerTables, label: str) -> None:
    """Merge the feed's new changes into ``registrations``."""
    _process_change_feed(books, _REGISTRATION_FEED, label)


def get_recorded_changes(books: WritableLedgerTables, table: str) -> VersionedTable:
    """Return the change log holding the latest recorded change for each key of a table.

    Deletes are retained so that a late-arriving change or an old file can't reinsert their rows.
    """
    return books.output(f"last_changes_to_{table}")


def delete_lots(books: WritableLedgerTables, condition: Column) -> DataFrame:
    """Overwrite ``lots`` without the matching rows, provided that the row counts reconcile."""
    lots = books["lots"]
    before_count, match_count = lots.agg(
        count("*"), count_if(is_true(condition))
    ).first()

    def verify_row_count(remaining_lots: DataFrame) -> None:
        after_count = remaining_lots.count()
        logger.info(
            "deleted %d of %d lots, leaving %d", match_count, before_count, after_count
        )
        if after_count != before_count - match_count:
            raise CountMismatch(
                f"deleting {match_count} of {before_count} lots left {after_count}"
            )

    return books.output("lots").replace(
        delete_where(lots, condition), verify=verify_row_count
    )


def _process_change_feed(
    books: WritableLedgerTables, feed: _ChangeFeed, label: str
) -> None:
    """Record the changes that are newer than those in the change log, then apply them."""
    _apply_recorded_changes(books, feed)
    change_log = get_recorded_changes(books, feed.table)
    latest_changes = feed.last_changes(books[feed.name])
    if change_log.has(label):
        return
    with releasing_checkpoints():
        if change_log.exists():
            is_large_feed = exceeds_broadcast_limit(books[feed.name])
            unapplied_changes = filter_unapplied_changes(
                latest_changes, change_log.read(), feed.key, many=is_large_feed
            )
            latest_changes = checkpoint(unapplied_changes)
            if latest_changes.isEmpty():
                return
        change_log.upsert(latest_changes, feed.key, label)
    _apply_recorded_changes(books, feed)


def _apply_recorded_changes(books: WritableLedgerTables, feed: _ChangeFeed) -> None:
    """Apply recorded changes to the target table, including any left by an interrupted run."""
    change_log = get_recorded_changes(books, feed.table)
    target_table = books.output(feed.table)
    latest_version = change_log.newest()
    if (
        latest_version is None
        or latest_version.label == COMPACTION_LABEL
        or target_table.has(latest_version.label)
    ):
        return
    latest_changes = change_log.written(latest_version.label)
    if target_table.exists():
        with_tombstones = latest_changes.withColumn(
            TOMBSTONE_COLUMN, col("op") == "delete"
        )
        rows = conform_to_schema(
            with_tombstones, {**feed.columns, TOMBSTONE_COLUMN: "boolean"}
        )
        target_table.upsert(rows, feed.stored_key, latest_version.label)
    else:
        target_table.replace(
            conform_to_schema(feed.merged(books, latest_changes), feed.columns),
            latest_version.label,
        )
