"""Insert new lots and update the ledger incrementally, without rescanning existing lots."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotledger.functions.ids import normalise_key_columns
from lotledger.functions.money import booked_price
from lotledger.jobs.balances import holds_client_number, matches_client_numbers
from lotledger.jobs.corrections import withdraw
from lotledger.jobs.ledger import Ledger, OpeningBalanceMode
from lotledger.operators.changes import first_per_key
from lotledger.operators.joins import semi_join
from lotledger.period import resolve_as_of
from lotledger.plans.balances import union_account_levels, aggregate_by_client_no
from lotledger.plans.feeds import get_inserted_lots
from lotledger.plans.intake import lot_keys
from lotledger.schemas import LOT_KEY, REGISTRATION_KEY
from lotledger.session import run_concurrently
from lotledger.sources.books import WritableLedgerTables
from lotledger.sources.typed_lots import TypedLot, create_lots_df

_TEXT_ID_COLUMNS = ("session_id", "agent_id", "auctioneer_id")


def balances_incremental(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Apply inserted lots to the stored balances and return the affected accounts.

    A missing or blank ledger is initialised from the lot table. Inserts already posted by any job
    are skipped.
    """
    tables = WritableLedgerTables(spark, data_dir, out_dir)
    ledger = _post_inserts(tables, OpeningBalanceMode.LOTS)
    affected = aggregate_by_client_no(get_inserted_lots(tables["lot_changes"]))
    return ledger.balances().join(affected, REGISTRATION_KEY, "left_semi")


def record_inserted_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Append inserted lots, credit sellers, charge buyers and recompute those clients' attendance.

    A missing ledger is initialised as blank, so previously stored lots are not posted.
    Returns the client accounts.
    """
    ledger = _post_inserts(
        WritableLedgerTables(spark, data_dir, out_dir), OpeningBalanceMode.BLANK
    )
    ledger.recount_parties(resolve_as_of(spark, as_of))
    return ledger.people.read().drop("full_name")


def enter_lots(
    spark: SparkSession,
    data_dir: str,
    *,
    lots: Sequence[TypedLot],
    out_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Compute prices for manually entered lots, append them, and return the full lot table.

    Each lot lists the columns of ``lots`` by position, or as a CSV line on the command line. Lots
    whose key already exists are skipped. If the output directory has a ledger, the new lots are
    posted to it and attendance is recomputed for their buyers and sellers.
    """
    tables = WritableLedgerTables(spark, data_dir, out_dir)
    ledger = Ledger(tables)
    manual_lots = create_lots_df(spark, lots)
    ledger.journal.store_lots()
    _insert_manual_lots(
        tables, ledger, manual_lots, tables.state_label("entered_lots", ["lots"], lots)
    )
    if mode := ledger.opening():
        ledger.open(mode)
        ledger.post_journal()
        ledger.recount_parties(resolve_as_of(spark, as_of))
    return normalise_key_columns(tables["lots"], *_TEXT_ID_COLUMNS)


def keep_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    day_id: int | None = None,
    client_nos: Sequence[int] = (),
    withdrawn: Sequence[tuple[str, int]] = (),
    entered: Sequence[TypedLot] = (),
    out_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Post the feed's inserts to the office's running balances, then apply a correction.

    A missing ledger is initialised from ``stored_balances`` and ``stored_totals``, including any
    drift. The correction resets the accounts of a day's ``client_nos`` and their clients, deletes
    the ``withdrawn`` lots without reversing their postings, and inserts and posts the ``entered``
    lots. Corrections are idempotent. Attendance is recomputed for every client with a posting.
    Returns both registration and client accounts.
    """
    tables = WritableLedgerTables(spark, data_dir, out_dir)
    manual_lots = create_lots_df(spark, entered)
    if client_nos and day_id is None:
        raise ValueError("client_nos need a day_id")
    ledger = _post_inserts(tables, OpeningBalanceMode.STORED)

    label = tables.run_label(
        "correction", [], day_id, [*client_nos], [*withdrawn], [*entered]
    )
    if client_nos:
        run_concurrently(
            spark,
            partial(
                ledger.reset_registrations,
                matches_client_numbers(day_id, client_nos),
                f"{label}-reset",
            ),
            partial(
                ledger.reset_clients,
                holds_client_number(tables, day_id, client_nos),
                f"{label}-reset",
            ),
        )
    for index, key in enumerate(withdrawn):
        withdraw(tables, *key, f"{label}-withdrawal{index}")
    if entered:
        _insert_manual_lots(tables, ledger, manual_lots, f"{label}-entry")
        ledger.post_journal()
    ledger.recount_parties(resolve_as_of(spark, as_of))
    return union_account_levels(ledger.numbers.read(), ledger.people.read())


def _post_inserts(tables: WritableLedgerTables, mode: OpeningBalanceMode) -> Ledger:
    """Journal new inserts from the feed, then update the lot table and the ledger."""
    ledger = Ledger(tables)
    run_concurrently(
        tables.spark,
        partial(ledger.open, mode),
        partial(tables.own_copy, "lots"),
        partial(ledger.receive_feed, tables.run_label("inserts", ["lot_changes"])),
    )
    ledger.post_journal()
    return ledger


def _insert_manual_lots(
    tables: WritableLedgerTables, ledger: Ledger, manual_lots: DataFrame, label: str
) -> None:
    """Journal and store the first manual lot per key, skipping keys already in the lot table."""
    priced_lots = normalise_key_columns(manual_lots, *_TEXT_ID_COLUMNS).withColumn(
        "lot_price", booked_price()
    )
    existing_keys = semi_join(
        lot_keys(tables.near("lots", priced_lots)), priced_lots, LOT_KEY
    ).distinct()
    new_lots = first_per_key(priced_lots, LOT_KEY, ["position"]).join(
        existing_keys, LOT_KEY, "left_anti"
    )
    ledger.journal.record(new_lots, label)
    ledger.journal.store_lots()
