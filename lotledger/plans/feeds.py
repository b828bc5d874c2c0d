"""Merge CDC feeds into the ledger tables, handling duplicate and out-of-order delivery."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from lotledger.functions.ids import normalise_key_columns
from lotledger.functions.money import booked_price
from lotledger.operators.changes import last_changes, merge
from lotledger.plans.parties import read_registrations
from lotledger.schemas import LOT_KEY, LOTS, REGISTRATION_KEY
from lotledger.sources.books import LedgerTables


def price_lot_changes(lot_changes: DataFrame) -> DataFrame:
    """Normalise ``session_id`` and add the booked ``lot_price``, which is null for deletes."""
    price = when(col("op") != "delete", booked_price())
    return normalise_key_columns(lot_changes, "session_id").withColumn(
        "lot_price", price
    )


def get_inserted_lots(lot_changes: DataFrame) -> DataFrame:
    """Return the ``change_id`` and priced lot for each insert, including redelivered duplicates."""
    return (
        price_lot_changes(lot_changes)
        .filter(col("op") == "insert")
        .select("change_id", *LOTS)
    )


def last_lot_changes(lot_changes: DataFrame) -> DataFrame:
    """Return the latest change for each lot, with its booked price."""
    return last_changes(price_lot_changes(lot_changes), LOT_KEY)


def last_registration_changes(registration_changes: DataFrame) -> DataFrame:
    """Return the latest change for each day and client number, with ``client_id`` normalised."""
    return last_changes(
        normalise_key_columns(registration_changes, "client_id"), REGISTRATION_KEY
    )


def merged_lots(books: LedgerTables, deciding: DataFrame | None = None) -> DataFrame:
    """Merge ``deciding`` into the lots, defaulting to the full feed's latest change per lot."""
    if deciding is None:
        deciding = last_lot_changes(books["lot_changes"])
    return merge(normalise_key_columns(books["lots"], "session_id"), deciding, LOT_KEY)


def merged_registrations(
    books: LedgerTables, deciding: DataFrame | None = None
) -> DataFrame:
    """Merge the latest changes into the registrations. ``change_id`` is null for unchanged rows."""
    if deciding is None:
        deciding = last_registration_changes(books["registration_changes"])
    existing = read_registrations(books).withColumn(
        "change_id", lit(None).cast("bigint")
    )
    return merge(existing, deciding, REGISTRATION_KEY)
