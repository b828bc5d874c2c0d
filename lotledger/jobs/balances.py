"""Compute balances from the full lot table, and correct or reset stored balances."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, when

from lotledger.functions.ids import matches_id, normalise_key_columns
from lotledger.jobs.ledger import Ledger, OpeningBalanceMode
from lotledger.operators.changes import is_true
from lotledger.operators.joins import join_aggregate
from lotledger.plans.balances import (
    BALANCE_COLUMNS,
    compute_registration_balances,
    compute_client_totals,
)
from lotledger.plans.feeds import last_lot_changes
from lotledger.schemas import LOT_KEY
from lotledger.sources.books import LedgerTables, WritableLedgerTables


def registration_balances(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Recompute ``stored_balances`` from the lots: amounts sold and bought per registration."""
    return Ledger(
        WritableLedgerTables(spark, data_dir, out_dir)
    ).restate_registrations()


def client_balances(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Recompute ``stored_totals`` from the lots: each client's totals across all registrations."""
    return (
        Ledger(WritableLedgerTables(spark, data_dir, out_dir))
        .restate_clients()
        .drop("attended")
    )


def client_balances_literal(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Compute legacy cattle-only balances, along with the sheep amounts they exclude.

    Writes ``cattle_client_balances`` and ``cattle_registration_balances``.
    """
    books = WritableLedgerTables(spark, data_dir, out_dir)
    lots = books["lots"]
    is_cattle = col("species") == "cattle"
    amounts = {
        f"{prefix}_{side}": when(condition, col(side))
        for prefix, condition in (("total", is_cattle), ("missed", ~is_cattle))
        for side in BALANCE_COLUMNS
    }
    by_client = compute_client_totals(lots, books, amounts, by=["species"]).drop(
        "full_name"
    )
    by_registration = compute_registration_balances(lots.filter(is_cattle), books)
    return books.publish(
        cattle_client_balances=by_client, cattle_registration_balances=by_registration
    )["cattle_client_balances"]


def balances_after_corrections(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Apply all pending lot changes to client balances, and return the balances that change.

    Writes every client's balances to ``corrected_client_balances``. They are fully recomputed from
    the lots rather than updated incrementally, so a rerun can't apply a correction twice.
    """
    books = WritableLedgerTables(spark, data_dir, out_dir)
    states = ("before", "after")
    amounts = {
        f"{side}_{state}": when(col(state), col(side))
        for side in BALANCE_COLUMNS
        for state in states
    }
    totals = compute_client_totals(
        _flag_lots_before_and_after(books), books, amounts, by=states
    )
    corrected_balances = books.output("corrected_client_balances").replace(
        totals.drop("full_name")
    )
    before, after = (array(f"sold_{state}", f"bought_{state}") for state in states)
    return corrected_balances.filter(before != after)


def reset_balances(
    spark: SparkSession,
    data_dir: str,
    *,
    day_id: int,
    client_nos: Sequence[int],
    out_dir: str | None = None,
) -> DataFrame:
    """Reset the stored balances to null for the given sale day and client numbers.

    Writes the next version of ``stored_balances``, and returns it with a ``was_reset`` flag. If the
    directory has no ledger, one is initialised from the lots.
    """
    ledger = _get_current_ledger(WritableLedgerTables(spark, data_dir, out_dir))
    should_reset = matches_client_numbers(day_id, client_nos)
    ledger.reset_registrations(should_reset)
    return ledger.numbers.read().withColumn("was_reset", is_true(should_reset))


def reset_client_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    client_ids: Sequence[str] = (),
    day_id: int | None = None,
    client_nos: Sequence[int] = (),
    out_dir: str | None = None,
) -> DataFrame:
    """Reset the stored lifetime totals to null for the given clients.

    Select clients by ``client_ids``, or by ``day_id`` and ``client_nos``. Writes the next
    version of ``stored_totals``, and returns it with a ``was_reset`` flag.
    """
    if not client_ids and (day_id is None or not client_nos):
        raise ValueError("name the clients by client_ids, or by day_id and client_nos")
    books = WritableLedgerTables(spark, data_dir, out_dir)
    ledger = _get_current_ledger(books)
    should_reset = (
        matches_id("client_id", *client_ids)
        if client_ids
        else holds_client_number(books, day_id, client_nos)
    )
    ledger.reset_clients(should_reset)
    return (
        ledger.people.read()
        .drop("attended")
        .withColumn("was_reset", is_true(should_reset))
    )


def matches_client_numbers(day_id: int, client_nos: Sequence[int]) -> Column:
    """Return a predicate matching registrations with the given sale day and client numbers."""
    return (col("day_id") == day_id) & col("client_no").isin(list(client_nos))


def holds_client_number(
    books: LedgerTables, day_id: int, client_nos: Sequence[int]
) -> Column:
    """Return a predicate matching clients registered under any of ``client_nos`` on ``day_id``."""
    registrations = (
        books["registrations"]
        .filter(matches_client_numbers(day_id, client_nos))
        .dropna()
    )
    return matches_id(
        "client_id", *(row.client_id for row in registrations.take(len(client_nos)))
    )


def _get_current_ledger(books: WritableLedgerTables) -> Ledger:
    ledger = Ledger(books)
    ledger.open(OpeningBalanceMode.LOTS)
    ledger.post_journal()
    return ledger


def _flag_lots_before_and_after(books: LedgerTables) -> DataFrame:
    """Union stored and changed lots, flagging which rows apply ``before`` and ``after`` the merge.

    Unchanged lots get both flags, so the lot table is scanned only once.
    """
    latest_changes = last_lot_changes(books["lot_changes"])
    stored_lots = normalise_key_columns(books["lots"], "session_id")
    lots_with_op = join_aggregate(
        stored_lots, latest_changes.select(*LOT_KEY, "op"), LOT_KEY, "left"
    )
    sale_columns = ["day_id", "seller_no", "buyer_no", "lot_price"]
    return lots_with_op.select(
        *sale_columns, lit(True).alias("before"), col("op").isNull().alias("after")
    ).union(latest_changes.select(*sale_columns, lit(False), lit(True)))
